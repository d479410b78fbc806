"""Text operators on small rows made up for the tests, against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from wallpulse.llm import decontamination, near_duplicates, page_text, quality_rules, secrets, toxicity, url_rules

SPACE_WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng: random.Random, n: int, words: int = 400) -> list[str]:
    return [f"w{rng.randrange(words)}" for _ in range(n)]


def groups_by_force(texts: dict[int, str | None], words: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, t in texts.items():
        w = SPACE_WORDS.findall((t or "").lower())
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    label = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                old, new = sorted((label[a], label[b]), reverse=True)
                label = {i: new if g == old else g for i, g in label.items()}
    return label


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(5), {}
    base = sentence(rng, 120)
    for i in range(90):  # a group with more members than a block, of copies that drift apart
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = "changed"
        texts[i] = " ".join(copy)
    texts |= {100 + i: " ".join(sentence(rng, 60)) for i in range(20)}
    texts |= {200: None, 201: "", 202: " \n", 203: "One two", 204: "one TWO", 205: "É x y z", 206: "é x y z"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, node string")
    out = near_duplicates.near_duplicates(docs, words=3, percent=85, block=16).collect()
    assert {r.doc_id: r.component_id for r in out} == groups_by_force(texts, 3, 85) | {205: 205, 206: 206}
    assert all(r.kept == (r.doc_id == r.component_id) for r in out)


def test_deduplicated_keeps_one_row(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "p"), (1, "a b c d e f", "p"), (2, "A b c d e f", "q"), (3, None, "r")], "doc_id long, text string, n string")
    assert sorted((r.doc_id, r.n) for r in near_duplicates.deduplicated(docs).collect()) == [(1, "p"), (3, "r")]


def test_deduplicated_drops_rows_not_ids(spark):
    copy, unique, other = "a b c d e f", "g h i j k l", "m n o p q r"
    rows = [
        (1, copy), (None, copy + " "), (None, unique),  # a copy without id, and a unique text without id
        (7, copy.title()), (7, other), (7, other.upper()),  # a copy under the id of other texts, two of which are alike
        (None, "s t u v w x"), (None, "S t u v w x"), (None, None),  # copies that all have no id
    ]
    out = near_duplicates.deduplicated(spark.createDataFrame(rows, "doc_id long, text string"), words=1).collect()
    kept = sorted((r.doc_id or 0, (r.text or "").lower()) for r in out)
    assert kept == [(0, ""), (0, unique), (0, "s t u v w x"), (1, copy), (7, other)]


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = SPACE_WORDS.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen, covered, lines, again = Counter(windows), set(), set(), 0
    for i, w in enumerate(windows):
        if seen[w] > 1:
            covered.update(range(i, i + 5))
    for line in text.split("\n"):
        if SPACE_WORDS.search(line):
            again += line in lines
            lines.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def test_quality_measures(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "a b c d e", "a b c d e a b c d e", "x " * 9, "\x0b a\tb\x0cc\n\n a\r\n a\r\na", "é \xa0ß 𝒳 <b>& | y", "f f\ff"]
    texts += [" ".join(sentence(rng, 60, 2)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality_rules.rule_ledger(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(texts[r.doc_id])


def test_quality_policies_and_ablations(spark):
    good = "these are ten quite ordinary words in one short line"
    docs = spark.createDataFrame([(1, good), (2, "short"), (3, good.replace(" ", "### "))], "doc_id long, text string").selectExpr("*", "'x' AS failures")
    assert [(r.doc_id, r.failures) for r in quality_rules.accepted(docs, quality_rules.POLICIES[2]).collect()] == [(1, "x")]
    ledger = quality_rules.rule_ledger(docs)
    found = {(r.version, r.rule): (r.kept, r.kept_without_rule) for r in quality_rules.ablations(ledger).collect()}
    assert found[1, "few_words"] == (2, 3) and found[2, "many_symbols"] == (1, 2)


def test_benchmark_passages(spark):
    item = [f"q{i}" for i in range(14)]
    items = [(1, " ".join(item)), (2, "Tiny, ITEM"), (3, None), (4, "..."), (1, "another text of one id " * 3)]
    docs = {
        1: "start " + ", ".join(item).upper() + " end", 2: " ".join(item[2:12]), 3: " ".join(item[:9]), 4: "a tiny item a tiny", 5: None,
        6: " ".join(item[:10] + ["x"] + item[4:]), 7: "",
    }
    hits = {1: (16, 14, ["1"]), 2: (10, 10, ["1"]), 3: (9, 0, []), 4: (5, 2, ["2"]), 5: (0, 0, []), 6: (21, 20, ["1"]), 7: (0, 0, [])}
    rows = spark.createDataFrame([*docs.items(), (2, docs[2])], "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    out = decontamination.find_passages(rows, benchmark).collect()
    assert len(out) == 8 and all((r.n_words, r.n_hit, r["items"]) == hits[r.doc_id] for r in out)
    assert {r.doc_id for r in decontamination.without_passages(rows, benchmark).collect()} == {3, 5, 7}


def test_secrets(spark):
    # All credentials here are made up for the test.
    texts = {
        1: "password: token: abcdefgh", 2: 'é𝒳 API_KEY = "abcdef" AKIA' + "A" * 16, 3: "0123456789abcdef01234567", 4: None, 5: "",
        6: "key aB3dE5fG7hJ9kL1mN2pQ4rS6tU8v", 7: "A" + "z" * 28 + "1", 8: "thisIsOnlyALongNameWithoutDigits",
    }
    want = {2: [("assign", 3, 20), ("access", 22, 42)], 3: [("hex", 0, 24)], 6: [("random", 4, 32)]}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, body string")
    for r in secrets.find_secrets(docs).collect():
        assert [(secrets.KINDS[s["rank"]], s.a, s.b) for s in r.secrets] == want.get(r.doc_id, []), r.doc_id
    masked = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert masked[2] == 'é𝒳 [SECRET]" [SECRET]' and masked[4] is None and masked[8] == texts[8]


def test_random_keys_are_found_whole_in_every_encoding(spark):
    # All keys here are made up for the test.
    rng = random.Random(2)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    alphabets = {"base32": upper + "234567", "base36": lower + digits, "base64": upper + lower + digits + "+/", "base64url": upper + lower + digits + "-_"}
    rows = [(kind, "see " + "".join(rng.choices(a, k=40)) + " here") for kind, a in alphabets.items() for _ in range(50)]
    found = Counter()
    for r in secrets.find_secrets(spark.createDataFrame(rows, "kind string, text string")).collect():
        found[r.kind] += [(s.a, s.b) for s in r.secrets] == [(4, 44)]
    assert all(found[kind] >= 45 for kind in alphabets), found


def test_many_matches_keep_their_places(spark):
    # Made-up hexadecimal strings, more than are added up at once.
    rng = random.Random(3)
    text = " é ".join(f"{rng.getrandbits(96):024x}" for _ in range(300))
    docs = spark.createDataFrame([(text,)], "text string")
    assert [(s.a, s.b) for s in secrets.find_secrets(docs).first().secrets] == [m.span() for m in re.finditer("[0-9a-f]{24,}", text)]


def test_url_rules(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/", "allow")], "host string, path string, action string")
    urls = {
        1: ("http://A.com/x/1", "a.com/x/", "block"), 2: ("http://b.a.com/x/?q", "b.a.com/x/", "allow"), 3: ("http://ba.com/x/", "com/", "allow"),
        4: ("http://a.com", None, "allow"), 5: (None, None, "allow"), 6: ("no address", None, "allow"), 7: ("x://c.b.a.com/xy", "com/", "allow"),
    }
    pages = spark.createDataFrame([(i, u[0]) for i, u in urls.items()] * 2, "page_id long, url string")
    out = url_rules.judge_urls(pages, rules).collect()
    assert len(out) == 14 and all((r.url, r.rule, r.verdict) == urls[r.page_id] for r in out)


def test_page_text(spark):
    frame = "<p>Site slogan</p>{}<p>All rights reserved</p>"
    pages = [
        (1, "http://a/1", "<nav>Menu</nav><article><h1>T &amp; t</h1><p>One<br>two  <b>three<p class=ad>Buy</p><p>Four</article><footer>F"),
        (2, "http://b/1", frame.format("<div>First text</div>")),
        (3, "http://b/2", frame.format("<div>Second text</div>")),
        (4, "http://c/1", None),
        (5, None, "<script>var a='</p>';</script>alone"),
    ]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    texts = {r.page_id: r.text for r in page_text.extract_text(rows).collect()}
    assert texts[1] == "T & t\nOne two three\nFour" and texts[4] == "" and texts[5] == "alone"
    assert page_text.main_text(page_text.lines_of(pages[1][2]), page_text.lines_of(pages[2][2])) == "First text"


@pytest.mark.parametrize("wrapper", ["has-sidebar", "content-with-sidebar", "no-comments"])
@pytest.mark.parametrize("name", ["article", "div"])
def test_page_text_inside_a_wrapper(wrapper, name):
    body = f"<{name}><p>A long first paragraph</p><p class=ad>Buy</p><p>The second one</p></{name}>"
    page = f"<nav>Menu</nav><div class='{wrapper}'>{body}<div class=sidebar><article>Teaser</article></div></div>"
    if name == "div":
        page = page.replace("<article>Teaser</article>", "Teaser")
    assert page_text.main_text(page_text.lines_of(page), None) == "A long first paragraph\nThe second one"


def test_page_text_takes_no_teaser_for_the_article():
    page = "<div class={}><article>A teaser</article></div><div class={}><p>The long text of the page itself</p></div>"
    for wrapper in ("page", "has-sidebar"):
        assert page_text.main_text(page_text.lines_of(page.format("related", wrapper)), None) == "The long text of the page itself"


def test_toxicity_on_held_out_rows(spark):
    rng, rows, labels = random.Random(1), [], []
    for i in range(1200):
        bad = i % 5 == 0
        rows.append((i, " ".join([*sentence(rng, 40), *["grumblefoo"] * (3 * bad), *sentence(rng, 40)])))
        labels.append((i, int(bad)))
    docs = spark.createDataFrame([*rows, (None, "w1"), (5000, None)], "doc_id long, text string")
    out = toxicity.score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    held = [(r.predicted, int(r.doc_id % 5 == 0)) for r in out if r.held_out and r.doc_id is not None and r.doc_id < 1200]
    assert len(out) == 1202 and len(held) > 200 and sum(a == b for a, b in held) > 0.98 * len(held)


@pytest.mark.parametrize("run", [
    near_duplicates.near_duplicates, near_duplicates.deduplicated, quality_rules.rule_ledger, secrets.find_secrets,
    lambda d: decontamination.find_passages(d, d, item_id_col="doc_id"), lambda d: toxicity.score_toxicity(d, d.selectExpr("doc_id", "1 AS toxic")),
    lambda d: page_text.extract_text(d, "doc_id", "text", "text"),
    lambda d: url_rules.judge_urls(d, d.selectExpr("text AS host", "text AS path", "text AS action"), "doc_id", "text"),
])
def test_empty_tables_give_no_rows(spark, run):
    assert run(spark.createDataFrame([], "doc_id long, text string")).count() == 0
