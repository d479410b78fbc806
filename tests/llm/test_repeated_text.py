"""Repeated passages against a look-up of every string."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from wallpulse.llm import repeated_text
from wallpulse.llm.repeated_text import repeated_spans, sorted_suffixes


def expected(rows: list[tuple[int | None, str | None]], length: int) -> list[tuple]:
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is not None, r[1] or ""))
    seen: dict[bytes, int] = {}
    out = []
    for order, (i, text) in enumerate(rows):
        body, spans = (text or "").encode(), []
        strings = [body[k : k + length] for k in range(len(body) - length + 1)]
        for k, s in enumerate(strings):
            if seen.get(s, order) < order:
                if spans and k <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], k + length)
                else:
                    spans.append((k, k + length))
        for s in strings:
            seen.setdefault(s, order)
        cut = np.ones(len(body), bool)
        for a, b in spans:
            cut[a:b] = False
        out.append((i, spans, None if text is None else bytes(np.frombuffer(body, np.uint8)[cut])))
    return out


def as_rows(df) -> list[tuple]:
    return [(r.doc_id, [tuple(s) for s in r.spans], None if r.kept is None else bytes(r.kept)) for r in df.collect()]


def texts() -> list[str]:
    random.seed(11)
    words = ["über", "wall", "stream", "of", "counts", "aa", "ab", "日"]
    line = lambda n: " ".join(random.choices(words, k=n))
    shared = [line(12), line(30), "a" * 80]
    return [" ".join(random.choice([line(8), line(3), *shared]) for _ in range(6)) for _ in range(80)]


def test_spans_equal_a_look_up_of_every_string(spark):
    rows = list(enumerate(texts())) + [(100, None), (101, ""), (102, "short"), (103, "a" * 5000), (104, "a" * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted(as_rows(repeated_spans(docs))) == expected(rows, 50)
    assert sorted(as_rows(repeated_spans(docs, 20))) == expected(rows, 20)


def test_rows_without_an_own_id_and_clashing_columns(spark):
    body = texts()
    rows = [(1, body[0]), (1, body[1]), (1, body[1]), (2, body[0] + "!"), (None, body[2]), (None, body[2] + body[0]), (None, None)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, place int, kept string")
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2] or b"")
    assert sorted(as_rows(repeated_spans(docs)), key=key) == sorted(expected(rows, 50), key=key)
    assert repeated_spans(docs.limit(0)).count() == 0


def test_texts_in_slices(spark, monkeypatch):
    rows = list(enumerate(texts()))
    monkeypatch.setattr(repeated_text, "SLICE", 200)
    body = [(i, t.encode()) for i, t in rows]
    held = repeated_text._anchors([(i, 0, b) for i, b in body], 50).to_pandas()
    cut = [(i, a, b[a : a + 249]) for i, b in body for a in range(0, len(b) - 49, 200)]
    sliced = repeated_text._anchors(cut, 50).to_pandas()
    assert set(held["hash"]) == set(sliced["hash"]) and held["strings"].sum() == sliced["strings"].sum()


def test_suffixes_are_sorted_within_groups():
    text = np.frombuffer("".join(texts()).encode(), np.uint8)
    rng = np.random.default_rng(1)
    at, group = rng.integers(0, len(text) - 50, 3000), np.sort(rng.integers(0, 40, 3000))
    order = sorted_suffixes(text, repeated_text._prefix_hashes(text), at, group, 50)
    got = [(g, bytes(text[a : a + 50])) for g, a in zip(group[order], at[order], strict=True)]
    assert got == sorted((g, bytes(text[a : a + 50])) for g, a in zip(group, at, strict=True))


def test_only_strings_that_may_repeat_are_sorted(monkeypatch):
    random.seed(3)
    line = lambda n: "".join(random.choices("abcdefgh ", k=n)).encode()
    shared = line(40)
    bodies = [line(200) + shared + line(200) for _ in range(50)]  # a shared anchor, but no shared string
    bodies.append(bodies[7][150:260] + line(50))
    anchors = repeated_text._anchors([(i, 0, b) for i, b in enumerate(bodies)], 50)
    rows = anchors.to_pandas().groupby("place")
    listed = [pa.array(g[["start", "lead", "strings"]].to_dict("records")) for _, g in rows]
    pieces = pa.Table.from_batches([repeated_text._cut(list(range(len(bodies))), bodies, listed, 50)]).sort_by("hash")
    sorted_ = []
    sort = repeated_text.sorted_suffixes
    monkeypatch.setattr(repeated_text, "sorted_suffixes", lambda text, h, at, *rest: sorted_.append(len(at)) or sort(text, h, at, *rest))
    found = repeated_text._repeats(pieces, 50).to_pandas()
    assert (found["place"].min(), found["a"].min(), found["b"].max()) == (50, 0, 110)
    by_anchor = pieces.to_pandas().groupby("hash")["strings"].agg(["size", "sum"])
    assert 2 * 61 <= sum(sorted_) < by_anchor.query("size > 1")["sum"].sum() / 2
