"""Main text of web pages: markup rules, and the difference to the nearest page of the site.

Pages are sorted by host and path, so that the page most like another in its frame lies next
to it. The lines of both are aligned by their longest common subsequence; shared lines are
the site's frame (menus, notices, slogans) and are deleted. Lines inside an element marked as the
article stay even if shared, since articles do have headings and sentences in common, and sites do
publish the same article twice. Lines inside menus, headers, footers, forms and the like always go.
So do elements with a class such as ``ad`` or ``comments``, unless they hold most of the article:
then the class describes a wrapper, such as ``has-sidebar``.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .url_rules import host_of, path_of

#: Elements whose content is never text of the page, up to their end tag.
RAW = "script|style|template|noscript|textarea|title|iframe|svg"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I,
)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SPACE = re.compile(r"[\x20\x09-\x0D]+")

FRAME = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog"}
ARTICLE = {"article", "main"}
BLOCKS = FRAME | ARTICLE | set(
    "address blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
VOID = {"hr", "br", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
#: Words in a class, id or role that mark a part of the frame.
FRAME_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header menu modal nav "
    "navbar navigation newsletter notice popup promo related search share sharing sidebar social sponsor sponsored subscribe".split()
)

Line = tuple[str, bool, bool]


def _placed(lines: list[tuple[str, int]], elements: list[tuple[str, int, bool]]) -> list[Line]:
    """Lines, given with their element, with whether the frame and the article hold them.

    The article is the longest element marked as one if it holds most of the page's text, else the longest
    outside all elements with a frame's class; without one, the whole page, so that a teaser isn't taken for it.
    """
    outside, unmarked = [True], [True]
    for name, parent, marked in elements[1:]:
        outside.append(outside[parent] and name not in FRAME)
        unmarked.append(unmarked[parent] and not marked)

    def held(within: list[bool]) -> list[int]:
        sizes = [0] * len(elements)
        for line, k in lines:
            sizes[k] += len(line) * within[k]
        for k in range(len(elements) - 1, 0, -1):
            sizes[elements[k][1]] += sizes[k]
        return sizes

    sizes = held(outside)
    found = [k for k, e in enumerate(elements) if e[0] in ARTICLE and sizes[k] and (unmarked[k] or 2 * sizes[k] > sizes[0])]
    longest = max(found, key=lambda k: sizes[k], default=0)
    inside, article = [not longest], [False]
    for k, (name, parent, _) in enumerate(elements[1:], 1):
        inside.append(k == longest or inside[parent])
        article.append(article[parent] or longest > 0 and name in ARTICLE)
    sizes, frame = held([a and b for a, b in zip(inside, outside, strict=True)]), [False]
    for k, (_, parent, marked) in enumerate(elements[1:], 1):
        frame.append(frame[parent] or not outside[k] or marked and 2 * sizes[k] <= sizes[0])
    return [(line, frame[k], article[k]) for line, k in lines]


def lines_of(page: str | None) -> list[Line]:
    """The page's blocks of text in order, each with whether the frame and the article hold it."""
    lines: list[tuple[str, int]] = []
    elements = [("", 0, False)]  # name, place of the parent, marked as frame by a class
    open_ = [("", 0, False)]  # name, place in elements, perhaps in the frame
    text: list[str] = []

    def end_block() -> None:
        line = SPACE.sub(" ", html.unescape("".join(text))).strip(" ")
        if line:
            lines.append((line, open_[-1][1]))
        text.clear()

    at, page = 0, page or ""
    for m in TOKEN.finditer(page):
        text.append(page[at : m.start()])
        at, name = m.end(), (m[3] or "").lower()
        if name == "br":
            text.append(" ")
        if not name or name in VOID - {"hr"}:
            continue
        words = {w for x in MARKS.findall(m[4]) for w in re.split(r"[^a-z0-9]+", "".join(x).lower())} if m[4] else set()
        marked = not m[2] and not words.isdisjoint(FRAME_WORDS) and name not in ("html", "body", *ARTICLE)
        if name in BLOCKS or marked:
            end_block()
        if m[2]:
            depth = next((k for k in range(len(open_) - 1, 0, -1) if open_[k][0] == name), 0)
            if depth:
                end_block()
                del open_[depth:]
        elif name != "hr" and (name in BLOCKS or marked):
            if name in BLOCKS and open_[-1][0] == "p" or name == open_[-1][0] in ("li", "dd", "dt", "td", "th", "tr"):
                open_.pop()
            elements.append((name, open_[-1][1], marked))
            open_.append((name, len(elements) - 1, open_[-1][2] or marked or name in FRAME))
        elif name not in BLOCKS and open_[-1][2] and name == open_[-1][0]:
            open_.append((name, *open_[-1][1:]))
    text.append(page[at:])
    end_block()
    return _placed(lines, elements)


def shared(lines: list[str], other: list[str]) -> set[int]:
    """Positions in ``lines`` of a longest common subsequence with ``other``.

    The n-th copy of a line can only match the n-th copy of it, which keeps the work in
    proportion to the lines.
    """

    def numbered(xs: list[str]) -> list[tuple[str, int]]:
        seen: Counter[str] = Counter()
        return [(x, seen.update([x]) or seen[x]) for x in xs]

    places = {x: k for k, x in enumerate(numbered(other))}
    pairs = [(k, places[x]) for k, x in enumerate(numbered(lines)) if x in places]
    ends: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for n, (_, place) in enumerate(pairs):
        k = bisect_left(ends, place)
        ends[k:], last[k:] = [place, *ends[k + 1 :]], [n, *last[k + 1 :]]
        before.append(last[k - 1] if k else -1)
    found, n = set(), last[-1] if last else -1
    while n >= 0:
        found.add(pairs[n][0])
        n = before[n]
    return found


def main_text(page: list[Line], neighbour: list[Line] | None) -> str:
    """The page's lines without the frame and without what it shares with its neighbour."""
    common = shared([x[0] for x in page], [x[0] for x in neighbour]) if neighbour else set()
    whole = any(article for _, frame, article in page if not frame)
    return "\n".join(x for k, (x, frame, article) in enumerate(page) if not frame and (article or not whole and k not in common))


def _nearest(page: tuple, before: tuple | None, after: tuple | None) -> list[Line] | None:
    """Lines of the neighbour on the same host whose path agrees longest; of equals, the one before."""
    best, most = None, -1
    for other in (before, after):
        if other and other[0] == page[0]:
            agree = next((k for k, (a, b) in enumerate(zip(page[1], other[1], strict=False)) if a != b), min(len(page[1]), len(other[1])))
            if agree > most:
                best, most = other[4], agree
    return best


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def result(pages: list[tuple]) -> pa.RecordBatch:
        ids, urls, texts = zip(*pages, strict=True) if pages else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string())], ["id", "url", "text"])

    before = page = None
    for batch in batches:
        done = []
        for host, path, key, url, source in zip(*(batch.column(c) for c in ("host", "path", "id", "url", "html")), strict=True):
            after = (host.as_py(), path.as_py(), key.as_py(), url.as_py(), lines_of(source.as_py()))
            if page:
                done.append((page[2], page[3], main_text(page[4], _nearest(page, before, after))))
            before, page = page, after
        yield result(done)
    if page:
        yield result([(page[2], page[3], main_text(page[4], _nearest(page, before, None)))])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per row of ``pages``: id, url, text (a line per block; empty if none) and n_chars.

    Character references are decoded and white space inside a block is one space. NULL html counts as
    empty. Pages without a host are neighbours of each other; the first and last page of a task have one
    neighbour. Repeated rows and NULL ids keep their rows. The pages are dealt by ranges of
    host and path, so a large site is spread over many tasks; a task holds two pages' lines.
    """
    url = F.col(url_col).cast("string")
    rows = pages.select(
        host_of(url).alias("host"), path_of(url).alias("path"), F.col(id_col).cast("long").alias("id"), url.alias("url"),
        F.col(html_col).cast("string").alias("html"),
    )
    near = rows.repartitionByRange("host", "path", "id").sortWithinPartitions("host", "path", "id")
    return near.mapInArrow(_extract, "id long, url string, text string").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars")
    )
