"""Passages that already stand in an earlier document, found by sorting suffixes.

A string of the given length repeats if the suffix of another document starts with it. To
sort only suffixes that can match, every string is filed under an anchor: the 16 bytes in
it with the smallest hash. Equal strings have equal anchors, and an anchor that only one
document has rules out all its strings. What is left is dealt to tasks by anchor.

There a merge sort puts the suffixes in order. It compares two of them by hashes of their
beginnings: a binary search finds how far they agree, and the next byte decides. Suffixes that
agree over the whole length end up side by side, and are then compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .shingles import DOWN, UP, mix
from .storage import new_folder, settled, written

ANCHOR = 16
#: Bytes of text hashed together, and pieces of text sorted together.
SLICE, TOGETHER = 2_000_000, 30_000

ANCHORS = "place long, hash long, start long, lead short, strings short, known boolean, asks boolean"
PIECES = "hash long, place long, start long, lead short, strings short, piece binary"
REPEATS = "place long, a long, b long"


def _prefix_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of every beginning; that of text[a:b] is h[b] - h[a] * base ** (b - a)."""
    n = len(text)
    sums = np.cumsum((text + np.uint64(1)) * DOWN.upto(n + 1)[1:], dtype=np.uint64)
    return np.concatenate([[np.uint64(0)], sums]) * UP.upto(n + 1)


def _anchors(slices: list[tuple[int, int, bytes]], length: int) -> pa.RecordBatch:
    """The anchors of all strings in slices of documents (place, start, bytes).

    ``strings`` of them start at ``start`` and after, with the anchor ``lead`` bytes further on.
    ``known`` says that another document here has the anchor too; then only one of them ``asks`` others.
    """
    text = np.frombuffer(b"".join(s for _, _, s in slices), np.uint8)
    ends = np.cumsum([len(s) for _, _, s in slices])
    h = _prefix_hashes(text)
    grams = mix(h[ANCHOR:] - h[:-ANCHOR] * UP.upto(ANCHOR + 1)[ANCHOR])
    # The smallest hash in sight of each place, with its own place in the lower bits: the first of equal ones wins.
    bits = np.uint64(len(text).bit_length())
    least, span = grams >> bits << bits | np.arange(len(grams), dtype=np.uint64), 1
    while span < length - ANCHOR + 1:
        step = min(span, length - ANCHOR + 1 - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    sizes = np.array([len(s) for _, _, s in slices])
    begins, counts = ends - sizes, np.maximum(0, sizes - length + 1)
    new = np.concatenate([[True], least[1:] != least[:-1]])
    new[begins[counts > 0]] = True
    inside = np.zeros(len(text) + 1, np.int8)
    inside[begins[counts > 0]] = 1
    inside[(begins + counts)[counts > 0]] -= 1
    at = np.flatnonzero(new & np.cumsum(inside[: len(least)], dtype=np.int8).view(bool))
    owner = np.searchsorted(ends, at, "right")
    anchor = (least[at] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    stop = np.minimum(np.append(at[1:], len(text)), (begins + counts)[owner])
    strings = stop - at
    places, starts = np.array([p for p, _, _ in slices], np.int64), np.array([a for _, a, _ in slices], np.int64)
    place, found = places[owner], (grams[anchor] >> np.uint64(16)).astype(np.int64)

    order = np.lexsort((place, found))
    group = np.flatnonzero(np.diff(found[order], prepend=-1))
    size = np.diff(group, append=len(order))
    many = np.repeat(place[order][group] != place[order][group + size - 1], size) if len(group) else np.zeros(0, bool)
    known, asks = np.zeros(len(order), bool), np.ones(len(order), bool)
    known[order], asks[order] = many, ~many
    asks[order[group]] = True
    columns = [place, found, starts[owner] + at - begins[owner], (anchor - at).astype(np.int16), strings.astype(np.int16), known, asks]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in ANCHORS.split(", ")])


def _string_hashes(h: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    return h[at + length] - h[at] * UP.upto(length + 1)[length]


def _shared(keys: np.ndarray) -> np.ndarray:
    """Which keys (evenly spread hashes) another one may equal; False is certain."""
    slot = (keys >> np.uint64(64 - min(32, len(keys).bit_length() + 2))).astype(np.int64)
    mine = np.arange(len(keys), dtype=np.int32)
    last = np.empty(int(slot.max()) + 1 if len(slot) else 0, np.int32)
    last[slot] = mine
    taken = np.zeros(len(last), bool)
    taken[slot[last[slot] != mine]] = True
    return taken[slot]


def _common(h: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many bytes the suffixes at a and b have in common, if they differ within ``length``."""
    same = np.zeros(len(a), np.int64)
    for step in (1 << k for k in reversed(range(length.bit_length()))):
        power = UP.upto(step + 1)[step]
        fits = same + step <= length
        x, y = np.where(fits, a + same, 0), np.where(fits, b + same, 0)
        equal = h[x + step * fits] - h[x] * power == h[y + step * fits] - h[y] * power
        same += step * (equal & fits)
    return same


def sorted_suffixes(text: np.ndarray, h: np.ndarray, at: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Order of the suffixes at ``at`` by their first ``length`` bytes, within each (contiguous) group.

    A merge sort of all groups at once: each suffix looks up its place in the run beside its own.
    """
    n, whole = len(at), _string_hashes(h, at, length)
    order, first = np.arange(n), np.flatnonzero(np.diff(group, prepend=group[0] - 1 if n else 0))
    size = np.diff(first, append=n)
    begin, end = np.repeat(first, size), np.repeat(first + size, size)
    width = 1
    while (active := np.flatnonzero(end - begin > width)).size:
        a, b = begin[active], end[active]
        run = (active - a) // width
        beside = np.minimum(a + (run ^ 1) * width, b)
        low, high = beside.copy(), np.minimum(beside + width, b)
        mine = order[active]
        open_ = np.flatnonzero(low < high)
        while open_.size:
            middle = (low[open_] + high[open_]) // 2
            p, q = order[middle], mine[open_]
            before = run[open_] & 1 == 1
            differ = np.flatnonzero(whole[p] != whole[q])
            p, q = at[p[differ]], at[q[differ]]
            same = _common(h, p, q, length)
            before[differ] = text[p + same] < text[q + same]
            low[open_[before]], high[open_[~before]] = middle[before] + 1, middle[~before]
            open_ = open_[low[open_] < high[open_]]
        target = active - (run & 1) * width + low - beside
        moved = order.copy()
        moved[target] = order[active]
        order, width = moved, width * 2
    return order


def _models(text: np.ndarray, h: np.ndarray, at: np.ndarray, size: np.ndarray, key: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each piece of text, an equal one with the same key in the earliest document."""
    content = mix(h[at + size] - h[at] * UP.upto(int(size.max()) + 1)[size]).astype(np.int64)
    order = np.lexsort((place, content, size, key))
    new = np.any([np.diff(c[order], prepend=c[order[0]] - 1) != 0 for c in (key, size, content)], axis=0)
    model = np.empty(len(order), np.int64)
    model[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    copies, reach = np.flatnonzero(model != np.arange(len(order))), int(size.max())
    letters = np.lib.stride_tricks.sliding_window_view(np.concatenate([text, np.zeros(reach, np.uint8)]), reach)
    differs = (letters[at[copies]] != letters[at[model[copies]]]) & (np.arange(reach) < size[copies, None])
    wrong = copies[differs.any(axis=1)]
    model[wrong] = wrong
    return model


def _cut(places: list[int], bodies: list[bytes], anchors: list[pa.Array], length: int) -> pa.RecordBatch:
    """The text around each anchor, as far as its strings reach.

    Where another document here has the same piece earlier, all its strings repeat: such a piece is
    sent without text, and to any task, so that a common passage doesn't pile up in the task of its anchor.
    """
    text = np.frombuffer(b"".join(bodies), np.uint8)
    h = _prefix_hashes(text)
    counts = [len(a) for a in anchors]
    start, lead, strings = (np.concatenate([a.field(c).to_numpy(zero_copy_only=False) for a in anchors]).astype(np.int64) for c in ("start", "lead", "strings"))
    begins = np.cumsum([0, *[len(b) for b in bodies[:-1]]])
    place, at, size = np.repeat(np.array(places, np.int64), counts), np.repeat(begins, counts) + start, strings + length - 1
    gram = at + lead
    anchor = (mix(h[gram + ANCHOR] - h[gram] * UP.upto(ANCHOR + 1)[ANCHOR]) >> np.uint64(1)).astype(np.int64)
    known = place > place[_models(text, h, at, size, anchor * 64 + lead, place)]
    anchor = np.where(known, (mix(anchor.astype(np.uint64) + place.astype(np.uint64)) >> np.uint64(1)).astype(np.int64), anchor)
    size = np.where(known, 0, size)
    offsets = np.concatenate([[0], np.cumsum(size)])
    letters = text[np.arange(offsets[-1]) + np.repeat(at - offsets[:-1], size)]
    piece = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)])
    columns = [pa.array(anchor), pa.array(place), pa.array(start), pa.array(lead.astype(np.int16)), pa.array(strings.astype(np.int16)), piece]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PIECES.split(", ")])


def _repeats(pieces: pa.Table, length: int) -> pa.RecordBatch:
    """Where strings in these pieces repeat ones of an earlier document; pieces come in order of anchors."""
    hash_, place, start, lead, strings = (pieces[c].to_numpy().astype(np.int64) for c in ("hash", "place", "start", "lead", "strings"))
    blob = pa.concat_arrays([c.cast(pa.large_binary()) for c in pieces["piece"].chunks])
    offsets = np.frombuffer(blob.buffers()[1], np.int64)[blob.offset : blob.offset + len(blob) + 1]
    text = np.frombuffer(blob.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    known = np.diff(offsets) == 0
    found = [(place[known], start[known], start[known] + strings[known] + length - 1)]
    if not known.all():
        rest = [c[~known] for c in (hash_, place, start, lead, strings, offsets[:-1] - offsets[0])]
        found.append(_repeats_in(text, *rest, length))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["place", "a", "b"])


def _repeats_in(
    text: np.ndarray, hash_: np.ndarray, place: np.ndarray, start: np.ndarray, lead: np.ndarray, strings: np.ndarray, at: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, begin and end of each repeated passage in these pieces."""
    size, h = strings + length - 1, _prefix_hashes(text)
    # Equal pieces stand or fall together: the one of the earliest document is looked at.
    model = _models(text, h, at, size, hash_ * 64 + lead, place)

    models = np.unique(model)
    _, back, several = np.unique(hash_[models], return_inverse=True, return_counts=True)
    models, back = models[several[back] > 1], back[several[back] > 1]
    owner = np.repeat(models, strings[models])
    shift = np.arange(len(owner)) - np.repeat(np.cumsum(strings[models]) - strings[models], strings[models])
    suffix = np.repeat(at[models], strings[models]) + shift
    group = np.repeat(back * 2 * length + lead[models], strings[models]) - shift
    repeated = np.zeros(len(owner), bool)
    # A string whose hash no other one here has needs no place in the order.
    likely = np.flatnonzero(_shared(mix(_string_hashes(h, suffix, length) + mix(group.astype(np.uint64)))))
    if len(likely):
        likely = likely[np.argsort(group[likely], kind="stable")]
        by_text = likely[sorted_suffixes(text, h, suffix[likely], group[likely], length)]
        differs = np.diff(group[by_text], prepend=-1) != 0
        near, windows = np.flatnonzero(~differs), np.lib.stride_tricks.sliding_window_view(text, length)
        differs[near] = (windows[suffix[by_text[near]]] != windows[suffix[by_text[near - 1]]]).any(axis=1)
        run = np.flatnonzero(differs)
        earliest = np.minimum.reduceat(place[owner[by_text]], run)
        repeated[by_text] = np.repeat(earliest, np.diff(run, append=len(by_text))) < place[owner[by_text]]

    whole = np.flatnonzero(place > place[model])
    edge = np.diff(np.concatenate([[0], repeated.view(np.int8), [0]]))
    starts = np.flatnonzero((edge[:-1] == 1) | (repeated & (shift == 0)))
    stops = np.flatnonzero((edge[1:] == -1) | (repeated & (shift == strings[owner] - 1)))
    same = np.flatnonzero((place == place[model]) & np.isin(model, owner[starts]))  # a document may have a piece twice
    by_model = np.argsort(owner[starts], kind="stable")
    lo = np.searchsorted(owner[starts][by_model], model[same], "left")
    hi = np.searchsorted(owner[starts][by_model], model[same], "right")
    piece = np.repeat(same, hi - lo)
    span = by_model[np.arange(len(piece)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo) + np.repeat(lo, hi - lo)]
    a = np.concatenate([start[whole], start[piece] + shift[starts[span]]])
    b = np.concatenate([start[whole] + size[whole], start[piece] + shift[stops[span]] + length])
    return np.concatenate([place[whole], place[piece]]), a, b


def _slices(length: int):
    """Anchors of whole texts; a very long text goes in slices that share all but the first byte of a string."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for place, text in zip(batch["place"].to_pylist(), batch["body"], strict=True):
                body = text.as_py()
                for a in range(0, len(body) - length + 1, SLICE):
                    held.append((place, a, body[a : a + SLICE + length - 1]))
                    size += len(held[-1][2])
                    if size >= SLICE:
                        yield _anchors(held, length)
                        held, size = [], 0
        if held:
            yield _anchors(held, length)

    return run


def _pieces(length: int):
    """Texts with the anchors they share, cut around these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list, list] = ([], [], [])
        size = 0
        for batch in batches:
            for row in zip(batch["place"], batch["body"], batch["anchors"], strict=True):
                for column, value in zip(held, (row[0].as_py(), row[1].as_py(), row[2].values), strict=True):
                    column.append(value)
                size += len(held[1][-1])
                if size >= SLICE:
                    yield _cut(*held, length)
                    held, size = ([], [], []), 0
        if held[0]:
            yield _cut(*held, length)

    return run


def _matches(length: int):
    """Repeated strings among pieces sorted by anchor; all pieces of an anchor are looked at together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            anchors = batch["hash"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            last = held[-1]["hash"][-1].as_py() if held else None
            if rows + cut >= TOGETHER and (cut or last != anchors[0]):
                yield _repeats(pa.Table.from_batches([*held, batch[:cut]]), length)
                held, rows, batch = [], 0, batch[cut:]
            held, rows = [*held, batch], rows + len(batch)
        if rows:
            yield _repeats(pa.Table.from_batches(held), length)

    return run


def _placed(documents: DataFrame, folder: str) -> DataFrame:
    """The documents with their order in ``place``: the id, if every row has one of its own."""
    ids = documents.groupBy("doc_id").count()
    if not ids.where("doc_id is null or count > 1").limit(1).count():
        return documents.withColumn("place", F.col("doc_id").cast("long"))
    ordered = documents.repartitionByRange(F.col("doc_id").asc_nulls_last(), "text").sortWithinPartitions(F.col("doc_id").asc_nulls_last(), "text")
    return written(ordered.withColumn("place", F.monotonically_increasing_id()), folder, "documents")


def repeated_spans(documents: DataFrame, length: int = 50) -> DataFrame:
    """Every document with the ``spans`` of its text that repeat an earlier document.

    A byte of the UTF-8 text repeats if it is covered by a string of ``length`` bytes that also starts
    in a document with a smaller ``doc_id``. ``spans`` (array of ``a``, ``b``: from byte ``a`` up to, without, ``b``)
    are the longest runs of such bytes in order; ``kept`` has the other bytes, which may cut a character in
    two. Both take the place of columns of the same name, and so does ``place``, the order of the documents.

    Documents without an id come last; of several with the same id, the one with the smaller text counts as
    earlier. A NULL text has no spans and nothing kept; a text shorter than ``length`` never repeats.
    """
    if not ANCHOR <= length <= 255 - ANCHOR:
        raise ValueError(f"length must be from {ANCHOR} to {255 - ANCHOR}")
    folder = new_folder(documents.sparkSession, "repeated-text")
    documents = _placed(documents.drop("place", "spans", "kept"), folder)
    body = F.col("text").cast("binary")
    texts = documents.select("place", body.alias("body"), F.octet_length("text").alias("size")).where(F.col("size") >= length)

    # A copy of a whole text repeats from end to end and needs no search.
    digests = texts.select("place", "size", F.sha2("body", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = written(digests.join(firsts, "digest").where("place > first").select("place", "size"), folder, "copies")
    texts = texts.join(copies.select("place"), "place", "left_anti")

    # An anchor asks once for all the documents next to it that have it too, so a common passage sends few rows.
    anchors = texts.select("place", "body").mapInArrow(_slices(length), ANCHORS)
    same = Window.partitionBy("hash", F.when(~F.col("asks"), F.col("place")), F.when(~F.col("asks"), F.col("start")))
    shared = anchors.select("*", F.min("place").over(same).alias("low"), F.max("place").over(same).alias("high")).where("known or low < high")
    listed = settled(shared.groupBy("place").agg(F.collect_list(F.struct("start", "lead", "strings")).alias("anchors")), folder, "anchors")
    pieces = texts.select("place", "body").join(listed, "place").mapInArrow(_pieces(length), PIECES)
    found = pieces.repartition("hash").sortWithinPartitions("hash").mapInArrow(_matches(length), REPEATS)

    before = Window.partitionBy("place").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    opens = F.coalesce(F.col("a") > F.max("b").over(before), F.lit(True)).cast("int")
    runs = found.withColumn("opens", opens).withColumn("run", F.sum("opens").over(Window.partitionBy("place").orderBy("a", "b")))
    runs = runs.groupBy("place", "run").agg(F.min("a").alias("a"), F.max("b").alias("b"))
    runs = runs.select("place", "a", "b").unionByName(copies.select("place", F.lit(0).cast("long").alias("a"), F.col("size").cast("long").alias("b")))
    spans = settled(runs.groupBy("place").agg(F.array_sort(F.collect_list(F.struct("a", "b"))).alias("spans")), folder, "spans")

    stops = F.concat(F.transform("spans", lambda s: s["a"]), F.array(F.octet_length("text").cast("long")))
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform("spans", lambda s: s["b"]))
    rest = F.zip_with(starts, stops, lambda a, b: F.hex(F.substring(body, (a + 1).cast("int"), (b - a).cast("int"))))
    kept = F.when(F.col("spans").isNull(), body).otherwise(F.unhex(F.array_join(rest, "")))
    none = F.array().cast("array<struct<a:long,b:long>>")
    return documents.join(spans, "place", "left").select(*documents.columns, F.coalesce("spans", none).alias("spans"), kept.alias("kept"))
