"""Spelling variants: words one letter apart, and the common form each rare one stands for.

Two words that differ by one inserted, deleted or replaced letter agree in their first half or
in their second one, so each word looks for others only among those that share a half. There,
a bit per word says for every position and letter which words have it. Reading a word letter
by letter, a few operations on these bits follow all other words at once: those without any
error so far, and those with one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import new_folder, written

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words compared in one go, and words with the same half that one task compares with all the others of that half.
TOGETHER, SHARE = 2048, 16384

FOUND = "id long, n_near long, best struct<n:long,word:string>"


def words_of(documents: DataFrame) -> DataFrame:
    """A row for each word of each text: a run of Latin letters, A to Z in lower case.

    Keeps the other columns but ``word``. A NULL or empty text has no words.
    """
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    kept = [c for c in documents.columns if c not in ("text", "word")]
    return documents.select(*kept, F.explode(runs).alias("word"))


def _halves(words: DataFrame, least: int) -> DataFrame:
    """A row per word and half under which others look for it.

    ``size`` is the length of the shorter word of a pair: a word's own length, and one less,
    for pairs in which it is the longer one.
    """
    sizes = F.filter(F.array(F.length("word"), F.length("word") - 1), lambda s: s >= least)
    sized = words.select("id", "word", "n", F.explode(sizes).alias("size"))
    first, last = F.floor(F.col("size") / 2).cast("int"), F.ceil(F.col("size") / 2).cast("int")
    halves = F.array(
        F.struct(F.lit(False).alias("ends"), F.substring("word", F.lit(1), first).alias("half")),
        F.struct(F.lit(True).alias("ends"), F.expr("right(word, cast(ceil(size / 2) as int))").alias("half")),
    )
    return sized.select("id", "word", "n", "size", F.explode(halves).alias("h")).select("id", "word", "n", "size", "h.*")


def _shared_out(rows: DataFrame, share: int) -> DataFrame:
    """Very common halves in several parts: each looks up its share of the words among all of them."""
    key = ["size", "ends", "half"]
    large = rows.groupBy(*key).count().where(F.col("count") > share).select(*key, F.ceil(F.col("count") / share).alias("parts"))
    rows = rows.join(large, key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    asks = F.pmod(F.xxhash64("word"), "parts") == F.col("part")
    return rows.select("id", "word", "n", *key, "part", asks.alias("asks"))


def _letters(words: list[str], width: int) -> np.ndarray:
    """A row of code points per word, 0 beyond its end."""
    text = "".join(w.ljust(width, "\0") for w in words)
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(words), width)


def _one_apart(asking: np.ndarray, others: np.ndarray, size: int, longer: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asking, other) one letter apart; ``longer`` if the others have a letter more."""
    known, codes = np.unique(np.concatenate([asking.ravel(), others.ravel()]), return_inverse=True)
    asking, others = codes[: asking.size].reshape(asking.shape), codes[asking.size :].reshape(others.shape)
    n = len(others)
    bits = np.zeros((size + longer, len(known), -(-n // 64) * 64), np.bool_)
    for position in range(size + longer):
        bits[position, others[:, position], np.arange(n)] = True
    bits = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)
    clean = np.full((len(asking), bits.shape[2]), ~np.uint64(0))
    erring = np.zeros_like(clean)
    for position in range(size):
        here = bits[position][asking[:, position]]
        if longer:  # the word without a letter of the other one: read on one place behind
            erring = (erring | clean) & bits[position + 1][asking[:, position]]
        else:
            erring = (erring & here) | (clean & ~here)
        clean &= here
    if longer:
        erring |= clean
    row, block = np.nonzero(erring)
    hits = np.unpackbits(erring[row, block].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    k, bit = np.nonzero(hits)
    found = block[k] * 64 + bit
    inside = found < n
    return row[k][inside], found[inside]


def _pairs(letters: np.ndarray, group: np.ndarray, asks: np.ndarray, length: np.ndarray, size: int, ends: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each pair of words one letter apart that this half is to find, from both sides."""
    for longer in (False, True):
        asking, others = np.flatnonzero(asks & (length == size)), np.flatnonzero(length == size + longer)
        for i in range(0, len(asking), TOGETHER):
            for j in range(0, len(others), TOGETHER):
                some, all_ = asking[i : i + TOGETHER], others[j : j + TOGETHER]
                a, b = _one_apart(letters[some, :size], letters[all_, : size + longer], size, longer)
                a, b = some[a], all_[b]
                right = group[a] == group[b]
                if ends:  # pairs with the same first half are found there
                    right &= (letters[a, : size // 2] != letters[b, : size // 2]).any(axis=1)
                yield a[right], b[right]
                if longer:
                    yield b[right], a[right]


def _best(rows: dict[str, list], size: int, ends: bool) -> pa.RecordBatch:
    """For each word with a near one: how many there are, and the most frequent one."""
    words, n = rows["word"], np.array(rows["n"], np.int64)
    length = np.array([len(w) for w in words])
    group = np.unique([f"{p} {h}" for p, h in zip(rows["part"], rows["half"], strict=True)], return_inverse=True)[1]
    pairs = list(_pairs(_letters(words, size + 1), group, np.array(rows["asks"]), length, size, ends))
    a, b = (np.concatenate(side) for side in zip(*pairs, strict=True)) if pairs else (np.zeros(0, np.int64),) * 2
    rank = np.empty(len(words), np.int64)
    rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((rank[b], -n[b], a))
    word, first, count = np.unique(a[order], return_index=True, return_counts=True)
    best = b[order][first]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.array(rows["id"], np.int64)[word]), pa.array(count.astype(np.int64)),
            pa.StructArray.from_arrays([pa.array(n[best]), pa.array([words[k] for k in best], pa.string())], ["n", "word"]),
        ],
        ["id", "n_near", "best"],
    )


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words sorted by half: small groups of the same kind are compared together, large ones each alone."""
    names = ["id", "word", "n", "half", "part", "asks"]
    held: dict[str, list] = {c: [] for c in names}
    kind = last = None
    for batch in batches:
        columns = batch.to_pydict()
        keys = list(zip(columns["size"], columns["ends"], columns["half"], columns["part"], strict=True))
        start = 0
        for k, key in enumerate([*keys, None]):
            if key == last and key is not None:
                continue
            for c in names:
                held[c] += columns[c][start:k]
            start = k
            if key is None:
                break
            if held["id"] and (key[:2] != kind or len(held["id"]) >= TOGETHER):
                yield _best(held, *kind)
                held = {c: [] for c in names}
            kind, last = key[:2], key
    if held["id"]:
        yield _best(held, *kind)


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root``: where the forms lead from word to word.

    Each step goes twice as far as the one before. A form is far more frequent than its word, so
    there are no circles, and few steps even among very many words.
    """
    roots, turn = written(forms.select("word", F.col("form").alias("root")), folder, "roots-0"), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left")
        if not moved.where("next is not null").limit(1).count():
            return roots
        turn += 1
        roots = written(moved.select("word", F.coalesce("next", "root").alias("root")), folder, f"roots-{turn}")


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2, share: int = SHARE) -> DataFrame:
    """A row per distinct word with the words one letter apart from it.

    ``words`` has a row for each occurrence in its column ``word``; other columns play no part.
    Words of fewer letters or occurrences, and NULL, are left out. ``n`` is the number of occurrences,
    ``n_near`` the number of words one letter apart. ``form`` is the most frequent of these (of equal
    ones the first in code-point order), if it has at least ``times`` (2 or more) the word's occurrences, ``form_n``
    its number, and ``root`` the word that the forms lead to, or the word itself.
    """
    if times < 2:
        raise ValueError("times must be 2 or more, or forms could lead in circles")
    folder = new_folder(words.sparkSession, "spelling")
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    known = written(counted.withColumn("id", F.monotonically_increasing_id()), folder, "words")
    key = ["size", "ends", "half", "part"]
    dealt = _shared_out(_halves(known, least_length), share).repartition(*key).sortWithinPartitions(*key)
    near = dealt.mapInArrow(_search, FOUND).groupBy("id").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("best.n")).alias("n"), "best.word")).alias("best")
    )
    is_form = -F.col("best.n") >= times * F.col("n")
    found = written(
        known.join(near, "id", "left").select(
            "word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.n")).alias("form_n"),
        ),
        folder, "near",
    )
    roots = _roots(found.where("form is not null"), folder)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
