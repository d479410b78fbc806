"""Toxicity by two class-conditional Kneser-Ney models over characters.

One model is counted from texts labelled toxic, one from ordinary ones. Both predict each
byte from the three before it, backing off to two and at last to one. Backoff counts are not
occurrences but the number of different bytes before an expression, so one that is frequent in a
single fixed phrase gets little weight elsewhere; the last step shares them between both classes. So an expression too rare to tell the classes apart gets
the same probability from both, and only what one class really uses more often moves the
score. A text's evidence is its log-likelihood ratio per byte, turned into a
probability by a logistic curve fitted on labelled texts that the models have not counted.

Counts come from all labelled texts and meet in tables of fixed size, addressed by hash:
about 20 MB reach the driver and every task, however large the collection is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shingles import BASE, LOWER, text_groups
from .storage import new_folder, written

ORDERS = (4, 3, 2)
BITS = 18
DISCOUNT = 0.75
#: Counts that a context lends from the next shorter one on top of what discounting frees.
PRIOR = 5
PAD = b"\0" * max(ORDERS)
BINS, RANGE = 2000, 2.0


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the joined texts, it and the bytes before it as one number; and where texts begin."""
    data = LOWER[np.frombuffer(PAD + b"".join(t + PAD for t in texts), np.uint8)]
    packed = data.copy()
    for k in range(1, max(ORDERS)):
        packed[k:] |= data[:-k] << np.uint64(8 * k)
    starts = len(PAD) + np.concatenate([[0], np.cumsum([len(t) + len(PAD) for t in texts])])
    return packed, starts


def _buckets(packed: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Table addresses of the last ``order`` bytes, and of all but the very last of them."""
    gram = packed & np.uint64((1 << 8 * order) - 1)
    context = gram >> np.uint64(8)
    shift = np.uint64(64 - BITS)
    return ((gram + np.uint64(1)) * BASE) >> shift, ((context + np.uint64(1)) * BASE) >> shift


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        at = 0
        for texts in text_groups(batch.column("text"), 8_000_000):
            packed, starts = _grams(texts)
            real = np.zeros(len(packed), bool)
            for a, t in zip(starts, texts, strict=False):
                real[a : a + len(t)] = True
            label = np.repeat(toxic[at : at + len(texts)], np.diff(starts))
            label = np.concatenate([np.zeros(len(PAD), label.dtype), label])[real]
            packed, at = packed[real], at + len(texts)
            gram, place = np.unique(packed & np.uint64((1 << 8 * ORDERS[0]) - 1), return_inverse=True)
            n1 = np.bincount(place, label, len(gram)).astype(np.int64)
            n0 = np.bincount(place, minlength=len(gram)) - n1
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (gram, n0, n1)], ["gram", "n0", "n1"])


def _addressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grams with their table address and that of their context."""
    for batch in batches:
        order, gram = (batch.column(c).to_numpy() for c in ("order", "gram"))
        to, context = np.zeros((2, len(gram)), np.int64)
        for o in ORDERS:
            here = order == o
            to[here], context[here] = _buckets(gram[here].astype(np.uint64), o)
        yield pa.RecordBatch.from_arrays([batch.column("order"), pa.array(to), pa.array(context), batch.column("n0"), batch.column("n1")], ["order", "bucket", "context", "n0", "n1"])


def count_grams(labelled: DataFrame) -> DataFrame:
    """Per order and gram, counts in ordinary (n0) and toxic texts (n1).

    The longest grams count occurrences, shorter ones the different bytes before them. The shortest
    belong to both classes, so n0 has their bytes before them in any text, and n1 is 0.
    """
    level = labelled.mapInArrow(_count, "gram long, n0 long, n1 long").groupBy("gram").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    level = written(level, new_folder(labelled.sparkSession, "toxicity"), "grams")
    levels = level.select(F.lit(ORDERS[0]).cast("long").alias("order"), "*")
    for order in ORDERS[1:]:
        kinds = [F.count("*"), F.lit(0).cast("long")] if order == ORDERS[-1] else [F.count_if(F.col(c) > 0) for c in ("n0", "n1")]
        level = level.groupBy(F.col("gram").bitwiseAND((1 << 8 * order) - 1).alias("gram")).agg(*[k.alias(c) for k, c in zip(kinds, ("n0", "n1"), strict=True)])
        levels = levels.unionByName(level.select(F.lit(order).cast("long").alias("order"), "*"))
    return levels


def count_models(labelled: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per order, for each address and class: discounted counts, context counts and backoff weights."""
    grams = count_grams(labelled).mapInArrow(_addressed, "order long, bucket long, context long, n0 long, n1 long")
    used = lambda c: F.sum((F.col(c) > 0).cast("long"))
    sides = F.explode(
        F.array(F.struct(F.lit(False).alias("is_context"), F.col("bucket").alias("at")), F.struct(F.lit(True).alias("is_context"), F.col("context").alias("at")))
    )
    rows = (
        grams.select("order", sides.alias("side"), "n0", "n1")
        .groupBy("order", "side.is_context", "side.at")
        .agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), used("n0").alias("k0"), used("n1").alias("k1"))
        .toArrow()
    )
    order, is_context, at = (rows.column(c).to_numpy() for c in ("order", "is_context", "at"))
    n, kinds = (np.stack([rows.column(f"{c}{i}").to_numpy() for i in (0, 1)], 1).astype(float) for c in "nk")
    tables = {}
    for o in ORDERS:
        seen, followed, followers = (np.zeros((1 << BITS, 2)) for _ in range(3))
        here = order == o
        seen[at[here & ~is_context]] = n[here & ~is_context]
        followed[at[here & is_context]] = n[here & is_context]
        followers[at[here & is_context]] = kinds[here & is_context]
        if o == ORDERS[-1]:
            seen, followed, followers = (np.repeat(x.sum(1, keepdims=True), 2, 1) for x in (seen, followed, followers))
        total = followed + PRIOR
        backoff = (DISCOUNT * followers + PRIOR) / total
        tables[o] = tuple(x.astype(np.float32) for x in (np.maximum(seen - DISCOUNT, 0), 1 / total, backoff))
    return tables


def evidence(texts: list[bytes], tables: dict) -> np.ndarray:
    """Per text, the mean log-likelihood ratio of toxic to ordinary per byte; 0 for an empty text."""
    packed, starts = _grams(texts)
    chance = np.full((len(packed), 2), 1 / 256, np.float32)
    for order in reversed(ORDERS):
        discounted, per_context, backoff = tables[order]
        gram, context = _buckets(packed, order)
        chance = np.minimum(discounted[gram] * per_context[context] + backoff[context] * chance, 1)
    ratio = np.concatenate([[0.0], np.cumsum(np.log(chance[:, 1]) - np.log(chance[:, 0]), dtype=float)])
    lengths = np.array([len(t) for t in texts])
    return (ratio[starts[:-1] + lengths] - ratio[starts[:-1]]) / np.maximum(lengths, 1)


def _score(batches: Iterator[pa.RecordBatch], model: object) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [evidence(texts, model.value) for texts in text_groups(batch.column("text"), 500_000)]
        kept = [batch.column(c) for c in batch.schema.names if c != "text"]
        names = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(np.concatenate([np.empty(0), *found]))], [*names, "evidence"])


def logistic(x: np.ndarray, n0: np.ndarray, n1: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through counts of both classes at x, by Newton's method."""
    scale = max(float(np.average(np.abs(x), weights=n0 + n1)), 1e-9) if len(x) else 1.0
    x, w = x / scale, np.zeros(2)
    if not n0.sum() or not n1.sum():
        return 0.0, -3.0 if n0.sum() >= n1.sum() else 3.0
    f = np.stack([x, np.ones_like(x)], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(f @ w, -30, 30)))
        slope = f.T @ (n1 - (n0 + n1) * p) - 0.01 * w
        w = w + np.clip(np.linalg.solve((f * ((n0 + n1) * p * (1 - p))[:, None]).T @ f + 0.01 * np.eye(2), slope), -2, 2)
    return float(w[0] / scale), float(w[1])


def score_toxicity(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """Per row of ``docs``: id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on).

    Labels are used only where the checksum of the id, modulo 4, is not 2; rows where it is are held
    out. Remainders 0 and 1 are counted by the models, remainder 3 fits the curve. Rows without a label,
    or with NULL in id or label, are scored but teach nothing. NULL and empty texts have no evidence and
    get the curve's value there. Without labels of both classes every text gets the same low score.
    """
    spark = docs.sparkSession
    fold = F.crc32(F.col("id").cast("string")) % 4
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("toxic")).where("toxic IN (0, 1)").distinct()
    # Always joined by shuffle, so that a larger collection costs in proportion to a smaller one.
    marked = marked.hint("merge")
    known = rows.where(fold.isin(0, 1)).join(marked.where(fold.isin(0, 1)), "id").select("text", "toxic")
    model = spark.sparkContext.broadcast(count_models(known))
    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.mapInArrow(partial(_score, model=model), f"id {kind}, evidence double")
    fitting = rows.where(fold == 3).join(marked.where(fold == 3), "id").select("toxic", "text")
    bins = (
        fitting.mapInArrow(partial(_score, model=model), "toxic long, evidence double")
        .groupBy(F.round(F.col("evidence") * BINS / RANGE).alias("bin"))
        .agg(F.sum(1 - F.col("toxic")).alias("n0"), F.sum("toxic").alias("n1"))
        .toArrow()
    )
    slope, offset = logistic(*(bins.column(c).to_numpy().astype(float) * f for c, f in (("bin", RANGE / BINS), ("n0", 1), ("n1", 1))))
    score = 1 / (1 + F.exp(-(F.col("evidence") * slope + offset)))
    return scored.select(
        F.col("id").alias(id_col), F.coalesce(fold == 2, F.lit(False)).alias("held_out"), score.alias("score"),
        (score >= threshold).cast("int").alias("predicted"), "evidence",
    )
