"""Whitening of embeddings by distributed block matrices.

Vectors are put on a grid of whole steps, so that sums over them are exact. The distinct
ones are centred and cut into blocks of a matrix; the transposed matrix times the matrix
gives their scatter, whose eigenvectors are found on one machine, for it is only as wide as
a vector. The blocks times the whitening matrix then project every vector.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from .storage import new_folder, written

#: Entries of a matrix block: 256 kB, as the JVM's collector is slow with many larger objects.
BLOCK_ENTRIES = 32_768
RESULT = "x array<long>, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"


def _grid(vector: Column, steps: int) -> Column:
    """The vector in whole steps, or NULL if it or an entry is NULL or not finite."""
    entries = vector.cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(entries, lambda c: F.floor(c * steps).cast("long")))


def _indexed(vectors: DataFrame, folder: str) -> DataFrame:
    """The vectors with a gapless ``at`` from 0, counted up task by task."""
    place = F.monotonically_increasing_id()
    placed = written(vectors.withColumn("place", place), folder, "vectors")
    task, inside = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = sorted(placed.groupBy(task.alias("task")).count().collect())  # a row per task
    starts = np.cumsum([0, *[s["count"] for s in sizes]]).tolist()
    firsts = placed.sparkSession.createDataFrame(
        [(s["task"], a) for s, a in zip(sizes, starts, strict=False)], "task long, first long"
    )
    return placed.withColumn("task", task).join(F.broadcast(firsts), "task").select("x", (F.col("first") + inside).alias("at"))


def _centred(fit: DataFrame, means: list[float], height: int, folder: str) -> RDD:
    """The vectors less their means, as numbered matrix blocks of ``height`` rows."""
    width = len(means)

    def block(rows: pa.Table) -> pa.Table:
        x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, width)[np.argsort(rows["at"].to_numpy())]
        return pa.table({"block": rows["block"][:1], "entries": [(x - means).tobytes()]})

    def matrix(row: Row) -> tuple[int, DenseMatrix]:
        entries = np.frombuffer(row.entries)
        return row.block, DenseMatrix(len(entries) // width, width, entries, isTransposed=True)

    blocks = fit.withColumn("block", F.floor(F.col("at") / height)).groupBy("block").applyInArrow(block, "block long, entries binary")
    return written(blocks, folder, "blocks").rdd.map(matrix)


def _scatter(blocks: RDD, height: int, width: int, n: int) -> np.ndarray:
    """The transposed matrix times the matrix.

    A product has one task per block of its result, and this one has a single block. The row
    blocks are therefore dealt over the columns of a wider matrix: its product has their
    partial sums on the diagonal, each made by a task of its own.
    """
    lanes = blocks.getNumPartitions()
    wide = BlockMatrix(blocks.map(lambda b: ((b[0], b[0] % lanes), b[1])), height, width, n, lanes * width)
    wide.persist(StorageLevel.MEMORY_AND_DISK)
    parts = wide.transpose().multiply(wide).blocks
    return parts.map(lambda b: b[1].toArray()).treeReduce(np.add)


def _components(scatter: np.ndarray, n: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of the covariance, greatest first, and unit eigenvectors as columns.

    An eigenvector's sign is chosen so that its greatest entry is positive.
    """
    values, vectors = np.linalg.eigh(scatter / n)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    return values, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), range(vectors.shape[1])])


def whiten(embeddings: DataFrame, vector: str, components: int = 4, steps: int = 256) -> DataFrame:
    """Every usable row with its vector's projections on the greatest directions of variance, scaled to unit variance.

    Adds ``x``, the vector in steps of 1/``steps``; ``n``, the number of distinct ``x``, which
    alone count for means and variances; ``deviation``, the sum over all dimensions of
    (n * x - their sum)², exact; ``whitened`` and ``explained`` with an entry per component, the
    latter its share of all variance; and ``identity_error``, how far the covariance of
    ``whitened`` is from the identity. These take the place of columns of the same name.

    Rows without a vector, or with a NULL, infinite or undefined entry, are left out, and so are
    those whose vector is not as long as the longest. Repeated rows each get their projection. Without
    variance along a component, its entry in ``whitened`` is NULL. An empty table gives an empty one.
    """
    spark, folder = embeddings.sparkSession, new_folder(embeddings.sparkSession, "whitening")
    added = [c.split()[0] for c in RESULT.split(", ")]
    rows = embeddings.withColumn("x", _grid(F.col(vector), steps)).where("size(x) > 0")
    kept = [c for c in embeddings.columns if c not in added]
    width = rows.agg(F.max(F.size("x"))).first()[0]
    if width is None:
        return spark.createDataFrame([], rows.select(*kept).schema).join(spark.createDataFrame([], RESULT))
    rows = rows.where(F.size("x") == width).select(*kept, "x")

    fit = _indexed(rows.select("x").distinct(), folder)
    n, *sums = fit.agg(F.count("*"), *[F.sum(F.get("x", F.lit(i))) for i in range(width)]).first()
    height = max(1, BLOCK_ENTRIES // width)
    blocks = _centred(fit, [s / n for s in sums], height, folder)

    scatter = _scatter(blocks, height, width, n)
    values, vectors = _components(scatter, n, components)
    varied = values > 1e-12 * max(values[0], 1e-300)
    whitening = np.where(varied, vectors / np.sqrt(np.where(varied, values, 1)), 0)
    right = spark.sparkContext.parallelize([((0, 0), DenseMatrix(*whitening.shape, whitening.ravel(order="F")))], 1)
    matrix = BlockMatrix(blocks.map(lambda b: ((b[0], 0), b[1])), height, width, n, width)
    matrix.persist(StorageLevel.MEMORY_AND_DISK)
    projected = matrix.multiply(BlockMatrix(right, width, whitening.shape[1])).blocks.flatMap(
        lambda b: ((b[0][0] * height + k, row) for k, row in enumerate(b[1].toArray().tolist()))
    )
    entries = [F.when(F.lit(bool(v)), F.get("p", F.lit(k))) for k, v in enumerate(varied)]
    found = written(
        spark.createDataFrame(projected, "at long, p array<double>").join(fit, "at").select("x", F.array(*entries).alias("whitened")),
        folder, "projected",
    )

    live = [F.get("whitened", F.lit(k)) for k, v in enumerate(varied) if v]
    pairs = [F.abs(F.covar_pop(a, b) - float(i == j)) for i, a in enumerate(live) for j, b in enumerate(live) if i <= j]
    error = max(found.agg(*pairs).first()) if pairs else None
    total = float(np.trace(scatter)) / n
    explained = F.array(*[F.lit(float(e) / total if total else None).cast("double") for e in values])
    whole = lambda number: F.lit(Decimal(number)).cast("decimal(38,0)")
    squares = F.aggregate("x", F.lit(0).cast("long"), lambda s, x: s + x * x)
    crossed = F.aggregate(F.zip_with("x", F.array(*[F.lit(s).cast("long") for s in sums]), lambda x, s: x * s), F.lit(0).cast("long"), lambda s, x: s + x)
    deviation = whole(n * n) * squares - whole(2 * n) * crossed + whole(sum(s * s for s in sums))
    return rows.join(found, "x").select(
        *kept, "x", F.lit(n).cast("long").alias("n"), deviation.cast("decimal(38,0)").alias("deviation"),
        "whitened", explained.alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )
