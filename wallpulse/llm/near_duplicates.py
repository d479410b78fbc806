"""Near-duplicate groups by a multi-index Hamming join of b-bit minwise signatures.

1. Every text gets the least hash of its shingles under 49 hash functions, cut to 16
   bits each. Two texts differ in one of these symbols as often as their sets differ.
2. The signature is split into 7 chunks of 7 symbols. Texts whose signatures differ in at
   most 13 symbols have, by the pigeonhole principle, a chunk with at most one difference.
   So each chunk is indexed 7 times, with one symbol left out each time: the texts that
   agree on such a key are found whichever symbol differs. Pairs that differ more are
   found nearly always too; at a similarity of 0.85 two texts in ten thousand are missed.
3. Texts with a key in common hang together in a cluster. Within it, all pairs are compared
   on their full shingle sets. A cluster is cut into blocks and each pair of blocks goes to
   one task, so no task holds a whole cluster and no table holds its pairs; a task
   returns a spanning forest of the links that it has confirmed.
4. The groups are the connected components of the confirmed links.

Texts with equal shingle sets are one node throughout, however many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .shingles import BASE, mix, shingle_sets, text_groups
from .storage import new_folder, written

CHUNKS, SYMBOLS = 7, 7
SEEDS = mix(np.arange(1, CHUNKS * SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)
PLACES = mix(np.arange(101, 101 + SYMBOLS, dtype=np.uint64)) | np.uint64(1)
TAGS = mix(np.arange(1001, 1001 + CHUNKS * SYMBOLS, dtype=np.uint64)).reshape(CHUNKS, SYMBOLS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The 16-bit symbols of a set of hashes, one row for each chunk."""
    least = np.full(len(SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        least = np.minimum(least, (SEEDS[:, None] * shingles[None, at : at + 2048]).min(axis=1))
    return (mix(least) & np.uint64(0xFFFF)).reshape(CHUNKS, SYMBOLS)


def index_keys(symbols: np.ndarray) -> np.ndarray:
    """A key for each chunk and each of its symbols left out."""
    terms = (symbols + np.uint64(1)) * PLACES
    return mix(terms.sum(axis=1, keepdims=True, dtype=np.uint64) - terms + TAGS).ravel()


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, counts, keys = [], [], []
        for texts in text_groups(batch.column("text")):
            for s in shingle_sets(texts, words):
                counts.append(len(s))
                nodes.append(int((mix(s + BASE).sum(dtype=np.uint64) + np.uint64(len(s))).astype(np.int64)))
                keys.append(index_keys(signature(s)).view(np.int64) if len(s) else np.empty(0, np.int64))
        flat = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum([len(k) for k in keys])]), pa.int32()),
            pa.array(np.concatenate([np.empty(0, np.int64), *keys])),
        )
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("row_key"), pa.array(nodes, pa.int64()), pa.array(counts, pa.int64()), flat],
            ["id", "row_key", "node", "n_shingles", "keys"],
        )


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have 100 * intersection >= percent * union, as a square matrix."""
    size = np.array([len(s) for s in sets])
    _, at, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen > 1
    column = np.cumsum(shared) - 1
    row = np.repeat(np.arange(len(sets)), size)[shared[at]]
    column = column[at][shared[at]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        common += part @ part.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (size[:, None] + size[None, :] - common)


def forest(nodes: np.ndarray, links: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect what the links connect, at most one for each node."""
    edges, open_ = [], np.ones(len(nodes), bool)
    for root in range(len(nodes)):
        if not open_[root]:
            continue
        open_[root], reached = False, [root]
        while reached:
            new = np.flatnonzero(links[reached.pop()] & open_)
            open_[new] = False
            reached.extend(new.tolist())
            edges.extend((int(nodes[root]), int(nodes[k])) for k in new)
    return edges


def confirmed(block: pa.Table, words: int, percent: int) -> pa.Table:
    sets = [s for texts in text_groups(block.column("text").combine_chunks()) for s in shingle_sets(texts, words)]
    edges = forest(block.column("node").to_numpy(), linked(sets, percent))
    return pa.table({"a": pa.array([a for a, _ in edges], pa.int64()), "b": pa.array([b for _, b in edges], pa.int64())})


def _groups(
    docs: DataFrame, folder: str, words: int, percent: int, id_col: str, text_col: str, block: int = 64
) -> tuple[DataFrame, DataFrame]:
    """The sketch of every row, and for each node the row that its group keeps: ``least_id`` and ``keeper``."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).withColumn(
        "row_key", F.xxhash64("id", "text")
    )
    sketches = written(
        rows.mapInArrow(
            partial(_sketch, words=words), "id long, row_key long, node long, n_shingles long, keys array<long>"
        ),
        folder,
        "sketches",
    )
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row_key"))
    nodes = written(
        sketches.where("n_shingles > 0")
        .groupBy("node")
        .agg(first.alias("own"), F.first("keys").alias("keys"))
        .select("node", "own", "own.row_key", "keys"),
        folder,
        "nodes",
    )
    indexed = nodes.select("node", F.explode("keys").alias("key"))
    shared = indexed.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("greatest")).where("least < greatest")
    near = indexed.join(shared, "key").where("node > least").select("node", "least").distinct()
    hung = components(near, folder, "clusters")
    clusters = hung.unionByName(hung.select(F.col("component").alias("node"), "component").distinct())
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    members = (
        clusters.join(blocks, "component")
        .join(nodes.select("node", "row_key"), "node")
        .withColumn("part", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    )
    texts = rows.select("row_key", "text").join(members, "row_key")
    dealt = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "node", "text"
    )

    def confirm(block: pa.Table) -> pa.Table:
        return confirmed(block, words, percent)

    links = dealt.groupBy("component", "i", "j").applyInArrow(confirm, "a long, b long")
    groups = components(links, folder, "groups")
    grouped = nodes.select("node", "own").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    # Written first, so that a group or text with very many rows can be split in the joins.
    least = written(grouped.groupBy("group").agg(F.min("own").alias("least")), folder, "least")
    labels = grouped.join(least, "group").select("node", F.col("least.id").alias("least_id"), F.col("least.row_key").alias("keeper"))
    return sketches, written(labels, folder, "labels")


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text", block: int = 64
) -> DataFrame:
    """Per row of ``docs``: id, n_shingles, component_id and kept.

    Two texts are linked if their sets of shingles of ``words`` words (ASCII letters in
    lower case) have a Jaccard similarity of ``percent`` % or more. component_id is the least
    id that a row reaches over links, itself included, and kept marks the row that has it
    as its own id. Shorter texts are one shingle; a text without words, or NULL, has no
    shingles, is linked with nothing and kept. A NULL id counts as greater than any other. If several
    texts of a group have its least id, or all have NULL, one of them is kept; its exact repetitions are too.
    """
    sketches, labels = _groups(docs, new_folder(docs.sparkSession, "near-duplicates"), words, percent, id_col, text_col, block)
    linked_up = F.col("n_shingles") > 0
    return sketches.select("id", "row_key", "n_shingles", "node").join(labels, "node", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(linked_up, F.col("least_id")).otherwise(F.col("id")).alias("component_id"),
        (~linked_up | (F.col("row_key") == F.col("keeper"))).alias("kept"),
    )


def deduplicated(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each near-duplicate group, with its own columns; of exactly repeated rows one stays.

    Rows are told apart by id and text together, so a copy never takes another text with it that has
    the same id, or none. A group keeps a row with a NULL id only if it has no other.
    The lists of rows to drop are written first, so that Spark knows their size when it joins them.
    """
    folder = new_folder(docs.sparkSession, "deduplicated")
    sketches, labels = _groups(docs, folder, words, percent, id_col, text_col)
    copies = sketches.select("row_key", "node").join(labels, "node").where("row_key <> keeper").select(F.col("row_key").alias("gone"))
    copies = written(copies.distinct(), folder, "copies")
    repeated = written(sketches.groupBy(F.col("row_key").alias("again")).count().where("count > 1").select("again"), folder, "repeated")
    row_key = F.xxhash64(docs[id_col].cast("long"), docs[text_col].cast("string"))
    left = docs.join(copies, row_key == copies["gone"], "left_anti")
    same = row_key == repeated["again"]
    return left.join(repeated, same, "left_anti").unionByName(
        left.join(repeated, same, "left_semi").dropDuplicates([id_col, text_col])
    )
