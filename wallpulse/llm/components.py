"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import written


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours move to the least node around it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = _least(both).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours move to the least of them."""
    joined = edges.join(_least(edges), "u")
    moved = joined.select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
    return moved.select(F.col("e.u").alias("u"), F.col("e.m").alias("v")).where("u > v").distinct()


def components(edges: DataFrame, folder: str, name: str) -> DataFrame:
    """``node`` and ``component`` (the least node it reaches) of each node but the least ones.

    ``edges`` has two long columns. Both steps keep every component connected and shorten
    its paths, until each node hangs on its component's least node; the number of rounds
    grows with the logarithm of the graph. Each round's edges are written to ``folder``,
    so a lost executor costs one round, and only a count and a checksum reach the driver.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    seen, turn = None, 0
    while True:
        edges = written(edges if turn == 0 else _hang_smaller(_hang_larger(edges)), folder, f"{name}-{turn}")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen, turn = state, turn + 1
