"""Columns computed once per row, however often later steps refer to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, evaluated once per row.

    Catalyst substitutes a projected expression into every filter and
    projection that refers to it when it pushes a filter down or merges
    projections; for costly expressions (JSON parsing, regular expressions,
    date parsing) that multiplies the work per row.  Evaluating them inside
    a one-element generator keeps them in one place: filters on the new
    columns stay above it.
    """
    packed = F.explode(F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))).alias("_computed")
    return df.select("*", packed).select(*df.columns, *[F.col(f"_computed.{name}").alias(name) for name in columns])
