"""Counts and second-level aggregates.

Every aggregate here is a hash aggregate with a partial (map-side) step, so a
hot key -- one wall can carry a tenth or a third of all events -- is reduced
inside each input task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallpulse.functions.columns import int_div
from wallpulse.operators.windows import tumble, window_bounds


def count_non_null(df: DataFrame, by: Sequence[str], expr: Column, name: str = "count") -> DataFrame:
    """``COUNT(expr)``: counts rows where ``expr`` is not NULL, so false counts too."""
    return df.groupBy(*by).agg(F.count(expr).alias(name))


def count_by_instant(df: DataFrame, by: Sequence[str], name: str = "count", time_col: str = "event_time") -> DataFrame:
    """Rows per group and exact event instant.

    A tumbling window around the instant is implied by the instant itself, so
    grouping by the instant alone gives the same groups with one column less.
    """
    return df.groupBy(*by, time_col).agg(F.count(F.lit(1)).alias(name))


def count_by_window(
    df: DataFrame, by: Sequence[str], size: str, name: str = "count", time_col: str = "event_time"
) -> DataFrame:
    """Rows per group and tumbling window, with ``window_start`` and ``window_end``."""
    agg = df.groupBy(*by, tumble(time_col, size).alias("window")).agg(F.count(F.lit(1)).alias(name))
    return window_bounds(agg)


def type_counts(types: Mapping[str, str], type_col: str = "event_type") -> list[Column]:
    """One ``count_if`` per output column: ``{"clicks": "product-click", ...}``."""
    return [F.count_if(F.col(type_col) == t).alias(name) for name, t in types.items()]


def count_types_by_window(df: DataFrame, by: Sequence[str], size: str, types: Mapping[str, str]) -> DataFrame:
    """Counts of several event types per group and tumbling window."""
    agg = df.groupBy(*by, tumble("event_time", size).alias("window")).agg(*type_counts(types))
    return window_bounds(agg)


def ratio_of_sums(df: DataFrame, by: Sequence[str], num: str, den: str, name: str) -> DataFrame:
    """``sum(num) div sum(den)`` per group, as an integer quotient toward zero."""
    return df.groupBy(*by).agg(int_div(F.sum(num), F.sum(den)).alias(name))
