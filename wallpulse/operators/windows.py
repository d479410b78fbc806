"""Event-time windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallpulse.functions.columns import local_day


def tumble(time_col: str | Column, size: str) -> Column:
    """Tumbling window of ``size``: half-open, aligned to the Unix epoch in UTC."""
    return F.window(time_col, size)


def window_bounds(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Flatten a ``window`` struct into ``window_start`` and ``window_end``."""
    rest = [c for c in df.columns if c != window_col]
    return df.select(
        *rest,
        F.col(f"{window_col}.start").alias("window_start"),
        F.col(f"{window_col}.end").alias("window_end"),
    )


def with_local_day(df: DataFrame, tz: str = "Europe/Berlin", time_col: str = "event_time") -> DataFrame:
    """Add ``local_day``, the calendar date of the event in zone ``tz``."""
    return df.withColumn("local_day", local_day(time_col, tz))
