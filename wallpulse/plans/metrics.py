"""The campaign metrics: wall impressions, product CTR, engagement rate, wall change.

Each is one scan and one aggregation: conditional counts of several event
types share a single shuffle, so no metric needs a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallpulse.functions.columns import as_date, filed_for_day, on_day, percent_change, safe_ratio
from wallpulse.operators.aggregates import count_by_window, count_types_by_window
from wallpulse.operators.filters import of_type, with_event_time
from wallpulse.schema import (
    KEY,
    POST_CLICK,
    POST_IMPRESSION,
    PRODUCT_CLICK,
    PRODUCT_IMPRESSION,
    WALL_IMPRESSION,
)

WINDOW_KEY = list(KEY) + ["window_start", "window_end"]


def wall_impressions(events: DataFrame, size: str = "20 minutes") -> DataFrame:
    """Wall impressions per KEY and tumbling event-time window.

    Exact ``wall-impression`` rows with an event time; NULL is an ordinary key
    value; repeated rows all count.
    """
    rows = with_event_time(of_type(events, WALL_IMPRESSION))
    out = count_by_window(rows, KEY, size, name="impressions")
    return out.select(*WINDOW_KEY, "impressions")


def _rate_per_window(events: DataFrame, size: str, click: str, impression: str, rate_name: str) -> DataFrame:
    rows = with_event_time(of_type(events, click, impression))
    out = count_types_by_window(rows, KEY, size, {"clicks": click, "impressions": impression})
    return out.select(*WINDOW_KEY, "clicks", "impressions", safe_ratio("clicks", "impressions").alias(rate_name))


def product_ctr(events: DataFrame, size: str = "1 day") -> DataFrame:
    """Product click-through rate, clicks over impressions, per KEY and window.

    A missing side counts 0; the rate is NULL when there were no impressions
    and may exceed 1.
    """
    return _rate_per_window(events, size, PRODUCT_CLICK, PRODUCT_IMPRESSION, "ctr")


def engagement_rate(events: DataFrame, size: str = "20 minutes") -> DataFrame:
    """Post engagement rate, post clicks over post impressions, per KEY and window."""
    return _rate_per_window(events, size, POST_CLICK, POST_IMPRESSION, "rate")


def day_tag(day: dt.date | str, margin_hours: int = 1) -> tuple[F.Column, F.Column]:
    """(filter, tag) for the rows of ``day`` (tag ``current``) and the day before (``previous``).

    The two days' text ranges are disjoint, so a row belongs to at most one.
    The filter is the union of both days' folder prefixes and is pushed into
    the scan.
    """
    cur = as_date(day)
    prev = cur - dt.timedelta(days=1)
    in_cur = filed_for_day("source_file", cur, margin_hours) & on_day("presto_ts", cur)
    in_prev = filed_for_day("source_file", prev, margin_hours) & on_day("presto_ts", prev)
    scan = filed_for_day("source_file", cur, margin_hours) | filed_for_day("source_file", prev, margin_hours)
    tag = F.when(in_cur, F.lit("current")).when(in_prev, F.lit("previous"))
    return scan, tag


def wall_change(events: DataFrame, day: dt.date | str, margin_hours: int = 1) -> DataFrame:
    """Percent change of daily wall impression totals per KEY, day before to ``day``.

    Both days come from one scan, tagged, and one aggregation: a KEY seen on
    either day gets a row, a missing side counts 0, and the change is NULL
    when the day before had none.
    """
    scan, tag = day_tag(day, margin_hours)
    rows = of_type(events.where(scan), WALL_IMPRESSION).withColumn("_day", tag).where(F.col("_day").isNotNull())
    out = rows.groupBy(*KEY).agg(
        F.count_if(F.col("_day") == "previous").alias("previous"),
        F.count_if(F.col("_day") == "current").alias("current"),
    )
    return out.select(*KEY, "previous", "current", percent_change("previous", "current").alias("percent_change"))
