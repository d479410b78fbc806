"""The building blocks of the reports, each run on its own over a whole table.

Every function applies one operator to the event (or line) table, so its
behaviour can be looked at, and checked, in isolation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallpulse.functions.columns import as_date, day_folder, epoch_millis, filed_in, iso_text, margin_folders, utc_day
from wallpulse.operators.aggregates import count_by_instant, count_non_null
from wallpulse.operators.filters import of_type, on_report_day, report_day_rows, with_event_time
from wallpulse.operators.joins import align_counts, match_days
from wallpulse.plans.feed import LINE_COLUMNS
from wallpulse.schema import EVENT_COLUMNS, KEY, POST_CLICK, PRODUCT_CLICK, PRODUCT_IMPRESSION, WALL_IMPRESSION


def events_of_type(events: DataFrame, event_type: str = WALL_IMPRESSION) -> DataFrame:
    """The seven event fields of rows whose type equals ``event_type`` exactly."""
    return of_type(events, event_type).select(*EVENT_COLUMNS)


def events_on_day(events: DataFrame, day: dt.date | str) -> DataFrame:
    """The seven event fields of rows whose text time passes the day filter."""
    return on_report_day(events, day).select(*EVENT_COLUMNS)


def instant_counts(events: DataFrame, event_type: str = WALL_IMPRESSION) -> DataFrame:
    """Rows of one type per KEY and exact event instant, over the whole table."""
    rows = with_event_time(of_type(events, event_type))
    return count_by_instant(rows, KEY, name="events")


def comparison_counts(events: DataFrame, day: dt.date | str) -> DataFrame:
    """``COUNT(event_type = 'post-click')`` over the day's product-click rows, per KEY and instant.

    A comparison is never NULL for a non-NULL type, so this counts every
    product click, true and false alike -- the behaviour the engagement
    report inherits.
    """
    rows = with_event_time(of_type(report_day_rows(events, day), PRODUCT_CLICK))
    return count_non_null(rows, [*KEY, "event_time"], F.col("event_type") == POST_CLICK, name="counted")


def _day_groups(events: DataFrame, day: dt.date | str, event_type: str, prefix: str, count_name: str) -> DataFrame:
    rows = with_event_time(of_type(report_day_rows(events, day), event_type))
    groups = count_by_instant(rows, KEY, name=count_name)
    return groups.select(*[F.col(c).alias(f"{prefix}{c}") for c in [*KEY, "event_time"]], count_name)


def clicks_beside_impressions(events: DataFrame, day: dt.date | str) -> DataFrame:
    """Click and impression groups of a day, full-outer-joined on KEY and instant (plain equality)."""
    clicks = _day_groups(events, day, PRODUCT_CLICK, "", "clicks")
    imps = _day_groups(events, day, PRODUCT_IMPRESSION, "imp_", "impressions")
    pairs = [(c, f"imp_{c}") for c in [*KEY, "event_time"]]
    return align_counts(clicks, imps, pairs)


def instants_across_days(events: DataFrame, day: dt.date | str) -> DataFrame:
    """Each wall-impression instant of the day before beside each instant of ``day`` with the same KEY."""
    prev = as_date(day) - dt.timedelta(days=1)
    a = _day_groups(events, prev, WALL_IMPRESSION, "", "previous").withColumnRenamed("event_time", "previous_time")
    b = _day_groups(events, day, WALL_IMPRESSION, "", "current").withColumnRenamed("event_time", "current_time")
    return match_days(a, b, KEY).select(*KEY, "previous_time", "previous", "current_time", "current")


def lake_slices(lines: DataFrame, day: dt.date | str, margin_hours: int = 1, root: str = "data-json/") -> DataFrame:
    """The day's folder and its margin hours read as separate slices and unioned, duplicates kept."""
    slices = [lines.where(filed_in("source_file", [root + p])).select(*LINE_COLUMNS) for p in margin_folders(day, margin_hours)]
    out = slices[0]
    for s in slices[1:]:
        out = out.unionByName(s)
    return out


def time_texts(events: DataFrame) -> DataFrame:
    """Each distinct event time with its epoch milliseconds, ISO text and lake day folder."""
    rows = events.where(F.col("event_time").isNotNull()).select("event_time").distinct()
    return rows.select(
        "event_time",
        epoch_millis("event_time").alias("epoch_millis"),
        iso_text("event_time").alias("iso_text"),
        day_folder(utc_day("event_time")).alias("day_folder"),
    )
