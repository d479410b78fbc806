"""Data-quality reports over the event table.

They describe the dirt the reports live with -- late filing, duplicate
deliveries, inconsistent text times, brand spellings, shared wall ids and
unknown event types -- without changing what the reports count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql import Window

from wallpulse.functions.columns import (
    as_date,
    filed_for_text_day,
    hour_folder_of,
    hour_folder_start,
    hour_index,
    text_day,
    utc_day,
)
from wallpulse.operators.computed import computed_once
from wallpulse.operators.filters import on_days
from wallpulse.schema import EVENT_COLUMNS, KNOWN_EVENT_TYPES


def late_arrivals_report(events: DataFrame, margin_hours: int = 1) -> DataFrame:
    """Per arrival hour folder: events, events a daily scan can miss, longest lag.

    A row is late when its folder hour starts ``margin_hours + 1`` or more
    hours after the start of its event hour.  The lag is in whole seconds,
    rounded down.
    """
    folder = hour_folder_of("source_file")
    late = F.col("event_time").isNotNull() & (
        hour_index(hour_folder_start(folder)) >= hour_index(F.col("event_time")) + (margin_hours + 1)
    )
    lag_ms = F.unix_millis("arrived_at") - F.unix_millis("event_time")
    out = events.groupBy(folder.alias("folder")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(late).alias("late_events"),
        F.max(lag_ms).alias("_max_lag_ms"),
    )
    return out.select("folder", "events", "late_events", F.floor(F.col("_max_lag_ms") / 1000).cast("bigint").alias("max_lag_seconds"))


def missed_by_day_margin(events: DataFrame, first_day: dt.date | str, last_day: dt.date | str, margin_hours: int = 1) -> DataFrame:
    """Per report day and event type: rows the day filter selects, read by the scan or filed too late."""
    rows = computed_once(on_days(events, first_day, last_day), day=text_day("presto_ts")).where(
        F.col("day").between(F.lit(as_date(first_day)), F.lit(as_date(last_day)))
    )
    in_scan = filed_for_text_day("source_file", "day", margin_hours)
    return rows.groupBy("day", "event_type").agg(
        F.count_if(in_scan).alias("in_scan"),
        F.count_if(~in_scan).alias("missed"),
    )


def duplicate_deliveries(events: DataFrame) -> DataFrame:
    """Groups of rows equal in all seven event fields, delivered more than once."""
    out = events.groupBy(*EVENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("source_file").alias("files"),
    )
    return out.where(F.col("deliveries") > 1)


_PRESTO_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?$"


def presto_time_mismatch(events: DataFrame) -> DataFrame:
    """Per UTC day: text times that are missing, malformed, or name another instant.

    Well formed is exactly ``yyyy-MM-dd HH:mm:ss`` or with ``.SSS``, and a
    valid date and time; read as UTC it must equal the event time to the
    millisecond.
    """
    s = F.col("presto_ts")
    parsed = F.when(
        F.length(s) == 19, F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss"))
    ).otherwise(F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss.SSS")))
    well_formed = s.rlike(_PRESTO_SHAPE) & parsed.isNotNull()
    rows = events.where(F.col("event_time").isNotNull())
    return rows.groupBy(utc_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(s.isNull()).alias("null_presto"),
        F.count_if(s.isNotNull() & ~F.coalesce(well_formed, F.lit(False))).alias("bad_format"),
        F.count_if(
            F.coalesce(well_formed, F.lit(False)) & (F.unix_millis(parsed) != F.unix_millis("event_time"))
        ).alias("other_instant"),
    )


def normalized_brand(brand: F.Column) -> F.Column:
    """Brand without surrounding white space, lower-cased with Unicode rules."""
    return F.lower(F.regexp_replace(brand, r"(?U)^\s+|\s+$", ""))


def brand_spelling_variants(events: DataFrame) -> DataFrame:
    """Raw brand spellings that normalise to the same name, with events per spelling.

    Counts per raw spelling first; the spellings of one name are few (the
    brand vocabulary does not grow with the data), so the per-name count of
    spellings is a window over that small aggregate.
    """
    per_brand = events.where(F.col("brand").isNotNull()).groupBy("brand").agg(F.count(F.lit(1)).alias("events"))
    per_brand = per_brand.withColumn("normalized", normalized_brand(F.col("brand")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return per_brand.withColumn("_n", spellings).where(F.col("_n") > 1).select("normalized", "brand", "events")


def walls_under_many_brands(events: DataFrame) -> DataFrame:
    """Wall ids seen under more than one brand, with the brand holding most of their rows."""
    rows = events.where(F.col("wall_id").isNotNull() & F.col("brand").isNotNull())
    pairs = rows.groupBy("wall_id", "brand").agg(F.count(F.lit(1)).alias("n"))
    out = pairs.groupBy("wall_id").agg(
        F.count(F.lit(1)).alias("brands"),
        F.sum("n").alias("events"),
        F.min_by("brand", F.struct((-F.col("n")).alias("neg_n"), F.col("brand").alias("b"))).alias("main_brand"),
    )
    return out.where(F.col("brands") > 1)


def unknown_event_types(events: DataFrame) -> DataFrame:
    """Event type values other than the five known ones (NULL included), with counts and time span."""
    unknown = ~F.col("event_type").isin(*KNOWN_EVENT_TYPES) | F.col("event_type").isNull()
    return events.where(unknown).groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )

