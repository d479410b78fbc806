"""Which rows a stream drops as late, for a whole table or for one of its batches.

Files count in order of each one's latest arrival. The watermark of a file is the greatest
event time in the files before it, less the allowed delay, and a row whose window ends at or
before its file's watermark is late. The running maximum is taken in two levels -- within one
arrival day, and across the days -- so no task ever holds more than one day's files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wallpulse.operators.windows import tumble
from wallpulse.schema import WALL_IMPRESSION


def _counted(event_types: tuple[str, ...] = (WALL_IMPRESSION,)) -> Column:
    """Rows a stream counts: exact type, with an event time."""
    return F.col("event_type").isin(*event_types) & F.col("event_time").isNotNull()


def file_watermarks(events: DataFrame, counted: Column, delay_seconds: int = 0, seen: int | None = None) -> DataFrame:
    """Per ``source_file``: the watermark in force when the file's batch runs (NULL for the first).

    Files are ordered by their latest ``arrived_at`` over all their rows, ties
    by ``source_file``.  Only rows where ``counted`` holds (the stream's
    input after its filters) move the watermark. ``seen`` is the greatest event
    time (microseconds) in files before these.
    """
    files = events.groupBy("source_file").agg(
        F.max("arrived_at").alias("_ord"),
        F.max(F.when(counted, F.unix_micros("event_time"))).alias("_fmax"),
    )
    files = files.withColumn("_bucket", F.to_date("_ord"))
    in_bucket = Window.partitionBy("_bucket").orderBy("_ord", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("_before_in_bucket", F.max("_fmax").over(in_bucket))
    buckets = files.groupBy("_bucket").agg(F.max("_fmax").alias("_bmax"))
    # One row per arrival day: small and bounded by the span of the data.
    across = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_before_bucket", F.max("_bmax").over(across))
    files = files.join(buckets.select("_bucket", "_before_bucket"), "_bucket", "left")
    before = F.greatest("_before_in_bucket", "_before_bucket", F.lit(seen).cast("long"))
    wm = F.timestamp_micros(before - F.lit(delay_seconds * 1_000_000))
    return files.select("source_file", wm.alias("watermark"))


def with_lateness(
    events: DataFrame, size: str, delay_seconds: int = 0, event_types: tuple[str, ...] = (WALL_IMPRESSION,), seen: int | None = None
) -> DataFrame:
    """Counted rows with ``late``: their window ends at or before their file's watermark."""
    marks = file_watermarks(events, _counted(event_types), delay_seconds, seen)
    rows = events.where(_counted(event_types))
    rows = rows.join(marks, "source_file", "left").withColumn("_w", tumble("event_time", size))
    late = F.coalesce(F.col("_w.end") <= F.col("watermark"), F.lit(False))
    return rows.withColumn("late", late)


def late_rows_per_file(events: DataFrame, size: str, delay_seconds: int) -> DataFrame:
    """Per file, the wall impressions the watermark drops as late."""
    late = with_lateness(events, size, delay_seconds).where(F.col("late"))
    return late.groupBy("source_file").agg(F.count(F.lit(1)).alias("late_events"))
