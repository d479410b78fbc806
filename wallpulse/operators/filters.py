"""Row filters: event type, event time, arrival folders and the report day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallpulse.functions.columns import HOUR_FOLDER_FORMAT, as_date, day_text_range, filed_for_day, on_day


def of_type(events: DataFrame, *event_types: str) -> DataFrame:
    """Rows whose event type equals one of ``event_types`` exactly (NULL types drop)."""
    col = F.col("event_type")
    cond = col == event_types[0] if len(event_types) == 1 else col.isin(*event_types)
    return events.where(cond)


def with_event_time(events: DataFrame) -> DataFrame:
    """Rows with an event time; windows and instants need one."""
    return events.where(F.col("event_time").isNotNull())


def filed_for(events: DataFrame, day: dt.date | str, margin_hours: int = 1, prefix: str = "") -> DataFrame:
    """Rows filed in the folders a daily scan of ``day`` reads (the day plus a margin).

    On a Parquet event table the prefix test is pushed into the scan.
    """
    return events.where(filed_for_day("source_file", day, margin_hours, prefix))


def on_report_day(events: DataFrame, day: dt.date | str) -> DataFrame:
    """Rows whose text time passes the day filter of ``day``."""
    return events.where(on_day("presto_ts", day))


def report_day_rows(events: DataFrame, day: dt.date | str, margin_hours: int = 1) -> DataFrame:
    """What a daily report of ``day`` sees: its folders, then its day filter.

    One ``day`` drives both, so a report can never scan one day and filter
    for another.
    """
    return on_report_day(filed_for(events, day, margin_hours), day)


def on_days(events: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Rows whose text time can pass the day filter of a day in the range.

    A plain range of text, so Parquet skips row groups; the exact day is for the caller to find.
    """
    return events.where(F.col("presto_ts").between(day_text_range(first)[0], day_text_range(last)[1]))


def filed_between(events: DataFrame, first: dt.date | str, last: dt.date | str, margin_hours: int = 1) -> DataFrame:
    """Rows whose folder a daily scan of a day in the range can read, as a plain range of paths."""
    midnight = dt.time()
    start = dt.datetime.combine(as_date(first), midnight) - dt.timedelta(hours=margin_hours)
    end = dt.datetime.combine(as_date(last), midnight) + dt.timedelta(days=1, hours=margin_hours)
    path = F.col("source_file")
    return events.where((path >= f"{start:{HOUR_FOLDER_FORMAT}}") & (path < f"{end:{HOUR_FOLDER_FORMAT}}"))


def happened_between(events: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Rows with an event time on the UTC days from ``first`` to ``last``."""
    start, end = (F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp") for d in (as_date(first), as_date(last) + dt.timedelta(days=1)))
    return events.where((F.col("event_time") >= start) & (F.col("event_time") < end))
