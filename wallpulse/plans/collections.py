"""The stored 20-minute impression collection: repair, totals, reconciliation, merge, export.

The result key of a document is (brand, wall_id, wallgroup_id, campaign_id,
window_start), NULL equal to NULL and text compared exactly.  An earlier job
inserted every update instead of replacing it, so a key can have several
documents; the latest (by ``written_at``, then ``batch_id``, then ``doc_id``)
is the one that counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wallpulse.functions.columns import as_date, iso_text, utc_day
from wallpulse.operators.filters import filed_between, of_type, on_days, report_day_rows, with_event_time
from wallpulse.operators.latest import latest_per_key
from wallpulse.plans.analytics import report_days
from wallpulse.plans.metrics import wall_impressions
from wallpulse.schema import IMPRESSION_DOC_KEY, KEY, WALL_IMPRESSION
from wallpulse.sinks.store import document_id

DOC_ORDER = ["written_at", "batch_id", "doc_id"]
MERGED_COLUMNS = list(KEY) + ["event_type", "window_start", "window_end", "impressions"]


def repair_impression_docs(docs: DataFrame) -> DataFrame:
    """The latest document per result key, all columns unchanged."""
    return latest_per_key(docs, IMPRESSION_DOC_KEY, DOC_ORDER)


def stored_daily_totals(docs: DataFrame) -> DataFrame:
    """Daily impressions per brand from the latest document of each key."""
    kept = repair_impression_docs(docs)
    return kept.groupBy("brand", utc_day("window_start").alias("day")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("impressions").alias("impressions"),
    )


def reconcile_impression_docs(docs: DataFrame, events: DataFrame, size: str = "20 minutes") -> DataFrame:
    """Result keys where the stored count is missing or differs from a recount of the events.

    Both sides have one row per key, so a union and one aggregation act as a
    full outer join with NULL-equal keys.
    """
    stored = repair_impression_docs(docs).select(
        *IMPRESSION_DOC_KEY, F.col("impressions").alias("_s"), F.lit(None).cast("bigint").alias("_r")
    )
    recomputed = wall_impressions(events, size).select(
        *IMPRESSION_DOC_KEY, F.lit(None).cast("bigint").alias("_s"), F.col("impressions").alias("_r")
    )
    both = stored.unionByName(recomputed).groupBy(*IMPRESSION_DOC_KEY).agg(
        F.max("_s").alias("stored"), F.coalesce(F.max("_r"), F.lit(0)).alias("recomputed")
    )
    out = both.where(F.col("stored").isNull() | (F.col("stored") != F.col("recomputed")))
    return out.select(
        *IMPRESSION_DOC_KEY,
        "stored",
        "recomputed",
        (F.col("recomputed") - F.coalesce(F.col("stored"), F.lit(0))).alias("difference"),
    )


def day_impression_counts(events: DataFrame, day: dt.date | str, size: str = "20 minutes", margin_hours: int = 1) -> DataFrame:
    """20-minute wall impression counts from the rows a daily scan of ``day`` reads."""
    rows = with_event_time(of_type(report_day_rows(events, day, margin_hours), WALL_IMPRESSION))
    return wall_impressions(rows, size)


def as_impression_docs(counts: DataFrame, written_at: F.Column, batch_id: F.Column) -> DataFrame:
    """Counts as stored impression documents, with ids derived from the result key."""
    return counts.select(
        document_id(list(IMPRESSION_DOC_KEY)).alias("doc_id"),
        *KEY,
        F.lit(WALL_IMPRESSION).alias("event_type"),
        "window_start",
        "window_end",
        iso_text("window_start").alias("isotimestamp"),
        "impressions",
        written_at.alias("written_at"),
        batch_id.cast("bigint").alias("batch_id"),
    )


def merge_impression_docs(stored: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Stored documents whose key has no new result, plus one document per new result.

    Repeated stored documents of untouched keys stay as they are.
    """
    keys = new_docs.select(*IMPRESSION_DOC_KEY)
    cond = None
    for c in IMPRESSION_DOC_KEY:
        term = stored[c].eqNullSafe(keys[c])
        cond = term if cond is None else cond & term
    kept = stored.join(keys, cond, "left_anti")
    return kept.unionByName(new_docs.select(*stored.columns))


def impressions_by_day(events: DataFrame, size: str = "20 minutes") -> DataFrame:
    """20-minute wall impression counts with ``day``, the UTC date of the window start."""
    counts = wall_impressions(events, size)
    return counts.select(utc_day("window_start").alias("day"), *counts.columns)


def backfill_instant_counts(events: DataFrame, first_day: dt.date | str, last_day: dt.date | str, margin_hours: int = 1) -> DataFrame:
    """The per-instant daily wall impression report for every day in a range, in one pass.

    Each row is given the one day whose scan and day filter select it, so the
    rows of day X equal the daily report run for X alone.
    """
    near = filed_between(on_days(of_type(events, WALL_IMPRESSION), first_day, last_day), first_day, last_day, margin_hours)
    rows = report_days(with_event_time(near), margin_hours)
    rows = rows.where(F.col("report_day").between(F.lit(as_date(first_day)), F.lit(as_date(last_day))))
    out = rows.groupBy(F.col("report_day").alias("day"), *KEY, "event_time").agg(F.count(F.lit(1)).alias("impressions"))
    return out.select("day", *KEY, F.lit(WALL_IMPRESSION).alias("event_type"), "event_time", "impressions")


def exported_documents(docs: DataFrame) -> DataFrame:
    """The latest document per result key under the field names of the document database."""
    fields = [F.col(c).alias(c.upper()) for c in (*KEY, "event_type")]
    time = iso_text("window_start").alias("ISOTIMESTAMP")
    return repair_impression_docs(docs).select(F.col("doc_id").alias("_id"), *fields, time, F.col("impressions").alias("IMPRESSIONS"))
