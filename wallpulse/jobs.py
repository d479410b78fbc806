"""Scheduled jobs: each reads the tables under a data root and returns its result.

Every job takes ``(spark, root)``: ``root`` holds ``wall_events.parquet``,
``feed_lines.parquet`` and ``impression_docs.parquet``.  Jobs that store
documents write them to a collection store kept in the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), one store per data root, and
return what they computed or, for the document jobs, the collection read
back.  Report days and ranges are keyword arguments; the defaults are the
campaign month of June 2021 with 2021-06-30 as the report day.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wallpulse.operators.aggregates import type_counts
from wallpulse.operators.filters import report_day_rows
from wallpulse.operators.latest import latest_per_key
from wallpulse.plans import analytics, blocks, cleaning, collections, feed, metrics, quality, recovery, replay, reports, upkeep
from wallpulse.schema import IMPRESSION_DOC_KEY, PRODUCT_CLICK, PRODUCT_IMPRESSION
from wallpulse.session import job_dir, use_utc
from wallpulse.sinks import documents
from wallpulse.sinks.store import ID, CollectionStore
from wallpulse.sources.tables import feed_lines, impression_docs, wall_events

REPORT_DAY = dt.date(2021, 6, 30)
SPAN_FIRST = dt.date(2021, 6, 1)
SPAN_LAST = dt.date(2021, 6, 30)
FEED_FOLDER = "data-json/2021/06/30/"

# Collections the daily reports have always written to.
WALL_TODAY = "wall_impressionsToday"
WALL_YESTERDAY = "wall_impressionsYesterday"
CTR_PAIRS_TODAY = "product_ctrTodaySWITCH"
CTR_QUOTIENT = "product_ctrRENAME"
ENGAGEMENT_YESTERDAY = "engagement_rateYesterday"
WALL_CHANGE = "wall_impressions2930Select%"
PRODUCT_CHANGE = "product_ctr2930SelectFINAL"


def _events(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return wall_events(spark, root)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return feed_lines(spark, root)


def _docs(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return impression_docs(spark, root)


def collection_store(spark: SparkSession, root: str) -> CollectionStore:
    """The document collections of one data root."""
    return CollectionStore(spark, job_dir(spark, "collections", root))


def _yesterday(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=1)


# -- metrics -----------------------------------------------------------------
def wall_impressions(spark: SparkSession, root: str) -> DataFrame:
    return metrics.wall_impressions(_events(spark, root))


def product_ctr(spark: SparkSession, root: str) -> DataFrame:
    return metrics.product_ctr(_events(spark, root))


def engagement_rate(spark: SparkSession, root: str) -> DataFrame:
    return metrics.engagement_rate(_events(spark, root))


def wall_change(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return metrics.wall_change(_events(spark, root), day)


# -- the daily reports, stored as documents ----------------------------------
def _kept_for_day(spark: SparkSession, root: str, collection: str, rows: DataFrame, day: dt.date) -> DataFrame:
    """Make ``rows`` all that the collection holds for a report day, and read that day back."""
    store = collection_store(spark, root)
    store.replace_partitions(collection, rows.withColumn("report_day", F.lit(day)), "report_day", [day])
    return store.read(collection, only=[day]).drop("report_day")


def _reported(
    spark: SparkSession, root: str, collection: str, rows: DataFrame, shape: Callable[[DataFrame], DataFrame], day: dt.date
) -> DataFrame:
    """Compute a report once: write its rows, store them from there as documents, and return what was written."""
    kept = _kept_for_day(spark, root, f"{collection}-rows", rows, day)
    _kept_for_day(spark, root, collection, shape(kept), day)
    return kept


def wall_impressions_today(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Per-instant wall impressions of the report day, stored in ``wall_impressionsToday``."""
    rows = reports.wall_impressions_by_instant(_events(spark, root), day)
    return _reported(spark, root, WALL_TODAY, rows, documents.wall_documents, day)


def wall_impressions_yesterday(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Per-instant wall impressions of the day before, stored in ``wall_impressionsYesterday``."""
    rows = reports.wall_impressions_by_instant(_events(spark, root), _yesterday(day))
    return _reported(spark, root, WALL_YESTERDAY, rows, documents.wall_documents, day)


def _product_groups(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """Product clicks and impressions of a day by KEY and instant, grouped once for all that pair them."""
    return _kept_for_day(spark, root, "product_groups", reports.product_groups(_events(spark, root), day), day)


def product_clicks_with_impressions(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Click groups beside same-wall impression groups, stored as engagement documents.

    The pairs can outnumber the events by far, so they are written only once, as documents; the
    result pairs the stored groups again as it is read.
    """
    groups = _product_groups(spark, root, day)
    _kept_for_day(spark, root, CTR_PAIRS_TODAY, documents.engagement_documents(*reports.product_sides(groups)), day)
    return reports.clicks_beside_wall_impressions(groups)


def product_impressions_per_click(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Impressions div clicks per KEY and instant, stored in ``product_ctrRENAME``."""
    rows = reports.product_impressions_per_click(_events(spark, root), day)
    return _reported(spark, root, CTR_QUOTIENT, rows, documents.ctr_documents, day)


def wall_change_per_instant(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Change of mean impressions per instant, stored with the field DIFFERENCE."""
    rows = reports.wall_change_per_instant(_events(spark, root), day)
    return _reported(spark, root, WALL_CHANGE, rows, documents.wall_change_documents, day)


def product_change(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Day-over-day product impression and click differences, stored as documents."""
    rows = reports.product_change(_events(spark, root), day)
    return _reported(spark, root, PRODUCT_CHANGE, rows, documents.product_change_documents, day)


# -- document writers: write, then read the day's documents back ---------------
def write_wall_impression_docs(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    rows = reports.wall_impressions_by_instant(_events(spark, root), day)
    return _kept_for_day(spark, root, WALL_TODAY, documents.wall_documents(rows), day).drop(ID)


def write_product_ctr_docs(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    rows = reports.product_impressions_per_click(_events(spark, root), day)
    return _kept_for_day(spark, root, CTR_QUOTIENT, documents.ctr_documents(rows), day).drop(ID)


def write_wall_change_docs(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    rows = reports.wall_change_per_instant(_events(spark, root), day)
    return _kept_for_day(spark, root, WALL_CHANGE, documents.wall_change_documents(rows), day).drop(ID)


def write_product_change_docs(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    rows = reports.product_change(_events(spark, root), day)
    return _kept_for_day(spark, root, PRODUCT_CHANGE, documents.product_change_documents(rows), day).drop(ID)


def daily_reports(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Run every daily report for ``day`` and store each in its collection.

    The metric reports without a day of their own are restricted to the rows
    the daily scan of ``day`` selects. A rerun replaces the day's documents.
    Returns one row per collection with its document count.

    The engagement report of the day before pairs every product-click group with every
    product-impression group. Its collection holds the groups themselves, from which every
    pair follows; its count is that of the pairs.
    """
    events = _events(spark, root)
    day_rows = report_day_rows(events, day)
    product_clicks_with_impressions(spark, root, day)
    counts = {
        WALL_TODAY: wall_impressions_today(spark, root, day).count(),
        WALL_YESTERDAY: wall_impressions_yesterday(spark, root, day).count(),
        CTR_PAIRS_TODAY: collection_store(spark, root).read(CTR_PAIRS_TODAY, only=[day]).count(),
        CTR_QUOTIENT: product_impressions_per_click(spark, root, day).count(),
        WALL_CHANGE: wall_change_per_instant(spark, root, day).count(),
        PRODUCT_CHANGE: product_change(spark, root, day).count(),
    }
    groups = _kept_for_day(spark, root, ENGAGEMENT_YESTERDAY, reports.product_groups(events, _yesterday(day)), day)
    sides = groups.agg(*type_counts({"clicks": PRODUCT_CLICK, "impressions": PRODUCT_IMPRESSION})).first()
    counts[ENGAGEMENT_YESTERDAY] = sides["clicks"] * sides["impressions"]
    windowed = [*metrics.KEY, "window_start"]
    for name, rows, key in (
        ("wall_impressions", metrics.wall_impressions(day_rows), windowed),
        ("product_ctr", metrics.product_ctr(day_rows), windowed),
        ("engagement_rate", metrics.engagement_rate(day_rows), windowed),
        ("wall_change", metrics.wall_change(events, day), list(metrics.KEY)),
    ):
        counts[name] = _kept_for_day(spark, root, name, documents.keyed_documents(rows, key), day).count()
    return spark.createDataFrame(list(counts.items()), "collection string, documents bigint")


def backfill_daily_reports(
    spark: SparkSession, root: str, first_day: dt.date = SPAN_FIRST, last_day: dt.date = SPAN_LAST
) -> DataFrame:
    """The per-instant daily report for every day of a range, one day partition each.

    Computed in one pass; the write replaces every day of the range, also those without rows now.
    """
    rows = collections.backfill_instant_counts(_events(spark, root), first_day, last_day)
    days = [first_day + dt.timedelta(days=k) for k in range((last_day - first_day).days + 1)]
    store = collection_store(spark, root)
    store.replace_partitions("wall_impressions_daily_backfill", rows, "day", days)
    return store.read("wall_impressions_daily_backfill", only=days)


# -- analytics -----------------------------------------------------------------
def brand_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.brand_daily_summary(_events(spark, root))


def campaign_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.campaign_daily_summary(_events(spark, root))


def wallgroup_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.wallgroup_daily_summary(_events(spark, root))


def wall_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.wall_funnel_daily(_events(spark, root))


def impressions_rollup(spark: SparkSession, root: str) -> DataFrame:
    return analytics.impressions_rollup(_events(spark, root))


def top_walls_per_brand(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return analytics.top_walls_per_brand(_events(spark, root), day, 10)


def wall_funnel_weekly(spark: SparkSession, root: str) -> DataFrame:
    return analytics.wall_funnel_weekly(_events(spark, root))


def brand_ctr_vs_previous_week(spark: SparkSession, root: str) -> DataFrame:
    return analytics.brand_ctr_vs_previous_week(_events(spark, root))


def engagement_by_hour_of_week(spark: SparkSession, root: str) -> DataFrame:
    return analytics.engagement_by_hour_of_week(_events(spark, root), "Europe/Berlin")


def attribute_product_clicks(spark: SparkSession, root: str) -> DataFrame:
    return analytics.attribute_product_clicks(_events(spark, root))


def campaign_click_lift(spark: SparkSession, root: str) -> DataFrame:
    return analytics.campaign_click_lift(_events(spark, root))


def wall_outages(spark: SparkSession, root: str) -> DataFrame:
    return analytics.wall_outages(_events(spark, root), 24)


def ctr_rolling_7_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.ctr_rolling_7_day(_events(spark, root), 7)


def impressions_week_over_week(spark: SparkSession, root: str) -> DataFrame:
    return analytics.impressions_week_over_week(_events(spark, root), dt.date(2021, 5, 31), dt.date(2021, 6, 28))


def wall_change_daily_series(spark: SparkSession, root: str) -> DataFrame:
    return analytics.wall_change_daily_series(_events(spark, root), dt.date(2021, 6, 2), SPAN_LAST)


def impression_share_by_wall(spark: SparkSession, root: str) -> DataFrame:
    return analytics.impression_share_by_wall(_events(spark, root))


def window_global_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.window_global_daily(_events(spark, root))


def window_local_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.window_local_day(_events(spark, root), "Europe/Berlin")


def campaign_activity_span(spark: SparkSession, root: str) -> DataFrame:
    return analytics.campaign_activity_span(_events(spark, root))


def new_walls_per_day(spark: SparkSession, root: str) -> DataFrame:
    return analytics.new_walls_per_day(_events(spark, root))


def arrival_lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.arrival_lag_percentiles(_events(spark, root))


def heavy_hitter_walls_approx(spark: SparkSession, root: str) -> DataFrame:
    return analytics.heavy_hitter_walls(_events(spark, root), 0.01)


def distinct_walls_per_brand_approx(spark: SparkSession, root: str) -> DataFrame:
    return analytics.distinct_walls_per_brand(_events(spark, root))


def impressions_forecast(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return analytics.impressions_forecast(_events(spark, root), day)


def impression_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return analytics.impression_anomalies(_events(spark, root), dt.date(2021, 6, 8), SPAN_LAST)


# -- data quality --------------------------------------------------------------
def late_arrivals_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrivals_report(_events(spark, root))


def missed_by_day_margin(spark: SparkSession, root: str) -> DataFrame:
    return quality.missed_by_day_margin(_events(spark, root), SPAN_FIRST, SPAN_LAST)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_deliveries(_events(spark, root))


def presto_time_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.presto_time_mismatch(_events(spark, root))


def brand_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.brand_spelling_variants(_events(spark, root))


def walls_under_many_brands(spark: SparkSession, root: str) -> DataFrame:
    return quality.walls_under_many_brands(_events(spark, root))


def unknown_event_types(spark: SparkSession, root: str) -> DataFrame:
    return quality.unknown_event_types(_events(spark, root))


# -- raw feed ------------------------------------------------------------------
def scan_recursive(spark: SparkSession, root: str, folder: str = FEED_FOLDER) -> DataFrame:
    return feed.scan_recursive(_lines(spark, root), folder)


def scan_day_with_margin(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return feed.scan_day_with_margin(_lines(spark, root), day)


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    return feed.decode_events(_lines(spark, root))


def quarantine_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Bad lines with file, line number and reason, kept aside by the incremental ingest.

    Runs the same ingest step as ``ingest_feed_lines`` (new files only) and
    returns the quarantine view of what is stored.
    """
    return feed.ingested_quarantine(_ingest(spark, root))


def _ingest(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    store = collection_store(spark, root)
    name = "ingested_lines"
    if store.exists(name):
        done = store.read(name).where(F.col("kind") == "file").select("source_file")
        lines = lines.join(done, "source_file", "left_anti")
    store.append_partitions(name, feed.ingest_records(lines), "arrival_day")
    return store.read(name)


def ingest_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Decode the feed into an event table partitioned by arrival day, file by file, once.

    Each run decodes only the files not ingested before and appends, in one
    commit, their events, their bad lines and a marker per file to the
    ``ingested_lines`` collection; a run that dies before its commit leaves
    nothing behind, and the next run takes the same files again.  The event
    table and the quarantine are views of that collection.
    """
    return feed.ingested_events(_ingest(spark, root))


def recover_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Events from lines in a foreign form, stored beside the event table.

    Each run stores them anew, so they are there once however often it runs. The lines stay in quarantine.
    """
    store = collection_store(spark, root)
    store.replace("recovered_events", recovery.recovered_events(_lines(spark, root)))
    return store.read("recovered_events")


def feed_field_profile(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_field_profile(_lines(spark, root))


def compact_feed(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed in few text files per arrival hour, read back with the file of each line.

    The files appear all at once, so a run that was stopped can simply be repeated.
    """
    store = collection_store(spark, root)
    store.replace_all_partitions("merged_feed", upkeep.merged_by_hour(_lines(spark, root)), "hour", "text")
    file = F.concat_ws("/", "hour", "_metadata.file_name")
    return store.read("merged_feed").select(F.translate("hour", "-", "/").alias("folder"), file.alias("file"), "value")


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_quality_report(_lines(spark, root))


def replayed_lines(spark: SparkSession, root: str) -> DataFrame:
    return feed.replayed_lines(_lines(spark, root))


def hour_folder_gaps(spark: SparkSession, root: str) -> DataFrame:
    return feed.hour_folder_gaps(_lines(spark, root), dt.datetime(2021, 6, 1, 0), dt.datetime(2021, 6, 30, 23))


# -- the stored impression collection ------------------------------------------
def repair_impression_docs(spark: SparkSession, root: str) -> DataFrame:
    """Collapse the stored collection to the latest document per key, and store that."""
    kept = collections.repair_impression_docs(_docs(spark, root))
    store = collection_store(spark, root)
    store.replace("impression_docs_repaired", kept)
    return store.read("impression_docs_repaired")


def stored_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    return collections.stored_daily_totals(_docs(spark, root))


def reconcile_impression_docs(spark: SparkSession, root: str) -> DataFrame:
    return collections.reconcile_impression_docs(_docs(spark, root), _events(spark, root))


def upsert_impression_docs(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Merge the day's 20-minute counts into the stored documents, atomically.

    Only the day's own results are written, replacing those of an earlier run. Readers lay them
    over the stored documents; where two days have a result for one key, the later day counts.
    """
    counts = collections.day_impression_counts(_events(spark, root), day)
    new_docs = collections.as_impression_docs(counts, F.current_timestamp(), F.lit(None))
    store = collection_store(spark, root)
    store.replace_partitions("impression_docs_by_day", new_docs.withColumn("report_day", F.lit(day)), "report_day", [day])
    latest = latest_per_key(store.read("impression_docs_by_day"), IMPRESSION_DOC_KEY, ["report_day"]).drop("report_day")
    return collections.merge_impression_docs(_docs(spark, root), latest).select(*collections.MERGED_COLUMNS)


def export_wall_impressions_by_day(spark: SparkSession, root: str) -> DataFrame:
    """20-minute counts written to one folder per UTC day, replacing only the days written."""
    rows = collections.impressions_by_day(_events(spark, root))
    store = collection_store(spark, root)
    store.replace_partitions("wall_impressions_by_day", rows, "day")
    return store.read("wall_impressions_by_day").select(*rows.columns)


def export_impression_docs_json(spark: SparkSession, root: str, fmt: str = "json") -> DataFrame:
    """The latest document per key, written for a document database: a JSON document per line."""
    store = collection_store(spark, root)
    store.replace("impression_docs_export", collections.exported_documents(_docs(spark, root)), fmt)
    return store.read("impression_docs_export")


# -- the cleaned event table -------------------------------------------------------
def clean_event_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct event, stored by day; rows that can't be used are stored with the reason.

    A rerun replaces both tables.
    """
    events, store = _events(spark, root), collection_store(spark, root)
    store.replace("unusable_events", cleaning.unusable_events(events))
    store.replace_all_partitions("clean_events", cleaning.clean_events(events), "day")
    return store.read("clean_events")


def monthly_brand_usage(spark: SparkSession, root: str) -> DataFrame:
    """Events per month under the brand that owns their wall, to bill by."""
    return cleaning.monthly_usage(clean_event_table(spark, root))


def erase_brand(spark: SparkSession, root: str, customer: str = "lumora") -> DataFrame:
    """Store the event table, the feed and the impression documents without a customer, and report what was removed.

    The stored tables are named after the given ones. A run that was stopped can be repeated.
    """
    held = upkeep.names_brand(F.col("brand"), customer).alias("erased")
    marked = {
        "wall_events": _events(spark, root).select("*", held),
        "feed_lines": upkeep.lines_to_erase(_lines(spark, root), customer),
        "impression_docs": _docs(spark, root).select("*", held, F.lit(None).cast("string").alias("source_file")),
    }
    store = CollectionStore(spark, job_dir(spark, "erased", root))
    removed = []
    for name, rows in marked.items():
        columns = [c for c in rows.columns if c != "erased" and (c, name) != ("source_file", "impression_docs")]
        store.replace(name, rows.where("not erased").select(*columns))
        removed.append(upkeep.erasures(rows, name))
    return functools.reduce(DataFrame.unionByName, removed)


# -- what a stream would drop ----------------------------------------------------
def stream_late_events(spark: SparkSession, root: str) -> DataFrame:
    """Per file, wall impressions a 20-second watermark drops from two-minute windows."""
    return replay.late_rows_per_file(_events(spark, root), "2 minutes", 20)


# -- building blocks, each over a whole table ----------------------------------
def filter_event_type(spark: SparkSession, root: str) -> DataFrame:
    return blocks.events_of_type(_events(spark, root), "wall-impression")


def filter_day(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return blocks.events_on_day(_events(spark, root), day)


def agg_count_by_instant(spark: SparkSession, root: str) -> DataFrame:
    return blocks.instant_counts(_events(spark, root), "wall-impression")


def agg_count_expression(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return blocks.comparison_counts(_events(spark, root), day)


def join_full_by_instant(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return blocks.clicks_beside_impressions(_events(spark, root), day)


def union_all_slices(spark: SparkSession, root: str, day: dt.date = REPORT_DAY) -> DataFrame:
    return blocks.lake_slices(_lines(spark, root), day)


def fn_time_texts(spark: SparkSession, root: str) -> DataFrame:
    return blocks.time_texts(_events(spark, root))
