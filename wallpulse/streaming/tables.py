"""Streaming jobs over the tables of a data root.

Each runs a Structured Streaming query with a run-once trigger and a checkpoint, then returns
the collection it keeps. A later run reads what was added since, and nothing twice. Jobs
that drop late rows read the events in order of arrival (``wallpulse.sources.landing``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wallpulse.schema import KEY, POST_CLICK, POST_IMPRESSION, PRODUCT_CLICK, PRODUCT_IMPRESSION, WALL_IMPRESSION
from wallpulse.session import job_dir, use_utc
from wallpulse.sinks.store import CollectionStore
from wallpulse.sources.lake import stream_events
from wallpulse.sources.landing import land
from wallpulse.sources.tables import stream_table, wall_events
from wallpulse.streaming import jobs as streams
from wallpulse.streaming.jobs import Late

IMPRESSIONS = {"impressions": WALL_IMPRESSION}
PRODUCTS = {"clicks": PRODUCT_CLICK, "impressions": PRODUCT_IMPRESSION}
POSTS = {"clicks": POST_CLICK, "impressions": POST_IMPRESSION}
DASHBOARD = {
    "wall_impressions": WALL_IMPRESSION,
    "product_impressions": PRODUCT_IMPRESSION,
    "product_clicks": PRODUCT_CLICK,
    "post_impressions": POST_IMPRESSION,
    "post_clicks": POST_CLICK,
}
WINDOW = ["window_start", "window_end"]


def _store(spark: SparkSession, root: str) -> CollectionStore:
    return CollectionStore(spark, job_dir(spark, "stream_collections", root))


def _counts(spark: SparkSession, root: str, name: str, counts: dict[str, str], **options: object) -> DataFrame:
    """Counts of all events, in whatever order their files come."""
    use_utc(spark)
    store, events = _store(spark, root), stream_table(spark, root, "wall_events")
    streams.run_to_end(streams.keep_counts(events, store, name, job_dir(spark, f"checkpoints/{name}", root), counts, **options))
    return streams.read_counts(store, name, counts)


def _query_in_order(
    spark: SparkSession, root: str, name: str, counts: dict[str, str], late: Late, files_per_batch: int = 4, **options: object
) -> StreamingQuery:
    """A query that counts events in order of arrival and drops late ones."""
    use_utc(spark)
    lake = job_dir(spark, "landed_events", root)
    land(wall_events(spark, root).drop("presto_ts"), lake)  # no count looks at the text of the time
    events = stream_events(spark, lake, max_files_per_trigger=files_per_batch)
    return streams.keep_counts(events, _store(spark, root), name, job_dir(spark, f"checkpoints/{name}", root), counts, late=late, **options)


def _with_type(rows: DataFrame, event_type: str, *after: str) -> DataFrame:
    return rows.select(*[c for c in after if c in WINDOW], *KEY, F.lit(event_type).alias("event_type"), *[c for c in after if c not in WINDOW])


def wall_stream_daily(spark: SparkSession, root: str) -> DataFrame:
    """Wall impressions per key and exact instant."""
    return _with_type(_counts(spark, root, "streaming", IMPRESSIONS, instants=True), WALL_IMPRESSION, "event_time", "impressions")


def wall_stream_10_days(spark: SparkSession, root: str, files_per_batch: int = 4) -> DataFrame:
    """Wall impressions per key and exact instant, without rows whose ten-day window had ended when they arrived."""
    streams.run_to_end(_query_in_order(spark, root, "streamingPLEASE", IMPRESSIONS, Late("10 days"), files_per_batch, instants=True))
    rows = streams.read_counts(_store(spark, root), "streamingPLEASE", IMPRESSIONS)
    return _with_type(rows, WALL_IMPRESSION, "event_time", "impressions")


def stream_wall_impressions_upsert(spark: SparkSession, root: str, files_per_batch: int = 4) -> DataFrame:
    """Wall impressions per key and 20 minutes, without rows whose window had ended when they arrived."""
    name, late = "stream_wall_impressions", Late("20 minutes")
    streams.run_to_end(_query_in_order(spark, root, name, IMPRESSIONS, late, files_per_batch, size=late.size))
    return streams.read_counts(_store(spark, root), name, IMPRESSIONS).select(*KEY, *WINDOW, "impressions")


def stream_engagement_rate(spark: SparkSession, root: str, files_per_batch: int = 4) -> DataFrame:
    """Post clicks, impressions and their ratio per key and 20 minutes, without rows that came too late."""
    name, late = "stream_engagement_rate", Late("20 minutes")
    streams.run_to_end(_query_in_order(spark, root, name, POSTS, late, files_per_batch, size=late.size))
    rows = streams.read_counts(_store(spark, root), name, POSTS)
    return rows.select(*KEY, *WINDOW, "clicks", "impressions", F.try_divide("clicks", "impressions").alias("rate"))


def wall_stream_2_minutes(spark: SparkSession, root: str, files_per_batch: int = 4) -> DataFrame:
    """Wall impressions per key and two minutes: each window once, when no further row can count in it."""
    return resume_wall_stream(spark, root, 0, files_per_batch, "wall_stream_2_minutes")


def resume_wall_stream(
    spark: SparkSession, root: str, stops: int = 2, files_per_batch: int = 2, name: str = "resumed_wall_stream"
) -> DataFrame:
    """The same windows from a stream that is stopped after a batch, so many times, and started again on its checkpoint."""
    store, late = _store(spark, root), Late("2 minutes")
    begin = lambda **trigger: _query_in_order(
        spark, root, f"{name}_open", IMPRESSIONS, late, files_per_batch, size=late.size, final=name, **trigger
    )
    for _ in range(stops):
        streams.run_one_batch(begin(once=False, poll="1 hour"))
    streams.run_to_end(begin())
    return _with_type(store.read(name), WALL_IMPRESSION, *WINDOW, "impressions")


def stream_running_counts(spark: SparkSession, root: str) -> DataFrame:
    """Wall impressions per key so far."""
    return _with_type(_counts(spark, root, "running_counts", IMPRESSIONS), WALL_IMPRESSION, "impressions")


def stream_rate(spark: SparkSession, root: str) -> DataFrame:
    """Product clicks, impressions and their ratio per key and day."""
    rows = _counts(spark, root, "product_ctr_stream", PRODUCTS, size="1 day")
    return rows.select(*KEY, *WINDOW, "clicks", "impressions", F.try_divide("clicks", "impressions").alias("ctr"))


def reprocess_late_files(spark: SparkSession, root: str) -> DataFrame:
    """Wall impressions per key and 20 minutes, right after every batch of files, however late these come."""
    return _counts(spark, root, "wall_impressions_20m", IMPRESSIONS, size="20 minutes").select(*KEY, *WINDOW, "impressions")


def stream_scan_once(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the feed, each read once."""
    use_utc(spark)
    store, lines = _store(spark, root), stream_table(spark, root, "feed_lines")
    streams.run_to_end(streams.scan_stream(lines, store, "feed_lines", job_dir(spark, "checkpoints/stream_scan_once", root)))
    return store.read("feed_lines").select("source_file", "line_no", "value")


def stream_ingest_feed(spark: SparkSession, root: str) -> DataFrame:
    """The events that the feed's lines decode to."""
    use_utc(spark)
    store, lines = _store(spark, root), stream_table(spark, root, "feed_lines")
    checkpoint = job_dir(spark, "checkpoints/stream_ingest_feed", root)
    streams.run_to_end(streams.ingest_stream(lines, store, "ingested_events", "quarantined_lines", checkpoint))
    return store.read("ingested_events").drop(streams.DAY)


def stream_feed_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The whole live job: decode the feed, set bad lines aside, and count all events per key and 20 minutes."""
    use_utc(spark)
    store, lines = _store(spark, root), stream_table(spark, root, "feed_lines")
    checkpoint = job_dir(spark, "checkpoints/stream_feed_dashboard", root)
    query = streams.ingest_stream(
        lines, store, "live_events", "live_bad_lines", checkpoint, DASHBOARD, "20 minutes", "feed_dashboard"
    )
    streams.run_to_end(query)
    return streams.read_counts(store, "feed_dashboard", DASHBOARD).select(*KEY, *WINDOW, *DASHBOARD)
