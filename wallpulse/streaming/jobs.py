"""Counts and tables that streams keep current.

Each job is a ``readStream`` query with a checkpoint, whose micro-batches are added to a
collection. A batch's counts are written beside the earlier ones and summed up when read, so
a batch never reads or rewrites what came before it. Spark replays a batch that was cut
short, and the collection skips a batch it already has: stops and restarts neither lose nor
repeat a row.

Late rows are dropped by one rule, whatever the number of files in a batch. Files are taken
in order of arrival, and a row is late if its window ended at or before the greatest event
time in all earlier files. That time is kept in the collection, in the commit that adds the batch.

With ``once=True`` a job processes the files present and stops; otherwise it looks for new
ones every ``poll``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wallpulse.functions.decode import STATUS_BAD, STATUS_EVENT, decode_lines
from wallpulse.operators.filters import of_type, with_event_time
from wallpulse.operators.windows import tumble, window_bounds
from wallpulse.plans.feed import DECODED_COLUMNS, LINE_COLUMNS, with_folder
from wallpulse.plans.replay import with_lateness
from wallpulse.schema import KEY
from wallpulse.sinks.store import CollectionStore

POLL = "10 seconds"
DAY = "day"
#: Greatest event time so far, in microseconds since 1970, among a collection's facts.
GREATEST = "greatest_event_us"


@dataclass(frozen=True)
class Late:
    """Windows that close: rows for one that ended ``delay_seconds`` before the latest event are dropped."""

    size: str
    delay_seconds: int = 0


def start(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], once: bool, poll: str) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime=poll)).start()


# -- counts --------------------------------------------------------------------
def counted(events: DataFrame, counts: dict[str, str], size: str | None = None, instants: bool = False) -> DataFrame:
    """Events per KEY and, if given, window or exact instant: a column for each entry of ``counts`` (name to event type)."""
    by: list[str | Column] = list(KEY)
    if instants:
        by.append("event_time")
    elif size:
        by.append(tumble("event_time", size).alias("window"))
    numbers = [F.count_if(F.col("event_type") == kind).alias(name) for name, kind in counts.items()]
    out = of_type(events, *counts.values()).groupBy(*by).agg(*numbers)
    if size and not instants:
        out = window_bounds(out)
    return out.select(*[c for c in out.columns if c not in counts], *counts)


def totals(parts: DataFrame, counts: dict[str, str]) -> DataFrame:
    """One row per key from the counts of many batches."""
    keys = [c for c in parts.columns if c not in counts]
    return parts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])


def _with_day(rows: DataFrame) -> DataFrame:
    """The UTC day a row is stored under; rows without a time are spread by their key."""
    time = next((c for c in ("window_start", "event_time") if c in rows.columns), None)
    return rows.withColumn(DAY, F.to_date(time).cast("string") if time else F.pmod(F.xxhash64(*KEY), F.lit(16)).cast("string"))


def keep_counts(
    events: DataFrame,
    store: CollectionStore,
    name: str,
    checkpoint: str,
    counts: dict[str, str],
    size: str | None = None,
    instants: bool = False,
    late: Late | None = None,
    final: str | None = None,
    once: bool = True,
    poll: str = POLL,
) -> StreamingQuery:
    """Keep the counts of a stream of events in the collection ``name``; read them with ``read_counts``.

    Without ``late`` no row is dropped. With ``final``, every window goes to the collection of that
    name once no further row can count in it, and its counts are then dropped from ``name``.
    """

    def handler(batch: DataFrame, batch_id: int) -> None:
        last = store.last_batch(name)
        if last is None or last < batch_id:
            facts, rows = store.meta(name), of_type(batch, *counts.values())
            if size or instants:
                rows = with_event_time(rows)
            if late:
                seen = facts.get(GREATEST)
                newest = rows.agg(F.max(F.unix_micros("event_time"))).first()[0]
                facts = {GREATEST: max((t for t in (seen, newest) if t is not None), default=None)}
                marked = with_lateness(batch, late.size, late.delay_seconds, tuple(counts.values()), seen)
                rows = marked.where(~F.col("late"))
            store.append_partitions(name, _with_day(counted(rows, counts, size, instants)), DAY, batch=batch_id, meta=facts)
            store.fold_partitions(name, lambda parts: totals(parts, counts))
        if final:
            _close_windows(store, name, final, counts, late)

    return start(events, checkpoint, handler, once, poll)


def _close_windows(store: CollectionStore, name: str, final: str, counts: dict[str, str], late: Late) -> None:
    """Move the windows that have ended since the last time to the collection ``final``.

    How far that collection has come is its batch number, so windows are added once even if two
    runs get here at the same time.
    """
    greatest = store.meta(name).get(GREATEST)
    if greatest is None:
        return
    until, since = greatest - late.delay_seconds * 1_000_000, store.last_batch(final)
    if since is None or since < until:
        end = F.unix_micros("window_end")
        closed = totals(store.read(name), counts).where((end <= until) & (F.lit(since is None) | (end > F.lit(since or 0))))
        store.append_partitions(final, closed, DAY, batch=until)
    started = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=until) - pd.Timedelta(late.size)
    store.drop_partitions(name, lambda day: day < started.date().isoformat())


def read_counts(store: CollectionStore, name: str, counts: dict[str, str]) -> DataFrame:
    """The counts so far, a row per key."""
    return totals(store.read(name), counts).drop(DAY)


# -- tables ----------------------------------------------------------------------
def scan_stream(lines: DataFrame, store: CollectionStore, collection: str, checkpoint: str, once: bool = True, poll: str = POLL) -> StreamingQuery:
    """Copy every line of every new file into ``collection`` exactly once; equal lines each stay."""

    def handler(batch: DataFrame, batch_id: int) -> None:
        store.append_partitions(collection, _by_arrival(batch.select(*LINE_COLUMNS)), DAY, batch=batch_id)

    return start(lines, checkpoint, handler, once, poll)


def _by_arrival(rows: DataFrame, root: str = "data-json/") -> DataFrame:
    """Rows with the day of their file's folder, as ``yyyy-MM-dd``."""
    return rows.withColumn(DAY, F.translate(F.substring("source_file", len(root) + 1, 10), "/", "-"))


def ingest_stream(
    lines: DataFrame,
    store: CollectionStore,
    events: str,
    bad_lines: str,
    checkpoint: str,
    counts: dict[str, str] | None = None,
    size: str | None = None,
    dashboard: str | None = None,
    once: bool = True,
    poll: str = POLL,
    root: str = "data-json/",
) -> StreamingQuery:
    """Decode new feed files into the event collection, and set bad lines aside with file and line number.

    With ``dashboard``, that collection also has the ``counts`` of all events per key and window. Each
    collection notes the batches it has, so a run that dies between two writes makes up for the missing one.
    """

    def handler(batch: DataFrame, batch_id: int) -> None:
        decoded = with_folder(decode_lines(batch), root).persist()
        good = decoded.where(F.col("decode_status") == STATUS_EVENT).select(*DECODED_COLUMNS, "folder")
        bad = decoded.where(F.col("decode_status") == STATUS_BAD).select(*LINE_COLUMNS, F.col("decode_reason").alias("reason"))
        try:
            store.append_partitions(bad_lines, _by_arrival(bad, root), DAY, batch=batch_id)
            store.append_partitions(events, _by_arrival(good, root), DAY, batch=batch_id)
            if dashboard:
                store.append_partitions(dashboard, _with_day(counted(with_event_time(good), counts, size)), DAY, batch=batch_id)
                store.fold_partitions(dashboard, lambda parts: totals(parts, counts))
        finally:
            decoded.unpersist()

    return start(lines, checkpoint, handler, once, poll)


# -- running ---------------------------------------------------------------------
def run_to_end(query: StreamingQuery, timeout_seconds: int | None = None) -> None:
    """Wait for a run-once query to finish and surface its error, if any."""
    query.awaitTermination(timeout_seconds)
    exc = query.exception()
    if exc is not None:
        raise exc


def run_one_batch(query: StreamingQuery) -> None:
    """Stop a polling query as soon as it waits for its next turn."""
    while query.isActive and not query.status["message"].startswith("Waiting for next trigger"):
        query.awaitTermination(0.1)
    query.stop()
    run_to_end(query)
