"""The collection store: upserts merge by id, replays are skipped, partition writes replace only their days."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.lakes import event, write_files


def _state(store, name):
    return sorted(((r.k, r.n) for r in store.read(name).collect()), key=str)


def test_each_stored_day_stands_alone(spark, scratch_dir):
    from wallpulse import jobs

    day = lambda d: dt.datetime(2021, 6, d, 10)
    filed = lambda d, **more: event(day(d), source=f"2021/06/{d}/10/f.json", **more)
    table = os.path.join(scratch_dir, "root", "wall_events.parquet")
    write_files(table, [[filed(20), filed(20, key=("bolt", "w2", "g2", None)), filed(29), filed(30)]])
    root = os.path.dirname(table)
    d20, d30 = dt.date(2021, 6, 20), dt.date(2021, 6, 30)
    for write in (jobs.write_wall_impression_docs, jobs.wall_impressions_today):
        assert write(spark, root, d20).count() == 2
        assert write(spark, root, d30).count() == 1
    assert [r.DIFFERENCE for r in jobs.write_wall_change_docs(spark, root, d30).collect()] == [0]
    assert jobs.write_wall_change_docs(spark, root, d20).count() == 0
    assert jobs.backfill_daily_reports(spark, root, d20, d30).count() == 4
    assert [r.day for r in jobs.backfill_daily_reports(spark, root, d30, d30).collect()] == [d30]


def test_impression_merge_twice_gives_the_same_collection(spark, roots):
    from tests.compare import spark_rows
    from wallpulse import jobs

    first = jobs.upsert_impression_docs(spark, roots["sf0.001"])
    cols = first.columns
    once = spark_rows(first, cols)
    assert spark_rows(jobs.upsert_impression_docs(spark, roots["sf0.001"]), cols) == once


def test_repair_keeps_one_latest_document_per_key(spark, roots):
    from wallpulse import jobs

    kept = jobs.repair_impression_docs(spark, roots["odd"])
    key = ["brand", "wall_id", "wallgroup_id", "campaign_id", "window_start"]
    assert kept.count() == kept.select(*key).distinct().count()
    docs = spark.read.parquet(f"{roots['odd']}/impression_docs.parquet")
    latest = docs.groupBy(*key).agg(F.max("written_at").alias("w"))
    joined = kept.join(latest, [kept[k].eqNullSafe(latest[k]) for k in key])
    assert joined.where(F.col("written_at") < F.col("w")).count() == 0
