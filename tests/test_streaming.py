"""Streams: late rows, closed windows, stops and restarts, polling, and what a batch writes."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from tests.lakes import event, write_files
from wallpulse.schema import KEY
from wallpulse.sources.landing import land
from wallpulse.streaming.jobs import Late

D = dt.datetime(2021, 6, 30, 10, 0, 0)
COUNTS = {"impressions": "wall-impression"}


def at(minutes: int, seconds: int = 0) -> dt.datetime:
    return D + dt.timedelta(minutes=minutes, seconds=seconds)


def four_files():
    # Times on 2021-06-30; the last file holds a late event.
    return [
        [event(at(0, 10), source="f0"), event(at(1, 0), source="f0")],
        [event(at(5, 0), source="f1")],
        [event(at(6, 10), source="f2")],
        [event(at(0, 30), source="f3")],
    ]


def rows_of(df):
    return sorted((tuple(r[c] for c in ("window_start", *KEY, "impressions")) for r in df.collect()), key=str)


def short(rows):
    return [(r[0].strftime("%H:%M"), r[-1]) for r in rows]


def expected(files, late: Late):
    """Plain loop over the files: kept counts, and those of closed windows."""
    size = dt.timedelta(minutes=int(late.size.split()[0]))
    delay, greatest, kept = dt.timedelta(seconds=late.delay_seconds), None, {}
    for rows in files:
        rows = [r for r in rows if r["event_type"] == "wall-impression"]
        for r in rows:
            t = r["event_time"].replace(tzinfo=None)
            start = dt.datetime(1970, 1, 1) + (t - dt.datetime(1970, 1, 1)) // size * size
            if greatest is None or start + size > greatest - delay:
                key = (start, *[r[c] for c in KEY])
                kept[key] = kept.get(key, 0) + 1
        greatest = max([t for t in [greatest] if t] + [r["event_time"].replace(tzinfo=None) for r in rows], default=None)
    every = sorted(((*k, n) for k, n in kept.items()), key=str)
    return every, [r for r in every if r[0] + size <= greatest - delay]


def random_files(seed: int, n_files: int):
    rng = random.Random(seed)
    files, arrival = [], D
    keys = [("acme", "w1", "g1", "c1"), ("bolt", "w2", "g1", None), (None, "w3", "g2", "c2")]
    for i in range(n_files):
        arrival += dt.timedelta(minutes=rng.randint(1, 4))
        rows = []
        for _ in range(rng.randint(1, 4)):
            t = arrival - dt.timedelta(seconds=rng.choice([0, 5, 30, 90, 200, 400]) + rng.randint(0, 59))
            t = t.replace(microsecond=rng.choice([0, 250_000]))
            kind = rng.choice(["wall-impression"] * 4 + ["post-click"])
            rows.append(event(t, key=rng.choice(keys), event_type=kind, arrived=arrival, source=f"f{i:03d}"))
        files.append(rows)
    return files


def test_landed_files_keep_source_files_whole_and_in_order(spark, scratch_dir):
    files = random_files(9, 30)
    table = f"{scratch_dir}/table"
    write_files(table, [files[k] for k in range(29, -1, -1) if k < 20])
    lake = f"{scratch_dir}/lake"
    land(spark.read.parquet(table), lake)
    write_files(table, files[20:], start_index=20)
    land(spark.read.parquet(table), lake)
    paths = [os.path.join(d, f) for d, _, fs in os.walk(lake) for f in fs if f.endswith(".parquet")]
    sources = [sorted({r.source_file for r in spark.read.parquet(p).collect()}) for p in sorted(paths, key=os.path.getmtime)]
    assert [s for part in sources for s in part] == [f"f{k:03d}" for k in range(30)]


def test_landing_joins_events_where_they_are(spark, scratch_dir):
    from wallpulse.sources.landing import with_latest

    rows = spark.range(20_000).selectExpr("sha2(string(id), 256) as wall_id", "timestamp_seconds(id) as arrived_at", "concat('f', id % 20) as source_file")
    rows.write.parquet(f"{scratch_dir}/events")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50000")  # less than the events, more than their files
    try:
        out = with_latest(spark.read.parquet(f"{scratch_dir}/events"), f"{scratch_dir}/order")
        plan = out._jdf.queryExecution().executedPlan().toString()
        latest = {(r.source_file, r.s) for r in out.selectExpr("source_file", "unix_seconds(_latest) as s").distinct().collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan
    assert latest == {(f"f{k}", 19_980 + k) for k in range(20)}
