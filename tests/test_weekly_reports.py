"""Weekly, hourly and gap reports over a few made-up events, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

from tests.lakes import event, write_files
from wallpulse.plans import analytics

ACME, BOLT = ("acme", "w1", "g1", "c1"), ("bolt", "w2", None, None)


def _events(spark, folder, rows):
    write_files(os.path.join(folder, "events"), [[event(dt.datetime.fromisoformat(t), key, kind) for t, key, kind in rows]])
    return spark.read.parquet(os.path.join(folder, "events"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_weekly_funnel(spark, scratch_dir):
    events = _events(spark, scratch_dir, [
        ("2021-06-06T23:59:59", ACME, "wall-impression"),
        ("2021-06-07T00:00:00", ACME, "wall-impression"),
        ("2021-06-13T12:00:00", ACME, "wall-impression"),
        ("2021-06-13T12:00:00", ACME, "product-impression"),
        ("2021-06-13T12:00:00", BOLT, "product-impression"),
        ("2021-06-14T00:00:00", ACME, "product-click"),
        ("2021-06-14T00:00:00", ACME, "post-click"),
    ])
    assert _rows(analytics.wall_funnel_weekly(events)) == [
        ("g1", dt.date(2021, 5, 31), 1, 0, 0, 0.0, None),
        ("g1", dt.date(2021, 6, 14), 0, 0, 1, None, None),
        ("g1", dt.date(2021, 6, 7), 2, 1, 0, 0.5, 0.0),
    ]


def test_ctr_beside_the_week_before(spark, scratch_dir):
    none = (None, "w", None, None)
    events = _events(spark, scratch_dir, [
        ("2021-06-01T10:00:00", none, "product-impression"),
        ("2021-06-01T10:00:00", none, "product-impression"),
        ("2021-06-01T11:00:00", none, "product-click"),
        ("2021-06-02T11:00:00", none, "product-impression"),
        ("2021-06-08T11:00:00", none, "product-click"),
        ("2021-06-08T11:00:00", ACME, "product-click"),
    ])
    assert _rows(analytics.brand_ctr_vs_previous_week(events)) == [
        ("acme", dt.date(2021, 6, 8), 1, 0, None, 0, 0, None),
        (None, dt.date(2021, 6, 1), 1, 2, 0.5, 0, 0, None),
        (None, dt.date(2021, 6, 2), 0, 1, 0.0, 0, 0, None),
        (None, dt.date(2021, 6, 8), 1, 0, None, 1, 2, 0.5),
    ]


def test_engagement_follows_the_local_clock(spark, scratch_dir):
    events = _events(spark, scratch_dir, [
        ("2021-06-27T22:30:00", ACME, "post-click"),
        ("2021-06-20T22:10:00", ACME, "post-impression"),
        ("2021-06-20T21:59:00", ACME, "post-impression"),
    ])
    assert _rows(analytics.engagement_by_hour_of_week(events)) == [("acme", 1, 0, 1, 1, 1.0), ("acme", 7, 23, 0, 1, 0.0)]


def test_clicks_belong_to_the_last_impression(spark, scratch_dir):
    events = _events(spark, scratch_dir, [
        ("2021-06-01T09:00:00", BOLT, "product-click"),
        ("2021-06-01T10:00:00", BOLT, "product-impression"),
        ("2021-06-01T10:00:00", BOLT, "product-impression"),
        ("2021-06-01T10:00:00", BOLT, "product-click"),
        ("2021-06-04T10:00:01.500", BOLT, "product-click"),
        ("2021-06-04T10:00:01.500", BOLT, "product-click"),
        ("2021-06-04T10:00:02", BOLT, "product-impression"),
        ("2021-06-03T10:00:00", ACME, "product-impression"),
    ])
    got = analytics.attribute_product_clicks(events).orderBy("click_time").select("clicks", "delay_seconds").collect()
    assert [tuple(r) for r in got] == [(1, None), (1, 0.0), (2, 3 * 86400 + 1.5)]


def test_silent_walls(spark, scratch_dir):
    events = _events(spark, scratch_dir, [
        ("2021-06-01T10:10:00", ACME, "wall-impression"),
        ("2021-06-02T10:10:00", ACME, "odd"),
        ("2021-06-02T10:40:00", ACME, "odd"),
        ("2021-06-03T10:40:00.001", ACME, "wall-impression"),
        ("2021-06-05T10:40:00", BOLT, "wall-impression"),
    ])
    got = analytics.wall_outages(events).orderBy("silent_from").select("wall_id", "silent_until", "hours").collect()
    assert [(r.wall_id, r.silent_until is None, round(r.hours, 3)) for r in got] == [("w1", False, 24.0), ("w1", True, 48.0)]
