"""Reports whose result is approximate or learned, checked against their error bounds and laws."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from wallpulse import jobs

ROOTS = ["sf0.001", "sf0.01", "odd"]


def _duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW wall_events AS SELECT * FROM read_parquet('{root}/wall_events.parquet')")
    con.execute(f"CREATE VIEW feed_lines AS SELECT * FROM read_parquet('{root}/feed_lines.parquet')")
    return con


@pytest.mark.parametrize("root_name", ROOTS)
def test_lag_percentiles_within_rank_error(spark, roots, root_name):
    root = roots[root_name]
    got = {(r.brand, r.day): r for r in jobs.arrival_lag_percentiles(spark, root).collect()}
    con = _duck(root)
    lags = con.sql(
        """SELECT brand, CAST(timezone('UTC', arrived_at) AS DATE) AS day,
                  (epoch_ms(arrived_at) - epoch_ms(event_time)) / 1000.0 AS lag
           FROM wall_events WHERE event_time IS NOT NULL"""
    ).fetchall()
    groups: dict = {}
    for brand, day, lag in lags:
        groups.setdefault((brand, day), []).append(lag)
    assert set(groups) == set(got)
    for key, values in groups.items():
        row, n = got[key], len(values)
        assert row.events == n
        for q, v in ((0.5, row.p50_lag_seconds), (0.95, row.p95_lag_seconds), (0.99, row.p99_lag_seconds)):
            assert v in values
            below = sum(1 for x in values if x <= v + 1e-9)
            above = sum(1 for x in values if x >= v - 1e-9)
            assert below >= (q - 0.01) * n - 1e-9 and above >= (1 - q - 0.01) * n - 1e-9


@pytest.mark.parametrize("root_name", ROOTS)
def test_distinct_walls_within_five_percent_or_two(spark, roots, root_name):
    root = roots[root_name]
    got = {(r.brand, r.day): r.walls_estimate for r in jobs.distinct_walls_per_brand_approx(spark, root).collect()}
    exact = _duck(root).sql(
        """SELECT brand, CAST(timezone('UTC', event_time) AS DATE), count(DISTINCT wall_id) FROM wall_events
           WHERE brand IS NOT NULL AND wall_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    assert len(exact) == len(got)
    for brand, day, n in exact:
        assert abs(got[(brand, day)] - n) <= max(0.05 * n, 2)


@pytest.mark.parametrize("root_name", ROOTS)
def test_heavy_hitters_bounds(spark, roots, root_name):
    root = roots[root_name]
    got = {r.wall_id: r.estimated_impressions for r in jobs.heavy_hitter_walls_approx(spark, root).collect()}
    counts = dict(
        _duck(root).sql(
            "SELECT wall_id, count(*) FROM wall_events WHERE event_type = 'wall-impression' AND wall_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    n = sum(counts.values())
    for wall, c in counts.items():
        if c >= 0.01 * n:
            assert wall in got
        if c < 0.005 * n:
            assert wall not in got
    for wall, est in got.items():
        assert abs(est - counts[wall]) <= 0.001 * n


@pytest.mark.parametrize("root_name", ROOTS)
def test_forecast_beats_seven_day_mean(spark, roots, root_name):
    root = roots[root_name]
    predicted = {r.wall_id: r.predicted for r in jobs.impressions_forecast(spark, root).collect()}
    con = _duck(root)
    daily = con.sql(
        """SELECT wall_id, CAST(timezone('UTC', event_time) AS DATE) AS d, count(*) FROM wall_events
           WHERE event_type = 'wall-impression' AND wall_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    import datetime as dt

    c = {(w, d): n for w, d, n in daily}
    day = dt.date(2021, 6, 30)
    walls = {w for w, _, _ in daily}
    eligible = {
        w for w in walls if sum(1 for k in range(1, 15) if c.get((w, day - dt.timedelta(days=k)), 0) > 0) >= 7
    }
    assert set(predicted) == eligible
    assert all(p >= 0 for p in predicted.values())
    ours = sum(abs(predicted[w] - c.get((w, day), 0)) for w in eligible)
    base = sum(abs(sum(c.get((w, day - dt.timedelta(days=k)), 0) for k in range(1, 8)) / 7 - c.get((w, day), 0)) for w in eligible)
    assert ours <= base + 1e-9


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
def test_feed_lines_split_into_blank_events_and_bad(spark, roots, root_name):
    root = roots[root_name]
    lines = spark.read.parquet(f"{root}/feed_lines.parquet")
    events = jobs.decode_events(spark, root)
    bad = jobs.quarantine_feed_lines(spark, root)
    quality = jobs.feed_quality_report(spark, root)
    totals = quality.agg(*[F.sum(c).alias(c) for c in ("lines", "blank_lines", "bad_lines", "events")]).first()
    assert totals.lines == lines.count() == totals.blank_lines + totals.bad_lines + totals.events
    assert totals.events == events.count()
    assert totals.bad_lines == bad.count()
    assert events.select("source_file", "line_no").intersect(bad.select("source_file", "line_no")).count() == 0
