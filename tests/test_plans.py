"""Physical plans: metrics stay join-free and JVM-only; daily filters reach the Parquet scan."""

from __future__ import annotations

import pytest

from wallpulse.plans import analytics, collections, metrics, quality
from wallpulse.sources.tables import wall_events


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda ev: metrics.wall_impressions(ev),
        lambda ev: metrics.product_ctr(ev),
        lambda ev: metrics.engagement_rate(ev),
        lambda ev: metrics.wall_change(ev, "2021-06-30"),
    ],
)
def test_metrics_have_no_join_and_no_python(spark, roots, build):
    plan = _plan(build(wall_events(spark, roots["sf0.001"])))
    assert "Join" not in plan
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    ("build", "ranges"),
    [
        (lambda ev: collections.backfill_instant_counts(ev, "2021-06-02", "2021-06-03"), ["presto_ts,2021-06-02", "source_file,2021/06/01/23"]),
        (lambda ev: analytics.wall_change_daily_series(ev, "2021-06-02", "2021-06-03"), ["presto_ts,2021-06-01", "source_file,2021/05/31/23"]),
        (lambda ev: quality.missed_by_day_margin(ev, "2021-06-02", "2021-06-03"), ["presto_ts,2021-06-02"]),
        (lambda ev: analytics.impressions_week_over_week(ev, "2021-06-07", "2021-06-14"), ["event_time,2021-05-31"]),
        (lambda ev: analytics.impression_anomalies(ev, "2021-06-08", "2021-06-09"), ["event_time,2021-06-01"]),
    ],
)
def test_range_reports_read_only_their_range(spark, roots, build, ranges):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = _plan(build(wall_events(spark, roots["sf0.001"])))
    for scan in (line for line in plan.splitlines() if "FileScan parquet" in line):
        pushed = scan.split("PushedFilters: ")[1].split("], ")[0]
        assert all(f"GreaterThanOrEqual({r}" in pushed for r in ranges), pushed
