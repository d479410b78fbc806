"""Properties: closed forms equal the literal joins, window grains roll up, arithmetic rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from wallpulse.functions.columns import int_div
from wallpulse.operators.aggregates import count_by_instant, count_by_window
from wallpulse.operators.filters import of_type, report_day_rows, with_event_time
from wallpulse.schema import KEY, WALL_IMPRESSION
from wallpulse.sources.tables import wall_events


@pytest.fixture(params=["sf0.001", "odd"])
def events(request, spark, roots):
    return wall_events(spark, roots[request.param])


def _groups(events, day, event_type, name):
    rows = with_event_time(of_type(report_day_rows(events, day), event_type))
    return count_by_instant(rows, KEY, name=name)


def test_instant_counts_roll_up_to_window_counts(events):
    rows = with_event_time(of_type(events, WALL_IMPRESSION))
    instants = count_by_instant(rows, KEY, name="n")
    rolled = instants.groupBy(*KEY, F.window("event_time", "20 minutes").start.alias("window_start")).agg(
        F.sum("n").alias("n")
    )
    windows = count_by_window(rows, KEY, "20 minutes", name="n")
    cols = [*KEY, "window_start", "n"]
    assert spark_rows(rolled, cols) == spark_rows(windows, cols)


def test_wall_impressions_law_sum_equals_rows(events):
    from wallpulse.plans.metrics import wall_impressions

    total = wall_impressions(events).agg(F.sum("impressions")).first()[0]
    rows = with_event_time(of_type(events, WALL_IMPRESSION)).count()
    assert total == rows


def test_integer_division_truncates_toward_zero(spark):
    df = spark.createDataFrame([(-400, 12), (400, 12), (7, 0), (-7, 2)], "a long, b long")
    got = [r.q for r in df.select(int_div("a", "b").alias("q")).collect()]
    assert got == [-33, 33, None, -3]


def test_wall_pairs_are_written_once_and_keyed_by_their_groups(spark, scratch_dir):
    from wallpulse import jobs

    folder, day = "2021/06/30/10/a.json", "2021-06-30 10:00:0"
    walls = [("hot", "product-click", 4), ("hot", "product-impression", 5), ("alone", "product-click", 2), (None, "product-click", 1), (None, "product-impression", 1)]
    rows = [("b", wall, None, "c", kind, f"{day}{k}", folder) for wall, kind, n in walls for k in range(n)]
    events = spark.createDataFrame(rows, "brand string, wall_id string, wallgroup_id string, campaign_id string, event_type string, presto_ts string, source_file string")
    events.selectExpr("*", "timestamp(presto_ts) as event_time", "timestamp(presto_ts) as arrived_at").write.parquet(f"{scratch_dir}/wall_events.parquet")
    result = jobs.product_clicks_with_impressions(spark, scratch_dir)
    store = jobs.collection_store(spark, scratch_dir)
    docs = store.read(jobs.CTR_PAIRS_TODAY)
    assert not store.exists(f"{jobs.CTR_PAIRS_TODAY}-rows")
    assert result.count() == docs.count() == docs.select("_id").distinct().count() == 4 * 5 + 2 + 1
    columns = lambda df, *names: sorted(map(str, df.select(*names).collect()))
    assert columns(docs.selectExpr("WALL_ID w", "CLICKS c", "IMPRESSIONS i"), "w", "c", "i") == columns(result.selectExpr("wall_id w", "clicks c", "impressions i"), "w", "c", "i")
