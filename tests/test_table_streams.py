"""The stream jobs over the tables equal their reference SQL, and reruns add nothing."""

from __future__ import annotations

from pathlib import Path

import pytest

from wallpulse.streaming import tables as stream_jobs
from tests.compare import diff, duckdb_rows, spark_rows

SQL_DIR = Path(__file__).resolve().parents[1] / "wallpulse" / "streaming" / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_stream_job_matches_reference_sql(spark, roots, name, root_name):
    root = roots[root_name]
    result = getattr(stream_jobs, name)(spark, root)
    columns = result.columns
    got = spark_rows(result, columns)
    want = duckdb_rows(root, (SQL_DIR / f"{name}.sql").read_text(), columns)
    assert got == want, diff(got, want)
    # A second run on the same checkpoint reads no file again and changes nothing.
    again = spark_rows(getattr(stream_jobs, name)(spark, root), columns)
    assert again == got


def test_ingest_stream_equals_batch_ingest(spark, roots):
    from wallpulse import jobs

    root = roots["sf0.001"]
    live = stream_jobs.stream_ingest_feed(spark, root)
    batch = jobs.ingest_feed_lines(spark, root)
    cols = batch.columns
    assert spark_rows(live, cols) == spark_rows(batch, cols)


def test_added_files_are_read(spark, roots, scratch_dir):
    events = spark.read.parquet(f"{roots['sf0.001']}/wall_events.parquet")
    table = f"{scratch_dir}/wall_events.parquet"
    total = lambda: stream_jobs.stream_running_counts(spark, scratch_dir).selectExpr("sum(impressions)").first()[0]
    want = events.where("event_type = 'wall-impression'").count()
    events.write.parquet(table)
    assert total() == want
    events.write.mode("append").parquet(table)
    assert total() == 2 * want
