"""Incremental ingest: a rerun reads only files it has not ingested; the event table equals a full decode.

All lines here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from tests.compare import spark_rows
from wallpulse import jobs

UTC = dt.timezone.utc


def _line(brand: str, t: str) -> str:
    return (
        '{"BRAND":"%s","WALL_ID":"w1","WALLGROUP_ID":"g1","EVENT_TYPE":"wall-impression",'
        '"ISOTIMESTAMP":"%sZ","PRESTOTIMESTAMP":"%s"}' % (brand, t.replace(" ", "T"), t)
    )


def _write(folder: str, part: int, files: dict[str, list[str]]) -> None:
    rows = [
        {"source_file": f, "line_no": i + 1, "value": v, "modified_at": dt.datetime(2021, 6, 30, tzinfo=UTC)}
        for f, values in files.items()
        for i, v in enumerate(values)
    ]
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows), os.path.join(folder, f"part-{part}.parquet"))


def test_rerun_reads_only_new_files(spark, scratch_dir):
    root = os.path.join(scratch_dir, "root")
    table = os.path.join(root, "feed_lines.parquet")
    _write(table, 0, {
        "data-json/2021/06/30/10/a.json": [_line("acme", "2021-06-30 10:00:00.000"), "", "{broken"],
        "data-json/2021/06/30/11/b.json": ["   "],
    })
    first = jobs.ingest_feed_lines(spark, root)
    assert first.count() == 1
    _write(table, 1, {"data-json/2021/07/01/00/c.json": [_line("bolt", "2021-06-30 23:59:00.000"), "null"]})
    second = jobs.ingest_feed_lines(spark, root)
    cols = ["source_file", "line_no", "brand", "event_time", "folder"]
    full = jobs.decode_events(spark, root).withColumn("folder", F.substring("source_file", 11, 13))
    assert spark_rows(second, cols) == spark_rows(full, cols)
    # The second run stored records of the new file only.
    store = jobs.collection_store(spark, root)
    head = store.latest("ingested_lines")
    last_write = max(v for versions in head["partitions"].values() for v in versions)
    newest = spark.read.parquet(f"{store.path('ingested_lines')}/store_version={last_write}")
    assert {r.source_file for r in newest.select("source_file").distinct().collect()} == {"data-json/2021/07/01/00/c.json"}
    # A third run over the same files adds nothing.
    third = jobs.ingest_feed_lines(spark, root)
    assert spark_rows(third, cols) == spark_rows(second, cols)
