"""Field profile, merged feed files and erasure; lines are made up for the tests."""

from __future__ import annotations

from wallpulse import jobs

LINES = [
    ("10/a", '{"BRAND":"a","brand":1,"x":{"y":[1]},"z":[],"n":null,"t":true}'),
    ("10/a", '{"BRAND":"b","BRAND":"c","\\u0042RAND":2.5}'),
    ("11/b", "{BRAND:null}"),
    ("11/b", '{"BRAND":"a"} {"BRAND":"b"}'),
    ("11/b", "[1]"),
    ("11/b", '{"BRAND":'),
    ("11/b", "  \r"),
    ("11/b", ""),
    ("11/b", ""),
]


def feed_of(spark, lines):
    rows = [(f"data-json/2021/06/30/{f}.json", k, v) for k, (f, v) in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no long, value string")


def test_nothing_is_left_to_erase(spark, roots):
    root = roots["sf0.001"]
    report = jobs.erase_brand(spark, root).collect()
    assert {r.table_name for r in report} == {"wall_events", "feed_lines", "impression_docs"}
    store = jobs.CollectionStore(spark, jobs.job_dir(spark, "erased", root))
    for name in ("wall_events", "feed_lines", "impression_docs"):
        kept, before = store.read(name), spark.read.parquet(f"{root}/{name}.parquet")
        assert kept.columns == before.columns
        assert before.count() - kept.count() == sum(r.rows_erased for r in report if r.table_name == name)
        kept.write.parquet(f"{store.root}/again/{name}.parquet")
    assert jobs.erase_brand(spark, f"{store.root}/again").count() == 0
