"""Line numbers of lake files that several tasks read."""

from __future__ import annotations

import os

from wallpulse.sources.lake import read_lines


def test_a_file_read_in_parts_keeps_its_line_numbers(spark, scratch_dir):
    texts = {
        "2021/06/30/10/a.json": [f"{k} " + "x" * (k % 97) for k in range(2000)],
        "2021/06/30/11/b.json": ["", "one\r", "  ", "", "last without a line feed"],
    }
    for name, lines in texts.items():
        os.makedirs(os.path.dirname(f"{scratch_dir}/lake/{name}"), exist_ok=True)
        with open(f"{scratch_dir}/lake/{name}", "w", newline="") as f:
            f.write("\n".join(lines))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "10000")
    try:
        rows = read_lines(spark, f"{scratch_dir}/lake", relative_to=f"{scratch_dir}/lake")
        got = {(r.source_file, r.line_no): r.value for r in rows.collect()}
        tasks = spark.read.text(f"{scratch_dir}/lake/2021/06/30/10/a.json").rdd.getNumPartitions()
    finally:
        spark.conf.set(setting, before)
    assert tasks > 5
    assert got == {(name, k + 1): line for name, lines in texts.items() for k, line in enumerate(lines)}
