"""An event table as a lake that a stream reads in order of arrival.

A stream that drops late rows must see every source file whole and after those that arrived
before it, which the files of a table don't promise. ``land`` deals the rows out anew and
gives the new files rising modification times, the order in which streams take files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER = ["_latest", "source_file"]


def _file_system(spark: SparkSession, path: str):
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop, hadoop(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def with_latest(events: DataFrame, folder: str) -> DataFrame:
    """Events with the latest arrival in their source file.

    These times are written to ``folder`` first: Spark then knows how few they are, and the join
    leaves the events where they are instead of shuffling and sorting all of them.
    """
    events.groupBy("source_file").agg(F.max("arrived_at").alias("_latest")).write.parquet(folder)
    return events.join(events.sparkSession.read.parquet(folder), "source_file")


def land(events: DataFrame, lake: str, rows_per_file: int = 2_000_000, least_files: int = 8) -> None:
    """Add the source files that ``lake`` doesn't have yet, by their latest ``arrived_at``, ties by name.

    Each call adds one folder, which appears all at once: a call that dies leaves nothing behind that a
    stream would read. It needs a file system that lets modification times be set, such as HDFS.
    """
    spark, target = events.sparkSession, f"{lake}/{{}}"
    path, fs = _file_system(spark, lake)
    earlier = len(fs.listStatus(path(lake))) if fs.exists(path(lake)) else 0
    if earlier:
        landed = spark.read.schema(events.schema).option("recursiveFileLookup", "true").parquet(lake)
        events = events.join(landed.select("source_file").distinct(), "source_file", "left_anti").select(*events.columns)
    n = events.count()
    if not n:
        return
    files = max(least_files, -(-n // rows_per_file))
    staging = f"{lake.rstrip('/')}-staging/{uuid.uuid4().hex}"
    ordered = with_latest(events, f"{staging}-order").repartitionByRange(files, *ORDER)
    ordered.select(*events.columns).write.parquet(staging)
    parts = sorted(s.getPath().getName() for s in fs.listStatus(path(staging)) if s.getPath().getName().startswith("part-"))
    for k, name in enumerate(parts):
        fs.setTimes(path(f"{staging}/{name}"), (earlier * 1_000_000 + k + 1) * 1000, -1)
    fs.mkdirs(path(lake))
    if not fs.rename(path(staging), path(target.format(f"{earlier:06d}"))):
        raise RuntimeError(f"could not add files to {lake}")
