"""Reading the raw lake: JSON-lines files in hourly folders ``<root>/yyyy/MM/dd/HH/``.

Lines come back as a line table (``source_file``, ``line_no``, ``value``),
the shape the feed reports and the decoder take, in batch or as a stream.
Paths can be on any Hadoop file system (``s3a://``, ``hdfs://``, local).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wallpulse.functions.columns import as_date, margin_folders
from wallpulse.schema import FILED_EVENT_SCHEMA


class NoFolderError(RuntimeError):
    """None of the folders of a daily scan exists."""


def _path(relative_to: str | None) -> Column:
    """The file's path, below ``relative_to`` if that is given."""
    path = F.col("_metadata.file_path")
    if not relative_to:
        return path
    base = relative_to.rstrip("/") + "/"
    return F.when(F.instr(path, base) > 0, F.substring(path, F.instr(path, base) + F.lit(len(base)), F.lit(1 << 20))).otherwise(path)


def read_lines(spark: SparkSession, path: str, relative_to: str | None = None) -> DataFrame:
    """Every line of every file below ``path``, recursively, as UTF-8 text.

    Large files are read in parts by several tasks. A line's number is its place in its part,
    after the lines of the parts before it. Only line feeds end a line. ``source_file``
    is the file's path, relative to ``relative_to`` when given.
    """
    files = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    part = ["source_file", "_part"]
    lines = files.select(
        _path(relative_to).alias("source_file"), F.col("_metadata.file_block_start").alias("_part"),
        F.monotonically_increasing_id().alias("_place"), "value",
    )
    parts = lines.groupBy(*part).agg(F.min("_place").alias("_first"), F.count("*").alias("_lines"))
    before = Window.partitionBy("source_file").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    number = F.col("_before") + F.col("_place") - F.col("_first") + 1
    return lines.join(parts, part).select("source_file", number.alias("line_no"), "value")


def day_glob(root: str, day: dt.date | str, margin_hours: int = 1) -> str:
    """One brace glob over the folders a daily scan reads: the day plus a margin on each side."""
    folders = ",".join(p.rstrip("/") for p in margin_folders(as_date(day), margin_hours))
    return f"{root.rstrip('/')}/{{{folders}}}"


def read_day(spark: SparkSession, root: str, day: dt.date | str, margin_hours: int = 1) -> DataFrame:
    """Lines filed for ``day`` plus ``margin_hours`` on each side.

    A missing hour folder is skipped by the glob; if none of the folders
    exists the read fails with ``NoFolderError``.
    """
    pattern = day_glob(root, day, margin_hours)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(p)
    if found is None or len(found) == 0:
        raise NoFolderError(f"no folder of {as_date(day)} (with {margin_hours} h margin) under {root}")
    return read_lines(spark, pattern, relative_to=root)


def stream_events(
    spark: SparkSession,
    path: str,
    schema: T.StructType = FILED_EVENT_SCHEMA,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Typed event files as they land below ``path``, with a declared schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(fmt).load(path)
