"""Reading the Parquet tables of a data root (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data root; columns are pruned and filters pushed into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def wall_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed events as filed in the lake, with ``arrived_at`` and ``source_file``."""
    return read_table(spark, root, "wall_events")


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw feed lines: ``source_file``, ``line_no``, ``value``, ``modified_at``."""
    return read_table(spark, root, "feed_lines")


def impression_docs(spark: SparkSession, root: str) -> DataFrame:
    """The stored 20-minute wall impression documents."""
    return read_table(spark, root, "impression_docs")


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int = 64) -> DataFrame:
    """The rows of a table's files as a stream, so that a later run reads only files added since.

    A table stored as a single file is picked out of the data root by its name.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    is_folder = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop).isDirectory()
    reader = spark.readStream.schema(read_table(spark, root, name).schema).option("maxFilesPerTrigger", str(files_per_batch))
    if is_folder:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
