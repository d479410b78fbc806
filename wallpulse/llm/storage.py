"""Folders of intermediate tables, below the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import shared_dir


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder of this run alone; its files outlive lost executors and the run itself."""
    return f"{shared_dir(spark)}/wallpulse/{job}/{uuid.uuid4().hex}"


def written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """The table written as Parquet and read back, so that no later step computes it again."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def settled(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Like ``written``, and the shuffle files behind the table are freed at once.

    Spark otherwise keeps them until the driver collects garbage, while the next step fills the disks.
    """
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        return written(df, folder, name)
    finally:
        conf.set(FREE_SHUFFLES, before)
