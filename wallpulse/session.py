"""Session settings the jobs rely on, and where jobs keep their output."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Day boundaries, ``to_date`` and timestamp text in every report are UTC;
    event-time windows are epoch aligned regardless of the zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or a directory set with
    ``SparkContext.setCheckpointDir``).  Only when neither is set and the
    session runs in local mode, as in a test, a fresh folder is created and
    registered; on a cluster a machine-local folder would not be shared, so
    the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, S3) for the job outputs")
    local = tempfile.mkdtemp(prefix="wallpulse-ckpt-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


# Version of the folder layout below the shared folder.  A change in how jobs
# lay out collections, lakes or stream checkpoints gets a new number, so state
# written by an older layout is never read as if it were current.
STATE_LAYOUT = 10


def job_dir(spark: SparkSession, job: str, source_root: str) -> str:
    """Folder for one job's collections and checkpoints over one input root.

    Output of runs over different inputs never mixes: the folder name carries
    a digest of the input root.
    """
    digest = hashlib.sha1(source_root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/wallpulse/layout-{STATE_LAYOUT}/{digest}/{job}"
