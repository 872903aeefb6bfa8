"""Session helpers: a shared working folder for tables that jobs write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


# Session settings the jobs are designed for on a large cluster.  Partition
# counts are a starting point for inputs of tens of terabytes: AQE coalesces
# small shuffle partitions and splits skewed ones at run time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended(builder: SparkSession.Builder, overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """Add :data:`RECOMMENDED_CONF` (and ``overrides``) to a session builder."""
    for key, value in {**RECOMMENDED_CONF, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder


def shared_dir(spark: SparkSession) -> str:
    """Folder for written tables and stream progress.

    Uses the cluster's ``spark.checkpoint.dir`` (a shared file system on a
    cluster).  Only when the session names none is a fresh local folder
    created and registered, which is what local test sessions need.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not path:
        import tempfile

        path = tempfile.mkdtemp(prefix="salescope-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A new, unique output folder for one run of ``job``.

    Each run writes below its own folder, so a rerun never has to delete
    anything a previous run wrote.
    """
    root = out_dir or f"{shared_dir(spark)}/salescope"
    return f"{root.rstrip('/')}/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with ``os``."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def ensure_checkpoint(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


__all__ = ["RECOMMENDED_CONF", "apply_recommended", "shared_dir", "run_dir", "local_path", "ensure_checkpoint"]
