"""Sets of tables that readers see whole: written below a folder of their own, then released by one small mark."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = "released_at timestamp"


def release(spark: SparkSession, root: str, run: str) -> None:
    """Make the tables below ``root/run`` the current ones; call it once all of them are written.

    Every run has a mark of its own, so runs at the same time don't disturb each other.
    """
    mark = spark.createDataFrame([(datetime.now(timezone.utc),)], MARK)
    mark.coalesce(1).write.parquet(f"{root}/released/run={run}")


def current_run(spark: SparkSession, root: str) -> str:
    """The run released last; a reader asks once and then reads all its tables from this run."""
    marks = spark.read.schema(f"{MARK}, run string").parquet(f"{root}/released")
    return marks.orderBy(F.col("released_at").desc(), F.col("run").desc()).first()["run"]


def read_released(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """The named tables, all from the run released last."""
    run = current_run(spark, root)
    return {name: spark.read.parquet(f"{root}/{run}/{name}") for name in names}
