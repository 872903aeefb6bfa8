"""Rows dealt out over tasks: global numbering without a single-task sort, and parts whose size does not grow with the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 250_000


def deal_out(df: DataFrame, *keys: Column | str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Bring rows with equal ``keys`` together, in more parts the more rows there are.

    What a task then holds to group its rows stays the same however large the table is.  Rows are
    counted first, so pass a table that is cheap to count, such as a stored one.
    """
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))
    return df.repartition(parts, *keys)


def number_rows(df: DataFrame, order: Sequence[Column], work_path: str) -> DataFrame:
    """Number rows 1..n in the given total order, without a single-task sort.

    The rows are range-partitioned and sorted, each row records its partition
    and place within it, and the sorted rows are written to ``work_path``.
    Per-partition counts (one row per partition) then give each partition's
    offset, so every position is computed where its row lives.
    """
    spark = df.sparkSession
    sorted_rows = df.orderBy(*order).withColumn("_p", F.spark_partition_id()).withColumn(
        "_i", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    sorted_rows.write.mode("overwrite").parquet(work_path)
    stored = spark.read.parquet(work_path)
    counts = stored.groupBy("_p").count().orderBy("_p").collect()
    offsets, total = {}, 0
    for r in counts:
        offsets[r["_p"]] = total
        total += r["count"]
    if not offsets:
        return stored.drop("_p", "_i").withColumn("position", F.lit(None).cast("bigint"))
    size = max(offsets) + 1
    table = F.array(*[F.lit(offsets.get(p, 0)).cast("bigint") for p in range(size)])
    return stored.withColumn("position", F.element_at(table, F.col("_p") + 1) + F.col("_i") + 1).drop("_p", "_i")
