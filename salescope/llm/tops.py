"""The first rows of each group, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 32


def top_rows(df: DataFrame, group: str, spread: str, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each ``group`` with their ``rank``; a group's rows are dealt by ``spread`` and merged in two steps."""
    for keys in ([group, F.expr(f"pmod(hash(`{spread}`), {PARTS})")], [group]):
        df = df.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return df
