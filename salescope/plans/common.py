"""Helpers shared by the registered jobs."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from salescope.operators.reporting import filter_valid, unique_sales
from salescope.session import run_dir
from salescope.sources.tables import load_table

SQL_DIR = Path(__file__).parent


def ledger_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The curated ledger with each sale once; name the columns in use, or get all."""
    return unique_sales(load_table(spark, data_dir, "sale_ledger"), columns)


def valid_ledger_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid sale once (units > 0, price > 0, revenue >= 0).

    Copies of a sale are identical, so filtering before deduplication gives
    the same rows and lets the filter reach the Parquet scan.
    """
    return unique_sales(filter_valid(load_table(spark, data_dir, "sale_ledger")))


def write_tables(spark: SparkSession, job: str, tables: dict[str, DataFrame],
                 out_dir: str | None = None) -> dict[str, DataFrame]:
    """Write each table as Parquet in a fresh run folder; return them read back.

    Reading the written files back cuts the lineage, so later steps and the
    caller work from stored results, which also survive lost executors.
    """
    base = run_dir(spark, job, out_dir)
    out = {}
    for name, df in tables.items():
        path = f"{base}/{name}"
        df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.parquet(path)
    return out


def reference_sql(name: str) -> str:
    """SQL text (DuckDB dialect) stating what the job of that name returns."""
    return (SQL_DIR / f"{name}.sql").read_text()
