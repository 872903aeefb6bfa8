"""The sales mart: ledger, summary, segments and forecast rebuilt from the raw feed in one consistent run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import forecast as T
from salescope.operators import reporting as R
from salescope.operators import segmentation as S
from salescope.operators.ordering import number_rows
from salescope.plans.cleaning import curate_feed_to_ledger
from salescope.session import run_dir
from salescope.sources.releases import release


def _segments(ledger: DataFrame, work_path: str) -> DataFrame:
    """Every dealer-region with its features and its revenue third."""
    ranked = number_rows(S.entity_features(ledger), S.rank_order(), work_path)
    return S.label_by_rank(ranked, ranked.count())


def refresh_sales_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild what the dashboard, segmentation and forecast read, release it at once and return the published figures.

    Tables go to a new folder below ``out_dir``; readers pass its ``refresh_sales_mart`` folder to
    :func:`salescope.sources.releases.read_released` and get all tables from one run.
    """
    base = run_dir(spark, "refresh_sales_mart", out_dir)

    def store(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    ledger = store("ledger", curate_feed_to_ledger(spark, data_dir))
    figures = [F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue")]
    summary = store("summary", R.summary_breakdowns(ledger, keep_missing=True))
    segments = store("segmented_entities", _segments(ledger, f"{base}/ranked"))
    forecast = store("forecast", T.forecast(R.filter_valid(ledger)).select("month", "forecast_revenue"))
    release(spark, *base.rsplit("/", 1))

    published = ledger.agg(*figures).select(F.lit("all").alias("section"), F.lit("all").alias("name"), "sales", "revenue")
    published = published.unionByName(summary.select(
        F.col("dimension").alias("section"), F.col("value").alias("name"), F.col("transactions").alias("sales"), F.col("revenue").cast("double")))
    published = published.unionByName(segments.groupBy(F.col("segment_label").alias("name")).agg(
        F.sum("num_transactions").alias("sales"), F.sum("total_revenue").cast("double").alias("revenue")).withColumn("section", F.lit("segment")))
    return published.unionByName(forecast.select(
        F.lit("forecast").alias("section"), F.date_format("month", "yyyy-MM").alias("name"), F.lit(None).cast("bigint").alias("sales"),
        F.col("forecast_revenue").alias("revenue")))
