"""Trend and forecast jobs over valid ledger sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import forecast as T
from salescope.operators import outlook
from salescope.operators.segmentation import ENTITY_KEYS, FEATURES
from salescope.plans.common import valid_ledger_sales, write_tables


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_ledger_sales(spark, data_dir)


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month straight-line revenue forecast, written as the forecast table."""
    out = T.forecast(_valid(spark, data_dir)).select("month", "forecast_revenue")
    return write_tables(spark, "monthly_revenue_forecast", {"forecast": out})["forecast"]


def monthly_time_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed months numbered from 0 in date order, with their revenue."""
    return T.time_index(T.monthly_series(_valid(spark, data_dir))).select("month", "t", "revenue")


def trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope, intercept and in-sample R² of the monthly revenue trend."""
    fit = T.fit_trend(T.time_index(T.monthly_series(_valid(spark, data_dir))))
    return fit.select("months", "slope", "intercept", "r2")


def history_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, fitted and forecast revenue on one monthly axis."""
    return T.history_and_forecast(_valid(spark, data_dir))


def forecast_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """A separate three-month trend forecast for every region."""
    return T.forecast(_valid(spark, data_dir), ["region"]).select("region", "month", "forecast_revenue")


def forecast_by_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """A separate three-month trend forecast for every dealer, fitted in one pass."""
    return T.forecast(_valid(spark, data_dir), ["dealer"]).select(
        "dealer", "month", F.col("months").cast("int").alias("months"), "forecast_revenue"
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the three-month forecast would have missed in the past, for the whole business and per dealer."""
    dealers = T.monthly_series(_valid(spark, data_dir), ["dealer"])
    dealers = write_tables(spark, "forecast_backtest", {"series": dealers})["series"]  # one row a dealer and month, read four times
    whole = dealers.groupBy("month").agg(F.sum("revenue").alias("revenue"))
    series = whole.select(F.lit("total").alias("scope"), F.lit("All").alias("name"), "month", "revenue").unionByName(
        dealers.select(F.lit("dealer").alias("scope"), F.col("dealer").alias("name"), "month", "revenue"))
    last = dealers.agg(F.max("month")).first()[0]
    return T.backtest(series, ["scope", "name"], F.lit(last).cast("date"))


def predict_next_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dealer-region's revenue in the next three months, predicted from its last twelve; writes the training rows."""
    rows, last = outlook.windows(_valid(spark, data_dir))
    stored = write_tables(spark, "predict_next_quarter", {"windows": rows})["windows"]
    training = write_tables(spark, "predict_next_quarter", {"training": stored.where("target is not null")})["training"]
    current = stored.where(F.col("cutoff") == F.lit(last).cast("date")).select(*ENTITY_KEYS, *FEATURES)
    return outlook.predict(training, current)
