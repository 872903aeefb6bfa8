"""Straight-line monthly revenue trends and forecasts, for one or many series.

A series is revenue summed per observed month (keyed by its first day).  Months
are numbered t = 0, 1, ... in date order within each series; gaps do not
advance t.  The least-squares line is fitted with SQL regression aggregates,
so thousands of series (one per dealer, say) are fitted in a single grouped
aggregation instead of a loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def monthly_series(sales: DataFrame, by: Sequence[str] = (), date: str = "sale_date",
                   value: str = "revenue") -> DataFrame:
    """Summed ``value`` per series and observed month."""
    return sales.groupBy(*by, F.trunc(F.col(date), "month").alias("month")).agg(
        F.sum(value).cast("bigint").alias("revenue")
    )


def time_index(series: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Number the observed months of each series 0, 1, 2, ... in date order.

    The window is partitioned by the series keys; for a single series it runs
    over the monthly aggregate, which holds one row per month.
    """
    w = Window.partitionBy(*by).orderBy("month")
    return series.withColumn("t", (F.row_number().over(w) - 1).cast("int"))


def fit_trend(indexed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Least-squares line ``revenue = intercept + slope * t`` per series.

    With one month the slope is 0 and the intercept its revenue.  ``r2`` is the
    in-sample R², null for fewer than two months or a constant series.
    """
    y = F.col("revenue").cast("double")
    t = F.col("t").cast("double")
    fit = indexed.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.regr_slope(y, t).alias("_slope"),
        F.regr_intercept(y, t).alias("_intercept"),
        F.regr_r2(y, t).alias("_r2"),
        F.var_pop(y).alias("_var_y"),
        F.avg(y).alias("_mean_y"),
        F.max("month").alias("last_month"),
    )
    return fit.select(
        *by,
        "months",
        F.coalesce(F.col("_slope"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.col("_intercept"), F.col("_mean_y")).alias("intercept"),
        F.when((F.col("months") >= 2) & (F.col("_var_y") > 0), F.col("_r2")).alias("r2"),
        "last_month",
    ).filter(F.col("months") > 0)  # an ungrouped fit over no months has no line


def extend(fit: DataFrame, by: Sequence[str] = (), horizon: int = 3) -> DataFrame:
    """Forecast rows for the ``horizon`` calendar months after each series' last month."""
    return fit.select(
        *by, "months", "slope", "intercept", "last_month",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"),
    ).select(
        *by,
        F.add_months("last_month", F.col("h")).alias("month"),
        (F.col("months") - 1 + F.col("h")).cast("int").alias("t"),
        "months",
        (F.col("intercept") + F.col("slope") * (F.col("months") - 1 + F.col("h"))).alias("forecast_revenue"),
    )


def forecast(sales: DataFrame, by: Sequence[str] = (), horizon: int = 3) -> DataFrame:
    """Monthly series -> time index -> line fit -> ``horizon`` forecast months."""
    indexed = time_index(monthly_series(sales, by), by)
    return extend(fit_trend(indexed, by), by, horizon)


def backtest(series: DataFrame, by: Sequence[str], last_month: Column, horizon: int = 3) -> DataFrame:
    """How far forecasts from every past month missed, per series and months ahead.

    ``series`` has ``by``, ``month`` and ``revenue``.  Each observed month from the second on is an origin: the line
    through the months up to it forecasts the next ``horizon`` calendar months, up to ``last_month``; months that the
    series lacks count as 0.  All lines are fitted at once, as regression aggregates that run along each series.
    """
    by = list(by)
    so_far = Window.partitionBy(*by).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    y, t = F.col("revenue").cast("double"), F.col("t").cast("double")
    fits = time_index(series, by).select(
        *by, "month", "t", F.regr_slope(y, t).over(so_far).alias("slope"), F.regr_intercept(y, t).over(so_far).alias("intercept"))
    ahead = fits.where("t > 0").select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    ahead = ahead.select(*by, "horizon", F.add_months("month", F.col("horizon")).alias("month"),
                         (F.col("intercept") + F.col("slope") * (F.col("t") + F.col("horizon"))).alias("forecast"))
    scored = ahead.where(F.col("month") <= last_month).join(series, [*by, "month"], "left")
    actual = F.coalesce(F.col("revenue"), F.lit(0)).cast("double")
    miss = F.abs(actual - F.col("forecast"))
    return scored.groupBy(*by, "horizon").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(miss).alias("mae"), F.sqrt(F.avg(miss * miss)).alias("rmse"),
        (F.avg(F.when(actual > 0, miss / actual)) * 100).alias("mape"))


def history_and_forecast(sales: DataFrame, horizon: int = 3) -> DataFrame:
    """Actual months with fitted values, then the forecast months, on one axis."""
    indexed = time_index(monthly_series(sales))
    return _history(indexed, fit_trend(indexed), horizon)


def _history(indexed: DataFrame, fit: DataFrame, horizon: int) -> DataFrame:
    # The fit is a single row; attach it to every month through a constant key
    # equi-join (a one-row build side) rather than a cartesian product.
    params = fit.select(F.lit(1).alias("_k"), "slope", "intercept", "months", "last_month")
    actual = indexed.withColumn("_k", F.lit(1)).join(F.broadcast(params), "_k").select(
        "month", F.lit("actual").alias("kind"), "t",
        F.col("revenue").cast("bigint").alias("revenue"),
        (F.col("intercept") + F.col("slope") * F.col("t")).alias("fitted"),
    )
    future = extend(fit, (), horizon).select(
        "month", F.lit("forecast").alias("kind"), "t",
        F.lit(None).cast("bigint").alias("revenue"),
        F.col("forecast_revenue").alias("fitted"),
    )
    return actual.unionByName(future)
