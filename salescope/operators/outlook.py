"""Next-quarter revenue of dealer-regions, learned from how all of them went on after earlier twelve-month windows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators import leastsquares
from salescope.operators.reporting import month_start
from salescope.operators.segmentation import ENTITY_KEYS, FEATURES

LOOK_BACK, LOOK_AHEAD = 12, 3


def windows(sales: DataFrame, keys: Sequence[str] = ENTITY_KEYS) -> tuple[DataFrame, date | None]:
    """Entity features over the months before each cut-off, with the revenue of the months from it, and the last cut-off.

    A cut-off is the first day of a month; the last one follows the last sale's month and has no ``target``.  Others
    need a whole window of 12 months before and 3 months after them.  Sales are summed per month first; each of these sums then
    goes to the cut-offs it lies before or after, so features and target come from one grouping and no join.
    """
    monthly = sales.groupBy(*keys, "fuel_type", month_start().alias("month")).agg(
        F.sum("revenue").alias("revenue"), F.sum("units_sold").alias("units"), F.count(F.lit(1)).alias("n"),
        F.sum("unit_price").alias("prices"), F.sum("discount_pct").alias("discounts"))
    first, last = sales.agg(F.min(month_start()), F.add_months(F.max(month_start()), 1)).first()
    end = F.lit(last).cast("date")
    sums = ("revenue", "units", "n", "prices", "discounts")
    at = monthly.select("*", F.explode(F.sequence(F.lit(1 - LOOK_AHEAD), F.lit(LOOK_BACK))).alias("age"))
    at = at.withColumn("cutoff", F.add_months("month", F.col("age"))).where(
        (F.col("cutoff") == end) | F.col("cutoff").between(F.add_months(F.lit(first).cast("date"), LOOK_BACK), F.add_months(end, -LOOK_AHEAD)))
    past = F.col("age") > 0
    fuels = at.groupBy(*keys, "cutoff", "fuel_type").agg(
        *[F.sum(F.when(past, F.col(c))).alias(c) for c in sums], F.sum(F.when(~past, F.col("revenue"))).alias("target"))
    total = lambda c: F.sum(c).cast("bigint")
    out = fuels.groupBy(*keys, "cutoff").agg(
        total("revenue").alias("total_revenue"), total("units").alias("total_units"), total("n").alias("num_transactions"),
        (F.sum("prices") / F.sum("n")).cast("double").alias("avg_unit_price"),
        (F.sum("discounts") / F.sum("n")).cast("double").alias("avg_discount"),
        F.count(F.when(F.col("n") > 0, F.col("fuel_type"))).alias("fuel_type_diversity"),
        (F.sum("revenue") / F.sum("n")).cast("double").alias("avg_order_value"),
        F.coalesce(F.sum("target"), F.lit(0)).cast("double").alias("target"))
    return out.where("num_transactions > 0").withColumn("target", F.when(F.col("cutoff") < end, F.col("target"))), last


def predict(training: DataFrame, current: DataFrame) -> DataFrame:
    """Least squares of ``target`` on the features, applied to ``current``; null where there is nothing to learn from.

    The intercept is the effect of a category that has one level only.
    """
    one = lambda df: df.withColumn("entities", F.lit("all"))
    model = leastsquares.fit(one(training), FEATURES, [], "entities", "target")
    if not model.n_effects:
        return current.withColumn("predicted_revenue", F.lit(None).cast("double"))
    return model.predict(one(current), "predicted_revenue").drop("entities")
