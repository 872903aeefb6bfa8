"""What changed from one period to the next: revenue effects, moves between segments, shifted distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.text import normal_key
from salescope.operators.reporting import ALL_REGIONS, month_start
from salescope.operators.segmentation import LABELS

PRODUCT = ("brand", "model", "fuel_type")
NO_SALES = "No Sales"


def product_months(sales: DataFrame) -> DataFrame:
    """Units, undiscounted value and revenue per region, month and product."""
    return sales.groupBy("region", month_start().alias("month"), *PRODUCT).agg(
        F.sum("units_sold").alias("units"), F.sum(F.col("units_sold") * F.col("unit_price")).alias("gross"),
        F.sum("revenue").alias("revenue"))


def revenue_effects(products: DataFrame) -> DataFrame:
    """Why each region's revenue changed from the calendar month before: volume, mix, prices or discounts.

    ``products`` is the stored result of :func:`product_months`.  Each of its rows stands once as the present of its own month and once as
    the past of the next, so both meet in one grouping instead of a join.  Volume is what the change in units brings
    at the past revenue per unit; prices and discounts are compared per product, at the present units, where both
    months sold it; mix is the rest.  Months without sales count as 0, and the region ``All Regions`` covers all.
    """
    first, last = products.agg(F.min("month"), F.max("month")).first()
    sums = ("units", "gross", "revenue")
    overall = products.groupBy("month", *PRODUCT).agg(*[F.sum(c).alias(c) for c in sums]).withColumn("region", F.lit(ALL_REGIONS))
    rows = products.unionByName(overall)
    now = rows.select("region", "month", *PRODUCT, *sums, *[F.lit(0).cast("bigint").alias(f"{c}0") for c in sums])
    past = rows.select("region", F.add_months("month", 1).alias("month"), *PRODUCT,
                       *[F.lit(0).cast("bigint").alias(c) for c in sums], *[F.col(c).alias(f"{c}0") for c in sums])
    both = now.unionByName(past).groupBy("region", "month", *PRODUCT).agg(
        *[F.sum(c).alias(c) for c in (*sums, *[f"{c}0" for c in sums])])

    u, u0 = F.col("units"), F.col("units0")
    discount, discount0 = F.col("gross") - F.col("revenue"), F.col("gross0") - F.col("revenue0")
    kept = (u != 0) & (u0 != 0)
    months = both.groupBy("region", "month").agg(
        *[F.sum(c).alias(c) for c in ("units", "units0", "revenue", "revenue0")],
        F.sum(F.when(kept, F.col("gross") - u * (F.col("gross0") / u0))).alias("price"),
        F.sum(F.when(kept, u * (discount0 / u0) - discount)).alias("discount"))
    calendar = rows.select("region").distinct().select("region", F.explode(F.sequence(
        F.add_months(F.lit(first).cast("date"), 1), F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("month")) \
        if first != last else rows.select("region", "month").limit(0)
    value = lambda c: F.coalesce(F.col(c), F.lit(0))
    change = (value("revenue") - value("revenue0")).cast("bigint")
    volume = F.when(value("units0") == 0, change.cast("double")).otherwise(
        (value("units") - value("units0")) * value("revenue0").cast("double") / F.nullif(value("units0"), F.lit(0)))
    out = calendar.join(months, ["region", "month"], "left").select(
        "region", "month", change.alias("change"), volume.cast("double").alias("volume_effect"),
        value("price").cast("double").alias("price_effect"), value("discount").cast("double").alias("discount_effect"))
    return out.withColumn("mix_effect", F.col("change") - F.col("volume_effect") - F.col("price_effect") - F.col("discount_effect"))


def segment_moves(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Entities and their revenue per pair of consecutive years and pair of segments.

    ``ranked`` has one row per entity and ``year`` with its ``revenue`` and its ``position`` in an order by year and
    falling revenue.  Each year's entities are cut into thirds; an entity without a sale in a year is ``No Sales``.
    """
    years = ranked.groupBy("year").agg(F.min("position").alias("start"), F.count(F.lit(1)).alias("n"))
    place = (F.col("position") - F.col("start")) * 3
    label = F.when(place < F.col("n"), LABELS[0]).when(place < 2 * F.col("n"), LABELS[1]).otherwise(LABELS[2])
    labelled = ranked.join(F.broadcast(years), "year").select(*keys, "year", "revenue", label.alias("segment"))  # a row a year
    first, last = years.agg(F.min("year"), F.max("year")).first()
    sides = labelled.select(*keys, "revenue", "segment", "year", F.explode(F.array(F.lit(0), F.lit(1))).alias("later"))
    sides = sides.withColumn("from_year", F.col("year") - F.col("later")).where(F.col("from_year").between(F.lit(first), F.lit(last) - 1))
    side = lambda c, later: F.max(F.when(F.col("later") == later, F.col(c)))
    pairs = sides.groupBy(*keys, "from_year").agg(
        F.coalesce(side("segment", 0), F.lit(NO_SALES)).alias("from_segment"), F.coalesce(side("segment", 1), F.lit(NO_SALES)).alias("to_segment"),
        side("revenue", 0).alias("before"), side("revenue", 1).alias("after"))
    return pairs.groupBy("from_year", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("entities"), F.coalesce(F.sum("before"), F.lit(0)).cast("bigint").alias("from_revenue"),
        F.coalesce(F.sum("after"), F.lit(0)).cast("bigint").alias("to_revenue"))


def _counts(df: DataFrame, month: Column, values: dict[str, Column], kind: str) -> DataFrame:
    """How often each value of each predictor occurs, per month."""
    return df.select(month.cast("date").alias("month"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("predictor"), value.cast(kind).alias("value")) for name, value in values.items()
    ]))).groupBy("month", "predictor", "value").agg(F.count(F.lit(1)).alias("n"))


def value_counts(baseline: DataFrame, current: DataFrame, month: Column, numbers: Sequence[str],
                 categories: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Counts per month, predictor and value, for numbers and for categories; the baseline's have no month.

    NaN counts as null, and categories are trimmed and compared in lower case.
    """
    whole = lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) + F.lit(0.0)  # -0.0 becomes 0.0
    found = []
    for values, kind in (({c: whole(c) for c in numbers}, "double"), ({c: normal_key(F.col(c)) for c in categories}, "string")):
        found.append(_counts(baseline, F.lit(None), values, kind).unionByName(_counts(current.where(month.isNotNull()), month, values, kind)))
    return found[0], found[1]


def number_drift(counts: DataFrame, blocks: int = 200) -> DataFrame:
    """Largest distance between a month's and the baseline's cumulative shares, per predictor.

    Between two values of a month its own share stands still and the baseline's only grows, so it is enough to
    compare both at each of the month's values and just below it.  Running totals are taken within ``blocks`` ranges
    of values and then raised by the totals of the ranges before, so no task holds all values of a predictor.
    """
    known = counts.where("value is not null")
    cuts = known.groupBy("predictor").agg(F.percentile_approx("value", [i / blocks for i in range(1, blocks)], 10 * blocks).alias("cuts"))
    rows = known.join(F.broadcast(cuts), "predictor").withColumn(  # one short row a predictor
        "block", F.size(F.filter("cuts", lambda cut: cut < F.col("value")))).drop("cuts")
    base = F.when(F.col("month").isNull(), F.col("n")).otherwise(0)

    totals = rows.groupBy("predictor", "block", "month").agg(F.sum("n").alias("n"))
    earlier = Window.partitionBy("predictor").orderBy("block").rangeBetween(Window.unboundedPreceding, -1)
    own = Window.partitionBy("predictor", "month")
    starts = totals.select(
        "predictor", "block", "month", F.coalesce(F.sum(base).over(earlier), F.lit(0)).alias("base_start"),
        F.sum(base).over(Window.partitionBy("predictor")).alias("base_all"), F.sum("n").over(own).alias("own_all"),
        (F.sum("n").over(own.orderBy("block")) - F.col("n")).alias("own_start")).where("month is not null")

    in_block = Window.partitionBy("predictor", "block").orderBy("value")
    rows = rows.select(
        "predictor", "block", "month", "value", "n", F.sum(base).over(in_block).alias("base_upto"),
        F.sum(base).over(in_block.rangeBetween(Window.currentRow, Window.currentRow)).alias("base_here")).where("month is not null")
    rows = rows.withColumn("own_upto", F.sum("n").over(Window.partitionBy("predictor", "block", "month").orderBy("value")))
    share = lambda upto, side: (F.col(f"{side}_start") + upto) / F.nullif(F.col(f"{side}_all"), F.lit(0))
    at = F.abs(share(F.col("own_upto"), "own") - share(F.col("base_upto"), "base"))
    below = F.abs(share(F.col("own_upto") - F.col("n"), "own") - share(F.col("base_upto") - F.col("base_here"), "base"))
    return rows.join(starts, ["predictor", "block", "month"]).groupBy("month", "predictor").agg(F.max(F.greatest(at, below)).alias("drift"))


def category_drift(counts: DataFrame) -> DataFrame:
    """Half the summed differences between a month's and the baseline's shares, per predictor.

    Categories that a month lacks differ by their whole baseline share, so only those it has are looked up.
    """
    known = counts.where("value is not null")
    sized = known.withColumn("total", F.sum("n").over(Window.partitionBy("month", "predictor")))
    base = sized.where("month is null").select("predictor", "value", F.col("n").alias("base_n"), F.col("total").alias("base_total"))
    months = sized.where("month is not null").join(base, ["predictor", "value"], "left")
    apart = F.abs(F.col("n") / F.col("total") - F.coalesce(F.col("base_n") / F.col("base_total"), F.lit(0.0)))
    lacking = 1 - F.coalesce(F.sum("base_n") / F.max("base_total"), F.lit(0.0))
    drift = months.groupBy("month", "predictor").agg(((F.sum(apart) + lacking) / 2).alias("drift"))
    learned = base.select("predictor").distinct()
    return drift.join(F.broadcast(learned), "predictor", "left_semi")  # a row a predictor


def drift(numbers: DataFrame, categories: DataFrame) -> DataFrame:
    """Rows, missing values and drift from the baseline, per month and predictor; see :func:`value_counts`."""
    sizes = numbers.select("month", "predictor", "n", F.col("value").isNull().alias("empty")).unionByName(
        categories.select("month", "predictor", "n", F.col("value").isNull().alias("empty"))).where("month is not null")
    sizes = sizes.groupBy("month", "predictor").agg(
        F.sum("n").alias("sales"), F.sum(F.when(F.col("empty"), F.col("n")).otherwise(0)).alias("missing"))
    found = number_drift(numbers).unionByName(category_drift(categories).select("month", "predictor", "drift"))
    return sizes.join(found, ["month", "predictor"], "left").select("month", "predictor", "sales", "missing", "drift")
