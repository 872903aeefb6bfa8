"""Revenue KPIs and breakdowns over a sales table.

All operators expect one row per sale (see :func:`unique_sales`) with the
columns ``sale_id, sale_date, brand, model, fuel_type, region, dealer,
units_sold, unit_price, discount_pct, revenue``.  Each breakdown is a single
scan plus a partially aggregated shuffle on its grouping keys, so a hot key
(one dealer holding a large share of sales) is folded map-side before the
exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALL_REGIONS = "All Regions"


def unique_sales(df: DataFrame, columns: Sequence[str] = (), key: str = "sale_id") -> DataFrame:
    """One row per sale, with ``key`` and ``columns`` (all columns if none are named).

    Rows that share ``key`` are identical copies, so whole rows are compared, which needs no sort; naming
    the columns in use keeps the others out of the scan and the exchange.
    """
    return (df.select(key, *columns) if columns else df).dropDuplicates()


def filter_valid(df: DataFrame) -> DataFrame:
    """Sales usable for modelling: units > 0, price > 0, revenue >= 0 (nulls fail)."""
    return df.filter(
        (F.col("units_sold") > 0) & (F.col("unit_price") > 0) & (F.col("revenue") >= 0)
    )


def _totals() -> list[Column]:
    return [
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
        F.coalesce(F.sum("units_sold"), F.lit(0)).cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("transactions"),
    ]


def _top(value: str, weight: str) -> Column:
    """The ``value`` with the largest ``weight``; ties to the smallest value, and null only where there is no other."""
    order = F.struct((-F.col(weight)).alias("w"), F.col(value).alias("v"))
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), order))


def kpis(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Total revenue and units, transactions, average order value, top brand.

    Brand totals are aggregated first (one partially aggregated shuffle on
    ``by + brand``); the KPIs are then derived from that small table.
    """
    by = list(by)
    return kpis_of_brands(df.groupBy(*by, "brand").agg(*_totals()), by)


def kpis_of_brands(per_brand: DataFrame, by: Sequence[str]) -> DataFrame:
    """The KPIs per ``by`` from sums of revenue, units and transactions per ``by`` and brand."""
    out = per_brand.groupBy(*by).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("total_revenue"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("total_units"),
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        _top("brand", "revenue").alias("top_brand"),
    )
    return out.withColumn(
        "avg_order_value", F.try_divide(F.col("total_revenue").cast("double"), F.col("transactions"))
    ).select(*by, "total_revenue", "total_units", "transactions", "avg_order_value", "top_brand")


def kpis_with_all(df: DataFrame, dim: str = "region", all_label: str = ALL_REGIONS) -> DataFrame:
    """KPIs per value of ``dim`` plus one row over every sale (``all_label``), present even without sales."""
    per_brand = df.groupBy(dim, "brand").agg(*_totals())
    sums = [F.sum(c).alias(c) for c in ("revenue", "units", "transactions")]
    overall = kpis_of_brands(per_brand.groupBy("brand").agg(*sums), []).withColumn(dim, F.lit(all_label))
    return kpis_of_brands(per_brand, [dim]).unionByName(overall)


def revenue_by(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Revenue, units and transactions per group of ``dims``."""
    return df.groupBy(*dims).agg(*_totals())


def rank_by_revenue(df: DataFrame, name: str, partition: Sequence[str] = (),
                    revenue: str = "revenue", rank_col: str = "revenue_rank") -> DataFrame:
    """Dense 1..n rank by revenue descending, ties by ``name`` ascending."""
    w = Window.partitionBy(*partition).orderBy(F.col(revenue).desc(), F.col(name).asc())
    return df.withColumn(rank_col, F.row_number().over(w))


def with_share(df: DataFrame, revenue: str = "revenue", total: Column | None = None) -> DataFrame:
    """Add ``share_pct = 100 * revenue / total`` (total defaults to the column sum).

    Meant for grouped tables (one row per group); the default total is a
    window over that small table.
    """
    if total is None:
        total = F.sum(revenue).over(Window.partitionBy())
    return df.withColumn("share_pct", F.try_divide(F.col(revenue) * F.lit(100.0), total))


def top_groups(df: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Leading group per dimension by revenue, with its share of all revenue.

    One scan: each sale is unpivoted into one (dimension, value) row per
    dimension, aggregated, and reduced to the top value per dimension.
    """
    stacked = df.select(
        F.col("revenue"),
        F.inline(F.array(*[
            F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims
        ])),
    )
    groups = stacked.filter(F.col("value").isNotNull()).groupBy("dimension", "value").agg(
        F.sum("revenue").alias("revenue")
    )
    per_dim = groups.groupBy("dimension").agg(
        _top("value", "revenue").alias("value"),
        F.max("revenue").cast("bigint").alias("revenue"),
        F.sum("revenue").alias("_total"),
    )
    return per_dim.select(
        "dimension", "value", "revenue",
        F.try_divide(F.col("revenue") * F.lit(100.0), F.col("_total")).alias("share_pct"),
    )


def month_start(col: str = "sale_date") -> Column:
    return F.trunc(F.col(col), "month")


def monthly_totals(df: DataFrame, date: str = "sale_date", by: Sequence[str] = ()) -> DataFrame:
    """Revenue, units, transactions per observed month (keyed by its first day)."""
    return df.groupBy(*by, month_start(date).alias("month")).agg(*_totals())


def monthly_calendar(df: DataFrame, date: str = "sale_date") -> DataFrame:
    """Every calendar month between the first and last sale, keyed by last day.

    Months without sales get 0.  The month range is built from a one-row
    aggregate, so nothing but two dates crosses to the calendar side.
    """
    monthly = monthly_totals(df, date)
    bounds = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month")
    )
    return (
        months.join(monthly, "month", "left")
        .select(
            F.last_day("month").alias("month_end"),
            F.coalesce(F.col("revenue"), F.lit(0)).cast("bigint").alias("revenue"),
            F.coalesce(F.col("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
        )
    )


def peak_and_dip(monthly: DataFrame) -> DataFrame:
    """Highest and lowest revenue month; ties to the earliest month."""
    return monthly.agg(
        F.min_by("month", F.struct((-F.col("revenue")).alias("r"), F.col("month").alias("m"))).alias("peak_month"),
        F.max("revenue").cast("bigint").alias("peak_revenue"),
        F.min_by("month", F.struct(F.col("revenue").alias("r"), F.col("month").alias("m"))).alias("dip_month"),
        F.min("revenue").cast("bigint").alias("dip_revenue"),
    ).filter(F.col("peak_month").isNotNull())


def summary_breakdowns(df: DataFrame, dims: Sequence[str] = ("brand", "region", "fuel_type"), keep_missing: bool = False) -> DataFrame:
    """Month, brand, region and fuel-type breakdowns in long form from one scan.

    Sales without a value are left out of that breakdown, or form a group of their own with ``keep_missing``.
    """
    parts = [F.struct(F.lit("month").alias("dimension"),
                      F.date_format(month_start(), "yyyy-MM").alias("value"))]
    parts += [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims]
    stacked = df.select("revenue", "units_sold", F.inline(F.array(*parts)))
    return stacked.filter(F.col("value").isNotNull() | F.lit(keep_missing)).groupBy("dimension", "value").agg(*_totals())


def date_range(df: DataFrame, date: str = "sale_date", key: str = "sale_id") -> DataFrame:
    """First and last date, distinct sales and distinct months covered."""
    return df.agg(
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        F.count_distinct(F.col(key)).alias("sales"),
        F.count_distinct(month_start(date)).alias("months"),
    )


def home_region_share(sales: DataFrame, directory: DataFrame) -> DataFrame:
    """Per listed dealer: sales, revenue, and the share earned in its home region.

    Sales are first reduced to (dealer, region) totals, so the join touches a
    table whose size is dealers x regions, not the sales themselves.
    """
    per_region = sales.groupBy("dealer", "region").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("revenue").alias("revenue")
    )
    d = directory.select("dealer_id", "dealer_name", F.col("region").alias("home_region"))
    joined = d.join(per_region, d["dealer_name"] == per_region["dealer"], "left")
    out = joined.groupBy("dealer_id", "dealer_name").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("bigint").alias("sales"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("bigint").alias("total_revenue"),
        F.coalesce(F.sum(F.when(F.col("region") == F.col("home_region"), F.col("revenue"))), F.lit(0))
        .cast("bigint").alias("home_revenue"),
    )
    return out.withColumn(
        "home_share_pct",
        F.when(F.col("total_revenue") != 0,
               F.col("home_revenue") * F.lit(100.0) / F.col("total_revenue")),
    )


def approx_distinct_models(sales: DataFrame, by: str = "dealer", rsd: float = 0.01) -> DataFrame:
    """Exact sales count and a HyperLogLog++ estimate of distinct (brand, model).

    The sketch is bounded by ``rsd``; since a dealer cannot sell more distinct
    models than it has sales, the estimate is capped at the sales count.
    """
    out = sales.groupBy(by).agg(
        F.count(F.lit(1)).alias("sales"),
        F.approx_count_distinct(F.xxhash64("brand", "model"), rsd).alias("approx_models"),
    )
    return out.withColumn("approx_models", F.least(F.col("approx_models"), F.col("sales")))


def approx_median(sales: DataFrame, by: Sequence[str], value: str, name: str,
                  accuracy: int = 10000) -> DataFrame:
    """Exact count and a sketch median whose rank error is at most n/accuracy."""
    return sales.groupBy(*by).agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx(value, 0.5, accuracy).alias(name),
    )


def revenue_by_catalog_attribute(sales: DataFrame, catalog: DataFrame, attribute: str,
                                 unknown: str = "Unknown") -> DataFrame:
    """Revenue, units and sales per catalog attribute (e.g. body type).

    Sales are first reduced per (brand, model, fuel_type), so the join with the
    catalog touches one row per catalog entry, not one per sale.
    """
    keys = ["brand", "model", "fuel_type"]
    per_model = sales.groupBy(*keys).agg(*_totals())
    cat = catalog.select(*keys, F.col(attribute))
    joined = per_model.join(cat, keys, "left").withColumn(attribute, F.coalesce(F.col(attribute), F.lit(unknown)))
    return joined.groupBy(attribute).agg(
        F.sum("revenue").cast("bigint").alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("transactions").cast("bigint").alias("transactions"),
    )


def kpis_by_dealer_group(sales: DataFrame, directory: DataFrame) -> DataFrame:
    """KPIs per dealer status and opening year, groups without sales included.

    Sales are summed per dealer and brand before they meet the directory.  A name listed twice
    belongs to its smallest dealer_id; sales of unlisted dealers are left out.
    """
    by = ["status", "opened_year"]
    listed = directory.select("dealer_id", "dealer_name", "status", F.year("opened_on").alias("opened_year"))
    owner = listed.groupBy("dealer_name").agg(F.min_by(F.struct(*by), "dealer_id").alias("g")).select("dealer_name", "g.*")
    per_dealer = sales.groupBy("dealer", "brand").agg(*_totals())
    sums = [F.sum(c).alias(c) for c in ("revenue", "units", "transactions")]
    per_brand = per_dealer.join(owner, F.col("dealer") == F.col("dealer_name")).groupBy(*by, "brand").agg(*sums)
    out = listed.groupBy(*by).agg(F.count(F.lit(1)).alias("dealers")).join(kpis_of_brands(per_brand, by), by, "left")
    return out.fillna(0, ["total_revenue", "total_units", "transactions"]).select(
        *by, "dealers", "total_revenue", "total_units", "transactions", "avg_order_value", "top_brand")
