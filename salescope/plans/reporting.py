"""Dashboard jobs over the curated ledger: KPIs, breakdowns, monthly figures."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import changes
from salescope.operators import reporting as R
from salescope.operators.formulas import recalculate
from salescope.operators.ordering import number_rows
from salescope.session import run_dir
from salescope.plans.common import ledger_sales, valid_ledger_sales, write_tables
from salescope.sources.tables import load_table


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures over all sales, written as the KPI table."""
    kpis = R.kpis(ledger_sales(spark, data_dir, "brand", "revenue", "units_sold"))
    return write_tables(spark, "dashboard_kpis", {"kpis": kpis})["kpis"]


def kpis_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The KPIs per region, plus the 'All Regions' row of the region filter."""
    return R.kpis_with_all(ledger_sales(spark, data_dir, "region", "brand", "revenue", "units_sold"), "region", R.ALL_REGIONS)


def revenue_by_fuel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and sales per fuel type, ranked, with share of revenue."""
    g = R.revenue_by(ledger_sales(spark, data_dir, "fuel_type", "revenue", "units_sold"), ["fuel_type"])
    return R.with_share(R.rank_by_revenue(g, "fuel_type")).select(
        "fuel_type", "revenue", "units", "transactions",
        F.col("revenue_rank").cast("int").alias("revenue_rank"), "share_pct",
    )


def revenue_by_brand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per brand and model, with brand totals and both ranks."""
    g = R.revenue_by(ledger_sales(spark, data_dir, "brand", "model", "revenue", "units_sold"), ["brand", "model"])
    brands = R.rank_by_revenue(
        g.groupBy("brand").agg(F.sum("revenue").cast("bigint").alias("brand_revenue")),
        "brand", revenue="brand_revenue", rank_col="brand_rank",
    )
    models = R.rank_by_revenue(g, "model", partition=["brand"], rank_col="model_rank")
    return models.join(brands, "brand").select(
        "brand", "model", "revenue", "units", "transactions", "brand_revenue",
        F.col("brand_rank").cast("int").alias("brand_rank"),
        F.col("model_rank").cast("int").alias("model_rank"),
    )


def revenue_by_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units, sales and regions served per dealer, ranked."""
    sales = ledger_sales(spark, data_dir, "dealer", "region", "revenue", "units_sold")
    per_region = sales.groupBy("dealer", "region").agg(
        F.sum("revenue").alias("revenue"), F.sum("units_sold").alias("units"),
        F.count(F.lit(1)).alias("transactions"),
    )
    g = per_region.groupBy("dealer").agg(
        F.sum("revenue").cast("bigint").alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.count("region").cast("bigint").alias("regions"),
    )
    # Dealers grow with the data, so the global rank is a distributed sort with
    # per-partition offsets rather than a window over one partition.
    ranked = number_rows(g, [F.col("revenue").desc(), F.col("dealer").asc()],
                         f"{run_dir(spark, 'revenue_by_dealer')}/ranked")
    return ranked.select(
        "dealer", "revenue", "units", "transactions", "regions",
        F.col("position").cast("int").alias("revenue_rank"),
    )


def top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading brand, fuel type, region and dealer by revenue."""
    return R.top_groups(ledger_sales(spark, data_dir, "brand", "fuel_type", "region", "dealer", "revenue", "units_sold"), ["brand", "fuel_type", "region", "dealer"])


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and sales per observed month."""
    return R.monthly_totals(ledger_sales(spark, data_dir, "sale_date", "revenue", "units_sold"))


def monthly_revenue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per calendar month, empty months as zero, keyed by month end."""
    return R.monthly_calendar(ledger_sales(spark, data_dir, "sale_date", "revenue", "units_sold"))


def peak_and_dip_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and worst month by revenue."""
    return R.peak_and_dip(R.monthly_totals(ledger_sales(spark, data_dir, "sale_date", "revenue", "units_sold")))


def summary_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, brand, region and fuel-type breakdowns, written as the summary table."""
    out = R.summary_breakdowns(ledger_sales(spark, data_dir, "sale_date", "brand", "region", "fuel_type", "revenue", "units_sold"))
    return write_tables(spark, "summary_breakdowns", {"summary": out})["summary"]


def sale_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sale date, number of sales and of months covered."""
    return R.date_range(load_table(spark, data_dir, "sale_ledger"))


def filter_valid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale once with positive units and price and non-negative revenue."""
    return valid_ledger_sales(spark, data_dir)


def dealer_home_region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed dealer, the share of its revenue earned in its home region."""
    return R.home_region_share(
        ledger_sales(spark, data_dir, "dealer", "region", "revenue", "units_sold"), load_table(spark, data_dir, "dealer_directory")
    )


def approx_distinct_models_by_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and an approximate count of distinct brand-model pairs per dealer."""
    return R.approx_distinct_models(ledger_sales(spark, data_dir, "dealer", "brand", "model"), "dealer")


def approx_median_price_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and a rank-bounded approximate median price per brand and model."""
    out = R.approx_median(ledger_sales(spark, data_dir, "brand", "model", "unit_price"), ["brand", "model"], "unit_price",
                          "approx_median_price")
    return out.withColumn("approx_median_price", F.col("approx_median_price").cast("bigint"))


def monthly_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, units and sales per region (the trend under a region filter)."""
    return R.monthly_totals(ledger_sales(spark, data_dir, "sale_date", "region", "revenue", "units_sold"), by=["region"])


def revenue_by_body_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and sales per catalog body type (Hatchback, Sedan, SUV, ...)."""
    return R.revenue_by_catalog_attribute(
        ledger_sales(spark, data_dir, "brand", "model", "fuel_type", "revenue", "units_sold"), load_table(spark, data_dir, "model_catalog"), "body_type")


def dealer_status_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard figures per dealer status and opening year."""
    return R.kpis_by_dealer_group(ledger_sales(spark, data_dir, "dealer", "brand", "revenue", "units_sold"),
                                  load_table(spark, data_dir, "dealer_directory"))


#: A proposed policy: prices up by two percent, discounts of five percent at most.
PRICE_POLICY = {
    "revenue": "units_sold * unit_price * (100D - discount_pct) / 100D",
    "discount_pct": "least(discount_pct, 5)",
    "unit_price": "unit_price * 102D / 100D",
}


def simulate_price_policy(spark: SparkSession, data_dir: str, policy: Mapping[str, str] = PRICE_POLICY) -> DataFrame:
    """What every dealer's revenue would have been under a price and discount policy, given as one formula per column."""
    old = ledger_sales(spark, data_dir, "dealer", "units_sold", "unit_price", "discount_pct", "revenue").withColumn("old_revenue", F.col("revenue"))
    new, flags = recalculate(old, policy)
    sales = write_tables(spark, "simulate_price_policy", {"sales": new})["sales"]
    changed = lambda c: (F.count_if(F.col(flags[c])) if c in flags else F.lit(0).cast("bigint"))
    return sales.groupBy("dealer").agg(
        F.count("*").alias("sales"), changed("unit_price").alias("prices_changed"), changed("discount_pct").alias("discounts_changed"),
        changed("revenue").alias("revenues_changed"), F.sum("old_revenue").cast("bigint").alias("old_revenue"),
        F.sum("revenue").cast("bigint").alias("new_revenue"))


def explain_revenue_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why revenue rose or fell from month to month, per region: units, mix of models, prices or discounts."""
    sales = ledger_sales(spark, data_dir, "sale_date", "region", *changes.PRODUCT, "units_sold", "unit_price", "revenue")
    products = write_tables(spark, "explain_revenue_change", {"products": changes.product_months(sales)})["products"]
    return changes.revenue_effects(products)
