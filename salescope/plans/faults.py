"""Fault-injection jobs over the curated ledger, and the inject-then-clean check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import cleaning as C
from salescope.operators import faults as X
from salescope.operators.ordering import number_rows
from salescope.plans.common import ledger_sales, write_tables
from salescope.plans.quality import rules
from salescope.session import run_dir

SEED = 42
LEDGER_COLUMNS = ("sale_id", "sale_date", "brand", "model", "fuel_type", "region", "dealer",
                  "units_sold", "unit_price", "discount_pct", "revenue")


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank out prices, discounts, fuel types and regions at the sample rates."""
    spec = X.MessSpec()
    return X.inject_nulls(ledger_sales(spark, data_dir), "sale_id", spec.nulls, SEED, spec.as_double)


def inject_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append exact copies of about 6% of the sales."""
    return X.inject_duplicates(ledger_sales(spark, data_dir), "sale_id", X.MessSpec().duplicates, SEED)


def inject_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append copies of about 4% of the sales with the fuel type upper-cased."""
    spec = X.MessSpec()
    return X.inject_near_duplicates(ledger_sales(spark, data_dir), "sale_id", spec.near_duplicate_column,
                                    spec.near_duplicates, SEED)


def perturb_text_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-, lower-case or pad fuel type, region and dealer per row."""
    out = ledger_sales(spark, data_dir)
    for col, weights in X.MessSpec().case_weights.items():
        out = X.perturb_text(out, "sale_id", col, weights, SEED)
    return out


def mix_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale dates as text in three layouts."""
    return X.mix_date_formats(ledger_sales(spark, data_dir), "sale_id", "sale_date", seed=SEED)


def inject_invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative discounts on about 3% and zero units on about 2% of sales."""
    out = ledger_sales(spark, data_dir)
    for col, value, frac in X.MessSpec().invalid:
        out = X.inject_invalid(out, "sale_id", col, value, frac, SEED)
    return out


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales in a seeded random order, numbered 1..n."""
    sales = ledger_sales(spark, data_dir)
    order = X.shuffle_order(sales, "sale_id", SEED)
    numbered = number_rows(sales.withColumn("_o", order), [F.col("_o")],
                             f"{run_dir(spark, 'shuffle_rows')}/sorted")
    return numbered.select(*LEDGER_COLUMNS, "position")


def messy_ledger(spark: SparkSession, data_dir: str, sales: DataFrame | None = None) -> DataFrame:
    """The ledger, or ``sales`` if it is at hand with each sale once, with every data-entry fault."""
    return X.make_messy(ledger_sales(spark, data_dir) if sales is None else sales, "sale_id", X.MessSpec(), SEED, shuffled=True).select(*LEDGER_COLUMNS)


def make_messy_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger with every data-entry fault applied, written in shuffled order."""
    return write_tables(spark, "make_messy_ledger", {"messy": messy_ledger(spark, data_dir)})["messy"]


def plant_counted_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger with an exact, known number of each fault, every one marked."""
    sales = write_tables(spark, "plant_counted_faults", {"sales": ledger_sales(spark, data_dir)})["sales"]
    columns = [LEDGER_COLUMNS[0], "copy_no", *LEDGER_COLUMNS[1:], "faults"]
    return X.plant_counted(sales, "sale_id", X.MessSpec(), SEED).select(*columns)


def inject_then_clean_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrupt the ledger, clean it, and measure per column how much comes back.

    For each column: cleaned rows whose sale_id is in the ledger, how many of
    them equal the original value exactly and ignoring case, plus row counts
    before corruption, after corruption and after cleaning.
    """
    base = run_dir(spark, "inject_then_clean_recovery")
    # Stored, as looking for copies of sales again for each use would exchange the whole ledger each time.
    ledger_sales(spark, data_dir).write.mode("overwrite").parquet(f"{base}/sales")
    original = spark.read.parquet(f"{base}/sales")
    messy = messy_ledger(spark, data_dir, original)
    messy.write.mode("overwrite").parquet(f"{base}/messy")
    messy = spark.read.parquet(f"{base}/messy")
    result = C.clean(messy, id_column="sale_id",
                     rules=[(c, r) for _, c, r in rules(spark, data_dir)],
                     formulas={"revenue": C.REVENUE_TEXT}, work_dir=f"{base}/work")
    cleaned = result.rows
    o = original.select("sale_id", *[F.col(c).alias(f"o_{c}") for c in LEDGER_COLUMNS if c != "sale_id"])
    joined = cleaned.join(o, "sale_id", "inner")
    cols = [c for c in LEDGER_COLUMNS if c != "sale_id"]

    def eq(c: str, ignore_case: bool) -> Column:
        a, b = F.col(c), F.col(f"o_{c}")
        if ignore_case and dict(cleaned.dtypes)[c] == "string":
            a, b = F.lower(a), F.lower(b)
        elif dict(cleaned.dtypes)[c] != dict(original.dtypes)[c]:
            a, b = a.cast("double"), b.cast("double")
        return a.eqNullSafe(b)

    stats = joined.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(eq(c, False)).alias(f"_e{i}") for i, c in enumerate(cols)],
        *[F.count_if(eq(c, True)).alias(f"_c{i}") for i, c in enumerate(cols)],
    )
    n_original = original.count()
    n_messy = messy.count()
    n_cleaned = cleaned.count()
    return stats.select(F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(n_original).cast("bigint").alias("original_rows"),
            F.lit(n_messy).cast("bigint").alias("messy_rows"),
            F.lit(n_cleaned).cast("bigint").alias("cleaned_rows"),
            F.col("_n").cast("bigint").alias("compared_rows"),
            F.col(f"_e{i}").cast("bigint").alias("exact_matches"),
            F.col(f"_c{i}").cast("bigint").alias("matches_ignoring_case"),
            F.try_divide(F.col(f"_e{i}") * F.lit(100.0), F.col("_n")).alias("exact_match_pct"),
        )
        for i, c in enumerate(cols)
    ])))
