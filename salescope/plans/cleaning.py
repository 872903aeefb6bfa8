"""The cleaning job over the raw feed (and, to show it is generic, events)."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import cleaning as C
from salescope.functions.dates import parse_date
from salescope.operators.feed import VERSION_ORDER, latest_versions
from salescope.operators.formulas import recalculate
from salescope.operators.profiling import nan_to_null, quality_summary
from salescope.operators.spelling import listed_values, respell
from salescope.plans.common import write_tables
from salescope.plans.quality import feed_sales, rules
from salescope.session import run_dir
from salescope.sources import csv as CSV
from salescope.sources.tables import FEED_SALE_COLUMNS, SCHEMAS, load_table

CLEANED_COLUMNS = (
    "sale_id string, sale_date date, brand string, model string, fuel_type string, region string, "
    "dealer string, units_sold double, unit_price double, discount_pct double, revenue double, "
    "remarks string"
)


def run_feed_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """Clean the feed's sale columns; write rows, audit events and quality summary.

    Returns the written tables, read back: ``rows``, ``audit``, ``summary``.
    """
    base = run_dir(spark, "clean_sale_feed", out_dir)
    return save_report(spark, clean_feed(spark, data_dir, base), base)


def clean_feed(spark: SparkSession, data_dir: str, base: str) -> C.CleanResult:
    """Run the cleaner over the feed's sale columns, with its stored rows below ``base``."""
    return C.clean(
        feed_sales(spark, data_dir),
        id_column="sale_id",
        rules=[(c, r) for _, c, r in rules(spark, data_dir)],
        formulas={"revenue": C.REVENUE_TEXT},
        work_dir=f"{base}/work",
    )


def save_report(spark: SparkSession, result: C.CleanResult, base: str) -> dict[str, DataFrame]:
    """Write the audit events and the before / after quality summary next to
    the cleaned rows; return all three read back (plus the folder as ``base``)."""
    summary = quality_summary(result.before, result.after)
    out = {"rows": result.rows}
    for name, df in (("audit", result.audit), ("quality_summary", summary)):
        df.coalesce(1).write.mode("overwrite").parquet(f"{base}/{name}")
        out[name] = spark.read.parquet(f"{base}/{name}")
    out["base"] = base
    return out


def save_csv_report(result: C.CleanResult, base: str) -> None:
    """Write the cleaned rows and the before / after quality summary as headed CSV, and the audit log as text."""
    summary = quality_summary(result.before, result.after)
    CSV.write_csv(result.rows, f"{base}/cleaned_csv")
    CSV.write_csv(summary.coalesce(1), f"{base}/quality_summary_csv")
    write_log(audit_log_lines(result.audit, summary), f"{base}/cleaning_audit_log")


def clean_sale_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned feed rows (dedup, text, dates, invalid numbers, imputation, revenue)."""
    return run_feed_cleaning(spark, data_dir)["rows"].select(*[
        F.col(f.split()[0]) for f in CLEANED_COLUMNS.split(", ")
    ])


def cleaning_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job's audit events in step order."""
    return run_feed_cleaning(spark, data_dir)["audit"]


def quality_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before / after quality metrics and score of the cleaning job."""
    return run_feed_cleaning(spark, data_dir)["quality_summary"]


def cleaning_cell_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that the cleaner changes in a delivered line, before and after and why, so that it can be undone."""
    recipe = clean_feed(spark, data_dir, run_dir(spark, "cleaning_cell_changes")).recipe
    keys = ["batch_file", "line_no"]
    lines = load_table(spark, data_dir, "sale_feed").select(*keys, *FEED_SALE_COLUMNS).repartition(*keys).dropDuplicates(keys)
    return write_tables(spark, "cleaning_cell_changes", {"changes": C.cell_changes(lines, recipe, keys)})["changes"]


def clean_events_generic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same cleaner on the events table, roles from names and types."""
    base = run_dir(spark, "clean_events_generic")
    result = C.clean(load_table(spark, data_dir, "events"), id_column="event_id", work_dir=f"{base}/work")
    return save_report(spark, result, base)["rows"]


#: How the orders are cleaned: keys stay as they are, and only columns of very short codes are title-cased.
ORDER_SETTINGS = {
    "id_column": "o_orderkey",
    "other_ids": ["o_custkey"],
    "roles": {"o_orderdate": "date", "o_totalprice": "numeric", "o_orderstatus": "text", "o_orderpriority": "text"},
    "rules": [("o_totalprice", "positive")],
    "title_case_max_mean_len": 5,
    "acronym_max_len": 1,
}


def clean_orders_report(spark: SparkSession, data_dir: str, settings: Mapping[str, object] = ORDER_SETTINGS) -> DataFrame:
    """The cleaner on the orders table under the caller's settings, with its whole report as CSV and text."""
    base = run_dir(spark, "clean_orders_report")
    columns = ["o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate", "o_orderpriority"]
    result = C.clean(load_table(spark, data_dir, "orders").select(*columns), work_dir=f"{base}/work", **settings)
    save_csv_report(result, base)
    return result.rows


CURATED_TEXT = ("brand", "model", "fuel_type", "region", "dealer")
CURATED_NUMBERS = ("units_sold", "unit_price", "discount_pct", "revenue")


def curate_feed_to_ledger(spark: SparkSession, data_dir: str, revenue: str = C.REVENUE_TEXT) -> DataFrame:
    """The current version of every delivered sale, cleaned and spelled as in the catalog and the dealer directory.

    Sales without a readable date go to a table of their own.  ``revenue`` is the formula for the revenue, as SQL text.
    """
    lines = load_table(spark, data_dir, "sale_feed").select(
        "sale_id", "sale_date", *CURATED_TEXT, *CURATED_NUMBERS, *VERSION_ORDER)
    current = latest_versions(lines).withColumn("day", parse_date(F.col("sale_date")))
    catalog, directory = (load_table(spark, data_dir, t) for t in ("model_catalog", "dealer_directory"))
    lists = {c: (catalog, c) for c in CURATED_TEXT[:3]} | {"region": (directory, "region"), "dealer": (directory, "dealer_name")}
    spelled = respell(current.withColumns({c: F.col(c).cast("double") for c in CURATED_NUMBERS}), listed_values(lists))
    known = C.applicable_rules([(c, r) for _, c, r in rules(spark, data_dir)], CURATED_NUMBERS)
    stored = write_tables(spark, "curate_feed_to_ledger", {
        "rejected": current.where("day is null").drop("day"),
        "dated": C.null_invalid(nan_to_null(spelled), known).where("day is not null").drop("sale_date", *VERSION_ORDER)})
    dated = stored["dated"].withColumnRenamed("day", "sale_date")
    filled = C.fill(dated, C.exact_medians(dated, CURATED_NUMBERS) | C.modes(dated, CURATED_TEXT, None), as_double=CURATED_NUMBERS)
    ledger, flags = recalculate(filled, {"revenue": revenue})
    ledger = ledger.drop(*flags.values()).select("sale_id", "sale_date", *CURATED_TEXT, *CURATED_NUMBERS)
    return write_tables(spark, "curate_feed_to_ledger", {"ledger": ledger})["ledger"]


def audit_log_lines(audit: DataFrame, summary: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Render audit events as ``[HH:MM:SS] message`` lines with a title and a
    closing score line; ``line_no`` gives the order."""
    stamp = F.lit((at or _dt.datetime.now()).strftime("%H:%M:%S"))
    msg = (
        F.when(F.col("step") == "load", F.format_string("Loaded %d rows", F.col("affected")))
        .when(F.col("step") == "dedup", F.format_string("Removed %d duplicate rows", F.col("affected")))
        .when(F.col("step") == "text",
              F.format_string("Standardised text in '%s': %d values changed", F.col("column_name"), F.col("affected")))
        .when(F.col("step") == "dates",
              F.format_string("Parsed dates in '%s': %d values unreadable", F.col("column_name"), F.col("affected")))
        .when(F.col("step") == "invalid",
              F.format_string("Nulled %d invalid values in '%s'", F.col("affected"), F.col("column_name")))
        .when(F.col("step") == "impute_median",
              F.format_string("Filled %d nulls in '%s' with median %s", F.col("affected"), F.col("column_name"),
                              F.col("fill_number").cast("string")))
        .when(F.col("step") == "impute_mode",
              F.format_string("Filled %d nulls in '%s' with mode '%s'", F.col("affected"), F.col("column_name"),
                              F.col("fill_text")))
        .when(F.col("step") == "recompute",
              F.format_string("Recomputed '%s': %d rows corrected", F.col("column_name"), F.col("affected")))
        .otherwise(F.format_string("%s %s %d", F.col("step"), F.col("column_name"), F.col("affected")))
    )
    body = audit.select((F.col("seq") + 1).alias("line_no"),
                        F.concat(F.lit("["), stamp, F.lit("] "), msg).alias("line"))
    title = audit.sparkSession.createDataFrame([(1, "DATA CLEANING AUDIT LOG")], "line_no int, line string")
    score = summary.filter(F.col("metric") == "quality_score").select(
        F.lit(1_000_000).alias("line_no"),
        F.format_string("Quality score: %.1f -> %.1f", F.col("before"), F.col("after")).alias("line"),
    )
    return title.unionByName(body).unionByName(score)


def write_log(lines: DataFrame, path: str) -> None:
    """Write log lines in order as one text file; there is one line per audit event, so a handful."""
    lines.coalesce(1).sortWithinPartitions("line_no").select("line").write.mode("overwrite").text(path)


def write_audit_log_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaning audit as a timestamped text log; return its lines."""
    out = run_feed_cleaning(spark, data_dir)
    lines = audit_log_lines(out["audit"], out["quality_summary"])
    path = f"{out['base']}/cleaning_audit_log"
    write_log(lines, path)
    text = spark.read.text(path)
    return text.select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def feed_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed's sale columns as headed CSV and load them back."""
    path = f"{run_dir(spark, 'feed_csv_round_trip')}/sale_feed_csv"
    CSV.write_csv(feed_sales(spark, data_dir), path)
    schema = ", ".join(p for p in SCHEMAS["sale_feed"].split(", ") if p.split()[0] in FEED_SALE_COLUMNS)
    return CSV.read_csv(spark, path, schema)
