"""Data-quality jobs over the raw feed: roles, profiles, per-step cleaning views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.dates import parse_date, parse_date_format
from salescope.functions.text import normal_key, strip_space, title_case
from salescope.operators import cleaning as C
from salescope.operators import feed as FD
from salescope.operators import profiling as P
from salescope.plans.common import ledger_sales, write_tables
from salescope.session import run_dir
from salescope.sources.tables import FEED_SALE_COLUMNS, load_table, table_path

FEED_TEXT = ("sale_id", "brand", "model", "fuel_type", "region", "dealer", "remarks")
CLEANED_TEXT = ("brand", "model", "fuel_type", "region", "dealer", "remarks")
FEED_NUMBERS = ("units_sold", "unit_price", "discount_pct", "revenue")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "sale_feed")


def feed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's twelve sale columns (delivery bookkeeping dropped)."""
    return feed(spark, data_dir).select(*FEED_SALE_COLUMNS)


def rules(spark: SparkSession, data_dir: str) -> list[tuple[int, str, str]]:
    """Validation rules in rule_id order (a small, fixed-size table)."""
    rows = load_table(spark, data_dir, "cleaning_rules").orderBy("rule_id").collect()
    return [(r["rule_id"], r["column_name"], r["rule_name"]) for r in rows]


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role (date, numeric, text) and ID flag of every feed column."""
    stored = spark.read.parquet(table_path(data_dir, "sale_feed")).schema  # as delivered, not as declared
    roles = P.detect_roles(stored, id_column="sale_id")
    return P.roles_frame(spark, roles)


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share for each of the feed's columns."""
    return P.missing_by_column(feed(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate rows over all columns and over the sale columns."""
    f = feed(spark, data_dir)
    parts = [
        P.duplicate_rows(f, f.columns).withColumn("column_set", F.lit("all_columns")),
        P.duplicate_rows(f, FEED_SALE_COLUMNS).withColumn("column_set", F.lit("sale_columns")),
    ]
    return parts[0].unionByName(parts[1]).select("column_set", "row_count", "distinct_rows", "duplicate_rows")


def text_inconsistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padding and case variants per text column of the feed."""
    return P.text_inconsistency_all(feed(spark, data_dir), FEED_TEXT)


def profile_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality snapshot of the feed's sale columns."""
    return P.profile(feed_sales(spark, data_dir), FEED_TEXT)


def quality_by_batch_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality metrics and score of every delivered file."""
    f = feed(spark, data_dir).select(*FEED_SALE_COLUMNS, "batch_file", "received_at")
    prof = P.profile(f, FEED_TEXT, by=["batch_file"], cols=FEED_SALE_COLUMNS,
                     extra={"received_at": F.max("received_at")}, small_groups=True)
    return prof.select("batch_file", "received_at", "row_count", "missing_cells", "missing_pct",
                       "duplicate_rows", "inconsistent_text", "quality_score")


def quality_by_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, duplicated, undated and invalid values per normalised dealer."""
    f = feed(spark, data_dir).withColumn("dealer_key", normal_key(F.col("dealer")))
    invalid = (F.col("units_sold") <= 0) | (F.col("unit_price") <= 0) | (F.col("discount_pct") < 0)
    base = P.missing_cells(f, FEED_SALE_COLUMNS, ["dealer_key"], {
        "bad_dates": F.count_if(parse_date(F.col("sale_date")).isNull()),
        "invalid_numbers": F.count_if(F.coalesce(invalid, F.lit(False))),
    })
    all_cols = [c for c in f.columns if c != "dealer_key"]
    dups = P.duplicate_rows(f, all_cols, ["dealer_key"]).select("dealer_key", "duplicate_rows")
    return base.join(dups, base["dealer_key"].eqNullSafe(dups["dealer_key"]), "left").select(
        base["dealer_key"], "row_count", "missing_cells",
        F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.col("bad_dates").cast("bigint").alias("bad_dates"),
        F.col("invalid_numbers").cast("bigint").alias("invalid_numbers"),
    )


def profile_events_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same snapshot on the shared events table (any schema works)."""
    events = P.nan_to_null(load_table(spark, data_dir, "events"))
    roles = P.detect_roles(events.schema, "event_id")
    return P.profile(events, roles.text).drop("missing_by_column")


def drop_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed with exact duplicate rows removed."""
    return FD.one_per_line(feed(spark, data_dir))


def trim_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered line once with its text columns trimmed."""
    lines = FD.one_per_line(feed(spark, data_dir).select(*FD.LINE_KEY, *CLEANED_TEXT))
    return lines.select("batch_file", "line_no", *[strip_space(F.col(c)).alias(c) for c in CLEANED_TEXT])


def _gates(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, bool]]:
    f = feed(spark, data_dir)
    return f, C.title_case_gates(f, CLEANED_TEXT)


def title_case_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct trimmed text value and its title-cased form."""
    f, gates = _gates(spark, data_dir)
    long = f.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), strip_space(F.col(c)).alias("value"),
                 F.lit(gates[c]).alias("applied"))
        for c in CLEANED_TEXT
    ]))).filter(F.col("value").isNotNull()).distinct()
    return long.select(
        "column_name", "value",
        F.when(F.col("applied"), title_case(F.col("value"))).otherwise(F.col("value")).alias("cleaned"),
        "applied",
    )


def standardize_text_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many values trimming plus title-casing changes beyond trimming."""
    f, gates = _gates(spark, data_dir)
    lookup, changed = C.title_case_lookup(f, {c: strip_space(F.col(c)) for c in CLEANED_TEXT if gates[c]})
    if lookup is not None:
        lookup.unpersist()
    rows = [(c, gates[c], changed.get(c, 0)) for c in CLEANED_TEXT]
    return spark.createDataFrame(rows, "column_name string, title_cased boolean, values_changed bigint")


def parse_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw sale date text with its parsed date and format."""
    raw = feed(spark, data_dir).select(F.col("sale_date").alias("raw_value")).filter(
        F.col("raw_value").isNotNull()).distinct()
    return raw.select("raw_value", parse_date(F.col("raw_value")).alias("sale_date"),
                      parse_date_format(F.col("raw_value")).alias("format"))


def null_invalid_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values each known validation rule would turn into nulls."""
    f = feed(spark, data_dir)
    numeric = P.detect_roles(f.schema).numeric
    known = [(i, c, r) for i, c, r in rules(spark, data_dir) if c in numeric and r in C.KNOWN_RULES]
    schema = "rule_id bigint, column_name string, rule_name string, invalid bigint"
    if not known:
        return spark.createDataFrame([], schema)
    counts = f.agg(*[F.count_if(C.rule_breaks(c, r)).alias(f"_r{i}") for i, c, r in known])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(i).cast("bigint").alias("rule_id"), F.lit(c).alias("column_name"),
                 F.lit(r).alias("rule_name"), F.col(f"_r{i}").cast("bigint").alias("invalid"))
        for i, c, r in known
    ])))


def _ruled_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    f = P.nan_to_null(feed(spark, data_dir).select(*FEED_NUMBERS))
    known = C.applicable_rules([(c, r) for _, c, r in rules(spark, data_dir)], FEED_NUMBERS)
    return C.null_invalid(f, known)


def impute_median_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median fill value and number of filled nulls per numeric column."""
    f = _ruled_numbers(spark, data_dir)
    medians = C.exact_medians(f, FEED_NUMBERS)
    nulls = f.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in FEED_NUMBERS])
    return nulls.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.col(c) if medians[c] is not None else F.lit(0)).cast("bigint").alias("nulls_filled"),
                 F.lit(medians[c]).cast("double").alias("fill_value"))
        for c in FEED_NUMBERS
    ])))


def impute_mode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent trimmed value and number of filled nulls per text column."""
    f = feed(spark, data_dir).select(*[strip_space(F.col(c)).alias(c) for c in CLEANED_TEXT])
    fills = C.modes(f, CLEANED_TEXT)
    nulls = f.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in CLEANED_TEXT])
    return nulls.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("nulls_filled"),
                 F.lit(fills[c]).cast("string").alias("fill_value"))
        for c in CLEANED_TEXT
    ])))


def recompute_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's revenue recomputed from its inputs, flagged when it disagrees."""
    lines = FD.one_per_line(feed(spark, data_dir).select(*FD.LINE_KEY, *FEED_NUMBERS))
    exact = C.revenue_formula()
    return lines.select(
        "batch_file", "line_no", F.col("revenue").alias("old_revenue"),
        F.bround(exact, 0).alias("new_revenue"),
        F.coalesce(F.abs(F.col("revenue") - exact) > 1, F.lit(False)).alias("corrected"),
    )


def quarantine_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines failing identity, date or numeric rules, with their reasons; they and all others are stored apart, in one pass."""
    tagged = FD.tag_quarantine(FD.one_per_line(feed(spark, data_dir)), [(c, r) for _, c, r in rules(spark, data_dir)])
    path = f"{run_dir(spark, 'quarantine_feed_rows')}/lines"
    tagged.write.partitionBy("quarantined").parquet(path)
    return FD.split_tagged(spark.read.schema(tagged.schema).parquet(path))[0]


def latest_sale_versions(spark: SparkSession, data_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Current state per sale: the latest delivered version wins; written as a table.

    Pass the table an earlier run returned as ``current`` to merge this feed into it.  The merged state is
    written as a new version, so readers of the old one are not disturbed.
    """
    state = FD.merge_latest(current, feed(spark, data_dir))
    return write_tables(spark, "latest_sale_versions", {"current": state})["current"]


def unknown_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines naming a brand / model / fuel type the catalog does not list."""
    return FD.unknown_catalog_lines(feed(spark, data_dir), load_table(spark, data_dir, "model_catalog"))


def late_arrivals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late lines arrive after their sale, per sale month."""
    return FD.arrival_delays(feed(spark, data_dir))


def strict_date_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale dates of ledger and feed converted strictly from ISO text, as analysis loads do.

    Feed lines without a readable date go to a quarantine table first, and the others' dates are brought to
    ISO text.  Any value that is still not a valid ISO date fails the job.
    """
    lines = feed(spark, data_dir)
    day = parse_date(F.col("sale_date"))
    stored = write_tables(spark, "strict_date_conversion", {
        "quarantine": lines.where(day.isNull()),
        "readable": lines.where(day.isNotNull()).select("sale_id", day.cast("string").alias("sale_date_text"))})
    ledger = load_table(spark, data_dir, "sale_ledger").select("sale_id", F.col("sale_date").cast("string").alias("sale_date_text"))
    texts = ledger.select(F.lit("ledger").alias("source"), "*").union(stored["readable"].select(F.lit("feed").alias("source"), "*"))
    return FD.strict_dates(texts.withColumn("sale_date", F.col("sale_date_text")), "sale_date")


def quality_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality metrics and score of the lines of each arrival month, and how the score changed."""
    f = feed(spark, data_dir).select(*FEED_SALE_COLUMNS, F.trunc(F.to_date("received_at"), "month").alias("month"))
    scored = P.profile(f, FEED_TEXT, by=["month"], cols=FEED_SALE_COLUMNS)
    before = F.lag("quality_score").over(Window.orderBy("month"))  # one row a month, so one task will do
    return scored.select("month", "row_count", "missing_cells", "missing_pct", "duplicate_rows", "inconsistent_text",
                         "quality_score", F.bround(F.col("quality_score") - before, 1).alias("score_change"))


def feed_vs_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered revenue (latest versions) against curated ledger revenue, month by month."""
    needed = feed(spark, data_dir).select("sale_id", "sale_date", "revenue", *FD.VERSION_ORDER)
    sides = {
        "feed": FD.latest_versions(needed).select(parse_date(F.col("sale_date")).alias("day"), "revenue"),
        "ledger": ledger_sales(spark, data_dir, "sale_date", "revenue").select(F.col("sale_date").alias("day"), "revenue"),
    }
    monthly = None
    for side, sales in sides.items():
        sums = sales.groupBy(F.trunc("day", "month").alias("month")).agg(
            F.count(F.lit(1)).alias(f"{side}_sales"), F.coalesce(F.sum("revenue"), F.lit(0)).alias(f"{side}_revenue"))
        monthly = sums if monthly is None else monthly.unionByName(sums, allowMissingColumns=True)
    figures = ["feed_sales", "ledger_sales", "feed_revenue", "ledger_revenue"]
    out = monthly.groupBy("month").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in figures])
    difference = F.col("feed_revenue") - F.col("ledger_revenue")
    return out.select("month", *figures, difference.alias("difference"),
                      F.try_divide(difference * F.lit(100.0), F.col("ledger_revenue")).alias("difference_pct"))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each sale month's reported revenue still moves after month-end, as late sales and corrections arrive."""
    return FD.restatements(feed(spark, data_dir).select("sale_id", "sale_date", "revenue", *FD.VERSION_ORDER))
