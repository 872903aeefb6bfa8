"""Operators over delivered feed lines: validation, current state, catalog checks.

A delivered line is identified by ``(batch_file, line_no)``; a re-delivered
copy repeats the whole row, so "each line once" is a deduplication on that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.columns import qcol
from salescope.functions.dates import parse_date
from salescope.functions.text import normal_key, strip_space
from salescope.operators.cleaning import KNOWN_RULES
from salescope.operators.ordering import deal_out

LINE_KEY = ("batch_file", "line_no")
VERSION_ORDER = ("received_at", "batch_file", "line_no")


def one_per_line(df: DataFrame) -> DataFrame:
    """Each delivered line once.

    Re-delivered copies are identical, so whole rows are compared, which needs no sort.  Select the
    line key and the columns in use first: only those are then read and exchanged.  Lines are dealt out
    first, as few have copies: looking for copies before would hold each input split in memory for nothing.
    """
    return deal_out(df, *LINE_KEY).dropDuplicates()


def quarantine_reasons(df: DataFrame, rules: Sequence[tuple[str, str]]) -> Column:
    """Array of failed checks, in order: no_sale_id, bad_date, then each rule.

    ``rules`` are (column, rule_name) pairs in rule order; rules for absent
    columns or unknown names are ignored, and a null number breaks no rule.
    """
    sid = strip_space(F.col("sale_id"))
    checks = [
        F.when(sid.isNull() | (sid == ""), F.lit("no_sale_id")),
        F.when(parse_date(F.col("sale_date")).isNull(), F.lit("bad_date")),
    ]
    for column, rule in rules:
        if column in df.columns and rule in KNOWN_RULES:
            c = qcol(column)
            checks.append(F.when(c.isNotNull() & ~KNOWN_RULES[rule](c), F.lit(f"{column}_{rule}")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def tag_quarantine(df: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Every line with its ``reasons`` and a ``quarantined`` flag."""
    return df.withColumn("reasons", quarantine_reasons(df, rules)).withColumn(
        "quarantined", F.size("reasons") > 0)


def split_tagged(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined lines with reasons, passing lines unchanged) from tagged lines."""
    bad = tagged.filter(F.col("quarantined")).select("batch_file", "line_no", "sale_id", "sale_date", "reasons")
    good = tagged.filter(~F.col("quarantined")).drop("reasons", "quarantined")
    return bad, good


def split_quarantine(df: DataFrame, rules: Sequence[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """(quarantined lines with reasons, passing lines unchanged)."""
    return split_tagged(tag_quarantine(df, rules))


def latest_versions(df: DataFrame) -> DataFrame:
    """One row per trimmed sale_id: the line with the greatest
    (received_at, batch_file, line_no); lines without a sale_id are left out.

    Lines are dealt out by sale_id first: most sales have few versions, so
    ranking them before the exchange would sort each input split for little.
    The ordering is total on distinct lines, so the result is independent of
    input order and merging the same lines again changes nothing.
    """
    keyed = df.withColumn("sale_id", strip_space(F.col("sale_id"))).filter(
        F.col("sale_id").isNotNull() & (F.col("sale_id") != "")
    )
    w = Window.partitionBy("sale_id").orderBy(*[F.col(c).desc() for c in VERSION_ORDER])
    return keyed.repartition("sale_id").withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).select(*df.columns)


def restatements(df: DataFrame) -> DataFrame:
    """How each sale month's reported revenue stood at the end of every arrival month, and how it moved.

    The state at a month's end holds each sale at its latest version received by then; a sale counts in the
    month of that version's sale date.  ``sales`` and ``revenue`` of a ``sale_month`` are given for each
    ``as_of_month`` from the first one, not before the sale month, in which it has a sale, to the last of all.
    Lines without a sale_id, arrival time or readable sale date take no part.

    No past state is built.  A version that is the last of its sale in an arrival month adds its figures
    there and takes them back in the month of the sale's next version; running sums over these entries, a
    few per pair of months, give every state.
    """
    month = lambda c: F.trunc(c, "month")
    last = df.agg(month(F.to_date(F.max("received_at")))).first()[0]
    sale = strip_space(F.col("sale_id"))
    lines = df.where((sale != "") & F.col("received_at").isNotNull()).select(
        sale.alias("sale_id"), *VERSION_ORDER, "sale_date", F.coalesce("revenue", F.lit(0)).alias("revenue"),
        month(F.to_date("received_at")).alias("arrived"))
    after = F.lead("arrived").over(Window.partitionBy("sale_id").orderBy(*VERSION_ORDER))
    lasting = lines.withColumn("replaced", after).where("replaced is null or replaced <> arrived")
    entries = lasting.select(month(parse_date(F.col("sale_date"))).alias("sale_month"), F.inline(F.array(
        F.struct(F.col("arrived").alias("as_of_month"), F.lit(1).alias("sales"), "revenue"),
        F.struct(F.col("replaced").alias("as_of_month"), F.lit(-1).alias("sales"), (-F.col("revenue")).alias("revenue")))))
    moves = entries.where("sale_month is not null and as_of_month is not null").groupBy("sale_month", "as_of_month").agg(
        F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"))
    grid = moves.groupBy("sale_month").agg(F.min("as_of_month").alias("first")).select(
        "sale_month", F.explode(F.expr(f"sequence(first, date'{last}', interval 1 month)")).alias("as_of_month"))
    in_order = Window.partitionBy("sale_month").orderBy("as_of_month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    states = grid.join(moves, ["sale_month", "as_of_month"], "left").select("sale_month", "as_of_month", *[
        F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in ("sales", "revenue")])
    begun = states.where("as_of_month >= sale_month").withColumn("begun", F.max(F.col("sales") > 0).over(so_far)).where("begun")
    return begun.select("sale_month", "as_of_month", "sales", "revenue",
                        (F.col("revenue") - F.lag("revenue", 1, 0).over(in_order)).alias("revenue_change"))


def merge_latest(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` lines into a current-state table keyed by sale_id.

    An older version never replaces a newer one, and merging the same lines
    again leaves the state unchanged.
    """
    merged = incoming if current is None else current.unionByName(incoming)
    return latest_versions(merged)


def unknown_catalog_lines(feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines whose (brand, model, fuel_type) matches no catalog row, ignoring
    case and outer white space; a null part never matches.

    The catalog is a dimension of ~100 rows; Spark broadcasts it when its
    measured size is below the broadcast threshold.
    """
    keys = ("brand", "model", "fuel_type")
    lines = one_per_line(feed.select(*LINE_KEY, *keys)).select(
        "batch_file", "line_no", *keys, *[normal_key(F.col(k)).alias(f"_k_{k}") for k in keys]
    )
    cat = catalog.select(*[normal_key(F.col(k)).alias(f"_k_{k}") for k in keys]).distinct()
    cond = [lines[f"_k_{k}"] == cat[f"_k_{k}"] for k in keys]
    return lines.join(cat, cond, "left_anti").select("batch_file", "line_no", *keys)


DAY_MICROS = 86_400_000_000


def arrival_delays(feed: DataFrame) -> DataFrame:
    """Per sale month: lines, lines later than 30 days, the largest delay in days."""
    lines = one_per_line(feed.select(*LINE_KEY, "received_at", "sale_date")).select("received_at", parse_date(F.col("sale_date")).alias("d"))
    lines = lines.filter(F.col("d").isNotNull()).withColumn(
        "delay", F.expr("timestampdiff(MICROSECOND, to_timestamp_ntz(d), received_at)")
    )
    return lines.groupBy(F.trunc("d", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("delay") > F.lit(30 * DAY_MICROS)).alias("late_lines"),
        F.floor(F.max("delay") / F.lit(DAY_MICROS)).cast("bigint").alias("max_delay_days"),
    )


def strict_dates(df: DataFrame, col: str, fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Convert ``col`` to a date, failing the job on the first unreadable value; nulls stay null."""
    text = qcol(col).cast("string")
    read = parse_date(text, (fmt,))
    failed = F.raise_error(F.concat(F.lit(f"{col} is not a {fmt} date: "), text)).cast("date")
    return df.withColumn(col, F.when(text.isNull() | read.isNotNull(), read).otherwise(failed))
