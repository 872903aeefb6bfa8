"""Cleaning steps and the schema-generic cleaner with an audit trail.

Steps (each a DataFrame transform): exact deduplication, Unicode trimming,
gated title-casing, date parsing, rule-based nulling of invalid numbers,
median / mode imputation and formula recomputation.  Fill values, gates and
step counts are one-row aggregates; rows never reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from salescope.functions.columns import qcol
from salescope.functions.dates import DATE_FORMATS, parse_date
from salescope.functions.text import strip_space, title_case
from salescope.operators.formulas import Formula, recalculate
from salescope.operators.ordering import deal_out
from salescope.operators.profiling import (DATE_HINTS, Roles, counted_inconsistency, detect_roles, duplicate_rows, missing_cells, nan_to_null,
                                            snapshot, text_inconsistency, value_counts)

KNOWN_RULES = {
    "positive": lambda c: c > 0,
    "non_negative": lambda c: c >= 0,
}
TITLE_CASE_MAX_MEAN_LEN = 25
ACRONYM_MAX_LEN = 4
FALLBACK_TEXT = "Unknown"
FLOATS = (T.FloatType, T.DoubleType)  # grouping changes them (-0.0 is 0.0), so a shuffle by them can't be used again


# --------------------------------------------------------------------------- text

def trim_text(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Strip outer Unicode white space; inner spacing, case and nulls are kept."""
    return df.withColumns({c: strip_space(qcol(c)) for c in cols})


def title_case_gates(df: DataFrame, cols: Sequence[str],
                     max_mean_len: int = TITLE_CASE_MAX_MEAN_LEN) -> dict[str, bool]:
    """Which columns get title-cased: mean trimmed non-null length below the limit.

    One aggregate over the table; only one boolean per column reaches the driver.
    """
    if not cols:
        return {}
    row = df.agg(*[F.avg(F.length(strip_space(qcol(c)))).alias(f"_l{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"_l{i}"] is not None and row[f"_l{i}"] < max_mean_len) for i, c in enumerate(cols)}


def title_case_columns(df: DataFrame, gates: dict[str, bool]) -> DataFrame:
    """Title-case the gated columns (values are expected to be trimmed)."""
    return df.withColumns({c: title_case(qcol(c)) for c, on in gates.items() if on})


# Largest number of distinct values for which title-casing goes through a
# broadcast lookup table instead of being evaluated on every row.
MAX_LOOKUP_VALUES = 1_000_000


def title_case_lookup(df: DataFrame, trimmed: dict[str, Column], max_values: int = MAX_LOOKUP_VALUES,
                      acronym_len: int = ACRONYM_MAX_LEN) -> tuple[DataFrame | None, dict[str, int]]:
    """Distinct trimmed values per column with their title-cased form, and per
    column the number of non-null rows whose value title-casing changes.

    Short category columns repeat few values, so the text rules run once per
    distinct value rather than once per row.  The counting is a partially
    aggregated group-by; the lookup table is returned only when its counted
    size is within ``max_values`` (it is then broadcast by
    :func:`apply_title_case`), otherwise ``None``.
    """
    if not trimmed:
        return None, {}
    values = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), e.alias("value")) for c, e in trimmed.items()
    ]))).filter(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    mapping = values.withColumn("cleaned", title_case(F.col("value"), acronym_len)).persist(StorageLevel.MEMORY_AND_DISK)
    stats = mapping.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum(F.when(F.col("cleaned") != F.col("value"), F.col("n")).otherwise(0)).alias("changed"),
    ).collect()
    changed = {r["column_name"]: int(r["changed"]) for r in stats}
    size = sum(r["distinct_values"] for r in stats)
    if size > max_values:
        mapping.unpersist()
        return None, changed
    return mapping, changed


def apply_title_case(df: DataFrame, cols: Sequence[str], lookup: DataFrame | None,
                     acronym_len: int = ACRONYM_MAX_LEN) -> DataFrame:
    """Title-case already trimmed ``cols``: by broadcast lookup when a bounded
    table is given, otherwise by the row-level expression."""
    if not cols:
        return df
    if lookup is None:
        return df.withColumns({c: title_case(qcol(c), acronym_len) for c in cols})
    out = df
    for i, c in enumerate(cols):
        m = lookup.filter(F.col("column_name") == c).select(
            F.col("value").alias(f"_tv{i}"), F.col("cleaned").alias(f"_tc{i}"))
        out = out.join(F.broadcast(m), qcol(c) == F.col(f"_tv{i}"), "left")
        out = out.withColumn(c, F.col(f"_tc{i}")).drop(f"_tv{i}", f"_tc{i}")
    return out


def standardize(df: DataFrame, counts: DataFrame, texts: Sequence[str], dates: Sequence[str], max_mean_len: float,
                acronym_len: int = ACRONYM_MAX_LEN, date_formats: Sequence[str] = DATE_FORMATS, stringify_nulls: bool = False,
                max_values: int = MAX_LOOKUP_VALUES) -> tuple[DataFrame, dict[str, bool], dict[str, int]]:
    """Trim ``texts``, title-case those of short values, and read ``dates``.

    ``counts`` are the :func:`value_counts` of these columns of ``df``.  The rules for texts and dates run once per
    different value, and rows look the results up, in as many columns as have ``max_values`` different values
    together; the other columns are worked out row by row.  Also returned are which texts are title-cased, and
    per column how many values that changes, or how many dates can't be read.
    """
    if not (texts or dates):
        return df, {}, {}
    is_date, raw = F.col("column_name").isin(list(dates)), F.col("value")
    known = counts.withColumn("text", F.when(~is_date, trimmed_text("value", stringify_nulls)))
    sizes = {r["column_name"]: r for r in known.groupBy("column_name").agg(
        F.count("value").alias("values"), F.try_divide(F.sum(F.length("text") * F.col("rows")), F.sum(F.when(F.col("text").isNotNull(), F.col("rows")))).alias("length")).collect()}
    gates = {c: c in sizes and sizes[c]["length"] is not None and sizes[c]["length"] < max_mean_len for c in texts}
    cased = [c for c in texts if gates[c]]
    known = known.where(F.col("column_name").isin([*cased, *dates])).withColumns({
        "cleaned": F.when(~is_date, title_case(F.col("text"), acronym_len)),
        "day": F.when(is_date, parse_date(raw, date_formats))})
    changed = {r["column_name"]: int(r["n"]) for r in known.groupBy("column_name").agg(F.sum(F.when(
        F.when(is_date, raw.isNotNull() & F.col("day").isNull()).otherwise(F.col("cleaned") != F.col("text")), F.col("rows")).otherwise(0)).alias("n")).collect()}

    out = df.withColumns({c: trimmed_text(c, stringify_nulls) for c in texts if not gates[c]})
    left = max_values
    for i, c in enumerate(sorted((c for c in (*cased, *dates) if c in sizes), key=lambda c: sizes[c]["values"])):
        left -= sizes[c]["values"]
        if left < 0:
            value = parse_date(qcol(c), date_formats) if c in dates else title_case(trimmed_text(c, stringify_nulls), acronym_len)
            out = out.withColumn(c, value)
            continue
        found = known.where((F.col("column_name") == c) & raw.isNotNull()).select(
            raw.alias(f"_v{i}"), F.col("day" if c in dates else "cleaned").alias(f"_c{i}"))
        out = out.join(F.broadcast(found), qcol(c) == F.col(f"_v{i}"), "left")
        value = F.col(f"_c{i}")
        if stringify_nulls and c not in dates:
            value = F.when(qcol(c).isNull(), title_case(F.lit("nan"), acronym_len)).otherwise(value)
        out = out.withColumn(c, value).drop(f"_v{i}", f"_c{i}")
    return out.withColumns({c: qcol(c).cast("date") for c in dates if c not in sizes}), gates, changed


# --------------------------------------------------------------------------- numbers

def applicable_rules(rules: Sequence[tuple[str, str]], numeric: Sequence[str]) -> list[tuple[str, str]]:
    """Rules for existing numeric columns with a known rule name, in given order."""
    return [(c, r) for c, r in rules if c in numeric and r in KNOWN_RULES]


def rule_breaks(column: str, rule: str) -> Column:
    """True when a non-null value breaks the rule."""
    c = qcol(column)
    return c.isNotNull() & ~KNOWN_RULES[rule](c)


def null_invalid(df: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Set values that break their column's rule to null."""
    exprs: dict[str, Column] = {}
    for col, rule in rules:
        current = exprs.get(col, qcol(col))
        exprs[col] = F.when(current.isNotNull() & ~KNOWN_RULES[rule](current), F.lit(None)).otherwise(current)
    return df.withColumns(exprs) if exprs else df


def exact_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> dict[str, float | None]:
    """Exact median of each column (see :func:`salescope.operators.stats.medians`)."""
    from salescope.operators.stats import medians

    return medians(df, cols, accuracy) if cols else {}


def modes(df: DataFrame, cols: Sequence[str], fallback: str | None = FALLBACK_TEXT) -> dict[str, str | None]:
    """Most frequent non-null value per column, smallest on ties, else ``fallback``.

    Values are counted per (column, value) with partial aggregation and
    reduced to one value per column; only those values reach the driver.
    """
    cols = list(cols)
    return counted_modes(value_counts(df, cols), cols, fallback) if cols else {}


def counted_modes(counts: DataFrame, cols: Sequence[str], fallback: str | None = FALLBACK_TEXT) -> dict[str, str | None]:
    """:func:`modes` from the counts of the columns' values."""
    best = counts.where("value is not null").groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("c")).alias("n"), F.col("value").alias("v"))).alias("mode")
    ).collect()
    got = {r["column_name"]: r["mode"] for r in best}
    return {c: got.get(c, fallback) for c in cols}


def fill(df: DataFrame, values: dict[str, object], as_double: Sequence[str] = ()) -> DataFrame:
    """coalesce each column with its fill value; ``as_double`` columns become double."""
    exprs = {}
    for c, v in values.items():
        col = qcol(c).cast("double") if c in as_double else qcol(c)
        exprs[c] = F.coalesce(col, F.lit(v).cast("double" if c in as_double else "string")) \
            if v is not None else col
    return df.withColumns(exprs) if exprs else df


def revenue_formula(units: str = "units_sold", price: str = "unit_price",
                    discount: str = "discount_pct") -> Column:
    """Exact ``units * price * (100 - discount) / 100`` in double precision."""
    return qcol(units) * qcol(price) * (F.lit(100.0) - qcol(discount)) / F.lit(100.0)


#: The same as SQL text, for callers that keep their formulas in settings.
REVENUE_TEXT = "units_sold * unit_price * (100D - discount_pct) / 100D"


# --------------------------------------------------------------------------- cleaner

@dataclass(frozen=True)
class Recipe:
    """What a run of the cleaner learned from its table; it cleans single rows exactly as that run did."""

    text: Mapping[str, bool]  # text columns, and whether they are title-cased
    dates: Sequence[str]
    rules: Sequence[tuple[str, str]]
    medians: Mapping[str, float | None]
    modes: Mapping[str, str | None]
    formulas: Mapping[str, Formula]
    date_formats: Sequence[str] = DATE_FORMATS
    acronym_max_len: int = ACRONYM_MAX_LEN
    stringify_nulls: bool = False

    def apply(self, df: DataFrame) -> DataFrame:
        """Clean each row of ``df`` by itself; no row is dropped and other columns stay."""
        out = nan_to_null(df).withColumns({c: trimmed_text(c, self.stringify_nulls) for c in self.text})
        out = apply_title_case(out, [c for c, cased in self.text.items() if cased], None, self.acronym_max_len)
        out = null_invalid(out.withColumns({c: parse_date(qcol(c), self.date_formats) for c in self.dates}), self.rules)
        out = fill(fill(out, dict(self.medians), as_double=list(self.medians)), dict(self.modes))
        out, flags = recalculate(out, self.formulas)
        return out.drop(*flags.values())


def trimmed_text(column: str, stringify_nulls: bool) -> Column:
    """A text column without outer white space; missing values become ``nan`` where the caller wants them as text."""
    return F.coalesce(strip_space(qcol(column)), F.lit("nan")) if stringify_nulls else strip_space(qcol(column))


@dataclass
class CleanResult:
    rows: DataFrame
    audit: DataFrame
    before: DataFrame
    after: DataFrame
    roles: Roles
    recipe: Recipe
    events: list = field(default_factory=list)


def measured(snapshot: DataFrame) -> DataFrame:
    """A one-row snapshot, computed now, so that later uses don't pass over its table again."""
    return snapshot.sparkSession.createDataFrame(snapshot.collect(), snapshot.schema)


def total_inconsistent(df: DataFrame, cols: Sequence[str], counts: DataFrame | None) -> int:
    """Inconsistent texts in ``cols`` of ``df`` and in the columns whose values are counted in ``counts``."""
    parts = [text_inconsistency(df, cols)] if cols else []
    parts += [counted_inconsistency(counts)] if counts is not None else []
    return sum(part.agg(F.sum("inconsistent")).first()[0] or 0 for part in parts)


AUDIT_SCHEMA = ("seq int, step string, column_name string, affected bigint, "
                "fill_number double, fill_text string")


def clean(df: DataFrame, id_column: str | None = None, rules: Sequence[tuple[str, str]] = (),
          formulas: Mapping[str, Formula] | Sequence[tuple[str, Formula]] = (), work_dir: str | None = None,
          date_formats: Sequence[str] = DATE_FORMATS, fallback_text: str = FALLBACK_TEXT,
          stringify_nulls: bool = False, other_ids: Sequence[str] = (), date_hints: Sequence[str] = DATE_HINTS,
          roles: Mapping[str, str] | None = None, title_case_max_mean_len: float = TITLE_CASE_MAX_MEAN_LEN,
          acronym_max_len: int = ACRONYM_MAX_LEN) -> CleanResult:
    """Schema-generic cleaning with an audit trail, in a fixed order.

    roles -> profile -> dedup -> trim + title-case -> parse dates -> dedup ->
    null invalid numbers -> median / mode imputation -> recompute -> profile.

    ``work_dir`` (a shared folder) receives the intermediate table written
    after the second deduplication, which cuts the lineage before the repair
    steps and makes the later passes read stored rows.

    ``stringify_nulls`` reproduces the older behaviour in which a missing text
    value was turned into the text ``nan`` before standardisation (so it ends
    up as ``Nan`` and is never imputed); by default missing text is imputed.

    ``id_column`` and ``other_ids`` are identifiers: never changed and never filled.  Roles come from names (those
    with one of ``date_hints`` hold dates) and types, unless ``roles`` gives a column's as ``date``, ``numeric`` or
    ``text``.  Text columns are title-cased where the mean length is below ``title_case_max_mean_len``; values in
    capitals of at most ``acronym_max_len`` characters stay.
    """
    spark: SparkSession = df.sparkSession
    df = nan_to_null(df)
    roles = detect_roles(df.schema, id_column, date_hints, dict(roles or {}))
    ids = {id_column, *other_ids}
    text_cols = [c for c in roles.text if c not in ids]
    string_dates = [c for c in roles.date
                    if c not in ids and isinstance(df.schema[c].dataType, T.StringType)]
    numeric_fill = [c for c in roles.numeric if c not in ids]
    events: list[tuple] = []

    def event(step, column=None, affected=0, number=None, text=None, always=False):
        if always or affected:
            events.append((step, column, int(affected), number, text))

    id_texts = [c for c in roles.text if c in ids]
    missing_before = measured(missing_cells(df, df.columns))
    n0 = missing_before.first()["row_count"]
    event("load", None, n0, always=True)

    # The first deduplication feeds several passes, so it is kept instead of being shuffled again.  Each row comes with
    # its number of copies, so that the table as it was can be measured from it.
    # Rows are brought together by columns that cleaning leaves alone so far, so the second one needs no shuffle.
    kept = [c for c in df.columns if c not in text_cols and c not in string_dates and not isinstance(df.schema[c].dataType, FLOATS)]
    d1 = (deal_out(df, *map(qcol, kept)) if kept else df).groupBy(*map(qcol, df.columns)).agg(
        F.count(F.lit(1)).alias("_copies")).persist(StorageLevel.MEMORY_AND_DISK)
    n1 = d1.count()
    event("dedup", None, n0 - n1)
    looked_at = [*text_cols, *string_dates]
    values = value_counts(d1, looked_at, F.col("_copies")).persist(StorageLevel.MEMORY_AND_DISK) if looked_at else None
    inconsistent = total_inconsistent(df, id_texts, values.where(F.col("column_name").isin(text_cols)) if text_cols else None)
    before = measured(snapshot(missing_before.withColumns({
        "duplicate_rows": F.lit(n0 - n1), "inconsistent_text": F.lit(inconsistent)}), len(df.columns)))

    t, gates, changed = standardize(d1.drop("_copies"), values, text_cols, string_dates, title_case_max_mean_len, acronym_max_len,
                                    date_formats, stringify_nulls)
    for c in text_cols:
        event("text", c, changed.get(c, 0))
    for c in roles.date:
        event("dates", c, changed.get(c, 0), always=True)
    d2 = t.dropDuplicates()
    if work_dir:
        d2.write.mode("overwrite").parquet(f"{work_dir}/deduplicated")
        d2 = spark.read.parquet(f"{work_dir}/deduplicated")
    else:
        from salescope.session import ensure_checkpoint

        ensure_checkpoint(spark)
        d2 = d2.checkpoint()
    d1.unpersist()
    if values is not None:
        values.unpersist()

    # One pass counts the rows, the broken rules and the values that will be missing once invalid ones are gone.
    rules_ok = applicable_rules(rules, numeric_fill)
    missing = {c: qcol(c).isNull() for c in (*numeric_fill, *text_cols)}
    for c, rule in rules_ok:
        missing[c] = missing[c] | rule_breaks(c, rule)
    counts = d2.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count_if(rule_breaks(c, rule)).alias(f"_i{j}") for j, (c, rule) in enumerate(rules_ok)],
                    *[F.count_if(gone).alias(f"_z{i}") for i, gone in enumerate(missing.values())]).first()
    event("dedup", None, n1 - counts["rows"])
    for j, (c, _) in enumerate(rules_ok):
        event("invalid", c, counts[f"_i{j}"])
    nulls = {c: counts[f"_z{i}"] for i, c in enumerate(missing)}
    repaired = null_invalid(d2, rules_ok)

    medians = exact_medians(repaired, numeric_fill)
    values = value_counts(repaired, text_cols).persist(StorageLevel.MEMORY_AND_DISK) if text_cols else None
    mode_values = counted_modes(values, text_cols, fallback_text) if text_cols else {}
    for c in numeric_fill:
        event("impute_median", c, nulls[c] if medians[c] is not None else 0, number=medians[c])
    for c in text_cols:
        event("impute_mode", c, nulls[c], text=mode_values[c])

    filled = fill(repaired, {c: medians[c] for c in numeric_fill}, as_double=numeric_fill)
    filled = fill(filled, {c: mode_values[c] for c in text_cols})

    out, flags = recalculate(filled, dict(formulas))
    if work_dir:
        out.write.mode("overwrite").parquet(f"{work_dir}/cleaned")
        out = spark.read.parquet(f"{work_dir}/cleaned")
    missing_after = measured(missing_cells(out, df.columns, extra={flag: F.count_if(F.col(flag)) for flag in flags.values()}))
    for target, flag in flags.items():
        event("recompute", target, missing_after.first()[flag])
    out = out.drop(*flags.values())
    # Filling adds the missing values to the most frequent one, so the texts need not be counted again.
    same_texts = [c for c in text_cols if c not in flags]
    filled_values = None
    if same_texts:
        modes_by_column = F.create_map(*[F.lit(x) for c in same_texts for x in (c, mode_values[c])])
        filled_values = values.where(F.col("column_name").isin(same_texts)).select(
            "column_name", F.coalesce("value", modes_by_column[F.col("column_name")]).alias("value"), "c").groupBy("column_name", "value").agg(F.sum("c").alias("c"))
    inconsistent = total_inconsistent(out, [c for c in roles.text if c not in same_texts], filled_values)
    after = measured(snapshot(missing_after.withColumns({
        "duplicate_rows": F.lit(duplicate_rows(out, out.columns).first()["duplicate_rows"]), "inconsistent_text": F.lit(inconsistent)}), len(out.columns)))
    if values is not None:
        values.unpersist()
    audit = spark.createDataFrame(
        [(i + 1, *e) for i, e in enumerate(events)], AUDIT_SCHEMA
    )
    recipe = Recipe(gates, string_dates, rules_ok, medians, mode_values, dict(formulas), date_formats, acronym_max_len, stringify_nulls)
    return CleanResult(out, audit, before, after, roles, recipe, events)


# --------------------------------------------------------------------------- single changes

def cell_changes(lines: DataFrame, recipe: Recipe, keys: Sequence[str]) -> DataFrame:
    """Every value that ``recipe`` changes in ``lines``: one row per line and changed column.

    Besides ``keys``, a row holds ``column_name``, the ``reason`` (date, recomputed, filled, invalid or text) and the
    value before and after: ``old_text`` and ``new_text``, or ``old_number`` and ``new_number``.  Dates count as text.
    Lines are cleaned where they are, so nothing is joined or shuffled.  NaN counts as missing.
    """
    columns = [*recipe.dates, *recipe.text, *recipe.medians]
    before = nan_to_null(lines)
    before = before.select(*map(qcol, keys), *map(qcol, columns), F.struct(*[qcol(c).alias(f"v{i}") for i, c in enumerate(columns)]).alias("_old"))
    broken: dict[str, Column] = {}
    for column, rule in recipe.rules:
        value = F.col(f"_old.v{columns.index(column)}")
        broken[column] = broken.get(column, F.lit(False)) | ~KNOWN_RULES[rule](value)

    def change(i: int, column: str) -> Column:
        old, new = F.col(f"_old.v{i}"), qcol(column)
        if column in recipe.dates:
            reason = F.lit("date")
        elif column in recipe.formulas:
            reason = F.lit("recomputed")
        else:
            reason = F.when(old.isNull(), "filled").when(broken.get(column, F.lit(False)), "invalid").otherwise("text")
        number, none = column in recipe.medians, F.lit(None)
        return F.struct(F.lit(column).alias("column_name"), reason.alias("reason"),
                        (none if number else old).cast("string").alias("old_text"), (none if number else new).cast("string").alias("new_text"),
                        (old if number else none).cast("double").alias("old_number"), (new if number else none).cast("double").alias("new_number"))

    changes = F.filter(F.array(*[change(i, c) for i, c in enumerate(columns)]), lambda x: ~(
        x["old_text"].eqNullSafe(x["new_text"]) & x["old_number"].eqNullSafe(x["new_number"])))
    return recipe.apply(before).select(*map(qcol, keys), F.inline(changes))
