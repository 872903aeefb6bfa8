"""Data-quality profiling: roles, missing cells, duplicates, text variants, score.

Every metric is a grouped aggregate, optionally per group of ``by`` columns
(per delivered file, per dealer, ...), so profiling a whole table costs a
handful of scans with partial aggregation and never collects rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.columns import qcol
from salescope.functions.text import has_outer_space, normal_key
from salescope.operators.ordering import ROWS_PER_TASK, deal_out

DATE_HINTS = ("date", "dob", "timestamp")


@dataclass(frozen=True)
class Roles:
    """Column roles of a table, in table order."""

    date: tuple[str, ...]
    numeric: tuple[str, ...]
    text: tuple[str, ...]
    id_column: str | None = None
    order: tuple[str, ...] = ()

    def role_of(self, name: str) -> str:
        if name in self.date:
            return "date"
        if name in self.numeric:
            return "numeric"
        return "text"


def detect_roles(schema: T.StructType, id_column: str | None = None,
                 hints: Sequence[str] = DATE_HINTS, overrides: dict[str, str] | None = None) -> Roles:
    """Date when the name contains a hint or the type is a date/timestamp;
    else numeric for numeric or boolean types; else text."""
    overrides = overrides or {}
    date, numeric, text = [], [], []
    for f in schema.fields:
        role = overrides.get(f.name)
        if role is None:
            lower = f.name.lower()
            if any(h in lower for h in hints) or isinstance(
                f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)
            ):
                role = "date"
            elif isinstance(f.dataType, (T.NumericType, T.BooleanType)):
                role = "numeric"
            else:
                role = "text"
        {"date": date, "numeric": numeric, "text": text}[role].append(f.name)
    return Roles(tuple(date), tuple(numeric), tuple(text), id_column, tuple(schema.fieldNames()))


def roles_frame(spark: SparkSession, roles: Roles) -> DataFrame:
    """One row per column: name, 1-based ordinal, role and the ID flag."""
    rows = [(c, i + 1, roles.role_of(c), c == roles.id_column) for i, c in enumerate(roles.order)]
    return spark.createDataFrame(rows, "column_name string, ordinal int, role string, is_id boolean")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN in floating-point columns into nulls (NaN is not missing in SQL)."""
    fl = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not fl:
        return df
    return df.withColumns({c: F.nanvl(qcol(c), F.lit(None).cast("double")) for c in fl})


def _stack(cols: Sequence[str], keep: Sequence[str] = ()) -> list[Column]:
    """Columns that unpivot ``cols`` into (column_name, value) rows."""
    return [*[qcol(k) for k in keep], F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), qcol(c).cast("string").alias("value")) for c in cols
    ]))]


def missing_by_column(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Null count and share per column (every column, zeros included)."""
    cols = list(cols or df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(qcol(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    long = counts.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing")) for i, c in enumerate(cols)
    ])))
    return long.select(
        "column_name", "missing",
        F.coalesce(F.bround(F.try_divide(F.col("missing") * F.lit(100.0), F.col("_rows")), 2), F.lit(0.0))
        .alias("missing_pct"),
    )


def missing_cells(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
                  extra: dict[str, Column] | None = None) -> DataFrame:
    """Rows, null cells and the per-column null map, per group of ``by``.

    ``extra`` aggregates (named) ride along in the same pass.
    """
    cols = list(cols)
    extra = extra or {}
    nulls = [F.count_if(qcol(c).isNull()) for c in cols]
    out = df.groupBy(*[qcol(b) for b in by]).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[n.alias(f"_m{i}") for i, n in enumerate(nulls)],
        *[e.alias(n) for n, e in extra.items()],
    )
    total = sum((F.col(f"_m{i}") for i in range(len(cols))), F.lit(0))
    per_col = F.map_filter(
        F.map_from_arrays(F.array(*[F.lit(c) for c in cols]),
                          F.array(*[F.col(f"_m{i}").cast("bigint") for i in range(len(cols))])),
        lambda k, v: v > 0,
    )
    return out.select(*by, "row_count", total.cast("bigint").alias("missing_cells"),
                      per_col.alias("missing_by_column"), *extra.keys())


def row_digest(cols: Sequence[str]) -> list[Column]:
    """128 bits, as two numbers, that identify the values of ``cols``.

    Among a billion different rows, two share them with a chance of about 1 in 10^21.
    """
    # Hashes pass over nulls, so where the nulls are is hashed too.
    values = [F.concat_ws("", *[qcol(c).isNull().cast("int").cast("string") for c in cols]), *map(qcol, cols)]
    return [F.xxhash64(F.lit(i), *values).alias(f"_d{i}") for i in (0, 1)]


def duplicate_rows(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), small_groups: bool = False) -> DataFrame:
    """Rows beyond the first of each group of identical rows (nulls equal).

    Rows are grouped by a digest of 128 bits instead of all their values, which keeps texts out of the
    exchange and of memory.  They are dealt out by it first: few rows have copies, so looking for copies
    before would hold each input split in memory.  With ``small_groups`` the rows of a group of ``by`` meet in one task.
    """
    rows = df.select(*[qcol(b) for b in by], *row_digest([c for c in cols if c not in by]))
    by = [qcol(b) for b in by]
    groups = deal_out(rows, *(by if small_groups else ["_d0", "_d1"])).groupBy(*by, "_d0", "_d1").agg(F.count(F.lit(1)).alias("_n"))
    return groups.groupBy(*by).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )


#: Columns with more different values than this are not counted per input split, which would fill memory and fold little.
FEW_VALUES = 50_000


def value_counts(df: DataFrame, cols: Sequence[str], copies: Column | None = None) -> DataFrame:
    """How often each value of ``cols`` occurs, nulls included: ``rows``, and ``c`` with ``copies`` of each row counted."""
    c = F.lit(1) if copies is None else copies
    return df.select(*_stack(cols), c.alias("_c")).groupBy("column_name", "value").agg(
        F.sum("_c").alias("c"), F.count(F.lit(1)).alias("rows"))


def _variants(raw: DataFrame, by: Sequence[str], key: Column | str) -> DataFrame:
    """Counts ``c`` of raw values, summed up per trimmed lower-cased value."""
    return raw.groupBy(*by, "column_name", key).agg(
        F.sum("c").alias("nc"),
        F.sum(F.when(has_outer_space(F.col("value")), F.col("c")).otherwise(0)).alias("w"),
        F.sum(F.when(F.col("c") >= 2, F.col("c")).otherwise(0)).alias("r"),
    )


def _inconsistency(norm: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    per_col = norm.groupBy(*by, "column_name").agg(
        F.sum("w").cast("bigint").alias("padded"),
        F.sum(F.when(F.col("nc") >= 2, F.col("nc")).otherwise(0)).cast("bigint").alias("normal_repeats"),
        F.sum("r").cast("bigint").alias("raw_repeats"),
    )
    return per_col.withColumn(
        "inconsistent",
        (F.col("padded") + F.greatest(F.col("normal_repeats") - F.col("raw_repeats"), F.lit(0))).cast("bigint"),
    )


def counted_inconsistency(counts: DataFrame) -> DataFrame:
    """:func:`text_inconsistency` from :func:`value_counts`, without another pass over the table."""
    return _inconsistency(_variants(counts.where("value is not null"), [], normal_key(F.col("value")).alias("k")))


def text_inconsistency(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), small_groups: bool = False) -> DataFrame:
    """Per text column: padded values W, normal repeats N, raw repeats R.

    ``inconsistent = W + max(N - R, 0)``, on non-null values only.  Values are
    counted per (column, raw value), then re-aggregated per (column, trimmed
    lower-cased value).  Columns of few values are counted where they are read; the values of others, such
    as identifiers, are dealt out first.  With ``small_groups`` the rows of a group of ``by`` meet in one task instead.
    """
    by = list(by)
    if not cols:
        schema = df.select(*[qcol(b) for b in by]).schema
        fields = [*schema.fields, *T.StructType.fromDDL(
            "column_name string, padded bigint, normal_repeats bigint, raw_repeats bigint, inconsistent bigint").fields]
        return df.sparkSession.createDataFrame([], T.StructType(fields))
    key = normal_key(F.col("value")).alias("k")

    def counted(long: DataFrame, *dealt_by: str) -> DataFrame:
        raw = long.groupBy(*by, "column_name", *dealt_by, "value").agg(F.count(F.lit(1)).alias("c"))
        return _variants(raw, by, *(dealt_by or [key]))

    values = lambda rows, names: rows.select(*_stack(names, by)).filter(F.col("value").isNotNull())
    if small_groups:
        rows = deal_out(df.select(*map(qcol, [*by, *cols])), *map(qcol, by), rows_per_task=ROWS_PER_TASK // 2)  # each has several values
        norm = counted(values(rows, cols))
    else:
        size = df.agg(*[F.approx_count_distinct(qcol(c).cast("string"), 0.1).alias(f"_n{i}") for i, c in enumerate(cols)]).first()
        many = [c for i, c in enumerate(cols) if size[i] > FEW_VALUES]
        few = [c for c in cols if c not in many]
        parts = [counted(values(df, few))] if few else []
        for c in many:
            parts.append(counted(deal_out(values(df, [c]).select("*", key), "k"), "k"))
        norm = reduce(lambda a, b: a.union(b), parts)
    return _inconsistency(norm, by)


def text_inconsistency_all(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per-column inconsistency with a zero row for columns without values."""
    spark = df.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _o int")
    got = text_inconsistency(df, cols)
    return names.join(got, "column_name", "left").select(
        "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("padded", "normal_repeats", "raw_repeats", "inconsistent")],
    )


def quality_score(missing_pct: Column, duplicates: Column, inconsistent: Column, rows: Column) -> Column:
    """``max(0, 100 - 2*missing% - 100*dups/n - 20*inconsistent/n)`` to 1 place."""
    n = F.greatest(rows, F.lit(1)).cast("double")
    raw = F.lit(100.0) - 2 * missing_pct - 100.0 * duplicates / n - 20.0 * inconsistent / n
    return F.greatest(F.lit(0.0), F.bround(raw, 1))


def missing_pct(cells: Column, rows: Column, ncols: int) -> Column:
    return F.coalesce(F.bround(F.try_divide(cells * F.lit(100.0), rows * F.lit(ncols)), 2), F.lit(0.0))


def profile(df: DataFrame, text_cols: Sequence[str], by: Sequence[str] = (),
            cols: Sequence[str] | None = None, extra: dict[str, Column] | None = None,
            small_groups: bool = False) -> DataFrame:
    """Quality snapshot per group of ``by`` (one row when ``by`` is empty).

    Where each group has few rows, such as those of one file, ``small_groups`` lets them meet in one task at once.

    Columns: row_count, column_count, missing_cells, missing_pct,
    duplicate_rows, inconsistent_text, quality_score, missing_by_column.
    """
    by = list(by)
    cols = [c for c in (cols or df.columns) if c not in by]
    extra = extra or {}
    miss = missing_cells(df, cols, by, extra)
    dups = duplicate_rows(df, cols, by, small_groups).select(*by, "duplicate_rows")
    inc = text_inconsistency(df, text_cols, by, small_groups).groupBy(*by).agg(
        F.sum("inconsistent").cast("bigint").alias("inconsistent_text")
    )
    key = by or ["_one"]
    if not by:
        miss, dups, inc = (x.withColumn("_one", F.lit(1)) for x in (miss, dups, inc))
    return snapshot(miss.join(dups, key, "left").join(inc, key, "left"), len(cols), by, list(extra))


def snapshot(measures: DataFrame, columns: int, by: Sequence[str] = (), extra: Sequence[str] = ()) -> DataFrame:
    """The quality snapshot of a table of so many ``columns`` from its counts of rows, missing cells, copies and inconsistent texts."""
    rows = F.col("row_count")
    mp = missing_pct(F.col("missing_cells"), rows, columns)
    dup = F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("bigint")
    inco = F.coalesce(F.col("inconsistent_text"), F.lit(0)).cast("bigint")
    return measures.select(
        *by,
        *extra,
        rows.cast("bigint").alias("row_count"),
        F.lit(columns).cast("int").alias("column_count"),
        F.col("missing_cells"),
        mp.alias("missing_pct"),
        dup.alias("duplicate_rows"),
        inco.alias("inconsistent_text"),
        quality_score(mp, dup, inco, rows).alias("quality_score"),
        F.col("missing_by_column"),
    )


SNAPSHOT_METRICS = ("rows", "missing_cells", "missing_pct", "duplicate_rows", "inconsistent_text",
                    "quality_score")


def snapshot_long(snapshot: DataFrame, label: str) -> DataFrame:
    """The six scalar metrics of a one-row snapshot as (metric, ord, label) rows."""
    cols = {"rows": "row_count", "missing_cells": "missing_cells", "missing_pct": "missing_pct",
            "duplicate_rows": "duplicate_rows", "inconsistent_text": "inconsistent_text",
            "quality_score": "quality_score"}
    return snapshot.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(i).alias("ord"), F.col(cols[m]).cast("double").alias(label))
        for i, m in enumerate(SNAPSHOT_METRICS)
    ])))


def quality_summary(before: DataFrame, after: DataFrame) -> DataFrame:
    """Six rows, metric with its before and after value, in a fixed order."""
    b = snapshot_long(before, "before")
    a = snapshot_long(after, "after")
    return b.join(a, ["metric", "ord"]).orderBy("ord").select("metric", "before", "after")
