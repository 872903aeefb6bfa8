"""Reproducible fault injection, to test cleaning jobs on tables of any size.

Every decision is a seeded hash draw of (seed, fault, key[, copy number])
(:func:`salescope.functions.draws.draw`), so the same seed gives the same
corrupted rows regardless of partitioning or input order, and each fault hits
about its configured share of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import qcol
from salescope.functions.draws import draw
from salescope.operators.sampling import exact_samples, share_of, wide_draw

COPY = "_copy"
#: What an invalid number in these columns is called in a list of planted faults.
INVALID_NAMES = {"discount_pct": "negative_discount", "units_sold": "zero_units"}


def _u(seed: int, salt: str, key: str, df: DataFrame) -> Column:
    keys = [qcol(key)] + ([F.col(COPY)] if COPY in df.columns else [])
    return draw(seed, salt, *keys)


def inject_nulls(df: DataFrame, key: str, fractions: dict[str, float], seed: int = 42,
                 as_double: Sequence[str] = ()) -> DataFrame:
    """Null each column on about its fraction of rows (own draw per column)."""
    exprs = {}
    for c, f in fractions.items():
        col = qcol(c).cast("double") if c in as_double else qcol(c)
        exprs[c] = F.when(_u(seed, f"null:{c}", key, df) < f, F.lit(None)).otherwise(col)
    return df.withColumns(exprs)


def _chosen(df: DataFrame, salt: str, key: str, fraction: float | None, n: int | None, seed: int) -> Column:
    """Rows to hit: about ``fraction`` of them, or exactly ``n`` (then ``key``, with the copy number if any, is unique)."""
    if n is None:
        return _u(seed, salt, key, df) < fraction
    keys = [qcol(key)] + ([F.col(COPY)] if COPY in df.columns else [])
    return exact_samples(df, {salt: wide_draw(seed, salt, *keys)}, {salt: n}, F.struct(*keys) if len(keys) > 1 else keys[0])[salt]


def inject_duplicates(df: DataFrame, key: str, fraction: float | None = None, seed: int = 42,
                      copy_no: int | None = None, n: int | None = None) -> DataFrame:
    """Append one exact copy of about ``fraction`` of the rows, or of exactly ``n``."""
    copies = df.filter(_chosen(df, "duplicate", key, fraction, n, seed))
    if copy_no is not None:
        copies = copies.withColumn(COPY, F.lit(copy_no))
    return df.unionByName(copies)


def inject_near_duplicates(df: DataFrame, key: str, col: str, fraction: float | None = None, seed: int = 42,
                           copy_no: int | None = None, n: int | None = None) -> DataFrame:
    """Append a copy of about ``fraction`` of the rows, or of exactly ``n``, with ``col`` upper-cased."""
    copies = df.filter(_chosen(df, "near_duplicate", key, fraction, n, seed)).withColumn(col, F.upper(qcol(col)))
    if copy_no is not None:
        copies = copies.withColumn(COPY, F.lit(copy_no))
    return df.unionByName(copies)


def perturb_text(df: DataFrame, key: str, col: str, weights: Sequence[float], seed: int = 42) -> DataFrame:
    """Per row: upper-case, lower-case, pad two spaces each side, or leave,
    with the given weights; nulls pass through."""
    up, low, pad = weights[0], weights[1], weights[2]
    u = _u(seed, f"case:{col}", key, df)
    c = qcol(col)
    # A sum of comparisons takes the draw once; a chain of conditions would draw again in each.
    choice = sum(((u >= edge).cast("int") for edge in (up, up + low, up + low + pad)), F.lit(1))
    return df.withColumn(col, F.elt(choice, F.upper(c), F.lower(c), F.concat(F.lit("  "), c, F.lit("  ")), c))


DATE_LAYOUTS = (("yyyy-MM-dd", 0.6), ("dd-MM-yyyy", 0.2), ("dd/MM/yyyy", 0.2))


def mix_date_formats(df: DataFrame, key: str, col: str,
                     layouts: Sequence[tuple[str, float]] = DATE_LAYOUTS, seed: int = 42) -> DataFrame:
    """Render a date column as text in one of several layouts per row."""
    u = _u(seed, f"date:{col}", key, df)
    expr, edge = None, 0.0
    for fmt, weight in layouts[:-1]:
        edge += weight
        rendered = F.date_format(qcol(col), fmt)
        expr = F.when(u < edge, rendered) if expr is None else expr.when(u < edge, rendered)
    last = F.date_format(qcol(col), layouts[-1][0])
    return df.withColumn(col, last if expr is None else expr.otherwise(last))


def inject_invalid(df: DataFrame, key: str, col: str, value, fraction: float | None = None, seed: int = 42,
                   n: int | None = None) -> DataFrame:
    """Set ``col`` to an invalid ``value`` where it is not null: on about ``fraction`` of these rows, or on exactly ``n``."""
    c = qcol(col)
    hit = _chosen(df if n is None else df.where(c.isNotNull()), f"invalid:{col}", key, fraction, n, seed)
    return df.withColumn(col, F.when(c.isNotNull() & hit, F.lit(value).cast(df.schema[col].dataType)).otherwise(c))


def shuffle_order(df: DataFrame, key: str, seed: int = 42) -> Column:
    """Sort key of a seeded random order, drawn for each copy on its own (ties broken by the key itself)."""
    return F.struct(_u(seed, "order", key, df).alias("u"), qcol(key).alias("k"))


@dataclass(frozen=True)
class MessSpec:
    """Fault rates and weights; the defaults are the rates of the project's messy sample."""

    nulls: dict = field(default_factory=lambda: {
        "unit_price": 0.05, "discount_pct": 0.06, "fuel_type": 0.04, "region": 0.03})
    duplicates: float = 0.06
    near_duplicates: float = 0.04
    near_duplicate_column: str = "fuel_type"
    case_weights: dict = field(default_factory=lambda: {
        "fuel_type": (0.12, 0.12, 0.10), "region": (0.10, 0.10, 0.10), "dealer": (0.0, 0.0, 0.15)})
    date_column: str = "sale_date"
    invalid: tuple = (("discount_pct", -5, 0.03), ("units_sold", 0, 0.02))
    as_double: tuple = ("unit_price", "discount_pct")


def with_copies(df: DataFrame, exact: Column, near: Column, near_column: str) -> DataFrame:
    """Each row once with copy number 0, again with 1 where ``exact`` holds, and with 2 and ``near_column`` upper-cased where ``near`` does."""
    copies = F.array_compact(F.array(F.lit(0), F.when(exact, 1), F.when(near, 2)))
    return df.select("*", F.explode(copies).alias("_number")).drop(COPY).withColumnRenamed("_number", COPY).withColumn(
        near_column, F.when(F.col(COPY) == 2, F.upper(qcol(near_column))).otherwise(qcol(near_column)))


def make_messy(df: DataFrame, key: str = "sale_id", spec: MessSpec = MessSpec(), seed: int = 42, shuffled: bool = False) -> DataFrame:
    """All faults in order: nulls, exact copies, near copies, case and padding,
    mixed date layouts, invalid numbers.  Copies carry a copy number in their
    draws, so they are perturbed independently of their originals.

    Rates of nulls and copies refer to all original rows; rates of invalid numbers refer to all rows,
    copies included, in which the column is not null by then.  ``shuffled`` puts the rows in a seeded random order.
    """
    out = inject_nulls(df.withColumn(COPY, F.lit(0)), key, spec.nulls, seed, spec.as_double)
    out = with_copies(out, _u(seed, "duplicate", key, out) < spec.duplicates, _u(seed, "near_duplicate", key, out) < spec.near_duplicates,
                      spec.near_duplicate_column)
    if shuffled:  # before the faults of single rows, as a global sort computes its input twice
        # As a column the order is drawn once a row; as an expression, again for every comparison of the sort.
        out = out.withColumn("_order", shuffle_order(out, key, seed)).orderBy("_order", COPY).drop("_order")
    for col, weights in spec.case_weights.items():
        out = perturb_text(out, key, col, weights, seed)
    out = mix_date_formats(out, key, spec.date_column, seed=seed)
    for col, value, frac in spec.invalid:
        out = inject_invalid(out, key, col, value, frac, seed)
    return out


def plant_counted(df: DataFrame, key: str = "sale_id", spec: MessSpec = MessSpec(), seed: int = 42,
                  names: Mapping[str, str] = INVALID_NAMES) -> DataFrame:
    """Copies and invalid numbers in exact, known counts, each marked in the row it hits.

    ``key`` is unique in ``df``, which is read several times, so pass a stored table.  Of its n rows, the stated
    shares (rounded half to even) get an exact copy (``copy_no`` 1) and a copy with one column upper-cased
    (``copy_no`` 2).  Then invalid numbers are set on their shares of n among all rows, copies included.  ``faults``
    lists what was planted in a row.  Which rows are hit follows from ``seed`` and ``key`` alone.
    """
    n = df.count()
    size = lambda share: share_of(n, share)
    k = qcol(key)
    copied = exact_samples(df, {c: wide_draw(seed, c, k) for c in ("exact", "near")},
                           {"exact": size(spec.duplicates), "near": size(spec.near_duplicates)}, k)
    rows = with_copies(df, copied["exact"], copied["near"], spec.near_duplicate_column)
    hit = exact_samples(rows.select(key, COPY), {col: wide_draw(seed, col, k, F.col(COPY)) for col, _, _ in spec.invalid},
                        {col: size(share) for col, _, share in spec.invalid}, F.struct(k, F.col(COPY)))
    faults = [F.when(F.col(COPY) == 1, "exact_copy"), F.when(F.col(COPY) == 2, "near_copy"),
              *[F.when(hit[col], names.get(col, col)) for col, _, _ in spec.invalid]]
    planted = rows.withColumn("faults", F.array_compact(F.array(*faults))).withColumns({
        col: F.when(hit[col], F.lit(value).cast(df.schema[col].dataType)).otherwise(qcol(col)) for col, value, _ in spec.invalid})
    return planted.withColumnRenamed(COPY, "copy_no")
