"""Exact order statistics (medians, quantiles) without holding a column in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer.  Here a quantile sketch first narrows each wanted rank to
a value band that holds about ``6 / accuracy`` of the rows; the rows in those
bands are then counted per part of the band, and again inside the part that
holds the rank, until it holds one value.  If the sketch bound
ever misses, that target is recomputed over its full value range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import qcol


#: Parts that a band is cut into, and the largest finite double.
PARTS = 1024
LARGEST = 1.7976931348623157e308


def counts(df: DataFrame, cols: Sequence[str]) -> dict[str, int]:
    row = df.agg(*[F.count(qcol(c)).alias(f"_n{i}") for i, c in enumerate(cols)]).first()
    return {c: int(row[f"_n{i}"]) for i, c in enumerate(cols)}


def order_statistics(df: DataFrame, wanted: dict[str, Sequence[int]], accuracy: int = 10000,
                     n: dict[str, int] | None = None) -> dict[str, dict[int, float]]:
    """Values at 0-based ascending ranks among each column's non-null values."""
    cols = list(wanted)
    if not cols:
        return {}
    d = df.select(*[qcol(c).cast("double").alias(f"_v{i}") for i, c in enumerate(cols)])
    n = n or counts(df, cols)
    targets = []  # (target id, column index, rank)
    for i, c in enumerate(cols):
        for r in sorted(set(int(x) for x in wanted[c])):
            if 0 <= r < n[c]:
                targets.append((len(targets), i, r))
    if not targets:
        return {c: {} for c in cols}
    slack = 3.0 / accuracy

    def qband(i, r):
        m = max(n[cols[i]], 1)
        return max(0.0, r / m - slack), min(1.0, (r + 1) / m + slack)

    sketch = d.agg(*[
        F.percentile_approx(f"_v{i}", list(qband(i, r)), accuracy).alias(f"_b{t}") for t, i, r in targets
    ]).first()
    bands = {t: (sketch[f"_b{t}"][0], sketch[f"_b{t}"][1]) for t, _, _ in targets}
    found = _select(d, targets, bands)
    missing = [t for t, _, _ in targets if t not in found]
    if missing:
        ext = d.agg(*[F.min(f"_v{i}").alias(f"_a{i}") for i in range(len(cols))],
                    *[F.max(f"_v{i}").alias(f"_z{i}") for i in range(len(cols))]).first()
        retry = [(t, i, r) for t, i, r in targets if t in missing]
        found.update(_select(d, retry, {t: (ext[f"_a{i}"], ext[f"_z{i}"]) for t, i, _ in retry}))
    out: dict[str, dict[int, float]] = {c: {} for c in cols}
    for t, i, r in targets:
        out[cols[i]][r] = found[t]
    return out


def _select(d: DataFrame, targets, bands) -> dict[int, float]:
    """The value at each target's rank, by counting values per part of its band, again and again inside the right part.

    A pass brings at most ``PARTS`` counts a target to the driver.  Values below the band count in the first pass.
    """
    open_, found = {t: (i, r, *bands[t], True) for t, i, r in targets}, {}
    while open_:
        structs = []
        for t, (i, _, low, high, first) in open_.items():
            v = F.col(f"_v{i}")
            within = lambda x: F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST)) / 4  # so that no difference overflows
            width = within(F.lit(high)) - within(F.lit(low))
            part = F.floor(F.try_divide(within(v) - within(F.lit(low)), width) * PARTS).cast("int")
            part = F.when(v < low, -1).otherwise(F.coalesce(F.least(part, F.lit(PARTS - 1)), F.lit(0)))
            structs.append(F.when((v <= high) & (F.lit(first) | (v >= low)), F.struct(F.lit(t).alias("t"), part.alias("part"), v.alias("v"))))
        counts = d.select(F.inline(F.array(*structs))).where("t is not null").groupBy("t", "part").agg(
            F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).orderBy("t", "part").collect()
        left = {}
        for t, (i, rank, *_) in open_.items():
            for row in (row for row in counts if row["t"] == t):
                if rank < row["n"]:
                    if row["part"] >= 0 and row["low"] == row["high"]:
                        found[t] = row["low"]
                    elif row["part"] >= 0:
                        left[t] = (i, rank, row["low"], row["high"], False)
                    break  # below the band: the caller tries again with all values
                rank -= row["n"]
        open_ = left
    return found


def medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> dict[str, float | None]:
    """Exact median per column (mean of the two middle values for an even count)."""
    cols = list(cols)
    n = counts(df, cols)
    stats = order_statistics(df, {c: [(n[c] - 1) // 2, n[c] // 2] for c in cols if n[c] > 0}, accuracy, n)
    out = {}
    for c in cols:
        if n[c] == 0:
            out[c] = None
        else:
            s = stats[c]
            out[c] = (s[(n[c] - 1) // 2] + s[n[c] // 2]) / 2.0
    return out


def quantiles(df: DataFrame, col: str, qs: Sequence[float], accuracy: int = 10000) -> list[float | None]:
    """Exact linearly interpolated quantiles of one column."""
    n = counts(df, [col])[col]
    if n == 0:
        return [None for _ in qs]
    ranks = []
    for q in qs:
        r = (n - 1) * q
        ranks += [math.floor(r), math.ceil(r)]
    s = order_statistics(df, {col: ranks}, accuracy, {col: n})[col]
    out = []
    for q in qs:
        r = (n - 1) * q
        lo, hi = math.floor(r), math.ceil(r)
        out.append(s[lo] + (r - lo) * (s[hi] - s[lo]))
    return out
