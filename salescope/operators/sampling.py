"""Seeded samples of an exact size, without sorting the table."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEP = 16


def wide_draw(seed: int, salt: str, *keys: Column) -> Column:
    """A draw of 64 bits fixed by ``seed``, ``salt`` and the key columns."""
    return F.xxhash64(F.lit(seed), F.lit(salt), *keys)


def share_of(rows: int, share: float) -> int:
    """``share`` of ``rows``, rounded half to even."""
    return round(Fraction(str(share)) * rows)


def exact_samples(df: DataFrame, draws: Mapping[str, Column], sizes: Mapping[str, int], key: Column) -> dict[str, Column]:
    """Per name, a condition that exactly ``sizes[name]`` rows meet: those with the smallest draws.

    ``key`` is unique and orders rows with equal draws.  Each pass counts the rows per range of draws, 65,536
    ranges at most, and goes on inside the range that holds the last wanted row; large tables take two or three
    passes, and a sample that is larger than the table takes every row.
    """
    found = {name: F.lit(False) for name, size in sizes.items() if size <= 0}
    left = {name: size for name, size in sizes.items() if size > 0}
    inside: dict[str, int] = {}
    for shift in range(64 - STEP, -1, -STEP):
        if not left:
            break
        names = list(left)
        in_range = {n: F.shiftright(draws[n], shift + STEP) == inside[n] if n in inside else F.lit(True) for n in names}
        parts = df.select(F.inline(F.array(*[
            F.when(in_range[n], F.struct(F.lit(i).alias("i"), F.shiftright(draws[n], shift).alias("part"))) for i, n in enumerate(names)])))
        counts: dict[int, list[tuple[int, int]]] = {}
        for row in parts.where("i is not null").groupBy("i", "part").count().collect():
            counts.setdefault(row["i"], []).append((row["part"], row["count"]))
        for i, name in enumerate(names):
            for part, count in sorted(counts.get(i, [])):
                if count >= left[name]:
                    inside[name] = part
                    break
                left[name] -= count
            else:  # fewer rows than wanted
                found[name] = F.lit(True)
                del left[name]
                continue
            if count == left[name]:
                found[name] = F.shiftright(draws[name], shift) <= part
                del left[name]
    for name, size in left.items():  # rows with one and the same draw, of which only some are wanted
        last = df.where(draws[name] == inside[name]).select(key.alias("k")).orderBy("k").limit(size).collect()[-1]["k"]
        found[name] = (draws[name] < inside[name]) | (draws[name] == inside[name]) & (key <= F.lit(last))
    return found
