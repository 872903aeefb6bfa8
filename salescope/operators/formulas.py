"""Columns recalculated by formulas that the caller gives, in the order in which they depend on each other."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import qcol

Formula = str | Column | Callable[[DataFrame], Column]
#: Text in quotes names no column; what else looks like a name may be one.
QUOTED = re.compile(r"'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"")
NAME = re.compile(r"`([^`]+)`|([^\W\d]\w*)")


def in_order(formulas: Mapping[str, Formula]) -> list[str]:
    """The columns to recalculate, each after those its formula reads.

    Only formulas given as SQL text show what they read; the others wait for none.  Formulas on each other in a circle raise a ``ValueError``; reading its own column makes no circle.
    """
    names, needs = {name.lower(): name for name in formulas}, {}
    for name, formula in formulas.items():
        read = {(a or b).lower() for a, b in NAME.findall(QUOTED.sub("", formula))} if isinstance(formula, str) else set()
        needs[name] = {names[r] for r in read & names.keys()} - {name}
    try:
        return list(TopologicalSorter(needs).static_order())
    except CycleError as error:
        raise ValueError(f"formulas depend on each other: {' -> '.join(error.args[1])}") from error


def recalculate(df: DataFrame, formulas: Mapping[str, Formula], tolerance: float = 1.0) -> tuple[DataFrame, dict[str, str]]:
    """Overwrite columns by their formulas, rounded half to even to whole numbers.

    A formula reads the old value of its own column and the new ones of the others; one for a column that
    ``df`` lacks is skipped.  The second result names, per column, an added flag: the old value was not null and differs
    by more than ``tolerance`` from the new one before rounding.  Drop the flags when they are counted.
    """
    known = {c.lower(): c for c in df.columns}
    formulas = {known[name.lower()]: formula for name, formula in formulas.items() if name.lower() in known}
    flags = {}
    for i, name in enumerate(in_order(formulas)):
        formula = formulas[name]
        value = F.expr(formula) if isinstance(formula, str) else formula if isinstance(formula, Column) else formula(df)
        flags[name] = f"_changed{i}"
        moved = F.coalesce(F.abs(qcol(name) - F.col("_new")) > tolerance, F.lit(False))
        df = df.withColumn("_new", value).withColumns({flags[name]: moved, name: F.bround("_new", 0)}).drop("_new")
    return df, flags
