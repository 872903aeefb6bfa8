"""Parsing of hand-typed sale dates."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from salescope.functions.text import strip_space

# Accepted sale-date layouts, tried in this order (ISO first, then month first
# before day first, so an ambiguous day-first value is read month first).
DATE_FORMATS = ("yyyy-MM-dd", "MM-dd-yyyy", "MM/dd/yyyy", "dd-MM-yyyy", "dd/MM/yyyy")


def _dated(col: Column) -> Column:
    """The trimmed text if it is three groups of digits, ten characters in all (no signs, no longer years)."""
    text = strip_space(col)
    return F.when(text.rlike(r"^(?=.{10}$)[0-9]{2,4}[-/][0-9]{2}[-/][0-9]{2,4}$"), text)


def _read(text: Column, fmt: str) -> Column:
    """The date that ``fmt`` reads from a trimmed text, if any.

    Layouts of fixed width are put in ISO order and cast, which is several times faster than a date parser, above all
    where a date can't be read.
    """
    if sorted(re.split("[-/]", fmt)) != ["MM", "dd", "yyyy"]:
        return F.try_to_date(_dated(text), fmt)
    layout = fmt.replace("yyyy", "(?!0000)[0-9]{4}").replace("MM", "[0-9]{2}").replace("dd", "[0-9]{2}")
    parts = [F.substring(text, fmt.index(part) + 1, len(part)) for part in ("yyyy", "MM", "dd")]
    return F.when(text.rlike(f"^{layout}$"), F.concat_ws("-", *parts).try_cast("date"))


def parse_date(col: Column, formats=DATE_FORMATS) -> Column:
    """The first real calendar date any format reads from the trimmed text."""
    text = strip_space(col)
    return F.coalesce(*[_read(text, f) for f in formats])


def parse_date_format(col: Column, formats=DATE_FORMATS) -> Column:
    """Name of the format :func:`parse_date` used, or null."""
    text = _dated(col)
    expr = F.lit(None).cast("string")
    for f in reversed(formats):
        expr = F.when(F.try_to_date(text, f).isNotNull(), F.lit(f)).otherwise(expr)
    return expr
