"""Safe column references for names with spaces, dots, ``%`` or backticks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Back-tick quote a column name for use in Spark SQL text."""
    return "`" + name.replace("`", "``") + "`"


def qcol(name: str) -> Column:
    """``F.col`` that treats the whole name literally (dots are not nesting)."""
    return F.col(quote(name))
