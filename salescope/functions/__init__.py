"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from salescope.functions.columns import qcol, quote
from salescope.functions.dates import DATE_FORMATS, parse_date, parse_date_format
from salescope.functions.draws import draw
from salescope.functions.text import (
    WHITESPACE_CHARS,
    has_outer_space,
    normal_key,
    strip_space,
    title_case,
)

__all__ = [
    "qcol",
    "quote",
    "DATE_FORMATS",
    "parse_date",
    "parse_date_format",
    "draw",
    "WHITESPACE_CHARS",
    "has_outer_space",
    "normal_key",
    "strip_space",
    "title_case",
]
