import datetime as dt

import pytest
from pyspark.sql import functions as F

from salescope.functions.dates import parse_date, parse_date_format
from salescope.functions.draws import draw
from salescope.functions.text import has_outer_space, normal_key, strip_space, title_case


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("raw,expected", [
    ("cng", "Cng"), ("CNG", "CNG"), ("EAST", "EAST"), ("NORTH", "North"), ("KX500", "Kx500"),
    ("e7", "E7"), ("i10 Neo", "I10 Neo"), ("S-Cross", "S-Cross"), ("o'neil", "O'Neil"), ("1234", "1234"),
    ("XUV700", "Xuv700"), ("i20", "I20"), ("urban glide", "Urban Glide"), ("", ""), (None, None),
])
def test_title_case(spark, raw, expected):
    assert one_col(spark, [raw], title_case) == [expected]


def test_title_case_is_idempotent(spark):
    vals = ["cng", "EAST", "KX500", "i10 neo", "s-cross", "A1B2c3", "élan vital"]
    once = one_col(spark, vals, title_case)
    assert one_col(spark, once, title_case) == once


def test_strip_space_handles_unicode_space(spark):
    vals = ["  Petrol  ", "\tDiesel ", " CNG\n", "in  ner", "   ", None]
    assert one_col(spark, vals, strip_space) == ["Petrol", "Diesel", "CNG", "in  ner", "", None]
    assert one_col(spark, vals, has_outer_space) == [True, True, True, False, True, None]
    assert one_col(spark, ["  NORTH "], normal_key) == ["north"]


@pytest.mark.parametrize("raw,expected,fmt", [
    ("2026-03-11", dt.date(2026, 3, 11), "yyyy-MM-dd"),
    ("11-03-2026", dt.date(2026, 11, 3), "MM-dd-yyyy"),
    ("25/03/2026", dt.date(2026, 3, 25), "dd/MM/yyyy"),
    ("25-03-2026", dt.date(2026, 3, 25), "dd-MM-yyyy"),
    (" 2025-03-04 ", dt.date(2025, 3, 4), "yyyy-MM-dd"),
    ("31-02-2026", None, None),
    ("TBD", None, None),
    ("", None, None),
    ("2024-1-2", None, None),
    (None, None, None),
])
def test_parse_date(spark, raw, expected, fmt):
    assert one_col(spark, [raw], parse_date) == [expected]
    assert one_col(spark, [raw], parse_date_format) == [fmt]


def test_draw_is_independent_of_partitioning(spark):
    df = spark.range(2000).select(F.format_string("S%06d", "id").alias("k"))
    a = {r.k: r.u for r in df.repartition(7).select("k", draw(42, "x", F.col("k")).alias("u")).collect()}
    b = {r.k: r.u for r in df.coalesce(1).select("k", draw(42, "x", F.col("k")).alias("u")).collect()}
    assert a == b
    assert all(0 <= u < 1 for u in a.values())
    assert 0.45 < sum(a.values()) / len(a) < 0.55


def test_dates_of_fixed_width_are_read_without_a_date_parser(spark):
    assert "to_date" not in str(parse_date(F.col("d")))
    vals = ["2024-02-29", "2023-02-29", "0000-01-01", " 13/02/2024 ", "02/13/2024", "2024/02/13"]
    assert [str(d) for d in one_col(spark, vals, parse_date)] == ["2024-02-29", "None", "None", "2024-02-13", "2024-02-13", "None"]
