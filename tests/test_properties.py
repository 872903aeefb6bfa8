"""Property tests: title-casing against Python's rule, results independent of partitioning."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salescope.functions.text import strip_space, title_case
from salescope.operators import reporting as R
from salescope.operators.profiling import duplicate_rows

ASCII = st.text(alphabet=string.ascii_letters + string.digits + " -'./&()", max_size=20)


def python_rule(v: str) -> str:
    letters = [c for c in v if c.isalpha()]
    if len(v) <= 4 and letters and not any(c.islower() for c in v):
        return v
    return v.title()


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ASCII, min_size=1, max_size=40))
def test_title_case_matches_python_title_on_ascii(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(title_case(F.col("v"))).collect()]
    assert got == [python_rule(v) for v in values]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet=" \t 　ab", max_size=8), min_size=1, max_size=30))
def test_strip_space_matches_python_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strip_space(F.col("v"))).collect()]
    assert got == [v.strip() for v in values]


def test_reports_do_not_depend_on_partitioning(spark, sf001):
    from salescope.plans.common import ledger_sales

    sales = ledger_sales(spark, sf001)
    a = sorted(map(tuple, R.summary_breakdowns(sales.repartition(7)).collect()))
    b = sorted(map(tuple, R.summary_breakdowns(sales.coalesce(1)).collect()))
    assert a == b
    assert R.kpis(sales.repartition(5, "dealer")).collect() == R.kpis(sales.coalesce(1)).collect()


def test_duplicates_are_counted_without_moving_texts(spark):
    rows = spark.createDataFrame([("a", None, 1.5), (None, "a", 1.5), ("a", None, 1.5), (None, None, None), (None, None, None), ("", "a", 1.5)],
                                 "one string, two string, number double")
    found = duplicate_rows(rows, rows.columns)
    assert tuple(found.first()) == (6, 4, 2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_d0" in plan and "hashpartitioning(one" not in plan
