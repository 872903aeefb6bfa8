"""Rules that jobs promise to keep, each on small made-up rows or on the smallest tables."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salescope.functions.dates import parse_date
from salescope.functions.text import title_case
from salescope.operators import faults as X
from salescope.operators import feed as FD
from salescope.plans import quality, reporting
from salescope.streaming import feed as S
from tests.test_streaming import T0, deliver, rows_for


def test_a_file_dated_years_earlier_is_still_read(spark, tmp_path):
    landing, results = str(tmp_path / "landing"), {}
    os.makedirs(landing)
    deliver(spark, landing, "new", rows_for("a", 3, T0), 1_700_000_000)
    jobs = {"ingest": lambda out: S.ingest(spark, landing, out), "quarantine": lambda out: S.quarantine(spark, landing, out, [("units_sold", "positive")]),
            "monthly": lambda out: S.monthly_revenue(spark, landing, out)}
    for name, job in jobs.items():
        job(str(tmp_path / name))
    late = [(*r[:7], 0, *r[8:]) for r in rows_for("b", 2, T0 + dt.timedelta(days=9))]
    deliver(spark, landing, "old", late, 1_000_000)  # dated 1970
    results = {name: job(str(tmp_path / name)) for name, job in jobs.items()}
    assert results["ingest"].count() == 5
    assert [r.reasons for r in results["quarantine"].collect()] == [["units_sold_positive"]] * 2
    assert [r.lines for r in results["monthly"].collect()] == [5]


def test_streams_over_an_empty_folder(spark, tmp_path):
    os.makedirs(tmp_path / "landing")
    assert S.quarantine(spark, str(tmp_path / "landing"), str(tmp_path / "q"), []).count() == 0
    assert S.monthly_revenue(spark, str(tmp_path / "landing"), str(tmp_path / "m")).count() == 0


def test_dates_need_plain_digits(spark):
    rows = ["+12025-01-02", "-2025-01-02", "2025-01-02", " 13/02/2025 ", "01-02--999", "2025-02-30", None]
    got = [r[0] for r in spark.createDataFrame([(r,) for r in rows], "s string").select(parse_date(F.col("s"))).collect()]
    assert got == [None, None, dt.date(2025, 1, 2), dt.date(2025, 2, 13), None, None, None]


def test_title_casing_twice_changes_nothing(spark):
    words = ["straße 9ßa", "ßtraße", "ﬁne-ﬁne", "ΟΔΥΣΣΕΥΣ-ΟΔΥΣΣΕΥΣ", "i10 neo", "s-cross", "highmark auto"]
    df = spark.createDataFrame([(w,) for w in words], "s string").select(title_case(F.col("s")).alias("one"))
    for one, two in df.select("one", title_case(F.col("one"))).collect():
        assert one == two


def test_strict_dates_fail_with_or_without_ansi(spark):
    bad = spark.createDataFrame([("2025-01-02",), ("02/01/2025",)], "d string")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            with pytest.raises(PySparkException, match="not a yyyy-MM-dd date"):
                FD.strict_dates(bad, "d").collect()
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
    assert FD.strict_dates(bad.where("d like '2025%'"), "d").first()[0] == dt.date(2025, 1, 2)


def test_invalid_values_spare_nulls_and_copies_are_scattered(spark):
    df = spark.range(4000).select(F.col("id").cast("string").alias("k"), F.when(F.col("id") % 2 == 0, 5.0).alias("d"))
    assert X.inject_invalid(df, "k", "d", -5, 1.0).where("d is null").count() == 2000
    twice = df.withColumn(X.COPY, F.lit(0)).union(df.withColumn(X.COPY, F.lit(1)))
    keys = [r.k for r in twice.orderBy(X.shuffle_order(twice, "k")).collect()]
    assert sum(a == b for a, b in zip(keys, keys[1:])) < 20


def test_merging_a_feed_twice_changes_nothing(spark, sf001):
    first = quality.latest_sale_versions(spark, sf001)
    again = quality.latest_sale_versions(spark, sf001, current=first)
    assert first.count() == again.count() and first.exceptAll(again).count() == 0


def test_no_sort_before_the_first_aggregate(spark, sf001):
    for job in (reporting.revenue_by_fuel_type, quality.trim_text_columns):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        below = plan[plan.rindex("HashAggregate"):]
        assert "SortAggregate" not in plan and "Sort [" not in below
