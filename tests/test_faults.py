import math
import os

import pytest
from pyspark.sql import functions as F

from salescope.operators import faults as X
from salescope.operators.ordering import number_rows
from salescope.plans import faults as FP


def within_4se(hits, n, p):
    return abs(hits / n - p) <= 4 * math.sqrt(p * (1 - p) / n)


@pytest.fixture(scope="module")
def ledger_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_null_rates(spark, ledger_dir):
    df = FP.inject_nulls(spark, ledger_dir)
    n = df.count()
    for col, p in X.MessSpec().nulls.items():
        assert within_4se(df.filter(F.col(col).isNull()).count(), n, p), col


def test_duplicates_and_near_duplicates(spark, ledger_dir):
    d = FP.inject_duplicate_rows(spark, ledger_dir)
    base = d.distinct().count()
    assert within_4se(d.count() - base, base, 0.06)
    nd = FP.inject_near_duplicates(spark, ledger_dir)
    twice = nd.groupBy("sale_id").count().filter("count = 2").count()
    assert within_4se(twice, base, 0.04)


def test_perturb_and_dates_laws(spark, ledger_dir):
    from salescope.plans.common import ledger_sales

    orig = ledger_sales(spark, ledger_dir).select("sale_id", F.col("fuel_type").alias("o"),
                                                  F.col("sale_date").alias("d"))
    p = FP.perturb_text_case(spark, ledger_dir).join(orig, "sale_id")
    assert p.filter(F.lower(F.trim("fuel_type")) != F.lower("o")).count() == 0
    m = FP.mix_date_formats(spark, ledger_dir).join(orig, "sale_id")
    back = F.coalesce(F.try_to_date("sale_date", "yyyy-MM-dd"),
                      F.when(F.col("sale_date").contains("/"), F.try_to_date("sale_date", "dd/MM/yyyy"))
                      .otherwise(F.try_to_date("sale_date", "dd-MM-yyyy")))
    assert m.filter(back != F.col("d")).count() == 0
    n = m.count()
    assert within_4se(m.filter(F.col("sale_date").contains("/")).count(), n, 0.2)


def test_shuffle_positions_are_a_permutation(spark, ledger_dir):
    s = FP.shuffle_rows(spark, ledger_dir)
    r = s.agg(F.count("*"), F.min("position"), F.max("position"), F.count_distinct("position")).first()
    assert r[0] == r[2] == r[3] and r[1] == 1


def test_same_seed_same_rows(spark, ledger_dir):
    a = FP.messy_ledger(spark, ledger_dir).repartition(3).collect()
    b = FP.messy_ledger(spark, ledger_dir).coalesce(1).collect()
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(a, key=key) == sorted(b, key=key)


def test_number_rows_without_gaps(spark, tmp_path):
    df = spark.range(0, 5000, 1, 7).withColumn("k", (F.col("id") * 7919) % 5003)
    out = number_rows(df, [F.col("k")], str(tmp_path / "n"))
    rows = out.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 5001))
    assert [r.k for r in rows] == sorted(r.k for r in rows)


def test_shuffling_draws_no_order_while_it_compares(spark, ledger_dir):
    plan = FP.messy_ledger(spark, ledger_dir)._jdf.queryExecution().executedPlan().toString()
    sorts = [line for line in plan.splitlines() if "Sort [" in line or "Exchange rangepartitioning" in line]
    assert sorts and not any("md5" in line for line in sorts)


def test_recovery_looks_for_copies_of_sales_once(spark, sf001, monkeypatch):
    calls = []
    monkeypatch.setattr(FP, "ledger_sales", lambda *a, once=FP.ledger_sales: calls.append(a) or once(*a))
    plan = FP.inject_then_clean_recovery(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert len(calls) == 1 and plan.count("Aggregate") == 1  # the comparison itself
