from collections import Counter

import pytest
from pyspark.sql import functions as F

from salescope.operators import faults as X
from salescope.operators import sampling as P
from salescope.plans import faults


@pytest.mark.parametrize("n", [0, 1, 10, 25, 333])
def test_samples_have_their_exact_size_and_smallest_draws(spark, n):
    df = spark.range(n).select(F.col("id").alias("k")).repartition(5)
    draws = {"plain": P.wide_draw(1, "a", F.col("k")), "coarse": F.col("k") % 3, "one": F.lit(7).cast("bigint")}  # the last two have ties
    sizes = {"plain": n // 3, "coarse": n // 2, "one": 5}
    picks = P.exact_samples(df, draws, sizes, F.col("k"))
    for name, pick in picks.items():
        want = sorted((r.d, r.k) for r in df.select(draws[name].alias("d"), "k").collect())[:sizes[name]]
        assert sorted(r.k for r in df.where(pick).collect()) == sorted(k for _, k in want)


def test_shares_round_half_to_even():
    assert [P.share_of(n, 0.05) for n in (10, 30, 50, 29)] == [0, 2, 2, 1]


def test_planted_faults_are_exact_and_marked(spark, sf001):
    got = faults.plant_counted_faults(spark, sf001).toPandas()
    sales = {r.sale_id: r for r in spark.read.parquet(f"{sf001}/sale_ledger.parquet").distinct().collect()}
    n = len(sales)
    counts = Counter(f for row in got.faults for f in row)
    assert counts == {"exact_copy": round(0.06 * n), "near_copy": round(0.04 * n), "negative_discount": round(0.03 * n), "zero_units": round(0.02 * n)}
    assert len(got) == n + counts["exact_copy"] + counts["near_copy"] and not got.duplicated(["sale_id", "copy_no"]).any()
    for row in got.itertuples():
        old, found = sales[row.sale_id], list(row.faults)
        assert row.discount_pct == (-5 if "negative_discount" in found else old.discount_pct)
        assert row.units_sold == (0 if "zero_units" in found else old.units_sold)
        assert row.fuel_type == (old.fuel_type.upper() if row.copy_no == 2 else old.fuel_type)
        assert (row.brand, row.dealer, row.revenue, row.unit_price) == (old.brand, old.dealer, old.revenue, old.unit_price)


def test_choice_does_not_depend_on_partitions(spark):
    df = spark.range(500).select(F.col("id").cast("string").alias("sale_id"), F.lit("CNG").alias("fuel_type"), F.lit(5).alias("discount_pct"), F.lit(1).alias("units_sold"))
    one, two = (sorted(map(tuple, X.plant_counted(d).collect())) for d in (df.coalesce(1), df.repartition(7, "sale_id")))
    assert one == two and len(one) == 550


def test_exact_numbers_of_copies_and_invalid_values(spark):
    df = spark.range(400).select(F.col("id").cast("string").alias("k"), F.when(F.col("id") % 4 > 0, 5).alias("d"), F.lit("a").alias("t"))
    assert X.inject_duplicates(df, "k", n=17).count() == 417
    assert X.inject_near_duplicates(df, "k", "t", n=9).where("t = 'A'").count() == 9
    changed = X.inject_invalid(df, "k", "d", -5, n=300)
    assert changed.where("d = -5").count() == 300 and changed.where("d is null").count() == 100


def test_rates_refer_to_the_stated_rows(spark):
    df = spark.range(20_000).select(F.col("id").cast("string").alias("sale_id"), F.lit(100.0).alias("unit_price"), F.lit(5.0).alias("discount_pct"), F.lit("CNG").alias("fuel_type"),
                                    F.lit("North").alias("region"), F.lit("D").alias("dealer"), F.lit(3).alias("units_sold"), F.to_date(F.lit("2025-01-02")).alias("sale_date"))
    messy = X.make_messy(df)
    filled = messy.where("discount_pct is not null").count()
    near = lambda got, n, rate: abs(got - n * rate) < 5 * (n * rate) ** 0.5
    assert near(messy.where("discount_pct = -5").count(), filled, 0.03) and near(messy.count() - 20_000, 20_000, 0.10)
    assert near(messy.where("_copy = 0 and discount_pct is null").count(), 20_000, 0.06)
