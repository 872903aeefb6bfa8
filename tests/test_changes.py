"""Revenue effects, segment moves, drift, next-quarter predictions and released table sets; all rows are made up for the tests."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salescope.operators import changes, outlook
from salescope.operators.ordering import number_rows
from salescope.plans import mart
from salescope.sources.releases import read_released, release

SALE = ("sale_id string, sale_date date, brand string, model string, fuel_type string, region string, dealer string, "
        "units_sold bigint, unit_price bigint, discount_pct bigint, revenue bigint")


def sale(i, day, units=1, price=100, discount=0, model="m", region="North", dealer="d", fuel="Petrol"):
    return (f"s{i}", day, "b", model, fuel, region, dealer, units, price, discount, units * price * (100 - discount) // 100)


def effects(spark, rows):
    found = changes.revenue_effects(changes.product_months(spark.createDataFrame(rows, SALE)).cache())
    return {(r.region, r.month.month): (r.change, r.volume_effect, r.price_effect, r.discount_effect, r.mix_effect) for r in found.collect()}


def test_each_kind_of_change_has_its_own_effect(spark):
    jan, feb, mar, apr, jun = (dt.date(2024, m, 5) for m in (1, 2, 3, 4, 6))
    found = effects(spark, [sale(1, jan, 2), sale(2, feb, 3), sale(3, mar, 3, 110), sale(4, apr, 3, 110, 10), sale(5, jun, 1, 500, model="n")])
    assert found["North", 2] == pytest.approx((100, 100, 0, 0, 0))
    assert found["North", 3] == pytest.approx((30, 0, 30, 0, 0))
    assert found["North", 4] == pytest.approx((-33, 0, 0, -33, 0))
    assert found["North", 5] == pytest.approx((-297, -297, 0, 0, 0))  # a month without sales
    assert found["North", 6] == pytest.approx((500, 500, 0, 0, 0))
    assert {k[1]: v for k, v in found.items() if k[0] == "All Regions"} == {k[1]: v for k, v in found.items() if k[0] == "North"}


def test_units_times_revenue_may_pass_64_bits(spark):
    jan, feb = dt.date(2024, 1, 5), dt.date(2024, 2, 5)
    found = effects(spark, [sale(1, jan, 10**6, 10**8), sale(2, feb, 10**6 + 10**5, 10**8)])
    assert found["North", 2] == pytest.approx((10**13, 10**13, 0, 0, 0))


def test_dearer_models_are_a_mix_effect(spark):
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    found = effects(spark, [sale(1, jan, 1, 100), sale(2, jan, 1, 300, model="n"), sale(3, feb, 2, 300, model="n")])
    assert found["North", 2] == pytest.approx((200, 0, 0, 0, 200))
    assert effects(spark, [sale(1, jan)]) == {} and effects(spark, []) == {}


def test_entities_come_and_go_between_years(spark, tmp_path):
    rows = [("a", 2020, 50), ("b", 2020, 30), ("c", 2020, 10), ("c", 2021, 90), ("a", 2023, 5)]
    ranked = number_rows(spark.createDataFrame(rows, "dealer string, year int, revenue bigint"),
                         [F.col("year"), F.col("revenue").desc(), F.col("dealer")], str(tmp_path / "ranked"))
    found = {tuple(r) for r in changes.segment_moves(ranked, ["dealer"]).collect()}
    assert found == {(2020, "High-Value", "No Sales", 1, 50, 0), (2020, "Mid-Value", "No Sales", 1, 30, 0), (2020, "Low-Value", "High-Value", 1, 10, 90),
                     (2021, "High-Value", "No Sales", 1, 90, 0), (2022, "No Sales", "High-Value", 1, 0, 5)}


def test_drift_of_numbers_equals_the_distance_of_cumulative_shares(spark):
    rng = np.random.default_rng(3)
    learned, new = rng.integers(0, 400, 3000) / 4, np.append(rng.integers(100, 500, 900) / 4, [7.0] * 500)  # a third shares one value
    frame = lambda values: spark.createDataFrame(pd.DataFrame({"x": values, "c": "A", "month": dt.date(2024, 1, 1)}))
    numbers, categories = changes.value_counts(frame(learned), frame(new), F.col("month"), ["x"], ["c"])
    at = np.union1d(learned, new)
    share = lambda values: np.searchsorted(np.sort(values), at, side="right") / len(values)
    for blocks in (2, 200):
        assert changes.number_drift(numbers, blocks).first().drift == pytest.approx(np.abs(share(learned) - share(new)).max(), abs=1e-12)


def test_drift_ignores_case_and_missing_values(spark):
    schema = "month date, x double, c string, unknown string"
    day = dt.date(2024, 1, 1)
    learned = spark.createDataFrame([(day, 1.0, "Red", None), (day, 2.0, "Blue", None)], schema)
    new = spark.createDataFrame([(day, 2.0, " blue ", "v"), (day, 1.0, "RED", "v"), (day, float("nan"), None, "v")], schema)
    found = changes.drift(*changes.value_counts(learned, new, F.col("month"), ["x"], ["c", "unknown"]))
    assert {r.predictor: (r.sales, r.missing, r.drift) for r in found.collect()} == {"x": (3, 1, 0.0), "c": (3, 1, 0.0), "unknown": (3, 0, None)}


def test_next_quarter_equals_refitting_by_hand(spark):
    rng = np.random.default_rng(5)
    rows = [sale(i, dt.date(2021 + m // 12, m % 12 + 1, 3), int(rng.integers(1, 9)), int(rng.integers(50, 150)), int(rng.integers(0, 9)),
                 dealer=f"d{rng.integers(0, 6)}", fuel=f"f{rng.integers(0, 3)}") for i, m in enumerate(rng.integers(0, 20, 160))]
    rows += [sale(998, dt.date(2021, 1, 1)), sale(999, dt.date(2022, 8, 1))]
    windows, last = outlook.windows(spark.createDataFrame(rows, SALE))
    windows = windows.cache()
    assert last == dt.date(2022, 9, 1)
    sales = pd.DataFrame(rows, columns=[c.split()[0] for c in SALE.split(", ")])
    sales["t"] = [d.year * 12 + d.month for d in sales.sale_date]

    def features(cut):
        past = sales[(sales.t >= cut - 12) & (sales.t < cut)].groupby("dealer")
        out = pd.DataFrame({"revenue": past.revenue.sum(), "units": past.units_sold.sum(), "n": past.size(), "price": past.unit_price.mean(),
                            "discount": past.discount_pct.mean(), "fuels": past.fuel_type.nunique()})
        out["order"] = out.revenue / out.n
        return out

    start, end = 2021 * 12 + 13, 2022 * 12 + 9
    x, y = [], []
    for cut in range(start, end - 2):
        found = features(cut)
        ahead = sales[(sales.t >= cut) & (sales.t < cut + 3)].groupby("dealer").revenue.sum()
        x.append(found), y.append(ahead.reindex(found.index).fillna(0))
    x, y = pd.concat(x), pd.concat(y)
    assert windows.where("target is not null").count() == len(x)
    design = lambda f: np.column_stack([np.ones(len(f)), ((f - x.mean()) / x.std()).to_numpy()])
    now = features(end)
    expected = dict(zip(now.index, design(now) @ np.linalg.lstsq(design(x), y, rcond=None)[0]))
    result = outlook.predict(windows.where("target is not null"), windows.where(F.col("cutoff") == last)).collect()
    assert {r.dealer: r.predicted_revenue for r in result} == pytest.approx(expected, rel=1e-6, abs=1e-6)


def test_without_a_past_nothing_is_predicted(spark):
    windows, last = outlook.windows(spark.createDataFrame([sale(1, dt.date(2024, 1, 1))], SALE))
    row = outlook.predict(windows.where("target is not null"), windows.where(F.col("cutoff") == last)).first()
    assert (row.total_revenue, row.predicted_revenue) == (100, None)


def test_readers_see_the_released_run_only(spark, tmp_path):
    root = str(tmp_path)
    for run, value in (("one", 1), ("two", 2), ("unfinished", 3)):
        for table in ("a", "b"):
            spark.range(value, value + 1).write.parquet(f"{root}/{run}/{table}")
        if run != "unfinished":
            release(spark, root, run)
    assert {name: df.first().id for name, df in read_released(spark, root, "a", "b").items()} == {"a": 2, "b": 2}


def test_the_mart_publishes_tables_of_one_ledger(spark, sf001, tmp_path):
    figures = {(r.section, r.name): r for r in mart.refresh_sales_mart(spark, sf001, str(tmp_path)).collect()}
    tables = read_released(spark, f"{tmp_path}/refresh_sales_mart", "ledger", "summary", "segmented_entities", "forecast")
    assert tables["ledger"].count() == figures["all", "all"].sales
    for section in ("month", "brand", "region", "fuel_type", "segment"):
        assert sum(r.sales for k, r in figures.items() if k[0] == section) == figures["all", "all"].sales
    assert tables["forecast"].count() == 3
