"""Small hand-made tables: empty input, single month, gaps, ties, awkward names."""

import datetime as dt


from salescope.operators import cleaning as C
from salescope.operators import forecast as T
from salescope.operators import profiling as P
from salescope.operators import reporting as R

LEDGER = ("sale_id string, sale_date date, brand string, model string, fuel_type string, region string, "
          "dealer string, units_sold bigint, unit_price bigint, discount_pct bigint, revenue bigint")


def sale(i, day, brand="A", fuel="Petrol", region="North", revenue=100, units=1):
    # made-up ledger row
    return (f"S{i}", day, brand, "M", fuel, region, "D", units, revenue, 0, revenue)


def test_empty_ledger(spark):
    empty = spark.createDataFrame([], LEDGER)
    assert [tuple(r) for r in R.kpis(empty).collect()] == [(0, 0, 0, None, None)]
    assert [tuple(r) for r in R.kpis_with_all(empty).collect()] == [("All Regions", 0, 0, 0, None, None)]
    assert tuple(P.duplicate_rows(empty, empty.columns).first()) == (0, 0, 0)
    assert R.monthly_calendar(empty).count() == 0
    assert R.peak_and_dip(R.monthly_totals(empty)).count() == 0
    assert T.forecast(empty).count() == 0


def test_single_month_forecast_is_flat(spark):
    df = spark.createDataFrame([sale(1, dt.date(2025, 5, 3), revenue=300), sale(2, dt.date(2025, 5, 9), revenue=100)],
                               LEDGER)
    rows = T.forecast(df).orderBy("month").collect()
    assert [(r.month, r.forecast_revenue) for r in rows] == [
        (dt.date(2025, 6, 1), 400.0), (dt.date(2025, 7, 1), 400.0), (dt.date(2025, 8, 1), 400.0)]
    fit = T.fit_trend(T.time_index(T.monthly_series(df))).first()
    assert fit.slope == 0.0 and fit.r2 is None


def test_gap_months_do_not_advance_the_index(spark):
    df = spark.createDataFrame([sale(1, dt.date(2025, 1, 5), revenue=100), sale(2, dt.date(2025, 4, 5), revenue=200)],
                               LEDGER)
    idx = T.time_index(T.monthly_series(df)).orderBy("month").collect()
    assert [(r.month, r.t) for r in idx] == [(dt.date(2025, 1, 1), 0), (dt.date(2025, 4, 1), 1)]
    cal = R.monthly_calendar(df).orderBy("month_end").collect()
    assert [r.revenue for r in cal] == [100, 0, 0, 200]
    assert cal[1].month_end == dt.date(2025, 2, 28)


def test_ties_go_to_smallest_name_and_earliest_month(spark):
    df = spark.createDataFrame([sale(1, dt.date(2025, 1, 5), brand="B"), sale(2, dt.date(2025, 2, 5), brand="A")],
                               LEDGER)
    assert R.kpis(df).first().top_brand == "A"
    pd_ = R.peak_and_dip(R.monthly_totals(df)).first()
    assert pd_.peak_month == dt.date(2025, 1, 1) and pd_.dip_month == dt.date(2025, 1, 1)


def test_cleaner_handles_awkward_names_and_all_null_columns(spark):
    df = spark.createDataFrame(
        [(1, "  x ", None, None, 2.0), (2, "y", None, None, None), (2, "y", None, None, None)],
        "`id` long, `Fuel Type` string, `Price (INR)` double, `a.b %` string, `Discount (%)` double")
    res = C.clean(df, id_column="id")
    rows = res.rows.orderBy("id").collect()
    assert len(rows) == 2
    assert [r["Fuel Type"] for r in rows] == ["X", "Y"]
    assert all(r["Price (INR)"] is None for r in rows)           # all-null number stays null
    assert [r["a.b %"] for r in rows] == ["Unknown", "Unknown"]   # no value: fallback text
    assert [r["Discount (%)"] for r in rows] == [2.0, 2.0]
    snap = P.profile(df, ["Fuel Type", "a.b %"]).first()
    assert (snap.row_count, snap.duplicate_rows, snap.column_count) == (3, 1, 5)


def test_nan_counts_as_missing_in_the_cleaner(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 4.0), (3, 6.0)], "id long, v double")
    res = C.clean(df, id_column="id")
    assert sorted(r.v for r in res.rows.collect()) == [4.0, 5.0, 6.0]
