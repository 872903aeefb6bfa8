"""Plan checks: no row-at-a-time Python, filters and column pruning reach the scan."""

import pytest

from salescope.plans import cleaning, forecast, quality, reporting, segmentation


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    reporting.dashboard_kpis, reporting.kpis_by_region, reporting.summary_breakdowns, forecast.forecast_by_dealer,
    quality.profile_snapshot, quality.quality_by_batch_file, quality.latest_sale_versions,
    quality.quarantine_feed_rows, segmentation.tag_sales_with_segment, cleaning.clean_sale_feed,
])
def test_no_python_rows_in_plans(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_valid_sales_filter_is_pushed_to_the_scan(spark, sf001):
    text = plan_text(reporting.filter_valid_sales(spark, sf001))
    assert "PushedFilters: [IsNotNull(units_sold)" in text or "GreaterThan(units_sold,0)" in text


def test_kpis_read_only_needed_columns(spark, sf001):
    from salescope.operators.reporting import kpis
    from salescope.plans.common import ledger_sales

    text = plan_text(kpis(ledger_sales(spark, sf001, "brand", "units_sold", "revenue")))
    assert "ReadSchema: struct<sale_id:string,brand:string,units_sold:bigint,revenue:bigint>" in text


def test_approximate_jobs_within_their_bounds(spark, sf01):
    import duckdb

    from salescope.plans import reporting as R

    exact = dict(duckdb.execute(
        f"SELECT dealer, count(DISTINCT (brand, model)) FROM (SELECT DISTINCT * FROM '{sf01}/sale_ledger.parquet') "
        "GROUP BY dealer").fetchall())
    rows = R.approx_distinct_models_by_dealer(spark, sf01).collect()
    ok = sum(abs(r.approx_models - exact[r.dealer]) <= 0.05 * exact[r.dealer] for r in rows)
    assert ok >= 0.99 * len(rows) and all(r.approx_models <= 1.05 * r.sales for r in rows)
    prices = duckdb.execute(
        f"SELECT brand, model, list(unit_price ORDER BY unit_price) FROM (SELECT DISTINCT * FROM "
        f"'{sf01}/sale_ledger.parquet') GROUP BY ALL").fetchall()
    by_model = {(b, m): v for b, m, v in prices}
    for r in R.approx_median_price_by_model(spark, sf01).collect():
        vals = by_model[(r.brand, r.model)]
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.approx_median_price]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1
