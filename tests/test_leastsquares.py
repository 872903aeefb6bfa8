import numpy as np
import pandas as pd
import pytest

from salescope.operators import leastsquares as L
from salescope.session import ensure_checkpoint

NUMBERS, SMALL = ["units_sold", "unit_price", "discount_pct"], ["brand", "fuel_type"]


def made_up_sales(n, dealers, seed=1):
    rng = np.random.default_rng(seed)
    df = pd.DataFrame({"units_sold": rng.integers(1, 15, n), "unit_price": rng.integers(50, 400, n) * 10_000, "discount_pct": rng.choice([0, 2, 5, 7, 10], n),
                       "brand": rng.choice(["A", "B", "C"], n), "fuel_type": rng.choice(["CNG", "Petrol"], n), "dealer": [f"D{i}" for i in rng.integers(0, dealers, n)]})
    df.loc[: n // 3, "dealer"] = "D0"  # one dealer with a third of all sales
    df["revenue"] = df.units_sold * df.unit_price * (100 - df.discount_pct) // 100
    return df


@pytest.mark.parametrize("dealers", [1, 7, 5000])
def test_residuals_are_orthogonal_to_every_column(spark, dealers):
    ensure_checkpoint(spark)
    df = made_up_sales(25_000, dealers)
    table = spark.createDataFrame(df)
    got = L.fit(table, NUMBERS, SMALL, "dealer", "revenue").predict(table).toPandas()
    residual = got.revenue - got.predicted
    most = got.revenue.abs().sum()
    z = (got[NUMBERS] - got[NUMBERS].mean()) / got[NUMBERS].std(ddof=0)
    sums = [abs(residual.sum()), *(z.mul(residual, axis=0).sum().abs())]
    for c in [*SMALL, "dealer"]:
        sums += list(residual.groupby(got[c]).sum().abs())
    assert max(sums) <= 1e-9 * most
    if dealers == 7:
        x = np.hstack([np.ones((len(df), 1)), z, pd.get_dummies(got[[*SMALL, "dealer"]]).to_numpy(float)])
        beta = np.linalg.lstsq(x, got.revenue.to_numpy(float), rcond=None)[0]
        assert np.allclose(got.predicted, x @ beta, rtol=1e-8, atol=1e-6 * got.revenue.mean())


def test_saved_model_predicts_the_same(spark, tmp_path):
    ensure_checkpoint(spark)
    table = spark.createDataFrame(made_up_sales(500, 9))
    model = L.fit(table, NUMBERS, SMALL, "dealer", "revenue")
    model.save(spark, str(tmp_path / "m"))
    again = L.LinearModel.load(spark.newSession(), str(tmp_path / "m"))
    rows = table.limit(20).union(spark.createDataFrame([(1, 10_000, 0, "new", "CNG", "new", 5)], table.schema))
    assert [r.predicted for r in model.predict(rows).orderBy("revenue", "dealer").collect()] == [r.predicted for r in again.predict(rows).orderBy("revenue", "dealer").collect()]
    assert L.fit(table.limit(0), NUMBERS, SMALL, "dealer", "revenue").predict(table).where("predicted <> 0").count() == 0
