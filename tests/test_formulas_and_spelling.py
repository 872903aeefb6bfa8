import itertools
import random
import statistics

import pytest

from salescope.operators import cleaning as C
from salescope.operators import stats
from salescope.operators.formulas import in_order, recalculate
from salescope.operators.spelling import listed_values, respell


def test_chained_formulas_give_right_values_and_counts_in_any_order(spark):
    df = spark.createDataFrame([(10, 5.0, 99.0), (20, 50.0, 100.0), (None, 1.0, 3.0)], "a int, b double, c double")
    chain = {"c": "b + 1", "b": "a * 2", "a": "a + 0.5D", "missing": "a"}  # 10.5 rounds to 10, 20.5 to 20
    for names in itertools.permutations(chain):
        out, flags = recalculate(df, {n: chain[n] for n in names})
        assert [tuple(r) for r in out.select("a", "b", "c").collect()] == [(10, 20, 21), (20, 40, 41), (None, None, None)]
        assert [out.where(flags[n]).count() for n in "abc"] == [0, 2, 2] and set(flags) == set("abc")


def test_formulas_in_a_circle_are_rejected():
    with pytest.raises(ValueError, match="depend on each other"):
        in_order({"a": "b + 1", "b": "a"})
    assert in_order({"a": "concat('b', a)", "b": "`a` + 1"}) == ["a", "b"]


def test_cleaner_counts_chained_formulas_and_takes_callables(spark):
    df = spark.createDataFrame([("1", 2.0, 10.0, 10.0), ("2", 3.0, 6.0, 12.0)], "id string, units double, price double, total double")
    found = C.clean(df, "id", formulas={"total": "units * price", "price": lambda rows: rows.units * 2})
    assert {r.id: (r.price, r.total) for r in found.rows.collect()} == {"1": (4, 8), "2": (6, 18)}
    assert [(e[1], e[2]) for e in found.events if e[0] == "recompute"] == [("price", 1), ("total", 2)]


def test_values_take_their_listed_spelling(spark):
    lists = spark.createDataFrame([("Kia",), ("KIA",), ("MG Motor",), (None,)], "maker string")
    df = spark.createDataFrame([(i, v, "x") for i, v in enumerate(["kia ", "\u00a0mg motor", "Audi", None, ""])], "i int, brand string, level string")
    got = respell(df, listed_values({"brand": (lists, "maker")}))
    assert [tuple(r) for r in got.orderBy("i").collect()] == [(0, "KIA", "x"), (1, "MG Motor", "x"), (2, None, "x"), (3, None, "x"), (4, None, "x")]


@pytest.mark.parametrize("kind", ["few", "spread", "huge"])
def test_medians_are_exact_and_need_no_window(spark, monkeypatch, kind):
    rng = random.Random(kind)
    make = {"few": lambda: rng.choice([1.0, 2.0, 9.0]), "spread": lambda: rng.lognormvariate(0, 20), "huge": lambda: rng.choice([-1.7e308, 1.7e308, 0.5, 1e-300])}[kind]
    for n in (1, 2, 501, 1000):
        values = [make() for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in [*values, None]], "v double").repartition(4)
        want = sorted(values)
        assert stats.medians(df, ["v"])["v"] == (want[(n - 1) // 2] + want[n // 2]) / 2
        assert stats.quantiles(df, "v", [0.0, 1.0]) == [want[0], want[-1]]
    monkeypatch.setattr(stats.F, "row_number", None)
    assert not hasattr(stats, "Window") and statistics.median(values) == stats.medians(df, ["v"])["v"]
