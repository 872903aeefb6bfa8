import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.operators import cleaning as C
from salescope.operators import profiling as P
from salescope.operators.formulas import recalculate
from salescope.operators import stats
from salescope.plans.cleaning import save_csv_report
from salescope.sources.csv import read_csv

SCHEMA = ("sale_id string, sale_date string, brand string, fuel_type string, units_sold bigint, "
          "unit_price double, discount_pct double, revenue bigint")
# Made-up sales rows with typical data-entry faults.
ROWS = [
    ("S1", "2026-01-05", "Bravik", "Petrol", 2, 100.0, 0.0, 200),
    ("S1", "2026-01-05", "Bravik", "Petrol", 2, 100.0, 0.0, 200),        # exact copy
    ("S2", "05-01-2026", "bravik", "  petrol ", 3, None, 5.0, 285),       # case, padding, null price
    ("S3", "13/01/2026", "Bravik", "CNG", 0, 300.0, -5.0, 900),           # invalid units and discount
    ("S4", "TBD", "Duskar", None, 4, 400.0, 2.0, 1570),                   # junk date, null fuel
    ("S5", "2026-02-01", "Duskar", "cng", 1, 500.0, None, 500),
    (None, "2026-02-02", "Duskar", "CNG", 1, 500.0, 0.0, 500),
]


@pytest.fixture()
def messy(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_roles_from_names_and_types(messy):
    roles = P.detect_roles(messy.schema, "sale_id")
    assert roles.date == ("sale_date",)
    assert roles.numeric == ("units_sold", "unit_price", "discount_pct", "revenue")
    assert roles.text == ("sale_id", "brand", "fuel_type")


def test_clean_runs_steps_in_order(messy):
    res = C.clean(messy, "sale_id", [("units_sold", "positive"), ("unit_price", "positive"),
                                     ("discount_pct", "non_negative"), ("odometer", "positive"),
                                     ("revenue", "not_above_list")],
                  [("revenue", C.revenue_formula())])
    events = [(s, c, a) for s, c, a, _, _ in res.events]
    assert events[0] == ("load", None, 7)
    assert events[1] == ("dedup", None, 1)
    assert ("dates", "sale_date", 1) in events
    assert ("invalid", "units_sold", 1) in events and ("invalid", "discount_pct", 1) in events
    rows = {r["sale_id"]: r for r in res.rows.collect()}
    assert rows["S2"]["fuel_type"] == "Petrol" and rows["S2"]["brand"] == "Bravik"
    assert rows["S4"]["sale_date"] is None           # dates are never imputed
    assert rows["S4"]["fuel_type"] in ("Cng", "CNG", "Petrol")
    assert None in rows                                # the ID is never imputed
    assert rows["S3"]["units_sold"] == 2.0             # median of 2,3,4,1,1 -> 2
    assert rows["S3"]["discount_pct"] == 1.0           # median of 0, 5, 2, 0 -> 1
    assert rows["S3"]["revenue"] == 594.0              # 2 * 300 * 99 / 100
    seqs = [r["seq"] for r in res.audit.orderBy("seq").collect()]
    assert seqs == list(range(1, len(seqs) + 1))


def test_quality_score_formula(spark):
    snap = spark.createDataFrame([(1.49, 1, 45, 110)], "mp double, d long, i long, n long")
    got = snap.select(P.quality_score(F.col("mp"), F.col("d"), F.col("i"), F.col("n"))).first()[0]
    assert got == 87.9  # 100 - 2*1.49 - 100*1/110 - 20*45/110, to one place


def test_median_even_count_and_nulls(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    assert stats.medians(df, ["x"]) == {"x": 2.5}
    empty = spark.createDataFrame([(None,)], "x double")
    assert stats.medians(empty, ["x"]) == {"x": None}


def test_exact_order_statistics_many_distinct_values(spark):
    rnd = random.Random(7)
    vals = [rnd.gauss(0, 1) * 1e6 for _ in range(20001)] + [5.0] * 3000
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(5)
    got = stats.medians(df, ["x"], accuracy=100)["x"]
    assert got == float(np.median(vals))
    q = stats.quantiles(df, "x", [0.25, 0.75], accuracy=50)
    assert q == pytest.approx(list(np.quantile(vals, [0.25, 0.75])), rel=1e-12)


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "t string")
    assert C.modes(df, ["t"]) == {"t": "a"}
    none = spark.createDataFrame([(None,)], "t string")
    assert C.modes(none, ["t"]) == {"t": "Unknown"}


def test_recompute_counts_only_differences_above_one(spark):
    df = spark.createDataFrame([(1, 100.0, 0.0, 101.0), (1, 100.0, 0.0, 102.0), (1, 100.0, 2.5, None)],
                               "units_sold long, unit_price double, discount_pct double, revenue double")
    out, flags = recalculate(df, {"revenue": C.revenue_formula()})
    assert out.filter(flags["revenue"]).count() == 1
    assert [r[0] for r in out.select("revenue").collect()] == [100.0, 100.0, 98.0]


def test_text_inconsistency_formula(spark):
    # W = 1 ("  EAST"), N = 4 (east x4), R = 2 ("East" twice) -> 1 + 2
    df = spark.createDataFrame([("East",), ("East",), ("EAST",), ("  EAST",), ("West",), (None,)], "region string")
    r = P.text_inconsistency(df, ["region"]).first()
    assert (r["padded"], r["normal_repeats"], r["raw_repeats"], r["inconsistent"]) == (1, 4, 2, 3)


def test_title_case_gate(spark):
    # mean trimmed length 24.5 is below the limit; exactly 25 is not
    df = spark.createDataFrame([(" " + "x" * 24,), ("y" * 25 + "  ",)], "a string").withColumn("b", F.lit("z" * 25))
    gates = C.title_case_gates(df, ["a", "b"])
    assert gates == {"a": True, "b": False}


def test_stringify_nulls_keeps_missing_text_as_nan(messy):
    res = C.clean(messy, "sale_id", stringify_nulls=True)
    rows = {r["sale_id"]: r for r in res.rows.collect()}
    assert rows["S4"]["fuel_type"] == "Nan"
    assert not [e for e in res.events if e[0] == "impute_mode" and e[1] == "fuel_type"]
    assert ("text", "fuel_type") in [(e[0], e[1]) for e in res.events]


def test_audit_log_lines_are_ordered_and_formatted(spark):
    import datetime as dt

    from salescope.plans.cleaning import audit_log_lines

    audit = spark.createDataFrame([(1, "load", None, 10, None, None), (2, "impute_mode", "region", 2, None, "North")],
                                  C.AUDIT_SCHEMA)
    summary = spark.createDataFrame([("quality_score", 80.0, 99.5)], "metric string, before double, after double")
    lines = [r.line for r in audit_log_lines(audit, summary, dt.datetime(2026, 1, 1, 9, 5, 7)).orderBy("line_no").collect()]
    assert lines[0] == "DATA CLEANING AUDIT LOG"
    assert lines[1] == "[09:05:07] Loaded 10 rows"
    assert lines[2] == "[09:05:07] Filled 2 nulls in 'region' with mode 'North'"
    assert lines[-1] == "Quality score: 80.0 -> 99.5"


def test_callers_settings_decide_roles_keys_and_casing(spark, tmp_path):
    rows = [(7, None, "ab", "01/31/2024", 1.0), (8, "KEY", "cd ", "02/01/2024", None), (9, "key", "EF", "bad", 3.0)]  # made up
    df = spark.createDataFrame(rows, "id long, code string, tag string, seen string, amount double")
    res = C.clean(df, "id", other_ids=["code"], date_hints=["seen"], title_case_max_mean_len=3, acronym_max_len=1)
    found = {r.id: (r.code, r.tag, str(r.seen), r.amount) for r in res.rows.collect()}
    assert found == {7: (None, "Ab", "2024-01-31", 1.0), 8: ("KEY", "Cd", "2024-02-01", 2.0), 9: ("key", "Ef", "None", 3.0)}
    kept = C.clean(df, "id", other_ids=["code"], roles={"amount": "text"}, title_case_max_mean_len=1).rows
    assert {r.tag for r in kept.collect()} == {"ab", "cd", "EF"}

    save_csv_report(res, str(tmp_path))
    back = read_csv(spark, f"{tmp_path}/cleaned_csv", "id long, code string, tag string, seen date, amount double", multi_line=False)
    assert sorted(back.collect()) == sorted(res.rows.collect())
    assert read_csv(spark, f"{tmp_path}/quality_summary_csv").columns == ["metric", "before", "after"]
    assert spark.read.text(f"{tmp_path}/cleaning_audit_log").first()[0] == "DATA CLEANING AUDIT LOG"


def test_cell_changes_lead_from_each_line_to_its_clean_row_and_back(spark):
    # made-up lines: padding, a missing and an invalid price, a day typed in another order, an unreadable day
    lines = spark.createDataFrame([
        (1, "S1", "2025-01-02", " north", 2, 10.0, 20.0), (2, "S2", "13/02/2025", "North", 1, None, 30.0),
        (3, "S3", "soon", None, 1, -5.0, 10.0), (4, "S4", None, "North", 1, float("nan"), None), (5, "S5", "2025-01-03", "North", 1, 10.0, 10.0)],
        "line long, sale_id string, sale_date string, region string, units long, price double, revenue double")
    result = C.clean(lines.drop("line"), id_column="sale_id", rules=[("price", "positive")], formulas={"revenue": "units * price"})
    changes = C.cell_changes(lines, result.recipe, ["line"]).collect()
    assert {(c.line, c.column_name, c.reason) for c in changes} == {
        (1, "region", "text"), (2, "sale_date", "date"), (2, "price", "filled"), (2, "revenue", "recomputed"), (3, "sale_date", "date"),
        (3, "region", "filled"), (3, "price", "invalid"), (4, "price", "filled"), (4, "revenue", "recomputed")}
    rows = {r.line: r.asDict() for r in lines.collect()}
    for c in changes:
        old = c.old_text if c.old_number is None and c.new_number is None else c.old_number
        delivered = rows[c.line][c.column_name]
        assert old == delivered or (old is None and delivered != delivered)
        rows[c.line][c.column_name] = c.new_text if c.new_number is None else c.new_number
    clean = {r.sale_id: r.asDict() | {"sale_date": r.sale_date and str(r.sale_date)} for r in result.rows.collect()}
    assert {r.pop("sale_id"): {k: v for k, v in r.items() if k != "line"} for r in rows.values()} == {
        k: {c: v for c, v in r.items() if c != "sale_id"} for k, r in clean.items()}


def test_columns_of_few_values_are_looked_up_though_others_have_too_many(spark):
    """Invented values: one fuel in three spellings, and a dealer and a date for each row."""
    rows = [([" diesel", "DIESEL", None][i % 3], f" dealer {i}", f"{i + 1:02}/01/2024" if i else "soon") for i in range(9)]
    df = spark.createDataFrame(rows, "fuel string, dealer string, sold string")
    counts = P.value_counts(df, df.columns)
    results = []
    for most in (0, 5, 100):
        out, cased, changed = C.standardize(df, counts, ["fuel", "dealer"], ["sold"], 25, max_values=most)
        assert cased == {"fuel": True, "dealer": True} and changed == {"fuel": 6, "dealer": 9, "sold": 1}
        assert out._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == {0: 0, 5: 1, 100: 3}[most]
        results.append(sorted(map(str, out.collect())))
    assert results[0] == results[1] == results[2]
