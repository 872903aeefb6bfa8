import datetime as dt

from pyspark.sql import functions as F

from salescope.operators import feed as FD
from salescope.sources import csv as CSV
from salescope.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 1, 1, 9, 0)


def line(sale_id, batch, no, at, units=1, price=100.0, disc=0.0, date="2025-01-01", brand="Bravik"):
    # made-up feed line
    return (sale_id, date, brand, "Pulse", "CNG", "North", "Dealer", units, price, disc,
            int(units * (price or 0) * (100 - disc) / 100), None, batch, no, at)


def feed(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["sale_feed"])


def test_latest_versions_order_independent_and_idempotent(spark):
    rows = [
        line(" S1 ", "f1.csv", 1, T0, units=1),
        line("S1", "f2.csv", 4, T0 + dt.timedelta(days=5), units=2),     # correction arrives later
        line("S1", "f2.csv", 4, T0 + dt.timedelta(days=5), units=2),     # re-delivered copy
        line("s1", "f1.csv", 2, T0, units=7),                            # case matters
        line("  ", "f1.csv", 3, T0),                                     # no sale id
        line(None, "f1.csv", 5, T0),
    ]
    a = FD.latest_versions(feed(spark, rows))
    got = {r.sale_id: r.units_sold for r in a.collect()}
    assert got == {"S1": 2, "s1": 7}
    b = FD.merge_latest(FD.latest_versions(feed(spark, rows[::-1])), feed(spark, rows[:2]))
    assert sorted(map(tuple, b.collect())) == sorted(map(tuple, a.collect()))


def test_quarantine_reasons_in_order(spark):
    rows = [
        line(None, "f", 1, T0, units=0, disc=-5.0, date="31-02-2025"),
        line("S2", "f", 2, T0, price=None),
        line("S3", "f", 3, T0, price=-1.0),
    ]
    bad, good = FD.split_quarantine(feed(spark, rows), [("units_sold", "positive"), ("odometer", "positive"),
                                                        ("unit_price", "positive"),
                                                        ("discount_pct", "non_negative"), ("revenue", "odd")])
    reasons = {r.line_no: list(r.reasons) for r in bad.collect()}
    assert reasons == {1: ["no_sale_id", "bad_date", "units_sold_positive", "discount_pct_non_negative"],
                       3: ["unit_price_positive"]}
    assert [r.line_no for r in good.collect()] == [2]


def test_unknown_catalog_lines_ignore_case_and_padding(spark):
    cat = spark.createDataFrame([("Bravik", "Pulse", "CNG")], "brand string, model string, fuel_type string")
    rows = [line("S1", "f", 1, T0, brand=" BRAVIK "), line("S2", "f", 2, T0, brand="Nope"),
            line("S3", "f", 3, T0, brand=None)]
    got = sorted(r.line_no for r in FD.unknown_catalog_lines(feed(spark, rows), cat).collect())
    assert got == [2, 3]


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # made-up awkward text values
    texts = ["  padded  ", "\ttab ", 'say "hi", ok', "two\nlines", "", None, "NA", "N/A", "x" * 5000]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, t string")
    path = str(tmp_path / "csv")
    CSV.write_csv(df, path)
    back = {r.id: r.t for r in CSV.read_csv(spark, path, "id bigint, t string").collect()}
    expected = {i: (None if t in ("", None, "NA", "N/A") else t) for i, t in enumerate(texts)}
    assert back == expected
    inferred = CSV.read_csv(spark, path)
    assert dict(inferred.dtypes) == {"id": "bigint", "t": "string"}


def test_arrival_delays(spark):
    rows = [line("S1", "f", 1, T0 + dt.timedelta(days=40), date="2025-01-01"),
            line("S2", "f", 2, T0 + dt.timedelta(days=2), date="01/01/2025"),
            line("S3", "f", 3, T0, date="junk")]
    r = FD.arrival_delays(feed(spark, rows)).collect()
    assert [(x.month, x.lines, x.late_lines, x.max_delay_days) for x in r] == [(dt.date(2025, 1, 1), 2, 1, 40)]


def test_lines_are_dealt_out_before_copies_and_versions_are_looked_for(spark):
    """Otherwise a task holds its whole input split in memory, however large that is."""
    lines = spark.createDataFrame([("S1", "f", 1, 1), ("S1", "f", 1, 1), ("S1", "g", 1, 2)],
                                  "sale_id string, batch_file string, line_no bigint, received_at int")
    for found, rows in ((FD.one_per_line(lines), 2), (FD.latest_versions(lines), 1)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        before_exchange = plan.split("Exchange hashpartitioning")
        assert len(before_exchange) == 2 and not any(step in before_exchange[1] for step in ("Aggregate", "Sort", "WindowGroupLimit"))
        assert found.count() == rows


def test_csv_files_stay_small_enough_for_one_task(spark, tmp_path):
    path = str(tmp_path / "csv")
    CSV.write_csv(spark.range(0, 10, 1, 1), path, rows_per_file=4)
    back = CSV.read_csv(spark, path, "id bigint")
    files = back.groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in files) == [2, 4, 4]
    assert sorted(r["id"] for r in back.collect()) == list(range(10))
