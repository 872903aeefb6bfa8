"""Streams end with what a batch over the same lines gives, whatever the order of the files; all lines are made up."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from salescope.functions.dates import parse_date
from salescope.operators import feed as FD
from salescope.plans import quality, streams
from salescope.plans.common import reference_sql
from salescope.sources.tables import SCHEMAS
from salescope.streaming import dashboard
from salescope.streaming import feed as S
from tests.helpers import assert_frames_match, duck
from tests.test_streaming import T0, deliver, rows_for


def test_lines_without_arrival_time_are_kept_once(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    lost = [(*r[:5], "north ", r[6], 0, *r[8:]) for r in rows_for("a", 2, None)]
    rules = [("units_sold", "positive")]
    jobs = {"ingest": lambda out: S.ingest(spark, landing, out, 1), "quarantine": lambda out: S.quarantine(spark, landing, out, rules, 1),
            "monthly": lambda out: S.monthly_revenue(spark, landing, out, 1), "live": lambda out: dashboard.live_dashboard(spark, landing, out, 1)}
    for name, rows in (("f1", lost + rows_for("b", 1, T0)), ("f2", lost[:1] + rows_for("c", 1, T0)), ("f3", lost)):
        deliver(spark, landing, name, rows, 1000 + int(name[1]))
        results = {job: run(str(tmp_path / job)).collect() for job, run in jobs.items()}  # each time a restart
    assert sorted((r.batch_file, r.line_no) for r in results["ingest"]) == [("a.csv", 1), ("a.csv", 2), ("b.csv", 1), ("c.csv", 1)]
    assert sorted(r.line_no for r in results["quarantine"]) == [1, 2]
    assert [(r.lines, r.revenue) for r in results["monthly"]] == [(4, 400)]
    assert {r.region_key: (r.transactions, r.total_revenue) for r in results["live"]} == {"north": (4, 400), "all regions": (4, 400)}


@pytest.mark.parametrize("seed", [1, 2])
def test_live_dashboard_takes_replaced_versions_back(spark, tmp_path, seed):
    rng = random.Random(seed)
    lines = []
    for i in range(60):  # up to four versions of 25 sales
        at = T0 + dt.timedelta(days=rng.randrange(90))
        lines.append((rng.choice([None, " ", f"S{rng.randrange(25)}", f" S{rng.randrange(25)} "]), "2025-03-01", rng.choice(["Kia", "KIA ", "Audi", None]), "M", "CNG",
                      rng.choice(["North", " north", "South", None]), "D", rng.choice([None, 2, 3]), 1.0, 0.0, rng.choice([None, 10, 500, 70]), None, f"f{i % 4}", i, at))
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    order = rng.sample(lines, len(lines))
    for number in range(4):
        deliver(spark, landing, f"f{number}", order[number * 15:(number + 1) * 15] + order[:3], 1000 + number)
        got = dashboard.live_dashboard(spark, landing, str(tmp_path / "out"), 1)
    whole = FD.latest_versions(spark.createDataFrame(lines, SCHEMAS["sale_feed"]))
    entries = dashboard.versions(whole).selectExpr("now.*", "1L as transactions")
    want = dashboard.figures(entries.groupBy("region_key", "brand").agg({"revenue": "sum", "units": "sum", "transactions": "sum"}).selectExpr(
        "region_key", "brand", "`sum(revenue)` as revenue", "`sum(units)` as units", "`sum(transactions)` as transactions"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    again = dashboard.live_dashboard(spark, landing, str(tmp_path / "out"), 1)  # nothing new
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, want.collect()))


def test_live_dashboard_without_files(spark, tmp_path):
    os.makedirs(tmp_path / "landing")
    row = dashboard.live_dashboard(spark, str(tmp_path / "landing"), str(tmp_path / "out")).collect()
    assert [tuple(r) for r in row] == [("all regions", 0, 0, 0, None, None)]


@pytest.mark.parametrize(("job", "same_as"), [("ingest_sale_feed_stream", "drop_exact_duplicates"), ("stream_quarantine_feed", "quarantine_feed_rows")])
def test_streams_end_with_the_batch_result(spark, sf001, job, same_as):
    assert_frames_match(getattr(streams, job)(spark, sf001), duck(sf001).execute(reference_sql(same_as)).df())


def test_last_restatement_equals_the_current_state(spark, sf001):
    rows = quality.revenue_restatements(spark, sf001).toPandas()
    last = rows.sort_values("as_of_month").groupby("sale_month").last()
    now = FD.latest_versions(quality.feed(spark, sf001)).selectExpr("sale_date", "coalesce(revenue, 0) as revenue")
    state = now.groupBy(F.trunc(parse_date(F.col("sale_date")), "month").alias("m")).agg(F.count("*").alias("n"), F.sum("revenue").alias("r")).where("m is not null")
    assert {r.m: (r.n, r.r) for r in state.collect() if r.m in last.index} == {m: (r.sales, r.revenue) for m, r in last.iterrows()}
    assert (rows.groupby("sale_month").revenue_change.sum() == last.revenue).all()
