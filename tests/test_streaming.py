import datetime as dt
import os

from salescope.sources.tables import SCHEMAS
from salescope.streaming import feed as S

T0 = dt.datetime(2025, 3, 1, 8, 0)


def deliver(spark, landing, name, rows, when):
    """Drop one made-up delivery file into the landing folder."""
    path = os.path.join(landing, name)
    spark.createDataFrame(rows, SCHEMAS["sale_feed"]).coalesce(1).write.parquet(path + ".tmp")
    part = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
    os.replace(os.path.join(path + ".tmp", part), path + ".parquet")
    os.utime(path + ".parquet", (when, when))


def rows_for(batch, n, at, start=1):
    return [(f"S{batch}{i}", "2025-03-01", "B", "M", "CNG", "North", "D", 1, 100.0, 0.0, 100, None,
             f"{batch}.csv", i, at) for i in range(start, start + n)]


def test_ingest_exactly_once_across_restarts(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    out = str(tmp_path / "out")
    a = rows_for("a", 5, T0)
    deliver(spark, landing, "f1", a + a[:2], 1_000)                 # two re-delivered copies
    first = S.ingest(spark, landing, out, max_files_per_trigger=1)
    assert first.count() == 5
    b = rows_for("b", 3, T0 + dt.timedelta(days=1))
    deliver(spark, landing, "f2", b, 2_000)
    deliver(spark, landing, "f3", a[:3] + b[:1], 3_000)            # lines delivered again later
    second = S.ingest(spark, landing, out, max_files_per_trigger=1)   # restart from the checkpoint
    keys = [(r.batch_file, r.line_no) for r in second.collect()]
    assert len(keys) == len(set(keys)) == 8


def test_replayed_batch_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "t")
    sink = S.LineSink(table, columns=S.FEED_COLUMNS)
    batch = spark.createDataFrame(rows_for("c", 4, T0), SCHEMAS["sale_feed"])
    sink(batch, 0)
    sink(batch, 1)
    sink(batch, 1)                                                   # replay after a failure
    got = S.read_lines(spark, table, S.FEED_COLUMNS)
    assert got.count() == 4


def test_monthly_revenue_and_quarantine(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    good = rows_for("d", 4, T0)
    bad = [("", "junk", "B", "M", "CNG", "North", "D", 0, 100.0, 0.0, 5, None, "d.csv", 9, T0)]
    deliver(spark, landing, "f1", good + bad + good[:1], 1_000)
    m = S.monthly_revenue(spark, landing, str(tmp_path / "m"), 1).collect()
    assert [(r.month, r.lines, r.revenue) for r in m] == [(dt.date(2025, 3, 1), 4, 400)]
    q = S.quarantine(spark, landing, str(tmp_path / "q"), [("units_sold", "positive")], 1).collect()
    assert [(r.line_no, list(r.reasons)) for r in q] == [(9, ["no_sale_id", "bad_date", "units_sold_positive"])]


def test_continuous_mode_uses_the_same_sink(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    deliver(spark, landing, "f1", rows_for("e", 3, T0), 1_000)
    table = str(tmp_path / "bronze")
    query = S.start_continuous(S.read_feed_stream(spark, landing, 1), S.LineSink(table, columns=S.FEED_COLUMNS),
                               str(tmp_path / "ckpt"), "1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert S.read_lines(spark, table, S.FEED_COLUMNS).count() == 3


def test_lines_are_exchanged_once_though_earlier_ones_are_stored(spark, tmp_path):
    """Made-up lines, some of them without a line number."""
    sink = S.LineSink(str(tmp_path / "t"), columns=S.FEED_COLUMNS)
    unnumbered = [(*row[:13], None, row[14]) for row in rows_for("f", 1, T0)]
    sink(spark.createDataFrame(rows_for("f", 4, T0) + unnumbered, SCHEMAS["sale_feed"]), 0)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines, _ = sink.new_lines(spark.createDataFrame(rows_for("f", 6, T0) + unnumbered, SCHEMAS["sale_feed"]), 1)
        assert sorted(r.line_no for r in lines.collect()) == [5, 6]
        numbered = lines._jdf.queryExecution().executedPlan().toString().split("SortMergeJoin")[1]
        assert numbered.count("ENSURE_REQUIREMENTS") == 1  # the exchange of the stored lines
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
