"""Streaming ingestion of delivered feed files, exactly once per delivered line.

Files dropped into a landing folder are read as a stream with the feed's
declared schema.  Every micro-batch goes through :class:`LineSink`, which

* drops lines already written by an earlier micro-batch (an anti-join against
  the stored lines of the same arrival months only, found by partition pruning),
* drops re-delivered copies inside the micro-batch, and
* writes the new lines into a folder named after the micro-batch id, replacing
  that folder if the batch is replayed after a failure.

Together with the stream's checkpoint (which records the files each batch
read) a restart neither loses nor repeats a line, whatever the stop point.
Further outputs (quarantine, monthly figures) hang off the same sink.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from salescope.operators import feed as FD
from salescope.sources.tables import SCHEMAS

LINE_KEY = list(FD.LINE_KEY)
ARRIVAL_MONTH = "received_month"
BATCH = "micro_batch"
#: Arrival month of lines without an arrival time, so that these are stored and found again like all others.
NO_MONTH = "0001-01-01"


def read_feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 100,
                     max_file_age: str = "36500d") -> DataFrame:
    """Delivered files as a stream, oldest first, with the declared feed schema.

    ``max_file_age`` bounds how far behind the newest seen file a new file may
    be dated and still be read.  The default of a hundred years covers any date
    a file can have: the sink drops repeated lines itself, so no file need be
    skipped for its age.
    """
    return (spark.readStream.schema(SCHEMAS["sale_feed"])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("latestFirst", "false")
            .option("maxFileAge", max_file_age)
            .parquet(landing_dir))


def read_or_none(spark: SparkSession, path: str, base: str | None = None) -> DataFrame | None:
    """The stored rows below ``path``, or None while nothing is stored there; other errors are raised."""
    try:
        return spark.read.option("basePath", base or path).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class LineSink:
    """foreachBatch sink that appends each delivered line exactly once.

    ``table`` is laid out as ``received_month=<month>/micro_batch=<id>/``, so
    the check for earlier copies lists and reads only the arrival months of
    the current batch, however long the stream has been running.  Each batch
    overwrites only its own ``micro_batch`` partitions (dynamic partition
    overwrite), which makes a replayed batch rewrite, not duplicate, its lines.
    ``on_new_lines(lines, batch_id)`` receives the batch's new lines for
    further idempotent outputs.
    """

    def __init__(self, table: str, on_new_lines: Callable[[DataFrame, int], None] | None = None,
                 columns: Sequence[str] | None = None):
        self.table = table
        self.on_new_lines = on_new_lines
        self.columns = columns

    def _stored(self, spark: SparkSession, months: list, batch_glob: str = "*") -> DataFrame | None:
        month_glob = "{" + ",".join(str(m) for m in months) + "}"
        return read_or_none(spark, f"{self.table}/{ARRIVAL_MONTH}={month_glob}/{BATCH}={batch_glob}", self.table)

    def new_lines(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, list]:
        spark = batch.sparkSession
        if self.columns:
            batch = batch.select(*self.columns)
        arrived = F.coalesce(F.trunc(F.to_date("received_at"), "month"), F.to_date(F.lit(NO_MONTH)))
        months = [r[0] for r in batch.select(arrived).distinct().collect()]  # copies add none, so they need not be dropped first
        lines = FD.one_per_line(batch).withColumn(ARRIVAL_MONTH, arrived)
        stored = self._stored(spark, months) if months else None
        if stored is not None:
            key = [*LINE_KEY, ARRIVAL_MONTH]
            seen = stored.filter(F.col(BATCH) < batch_id).select(*[F.col(c).alias(f"_seen_{c}") for c in key])
            # Lines have been brought together by their key.  Compared by just that, as plain equality, they stay where
            # they are; months are no key of the join, and the few lines with a null in their key are looked up apart.
            whole = reduce(and_, [F.col(c).isNotNull() for c in LINE_KEY])
            month, seen_month = F.col(ARRIVAL_MONTH), F.col(f"_seen_{ARRIVAL_MONTH}")
            same = [*[F.col(c) == F.col(f"_seen_{c}") for c in LINE_KEY], (month <= seen_month) & (month >= seen_month)]
            null_safe = [F.col(c).eqNullSafe(F.col(f"_seen_{c}")) for c in key]
            lines = lines.where(whole).join(seen, same, "left_anti").unionByName(lines.where(~whole).join(seen, null_safe, "left_anti"))
        return lines, months

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines, months = self.new_lines(batch, batch_id)
        cols = list(self.columns) if self.columns else [c for c in lines.columns if c != ARRIVAL_MONTH]
        (lines.select(*cols, ARRIVAL_MONTH, F.lit(batch_id).alias(BATCH))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(ARRIVAL_MONTH, BATCH).parquet(self.table))
        if self.on_new_lines is not None:
            written = self._stored(batch.sparkSession, months, str(batch_id)) if months else None
            if written is None:
                written = lines.limit(0)
            self.on_new_lines(written.drop(BATCH), batch_id)


def run_to_end(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
               name: str | None = None) -> None:
    """Process everything available (possibly in many micro-batches), then stop."""
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_continuous(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                     processing_time: str = "1 minute", name: str | None = None):
    """Run a sink as a long-lived stream with a micro-batch every
    ``processing_time``; returns the running query (stop it with ``stop()``).
    The same sinks and checkpoint layout as :func:`run_to_end` apply, so a
    stream can be switched between the two modes across restarts."""
    writer = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
              .trigger(processingTime=processing_time))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def read_lines(spark: SparkSession, table: str, columns: Sequence[str]) -> DataFrame:
    """The stored lines of a :class:`LineSink` table, bookkeeping columns dropped."""
    stored = read_or_none(spark, table)
    if stored is None:
        return spark.createDataFrame([], SCHEMAS["sale_feed"] + ", reasons array<string>").select(*columns)
    return stored.select(*columns)


def lay_out_files(feed: DataFrame, landing_dir: str, least_files: int = 24, lines_per_file: int = 1_000_000) -> None:
    """Write a stored feed as delivery files, each with one range of arrival times, to run streams over it again."""
    files = least_files + feed.count() // lines_per_file
    feed.repartitionByRange(files, "received_at", "batch_file", "line_no").write.parquet(landing_dir)


FEED_COLUMNS = [c.split()[0] for c in SCHEMAS["sale_feed"].split(", ")]


def ingest(spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Bronze table: each delivered line once, values exactly as delivered."""
    sink = LineSink(f"{out_dir}/bronze", columns=FEED_COLUMNS)
    run_to_end(read_feed_stream(spark, landing_dir, max_files_per_trigger), sink, f"{out_dir}/_checkpoint_bronze")
    return read_lines(spark, f"{out_dir}/bronze", FEED_COLUMNS)


def quarantine(spark: SparkSession, landing_dir: str, out_dir: str, rules: Sequence[tuple[str, str]],
               max_files_per_trigger: int = 100) -> DataFrame:
    """Route failing lines, with reasons, to a quarantine table; pass the rest on.

    ``rules`` are fixed when the stream starts.
    """
    q_table, ok_table = f"{out_dir}/quarantine", f"{out_dir}/passed"

    def route(lines: DataFrame, batch_id: int) -> None:
        bad, good = FD.split_quarantine(lines.drop(ARRIVAL_MONTH), rules)
        bad.write.mode("overwrite").parquet(f"{q_table}/{BATCH}={batch_id}")
        good.write.mode("overwrite").parquet(f"{ok_table}/{BATCH}={batch_id}")

    sink = LineSink(f"{out_dir}/seen_lines", on_new_lines=route, columns=FEED_COLUMNS)
    run_to_end(read_feed_stream(spark, landing_dir, max_files_per_trigger), sink, f"{out_dir}/_checkpoint_quarantine")
    return read_lines(spark, q_table, ["batch_file", "line_no", "sale_id", "sale_date", "reasons"])


def monthly_revenue(spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Reported revenue per sale month, updated as each micro-batch arrives.

    The monthly table is small (one row per month); each micro-batch writes a
    new version ``v=<batch id>`` merging the previous version with the batch's
    new lines, so a replayed batch rewrites the same version.
    """
    from salescope.functions.dates import parse_date

    state = f"{out_dir}/monthly"

    def merge(lines: DataFrame, batch_id: int) -> None:
        inc = lines.withColumn("month", F.trunc(parse_date(F.col("sale_date")), "month")).filter(
            F.col("month").isNotNull()).groupBy("month").agg(
            F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
            F.max("received_at").alias("last_received"))
        if batch_id:  # only the version before this one is read; it must exist
            inc = inc.unionByName(spark.read.parquet(f"{state}/v={batch_id - 1}"))
        merged = inc.groupBy("month").agg(
            F.sum("lines").cast("bigint").alias("lines"), F.sum("revenue").cast("bigint").alias("revenue"),
            F.max("last_received").alias("last_received"))
        merged.write.mode("overwrite").parquet(f"{state}/v={batch_id}")

    # Only the columns the monthly figures need are kept for the duplicate check.
    sink = LineSink(f"{out_dir}/seen_lines", on_new_lines=merge,
                    columns=["batch_file", "line_no", "received_at", "sale_date", "revenue"])
    run_to_end(read_feed_stream(spark, landing_dir, max_files_per_trigger), sink, f"{out_dir}/_checkpoint_monthly")
    current = read_or_none(spark, state)
    if current is None:
        return spark.createDataFrame([], "month date, lines bigint, revenue bigint, last_received timestamp_ntz")
    last = current.agg(F.max("v")).first()[0]
    return current.filter(F.col("v") == last).select("month", "lines", "revenue", "last_received")
