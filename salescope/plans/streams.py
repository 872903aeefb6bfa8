"""Streaming jobs over the stored feed, which is first laid out as the files that were delivered."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salescope.plans.quality import rules
from salescope.session import run_dir
from salescope.sources.tables import load_table
from salescope.streaming import dashboard
from salescope.streaming import feed as S

FILES_PER_TRIGGER = 10


def _replay(spark: SparkSession, data_dir: str, job: str, stream: Callable[[str, str], DataFrame]) -> DataFrame:
    base = run_dir(spark, job)
    S.lay_out_files(load_table(spark, data_dir, "sale_feed"), f"{base}/landing")
    return stream(f"{base}/landing", f"{base}/out")


def ingest_sale_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze table of the feed, each delivered line once."""
    return _replay(spark, data_dir, "ingest_sale_feed_stream", lambda files, out: S.ingest(spark, files, out, FILES_PER_TRIGGER))


def stream_dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's lines as they stream in, without re-delivered ones."""
    return _replay(spark, data_dir, "stream_dedup_feed", lambda files, out: S.ingest(spark, files, out, FILES_PER_TRIGGER))


def stream_quarantine_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that fail a rule as they stream in, with their reasons."""
    checks = [(c, r) for _, c, r in rules(spark, data_dir)]
    return _replay(spark, data_dir, "stream_quarantine_feed", lambda files, out: S.quarantine(spark, files, out, checks, FILES_PER_TRIGGER))


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported revenue per sale month, kept up to date as files arrive."""
    return _replay(spark, data_dir, "stream_monthly_revenue", lambda files, out: S.monthly_revenue(spark, files, out, FILES_PER_TRIGGER))


def stream_live_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard figures of every region, each sale at its latest version, kept current as files arrive."""
    return _replay(spark, data_dir, "stream_live_dashboard",
                   lambda files, out: dashboard.live_dashboard(spark, files, out, FILES_PER_TRIGGER))
