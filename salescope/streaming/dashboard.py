"""Dashboard figures that stay current while feed files stream in, each sale counted at its latest version.

A log keeps the versions that counted when they arrived, a few narrow columns each.  A micro-batch looks up only
the sales it touches.  Where it brings a newer version, that version's figures are added and those of the version
it replaces are taken back, in sums per region and brand.  Each batch writes its own part of the log and its own
version of the sums from what the batches before it left, so running it again after a failure counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.text import normal_key, strip_space
from salescope.operators.feed import VERSION_ORDER
from salescope.operators.reporting import ALL_REGIONS, kpis_of_brands
from salescope.streaming.feed import read_feed_stream, read_or_none, run_to_end

SUMS = "region_key string, brand string, revenue bigint, units bigint, transactions bigint"
FIGURES = ("region_key", "brand", "revenue", "units")
ALL_KEY = ALL_REGIONS.lower()


def versions(lines: DataFrame) -> DataFrame:
    """Each line with a sale_id as a version of its sale: what orders it (``version``) and what it counts (``now``)."""
    sale, text = strip_space(F.col("sale_id")), lambda c: F.coalesce(normal_key(F.col(c)), F.lit(""))
    number = lambda c: F.coalesce(c, F.lit(0))
    return lines.where(sale != "").select(
        sale.alias("sale_id"), F.struct(*VERSION_ORDER).alias("version"),
        F.struct(text("region").alias("region_key"), text("brand").alias("brand"), number("revenue").alias("revenue"),
                 number("units_sold").alias("units")).alias("now"))


def latest(df: DataFrame) -> DataFrame:
    """The latest version of each sale; nulls in a version come before all else."""
    order = Window.partitionBy("sale_id").orderBy(F.desc("version"))
    return df.withColumn("place", F.row_number().over(order)).where("place = 1").drop("place")


def replacements(arrived: DataFrame, log: DataFrame | None) -> DataFrame:
    """Sales that a batch adds or renews: their ``version``, its figures ``now`` and those it replaces, ``before``."""
    newest = latest(arrived)
    if log is None:
        return newest.withColumn("before", F.lit(None).cast(newest.schema["now"].dataType))
    touched = log.select("sale_id", "version", "now").join(newest.select("sale_id"), "sale_id", "left_semi")
    known = latest(touched).select("sale_id", F.col("version").alias("known"), F.col("now").alias("before"))
    return newest.join(known, "sale_id", "left").where("known is null or version > known").drop("known")


def figures(sums: DataFrame) -> DataFrame:
    """Dashboard figures per region and over all regions from sums per region and brand."""
    live = sums.where("transactions > 0").withColumn("brand", F.nullif("brand", F.lit("")))
    whole = live.groupBy("brand").agg(*[F.sum(c).alias(c) for c in ("revenue", "units", "transactions")])
    return kpis_of_brands(live, ["region_key"]).unionByName(kpis_of_brands(whole, []).withColumn("region_key", F.lit(ALL_KEY)))


def live_dashboard(spark: SparkSession, landing_dir: str, out_dir: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Total revenue and units, sales, average order value and top brand per region, up to the last file delivered.

    A sale is the trimmed ``sale_id``; lines without one are left out.  Its latest version counts: greatest arrival time,
    then file, then line.  Regions and brands are compared trimmed and in lower case.  Files may come in any order
    and more than once.
    """
    log, sums = f"{out_dir}/versions", f"{out_dir}/sums"

    def add_up(lines: DataFrame, batch_id: int) -> None:
        stored = read_or_none(spark, log)
        earlier = stored.where(F.col("v") < batch_id) if stored is not None else None
        replacements(versions(lines), earlier).write.mode("overwrite").parquet(f"{log}/v={batch_id}")
        changed = spark.read.parquet(f"{log}/v={batch_id}")
        entries = changed.select(F.inline(F.array(*[
            F.when(F.col(side).isNotNull(), F.struct(
                *[F.col(f"{side}.{c}").alias(c) for c in FIGURES[:2]],
                *[(F.col(f"{side}.{c}") * sign).alias(c) for c in FIGURES[2:]], F.lit(sign).cast("bigint").alias("transactions")))
            for side, sign in (("now", 1), ("before", -1))]))).where("transactions is not null")
        if batch_id:
            entries = entries.unionByName(spark.read.schema(SUMS).parquet(f"{sums}/v={batch_id - 1}"))
        entries.groupBy("region_key", "brand").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("revenue", "units", "transactions")]) \
            .write.mode("overwrite").parquet(f"{sums}/v={batch_id}")

    run_to_end(read_feed_stream(spark, landing_dir, max_files_per_trigger), add_up, f"{out_dir}/_checkpoint_dashboard")
    stored = read_or_none(spark, sums)
    if stored is None:
        return figures(spark.createDataFrame([], SUMS))
    return figures(spark.read.schema(SUMS).parquet(f"{sums}/v={stored.agg(F.max('v')).first()[0]}"))
