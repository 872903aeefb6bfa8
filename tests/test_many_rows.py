"""Grouping steps keep what one task holds the same as tables grow."""

import pytest
from pyspark.sql import functions as F

from salescope.operators import profiling as P
from salescope.operators.feed import one_per_line
from salescope.operators.ordering import deal_out


def test_more_rows_are_dealt_into_more_parts(spark):
    rows = spark.range(3000).select((F.col("id") % 1000).alias("k"))
    dealt = deal_out(rows, "k", rows_per_task=100).withColumn("part", F.spark_partition_id())
    assert dealt.rdd.getNumPartitions() == 30
    assert dealt.groupBy("k").agg(F.countDistinct("part").alias("n")).where("n > 1").isEmpty()


def test_lines_are_dealt_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(deal_out, "__kwdefaults__", {"rows_per_task": 100})
    numbers = spark.range(2000).select((F.col("id") % 1900).alias("line_no"))
    lines = numbers.withColumn("batch_file", F.concat((F.col("line_no") % 3).cast("string"), F.lit(".csv")))
    once = one_per_line(lines)
    assert once.rdd.getNumPartitions() == 20
    assert once.count() == 1900


@pytest.mark.parametrize("by", [[], ["file"]])
def test_text_variants_are_the_same_however_values_are_counted(spark, monkeypatch, by):
    rows = spark.createDataFrame(
        [("a", "North", "x1"), ("a", "north ", "x2"), ("a", "North", "x2"), ("b", "NORTH", None), ("b", " north", " X1"), (None, "East", "x1"), (None, "east", "x1")],
        "file string, region string, code string")

    def found(**settings):
        return sorted(map(str, P.text_inconsistency(rows, ["region", "code"], by, **settings).collect()))

    expected = found()
    monkeypatch.setattr(P, "FEW_VALUES", 2)
    assert found() == expected
    if by:
        assert found(small_groups=True) == expected
