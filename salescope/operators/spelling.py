"""Bring hand-typed categories to the spelling of reference tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.columns import qcol
from salescope.functions.text import normal_key
from salescope.operators.joins import join_measured
from salescope.session import ensure_checkpoint


def listed_values(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """The values that reference tables list, as ``name`` and ``level``, from a (table, column) pair per name."""
    parts = [df.select(F.lit(name).alias("name"), F.col(column).cast("string").alias("level")) for name, (df, column) in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def respell(df: DataFrame, known: DataFrame) -> DataFrame:
    """Each column named in ``known`` in its listed spelling: the value equal but for case and outer white space.

    Of several such values the smallest counts; a value that is not listed becomes null.  The lists are
    joined by broadcast within a bound on their counted rows, otherwise as Spark decides.
    """
    ensure_checkpoint(df.sparkSession)
    spellings = known.groupBy("name", normal_key(F.col("level")).alias("key")).agg(F.min("level").alias("level")).where("key is not null").checkpoint()
    columns = df.columns
    for name, rows in spellings.groupBy("name").count().orderBy("name").collect():
        own = spellings.where(F.col("name") == name).select(F.col("key").alias("_key"), F.col("level").alias("_level"))
        keyed = df.withColumn("_key", normal_key(qcol(name)))
        df = join_measured(keyed, own, ["_key"], "left", rows).withColumn(name, F.col("_level")).select(*map(qcol, columns))
    return df
