"""Collapse logged conversations that were saved again after each turn, then render the longest ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import ensure_checkpoint

START, MIDDLE, END = "<|", "|>\n", "\n<|end|>\n"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Rolling hash after each turn: ``conv``, ``n`` turns so far, ``p1``, ``p2`` and whether it is the ``last``.

    The hash of a prefix combines the hashes of its numbered turns, so it grows with one running window.
    Two hashes of 64 bits make a chance match between different prefixes negligible.
    """
    order = Window.partitionBy("conv").orderBy("turn", "h1", "h2")
    rolling = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = turns.select("conv", "turn", "h1", "h2").distinct().withColumn("n", F.row_number().over(order))
    return numbered.select(
        "conv", "n", F.bit_xor(F.xxhash64("n", "h1", "h2")).over(rolling).alias("p1"),
        F.bit_xor(F.xxhash64("h2", "n", "h1")).over(rolling).alias("p2"), F.lead("n").over(order).isNull().alias("last"))


def maximal(hashes: DataFrame) -> DataFrame:
    """Ids ``conv`` of the conversations that no longer one starts with; of equal ones the smallest id."""
    key = ["n", "p1", "p2"]
    inner = hashes.where("not last").select(*key).distinct()
    return hashes.where("last").groupBy(*key).agg(F.min("conv").alias("conv")).join(inner, key, "left_anti").select("conv", "n")


def rendered(role: Column, text: Column) -> Column:
    """One turn between markers; the same characters inside a role or text are spaced so they can't act as one."""
    plain = lambda x: F.replace(x, F.lit("<|"), F.lit("< |"))
    return F.concat(F.lit(START), plain(role), F.lit(MIDDLE), plain(text), F.lit(END))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """The training text of every maximal conversation: ``conv_col``, ``n_turns`` and ``text``.

    Turns are ordered by number; equal numbers with different contents all stay, in a fixed order, and
    exact repeats of a row count once.  Null roles and texts count as empty, null numbers come first, and
    rows without a conversation id belong to none and are left out.
    """
    ensure_checkpoint(turns.sparkSession)
    clean = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    clean = clean.withColumns({"h1": F.xxhash64("role", "text"), "h2": F.xxhash64("text", F.lit(1), "role")})
    kept = maximal(prefix_hashes(clean).checkpoint())
    parts = F.array_sort(F.collect_set(F.struct("turn", "h1", "h2", rendered(F.col("role"), F.col("text")).alias("part"))))
    whole = clean.join(kept, "conv").groupBy("conv").agg(F.first("n").alias("n_turns"), parts.alias("parts"))
    return whole.select(F.col("conv").alias(conv_col), F.col("n_turns").cast("bigint").alias("n_turns"),
                        F.array_join("parts.part", "").alias("text"))
