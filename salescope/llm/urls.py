"""Judge URLs by listed hosts and paths: a blocked Bloom filter first, an exact join for what it passes."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of 512 bits; the filter takes 64 MB at most, however long the list is.
MAX_BLOCKS = 1 << 20
LANES = 8
#: Pages that share a rule, or have none, are dealt to so many tasks.
SPREAD = 32


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty for null or a text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1))
    rest = F.coalesce(F.substr(url, F.length(rest) + 4), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def build_filter(hashes: DataFrame, blocks: int) -> np.ndarray:
    """The filter's words, ``blocks`` x 8 longs, from a column ``h``: one bit in each lane of one block."""
    lanes = [F.expr(f"bit_or(shiftleft(1L, cast(shiftright(xxhash64(h), {6 * i}) & 63 as int)))").alias(f"w{i}") for i in range(LANES)]
    table = np.zeros((blocks, LANES), np.int64)
    for row in hashes.groupBy(F.expr(f"pmod(h, {blocks})").alias("block")).agg(*lanes).toLocalIterator():
        table[row[0]] = row[1:]
    return table


def judge(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
          default: str = "allow") -> DataFrame:
    """Each page's ``host``, ``path``, deciding ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all subdomains when the
    URL's path starts with the rule's path; the longest rule decides, of equally long ones that with the
    longer host.  Without a rule ``rule`` is null and the verdict is ``default``.  Rows with a null or
    broken URL have an empty host and path and get the default.  Repeated rows are judged one by one.
    """
    spark = pages.sparkSession
    listed = rules.groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    size, lengths = listed.agg(F.count("*"), F.collect_set(F.length("path"))).first()
    blocks = int(min(MAX_BLOCKS, max(1, size // 32)))
    words = spark.sparkContext.broadcast(build_filter(listed.select(F.xxhash64("host", "path").alias("h")), blocks))

    @F.pandas_udf("array<int>")
    def possible(first: pd.Series, second: pd.Series) -> pd.Series:
        counts = first.map(len).to_numpy()
        if not counts.sum():
            return pd.Series([[]] * len(first))
        h, g = np.concatenate(first.to_list()).astype(np.int64), np.concatenate(second.to_list()).astype(np.int64)
        bits = (g[:, None] >> (6 * np.arange(LANES))) & 63
        hit = ((words.value[h % len(words.value)] >> bits) & 1).all(axis=1)
        return pd.Series([np.flatnonzero(x).tolist() for x in np.split(hit, np.cumsum(counts)[:-1])])

    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    cuts = ", ".join(map(str, sorted(lengths))) or "0"
    keys = F.expr(
        "flatten(transform(sequence(1, size(split(host, '[.]'))), i -> transform("
        f"filter(array({cuts}), n -> n <= length(path)), n -> struct("
        "array_join(slice(split(host, '[.]'), i, 1000000), '.') as host, left(path, n) as path))))")
    urls = urls.withColumn("keys", keys)
    urls = urls.withColumn("hits", possible(F.expr("transform(keys, k -> xxhash64(k.host, k.path))"),
                                            F.expr("transform(keys, k -> xxhash64(xxhash64(k.host, k.path)))")))
    urls = urls.select("row", "id", "host", "path", F.explode_outer("hits").alias("hit"), "keys")
    urls = urls.select("row", "id", "host", "path", F.get("keys", "hit").alias("key"))
    urls = urls.withColumn("part", F.expr(f"pmod(xxhash64(row), {SPREAD})"))
    exact = listed.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict",
                          F.explode(F.expr(f"sequence(0L, {SPREAD - 1}L)")).alias("rule_part"))
    found = urls.join(exact, (F.col("key.host") == F.col("rule_host")) & (F.col("key.path") == F.col("rule_path"))
                      & (F.col("part") == F.col("rule_part")), "left")
    rule = F.when(F.col("verdict").isNotNull(), F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("size"), F.length("rule_host").alias("host_size"),
        F.concat("rule_host", "rule_path").alias("rule"), "verdict"))
    judged = found.groupBy("row", "id", "host", "path").agg(F.max(rule).alias("best"))
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
