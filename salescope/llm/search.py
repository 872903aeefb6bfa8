"""Exact search for the highest inner products, by tiles of queries and candidates."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_ROWS = 2048
QUERY_ROWS = 4096
FAN_IN = 16


def usable(vector: Column) -> Column:
    """True for a vector that is not null and has only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad, F.lit(False))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def _firsts(ids: np.ndarray) -> np.ndarray:
    """Where each id starts in sorted ``ids``."""
    return np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])


def tile_top(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best ids of one tile for each query: highest score, then smallest id.

    Products are exact: whole numbers are multiplied as doubles while every sum stays below 2**53,
    and as Python integers, limited to the range of a long, beyond that.
    """
    width = max(map(len, [*queries.vector, *rows.vector]))
    queries, rows = queries.sort_values("id", kind="stable"), rows.sort_values("id", kind="stable")
    q, r, ids = _matrix(queries.vector, width), _matrix(rows.vector, width), rows.id.to_numpy()
    if np.abs(q).max(initial=0) * np.abs(r).max(initial=0) * width < 2**53:
        scores = (q @ r.T).astype(np.int64)
    else:
        exact = np.array([[int(x) for x in v] for v in q], object) @ np.array([[int(x) for x in v] for v in r], object).T
        scores = np.clip(exact, -2**63, 2**63 - 1).astype(np.int64)
    asked, out = queries.id.to_numpy(), []
    if len(at := _firsts(ids)) < len(ids):
        scores, ids = np.maximum.reduceat(scores, at, axis=1), ids[at]
    if len(at := _firsts(asked)) < len(asked):
        scores, asked = np.maximum.reduceat(scores, at, axis=0), asked[at]
    for query, row in zip(asked, scores):
        if len(row) > k + 1:  # keeps all ties with the last place; one place more for the query itself
            at = np.flatnonzero(row >= np.partition(row, len(row) - k - 1)[len(row) - k - 1])
        else:
            at = np.arange(len(row))
        at = at[ids[at] != query]
        at = at[np.argsort(~row[at], kind="stable")[:k]]  # ~x = -x - 1 cannot overflow
        out.append(pd.DataFrame({"query_id": query, "id": ids[at], "score": row[at]}))
    return pd.concat(out, ignore_index=True)


def top_products(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, other than the query itself.

    Both tables have ``id`` bigint and ``vector``, an array of whole numbers as doubles; a shorter vector
    counts as padded with zeros.  Ties go to the smaller id.  An id that several rows share counts once, in either
    table, with the highest product of its vectors; rows without an id take no part.  The result has ``query_id``, ``rank`` from 1,
    ``id`` and ``score``.  Queries are cut into blocks and rows into tiles; each block meets each tile in
    one task, which keeps ``k`` rows a query, and the short lists merge ``FAN_IN`` at a time.
    """
    queries, rows = queries.where("id is not null"), rows.where("id is not null")
    tiles = max(1, -(-rows.count() // TILE_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    deal = lambda df, n, name: df.select("id", "vector", F.expr(f"cast(pmod(xxhash64(id), {n}) as int)").alias(name))
    spread = lambda df, n, name: df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    left = spread(deal(queries, blocks, "block"), tiles, "tile").groupBy("tile", "block")
    right = spread(deal(rows, tiles, "tile"), blocks, "block").groupBy("tile", "block")

    def best(key: tuple, q: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(r):
            return pd.DataFrame({"query_id": [], "id": [], "score": [], "tile": []}).astype("int64")
        return tile_top(q, r, k).assign(tile=key[0])

    found = left.cogroup(right).applyInPandas(best, "query_id bigint, id bigint, score bigint, tile int")
    lists = found.groupBy("query_id", "tile").agg(F.collect_list(F.struct(F.expr("~score").alias("low"), "id")).alias("top"))
    while True:
        lists = (lists.groupBy("query_id", F.expr(f"tile div {FAN_IN}").alias("tile"))
                 .agg(F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k).alias("top")))
        tiles = -(-tiles // FAN_IN)
        if tiles == 1:
            break
    return lists.select("query_id", F.posexplode("top").alias("pos", "hit")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("hit.id").alias("id"), F.expr("~hit.low").alias("score"))
