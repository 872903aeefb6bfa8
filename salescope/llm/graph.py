"""Connected components over links, on Spark: local contraction, then alternating star steps."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.session import ensure_checkpoint


def local_roots(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of the links ``u[i] - v[i]`` and, for each node, the smallest node it reaches."""
    nodes, at = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = at[: len(u)], at[len(u):]
    root = np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        a, b = a[open_], b[open_]
        np.minimum.at(root, high[open_], low[open_])
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def forest(u: np.ndarray, v: np.ndarray) -> pd.DataFrame:
    """At most one link per node that keeps everything connected that ``u - v`` connects."""
    nodes, roots = local_roots(u, v)
    inner = nodes != roots
    return pd.DataFrame({"u": nodes[inner], "v": roots[inner]})


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = pd.DataFrame({"u": np.zeros(0, np.int64), "v": np.zeros(0, np.int64)})
    for batch in batches:
        held = forest(np.concatenate([held.u, batch.u]), np.concatenate([held.v, batch.v]))
        if len(held) > 1_000_000:  # bounds the memory of a task
            yield held
            held = held[:0]
    yield held


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node next to it."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it reaches.

    ``links`` has bigint columns ``u`` and ``v``; the result has ``node`` and ``component``.  Nodes
    without links do not appear.  Every step is stored in the session's shared checkpoint folder, so a
    lost executor costs one step at most.
    """
    ensure_checkpoint(links.sparkSession)
    state = links.where("u <> v").mapInPandas(_contract, "u bigint, v bigint").distinct().checkpoint()
    seen = None
    while True:
        now = state.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == seen or not now[0]:
            return state.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = now
        state = _small_star(_large_star(state)).checkpoint()
