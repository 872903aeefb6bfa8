"""Near-duplicate vectors: spherical k-means cells, blocked cosines inside each cell, linked groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.graph import components, forest
from salescope.llm.search import usable
from salescope.llm.simhash import FREQUENT, SPREAD
from salescope.session import ensure_checkpoint

CELL_ROWS = 2048
MAX_CELLS = 4096
#: Vectors that the cells are fitted on, at most about so many; every vector is assigned and compared.
FIT_ROWS = 40_000


def unit(vectors: pd.Series) -> np.ndarray:
    """Rows scaled to length one; dividing by the largest component first avoids overflow."""
    m = np.stack([np.asarray(v, np.float64) for v in vectors]) if len(vectors) else np.zeros((0, 1))
    m = m / np.abs(m).max(axis=1, keepdims=True, initial=1e-320)
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Unit centres of a spherical k-means clustering of unit vectors."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.permutation(len(sample))[:cells]].copy()
    for _ in range(rounds):
        nearest = np.concatenate([np.argmax(x @ centres.T, axis=1) for x in np.array_split(sample, 1 + len(sample) // 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def visits(units: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each unit vector (its home), and a mask of the cells it has to be compared in.

    Take two vectors x and y with homes c and d and a cosine of ``threshold`` or more.  x is more similar to c
    than to d by some p >= 0, y to d than to c by some q >= 0, and p + q = (x - y)(c - d) is at most
    sqrt(2 - 2 threshold) |c - d|.  So at least one of them is within half of that of the other's home, and
    no link is lost if each vector visits all cells so close.
    """
    like = units @ centres.T
    home = like.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * (centres[home] @ centres.T), 0))
    close = np.sqrt(max(0.0, 1 - threshold) / 2) * apart + 1e-6  # the last part covers rounding
    return home, like.max(axis=1, keepdims=True) - like <= close


def tile_links(rows: pd.DataFrame, threshold: float, cell: int, low: int, high: int) -> pd.DataFrame:
    """Links between two tiles of a cell, or within one: per linked row ``u`` the root ``v`` of its group there and ``n``.

    ``n`` counts the vectors linked to ``u``, copies included.  Tile ``low`` holds vectors at home in the cell.
    If two vectors visit each other's home, the pair is left to the smaller cell.
    """
    units = np.frombuffer(b"".join(rows["unit"])).reshape(len(rows), -1)
    ids, copies, home, tile = (rows[c].to_numpy() for c in ("id", "copies", "home", "tile"))
    left, right = np.flatnonzero(tile == low), np.flatnonzero(tile == high)
    if not len(left) or not len(right):
        return pd.DataFrame({"u": [], "v": [], "n": []}, dtype="int64")
    visited = np.zeros((len(left), cell + 1), bool)  # the last column stays empty
    for row, cells in zip(visited, rows["cells"].iloc[left]):
        row[cells[cells < cell]] = True
    ours, theirs, elsewhere = units[left], units[right], np.minimum(home[right], cell)
    n, u, v = np.zeros(len(rows), np.int64), [], []
    for start in range(0, len(left), 512):
        first = start if low == high else 0
        a, b = np.nonzero(ours[start:start + 512] @ theirs[first:].T >= threshold)
        a, b = a + start, b + first
        once = ~visited[a, elsewhere[b]]
        if low == high:
            once &= a < b
        a, b = left[a[once]], right[b[once]]
        if len(a):
            n += np.bincount(a, copies[b], len(n)).astype(np.int64) + np.bincount(b, copies[a], len(n)).astype(np.int64)
            part = forest(ids[a], ids[b])
            u.append(part.u.to_numpy())
            v.append(part.v.to_numpy())
    linked = n > 0
    counted = pd.DataFrame({"u": ids[linked], "v": ids[linked], "n": n[linked]})
    return pd.concat([counted, forest(np.concatenate(u), np.concatenate(v)).assign(n=0)]) if u else counted


def near_duplicates(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    threshold: float = 0.95) -> DataFrame:
    """Link vectors with cosine >= ``threshold``; one row per vector with its group.

    Returns ``id_col``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest id
    reachable) and ``kept`` (one representative per group).  Links are exact and complete.  Vectors with a
    null, non-finite or no non-zero component link with nothing, and vectors of different lengths do not
    link.  Equal vectors are compared once and counted with their copies.  The vectors at home in a cell meet
    each other and the cell's visitors, tile by tile.
    """
    spark = table.sparkSession
    ensure_checkpoint(spark)
    vector = F.col(vector_col).cast("array<double>")
    rows = table.select(F.col(id_col).alias("id"), vector.alias("vector"))
    links_at_all = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    good = rows.where(links_at_all)
    keyed = good.withColumns({"k1": F.xxhash64("vector"), "k2": F.xxhash64(F.lit(1), "vector")})
    kinds = (keyed.groupBy("k1", "k2").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
             .checkpoint())
    total = kinds.count()
    if not total:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("bigint").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    cells = min(MAX_CELLS, -(-total // CELL_ROWS))
    share = int(min(1.0, FIT_ROWS / total) * 1_000_000)
    width = F.size("vector")
    centres: dict[int, np.ndarray] = {}
    sample = kinds.where(F.expr(f"pmod(k2, 1000000) < {share}")).select("vector", width.alias("width")).toPandas()
    for w, part in sample.groupby("width"):
        centres[int(w)] = fit_centres(unit(part["vector"]), cells)
    model = spark.sparkContext.broadcast(centres)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 1024):  # bounds the memory for many cells
                for w, part in batch[start:start + 1024].groupby("width"):
                    units = unit(part["vector"])  # those of a length without centres share one cell
                    home, near = visits(units, model.value.get(int(w), units[:1] * 0), threshold)
                    yield part[["id", "copies", "width"]].assign(
                        unit=[x.tobytes() for x in units], home=home, cells=[np.flatnonzero(x) for x in near])

    near = kinds.select("id", "copies", "vector", width.alias("width")).mapInPandas(
        assign, "id bigint, copies bigint, width int, unit binary, home int, cells array<int>").checkpoint()
    near = near.withColumn("cell", F.explode("cells"))
    at_home, tile_rows = F.col("home") == F.col("cell"), 2 * CELL_ROWS
    sizes = near.groupBy("width", "cell").agg(F.ceil(F.count_if(at_home) / tile_rows).cast("int").alias("homes"),
                                              F.ceil(F.count_if(~at_home) / tile_rows).cast("int").alias("guests"))
    near = near.join(sizes.where("homes > 0"), ["width", "cell"]).withColumn("tile", F.when(
        at_home, F.expr("pmod(xxhash64(id), homes)")).otherwise(F.expr("homes + pmod(xxhash64(id), guests)")).cast("int"))
    last = F.when(at_home, F.col("homes") + F.col("guests")).otherwise(F.col("homes")) - 1  # guests do not meet guests
    near = near.withColumn("other", F.explode(F.sequence(F.lit(0), last))).select(
        "width", "cell", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
        "tile", "id", "copies", "unit", "home", F.when(at_home, F.col("cells")).alias("cells"))

    def compare(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        return tile_links(tile, threshold, *key[1:])

    links = near.groupBy("width", "cell", "low", "high").applyInPandas(compare, "u bigint, v bigint, n bigint").checkpoint()
    direct = links.groupBy("u").agg(F.sum("n").alias("n"))
    groups = components(links.select("u", "v"))
    named = (kinds.select("k1", "k2", "id", "copies").join(direct, F.col("id") == F.col("u"), "left")
             .join(groups, F.col("id") == F.col("node"), "left")
             .select("k1", "k2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    # Rows of a frequent vector, and those that link with nothing and so have no key, are dealt to many tasks.
    limit = kinds.agg(F.sum("copies")).first()[0] / FREQUENT
    frequent = F.col("k1").isin([r.k1 for r in kinds.where(F.col("copies") > limit).select("k1").collect()])
    ids = rows.select("id", F.when(links_at_all, F.xxhash64("vector")).alias("k1"), F.xxhash64(F.lit(1), "vector").alias("k2"))
    ids = ids.withColumn("part", F.when(frequent | F.col("k1").isNull(), F.expr(f"pmod(monotonically_increasing_id(), {SPREAD})")).otherwise(0))
    named = named.withColumn("part", F.explode(F.when(frequent, F.expr(f"sequence(0L, {SPREAD - 1}L)")).otherwise(F.expr("array(0L)"))))
    out = ids.join(named, ["k1", "k2", "part"], "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
                      (F.col("id") == F.col("component_id")).alias("kept"))
