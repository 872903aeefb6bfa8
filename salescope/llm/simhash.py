"""Near-duplicate texts by SimHash, searched with unequal thresholds on groups of correlated bits.

A pair of 64-bit fingerprints within ``distance`` bits must, for any split of the bits into parts with
thresholds that add up to ``distance - parts + 1``, be within the threshold of at least one part.  The
bits that vary together share a part, and a dynamic programme picks the thresholds with the least
estimated work.  All fingerprints within a part's threshold of each other then meet in one bucket,
where their full distance is checked, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.graph import components, forest
from salescope.session import ensure_checkpoint

BUCKET_ROWS = 4096
#: Creating and moving one more bucket row costs as much as comparing so many pairs.
ROW_COST = 100
PARTNERS = 32
#: A fingerprint held by more than one in FREQUENT documents is spread over SPREAD tasks; there are fewer than FREQUENT of them.
FREQUENT = 100
SPREAD = 32


def fingerprint_of(text: str | None, words: int) -> int:
    """The signed 64-bit fingerprint of one text; 0 for a text without words."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()  # lower() and split() on bytes are ASCII only
    if not found:
        return 0
    joined, hash_ = b" ".join(found), xxhash.xxh64_intdigest
    ends = list(accumulate(len(w) + 1 for w in found))
    starts = [0, *ends[:-1]]
    hashes = [hash_(joined[a:b - 1], 42) for a, b in zip(starts, ends[words - 1:])] or [hash_(joined, 42)]
    n = len(hashes)
    bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    whole = n - n % 255
    ones = bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    ones += bits[whole:].sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words: int = 4) -> Column:
    """SimHash of the lower-cased text's word shingles (a null or wordless text: 0)."""
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, words) for t in texts], dtype="int64")

    return of(text)


def _bit_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros((64, 64))
    for batch in batches:
        bits = _bits(batch["fp"].to_numpy()).astype(np.float32)
        total += bits.T @ bits
    i, j = np.indices((64, 64))
    yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "n": total.ravel().astype(np.int64)})


def _bits(fps: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(fps).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def group_bits(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Deal 64 bits into parts of like size, each bit next to those it correlates with most."""
    p = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    corr = np.abs(together / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    left, out = list(range(64)), []
    for k in range(parts, 0, -1):
        size = -(-len(left) // k)
        part = [left.pop(int(np.argmin(spread[left])))]
        while len(part) < size:
            part.append(left.pop(int(np.argmax(corr[np.ix_(left, part)].sum(axis=1)))))
        out.append(sorted(part))
    return out


def _mask(part: list[int]) -> np.int64:
    return np.uint64(sum(1 << b for b in part)).astype(np.int64)


def allocate(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds of least cost, one per part, that add up to ``distance - parts + 1``.

    ``costs[i][r]`` is the work for threshold ``r`` on part ``i``; -1 leaves a part out at no cost.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        nxt: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for r, c in enumerate([0.0, *cost], start=-1):
                at = used + r + 1
                if at <= distance + 1 and total + c < nxt.get(at, (np.inf,))[0]:
                    nxt[at] = (total + c, [*chosen, r])
        best = nxt
    return best.get(distance + 1, (np.inf, []))


def choose_parts(prints: DataFrame, distance: int) -> list[tuple[int, int, list[int]]]:
    """Parts to search as (mask, threshold, bits), from statistics over all fingerprints."""
    counted = prints.mapInPandas(_bit_counts, "i int, j int, n bigint").groupBy("i", "j").agg(F.sum("n").alias("n"))
    together = np.zeros((64, 64))
    for i, j, c in counted.collect():
        together[i, j] = c
    n = prints.count()
    p = np.diag(together) / max(n, 1)
    splits = {m: group_bits(together, n, m) for m in range(1, distance + 2)}
    masks = {(m, k): _mask(part) for m, split in splits.items() for k, part in enumerate(split)}

    def distances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {key: np.zeros(65, np.int64) for key in masks}
        for batch in batches:
            fps = batch["fp"].to_numpy().view(np.uint64)
            for s in range(1, min(PARTNERS, len(fps) - 1) + 1):
                apart = fps ^ np.roll(fps, s)
                for key, mask in masks.items():
                    seen[key] += np.bincount(np.bitwise_count(apart & np.int64(mask).view(np.uint64)), minlength=65)
        for (m, k), counts in seen.items():
            yield pd.DataFrame({"m": m, "k": k, "d": range(65), "n": counts})

    observed = {key: np.zeros(65) for key in masks}
    for m, k, d, c in (prints.mapInPandas(distances, "m int, k int, d int, n bigint")
                       .groupBy("m", "k", "d").agg(F.sum("n")).where("d <= 4").collect()):
        observed[m, k][d] = c
    tried = max(n * PARTNERS, 1)
    options = []
    for m, split in splits.items():
        costs = []
        for k, part in enumerate(split):
            apart = np.array([1.0])  # chance of each distance if bits were independent
            for b in part:
                q = 2 * p[b] * (1 - p[b])
                apart = np.convolve(apart, [1 - q, q])
            apart = np.pad(apart, (0, 5))
            costs.append([n * ROW_COST * sum(comb(len(part), x) for x in range(r + 1))
                          + n * n / 2 * sum(max(apart[x], observed[m, k][x] / tried) for x in range(r + 1))
                          for r in range(min(distance, 2) + 1)])
        options.append((*allocate(costs, distance), m))
    _, chosen, m = min(options, key=lambda x: x[0])
    return [(int(masks[m, k]), r, splits[m][k]) for k, r in enumerate(chosen) if r >= 0]


def _near(distance: int):
    """Links between the fingerprints that share a bucket; rows come sorted by bucket."""
    def bucket_links(rows: pd.DataFrame) -> pd.DataFrame:
        fps, own = rows["fp"].to_numpy().view(np.uint64), rows["own"].to_numpy()  # bits of signed numbers are counted without the sign
        keys = rows[["part", "key", "tile"]].to_numpy()
        last = np.r_[(keys[1:] != keys[:-1]).any(axis=1), True]
        end = np.flatnonzero(last)[np.r_[0, np.cumsum(last)[:-1]]]
        at, step, u, v = np.arange(len(fps)), 1, [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        held = 0
        while len(at := at[at + step <= end[at]]):
            a, b = fps[at], fps[at + step]
            hit = (np.bitwise_count(a ^ b) <= distance) & (own[at] | own[at + step]) & (a != b)
            u.append(a[hit].view(np.int64))
            v.append(b[hit].view(np.int64))
            step, held = step + 1, held + int(hit.sum())
            if held > 500_000:
                kept = forest(np.concatenate(u), np.concatenate(v))
                u, v, held = [kept.u.to_numpy()], [kept.v.to_numpy()], 0
        return forest(np.concatenate(u), np.concatenate(v))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= 100_000:
                rows = pd.concat(held, ignore_index=True)
                final = rows[["part", "key", "tile"]].to_numpy()
                open_from = len(rows) - int(np.argmin(np.r_[(final[::-1] == final[-1]).all(axis=1), False]))
                yield bucket_links(rows[:open_from])  # the last bucket may go on in the next batch
                held = [rows[open_from:]]
        if held:
            yield bucket_links(pd.concat(held, ignore_index=True))

    return link


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (``u``, ``v``) that connect all distinct fingerprints ``fp`` within ``distance`` bits.

    A bucket gives at most one link per fingerprint, not all its pairs.  A large bucket is cut into
    tiles that meet pairwise in tasks of bounded size.
    """
    rows = None
    for number, (mask, radius, part) in enumerate(choose_parts(prints, distance)):
        flips = [0] + [int(_mask(list(c))) for r in range(1, radius + 1) for c in combinations(part, r)]
        near = prints.select(F.lit(number).alias("part"), "fp", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
        near = near.select("part", F.col("fp").bitwiseAND(F.lit(mask)).bitwiseXOR(F.col("flip")).alias("key"),
                           "fp", (F.col("flip") == 0).alias("own"))
        rows = near if rows is None else rows.union(near)
    large = (rows.groupBy("part", "key").count().where(F.col("count") > BUCKET_ROWS)
             .select("part", "key", F.ceil(F.col("count") / BUCKET_ROWS).cast("int").alias("tiles")))
    tile = F.expr("pmod(xxhash64(fp), coalesce(tiles, 1))")
    rows = rows.join(large, ["part", "key"], "left").withColumn("own_tile", tile)
    rows = rows.withColumn("tile", F.explode(F.expr(
        "transform(sequence(0, coalesce(tiles, 1) - 1), x -> least(x, own_tile) * coalesce(tiles, 1) + greatest(x, own_tile))")))
    keys = ["part", "key", "tile"]
    return (rows.select(*keys, "fp", "own").repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(_near(distance), "u bigint, v bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                    distance: int = 4) -> DataFrame:
    """Each document's fingerprint and group: ``id_col``, ``fp`` bigint and ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; ``component_id`` is the
    smallest id reachable by links.  Null and empty texts have fingerprint 0 and link like any other.
    Rows with a null id take part, but name a group only if it has no other id.  An empty table gives
    an empty result.
    """
    marked, groups = _grouped(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), words, distance)
    least = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    limit = marked.count() / FREQUENT
    frequent = F.col("fp").isin([r.fp for r in marked.groupBy("fp").count().where(F.col("count") > limit).collect()])
    dealt = marked.withColumn("part", F.when(frequent, F.expr(f"pmod(monotonically_increasing_id(), {SPREAD})")).otherwise(0))
    named = groups.join(least, "component").select("fp", "component_id", F.explode(
        F.when(frequent, F.expr(f"sequence(0L, {SPREAD - 1}L)")).otherwise(F.expr("array(0L)"))).alias("part"))
    return dealt.join(named, ["fp", "part"]).select(F.col("id").alias(id_col), "fp", "component_id")


def _grouped(docs: DataFrame, words: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """The columns of ``docs`` with ``fp`` for ``text``, and each fingerprint's least id and ``component``."""
    ensure_checkpoint(docs.sparkSession)
    marked = docs.withColumn("fp", fingerprint(F.col("text"), words)).drop("text").checkpoint()
    prints = marked.groupBy("fp").agg(F.min("id").alias("least_id")).checkpoint()
    found = components(near_links(prints.select("fp"), distance))
    return marked, prints.join(found, prints.fp == found.node, "left").select(
        "fp", "least_id", F.coalesce("component", "fp").alias("component"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                      distance: int = 4) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group the row with the smallest id stays.

    Rows without an id come last.  Of several rows with the smallest id, and of exact repeats of a row,
    one stays.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]  # own names, so that no column can clash
    id_name, text_name = names[docs.columns.index(id_col)], names[docs.columns.index(text_col)]
    rows = docs.toDF(*names).withColumns({"k1": F.xxhash64(id_name, text_name), "k2": F.xxhash64(text_name, F.lit(1), id_name)})
    marked, groups = _grouped(rows.select(F.col(id_name).alias("id"), F.col(text_name).alias("text"), "k1", "k2"), words, distance)
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "k1", "k2")
    first = marked.join(groups.select("fp", "component"), "fp").groupBy("component").agg(F.min(order).alias("first"))
    kept = rows.join(first.select("first.k1", "first.k2"), ["k1", "k2"], "left_semi").dropDuplicates(["k1", "k2"])
    return kept.select(*names).toDF(*docs.columns)
