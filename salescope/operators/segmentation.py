"""Entity features, segments, silhouettes and a principal-component map.

Entities are groups of sales (by default dealer x region).  Features are
computed by a chain of partially aggregated group-bys; everything afterwards
works on the entity table, whose size is bounded by the number of entities.
Model fitting uses MLlib; only model parameters (k centres, a 7 x 2 loading
matrix, per-feature means) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.draws import draw

ENTITY_KEYS = ("dealer", "region")
FEATURES = ("total_revenue", "total_units", "num_transactions", "avg_unit_price", "avg_discount",
            "fuel_type_diversity", "avg_order_value")
LABELS = ("High-Value", "Mid-Value", "Low-Value")


def entity_features(sales: DataFrame, keys: Sequence[str] = ENTITY_KEYS) -> DataFrame:
    """Per entity: revenue, units, transactions, mean price and discount,
    distinct fuel types and brands, average order value and top fuel type.

    Three aggregation levels (entity x fuel x brand -> entity x fuel ->
    entity); the first one folds raw sales map-side, so a hot dealer costs no
    more than a cold one after the first exchange.
    """
    keys = list(keys)
    lvl1 = sales.groupBy(*keys, "fuel_type", "brand").agg(
        F.sum("revenue").alias("rev"), F.sum("units_sold").alias("units"), F.count(F.lit(1)).alias("n"),
        F.sum("unit_price").alias("price_sum"), F.sum("discount_pct").alias("disc_sum"),
    )
    lvl2 = lvl1.groupBy(*keys, "fuel_type").agg(
        F.sum("rev").alias("rev"), F.sum("units").alias("units"), F.sum("n").alias("n"),
        F.sum("price_sum").alias("price_sum"), F.sum("disc_sum").alias("disc_sum"),
        F.collect_set("brand").alias("brands"),
    )
    ent = lvl2.groupBy(*keys).agg(
        F.sum("rev").cast("bigint").alias("total_revenue"),
        F.sum("units").cast("bigint").alias("total_units"),
        F.sum("n").cast("bigint").alias("num_transactions"),
        (F.sum("price_sum") / F.sum("n")).cast("double").alias("avg_unit_price"),
        (F.sum("disc_sum") / F.sum("n")).cast("double").alias("avg_discount"),
        F.count("fuel_type").cast("bigint").alias("fuel_type_diversity"),
        F.size(F.array_distinct(F.flatten(F.collect_list("brands")))).cast("bigint").alias("brand_diversity"),
        F.min_by("fuel_type", F.struct((-F.col("rev")).alias("r"), F.col("fuel_type").alias("f"))).alias("top_fuel_type"),
    )
    return ent.select(
        *keys, "total_revenue", "total_units", "num_transactions", "avg_unit_price", "avg_discount",
        "fuel_type_diversity", "brand_diversity",
        F.try_divide(F.col("total_revenue").cast("double"), F.col("num_transactions")).alias("avg_order_value"),
        "top_fuel_type",
        F.concat_ws(" - ", *[F.col(k) for k in keys]).alias("entity_name"),
        F.concat(F.substring(F.col(keys[0]), 1, 4), F.lit("-"), F.substring(F.col(keys[-1]), 1, 1)).alias("short_tag"),
    )


def top_category(sales: DataFrame, keys: Sequence[str], category: str, value: str = "revenue") -> DataFrame:
    """Per entity the category with the largest summed value (ties: smallest name)."""
    per = sales.filter(F.col(category).isNotNull()).groupBy(*keys, category).agg(F.sum(value).alias("v"))
    return per.groupBy(*keys).agg(
        F.min_by(category, F.struct((-F.col("v")).alias("v"), F.col(category).alias("c"))).alias(f"top_{category}"),
        F.max("v").cast("bigint").alias(f"{category.split('_')[0]}_revenue"),
        F.sum("v").cast("bigint").alias("entity_revenue"),
    )


def feature_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation per column (one aggregate)."""
    row = df.agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"_m{i}"], row[f"_s{i}"]) for i, c in enumerate(cols)}


def standardize(df: DataFrame, cols: Sequence[str], keep: Sequence[str],
                stats: dict[str, tuple[float, float]] | None = None, prefix: str = "z_") -> DataFrame:
    """z = (x - mean) / population deviation; 0 for a constant column.

    ``stats`` may come from another table (e.g. training rows only).
    """
    stats = stats or feature_stats(df, cols)
    out = []
    for c in cols:
        mean, sd = stats[c]
        if mean is None or not sd:
            out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(prefix + c))
        else:
            out.append(((F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)).alias(prefix + c))
    return df.select(*keep, *out)


def revenue_tertiles(features: DataFrame, numbered: DataFrame | None = None,
                     keys: Sequence[str] = ENTITY_KEYS, value: str = "total_revenue") -> DataFrame:
    """Label entities High / Mid / Low by revenue rank (ties by the keys).

    ``numbered`` is the entity table with a 1-based ``position`` in rank
    order (see :func:`salescope.operators.faults.number_rows`); without it a
    window ranks the entity table.
    """
    if numbered is None:
        w = Window.orderBy(F.col(value).desc(), *[F.col(k).asc() for k in keys])
        numbered = features.withColumn("position", F.row_number().over(w))
    total = numbered.count()
    return label_by_rank(numbered, total)


def label_by_rank(numbered: DataFrame, total: int) -> DataFrame:
    """High / Mid / Low from a 1-based ``position`` among ``total`` entities."""
    p3 = (F.col("position") - 1) * 3
    return numbered.withColumn(
        "segment_label",
        F.when(p3 < F.lit(total), F.lit(LABELS[0])).when(p3 < F.lit(2 * total), F.lit(LABELS[1]))
        .otherwise(F.lit(LABELS[2])),
    ).drop("position")


def rank_order(value: str = "total_revenue", keys: Sequence[str] = ENTITY_KEYS) -> list[Column]:
    """Revenue rank order: value descending, then the keys ascending."""
    return [F.col(value).desc(), *[F.col(k).asc() for k in keys]]


def label_order(label: Column) -> Column:
    return (F.when(label == LABELS[0], 1).when(label == LABELS[1], 2).when(label == LABELS[2], 3)).cast("int")


# --------------------------------------------------------------------------- silhouette

def silhouette_scores(points: DataFrame, anchors: DataFrame, zcols: Sequence[str], label_col: str,
                      keys: Sequence[str] = ENTITY_KEYS, block_rows: int | None = None) -> DataFrame:
    """Silhouette score ``s`` of each anchor against all points, for one grouping (see :func:`silhouettes`)."""
    scores = silhouettes(points, anchors, zcols, [label_col], keys, block_rows)
    return scores.select(*keys, F.col("label").alias(label_col), "s")


def silhouettes(points: DataFrame, anchors: DataFrame, zcols: Sequence[str], label_cols: Sequence[str],
                keys: Sequence[str] = ENTITY_KEYS, block_rows: int | None = None) -> DataFrame:
    """Silhouette score ``s`` of each anchor under each ``grouping``, one of the ``label_cols`` (plain Euclidean).

    a = mean distance to the other members of the anchor's label, b = the
    smallest mean distance to another label's members, s = (b - a) / max(a, b),
    and s = 0 for a label with one member or max(a, b) = 0.

    Anchors and points are dealt into blocks of about ``block_rows`` rows (by default an eighth of the points, from
    2,000 to 16,000).  Each pair of blocks meets in one task, which computes every distance once for all groupings
    and emits one row per anchor with a sum for each label, never one row per pair.
    """
    keys, zcols, own = list(keys), list(zcols), [f"_own{i}" for i in range(len(label_cols))]
    text = lambda i: F.col(label_cols[i]).cast("string")
    found = points.select(F.inline(F.array(*[F.struct(F.lit(i).alias("i"), text(i).alias("label")) for i in range(len(own))]))).where(
        "label is not null").groupBy("i", "label").count().orderBy("i", "label").collect()
    labels = [tuple(row) for row in found] or [(i, "", 1) for i in range(len(own))]
    total = points.count()
    block_rows = block_rows or min(max(total // 8, 2000), 16_000)
    a_blocks, p_blocks = (max(1, -(-n // block_rows)) for n in (anchors.count(), total))

    def dealt(df: DataFrame, block: str, n: int, other: str, m: int) -> DataFrame:
        rows = df.select(*keys, *zcols, *[text(i).alias(c) for i, c in enumerate(own)],
                         F.expr(f"cast(pmod(xxhash64({', '.join(f'`{k}`' for k in keys)}), {n}) as int)").alias(block))
        # Fresh column identities: the anchors may be derived from the points.
        return rows.toDF(*rows.columns).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    left = dealt(anchors, "_a", a_blocks, "_p", p_blocks).groupBy("_a", "_p")
    right = dealt(points, "_p", p_blocks, "_a", a_blocks).groupBy("_a", "_p")
    key_types = ", ".join(f"`{k}` {anchors.schema[k].dataType.simpleString()}" for k in keys)
    members = [(own[i], label) for i, label, _ in labels]
    sums = left.cogroup(right).applyInPandas(
        lambda a, p: _summed_distances(a, p, [*keys, *own], zcols, members),
        ", ".join([key_types, *[f"{c} string" for c in own], *[f"_d{j} double" for j in range(len(labels))]]))
    per = sums.groupBy(*keys, *own).agg(*[F.sum(f"_d{j}").alias(f"_d{j}") for j in range(len(labels))])
    scores = [F.struct(F.lit(name).alias("grouping"), F.col(own[i]).alias("label"), _score(
        F.col(own[i]), [(label, n, F.col(f"_d{j}")) for j, (at, label, n) in enumerate(labels) if at == i]).alias("s"))
        for i, name in enumerate(label_cols)]
    return per.select(*keys, F.inline(F.array(*scores)))


def _summed_distances(anchors: pd.DataFrame, points: pd.DataFrame, keep: list[str], zcols: list[str],
                      labels: list[tuple[str, str]]) -> pd.DataFrame:
    """For each anchor, the summed distance to the points of each label, given as (column, value).

    Distances are taken directly (no expanded squares), in tiles that fit a processor's cache."""
    own, at = (np.ascontiguousarray(df[zcols].to_numpy(dtype=float).T) for df in (anchors, points))
    members = np.stack([(points[column] == label).to_numpy(dtype=float) for column, label in labels], axis=1)
    dist = np.zeros((len(anchors), len(labels)))
    for top in range(0, len(anchors), 512):
        for low in range(0, len(points), 128):
            square = 0.0
            for a, p in zip(own[:, top:top + 512], at[:, low:low + 128]):
                apart = a[:, None] - p
                apart *= apart
                square += apart
            dist[top:top + 512] += np.sqrt(square) @ members[low:low + 128]
    return pd.concat([anchors[keep].reset_index(drop=True), pd.DataFrame(dist, columns=[f"_d{j}" for j in range(len(labels))])], axis=1)


def _score(own: Column, labels: Sequence[tuple[str, int, Column]]) -> Column:
    """The silhouette of an anchor labelled ``own`` from each label's value, number of points and summed distance."""
    own_n = F.coalesce(*[F.when(own == label, F.lit(n)) for label, n, _ in labels])
    own_d = F.coalesce(*[F.when(own == label, d) for label, _, d in labels])
    a, b = own_d / F.nullif(own_n - 1, F.lit(0)), F.array_min(F.array(*[F.when(own != label, d / n) for label, n, d in labels]))
    return F.when((own_n <= 1) | b.isNull() | (F.greatest(a, b) == 0), F.lit(0.0)).otherwise((b - a) / F.nullif(F.greatest(a, b), F.lit(0.0)))


def sample_anchors(entities: DataFrame, n: int = 2000, seed: int = 42,
                   keys: Sequence[str] = ENTITY_KEYS) -> DataFrame:
    """A seeded uniform sample of ``n`` entities, chosen by entity key."""
    u = draw(seed, "anchor", *[F.col(k) for k in keys])
    return entities.withColumn("_u", u).orderBy("_u", *keys).limit(n).drop("_u")


# --------------------------------------------------------------------------- k-means

def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def kmeans_best(points: DataFrame, zcols: Sequence[str], k: int = 3, n_init: int = 10, seed: int = 42,
                max_iter: int = 300):
    """Fit k-means ``n_init`` times with seeds seed..seed+n_init-1; keep the
    start with the lowest inertia.  Returns (model, training cost); without points the model is None."""
    from pyspark.ml.clustering import KMeans

    from concurrent.futures import ThreadPoolExecutor

    data = assemble(points, zcols).select("features").cache()
    if not data.count():
        return None, 0.0

    def fit(i: int):
        model = KMeans(k=k, seed=seed + i, maxIter=max_iter, tol=0.0, initMode="k-means||",
                       featuresCol="features").fit(data)
        return model.summary.trainingCost, i, model

    # The starts are independent jobs; run them concurrently on the cluster.
    with ThreadPoolExecutor(max_workers=n_init) as pool:
        fits = list(pool.map(fit, range(n_init)))
    data.unpersist()
    cost, _, model = min(fits, key=lambda t: (t[0], t[1]))
    return model, cost


def assign_clusters(points: DataFrame, zcols: Sequence[str], model, cluster: str = "cluster") -> DataFrame:
    """Nearest-centre cluster of every point, computed as a column expression
    from the k centres (no vector UDF)."""
    if model is None:
        return points.withColumn(cluster, F.lit(None).cast("int"))
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    dists = [sum((F.col(z) - F.lit(c[j])) ** 2 for j, z in enumerate(zcols)) for c in centers]
    best = F.array(*[F.struct(d.alias("d"), F.lit(i).alias("c")) for i, d in enumerate(dists)])
    return points.withColumn(cluster, F.array_min(best)["c"].cast("int"))


def inertia(assigned: DataFrame, zcols: Sequence[str], cluster: str = "cluster") -> float:
    """Sum of squared distances to each cluster's mean (exact, from the labels)."""
    return inertias(assigned, zcols, [cluster]).get(cluster, 0.0)


def inertias(assigned: DataFrame, zcols: Sequence[str], clusters: Sequence[str]) -> dict[str, float]:
    """The inertia of each column of cluster labels, all from one pass over the points."""
    labelled = assigned.select(*zcols, F.inline(F.array(*[F.struct(F.lit(c).alias("_by"), F.col(c).alias("_in")) for c in clusters])))
    per = labelled.groupBy("_by", "_in").agg(
        F.count(F.lit(1)).alias("n"), *[F.var_pop(z).alias(f"_v{i}") for i, z in enumerate(zcols)])
    total = F.sum(sum((F.col("n") * F.col(f"_v{i}") for i in range(len(zcols))), F.lit(0.0)))
    return {by: float(w or 0.0) for by, w in per.groupBy("_by").agg(total).collect()}


def name_clusters(assigned: DataFrame, value: str = "total_revenue", names: Sequence[str] = LABELS,
                  cluster: str = "cluster") -> DataFrame:
    """Name clusters by their members' mean ``value``, highest first."""
    means = assigned.groupBy(cluster).agg(F.avg(value).alias("m")).orderBy(F.col("m").desc(), cluster).collect()
    mapping = {r[cluster]: names[i] if i < len(names) else f"Segment-{i + 1}" for i, r in enumerate(means)}
    expr = None
    for c, name in mapping.items():
        expr = F.when(F.col(cluster) == c, F.lit(name)) if expr is None else expr.when(F.col(cluster) == c, F.lit(name))
    return assigned.withColumn("segment_label", expr if expr is not None else F.lit(None).cast("string"))


# --------------------------------------------------------------------------- PCA

def pca_components(points: DataFrame, zcols: Sequence[str], k: int = 2):
    """Top-k unit eigenvectors of the covariance (largest |loading| made
    positive) and the share of total variance of each.  MLlib computes the
    covariance distributedly; only the 7 x 7 decomposition is local.
    Without points all loadings are 0 and there are no shares."""
    from pyspark.ml.feature import PCA

    if points.isEmpty():
        return [[0.0] * len(zcols)] * k, []
    data = assemble(points, zcols).select("features")
    model = PCA(k=k, inputCol="features", outputCol="pcs").fit(data)
    pc = model.pc.toArray()
    comps = []
    for j in range(pc.shape[1]):
        v = pc[:, j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append([float(x) for x in v])
    explained = [float(x) for x in model.explainedVariance.toArray()]
    explained = [None if (x != x) else x for x in explained]
    return comps, explained


def project(points: DataFrame, zcols: Sequence[str], comps, keep: Sequence[str]) -> DataFrame:
    """pc_j = dot(z, component_j), as plain column arithmetic."""
    return points.select(*keep, *[
        sum((F.col(z) * F.lit(c[i]) for i, z in enumerate(zcols)), F.lit(0.0)).alias(f"pc{j + 1}")
        for j, c in enumerate(comps)
    ])
