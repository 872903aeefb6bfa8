import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salescope.operators import segmentation as S

Z = ["z1", "z2"]


def planted(spark, seed=3, per=40):
    # made-up entities around three planted centres
    rng = np.random.default_rng(seed)
    centers = np.array([[0.0, 0.0], [10.0, 0.0], [0.0, 10.0]])
    rows = []
    for c, ctr in enumerate(centers):
        for i in range(per):
            x = ctr + rng.normal(0, 0.5, 2)
            rows.append((f"d{c}_{i:03d}", "North", float(x[0]), float(x[1]), c))
    return spark.createDataFrame(pd.DataFrame(rows, columns=["dealer", "region", "z1", "z2", "truth"]))


def brute_silhouette(x, labels):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(2))
    out = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == lab].mean() for lab in set(labels) if lab != labels[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return np.array(out)


def test_kmeans_recovers_planted_clusters(spark):
    pts = planted(spark)
    model, cost = S.kmeans_best(pts, Z, k=3, n_init=3, seed=42)
    assigned = S.assign_clusters(pts, Z, model).toPandas()
    pairs = pd.crosstab(assigned.truth, assigned.cluster)
    assert (pairs.gt(0).sum(axis=1) == 1).all() and (pairs.gt(0).sum(axis=0) == 1).all()
    assert S.inertia(S.assign_clusters(pts, Z, model), Z) == pytest.approx(cost, rel=1e-6)


def test_silhouette_matches_brute_force(spark, tmp_path):
    pts = planted(spark, per=15).withColumn("label", F.col("truth").cast("string"))
    # a singleton label scores 0
    pts = pts.union(spark.createDataFrame([("lonely", "East", 5.0, 5.0, 9, "9")], pts.schema))
    got = S.silhouette_scores(pts, pts, Z, "label", block_rows=7).toPandas()
    pdf = pts.toPandas()
    want = brute_silhouette(pdf[Z].to_numpy(), pdf["label"].to_numpy())
    m = pdf.assign(want=want).merge(got, on=["dealer", "region"])
    assert len(m) == len(pdf)
    assert np.allclose(m["s"], m["want"], rtol=1e-9, atol=1e-12)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 3)) @ np.array([[3, 1, 0], [0, 1, 0], [0, 0, 0.2]])
    x = x - x.mean(0)
    df = spark.createDataFrame(pd.DataFrame(x, columns=["a", "b", "c"]).assign(dealer="d", region="r"))
    comps, explained = S.pca_components(df, ["a", "b", "c"], 2)
    w, v = np.linalg.eigh(np.cov(x.T))
    order = np.argsort(w)[::-1]
    for j in range(2):
        ref = v[:, order[j]]
        ref = ref if ref[np.argmax(np.abs(ref))] > 0 else -ref
        assert np.allclose(comps[j], ref, atol=1e-8)
        assert explained[j] == pytest.approx(w[order[j]] / w.sum(), rel=1e-8)


def test_standardize_constant_column_is_zero(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    out = S.standardize(df, ["a", "b"], []).collect()
    assert [tuple(r) for r in out] == [(-1.0, 0.0), (1.0, 0.0)]


def test_tertiles_and_entity_features(spark):
    # made-up sales of three dealers in one region
    sales = spark.createDataFrame([
        ("1", "A", "North", "Petrol", "X", 1, 100, 0, 100),
        ("2", "A", "North", "Diesel", "Y", 1, 300, 10, 270),
        ("3", "B", "North", "Petrol", "X", 2, 100, 0, 200),
        ("4", "C", "North", "CNG", "X", 1, 50, 0, 50),
    ], "sale_id string, dealer string, region string, fuel_type string, brand string, units_sold long, "
       "unit_price long, discount_pct long, revenue long")
    f = S.entity_features(sales).orderBy("dealer").collect()
    a = f[0]
    assert (a.total_revenue, a.num_transactions, a.fuel_type_diversity, a.brand_diversity, a.top_fuel_type) == \
        (370, 2, 2, 2, "Diesel")
    assert a.avg_unit_price == 200.0 and a.short_tag == "A-N" and a.entity_name == "A - North"
    labels = {r.dealer: r.segment_label for r in S.revenue_tertiles(S.entity_features(sales)).collect()}
    assert labels == {"A": "High-Value", "B": "Mid-Value", "C": "Low-Value"}


def test_a_pair_of_blocks_gives_one_row_per_anchor():
    anchors = pd.DataFrame({"dealer": ["a", "b", "c"], "_own0": ["x", "y", "x"], "_own1": ["p", "p", "q"], "z": [0.0, 3.0, 4.0]})
    got = S._summed_distances(anchors, anchors, ["dealer"], ["z"], [("_own0", "x"), ("_own0", "y"), ("_own1", "p"), ("_own1", "q")])
    assert got.to_numpy().tolist() == [["a", 4.0, 3.0, 3.0, 4.0], ["b", 4.0, 0.0, 3.0, 1.0], ["c", 4.0, 1.0, 5.0, 0.0]]
