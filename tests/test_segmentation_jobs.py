"""The segmentation jobs keep their laws on the smallest tables, and give empty tables for an empty ledger."""

import numpy as np
import pytest

from salescope.operators.segmentation import FEATURES
from salescope.plans import segmentation
from salescope.sources.tables import SCHEMAS
from tests.test_segmentation import brute_silhouette

KEYS = ["dealer", "region"]
Z = [f"z_{c}" for c in FEATURES]


def test_each_entity_is_in_the_cluster_with_the_nearest_mean(spark, sf001):
    points = segmentation.standardized_entity_features(spark, sf001).toPandas()
    got = points.merge(segmentation.kmeans_entity_segments(spark, sf001).toPandas(), on=KEYS)
    assert len(got) == len(points) and set(got.cluster) == {0, 1, 2}
    means = got.groupby("cluster")[Z].mean().to_numpy()
    apart = ((got[Z].to_numpy()[:, None, :] - means[None]) ** 2).sum(2)
    assert (apart.argmin(1) == got.cluster).all()
    assert np.allclose(got.inertia, apart.min(1).sum(), rtol=1e-9)


def test_segments_are_named_by_mean_revenue_and_counted(spark, sf001):
    got = segmentation.segment_dealer_regions(spark, sf001).toPandas()
    by_label = got.groupby("segment_label").total_revenue.agg(["mean", "size"])
    assert list(by_label.sort_values("mean", ascending=False).index) == ["High-Value", "Mid-Value", "Low-Value"]
    assert (got.groupby("segment").segment_label.nunique() == 1).all()
    counts = segmentation.segment_counts(spark, sf001).toPandas().set_index("segment_label")
    assert counts.entities.to_dict() == by_label["size"].to_dict()
    assert np.allclose(counts.mean_total_revenue.sort_index(), by_label["mean"].sort_index())
    assert np.allclose(got[["pc1", "pc2"]].mean(), 0, atol=1e-9) and got.pc1.var() >= got.pc2.var()


def test_best_k_has_the_highest_silhouette_of_the_sweep(spark, sf001):
    sweep = segmentation.elbow_sweep(spark, sf001).toPandas().set_index("k")
    assert sorted(sweep.index) == list(range(2, 8))
    best = segmentation.best_k_by_silhouette(spark, sf001).first()
    top = sweep.silhouette.idxmax()
    assert (best.best_k, best.silhouette, best.inertia) == pytest.approx((top, sweep.silhouette[top], sweep.inertia[top]))
    points = segmentation.standardized_entity_features(spark, sf001).toPandas()
    three = points.merge(segmentation.kmeans_entity_segments(spark, sf001).toPandas(), on=KEYS)
    assert sweep.inertia[3] == pytest.approx(three.inertia[0])
    assert sweep.silhouette[3] == pytest.approx(brute_silhouette(three[Z].to_numpy(), three.cluster.to_numpy()).mean())


@pytest.mark.parametrize("job", [
    segmentation.kmeans_entity_segments, segmentation.elbow_sweep, segmentation.best_k_by_silhouette, segmentation.entity_pca_projection,
    segmentation.pca_explained_variance, segmentation.segment_dealer_regions, segmentation.segment_counts
    ])
def test_an_empty_ledger_gives_an_empty_table(spark, tmp_path, job):
    spark.createDataFrame([], SCHEMAS["sale_ledger"]).write.parquet(str(tmp_path / "sale_ledger.parquet"))
    assert job(spark, str(tmp_path)).count() == 0
