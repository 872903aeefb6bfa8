"""Segmentation jobs over dealer-region entities of the curated ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.operators import changes
from salescope.operators import segmentation as S
from salescope.operators.ordering import number_rows
from salescope.operators.joins import join_measured
from salescope.plans.common import ledger_sales, write_tables
from salescope.session import run_dir

KEYS = list(S.ENTITY_KEYS)
Z = [f"z_{c}" for c in S.FEATURES]
SEED = 42
N_INIT = 10
FEATURE_COLUMNS = (
    "dealer", "region", "total_revenue", "total_units", "num_transactions", "avg_unit_price",
    "avg_discount", "fuel_type_diversity", "brand_diversity", "avg_order_value", "top_fuel_type",
    "entity_name",
)


class Entities:
    """The entity table of one job run, written once and reused by every step."""

    def __init__(self, spark: SparkSession, data_dir: str, job: str):
        self.spark = spark
        self.base = run_dir(spark, job)
        self.sales = ledger_sales(spark, data_dir)
        feats = S.entity_features(self.sales, KEYS)
        self.features = self._write("entity_features", feats)
        self._z = None
        self._tertiles = None

    def _write(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.base}/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @property
    def z(self) -> DataFrame:
        """z-scores of the seven clustering features (population deviation)."""
        if self._z is None:
            z = S.standardize(self.features, S.FEATURES, KEYS + ["total_revenue"])
            self._z = self._write("z", z)
        return self._z

    def tertiles(self) -> DataFrame:
        """Entities labelled High / Mid / Low by revenue rank."""
        if self._tertiles is None:
            numbered = number_rows(self.features, S.rank_order("total_revenue", KEYS), f"{self.base}/ranked")
            self.entity_count = numbered.count()
            self._tertiles = S.label_by_rank(numbered, self.entity_count)
        return self._tertiles

    def clusters(self, k: int = 3, n_init: int = N_INIT):
        model, _ = S.kmeans_best(self.z, Z, k, n_init, SEED)
        assigned = S.assign_clusters(self.z, Z, model)
        return self._write(f"clusters_k{k}", assigned), model


def dealer_region_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entity feature table: one row per dealer and region."""
    e = Entities(spark, data_dir, "dealer_region_features")
    return e.features.select(*FEATURE_COLUMNS, "short_tag")


def top_fuel_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel type with the most revenue per dealer and region."""
    return S.top_category(ledger_sales(spark, data_dir), KEYS, "fuel_type")


def standardized_entity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of the seven clustering features per entity."""
    e = Entities(spark, data_dir, "standardized_entity_features")
    return e.z.select(*KEYS, *Z)


def kmeans_entity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """k = 3 clusters of the entities (best of ten seeded starts) with inertia."""
    e = Entities(spark, data_dir, "kmeans_entity_segments")
    assigned, _ = e.clusters(3)
    w = S.inertia(assigned, Z)
    return assigned.select(*KEYS, "cluster", F.lit(w).alias("inertia"))


def _sweep(e: Entities, ks=range(2, 8)) -> DataFrame:
    from concurrent.futures import ThreadPoolExecutor

    points = e.z  # written once, before the concurrent fits read it
    # Each k is an independent set of small Spark jobs; submitting them from
    # several threads lets the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=len(ks)) as pool:
        models = list(pool.map(lambda k: S.kmeans_best(e.z, Z, k, N_INIT, SEED)[0], ks))
    names = {f"k{k}": k for k in ks}
    for name, model in zip(names, models):
        points = S.assign_clusters(points, Z, model, name)
    assigned = e._write("clusters", points)
    # One pass over the pairs of entities serves every k.
    scores = S.silhouettes(assigned, assigned, Z, list(names), KEYS).groupBy("grouping").agg(F.avg("s")).collect()
    inertias = S.inertias(assigned, Z, list(names))
    return e.spark.createDataFrame([(names[name], inertias[name], s) for name, s in scores], "k int, inertia double, silhouette double")


def elbow_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and silhouette of k-means for k = 2..7."""
    return _sweep(Entities(spark, data_dir, "elbow_sweep"))


def best_k_by_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k in 2..7 with the highest silhouette (smallest k on ties)."""
    sweep = _sweep(Entities(spark, data_dir, "best_k_by_silhouette"))
    return sweep.orderBy(F.col("silhouette").desc(), "k").limit(1).select(
        F.col("k").alias("best_k"), "silhouette", "inertia")


def _tertile_points(e: Entities) -> DataFrame:
    labels = e.tertiles().select(*KEYS, "segment_label")
    return e.z.join(labels, KEYS)


def silhouette_by_revenue_tertile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact silhouette of the revenue-tertile grouping, per label and overall."""
    e = Entities(spark, data_dir, "silhouette_by_revenue_tertile")
    pts = _tertile_points(e)
    scores = S.silhouette_scores(pts, pts, Z, "segment_label", KEYS)
    per = scores.groupBy(F.col("segment_label").alias("label")).agg(
        F.count(F.lit(1)).alias("entities"), F.avg("s").alias("silhouette"))
    overall = scores.agg(F.lit("All").alias("label"), F.count(F.lit(1)).alias("entities"),
                         F.avg("s").alias("silhouette"))
    return per.unionByName(overall)


def silhouette_sample_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the revenue tertiles from a seeded sample of 2,000 anchors."""
    e = Entities(spark, data_dir, "silhouette_sample_estimate")
    pts = _tertile_points(e)
    anchors = S.sample_anchors(pts, 2000, SEED, KEYS)
    scores = S.silhouette_scores(pts, anchors, Z, "segment_label", KEYS)
    return scores.agg(F.count(F.lit(1)).alias("anchors"), F.avg("s").alias("silhouette"))


def entity_pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity on the first two principal components of its z-scores."""
    e = Entities(spark, data_dir, "entity_pca_projection")
    comps, _ = S.pca_components(e.z, Z, 2)
    return S.project(e.z, Z, comps, KEYS)


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of total variance carried by the first two components."""
    e = Entities(spark, data_dir, "pca_explained_variance")
    _, explained = S.pca_components(e.z, Z, 2)
    rows, cum = [], 0.0
    for i, x in enumerate(explained):
        cum = None if (x is None or cum is None) else cum + x
        rows.append((i + 1, x, cum))
    return spark.createDataFrame(rows, "component int, explained double, cumulative double")


def _segment_profile(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("segment_label").agg(
        F.count(F.lit(1)).alias("entities"), *[F.avg(c).alias(c) for c in S.FEATURES]
    ).select("segment_label", S.label_order(F.col("segment_label")).alias("label_order"), "entities",
             *S.FEATURES)


def segment_dealer_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole segmentation job; writes feature, profile and segmented tables."""
    e = Entities(spark, data_dir, "segment_dealer_regions")
    assigned, _ = e.clusters(3)
    named = S.name_clusters(assigned.select(*KEYS, "cluster", "total_revenue"))
    comps, _ = S.pca_components(e.z, Z, 2)
    pcs = S.project(e.z, Z, comps, KEYS)
    seg = e.features.join(named.select(*KEYS, F.col("cluster").alias("segment"), "segment_label"), KEYS) \
        .join(pcs, KEYS).select(*FEATURE_COLUMNS, "segment", "segment_label", "pc1", "pc2")
    out = write_tables(spark, "segment_dealer_regions", {
        "segmented_entities": seg,
    })
    profile = _segment_profile(out["segmented_entities"])
    write_tables(spark, "segment_dealer_regions", {"segment_profile": profile})
    return out["segmented_entities"]


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities and mean revenue per named k-means segment."""
    seg = segment_dealer_regions(spark, data_dir)
    return seg.groupBy("segment_label").agg(F.count(F.lit(1)).alias("entities"),
                                            F.avg("total_revenue").alias("mean_total_revenue"))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unscaled features per revenue tertile, written as the profile table."""
    e = Entities(spark, data_dir, "segment_profile")
    prof = _segment_profile(e.tertiles())
    return write_tables(spark, "segment_profile", {"segment_profile": prof})["segment_profile"]


def _tagged(e: Entities) -> DataFrame:
    labels = e.tertiles().select(*KEYS, "segment_label")
    return join_measured(e.sales, labels, KEYS, "inner", e.entity_count)


def tag_sales_with_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale with its dealer-region revenue tertile."""
    e = Entities(spark, data_dir, "tag_sales_with_segment")
    return _tagged(e).select("sale_id", "dealer", "region", "fuel_type", "revenue", "segment_label")


def _crosstab(e: Entities) -> DataFrame:
    # Sales are summed per entity and fuel type before they meet their segment.
    cells = e._write("fuel_revenue", e.sales.groupBy(*KEYS, "fuel_type").agg(F.sum("revenue").alias("revenue")))
    tagged = join_measured(cells, e.tertiles().select(*KEYS, "segment_label"), KEYS, "inner", e.entity_count)
    fuels = [r[0] for r in cells.select("fuel_type").distinct().orderBy("fuel_type").collect()
             if r[0] is not None]
    labels = [r[0] for r in e.tertiles().select("segment_label").distinct().collect()]
    wide = tagged.groupBy("segment_label").pivot("fuel_type", fuels).agg(F.sum("revenue"))
    long = wide.select("segment_label", F.inline(F.array(*[
        F.struct(F.lit(f).alias("fuel_type"), F.coalesce(F.col(f"`{f}`"), F.lit(0)).cast("bigint").alias("revenue"))
        for f in fuels
    ]))) if fuels else wide.select("segment_label", F.lit(None).cast("string").alias("fuel_type"),
                                   F.lit(0).cast("bigint").alias("revenue")).limit(0)
    return long.filter(F.col("segment_label").isin(labels))


def segment_fuel_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by revenue tertile and fuel type, every combination, zeros kept."""
    return _crosstab(Entities(spark, data_dir, "segment_fuel_crosstab"))


def segment_fuel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fuel type's percentage of its tertile's revenue."""
    ct = _crosstab(Entities(spark, data_dir, "segment_fuel_share"))
    total = F.sum("revenue").over(Window.partitionBy("segment_label"))
    return ct.select("segment_label", "fuel_type",
                     F.when(total != 0, F.col("revenue") * F.lit(100.0) / total).alias("share_pct"))


def discount_vs_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average discount against total revenue per entity, with its tertile."""
    e = Entities(spark, data_dir, "discount_vs_revenue")
    return e.tertiles().select(*KEYS, "avg_discount", "total_revenue", "segment_label")


def segment_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and sales of each revenue tertile."""
    e = Entities(spark, data_dir, "segment_monthly_revenue")
    return _tagged(e).groupBy("segment_label", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("revenue").cast("bigint").alias("revenue"), F.count(F.lit(1)).alias("transactions"))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How dealer-regions move between revenue tertiles from one year to the next."""
    yearly = ledger_sales(spark, data_dir, "sale_date", *KEYS, "revenue").groupBy(*KEYS, F.year("sale_date").alias("year")).agg(
        F.sum("revenue").alias("revenue"))
    ranked = number_rows(yearly, [F.col("year"), *S.rank_order("revenue", KEYS)], f"{run_dir(spark, 'segment_migration')}/ranked")
    return changes.segment_moves(ranked, KEYS)


def discount_effect_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted slope of revenue on average discount within each revenue tertile."""
    x, y = F.col("avg_discount"), F.col("total_revenue").cast("double")
    varied = lambda c: F.min(c) != F.max(c)
    return discount_vs_revenue(spark, data_dir).groupBy("segment_label").agg(
        F.count(F.lit(1)).alias("entities"), F.when(varied(x), F.regr_slope(y, x)).alias("slope"),
        F.when(varied(x), F.regr_intercept(y, x)).alias("intercept"), F.when(varied(x) & varied(y), F.regr_r2(y, x)).alias("r2"))
