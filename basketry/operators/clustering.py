"""Customer clustering on standardized RFM measures with MLlib k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from basketry.session import checkpoint_root

RFM_MEASURES = ("recency", "frequency", "monetary")

# Names the serving side gives to cluster numbers; any other number is a VIP.
CLUSTER_LABELS = {0: "New Customer", 1: "Hibernating", 2: "Need to focus", 3: "Potential loyalists"}
DEFAULT_CLUSTER_LABEL = "VIP"


def standardize(rfm: DataFrame, measures: Sequence[str] = RFM_MEASURES, suffix: str = "_z") -> DataFrame:
    """z-scores with the sample standard deviation; a constant column gives 0.
    Means and deviations are one aggregate, read as one scalar subquery."""
    stats = rfm.agg(F.struct(*[F.struct(F.avg(F.col(m).cast("double")).alias("mean"),
                                        F.stddev_samp(F.col(m).cast("double")).alias("sd")).alias(m)
                               for m in measures]))
    # Attached once as a column, so every reference shares one subquery.
    with_stats = rfm.withColumn("_stats", stats.scalar())
    cols = {}
    for m in measures:
        s = F.col("_stats").getField(m)
        sd = s.getField("sd")
        cols[f"{m}{suffix}"] = F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise(
            (F.col(m).cast("double") - s.getField("mean")) / sd)
    return with_stats.select("customer_id", *[c.alias(name) for name, c in cols.items()])


def _renumber(centres: list, order_by: int) -> dict[int, int]:
    """Cluster numbers sorted by one coordinate of their centre (k entries)."""
    ranked = sorted(range(len(centres)), key=lambda i: (float(centres[i][order_by]), i))
    return {old: new for new, old in enumerate(ranked)}


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def _laid_out(rows: DataFrame, measures: Sequence[str], partition_rows: int = 1_000_000) -> DataFrame:
    """The rows in a layout that depends on them alone: k-means draws its first centres by
    partition and row, so the same rows then give the same clusters on any
    cluster. There are 32 partitions, and more for over 32 x ``partition_rows`` rows."""
    checkpoint_root(rows.sparkSession)
    ids = [c for c in rows.columns if c not in measures] or list(measures)
    stored = rows.checkpoint()
    return stored.repartition(max(32, -(-stored.count() // partition_rows)), *ids).sortWithinPartitions(*ids)


def kmeans_clusters(features: DataFrame, columns: Sequence[str], k: int = 5, seed: int = 42,
                    max_iter: int = 20, order_by: str | None = None,
                    model_path: str | None = None) -> tuple[DataFrame, KMeansModel]:
    """Fit k-means on ``columns`` and assign each row its cluster.

    Clusters are renumbered by ascending ``order_by`` coordinate of their
    centre (the last column by default) and each row carries its centre. The
    k centres are the only data that pass through the driver.
    """
    assembled = VectorAssembler(inputCols=list(columns), outputCol="_features").transform(_laid_out(features, columns))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features",
                   predictionCol="_cluster").fit(assembled)
    if model_path:
        model.write().overwrite().save(model_path)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    pos = list(columns).index(order_by) if order_by else len(columns) - 1
    renumber = _renumber(centres, pos)
    by_new = {renumber[old]: centres[old] for old in range(len(centres))}
    assigned = model.transform(assembled).withColumn(
        "cluster", _literal_map(renumber)[F.col("_cluster")].cast("int"))
    centre_cols = {f"centre_{c}": _literal_map({n: v[i] for n, v in by_new.items()})[F.col("cluster")]
                   for i, c in enumerate(columns)}
    out = assigned.withColumns(centre_cols).drop("_features", "_cluster")
    return out, model


def fit_rfm_clusters(rfm: DataFrame, k: int = 5, seed: int = 42, max_iter: int = 20,
                     measures: Sequence[str] = RFM_MEASURES,
                     model_path: str | None = None) -> tuple[DataFrame, PipelineModel]:
    """Scaler and k-means fitted as one pipeline on the raw measures; clusters are
    renumbered by ascending monetary centre. Returns rows with ``cluster``."""
    data = _laid_out(rfm.filter(F.col("customer_id").isNotNull()), measures)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(measures), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="_cluster"),
    ])
    model = pipeline.fit(data)
    if model_path:
        model.write().overwrite().save(model_path)
    centres = [list(map(float, c)) for c in model.stages[-1].clusterCenters()]
    renumber = _renumber(centres, list(measures).index("monetary") if "monetary" in measures else len(measures) - 1)
    out = model.transform(data).withColumn(
        "cluster", _literal_map(renumber)[F.col("_cluster")].cast("int"))
    return out.drop("_raw", "_features", "_cluster"), model


def silhouette_sweep(features: DataFrame, columns: Sequence[str], ks: Sequence[int] = range(2, 9),
                     seed: int = 42, max_iter: int = 20) -> DataFrame:
    """Mean squared-Euclidean silhouette of a k-means fit for each k.

    The assembled features are persisted once for the repeated fits; each
    silhouette is a distributed aggregate against the k cluster summaries.
    """
    spark = features.sparkSession
    assembled = VectorAssembler(inputCols=list(columns), outputCol="_features").transform(_laid_out(features, columns)) \
        .select("_features").persist(StorageLevel.MEMORY_AND_DISK)
    evaluator = ClusteringEvaluator(featuresCol="_features", predictionCol="_cluster",
                                    metricName="silhouette", distanceMeasure="squaredEuclidean")
    rows = []
    try:
        for k in ks:
            model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features",
                           predictionCol="_cluster").fit(assembled)
            rows.append((int(k), float(evaluator.evaluate(model.transform(assembled)))))
    finally:
        assembled.unpersist()
    return spark.createDataFrame(rows, "k int, silhouette double")


def label_clusters(clusters: DataFrame, cluster: str = "cluster",
                   labels: dict[int, str] | None = None, default: str = DEFAULT_CLUSTER_LABEL) -> DataFrame:
    """Name cluster numbers; any number without a name (or NULL) gets ``default``."""
    mapping = _literal_map(labels or CLUSTER_LABELS)
    return clusters.withColumn("label_kmeans",
                               F.coalesce(F.try_element_at(mapping, F.col(cluster)), F.lit(default)))


def cluster_sizes(labelled: DataFrame, label: str = "label_kmeans") -> DataFrame:
    """Customers per label, largest first, ties by label."""
    return labelled.groupBy(label).agg(F.count("*").alias("count")) \
        .orderBy(F.col("count").desc(), F.col(label).asc())
