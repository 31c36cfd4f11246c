"""Customer engagement segmentation with k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, greatest, lit, ln, log1p

from shoplore.operators.fitting import repartition_for_training
from shoplore.operators.scaling import standardize_features
from shoplore.rules import SEED
from shoplore.runtime import run_concurrently, materialize

_CLUSTER_FEATURES = ["recency_z", "frequency_z", "spend_z"]

# k-means only finds a local optimum, so try several initializations. Random initialization always picks `k` distinct
# points, which k-means|| does not guarantee on small datasets.
_INIT_MODES = ("k-means||", "k-means||", "random")


def segment_customers(
    features: DataFrame, *, num_segments: int = 5, seed: int = SEED
) -> DataFrame:
    """Cluster the complete rows of `customer_360` by recency, frequency and spend.

    Frequency and spend are log-transformed so that a few outliers do not take up most segments. Segments are numbered
    from 0 by ascending mean spend.
    """
    customers = features.select(
        "customer_id", "recency_days", "frequency", "total_monetary"
    ).dropna()
    feature_exprs = [
        col("recency_days"),
        ln("frequency"),
        log1p(greatest("total_monetary", lit(0.0))),
    ]
    scaled = standardize_features(
        customers, dict(zip(_CLUSTER_FEATURES, feature_exprs))
    )
    assembler = VectorAssembler(inputCols=_CLUSTER_FEATURES, outputCol="features")

    points = materialize(scaled.groupBy(_CLUSTER_FEATURES).count())
    point_count = points.count()
    if point_count < 2:
        return customers.withColumn("segment", lit(0))
    model = _fit_best_kmeans(
        assembler.transform(
            repartition_for_training(points, _CLUSTER_FEATURES, point_count)
        ),
        num_segments,
        seed,
    )

    clustered = model.transform(assembler.transform(scaled))
    clusters_by_spend = sorted(
        clustered.groupBy("prediction").avg("total_monetary").collect(),
        key=lambda row: (row[1], row[0]),
    )
    segment = (
        array_position(
            lit([cluster for cluster, _ in clusters_by_spend]), col("prediction")
        )
        - 1
    )
    return clustered.select(*customers.columns, segment.cast("int").alias("segment"))


def _fit_best_kmeans(points: DataFrame, k: int, seed: int) -> KMeansModel:
    estimators = [
        KMeans(
            k=k,
            weightCol="count",
            initMode=init_mode,
            seed=seed + i,
            maxIter=100,
            tol=1e-3,
        )
        for i, init_mode in enumerate(_INIT_MODES)
    ]
    models = run_concurrently(
        points.sparkSession, lambda estimator: estimator.fit(points), estimators
    )
    return min(models, key=lambda model: model.summary.trainingCost)
