"""Customer segmentation using k-means on recency, frequency and monetary (RFM) metrics."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    count,
    expr,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from smeltery.models.fitting import fit
from smeltery.plans.cleansing import silver_sales
from smeltery.reports.customers import compute_rfm_metrics
from smeltery.sources.dataset import SNAPSHOT_DATE
from smeltery.sources.scratch import materialize_with_metrics

MEASURES = ["recency_days", "order_count", "sales_amount"]
NUM_SEGMENTS = 5


def assign_segments(
    rfm_df: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``segment`` column. No segment is empty, given enough distinct points.

    Features are log-transformed and standardized so that neither sales amounts nor a few outliers
    dominate the clustering.
    """
    log_features = {name: log1p(greatest(name, lit(0))) for name in MEASURES}
    moments = {
        name: struct(avg(feature), stddev_pop(feature))
        for name, feature in log_features.items()
    }
    rfm_df, metrics = materialize_with_metrics(rfm_df, buyers=count("*"), **moments)
    if not metrics["buyers"]:
        return rfm_df.withColumn("segment", lit(0))

    scaled_features = {}
    for name, feature in log_features.items():
        mean, stddev = metrics[name]
        scaled_features[f"scaled_{name}"] = (
            (feature - mean) / stddev if stddev else lit(0.0)
        )
    points = rfm_df.withColumns(scaled_features)
    kmeans = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005)
    model = fit(
        kmeans,
        points.select(array_to_vector(array(*scaled_features)).alias("features")),
    )
    clusters = zip(model.clusterCenters(), model.summary.clusterSizes)
    centroids = [centroid.tolist() for centroid, size in clusters if size]
    centroids = _reseed_empty_clusters(
        points, list(scaled_features), centroids, num_segments
    )
    return points.select(
        *rfm_df.columns,
        _find_nearest_centroid(list(scaled_features), centroids)["segment"].alias(
            "segment"
        ),
    )


def _find_nearest_centroid(
    feature_cols: list[str], centroids: list[list[float]]
) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``segment``)."""
    candidates = []
    for segment, centroid in enumerate(centroids):
        distance = " + ".join(
            f"pow({name} - ({coord!r}D), 2)"
            for name, coord in zip(feature_cols, centroid)
        )
        candidates.append(f"struct({distance} AS distance, {segment} AS segment)")
    return expr(f"array_min(array({', '.join(candidates)}))")


def _reseed_empty_clusters(
    points: DataFrame,
    feature_cols: list[str],
    centroids: list[list[float]],
    num_segments: int,
) -> list[list[float]]:
    """Reseed clusters that k-means left empty, using the points farthest from any centroid."""
    while len(centroids) < num_segments:
        distance = _find_nearest_centroid(feature_cols, centroids)["distance"]
        farthest = (
            points.filter(distance > 0)
            .orderBy(distance.desc(), *feature_cols)
            .select(feature_cols)
            .first()
        )
        if farthest is None:
            break
        centroids = [*centroids, list(farthest)]
        used_segments = (
            points.select(_find_nearest_centroid(feature_cols, centroids)["segment"])
            .distinct()
            .collect()
        )
        centroids = [centroids[segment] for (segment,) in sorted(used_segments)]
    return centroids


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    as_of_date: date = SNAPSHOT_DATE,
    num_segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Cluster a dataset's buyers by recency, frequency and monetary value."""
    return assign_segments(
        compute_rfm_metrics(silver_sales(spark, data_dir), as_of_date), num_segments
    )
