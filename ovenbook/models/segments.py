"""Order segmentation using k-means clustering on order size and time of day."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenbook.concurrency import run_concurrently
from ovenbook.operators.lines import filter_sold_lines, with_second_of_day
from ovenbook.sources.literals import create_literal_df
from ovenbook.sources.parquet import overwrite_dataset
from ovenbook.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    materialize_with_metrics,
    scratch_path,
)
from ovenbook.sources.tables import read_table

_KMEANS_RESTARTS = 4

Point = list[float]


@dataclass(frozen=True)
class Segmentation:
    """Orders labeled with their ``segment``, plus each segment's ``size`` and standardized ``centre``."""

    orders: DataFrame
    segments: DataFrame


def segment_orders(sales: DataFrame, count: int = 5, seed: int = 0) -> Segmentation:
    """Cluster orders on standardized log line count, log units and time of day. Segment 1 is the largest."""
    features = [F.log("line_count"), F.log("units"), F.col("second_of_day")]
    order_stats = (
        with_second_of_day(filter_sold_lines(sales, "order_id"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.min("second_of_day").alias("second_of_day"),
        )
    )
    orders, metrics = materialize_with_metrics(
        order_stats,
        means=F.array(*(F.avg(feature) for feature in features)),
        spreads=F.array(*(F.stddev_pop(feature) for feature in features)),
    )
    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(features, metrics["means"], metrics["spreads"])
    ]
    centroids = _fit_centroids(
        orders.select(F.array(*scaled_features).alias("point")), count, seed
    )

    clustered = orders.withColumn(
        "cluster", _nearest_centroid(scaled_features, centroids)
    )
    sizes = dict(clustered.groupBy("cluster").count().collect())
    ranked_clusters = sorted(
        range(len(centroids)),
        key=lambda cluster: (-sizes.get(cluster, 0), centroids[cluster]),
    )
    segments = [
        (rank, centroids[cluster], sizes.get(cluster, 0))
        for rank, cluster in enumerate(ranked_clusters, 1)
    ]
    segment = F.array_position(
        F.lit(ranked_clusters).cast("array<int>"), F.col("cluster")
    ).cast("int")
    return Segmentation(
        clustered.select(*orders.columns, segment.alias("segment")),
        create_literal_df(
            sales.sparkSession,
            segments,
            "segment int, centre array<double>, size bigint",
        ),
    )


def _fit_centroids(points: DataFrame, count: int, seed: int) -> list[Point]:
    """Return the best centroids of several k-means runs, using weighted distinct points to avoid rescanning orders."""
    weighted_points = (
        points.groupBy("point")
        .agg(F.count("*").alias("weight"))
        .sortWithinPartitions("point")
    )
    points, metrics = checkpoint_with_metrics(
        weighted_points, count=F.count("*"), mean_weight=F.avg("weight")
    )
    if metrics["count"] <= count:
        return [row.point for row in points.collect()]
    # Centroid initialization ignores weights, so split high-weight points into several lower-weight copies.
    num_copies = F.ceil(F.col("weight") / metrics["mean_weight"]).cast("int")
    split_weights = F.explode(
        F.array_repeat(F.col("weight") / F.col("copies"), F.col("copies"))
    ).alias("weight")
    features = array_to_vector(F.col("point")).alias("features")
    vectors = checkpoint(
        points.withColumn("copies", num_copies).select(features, split_weights)
    )
    estimators = [
        KMeans(k=count, seed=seed + i, weightCol="weight", maxIter=100, tol=1e-3)
        for i in range(_KMEANS_RESTARTS)
    ]
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, vectors) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_centroid(point: list[Column], centroids: list[Point]) -> Column:
    """Return the zero-based index of the centroid nearest to ``point``."""
    distances = F.array(
        *(
            sum((x - c) * (x - c) for x, c in zip(point, centroid))
            for centroid in centroids
        )
    )
    distances = distances.cast("array<double>")
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


def run_order_segments(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Cluster orders into five segments and save each segment's centroid and size."""
    segmentation = segment_orders(read_table(spark, data_dir, "pizza_sales"), seed=seed)
    overwrite_dataset(segmentation.segments, output or scratch_path(spark, "segments"))
    return segmentation.orders
