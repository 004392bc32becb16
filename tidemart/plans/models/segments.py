"""Customer segmentation by recency, frequency and monetary value (RFM)."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.clock import DAY
from tidemart.functions.numbers import amount, sum_money
from tidemart.session import materialize
from tidemart.sinks.table import save_table
from tidemart.sources.changes import get_inserted_rows
from tidemart.sources.topics import CHANGE_TOPIC, read_messages

BUYERS_PER_PARTITION = 100_000

_FEATURES = ("recency_days", "log1p(order_ct)", "log1p(order_amount)")


def build_buyer_profiles(messages: DataFrame) -> DataFrame:
    """Compute each buyer's order count, total spend and recency in whole days relative to the shop's latest order."""
    orders = get_inserted_rows(messages, "order_info", "user_id", "total_amount")
    total_spend = sum_money(F.greatest(amount("total_amount"), F.lit(0)))
    buyers = orders.groupBy("user_id").agg(
        F.max("ts").alias("ts"),
        F.count("*").alias("order_ct"),
        total_spend.alias("order_amount"),
    )
    buyers = materialize(buyers)
    recency = F.floor(
        (buyers.agg(F.max("ts")).scalar() - F.col("ts").cast("double")) / DAY
    ).alias("recency_days")
    return buyers.filter("user_id IS NOT NULL").select(
        "user_id", recency, "order_ct", "order_amount"
    )


def _with_scaled_features(buyers: DataFrame) -> DataFrame:
    feature_stats = buyers.selectExpr(
        *[f"struct(avg({feature}), stddev_pop({feature}))" for feature in _FEATURES]
    ).first()
    scaled = [
        (
            F.coalesce((F.expr(feature) - mean) / stddev, F.lit(0.0))
            if stddev
            else F.lit(0.0)
        )
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats)
    ]
    return buyers.withColumn("scaled", F.array(*scaled))


def _with_segments(buyers: DataFrame, count: int) -> DataFrame:
    """Assign k-means segments, numbered by ascending spend to keep segment IDs comparable across runs."""
    num_partitions = math.ceil(buyers.count() / BUYERS_PER_PARTITION)
    if not num_partitions:
        return buyers.withColumn("segment", F.lit(0))
    # Initial centroids are sampled per partition. Fixed partitioning and order give the same segments on any cluster.
    points = buyers.repartition(num_partitions, "user_id").sortWithinPartitions(
        "user_id"
    )
    model = KMeans(k=count, seed=1, tol=0.01).fit(
        points.select(array_to_vector("scaled").alias("features"))
    )
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda centroid: centroid[-1],
    )
    distances = F.array(*[_squared_distance(centroid) for centroid in centroids])
    return buyers.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _squared_distance(centroid: list[float]) -> Column:
    return sum(
        (F.col("scaled")[index] - coordinate) ** 2
        for index, coordinate in enumerate(centroid)
    )


def customer_segments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Assign each buyer to one of `count` segments and save the centroids to `segment_centres`."""
    profiles = build_buyer_profiles(read_messages(spark, input_dir, CHANGE_TOPIC))
    buyers = _with_segments(materialize(_with_scaled_features(profiles)), count)
    centroids = buyers.groupBy("segment").agg(
        F.count("*").alias("buyer_ct"),
        *[
            F.avg(name).cast("double").alias(name)
            for name in profiles.drop("user_id").columns
        ],
        F.array(
            *[F.avg(F.col("scaled")[index]) for index in range(len(_FEATURES))]
        ).alias("scaled_centre"),
    )
    save_table(centroids, output_dir, "segment_centres")
    return buyers.select(*profiles.columns, "segment")
