"""Product recommendations based on clusters of co-viewed products."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.clock import midnight_epoch
from tidemart.operators.joins import having, lacking, join_dimension
from tidemart.operators.keyed import (
    get_latest_by_key,
    union_by_name,
    sum_by,
    get_top_n_by_key,
)
from tidemart.operators.ordered import with_global_row_number
from tidemart.plans.models.evaluation import DEFAULT_CUTOFF, publish_model
from tidemart.session import materialize, new_scratch_path, materialize_as_parquet
from tidemart.sinks.table import save_table
from tidemart.sources.logs import extract_product_views
from tidemart.sources.topics import LOG_TOPIC, read_messages

NUM_RECOMMENDATIONS = 10
CLUSTERING_ITERATIONS = 3
# Pseudo-count added to each cluster's views, so that small clusters do not produce inflated scores.
PRIOR_VIEWS = 30
# Kept small so that popularity mainly ranks products with no cluster score.
POPULARITY_WEIGHT = 0.01

_USER_SKU_KEY = ("user_id", "sku_id")


def cluster_skus(views: DataFrame, popularity: DataFrame) -> DataFrame:
    """Assign each SKU a `cluster` by modularity-based label propagation on the user-SKU view graph.

    Each user starts in the cluster of their most popular SKU. SKUs and users then alternately move to the cluster where
    their views most exceed the expected count (Barber, "Modularity and Community Detection in Bipartite Networks").
    """
    view_count = float(max(views.count(), 1))

    def propagate_labels(
        labels: DataFrame, source_key: str, target_key: str
    ) -> DataFrame:
        edge_counts = (
            join_dimension(views, labels, source_key, "inner")
            .groupBy(target_key, "cluster")
            .count()
        )
        cluster_volumes, degrees = (
            edge_counts.groupBy(key).agg(F.sum("count").alias(f"{key}_views"))
            for key in ("cluster", target_key)
        )
        edge_counts = join_dimension(
            join_dimension(edge_counts, cluster_volumes, "cluster", "inner"),
            degrees,
            target_key,
            "inner",
        )
        modularity_gain = F.col("count") - F.col("cluster_views") / view_count * F.col(
            f"{target_key}_views"
        )
        return materialize_as_parquet(
            get_latest_by_key(
                edge_counts, [target_key], modularity_gain, -F.col("cluster")
            ).select(target_key, "cluster")
        )

    user_clusters = (
        join_dimension(views, popularity, "sku_id", "inner")
        .groupBy("user_id")
        .agg(F.min("position").alias("cluster"))
    )
    sku_clusters = propagate_labels(user_clusters, "user_id", "sku_id")
    for _ in range(CLUSTERING_ITERATIONS - 1):
        sku_clusters = propagate_labels(
            propagate_labels(sku_clusters, "sku_id", "user_id"), "user_id", "sku_id"
        )
    return sku_clusters


def recommend_from_clusters(views: DataFrame, clusters: DataFrame) -> DataFrame:
    """Generate candidates that include the top unseen SKUs in each of a user's clusters.

    `share` is the user's view count in the cluster times the SKU's smoothed share of the cluster's views.
    """
    clustered_views = materialize(join_dimension(views, clusters, "sku_id", "inner"))
    viewer_counts = clustered_views.groupBy("cluster", "sku_id").count()
    ranked = materialize(
        with_global_row_number(viewer_counts, "cluster", F.desc("count"), "sku_id")
    )
    cluster_stats = ranked.groupBy("cluster").agg(
        F.min("position"), F.max("position"), F.sum("count")
    )
    user_clusters = clustered_views.groupBy("user_id", "cluster").agg(
        F.count("*").alias("seen_ct")
    )
    user_clusters = join_dimension(
        user_clusters,
        cluster_stats.toDF("cluster", "first", "last", "cluster_views"),
        "cluster",
        "inner",
    )
    # Lower-ranked SKUs cannot reach the user's top N: at most `seen_ct` of those ranked above them are already viewed.
    positions = F.explode(
        F.sequence(
            "first",
            F.least(
                "last", F.col("first") + F.col("seen_ct") + NUM_RECOMMENDATIONS - 1
            ),
        )
    )
    candidates = join_dimension(
        user_clusters.withColumn("position", positions),
        ranked.drop("cluster"),
        "position",
        "inner",
    )
    return candidates.selectExpr(
        *_USER_SKU_KEY, f"seen_ct / (cluster_views + {PRIOR_VIEWS}) * count AS share"
    )


def recommend_popular_skus(views: DataFrame, popularity: DataFrame) -> DataFrame:
    """Return each user's N most popular unseen SKUs. For a user who viewed k SKUs, only the top N + k can qualify."""
    view_counts = views.groupBy("user_id").count()
    positions = view_counts.selectExpr(
        "user_id", f"explode(sequence(1L, count + {NUM_RECOMMENDATIONS})) AS position"
    )
    unseen = lacking(
        join_dimension(positions, popularity, "position", "inner"), views, _USER_SKU_KEY
    )
    return get_top_n_by_key(
        unseen, ["user_id"], NUM_RECOMMENDATIONS, "position"
    ).select(*_USER_SKU_KEY)


def _compute_hit_rates(
    test_views: DataFrame, recommendations: DataFrame, baseline: DataFrame
) -> dict:
    """Compute the fraction of test users who viewed a recommended SKU, for both the model and the baseline."""
    outcomes = union_by_name(
        test_views.select("user_id"),
        having(test_views, recommendations, _USER_SKU_KEY).selectExpr(
            "user_id", "1L AS hits"
        ),
        having(test_views, baseline, _USER_SKU_KEY).selectExpr(
            "user_id", "1L AS baseline_hits"
        ),
    )
    rates = sum_by(outcomes, ["user_id"]).selectExpr(
        "count(*) AS test_users",
        "avg(int(hits > 0)) AS hit_rate",
        "avg(int(baseline_hits > 0)) AS baseline_hit_rate",
    )
    return rates.first().asDict()


def sku_recommendations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Rank and save the top ten products for each user, excluding those they viewed before the cutoff.

    Each viewed product adds to the scores of the others in its cluster, and popular products fill any remaining slots.
    The report compares the hit rate after the cutoff against a popularity baseline.
    """
    output_dir = output_dir or new_scratch_path(spark)
    views = extract_product_views(
        read_messages(spark, input_dir, LOG_TOPIC), "uid"
    ).withColumnRenamed("uid", "user_id")
    first_views = materialize(
        views.dropna(subset=_USER_SKU_KEY)
        .groupBy(*_USER_SKU_KEY)
        .agg(F.min("ts").alias("ts"))
    )
    is_training = F.col("ts") < midnight_epoch(cutoff) * 1000
    train_views = first_views.filter(is_training)

    popularity = materialize(
        with_global_row_number(
            train_views.groupBy("sku_id").count(), F.desc("count"), "sku_id"
        ).drop("count")
    )
    baseline = materialize(recommend_popular_skus(train_views, popularity))
    cluster_candidates = recommend_from_clusters(
        train_views, cluster_skus(train_views, popularity)
    )
    candidates = join_dimension(
        lacking(
            sum_by(union_by_name(cluster_candidates, baseline), _USER_SKU_KEY),
            train_views,
            _USER_SKU_KEY,
        ),
        popularity,
        "sku_id",
        "inner",
    )
    scored = candidates.withColumn(
        "score", F.round("share", 9) + POPULARITY_WEIGHT / F.col("position")
    )
    top_skus = get_top_n_by_key(
        scored, ["user_id"], NUM_RECOMMENDATIONS, F.desc("score"), "sku_id"
    )
    recommendations = save_table(
        top_skus.select("user_id", "rank_no", "sku_id", "score"),
        output_dir,
        "sku_recommendations",
    )

    test_views = having(
        having(first_views.filter(~is_training), train_views, ["user_id"]),
        popularity,
        ["sku_id"],
    )
    publish_model(
        spark,
        output_dir,
        "sku_recommendations",
        _compute_hit_rates(test_views, recommendations, baseline),
    )
    return recommendations
