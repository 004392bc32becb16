"""Audience sizes and dwell time quantiles, estimated from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators.joins import join_dimension
from tidemart.operators.ordered import with_global_row_number
from tidemart.session import materialize
from tidemart.sinks.table import save_table
from tidemart.sources.logs import extract_page_views
from tidemart.sources.topics import LOG_TOPIC, read_messages

# Sketches with 2^14 entries have a standard error of about 0.8 percent.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def estimate_rolling_visitors(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling seven-day unique visitors per channel using only daily HyperLogLog sketches."""
    exploded = daily_sketches.withColumn("age", F.explode(F.lit(list(range(7)))))
    rolling_counts = exploded.groupBy(F.date_add("dt", "age").alias("dt"), "ch").agg(
        F.expr("max(pv_ct) FILTER (WHERE age = 0) AS pv_ct"),
        F.expr("max(hll_sketch_estimate(visitors)) FILTER (WHERE age = 0) AS uv_1d"),
        F.expr("hll_sketch_estimate(hll_union_agg(visitors)) AS uv_7d"),
    )
    return rolling_counts.filter("pv_ct IS NOT NULL")


def rolling_visitors_approx(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a visitor sketch per day and channel, then estimate daily and rolling seven-day unique visitors."""
    views = extract_page_views(read_messages(spark, input_dir, LOG_TOPIC), "ch")
    daily_sketches = views.groupBy("dt", "ch").agg(
        F.count("*").alias("pv_ct"),
        F.hll_sketch_agg(F.xxhash64("mid"), SKETCH_BITS).alias("visitors"),
    )
    return estimate_rolling_visitors(
        save_table(daily_sketches, output_dir, "visitor_summaries")
    )


def channel_overlap_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the union and intersection sizes of signed-in users for each pair of channels.

    Builds one theta sketch per channel and combines the sketches pairwise, avoiding a user-level self-join.
    """
    views = extract_page_views(
        read_messages(spark, input_dir, LOG_TOPIC), "uid", "ch"
    ).dropna(subset=["uid", "ch"])
    sketches = views.groupBy("ch").agg(
        F.theta_sketch_agg(F.xxhash64("uid"), SKETCH_BITS).alias("users")
    )
    channels = materialize(with_global_row_number(sketches, "ch"))
    channels_b = channels.filter("position > 1").selectExpr(
        "ch AS ch_b",
        "users AS users_b",
        "explode(sequence(1L, position - 1)) AS position",
    )
    pairs = join_dimension(channels_b, channels, "position", "inner").selectExpr(
        "ch AS ch_a",
        "ch_b",
        f"theta_sketch_estimate(theta_union(users, users_b, {SKETCH_BITS})) AS union_ct",
        "theta_sketch_estimate(theta_intersection(users, users_b)) AS shared_ct",
    )
    return pairs.withColumn("shared_ct", F.least("shared_ct", "union_ct"))


def dwell_time_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 dwell time per day and page."""
    views = extract_page_views(
        read_messages(spark, input_dir, LOG_TOPIC), "page_id", "during_time"
    ).filter("during_time >= 0")
    page_stats = views.groupBy("dt", "page_id").agg(
        F.count("*").alias("view_ct"),
        F.percentile_approx(
            "during_time", list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_cols = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return page_stats.select("dt", "page_id", "view_ct", *quantile_cols)
