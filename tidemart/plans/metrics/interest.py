"""Visitor interest metrics: search keywords and trending products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.clock import (
    DASHED_DATE,
    HOUR,
    MINUTE,
    shop_day,
    millis_to_seconds,
)
from tidemart.operators.joins import having
from tidemart.operators.keyed import union_by_name, sum_by, get_top_n_by_key
from tidemart.operators.keywords import explode_keywords
from tidemart.operators.windows import label_windows, window_start
from tidemart.sources.dimensions import read_lexicon
from tidemart.sources.logs import extract_product_views, extract_searches
from tidemart.sources.topics import LOG_TOPIC
from tidemart.streaming.job import MicroBatch, Job, run_available_now
from tidemart.streaming.state import update_window_metrics

TREND_WINDOW_SECONDS = HOUR
TREND_SLIDE_SECONDS = 10 * MINUTE
TREND_TOP_N = 5


def start_keyword_window(job: Job, upstream: str | None = None) -> StreamingQuery:
    """Start the query that maintains the `keyword_window` table. The lexicon is reloaded for each batch."""

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        phrases = batch.cache(
            extract_searches(messages)
            .groupBy(window_start(millis_to_seconds("ts")), "phrase")
            .count()
        )
        keywords = explode_keywords(phrases, read_lexicon(batch.spark, job.input_dir))
        counts = keywords.selectExpr(
            "window_start", "keyword", "count AS keyword_count"
        )
        update_window_metrics(batch, "keyword_window", counts, ["keyword"], DASHED_DATE)

    return job.start("keyword_window", process_batch, job.stream(LOG_TOPIC, upstream))


def keyword_window(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Count searches per 10-second window and keyword. Searches with no keywords are grouped under null."""
    return run_available_now(
        start_keyword_window, spark, input_dir, output_dir, restart_dir
    ).table("keyword_window")


def _explode_sliding_windows(bucket_counts: DataFrame) -> DataFrame:
    """Replicate each time bucket's counts for every one-hour sliding window that contains it."""
    exploded = bucket_counts.withColumn(
        "shift",
        F.explode(F.lit(list(range(0, TREND_WINDOW_SECONDS, TREND_SLIDE_SECONDS)))),
    )
    return exploded.selectExpr(
        "window_start - shift AS window_start", "sku_id", "view_ct"
    )


def start_trending_skus(job: Job, size: int = TREND_TOP_N) -> StreamingQuery:
    """Start the query that maintains the `trending_skus` table. Only windows with new views are re-ranked."""

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        views = extract_product_views(messages).filter("sku_id IS NOT NULL")
        grouped_views = views.groupBy(
            "dt", window_start(millis_to_seconds("ts"), TREND_SLIDE_SECONDS), "sku_id"
        )
        history = batch.state("view_counts", split_by="dt")
        new_counts = history.append(grouped_views.agg(F.count("*").alias("view_ct")))

        affected_windows = (
            _explode_sliding_windows(new_counts).select("window_start").distinct()
        )
        boundary_dates = F.array(
            shop_day("window_start"),
            shop_day(F.col("window_start") + TREND_WINDOW_SECONDS - 1),
        )
        stored_counts = history.matching(
            affected_windows.select(F.explode(boundary_dates).alias("dt")),
            ["dt"],
            like=new_counts,
        )
        counts = union_by_name(
            _explode_sliding_windows(new_counts),
            having(
                _explode_sliding_windows(stored_counts),
                affected_windows,
                ["window_start"],
            ),
        )
        ranked = get_top_n_by_key(
            sum_by(counts, ["window_start", "sku_id"]),
            ["window_start"],
            size,
            F.desc("view_ct"),
            "sku_id",
        )
        rankings = batch.table("trending_skus", split_by="cur_date")
        rankings.upsert(
            label_windows(ranked, TREND_WINDOW_SECONDS), ["cur_date", "stt"]
        )

    return job.start("trending_skus", process_batch, job.input_stream(LOG_TOPIC))


def trending_skus(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Return the five most viewed products per one-hour window, sliding every ten minutes."""
    rankings = run_available_now(
        start_trending_skus, spark, input_dir, output_dir, restart_dir
    ).table("trending_skus")
    return rankings.select("stt", "edt", "rank_no", "sku_id", "view_ct")
