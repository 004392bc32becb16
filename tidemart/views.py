"""Register the parsed inputs as temporary views for ad hoc queries and new jobs written in Spark SQL."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidemart.operators.keywords import longest_match_keywords
from tidemart.plans.dimensions.products import build_wide_skus
from tidemart.plans.facts.order_lines import LINE_FIELDS
from tidemart.sources.changes import parse_changes
from tidemart.sources.dimensions import (
    read_base_cells,
    read_dictionary,
    read_lexicon,
    read_store_cells,
)
from tidemart.sources.logs import OPTIONAL_FIELDS, extract_page_views, extract_searches
from tidemart.sources.order_feed import parse_order_feed
from tidemart.sources.topics import (
    CHANGE_TOPIC,
    LOG_TOPIC,
    ORDER_FEED,
    input_path,
    read_topic,
    stream_topic,
)
from tidemart.streaming.watermarks import with_watermark


def register_views(
    spark: SparkSession, input_dir: str, watermark_seconds: int | None = None
) -> None:
    """Create the views `changes`, `page_views`, `line_versions`, `skus`, `dictionary` and `phrase_keywords`.

    If `watermark_seconds` is set, the first three are streaming views. They then include an `event_time` with that
    watermark delay, for windows and interval joins, and the `processing_time` of their micro-batch.
    """
    read_fn = read_topic if watermark_seconds is None else stream_topic
    logs, changes, order_feed = (
        read_fn(spark, input_path(input_dir, topic))
        for topic in (LOG_TOPIC, CHANGE_TOPIC, ORDER_FEED)
    )
    seconds_as_millis = F.try_multiply("ts", F.lit(1000))
    view_sources = {
        "page_views": (
            extract_page_views(logs, "arrived", *OPTIONAL_FIELDS),
            F.col("ts"),
        ),
        "changes": (
            parse_changes(changes).filter("malformed IS NULL"),
            seconds_as_millis,
        ),
        "line_versions": (
            parse_order_feed(order_feed, *LINE_FIELDS).filter("malformed IS NULL"),
            seconds_as_millis,
        ),
    }
    for view_name, (df, event_millis) in view_sources.items():
        if df.isStreaming:
            df = with_watermark(df, event_millis, watermark_seconds).withColumn(
                "processing_time", F.current_timestamp()
            )
        df.drop("malformed").createOrReplaceTempView(view_name)

    build_wide_skus(
        read_store_cells(spark, input_dir), read_base_cells(spark, input_dir)
    ).createOrReplaceTempView("skus")
    read_dictionary(spark, input_dir).createOrReplaceTempView("dictionary")
    searches = extract_searches(read_topic(spark, input_path(input_dir, LOG_TOPIC)))
    longest_match_keywords(
        searches, read_lexicon(spark, input_dir)
    ).createOrReplaceTempView("phrase_keywords")
