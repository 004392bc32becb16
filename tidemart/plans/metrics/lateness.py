"""Metrics for late records, which arrive after stream time has passed the end of their window.

Stream time is the maximum event time seen up to a given record. Computing it per record, rather than
per micro-batch as a watermark does, makes late-record detection independent of batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.clock import DAY, HOUR, MINUTE, millis_to_seconds
from tidemart.operators.joins import having
from tidemart.operators.keyed import union_by_name
from tidemart.operators.ordered import MAX, with_running_aggregate
from tidemart.operators.windows import WINDOW_SECONDS, window_start
from tidemart.session import materialize
from tidemart.sources.logs import IS_VIEW, extract_page_views, parse_logs
from tidemart.sources.topics import LOG_TOPIC, read_event_times
from tidemart.streaming.job import MicroBatch, Job, run_available_now
from tidemart.streaming.state import (
    update_window_metrics,
    advance_high_water_mark,
    require_topic_order,
)

TRAFFIC_DELAY_SECONDS = 3
CANDIDATE_DELAYS = (0, 3, 5, MINUTE, 15 * MINUTE, HOUR, DAY)
LATE_VIEW_TOPIC = "late_page_views"


def with_lateness_seconds(
    records: DataFrame, previous_stream_time: int | None = None
) -> DataFrame:
    """Add `overdue`: the topic's stream time minus the end of the record's window, in seconds.

    `records` must have `topic`, `seq` and an event time in `second`. It is scanned multiple times.
    """
    with_stream_time = with_running_aggregate(
        records.withColumn("stream_time", F.col("second")),
        ["topic"],
        ["seq"],
        MAX,
        ["stream_time"],
    )
    window_age = F.try_subtract(
        F.greatest("stream_time", F.lit(previous_stream_time)), window_start("second")
    )
    return with_stream_time.withColumn("overdue", window_age - WINDOW_SECONDS).drop(
        "stream_time"
    )


def start_page_window_with_lateness(
    job: Job, delay_seconds: int = TRAFFIC_DELAY_SECONDS
) -> StreamingQuery:
    """Start the query that maintains `page_window` and appends late views unchanged to the `late_page_views` topic."""

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        require_topic_order(batch, messages)
        views = batch.screen(parse_logs(messages), IS_VIEW)
        views = views.select(
            F.lit(LOG_TOPIC).alias("topic"),
            "seq",
            millis_to_seconds("ts").alias("second"),
        )
        previous_stream_time, _ = advance_high_water_mark(
            batch.state("stream_time"), views, "second"
        )
        late_records = with_lateness_seconds(views, previous_stream_time).filter(
            F.col("overdue") >= delay_seconds
        )
        late_views = extract_page_views(
            batch.publish(LATE_VIEW_TOPIC, having(messages, late_records, ["seq"]))
        )
        counts = union_by_name(
            views.select(window_start("second"), F.expr("1L AS pv_ct")),
            late_views.select(
                window_start(millis_to_seconds("ts")),
                F.expr("-1L AS pv_ct"),
                F.expr("1L AS late_ct"),
            ),
        )
        update_window_metrics(batch, "page_window", counts)

    return job.start(
        "page_window_with_lateness", process_batch, job.input_stream(LOG_TOPIC)
    )


def page_window_with_lateness(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Count on-time and late page views per 10-second window, with three seconds of allowed lateness."""
    return run_available_now(
        start_page_window_with_lateness, spark, input_dir, output_dir, restart_dir
    ).table("page_window")


def lateness_tradeoff(
    spark: SparkSession, input_dir: str, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the records per topic that a watermark would drop for each of the given `delays`, in seconds."""
    records = (
        read_event_times(spark, input_dir).filter("second IS NOT NULL").drop("arrived")
    )
    late_counts = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.count_if(F.col("overdue") >= delay).alias("late_ct"),
        )
        for delay in delays
    ]
    records = with_lateness_seconds(materialize(records))
    counts = records.groupBy("topic").agg(
        F.count("*").alias("record_ct"), F.array(*late_counts).alias("losses")
    )
    return counts.select("*", F.inline("losses")).select(
        "topic", "delay_seconds", "record_ct", "late_ct"
    )
