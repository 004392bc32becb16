"""Sessionization, bounce detection and burst detection over each device's page views.

A late-arriving view can change the results for neighbouring views. Each micro-batch therefore reprocesses
stored views, but only those close in event time to its own.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.clock import MINUTE, shop_day, millis_to_seconds
from tidemart.functions.numbers import total
from tidemart.functions.text import digest
from tidemart.operators.joins import having, lacking, join_dimension
from tidemart.operators.keyed import union_by_name, sum_by
from tidemart.operators.ordered import SUM, with_next
from tidemart.operators.time_joins import interval_join
from tidemart.sources.logs import extract_page_views
from tidemart.sources.topics import LOG_TOPIC
from tidemart.streaming.job import MicroBatch, Job, run_available_now
from tidemart.streaming.state import deduplicate_across_batches, read_nearby_history

SESSION_GAP_MILLIS = 30 * MINUTE * 1000
BOUNCE_WAIT_MILLIS = 10 * 1000
BURST_SPAN_MILLIS = MINUTE * 1000
BURST_VIEW_THRESHOLD = 30


def _merge_intervals(intervals: DataFrame, group_col: str) -> DataFrame:
    merged = intervals.groupBy("mid", group_col).agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("pv_ct").alias("pv_ct"),
        total("dur_sum").alias("dur_sum"),
    )
    return merged.drop(group_col)


def build_activity_intervals(views: DataFrame, gap_millis: int) -> DataFrame:
    """Pre-aggregate views per device into time buckets of `gap_millis`, which cannot contain a session boundary.

    This leaves a few dozen rows per device and day to sort, regardless of the number of views.
    """
    view_intervals = views.selectExpr(
        "mid", "ts AS start_ts", "ts AS end_ts", "1 AS pv_ct", "during_time AS dur_sum"
    )
    return _merge_intervals(
        view_intervals.withColumn("slot", F.floor(F.col("start_ts") / gap_millis)),
        "slot",
    )


def merge_sessions(intervals: DataFrame, gap_millis: int) -> DataFrame:
    """Merge each device's activity intervals or existing sessions that are less than `gap_millis` apart."""
    device_window = Window.partitionBy("mid").orderBy("start_ts", "end_ts")
    previous_end = F.max("end_ts").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "opens", F.try_subtract("start_ts", previous_end) >= gap_millis
    )
    return _merge_intervals(
        flagged.withColumn("session", F.count_if("opens").over(device_window)),
        "session",
    )


def start_device_gap_sessions(
    job: Job, gap_millis: int = SESSION_GAP_MILLIS
) -> StreamingQuery:
    """Start the stream that maintains `device_sessions`, partitioned by end date. Extended sessions are replaced."""

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        sessions_table = batch.table(
            "device_sessions", split_by="dt", cluster_by="start_ts"
        )
        end_date = shop_day(millis_to_seconds("end_ts"))
        intervals = batch.cache_after_first(
            build_activity_intervals(
                extract_page_views(messages, "during_time"), gap_millis
            )
        )
        lookback_bounds = intervals.groupBy("mid").agg(
            F.try_subtract(F.min("start_ts"), F.lit(gap_millis)).alias("reach")
        )
        min_date = lookback_bounds.agg(
            F.min(shop_day(millis_to_seconds("reach")))
        ).scalar()
        stored = sessions_table.stored(intervals.withColumn("dt", end_date))
        recent = stored.filter(F.col("dt").isNull() | (F.col("dt") >= min_date))
        reopened = batch.cache_after_first(
            join_dimension(recent, lookback_bounds, "mid", "inner").filter(
                "end_ts > reach"
            )
        )
        merged = merge_sessions(union_by_name(intervals, reopened), gap_millis)
        sessions_table.replace(
            merged.withColumn("dt", end_date), reopened.select("dt", "mid", "start_ts")
        )

    return job.start("device_gap_sessions", process_batch, job.input_stream(LOG_TOPIC))


def device_gap_sessions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Return device sessions with view counts and total dwell time, using a 30-minute inactivity gap."""
    job = run_available_now(
        start_device_gap_sessions, spark, input_dir, output_dir, restart_dir
    )
    return job.table("device_sessions").drop("dt")


def start_bounce_events(
    job: Job, wait_millis: int = BOUNCE_WAIT_MILLIS
) -> StreamingQuery:
    """Start the stream that maintains `bounces`. A bounce is retracted if its follow-up view arrives late."""

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        views = extract_page_views(
            messages.withColumn("digest", digest("payload")),
            "digest",
            "last_page_id",
            "page_id",
            "ch",
        )
        views = views.withColumn("is_entry", F.col("last_page_id").isNull()).drop(
            "last_page_id"
        )
        history = batch.state("views", split_by="dt")
        new_views = deduplicate_across_batches(
            history, batch.cache_after_first(views), ["dt", "digest"]
        ).drop("digest")

        nearby_views = union_by_name(
            new_views.withColumn("fresh", F.lit(True)),
            read_nearby_history(history, new_views, wait_millis),
        )
        views_with_next = with_next(
            batch.cache(nearby_views),
            ["mid"],
            ["ts", "seq"],
            ["ts", "is_entry", "fresh"],
        )
        has_follow_up = F.coalesce(
            F.try_subtract("next.ts", "ts") <= wait_millis, F.lit(False)
        )
        reason = F.when(~has_follow_up, "timeout").when(
            F.col("next.is_entry"), "new_entry"
        )
        entry_views = views_with_next.filter(
            F.col("is_entry") & (F.col("fresh") | (has_follow_up & F.col("next.fresh")))
        )
        updates = entry_views.select(
            "seq", "mid", "ts", "page_id", "ch", reason.alias("reason"), "dt"
        )
        batch.table("bounces", split_by="dt").upsert(
            updates, ["dt", "seq"], live="reason IS NOT NULL"
        )

    return job.start("bounce_events", process_batch, job.input_stream(LOG_TOPIC))


def bounce_events(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Return entry views where the device has no further view within ten seconds, or its next view is another entry."""
    return (
        run_available_now(
            start_bounce_events, spark, input_dir, output_dir, restart_dir
        )
        .table("bounces")
        .drop("dt")
    )


def detect_bursts(view_counts: DataFrame, limit: int, span_millis: int) -> DataFrame:
    """Return the timestamps at which a device's `rate`, its view count over the last `span_millis`, exceeds `limit`."""
    # A burst spans at most two buckets, so one must exceed half the limit. This prefilter excludes most devices.
    bucketed = view_counts.withColumn("slot", F.floor(F.col("ts") / span_millis))
    hot_buckets = sum_by(
        bucketed.select("mid", "slot", "view_ct"), ["mid", "slot"]
    ).filter(F.col("view_ct") * 2 > limit)
    candidate_buckets = hot_buckets.selectExpr(
        "mid", "explode(array(slot - 1, slot, slot + 1)) AS slot"
    )
    candidates = sum_by(
        having(bucketed, candidate_buckets, ["mid", "slot"]).drop("slot"),
        ["mid", "dt", "ts"],
    )

    views = candidates.selectExpr("mid", "ts", "view_ct AS rate")
    return interval_join(
        candidates, views, "mid", "ts", lower=1 - span_millis, upper=0, fold=SUM
    ).filter(F.col("rate") > limit)


def _aggregate_max_rates(moments: DataFrame) -> DataFrame:
    return moments.groupBy("mid", "dt", "ts").agg(
        F.max("view_ct").alias("view_ct"), F.max("rate").alias("rate")
    )


def start_device_burst_alerts(
    job: Job, limit: int = BURST_VIEW_THRESHOLD, span_millis: int = BURST_SPAN_MILLIS
) -> StreamingQuery:
    """Start the stream that maintains `burst_alerts` for devices with more than `limit` views within `span_millis`."""

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        timestamp_keys = ["mid", "dt", "ts"]
        day_keys = ["mid", "dt"]
        history = batch.state("view_counts", split_by="dt")
        burst_state = batch.state("fast_views", split_by="dt")
        new_counts = history.append(
            extract_page_views(messages)
            .groupBy(*timestamp_keys)
            .agg(F.count("*").alias("view_ct"))
        )

        # Rates at the edge of the loaded history are undercounted. True rates never decrease, so keep the maximum.
        nearby_counts = union_by_name(
            new_counts, read_nearby_history(history, new_counts, span_millis)
        )
        updates = burst_state.merge(
            detect_bursts(nearby_counts, limit, span_millis),
            timestamp_keys,
            _aggregate_max_rates,
        )

        alerts = (
            union_by_name(
                updates,
                lacking(
                    burst_state.matching(updates, day_keys), updates, timestamp_keys
                ),
            )
            .groupBy(*day_keys)
            .agg(
                F.min("ts").alias("first_ts"),
                F.sum("view_ct").alias("fast_ct"),
                F.max("rate").alias("peak_rate"),
            )
        )
        batch.table("burst_alerts", split_by="dt").upsert(alerts, day_keys)

    return job.start("device_burst_alerts", process_batch, job.input_stream(LOG_TOPIC))


def device_burst_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Return daily alerts for devices with more than 30 views within a minute, typical of crawlers and shared IDs."""
    return run_available_now(
        start_device_burst_alerts, spark, input_dir, output_dir, restart_dir
    ).table("burst_alerts")
