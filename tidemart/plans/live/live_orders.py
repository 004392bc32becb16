"""Denormalized order lines, using a watermark to evict records from state once they can no longer be joined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.operators.joins import having
from tidemart.operators.keyed import get_latest_by_key, union_by_name
from tidemart.plans.facts.order_lines import (
    DETAIL,
    LINE_FIELDS,
    JOIN_TOLERANCE_SECONDS,
    extract_order_records,
    enrich_order_lines,
)
from tidemart.sources.topics import CHANGE_TOPIC
from tidemart.streaming.job import MicroBatch, Job, run_available_now
from tidemart.streaming.watermarks import LateRecordFilter, is_open

CHANGE_DELAY_SECONDS = 5

_JOB_NAME = "live_order_details"


def _get_latest_versions(lines: DataFrame) -> DataFrame:
    return get_latest_by_key(lines, ["id"], "detail_seq", "seq")


def start_live_order_details(
    job: Job, delay_seconds: int = CHANGE_DELAY_SECONDS
) -> StreamingQuery:
    """Upsert the table `live_order_details`, and append late records unchanged to `late/live_order_details`."""
    late_filter = LateRecordFilter(F.try_multiply("ts", F.lit(1000)), 1, delay_seconds)

    def process_batch(
        batch: MicroBatch, messages: DataFrame, windows: DataFrame
    ) -> None:
        on_time, late = late_filter.split(
            batch.cache(extract_order_records(messages, *LINE_FIELDS)), windows
        )
        batch.publish(f"late/{_JOB_NAME}", having(messages, late, ["seq"]))
        join_state = batch.state("recent_records")
        records = batch.cache(
            get_latest_by_key(
                union_by_name(on_time, join_state.stored(on_time)),
                ["table", "line_id", "order_id", "ts"],
                "seq",
            )
        )
        batch.table(_JOB_NAME, cluster_by="id").merge(
            enrich_order_lines(records), ["id"], _get_latest_versions
        )

        # Retain a line while a match can still arrive, and other records as long as any line they could match.
        retention_seconds = F.when(
            F.col("table") == DETAIL, JOIN_TOLERANCE_SECONDS
        ).otherwise(2 * JOIN_TOLERANCE_SECONDS)
        join_state.overwrite(
            records.filter(
                F.col("ts")
                >= (late_filter.advance(batch, windows) or 0) // 1000
                - retention_seconds
            )
        )

    job = job.with_state_store()
    changes = job.input_stream(CHANGE_TOPIC)
    return job.start(
        _JOB_NAME,
        process_batch,
        changes,
        late_filter.open_windows(extract_order_records(changes)),
        stateful=True,
    )


def live_order_details(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Return order lines joined to their order, activity and coupon, using a five-second watermark delay.

    A line is written as soon as it matches its order, and `is_open` is true while a promotion can still join it.
    Records that are late or have no event time go to the late-record topic.
    """
    job = run_available_now(
        start_live_order_details, spark, input_dir, output_dir, restart_dir
    )
    return job.table(_JOB_NAME).select(
        *LINE_FIELDS,
        "ts",
        is_open(job, _JOB_NAME, F.try_add("ts", F.lit(JOIN_TOLERANCE_SECONDS + 1))),
    )
