"""Traffic metrics per 10-second window. A window's results are final once the watermark closes it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.clock import parse_date_time
from tidemart.operators.joins import having
from tidemart.operators.windows import WINDOW_SECONDS
from tidemart.plans.facts.visitors import update_first_visit_dates
from tidemart.plans.metrics.lateness import TRAFFIC_DELAY_SECONDS
from tidemart.plans.metrics.traffic import (
    TRAFFIC_FIELDS,
    TRAFFIC_KEYS,
    compute_traffic_counts,
)
from tidemart.sources.logs import IS_VALID, extract_page_views, parse_logs
from tidemart.sources.topics import LOG_TOPIC
from tidemart.streaming.job import MicroBatch, Job, run_available_now
from tidemart.streaming.state import update_window_metrics
from tidemart.streaming.watermarks import LateRecordFilter, is_open

_JOB_NAME = "live_traffic_window"


def _with_write_timestamp(sums: DataFrame) -> DataFrame:
    return sums.withColumn("written_at", F.current_timestamp())


def start_live_traffic_window(
    job: Job, delay_seconds: int = TRAFFIC_DELAY_SECONDS
) -> StreamingQuery:
    """Keep the table `live_traffic_window`, and append late views unchanged to the topic `late/live_traffic_window`.

    Each row has the time of its last change in `written_at`. A delay of 0 suits a log whose times never step back.
    """
    late_filter = LateRecordFilter(F.col("ts"), WINDOW_SECONDS, delay_seconds)

    def process_batch(
        batch: MicroBatch, messages: DataFrame, windows: DataFrame
    ) -> None:
        logs = batch.screen(parse_logs(messages, "arrived", *TRAFFIC_FIELDS), IS_VALID)
        on_time_views, late_views = late_filter.split(
            logs.filter("kind = 'page'"), windows
        )
        batch.publish(f"late/{_JOB_NAME}", having(messages, late_views, ["seq"]))
        counts = compute_traffic_counts(
            batch, on_time_views, update_first_visit_dates(batch, logs)
        )
        update_window_metrics(
            batch, _JOB_NAME, counts, TRAFFIC_KEYS, finish=_with_write_timestamp
        )
        late_filter.advance(batch, windows)

    job = job.with_state_store()
    log_stream = job.input_stream(LOG_TOPIC)
    return job.start(
        _JOB_NAME,
        process_batch,
        log_stream,
        late_filter.open_windows(extract_page_views(log_stream, "arrived")),
        stateful=True,
    )


def live_traffic_window(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Return traffic metrics using a three-second watermark delay, flagging the windows that are still open.

    A window closes once a view three seconds past its end has been seen. Every view is either counted or sent to
    the late-record topic. A view timestamped after its arrival counts in its event-time window but closes no windows.
    """
    job = run_available_now(
        start_live_traffic_window, spark, input_dir, output_dir, restart_dir
    )
    return (
        job.table(_JOB_NAME)
        .drop("written_at")
        .select("*", is_open(job, _JOB_NAME, parse_date_time("edt")))
    )
