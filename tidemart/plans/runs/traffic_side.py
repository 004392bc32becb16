"""Traffic pipeline: raw logs -> five split topics -> window metrics -> daily summary."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.clock import shop_day, millis_to_seconds
from tidemart.operators.keyed import union_by_name, sum_by
from tidemart.operators.windows import WINDOW_DAY
from tidemart.plans.facts.logs import (
    LOG_HEADERS,
    LOG_TOPICS,
    PAGE_TOPIC,
    start_log_split,
)
from tidemart.plans.metrics.traffic import (
    start_home_detail_window,
    start_traffic_window,
)
from tidemart.plans.metrics.users import start_login_window
from tidemart.sinks.table import save_table
from tidemart.streaming.job import Job, run_layers_available_now


def summarize_traffic(job: Job) -> DataFrame:
    """Aggregate daily totals from the stored log topics and window tables."""
    topic_indicators = [
        F.expr(f"bigint(topic = '{kind}') AS {kind}_ct")
        for kind in ("start", "err", "display", "action")
    ]
    metrics = union_by_name(
        job.topic(LOG_TOPICS, LOG_HEADERS).select(
            shop_day(millis_to_seconds("ts")).alias("dt"), *topic_indicators
        ),
        job.table("traffic_window").selectExpr(WINDOW_DAY, "pv_ct", "sv_ct", "uv_ct"),
        job.table("home_detail_window").selectExpr(
            WINDOW_DAY, "home_uv_ct", "good_detail_uv_ct"
        ),
        job.table("login_window").selectExpr(WINDOW_DAY, "uu_ct AS login_uu_ct"),
    )
    return sum_by(metrics, ["dt"])


def traffic_warehouse_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Split the log stream, update the metrics from the page topic, and write their summary to `traffic_daily`."""
    metrics_layer = [
        partial(start_query, upstream=PAGE_TOPIC)
        for start_query in (
            start_traffic_window,
            start_home_detail_window,
            start_login_window,
        )
    ]
    job = run_layers_available_now(
        [[start_log_split], metrics_layer], spark, input_dir, output_dir, restart_dir
    )
    return save_table(summarize_traffic(job), job.output_dir, "traffic_daily")
