"""Traffic metrics per 10-second window. Visitors are counted once a day, in the window of their first view to arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.clock import millis_to_seconds
from tidemart.operators.keyed import union_by_name
from tidemart.operators.windows import window_start
from tidemart.plans.facts.visitors import update_first_visit_dates, repair_is_new
from tidemart.sources.logs import IS_VALID, IS_VIEW, parse_logs
from tidemart.sources.topics import LOG_TOPIC
from tidemart.streaming.job import MicroBatch, Job, run_available_now
from tidemart.streaming.state import update_window_metrics, deduplicate_across_batches

TRAFFIC_KEYS = ("vc", "ch", "ar", "is_new")
TRAFFIC_FIELDS = (*TRAFFIC_KEYS, "last_page_id", "during_time")


def compute_traffic_counts(
    batch: MicroBatch, views: DataFrame, first_visit_dates: DataFrame | None
) -> DataFrame:
    """Compute a batch's traffic increments per window, repairing `is_new` if `first_visit_dates` is given."""
    views = views.select("*", window_start(millis_to_seconds("ts")))
    common_columns = ["dt", "mid", "seq", "window_start", *TRAFFIC_KEYS]
    visits = deduplicate_across_batches(
        batch.state("visitors", split_by="dt"),
        views.select(*common_columns),
        ["dt", "mid"],
    )
    counts = union_by_name(
        visits.selectExpr(*common_columns, "1L AS uv_ct"),
        views.selectExpr(
            *common_columns,
            "bigint(last_page_id IS NULL) AS sv_ct",
            "1L AS pv_ct",
            "during_time AS dur_sum",
        ),
    )
    if first_visit_dates is not None:
        counts = repair_is_new(counts, first_visit_dates)
    return counts.drop("dt", "mid", "seq", "repaired")


def start_traffic_window(job: Job, upstream: str | None = None) -> StreamingQuery:
    """Start the query that maintains `traffic_window` from raw logs or an `upstream` topic of repaired page views."""

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        logs = batch.screen(parse_logs(messages, *TRAFFIC_FIELDS), IS_VALID)
        first_visit_dates = None if upstream else update_first_visit_dates(batch, logs)
        counts = compute_traffic_counts(
            batch, logs.filter("kind = 'page'"), first_visit_dates
        )
        update_window_metrics(batch, "traffic_window", counts, TRAFFIC_KEYS)

    return job.start("traffic_window", process_batch, job.stream(LOG_TOPIC, upstream))


def traffic_window(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Return visitors, sessions, page views and duration per window, app version, channel, area and visitor type."""
    return run_available_now(
        start_traffic_window, spark, input_dir, output_dir, restart_dir
    ).table("traffic_window")


def start_home_detail_window(job: Job, upstream: str | None = None) -> StreamingQuery:
    """Keep the table `home_detail_window`, from the raw log or from an `upstream` topic of page views."""

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        views = batch.screen(
            parse_logs(messages, "page_id"),
            f"{IS_VIEW} AND page_id IN ('home', 'good_detail')",
        )
        visits = deduplicate_across_batches(
            batch.state("visitors", split_by="dt"),
            views.drop("kind"),
            ["dt", "mid", "page_id"],
        )
        counts = visits.select(
            window_start(millis_to_seconds("ts")),
            F.expr("bigint(page_id = 'home') AS home_uv_ct"),
            F.expr("bigint(page_id = 'good_detail') AS good_detail_uv_ct"),
        )
        update_window_metrics(batch, "home_detail_window", counts)

    return job.start(
        "home_detail_window", process_batch, job.stream(LOG_TOPIC, upstream)
    )


def home_detail_window(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Count daily unique devices per window, separately for the home page and product detail pages."""
    return run_available_now(
        start_home_detail_window, spark, input_dir, output_dir, restart_dir
    ).table("home_detail_window")
