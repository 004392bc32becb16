"""Engagement pipeline: raw topics -> page, cart and routed fact topics -> window metrics -> daily summary."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidemart.operators.keyed import union_by_name, sum_by
from tidemart.operators.windows import WINDOW_DAY
from tidemart.plans.facts.interactions import CART_TOPIC, start_cart_add_facts
from tidemart.plans.facts.logs import PAGE_TOPIC, start_log_split
from tidemart.plans.facts.routing import ROUTED_TOPICS, start_fact_routing
from tidemart.plans.metrics.interest import start_keyword_window
from tidemart.plans.metrics.users import start_cart_user_window, start_register_window
from tidemart.sinks.table import save_table
from tidemart.streaming.job import Job, run_layers_available_now

# Topic that the fact rules route user registrations to.
REGISTRATIONS = "dwd_user_register"


def summarize_engagement(job: Job) -> DataFrame:
    """Aggregate the stored window tables into daily totals, excluding searches without a keyword."""
    metrics = union_by_name(
        job.table("cart_user_window").selectExpr(
            WINDOW_DAY, "cart_add_uu_ct AS cart_user_ct"
        ),
        job.table("register_window").selectExpr(WINDOW_DAY, "register_ct"),
        job.table("keyword_window")
        .filter("keyword IS NOT NULL")
        .selectExpr(WINDOW_DAY, "keyword_count AS keyword_ct"),
    )
    return sum_by(metrics, ["dt"])


def engagement_warehouse_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Update cart user, registration and keyword metrics from their fact topics and aggregate into `engagement_daily`.

    Only the fact layer parses the raw topics, and the routing rules determine what counts as a registration.
    """
    fact_layer = [
        start_log_split,
        start_cart_add_facts,
        partial(start_fact_routing, expected=[REGISTRATIONS]),
    ]
    metric_layer = [
        partial(start_cart_user_window, upstream=CART_TOPIC),
        partial(start_register_window, upstream=f"{ROUTED_TOPICS}/{REGISTRATIONS}"),
        partial(start_keyword_window, upstream=PAGE_TOPIC),
    ]
    job = run_layers_available_now(
        [fact_layer, metric_layer], spark, input_dir, output_dir, restart_dir
    )
    return save_table(summarize_engagement(job), job.output_dir, "engagement_daily")
