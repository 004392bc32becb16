"""Trade pipeline: CDC events -> cart and order line facts -> paid lines -> daily summary."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.clock import shop_day
from tidemart.functions.numbers import amount, sum_money
from tidemart.operators.keyed import get_latest_by_key, union_by_name, sum_by
from tidemart.operators.time_joins import interval_join
from tidemart.plans.dimensions.sync import start_dim_sync
from tidemart.plans.facts.interactions import start_cart_add_facts, read_cart_adds
from tidemart.plans.facts.order_lines import (
    ORDER_LINE_TABLE,
    ORDER_LINE_TOPIC,
    start_order_detail_facts,
)
from tidemart.plans.facts.payments import (
    CLOCK_SKEW_SECONDS,
    PAYMENT_TIMEOUT_SECONDS,
    extract_successful_payments,
)
from tidemart.plans.metrics.sales import (
    start_province_order_window,
    start_sku_order_window,
)
from tidemart.sinks.table import save_table
from tidemart.sources.order_feed import parse_order_feed
from tidemart.sources.topics import CHANGE_TOPIC
from tidemart.streaming.job import MicroBatch, Job, run_layers_available_now
from tidemart.streaming.state import with_order_history


def start_paid_lines(job: Job) -> StreamingQuery:
    """Start a query that joins published order lines to their payments and upserts them into `paid_lines`."""

    def process_batch(
        batch: MicroBatch, upserts: DataFrame, changes: DataFrame
    ) -> None:
        versions = parse_order_feed(upserts, "id", "order_id", "split_total_amount")
        versions = versions.selectExpr(
            "id AS line_id", "order_id", "seq", "arrived", "ts", "split_total_amount"
        )
        records = with_order_history(
            batch, union_by_name(versions, extract_successful_payments(changes))
        )
        lines = get_latest_by_key(
            records.filter("line_id IS NOT NULL"), ["line_id"], "seq"
        )
        payments = records.filter("line_id IS NULL").selectExpr(
            "order_id", "ts", "ts AS paid_ts"
        )
        lines = interval_join(
            lines,
            payments,
            "order_id",
            "ts",
            -CLOCK_SKEW_SECONDS,
            PAYMENT_TIMEOUT_SECONDS,
        )
        lines = lines.selectExpr(
            "line_id AS id", "order_id", "ts", "split_total_amount", "paid_ts"
        )
        batch.table("paid_lines", cluster_by="id").upsert(
            lines, ["id"], live="paid_ts IS NOT NULL"
        )

    return job.start(
        "paid_lines",
        process_batch,
        job.output_stream(ORDER_LINE_TOPIC),
        job.input_stream(CHANGE_TOPIC),
    )


def _start_published_order_lines(job: Job) -> StreamingQuery:
    return start_order_detail_facts(job, publish=True)


def _aggregate_daily_orders(
    lines: DataFrame, count_alias: str, amount_alias: str
) -> DataFrame:
    return lines.groupBy(shop_day("ts").alias("dt")).agg(
        F.count_distinct("order_id").alias(count_alias),
        sum_money(amount("split_total_amount")).alias(amount_alias),
    )


def summarize_trade(job: Job) -> DataFrame:
    """Aggregate daily cart users, orders and paid orders from the stored facts."""
    carts_by_day = (
        read_cart_adds(job).filter("ts IS NOT NULL").groupBy(shop_day("ts").alias("dt"))
    )
    metrics = union_by_name(
        carts_by_day.agg(F.count_distinct("user_id").alias("cart_user_ct")),
        _aggregate_daily_orders(
            job.table(ORDER_LINE_TABLE), "order_ct", "order_amount"
        ),
        _aggregate_daily_orders(
            job.table("paid_lines"), "paid_order_ct", "paid_amount"
        ),
    )
    return sum_by(metrics, ["dt"])


def trade_warehouse_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Update the cart, order line and paid line facts, and write their summary to `trade_daily`."""
    layers = [[start_cart_add_facts, _start_published_order_lines], [start_paid_lines]]
    job = run_layers_available_now(layers, spark, input_dir, output_dir, restart_dir)
    return save_table(summarize_trade(job), job.output_dir, "trade_daily")


def shop_sales_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Run all three layers from the CDC stream: dimensions and order lines, then SKU and province sales.

    Returns the SKU windows, each with the dimension names as of its last write. A line updated between
    runs moves to its new window and SKU, leaving a row of zeros if it was the only line in its old group.
    The metric table names are shared with the marketplace pipeline, so this run needs a separate output location.
    """
    metrics_layer = [
        partial(start_query, upstream=ORDER_LINE_TOPIC, synced=True)
        for start_query in (start_sku_order_window, start_province_order_window)
    ]
    layers = [[start_dim_sync, _start_published_order_lines], metrics_layer]
    return run_layers_available_now(
        layers, spark, input_dir, output_dir, restart_dir
    ).table("sku_order_window")
