"""Order fact tables: lifecycle milestones, cancellations and refunds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.columns import alias_columns
from tidemart.functions.numbers import amount, quantity
from tidemart.operators.joins import join_dimension
from tidemart.operators.keyed import get_earliest_by_key, get_latest_by_key
from tidemart.sources.changes import (
    ORDER_CANCELLED,
    ORDER_PAID,
    ORDER_RECEIVED,
    ORDER_SHIPPED,
    PAYMENT_SUCCEEDED,
    changed_to,
    is_insert,
    parse_shop_changes,
)
from tidemart.sources.dimensions import read_dictionary
from tidemart.sources.topics import CHANGE_TOPIC
from tidemart.streaming.job import MicroBatch, Job, run_available_now
from tidemart.streaming.state import with_order_history

_STATUS_TIMES = {
    "paid_ts": ORDER_PAID,
    "cancelled_ts": ORDER_CANCELLED,
    "shipped_ts": ORDER_SHIPPED,
    "received_ts": ORDER_RECEIVED,
}
MILESTONES = ("created_ts", *_STATUS_TIMES)

_CANCELLED_LINE_FIELDS = ("sku_id", "sku_num", "split_total_amount")
_CANCELLATION_FIELDS = ("user_id", "province_id")


def _aggregate_milestones(events: DataFrame) -> DataFrame:
    earliest_times = [F.min(milestone).alias(milestone) for milestone in MILESTONES]
    return events.groupBy("order_id").agg(
        F.max("newest").alias("newest"), *earliest_times
    )


def build_order_milestones(messages: DataFrame) -> DataFrame:
    """Return each order's earliest timestamp per milestone, and its latest record by event time as `newest`."""
    fields = ["id", "user_id", "order_status", "total_amount"]
    changes = parse_shop_changes(
        messages, ["order_info"], fields, ["order_status"]
    ).dropna(subset=["id", "ts"])
    conditions = {
        name: changed_to("order_info", "order_status", status)
        for name, status in _STATUS_TIMES.items()
    }
    conditions["created_ts"] = is_insert("order_info")
    timestamps = {name: F.when(conditions[name], F.col("ts")) for name in MILESTONES}
    snapshot = F.struct(
        "ts",
        F.expr("type = 'update' AS is_update"),
        "seq",
        "user_id",
        "order_status",
        amount("total_amount").alias("total_amount"),
    )
    events = changes.filter("type IN ('insert', 'update')")
    return _aggregate_milestones(
        events.select(
            F.col("id").alias("order_id"),
            snapshot.alias("newest"),
            *alias_columns(timestamps),
        )
    )


def start_order_lifecycle(job: Job) -> StreamingQuery:
    """Start the query that upserts into the `order_lifecycle` table."""

    def process_batch(batch: MicroBatch, orders: DataFrame) -> None:
        batch.table("order_lifecycle", cluster_by="order_id").upsert(
            orders, ["order_id"]
        )

    job = job.with_state_store()
    return job.start(
        "order_lifecycle",
        process_batch,
        build_order_milestones(job.input_stream(CHANGE_TOPIC)),
        stateful=True,
    )


def order_lifecycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Return one row per order with its current state and when it was placed, paid, cancelled, shipped and received."""
    orders = run_available_now(
        start_order_lifecycle, spark, input_dir, output_dir, restart_dir
    ).table("order_lifecycle")
    return orders.select(
        "order_id",
        "newest.user_id",
        "newest.order_status",
        "newest.total_amount",
        *MILESTONES,
    )


def extract_cancellation_records(messages: DataFrame) -> DataFrame:
    """Extract order lines and order-level cancellations. Cancellations have a null `line_id`."""
    fields = [
        "id",
        "order_id",
        "order_status",
        *_CANCELLED_LINE_FIELDS,
        *_CANCELLATION_FIELDS,
    ]
    changes = parse_shop_changes(
        messages, ["order_detail", "order_info"], fields, old=["order_status"]
    )
    is_line = is_insert("order_detail")
    is_cancellation = changed_to("order_info", "order_status", ORDER_CANCELLED)
    return (
        changes.dropna(subset=["id", "ts"])
        .filter(is_line | is_cancellation)
        .select(
            F.when(is_line, F.col("id")).alias("line_id"),
            F.when(is_line, F.col("order_id")).otherwise(F.col("id")).alias("order_id"),
            "seq",
            "arrived",
            "ts",
            F.col("old_order_status").alias("previous_status"),
            *_CANCELLED_LINE_FIELDS,
            *_CANCELLATION_FIELDS,
        )
    )


def with_cancellations(records: DataFrame) -> DataFrame:
    """Join each line to its order's earliest cancellation; `cancel_ts` is null if there is none."""
    lines = records.filter("line_id IS NOT NULL").select(
        "line_id", "seq", "order_id", *_CANCELLED_LINE_FIELDS
    )
    cancellations = records.filter("line_id IS NULL").drop(
        "line_id", *_CANCELLED_LINE_FIELDS
    )
    first_cancellations = get_earliest_by_key(
        cancellations, ["order_id"], "ts", "seq"
    ).drop("seq")
    return join_dimension(
        get_latest_by_key(lines, ["line_id"], "seq"), first_cancellations, "order_id"
    ).select(
        F.col("line_id").alias("id"),
        "order_id",
        *_CANCELLATION_FIELDS,
        "sku_id",
        quantity("sku_num").alias("sku_num"),
        amount("split_total_amount").alias("split_total_amount"),
        "previous_status",
        F.col("ts").alias("cancel_ts"),
    )


def start_order_cancel_facts(job: Job) -> StreamingQuery:
    """Start the query that upserts into the `cancelled_lines` table."""

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        lines = with_cancellations(
            with_order_history(batch, extract_cancellation_records(messages))
        )
        batch.table("cancelled_lines", cluster_by="id").upsert(
            lines, ["id"], live="cancel_ts IS NOT NULL"
        )

    return job.start(
        "order_cancel_facts", process_batch, job.input_stream(CHANGE_TOPIC)
    )


def order_cancel_facts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Return one row per cancelled order line, with the time and previous status of the order's first cancellation."""
    return run_available_now(
        start_order_cancel_facts, spark, input_dir, output_dir, restart_dir
    ).table("cancelled_lines")


def extract_refund_records(messages: DataFrame) -> DataFrame:
    """Extract refund requests and successful refund payments, with the request id as `line_id`, plus all orders."""
    payload_fields = [
        "user_id",
        "sku_id",
        "province_id",
        "refund_type",
        "refund_reason_type",
        "refund_amount",
    ]
    changes = parse_shop_changes(
        messages,
        ["order_refund_info", "refund_payment", "order_info"],
        ["id", "order_id", "refund_id", "refund_status", *payload_fields],
        old=["refund_status"],
    ).dropna(subset=["id", "ts"])
    is_refund_paid = (
        changed_to("refund_payment", "refund_status", PAYMENT_SUCCEEDED)
        & F.col("refund_id").isNotNull()
    )
    return changes.filter(
        is_insert("order_refund_info") | is_refund_paid | is_insert("order_info")
    ).selectExpr(
        "table",
        "CASE table WHEN 'order_refund_info' THEN id WHEN 'refund_payment' THEN refund_id END AS line_id",
        "CASE table WHEN 'order_refund_info' THEN order_id WHEN 'order_info' THEN id END AS order_id",
        "seq",
        "arrived",
        "ts",
        *payload_fields,
    )


def enrich_refunds(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Enrich each refund request with its order's province, type and reason names, and first refund payment time."""
    requests = get_latest_by_key(
        records.filter("table = 'order_refund_info'").drop("province_id"),
        ["line_id"],
        "seq",
    )
    payments = (
        records.filter("table = 'refund_payment'")
        .groupBy("line_id")
        .agg(F.min("ts").alias("refunded_ts"))
    )
    orders = records.filter("table = 'order_info'").groupBy("order_id")
    refunds = join_dimension(requests, payments, "line_id")
    refunds = join_dimension(
        refunds,
        orders.agg(F.max_by("province_id", "seq").alias("province_id")),
        "order_id",
    )
    refunds = join_dimension(
        refunds, dictionary.toDF("refund_type", "refund_type_name"), "refund_type"
    )
    refunds = join_dimension(
        refunds,
        dictionary.toDF("refund_reason_type", "reason_name"),
        "refund_reason_type",
    )
    return refunds.withColumn("refund_amount", amount("refund_amount")).selectExpr(
        "line_id AS id",
        "order_id",
        "user_id",
        "sku_id",
        "province_id",
        "refund_type_name",
        "reason_name",
        "refund_amount",
        "ts AS request_ts",
        "refunded_ts",
    )


def start_refund_facts(job: Job) -> StreamingQuery:
    """Start the query that upserts all refund requests into `refunds` and the paid ones into `repaid_refunds`."""

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        records = with_order_history(batch, extract_refund_records(messages))
        refunds = enrich_refunds(records, read_dictionary(batch.spark, job.input_dir))
        upserted = batch.table("refunds", cluster_by="id").upsert(refunds, ["id"])
        batch.table("repaid_refunds", cluster_by="id").upsert(
            upserted.filter("refunded_ts IS NOT NULL"), ["id"]
        )

    return job.start("refund_facts", process_batch, job.input_stream(CHANGE_TOPIC))


def refund_facts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Return one row per refund request, with its type and reason names, province and refund payment time."""
    return run_available_now(
        start_refund_facts, spark, input_dir, output_dir, restart_dir
    ).table("refunds")
