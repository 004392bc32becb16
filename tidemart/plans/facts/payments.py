"""Payment fact tables: successfully paid order lines and payment timeouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.clock import MINUTE
from tidemart.functions.numbers import amount
from tidemart.functions.payloads import may_contain_any
from tidemart.operators.joins import lacking, join_dimension
from tidemart.operators.keyed import get_latest_by_key, union_by_name
from tidemart.operators.time_joins import interval_join
from tidemart.sinks.table import Table
from tidemart.sinks.topics import as_messages
from tidemart.sources.changes import (
    is_insert,
    is_successful_payment,
    parse_shop_changes,
)
from tidemart.sources.dimensions import read_dictionary
from tidemart.sources.order_feed import parse_order_feed
from tidemart.sources.topics import CHANGE_TOPIC, ORDER_FEED
from tidemart.streaming.job import MicroBatch, Job, run_available_now
from tidemart.streaming.state import (
    advance_high_water_mark,
    with_new_seq,
    with_order_history,
)

PAYMENT_TIMEOUT_SECONDS = 15 * MINUTE
CLOCK_SKEW_SECONDS = 5

PAID_LINE_TOPIC = "paid_line_upserts"

_LINE_FIELDS = (
    "sku_id",
    "province_id",
    "activity_id",
    "activity_rule_id",
    "coupon_id",
    "sku_name",
    "order_price",
    "sku_num",
    "split_total_amount",
    "split_activity_amount",
    "split_coupon_amount",
)


def extract_successful_payments(messages: DataFrame, *fields: str) -> DataFrame:
    """Extract payment success events with `order_id`, `seq`, `arrived`, `ts` and the given `fields`."""
    updates = messages.filter(may_contain_any("update"))
    changes = parse_shop_changes(
        updates,
        ["payment_info"],
        ["order_id", "payment_status", *fields],
        old=["payment_status"],
    )
    payments = changes.filter(is_successful_payment()).dropna(subset=["order_id", "ts"])
    return payments.select("order_id", "seq", "arrived", "ts", *fields)


def join_lines_to_payments(
    records: DataFrame, dictionary: DataFrame, seconds_before: int, seconds_after: int
) -> DataFrame:
    """Interval-join line versions to payments, keeping each line's latest matched payment and its matching version."""
    payments = records.filter("line_id IS NULL").selectExpr(
        "order_id",
        "ts",
        "struct(seq, ts, user_id, payment_type, callback_time) AS payment",
    )
    versions = records.filter("line_id IS NOT NULL").select(
        "line_id", "order_id", "seq", "ts", *_LINE_FIELDS
    )
    joined = interval_join(
        versions, payments, "order_id", "ts", -seconds_before, seconds_after
    )
    lines = get_latest_by_key(
        joined.filter("payment IS NOT NULL"), ["line_id"], "payment.seq", "seq"
    )
    return join_dimension(
        lines.withColumn("code", F.col("payment.payment_type")), dictionary, "code"
    ).selectExpr(
        "line_id AS id",
        "order_id",
        "payment.user_id",
        "code AS payment_type_code",
        "name AS payment_type_name",
        "payment.callback_time AS payment_time",
        *_LINE_FIELDS,
        "payment.ts",
    )


def start_payment_success_facts(
    job: Job,
    seconds_before: int = PAYMENT_TIMEOUT_SECONDS,
    seconds_after: int = CLOCK_SKEW_SECONDS,
    publish: bool = False,
) -> StreamingQuery:
    """Start the query that upserts into `marketplace_paid_lines`; `publish` appends changes to `paid_line_upserts`.

    A marketplace reports a line after it has been paid, so the payment may precede the line version
    by up to `seconds_before`, but follow it by at most `seconds_after`.
    """

    def process_batch(batch: MicroBatch, changes: DataFrame, feed: DataFrame) -> None:
        versions = parse_order_feed(feed, "id", "order_id", *_LINE_FIELDS).dropna(
            subset=["id", "order_id", "ts"]
        )
        records = union_by_name(
            versions.selectExpr(
                "id AS line_id", "order_id", "seq", "arrived", "ts", *_LINE_FIELDS
            ),
            extract_successful_payments(
                changes, "user_id", "payment_type", "callback_time"
            ),
        )
        records = with_order_history(
            batch, get_latest_by_key(records, ["line_id", "order_id", "ts"], "seq")
        )
        lines = join_lines_to_payments(
            records,
            read_dictionary(batch.spark, job.input_dir),
            seconds_before,
            seconds_after,
        )
        table = batch.table("marketplace_paid_lines", cluster_by="id")
        upserted = table.upsert(lines, ["id"])
        if publish:
            changed = with_new_seq(
                batch,
                lacking(upserted, table.matching(upserted, ["id"]), upserted.columns),
                "id",
            )
            timestamped = changed.withColumn("arrived", F.current_timestamp())
            batch.publish(
                PAID_LINE_TOPIC, as_messages(timestamped, "id", upserted.columns)
            )

    return job.start(
        "payment_success_facts",
        process_batch,
        job.input_stream(CHANGE_TOPIC),
        job.input_stream(ORDER_FEED),
    )


def payment_success_facts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Return one row per paid marketplace line, with the payer, payment time and payment type."""
    job = run_available_now(
        start_payment_success_facts, spark, input_dir, output_dir, restart_dir
    )
    return job.table("marketplace_paid_lines")


def build_order_payments(messages: DataFrame) -> DataFrame:
    """Return each order's latest insert as `placed` and its first successful payment time; either may be null."""
    fields = ["id", "order_id", "user_id", "total_amount", "payment_status"]
    changes = parse_shop_changes(
        messages, ["order_info", "payment_info"], fields, old=["payment_status"]
    )
    is_order = is_insert("order_info")
    records = (
        changes.filter("ts IS NOT NULL")
        .filter(is_order | is_successful_payment())
        .select(
            F.when(is_order, F.col("id"))
            .otherwise(F.col("order_id"))
            .alias("order_id"),
            F.when(is_order, F.struct("seq", "ts", "user_id", "total_amount")).alias(
                "placed"
            ),
            F.when(~is_order, F.col("ts")).alias("paid_ts"),
        )
    )
    orders = records.filter("order_id IS NOT NULL").groupBy("order_id")
    return orders.agg(
        F.max("placed").alias("placed"), F.min("paid_ts").alias("paid_ts")
    )


def _with_deadlines(orders: DataFrame, limit_seconds: int) -> DataFrame:
    return orders.filter("placed IS NOT NULL").select(
        "order_id",
        "placed.user_id",
        amount("placed.total_amount").alias("total_amount"),
        F.try_add("placed.ts", F.lit(limit_seconds)).alias("deadline_ts"),
        F.col("paid_ts").alias("late_paid_ts"),
    )


def start_payment_timeouts(
    job: Job, limit_seconds: int = PAYMENT_TIMEOUT_SECONDS
) -> StreamingQuery:
    """Start the query that maintains `payment_timeouts`. An alert is retracted if an on-time payment arrives later.

    A continuously running job alerts once a message arrives after an order's deadline. A job that
    stops at the end of its input treats all deadlines as expired.
    """

    def process_batch(
        batch: MicroBatch, order_payments: DataFrame, arrivals: DataFrame
    ) -> None:
        changed = _with_deadlines(order_payments, limit_seconds)
        _, stream_time = advance_high_water_mark(
            batch.state("stream_time"), arrivals, "second"
        )
        is_unpaid_or_late = F.expr("late_paid_ts IS NULL OR late_paid_ts > deadline_ts")
        is_expired = (
            (F.col("deadline_ts") < F.lit(stream_time)).eqNullSafe(True)
            if job.interval
            else F.lit(True)
        )

        pending_state = batch.state("waiting")
        unchanged = lacking(pending_state.stored(changed), changed, ["order_id"])
        pending_state.overwrite(
            union_by_name(changed, unchanged).filter(is_unpaid_or_late & ~is_expired)
        )
        alerts = batch.table("payment_timeouts", cluster_by="order_id")
        alerts.upsert(
            union_by_name(changed, unchanged.filter(is_expired)),
            ["order_id"],
            live=is_unpaid_or_late & is_expired,
        )

    job = job.with_state_store()
    messages = job.input_stream(CHANGE_TOPIC)
    arrivals = messages.select(F.unix_seconds("arrived").alias("second"))
    return job.start(
        "payment_timeouts",
        process_batch,
        build_order_payments(messages),
        arrivals,
        stateful=True,
    )


def payment_timeouts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Return the orders that were not paid within 15 minutes, with the late payment time, if any."""
    job = run_available_now(
        start_payment_timeouts, spark, input_dir, output_dir, restart_dir
    )
    # No batch runs without new messages, so expire any orders left pending by a continuously running job here.
    pending = job.state("payment_timeouts", "waiting")
    if not pending.isEmpty():
        Table(
            spark, f"{job.output_dir}/payment_timeouts", cluster_by="order_id"
        ).upsert(pending, ["order_id"])
    return job.table("payment_timeouts")
