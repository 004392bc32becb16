"""Marketplace revenue pipeline: upsert topic of paid order lines -> totals per day and payment type."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.clock import shop_day
from tidemart.functions.numbers import MONEY_TYPE, amount_or_zero
from tidemart.operators.joins import null_safe_join
from tidemart.operators.keyed import (
    merge_partial_sums,
    get_latest_by_key,
    union_by_name,
    sum_by,
)
from tidemart.plans.facts.payments import PAID_LINE_TOPIC, start_payment_success_facts
from tidemart.sources.order_feed import parse_order_feed
from tidemart.streaming.job import MicroBatch, Job, run_layers_available_now

_GROUP_KEYS = ["dt", "payment_type_code"]
_MEASURES = ["line_ct", "order_ct", "payer_ct", "paid_amount"]


def _build_line_changes(batch: MicroBatch, upserts: DataFrame) -> DataFrame:
    """Build a changelog with each line's new record (`line_ct` 1) and a retraction of its previous record (-1)."""
    fields = ["id", "order_id", "user_id", "payment_type_code", "payment_type_name"]
    records = parse_order_feed(upserts, *fields, "split_total_amount").select(
        "seq",
        *fields,
        shop_day("ts").alias("dt"),
        amount_or_zero("split_total_amount").alias("amount"),
    )
    line_state = batch.state("lines", cluster_by="id")
    new_lines = line_state.append(get_latest_by_key(records, ["id"], "seq"))
    previous_lines = batch.cache_after_first(
        get_latest_by_key(line_state.matching(new_lines, ["id"]), ["id"], "seq")
    )
    return union_by_name(
        new_lines.selectExpr("*", "1L AS line_ct"),
        previous_lines.selectExpr("*", "-1L AS line_ct"),
    )


def _compute_distinct_count_deltas(batch: MicroBatch, changes: DataFrame) -> DataFrame:
    """Return deltas of +1 when an order or payer gains its first line in a group and -1 when it loses its last."""
    member_keys = [*_GROUP_KEYS, "role", "member"]
    members = changes.selectExpr(
        *_GROUP_KEYS,
        "stack(2, 'order', order_id, 'payer', user_id) AS (role, member)",
        "line_ct",
    )
    member_state = batch.state("members", split_by="dt", cluster_by="member")
    deltas = member_state.append(
        sum_by(members.filter("member IS NOT NULL"), member_keys).filter("line_ct != 0")
    )
    line_counts = sum_by(
        union_by_name(
            deltas,
            member_state.matching(deltas, member_keys).withColumnRenamed(
                "line_ct", "before_ct"
            ),
        ),
        member_keys,
    )
    delta_expr = "bigint(before_ct + line_ct > 0) - bigint(before_ct > 0)"
    return line_counts.selectExpr(
        *_GROUP_KEYS,
        *[
            f"IF(role = '{role}', {delta_expr}, 0) AS {role}_ct"
            for role in ("order", "payer")
        ],
    )


def start_daily_takings(job: Job) -> StreamingQuery:
    """Start the query that maintains `daily_takings` from the paid lines topic. Rows with no lines left are deleted."""

    def process_batch(batch: MicroBatch, upserts: DataFrame) -> None:
        changes = _build_line_changes(batch, upserts)
        amount_deltas = changes.selectExpr(
            *_GROUP_KEYS,
            "line_ct",
            f"CAST(amount * line_ct AS {MONEY_TYPE}) AS paid_amount",
        )
        deltas = sum_by(
            union_by_name(
                amount_deltas, _compute_distinct_count_deltas(batch, changes)
            ),
            _GROUP_KEYS,
        )
        type_names = changes.filter("line_ct > 0").select(
            *_GROUP_KEYS, "payment_type_name", "seq"
        )

        target_table = batch.table("daily_takings", split_by="dt")
        existing = target_table.matching(
            changes, _GROUP_KEYS, like=union_by_name(deltas, type_names.drop("seq"))
        )
        totals = merge_partial_sums(
            union_by_name(deltas, existing.drop("payment_type_name")), _GROUP_KEYS
        )
        updates = null_safe_join(
            totals,
            get_latest_by_key(
                union_by_name(type_names, existing.drop(*_MEASURES)), _GROUP_KEYS, "seq"
            ),
            _GROUP_KEYS,
        )
        target_table.upsert(
            updates.select(*_GROUP_KEYS, "payment_type_name", *_MEASURES),
            _GROUP_KEYS,
            live="line_ct > 0",
        )

    return job.start("daily_takings", process_batch, job.output_stream(PAID_LINE_TOPIC))


def paid_lines_topic_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Publish paid marketplace lines and maintain line, order, payer and amount totals per day and payment type.

    Republished lines are deduplicated, so each line counts once, under its latest payment.
    """
    layers = [
        [partial(start_payment_success_facts, publish=True)],
        [start_daily_takings],
    ]
    return run_layers_available_now(
        layers, spark, input_dir, output_dir, restart_dir
    ).table("daily_takings")
