"""Order reconciliation and missed-join checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.clock import HOUR
from tidemart.functions.numbers import amount, sum_money
from tidemart.operators.keyed import get_latest_by_key
from tidemart.operators.time_joins import as_of_join
from tidemart.plans.facts.order_lines import (
    ACTIVITY,
    COUPON,
    DETAIL,
    JOIN_TOLERANCE_SECONDS,
    ORDER,
    extract_order_records,
)
from tidemart.session import materialize
from tidemart.sources.changes import (
    is_insert,
    is_successful_payment,
    parse_shop_changes,
)
from tidemart.sources.topics import CHANGE_TOPIC, read_messages

_MISMATCH_REASON = """CASE
    WHEN line_ct = 0 THEN 'no_lines'
    WHEN line_amount != total_amount THEN 'line_mismatch'
    WHEN payment_ct > 1 THEN 'paid_twice'
    WHEN payment_ct = 1 AND paid_amount != total_amount THEN 'payment_mismatch'
END"""


def order_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return orders that do not reconcile with their lines or payments, each with its first failed check."""
    messages = read_messages(spark, input_dir, CHANGE_TOPIC)
    fields = ["id", "order_id", "total_amount", "split_total_amount", "payment_status"]
    changes = parse_shop_changes(
        messages, [ORDER, DETAIL, "payment_info"], fields, old=["payment_status"]
    )
    changes = changes.dropna(subset=["id", "ts"]).filter(
        is_insert(ORDER) | is_insert(DETAIL) | is_successful_payment()
    )
    records = changes.select(
        "table",
        "id",
        "seq",
        F.expr(f"IF(table = '{ORDER}', id, order_id) AS order_id"),
        amount(
            F.expr(f"IF(table = '{DETAIL}', split_total_amount, total_amount)")
        ).alias("amount"),
    )

    def build_aggregates(
        table: str, count_alias: str, amount_alias: str
    ) -> list[Column]:
        is_from_table = F.col("table") == table
        return [
            F.count_if(is_from_table).alias(count_alias),
            sum_money(F.when(is_from_table, F.col("amount"))).alias(amount_alias),
        ]

    orders = (
        get_latest_by_key(records, ["table", "id"], "seq")
        .groupBy("order_id")
        .agg(
            *build_aggregates(ORDER, "order_ct", "total_amount"),
            *build_aggregates(DETAIL, "line_ct", "line_amount"),
            *build_aggregates("payment_info", "payment_ct", "paid_amount"),
        )
    )
    return orders.selectExpr(
        "order_id",
        f"{_MISMATCH_REASON} AS problem",
        "total_amount",
        "line_ct",
        "line_amount",
        "payment_ct",
        "paid_amount",
    ).filter("order_ct > 0 AND problem IS NOT NULL")


def _union_time_reversed(df: DataFrame) -> DataFrame:
    """Duplicate each row with a negated timestamp, so one backward as-of join finds the previous and next match."""
    bidirectional = df.withColumn("way", F.explode(F.lit([1, -1])))
    join_key = F.when(
        F.col("link").isNotNull(), F.concat_ws(":", "way", "partner_table", "link")
    )
    return bidirectional.withColumns(
        {"search": join_key, "ts": F.try_multiply("ts", "way")}
    ).drop("way", "link")


def order_join_misses(
    spark: SparkSession, input_dir: str, match_seconds: int = JOIN_TOLERANCE_SECONDS
) -> DataFrame:
    """Return lines whose order, activity or coupon exists only outside the join tolerance, with the smallest time gap.

    Lines with no order at all are included with a null gap.
    """
    records = materialize(
        extract_order_records(read_messages(spark, input_dir, CHANGE_TOPIC)).filter(
            "ts IS NOT NULL"
        )
    )
    lines = get_latest_by_key(
        records.filter(F.col("table") == DETAIL), ["line_id"], "seq"
    ).selectExpr(
        "line_id AS id",
        "order_id",
        "ts",
        f"stack(3, '{ORDER}', order_id, '{ACTIVITY}', line_id, '{COUPON}', line_id) AS (partner_table, link)",
    )
    candidates = records.filter(F.col("table") != DETAIL).selectExpr(
        "table AS partner_table", "coalesce(line_id, order_id) AS link", "ts"
    )
    candidates = _union_time_reversed(candidates).selectExpr(
        "search", "ts", "ts AS partner_ts"
    )
    nearest_matches = as_of_join(
        _union_time_reversed(lines), candidates, "search", "ts", span=HOUR
    )
    min_gap = F.min(F.try_subtract("ts", "partner_ts"))
    gaps = nearest_matches.groupBy("id", "partner_table", "order_id").agg(
        min_gap.alias("gap_seconds")
    )
    is_orphan = F.col("gap_seconds").isNull() & (F.col("partner_table") == ORDER)
    return gaps.filter((F.col("gap_seconds") > match_seconds) | is_orphan)
