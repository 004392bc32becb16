"""Enrich order lines with their order, activity and coupon.

The four tables are written in one transaction, but their CDC records arrive in any order and
sometimes hours apart. Each batch therefore rebuilds the affected lines from their full history.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.payloads import to_json_record, may_contain_any
from tidemart.operators.joins import null_safe_join, join_dimension
from tidemart.operators.keyed import get_earliest_by_key, get_latest_by_key
from tidemart.operators.time_joins import aggregate_interval_matches
from tidemart.sinks.topics import as_messages
from tidemart.sources.changes import parse_shop_changes
from tidemart.sources.topics import CHANGE_TOPIC
from tidemart.streaming.job import MicroBatch, Job, run_available_now
from tidemart.streaming.state import require_topic_order, with_order_history

DETAIL = "order_detail"
ORDER = "order_info"
ACTIVITY = "order_detail_activity"
COUPON = "order_detail_coupon"

# Maximum event-time difference between records of the same transaction.
JOIN_TOLERANCE_SECONDS = 5

ORDER_LINE_TABLE = "order_lines"
ORDER_LINE_TOPIC = "order_line_upserts"
CHANGELOG_TOPIC = "order_line_changelog"

LINE_FIELDS = (
    "id",
    "order_id",
    "sku_id",
    "user_id",
    "province_id",
    "activity_id",
    "activity_rule_id",
    "coupon_id",
    "sku_name",
    "order_price",
    "sku_num",
    "create_time",
    "split_total_amount",
    "split_activity_amount",
    "split_coupon_amount",
)
CHANGELOG_FIELDS = (
    "order_id",
    "user_id",
    "activity_id",
    "coupon_id",
    "split_total_amount",
)

JOINED_FIELDS_BY_TABLE = {
    ORDER: ("user_id", "province_id"),
    ACTIVITY: ("activity_id", "activity_rule_id"),
    COUPON: ("coupon_id",),
}


def extract_order_records(messages: DataFrame, *fields: str) -> DataFrame:
    """Return the inserts into the four order tables, with the join keys `line_id` and `order_id`."""
    fields = [field for field in fields if field not in ("id", "order_id")]
    changes = parse_shop_changes(
        messages.filter(may_contain_any("insert")),
        [DETAIL, *JOINED_FIELDS_BY_TABLE],
        ["id", "order_id", "order_detail_id", *fields],
    )
    records = changes.filter("type = 'insert'").selectExpr(
        "table",
        f"CASE table WHEN '{DETAIL}' THEN id WHEN '{ORDER}' THEN NULL ELSE order_detail_id END AS line_id",
        f"CASE table WHEN '{DETAIL}' THEN order_id WHEN '{ORDER}' THEN id END AS order_id",
        "seq",
        "arrived",
        "ts",
        *fields,
    )
    return records.filter(f"IF(table = '{ORDER}', order_id, line_id) IS NOT NULL")


def _is_from_table(table: str) -> Column:
    return F.col("table") == table


def enrich_order_lines(
    records: DataFrame, match_seconds: int = JOIN_TOLERANCE_SECONDS
) -> DataFrame:
    """Return one row per line that has an order within `match_seconds`, with its activity and coupon if present.

    If several records match, the last one delivered is used. `seq` and `arrived` are the maximums across
    the joined records, and `detail_seq` is the `seq` of the detail record.
    """
    structs_by_table = {
        table: F.when(_is_from_table(table), F.struct("seq", "arrived", *fields)).alias(
            table
        )
        for table, fields in JOINED_FIELDS_BY_TABLE.items()
    }
    orders = records.filter(_is_from_table(ORDER)).select(
        "order_id", "ts", structs_by_table[ORDER]
    )
    promotions = records.filter(_is_from_table(ACTIVITY) | _is_from_table(COUPON))
    promotions = promotions.select(
        "line_id", "ts", structs_by_table[ACTIVITY], structs_by_table[COUPON]
    )

    details = records.filter(_is_from_table(DETAIL))
    interval_bounds = (-match_seconds, match_seconds)
    matched_orders = aggregate_interval_matches(
        details, orders, "order_id", "ts", *interval_bounds
    )
    matched_promotions = aggregate_interval_matches(
        details, promotions, "line_id", "ts", *interval_bounds
    )
    lines = get_latest_by_key(
        null_safe_join(details, matched_orders, ["order_id", "ts"]), ["line_id"], "seq"
    )
    lines = null_safe_join(lines, matched_promotions, ["line_id", "ts"], "left")

    joined_cols = {
        field: F.col(table)[field]
        for table, fields in JOINED_FIELDS_BY_TABLE.items()
        for field in fields
    }
    delivery_cols = {
        name: F.greatest(name, *[f"{table}.{name}" for table in structs_by_table])
        for name in ("seq", "arrived")
    }
    detail_cols = {"id": F.col("line_id"), "detail_seq": F.col("seq")}
    return lines.withColumns(detail_cols | joined_cols | delivery_cols).select(
        *LINE_FIELDS, "ts", "detail_seq", *delivery_cols
    )


def start_order_detail_facts(
    job: Job, match_seconds: int = JOIN_TOLERANCE_SECONDS, publish: bool = False
) -> StreamingQuery:
    """Upsert into the table `order_lines`; with `publish`, also append each upsert to `order_line_upserts`."""

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        records = extract_order_records(messages, *LINE_FIELDS).filter("ts IS NOT NULL")
        records = get_latest_by_key(
            records, ["table", "line_id", "order_id", "ts"], "seq"
        )
        lines = enrich_order_lines(with_order_history(batch, records), match_seconds)
        upserted_lines = batch.table(ORDER_LINE_TABLE, cluster_by="id").upsert(
            lines, ["id"]
        )
        if publish:
            batch.publish(
                ORDER_LINE_TOPIC,
                as_messages(upserted_lines, "id", [*LINE_FIELDS, "ts"]),
            )

    return job.start(
        "order_detail_facts", process_batch, job.input_stream(CHANGE_TOPIC)
    )


def order_detail_facts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Maintain one denormalized row per order line, updating it when a related record arrives late."""
    job = run_available_now(
        start_order_detail_facts, spark, input_dir, output_dir, restart_dir
    )
    return job.table(ORDER_LINE_TABLE).select(*LINE_FIELDS, "ts")


def build_line_changelog(records: DataFrame) -> DataFrame:
    """Build the changelog messages triggered by `fresh` records, using each line's first record from every table.

    A line is emitted once both its detail and its order have arrived. A later activity or coupon
    retracts and re-emits it. A retraction has a null payload and carries the retracted record in the
    `withdrawn` header.
    """

    def get_first_record(table: str, *fields: str) -> Column:
        cause = F.struct("seq", "arrived", "fresh").alias("cause")
        return F.min_by(
            F.struct(cause, *fields), F.when(_is_from_table(table), F.col("seq"))
        )

    lines = (
        records.filter(~_is_from_table(ORDER))
        .groupBy(F.col("line_id").alias("id"))
        .agg(
            get_first_record(DETAIL, "order_id", "split_total_amount").alias("detail"),
            get_first_record(ACTIVITY, "activity_id").alias("activity"),
            get_first_record(COUPON, "coupon_id").alias("coupon"),
        )
    )
    orders = (
        records.filter(_is_from_table(ORDER))
        .groupBy("order_id")
        .agg(get_first_record(ORDER, "user_id").alias("placed"))
    )
    lines = join_dimension(
        lines.select("*", "detail.order_id"), orders, "order_id", "inner"
    )
    changelog = (
        lines.selectExpr("*", "greatest(detail.cause, placed.cause) AS issued")
        .selectExpr("*", "inline(array(issued, activity.cause, coupon.cause))")
        .selectExpr("*", "explode(array('-', '+')) AS op")
        .filter("fresh AND (seq > issued.seq OR (seq = issued.seq AND op = '+'))")
    )
    # An insert includes records up to its own seq; a retraction repeats the previous insert.
    max_visible_seq = F.expr("IF(op = '+', seq, seq - 1)")
    changelog = changelog.select(
        "*",
        "placed.user_id",
        "detail.split_total_amount",
        F.when(
            F.col("activity.cause.seq") <= max_visible_seq,
            F.col("activity.activity_id"),
        ).alias("activity_id"),
        F.when(
            F.col("coupon.cause.seq") <= max_visible_seq, F.col("coupon.coupon_id")
        ).alias("coupon_id"),
    )
    return changelog.withColumn(
        "record", to_json_record("id", *CHANGELOG_FIELDS)
    ).selectExpr(
        "seq",
        "arrived",
        "id AS msg_key",
        "IF(op = '+', record, NULL) AS payload",
        "IF(op = '-', record, NULL) AS withdrawn",
    )


def start_order_detail_changelog(job: Job) -> StreamingQuery:
    """Append to the upsert topic `order_line_changelog`. At equal seq, a retraction comes first."""

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        require_topic_order(batch, messages)
        records = get_earliest_by_key(
            extract_order_records(messages, *CHANGELOG_FIELDS),
            ["table", "line_id", "order_id"],
            "seq",
        )
        batch.publish(
            CHANGELOG_TOPIC, build_line_changelog(with_order_history(batch, records))
        )

    return job.start(
        "order_detail_changelog", process_batch, job.input_stream(CHANGE_TOPIC)
    )


def order_detail_changelog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Publish order lines without waiting for their promotions; return each insert (+) and retraction (-)."""
    job = run_available_now(
        start_order_detail_changelog, spark, input_dir, output_dir, restart_dir
    )
    return job.topic(CHANGELOG_TOPIC, "withdrawn string").select(
        F.col("msg_key").alias("id"),
        "seq",
        F.expr("IF(payload IS NULL, '-', '+') AS op"),
        F.json_tuple(F.coalesce("payload", "withdrawn"), *CHANGELOG_FIELDS).alias(
            *CHANGELOG_FIELDS
        ),
    )
