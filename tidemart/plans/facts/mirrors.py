"""Maintain current-state mirror tables from streams of upserts and deletes.

Spark's state store keeps the latest version of each key, including tombstones, so a late-arriving older version
cannot restore a deleted row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.numbers import amount, quantity
from tidemart.functions.text import folder_name
from tidemart.operators.keyed import get_latest_by_key
from tidemart.sources.changes import parse_changes, filter_row_changes
from tidemart.sources.order_feed import parse_keyed_versions
from tidemart.sources.topics import CHANGE_TOPIC, ORDER_FEED
from tidemart.streaming.job import MicroBatch, Job, run_available_now


def start_order_feed_compaction(job: Job) -> StreamingQuery:
    """Upsert into the table `live_order_lines`."""

    def process_batch(batch: MicroBatch, lines: DataFrame) -> None:
        table = batch.table("live_order_lines", cluster_by="msg_key")
        table.replace(
            lines.filter("NOT retracted").drop("retracted"), lines.select("msg_key")
        )

    job = job.with_state_store()
    id_cols = [
        "order_id",
        "sku_id",
        "user_id",
        "province_id",
        "activity_id",
        "coupon_id",
    ]
    versions = parse_keyed_versions(
        job.input_stream(ORDER_FEED), *id_cols, "sku_num", "split_total_amount"
    ).select(
        "msg_key",
        "seq",
        *id_cols,
        quantity("sku_num").alias("sku_num"),
        amount("split_total_amount").alias("split_total_amount"),
        "ts",
        "retracted",
    )
    return job.start(
        "order_feed_compaction",
        process_batch,
        get_latest_by_key(versions, ["msg_key"], "seq"),
        stateful=True,
    )


def order_feed_compaction(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Return the active marketplace order lines: each key's last delivered version, unless it was retracted."""
    return run_available_now(
        start_order_feed_compaction, spark, input_dir, output_dir, restart_dir
    ).table("live_order_lines")


def start_source_table_mirror(job: Job) -> StreamingQuery:
    """Upsert into `source_tables`, partitioned by source table. Fields are stored as a map to allow schema evolution."""

    def process_batch(batch: MicroBatch, latest_versions: DataFrame) -> None:
        latest_versions = latest_versions.select(
            folder_name("source_table").alias("mirror"), "*"
        )
        table = batch.table("source_tables", split_by="mirror", cluster_by="id")
        table.replace(
            latest_versions.filter("change_type != 'delete'"),
            latest_versions.select("mirror", "source_table", "id"),
        )

    job = job.with_state_store()
    changes = filter_row_changes(
        parse_changes(job.input_stream(CHANGE_TOPIC)).withColumn(
            "id", F.col("data")["id"]
        )
    )
    versions = changes.selectExpr(
        "table AS source_table", "id", "seq", "ts", "type AS change_type", "data"
    )
    return job.start(
        "source_table_mirror",
        process_batch,
        get_latest_by_key(versions, ["source_table", "id"], "ts", "seq"),
        stateful=True,
    )


def source_table_mirror(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Mirror every shop table in event-time order, and return the metadata of each row's latest change."""
    mirrored_rows = run_available_now(
        start_source_table_mirror, spark, input_dir, output_dir, restart_dir
    ).table("source_tables")
    return mirrored_rows.selectExpr(
        "source_table",
        "id",
        "seq",
        "ts",
        "change_type",
        "size(array_compact(map_values(data))) AS field_ct",
    )
