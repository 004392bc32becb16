"""Quarantine for messages that fail validation, stored unchanged so they can be repaired and replayed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators.joins import join_dimension
from tidemart.session import materialize, new_scratch_path
from tidemart.sinks.editions import publish_edition
from tidemart.sinks.table import save_table
from tidemart.sources.changes import IS_SHOP_DATABASE, BOOTSTRAP_MARKERS, parse_changes
from tidemart.sources.logs import OPTIONAL_FIELDS, parse_logs
from tidemart.sources.rules import DIMENSION_RULES, read_initial_rule_events
from tidemart.sources.topics import (
    CHANGE_TOPIC,
    LOG_TOPIC,
    MESSAGE_COLUMNS,
    read_messages,
)

_LOG_REJECTION_REASON = """CASE
    WHEN malformed IS NOT NULL THEN 'malformed'
    WHEN kind IS NULL THEN 'no_body'
    WHEN mid IS NULL THEN 'no_mid'
    WHEN ts IS NULL THEN 'no_ts'
    ELSE 'none'
END"""

# Changes skipped for other reasons are not errors: they are valid but not intended for a dimension.
QUARANTINE_REASONS = ("malformed", "no_data", "no_row_key")


def log_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid logs as a typed table; quarantine and return the rest with their first validation failure.

    A single pass writes both to `screened_logs`, in the partitions `status=valid` and `status=quarantined`, the
    latter subpartitioned by reason. The output is published only if its total row count matches the input.
    """
    messages = read_messages(spark, input_dir, LOG_TOPIC)
    logs = parse_logs(messages, "arrived", "msg_key", "payload", *OPTIONAL_FIELDS)
    logs = (
        logs.withColumn("reason", F.expr(_LOG_REJECTION_REASON))
        .drop("malformed")
        .withColumns(
            {
                "status": F.expr("IF(reason = 'none', 'valid', 'quarantined')"),
                "payload": F.expr("IF(reason = 'none', NULL, payload)"),
            }
        )
    )

    def write_and_verify(path: str) -> None:
        logs.write.partitionBy("status", "reason").parquet(path)
        stored_ct = spark.read.schema(logs.schema).parquet(path).count()
        input_ct = messages.count()
        if stored_ct != input_ct:
            raise RuntimeError(
                f"{input_ct} logs were read, but {stored_ct} were stored as valid or rejected."
            )

    published_path = publish_edition(
        spark,
        f"{output_dir or new_scratch_path(spark)}/screened_logs",
        write_and_verify,
    )
    stored_logs = spark.read.schema(logs.schema).parquet(published_path)
    return stored_logs.filter("status = 'quarantined'").select(
        "seq", "reason", "payload"
    )


def change_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each table's changes by how the dimension job would handle them, and quarantine invalid messages."""
    rules = read_initial_rule_events(spark, input_dir, DIMENSION_RULES)
    rules = rules.selectExpr(
        "source_table AS table", "sink_row_key", "true AS has_rule"
    )
    changes = join_dimension(
        parse_changes(read_messages(spark, input_dir, CHANGE_TOPIC)), rules, "table"
    )
    verdict = (
        F.when(F.col("malformed").isNotNull(), "malformed")
        .when(F.expr(f"({IS_SHOP_DATABASE}) IS NOT TRUE"), "other_database")
        .when(F.col("type").isin(*BOOTSTRAP_MARKERS), "marker")
        .when(F.expr("data IS NULL OR size(data) = 0"), "no_data")
        .when(F.col("has_rule").isNull(), "no_rule")
        .when(F.expr("data[sink_row_key] IS NULL"), "no_row_key")
        .otherwise("accepted")
    )
    invalid_message = F.when(
        F.col("verdict").isin(*QUARANTINE_REASONS), F.struct(*MESSAGE_COLUMNS)
    )
    classified = changes.withColumn("verdict", verdict).select(
        "verdict", "table", "seq", invalid_message.alias("message")
    )
    classified = materialize(classified)

    quarantined = classified.filter("message IS NOT NULL").select(
        "message.*", "verdict"
    )
    save_table(quarantined, output_dir, "change_quarantine", split_by="verdict")
    return classified.groupBy("verdict", F.col("table").alias("source_table")).agg(
        F.count("*").alias("message_ct"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
