"""Field-level auditing and profiling of the CDC stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.numbers import compare_decimals
from tidemart.functions.payloads import may_contain_any
from tidemart.operators.ordered import with_previous
from tidemart.session import materialize
from tidemart.sources.changes import (
    IS_SHOP_DATABASE,
    parse_change_fields,
    parse_changes,
    filter_row_changes,
)
from tidemart.sources.topics import CHANGE_TOPIC, read_messages


def column_change_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per updated field, with its old and new values and the direction of any numeric change."""
    messages = read_messages(spark, input_dir, CHANGE_TOPIC).filter(
        may_contain_any("update")
    )
    updates = parse_changes(messages).filter(f"{IS_SHOP_DATABASE} AND type = 'update'")
    fields = updates.selectExpr(
        "*", "explode(old) AS (field_name, old_value)"
    ).selectExpr(
        "seq",
        "field_name",
        "table AS source_table",
        "data['id'] AS id",
        "ts",
        "old_value",
        "data[field_name] AS new_value",
    )
    comparison = compare_decimals(F.col("new_value"), F.col("old_value"))
    return fields.withColumn(
        "direction", F.get(F.lit(["down", "same", "up"]), comparison + 1)
    )


def change_gap_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect missing CDC records by finding updates whose old values do not match the row's previous change."""
    parsed = parse_change_fields(
        read_messages(spark, input_dir, CHANGE_TOPIC), ["id"], carry=["payload"]
    )
    # Shuffle payloads as raw JSON strings, which are much smaller than their parsed fields.
    changes = (
        filter_row_changes(parsed)
        .groupBy("table", "id", "ts", "type", "payload")
        .agg(F.min("seq").alias("seq"))
    )
    changes_with_previous = with_previous(
        materialize(changes), ["table", "id"], ["ts", "seq"], ["seq", "payload"]
    )
    updates = changes_with_previous.filter(
        "type = 'update' AND previous IS NOT NULL"
    ).withColumns(
        {
            "known": F.from_json("previous.payload", "data map<string, string>")[
                "data"
            ],
            "claimed": F.from_json("payload", "old map<string, string>")["old"],
        }
    )
    old_values = updates.selectExpr(
        "*", "explode(claimed) AS (field_name, claimed_value)"
    )
    return old_values.selectExpr(
        "seq",
        "field_name",
        "table AS source_table",
        "id",
        "previous.seq AS previous_seq",
        "claimed_value",
        "known[field_name] AS known_value",
    ).filter("claimed_value IS DISTINCT FROM known_value")


def change_field_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each source table's fields: occurrence, null and distinct counts, max length, first and last arrival."""
    changes = parse_changes(read_messages(spark, input_dir, CHANGE_TOPIC)).filter(
        f"{IS_SHOP_DATABASE} AND table IS NOT NULL"
    )
    fields = changes.selectExpr(
        "table AS source_table", "arrived", "explode(data) AS (field_name, value)"
    )
    return fields.groupBy("source_table", "field_name").agg(
        F.count("*").alias("present_ct"),
        F.count_if(F.col("value").isNull()).alias("null_ct"),
        F.count_distinct("value").alias("distinct_ct"),
        F.max(F.length("value")).alias("max_length"),
        F.min("arrived").alias("first_arrived"),
        F.max("arrived").alias("last_arrived"),
    )
