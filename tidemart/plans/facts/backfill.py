"""Backfill fact topics whose routing rules have changed since their records were published."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.payloads import to_json_record, filter_map_keys
from tidemart.functions.text import folder_name
from tidemart.operators.joins import null_safe_join
from tidemart.operators.routing import build_rule_validity_periods
from tidemart.sinks.table import save_table
from tidemart.sources.changes import parse_changes
from tidemart.sources.rules import FACT_RULES, read_rule_events
from tidemart.sources.topics import CHANGE_TOPIC, read_messages

_PAST_RULE = "get(filter(rules, r -> (r.valid_from > arrived OR r.valid_to <= arrived) IS NOT TRUE), 0) AS past"
_FINAL_RULE = "get(filter(rules, r -> r.valid_to IS NULL), 0) AS due"
_CORRECTION_ACTION = "CASE WHEN past_fields IS NULL THEN 'add' WHEN due_fields IS NULL THEN 'withdraw' ELSE 'replace' END"


def _get_routed_fields(rule_col: str) -> Column:
    """Return the fields of `data` that the rule in `rule_col` routes to the row's `sink_table`."""
    matches_sink = F.col(f"{rule_col}.sink_table") == F.col("sink_table")
    return F.when(
        matches_sink, filter_map_keys("data", F.split(f"{rule_col}.sink_columns", ","))
    )


def _format_field_names(fields: Column) -> Column:
    return F.when(
        F.size(fields) > 0,
        F.array_join(F.sort_array(F.array_distinct(F.map_keys(fields))), ","),
    )


def compute_rule_corrections(changes: DataFrame, rule_events: DataFrame) -> DataFrame:
    """Return one row per change and topic where the final rules route different fields than the rules at arrival.

    Each change joins to a single row holding its rule's full history, which avoids join fan-out and regrouping.
    """
    history = F.collect_list(
        F.struct("valid_from", "valid_to", "sink_table", "sink_columns")
    )
    rules = (
        build_rule_validity_periods(rule_events, FACT_RULES)
        .groupBy(*FACT_RULES.keys)
        .agg(history)
        .toDF("table", "type", "rules")
    )
    changes_with_rules = null_safe_join(changes, rules, ["table", "type"]).selectExpr(
        "seq", "data", _PAST_RULE, _FINAL_RULE
    )
    topics = F.array_distinct(
        F.array_compact(F.array("past.sink_table", "due.sink_table"))
    )
    routed = changes_with_rules.withColumn("sink_table", F.explode(topics)).select(
        "seq",
        "sink_table",
        _format_field_names(_get_routed_fields("past")).alias("past_fields"),
        _format_field_names(_get_routed_fields("due")).alias("due_fields"),
        _get_routed_fields("due").alias("data"),
    )
    return routed.filter("NOT past_fields <=> due_fields").withColumn(
        "action", F.expr(_CORRECTION_ACTION)
    )


def fact_rule_backfill(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all changes, and write the records to add, withdraw or replace in each fact topic.

    `fact_corrections` is partitioned by topic. Each `payload` is a JSON object with the change's `seq`, the `action`
    and the corrected `data`. Every run overwrites the previous run's corrections.
    """
    changes = parse_changes(read_messages(spark, input_dir, CHANGE_TOPIC))
    columns = ["seq", "sink_table", "action", "past_fields", "due_fields"]
    corrected_data = F.expr("IF(action = 'withdraw', NULL, data) AS data")
    corrections = compute_rule_corrections(
        changes, read_rule_events(spark, input_dir, FACT_RULES)
    ).select(
        *columns,
        to_json_record("seq", "action", corrected_data).alias("payload"),
        folder_name("sink_table").alias("topic"),
    )
    return save_table(
        corrections, output_dir, "fact_corrections", split_by="topic"
    ).select(columns)
