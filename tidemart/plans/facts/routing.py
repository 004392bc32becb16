"""Config-driven fact routing: each rule specifies the source, the target topic and the fields to include."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.columns import columns_to_camel_case
from tidemart.functions.payloads import json_to_map, parse_payload
from tidemart.operators.joins import null_safe_join
from tidemart.operators.keyed import union_by_name, sum_by
from tidemart.operators.routing import apply_rules, build_rule_validity_periods
from tidemart.session import new_scratch_path
from tidemart.sinks.editions import publish_edition
from tidemart.sinks.table import save_table
from tidemart.sources.rules import (
    DIMENSION_RULES,
    FACT_RULES,
    RULE_FIELDS,
    RuleKind,
    read_rule_events,
)
from tidemart.sources.topics import CHANGE_TOPIC, read_messages
from tidemart.streaming.configured import (
    parse_configured_table_changes,
    get_rule_history,
)
from tidemart.streaming.job import MicroBatch, Job, run_available_now

ROUTED_TOPICS = "routed"


def start_fact_routing(job: Job, expected: Sequence[str] = ()) -> StreamingQuery:
    """Start the query that appends each routed change's selected fields as JSON to the `routed/<sink_table>` topic.

    Records are keyed by the row id if the rule selects it. The `expected` topics are created even if they are empty.
    """

    def process_batch(
        batch: MicroBatch, messages: DataFrame, config_feed: DataFrame
    ) -> None:
        rule_events = get_rule_history(batch, config_feed, FACT_RULES)
        routed = apply_rules(
            parse_configured_table_changes(batch, messages, rule_events),
            rule_events,
            FACT_RULES,
        )
        records = routed.selectExpr(
            "seq",
            "arrived",
            "data['id'] AS msg_key",
            "to_json(data) AS payload",
            "sink_table AS topic",
        )
        batch.route(ROUTED_TOPICS, records, expected)

    return job.start(
        "fact_routing",
        process_batch,
        job.input_stream(CHANGE_TOPIC),
        job.config_stream(),
    )


def fact_routing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Route changes to topics by source table and change type, and return one row per field written."""
    job = run_available_now(
        start_fact_routing, spark, input_dir, output_dir, restart_dir
    )
    records = job.topic(ROUTED_TOPICS, "topic string")
    fields = F.explode(json_to_map("payload")).alias("field_name", "field_value")
    return records.select("seq", F.col("topic").alias("sink_table"), fields)


def _read_current_rules(
    spark: SparkSession, input_dir: str, kind: RuleKind
) -> DataFrame:
    rules = build_rule_validity_periods(
        read_rule_events(spark, input_dir, kind), kind
    ).filter("valid_to IS NULL")
    return rules.select(F.lit(kind.table).alias("config_table"), *RULE_FIELDS)


def routing_rules_current(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the active dimension and fact rules, each with the number of changes it would match.

    A rule that matches nothing usually has a misspelt table or type. The rules are also exported to
    `routing_rules_export` as JSON Lines with camelCase field names, for services that display or edit them.
    """
    output_dir = output_dir or new_scratch_path(spark)
    rules = union_by_name(
        *[
            _read_current_rules(spark, input_dir, kind)
            for kind in (DIMENSION_RULES, FACT_RULES)
        ]
    )
    changes = parse_payload(
        read_messages(spark, input_dir, CHANGE_TOPIC), "table: string, type: string"
    )
    change_counts = (
        changes.groupBy("body.table", "body.type")
        .count()
        .selectExpr(
            f"stack(2, '{FACT_RULES.table}', type, '{DIMENSION_RULES.table}', NULL) AS (config_table, source_type)",
            "table AS source_table",
            "count AS change_ct",
        )
    )
    join_keys = ["config_table", "source_table", "source_type"]
    rules_with_counts = null_safe_join(
        rules, sum_by(change_counts, join_keys), join_keys, "left"
    ).fillna({"change_ct": 0})
    saved_rules = save_table(rules_with_counts, output_dir, "routing_rules")
    publish_edition(
        spark,
        f"{output_dir}/routing_rules_export",
        columns_to_camel_case(saved_rules).write.json,
    )
    return saved_rules
