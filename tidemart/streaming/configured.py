"""Helpers for jobs whose rules change at runtime."""

from pyspark.sql import DataFrame

from tidemart.functions.payloads import parse_payload
from tidemart.operators.joins import join_dimension
from tidemart.operators.keyed import union_by_name
from tidemart.sources.changes import parse_changes
from tidemart.sources.rules import (
    RuleKind,
    extract_rule_events,
    read_initial_rule_events,
)
from tidemart.sources.topics import MESSAGE_COLUMNS
from tidemart.streaming.job import MicroBatch


def get_rule_history(
    batch: MicroBatch, config_feed: DataFrame, kind: RuleKind
) -> DataFrame:
    """Persist this batch's rule events and return them with the initial rules and all earlier events."""
    history = batch.state("rule_events")
    new_events = history.append(extract_rule_events(config_feed, kind))
    return union_by_name(
        read_initial_rule_events(batch.spark, batch.job.input_dir, kind),
        history.stored(new_events),
        new_events,
    )


def parse_configured_table_changes(
    batch: MicroBatch, messages: DataFrame, rule_events: DataFrame
) -> DataFrame:
    """Report malformed messages, and fully parse only the changes to tables that have ever had a rule."""
    configured_tables = rule_events.selectExpr(
        "source_table AS table", "true AS has_rule"
    ).distinct()
    envelopes = parse_payload(messages, "table: string").select(
        *MESSAGE_COLUMNS, "malformed", "body.table"
    )
    matched_messages = batch.screen(
        join_dimension(envelopes, configured_tables, "table"), "has_rule"
    )
    return parse_changes(matched_messages.select(*MESSAGE_COLUMNS))
