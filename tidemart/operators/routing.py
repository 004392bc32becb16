"""Match change records to the routing rule in effect at their arrival time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.functions.payloads import filter_map_keys
from tidemart.operators.joins import null_safe_join
from tidemart.sources.rules import RULE_FIELDS, RuleKind

_IS_RULE_EFFECTIVE = "(valid_from IS NULL OR valid_from <= arrived) AND (valid_to IS NULL OR arrived < valid_to)"


def build_rule_validity_periods(rule_events: DataFrame, kind: RuleKind) -> DataFrame:
    """Return each rule version with its validity period [`valid_from`, `valid_to`). Null means unbounded."""
    rule_window = Window.partitionBy(*kind.keys).orderBy("arrived", "seq")
    periods = rule_events.withColumns(
        {
            "valid_from": F.col("arrived"),
            "valid_to": F.lead("arrived").over(rule_window),
        }
    )
    return periods.filter("op != 'd'").select(*RULE_FIELDS, "valid_from", "valid_to")


def apply_rules(
    changes: DataFrame, rule_events: DataFrame, kind: RuleKind
) -> DataFrame:
    """Return changes that match a rule, with the rule's columns added and `data` filtered to its sink columns.

    Matching by arrival time rather than by batch ensures that rule changes never apply retroactively,
    even when the configuration feed is far ahead of a backlog of change records.
    """
    rules = (
        build_rule_validity_periods(rule_events, kind)
        .dropna(subset=["sink_table", "sink_columns"])
        .drop(*kind.unused)
    )
    rules = rules.withColumn("sink_columns", F.split("sink_columns", ","))
    keyed = changes.withColumns(
        {"source_table": F.col("table"), "source_type": F.col("type")}
    )
    routed = null_safe_join(keyed, rules, kind.keys).filter(_IS_RULE_EFFECTIVE)
    return routed.withColumn("data", filter_map_keys("data", F.col("sink_columns")))
