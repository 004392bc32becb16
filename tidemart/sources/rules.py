"""Routing rules that map source tables to dimensions or fact topics and select their fields.

Stored rules and later changes are normalized to a common rule event schema. A stored rule is a
snapshot event with a null arrival time, so it sorts before every change.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.payloads import parse_payload
from tidemart.sources.topics import input_path, read_topic

CONFIG_FEED = "config_feed"
RULE_FIELDS = (
    "source_table",
    "source_type",
    "sink_table",
    "sink_columns",
    "sink_row_key",
)

_RULE_SCHEMA = f"struct<{', '.join(f'{name}: string' for name in RULE_FIELDS)}>"
CONFIG_SCHEMA = f"seq bigint, arrived timestamp, config_table string, op string, row_before {_RULE_SCHEMA}, row_after {_RULE_SCHEMA}"


@dataclass(frozen=True)
class RuleKind:
    """A rule type, defined by its configuration table, key fields and unused fields."""

    table: str
    keys: tuple[str, ...]
    unused: tuple[str, ...]


DIMENSION_RULES = RuleKind(
    "table_process_dim", ("source_table",), unused=("source_type",)
)
FACT_RULES = RuleKind(
    "table_process_dwd", ("source_table", "source_type"), unused=("sink_row_key",)
)


def copy_rules_from_database(
    spark: SparkSession, url: str, properties: dict[str, str], input_dir: str
) -> None:
    """Initialize a new input directory with a snapshot of the rule tables, read over JDBC."""
    for kind in (DIMENSION_RULES, FACT_RULES):
        spark.read.jdbc(url, kind.table, properties=properties).write.parquet(
            input_path(input_dir, kind.table)
        )


def as_config_feed(messages: DataFrame) -> DataFrame:
    """Convert rule table CDC messages (`op`, `before`, `after`, `source`) to configuration feed records."""
    parsed = parse_payload(
        messages,
        f"op: string, before: {_RULE_SCHEMA}, after: {_RULE_SCHEMA}, source: struct<table: string>",
    )
    records = parsed.select(
        "seq", "arrived", "body.source.table", "body.op", "body.before", "body.after"
    )
    feed = records.toDF(
        "seq", "arrived", "config_table", "op", "row_before", "row_after"
    )
    return feed.dropna(subset=["config_table", "op"])


def read_initial_rule_events(
    spark: SparkSession, input_dir: str, kind: RuleKind
) -> DataFrame:
    """Read the rules in effect before the first message as snapshot events."""
    schema = ", ".join(f"{name} string" for name in RULE_FIELDS)
    rules = spark.read.schema(schema).parquet(input_path(input_dir, kind.table))
    events = rules.selectExpr(
        "bigint(NULL) AS seq",
        "timestamp(NULL) AS arrived",
        "'r' AS op",
        "struct(*) AS rule",
    )
    return _flatten_rule_events(events, kind)


def extract_rule_events(feed: DataFrame, kind: RuleKind) -> DataFrame:
    """Extract the rule events of the given kind from the configuration feed."""
    records = feed.filter(F.col("config_table") == kind.table)
    return _flatten_rule_events(
        records.withColumn("rule", F.expr("IF(op = 'd', row_before, row_after)")), kind
    )


def _flatten_rule_events(events: DataFrame, kind: RuleKind) -> DataFrame:
    fields = [
        f"string(NULL) AS {name}" if name in kind.unused else f"rule.{name}"
        for name in RULE_FIELDS
    ]
    return events.selectExpr("seq", "arrived", "op", *fields).dropna(
        subset=list(kind.keys)
    )


def read_rule_events(spark: SparkSession, input_dir: str, kind: RuleKind) -> DataFrame:
    """Read the initial rule snapshot and all subsequent change events."""
    feed = read_topic(spark, input_path(input_dir, CONFIG_FEED), CONFIG_SCHEMA)
    return read_initial_rule_events(spark, input_dir, kind).unionByName(
        extract_rule_events(feed, kind)
    )
