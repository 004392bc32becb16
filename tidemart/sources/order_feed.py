"""Order line upsert topics: each payload is a version of a line, and a null payload (tombstone) retracts it."""

from pyspark.sql import DataFrame

from tidemart.sources.topics import parse_records


def parse_order_feed(messages: DataFrame, *fields: str) -> DataFrame:
    """Parse each message into seq, arrived, msg_key, retracted, malformed, ts (seconds) and string `fields`."""
    return parse_records(messages, *fields).selectExpr(
        "seq",
        "arrived",
        "msg_key",
        "payload IS NULL AS retracted",
        "IF(payload IS NULL, NULL, malformed) AS malformed",
        "ts",
        *fields,
    )


def parse_keyed_versions(messages: DataFrame, *fields: str) -> DataFrame:
    """Parse upserts and retractions, dropping malformed messages and those with a null `msg_key`."""
    return (
        parse_order_feed(messages, *fields)
        .filter("msg_key IS NOT NULL AND malformed IS NULL")
        .drop("malformed")
    )
