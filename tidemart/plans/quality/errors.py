"""Metrics on errors reported by the client app."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.payloads import may_contain_any
from tidemart.operators.joins import null_safe_join
from tidemart.operators.keyed import get_earliest_by_key
from tidemart.sources.logs import parse_valid_logs
from tidemart.sources.topics import LOG_TOPIC, read_messages


def app_error_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the error rate, affected device count and most common error code per day and app version."""
    messages = read_messages(spark, input_dir, LOG_TOPIC)
    group_keys = ["dt", "vc"]
    device_counts = (
        parse_valid_logs(messages, "vc", "has_err")
        .groupBy(*group_keys, "mid")
        .agg(F.count("*").alias("logs"), F.count_if("has_err").alias("errors"))
    )
    rates = device_counts.groupBy(*group_keys).agg(
        F.sum("logs").alias("log_ct"),
        F.sum("errors").alias("err_ct"),
        (F.sum("errors") / F.sum("logs")).alias("err_rate"),
        F.count("*").alias("device_ct"),
        F.count_if(F.col("errors") > 0).alias("err_device_ct"),
    )
    errors = parse_valid_logs(
        messages.filter(may_contain_any("err")), "vc", "error_code"
    ).filter("error_code IS NOT NULL")
    top_errors = get_earliest_by_key(
        errors.groupBy(*group_keys, "error_code").count(),
        group_keys,
        -F.col("count"),
        "error_code",
    )
    return null_safe_join(
        rates,
        top_errors.selectExpr(*group_keys, "error_code AS top_error_code"),
        group_keys,
        "left",
    )
