"""Repair the new-visitor flag.

The app sets `is_new` from local storage, so a wiped device is reported as new again. The first valid flag
received from a device determines its first visit date, and new-visitor flags on other dates are reset.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators.joins import join_dimension
from tidemart.operators.keyed import union_by_name
from tidemart.sinks.table import save_table
from tidemart.sources.logs import parse_valid_logs
from tidemart.sources.topics import LOG_TOPIC, read_messages
from tidemart.streaming.job import MicroBatch
from tidemart.streaming.state import get_first_rows_for_new_keys

_HAS_IS_NEW_FLAG = "is_new IN ('0', '1')"
# A device first seen as a returning visitor is assigned the previous day as its first visit date.
_FIRST_DAY = "IF(is_new = '1', dt, date_sub(dt, 1))"


def update_first_visit_dates(
    batch: MicroBatch, logs: DataFrame, known_devices: DataFrame | None = None
) -> DataFrame:
    """Store and return the first visit date (`first_dt`) of each device with a valid flag in this batch's valid logs.

    When starting partway through the log, pass `known_devices` with `mid` and `first_dt` to seed the state.
    """
    state = batch.state("first_days", cluster_by="mid")
    candidates = logs.filter(_HAS_IS_NEW_FLAG).selectExpr(
        "mid", "seq", f"{_FIRST_DAY} AS first_dt"
    )
    if known_devices is not None and batch.id == 0:
        candidates = union_by_name(
            candidates, known_devices.select("mid", "first_dt").dropna()
        )
    existing = batch.cache_after_first(state.matching(candidates, ["mid"]))
    return (
        state.append(get_first_rows_for_new_keys(candidates, existing, ["mid"]))
        .unionByName(existing)
        .drop("seq")
    )


def repair_is_new(logs: DataFrame, first_visit_dates: DataFrame) -> DataFrame:
    """Reset incorrect new-visitor flags to '0' and mark them `repaired`. Only rows flagged as new are joined."""
    flagged_new = join_dimension(logs.filter("is_new = '1'"), first_visit_dates, "mid")
    flagged_new = flagged_new.withColumn(
        "repaired", F.expr("dt IS DISTINCT FROM first_dt")
    ).drop("first_dt")
    other_logs = logs.filter("is_new IS DISTINCT FROM '1'").withColumn(
        "repaired", F.lit(False)
    )
    return other_logs.unionByName(
        flagged_new.withColumn("is_new", F.expr("IF(repaired, '0', '1')"))
    )


def device_first_visit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each device's first visit date, with counts of its logs and its new-visitor, repaired and invalid flags."""
    logs = parse_valid_logs(read_messages(spark, input_dir, LOG_TOPIC), "is_new")
    daily_stats = logs.groupBy("mid", "dt").agg(
        F.expr(f"min(seq) FILTER (WHERE {_HAS_IS_NEW_FLAG}) AS first_seq"),
        F.expr(
            f"min_by({_FIRST_DAY}, seq) FILTER (WHERE {_HAS_IS_NEW_FLAG}) AS first_dt"
        ),
        F.expr("count(*) AS log_ct"),
        F.expr("count_if(is_new = '1') AS claim_ct"),
        F.expr(f"count_if({_HAS_IS_NEW_FLAG}) AS flag_ct"),
    )
    device_stats = daily_stats.groupBy("mid").agg(
        F.expr("min_by(first_dt, first_seq) AS first_dt"),
        F.expr("sum(log_ct) AS log_ct"),
        F.expr("sum(claim_ct) AS claimed_new_ct"),
        F.expr("sum(log_ct - flag_ct) AS bad_flag_ct"),
        F.expr(
            "collect_list(struct(dt, claim_ct)) FILTER (WHERE claim_ct > 0) AS claim_days"
        ),
    )
    first_visits = device_stats.selectExpr(
        "mid",
        "first_dt",
        "log_ct",
        "claimed_new_ct",
        "aggregate(claim_days, 0L, (total, day) -> total + IF(day.dt <=> first_dt, 0, day.claim_ct)) AS repaired_ct",
        "bad_flag_ct",
    )
    return save_table(first_visits, output_dir, "device_first_visit")
