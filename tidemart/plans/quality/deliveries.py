"""Data quality checks on topic freshness and traffic volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    shop_day,
    shop_hour,
    millis_to_seconds,
)
from tidemart.operators.keyed import sum_by
from tidemart.operators.windows import window_start
from tidemart.sources.logs import extract_page_views
from tidemart.sources.topics import LOG_TOPIC, read_event_times, read_messages

BASELINE_DAYS = 7
# An hour is anomalous if it deviates from the baseline by this factor and by this many Poisson standard deviations.
ANOMALY_FACTOR = 2
ANOMALY_DEVIATIONS = 4


def topic_freshness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report message counts, missing or invalid event times, and ingestion lag per topic and arrival hour."""
    arrival_ts = F.unix_seconds("arrived")
    messages = read_event_times(spark, input_dir).withColumn(
        "lag", F.try_subtract(arrival_ts, "second")
    )
    return messages.groupBy(
        "topic",
        shop_day(arrival_ts).alias("dt"),
        shop_hour(arrival_ts).alias("hour_no"),
    ).agg(
        F.count("*").alias("message_ct"),
        F.count_if(F.col("second").isNull()).alias("untimed_ct"),
        F.count_if(F.col("lag") < 0).alias("ahead_ct"),
        F.count_if(F.col("lag") > MINUTE).alias("over_minute_ct"),
        F.count_if(F.col("lag") > HOUR).alias("over_hour_ct"),
        F.max("lag").alias("max_lag_seconds"),
    )


def traffic_anomalies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return hours whose page views are far above or below the same hour's average over the previous seven days.

    A surge suggests a flash sale or a crawler and a drop suggests an outage, so hours with no views are checked too.
    The evaluated range runs from one week after the first arrival to the last arrival, regardless of event time.
    """
    messages = read_messages(spark, input_dir, LOG_TOPIC)
    hourly_views = (
        extract_page_views(messages)
        .groupBy(window_start(millis_to_seconds("ts"), HOUR))
        .count()
        .toDF("hour", "views")
    )
    first_hour, last_hour = (
        messages.agg(window_start(F.unix_seconds(agg_fn("arrived")), HOUR)).scalar()
        for agg_fn in (F.min, F.max)
    )

    shifted_views = hourly_views.withColumn(
        "age", F.explode(F.lit(list(range(BASELINE_DAYS + 1))))
    ).selectExpr(
        f"hour + age * {DAY} AS hour",
        "IF(age = 0, views, 0) AS pv_ct",
        "IF(age > 0, views, 0) AS earlier_ct",
    )
    candidates = sum_by(shifted_views, ["hour"]).filter(
        F.col("hour").between(first_hour + BASELINE_DAYS * DAY, last_hour)
    )
    observed = F.col("pv_ct")
    baseline = F.col("earlier_ct") / BASELINE_DAYS
    anomaly_type = F.when(observed >= baseline * ANOMALY_FACTOR, "surge").when(
        observed * ANOMALY_FACTOR <= baseline, "drop"
    )
    is_significant = F.abs(observed - baseline) > ANOMALY_DEVIATIONS * F.sqrt(
        F.greatest(baseline, F.lit(1))
    )
    return candidates.filter(anomaly_type.isNotNull() & is_significant).select(
        shop_day("hour").alias("dt"),
        shop_hour("hour").alias("hour_no"),
        anomaly_type.alias("kind"),
        "pv_ct",
        baseline.alias("usual_pv_ct"),
    )
