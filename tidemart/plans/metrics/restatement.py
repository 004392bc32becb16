"""Daily traffic from nightly loads, with late-arriving logs restating their event dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.functions.clock import DAY, midnight_epoch, shop_day
from tidemart.operators.joins import lacking
from tidemart.operators.keyed import get_latest_by_key, union_by_name, sum_by
from tidemart.session import materialize, new_scratch_path
from tidemart.sinks.table import Table, read_table
from tidemart.sources.logs import extract_page_views
from tidemart.sources.topics import LOG_TOPIC, read_messages

_LOAD_KEY = ("load_dt", "dt")


def _get_first_load_dates(visits: DataFrame) -> DataFrame:
    return visits.groupBy("dt", "mid").agg(F.min("load_dt").alias("load_dt"))


def load_views(messages: DataFrame, output_dir: str) -> None:
    """Load complete arrival days of logs, rewriting only the affected event-date partitions.

    `daily_traffic` holds each day's current metrics, and `traffic_loads` holds its metrics as of each load.
    A device is counted in the first load that contains it, so several days can be loaded in one pass, and
    reloading a day is idempotent, even after a crash.
    """
    spark = messages.sparkSession
    visitors_table = Table(spark, f"{output_dir}/daily_visitors", split_by="dt")
    loads_table = Table(spark, f"{output_dir}/traffic_loads", split_by="dt")
    traffic_table = Table(spark, f"{output_dir}/daily_traffic", split_by="dt")

    views = extract_page_views(messages, "arrived").withColumn(
        "load_dt", shop_day(F.unix_seconds("arrived"))
    )
    visits = materialize(
        views.groupBy(*_LOAD_KEY, "mid").agg(F.count("*").alias("added_pv_ct"))
    )

    merged_visitors = visitors_table.merge(
        _get_first_load_dates(visits), ["dt", "mid"], _get_first_load_dates
    )
    devices = Table(spark, visitors_table.path, split_by="dt").matching(
        merged_visitors, ["dt"]
    )
    added_views = visits.drop("mid")
    other_loads = lacking(
        loads_table.matching(added_views, ["dt"]), added_views, _LOAD_KEY
    )
    increments = sum_by(
        union_by_name(
            added_views,
            other_loads,
            devices.selectExpr(*_LOAD_KEY, "1L AS added_uv_ct"),
        ),
        _LOAD_KEY,
    )

    cumulative_window = Window.partitionBy("dt").orderBy("load_dt")
    running_totals = {
        "pv_ct": F.sum("added_pv_ct").over(cumulative_window),
        "uv_ct": F.sum("added_uv_ct").over(cumulative_window),
    }
    restated = loads_table.upsert(
        increments.withColumns(running_totals).drop("added_uv_ct"), ["dt"]
    )
    traffic_table.upsert(
        get_latest_by_key(restated, ["dt"], "load_dt").select("dt", *running_totals),
        ["dt"],
    )


def late_day_restatement(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    load_dt: date | None = None,
) -> DataFrame:
    """Load the logs that arrived on `load_dt` (default: all dates) and return daily metrics as of each load."""
    output_dir = output_dir or new_scratch_path(spark)
    messages = read_messages(spark, input_dir, LOG_TOPIC)
    if load_dt:
        start, end = (
            F.timestamp_seconds(F.lit(midnight_epoch(load_dt) + offset))
            for offset in (0, DAY)
        )
        messages = messages.filter(
            (F.col("arrived") >= start) & (F.col("arrived") < end)
        )
    load_views(messages, output_dir)
    return read_table(spark, f"{output_dir}/traffic_loads")
