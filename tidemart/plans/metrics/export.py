"""Export window metrics as JSON Lines for bulk loading into analytical stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.clock import millis_to_seconds
from tidemart.functions.columns import columns_to_snake_case
from tidemart.operators.windows import window_start, sum_by_window
from tidemart.session import new_scratch_path
from tidemart.sinks.editions import publish_edition
from tidemart.sources.logs import extract_page_views
from tidemart.sources.topics import LOG_TOPIC, read_messages

# Escape non-ASCII characters so that loaders do not split a record on a Unicode line separator.
_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "writeNonAsciiCharacterAsCodePoint": "true",
}


def export_metric(metric: DataFrame, path: str) -> DataFrame:
    """Export a metric table to `path` as JSON Lines with snake_case field names, partitioned by `cur_date`.

    Each export is a full snapshot that replaces the previous one. Returns the rows as read
    back from the files, each with its `json_line`.
    """
    spark = metric.sparkSession
    metric = columns_to_snake_case(metric)
    lines = metric.select(
        F.to_json(F.struct("*"), _JSON_OPTIONS).alias("value"), "cur_date"
    )
    snapshot_path = publish_edition(
        spark,
        path,
        lines.hint("rebalance", "cur_date").write.partitionBy("cur_date").text,
    )
    exported = spark.read.text(snapshot_path, recursiveFileLookup=True)
    return exported.withColumn("row", F.from_json("value", metric.schema)).selectExpr(
        "row.*", "value AS json_line"
    )


def metric_json_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export page views and time spent per 10-second window and channel to `channel_window_export`."""
    views = extract_page_views(
        read_messages(spark, input_dir, LOG_TOPIC), "ch", "during_time"
    )
    counts = views.select(
        window_start(millis_to_seconds("ts")),
        "ch",
        F.expr("1L AS pv_ct"),
        F.expr("during_time AS dur_sum"),
    )
    return export_metric(
        sum_by_window(counts, ["ch"]),
        f"{output_dir or new_scratch_path(spark)}/channel_window_export",
    )
