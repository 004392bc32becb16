"""Atomic, idempotent appends to topics, with one directory per micro-batch.

Output topics have the same columns as input topics, so any job can read another job's output.
Additional columns are headers: typed values that a consumer can use without parsing the payload.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tidemart.functions.columns import as_column
from tidemart.functions.payloads import to_json_record
from tidemart.functions.text import folder_name
from tidemart.sinks.files import Folder


def as_messages(df: DataFrame, key: Column | str, fields: Sequence[str]) -> DataFrame:
    """Convert rows with `seq` and `arrived` to messages, serializing `fields` as the JSON payload."""
    return df.select(
        "seq",
        "arrived",
        as_column(key).alias("msg_key"),
        to_json_record(*fields).alias("payload"),
    )


def append_to_topic(messages: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Append a batch to the topic at `path` unless it was already written, and return the stored batch."""
    spark = messages.sparkSession
    topic_dir = Folder(spark, path)
    batch_name = _format_batch_name(batch_id)
    if not topic_dir.has(batch_name):
        with topic_dir.staging() as staging:
            messages.write.parquet(f"{topic_dir.path}/{staging}/{batch_name}")
            topic_dir.rename(f"{staging}/{batch_name}", batch_name)
    return spark.read.schema(messages.schema).parquet(f"{topic_dir.path}/{batch_name}")


def append_to_topics(
    messages: DataFrame, path: str, batch_id: int, expected: Sequence[str] = ()
) -> None:
    """Append a batch to the topics under `path`, routing each message by its `topic` column.

    All topics are written in one pass. Topics in `expected` are created even if they receive no messages.
    """
    topics_dir = Folder(messages.sparkSession, path)
    batch_name = _format_batch_name(batch_id)
    with topics_dir.staging() as staging:
        routed = messages.withColumn("folder", folder_name("topic"))
        routed.write.partitionBy("folder").parquet(
            f"{topics_dir.path}/{staging}/{batch_name}"
        )
        for partition in topics_dir.names(f"{staging}/{batch_name}/folder=*"):
            target = f"{partition.removeprefix('folder=')}/{batch_name}"
            if not topics_dir.has(target):
                topics_dir.rename(f"{staging}/{batch_name}/{partition}", target)
    for topic in expected:
        if not any(topics_dir.names(f"{topic}/batch-*")):
            append_to_topic(messages.limit(0), f"{topics_dir.path}/{topic}", batch_id)


def _format_batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"
