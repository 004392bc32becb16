"""Read topics stored as Parquet files of messages, each with a sequence number, arrival time, key and payload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.clock import millis_to_seconds
from tidemart.functions.payloads import parse_payload
from tidemart.operators.keyed import union_by_name
from tidemart.sinks.files import Folder

LOG_TOPIC = "topic_log"
CHANGE_TOPIC = "topic_db"
ORDER_FEED = "order_feed"
SENTENCE_SEARCH_TOPIC = "search_log"

MESSAGE_SCHEMA = "seq bigint, arrived timestamp, msg_key string, payload string"
MESSAGE_COLUMNS = ("seq", "arrived", "msg_key", "payload")

MAX_TASKS_PER_SPLIT = 8


def input_path(input_dir: str, name: str) -> str:
    """Return the path of an input, which may be a single Parquet file or a directory."""
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def read_topic(
    spark: SparkSession, path: str, schema: str = MESSAGE_SCHEMA
) -> DataFrame:
    """Read all messages currently in the topic at `path`."""
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def read_messages(spark: SparkSession, input_dir: str, topic: str) -> DataFrame:
    """Read all messages of an input topic, repartitioning small inputs for parallel parsing."""
    return repartition_small_input(read_topic(spark, input_path(input_dir, topic)))


def parse_records(messages: DataFrame, *fields: str) -> DataFrame:
    """Parse flat payloads, adding `malformed`, `ts` (seconds) and a string column for each of `fields`."""
    schema = ", ".join(["ts: bigint", *[f"{name}: string" for name in fields]])
    return parse_payload(messages, schema).select("*", "body.*").drop("body")


def read_event_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return `topic`, `seq`, `arrived` and the nullable event time `second` for messages in all three topics."""
    event_time_by_topic = {
        LOG_TOPIC: millis_to_seconds("body.ts"),
        CHANGE_TOPIC: F.col("body.ts"),
        ORDER_FEED: F.col("body.ts"),
    }
    topic_dfs = []
    for topic, event_time in event_time_by_topic.items():
        parsed = parse_payload(read_messages(spark, input_dir, topic), "ts: bigint")
        topic_dfs.append(
            parsed.select(
                F.lit(topic).alias("topic"),
                "seq",
                "arrived",
                event_time.alias("second"),
            )
        )
    return union_by_name(*topic_dfs)


def stream_topic(
    spark: SparkSession,
    path: str,
    schema: str = MESSAGE_SCHEMA,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the topic at `path` as a stream, starting from its earliest message.

    Either `files_per_batch` or `bytes_per_batch` may limit the batch size, though a batch always reads at least one
    whole file. Limits are ignored for topics with batch directories, whose files are unordered and read together.
    """
    if files_per_batch and bytes_per_batch:
        raise ValueError("A batch is bounded by files or by bytes, not by both.")
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if (batch_limit := files_per_batch or bytes_per_batch) and not any(
        Folder(spark, path).names("batch-*")
    ):
        reader = reader.option(
            "maxFilesPerTrigger" if files_per_batch else "maxBytesPerTrigger",
            batch_limit,
        )
    parent, _, name = path.rpartition("/")
    # The streaming file source requires a directory or a glob, so pass a single file as a glob that matches it.
    return reader.parquet(
        f"{parent}/{{{name}}}" if Folder(spark, parent).has_file(name) else path
    )


def repartition_small_input(messages: DataFrame) -> DataFrame:
    """Repartition an input with few splits to parallelize parsing across cores. Larger inputs are not shuffled."""
    num_cores = messages.sparkSession.sparkContext.defaultParallelism
    num_splits = messages.rdd.getNumPartitions()
    if not 0 < num_splits <= num_cores / 2:
        return messages
    return messages.repartition(min(num_cores, num_splits * MAX_TASKS_PER_SPLIT), "seq")
