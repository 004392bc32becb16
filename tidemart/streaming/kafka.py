"""Kafka ingestion and forwarding. Requires Spark's Kafka connector on the classpath.

Jobs read and write topics as directories. One query ingests each Kafka topic into such a directory, and another
forwards an output topic to Kafka for consumers outside the warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.operators.keyed import get_latest_by_key
from tidemart.sinks.table import Transform
from tidemart.sources.topics import MESSAGE_SCHEMA, stream_topic
from tidemart.streaming.job import MicroBatch, Job
from tidemart.streaming.state import with_new_seq


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str
) -> DataFrame:
    """Read a Kafka topic as a stream, starting from the earliest offsets."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return spark.readStream.format("kafka").options(**options).load()


def start_ingestion(
    job: Job, topic: str, records: DataFrame, transform: Transform | None = None
) -> StreamingQuery:
    """Append Kafka records to `<topic>.parquet` in the output directory, which other jobs use as their input.

    Offsets are ordered only within a partition. Messages get a global `seq` ordered by broker
    timestamp, so the topic should use log-append time. `transform` is applied before they are written.
    """

    def process_batch(batch: MicroBatch, new_records: DataFrame) -> None:
        messages = with_new_seq(
            batch, new_records, "timestamp", "partition", "seq"
        ).select(
            "seq",
            F.col("timestamp").alias("arrived"),
            F.make_valid_utf8(F.col("key").cast("string")).alias("msg_key"),
            F.make_valid_utf8(F.col("value").cast("string")).alias("payload"),
        )
        batch.publish(
            f"{topic}.parquet", transform(messages) if transform else messages
        )

    records = records.selectExpr(
        "timestamp", "partition", "offset AS seq", "key", "value"
    )
    return job.start(f"landing_{topic}", process_batch, records)


def as_kafka_records(messages: DataFrame, default_topic: str) -> DataFrame:
    """Convert messages to Kafka records for their `topic` header or `default_topic`. Retractions become tombstones."""
    destination = F.coalesce("topic", F.lit(default_topic)).alias("topic")
    return messages.select(
        destination, F.col("msg_key").alias("key"), F.col("payload").alias("value")
    )


def compact_messages(messages: DataFrame) -> DataFrame:
    """Compact a batch of an upsert topic to the latest message per key.

    With one message per key, updates cannot be reordered, so any number of tasks may send them in parallel.
    """
    return get_latest_by_key(
        messages, ["topic", "msg_key"], "seq", F.col("payload").isNotNull()
    )


def start_forwarding(
    job: Job, topic: str, bootstrap_servers: str, compact: bool = False
) -> StreamingQuery:
    """Forward an output topic, or a group of routed topics, to Kafka in batch order with at-least-once delivery.

    Messages within a batch are unordered. This is safe for upserts with `compact`, which sends only the latest per key.
    """
    kafka_topic = topic.replace("/", "_")

    def process_batch(_: MicroBatch, messages: DataFrame) -> None:
        records = as_kafka_records(
            compact_messages(messages) if compact else messages, kafka_topic
        )
        records.write.format("kafka").option(
            "kafka.bootstrap.servers", bootstrap_servers
        ).save()

    messages = stream_topic(
        job.spark, f"{job.output_dir}/{topic}", f"{MESSAGE_SCHEMA}, topic string"
    )
    return job.start(f"forwarding_{kafka_topic}", process_batch, messages)
