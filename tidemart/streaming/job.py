"""Run jobs as Structured Streaming queries that can stop and resume at any point."""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidemart.operators.keyed import union_by_name
from tidemart.session import new_scratch_path
from tidemart.sinks.files import Folder
from tidemart.sinks.table import LISTED_KEYS, Table, read_table
from tidemart.sinks.topics import append_to_topic, append_to_topics
from tidemart.sources.rules import CONFIG_FEED, CONFIG_SCHEMA
from tidemart.sources.topics import (
    MESSAGE_SCHEMA,
    input_path,
    read_topic,
    repartition_small_input,
    stream_topic,
)

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # With a single stateful operator, a watermark takes effect in the next batch without needing a no-data batch.
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def _batch_settings(num_cores: int) -> dict[str, str]:
    """Return the Spark settings for a query's cloned session."""
    return {
        # Small partitions keep a few cores busy on a small batch. On thousands of cores they only produce tiny files.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": f"{min(16 * num_cores, 32_000)}k",
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.parquet.pushdown.inFilterThreshold": str(LISTED_KEYS),
    }


@dataclass(frozen=True)
class Job:
    """Input, output and restart (checkpoint and state) directories and trigger settings for streaming jobs.

    Several jobs may share the three directories.

    - `interval` is the trigger interval, such as "1 minute". If unset, a query processes the available data and stops.
    - `files_per_batch` splits a backlog of standalone files into batches by modification time. A job that depends
      on message order fails if the file order does not match it.
    - `bytes_per_batch` does the same with a size limit, which bounds how much data a batch has to cache.
    - `state_partitions` is the state store partition count, by default one per core. It is fixed on the first run.
    - `wall_clock_dates` partitions window metrics by processing date instead of event date.
    """

    spark: SparkSession
    input_dir: str
    output_dir: str
    restart_dir: str
    interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None
    wall_clock_dates: bool = False
    bytes_per_batch: int | None = None

    def with_state_store(self) -> "Job":
        """Return a copy of the job with a separate session that stores aggregation state in RocksDB."""
        session = self.spark.newSession()
        num_partitions = (
            self.state_partitions or session.sparkContext.defaultParallelism
        )
        for setting, value in (
            _STATE_STORE_SETTINGS | {"spark.sql.shuffle.partitions": num_partitions}
        ).items():
            session.conf.set(setting, value)
        return replace(self, spark=session)

    def input_stream(self, topic: str) -> DataFrame:
        """Stream one of the three input topics."""
        path = input_path(self.input_dir, topic)
        return stream_topic(
            self.spark, path, MESSAGE_SCHEMA, self.files_per_batch, self.bytes_per_batch
        )

    def config_stream(self) -> DataFrame:
        """Stream rule changes without a rate limit, so backlogged messages use the rules in effect at their time."""
        return stream_topic(
            self.spark, input_path(self.input_dir, CONFIG_FEED), CONFIG_SCHEMA
        )

    def output_stream(self, topic: str) -> DataFrame:
        """Stream a topic written by an upstream layer."""
        return stream_topic(self.spark, f"{self.output_dir}/{topic}")

    def stream(self, topic: str, upstream: str | None) -> DataFrame:
        """Stream the `upstream` output topic if given, otherwise the input `topic`."""
        return self.output_stream(upstream) if upstream else self.input_stream(topic)

    def table(self, name: str) -> DataFrame:
        """Read the current snapshot of an output table."""
        return read_table(self.spark, f"{self.output_dir}/{name}")

    def state(self, job_name: str, name: str) -> DataFrame:
        """Read the current snapshot of a job's state table."""
        return read_table(self.spark, f"{self.restart_dir}/{job_name}/{name}")

    def topic(self, name: str, header_schema: str = "") -> DataFrame:
        """Read an output topic, including the header columns declared in `header_schema`."""
        schema = (
            f"{MESSAGE_SCHEMA}, {header_schema}" if header_schema else MESSAGE_SCHEMA
        )
        return read_topic(self.spark, f"{self.output_dir}/{name}", schema)

    def start(
        self,
        name: str,
        process_batch: Callable,
        *streams: DataFrame,
        stateful: bool = False,
    ) -> StreamingQuery:
        """Start a query that calls `process_batch(batch, *dfs)` per micro-batch with the new rows of each stream.

        With `stateful`, a stream may be an aggregation. Its rows are then the groups updated by the batch.
        """
        stream_columns = [stream.columns for stream in streams]
        tagged_streams = [
            stream.withColumn("_stream", F.lit(i)) for i, stream in enumerate(streams)
        ]
        run_id = uuid.uuid4().hex

        def run_batch(df: DataFrame, batch_id: int) -> None:
            for setting, value in _batch_settings(
                self.spark.sparkContext.defaultParallelism
            ).items():
                df.sparkSession.conf.set(setting, value)
            batch = MicroBatch(self, name, df.sparkSession, batch_id, run_id)
            try:
                if stateful:
                    # Fully consuming the DataFrame commits the state, and must happen only once.
                    # The coalesce only hides the aggregation's sort order, which prevents Spark from caching it.
                    df = batch.cache(df.coalesce(max(df.rdd.getNumPartitions(), 1)))
                    df.count()
                if not batch.is_prepared():
                    df = df if stateful else repartition_small_input(df)
                    process_batch(
                        batch,
                        *[
                            df.filter(f"_stream = {i}").selectExpr(*columns)
                            for i, columns in enumerate(stream_columns)
                        ],
                    )
            finally:
                batch.release()
            batch.publish_tables()

        writer = union_by_name(*tagged_streams).writeStream.outputMode(
            "update" if stateful else "append"
        )
        return self._launch(name, writer.foreachBatch(run_batch))

    def start_topic(self, name: str, messages: DataFrame, topic: str) -> StreamingQuery:
        """Start a query that appends a stateless stream to an output topic."""
        return self._launch(
            name,
            messages.writeStream.format("parquet").option(
                "path", f"{self.output_dir}/{topic}"
            ),
        )

    def run(self, query_starters: Sequence[Callable[["Job"], StreamingQuery]]) -> None:
        """Run queries concurrently until all terminate. If one fails, the others are stopped."""
        active_queries = []
        try:
            for start_query in query_starters:
                active_queries.append(start_query(self))
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in active_queries:
                query.stop()

    def _launch(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        # Batch IDs start at 0 in a new restart directory and would collide with batches already written.
        output_folder = Folder(self.spark, self.output_dir)
        restart_folder = Folder(self.spark, self.restart_dir)
        if output_folder.has(f"_jobs/{name}") and not restart_folder.has(name):
            raise ValueError(
                f"{name} has written to {self.output_dir} with another restart location."
            )
        if restart_folder.has(f"{name}/checkpoint") and not output_folder.has(
            f"_jobs/{name}"
        ):
            raise ValueError(
                f"{name} has used {self.restart_dir} for another output location."
            )
        restart_folder.make(name)
        output_folder.make(f"_jobs/{name}")
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{restart_folder.path}/{name}/checkpoint")
            .start()
        )


class MicroBatch:
    """Context for one micro-batch of a job. Writes made through it are idempotent across retries.

    Tables use a two-phase commit: changes become visible only after all table writes are prepared. A batch retried
    after a crash before that point sees the previous snapshots; after that point, it only has to finish publishing.
    """

    def __init__(
        self, job: Job, name: str, spark: SparkSession, batch_id: int, run_id: str
    ):
        self.spark = spark
        self.id = batch_id
        self.job = job
        self._name = name
        self._run_id = run_id
        self._prepared = Folder(spark, f"{job.restart_dir}/{name}/prepared")
        self._tables: set[str] = set()
        self._cached: list[DataFrame] = []

    def table(
        self, name: str, split_by: str | None = None, cluster_by: str | None = None
    ) -> Table:
        """Return an output table that commits with this batch."""
        return self._table_at(f"{self.job.output_dir}/{name}", split_by, cluster_by)

    def state(
        self, name: str, split_by: str | None = None, cluster_by: str | None = None
    ) -> Table:
        """Return a state table in the restart directory that is private to this job."""
        return self._table_at(
            f"{self.job.restart_dir}/{self._name}/{name}", split_by, cluster_by
        )

    def _table_at(
        self, path: str, split_by: str | None = None, cluster_by: str | None = None
    ) -> Table:
        self._tables.add(path)
        return Table(self.spark, path, split_by, cluster_by, self.id, self._run_id)

    def is_prepared(self) -> bool:
        return any(self._prepared.names(f"{self.id}-*"))

    def publish_tables(self) -> None:
        """Write a manifest marking all table writes as prepared, then publish them."""
        if self._tables:
            self._prepared.write_text(
                f"{self.id}-{self._run_id}", json.dumps(sorted(self._tables))
            )
            self._prepared.delete(f"{self.id - 1}-{self._run_id}")
        for manifest_name in self._prepared.names(f"{self.id}-*"):
            for path in json.loads(self._prepared.read_text(manifest_name)):
                self._table_at(path).publish()

    def publish(self, topic: str, messages: DataFrame) -> DataFrame:
        """Append to an output topic and return the messages as stored."""
        return append_to_topic(messages, f"{self.job.output_dir}/{topic}", self.id)

    def route(
        self, group: str, messages: DataFrame, expected: Sequence[str] = ()
    ) -> None:
        """Append each message to the output topic `<group>/<topic>`, based on its `topic` column."""
        append_to_topics(messages, f"{self.job.output_dir}/{group}", self.id, expected)

    def screen(self, parsed: DataFrame, condition: Column | str = "true") -> DataFrame:
        """Send malformed rows to the dead-letter topic `malformed/<job>`; return valid rows matching `condition`, cached."""
        condition = F.expr(condition) if isinstance(condition, str) else condition
        parsed = self.cache(parsed.filter(condition | F.col("malformed").isNotNull()))
        malformed = parsed.filter("malformed IS NOT NULL").select("malformed.*")
        self.publish(f"malformed/{self._name}", malformed.hint("rebalance"))
        return parsed.filter("malformed IS NULL").drop("malformed")

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache a reused DataFrame until the batch ends."""
        self._cached.append(df.persist())
        return df

    def cache_after_first(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame reused only to look up stored rows, except in the first batch, when none exist."""
        return self.cache(df) if self.id else df

    def release(self) -> None:
        for df in reversed(self._cached):
            df.unpersist()


def run_available_now(
    start_query: Callable[[Job], StreamingQuery],
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> Job:
    """Run a job over all unprocessed messages and wait for it to finish.

    `output_dir` defaults to a new path in the shared scratch directory. `restart_dir`
    defaults to a subdirectory of `output_dir`.
    """
    return run_layers_available_now(
        [[start_query]], spark, input_dir, output_dir, restart_dir
    )


def run_layers_available_now(
    layers: Sequence[Sequence[Callable[[Job], StreamingQuery]]],
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> Job:
    """Run several jobs like `run_available_now`: layers run sequentially, and jobs within a layer concurrently."""
    output_dir = output_dir or new_scratch_path(spark)
    job = Job(spark, input_dir, output_dir, restart_dir or f"{output_dir}/restart")
    for layer in layers:
        job.run(layer)
    return job
