"""Sync all dimension tables from the CDC stream, using routing rules that can change at runtime."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.text import folder_name
from tidemart.operators.joins import lacking, join_dimension
from tidemart.operators.keyed import get_latest_by_key, union_by_name
from tidemart.operators.routing import apply_rules
from tidemart.plans.dimensions.catalog import (
    CATALOG_TABLE,
    DIMENSIONS_TABLE,
    build_dimension_catalog,
    read_initial_cells,
)
from tidemart.sources.changes import IS_SHOP_DATABASE, BOOTSTRAP_MARKERS
from tidemart.sources.dimensions import CELL_KEY
from tidemart.sources.rules import DIMENSION_RULES
from tidemart.sources.topics import CHANGE_TOPIC
from tidemart.streaming.configured import (
    parse_configured_table_changes,
    get_rule_history,
)
from tidemart.streaming.job import MicroBatch, Job, run_available_now

_ROW_KEY = ("dimension", "dim_table", "row_key")


def build_cell_writes(changes: DataFrame, rule_events: DataFrame) -> DataFrame:
    """Convert shop changes to cell writes using the routing rules. A null `cell_name` is a row-level tombstone."""
    is_marker = F.col("type").isin(*BOOTSTRAP_MARKERS).eqNullSafe(True)
    routed = apply_rules(
        changes.filter(IS_SHOP_DATABASE).filter(~is_marker),
        rule_events,
        DIMENSION_RULES,
    )
    routed = routed.withColumn("row_key", F.expr("data[sink_row_key]"))
    cells = F.explode_outer(F.expr("IF(type <=> 'delete', NULL, data)")).alias(
        "cell_name", "cell_value"
    )
    keyed = routed.filter("row_key IS NOT NULL").withColumnRenamed(
        "sink_table", "dim_table"
    )
    return keyed.select("dim_table", "row_key", cells, "arrived", "seq")


def compact_cell_writes(writes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the latest write for each cell, unless a later row delete or table reset supersedes it."""
    resets = catalog.select("dim_table", "last_reset")
    writes_since_reset = join_dimension(writes, resets, "dim_table").filter(
        "last_reset IS NULL OR arrived >= last_reset"
    )
    cells = get_latest_by_key(
        writes_since_reset.drop("last_reset"), CELL_KEY, "arrived", "seq"
    )

    write_version = F.struct("arrived", "seq")
    delete_version = F.max(F.when(F.col("cell_name").isNull(), write_version)).over(
        Window.partitionBy("dim_table", "row_key")
    )
    return (
        cells.withColumn(
            "live", delete_version.isNull() | (write_version > delete_version)
        )
        .filter("live")
        .drop("live")
    )


def start_dim_sync(job: Job) -> StreamingQuery:
    """Maintain `dimensions`, partitioned by dimension table, and `dimension_catalog`."""

    def process_batch(
        batch: MicroBatch, messages: DataFrame, config_feed: DataFrame
    ) -> None:
        rule_events = get_rule_history(batch, config_feed, DIMENSION_RULES)
        catalog_table = batch.table(CATALOG_TABLE)
        cells_table = batch.table(
            DIMENSIONS_TABLE, split_by="dimension", cluster_by="row_key"
        )
        catalog = catalog_table.overwrite(build_dimension_catalog(rule_events))

        writes = build_cell_writes(
            parse_configured_table_changes(batch, messages, rule_events), rule_events
        )
        if batch.id == 0:
            writes = union_by_name(
                writes, read_initial_cells(batch.spark, job.input_dir)
            )
        writes = batch.cache_after_first(_with_partition_column(writes))

        # Recompact stored cells if this batch writes to their row or resets their table.
        new_resets = lacking(
            catalog, catalog_table.stored(catalog), ["dim_table", "last_reset"]
        )
        reset_cells = cells_table.matching(
            _with_partition_column(new_resets), ["dimension"], like=writes
        )
        compacted = compact_cell_writes(
            union_by_name(writes, reset_cells, cells_table.matching(writes, _ROW_KEY)),
            catalog,
        )
        cells_table.replace(
            compacted, union_by_name(writes, reset_cells).select(*_ROW_KEY)
        )

    return job.start(
        "dim_sync", process_batch, job.input_stream(CHANGE_TOPIC), job.config_stream()
    )


def _with_partition_column(df: DataFrame) -> DataFrame:
    return df.withColumn("dimension", folder_name("dim_table"))


def dim_sync(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Apply the shop's changes to the stored dimensions, and return all their cells.

    A change upserts the non-null fields listed in its rule and preserves the row's other cells; a delete
    removes the row. Updating or deleting a rule truncates its table, because the rows no longer match the rule.
    """
    job = run_available_now(start_dim_sync, spark, input_dir, output_dir, restart_dir)
    return job.table(DIMENSIONS_TABLE).select(*CELL_KEY, "cell_value")
