"""Track which dimension tables exist and when a configuration change last rebuilt or dropped each one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.text import folder_name
from tidemart.operators.joins import having, lacking, join_dimension
from tidemart.session import new_scratch_path
from tidemart.sinks.table import read_table, save_table
from tidemart.sources.dimensions import CELL_KEY, read_base_cells, read_store_cells
from tidemart.sources.rules import DIMENSION_RULES, read_rule_events

CATALOG_TABLE = "dimension_catalog"
DIMENSIONS_TABLE = "dimensions"


def build_dimension_catalog(rule_events: DataFrame) -> DataFrame:
    """Return one row per `dim_table` referenced by a rule, with `active`, `reset_ct` and `last_reset`.

    Snapshot and create events preserve existing rows. Any other event is a reset, which truncates the table.
    """
    is_reset = ~F.col("op").isin("r", "c")
    return (
        rule_events.filter("sink_table IS NOT NULL")
        .groupBy(F.col("sink_table").alias("dim_table"))
        .agg(
            (F.max_by("op", F.struct("arrived", "seq")) != "d").alias("active"),
            F.count_if(is_reset).alias("reset_ct"),
            F.max(F.when(is_reset, F.col("arrived"))).alias("last_reset"),
        )
    )


def read_initial_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all cells that existed before the first message. Store cells override base cells with the same key."""
    store_cells = read_store_cells(spark, input_dir)
    base_cells = read_base_cells(spark, input_dir)
    return store_cells.unionByName(
        lacking(base_cells, having(store_cells, base_cells, CELL_KEY), CELL_KEY)
    )


def read_dimension(spark: SparkSession, output_dir: str, table_name: str) -> DataFrame:
    """Read the cells of a stored dimension table. Raise `LookupError` if it was dropped or never created."""
    matches_table = F.col("dim_table") == table_name
    cells = read_table(spark, f"{output_dir}/{DIMENSIONS_TABLE}").filter(
        F.col("dimension") == folder_name(F.lit(table_name))
    )
    if (
        read_table(spark, f"{output_dir}/{CATALOG_TABLE}")
        .filter(matches_table & F.col("active"))
        .isEmpty()
        and cells.isEmpty()
    ):
        raise LookupError(f"There is no dimension table {table_name} in {output_dir}.")
    return cells.filter(matches_table).select(*CELL_KEY, "cell_value")


def dim_table_lifecycle(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create, rebuild and drop the stored dimension tables according to the configuration feed.

    Keeps one table per active dimension and reports the initial and retained row counts of each table,
    so that rule changes requiring a full reload are visible.
    """
    output_dir = output_dir or new_scratch_path(spark)
    catalog = save_table(
        build_dimension_catalog(read_rule_events(spark, input_dir, DIMENSION_RULES)),
        output_dir,
        CATALOG_TABLE,
    )
    cells = read_initial_cells(spark, input_dir)
    retained_cells = having(cells, catalog.filter("reset_ct = 0"), ["dim_table"])
    save_table(
        retained_cells.withColumn("dimension", folder_name("dim_table")),
        output_dir,
        DIMENSIONS_TABLE,
        split_by="dimension",
    )

    row_counts = cells.groupBy("dim_table").agg(
        F.count_distinct("row_key").alias("row_ct")
    )
    return join_dimension(catalog, row_counts, "dim_table").selectExpr(
        "dim_table AS sink_table",
        "active",
        "reset_ct",
        "last_reset",
        "coalesce(row_ct, 0) AS stored_row_ct",
        "IF(reset_ct = 0, coalesce(row_ct, 0), 0) AS kept_row_ct",
    )
