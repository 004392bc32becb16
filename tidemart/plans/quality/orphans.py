"""Referential integrity check for orphaned foreign keys, the cause of all missing names in the sales metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.operators.joins import lacking
from tidemart.plans.dimensions.catalog import read_initial_cells
from tidemart.sources.order_feed import parse_order_feed
from tidemart.sources.topics import ORDER_FEED, read_messages

# Maps each foreign key to the dimension table it references.
FOREIGN_KEY_TABLES = {
    "sku_id": "dim_sku_info",
    "spu_id": "dim_spu_info",
    "tm_id": "dim_base_trademark",
    "category3_id": "dim_base_category3",
    "category2_id": "dim_base_category2",
    "category1_id": "dim_base_category1",
    "province_id": "dim_base_province",
    "region_id": "dim_base_region",
    "activity_id": "dim_activity_info",
}
_LINE_FOREIGN_KEYS = ["sku_id", "province_id", "activity_id"]


def dimension_orphans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return orphaned foreign keys in stored dimensions and marketplace lines, with referencing row counts."""
    cells = read_initial_cells(spark, input_dir)
    lines = parse_order_feed(
        read_messages(spark, input_dir, ORDER_FEED), "id", *_LINE_FOREIGN_KEYS
    )
    line_cells = lines.unpivot(
        "id", _LINE_FOREIGN_KEYS, "cell_name", "cell_value"
    ).withColumnRenamed("id", "row_key")

    target_table = F.map_from_arrays(
        F.lit(list(FOREIGN_KEY_TABLES)), F.lit(list(FOREIGN_KEY_TABLES.values()))
    )[F.col("cell_name")]
    references = cells.unionByName(
        line_cells.withColumn("dim_table", F.lit(ORDER_FEED))
    ).withColumn("target", target_table)
    reference_counts = (
        references.dropna()
        .groupBy("target", "cell_value", "dim_table")
        .agg(F.count_distinct("row_key"))
    )
    return lacking(
        reference_counts.toDF("dim_table", "row_key", "used_by", "row_ct"),
        cells,
        ["dim_table", "row_key"],
    )
