"""The product snowflake schema: SKU, product, brand and three category levels."""

from pyspark.sql import DataFrame, SparkSession

from tidemart.functions.numbers import amount
from tidemart.operators.joins import having, join_dimension
from tidemart.sinks.table import save_table
from tidemart.sources.dimensions import (
    pivot_dimension,
    read_base_cells,
    read_store_cells,
)

WIDE_SKU_COLUMNS = (
    "sku_id",
    "sku_name",
    "price",
    "spu_id",
    "spu_name",
    "trademark_id",
    "trademark_name",
    "category3_id",
    "category3_name",
    "category2_id",
    "category2_name",
    "category1_id",
    "category1_name",
)


def get_trademarks(base_cells: DataFrame) -> DataFrame:
    return pivot_dimension(
        base_cells, "dim_base_trademark", "trademark_id", trademark_name="tm_name"
    )


def build_category_hierarchy(base_cells: DataFrame) -> DataFrame:
    """Return each level-3 category with its ancestors' ids and names, so that SKUs need only one join."""
    level3 = pivot_dimension(
        base_cells,
        "dim_base_category3",
        "category3_id",
        category3_name="name",
        category2_id="category2_id",
    )
    level2 = pivot_dimension(
        base_cells,
        "dim_base_category2",
        "category2_id",
        category2_name="name",
        category1_id="category1_id",
    )
    level1 = pivot_dimension(
        base_cells, "dim_base_category1", "category1_id", category1_name="name"
    )
    return join_dimension(
        join_dimension(level3, level2, "category2_id"), level1, "category1_id"
    )


def read_sku_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each SKU's category ids at all three levels."""
    skus = pivot_dimension(
        read_store_cells(spark, input_dir),
        "dim_sku_info",
        "sku_id",
        category3_id="category3_id",
    )
    sku_categories = join_dimension(
        skus,
        build_category_hierarchy(read_base_cells(spark, input_dir)),
        "category3_id",
    )
    return sku_categories.select(
        "sku_id", "category1_id", "category2_id", "category3_id"
    )


def filter_sku_cells(store_cells: DataFrame, wanted: DataFrame) -> DataFrame:
    """Keep the cells whose row key matches a `sku_id` in `wanted`, to reduce the input to the pivot."""
    return having(store_cells, wanted.selectExpr("sku_id AS row_key"), ["row_key"])


def build_wide_skus(
    store_cells: DataFrame, base_cells: DataFrame, wanted: DataFrame | None = None
) -> DataFrame:
    """Denormalize all stored SKUs, or only those in `wanted`. Unmatched foreign keys are kept with null attributes."""
    skus = pivot_dimension(
        store_cells if wanted is None else filter_sku_cells(store_cells, wanted),
        "dim_sku_info",
        "sku_id",
        sku_name="sku_name",
        price="price",
        spu_id="spu_id",
        trademark_id="tm_id",
        category3_id="category3_id",
    )
    skus = join_dimension(
        skus,
        pivot_dimension(store_cells, "dim_spu_info", "spu_id", spu_name="spu_name"),
        "spu_id",
    )
    skus = join_dimension(skus, get_trademarks(base_cells), "trademark_id")
    skus = join_dimension(skus, build_category_hierarchy(base_cells), "category3_id")
    return skus.withColumn("price", amount("price")).select(*WIDE_SKU_COLUMNS)


def sku_dimension_wide(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one denormalized row per SKU with its price, product, brand and category hierarchy."""
    skus = build_wide_skus(
        read_store_cells(spark, input_dir), read_base_cells(spark, input_dir)
    )
    return save_table(skus, output_dir, "sku_dimension_wide")
