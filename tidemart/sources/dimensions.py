"""Readers for dimensions stored as cells in long format: one row per table, row key and cell name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.text import ascii_lower
from tidemart.sources.topics import input_path

CELL_KEY = ("dim_table", "row_key", "cell_name")
CELL_SCHEMA = "dim_table string, row_key string, cell_name string, cell_value string"


def read_store_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the dimensions that grow with the business: SKUs, products and users."""
    return spark.read.schema(CELL_SCHEMA).parquet(input_path(input_dir, "dim_store"))


def read_base_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the small dimensions: categories, brands, provinces, regions and activities."""
    return spark.read.schema(CELL_SCHEMA).parquet(input_path(input_dir, "dim_base"))


def pivot_dimension(
    cells: DataFrame, table: str, key: str, **columns: str
) -> DataFrame:
    """Pivot one dimension to wide format, naming its row key `key`. `columns` maps output columns to cell names."""
    agg_exprs = [
        F.max(F.when(F.col("cell_name") == cell_name, F.col("cell_value")))
        for cell_name in columns.values()
    ]
    return (
        cells.filter(F.col("dim_table") == table)
        .groupBy("row_key")
        .agg(*agg_exprs)
        .toDF(key, *columns)
    )


def read_dictionary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the shop's code lookup table as `code` and `name`."""
    reader = spark.read.schema("rowkey string, info struct<dic_name: string>")
    return reader.parquet(input_path(input_dir, "dim_base_dic")).selectExpr(
        "rowkey AS code", "info.dic_name AS name"
    )


def read_lexicon(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the lexicon used to tokenize search phrases."""
    return spark.read.schema("word string").parquet(
        input_path(input_dir, "search_lexicon")
    )


def read_search_terms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the full search dictionary: each trimmed, lowercase `word` with its maximum `freq` and distinct `kinds`."""
    terms = spark.read.schema("word string, freq bigint, kind string").parquet(
        input_path(input_dir, "search_terms")
    )
    by_word = (
        terms.withColumn("word", ascii_lower(F.trim("word")))
        .filter("word != ''")
        .groupBy("word")
    )
    return by_word.agg(
        F.greatest(F.max("freq"), F.lit(0)).alias("freq"),
        F.collect_set("kind").alias("kinds"),
    )
