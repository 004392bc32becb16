"""SKU change history and point-in-time price lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.clock import DAY, HOUR
from tidemart.functions.numbers import MONEY_TYPE, amount
from tidemart.operators.joins import join_dimension
from tidemart.operators.keyed import get_latest_by_key, union_by_name
from tidemart.operators.ordered import (
    SUM,
    with_next,
    with_previous,
    with_running_aggregate,
)
from tidemart.operators.time_joins import as_of_join
from tidemart.session import materialize
from tidemart.sinks.table import save_table
from tidemart.sources.changes import (
    ROW_CHANGE_TYPES,
    get_inserted_rows,
    parse_shop_changes,
)
from tidemart.sources.dimensions import pivot_dimension, read_store_cells
from tidemart.sources.topics import CHANGE_TOPIC, read_messages

TRACKED_FIELDS = ("price", "sku_name", "category3_id")

_MIN_SENTINEL = -(2**63)


def _extract_sku_states(messages: DataFrame, *fields: str) -> DataFrame:
    """Return the SKU's `state` after each change: a struct of `fields`, or null after a delete."""
    changes = parse_shop_changes(messages, ["sku_info"], ["id", *fields]).dropna(
        subset=["id", "ts"]
    )
    state = F.when(F.col("type") != "delete", F.struct(*fields))
    return changes.filter(F.col("type").isin(*ROW_CHANGE_TYPES)).select(
        F.col("id").alias("sku_id"), "ts", "seq", state.alias("state")
    )


def sku_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each SKU's price, name and category, with versions numbered in time order.

    The stored dimension provides the initial version, which has a null `valid_from`. A delete closes the
    current version without opening a new one. Changes to untracked fields are ignored.
    """
    changes = _extract_sku_states(
        read_messages(spark, input_dir, CHANGE_TOPIC), *TRACKED_FIELDS
    )
    column_mapping = {field: field for field in TRACKED_FIELDS}
    stored_skus = pivot_dimension(
        read_store_cells(spark, input_dir), "dim_sku_info", "sku_id", **column_mapping
    )
    states = union_by_name(
        get_latest_by_key(changes, ["sku_id", "ts"], "seq").drop("seq"),
        stored_skus.select(
            "sku_id",
            F.lit(_MIN_SENTINEL).alias("ts"),
            F.struct(*TRACKED_FIELDS).alias("state"),
        ),
    )
    transitions = with_previous(states, ["sku_id"], ["ts"], ["state"], DAY).filter(
        "state IS DISTINCT FROM previous.state"
    )
    transitions = materialize(
        transitions.selectExpr(
            "sku_id", "ts", "state", "int(state IS NOT NULL) AS version_no"
        )
    )
    versions = with_running_aggregate(
        transitions, ["sku_id"], ["ts"], SUM, ["version_no"], DAY
    )
    periods = with_next(versions, ["sku_id"], ["ts"], ["ts"], DAY).filter(
        "state IS NOT NULL"
    )
    history = periods.select(
        "sku_id",
        F.col("version_no").cast("int"),
        F.nullif("ts", F.lit(_MIN_SENTINEL)).alias("valid_from"),
        F.col("next.ts").alias("valid_to"),
        "state.*",
    )
    return save_table(history, output_dir, "sku_history")


def order_price_as_of(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each order line with its SKU's list price as of the order time, and the price paid minus that price."""
    messages = read_messages(spark, input_dir, CHANGE_TOPIC)
    lines = get_inserted_rows(messages, "order_detail", "sku_id", "order_price").drop(
        "seq"
    )
    changes = _extract_sku_states(messages, "price").selectExpr(
        "sku_id", "ts", "struct(ts, seq, state.price) AS change"
    )
    stored_prices = pivot_dimension(
        read_store_cells(spark, input_dir),
        "dim_sku_info",
        "sku_id",
        stored_price="price",
    )

    priced_lines = join_dimension(
        as_of_join(lines, changes, "sku_id", "ts", HOUR), stored_prices, "sku_id"
    ).select(
        "id",
        "sku_id",
        "ts",
        amount("order_price").alias("order_price"),
        amount(F.expr("IF(change IS NULL, stored_price, change.price)")).alias(
            "list_price"
        ),
    )
    return priced_lines.withColumn(
        "price_gap", (F.col("order_price") - F.col("list_price")).try_cast(MONEY_TYPE)
    )
