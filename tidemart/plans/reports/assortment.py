"""Product reports: engagement, market basket analysis and stock cover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.clock import DAY
from tidemart.functions.numbers import quantity, safe_divide
from tidemart.operators.baskets import count_frequent_pairs
from tidemart.operators.joins import join_dimension
from tidemart.operators.keyed import get_latest_by_key, union_by_name, sum_by
from tidemart.session import materialize
from tidemart.sources.changes import (
    GOOD_RATING,
    RATINGS,
    get_current_rows,
    get_inserted_rows,
    parse_shop_changes,
)
from tidemart.sources.logs import extract_product_views
from tidemart.sources.topics import CHANGE_TOPIC, LOG_TOPIC, read_messages

_COUNTED_TABLES = {
    "favor_ct": "favor_info",
    "cart_ct": "cart_info",
    "line_ct": "order_detail",
    "refund_ct": "order_refund_info",
    "rated_ct": "comment_info",
}


def sku_engagement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count views, favourites, cart entries, order lines, refunds and ratings per SKU, with the positive rating share."""
    tables = list(_COUNTED_TABLES.values())
    changes = parse_shop_changes(
        read_messages(spark, input_dir, CHANGE_TOPIC),
        tables,
        ["id", "sku_id", "appraise"],
    )
    inserts = changes.filter("type = 'insert' AND id IS NOT NULL").select(
        "table", "id", "seq", "sku_id", "appraise"
    )
    is_comment = F.col("table") == "comment_info"
    latest_inserts = get_latest_by_key(inserts, ["table", "id"], "seq").filter(
        ~is_comment | F.col("appraise").isin(*RATINGS)
    )
    actions = latest_inserts.select(
        "sku_id",
        *[
            (F.col("table") == table).cast("bigint").alias(name)
            for name, table in _COUNTED_TABLES.items()
        ],
        (is_comment & (F.col("appraise") == GOOD_RATING))
        .cast("bigint")
        .alias("good_ct"),
    )
    views = extract_product_views(
        read_messages(spark, input_dir, LOG_TOPIC)
    ).selectExpr("sku_id", "1L AS view_ct")
    sku_counts = sum_by(
        union_by_name(views, actions).filter("sku_id IS NOT NULL"), ["sku_id"]
    )
    return sku_counts.withColumn("good_rate", safe_divide("good_ct", "rated_ct")).drop(
        "good_ct"
    )


def basket_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return association rules `sku_id` -> `with_sku_id` for SKU pairs that appear together in at least two orders."""
    lines = get_inserted_rows(
        read_messages(spark, input_dir, CHANGE_TOPIC),
        "order_detail",
        "order_id",
        "sku_id",
    )
    basket_items = materialize(
        lines.selectExpr("order_id AS basket", "sku_id AS item").dropna().distinct()
    )
    support = basket_items.groupBy("item").count()
    basket_ct = basket_items.agg(F.count_distinct("basket")).scalar()

    directed_pairs_expr = "stack(2, item, other, other, item) AS (sku_id, with_sku_id)"
    rules = count_frequent_pairs(basket_items).selectExpr(
        directed_pairs_expr, "pair_ct"
    )
    rules = join_dimension(rules, support.toDF("sku_id", "own_ct"), "sku_id")
    rules = join_dimension(
        rules, support.toDF("with_sku_id", "other_ct"), "with_sku_id"
    )
    confidence = safe_divide("pair_ct", "own_ct")
    lift = safe_divide(confidence * basket_ct, "other_ct")
    return rules.select(
        "sku_id",
        "with_sku_id",
        "pair_ct",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def stock_cover(spark: SparkSession, input_dir: str, days: int = 7) -> DataFrame:
    """Return each stocked SKU's units across warehouses and its days of cover, based on sales in the last `days` days.

    The lookback window ends at the last change's arrival time, so producer clock skew cannot shift it. Cover is null
    for SKUs with no sales in the window.
    """
    messages = read_messages(spark, input_dir, CHANGE_TOPIC)
    units = F.greatest(quantity("sku_num"), F.lit(0))
    inventory = get_current_rows(messages, "ware_stock", "sku_id", "sku_num").filter(
        "sku_id IS NOT NULL"
    )
    stock = inventory.groupBy("sku_id").agg(F.sum(units).alias("stock_units"))

    last_arrival_ts = messages.agg(F.unix_seconds(F.max("arrived"))).scalar()
    lines = get_inserted_rows(messages, "order_detail", "sku_id", "sku_num")
    recent_lines = lines.filter(
        F.col("ts").between(last_arrival_ts - days * DAY + 1, last_arrival_ts)
    )
    sku_totals = join_dimension(
        stock,
        recent_lines.groupBy("sku_id").agg(F.sum(units).alias("sold_units")),
        "sku_id",
    )
    return sku_totals.fillna({"sold_units": 0}).withColumn(
        "cover_days", safe_divide("stock_units", "sold_units") * days
    )
