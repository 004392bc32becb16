"""Sales reports by category, brand and promotion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.clock import parse_date_time, shop_day
from tidemart.functions.numbers import (
    amount,
    gross_amount,
    sum_money,
    quantity,
    safe_divide,
    total,
)
from tidemart.operators.joins import null_safe_join, join_dimension
from tidemart.operators.keyed import get_latest_by_key, get_top_n_by_key
from tidemart.plans.dimensions.products import read_sku_categories, get_trademarks
from tidemart.plans.facts.order_lines import ACTIVITY, COUPON
from tidemart.sources.changes import (
    get_current_rows,
    get_inserted_rows,
    parse_shop_changes,
)
from tidemart.sources.dimensions import (
    pivot_dimension,
    read_base_cells,
    read_store_cells,
)
from tidemart.sources.topics import CHANGE_TOPIC, read_messages

CATEGORY_LEVELS = ("category1_id", "category2_id", "category3_id")


def category_sales_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll up daily orders, units and sales to each of the three category levels and an overall total (`depth` 0)."""
    messages = read_messages(spark, input_dir, CHANGE_TOPIC)
    lines = get_inserted_rows(
        messages, "order_detail", "order_id", "sku_id", "sku_num", "split_total_amount"
    ).withColumns(
        {
            "dt": shop_day("ts"),
            "units": quantity("sku_num"),
            "paid": amount("split_total_amount"),
        }
    )
    grouping_sets = [
        ["dt", *CATEGORY_LEVELS[:depth]] for depth in range(len(CATEGORY_LEVELS) + 1)
    ]
    grouped = join_dimension(
        lines, read_sku_categories(spark, input_dir), "sku_id"
    ).groupingSets(grouping_sets, "dt", *CATEGORY_LEVELS)
    totals = grouped.agg(
        (len(CATEGORY_LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count_distinct("order_id").alias("order_ct"),
        total("units").alias("sku_num"),
        sum_money("paid").alias("order_amount"),
    )
    return totals.select(
        "dt", "depth", *CATEGORY_LEVELS, "order_ct", "sku_num", "order_amount"
    )


def top_skus_per_category(
    spark: SparkSession, input_dir: str, size: int = 3
) -> DataFrame:
    """Return the best-selling SKUs per day and top-level category, with their share of category sales."""
    lines = get_inserted_rows(
        read_messages(spark, input_dir, CHANGE_TOPIC),
        "order_detail",
        "sku_id",
        "split_total_amount",
    )
    grouped = lines.filter("sku_id IS NOT NULL").groupBy(
        shop_day("ts").alias("dt"), "sku_id"
    )
    sales = grouped.agg(sum_money(amount("split_total_amount")).alias("order_amount"))
    sales = join_dimension(sales, read_sku_categories(spark, input_dir), "sku_id")

    group_keys = ["dt", "category1_id"]
    totals = sales.groupBy(*group_keys).agg(F.sum("order_amount").alias("group_amount"))
    top_skus = null_safe_join(
        get_top_n_by_key(sales, group_keys, size, F.desc("order_amount"), "sku_id"),
        totals,
        group_keys,
    )
    amount_share = safe_divide("order_amount", "group_amount").alias("amount_share")
    return top_skus.select(
        *group_keys, "rank_no", "sku_id", "order_amount", amount_share
    )


def brand_repurchase(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each brand's buyer count and the share of buyers who bought it in more than one order."""
    messages = read_messages(spark, input_dir, CHANGE_TOPIC)
    lines = (
        get_inserted_rows(messages, "order_detail", "order_id", "sku_id")
        .select("order_id", "sku_id")
        .distinct()
    )
    buyers = (
        get_inserted_rows(messages, "order_info", "user_id")
        .selectExpr("id AS order_id", "user_id")
        .dropna()
    )
    brands = pivot_dimension(
        read_store_cells(spark, input_dir),
        "dim_sku_info",
        "sku_id",
        trademark_id="tm_id",
    ).dropna()

    purchases = (
        join_dimension(lines, brands, "sku_id", "inner")
        .select("trademark_id", "order_id")
        .distinct()
    )
    order_counts = (
        join_dimension(purchases, buyers, "order_id", "inner")
        .groupBy("trademark_id", "user_id")
        .count()
    )
    buyer_counts = order_counts.groupBy("trademark_id").agg(
        F.count("*").alias("buyer_ct"),
        F.count_if(F.col("count") > 1).alias("repeat_buyer_ct"),
    )
    return join_dimension(
        buyer_counts, get_trademarks(read_base_cells(spark, input_dir)), "trademark_id"
    ).selectExpr(
        "trademark_id",
        "trademark_name",
        "buyer_ct",
        "repeat_buyer_ct",
        "repeat_buyer_ct / buyer_ct AS repeat_rate",
    )


def promotion_subsidy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the order count, gross amount, discount and subsidy rate for each activity and coupon."""
    messages = read_messages(spark, input_dir, CHANGE_TOPIC)
    lines = get_inserted_rows(
        messages,
        "order_detail",
        "order_id",
        "order_price",
        "sku_num",
        "split_activity_amount",
        "split_coupon_amount",
    )
    changes = parse_shop_changes(
        messages, [ACTIVITY, COUPON], ["order_detail_id", "activity_id", "coupon_id"]
    )
    line_promotions = changes.filter("type = 'insert'").selectExpr(
        "order_detail_id AS id",
        "seq",
        f"IF(table = '{ACTIVITY}', 'activity', 'coupon') AS promo_kind",
        f"IF(table = '{ACTIVITY}', activity_id, coupon_id) AS promo_id",
    )
    line_promotions = (
        get_latest_by_key(line_promotions, ["id", "promo_kind"], "seq")
        .filter("promo_id IS NOT NULL")
        .drop("seq")
    )

    discount = F.expr(
        "IF(promo_kind = 'activity', split_activity_amount, split_coupon_amount)"
    )
    promotion_totals = (
        join_dimension(line_promotions, lines, "id", "inner")
        .groupBy("promo_kind", "promo_id")
        .agg(
            F.count_distinct("order_id").alias("order_ct"),
            sum_money(gross_amount("order_price", "sku_num")).alias("original_amount"),
            sum_money(amount(discount)).alias("reduce_amount"),
        )
    )
    return promotion_totals.withColumn(
        "subsidy_rate", safe_divide("reduce_amount", "original_amount")
    )


def coupon_redemption(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report claims, distinct users, redemptions and average time to redeem per coupon and claim date."""
    claims = get_current_rows(
        read_messages(spark, input_dir, CHANGE_TOPIC),
        "coupon_use",
        "coupon_id",
        "user_id",
        "get_time",
        "used_time",
    )
    claims = claims.withColumns(
        {"claimed": parse_date_time("get_time"), "used": parse_date_time("used_time")}
    )
    return (
        claims.dropna(subset=["coupon_id", "claimed"])
        .groupBy("coupon_id", shop_day("claimed").alias("dt"))
        .agg(
            F.count("*").alias("claimed_ct"),
            F.count_distinct("user_id").alias("user_ct"),
            F.count("used").alias("used_ct"),
            safe_divide(F.count("used"), F.count("*")).alias("redemption_rate"),
            F.avg(F.col("used") - F.col("claimed")).alias("avg_seconds_to_use"),
        )
    )
