"""Item co-occurrence counts for baskets of any size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.operators.joins import having, null_safe_join, lacking
from tidemart.operators.keyed import union_by_name, sum_by
from tidemart.session import materialize

LARGE_BASKET_THRESHOLD = 200

_SHARED_BASKET_COUNT = "size(array_intersect(holders, other_holders))"


def count_frequent_pairs(
    basket_items: DataFrame, size_threshold: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return all pairs `item` < `other` that co-occur in two or more baskets, with the exact count in `pair_ct`.

    `basket_items` must contain distinct (`basket`, `item`) rows and is scanned several times. Pairs are enumerated
    for regular baskets but not for large ones, since nearly all pairs in a large basket occur nowhere else. Large
    baskets are only checked for pairs that can recur: those enumerated from a regular basket, and those shared
    with another large basket.
    """
    frequent_items = having(
        basket_items, basket_items.groupBy("item").count().filter("count > 1"), ["item"]
    )
    large_baskets = _find_large_baskets(frequent_items, size_threshold)
    pair_counts = _count_pairs_by_enumeration(
        lacking(frequent_items, large_baskets, ["basket"])
    )
    if large_baskets.isEmpty():
        return pair_counts.filter("pair_ct > 1")

    basket_ids = F.sort_array(F.collect_list("basket")).alias("holders")
    item_baskets = materialize(
        having(frequent_items, large_baskets, ["basket"])
        .groupBy("item")
        .agg(basket_ids)
    )
    pair_counts = null_safe_join(
        null_safe_join(pair_counts, item_baskets, ["item"], "left"),
        item_baskets.toDF("other", "other_holders"),
        ["other"],
        "left",
    )
    # Pairs in two or more large baskets get their large-basket count from `find_large_basket_pairs`.
    pair_counts = pair_counts.selectExpr(
        "item", "other", f"pair_ct + IF({_SHARED_BASKET_COUNT} = 1, 1, 0) AS pair_ct"
    )
    return sum_by(
        union_by_name(pair_counts, find_large_basket_pairs(item_baskets)),
        ["item", "other"],
    ).filter("pair_ct > 1")


def _find_large_baskets(basket_items: DataFrame, size_threshold: int) -> DataFrame:
    """Return baskets whose size exceeds both `size_threshold` and the number of baskets at least as large.

    For the remaining baskets, enumerating pairs is cheaper than comparing baskets with each other. Their size is
    bounded by the greater of `size_threshold` and the square root of the row count.
    """
    sizes = (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > size_threshold)
    )
    # The unpartitioned window is small: there are at most sqrt(2 * row count) distinct sizes.
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("size")))
    outlier_sizes = (
        sizes.groupBy("size")
        .count()
        .withColumn("as_large", cumulative_count)
        .filter("size > as_large")
    )
    return materialize(having(sizes, outlier_sizes, ["size"]))


def _count_pairs_by_enumeration(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    return (
        _explode_pairs(baskets)
        .groupBy("item", "other")
        .agg(F.count("*").alias("pair_ct"))
    )


def _explode_pairs(item_lists: DataFrame) -> DataFrame:
    exploded = item_lists.select("items", F.posexplode("items").alias("place", "item"))
    return exploded.selectExpr(
        "item", "explode(slice(items, place + 2, size(items))) AS other"
    )


def find_large_basket_pairs(item_baskets: DataFrame) -> DataFrame:
    """Return the distinct item pairs found in two or more large baskets, given each item's baskets in `holders`.

    Items with the same set of baskets form a group. Groups are paired within each distinct intersection of two
    baskets, and the group pairs are deduplicated before being expanded into item pairs.
    """
    groups = item_baskets.groupBy("holders").agg(F.min("item").alias("item"))
    basket_pairs = groups.selectExpr(
        "item", "holders", "posexplode(holders) AS (place, first)"
    )
    basket_pairs = basket_pairs.selectExpr(
        "item", "first", "explode(slice(holders, place + 2, size(holders))) AS second"
    )
    intersections = basket_pairs.groupBy("first", "second").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    cross_group_pairs = _explode_pairs(
        intersections.select("items").distinct()
    ).distinct()
    cross_group_pairs = null_safe_join(
        null_safe_join(cross_group_pairs, groups, ["item"]),
        groups.toDF("other_holders", "other"),
        ["other"],
    )
    same_group_pairs = groups.filter(F.size("holders") > 1).selectExpr(
        "holders", "holders AS other_holders"
    )

    group_pairs = union_by_name(cross_group_pairs, same_group_pairs).selectExpr(
        "holders", "other_holders", f"bigint({_SHARED_BASKET_COUNT}) AS pair_ct"
    )
    item_pairs = null_safe_join(
        null_safe_join(group_pairs, item_baskets, ["holders"]),
        item_baskets.toDF("other", "other_holders"),
        ["other_holders"],
    )
    unique_pairs = item_pairs.filter("item < other OR holders != other_holders")
    return unique_pairs.selectExpr(
        "least(item, other) AS item", "greatest(item, other) AS other", "pair_ct"
    )
