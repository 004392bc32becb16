"""Tests that compare each operator with a brute-force reference on skewed random data (a third of the rows share one key)."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import assert_rows_equal
from tidemart.operators.baskets import find_large_basket_pairs, count_frequent_pairs
from tidemart.operators.chains import compute_hitting_probabilities
from tidemart.operators.graphs import connected_components, page_rank
from tidemart.operators.joins import join_dimension
from tidemart.operators.keyed import get_latest_by_key, get_top_n_by_key
from tidemart.operators.ordered import (
    MAX,
    SUM,
    with_next,
    with_global_row_number,
    with_previous,
    with_running_aggregate,
    with_slices,
)
from tidemart.operators.time_joins import as_of_join, interval_join


def keyed_rows(seed: int, num_rows: int = 200) -> list[tuple]:
    """Generate random (key, ts, seq, value) rows with a unique seq and a nullable value."""
    rng = random.Random(seed)
    return [
        (
            rng.choice("aaabcdefg"),
            rng.randint(-60, 60),
            seq,
            rng.choice([None, rng.randint(-9, 99)]),
        )
        for seq in rng.sample(range(-500, 500), num_rows)
    ]


def create_df(spark, rows):
    return spark.createDataFrame(
        rows, "key string, ts bigint, seq bigint, value bigint"
    )


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("span", [1, 25, None])
def test_previous_and_next_rows_are_found_across_slices(spark, span):
    rows = sorted(keyed_rows(1))
    padded = [(None,), *rows, (None,)]
    expected = [
        (
            row[2],
            *[
                other[2] if other[0] == row[0] else None
                for other in (previous_row, next_row)
            ],
        )
        for previous_row, row, next_row in zip(padded, rows, padded[2:])
    ]
    result_df = with_previous(
        create_df(spark, rows), ["key"], ["ts", "seq"], ["seq"], span
    )
    result_df = with_next(result_df, ["key"], ["ts", "seq"], ["seq"], span)
    assert_rows_equal(
        result_df.selectExpr("seq", "previous.seq AS before", "next.seq AS after"),
        expected,
    )


def test_skewed_timestamp_is_split_into_ordered_slices(spark):
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 500, id % 1000) AS ts", "id AS seq"
    )
    slice_ids = [
        slice_id for *_, slice_id in sorted(with_slices(df, ["ts", "seq"]).collect())
    ]
    assert slice_ids == sorted(slice_ids) and max(Counter(slice_ids).values()) < 400


@pytest.mark.parametrize("span", [7, None])
@pytest.mark.parametrize("fold, combine", [(SUM, sum), (MAX, max)])
def test_running_aggregates_carry_across_slices(spark, span, fold, combine):
    rows = keyed_rows(2)
    expected = []
    for row in rows:
        values = [
            other[3]
            for other in rows
            if other[0] == row[0] and other[:3] <= row[:3] and other[3] is not None
        ]
        expected.append((*row[:3], combine(values) if values else None))
    assert_rows_equal(
        with_running_aggregate(
            create_df(spark, rows), ["key"], ["ts", "seq"], fold, ["value"], span
        ),
        expected,
    )


def reference_range_aggregate(rows, events, lower, upper, agg_func) -> list[tuple]:
    expected = []
    for key, ts, seq, _ in rows:
        events_in_range = [
            event
            for event in events
            if key and event[0] == key and ts + lower <= event[1] <= ts + upper
        ]
        values = [event[3] for event in events_in_range if event[3] is not None]
        expected.append((key, ts, seq, agg_func(values) if values else None))
    return expected


@pytest.mark.parametrize("lower, upper", [(-5, 5), (0, 0), (-30, 2), (3, 10)])
@pytest.mark.parametrize("fold, combine", [(SUM, sum), (MAX, max)])
def test_interval_join_aggregates_exactly_the_events_in_range(
    spark, lower, upper, fold, combine
):
    rows, events = ([*keyed_rows(seed), (None, 0, 999, 1)] for seed in (3, 4))
    left_df = create_df(spark, rows).drop("value")
    events_df = create_df(spark, events).drop("seq")
    joined_df = interval_join(left_df, events_df, "key", "ts", lower, upper, fold)
    assert_rows_equal(
        joined_df, reference_range_aggregate(rows, events, lower, upper, combine)
    )


def test_as_of_join_considers_all_earlier_events(spark):
    rows, events = (
        [*keyed_rows(seed, num_rows), (None, 0, 999, 1)]
        for seed, num_rows in ((5, 200), (6, 40))
    )
    joined_df = as_of_join(
        create_df(spark, rows).drop("value"),
        create_df(spark, events).drop("seq"),
        "key",
        "ts",
        span=10,
    )
    assert_rows_equal(joined_df, reference_range_aggregate(rows, events, -1000, 0, max))


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_rows_equal(
        with_global_row_number(session.range(100), F.desc("id")),
        [(row_id, 100 - row_id) for row_id in range(100)],
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(7)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(700, leaf) for leaf in range(600, 690)],
        (800, 800),
        (801, 802),
        (802, 801),
    ]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(70)]
    roots = brute_force.least_members(edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "src int, dst int")
    )
    assert_rows_equal(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_very_long_chain_is_one_component(spark):
    edges_df = spark.range(20_000).selectExpr("id AS src", "id + 1 AS dst")
    assert_rows_equal(
        connected_components(edges_df).groupBy("root").count(), [(0, 20_000)]
    )


def test_page_rank_redistributes_dangling_node_scores(spark):
    weights = {("a", "b"): 3, ("a", "c"): 1, ("b", "a"): 1, ("d", "c"): 2}
    nodes_df = spark.createDataFrame([(node,) for node in "abcde"], "node string")
    edges_df = spark.createDataFrame(
        [(*edge, weight) for edge, weight in weights.items()], ["src", "dst", "weight"]
    )
    scores = dict(page_rank(nodes_df, edges_df, 4, 0.85).collect())
    assert scores == pytest.approx(
        brute_force.page_rank("abcde", weights, 4), rel=1e-12
    )


@pytest.mark.parametrize("bulk_size", [1, 6, 100])
def test_pair_counts_are_exact_for_any_large_basket_threshold(spark, bulk_size):
    rng = random.Random(8)
    baskets = [
        sorted(rng.sample(range(40), rng.choice([1, 2, 3, 3, 5, 8, 25])))
        for _ in range(30)
    ]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = count_frequent_pairs(
        spark.createDataFrame(basket_items, "basket int, item int"), bulk_size
    )
    assert_rows_equal(
        pairs_df, [(*pair, count) for pair, count in counts.items() if count > 1]
    )


def test_identical_large_baskets_emit_each_pair_once(spark):
    basket_items_df = spark.range(30 * 250).selectExpr(
        "id DIV 250 AS basket", "id % 250 AS item"
    )
    pairs_df = find_large_basket_pairs(
        basket_items_df.groupBy("item").agg(
            F.sort_array(F.collect_list("basket")).alias("holders")
        )
    )
    expected = [(*pair, 30) for pair in combinations(range(250), 2)]
    assert_rows_equal(pairs_df, expected)
    assert_rows_equal(count_frequent_pairs(basket_items_df), expected)


def test_hitting_probabilities_match_reference_for_small_and_large_chains(spark):
    rng = random.Random(9)
    chains = defaultdict(Counter)
    for chain, size in (("small", 6), ("large", 60)):
        for _ in range(size):
            chains[chain][rng.choice("abcdg"), rng.choice([None, *"abcdg"])] += 1
    transitions = [
        (chain, *transition, weight)
        for chain, counts in chains.items()
        for transition, weight in counts.items()
    ]
    transitions = spark.createDataFrame(
        transitions, "chain string, state string, target string, weight bigint"
    )
    expected = [
        (chain, *row)
        for chain, counts in chains.items()
        for row in brute_force.absorption_probabilities(counts, "g", 7)
    ]
    assert_rows_equal(
        compute_hitting_probabilities(transitions, "g", 7, small_chain=10), expected
    )


def test_latest_and_top_n_by_key_reduce_rows_before_shuffle(spark):
    df = create_df(spark, keyed_rows(10))
    assert "partial_max_by" in get_executed_plan(get_latest_by_key(df, ["key"], "seq"))
    assert "Partial" in get_executed_plan(get_top_n_by_key(df, ["key"], 2, "seq"))


def test_skew_join_splits_hot_key_when_dimension_is_aggregated(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(100_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, 0) AS key", "xxhash64(id) AS load"
    )
    counts_df = session.range(1000).groupBy(F.col("id").alias("key")).count()
    assert "skew=true" in get_executed_plan(
        join_dimension(skewed_df, counts_df, "key").agg(F.max("load"), F.max("count"))
    )
