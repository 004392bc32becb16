import math

import numpy as np

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import create_df, read_parquet_rows
from tidemart.llm.neighbours import (
    build_index,
    limit_duplicate_vectors,
    nearest_neighbours,
    recall_by_probes,
)
from tidemart.llm.queries import similar_vectors
from tidemart.llm.router import partition_graph, build_knn_graph
from tidemart.llm.vectors import normalize_vectors

SCHEMA = "vec_id long, embedding array<float>"


def check_and_measure_recall(results, rows, query_ids, k):
    """Validate ranks and scores, and return recall@k against the exact nearest neighbours."""
    ids, vectors = map(np.array, zip(*rows))
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    hits = 0
    assert len(results) == len(query_ids) * k
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[index_by_id[query_id]], axis=1)[:, -1]
        ranked_ids = [
            vec_id for vec_id in ids[np.lexsort((ids, -scores))] if vec_id != query_id
        ]
        query_results = sorted(row[1:] for row in results if row[0] == query_id)
        retrieved_ids = {vec_id for _, vec_id, _ in query_results}
        expected_ranking = enumerate(
            (vec_id for vec_id in ranked_ids if vec_id in retrieved_ids), 1
        )
        assert query_results == [
            (rank, vec_id, scores[index_by_id[vec_id]])
            for rank, vec_id in expected_ranking
        ]
        hits += len(retrieved_ids.intersection(ranked_ids[:k]))
    return hits / len(results)


def make_clustered_vectors(n_vectors, rng):
    return rng.normal(size=(16, 24))[np.arange(n_vectors) % 16] + 0.3 * rng.normal(
        size=(n_vectors, 24)
    )


def test_sample_meets_recall_target(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    rows = read_parquet_rows(input_dir, "embeddings", "vec_id", "embedding")
    query_ids = [vec_id for vec_id, _ in rows if vec_id % 20 == 0]
    assert (
        check_and_measure_recall(
            collect_rows(similar_vectors(spark, input_dir)), rows, query_ids, 20
        )
        >= 0.95
    )


def test_clustered_vectors_with_varying_norms_need_few_probes(spark):
    rng = np.random.default_rng(0)
    vectors = (
        make_clustered_vectors(3000, rng) * rng.uniform(0.5, 2, (3000, 1))
    ).astype(np.float32)
    rows = list(enumerate(vectors.tolist()))
    vectors_df = create_df(spark, rows, SCHEMA)
    index = build_index(vectors_df, sample_rows=1500)
    queries_df = vectors_df.filter("vec_id % 7 = 0")
    assert index.sizes.sum() == 3000 and len(index.sizes) == 32
    assert recall_by_probes(index, queries_df, 10)[7] >= 0.97
    assert (
        check_and_measure_recall(
            collect_rows(nearest_neighbours(index, queries_df, 10)),
            rows,
            range(0, 3000, 7),
            10,
        )
        >= 0.9
    )


def test_duplicate_vectors_break_ties_by_smallest_id_across_blocks(spark, fragmented):
    vectors = np.random.default_rng(1).normal(size=(300, 37)).astype(np.float32)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = create_df(spark, rows, SCHEMA)
    result_df = nearest_neighbours(
        build_index(vectors_df),
        vectors_df.filter("vec_id < 50"),
        5,
        recall=1.0,
        block_rows=20,
    )
    assert check_and_measure_recall(collect_rows(result_df), rows, range(50), 5) == 1


def test_query_probes_enough_partitions_to_return_k_neighbours(spark):
    rows = list(
        enumerate(
            make_clustered_vectors(300, np.random.default_rng(2))
            .astype(np.float32)
            .tolist()
        )
    )
    vectors_df = create_df(spark, rows, SCHEMA)
    result_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id < 5"), 200, recall=0.0
    )
    assert check_and_measure_recall(collect_rows(result_df), rows, range(5), 200) > 0.5


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [1.0, 1.0]),
        (4, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = create_df(spark, rows + list(enumerate(invalid_vectors, 10)), SCHEMA)
    result_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id NOT IN (2, 3, 4)"), 20
    )
    assert_rows_equal(result_df, [(1, 1, 2, 3.0), (1, 2, 3, 3.0), (1, 3, 4, -1.0)])


def test_empty_index_or_empty_queries(spark):
    empty_df = create_df(spark, [], SCHEMA)
    single_row_df = create_df(spark, [(1, [1.0, 2.0])], SCHEMA)
    assert_rows_equal(nearest_neighbours(build_index(empty_df), single_row_df, 20), [])
    assert_rows_equal(nearest_neighbours(build_index(single_row_df), empty_df, 20), [])


def test_graph_partitions_are_balanced_with_low_edge_cut():
    neighbours = build_knn_graph(
        normalize_vectors(make_clustered_vectors(1601, np.random.default_rng(3))), 10
    )
    partition_ids = partition_graph(neighbours, 3)
    assert sorted(np.bincount(partition_ids)) == [200] * 7 + [201]
    assert (partition_ids[neighbours] == partition_ids[:, None]).mean() > 0.9


def test_search_limits_large_duplicate_group_to_smallest_ids(spark):
    rows = [(vec_id, [3.0, 4.0]) for vec_id in range(500)] + [
        (500, [6.0, 8.0]),
        (501, [1.5, 2.0]),
    ]
    vectors_df = create_df(spark, rows, "vec_id long, embedding array<double>")
    index = build_index(vectors_df)
    assert index.sizes.sum() == 502
    assert_rows_equal(
        limit_duplicate_vectors(index, 2).rows.select("vec_id"),
        [(0,), (1,), (500,), (501,)],
    )

    result_df = nearest_neighbours(
        index, vectors_df.filter("vec_id IN (1, 499, 500)"), count=3
    )
    expected_neighbours = {1: [500, 0, 2], 499: [500, 0, 1], 500: [0, 1, 2]}
    expected = [
        (query_id, rank, vec_id)
        for query_id, ids in expected_neighbours.items()
        for rank, vec_id in enumerate(ids, 1)
    ]
    assert_rows_equal(result_df.drop("score"), expected)
