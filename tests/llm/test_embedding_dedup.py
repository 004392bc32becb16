import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import create_df, reference_components, read_parquet_rows
from tidemart.llm.cap_filters import CapFilters, design_filters
from tidemart.llm.cores import core_links, find_cores
from tidemart.llm.embedding_dedup import embedding_clusters
from tidemart.llm.queries import embedding_near_duplicates
from tidemart.llm.sketches import BITS, unpack_signs, design_sketcher
from tidemart.llm.vectors import normalize_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_clusters(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= 0.93) & (
        labels[:, None] == labels
    )
    edges = [(ids[i], ids[j]) for i, j in zip(*np.nonzero(adjacency)) if i != j]
    component_ids = reference_components(ids.tolist(), edges)
    degrees = Counter(source for source, _ in edges)
    return [
        (
            vec_id,
            degrees[vec_id],
            component_ids[vec_id],
            component_ids[vec_id] == vec_id,
        )
        for vec_id in ids.tolist()
    ]


def rotate_vectors(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_sample_matches_brute_force(spark, sample_dir):
    expected = reference_clusters(
        read_parquet_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    )
    assert_rows_equal(embedding_near_duplicates(spark, sample_dir), expected)


def test_transitive_matches_at_threshold_and_dense_near_duplicate_cluster(spark):
    rng = np.random.default_rng(0)
    base = normalize_vectors(rng.normal(size=(100, 64)))
    rotated = rotate_vectors(base, 0.93001, rng)
    cluster = rotate_vectors(np.repeat(base[:1], 150, axis=0), 0.962, rng)
    vectors = np.vstack(
        [
            base,
            3 * rotated,
            rotate_vectors(rotated, 0.94, rng),
            rotate_vectors(base, 0.92999, rng),
            cluster,
        ]
    )
    vectors = np.vstack([vectors, cluster[:20], cluster[:5]])
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 10 == 0))
        for vec_id, vector in zip(ids, vectors)
    ]
    assert_rows_equal(
        embedding_clusters(create_df(spark, rows, SCHEMA), tile_rows=40),
        reference_clusters(rows),
    )


def test_cluster_with_dense_core_and_sparse_border(spark):
    rng = np.random.default_rng(3)
    centre = np.repeat(normalize_vectors(rng.normal(size=(1, 64))), 80, axis=0)
    rings = [
        rotate_vectors(centre, cosine, rng)
        for cosine in (0.999, 0.99, 0.9824, 0.982, 0.96, 0.93, 0.85, 0.0)
    ]
    vectors = np.vstack([*rings, rings[0][:9], 2 * rings[1][:9]])
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), vec_id % 2) for vec_id, vector in zip(ids, vectors)
    ]
    assert_rows_equal(
        embedding_clusters(create_df(spark, rows, SCHEMA), tile_rows=40),
        reference_clusters(rows),
    )


def test_core_radius_is_half_the_threshold_angle(spark):
    angles = math.acos(0.93) / 2 * np.array([0, 0.999, -0.999, 1.001, -1.001])
    rows = [
        ("fan", node, node + 1, [math.cos(angle), math.sin(angle)])
        for node, angle in enumerate(angles)
    ]
    rows += [("no centre", 8, 1, [1.0, 0.0]), ("no centre", 9, 1, [-1.0, 0.0])]
    members_df = spark.createDataFrame(
        rows, "crowd string, node long, copies long, embedding array<double>"
    )
    assert_rows_equal(
        core_links(find_cores(members_df, ["crowd"], 2, 0.93), ["crowd"]),
        [(0, 0, 5), (1, 0, 4), (2, 0, 3)],
    )


def test_edge_case_rows(spark, fragmented):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300, 1e299], 1),
        (3, [1e-300], 1),
        (4, [-1.0, 0.0], 1),
    ]
    rows += [
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], 2),
        (None, [1.0, 0.0], 1),
    ]
    rows += [(8, [1.0, -0.0], 1)]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [4, 5, 6, 7, *range(100, 112)]
    ]
    clustered = [(1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False), (8, 3, 1, False)]
    assert_rows_equal(
        embedding_clusters(create_df(spark, rows, SCHEMA)), clustered + singletons
    )


def test_empty_input(spark):
    assert_rows_equal(embedding_clusters(create_df(spark, [], SCHEMA)), [])


def test_list_decoding_returns_exactly_the_directions_meeting_threshold():
    rng = np.random.default_rng(0)
    codewords = rng.integers(-9, 10, (2, 3, 5, 4)).astype(float)
    vectors = rng.choice([-0.5, 0.5], (30, 4))
    all_directions = np.array(
        [sum(combination) for code in codewords for combination in product(*code)]
    )
    expected = list(zip(*np.nonzero(vectors @ all_directions.T >= 12)))
    assert (
        expected
        and list(zip(*CapFilters(codewords, 12 * 2**14).passed(vectors))) == expected
    )


@pytest.mark.parametrize(
    ("width", "pass_rate"), [(8, 1), (64, 1e-2), (64, 1e-6), (300, 1e-4)]
)
def test_similar_vectors_share_a_filter_at_any_selectivity(width, pass_rate):
    rng = np.random.default_rng(1)
    filters = design_filters(width, pass_rate, 0.93, miss_rate=1e-6)
    base = normalize_vectors(rng.normal(size=(2000, width)))
    collisions = set(zip(*filters.passed(base))) & set(
        zip(*filters.passed(rotate_vectors(base, 0.93, rng)))
    )
    assert len({pair_index for pair_index, _ in collisions}) == 2000


@pytest.mark.parametrize("width", [3, 64, 768])
def test_sketches_keep_pairs_at_threshold_and_prune_dissimilar_pairs(width):
    rng = np.random.default_rng(2)
    sketcher = design_sketcher(width, 0.93, miss_rate=1e-8)
    base = normalize_vectors(rng.normal(size=(5000, width)))

    def get_candidate_mask(cosine):
        base_signs, rotated_signs = (
            unpack_signs(sketcher.sketch(vectors))
            for vectors in (base, rotate_vectors(base, cosine, rng))
        )
        return (base_signs * rotated_signs).sum(axis=1) / BITS >= sketcher.min_cosine

    assert get_candidate_mask(0.93).all() and not get_candidate_mask(0.2).any()
