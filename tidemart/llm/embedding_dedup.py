"""Near-duplicate detection for embeddings, using a similarity join on spherical-cap filters.

Exact duplicates are removed first. A compact sketch of each distinct vector is shuffled to every filter bucket it
matches. The full vector is shuffled only to buckets where the sketch has candidate matches, which are then verified by
exact cosine similarity. A pair is counted only in its first shared filter, so links can be aggregated within each task
and pairs are never shuffled.

A dense cluster of near-duplicates shares almost all its filters. Its members are compared with each other only in the
largest bucket (their `home` filter), and elsewhere only with non-members. Vectors in the cluster's core are guaranteed
to link, so comparisons between them are skipped.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, starmap

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.batches import Batches, Columns, map_batches, rebatch_by_group
from tidemart.llm.cap_filters import CapFilters, design_filters
from tidemart.llm.cores import core_links, find_cores
from tidemart.llm.groups import (
    TILE_PAIR_KEYS,
    local_connected_components,
    salted_lookup,
    tile_buckets,
)
from tidemart.llm.sketches import Sketcher, unpack_signs, design_sketcher
from tidemart.llm.vectors import as_matrix, is_valid_embedding, rescale_vectors
from tidemart.operators.graphs import connected_components
from tidemart.operators.joins import null_safe_join, lacking, join_dimension
from tidemart.operators.keyed import get_latest_by_key, union_by_name
from tidemart.session import materialize_as_parquet

ROWS_PER_FILTER = 128
TILE_ROWS = 512
VECTOR_BATCH_SIZE = 128
# False negative rate of the sketches, as a fraction of the filters' false negative rate.
SKETCH_MISS_FRACTION = 0.01

_VECTOR_KEYS = ["label", "embedding"]
_BUCKET_KEYS = ("label", "filter")
_LINKS_SCHEMA = "src long, dst long, links long"


def embedding_clusters(
    embeddings_df: DataFrame,
    min_cosine: float = 0.93,
    miss_rate: float = 1e-6,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster near-duplicate embeddings and return `n_links`, `component_id` and `kept` for each `vec_id`.

    `component_id` is the smallest id in the connected component, and `kept` is true for the row with that id.

    Two vectors are linked if they have the same non-null `label` and the cosine similarity of their `embedding` is at
    least `min_cosine`. There are no false positives; a pair at the threshold is missed with probability of about
    `miss_rate`, and more similar pairs far less often. Null or zero vectors, and those with a null or non-finite
    component, are never linked. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the one with the
    greatest label and vector.
    """
    vectors_df = embeddings_df.filter("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("long"), *_VECTOR_KEYS
    )
    vectors_df = materialize_as_parquet(
        get_latest_by_key(vectors_df, ["vec_id"], *_VECTOR_KEYS)
    )
    valid_df = vectors_df.filter(is_valid_embedding() & F.col("label").isNotNull())
    distinct_df = materialize_as_parquet(
        valid_df.groupBy(_VECTOR_KEYS).agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
    )

    label_stats_df = distinct_df.groupBy("label").agg(
        F.count("*").alias("rows"), F.max(F.size("embedding")).alias("width")
    )
    max_label_rows, dimensions = label_stats_df.agg(
        F.max("rows"), F.max("width")
    ).first()
    filters = design_filters(
        dimensions or 1, ROWS_PER_FILTER / (max_label_rows or 1), min_cosine, miss_rate
    )
    sketcher = design_sketcher(
        dimensions or 1, min_cosine, miss_rate * SKETCH_MISS_FRACTION
    )
    assignments_df = materialize_as_parquet(
        _assign_filters(distinct_df, filters, sketcher)
    )
    home_filters_df, hot_filters_df = _find_hot_filters(
        assignments_df.drop("sketch"), tile_rows
    )

    selected_df = _select_candidate_assignments(
        assignments_df, home_filters_df, hot_filters_df, sketcher, tile_rows
    )
    candidates_df = null_safe_join(
        join_dimension(
            selected_df,
            join_dimension(distinct_df, home_filters_df, "node"),
            "node",
            "inner",
        ),
        hot_filters_df,
        _BUCKET_KEYS,
        "left",
    )
    edges_df = materialize_as_parquet(
        _find_links(
            materialize_as_parquet(candidates_df), filters, min_cosine, tile_rows
        )
    )

    link_counts_df = edges_df.groupBy(F.col("src").alias("node")).agg(
        F.sum("links").alias("links")
    )
    components_df = join_dimension(
        join_dimension(distinct_df, link_counts_df, "node"),
        connected_components(edges_df),
        "node",
    ).selectExpr(
        *_VECTOR_KEYS,
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(root, node) AS root",
    )
    clustered_df = salted_lookup(vectors_df, components_df, _VECTOR_KEYS, "vec_id")
    clustered_df = clustered_df.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
    )
    return clustered_df.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _assign_filters(
    distinct_df: DataFrame, filters: CapFilters, sketcher: Sketcher
) -> DataFrame:
    """Return each vector's `label`, `node` and `sketch`, with one row per matching `filter`."""

    def assign_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), VECTOR_BATCH_SIZE):
                chunk = batch.slice(start, VECTOR_BATCH_SIZE)
                vectors = as_matrix(chunk["embedding"], filters.words.shape[-1])
                row_indices, filter_ids = filters.passed(vectors)
                yield *(
                    column.take(row_indices)
                    for column in (
                        chunk["label"],
                        chunk["node"],
                        sketcher.sketch(vectors),
                    )
                ), filter_ids

    schema = f"{distinct_df.select('label', 'node').schema.toDDL()}, sketch binary, filter long"
    return map_batches(distinct_df, assign_batches, schema)


def _find_hot_filters(
    assignments_df: DataFrame, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Find hot filters, those with more than `tile_rows` vectors.

    Return each member vector's largest hot filter (`home`) and each hot filter's most common home (`crowd`).
    """
    hot_assignments_df = null_safe_join(
        assignments_df,
        materialize_as_parquet(
            assignments_df.groupBy(*_BUCKET_KEYS)
            .count()
            .filter(F.col("count") > tile_rows)
        ),
        _BUCKET_KEYS,
    )
    home_filters_df = materialize_as_parquet(
        get_latest_by_key(hot_assignments_df, ["node"], "count", "filter").selectExpr(
            "node", "filter AS home"
        )
    )
    home_counts_df = (
        join_dimension(
            hot_assignments_df.drop("count"), home_filters_df, "node", "inner"
        )
        .groupBy(*_BUCKET_KEYS, "home")
        .count()
    )
    return home_filters_df, materialize_as_parquet(
        get_latest_by_key(home_counts_df, _BUCKET_KEYS, "count", "home").selectExpr(
            *_BUCKET_KEYS, "home AS crowd"
        )
    )


def _select_candidate_assignments(
    assignments_df: DataFrame,
    home_filters_df: DataFrame,
    hot_filters_df: DataFrame,
    sketcher: Sketcher,
    tile_rows: int,
) -> DataFrame:
    """Return the (`node`, `filter`) pairs to verify: each node's home filter and those where it has sketch matches.

    The same candidate group often appears in many filters. Only the first is kept, since no later one can be the first
    shared filter of two of its members.
    """
    hot_assignments_df = join_dimension(
        null_safe_join(assignments_df, hot_filters_df, _BUCKET_KEYS),
        home_filters_df,
        "node",
        "inner",
    )
    all_assignments_df = union_by_name(
        hot_assignments_df, lacking(assignments_df, hot_filters_df, _BUCKET_KEYS)
    )
    tile_pairs_df = tile_buckets(
        all_assignments_df,
        _BUCKET_KEYS,
        "node",
        tile_rows,
        acquainted="(home = crowd) IS TRUE",
    )
    tile_pairs_df = tile_pairs_df.drop("home", "crowd").withColumn(
        "node_hash", F.xxhash64("node")
    )
    candidate_groups_df = map_batches(
        tile_pairs_df,
        partial(_prefilter_by_sketch, sketcher.min_cosine),
        "node long, company long, filter long",
    )
    first_filters_df = (
        candidate_groups_df.groupBy("node", "company")
        .agg(F.min("filter").alias("filter"))
        .drop("company")
    )
    return first_filters_df.unionByName(
        home_filters_df.selectExpr("node", "home AS filter")
    ).distinct()


def _prefilter_by_sketch(min_cosine: float, batches: Batches) -> Iterator[Columns]:
    """Yield each node with a sketch match in a tile pair, a hash of its local connected component, and its filter."""
    for batch, bounds in rebatch_by_group(batches, [*_BUCKET_KEYS, *TILE_PAIR_KEYS]):
        nodes, hashes, sides, filter_ids = (
            batch[name].to_numpy() for name in ("node", "node_hash", "side", "filter")
        )
        signs = unpack_signs(batch["sketch"])
        roots = np.arange(len(batch))
        for tile_pair in starmap(slice, pairwise(bounds)):
            left, right = _find_similar_pairs(
                signs[tile_pair], sides[tile_pair], min_cosine
            )
            if len(left):
                roots[tile_pair] = tile_pair.start + local_connected_components(
                    nodes[tile_pair], left, right
                )
        component_hashes = np.zeros(len(batch), np.int64)
        np.add.at(component_hashes, roots, hashes)
        has_match = np.bincount(roots)[roots] > 1
        yield nodes[has_match], component_hashes[roots[has_match]], filter_ids[
            has_match
        ]


def _find_links(
    candidates_df: DataFrame, filters: CapFilters, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Return (`src`, `dst`) edges that preserve link connectivity. Summing `links` by `src` gives its link count."""
    core_candidates_df = candidates_df.filter(
        "home = filter AND crowd = filter"
    ).select(*_BUCKET_KEYS, "node", "copies", "embedding")
    cores_df = materialize_as_parquet(
        find_cores(
            core_candidates_df, _BUCKET_KEYS, filters.words.shape[-1], min_cosine
        )
    )
    flagged_df = join_dimension(
        candidates_df, cores_df.selectExpr("node", "true AS in_core"), "node"
    )
    tile_pairs_df = tile_buckets(
        flagged_df,
        _BUCKET_KEYS,
        "node",
        tile_rows,
        "(home = crowd AND (home != filter OR in_core)) IS TRUE",
    )
    return map_batches(
        tile_pairs_df, partial(_verify_candidates, filters, min_cosine), _LINKS_SCHEMA
    ).unionByName(core_links(cores_df, _BUCKET_KEYS))


def _verify_candidates(
    filters: CapFilters, min_cosine: float, batches: Batches
) -> Iterator[Columns]:
    """Verify the candidates in each tile pair by exact cosine similarity.

    Yield each linked node, the smallest node in its local component, and its link count including neighbors' copies.
    """
    for batch, bounds in rebatch_by_group(batches, [*_BUCKET_KEYS, *TILE_PAIR_KEYS]):
        vectors = rescale_vectors(
            as_matrix(batch["embedding"], filters.words.shape[-1])
        )
        columns = [
            batch[name].fill_null(-1).to_numpy()
            for name in ("node", "copies", "side", "filter", "home")
        ]
        edges = []
        for tile_pair in starmap(slice, pairwise(bounds)):
            nodes, copies, sides, filter_ids, home_filters = (
                column[tile_pair] for column in columns
            )
            left, right = _find_similar_pairs(vectors[tile_pair], sides, min_cosine)
            if len(left):
                is_first_shared = ~_share_earlier_filter(
                    filters, vectors[tile_pair], left, right, filter_ids[0]
                )
                has_same_home = (home_filters[left] == home_filters[right]) & (
                    home_filters[left] >= 0
                )
                should_count = np.where(
                    has_same_home, home_filters[left] == filter_ids[0], is_first_shared
                )
                src = np.append(left[should_count], right[should_count])
                dst = np.append(right[should_count], left[should_count])
                link_counts = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
                roots = nodes[
                    local_connected_components(
                        nodes, left[should_count], right[should_count]
                    )
                ]
                edges.append(np.array([nodes, roots, link_counts])[:, link_counts > 0])
        if edges:
            yield np.hstack(edges)


def _find_similar_pairs(
    vectors: np.ndarray, sides: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Compare the vectors of a tile pair and return the index pairs with cosine similarity of at least `min_cosine`."""
    norms = np.linalg.norm(vectors, axis=1)
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    rows, columns = np.nonzero(
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= min_cosine
    )
    pairs = np.array([left[rows], right[columns]])
    return pairs[:, pairs[0] < pairs[1]]


def _share_earlier_filter(
    filters: CapFilters,
    vectors: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    current_filter: int,
) -> np.ndarray:
    is_linked = np.bincount(np.append(left, right), minlength=len(vectors)) > 0
    rows, filter_ids = filters.passed(vectors[is_linked])
    earlier_filters, columns = np.unique(
        filter_ids[filter_ids < current_filter], return_inverse=True
    )
    membership = np.zeros((is_linked.sum(), len(earlier_filters)), np.float32)
    membership[rows[filter_ids < current_filter], columns] = 1
    vector_to_row = np.cumsum(is_linked) - 1
    return (membership @ membership.T)[vector_to_row[left], vector_to_row[right]] > 0
