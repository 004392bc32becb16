"""Approximate nearest neighbour search by inner product, over learned partitions.

Each vector is stored in the partition that the `router` ranks highest. A query probes several of its top-ranked
partitions and scores their vectors exactly. The number of probes needed depends on how clustered the vectors are,
so it is calibrated against a brute-force search before each run.

Duplicate vectors have equal scores, and ties are broken by smallest id. Only the first few duplicates can appear in
any result, so the search skips the rest. Even a vector that makes up a third of the index adds no extra query cost.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.batches import (
    Batches,
    Columns,
    list_array,
    map_batches,
    map_cogroups,
    offsets,
)
from tidemart.llm.learning import bounded_sample
from tidemart.llm.router import Router, fit_router
from tidemart.llm.vectors import as_matrix, is_valid_embedding
from tidemart.operators.joins import having, lacking
from tidemart.operators.keyed import get_latest_by_key, get_top_n_by_key
from tidemart.session import materialize_as_parquet

SAMPLE_ROWS = 16_384
MIN_SAMPLES_PER_PARTITION = 32
TRIAL_QUERIES = 256
# Approximate number of stored vectors, and of queries, per task. The queries are scored in small batches.
BLOCK_ROWS = 8192
QUERY_BATCH_SIZE = 128

_COGROUP_KEYS = ["partition", "shard", "query_block"]
_SCORED_SCHEMA = "query_id long, vec_id long, partition int, score double"


@dataclass(frozen=True)
class VectorIndex:
    """An index of all valid vectors: materialized `rows` (`vec_id`, `embedding`, `partition`) and partition `sizes`."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray


def build_index(vectors: DataFrame, sample_rows: int = SAMPLE_ROWS) -> VectorIndex:
    """Index each `embedding` by its `vec_id`, learning the partitions from at most `sample_rows` vectors.

    Vectors that are null, all zero, or have a null or non-finite component are ignored, both here and in queries.
    Shorter vectors are zero-padded. Rows with the same id are deduplicated, keeping the vector that sorts last.
    """
    valid_vectors = _select_valid_vectors(vectors)
    count, width = valid_vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sample = as_matrix(
        bounded_sample(valid_vectors, "vec_id", sample_rows, count)["embedding"],
        width or 1,
    )
    num_partitions = min(math.sqrt(count), len(sample) / MIN_SAMPLES_PER_PARTITION)
    router = fit_router(sample, int(math.log2(max(num_partitions, 1))))

    stored = materialize_as_parquet(
        map_batches(
            valid_vectors,
            partial(_assign_partitions, router),
            f"{valid_vectors.schema.toDDL()}, partition int",
        )
    )
    return _create_index(stored, router)


def limit_duplicate_vectors(index: VectorIndex, max_copies: int) -> VectorIndex:
    """Keep only the `max_copies` smallest ids per distinct vector. Only vectors over that limit are shuffled."""
    hashed = index.rows.withColumn("vector_hash", F.xxhash64("embedding"))
    hot_keys = materialize_as_parquet(
        hashed.groupBy("vector_hash").count().filter(F.col("count") > max_copies)
    )
    if hot_keys.isEmpty():
        return index
    capped = materialize_as_parquet(
        get_top_n_by_key(
            having(hashed, hot_keys, ["vector_hash"]),
            ["embedding"],
            max_copies,
            "vec_id",
        ).drop("rank_no")
    )
    return _create_index(
        lacking(hashed, hot_keys, ["vector_hash"])
        .unionByName(capped)
        .drop("vector_hash"),
        index.router,
    )


def _create_index(stored: DataFrame, router: Router) -> VectorIndex:
    sizes = np.zeros(router.weights.shape[1], np.int64)
    for partition, size in stored.groupBy("partition").count().collect():
        sizes[partition] = size
    return VectorIndex(stored, router, sizes)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    count: int,
    recall: float = 0.97,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the approximate top `count` stored vectors by inner product for each query (`vec_id`, `embedding`).

    The result has `query_id`, a 1-based `rank`, `vec_id` and the exact `score`. Ties are broken by smallest id, and a
    query never matches its own id. Queries probe enough partitions to reach `recall`, and more if those are too small,
    so a query returns fewer than `count` rows only if the index has no more. `block_rows` sets the block size.
    """
    # Keep one extra copy, since one of them may be the query itself.
    index = limit_duplicate_vectors(index, count + 1)
    probes = int(np.searchsorted(recall_by_probes(index, queries, count), recall)) + 1
    queries = _select_valid_queries(index, queries)
    num_query_blocks = max(math.ceil(queries.count() / block_rows), 1)
    num_shards = F.get(
        F.lit(np.maximum(-(-index.sizes // block_rows), 1).tolist()), "partition"
    )

    stored = index.rows.withColumn("shard", F.pmod(F.hash("vec_id"), num_shards))
    stored = stored.withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(num_query_blocks - 1)))
    )
    route = partial(_route_queries, index.router, index.sizes, probes, count)
    routed_queries = map_batches(
        queries, route, f"{queries.schema.toDDL()}, partitions array<int>"
    )
    routed_queries = routed_queries.select(
        "vec_id", "embedding", F.explode("partitions").alias("partition")
    )
    routed_queries = routed_queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    routed_queries = routed_queries.withColumn(
        "query_block", F.pmod(F.hash("vec_id"), F.lit(num_query_blocks))
    )

    top_k = _top_k_per_query(
        map_cogroups(
            routed_queries,
            stored,
            _COGROUP_KEYS,
            partial(_rank_candidates, index.router.width, count),
            _SCORED_SCHEMA,
        ),
        count,
    )
    return top_k.selectExpr("query_id", "rank_no AS rank", "vec_id", "score")


def recall_by_probes(
    index: VectorIndex, queries: DataFrame, count: int, max_queries: int = TRIAL_QUERIES
) -> np.ndarray:
    """Estimate the recall from probing each query's top 1, 2, 3, ... partitions.

    The ground truth comes from a brute-force scan of the index for a sample of at most `max_queries` queries.
    """
    queries = _select_valid_queries(index, queries)
    sample = bounded_sample(queries, "vec_id", max_queries, queries.count()).sort_by(
        "vec_id"
    )
    scan = partial(map, partial(_rank_candidates, index.router.width, count, sample))
    ground_truth = _top_k_per_query(
        map_batches(index.rows, scan, _SCORED_SCHEMA), count
    ).toArrow()
    if not len(ground_truth):
        return np.ones(len(index.sizes))
    partition_ranks = np.argsort(
        index.router.ranking(as_matrix(sample["embedding"], index.router.width)), axis=1
    )
    query_indices = np.searchsorted(
        sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    probe_ranks = partition_ranks[query_indices, ground_truth["partition"].to_numpy()]
    return np.cumsum(np.bincount(probe_ranks, minlength=len(index.sizes))) / len(
        ground_truth
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        "vec_id IS NOT NULL"
    )
    return get_latest_by_key(rows.filter(is_valid_embedding()), ["vec_id"], "embedding")


def _select_valid_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    """Truncate valid queries to the index dimension, since extra components would only be multiplied by zero."""
    return _select_valid_vectors(queries).withColumn(
        "embedding", F.slice("embedding", 1, index.router.width)
    )


def _top_k_per_query(scored: DataFrame, count: int) -> DataFrame:
    return get_top_n_by_key(scored, ["query_id"], count, F.desc("score"), "vec_id")


def _assign_partitions(router: Router, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        yield *batch.columns, router.ranking(
            as_matrix(batch["embedding"], router.width)
        )[:, 0]


def _route_queries(
    router: Router, sizes: np.ndarray, probes: int, count: int, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        ranking = router.ranking(as_matrix(batch["embedding"], router.width))
        ranked_sizes = sizes[ranking]
        probe_mask = (ranked_sizes > 0) & (
            (np.arange(len(sizes)) < probes)
            | (np.cumsum(ranked_sizes, axis=1) - ranked_sizes <= count)
        )
        yield *batch.columns, list_array(
            ranking[probe_mask], offsets(probe_mask.sum(axis=1))
        )


def _rank_candidates(
    width: int, count: int, queries: pa.Table, stored: pa.Table | pa.RecordBatch
) -> Columns:
    """Return each query's top `count` matches within a block of stored vectors."""
    if not len(queries) or not len(stored):
        return [], [], [], []
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = stored["vec_id"].to_numpy()
    partitions = stored["partition"]
    query_vectors = as_matrix(queries["embedding"], width)
    vectors = as_matrix(stored["embedding"], width)
    results = []
    for start in range(0, len(query_vectors), QUERY_BATCH_SIZE):
        query_batch = query_vectors[start : start + QUERY_BATCH_SIZE]
        rows, columns = _select_candidates(
            query_batch, vectors, min(count + 1, len(vec_ids))
        )
        non_self_mask = query_ids[start + rows] != vec_ids[columns]
        rows, columns = rows[non_self_mask], columns[non_self_mask]
        # Sum in component order so that identical vectors get identical scores, wherever they are stored.
        scores = sum(
            query_batch[rows, component] * vectors[columns, component]
            for component in range(width)
        )
        order = np.lexsort((vec_ids[columns], -scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
        results.append((query_ids[start + rows[top_k]], columns[top_k], scores[top_k]))
    matched_query_ids, columns, scores = map(np.concatenate, zip(*results))
    return matched_query_ids, vec_ids[columns], partitions.to_numpy()[columns], scores


def _select_candidates(
    queries: np.ndarray, vectors: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select each query's top `count` candidates by matrix product, plus any within rounding error of the cutoff."""
    approx_scores = queries @ vectors.T
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    return np.nonzero(
        ~(
            approx_scores
            < (np.partition(approx_scores, -count, axis=1)[:, -count] - tolerance)[
                :, None
            ]
        )
    )
