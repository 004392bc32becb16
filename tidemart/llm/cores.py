"""Cluster cores: vectors close enough to their centroid that every pair meets the similarity threshold.

By the triangle inequality, two vectors within half the threshold angle of a centroid are within the full angle of
each other. Their links can be counted without pairwise comparison, in time linear in cluster size, not quadratic.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.batches import Batches, Columns, list_array, map_batches
from tidemart.llm.groups import salted_lookup
from tidemart.llm.vectors import as_matrix, normalize_vectors
from tidemart.session import materialize_as_parquet

# Well above the rounding error of a cosine. Members this close to the boundary fall back to exact comparison.
_COSINE_MARGIN = 1e-9


def find_cores(
    members_df: DataFrame, cluster_keys: Sequence[str], width: int, min_cosine: float
) -> DataFrame:
    """Return each cluster's core members, whose pairwise cosine similarity is at least `min_cosine`.

    `members_df` must have `node` and `embedding` columns. The result omits `embedding`.
    """
    metadata_df = members_df.drop("embedding")
    normalized_df = materialize_as_parquet(
        map_batches(
            members_df,
            partial(_normalize_embeddings, width),
            f"{metadata_df.schema.toDDL()}, unit array<double>",
        )
    )
    sums_df = (
        normalized_df.select(*cluster_keys, F.posexplode("unit"))
        .groupBy(*cluster_keys, "pos")
        .agg(F.sum("col").alias("part"))
    )
    centroids_df = sums_df.groupBy(*cluster_keys).agg(
        F.sort_array(F.collect_list(F.struct("pos", "part")))["part"].alias("centre")
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _COSINE_MARGIN
    centroids_df = centroids_df.withColumn(
        "edge", half_angle_cosine * F.sqrt(_inner_product("centre", "centre"))
    )
    joined_df = salted_lookup(normalized_df, centroids_df, cluster_keys, "node")
    return joined_df.filter(_inner_product("unit", "centre") > F.col("edge")).select(
        metadata_df.columns
    )


def core_links(cores_df: DataFrame, cluster_keys: Sequence[str]) -> DataFrame:
    """Link each node (`src`) to its core's minimum node (`dst`). `links` is the sum of the other members' `copies`."""
    totals_df = cores_df.groupBy(*cluster_keys).agg(
        F.min("node").alias("dst"), F.sum("copies").alias("total")
    )
    return salted_lookup(cores_df, totals_df, cluster_keys, "node").selectExpr(
        "node AS src", "dst", "total - copies AS links"
    )


def _normalize_embeddings(width: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        unit_vectors = normalize_vectors(as_matrix(batch["embedding"], width))
        yield *batch.drop_columns("embedding").columns, list_array(
            unit_vectors.ravel(), np.arange(len(batch) + 1) * width
        )


def _inner_product(left_col: str, right_col: str) -> Column:
    return F.aggregate(
        F.zip_with(left_col, right_col, lambda x, y: x * y),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
