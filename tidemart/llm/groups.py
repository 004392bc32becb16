"""Utilities for skewed groups: salted joins, bucket tiling and local connected components."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.batches import get_shuffle_partitions
from tidemart.operators.joins import null_safe_join
from tidemart.session import materialize_as_parquet

TILE_PAIR_KEYS = ("first_tile", "second_tile")


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Left join `lookup_df` on `keys`, salting the join to spread hot keys across tasks.

    Rows are salted by id, and each lookup row is replicated only for the salt values that occur with its key.
    """
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(id_column), F.lit(get_shuffle_partitions(df)))
    )
    replicated_df = null_safe_join(
        salted_df.select(*keys, "salt").distinct(), lookup_df, keys
    )
    return null_safe_join(salted_df, replicated_df, [*keys, "salt"], "left").drop(
        "salt"
    )


def tile_buckets(
    df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    tile_rows: int,
    acquainted: str = "false",
) -> DataFrame:
    """Assign rows to tile pairs of bounded size so that any two rows with the same `keys` are compared exactly once.

    Each bucket is split into tiles of about `tile_rows` rows, and `TILE_PAIR_KEYS` identifies a tile pair. For two
    different tiles, rows with `side` -1 are compared with rows with `side` 1. For a tile paired with itself, `side` is
    0 and all rows are compared. Pairs in which both rows satisfy the SQL predicate `acquainted` are assumed to be
    handled elsewhere and are skipped.
    Each output partition is sorted by keys, tile pair and side.
    """
    tile_counts_df = df.groupBy(*keys).agg(
        F.expr(f"int(ceil(count_if(NOT ({acquainted})) / {tile_rows})) AS tiles"),
        F.expr(f"int(ceil(count_if({acquainted}) / {tile_rows})) AS acquainted_tiles"),
    )
    joined_df = null_safe_join(
        df,
        materialize_as_parquet(
            tile_counts_df.filter("tiles > 1 OR acquainted_tiles > 0")
        ),
        keys,
        "left",
    )
    # Rows that satisfy `acquainted` get negative tile ids.
    exploded_df = (
        joined_df.fillna({"tiles": 1, "acquainted_tiles": 0})
        .filter("tiles > 0")
        .selectExpr(
            "*",
            f"IF({acquainted}, -1 - pmod(hash({id_column}), acquainted_tiles), pmod(hash({id_column}), tiles)) AS own",
            f"explode(sequence(IF({acquainted}, 0, -acquainted_tiles), tiles - 1)) AS other",
        )
    )
    tile_pairs_df = exploded_df.select(
        *df.columns,
        F.least("own", "other").alias(TILE_PAIR_KEYS[0]),
        F.greatest("own", "other").alias(TILE_PAIR_KEYS[1]),
        F.signum(F.col("own") - F.col("other")).cast("byte").alias("side"),
    )
    return tile_pairs_df.repartition(*keys, *TILE_PAIR_KEYS).sortWithinPartitions(
        *keys, *TILE_PAIR_KEYS, "side"
    )


def local_connected_components(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the index of the smallest id in each id's connected component, given edges as `left` and `right` indices.

    The result is a set of star graphs with the same connectivity, using one row per id instead of one per edge.
    """
    order = np.argsort(ids)
    ranks = np.argsort(order)
    edges = ranks[np.array([left, right])]
    roots = np.arange(len(ids))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return order[roots[ranks]]
