"""Equi-joins structured so that adaptive query execution (AQE) can split skewed partitions.

Spark optimizes a skewed join only if both sides come directly from a shuffle, which is not the case for a side
just grouped by the join key. These joins use null-safe equality, which forces a separate shuffle for that side.
None of them forces a broadcast: Spark broadcasts a side when runtime statistics show that it is small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on identically named key columns, using null-safe equality."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{other_key}`" for key, other_key in key_aliases.items()
        )
    )
    return rows.join(other.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_dimension(
    rows: DataFrame, dimension: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Enrich `rows` with dimension columns by joining on `key`. Null keys never match."""
    return null_safe_join(rows, dimension.filter(f"`{key}` IS NOT NULL"), [key], how)


def having(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose `keys` occur in `other` (null-safe left semi join)."""
    return null_safe_join(rows, other.select(*keys).distinct(), keys, "left_semi")


def lacking(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose `keys` do not occur in `other` (null-safe left anti join)."""
    return null_safe_join(rows, other.select(*keys).distinct(), keys, "left_anti")
