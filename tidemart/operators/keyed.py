"""Per-key row selection and aggregation. Rows are reduced map-side first, so hot keys shuffle very little data."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_latest_by_key(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the last row for each key according to `order_by`; nulls sort first."""
    return _select_row_by_key(F.max_by, rows, keys, order_by)


def get_earliest_by_key(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key according to `order_by`; nulls sort first."""
    return _select_row_by_key(F.min_by, rows, keys, order_by)


def _select_row_by_key(
    agg_func, rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    columns = rows.columns
    value_struct = F.struct(*[name for name in columns if name not in keys])
    selected = rows.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order_by)).alias("_row")
    )
    return selected.selectExpr(
        *[f"`{name}`" if name in keys else f"_row.`{name}`" for name in columns]
    )


def get_top_n_by_key(
    rows: DataFrame, keys: Sequence[str], n: int, *order_by: Column | str
) -> DataFrame:
    """Return the first `n` rows for each key according to `order_by`, numbered from 1 in `rank_no`.

    Spark applies the limit inside each task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank_no", rank).filter(F.col("rank_no") <= n)


def sum_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all remaining columns, preserving their data types.

    Nulls are treated as 0. A sum that overflows becomes null, so one extreme value cannot permanently block a stream.
    """
    return _aggregate_sums(rows, keys, "try_sum(coalesce(`{0}`, 0))")


def merge_partial_sums(partial_sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial sums by key. Unlike in `sum_by`, a null (overflowed) input makes the total null."""
    return _aggregate_sums(
        partial_sums, keys, "IF(count(`{0}`) = count(*), try_sum(`{0}`), NULL)"
    )


def _aggregate_sums(
    rows: DataFrame, keys: Sequence[str], sum_template: str
) -> DataFrame:
    measures = [
        (name, data_type) for name, data_type in rows.dtypes if name not in keys
    ]
    sum_exprs = [
        F.expr(f"try_cast({sum_template.format(name)} AS {data_type}) AS `{name}`")
        for name, data_type in measures
    ]
    return rows.groupBy(*keys).agg(*sum_exprs)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
