"""Skew-resistant lag, lead and running aggregates that avoid sorting all rows of a key in one task.

Each key's rows are range-partitioned into slices. Slices are processed independently, and a second, much smaller
pass propagates values across slice boundaries. With `span`, slices are fixed-width ranges of the first order column,
which works well when its values are unique. Otherwise, boundaries are quantiles, which distributes even a burst with
a single timestamp at the cost of an extra pass over the data. Key and order columns must not be null.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.session import materialize

SLICES_PER_CORE = 4


@dataclass(frozen=True)
class Aggregator:
    """An aggregate function and a combiner for its partial results. Null represents empty input."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda left, right: F.coalesce(left + right, left, right))
MAX = Aggregator(F.max, F.greatest)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    span: int | None = None,
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the preceding row per key, or null for the first row."""
    ascending = [F.asc(name) for name in order_by]
    return _with_neighbour(
        with_slices(df, order_by, span), keys, ascending, columns, "previous"
    )


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    span: int | None = None,
) -> DataFrame:
    """Add `next`, a struct of `columns` from the following row per key, or null for the last row."""
    descending = [F.desc(name) for name in order_by]
    return _with_neighbour(
        with_slices(df, order_by, span), keys, descending, columns, "next"
    )


def _with_neighbour(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: list[Column],
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    neighbour = F.lag(F.struct(*columns))
    lagged = sliced.withColumns(
        {
            output_col: neighbour.over(slice_window),
            "_last": F.lead(F.lit(1)).over(slice_window).isNull(),
        }
    )
    lagged = lagged.withColumn("_first", F.col(output_col).isNull())
    # Lag over just the boundary rows links the first row of each slice to the last row of the previous slice.
    first_rows = (
        lagged.filter("_first OR _last")
        .withColumn(output_col, neighbour.over(key_window))
        .filter("_first")
    )
    return (
        lagged.filter("NOT _first")
        .unionByName(first_rows)
        .drop("_slice", "_first", "_last")
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregator: Aggregator,
    columns: Sequence[str],
    span: int | None = None,
) -> DataFrame:
    """Replace each of `columns` with its running aggregate per key, including the current row.

    `df` is read twice, so expensive input should be cached or materialized.
    """
    sliced = with_slices(df, order_by, span)
    slice_totals = sliced.groupBy(*keys, "_slice").agg(
        *[aggregator.aggregate(name).alias(name) for name in columns]
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_exprs = {
        f"_carried_{name}": aggregator.aggregate(name).over(preceding_window)
        for name in columns
    }
    prefix_totals = (
        slice_totals.withColumns(prefix_exprs)
        .drop(*columns)
        .dropna(how="all", subset=list(prefix_exprs))
    )

    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_exprs = {
        name: aggregator.combine(
            F.col(f"_carried_{name}"), aggregator.aggregate(name).over(running_window)
        )
        for name in columns
    }
    return (
        sliced.join(prefix_totals, [*keys, "_slice"], "left")
        .withColumns(running_exprs)
        .select(*df.columns)
    )


def with_global_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add `position`, a 1-based global row number computed with a distributed sort."""
    # The generated ID increases within each sorted partition and stores the partition ID in its upper bits.
    sorted_df = df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    sorted_df = materialize(sorted_df).withColumn("position", F.lit(1))
    return with_running_aggregate(
        sorted_df, [], ["_id"], SUM, ["position"], span=2**33
    ).drop("_id")


def with_slices(
    df: DataFrame, order_by: Sequence[str], span: int | None = None
) -> DataFrame:
    """Add `_slice`, a range bucket ID that is non-decreasing over one or two numeric `order_by` columns."""
    if span:
        return df.withColumn("_slice", F.floor(F.col(order_by[0]) / span))
    num_slices = SLICES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    bounds, *tie_bounds = df.approxQuantile(
        list(order_by),
        [i / num_slices for i in range(1, num_slices)],
        0.25 / num_slices,
    )
    if not tie_bounds:
        return _with_bucket(df, order_by[0], bounds, "_slice")
    # Skewed values land on quantile boundaries, so give each boundary its own bucket and split it by the second column.
    singleton_bounds = [*bounds, *(math.nextafter(bound, math.inf) for bound in bounds)]
    bucketed = _with_bucket(
        _with_bucket(df, order_by[0], singleton_bounds, "_slice"),
        order_by[1],
        tie_bounds[0],
        "_tie",
    )
    tie_bucket = F.when(
        F.col(order_by[0]).isin([int(bound) for bound in bounds if abs(bound) < 2**53]),
        F.col("_tie"),
    ).otherwise(0)
    return bucketed.withColumn(
        "_slice", F.col("_slice") * num_slices + tie_bucket
    ).drop("_tie")


def _with_bucket(
    df: DataFrame, input_col: str, bounds: Sequence[float], output_col: str
) -> DataFrame:
    splits = [-math.inf, *sorted(set(bounds) or {0.0}), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col
    ).transform(df)
    return bucketed.withColumn(output_col, F.col(output_col).cast("bigint"))
