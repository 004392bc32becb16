"""Interval and as-of joins that avoid a per-key Cartesian product.

Each join takes `df` and `events`, which share a join key column and an integer time column. All other
columns of `events` are aggregated over the matching events and added to each row, or are null if there
is no match. To select a single event, use `MAX` on a struct whose leading fields are the sort key.
Null keys never match.

Both sides are first reduced to one row per key and timestamp. Aggregates are computed at that grain, in
partitions bounded by the width of a time range, and then equi-joined back to the input rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.operators.joins import null_safe_join
from tidemart.operators.keyed import union_by_name
from tidemart.operators.ordered import MAX, Aggregator, with_running_aggregate
from tidemart.session import materialize


def interval_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    lower: int,
    upper: int,
    fold: Aggregator = MAX,
) -> DataFrame:
    """Join each row to the aggregate of events at time offsets from `lower` to `upper`, inclusive.

    `df` is read twice.
    """
    return null_safe_join(
        df,
        aggregate_interval_matches(df, events, key, time_col, lower, upper, fold),
        [key, time_col],
        "left",
    )


def aggregate_interval_matches(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    lower: int,
    upper: int,
    fold: Aggregator = MAX,
) -> DataFrame:
    """Compute the `interval_join` aggregates for each distinct key and timestamp in `df` with a matching event.

    Time is bucketed into blocks as wide as the interval, so each interval covers a suffix of one block and a
    prefix of the next. One running aggregate in each direction handles all intervals starting in the same block.
    """
    if upper < lower:
        raise ValueError(f"The range from {lower} to {upper} is empty.")
    width = upper - lower + 1
    value_cols = _value_columns(events, key, time_col)
    probes = (
        df.select(key, time_col)
        .dropna()
        .distinct()
        .withColumn("_at", F.try_add(time_col, F.lit(lower)))
    )
    # Replicate each event, since it can match intervals starting in its own block or in the previous one.
    replicated = _aggregate_by_timestamp(events, key, time_col, fold).withColumn(
        "_ahead", F.explode(F.lit([0, 1]))
    )
    replicated = replicated.withColumn(
        "_at", F.try_subtract(time_col, F.col("_ahead") * width)
    )

    block_window = Window.partitionBy(key, "_block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    forward_window = block_window.orderBy(F.asc("_at"), F.asc_nulls_first("_ahead"))
    backward_window = block_window.orderBy(F.desc("_at"), F.desc_nulls_last("_ahead"))
    agg_exprs = {
        name: fold.combine(
            fold.aggregate(F.when(F.col("_ahead") == 0, F.col(name))).over(
                backward_window
            ),
            fold.aggregate(F.when(F.col("_ahead") == 1, F.col(name))).over(
                forward_window
            ),
        )
        for name in value_cols
    }
    aggregated = (
        union_by_name(probes, replicated)
        .withColumn("_block", F.floor(F.col("_at") / width))
        .withColumns(agg_exprs)
    )
    return (
        aggregated.filter("_ahead IS NULL")
        .select(key, time_col, *value_cols)
        .dropna(how="all", subset=value_cols)
    )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    span: int,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Join each row to the maximum of each value column over all events at or before its timestamp.

    Hot keys are split into time slices of width `span`. `keep` persists the union of both inputs,
    which is read several times.
    """
    value_cols = _value_columns(events, key, time_col)
    combined = keep(union_by_name(df.withColumn("_is_row", F.lit(True)), events))
    timeline = _aggregate_by_timestamp(
        combined.select(key, time_col, *value_cols), key, time_col, MAX
    )
    running_max = with_running_aggregate(
        timeline, [key], [time_col], MAX, value_cols, span
    ).dropna(how="all", subset=value_cols)
    return null_safe_join(
        combined.filter("_is_row").select(*df.columns),
        running_max,
        [key, time_col],
        "left",
    )


def _value_columns(events: DataFrame, key: str, time_col: str) -> list[str]:
    return [name for name in events.columns if name not in (key, time_col)]


def _aggregate_by_timestamp(
    events: DataFrame, key: str, time_col: str, fold: Aggregator
) -> DataFrame:
    agg_exprs = [
        fold.aggregate(name).alias(name)
        for name in _value_columns(events, key, time_col)
    ]
    return events.dropna(subset=[key, time_col]).groupBy(key, time_col).agg(*agg_exprs)
