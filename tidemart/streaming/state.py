"""Table-backed state that jobs persist between micro-batches.

Uploads can arrive days late and must still be counted, so a watermark cannot evict this state. A batch only appends
to it, and reads only the dates or key ranges it needs. Results are independent of batch boundaries as long as
batches follow topic order; a job fails if out-of-order batches would affect its result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.clock import (
    COMPACT_DATE,
    format_date,
    shop_day,
    millis_to_seconds,
)
from tidemart.operators.joins import having, null_safe_join, join_dimension
from tidemart.operators.keyed import (
    merge_partial_sums,
    get_earliest_by_key,
    get_latest_by_key,
    union_by_name,
)
from tidemart.operators.ordered import with_global_row_number, with_previous
from tidemart.operators.windows import WINDOW_COLUMNS, sum_by_window
from tidemart.sinks.table import Table, Transform
from tidemart.streaming.job import MicroBatch

_OUT_OF_ORDER_ERROR = "Message %s came in a later batch than message %s. Batches must follow the order of their topic."


def deduplicate_across_batches(
    state_table: Table, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Persist and return the first row by `seq` for each key not seen in an earlier batch."""
    return state_table.append(
        get_first_rows_for_new_keys(
            df, state_table.matching(df.select(*keys, "seq"), keys), keys
        )
    )


def get_first_rows_for_new_keys(
    df: DataFrame, existing_rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the first row by `seq` for each key that has no first row in `existing_rows`."""
    first_rows = null_safe_join(
        get_earliest_by_key(df, keys, "seq"),
        existing_rows.select(*keys, F.struct("seq").alias("_earlier")),
        keys,
        "left",
    )
    return first_rows.filter(_validate_earlier_row().isNull()).drop("_earlier")


def with_previous_row(
    state_table: Table, df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Add a `previous` struct with the `seq` and `columns` of the key's preceding row, from this or an earlier batch."""
    latest_rows = state_table.append(
        get_latest_by_key(df.select(key, "seq", *columns), [key], "seq")
    )
    previous_state = (
        state_table.matching(latest_rows, [key])
        .groupBy(key)
        .agg(F.max(F.struct("seq", *columns)).alias("_earlier"))
    )
    joined = join_dimension(
        with_previous(df, [key], ["seq"], ["seq", *columns]), previous_state, key
    )
    return joined.withColumn(
        "previous", F.coalesce("previous", _validate_earlier_row())
    ).drop("_earlier")


def _validate_earlier_row() -> Column:
    """Return an expression for `_earlier`, a previous batch's row, that raises if its `seq` exceeds the current row's."""
    error = F.raise_error(F.format_string(_OUT_OF_ORDER_ERROR, "seq", "_earlier.seq"))
    return F.when(F.col("seq") < F.col("_earlier.seq"), error).otherwise(
        F.col("_earlier")
    )


def with_new_seq(batch: MicroBatch, df: DataFrame, *order_by: str) -> DataFrame:
    """Assign consecutive `seq` values sorted by `order_by`, continuing from the job's earlier batches."""
    df = batch.cache(df)
    counter_table = batch.state("numbered")
    batch_count_df = df.groupBy().count()
    total_count = counter_table.overwrite(
        merge_partial_sums(
            union_by_name(batch_count_df, counter_table.stored(batch_count_df)), []
        )
    ).first()["count"]
    return (
        with_global_row_number(df, *order_by)
        .withColumn("seq", F.col("position") + total_count - df.count())
        .drop("position")
    )


def update_window_metrics(
    batch: MicroBatch,
    table_name: str,
    df: DataFrame,
    keys: Sequence[str] = (),
    date_pattern: str = COMPACT_DATE,
    finish: Transform | None = None,
) -> None:
    """Add the measures in `df` to a date-partitioned metric table with one row per window and `keys`."""
    merge_keys = [*WINDOW_COLUMNS, *keys]
    sums = sum_by_window(df, keys, date_pattern)
    if batch.job.wall_clock_dates:
        sums = sums.withColumn(
            "cur_date", format_date(F.unix_seconds(F.current_timestamp()), date_pattern)
        )
    batch.table(table_name, split_by="cur_date").merge(
        sums,
        merge_keys,
        lambda partial_sums: merge_partial_sums(partial_sums, merge_keys),
        finish,
    )


def with_order_history(batch: MicroBatch, records: DataFrame) -> DataFrame:
    """Persist a batch's records and return them with the full history of the order lines they affect.

    A record with a `line_id` applies to that line; otherwise it applies to the whole order in `order_id`.
    The result is complete for each affected line, regardless of the arrival order or age of its records.
    `fresh` is true for the records of this batch.
    """
    history = batch.state("records", split_by="filed_as", cluster_by="key")
    # Each record is keyed by its line ID or order ID. Link entries index an order's lines by order ID.
    entries_expr = """stack(2,
        IF(line_id IS NULL, 'order', 'line'), coalesce(line_id, order_id), NULL, struct(*),
        'link', IF(line_id IS NULL, NULL, order_id), line_id, NULL) AS (filed_as, key, linked_line, record)"""
    new_entries = history.append(
        records.selectExpr(entries_expr, "seq").filter("key IS NOT NULL")
    )
    new_records = new_entries.filter("filed_as != 'link'").select("record.*")

    def look_up_entries(entry_type: str, *key_dfs: DataFrame) -> DataFrame:
        lookup_keys = union_by_name(
            *[key_df.toDF("key") for key_df in key_dfs]
        ).withColumn("filed_as", F.lit(entry_type))
        return batch.cache_after_first(
            history.matching(lookup_keys, ["filed_as", "key"], like=new_entries)
        )

    links = look_up_entries(
        "link", new_records.filter("line_id IS NULL").select("order_id")
    )
    line_history = look_up_entries(
        "line", new_records.select("line_id"), links.select("linked_line")
    ).select("record.*")
    order_history = look_up_entries(
        "order",
        union_by_name(new_records, line_history)
        .filter("line_id IS NOT NULL")
        .select("order_id"),
    ).select("record.*")
    return union_by_name(
        new_records.withColumn("fresh", F.lit(True)), line_history, order_history
    )


def read_nearby_history(
    history: Table, views: DataFrame, range_millis: int
) -> DataFrame:
    """Read stored rows for the same devices within `range_millis` of `views`. Time bucketing may include extra rows."""
    time_bucket = F.floor(F.col("ts") / range_millis).alias("slot")
    shifted_timestamps = F.array(
        *[F.try_add("ts", F.lit(offset)) for offset in (-range_millis, 0, range_millis)]
    )
    lookup_keys = views.select("mid", F.explode(shifted_timestamps).alias("ts"))
    lookup_keys = lookup_keys.select(
        "mid", time_bucket, shop_day(millis_to_seconds("ts")).alias("dt")
    )
    same_day_rows = history.matching(lookup_keys, ["dt"], like=views)
    return having(
        same_day_rows.select("*", time_bucket), lookup_keys, ["mid", "slot"]
    ).drop("slot")


def advance_high_water_mark(
    state_table: Table, df: DataFrame, column: str
) -> tuple[int | None, int | None]:
    """Update the stored maximum of an integer column and return its values before and after this batch."""
    values = df.select(column)
    previous_max = state_table.stored(values)
    updated_max = state_table.overwrite(
        union_by_name(values, previous_max).agg(F.max(column).alias(column))
    )
    return (previous_max.first() or [None])[0], updated_max.first()[0]


def require_topic_order(batch: MicroBatch, messages: DataFrame) -> None:
    """Raise `ValueError` if any message has a lower `seq` than a message from an earlier batch."""
    previous_max_seq, _ = advance_high_water_mark(
        batch.state("last_seq"), messages, "seq"
    )
    for message in (
        messages.select("seq").filter(F.col("seq") < F.lit(previous_max_seq)).head(1)
    ):
        raise ValueError(_OUT_OF_ORDER_ERROR % (message.seq, previous_max_seq))
