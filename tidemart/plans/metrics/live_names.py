"""SKU sales per window, enriched with product and brand names as of each window's end."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.clock import (
    COMPACT_DATE,
    DAY,
    HOUR,
    format_date,
    parse_date_time,
)
from tidemart.operators.joins import join_dimension
from tidemart.operators.keyed import union_by_name
from tidemart.operators.time_joins import as_of_join
from tidemart.operators.windows import WINDOW_COLUMNS, label_windows, window_start
from tidemart.plans.dimensions.products import filter_sku_cells
from tidemart.plans.facts.corrections import (
    compute_amount_deltas,
    parse_priced_versions,
)
from tidemart.sinks.table import Table
from tidemart.sources.changes import parse_shop_changes
from tidemart.sources.dimensions import (
    pivot_dimension,
    read_base_cells,
    read_store_cells,
)
from tidemart.sources.topics import CHANGE_TOPIC, ORDER_FEED
from tidemart.streaming.job import MicroBatch, Job, run_available_now
from tidemart.streaming.state import update_window_metrics

_TABLE = "sku_order_window_live_dims"


def extract_name_changes(messages: DataFrame) -> DataFrame:
    """Extract SKU and brand changes, with `known_at` set to the first whole second after their arrival."""
    changes = parse_shop_changes(
        messages, ["sku_info", "base_trademark"], ["id", "sku_name", "tm_id", "tm_name"]
    )
    return (
        changes.filter("id IS NOT NULL")
        .withColumn("known_at", F.unix_seconds("arrived") + 1)
        .drop("arrived", "ts")
    )


def _get_cell_update(column: str) -> Column:
    """Return a struct with the cell's new value in `text` (null on delete), or null if the change does not set it."""
    is_delete = F.col("type").eqNullSafe("delete")
    new_value = F.when(~is_delete, F.col(column)).alias("text")
    return F.when(
        is_delete | F.col(column).isNotNull(), F.struct("seq", new_value)
    ).alias(f"written_{column}")


def _with_cells_as_of(
    batch: MicroBatch,
    df: DataFrame,
    dimension: DataFrame,
    changes: DataFrame,
    join_key: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add dimension `columns` as of each row's `known_at`, using the latest write or delete, else the stored value."""
    updates = changes.select(
        F.col("id").alias(join_key),
        "known_at",
        *[_get_cell_update(column) for column in columns],
    )
    joined = join_dimension(
        as_of_join(df, updates, join_key, "known_at", span=HOUR, keep=batch.cache),
        dimension,
        join_key,
    )
    value_exprs = [
        f"IF(written_{column} IS NULL, {column}, written_{column}.text) AS {column}"
        for column in columns
    ]
    return joined.selectExpr(*df.columns, *value_exprs)


def _with_names(
    batch: MicroBatch, history: Table, new: DataFrame, sums: DataFrame
) -> DataFrame:
    """Enrich window sums with the SKU's name and brand id, then the brand's name, as of the window's end."""
    spark = batch.spark
    input_dir = batch.job.input_dir
    cells = filter_sku_cells(read_store_cells(spark, input_dir), batch.cache(sums))
    skus = pivot_dimension(
        cells, "dim_sku_info", "sku_id", sku_name="sku_name", tm_id="tm_id"
    )
    brands = pivot_dimension(
        read_base_cells(spark, input_dir),
        "dim_base_trademark",
        "tm_id",
        tm_name="tm_name",
    )

    sku_keys = sums.selectExpr("'sku_info' AS table", "sku_id AS id")
    brand_changes = history.stored(new).filter("table = 'base_trademark'")
    changes = union_by_name(
        new, history.matching(sku_keys, ["table", "id"], like=new), brand_changes
    )

    sales = sums.withColumn("known_at", parse_date_time("edt"))
    sales = _with_cells_as_of(
        batch,
        sales,
        skus,
        changes.filter("table = 'sku_info'"),
        "sku_id",
        ["sku_name", "tm_id"],
    )
    sales = _with_cells_as_of(
        batch,
        sales,
        brands,
        changes.filter("table = 'base_trademark'"),
        "tm_id",
        ["tm_name"],
    )
    return sales.selectExpr(
        *WINDOW_COLUMNS,
        "sku_id",
        "sku_name",
        "tm_id AS trademark_id",
        "tm_name AS trademark_name",
        "order_amount",
    )


def _filter_open_windows(changes: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the windows that had not ended when the earliest change arrived."""
    min_known_at = changes.agg(F.min("known_at")).scalar()
    recent_windows = windows.filter(
        F.col("cur_date") >= format_date(min_known_at - DAY, COMPACT_DATE)
    )
    return recent_windows.filter(parse_date_time("edt") >= min_known_at).select(
        window_start(parse_date_time("stt")), "sku_id"
    )


def start_sku_order_window_live_dims(job: Job) -> StreamingQuery:
    """Start the query that maintains `sku_order_window_live_dims` from the order feed and the change stream."""

    def process_batch(batch: MicroBatch, feed: DataFrame, messages: DataFrame) -> None:
        deltas = compute_amount_deltas(
            batch, parse_priced_versions(batch, feed, "sku_id"), ["order_amount"]
        )
        amounts = deltas.select(window_start("ts"), "sku_id", "order_amount")
        history = batch.state("name_changes", split_by="table", cluster_by="id")
        new_changes = history.append(extract_name_changes(messages))

        # Emit an empty delta for each affected stored window so that its names are looked up again.
        affected_windows = _filter_open_windows(
            new_changes, batch.table(_TABLE).stored(label_windows(amounts))
        )
        add_names = partial(_with_names, batch, history, new_changes)
        update_window_metrics(
            batch,
            _TABLE,
            union_by_name(amounts, affected_windows),
            ["sku_id"],
            finish=add_names,
        )

    return job.start(
        _TABLE,
        process_batch,
        job.input_stream(ORDER_FEED),
        job.input_stream(CHANGE_TOPIC),
    )


def sku_order_window_live_dims(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Return the amount paid per 10-second window and SKU, with product and brand names as of the window's end.

    Renames and deletes take effect without a restart, and a replay reproduces the historical names for past windows.
    """
    return run_available_now(
        start_sku_order_window_live_dims, spark, input_dir, output_dir, restart_dir
    ).table(_TABLE)
