"""Windowed sales metrics.

A revised marketplace order line adds only its delta, in the window of the revision. A revised line from an upstream
topic is retracted from its previous window, so totals do not depend on how many times the topic has published it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.clock import shop_day, shop_hour
from tidemart.functions.numbers import MONEY_TYPE, amount_or_zero
from tidemart.operators.joins import join_dimension
from tidemart.operators.keyed import (
    merge_partial_sums,
    get_latest_by_key,
    union_by_name,
)
from tidemart.operators.windows import WINDOW_COLUMNS, window_start
from tidemart.plans.dimensions.catalog import DIMENSIONS_TABLE
from tidemart.plans.dimensions.products import build_wide_skus
from tidemart.plans.facts.corrections import (
    AMOUNT_COLUMNS,
    compute_amount_deltas,
    parse_priced_versions,
    build_restatements,
)
from tidemart.sources.dimensions import (
    pivot_dimension,
    read_base_cells,
    read_store_cells,
)
from tidemart.sources.order_feed import parse_keyed_versions
from tidemart.sources.topics import ORDER_FEED
from tidemart.streaming.job import MicroBatch, Job, run_available_now
from tidemart.streaming.state import update_window_metrics, deduplicate_across_batches

_SKU_COLUMNS = (
    "trademark_id",
    "trademark_name",
    "category1_id",
    "category1_name",
    "category2_id",
    "category2_name",
    "category3_id",
    "category3_name",
    "sku_id",
    "sku_name",
    "spu_id",
    "spu_name",
)


def _read_dimension_cells(job: Job, synced: bool) -> tuple[DataFrame, DataFrame]:
    """Read the store (growing) and base (small) dimensions from `dim_sync` output if `synced`, else from the input."""
    if synced:
        cells = job.table(DIMENSIONS_TABLE).withColumn("dim_table", F.col("dimension"))
        return cells, cells
    return read_store_cells(job.spark, job.input_dir), read_base_cells(
        job.spark, job.input_dir
    )


def start_sku_order_window(
    job: Job, upstream: str | None = None, synced: bool = False
) -> StreamingQuery:
    """Start the query that maintains `sku_order_window` from the order feed or an `upstream` topic of order lines.

    Dimensions are reloaded for each batch. If `synced`, they are read from the table maintained by `dim_sync`.
    """

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        versions = parse_priced_versions(batch, messages, "sku_id")
        deltas = (
            build_restatements(batch, versions, AMOUNT_COLUMNS, "sku_id")
            if upstream
            else compute_amount_deltas(batch, versions, AMOUNT_COLUMNS)
        )
        skus = build_wide_skus(*_read_dimension_cells(job, synced), wanted=versions)

        def add_sku_attributes(totals: DataFrame) -> DataFrame:
            return join_dimension(totals, skus, "sku_id").select(
                *WINDOW_COLUMNS, *_SKU_COLUMNS, *AMOUNT_COLUMNS
            )

        amounts = deltas.select(window_start("ts"), "sku_id", *AMOUNT_COLUMNS)
        update_window_metrics(
            batch, "sku_order_window", amounts, ["sku_id"], finish=add_sku_attributes
        )

    return job.start(
        "sku_order_window", process_batch, job.stream(ORDER_FEED, upstream)
    )


def sku_order_window(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Return gross, discount and paid amounts per 10-second window and SKU, with product, brand and categories."""
    return run_available_now(
        start_sku_order_window, spark, input_dir, output_dir, restart_dir
    ).table("sku_order_window")


def start_province_order_window(
    job: Job, upstream: str | None = None, synced: bool = False
) -> StreamingQuery:
    """Keep the table `province_order_window`; `upstream` and `synced` are as for the SKU metric."""

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        versions = parse_priced_versions(
            batch, messages, "order_id", "province_id"
        ).select("*", window_start("ts"))
        amount_columns = ["order_amount"]
        deltas = (
            build_restatements(batch, versions, amount_columns, "province_id")
            if upstream
            else compute_amount_deltas(batch, versions, amount_columns)
        )
        dedup_keys = ["dt", "window_start", "province_id", "order_id"]
        order_events = versions.withColumn("dt", shop_day("ts")).select(
            *dedup_keys, "seq"
        )
        orders = deduplicate_across_batches(
            batch.state("orders", split_by="dt"), order_events, dedup_keys
        )
        _, base_cells = _read_dimension_cells(job, synced)
        provinces = pivot_dimension(
            base_cells, "dim_base_province", "province_id", province_name="name"
        )

        def add_province_name(totals: DataFrame) -> DataFrame:
            enriched = join_dimension(totals, provinces, "province_id")
            return enriched.select(
                *WINDOW_COLUMNS,
                "province_id",
                "province_name",
                "order_count",
                "order_amount"
            )

        measures = union_by_name(
            orders.selectExpr("window_start", "province_id", "1L AS order_count"),
            deltas.select(window_start("ts"), "province_id", "order_amount"),
        )
        update_window_metrics(
            batch,
            "province_order_window",
            measures,
            ["province_id"],
            finish=add_province_name,
        )

    return job.start(
        "province_order_window", process_batch, job.stream(ORDER_FEED, upstream)
    )


def province_order_window(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Return the distinct order count and order amount per 10-second window and province."""
    job = run_available_now(
        start_province_order_window, spark, input_dir, output_dir, restart_dir
    )
    return job.table("province_order_window")


def _compute_hourly_deltas(lines: DataFrame, sign: int) -> DataFrame:
    """Return each active order line's delta to its hourly totals. A `sign` of -1 produces retractions."""
    return lines.dropna(subset=["ts", "province_id"]).select(
        "province_id",
        shop_day("ts").alias("dt"),
        shop_hour("ts").alias("hour_no"),
        F.lit(sign).cast("bigint").alias("line_ct"),
        (amount_or_zero("split_total_amount") * sign)
        .cast(MONEY_TYPE)
        .alias("hour_amount"),
    )


def start_running_daily_sales(job: Job) -> StreamingQuery:
    """Start the query that maintains `running_daily_sales`, retracting old line versions and adding the latest."""

    def get_latest_versions(versions: DataFrame) -> DataFrame:
        return get_latest_by_key(versions, ["msg_key"], "seq")

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        versions = parse_keyed_versions(
            messages, "province_id", "split_total_amount"
        ).drop("arrived", "retracted")
        line_state = batch.state("lines", cluster_by="msg_key")
        totals_table = batch.table("running_daily_sales", split_by="dt")
        incoming = line_state.append(get_latest_versions(versions))
        previous = batch.cache_after_first(
            get_latest_versions(line_state.matching(incoming, ["msg_key"]))
        )
        deltas = union_by_name(
            _compute_hourly_deltas(
                get_latest_versions(union_by_name(incoming, previous)), 1
            ),
            _compute_hourly_deltas(previous, -1),
        )

        daily_keys = ["province_id", "dt"]
        hourly_totals = merge_partial_sums(
            union_by_name(deltas, totals_table.matching(deltas, daily_keys)),
            [*daily_keys, "hour_no"],
        ).filter("line_ct > 0")
        running_total = F.sum("hour_amount").over(
            Window.partitionBy(*daily_keys).orderBy("hour_no")
        )
        totals_table.replace(
            hourly_totals.withColumn("day_amount", running_total.try_cast(MONEY_TYPE)),
            deltas.select(*daily_keys),
        )

    return job.start("running_daily_sales", process_batch, job.input_stream(ORDER_FEED))


def running_daily_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Return hourly sales and running daily totals per province, using the latest version of each active line."""
    return run_available_now(
        start_running_daily_sales, spark, input_dir, output_dir, restart_dir
    ).table("running_daily_sales")
