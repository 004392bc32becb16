"""Convert successive versions of an order line into additive deltas."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.columns import alias_columns
from tidemart.functions.numbers import MONEY_TYPE, amount_or_zero, gross_amount
from tidemart.sources.order_feed import parse_order_feed
from tidemart.sources.topics import ORDER_FEED
from tidemart.streaming.job import MicroBatch, Job, run_available_now
from tidemart.streaming.state import with_previous_row

IDLE_SECONDS = 30

# Maps each amount column to its delta column.
_DELTA_NAMES = {
    "original_amount": "original_delta",
    "activity_reduce_amount": "activity_delta",
    "coupon_reduce_amount": "coupon_delta",
    "order_amount": "order_delta",
}
AMOUNT_COLUMNS = tuple(_DELTA_NAMES)


def parse_priced_versions(
    batch: MicroBatch, messages: DataFrame, *required_fields: str
) -> DataFrame:
    """Return the versions that have id, ts and `required_fields`, with their `AMOUNT_COLUMNS` (0 if unparseable)."""
    raw_fields = [
        "order_price",
        "sku_num",
        "split_activity_amount",
        "split_coupon_amount",
        "split_total_amount",
    ]
    amount_exprs = {
        "original_amount": gross_amount("order_price", "sku_num"),
        "activity_reduce_amount": amount_or_zero("split_activity_amount"),
        "coupon_reduce_amount": amount_or_zero("split_coupon_amount"),
        "order_amount": amount_or_zero("split_total_amount"),
    }
    parsed = parse_order_feed(messages, "id", *required_fields, *raw_fields)
    parsed = parsed.select(
        "malformed",
        "seq",
        "arrived",
        "id",
        *required_fields,
        "ts",
        *alias_columns(amount_exprs),
    )
    return batch.screen(
        parsed,
        " AND ".join(
            f"{field} IS NOT NULL" for field in ("id", "ts", *required_fields)
        ),
    )


def compute_amount_deltas(
    batch: MicroBatch, versions: DataFrame, amount_cols: Sequence[str]
) -> DataFrame:
    """Replace each of `amount_cols` with its delta from the line's previous version, regardless of that version's age."""
    versions_with_previous = with_previous_row(
        batch.state("last_amounts", cluster_by="id"), versions, "id", amount_cols
    )
    return versions_with_previous.withColumns(_subtract_previous(amount_cols))


def build_restatements(
    batch: MicroBatch, versions: DataFrame, amount_cols: Sequence[str], *keys: str
) -> DataFrame:
    """Return `ts`, `keys` and `amount_cols` for each version, plus a reversal row negating the previous version."""
    entry_cols = ["ts", *keys, *amount_cols]
    versions_with_previous = with_previous_row(
        batch.state("last_bookings", cluster_by="id"), versions, "id", entry_cols
    )
    reversal_cols = [
        F.expr(f"{'-' if name in amount_cols else ''}previous.{name} AS {name}")
        for name in entry_cols
    ]
    return versions_with_previous.select(
        F.inline(F.array(F.struct(*entry_cols), F.struct(*reversal_cols)))
    ).filter("ts IS NOT NULL")


def _subtract_previous(amount_cols: Sequence[str]) -> dict[str, Column]:
    return {
        name: F.expr(f"try_cast({name} - coalesce(previous.{name}, 0) AS {MONEY_TYPE})")
        for name in amount_cols
    }


def start_order_amount_corrections(
    job: Job, idle_seconds: int = IDLE_SECONDS
) -> StreamingQuery:
    """Append to the table `order_amount_corrections`. A line's state is valid for `idle_seconds` of arrival time."""

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        idle_timeout = F.lit(timedelta(seconds=idle_seconds))
        versions = parse_priced_versions(batch, messages, "sku_id")
        versions_with_previous = with_previous_row(
            batch.state("last_amounts", cluster_by="id"),
            versions,
            "id",
            ["arrived", *AMOUNT_COLUMNS],
        )
        is_within_timeout = F.col("arrived") < F.col("previous.arrived") + idle_timeout
        versions_with_previous = versions_with_previous.withColumn(
            "previous", F.when(is_within_timeout, F.col("previous"))
        )
        deltas = [
            delta.alias(_DELTA_NAMES[name])
            for name, delta in _subtract_previous(AMOUNT_COLUMNS).items()
        ]
        corrections = versions_with_previous.select(
            "seq",
            "id",
            "sku_id",
            "ts",
            F.expr("previous IS NOT NULL AS corrected"),
            *deltas,
        )
        batch.table("order_amount_corrections").append(corrections)

    return job.start(
        "order_amount_corrections", process_batch, job.input_stream(ORDER_FEED)
    )


def order_amount_corrections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Return one row per order line version, with its amount deltas from the previous version.

    A version that arrives after its line has been idle for 30 seconds is not marked `corrected`, and carries its full
    amounts. The timeout uses only the line's own arrival times, since those of other lines may be further ahead.
    """
    job = run_available_now(
        start_order_amount_corrections, spark, input_dir, output_dir, restart_dir
    )
    return job.table("order_amount_corrections")
