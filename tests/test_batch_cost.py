"""Check that micro-batch I/O depends on batch size rather than history size. All messages are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.inputs import DAY, Inputs
from tidemart.plans.registry import STREAM_STARTERS
from tidemart.sinks import table
from tidemart.streaming.job import Job

CUSTOMERS_PER_DAY = 500
CUSTOMERS_PER_BATCH = 50
# The latest file's row count varies between runs, and a file is read up to four times.
FILE_ROWS = 60
ROW_COUNT_TOLERANCE = 4 * FILE_ROWS


@pytest.fixture(scope="module", autouse=True)
def small_files():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(table, "FILE_ROWS", FILE_ROWS)
        yield


def add_customer_activity(inputs: Inputs, customer_ids: range) -> None:
    for customer_id in customer_ids:
        key = f"{customer_id:06d}"
        offset_seconds = customer_id * DAY // CUSTOMERS_PER_DAY
        inputs.now = max(inputs.now, offset_seconds)
        for page in ("home", "cart"):
            inputs.view(
                key, offset_seconds, page, uid=key, is_new="1", vc=inputs.deliveries
            )
            inputs.version(
                key,
                offset_seconds,
                order_id=key,
                sku_id=1,
                province_id=1,
                split_total_amount=inputs.sent,
            )
        inputs.change("order_info", "insert", offset_seconds, id=key, user_id=key)
        inputs.change("order_detail", "insert", offset_seconds, id=key, order_id=key)


def rows_read(spark, job_group: str) -> int:
    """Return the number of rows that a streaming query's jobs read from files and caches."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Skipped stages are evicted from the status tracker early.
    attempts = map(
        context.statusStore().lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    )
    return sum(attempt.inputRecords() for attempt in attempts)


def measure_batch_cost(
    spark, stream_name: str, base_dir: Path, history_days: int
) -> tuple[int, int]:
    """Count the rows read and written for a batch of 100 messages per topic, half targeting the latest existing keys."""
    inputs = Inputs(base_dir / "input")
    existing_count = history_days * CUSTOMERS_PER_DAY
    rule = {
        "source_table": "order_info",
        "sink_table": "dim_order",
        "sink_columns": "id",
        "sink_row_key": "id",
    }
    inputs.rows["table_process_dim"] = [rule]
    for customer_ids in (
        range(existing_count),
        range(
            existing_count - CUSTOMERS_PER_BATCH // 2,
            existing_count + CUSTOMERS_PER_BATCH // 2,
        ),
    ):
        existing_files = set(base_dir.glob("output/**/*.parquet"))
        add_customer_activity(inputs, customer_ids)
        query = STREAM_STARTERS[stream_name](
            Job(
                spark,
                inputs.deliver(),
                f"{base_dir}/output",
                f"{base_dir}/output/restart",
            )
        )
        query.awaitTermination()
    new_files = (
        set(base_dir.glob("output/**/*.parquet"))
        - existing_files
        - set(base_dir.glob("output/**/_replaced/**/*.parquet"))
    )
    return rows_read(spark, str(query.runId)), sum(
        pq.read_metadata(file).num_rows for file in new_files
    )


@pytest.mark.parametrize(
    "name",
    [
        "dim_sync",
        "traffic_window",
        "login_window",
        "buyer_window",
        "sku_order_window",
        "order_detail_facts",
        "order_lifecycle",
        "source_table_mirror",
        "running_daily_sales",
        "device_gap_sessions",
        "bounce_events",
    ],
)
def test_batch_cost_is_stable_with_10x_history(
    spark, tmp_path_factory, side_by_side, request, name
):
    def check(name):
        baseline_cost, scaled_cost = (
            measure_batch_cost(spark, name, tmp_path_factory.mktemp(name), days)
            for days in (2, 20)
        )
        assert all(
            0 < scaled <= 1.1 * baseline + ROW_COUNT_TOLERANCE
            for baseline, scaled in zip(baseline_cost, scaled_cost)
        ), (baseline_cost, scaled_cost)

    side_by_side(request, check)
