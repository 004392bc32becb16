"""Tests that streaming jobs produce the same result regardless of batch boundaries, restarts and crashes."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_rows_equal, run_sql
from tests.messy import generate_messy_inputs
from tidemart.plans.check_sql import load_check_queries
from tidemart.plans.registry import EXACT_STREAMS, JOBS
from tidemart.sinks.files import Folder
from tidemart.sinks.table import read_table

# Stateless jobs commit through Spark's built-in file sink; comment_facts writes topics but no table.
STATELESS_JOBS = ("cart_add_facts",)
JOBS_WITHOUT_TABLES = (*STATELESS_JOBS, "comment_facts")


@pytest.fixture(scope="module")
def fuses():
    """Yield a directory-to-regex map for fault injection. The next rename to a matching name under that directory completes, then raises."""
    crash_patterns = {}
    original_rename = Folder.rename

    def rename_and_crash(folder, name, new_name):
        original_rename(folder, name, new_name)
        for root, pattern in list(crash_patterns.items()):
            if folder.path.startswith(root) and re.search(pattern, new_name):
                del crash_patterns[root]
                raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "rename", rename_and_crash)
        yield crash_patterns


@pytest.mark.parametrize("name", EXACT_STREAMS)
def test_job_resumes_after_stops_and_crashes(
    spark, tmp_path_factory, fuses, side_by_side, request, name
):
    def check_recovery(name):
        root = tmp_path_factory.mktemp(name)
        inputs = generate_messy_inputs(root / "input", seed=2)

        def run_job(until=None):
            return JOBS[name](
                spark,
                inputs.deliver(until),
                str(root / "output"),
                str(root / "restart"),
            )

        run_job(inputs.now / 3)
        write_crash_patterns = (
            []
            if name in STATELESS_JOBS
            else [r"batch-\d+$" if name in JOBS_WITHOUT_TABLES else "^_pending/"]
        )
        publish_crash_patterns = [] if name in JOBS_WITHOUT_TABLES else [r"\.parquet$"]
        for fuses[f"{root}/"] in write_crash_patterns + publish_crash_patterns:
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                run_job(inputs.now * 2 / 3)

        if name == "shop_sales_run":
            # Rows keep the dimension names that were current at write time, so only the amounts are comparable.
            totals_query = f"SELECT stt, sku_id, sum(order_amount) AS total FROM ({load_check_queries()[name]}) GROUP BY ALL"
            actual_df = (
                run_job()
                .selectExpr("stt", "sku_id", "order_amount AS total")
                .filter("total <> 0")
            )
            assert_rows_equal(
                actual_df,
                run_sql(f"{totals_query} HAVING total <> 0", str(inputs.folder))[1],
            )
        else:
            assert_matches_sql(run_job(), name, str(inputs.folder))
        for table_dir in (
            schema_path.parent for schema_path in root.glob("output/*/_schema")
        ):
            row_count_on_disk = sum(
                pq.read_metadata(file).num_rows for file in table_dir.rglob("*.parquet")
            )
            assert row_count_on_disk == read_table(spark, str(table_dir)).count()

    side_by_side(request, check_recovery)
