from pathlib import Path

import pytest

from tests.compare import assert_rows_equal
from tests.inputs import T0
from tidemart.plans.dimensions.catalog import dim_table_lifecycle, read_dimension
from tidemart.plans.dimensions.history import sku_history
from tidemart.plans.dimensions.sync import dim_sync

RULES = "table_process_dim"


def rule(source: str, columns: str = "id,name,price") -> dict:
    return {
        "source_table": source,
        "sink_table": f"dim_{source}",
        "sink_columns": columns,
        "sink_row_key": "id",
    }


def dimension_folders(output_dir: str) -> list[str]:
    return sorted(
        path.name.removeprefix("dimension=")
        for path in Path(output_dir).glob("dimensions/dimension=*")
    )


def test_dim_sync_upserts_cells_and_deletes_rows(spark, inputs):
    inputs.rows[RULES] = [rule("sku")]
    for key in "12":
        inputs.store("dim_store", "dim_sku", key, name="old", price="1")
    inputs.change("sku", "update", 0, id=1, name="new", price=None, unlisted="x")
    inputs.change("sku", "delete", 0, id=2)
    inputs.change("sku", "insert", 0, id=2, name="back")
    inputs.change("sku", "delete", 0, id=3)
    inputs.change("sku", "insert", 0, name="no key")
    inputs.change("sku", "bootstrap-complete", 0, id=4)
    assert_rows_equal(
        dim_sync(spark, inputs.deliver()).drop("dim_table"),
        [
            ("1", "id", "1"),
            ("1", "name", "new"),
            ("1", "price", "1"),
            ("2", "id", "2"),
            ("2", "name", "back"),
        ],
    )


def test_dim_sync_creates_truncates_and_drops_tables_on_rule_changes(
    spark, inputs, output
):
    inputs.rows[RULES] = [rule("kept"), rule("rebuilt"), rule("dropped")]
    for source in ("kept", "rebuilt", "dropped"):
        inputs.change(source, "insert", 0, id=1)
    dim_sync(spark, inputs.deliver(), output)

    inputs.now = 10
    inputs.change("rebuilt", "insert", 0, id=2, name="no longer listed")
    inputs.configure(RULES, "r", after=rule("kept"))
    inputs.configure(RULES, "u", after=rule("rebuilt", "id"))
    inputs.configure(RULES, "d", before=rule("dropped"))
    inputs.configure(RULES, "c", after=rule("new"))
    cells_df = dim_sync(spark, inputs.deliver(), output)

    assert_rows_equal(
        cells_df, [("dim_kept", "1", "id", "1"), ("dim_rebuilt", "2", "id", "2")]
    )
    assert read_dimension(spark, output, "dim_new").isEmpty()
    assert dimension_folders(output) == ["dim_kept", "dim_rebuilt"]
    with pytest.raises(LookupError):
        read_dimension(spark, output, "dim_dropped")


def test_dim_sync_ignores_backlog_older_than_table_reset(spark, inputs, output):
    inputs.rows[RULES] = [rule("sku")]
    inputs.now = 10
    inputs.configure(RULES, "u", after=rule("sku"))
    dim_sync(spark, inputs.deliver(), output)
    for inputs.now in (9, 10):
        inputs.change("sku", "insert", 0, id=inputs.now)
    assert_rows_equal(
        dim_sync(spark, inputs.deliver(), output), [("dim_sku", "10", "id", "10")]
    )


def test_lifecycle_keeps_one_table_per_active_dimension(spark, inputs, output):
    op_by_source = {"kept": "c", "rebuilt": "u", "dropped": "d"}
    for source in op_by_source:
        inputs.store("dim_base", f"dim_{source}", "1", name="x")
        inputs.rows[RULES].append(rule(source))
    dim_table_lifecycle(spark, inputs.deliver(), output)
    for source, op in op_by_source.items():
        inputs.configure(RULES, op, rule(source), rule(source))
    dim_table_lifecycle(spark, inputs.deliver(), output)
    assert dimension_folders(output) == ["dim_kept"]
    assert_rows_equal(
        read_dimension(spark, output, "dim_kept"), [("dim_kept", "1", "name", "x")]
    )
    assert read_dimension(spark, output, "dim_rebuilt").isEmpty()
    with pytest.raises(LookupError):
        read_dimension(spark, output, "dim_dropped")


def test_sku_history_skips_untracked_changes_and_deleted_intervals(spark, inputs):
    inputs.store("dim_store", "dim_sku_info", "1", price="5")
    inputs.change("sku_info", "insert", 40, id=1, price="6")
    inputs.change(
        "sku_info", "update", 10, id=1, price="5", sku_desc="only the text changed"
    )
    inputs.change("sku_info", "update", 20, id=1, price="6")
    inputs.change("sku_info", "delete", 30, id=1, price="6")
    assert_rows_equal(
        sku_history(spark, inputs.deliver()).select(
            "version_no", "valid_from", "valid_to", "price"
        ),
        [(1, None, T0 + 20, "5"), (2, T0 + 20, T0 + 30, "6"), (3, T0 + 40, None, "6")],
    )
