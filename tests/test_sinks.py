from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.compare import assert_rows_equal
from tidemart.operators.keyed import merge_partial_sums
from tidemart.session import get_shared_dir
from tidemart.sinks import table as table_module
from tidemart.sinks.editions import current_edition, publish_edition
from tidemart.sinks.table import Table, read_table
from tidemart.sinks.topics import append_to_topics
from tidemart.sources.topics import read_topic

KEY_COLUMNS = ["day", "key"]


def create_counts_df(spark, *rows):
    return spark.createDataFrame(list(rows), "day string, key string, n bigint")


def add(spark, path, batch_id, *rows, run_id=None):
    table = Table(spark, path, "day", "key", batch_id, run_id)
    table.merge(
        create_counts_df(spark, *rows),
        KEY_COLUMNS,
        lambda combined_df: merge_partial_sums(combined_df, KEY_COLUMNS),
    )
    table.publish()


def test_retried_batch_is_merged_once_and_visible_only_after_publish(spark, output):
    initial_rows = [("01", "a", 1), ("01", None, 1), (None, "a", 1)]
    add(spark, output, 0, *initial_rows)
    for _ in range(2):
        table = Table(spark, output, "day", "key", batch_id=1)
        merged_df = table.merge(
            create_counts_df(spark, ("01", None, 5), (None, "a", 2)),
            KEY_COLUMNS,
            lambda combined_df: merge_partial_sums(combined_df, KEY_COLUMNS),
        )
        assert_rows_equal(merged_df, [("01", None, 6), (None, "a", 3)])
        assert_rows_equal(read_table(spark, output), initial_rows)
    table.publish()
    assert_rows_equal(
        read_table(spark, output), [("01", "a", 1), ("01", None, 6), (None, "a", 3)]
    )


def test_overflowed_sum_stays_null(spark, output):
    for batch_id, value in enumerate([2**63 - 1, 1, 5]):
        add(spark, output, batch_id, ("01", "a", value))
    assert_rows_equal(read_table(spark, output), [("01", "a", None)])


@pytest.mark.parametrize("listed_keys", [1, 10])
def test_key_lookup_matches_rows_above_and_below_key_list_limit(
    spark, output, monkeypatch, listed_keys
):
    monkeypatch.setattr(table_module, "LISTED_KEYS", listed_keys)
    rows = [("01", key, 1) for key in ("b", "d", None, "a", "c", "e")]
    add(spark, output, 0, *rows)
    assert_rows_equal(
        Table(spark, output, "day", "key").matching(
            create_counts_df(spark, *rows[:3]), KEY_COLUMNS
        ),
        rows[:3],
    )


def test_merge_rewrites_only_files_containing_changed_keys(spark, output):
    add(spark, output, 0, ("01", "a", 1), ("02", "a", 1), ("03", "a", 1))
    files_before = set(read_table(spark, output).inputFiles())
    add(spark, output, 1, ("02", "a", 1), ("03", "new", 1))
    (replaced_file,) = files_before - set(read_table(spark, output).inputFiles())
    assert "/day=02/" in replaced_file


def test_partially_failed_write_is_never_visible(spark, output):
    add(spark, output, 0, ("01", "a", 1))
    failing_df = create_counts_df(spark, ("01", "a", 0)).selectExpr(
        "string(raise_error('lost')) AS key"
    )
    with pytest.raises(Exception, match="lost"):
        Table(spark, output, "day", batch_id=1).replace(
            create_counts_df(spark, ("01", "a", 99)), failing_df
        )
    assert_rows_equal(read_table(spark, output), [("01", "a", 1)])
    add(spark, output, 1, ("01", "a", 1))
    assert_rows_equal(read_table(spark, output), [("01", "a", 2)])


def test_deleting_every_row_leaves_an_empty_table(spark, output):
    Table(spark, output).overwrite(create_counts_df(spark, ("01", "a", 1)))
    Table(spark, output).upsert(
        create_counts_df(spark, ("01", "a", 0)), KEY_COLUMNS, live="n > 0"
    )
    assert read_table(spark, output).columns == ["day", "key", "n"]
    assert read_table(spark, output).isEmpty()


def test_small_files_are_compacted(spark, output, monkeypatch):
    monkeypatch.setattr(table_module, "FOLD_EVERY", 4)
    rows = [("01", str(value), value) for value in range(5)]
    for batch_id, row in enumerate(rows):
        add(spark, output, batch_id, row)
    assert len(read_table(spark, output).inputFiles()) == 2
    assert_rows_equal(read_table(spark, output), rows)


def test_empty_batch_leaves_no_data_file(spark, output):
    for rows in ([("01", "a", 1)], [], []):
        Table(spark, output).append(create_counts_df(spark, *rows))
    assert len(list(Path(output).rglob("*.parquet"))) == 1


def test_run_deletes_only_replaced_files_it_wrote(spark, output):
    for batch_id, run_id in enumerate(["earlier", "this", "this"]):
        add(spark, output, batch_id, ("01", "a", 1), run_id=run_id)
    (current_file,), (retained_file,) = (
        list(directory.rglob("*.parquet"))
        for directory in (Path(output), Path(output, "../_replaced"))
    )
    assert [
        spark.read.parquet(str(file)).first().n
        for file in (current_file, retained_file)
    ] == [3, 1]


def test_overwrite_rejects_directory_with_unmanaged_files(spark, output):
    spark.range(3).write.parquet(output)
    with pytest.raises(FileExistsError):
        Table(spark, output).overwrite(create_counts_df(spark))
    assert spark.read.parquet(output).count() == 3


def test_reading_missing_table_fails(spark, output):
    with pytest.raises(FileNotFoundError):
        read_table(spark, output)


def test_append_to_topics_is_idempotent_per_batch(spark, output):
    messages_df = spark.createDataFrame(
        [(1, "one"), (2, "../two")], "seq bigint, topic string"
    )
    for _ in range(2):
        append_to_topics(messages_df, output, 0, expected=["quiet"])
    assert_rows_equal(
        read_topic(spark, output, "seq bigint, topic string"),
        [(1, "one"), (2, "../two")],
    )
    assert read_topic(spark, f"{output}/quiet").isEmpty()
    assert [path.name for path in Path(output).parent.iterdir()] == ["output"]


def test_failed_publish_keeps_previous_edition_current(spark, output):
    def write_and_fail(path):
        spark.range(1).write.parquet(path)
        raise ValueError("rejected")

    first_edition = publish_edition(spark, output, spark.range(3).write.parquet)
    with pytest.raises(ValueError):
        publish_edition(spark, output, write_and_fail)
    assert current_edition(spark, output) == first_edition


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
