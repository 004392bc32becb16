"""Tests for warehouse operations: the CLI, output and restart locations, and Kafka integration."""

import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_rows_equal
from tests.inputs import DAY, SHOP_ZONE, timestamp_at
from tidemart.cli import main
from tidemart.plans.facts.interactions import cart_add_facts
from tidemart.plans.registry import JOBS
from tidemart.sinks.table import read_table
from tidemart.sources.rules import as_config_feed
from tidemart.sources.topics import read_messages
from tidemart.streaming.job import run_available_now
from tidemart.streaming.kafka import as_kafka_records, compact_messages, start_ingestion

KAFKA_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)


def test_cli_lists_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_cli_writes_and_shows_report(spark, inputs, output, capsys):
    inputs.search("Lamp")
    main(
        [
            "run",
            "frequent_search_phrases",
            "--input",
            inputs.deliver(),
            "--output",
            output,
        ]
    )
    main(["show", f"{output}/frequent_search_phrases"])
    assert "lamp" in capsys.readouterr().out


@pytest.mark.parametrize("bound", ["--files-per-batch", "--bytes-per-batch"])
def test_multiple_jobs_process_backlog_one_file_per_batch(spark, inputs, output, bound):
    for event_time in (0, 20):
        inputs.view("m", event_time, uid="u")
        inputs.deliver()
    for index, file in enumerate(sorted(inputs.folder.glob("topic_log.parquet/*"))):
        os.utime(file, (index + 1, index + 1))
    path_args = ["--input", str(inputs.folder), "--output", output]
    main(["stream", "login_window", "home_detail_window", bound, "1", *path_args])
    assert os.path.exists(f"{output}/restart/login_window/checkpoint/commits/1")
    assert_rows_equal(
        read_table(spark, f"{output}/login_window").select("stt", "uu_ct"),
        [("2024-03-01 00:00:00", 1)],
    )
    assert_rows_equal(
        read_table(spark, f"{output}/home_detail_window").select("home_uv_ct"), [(1,)]
    )


def write_out_of_order_files(inputs, subdir: str = "") -> list[str]:
    """Write two versions of an order line and two views from a device with reversed file mtimes, and return CLI args to read them."""
    for total in ("10", "25"):
        inputs.version("1", 0, order_id=1, province_id=1, split_total_amount=total)
        inputs.view("m", int(total))
        inputs.deliver()
    for topic in ("order_feed", "topic_log"):
        for index, file in enumerate(sorted(inputs.folder.glob(f"{topic}.parquet/*"))):
            os.utime(file, (9 - index, 9 - index))
            os.renames(file, file.parent / subdir / file.name)
    return ["--files-per-batch", "1", "--input", str(inputs.folder)]


@pytest.mark.parametrize(
    "job", ["province_order_window", "home_detail_window", "page_window_with_lateness"]
)
def test_out_of_order_batches_fail_order_dependent_job(spark, inputs, output, job):
    with pytest.raises(StreamingQueryException, match="must follow the order"):
        main(["stream", job, *write_out_of_order_files(inputs), "--output", output])


def test_out_of_order_days_fail_job_before_new_buyer_is_double_counted(
    spark, inputs, output
):
    inputs.sent = 10
    inputs.change("order_info", "insert", DAY, id=2, user_id=1)
    JOBS["buyer_window"](spark, inputs.deliver(), output)
    inputs.sent = 0
    inputs.change("order_info", "insert", 0, id=1, user_id=1)
    with pytest.raises(StreamingQueryException, match="must follow the order"):
        JOBS["buyer_window"](spark, inputs.deliver(), output)


def test_files_from_one_ingested_batch_are_processed_together(spark, inputs, output):
    main(
        [
            "stream",
            "province_order_window",
            *write_out_of_order_files(inputs, "batch-0"),
            "--output",
            output,
        ]
    )
    assert_rows_equal(
        read_table(spark, f"{output}/province_order_window").select("order_amount"),
        [(25,)],
    )


def test_wall_clock_dates_assigns_processing_date_to_windows(spark, inputs, output):
    inputs.view("m", 0)
    started_at = datetime.now(SHOP_ZONE)
    main(
        [
            "stream",
            "home_detail_window",
            "--wall-clock-dates",
            "--input",
            inputs.deliver(),
            "--output",
            output,
        ]
    )
    (window,) = read_table(spark, f"{output}/home_detail_window").collect()
    assert window.stt == "2024-03-01 00:00:00"
    assert (
        f"{started_at:%Y%m%d}" <= window.cur_date <= f"{datetime.now(SHOP_ZONE):%Y%m%d}"
    )


def test_mismatched_output_and_restart_locations_are_rejected(spark, inputs, output):
    input_dir = inputs.deliver()
    cart_add_facts(spark, input_dir, output, f"{output}-restart")
    with pytest.raises(ValueError, match="another restart location"):
        cart_add_facts(spark, input_dir, output, f"{output}-other")
    with pytest.raises(ValueError, match="another output location"):
        cart_add_facts(spark, input_dir, f"{output}-other", f"{output}-restart")


def test_ingestion_assigns_global_sequence_numbers_across_partitions(
    spark, tmp_path, output
):
    source_dir = str(tmp_path / "records")
    batches = [
        [
            (b"k", b"second", 0, 8, timestamp_at(1)),
            (b"k", b"first", 0, 7, timestamp_at(1)),
            (None, None, 1, 0, timestamp_at(2)),
        ],
        [(b"k", b"\xff", 1, 1, timestamp_at(0))],
    ]
    for batch in batches:
        spark.createDataFrame(batch, KAFKA_SCHEMA).write.mode("append").parquet(
            source_dir
        )
        records_df = spark.readStream.schema(KAFKA_SCHEMA).parquet(source_dir)
        run_available_now(
            lambda job: start_ingestion(job, "topic_db", records_df),
            spark,
            source_dir,
            output,
        )
    ingested_df = read_messages(spark, output, "topic_db").drop("arrived")
    assert_rows_equal(
        ingested_df,
        [
            (1, "k", "first"),
            (2, "k", "second"),
            (3, None, None),
            (4, "k", "\N{REPLACEMENT CHARACTER}"),
        ],
    )


def test_message_topic_overrides_default_kafka_topic(spark):
    messages_df = spark.createDataFrame(
        [("k", "{}", "routed"), ("k", None, None)], ["msg_key", "payload", "topic"]
    )
    assert_rows_equal(
        as_kafka_records(messages_df, "usual"),
        [("routed", "k", "{}"), ("usual", "k", None)],
    )


def test_compaction_keeps_latest_message_per_key(spark):
    rows = [
        (1, "a", "old"),
        (2, "a", "new"),
        (2, "a", None),
        (3, "b", "old"),
        (4, "b", None),
    ]
    messages_df = spark.createDataFrame(rows, ["seq", "msg_key", "payload"]).selectExpr(
        "*", "string(NULL) AS topic"
    )
    assert_rows_equal(
        compact_messages(messages_df).drop("topic"), [(2, "a", "new"), (4, "b", None)]
    )


def test_cdc_rule_changes_are_converted_to_config_feed(spark, inputs):
    inputs.send(
        "topic_db",
        {
            "op": "d",
            "before": {"source_table": "sku"},
            "source": {"table": "table_process_dim"},
        },
    )
    inputs.send("topic_db", None)
    feed_df = as_config_feed(read_messages(spark, inputs.deliver(), "topic_db"))
    assert_rows_equal(
        feed_df.select("config_table", "op", "row_before.source_table"),
        [("table_process_dim", "d", "sku")],
    )
