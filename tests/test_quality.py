from pathlib import Path

from tests.compare import assert_rows_equal
from tests.inputs import DAY
from tidemart.plans.quality.deliveries import traffic_anomalies
from tidemart.plans.quality.mismatches import order_join_misses
from tidemart.plans.quality.quarantine import change_quarantine, log_quarantine
from tidemart.sinks.editions import current_edition
from tidemart.sinks.table import read_table


def test_every_log_is_either_parsed_or_quarantined_by_reason(spark, inputs, output):
    inputs.view("m", 0, page={"during_time": 7})
    # Intentionally invalid payloads.
    for payload in (
        None,
        {"ts": 1},
        {"page": {}, "ts": 1},
        {"page": {}, "common": {"mid": ""}, "ts": "1"},
    ):
        inputs.send("topic_log", payload)
    log_quarantine(spark, inputs.deliver(), output)
    edition_dir = current_edition(spark, f"{output}/screened_logs")
    assert_rows_equal(
        spark.read.parquet(f"{edition_dir}/status=valid").select("mid", "during_time"),
        [("m", 7)],
    )
    reasons = sorted(
        partition_dir.name
        for partition_dir in Path(edition_dir, "status=quarantined").iterdir()
    )
    assert reasons == [
        "reason=malformed",
        "reason=no_body",
        "reason=no_mid",
        "reason=no_ts",
    ]


def test_only_invalid_cdc_records_are_quarantined(spark, inputs, output):
    inputs.rows["table_process_dim"] = [{"source_table": "sku", "sink_row_key": "id"}]
    inputs.change("sku", "insert", 0, id=1)
    inputs.change("unrouted", "insert", 0, id=1)
    inputs.change("sku", "insert", 0)
    inputs.change("sku", "insert", 0, id=None)
    # Intentionally truncated JSON.
    inputs.send("topic_db", '{"database": "sh')
    invalid_payloads = [message["payload"] for message in inputs.rows["topic_db"][2:]]
    change_quarantine(spark, inputs.deliver(), output)
    quarantined_df = read_table(spark, f"{output}/change_quarantine").select(
        "verdict", "payload"
    )
    assert_rows_equal(
        quarantined_df,
        list(zip(["no_data", "no_row_key", "malformed"], invalid_payloads)),
    )


def test_join_miss_reports_time_gap_to_nearest_record_in_either_direction(
    spark, inputs
):
    inputs.change("order_detail", "insert", 0, id="far", order_id=1)
    inputs.change("order_detail", "insert", 0, id="orphan")
    for event_time in (-90_000, 7200, 80_000):
        inputs.change("order_info", "insert", event_time, id=1)
    for event_time in (-6, 8):
        inputs.change(
            "order_detail_coupon", "insert", event_time, order_detail_id="far"
        )
    for event_time in (5, 600):
        inputs.change(
            "order_detail_activity", "insert", event_time, order_detail_id="far"
        )
    assert_rows_equal(
        order_join_misses(spark, inputs.deliver()).drop("order_id"),
        [
            ("far", "order_info", 7200),
            ("far", "order_detail_coupon", 6),
            ("orphan", "order_info", None),
        ],
    )


def test_empty_hour_is_flagged_as_drop_and_outlier_timestamps_raise_no_alert(
    spark, inputs
):
    for day in list(range(7)) * 20:
        inputs.view("m", day * DAY)
    inputs.now = 7 * DAY + 3600
    for event_time in (inputs.now, -400 * DAY, 400 * DAY):
        inputs.view("m", event_time)
    assert_rows_equal(
        traffic_anomalies(spark, inputs.deliver()).drop("dt"), [(0, "drop", 0, 20.0)]
    )
