"""Tests for watermarked jobs: every record is counted or routed to the late-data output, finalized results never change, and state expires."""

from functools import partial

from tests.compare import assert_rows_equal, collect_rows, run_sql
from tests.inputs import DAY
from tidemart.plans.check_sql import load_check_queries
from tidemart.plans.live.live_orders import live_order_details
from tidemart.plans.live.live_traffic import (
    live_traffic_window,
    start_live_traffic_window,
)
from tidemart.sinks.table import read_table
from tidemart.sources.topics import read_topic
from tidemart.streaming.job import run_available_now


def test_views_are_counted_until_window_closes_then_routed_to_late_output(
    spark, inputs, output
):
    def run_with_views(*event_times):
        for event_time in event_times:
            inputs.view("m", event_time, is_new="1")
        return live_traffic_window(spark, inputs.deliver(), output).select(
            "stt", "is_new", "uv_ct", "pv_ct", "is_open"
        )

    inputs.now = DAY + 20
    first_start = "2024-03-01 00:00:00"
    second_start = "2024-03-01 00:00:10"
    assert_rows_equal(
        run_with_views(1, 12.999),
        [(first_start, "1", 1, 1, True), (second_start, "1", 0, 1, True)],
    )
    assert_rows_equal(
        run_with_views(2, 13),
        [(first_start, "1", 1, 2, False), (second_start, "1", 0, 2, True)],
    )
    assert_rows_equal(
        run_with_views(3, 14, DAY),
        [
            (first_start, "1", 1, 2, False),
            (second_start, "1", 0, 3, False),
            ("2024-03-02 00:00:00", "0", 1, 1, True),
        ],
    )
    assert_rows_equal(
        read_topic(spark, f"{output}/late/live_traffic_window").select("seq"), [(5,)]
    )


def test_future_timestamps_are_counted_without_making_other_views_late(
    spark, inputs, output
):
    inputs.now = 9
    inputs.view("four seconds fast", 13)
    inputs.view("a year fast", 365 * DAY)
    live_traffic_window(spark, inputs.deliver(), output)
    inputs.view("right", 9)
    assert_rows_equal(
        live_traffic_window(spark, inputs.deliver(), output).select("stt", "pv_ct"),
        [
            ("2024-03-01 00:00:00", 1),
            ("2024-03-01 00:00:10", 1),
            ("2025-03-01 00:00:00", 1),
        ],
    )


def test_zero_watermark_delay_closes_window_when_next_window_starts(
    spark, inputs, output
):
    inputs.now = 60
    for event_times in ((9, 10), (9.999, 10)):
        for event_time in event_times:
            inputs.view("m", event_time)
        job = run_available_now(
            partial(start_live_traffic_window, delay_seconds=0),
            spark,
            inputs.deliver(),
            output,
        )
    closed_window, open_window = (
        job.table("live_traffic_window").orderBy("stt").collect()
    )
    assert (closed_window.pv_ct, open_window.pv_ct) == (
        1,
        2,
    ) and closed_window.written_at < open_window.written_at


def test_order_lines_match_exact_job_without_late_data(spark, datasets):
    _, expected = run_sql(load_check_queries()["order_detail_facts"], datasets["messy"])
    assert_rows_equal(
        live_order_details(spark, datasets["messy"]).drop("is_open"), expected
    )


def test_order_line_joins_coupon_but_not_records_behind_watermark(
    spark, inputs, output
):
    def run_and_collect_lines():
        lines_df = live_order_details(spark, inputs.deliver(), output)
        return collect_rows(
            lines_df.select("id", "coupon_id", "activity_id", "is_open")
        )

    inputs.now = 200
    inputs.change("order_detail", "insert", 0, id=1, order_id=5)
    inputs.change("order_info", "insert", -5, id=5)
    inputs.change("order_info", "insert", 10, id=6)
    assert run_and_collect_lines() == [("1", None, None, True)]
    inputs.change("order_detail_coupon", "insert", 5, order_detail_id=1, coupon_id=3)
    inputs.change("order_info", "insert", 11, id=7)
    assert run_and_collect_lines() == [("1", "3", None, False)]
    late_seq = inputs.change(
        "order_detail_activity", "insert", 5, order_detail_id=1, activity_id=2
    )
    inputs.change("order_info", "insert", 200, id=8)
    assert run_and_collect_lines() == [("1", "3", None, False)]
    assert_rows_equal(
        read_topic(spark, f"{output}/late/live_order_details").select("seq"),
        [(late_seq,)],
    )
    assert_rows_equal(
        read_table(spark, f"{output}/restart/live_order_details/recent_records").select(
            "order_id"
        ),
        [("8",)],
    )
