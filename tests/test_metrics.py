import json
from datetime import date
from pathlib import Path

from tests.compare import assert_matches_sql, assert_rows_equal, select
from tests.inputs import DAY
from tidemart.plans.metrics.export import metric_json_export
from tidemart.plans.metrics.lateness import page_window_with_lateness
from tidemart.plans.metrics.live_names import sku_order_window_live_dims
from tidemart.plans.metrics.restatement import late_day_restatement
from tidemart.plans.metrics.sales import province_order_window, running_daily_sales
from tidemart.plans.metrics.traffic import traffic_window
from tidemart.plans.metrics.users import login_window
from tidemart.plans.runs.trade_side import shop_sales_run
from tidemart.sinks.editions import current_edition
from tidemart.sinks.table import read_table
from tidemart.sources.topics import read_topic


def test_visitor_is_counted_once_per_day_in_window_of_first_arriving_view(
    spark, inputs
):
    inputs.view("m", 10, page={"during_time": 5})
    inputs.view("m", -0.001, page={"last_page_id": "cart"})
    inputs.view("m", 9.999, page={"during_time": 7})
    assert_rows_equal(
        traffic_window(spark, inputs.deliver()).drop("vc", "ch", "ar", "is_new"),
        [
            ("2024-02-29 23:59:50", "2024-03-01 00:00:00", "20240229", 1, 0, 1, 0),
            ("2024-03-01 00:00:00", "2024-03-01 00:00:10", "20240301", 0, 1, 1, 7),
            ("2024-03-01 00:00:10", "2024-03-01 00:00:20", "20240301", 1, 1, 1, 5),
        ],
    )


def test_extreme_timestamps_and_durations_do_not_fail_stream(spark, inputs, output):
    for _ in range(2):
        for ts in (2**63 - 1, -(2**63), 0):
            inputs.send(
                "topic_log",
                {
                    "common": {"mid": "broken"},
                    "page": {"during_time": 2**63 - 1},
                    "ts": ts,
                },
            )
        inputs.view("m", 0, page={"during_time": 5})
        windows_df = traffic_window(spark, inputs.deliver(), output)
    assert_rows_equal(
        windows_df.filter("cur_date = '20240301'").select("pv_ct", "dur_sum"), [(2, 10)]
    )
    assert sum(row.pv_ct for row in windows_df.collect()) == 8


def test_returning_user_requires_over_seven_days_since_start_of_last_login_day(
    spark, inputs, output
):
    for uid in ("exactly", "longer"):
        inputs.view("m", 3600, uid=uid)
    login_window(spark, inputs.deliver(), output)
    inputs.view("m", 7 * DAY, uid="exactly")
    inputs.view("m", 7 * DAY + 0.001, uid="longer")
    windows_df = login_window(spark, inputs.deliver(), output).select(
        "cur_date", "back_ct", "uu_ct"
    )
    assert_rows_equal(windows_df, [("20240301", 0, 2), ("20240308", 1, 2)])


def test_order_line_update_applies_delta_without_double_counting_order(
    spark, inputs, output
):
    for event_time, total in ((0, "10.00"), (9, "12.50"), (10, "n/a")):
        inputs.version(
            "1", event_time, order_id=1, province_id=1, split_total_amount=total
        )
        windows_df = province_order_window(spark, inputs.deliver(), output)
    assert_rows_equal(
        windows_df.select("order_count", "order_amount"), [(1, 12.5), (1, -12.5)]
    )


def test_order_line_republished_with_coupon_is_counted_once(spark, inputs, output):
    inputs.change("order_info", "insert", 0, id=5, province_id=1)
    inputs.change(
        "order_detail", "insert", 0, id=1, order_id=5, sku_id=2, split_total_amount="10"
    )
    shop_sales_run(spark, inputs.deliver(), output)
    inputs.change("order_detail_coupon", "insert", 0, order_detail_id=1, coupon_id=3)
    assert_rows_equal(
        shop_sales_run(spark, inputs.deliver(), output).select(
            "sku_id", "order_amount"
        ),
        [("2", 10)],
    )
    assert_rows_equal(
        read_table(spark, f"{output}/province_order_window").select(
            "order_count", "order_amount"
        ),
        [(1, 10)],
    )


def test_sku_rename_updates_only_open_windows(spark, inputs, output):
    inputs.store("dim_store", "dim_sku_info", "1", sku_name="old")
    for event_time in (0, 10):
        inputs.version(str(event_time), event_time, sku_id=1)
    sku_order_window_live_dims(spark, inputs.deliver(), output)
    inputs.now = 10
    inputs.change("sku_info", "update", 10, id=1, sku_name="new")
    windows = (
        sku_order_window_live_dims(spark, inputs.deliver(), output)
        .orderBy("stt")
        .collect()
    )
    assert [window.sku_name for window in windows] == ["old", "new"]


def test_retraction_removes_empty_hour_and_reduces_later_running_totals(
    spark, inputs, output
):
    for hour in (1, 2):
        inputs.version(str(hour), hour * 3600, province_id=1, split_total_amount="10")
    running_daily_sales(spark, inputs.deliver(), output)
    inputs.send("order_feed", None, "1")
    assert_rows_equal(
        running_daily_sales(spark, inputs.deliver(), output),
        [("1", date(2024, 3, 1), 2, 1, 10, 10)],
    )


def test_view_is_late_from_three_seconds_after_window_end(spark, inputs, output):
    for event_time in (12.999, 1, 13):
        inputs.view("m", event_time)
    late_seq = inputs.view("m", 2)
    payload = inputs.rows["topic_log"][-1]["payload"]
    assert_rows_equal(
        page_window_with_lateness(spark, inputs.deliver(), output).select(
            "pv_ct", "late_ct"
        ),
        [(1, 1), (2, 0)],
    )
    assert_rows_equal(
        read_topic(spark, f"{output}/late_page_views").select("seq", "payload"),
        [(late_seq, payload)],
    )


def test_daily_loads_are_idempotent_and_rewrite_only_affected_partitions(
    spark, inputs, output
):
    for inputs.now, mid, day in (
        (0, "a", -1),
        (0, "a", 0),
        (DAY, "a", 0),
        (DAY, "b", 0),
        (DAY, "a", 1),
    ):
        inputs.view(mid, day * DAY)
    input_dir = inputs.deliver()

    late_day_restatement(spark, input_dir, output, date(2024, 3, 1))
    files_before = set(read_table(spark, f"{output}/daily_traffic").inputFiles())
    for day in (2, 2, 1):
        loads_df = late_day_restatement(spark, input_dir, output, date(2024, 3, day))
        assert_matches_sql(loads_df, "late_day_restatement", input_dir)
        if day == 2:
            (unchanged_file,) = files_before & set(
                read_table(spark, f"{output}/daily_traffic").inputFiles()
            )
            assert "dt=2024-02-29" in unchanged_file
    assert_rows_equal(
        read_table(spark, f"{output}/daily_traffic"),
        [(date(2024, 2, 29), 1, 1), (date(2024, 3, 1), 3, 2), (date(2024, 3, 2), 1, 1)],
    )


def test_json_export_round_trips_and_is_idempotent(spark, datasets, output):
    for _ in range(2):
        exported_df = metric_json_export(spark, datasets["messy"], output)
    query = "SELECT stt, edt, cur_date, ch, count(*), coalesce(sum(during_time), 0) FROM page_views GROUP BY ALL"
    assert_rows_equal(exported_df.drop("json_line"), select(query, datasets["messy"]))

    rows = [row.asDict() for row in exported_df.collect()]
    files = Path(current_edition(spark, f"{output}/channel_window_export")).glob(
        "*/part-*"
    )
    lines_on_disk = [
        (file.parent.name, line)
        for file in files
        for line in file.read_text().splitlines()
    ]
    assert sorted(lines_on_disk) == sorted(
        (f"cur_date={row['cur_date']}", row["json_line"]) for row in rows
    )
    for row in rows:
        assert json.loads(row.pop("json_line")) == {
            name: value for name, value in row.items() if value is not None
        }
