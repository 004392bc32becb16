import json
from datetime import date
from functools import partial

import pytest

from tests.compare import assert_rows_equal
from tests.inputs import DAY, T0
from tidemart.plans.facts.backfill import fact_rule_backfill
from tidemart.plans.facts.corrections import (
    order_amount_corrections,
    start_order_amount_corrections,
)
from tidemart.plans.facts.interactions import cart_add_facts
from tidemart.plans.facts.logs import (
    LOG_KINDS,
    log_deduplication,
    log_split,
    start_log_split,
)
from tidemart.plans.facts.mirrors import order_feed_compaction, source_table_mirror
from tidemart.plans.facts.order_lines import order_detail_changelog, order_detail_facts
from tidemart.plans.facts.orders import refund_facts
from tidemart.plans.facts.payments import (
    payment_timeouts,
    start_payment_success_facts,
    start_payment_timeouts,
)
from tidemart.plans.facts.routing import fact_routing, routing_rules_current
from tidemart.plans.quality.quarantine import log_quarantine
from tidemart.plans.runs.takings import paid_lines_topic_run
from tidemart.sinks.editions import current_edition
from tidemart.sinks.table import read_table
from tidemart.sources.topics import read_topic
from tidemart.streaming.job import Job, run_available_now


def read_payloads(spark, path: str) -> list[str]:
    return [
        message.payload
        for message in read_topic(spark, path).orderBy("seq", "payload").collect()
    ]


def read_records(spark, path: str) -> list[dict]:
    return [json.loads(payload) for payload in read_payloads(spark, path)]


def test_log_split_preserves_fields_for_each_record_type(spark, inputs, output):
    common = {"mid": "m", "is_new": "1", "os": {"major": 17}}
    page = {"page_id": "home", "item": '灯 "a"\n'}
    error = {"error_code": 500, "msg": "made up"}
    launch = {
        "common": common,
        "start": {"entry": "icon"},
        "page": page,
        "displays": [{}],
        "ts": T0 * 1000,
    }
    view = {"common": common, "page": page, "ts": (T0 + DAY) * 1000}
    inputs.send("topic_log", launch | {"err": error})
    extra_fields = {
        "trace": "7",
        "displays": [{"item": 3, "pos": 9}],
        "actions": [{"action_id": "x", "ts": 5}],
    }
    inputs.send("topic_log", view | extra_fields)
    # Intentionally malformed JSON.
    inputs.send("topic_log", '{"common": {"mid"')
    log_split(spark, inputs.deliver(), output)

    corrected_view = view | {"common": common | {"is_new": "0"}}
    assert {
        kind: read_records(spark, f"{output}/traffic/{kind}") for kind in LOG_KINDS
    } == {
        "err": [error],
        "start": [launch],
        "page": [corrected_view | {"trace": "7"}],
        "display": [corrected_view | {"item": 3, "pos": 9}],
        "action": [corrected_view | {"action_id": "x"}],
    }
    assert read_payloads(spark, f"{output}/malformed/log_split") == [
        '{"common": {"mid"'
    ]


def test_is_new_correction_uses_first_device_flag_across_restarts(
    spark, inputs, output
):
    for mid, flag in (("new", "1"), ("old", "0"), ("unsure", "2")):
        inputs.view(mid, 0, is_new=flag)
    log_split(spark, inputs.deliver(), output)
    for mid, at in (("new", DAY - 1), ("new", DAY), ("old", 0), ("unsure", DAY)):
        inputs.view(mid, at, is_new="1")
    rows = log_split(spark, inputs.deliver(), output).orderBy("seq").collect()
    assert [row.is_new for row in rows] == ["1", "0", "2", "1", "0", "0", "1"]


def test_known_devices_seed_is_new_correction_state(spark, inputs, output):
    devices_df = spark.createDataFrame(
        [("old", date(2024, 1, 1)), ("unsure", None)], "mid string, first_dt date"
    )
    for mid in ("old", "unsure"):
        inputs.view(mid, 0, is_new="1")
    run_available_now(
        partial(start_log_split, known_devices=devices_df),
        spark,
        inputs.deliver(),
        output,
    )
    assert [
        view["common"]["is_new"]
        for view in read_records(spark, f"{output}/traffic/page")
    ] == ["0", "1"]


def test_log_deduplication_removes_duplicates_across_batches(spark, inputs, output):
    for batch in (["a", "a", "b"], ["a", "c"]):
        for page in batch:
            inputs.view("m", 0, page)
        counts_df = log_deduplication(spark, inputs.deliver(), output)
    assert [
        log["page"]["page_id"] for log in read_records(spark, f"{output}/clean_log")
    ] == ["a", "b", "c"]
    assert_rows_equal(counts_df.select("seq", "copy_ct"), [(1, 3), (3, 1), (5, 1)])


def test_rule_change_takes_effect_at_arrival_time(spark, inputs, output):
    rule = {
        "source_table": "favor",
        "source_type": "insert",
        "sink_table": "favors",
        "sink_columns": "id, sku",
    }
    inputs.rows["table_process_dwd"] = [rule]
    inputs.change("favor", "insert", 0, id=1, sku=7)
    inputs.change("favor", "delete", 0, id=1, sku=7)
    inputs.now = 1
    inputs.change("favor", "insert", 0, id=2, sku=8)
    inputs.configure("table_process_dwd", "u", after=rule | {"sink_columns": "id,sku"})
    fact_routing(spark, inputs.deliver(), output)
    assert read_records(spark, f"{output}/routed/favors") == [
        {"id": "1"},
        {"id": "2", "sku": "8"},
    ]


def test_current_rules_are_exported_with_camel_case_names(spark, inputs, output):
    inputs.rows["table_process_dim"] = [{"source_table": "sku", "sink_row_key": "id"}]
    routing_rules_current(spark, inputs.deliver(), output)
    (rule,) = spark.read.json(
        current_edition(spark, f"{output}/routing_rules_export")
    ).collect()
    assert (rule.sourceTable, rule.sinkRowKey, rule.changeCt) == ("sku", "id", 0)


def test_cart_adds_include_only_inserts_and_quantity_increases(spark, inputs):
    for old_quantity in ("9", "10", "11", "n/a"):
        inputs.change(
            "cart_info",
            "update",
            0,
            {"sku_num": old_quantity},
            id=old_quantity,
            sku_num=10,
        )
    inputs.change("ware_stock", "update", 0, {"sku_num": 1}, id="stock", sku_num=10)
    inputs.change("cart_info", "insert", 0, id="new", sku_num="n/a")
    assert_rows_equal(
        cart_add_facts(spark, inputs.deliver()).select("id", "sku_num"),
        [("9", "1"), ("new", "n/a")],
    )


def test_late_arriving_join_matches_update_order_line(spark, inputs, output):
    def run_job():
        return order_detail_facts(spark, inputs.deliver(), output).select(
            "id", "user_id", "activity_id", "coupon_id"
        )

    inputs.change("order_detail", "insert", 0, id=1, order_id=5)
    assert_rows_equal(run_job(), [])
    inputs.change("order_info", "insert", -5, id=5, user_id=9)
    assert_rows_equal(run_job(), [("1", "9", None, None)])
    inputs.change(
        "order_detail_activity", "insert", 5, order_detail_id=1, activity_id=2
    )
    inputs.change("order_detail_coupon", "insert", 6, order_detail_id=1, coupon_id=3)
    assert_rows_equal(run_job(), [("1", "9", "2", None)])


def test_order_line_redelivered_after_30_days_keeps_coupon(spark, inputs, output):
    inputs.change("order_detail_coupon", "insert", 0, order_detail_id=1, coupon_id=3)
    for inputs.now in (0, 30 * DAY):
        inputs.change("order_detail", "insert", 0, id=1, order_id=5)
        inputs.change("order_info", "insert", 0, id=5)
        assert_rows_equal(
            order_detail_facts(spark, inputs.deliver(), output).select(
                "id", "coupon_id"
            ),
            [("1", "3")],
        )


def test_late_coupon_retracts_and_reemits_order_line(spark, inputs, output):
    inputs.change("order_info", "insert", 0, id=5)
    inputs.change("order_detail", "insert", 0, id=1, order_id=5)
    inputs.change("order_detail_coupon", "insert", 0, order_detail_id=1, coupon_id=3)
    order_detail_changelog(spark, inputs.deliver(), output)
    assert read_payloads(spark, f"{output}/order_line_changelog") == [
        '{"id":"1","order_id":"5"}',
        None,
        '{"id":"1","order_id":"5","coupon_id":"3"}',
    ]


def test_payment_join_bounds_are_configurable_and_inclusive(spark, inputs):
    for at in (-21, -20, 30, 31):
        inputs.version(str(at), 0, order_id=at)
        inputs.pay(at, at)
    job = run_available_now(
        lambda job: start_payment_success_facts(job, 20, 30), spark, inputs.deliver()
    )
    assert_rows_equal(
        job.table("marketplace_paid_lines").select("id"), [("-20",), ("30",)]
    )


def test_running_job_alerts_after_deadline_and_retracts_if_paid_on_time(
    spark, inputs, output
):
    inputs.change("order_info", "insert", 0, id=1)
    job = Job(
        spark,
        inputs.deliver(),
        output,
        f"{output}/restart",
        interval="100 milliseconds",
    )
    query = start_payment_timeouts(job)

    def process_and_get_alerts():
        inputs.deliver()
        while (
            sum(progress.numInputRows > 0 for progress in query.recentProgress)
            < inputs.sent
        ):
            query.processAllAvailable()
        return [row.order_id for row in job.table("payment_timeouts").collect()]

    try:
        assert process_and_get_alerts() == []
        inputs.change("order_info", "insert", 400 * DAY, id="dated by a wrong clock")
        assert process_and_get_alerts() == []
        inputs.now = 901
        inputs.change("order_info", "insert", 901, id=2)
        assert process_and_get_alerts() == ["1"]
        inputs.pay(1, 900)
        assert process_and_get_alerts() == []
    finally:
        query.stop()


def test_completed_refunds_are_written_to_repaid_refunds(spark, inputs, output):
    for refund_id in (1, 2):
        inputs.change("order_refund_info", "insert", 0, id=refund_id)
    refund_facts(spark, inputs.deliver(), output)
    inputs.change(
        "refund_payment",
        "update",
        50,
        {"refund_status": "1601"},
        id=7,
        refund_id=2,
        refund_status="1602",
    )
    refund_facts(spark, inputs.deliver(), output)
    assert_rows_equal(
        read_table(spark, f"{output}/repaid_refunds").select("id", "refunded_ts"),
        [("2", T0 + 50)],
    )


def test_replay_does_not_restore_tombstoned_order_line(spark, inputs, output):
    inputs.version("gone", 0)
    inputs.version("live", 0)
    original_messages = list(inputs.rows["order_feed"])
    inputs.send("order_feed", None, "gone")
    order_feed_compaction(spark, inputs.deliver(), output)
    inputs.rows["order_feed"] = original_messages
    assert_rows_equal(
        order_feed_compaction(spark, inputs.deliver(), output).select("msg_key", "seq"),
        [("live", 2)],
    )


def test_mirror_adds_new_fields_and_ignores_stale_changes(spark, inputs, output):
    inputs.change("sku", "insert", 0, id=1)
    inputs.change("sku", "delete", 10, id=2)
    source_table_mirror(spark, inputs.deliver(), output)
    inputs.change("sku", "update", 5, id=1, colour="red")
    inputs.change("sku", "insert", 5, id=2)
    source_table_mirror(spark, inputs.deliver(), output)
    (row,) = read_table(spark, f"{output}/source_tables").collect()
    assert row.data == {"id": "1", "colour": "red"}


def test_order_line_state_expires_after_idle_timeout(spark, inputs, output):
    for inputs.now, total in ((0, "10"), (9.999, "12"), (19.999, "15")):
        inputs.version("1", 0, sku_id=1, split_total_amount=total)
        inputs.version(f"once at {inputs.now}", 0, sku_id=1)
        job = run_available_now(
            partial(start_order_amount_corrections, idle_seconds=10),
            spark,
            inputs.deliver(),
            output,
        )
    deltas_df = (
        job.table("order_amount_corrections")
        .filter("id = '1'")
        .select("corrected", "order_delta")
    )
    assert_rows_equal(deltas_df, [(False, 10), (True, 2), (False, 15)])


def test_state_expiry_ignores_arrival_times_of_other_order_lines(spark, inputs, output):
    for inputs.now, line_id, total in (
        (0, "1", "10"),
        (100, "other", "0"),
        (5, "1", "12"),
    ):
        inputs.version(line_id, 0, sku_id=1, split_total_amount=total)
        deltas_df = order_amount_corrections(spark, inputs.deliver(), output)
    assert_rows_equal(
        deltas_df.filter("id = '1'").select("corrected", "order_delta"),
        [(False, 10), (True, 2)],
    )


@pytest.mark.parametrize("more_input", [False, True])
def test_catch_up_run_emits_timeouts_pending_from_streaming_run(
    spark, inputs, output, more_input
):
    inputs.change("order_info", "insert", 0, id=1)
    job = Job(
        spark,
        inputs.deliver(),
        output,
        f"{output}/restart",
        interval="100 milliseconds",
    )
    query = start_payment_timeouts(job)
    query.processAllAvailable()
    query.stop()
    assert job.table("payment_timeouts").isEmpty()
    if more_input:
        inputs.change("sku_info", "insert", 0, id=1)
    for _ in range(2):
        assert_rows_equal(
            payment_timeouts(spark, inputs.deliver(), output).select("order_id"),
            [("1",)],
        )


def test_log_quarantine_and_log_split_classify_messages_consistently(spark, inputs):
    view = json.dumps({"common": {"mid": "m"}, "page": {}, "ts": 1})
    # Trailing content crafted to make invalid JSON look valid to the parser.
    for suffix in ('],"closed":true} junk', '],"x":[1', ',{}],"x":[1'):
        inputs.send("topic_log", view + suffix)
    array_variants = [
        '[{"item":"1","x":{"a":1,"a":2}}]',
        json.dumps('[{"item":"7"}]'),
        json.dumps(['{"item":"7"}']),
    ]
    for array in array_variants:
        inputs.send("topic_log", f'{{"displays":{array},"actions":{array},{view[1:]}')
    input_dir = inputs.deliver()
    assert_rows_equal(
        log_quarantine(spark, input_dir).select("seq", "reason"),
        [(seq, "malformed") for seq in (1, 2, 3)],
    )
    exploded_rows = [
        (topic, *element)
        for topic in ("display", "action")
        for element in ((4, "1"), (6, None))
    ]
    page_rows = [("page", seq, None) for seq in (4, 5, 6)]
    assert_rows_equal(
        log_split(spark, input_dir).select("topic", "seq", "item"),
        page_rows + exploded_rows,
    )


def test_daily_revenue_uses_latest_payment_per_order_line(spark, inputs, output):
    def compute_daily_revenue():
        paid_lines_topic_run(spark, inputs.deliver(), output)
        return spark.read.parquet(f"{output}/daily_takings").drop(
            "dt", "payment_type_name"
        )

    for line, at in (("a", 0), ("b", 100)):
        inputs.version(line, at, order_id=1, split_total_amount="5")
    inputs.pay(1, 0, user_id=7, payment_type="card")
    assert_rows_equal(compute_daily_revenue(), [("card", 2, 1, 1, 10)])
    inputs.pay(1, 100, user_id=7, payment_type="cash")
    assert_rows_equal(
        compute_daily_revenue(), [("card", 1, 1, 1, 5), ("cash", 1, 1, 1, 5)]
    )
    assert [
        line["id"] for line in read_records(spark, f"{output}/paid_line_upserts")
    ] == ["a", "b", "b"]
    inputs.pay(1, 0, user_id=8, payment_type="cash")
    assert_rows_equal(compute_daily_revenue(), [("cash", 2, 1, 1, 10)])


def test_backfill_rerun_overwrites_corrections(spark, inputs, output):
    inputs.change("favor", "insert", 0, id=1, sku=7)
    for inputs.now, topic in ((1, "first"), (2, "second")):
        rule = {
            "source_table": "favor",
            "source_type": "insert",
            "sink_table": topic,
            "sink_columns": "sku",
        }
        inputs.configure("table_process_dwd", "u", after=rule)
        fact_rule_backfill(spark, inputs.deliver(), output)
    corrections_df = spark.read.parquet(f"{output}/fact_corrections").select(
        "topic", "payload"
    )
    assert_rows_equal(
        corrections_df, [("second", '{"seq":1,"action":"add","data":{"sku":"7"}}')]
    )
