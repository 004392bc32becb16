"""Test each job on a few synthetic edge-case messages against manually computed expected rows.

Each case is named after its job, populates the input and returns the expected rows.
Times are offsets in seconds from March 1, 00:00.
"""

from datetime import date
from decimal import Decimal

import pytest

from tests.compare import assert_rows_equal
from tests.inputs import DAY, T0, Inputs, timestamp_at
from tidemart.plans.registry import JOBS

FEB_29 = date(2024, 2, 29)
MAR_1 = date(2024, 3, 1)
MAR_2 = date(2024, 3, 2)
PREVIOUS_DAY_WINDOW = ("2024-02-29 23:59:50", "2024-03-01 00:00:00")
FIRST_WINDOW = ("2024-03-01 00:00:00", "2024-03-01 00:00:10")
SECOND_WINDOW = ("2024-03-01 00:00:10", "2024-03-01 00:00:20")

CASES = {}


def case(function):
    CASES[function.__name__] = function
    return function


def order(inputs, order_id, at=0, **fields):
    inputs.change("order_info", "insert", at, id=order_id, **fields)


def insert_order_line(inputs, line_id, order_id, at=0, total=None, **fields):
    inputs.change(
        "order_detail",
        "insert",
        at,
        id=line_id,
        order_id=order_id,
        split_total_amount=total,
        **fields,
    )


def set_status(inputs, order_id, at, status, former="1001", **fields):
    inputs.change(
        "order_info",
        "update",
        at,
        {"order_status": former},
        id=order_id,
        order_status=status,
        **fields,
    )


def log(inputs, mid, at=0, common=None, **sections):
    inputs.send(
        "topic_log",
        {"common": {"mid": mid, **(common or {})}, "ts": (T0 + at) * 1000, **sections},
    )


def store_category_tree(inputs):
    for sku in ("1", "2", "9", "10"):
        inputs.store("dim_store", "dim_sku_info", sku, category3_id="c3")
    inputs.store(
        "dim_base", "dim_base_category3", "c3", name="third", category2_id="c2"
    )
    inputs.store(
        "dim_base", "dim_base_category2", "c2", name="second", category1_id="c1"
    )


@case
def comment_facts(inputs):
    inputs.rows["dim_base_dic"] = [
        {"rowkey": "1201", "info": {"dic_name": "good"}},
        {"rowkey": "1204", "info": None},
    ]
    for code in (1201, 1201, "1204", "1201 ", None):
        inputs.change(
            "comment_info", "insert", 0, id=7, appraise=code, comment_txt=" Nice\n灯"
        )
    inputs.change("comment_info", "update", 0, id=7, appraise=1201)
    ratings = [(1, "1201", "good"), (2, "1201", "good"), (3, "1204", None)]
    return [
        (seq, "7", *[None] * 5, code, name, " Nice\n灯", None, None)
        for seq, code, name in ratings
    ]


@case
def keyword_window(inputs):
    inputs.rows["search_lexicon"] = [{"word": "手机"}, {"word": "手机壳"}]
    for phrase, at in (
        ("Lamp lamp手机壳子", 0),
        ("LAMP", 9.999),
        ("lamp", 10),
        ("?", -0.001),
    ):
        inputs.search(phrase, at)
    first_rows = [
        (*FIRST_WINDOW, "2024-03-01", word, count)
        for word, count in (("lamp", 2), ("手机壳", 1), ("子", 1))
    ]
    return [
        *first_rows,
        (*SECOND_WINDOW, "2024-03-01", "lamp", 1),
        (*PREVIOUS_DAY_WINDOW, "2024-02-29", None, 1),
    ]


@case
def register_window(inputs):
    for create_time in ("00:00:00", "00:00:09", "00:00:10", "0:00:10", "24:00:00"):
        inputs.change(
            "user_info",
            "insert",
            5 * DAY,
            id=1,
            create_time=f"2024-03-01 {create_time}",
        )
    inputs.change("user_info", "bootstrap-insert", 0, id=2, create_time=FIRST_WINDOW[0])
    inputs.change("user_info", "insert", 0, create_time=FIRST_WINDOW[0])
    inputs.send(
        "topic_db",
        {
            "table": "user_info",
            "type": "insert",
            "data": {"id": 3, "create_time": PREVIOUS_DAY_WINDOW[0]},
        },
    )
    return [
        (*PREVIOUS_DAY_WINDOW, "20240229", 1),
        (*FIRST_WINDOW, "20240301", 2),
        (*SECOND_WINDOW, "20240301", 1),
    ]


@case
def cart_user_window(inputs):
    for user, at in ((1, 10), (1, 0), (1, -1), (None, 0)):
        inputs.change("cart_info", "insert", at, user_id=user)
    inputs.change("cart_info", "update", 0, {"sku_num": 10}, user_id=2, sku_num=10)
    inputs.change("cart_info", "update", 19, {"sku_num": 9}, user_id=2, sku_num=10)
    return [(*PREVIOUS_DAY_WINDOW, "20240229", 1), (*SECOND_WINDOW, "20240301", 2)]


@case
def buyer_window(inputs):
    for order_id, (user, at) in enumerate(
        [(1, -1), (1, 0), (1, 10), (2, 9), (None, 0)]
    ):
        order(inputs, order_id, at, user_id=user)
    inputs.pay(1, 10, user_id=1)
    windows = [
        (*PREVIOUS_DAY_WINDOW, "20240229"),
        (*FIRST_WINDOW, "20240301"),
        (*SECOND_WINDOW, "20240301"),
    ]
    return [
        (*window, *counts)
        for window, counts in zip(windows, [(1, 0, 1, 0), (2, 0, 1, 0), (0, 1, 0, 1)])
    ]


@case
def trending_skus(inputs):
    for sku in (9, 9, 10, 2, 3, 4, 5, None):
        inputs.view("m", 599.999, "good_detail", {"item": sku})
    starts = [f"2024-02-29 23:{minute_tens}0:00" for minute_tens in range(1, 6)] + [
        "2024-03-01 00:00:00"
    ]
    ends = [f"2024-03-01 00:{minute_tens}0:00" for minute_tens in range(1, 6)] + [
        "2024-03-01 01:00:00"
    ]
    ranks = [(1, "9", 2), (2, "10", 1), (3, "2", 1), (4, "3", 1), (5, "4", 1)]
    return [(*window, *rank) for window in zip(starts, ends) for rank in ranks]


@case
def trade_warehouse_run(inputs):
    for i, (ordered_at, paid_at) in enumerate(
        [(5, -5), (-5, 900), (0, -6), (0, 901), (6, 0)]
    ):
        insert_order_line(inputs, i, i, total=2**i)
        order(inputs, i, ordered_at)
        inputs.pay(i, paid_at)
    for user, at in ((1, 0), (1, 1), (None, DAY)):
        inputs.change("cart_info", "insert", at, user_id=user)
    return [(MAR_1, 1, 4, 15, 2, 3), (MAR_2, 0, 0, 0, 0, 0)]


@case
def traffic_warehouse_run(inputs):
    log(inputs, "a", -1, start={}, page={"page_id": "home"}, err={}, displays=[{}])
    for _ in range(2):
        log(
            inputs,
            "a",
            0,
            {"uid": 1},
            page={"page_id": "home"},
            displays=[{}, None],
            actions=[{}],
        )
    inputs.view("b", 1, "good_detail", {"last_page_id": "home"}, uid=2)
    return [
        (FEB_29, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0),
        (MAR_1, 0, 0, 4, 2, 3, 2, 2, 1, 1, 1),
    ]


@case
def engagement_warehouse_run(inputs):
    rule = {
        "source_table": "account",
        "source_type": "insert",
        "sink_table": "dwd_user_register",
    }
    inputs.rows["table_process_dwd"] = [rule | {"sink_columns": "id,create_time"}]
    for inputs.now, table in (
        (0, "account"),
        (0, "account"),
        (0, "user_info"),
        (1, "account"),
    ):
        inputs.change(table, "insert", 0, id=1, create_time=PREVIOUS_DAY_WINDOW[0])
    inputs.configure(
        "table_process_dwd", "u", after=rule | {"sink_columns": "id, create_time"}
    )
    for phrase, at in (("a b A", 0), ("a", 20), ("?", DAY)):
        inputs.search(phrase, at)
        inputs.change("cart_info", "insert", at, user_id=1 if at < DAY else None)
    return [(FEB_29, 0, 2, 0), (MAR_1, 1, 0, 3)]


@case
def paid_lines_topic_run(inputs):
    inputs.rows["dim_base_dic"] = [{"rowkey": "1101", "info": {"dic_name": "wallet"}}]
    for line_id, order_id, total in (
        ("a", 1, "9"),
        ("a", 1, "1.50"),
        ("b", 1, "n/a"),
        ("c", 2, "4"),
        ("d", 3, "8"),
    ):
        inputs.version(line_id, 0, order_id=order_id, split_total_amount=total)
    inputs.pay(1, 5, user_id=7, payment_type=1101)
    inputs.pay(2, 0, user_id=7, payment_type=1101)
    for order_id, at in ((2, -900), (3, -901), (3, 6)):
        inputs.pay(order_id, at)
    return [
        (MAR_1, "1101", "wallet", 2, 1, 1, Decimal("1.5")),
        (FEB_29, None, None, 1, 1, 0, 4),
    ]


@case
def fact_rule_backfill(inputs):
    def make_rule(table, sink, columns):
        return {
            "source_table": table,
            "source_type": "insert",
            "sink_table": sink,
            "sink_columns": columns,
        }

    inputs.rows["table_process_dwd"] = [
        make_rule("wider", "w", "id"),
        make_rule("moved", "m", "id"),
        make_rule("gone", "g", "id"),
    ]
    for table, name in (
        ("wider", "x"),
        ("wider", None),
        ("moved", "x"),
        ("gone", "x"),
        ("new", "x"),
        ("new", None),
    ):
        inputs.change(table, "insert", 0, id=1, Name=name)
    inputs.now = 1
    inputs.change("wider", "insert", 0, id=1, Name="x")
    for rule in (
        make_rule("wider", "w", "id,Name,id"),
        make_rule("moved", "m2", "id"),
        make_rule("new", "n", "Name, id"),
    ):
        inputs.configure("table_process_dwd", "u", after=rule)
    inputs.configure("table_process_dwd", "d", before=make_rule("gone", None, None))
    rerouted_rows = [(3, "m", "withdraw", "id", None), (3, "m2", "add", None, "id")]
    retracted_and_added_rows = [
        (4, "g", "withdraw", "id", None),
        (5, "n", "add", None, "Name"),
    ]
    return [
        (1, "w", "replace", "id", "Name,id"),
        *rerouted_rows,
        *retracted_and_added_rows,
    ]


@case
def order_lifecycle(inputs):
    set_status(inputs, 1, 9, "1002", user_id="last", total_amount="n/a")
    for at in (9, 7):
        order(inputs, 1, at, user_id="first", order_status="1001", total_amount="5")
    set_status(inputs, 1, 3, "1002")
    set_status(inputs, 2, 0, "1003", former=None)
    set_status(inputs, 2, 0, "1005", total_amount="2")
    return [
        ("1", "last", "1002", None, T0 + 7, T0 + 3, None, None, None),
        ("2", None, "1005", 2, *[None] * 4, T0),
    ]


@case
def order_cancel_facts(inputs):
    for at, previous_status in ((9, "1001"), (8, "1002"), (8, "1004")):
        set_status(inputs, 1, at, "1003", previous_status, user_id=7)
    set_status(inputs, 2, 0, "1003", former=None)
    for line_id, order_id, quantity in (
        ("a", 1, 1),
        ("a", 1, "2.0"),
        ("b", 1, 1),
        ("b", 2, 1),
    ):
        insert_order_line(
            inputs, line_id, order_id, 30 * DAY, total="3", sku_num=quantity
        )
    return [("a", "1", "7", None, None, None, 3, "1002", T0 + 8)]


@case
def order_reconciliation(inputs):
    for i, line_totals in enumerate([[], ["4", "n/a"], ["5"], ["2", "3.00"], ["5"]]):
        order(inputs, i, total_amount="5")
        for total in line_totals:
            insert_order_line(inputs, f"{i}-{total}", i, total=total)
    for payment_id, order_id, amount in (
        ("a", 2, 5),
        ("b", 2, 5),
        ("c", 3, 6),
        ("d", 4, 1),
        ("d", 4, 5),
        ("e", 9, 1),
    ):
        inputs.pay(order_id, 0, id=payment_id, total_amount=amount)
    unpaid_rows = [
        ("0", "no_lines", 5, 0, 0, 0, 0),
        ("1", "line_mismatch", 5, 2, 4, 0, 0),
    ]
    return [
        *unpaid_rows,
        ("2", "paid_twice", 5, 1, 5, 2, 10),
        ("3", "payment_mismatch", 5, 2, 5, 1, 6),
    ]


@case
def order_price_as_of(inputs):
    inputs.store("dim_store", "dim_sku_info", "1", price="5")
    for change_type, at, price in (
        ("delete", 20, "7"),
        ("update", 10, "6"),
        ("update", 10, "7"),
    ):
        inputs.change("sku_info", change_type, at, id=1, price=price)
    for at, sku in ((9, 1), (10, 1), (20, 1), (11, None)):
        insert_order_line(inputs, at, 1, at, sku_id=sku, order_price="8")
    matched_rows = [("9", "1", T0 + 9, 8, 5, 3), ("10", "1", T0 + 10, 8, 7, 1)]
    return [
        *matched_rows,
        ("20", "1", T0 + 20, 8, None, None),
        ("11", None, T0 + 11, 8, None, None),
    ]


@case
def routing_rules_current(inputs):
    inputs.rows["table_process_dim"] = [
        {"source_table": "a", "sink_table": "old"},
        {"source_table": "b"},
    ]
    inputs.rows["table_process_dwd"] = [
        {"source_table": "a", "source_type": "insert", "sink_table": "new_a"}
    ]
    inputs.configure(
        "table_process_dim", "u", after={"source_table": "a", "sink_row_key": "id"}
    )
    inputs.configure("table_process_dim", "d", before={"source_table": "b"})
    inputs.configure("table_process_dwd", "d", before={"source_table": "a"})
    for table, change_type in (("a", "insert"), ("a", "delete"), ("A", "insert")):
        inputs.change(table, change_type, 0)
    return [
        ("table_process_dim", "a", None, None, None, "id", 2),
        ("table_process_dwd", "a", "insert", "new_a", None, None, 1),
    ]


@case
def dim_reload_diff(inputs):
    for user in ("same", "changed", "missing"):
        inputs.store("dim_store", "dim_user_info", user, gender="F")
    for user, gender, birthday in (
        ("same", "M", None),
        ("same", "F", None),
        ("changed", "f", ""),
        ("added", "F", None),
    ):
        inputs.change(
            "user_info",
            "bootstrap-insert",
            0,
            id=user,
            gender=gender,
            birthday=birthday,
        )
    inputs.change("user_info", "insert", 0, id="missing", gender="F")
    return [
        ("added", "added", None),
        ("missing", "missing", None),
        ("changed", "changed", "birthday,gender"),
    ]


@case
def sku_dimension_wide(inputs):
    inputs.store(
        "dim_store",
        "dim_sku_info",
        "1",
        price="2.50",
        spu_id="01",
        tm_id="t",
        category3_id="c3",
    )
    inputs.store("dim_store", "dim_sku_info", "2", price="n/a")
    inputs.store("dim_store", "dim_spu_info", "1", spu_name="another key")
    inputs.store("dim_base", "dim_base_trademark", "t", tm_name="brand")
    inputs.store(
        "dim_base", "dim_base_category3", "c3", name="third", category2_id="c2"
    )
    enriched_row = (
        "1",
        None,
        Decimal("2.5"),
        "01",
        None,
        "t",
        "brand",
        "c3",
        "third",
        "c2",
        None,
        None,
        None,
    )
    return [enriched_row, ("2", *[None] * 12)]


@case
def lateness_tradeoff(inputs):
    for at in (13, 9, 10, -50):
        inputs.change("any", "insert", at)
    for at in (12.999, 9):
        inputs.view("m", at)
    delays = (0, 3, 5, 60, 900, 3600, DAY)
    cdc_rows = [
        ("topic_db", delay, 4, late_count)
        for delay, late_count in zip(delays, (2, 2, 1, 0, 0, 0, 0))
    ]
    return cdc_rows + [("topic_log", delay, 2, int(delay == 0)) for delay in delays]


@case
def column_change_log(inputs):
    inputs.change(
        "t",
        "update",
        0,
        {"a": "9", "b": "1.0", "c": None, "d": "-1", "e": "1"},
        a=10,
        b=1,
        c=1,
        d="-2",
    )
    inputs.change("t", "update", 0, a=1)
    changes = [
        ("a", "9", "10", "up"),
        ("b", "1.0", "1", "same"),
        ("c", None, "1", None),
        ("d", "-1", "-2", "down"),
    ]
    return [
        (1, column, "t", None, T0, *rest)
        for column, *rest in [*changes, ("e", "1", None, None)]
    ]


@case
def change_gap_audit(inputs):
    for _ in range(2):
        inputs.change("t", "update", 5, {"a": "1.0", "b": None, "c": None}, id=1, a=2)
    inputs.change("t", "insert", 4, id=1, a=1, c="")
    inputs.change("t", "update", 5, {"a": 2}, id=1, a=3)
    inputs.change("t", "update", 0, {"a": 2}, id=2)
    return [(1, "a", "t", "1", 3, "1.0", "1"), (1, "c", "t", "1", 3, None, "")]


@case
def change_field_profile(inputs):
    for inputs.now, text in enumerate(["", "📦灯", None, "📦灯"]):
        inputs.change("t", "delete", 0, a=text)
    inputs.change("t", "insert", 0, A=None)
    return [
        ("t", "a", 4, 1, 2, 2, timestamp_at(0), timestamp_at(3)),
        ("t", "A", 1, 1, 0, None, timestamp_at(3), timestamp_at(3)),
    ]


@case
def topic_freshness(inputs):
    inputs.now = 3599
    for lag in (-1, 60, 61, 3600, 3601):
        inputs.change("t", "insert", 3599 - lag)
    inputs.now = 3600
    inputs.send("topic_db", None)
    return [
        ("topic_db", MAR_1, 0, 5, 0, 1, 3, 1, 3601),
        ("topic_db", MAR_1, 1, 1, 1, 0, 0, 0, None),
    ]


@case
def abandoned_carts(inputs):
    changes = [
        (1, "insert", -9, None),
        (2, "insert", -1, 0),
        (3, "insert", 0, 0),
        (4, "update", -5, 1),
    ]
    for cart_id, change_type, at, is_ordered in [
        *changes,
        (5, "insert", -5, 0),
        (5, "delete", -5, 0),
        (6, "delete", DAY, 0),
    ]:
        price = "n/a" if cart_id == 1 else "1.50"
        inputs.change(
            "cart_info",
            change_type,
            at,
            id=cart_id,
            user_id=7,
            is_ordered=is_ordered,
            sku_num=2,
            cart_price=price,
        )
    return [("7", 2, 4, 3, T0 - 1)]


@case
def category_sales_rollup(inputs):
    store_category_tree(inputs)
    for line_id, (order_id, sku, quantity) in enumerate(
        [(1, 1, 2), (None, 2, "x"), (1, "unknown", 1)]
    ):
        insert_order_line(
            inputs, line_id, order_id, total=2**line_id, sku_id=sku, sku_num=quantity
        )
    paths = [(1, "c1", None, None), (2, "c1", "c2", None), (3, "c1", "c2", "c3")]
    uncategorized_rows = [
        (MAR_1, depth, None, None, None, 1, 1, 4) for depth in (1, 2, 3)
    ]
    return [
        (MAR_1, 0, None, None, None, 1, 3, 7),
        *[(MAR_1, *path, 1, 2, 3) for path in paths],
        *uncategorized_rows,
    ]


@case
def top_skus_per_category(inputs):
    store_category_tree(inputs)
    for sku, total in ((9, 2), (10, 2), (1, 4), (2, 2), ("unknown", "n/a"), (None, 99)):
        insert_order_line(inputs, f"of {sku}", 1, total=total, sku_id=sku)
    ranks = [(1, "1", 4, 0.4), (2, "10", 2, 0.2), (3, "2", 2, 0.2)]
    return [
        *[(MAR_1, "c1", *rank) for rank in ranks],
        (MAR_1, None, 1, "unknown", 0, None),
    ]


@case
def brand_repurchase(inputs):
    inputs.store("dim_store", "dim_sku_info", "1", tm_id="t")
    for line_id, (order_id, user) in enumerate(
        [(1, "twice"), (2, "twice"), (3, "once"), (3, "once"), (4, None)]
    ):
        order(inputs, order_id, user_id=user)
        insert_order_line(inputs, line_id, order_id, sku_id=1)
    return [("t", None, 2, 1, 0.5)]


@case
def promotion_subsidy(inputs):
    insert_order_line(
        inputs,
        1,
        5,
        order_price="4",
        sku_num=2,
        split_activity_amount="2",
        split_coupon_amount="1",
    )
    insert_order_line(
        inputs, 2, None, order_price="n/a", sku_num=1, split_coupon_amount="3"
    )
    for line_id, activity_id in (
        (1, "replaced"),
        (1, "a"),
        (2, "withdrawn"),
        (2, None),
    ):
        inputs.change(
            "order_detail_activity",
            "insert",
            DAY,
            order_detail_id=line_id,
            activity_id=activity_id,
        )
        inputs.change(
            "order_detail_coupon",
            "insert",
            0,
            order_detail_id=line_id,
            coupon_id=line_id,
        )
    return [
        ("activity", "a", 1, 8, 2, 0.25),
        ("coupon", "1", 1, 8, 1, 0.125),
        ("coupon", "2", 0, 0, 3, None),
    ]


@case
def coupon_redemption(inputs):
    changes = [
        (1, "insert", None),
        (1, "update", SECOND_WINDOW[1]),
        (2, "insert", "x"),
        (3, "delete", None),
    ]
    for use_id, change_type, used_time in changes:
        inputs.change(
            "coupon_use",
            change_type,
            0,
            id=use_id,
            coupon_id=4,
            user_id=7,
            get_time=PREVIOUS_DAY_WINDOW[0],
            used_time=used_time,
        )
    return [("4", FEB_29, 2, 1, 1, 0.5, 30.0)]


@case
def sku_engagement(inputs):
    for _ in range(2):
        inputs.view("m", 0, "good_detail", {"item": 1})
        inputs.change("favor_info", "insert", 0, id=1, sku_id=1)
    inputs.change("favor_info", "delete", 0, id=1, sku_id=1)
    for comment_id, (sku, code) in enumerate(
        [(2, 1201), (2, 1203), (2, 1204), (3, 1204)]
    ):
        inputs.change(
            "comment_info", "insert", 0, id=comment_id, sku_id=sku, appraise=code
        )
    return [("1", 2, 1, 0, 0, 0, 0, None), ("2", 0, 0, 0, 0, 0, 2, 0.5)]


@case
def basket_rules(inputs):
    for order_id, skus in (
        (1, "aab"),
        (2, "abc"),
        (3, "a"),
        (4, "a"),
        (5, "c"),
        (None, "ac"),
    ):
        for position, sku in enumerate(skus):
            insert_order_line(inputs, f"{order_id}-{position}", order_id, sku_id=sku)
    return [("a", "b", 2, 0.5, 1.25), ("b", "a", 2, 1.0, 1.25)]


@case
def stock_cover(inputs):
    stock_changes = [
        (1, "insert", 1, 6),
        (2, "insert", 1, -1),
        (3, "delete", 1, 9),
        (4, "insert", 2, 1),
    ]
    for stock_id, change_type, sku, quantity in stock_changes:
        inputs.change(
            "ware_stock", change_type, 0, id=stock_id, sku_id=sku, sku_num=quantity
        )
    for at, quantity in ((-7 * DAY, 50), (1 - 7 * DAY, 1), (0, 2), (400 * DAY, 50)):
        insert_order_line(inputs, at, 1, at, sku_id=1, sku_num=quantity)
    return [("1", 6, 3, 14.0), ("2", 1, 0, None)]


@case
def conversion_funnel(inputs):
    for user, viewed_at, cart_added_at, paid_at in (
        ("all", 5.999, 5, 5),
        ("cart first", 6, 5, 6),
        ("pays next day", 0, 0, DAY),
    ):
        inputs.view("m", viewed_at, "good_detail", uid=user)
        inputs.change("cart_info", "insert", cart_added_at, user_id=user)
        order(inputs, user, min(paid_at, 9), user_id=user)
        inputs.pay(1, paid_at, user_id=user)
    return [(MAR_1, 3, 2, 2, 1)]


@case
def registration_retention(inputs):
    for user, at in ((1, DAY), (1, DAY - 1), (2, 0)):
        inputs.change("user_info", "insert", at, id=user)
    for at, last_page in (
        (DAY, None),
        (DAY + 1, None),
        (2 * DAY, "home"),
        (8 * DAY - 1, "login"),
        (8 * DAY, None),
    ):
        inputs.view("m", at, page={"last_page_id": last_page}, uid=1)
    return [
        (MAR_1, day, 2, count, count / 2)
        for day, count in enumerate((1, 0, 0, 0, 0, 0, 1), 1)
    ]


@case
def search_order_attribution(inputs):
    for phrase, at, user in (
        ("tied", 0.9, 1),
        ("Last", 0.9, 1),
        ("earlier", 0.1, 1),
        ("guest", 0, None),
    ):
        inputs.search(phrase, at, uid=user)
    for at, user in ((-1, 1), (0, 1), (DAY, 1), (DAY + 1, 1), (1, None)):
        order(inputs, at, at, user_id=user)
    attributed_rows = [
        (str(at), "1", None, "Last", None, T0 * 1000 + 900) for at in (0, DAY)
    ]
    return [
        *attributed_rows,
        *[
            (str(at), user, *[None] * 4)
            for at, user in ((-1, "1"), (DAY + 1, "1"), (1, None))
        ],
    ]


@case
def user_activity_summary(inputs):
    for at, channel in ((-1, "web"), (0, "app"), (0, None), (2 * DAY, None)):
        inputs.view("m", at, uid=1, ch=channel)
    for order_id, total in ((1, "9"), (1, "2"), (2, "n/a")):
        order(inputs, order_id, user_id=2, total_amount=total)
    return [
        ("1", FEB_29, date(2024, 3, 3), 3, 2, 4, "app", 0, 0),
        ("2", None, None, 0, 0, 0, None, 2, 2),
    ]


@case
def sales_by_age_group(inputs):
    for user, birthday in (("1", "1994-03-01"), ("2", "1994-3-1"), ("3", "2024-03-02")):
        inputs.store("dim_store", "dim_user_info", user, gender="F", birthday=birthday)
    for order_id, (user, at) in enumerate(
        [(1, -1), (1, 0), (1, 5), (2, 0), (3, 0), (None, 0)]
    ):
        order(inputs, order_id, at, user_id=user, total_amount=2**order_id)
    known_age_rows = [(FEB_29, "F", 20, 1, 1, 1), (MAR_1, "F", 30, 2, 1, 6)]
    return [
        *known_age_rows,
        (MAR_1, "F", None, 2, 2, 24),
        (MAR_1, None, None, 1, 0, 32),
    ]


@case
def device_first_visit(inputs):
    for mid, at, flag in (
        ("a", 0, "2"),
        ("a", DAY, "1"),
        ("a", 0, "1"),
        ("b", 0, "0"),
        ("b", -1, "1"),
        ("c", 0, None),
    ):
        inputs.view(mid, at, is_new=flag)
    return [
        ("a", MAR_2, 3, 2, 1, 1),
        ("b", FEB_29, 2, 1, 0, 0),
        ("c", None, 1, 0, 0, 1),
    ]


@case
def channel_session_report(inputs):
    for sid, at, channel, duration in (
        ("a", 1, "app", 30),
        ("a", -1, "web", None),
        *[("b", -1, "web", 10)] * 2,
    ):
        inputs.view("m", at, page={"during_time": duration}, sid=sid, ch=channel)
    inputs.view("m", 0, ch="no session")
    return [(FEB_29, "web", 2, 1, 1.5, 20.0, 0.5)]


@case
def page_transitions(inputs):
    views = [
        ("a", 1, "cart"),
        ("a", 1, "order"),
        ("a", 0, "home"),
        ("a", 0, None),
        ("b", 0, "home"),
        ("b", 0, "home"),
    ]
    for mid, at, page in views:
        inputs.view(mid, at, page, sid="s")
    first_step_rows = [(1, "home", "cart", 1, 0.5), (1, "home", None, 1, 0.5)]
    return [*first_step_rows, (2, "cart", "order", 1, 1.0), (3, "order", None, 1, 1.0)]


@case
def top_keywords_daily(inputs):
    letters = "abcdefghijklmnopqrstu"
    for phrase, at in ((" ".join(letters), -1), ("U u", 0), ("u z", 0)):
        inputs.search(phrase, at)
    top_20_rows = [
        (FEB_29, rank, letter, 1, 0) for rank, letter in enumerate(letters[:20], 1)
    ]
    return [*top_20_rows, (MAR_1, 1, "u", 2, 1), (MAR_1, 2, "z", 1, 0)]


@case
def sentence_search_keywords(inputs):
    terms = [
        ("白天", 9, "word"),
        ("天鹅", -1, None),
        (" 天鹅", 2**40, "word"),
        ("桶", 1, "unit"),
        ("桶", 1, "stop"),
    ]
    terms += [
        ("qx", None, "unit"),
        ("Please", 5, "stop"),
        ("", 1, "unit"),
        (None, 1, "stop"),
    ]
    inputs.rows["search_terms"] = [
        dict(zip(("word", "freq", "kind"), term)) for term in terms
    ]
    for phrase in ("PLEASE 白天鹅桶", "２.５桶天鹅 3 QX", "２.５桶天鹅 3 QX"):
        inputs.search(phrase)
    inputs.rows["search_log"], inputs.rows["topic_log"] = inputs.rows["topic_log"], []
    return [("白", 1, 1), ("天鹅", 3, 2), ("2.5桶", 2, 1), ("3qx", 2, 1)]


@case
def lexicon_candidates(inputs):
    inputs.rows["search_lexicon"] = [{"word": "红色"}]
    for phrase in ("台灯", "台灯 led", "红色台灯", "错字", "错字"):
        inputs.search(phrase)
    return [("台灯", 3, 2, 2)]


@case
def dimension_orphans(inputs):
    inputs.store("dim_store", "dim_sku_info", "1", tm_id="gone")
    for line_id, sku in (("a", 1), ("a", 2), ("a", 2), ("b", 2), ("c", None)):
        inputs.version(line_id, 0, sku_id=sku)
    return [
        ("dim_base_trademark", "gone", "dim_sku_info", 1),
        ("dim_sku_info", "2", "order_feed", 2),
    ]


@case
def display_click_through(inputs):
    displays = [
        {"item": 1, "pos": 1},
        {"item": 1, "pos": "2"},
        {"item": 2, "pos": 1},
        {"pos": 1},
        '{"item":1,"pos":1}',
    ]
    for _ in range(2):
        log(inputs, "m", 0, {"sid": "s"}, page={"page_id": "home"}, displays=displays)
    for item in (1, 2):
        inputs.view("m", item, "good_detail", {"item": item}, sid="s")
    return [("home", 1, 2, 1, 0.5), ("home", None, 1, 1, 1.0)]


@case
def app_error_rates(inputs):
    for mid, error in (
        ("a", {"error_code": 9}),
        ("a", {"error_code": 10}),
        ("a", {}),
        ("a", {}),
        ("b", "text"),
    ):
        log(inputs, mid, start={}, err=error)
    log(inputs, "c", err={"error_code": 9})
    return [(MAR_1, None, 5, 4, 0.8, 2, 1, "10")]


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(
    spark, tmp_path_factory, side_by_side, request, name
):
    def check(name):
        inputs = Inputs(tmp_path_factory.mktemp(name))
        expected = CASES[name](inputs)
        assert_rows_equal(JOBS[name](spark, inputs.deliver()), expected)

    side_by_side(request, check)
