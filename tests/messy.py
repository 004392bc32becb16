"""Generate random input that is far dirtier than real data. All of it is synthetic; corrupt payloads are intentional.

IDs are drawn from small sets, and timestamps from window, day and join boundaries, so that ties,
duplicates and near misses occur frequently.
"""

import json
import random
from pathlib import Path

from tests.inputs import DAY, T0, Inputs

CORRUPT_PAYLOADS = [
    None,
    "",
    " ",
    "[]",
    "null",
    "502",
    "timed out",
    '{"ts": 1',
    '{"ts": 1} x',
    '{"ts":1}{"ts":2}',
    "{'ts': 1}",
]
AMOUNTS = [
    "10",
    "10.00",
    "12.5",
    "0",
    "-3.25",
    "20.00",
    "7.1",
    15,
    "n/a",
    "",
    "1.234",
    "1e2",
    " 5",
    "5\n",
]
SPLIT_AMOUNTS = ("split_total_amount", "split_activity_amount", "split_coupon_amount")
QUANTITIES = [1, 2, "3", "10", 9, "-1", "2.0", "two", "007"]
TIMES = [
    "2024-03-01 00:00:09",
    "2024-02-29 23:59:50",
    "2024-03-10 02:30:00",
    "2023-02-29 10:00:00",
    "2024-3-1 00:00:00",
]
NAMES = ["lamp", "Lamp", "", " lamp ", '灯 "quoted"\n\\', "📦"]
PHRASES = [
    "苹果手机壳",
    "手机壳 iPhone15",
    "IPHONE15",
    " iphone15 ",
    "",
    "???",
    "İx 苹果苹果",
    "红色手机",
    "红色",
    "a-b_c",
]
LEXICON = [
    "苹果",
    "手机",
    "手机壳",
    "苹果手",
    "手机",
    None,
    "",
    " 机壳",
    "iphone",
    "果",
]
PAGES = ["home", "good_detail", "good_detail", "good_list", "cart", "payment", "Home"]
CODES = {
    "1101": "wallet",
    "1104": None,
    "1201": "good",
    "1202": "middling",
    "1203": "bad",
    "1501": "money only",
}


class _MessyDataGenerator:
    def __init__(self, input_dir: Path, seed: int):
        self.inputs = Inputs(input_dir)
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def key(self, cardinality: int) -> int | str:
        value = 1 if self.chance(0.2) else self.random.randint(1, cardinality)
        return self.pick([value, str(value)])

    def frayed(self, fields: dict, probability: float = 0.04) -> dict:
        return {
            name: None if self.chance(probability) else value
            for name, value in fields.items()
            if not self.chance(probability)
        }

    def second(self, entity_id: int | str | None = None) -> int:
        days = [0, 0, 1, 2, 3, 7, 8]
        day = (
            self.pick(days)
            if entity_id is None or self.chance(0.15)
            else days[int(entity_id) % len(days)]
        )
        return (
            T0
            + day * DAY
            + self.pick(
                [
                    -6,
                    -5,
                    -1,
                    0,
                    0,
                    0,
                    1,
                    3,
                    5,
                    6,
                    10,
                    13,
                    60,
                    900,
                    901,
                    -900,
                    1800,
                    3600,
                ]
            )
        )

    def log(self) -> dict:
        common = {
            "mid": self.pick(["m1", "m1", "m2", "M2", "", 7, f"m{self.key(30)}"]),
            "uid": self.pick([self.key(6), self.key(30), None]),
            "sid": self.pick("ab"),
            "vc": self.pick(["v1", "v2"]),
            "ch": self.pick(["web", "Web", "", "店\N{LINE SEPARATOR}"]),
            "ar": "1",
            "is_new": self.pick(["0", "1", "1", 1, "2"]),
        }
        page = {
            "page_id": self.pick(PAGES),
            "last_page_id": self.pick([None, "login", "home"]),
            "item": self.key(8),
        }
        if self.chance(0.25):
            page |= {
                "last_page_id": "search",
                "item_type": "keyword",
                "item": self.pick(PHRASES),
            }
        page["during_time"] = self.pick([0, 120, 4000, -5, "7", 1.5])
        displays = [
            self.frayed({"item": self.key(8), "pos": self.pick([1, 2, "3"])})
            for _ in range(3)
        ] + [None, 4]
        log = {
            "common": self.frayed(common),
            "page": (
                self.frayed(page) if self.chance(0.93) else self.pick(["home", [], {}])
            ),
            "ts": (
                self.second() * 1000 + self.pick([0, 0, 1, -1, 999])
                if self.chance(0.97)
                else "1709222400000"
            ),
        }
        optional_fields = {
            "start": self.pick([{"entry": "icon"}, {}, "yes"]),
            "err": self.pick([{"error_code": self.key(3), "msg": "a\nb"}, {}, 5]),
            "displays": self.pick(
                [self.random.sample(displays, 3), displays[:2], [], {"item": 1}]
            ),
            "actions": self.pick(
                [[self.frayed({"action_id": "favor", "item": self.key(8)})] * 2, []]
            ),
        }
        return self.frayed(log, 0.015) | {
            name: value for name, value in optional_fields.items() if self.chance(0.2)
        }

    def change(self) -> dict:
        order_id = self.key(14)
        detail_id = int(order_id) * 4 + self.pick([0, 0, 0, 1, 2, 3, 4])
        foreign_keys = {"user_id": self.key(6), "sku_id": self.key(8)}
        amounts = {name: self.pick(AMOUNTS) for name in SPLIT_AMOUNTS}
        order_status = str(self.random.randint(1001, 1005))
        payment_type = self.pick([1101, 1104, 9])
        activity = {"activity_id": self.key(3), "activity_rule_id": self.key(9)}
        refund = {"refund_type": "1501", "refund_amount": self.pick(AMOUNTS)}
        status = self.pick(["1601", "1602", "1602", 1602])
        row_by_table = {
            "order_info": foreign_keys
            | {
                "id": order_id,
                "province_id": self.key(3),
                "order_status": order_status,
            },
            "order_detail": foreign_keys
            | amounts
            | {
                "id": detail_id,
                "order_id": order_id,
                "order_price": self.pick(AMOUNTS),
            },
            "payment_info": foreign_keys
            | {
                "order_id": order_id,
                "payment_status": status,
                "payment_type": payment_type,
            },
            "order_detail_activity": activity | {"order_detail_id": detail_id},
            "order_detail_coupon": {
                "order_detail_id": detail_id,
                "coupon_id": self.key(3),
            },
            "cart_info": foreign_keys
            | {"cart_price": self.pick(AMOUNTS), "is_ordered": self.pick([0, 0, 1])},
            "comment_info": foreign_keys
            | {
                "appraise": self.pick([*CODES, "1204"]),
                "comment_txt": self.pick(NAMES),
            },
            "order_refund_info": foreign_keys | refund | {"order_id": order_id},
            "refund_payment": {"refund_id": self.key(10), "refund_status": status},
            "favor_info": foreign_keys,
            "ware_stock": foreign_keys,
            "coupon_use": foreign_keys
            | {
                "coupon_id": self.key(2),
                "get_time": TIMES[1],
                "used_time": self.pick(TIMES),
            },
            "user_info": {
                "nick_name": self.pick(NAMES),
                "gender": self.pick("FM"),
                "create_time": self.pick(TIMES),
            },
            "sku_info": {
                "price": self.pick(AMOUNTS),
                "sku_name": self.pick(NAMES[:2]),
                "tm_id": self.key(3),
            },
            "base_trademark": {"id": self.key(3), "tm_name": self.pick(NAMES)},
            "../odd table": {},
        }
        table = self.pick([*row_by_table, *list(row_by_table)[:3] * 2])
        data = {
            "id": self.key(10),
            "sku_num": self.pick(QUANTITIES),
            "total_amount": self.pick(AMOUNTS),
        } | row_by_table[table]
        old_values = {
            "order_status": "1001",
            "payment_status": "1601",
            "refund_status": "1601",
        }
        old_values["sku_num"] = self.pick(QUANTITIES)
        cdc_event = {
            "database": "shop" if self.chance(0.95) else "shop_test",
            "table": table,
            "type": self.pick(
                ["insert"] * 6
                + ["update"] * 5
                + ["delete", "bootstrap-insert", "bootstrap-start"]
            ),
            "ts": self.second(order_id) if self.chance(0.98) else "soon",
            "data": (
                self.frayed(data) if self.chance(0.97) else self.pick([{}, [], "none"])
            ),
            "old": self.frayed(old_values, 0.1),
        }
        return self.frayed(cdc_event, 0.01)

    def version(self, detail_id: int) -> dict:
        amount_fields = ("order_price", *SPLIT_AMOUNTS)
        fields = {
            "id": detail_id,
            "order_id": detail_id // 2,
            "sku_id": self.key(8),
            "province_id": self.key(3),
        }
        fields |= {"sku_num": self.pick(QUANTITIES), "ts": self.second(detail_id // 2)}
        return self.frayed(
            fields | {name: self.pick(AMOUNTS) for name in amount_fields}
        )

    def rule(self) -> dict:
        source = self.pick(["user_info", "sku_info", "favor_info", "base_trademark"])
        return self.frayed(
            {
                "source_table": source,
                "source_type": self.pick(["insert", "update"]),
                "sink_table": self.pick(
                    [f"dim_{source}", f"dim_{source}", "shared", "../维度"]
                ),
                "sink_columns": self.pick(
                    [
                        "id,nick_name,sku_name,price,tm_name",
                        "id, sku_id,user_id,id",
                        "sku_num",
                    ]
                ),
                "sink_row_key": self.pick(["id", "id", "id", "sku_num"]),
            }
        )

    def stored_tables(self) -> None:
        inputs = self.inputs
        for key in map(str, range(1, 7)):
            foreign_keys = {
                name: str(self.key(4)) for name in ("spu_id", "tm_id", "category3_id")
            }
            cells = self.frayed(foreign_keys, 0.1) | {
                "sku_name": "lamp",
                "price": str(self.pick(AMOUNTS)),
            }
            inputs.store("dim_store", "dim_sku_info", key, **cells)
            inputs.store(
                "dim_store",
                "dim_user_info",
                key,
                id=key,
                nick_name=self.pick(NAMES),
                gender="F",
            )
        for key in "123":
            inputs.store("dim_store", "dim_spu_info", key, spu_name=f"product {key}")
            inputs.store(
                "dim_base", "dim_spu_info", key, spu_name="clash", note="only here"
            )
            inputs.store("dim_base", "dim_base_trademark", key, tm_name=f"brand {key}")
            inputs.store(
                "dim_base",
                "dim_base_category3",
                key,
                name=f"third {key}",
                category2_id=str(int(key) + 1),
            )
            inputs.store(
                "dim_base",
                "dim_base_category2",
                key,
                name=f"second {key}",
                category1_id=key,
            )
        inputs.store("dim_base", "dim_base_category1", "2", name="first")
        inputs.store("dim_base", "dim_base_province", "1", name="north")
        inputs.rows["dim_base_dic"] = [
            {"rowkey": code, "info": {"dic_name": name}} for code, name in CODES.items()
        ]
        inputs.rows["search_lexicon"] = [{"word": word} for word in LEXICON]
        for source in ("user_info", "sku_info", "cart_info"):
            rule = {
                "source_table": source,
                "sink_table": f"dim_{source}",
                "sink_columns": "id,nick_name,price,sku_num",
            }
            inputs.rows["table_process_dim"].append(rule | {"sink_row_key": "id"})
            inputs.rows["table_process_dwd"].append(
                rule | {"source_type": "insert", "sink_table": f"new_{source}"}
            )
        inputs.rows["table_process_dwd"][0] |= {
            "sink_table": "dwd_user_register",
            "sink_columns": "id,create_time",
        }

    def message(self) -> None:
        detail_id = int(self.key(24))
        detail_key = str(detail_id) if self.chance(0.95) else None
        topic, key, payload = self.pick(
            [("topic_log", None, self.log())] * 3
            + [("topic_db", None, self.change())] * 4
            + [
                (
                    "order_feed",
                    detail_key,
                    self.version(detail_id) if self.chance(0.85) else None,
                )
            ]
        )
        previous_messages = self.inputs.rows[topic]
        if self.chance(0.04):
            payload = self.pick(CORRUPT_PAYLOADS)
        elif previous_messages and self.chance(0.08):
            payload = self.pick(previous_messages)["payload"]
        elif payload and self.chance(0.03):
            payload = (
                json.dumps(payload).replace("_", "\\u005f").replace("i", "\\u0069")
            )
        self.inputs.send(topic, payload, key)


def generate_messy_inputs(
    input_dir: Path, seed: int = 1, message_count: int = 2800
) -> Inputs:
    """Return an Inputs with undelivered messages whose arrival times span about ten days."""
    generator = _MessyDataGenerator(input_dir, seed)
    generator.stored_tables()
    for _ in range(message_count):
        generator.inputs.now += (
            generator.pick([0, 0, 0, 0.5, 1, 10, 30])
            if generator.chance(0.99)
            else 1000 * DAY / message_count
        )
        if generator.chance(0.015):
            table = generator.pick(
                ["table_process_dim", "table_process_dwd"] * 2 + ["other"]
            )
            generator.inputs.configure(
                table,
                generator.pick("rcccuud"),
                generator.rule(),
                generator.rule() if generator.chance(0.9) else None,
            )
        if generator.chance(0.05):
            generator.inputs.view(
                "crawler",
                8 * DAY
                + generator.random.randint(-14, 14) * 5
                + generator.pick([0, 0, 0.001]),
                sid="a",
            )
        generator.message()
    return generator.inputs
