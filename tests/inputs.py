"""Helpers for building small input directories of synthetic test data."""

import json
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SHOP_ZONE = timezone(timedelta(hours=8))
# Start of 2024-03-01 in the shop's time zone, in epoch seconds.
T0 = int(datetime(2024, 3, 1, tzinfo=SHOP_ZONE).timestamp())
DAY = 86400


def _string_fields(*names: str) -> list[tuple]:
    return [(name, pa.string()) for name in names]


_POSITION_FIELDS = [("seq", pa.int64()), ("arrived", pa.timestamp("us", "UTC"))]
_MESSAGE_FIELDS = _POSITION_FIELDS + _string_fields("msg_key", "payload")
_CELL_FIELDS = _string_fields("dim_table", "row_key", "cell_name", "cell_value")
_RULE_TYPE = pa.struct(
    _string_fields(
        "source_table",
        "source_type",
        "sink_table",
        "sink_columns",
        "sink_family",
        "sink_row_key",
    )
)
SCHEMAS = {
    "topic_log": _MESSAGE_FIELDS,
    "topic_db": _MESSAGE_FIELDS,
    "order_feed": _MESSAGE_FIELDS,
    "config_feed": _POSITION_FIELDS
    + _string_fields("config_table", "op")
    + [("row_before", _RULE_TYPE), ("row_after", _RULE_TYPE)],
    "dim_store": _CELL_FIELDS,
    "dim_base": _CELL_FIELDS,
    "dim_base_dic": [
        ("rowkey", pa.string()),
        ("info", pa.struct(_string_fields("dic_name"))),
    ],
    "table_process_dim": _string_fields(
        "source_table", "sink_table", "sink_columns", "sink_family", "sink_row_key"
    ),
    "table_process_dwd": _string_fields(
        "source_table", "source_type", "sink_table", "sink_columns"
    ),
    "search_lexicon": _string_fields("word"),
    "search_log": _MESSAGE_FIELDS,
    "search_terms": [*_string_fields("word", "kind"), ("freq", pa.int64())],
}
STREAMS = ("topic_log", "topic_db", "order_feed", "config_feed")


def timestamp_at(offset_secs: float) -> datetime:
    """Return the UTC timestamp `offset_secs` seconds after `T0`."""
    return datetime.fromtimestamp(T0 + offset_secs, timezone.utc)


@dataclass
class Inputs:
    """Build an input directory one message at a time. All times are offsets in seconds from `T0`."""

    folder: Path
    now: float = 0
    rows: dict[str, list[dict]] = field(
        default_factory=lambda: {table: [] for table in SCHEMAS}
    )
    sent: int = 0
    deliveries: int = 0

    def _append(self, topic: str, **columns) -> int:
        self.sent += 1
        self.rows[topic].append(
            {"seq": self.sent, "arrived": timestamp_at(self.now), **columns}
        )
        return self.sent

    def send(
        self, topic: str, payload: dict | str | None, key: str | None = None
    ) -> int:
        """Buffer a message with arrival time `now`, and return its sequence number."""
        serialized = (
            json.dumps(payload, ensure_ascii=False)
            if isinstance(payload, dict)
            else payload
        )
        return self._append(topic, msg_key=key, payload=serialized)

    def view(
        self,
        mid: str,
        offset_secs: float,
        page_id: str = "home",
        page: dict | None = None,
        **common,
    ) -> int:
        payload = {
            "common": {"mid": mid, **common},
            "page": {"page_id": page_id, **(page or {})},
        }
        return self.send(
            "topic_log", payload | {"ts": round((T0 + offset_secs) * 1000)}
        )

    def search(self, phrase: str, offset_secs: float = 0, **common) -> int:
        page = {"last_page_id": "search", "item_type": "keyword", "item": phrase}
        return self.view("m", offset_secs, "good_list", page, **common)

    def change(
        self, table: str, kind: str, offset_secs: int, old: dict | None = None, **data
    ) -> int:
        payload = {
            "database": "shop",
            "table": table,
            "type": kind,
            "ts": T0 + offset_secs,
            "data": data,
        }
        return self.send("topic_db", payload | ({"old": old} if old else {}))

    def pay(self, order_id: int, offset_secs: int, **data) -> int:
        old_values = {"payment_status": "1601"}
        return self.change(
            "payment_info",
            "update",
            offset_secs,
            old_values,
            order_id=order_id,
            payment_status="1602",
            **data,
        )

    def version(self, order_line_id: str, offset_secs: int, **fields) -> int:
        return self.send(
            "order_feed",
            {"id": order_line_id, "ts": T0 + offset_secs, **fields},
            order_line_id,
        )

    def configure(
        self, table: str, op: str, before: dict | None = None, after: dict | None = None
    ) -> int:
        return self._append(
            "config_feed", config_table=table, op=op, row_before=before, row_after=after
        )

    def store(self, store_name: str, table: str, key: str, **cells: str | None) -> None:
        row = {"dim_table": table, "row_key": key}
        for name, value in cells.items():
            if value is not None:
                self.rows[store_name].append(
                    row | {"cell_name": name, "cell_value": value}
                )

    def deliver(self, until: float | None = None) -> str:
        """Flush buffered rows to new Parquet files. Stream messages arriving at or after `until` stay buffered."""
        self.deliveries += 1
        for table, rows in self.rows.items():
            pending_rows = [
                row
                for row in rows
                if table in STREAMS
                and until is not None
                and row["arrived"] >= timestamp_at(until)
            ]
            batch_rows = rows[: len(rows) - len(pending_rows)]
            if batch_rows or self.deliveries == 1:
                table_dir = self.folder / f"{table}.parquet"
                table_dir.mkdir(parents=True, exist_ok=True)
                shuffled = pa.Table.from_pylist(
                    batch_rows[1::2] + batch_rows[::2], pa.schema(SCHEMAS[table])
                )
                pq.write_table(shuffled, table_dir / "_landing")
                (table_dir / "_landing").rename(
                    table_dir / f"part-{self.deliveries:03d}.parquet"
                )
            self.rows[table] = pending_rows
        return str(self.folder)
