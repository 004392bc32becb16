"""CDC records from the shop database: `data` holds the row after the change and `old` the previous values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.numbers import quantity
from tidemart.functions.payloads import may_contain_any, parse_payload
from tidemart.operators.keyed import get_latest_by_key

IS_SHOP_DATABASE = "database = 'shop'"
ROW_CHANGE_TYPES = ("insert", "update", "delete", "bootstrap-insert")
BOOTSTRAP_MARKERS = ("bootstrap-start", "bootstrap-complete")

# Order status codes, and the status code of a successful payment or refund.
ORDER_PAID = "1002"
ORDER_CANCELLED = "1003"
ORDER_SHIPPED = "1004"
ORDER_RECEIVED = "1005"
PAYMENT_SUCCEEDED = "1602"

# Review rating codes: positive, neutral and negative.
RATINGS = ("1201", "1202", "1203")
GOOD_RATING = RATINGS[0]

_ENVELOPE_SCHEMA = "database: string, table: string, type: string, ts: bigint"
_ENVELOPE_COLUMNS = ("body.database", "body.table", "body.type", "body.ts")


def parse_changes(messages: DataFrame) -> DataFrame:
    """Parse CDC messages, adding database, table, type, ts (seconds), and the full `data` and `old` maps."""
    parsed = parse_payload(
        messages,
        f"{_ENVELOPE_SCHEMA}, data: map<string, string>, old: map<string, string>",
    )
    return parsed.select("*", *_ENVELOPE_COLUMNS, "body.data", "body.old").drop("body")


def filter_row_changes(changes: DataFrame) -> DataFrame:
    """Keep the shop database's row-level changes with non-null table, id and ts. Requires an `id` column."""
    return (
        changes.filter(IS_SHOP_DATABASE)
        .filter(F.col("type").isin(*ROW_CHANGE_TYPES))
        .dropna(subset=["table", "id", "ts"])
    )


def parse_change_fields(
    messages: DataFrame,
    fields: Sequence[str],
    old: Sequence[str] = (),
    carry: Sequence[str] = ("arrived",),
) -> DataFrame:
    """Parse the selected fields of each message as string columns; previous values are named `old_<field>`.

    `seq` and the message columns listed in `carry` are passed through.
    """
    schema = f"{_ENVELOPE_SCHEMA}, data: {_build_string_struct_ddl(fields)}, old: {_build_string_struct_ddl(old)}"
    columns = [f"body.data.{name}" for name in fields] + [
        f"body.old.{name} AS old_{name}" for name in old
    ]
    return parse_payload(messages, schema).selectExpr(
        "seq", *carry, "malformed", *_ENVELOPE_COLUMNS, *columns
    )


def _build_string_struct_ddl(fields: Sequence[str]) -> str:
    return f"struct<{', '.join(f'{name}: string' for name in fields)}>"


def parse_shop_changes(
    messages: DataFrame,
    tables: Sequence[str],
    fields: Sequence[str],
    old: Sequence[str] = (),
) -> DataFrame:
    """Parse changes to `tables` in the shop database into seq, arrived, table, type, ts and the selected fields."""
    changes = parse_change_fields(
        messages.filter(may_contain_any(*tables)), fields, old
    )
    return (
        changes.filter(IS_SHOP_DATABASE)
        .filter(F.col("table").isin(*tables))
        .drop("malformed", "database")
    )


def get_inserted_rows(messages: DataFrame, table: str, *fields: str) -> DataFrame:
    """Return id, seq, ts and `fields` from the last timestamped insert for each id in a shop table."""
    inserts = parse_shop_changes(
        messages.filter(may_contain_any("insert")), [table], ["id", *fields]
    )
    valid_inserts = inserts.filter(
        "type = 'insert' AND id IS NOT NULL AND ts IS NOT NULL"
    )
    return get_latest_by_key(
        valid_inserts.select("id", "seq", "ts", *fields), ["id"], "seq"
    )


def get_current_rows(messages: DataFrame, table: str, *fields: str) -> DataFrame:
    """Return a shop table's current snapshot: id, seq, ts and `fields` from the latest change for each id."""
    changes = parse_shop_changes(messages, [table], ["id", *fields]).dropna(
        subset=["id", "ts"]
    )
    changes = changes.filter(F.col("type").isin(*ROW_CHANGE_TYPES)).select(
        "id", "seq", "ts", "type", *fields
    )
    return (
        get_latest_by_key(changes, ["id"], "ts", "seq")
        .filter("type != 'delete'")
        .drop("type")
    )


def is_insert(table: str) -> Column:
    return (F.col("table") == table) & (F.col("type") == "insert")


def changed_to(table: str, field: str, value: str) -> Column:
    """Match updates that changed `field` to `value`. Requires the `<field>` and `old_<field>` columns."""
    is_update = (F.col("table") == table) & (F.col("type") == "update")
    return is_update & F.col(f"old_{field}").isNotNull() & (F.col(field) == value)


def is_successful_payment() -> Column:
    """Match updates that mark a payment as successful. Requires `payment_status` and `old_payment_status`."""
    return changed_to("payment_info", "payment_status", PAYMENT_SUCCEEDED)


def is_cart_add() -> Column:
    """Match cart inserts and quantity increases. Requires `sku_num` and `old_sku_num`."""
    is_increase = (F.col("type") == "update") & (
        quantity("sku_num") > quantity("old_sku_num")
    )
    return (F.col("table") == "cart_info") & ((F.col("type") == "insert") | is_increase)
