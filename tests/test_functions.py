from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tests.inputs import T0
from tidemart.functions import clock
from tidemart.functions.columns import columns_to_camel_case, columns_to_snake_case
from tidemart.functions.numbers import amount, compare_decimals, quantity
from tidemart.functions.payloads import may_contain_any, parse_payload
from tidemart.functions.text import ascii_lower, folder_name
from tidemart.sources.topics import MESSAGE_SCHEMA


def evaluate(spark, column_fn, cases: dict, data_type: str = "string") -> dict:
    """Apply `column_fn` to each key of `cases` and return a mapping of input to result."""
    df = spark.createDataFrame([(value,) for value in cases], f"value {data_type}")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def create_messages_df(spark, payloads):
    return spark.createDataFrame(
        [(seq, None, None, payload) for seq, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )


def test_amounts_and_quantities_are_parsed_strictly(spark):
    invalid_cases = dict.fromkeys(
        [None, "", " 5", "5\n", "+5", "1e2", "1.234", ".5", "5.", "５", "9" * 30]
    )
    amounts = {
        "12.50": Decimal("12.5"),
        "-3": Decimal(-3),
        "007.1": Decimal("7.1"),
    } | invalid_cases
    quantities = {"3": 3, "-2": -2, "007": 7, "2.0": None} | invalid_cases
    assert evaluate(spark, amount, amounts) == amounts
    assert evaluate(spark, quantity, quantities) == quantities


def test_compare_decimals_supports_arbitrary_precision(spark):
    values = [
        "0",
        "-0.0",
        "9",
        "10",
        "010.50",
        "10.5",
        "10.05",
        "-9",
        "-10",
        "1" * 50,
        "1" * 50 + ".000001",
        "0.1",
    ]
    pairs = [(left, right) for left in values for right in values]
    df = spark.createDataFrame(
        [*pairs, ("1", "n/a"), (None, "1")], "a string, b string"
    )
    actual = [row[0] for row in df.select(compare_decimals(df.a, df.b)).collect()]
    assert actual == [
        int(Decimal(left).compare(Decimal(right))) for left, right in pairs
    ] + [None, None]


def test_timestamp_conversions_use_shop_timezone(spark):
    time_cases = {
        T0 - 1: "2024-02-29 23:59:59",
        T0: "2024-03-01 00:00:00",
        -28801: "1969-12-31 23:59:59",
        2**62: None,
    }
    assert evaluate(spark, clock.format_date_time, time_cases, "bigint") == time_cases
    date_cases = {
        T0 - 1: date(2024, 2, 29),
        T0: date(2024, 3, 1),
        -28801: date(1969, 12, 31),
        2**63 - 1: None,
    }
    assert evaluate(spark, clock.shop_day, date_cases, "bigint") == date_cases
    assert clock.midnight_epoch(date(2024, 3, 1)) == T0


def test_datetime_parsing_requires_valid_values_in_exact_format(spark):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-03-01 24:00:00",
        "2024-3-1 00:00:00",
        "2024-03-01T00:00:00",
        "",
        None,
    ]
    time_cases = {
        "2024-03-01 01:02:03": T0 + 3723,
        "2024-03-10 02:30:00": T0 + 9 * 86400 + 9000,
    } | dict.fromkeys(invalid)
    assert evaluate(spark, clock.parse_date_time, time_cases) == time_cases
    date_cases = {"2024-03-01": T0, "2024-02-30": None}
    assert evaluate(spark, clock.parse_date, date_cases) == date_cases


def test_ascii_lower_preserves_non_ascii_characters(spark):
    cases = {"iPhone İ É": "iphone İ É"}
    assert evaluate(spark, ascii_lower, cases) == cases


def test_folder_name_hashes_unsafe_names_to_prevent_path_traversal(spark):
    names = evaluate(
        spark,
        folder_name,
        dict.fromkeys(["dim_sku", "../up", "a/b", "", "_hidden", "维度", "x" * 300]),
    )
    assert names.pop("dim_sku") == "dim_sku"
    assert all(name.isalnum() and len(name) == 64 for name in names.values())


def test_column_names_round_trip_between_camel_and_snake_case(spark):
    df = spark.createDataFrame([], "curDate string, category1Id string, stt string")
    assert columns_to_snake_case(df).columns == ["cur_date", "category1_id", "stt"]
    assert columns_to_camel_case(columns_to_snake_case(df)).columns == df.columns


def test_parse_payload_requires_single_valid_json_object(spark):
    valid = [
        "{}",
        ' {"ts": 1}\n',
        '{"ts": "wrong type"}',
        '{"page": []}',
        '{"ts": 1, "ts": 2}',
    ]
    valid += ['{"ts": "wrong type", "displays": [{"item": "1", "item": "2"}]}']
    # Intentionally malformed payloads.
    malformed = [
        None,
        "",
        "null",
        "[]",
        '[{"ts": 1}]',
        "5",
        '"text"',
        '{"ts": 1',
        '{"ts": 1}}',
        '{"ts": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{'ts': 1}",
        '{"ts": 1,}',
        '{"ts": 01}',
        '{"x": NaN}',
        '{"x": "a\tb"}',
        '{"page": {"id": x}}',
        '{}],"closed":true} junk',
        '{}],"x":[1',
        "{},{}]} junk",
        '{"ts": "wrong type", "x": [}',
    ]
    rows = parse_payload(
        create_messages_df(spark, valid + malformed),
        "ts: bigint, page: struct<id: string>",
    ).collect()
    assert [row.payload for row in rows if row.body is not None] == valid
    assert [row.malformed.payload for row in rows if row.malformed] == malformed


def test_type_mismatch_nulls_only_affected_field(spark):
    payloads = [
        '{"ts": "1", "id": 7}',
        '{"ts": 1.0, "id": "a"}',
        '{"page": [{"id": 1}], "ts": 3}',
    ]
    parsed_df = parse_payload(
        create_messages_df(spark, payloads),
        "ts: bigint, id: string, page: struct<id: string>",
    )
    assert parsed_df.select("body.*").collect() == [
        (None, "7", None),
        (None, "a", None),
        (3, None, None),
    ]


def test_payload_prefilter_keeps_unicode_escaped_values(spark):
    payloads = [
        '{"table": "cart_info"}',
        '{"table": "cart\\u005finfo"}',
        '{"table": "cart_info_2"}',
        None,
    ]
    assert [
        row.seq
        for row in create_messages_df(spark, payloads)
        .filter(may_contain_any("cart_info"))
        .collect()
    ] == [0, 1]
