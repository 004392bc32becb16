"""Parsing and serialization of JSON message payloads."""

import operator
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# from_json stops after the first value, so each payload is wrapped in an envelope to detect trailing content.
# The envelope uses a random key that producers cannot guess, so a payload cannot close it early.
_SENTINEL = f"s{secrets.token_hex(6)}"


def parse_payload(messages_df: DataFrame, fields_ddl: str) -> DataFrame:
    """Parse each payload into a `body` struct with the fields in `fields_ddl`, and add a `malformed` column.

    A payload is malformed unless it is exactly one standard JSON object. For malformed payloads, `body` is null
    and `malformed` holds the whole message. A field with a type mismatch is null without affecting other fields.
    """
    envelope_json = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), "payload", F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    envelope = _parse_envelope(envelope_json, f"{fields_ddl}, {_SENTINEL}: boolean")
    # A generator blocks predicate pushdown, so each payload is parsed once rather than once per filter condition.
    parsed_df = messages_df.withColumn(
        "body", F.explode(F.transform(F.array(envelope), _extract_body))
    )
    return parsed_df.selectExpr(
        "*",
        "IF(body IS NULL, struct(seq, arrived, msg_key, payload), NULL) AS malformed",
    )


def _parse_envelope(envelope_json: Column, fields_ddl: str) -> Column:
    return F.from_json(
        envelope_json,
        f"{_SENTINEL} array<struct<{fields_ddl}>>, flaw string",
        STRICT_JSON,
    )


def _extract_body(frame: Column) -> Column:
    """Return the single object before the sentinel in a parsed envelope, or null if the payload is malformed.

    Corrupt records are reparsed without the payload fields to distinguish syntax errors from type mismatches.
    """
    is_valid_json = (
        frame["flaw"].isNull()
        | _parse_envelope(frame["flaw"], f"{_SENTINEL}: boolean")["flaw"].isNull()
    )
    is_single_value = (F.size(frame[_SENTINEL]) == 2) & F.get(frame[_SENTINEL], 1)[
        _SENTINEL
    ]
    return F.when(
        is_single_value & is_valid_json,
        F.get(frame[_SENTINEL], 0).dropFields(_SENTINEL),
    )


def nullify_string_elements(elements: Column, array_json: Column) -> Column:
    """Null out the `elements` that are string literals in `array_json`, so they are not mistaken for objects."""
    masked_elements = F.from_json(
        F.regexp_replace(array_json, _JSON_STRING_PATTERN, '""'), "array<string>"
    )
    sanitized = F.zip_with(
        elements, masked_elements, lambda element, masked: F.when(masked != "", element)
    )
    # A string literal can only parse as a non-empty object if it contains an escape sequence.
    return F.when(array_json.contains("\\"), sanitized).otherwise(elements)


def may_contain_any(*words: str) -> Column:
    """Build a prefilter that is false only if the payload has none of these ASCII words as a JSON string.

    Substring search is much cheaper than parsing, so apply this before selective reads. Payloads
    that could encode a word with Unicode escapes always pass.
    """
    substrings = [f'"{word}"' for word in words] + ["\\u00"]
    return reduce(
        operator.or_, [F.col("payload").contains(substring) for substring in substrings]
    )


def to_json_record(*columns: Column | str) -> Column:
    """Serialize the columns as a single-line JSON object, omitting null values."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "true"})


def json_to_map(record: Column | str) -> Column:
    """Parse a JSON object into a map of strings. Nested objects and arrays remain JSON strings."""
    return F.from_json(record, "map<string, string>")


def drop_json_fields(record: Column | str, *names: str) -> Column:
    """Drop the named fields from a JSON object. This reserializes every value, so keep it off the hot path."""
    return F.to_json(
        F.map_filter(
            F.from_json(record, "map<string, variant>"),
            lambda name, _: ~name.isin(*names),
        )
    )


def append_json_fields(record: Column, fields_json: Column) -> Column:
    """Add `fields_json`, such as `"a":1,"b":2`, to a compact JSON object. Any other record is treated as `{}`."""
    suffix = F.when(
        record.startswith('{"'), F.concat(F.lit(","), F.substr(record, F.lit(2)))
    ).otherwise("}")
    return F.concat(F.lit("{"), fields_json, suffix)


def filter_map_keys(map_col: Column | str, keys: Column | str) -> Column:
    """Keep the non-null map entries whose keys are in the `keys` array."""
    return F.map_filter(
        map_col, lambda key, value: value.isNotNull() & F.array_contains(keys, key)
    )
