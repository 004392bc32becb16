"""Parsers for the app's clickstream log. Callers specify the fields they need, and only those are parsed."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.functions.clock import shop_day, millis_to_seconds
from tidemart.functions.payloads import (
    STRICT_JSON,
    may_contain_any,
    parse_payload,
    nullify_string_elements,
)
from tidemart.functions.text import digest

# Column name -> (JSON path in the payload, data type).
LOG_FIELDS = {
    "ts": ("ts", "bigint"),
    "mid": ("common.mid", "string"),
    "uid": ("common.uid", "string"),
    "sid": ("common.sid", "string"),
    "vc": ("common.vc", "string"),
    "ch": ("common.ch", "string"),
    "ar": ("common.ar", "string"),
    "is_new": ("common.is_new", "string"),
    "page_id": ("page.page_id", "string"),
    "last_page_id": ("page.last_page_id", "string"),
    "item": ("page.item", "string"),
    "item_type": ("page.item_type", "string"),
    "during_time": ("page.during_time", "bigint"),
    "entry": ("start.entry", "string"),
    "error_code": ("err.error_code", "string"),
    "error_msg": ("err.msg", "string"),
    "displays": ("displays", "array<string>"),
    "actions": ("actions", "array<string>"),
}
OPTIONAL_FIELDS = tuple(name for name in LOG_FIELDS if name not in ("mid", "ts"))

# Columns computed from an expression rather than selected directly from the payload.
_DERIVED_COLUMNS = {
    "kind": "CASE WHEN body.start IS NOT NULL THEN 'start' WHEN body.page IS NOT NULL THEN 'page' END",
    "has_err": "body.err IS NOT NULL",
}
# Array elements are parsed individually so that a malformed element does not affect the others.
_ELEMENT_SCHEMAS = {
    "displays": "item string, pos int",
    "actions": "action_id string, item string",
}

IS_VALID = "kind IS NOT NULL AND mid IS NOT NULL AND ts IS NOT NULL"
IS_VIEW = "kind = 'page' AND mid IS NOT NULL AND ts IS NOT NULL"
IS_LOGIN = "uid IS NOT NULL AND (last_page_id IS NULL OR last_page_id = 'login')"
IS_SEARCH = "last_page_id = 'search' AND item_type = 'keyword' AND item IS NOT NULL"


def parse_logs(
    messages: DataFrame, *fields: str, typed_elements: bool = True
) -> DataFrame:
    """Parse each message into seq, malformed, kind, mid, ts (milliseconds), dt (shop-local date) and `fields`.

    `kind` is 'start' for an app launch, else 'page' for a page view, else null. Each field is a key of
    `LOG_FIELDS`, `has_err`, or a message column to pass through. If `typed_elements` is false, the
    elements of `displays` and `actions` remain strings.
    """
    field_exprs = {
        name: f"body.{json_path}" for name, (json_path, _) in LOG_FIELDS.items()
    } | _DERIVED_COLUMNS
    columns = [
        (
            _parse_array_elements(name)
            if typed_elements and name in _ELEMENT_SCHEMAS
            else F.expr(f"{field_exprs.get(name, name)} AS {name}")
        )
        for name in ("kind", "mid", "ts", *fields)
    ]
    logs = parse_payload(
        messages,
        _build_schema({"ts", "mid", "page_id", "entry", "error_code", *fields}),
    )
    return logs.select("seq", "malformed", *columns).withColumn(
        "dt", shop_day(millis_to_seconds("ts"))
    )


def _parse_array_elements(field: str) -> Column:
    elements = F.col(f"body.{field}")
    sanitized = nullify_string_elements(
        elements, F.from_json("payload", f"{field} string")[field]
    )
    json_objects = F.when(F.col("payload").contains("\\"), sanitized).otherwise(
        elements
    )
    return F.transform(
        json_objects,
        lambda text: F.from_json(text, _ELEMENT_SCHEMAS[field], STRICT_JSON),
    ).alias(field)


def _build_schema(selected_fields: set[str]) -> str:
    fields_by_parent = defaultdict(list)
    for name, (json_path, data_type) in LOG_FIELDS.items():
        if name in selected_fields:
            parent, _, field = json_path.rpartition(".")
            fields_by_parent[parent].append(f"{field}: {data_type}")
    top_level = fields_by_parent.pop("")
    return ", ".join(
        top_level
        + [
            f"{parent}: struct<{', '.join(fields)}>"
            for parent, fields in fields_by_parent.items()
        ]
    )


def parse_valid_logs(messages: DataFrame, *fields: str) -> DataFrame:
    """Return the app launches and page views that have a device id and timestamp."""
    return parse_logs(messages, *fields).filter(IS_VALID).drop("malformed")


def extract_page_views(messages: DataFrame, *fields: str) -> DataFrame:
    """Return valid page views, excluding app launches. Redelivered logs are not deduplicated."""
    return parse_logs(messages, *fields).filter(IS_VIEW).drop("malformed", "kind")


def extract_session_views(messages: DataFrame, *fields: str) -> DataFrame:
    """Return page views with a session id `sid`, deduplicated by payload to keep the first delivery."""
    views = extract_page_views(
        messages.withColumn("digest", digest("payload")), "digest", "sid", *fields
    )
    views_by_payload = views.filter("sid IS NOT NULL").groupBy(
        "digest", "mid", "sid", "ts", "dt", *fields
    )
    return views_by_payload.agg(F.min("seq").alias("seq")).drop("digest")


def extract_searches(messages: DataFrame, *fields: str) -> DataFrame:
    """Return search result page views, with the search query as `phrase`."""
    views = extract_page_views(
        messages.filter(may_contain_any("keyword")),
        "last_page_id",
        "item_type",
        "item",
        *fields,
    )
    return (
        views.filter(IS_SEARCH)
        .drop("last_page_id", "item_type")
        .withColumnRenamed("item", "phrase")
    )


def extract_product_views(messages: DataFrame, *fields: str) -> DataFrame:
    """Return product page views, with the product as a nullable `sku_id`."""
    views = extract_page_views(
        messages.filter(may_contain_any("good_detail")), "page_id", "item", *fields
    )
    return (
        views.filter("page_id = 'good_detail'")
        .drop("page_id")
        .withColumnRenamed("item", "sku_id")
    )
