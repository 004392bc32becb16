"""Clean the behaviour log: split it by record type and deduplicate redelivered messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.payloads import (
    STRICT_JSON,
    json_to_map,
    nullify_string_elements,
    append_json_fields,
    drop_json_fields,
)
from tidemart.functions.text import digest
from tidemart.operators.joins import having, lacking
from tidemart.plans.facts.visitors import update_first_visit_dates, repair_is_new
from tidemart.sources.logs import IS_VALID, parse_logs, parse_valid_logs
from tidemart.sources.topics import LOG_TOPIC
from tidemart.streaming.job import MicroBatch, Job, run_available_now

LOG_TOPICS = "traffic"
LOG_KINDS = ("page", "start", "err", "display", "action")
PAGE_TOPIC = f"{LOG_TOPICS}/page"
LOG_HEADERS = "topic string, pos int, mid string, ts bigint, is_new string, item string, detail string"
CLEAN_LOG_TOPIC = "clean_log"

_SPLIT_FIELDS = (
    "arrived",
    "payload",
    "is_new",
    "page_id",
    "item",
    "entry",
    "has_err",
    "error_code",
)
_ARRAYS = ("displays", "actions")
_CONTEXT_PARTS = ("common", "page", "ts")
_PAGE_LOG_PARTS = (*_CONTEXT_PARTS, "err", *_ARRAYS)
_START_LOG_PARTS = ("common", "start", "ts", "err")

# The output records for one log. `body` is the record-specific JSON, before the shared context is added.
_RECORDS_EXPR = """concat(
    IF(has_err, array(named_struct('topic', 'err', 'pos', 0, 'body', parts['err'])), array()),
    array(named_struct('topic', kind, 'pos', 0, 'body', other_parts)),
    transform(displays, (body, place) -> named_struct('topic', 'display', 'pos', place + 1, 'body', body)),
    transform(actions, (body, place) -> named_struct('topic', 'action', 'pos', place + 1, 'body', body))
)"""
_ITEM_EXPR = (
    "CASE WHEN topic = 'page' THEN item WHEN pos > 0 THEN element.item END AS item"
)
_DETAIL_EXPR = """CASE topic
    WHEN 'err' THEN error_code
    WHEN 'start' THEN entry
    WHEN 'action' THEN element.action_id
    ELSE page_id
END AS detail"""


def _with_json_fragments(logs: DataFrame) -> DataFrame:
    """Add the JSON fragments used to build each log's output records."""
    parts = F.col("parts")
    is_page = F.col("kind") == "page"
    repaired_common = append_json_fields(
        drop_json_fields(parts["common"], "is_new"), F.lit('"is_new":"0"')
    )
    common = F.when(F.col("repaired"), repaired_common).otherwise(parts["common"])
    context = F.concat(
        F.lit('"common":'),
        common,
        F.expr("""concat(',"', kind, '":', parts[kind], ',"ts":', ts)"""),
    )

    def get_extra_fields(*known_fields: str) -> Column:
        has_extra_fields = F.exists(
            F.map_keys(parts), lambda name: ~name.isin(*known_fields)
        )
        return F.when(has_extra_fields, drop_json_fields("payload", *known_fields))

    def get_array_elements(name: str) -> Column:
        return F.coalesce(
            F.when(is_page, nullify_string_elements(F.col(name), parts[name])),
            F.array(),
        )

    return logs.withColumn("parts", json_to_map("payload")).withColumns(
        {
            "context": context,
            "other_parts": F.when(
                is_page, get_extra_fields(*_PAGE_LOG_PARTS)
            ).otherwise(get_extra_fields(*_START_LOG_PARTS)),
            "displays": get_array_elements("displays"),
            "actions": get_array_elements("actions"),
        }
    )


def split_logs(logs: DataFrame) -> DataFrame:
    """Explode repaired logs into messages, each tagged with its `topic`.

    Payloads are built from the log's raw JSON, so fields not yet in the warehouse schema are
    preserved. Error records contain only the error object; all others also carry the log's context.
    """
    records = _with_json_fragments(logs).selectExpr("*", f"inline({_RECORDS_EXPR})")
    body = F.col("body")
    has_context_keys = (F.col("pos") > 0) & body.rlike(
        f'"({"|".join(_CONTEXT_PARTS)})":'
    )
    stripped_body = F.when(
        has_context_keys, drop_json_fields(body, *_CONTEXT_PARTS)
    ).otherwise(body)
    payload = F.when(F.col("topic") == "err", body).otherwise(
        append_json_fields(stripped_body, F.col("context"))
    )
    element = F.from_json(
        F.when(F.col("pos") > 0, body), "item string, action_id string", STRICT_JSON
    )
    return records.withColumns({"payload": payload, "element": element}).selectExpr(
        "seq",
        "arrived",
        "mid AS msg_key",
        "payload",
        "topic",
        "pos",
        "mid",
        "ts",
        "is_new",
        _ITEM_EXPR,
        _DETAIL_EXPR,
    )


def start_log_split(job: Job, known_devices: DataFrame | None = None) -> StreamingQuery:
    """Append to the topics `traffic/page`, `start`, `err`, `display` and `action`.

    `known_devices`, such as the table `device_first_visit`, seeds the state used to repair the new-visitor flag.
    """

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        logs = batch.screen(
            parse_logs(messages, *_SPLIT_FIELDS, *_ARRAYS, typed_elements=False),
            IS_VALID,
        )
        repaired_logs = repair_is_new(
            logs, update_first_visit_dates(batch, logs, known_devices)
        )
        batch.route(LOG_TOPICS, split_logs(repaired_logs), LOG_KINDS)

    return job.start("log_split", process_batch, job.input_stream(LOG_TOPIC))


def log_split(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Split valid logs into five topics with a repaired new-visitor flag, and return their headers.

    A log with an error emits an error record. An app launch emits a start record; any other log emits a page
    record plus one record per display and per action, numbered from 1 in `pos`.
    """
    job = run_available_now(start_log_split, spark, input_dir, output_dir, restart_dir)
    return job.topic(LOG_TOPICS, LOG_HEADERS).select(
        "topic", "seq", "pos", "mid", "ts", "is_new", "item", "detail"
    )


def _count_duplicates(logs: DataFrame) -> DataFrame:
    return logs.groupBy("digest", "mid", "ts", "dt").agg(
        F.min("seq").alias("seq"), F.sum("copy_ct").alias("copy_ct")
    )


def start_log_deduplication(job: Job) -> StreamingQuery:
    """Append first deliveries to the topic `clean_log`, and count all deliveries in `log_copies`."""

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        logs = parse_valid_logs(
            messages.withColumn("digest", digest("payload")), "digest"
        )
        # Duplicates share an event date, so only the date partitions present in this batch need to be checked.
        table = batch.table("log_copies", split_by="dt")
        dedup_keys = ["dt", "digest"]
        delivery_counts = table.merge(
            _count_duplicates(logs.withColumn("copy_ct", F.lit(1))),
            dedup_keys,
            _count_duplicates,
        )
        new_logs = lacking(
            delivery_counts, table.matching(delivery_counts, dedup_keys), dedup_keys
        )
        batch.publish(CLEAN_LOG_TOPIC, having(messages, new_logs, ["seq"]))

    return job.start("log_deduplication", process_batch, job.input_stream(LOG_TOPIC))


def log_deduplication(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Publish each distinct valid log once, however late its duplicates arrive, and return the delivery counts."""
    job = run_available_now(
        start_log_deduplication, spark, input_dir, output_dir, restart_dir
    )
    return job.table("log_copies").select("seq", "mid", "ts", "copy_ct")
