"""Facts derived from a single CDC record: product comments and add-to-cart events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.numbers import quantity
from tidemart.operators.joins import join_dimension
from tidemart.sinks.topics import as_messages
from tidemart.sources.changes import is_cart_add, parse_shop_changes
from tidemart.sources.dimensions import read_dictionary
from tidemart.sources.topics import CHANGE_TOPIC
from tidemart.streaming.job import MicroBatch, Job, run_available_now

COMMENT_TOPIC = "comments"
COMMENT_FIELDS = (
    "id",
    "user_id",
    "nick_name",
    "sku_id",
    "spu_id",
    "order_id",
    "appraise_code",
    "appraise_name",
    "comment_txt",
    "create_time",
    "operate_time",
)

CART_TOPIC = "cart_adds"
CART_FIELDS = (
    "id",
    "user_id",
    "sku_id",
    "cart_price",
    "sku_num",
    "sku_name",
    "is_checked",
    "create_time",
    "operate_time",
    "is_ordered",
    "order_time",
    "source_type",
    "source_id",
)


def extract_rated_comments(messages: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Return new comments enriched with their rating name. Comments with an unknown rating code are dropped."""
    passthrough_fields = [
        field for field in COMMENT_FIELDS if not field.startswith("appraise")
    ]
    comments = parse_shop_changes(
        messages, ["comment_info"], [*passthrough_fields, "appraise"]
    ).filter("type = 'insert'")
    ratings = code_lookup.toDF("appraise_code", "appraise_name")
    return join_dimension(
        comments.withColumnRenamed("appraise", "appraise_code"),
        ratings,
        "appraise_code",
        "inner",
    )


def extract_cart_adds(messages: DataFrame) -> DataFrame:
    """Return cart inserts and quantity increases, with `sku_num` set to the number of units added."""
    cart_adds = parse_shop_changes(
        messages, ["cart_info"], CART_FIELDS, old=["sku_num"]
    ).filter(is_cart_add())
    quantity_delta = (
        quantity("sku_num").cast("decimal(20,0)") - quantity("old_sku_num")
    ).cast("string")
    return cart_adds.withColumn(
        "sku_num",
        F.when(F.col("type") == "update", quantity_delta).otherwise(F.col("sku_num")),
    )


def start_comment_facts(job: Job) -> StreamingQuery:
    """Append to the topic `comments`. The code lookup table is reloaded for each batch."""

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        comments = extract_rated_comments(
            messages, read_dictionary(batch.spark, job.input_dir)
        )
        batch.publish(COMMENT_TOPIC, as_messages(comments, "id", COMMENT_FIELDS))

    return job.start("comment_facts", process_batch, job.input_stream(CHANGE_TOPIC))


def start_cart_add_facts(job: Job) -> StreamingQuery:
    """Append to the topic `cart_adds`."""
    cart_adds = extract_cart_adds(job.input_stream(CHANGE_TOPIC))
    return job.start_topic(
        "cart_add_facts", as_messages(cart_adds, "id", [*CART_FIELDS, "ts"]), CART_TOPIC
    )


def comment_facts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Publish new product comments with their rating name, and return the topic's records."""
    job = run_available_now(
        start_comment_facts, spark, input_dir, output_dir, restart_dir
    )
    return _parse_payloads(
        job.topic(COMMENT_TOPIC), [f"{field} string" for field in COMMENT_FIELDS]
    )


def cart_add_facts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Publish each add-to-cart event with the quantity added, and return the topic's records."""
    return read_cart_adds(
        run_available_now(
            start_cart_add_facts, spark, input_dir, output_dir, restart_dir
        )
    )


def read_cart_adds(job: Job) -> DataFrame:
    return _parse_payloads(
        job.topic(CART_TOPIC),
        [*[f"{field} string" for field in CART_FIELDS], "ts bigint"],
    )


def _parse_payloads(messages: DataFrame, ddl_fields: list[str]) -> DataFrame:
    return messages.select(
        "seq", F.from_json("payload", ", ".join(ddl_fields)).alias("record")
    ).select("seq", "record.*")
