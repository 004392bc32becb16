"""User metrics per 10-second window: logins, registrations, and first cart additions, orders and payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemart.functions.clock import (
    DAY,
    day_start,
    parse_date_time,
    shop_day,
    millis_to_seconds,
)
from tidemart.functions.payloads import may_contain_any
from tidemart.operators.joins import having
from tidemart.operators.keyed import union_by_name
from tidemart.operators.windows import window_start
from tidemart.sources.changes import (
    IS_SHOP_DATABASE,
    is_cart_add,
    is_insert,
    is_successful_payment,
    parse_change_fields,
)
from tidemart.sources.logs import IS_LOGIN, IS_VIEW, parse_logs
from tidemart.sources.topics import CHANGE_TOPIC, LOG_TOPIC, parse_records
from tidemart.streaming.job import MicroBatch, Job, run_available_now
from tidemart.streaming.state import (
    update_window_metrics,
    deduplicate_across_batches,
    with_previous_row,
    require_topic_order,
)

INACTIVITY_DAYS = 7

_IS_TRADE_EVENT = f"{IS_SHOP_DATABASE} AND deed IS NOT NULL AND user_id IS NOT NULL AND dt IS NOT NULL"


def start_login_window(
    job: Job, upstream: str | None = None, away_days: int = INACTIVITY_DAYS
) -> StreamingQuery:
    """Start the query that maintains `login_window` from raw logs or an `upstream` topic of page views."""

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        logins = batch.screen(
            parse_logs(messages, "uid", "last_page_id"), f"{IS_VIEW} AND {IS_LOGIN}"
        )
        logins = logins.select("uid", "seq", "ts", "dt")
        logins_with_previous = with_previous_row(
            batch.state("last_logins", cluster_by="uid"), logins, "uid", ["dt"]
        )
        is_returning = F.col("ts") > (day_start("previous.dt") + away_days * DAY) * 1000
        logins = batch.cache_after_first(
            logins_with_previous.withColumn(
                "back_ct", is_returning.cast("bigint")
            ).drop("previous")
        )
        unique_users = deduplicate_across_batches(
            batch.state("users", split_by="dt"), logins, ["dt", "uid"]
        )
        counts = unique_users.select(
            window_start(millis_to_seconds("ts")), "back_ct", F.expr("1L AS uu_ct")
        )
        update_window_metrics(batch, "login_window", counts)

    return job.start("login_window", process_batch, job.stream(LOG_TOPIC, upstream))


def login_window(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Count users logging in for the first time that day, and the returning users among them, per window.

    A login is an authenticated page view that starts a session or follows the login page. A user is returning
    if more than seven days have passed since the start of the day of their previous login.
    """
    return run_available_now(
        start_login_window, spark, input_dir, output_dir, restart_dir
    ).table("login_window")


def start_register_window(job: Job, upstream: str | None = None) -> StreamingQuery:
    """Start the query that maintains `register_window` from the CDC stream or an `upstream` topic of new accounts."""

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        if upstream:
            users = batch.screen(parse_records(messages, "id", "create_time"))
        else:
            users = batch.screen(
                parse_change_fields(messages, ["id", "create_time"]),
                is_insert("user_info"),
            )
        registrations = users.select(
            "id", parse_date_time("create_time").alias("created")
        ).dropna()
        counts = registrations.select(
            window_start("created"), F.expr("1L AS register_ct")
        )
        update_window_metrics(batch, "register_window", counts)

    return job.start(
        "register_window", process_batch, job.stream(CHANGE_TOPIC, upstream)
    )


def register_window(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Count new accounts per creation-time window, excluding reloads of the user table."""
    return run_available_now(
        start_register_window, spark, input_dir, output_dir, restart_dir
    ).table("register_window")


def start_cart_user_window(job: Job, upstream: str | None = None) -> StreamingQuery:
    """Start the query that maintains `cart_user_window` from the CDC stream or an `upstream` add-to-cart topic."""

    def process_batch(batch: MicroBatch, messages: DataFrame) -> None:
        if upstream:
            cart_adds = batch.screen(parse_records(messages, "user_id"))
        else:
            parsed = parse_change_fields(
                messages, ["user_id", "sku_num"], old=["sku_num"]
            )
            cart_adds = batch.screen(parsed, F.expr(IS_SHOP_DATABASE) & is_cart_add())
        cart_adds = (
            cart_adds.select("user_id", "seq", "ts")
            .dropna()
            .withColumn("dt", shop_day("ts"))
        )
        unique_users = deduplicate_across_batches(
            batch.state("users", split_by="dt"), cart_adds, ["dt", "user_id"]
        )
        update_window_metrics(
            batch,
            "cart_user_window",
            unique_users.select(window_start("ts"), F.expr("1L AS cart_add_uu_ct")),
        )

    return job.start(
        "cart_user_window", process_batch, job.stream(CHANGE_TOPIC, upstream)
    )


def cart_user_window(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Count users making their first cart addition of the day, per window."""
    return run_available_now(
        start_cart_user_window, spark, input_dir, output_dir, restart_dir
    ).table("cart_user_window")


def _parse_trade_events(messages: DataFrame) -> DataFrame:
    """Parse CDC records, adding the event date `dt` and the event type `deed` ('order', 'payment' or null)."""
    parsed = parse_change_fields(
        messages, ["user_id", "payment_status"], old=["payment_status"]
    )
    event_type = F.when(is_insert("order_info"), "order").when(
        is_successful_payment(), "payment"
    )
    return parsed.withColumns({"deed": event_type, "dt": shop_day("ts")})


def start_buyer_window(job: Job) -> StreamingQuery:
    """Start the query that maintains `buyer_window`.

    First-ever events have no date partition, so they use Spark's state store, where a batch reads only its own users.
    """

    def build_increments(events: DataFrame, measure: str) -> DataFrame:
        indicators = [
            F.expr(f"bigint(deed = '{event_type}') AS {event_type}_{measure}")
            for event_type in ("order", "payment")
        ]
        return events.select(window_start("ts"), *indicators)

    def process_batch(
        batch: MicroBatch, messages: DataFrame, first_events: DataFrame
    ) -> None:
        require_topic_order(batch, messages)
        events = batch.screen(_parse_trade_events(messages), _IS_TRADE_EVENT).select(
            "user_id", "deed", "seq", "ts", "dt"
        )
        first_of_day = deduplicate_across_batches(
            batch.state("daily_buyers", split_by="dt"),
            events,
            ["dt", "user_id", "deed"],
        )
        first_ever = having(first_of_day, first_events, ["seq"])
        update_window_metrics(
            batch,
            "buyer_window",
            union_by_name(
                build_increments(first_of_day, "uu_ct"),
                build_increments(first_ever, "new_ct"),
            ),
        )

    job = job.with_state_store()
    changes = job.input_stream(CHANGE_TOPIC)
    event_stream = _parse_trade_events(
        changes.filter(may_contain_any("order_info", "payment_info"))
    ).filter(_IS_TRADE_EVENT)
    first_event_stream = event_stream.groupBy("user_id", "deed").agg(
        F.min("seq").alias("seq")
    )
    return job.start(
        "buyer_window", process_batch, changes, first_event_stream, stateful=True
    )


def buyer_window(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
) -> DataFrame:
    """Count daily unique buyers and first-time buyers per window, separately for orders and payments."""
    return run_available_now(
        start_buyer_window, spark, input_dir, output_dir, restart_dir
    ).table("buyer_window")
