"""Customer reports that combine behaviour logs with the shop's database changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.functions.clock import (
    COMPACT_DATE,
    DAY,
    HOUR,
    format_date,
    parse_date,
    shop_day,
    millis_to_seconds,
)
from tidemart.functions.numbers import (
    amount,
    gross_amount,
    sum_money,
    quantity,
    safe_divide,
    total,
)
from tidemart.functions.payloads import may_contain_any
from tidemart.operators.joins import join_dimension
from tidemart.operators.keyed import get_latest_by_key, union_by_name, sum_by
from tidemart.operators.time_joins import as_of_join
from tidemart.session import materialize
from tidemart.sources.changes import (
    get_inserted_rows,
    is_cart_add,
    is_insert,
    is_successful_payment,
    parse_shop_changes,
)
from tidemart.sources.dimensions import pivot_dimension, read_store_cells
from tidemart.sources.logs import (
    IS_LOGIN,
    extract_page_views,
    extract_product_views,
    extract_searches,
)
from tidemart.sources.topics import CHANGE_TOPIC, LOG_TOPIC, read_messages

FUNNEL_STEPS = ("view", "cart", "order", "pay")


def _read_signed_in_logs(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_messages(spark, input_dir, LOG_TOPIC).filter(may_contain_any("uid"))


def conversion_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count users per day who reach each funnel step in sequence: product view, add to cart, order and payment."""
    views = extract_product_views(_read_signed_in_logs(spark, input_dir), "uid")
    changes = parse_shop_changes(
        read_messages(spark, input_dir, CHANGE_TOPIC),
        ["cart_info", "order_info", "payment_info"],
        ["user_id", "sku_num", "payment_status"],
        old=["sku_num", "payment_status"],
    )
    step_col = (
        F.when(is_cart_add(), "cart")
        .when(is_insert("order_info"), "order")
        .when(is_successful_payment(), "pay")
    )
    events = union_by_name(
        views.select(
            F.col("uid").alias("user_id"),
            millis_to_seconds("ts").alias("ts"),
            F.lit("view").alias("step"),
        ),
        changes.select("user_id", "ts", step_col.alias("step")),
    ).dropna()

    # Each set is bounded by the number of seconds in a day, however active the user is.
    users = events.groupBy(shop_day("ts").alias("dt"), "user_id").agg(
        F.expr("min(ts) FILTER (WHERE step = 'view') AS view_at"),
        *[
            F.expr(f"collect_set(ts) FILTER (WHERE step = '{step}') AS {step}_times")
            for step in FUNNEL_STEPS[1:]
        ],
    )
    for prev_step, step in zip(FUNNEL_STEPS, FUNNEL_STEPS[1:]):
        users = users.withColumn(
            f"{step}_at",
            F.expr(f"array_min(filter({step}_times, ts -> ts >= {prev_step}_at))"),
        )
    step_counts = [
        F.count(f"{step}_at").alias(f"{step}_user_ct") for step in FUNNEL_STEPS
    ]
    return users.filter("view_at IS NOT NULL").groupBy("dt").agg(*step_counts)


def registration_retention(
    spark: SparkSession, input_dir: str, days: int = 7
) -> DataFrame:
    """Compute login retention per daily registration cohort for each of the following `days` days."""
    changes = parse_shop_changes(
        read_messages(spark, input_dir, CHANGE_TOPIC), ["user_info"], ["id"]
    )
    registrations = changes.filter("type = 'insert'").dropna(subset=["id", "ts"])
    cohorts = registrations.groupBy(F.col("id").alias("uid")).agg(
        shop_day(F.min("ts")).alias("cohort_dt")
    )
    logins = extract_page_views(
        _read_signed_in_logs(spark, input_dir), "uid", "last_page_id"
    ).filter(IS_LOGIN)

    day_offsets = F.explode(F.lit(list(range(1, days + 1))))
    cohort_sizes = (
        cohorts.groupBy("cohort_dt")
        .agg(F.count("*").alias("cohort_ct"))
        .withColumn("day_offset", day_offsets)
    )
    retained = join_dimension(
        logins.select("uid", "dt").distinct(), cohorts, "uid", "inner"
    ).selectExpr(
        "cohort_dt", "datediff(dt, cohort_dt) AS day_offset", "1L AS retained_ct"
    )
    counts = sum_by(
        union_by_name(
            cohort_sizes, retained.filter(F.col("day_offset").between(1, days))
        ),
        ["cohort_dt", "day_offset"],
    )
    return counts.withColumn("retention_rate", safe_divide("retained_ct", "cohort_ct"))


def search_order_attribution(
    spark: SparkSession, input_dir: str, lookback_seconds: int = DAY
) -> DataFrame:
    """Attribute each order to the buyer's last search in the lookback window (24 hours by default), if any."""
    orders = get_inserted_rows(
        read_messages(spark, input_dir, CHANGE_TOPIC),
        "order_info",
        "user_id",
        "total_amount",
    )
    searches = extract_searches(
        _read_signed_in_logs(spark, input_dir), "uid", "ch"
    ).select(
        F.col("uid").alias("user_id"),
        millis_to_seconds("ts").alias("ts"),
        F.struct("ts", "seq", "phrase", "ch").alias("search"),
    )
    is_within_lookback = millis_to_seconds("search.ts") + lookback_seconds >= F.col(
        "ts"
    )
    attributed_orders = as_of_join(
        orders.drop("seq"), searches, "user_id", "ts", span=HOUR
    )
    return attributed_orders.withColumn(
        "search", F.when(is_within_lookback, F.col("search"))
    ).select(
        F.col("id").alias("order_id"),
        "user_id",
        amount("total_amount").alias("total_amount"),
        "search.phrase",
        "search.ch",
        F.col("search.ts").alias("search_ts"),
    )


def user_activity_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one profile row per user with active days, longest streak, page views, main channel and order totals."""
    views = extract_page_views(
        _read_signed_in_logs(spark, input_dir), "uid", "ch"
    ).filter("uid IS NOT NULL")
    view_counts = views.groupBy(F.col("uid").alias("user_id"), "dt", "ch").agg(
        F.count("*").alias("pv_ct")
    )

    # Gaps and islands: the date minus its row number is constant across consecutive days.
    streak_key = F.date_sub(
        "dt", F.row_number().over(Window.partitionBy("user_id").orderBy("dt"))
    )
    active_days = sum_by(view_counts.drop("ch"), ["user_id", "dt"]).withColumn(
        "streak", streak_key
    )
    streaks = active_days.groupBy("user_id", "streak").agg(
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count("*").alias("days"),
        F.sum("pv_ct").alias("pv_ct"),
    )
    channel_counts = view_counts.groupBy("user_id", "ch").agg(
        F.sum("pv_ct").alias("channel_ct")
    )
    orders = get_inserted_rows(
        read_messages(spark, input_dir, CHANGE_TOPIC),
        "order_info",
        "user_id",
        "total_amount",
    )

    return (
        union_by_name(streaks, channel_counts, orders.filter("user_id IS NOT NULL"))
        .groupBy("user_id")
        .agg(
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
            total("days").alias("active_day_ct"),
            F.expr("coalesce(max(days), 0) AS longest_streak"),
            total("pv_ct").alias("pv_ct"),
            F.expr(
                "min_by(ch, struct(-channel_ct, ch)) FILTER (WHERE ch IS NOT NULL) AS main_ch"
            ),
            F.count("id").alias("order_ct"),
            sum_money(amount("total_amount")).alias("order_amount"),
        )
    )


def abandoned_carts(
    spark: SparkSession, input_dir: str, idle_seconds: int = DAY
) -> DataFrame:
    """Aggregate abandoned cart entries per user: not ordered, and idle over `idle_seconds` as of the last cart change."""
    fields = ["id", "user_id", "is_ordered", "cart_price", "sku_num"]
    changes = parse_shop_changes(
        read_messages(spark, input_dir, CHANGE_TOPIC), ["cart_info"], fields
    )
    changes = changes.filter("type IN ('insert', 'update', 'delete')").dropna(
        subset=["id", "ts"]
    )
    entries = materialize(
        get_latest_by_key(changes.drop("arrived", "table"), ["id"], "ts", "seq")
    )

    idle_duration = F.try_subtract(entries.agg(F.max("ts")).scalar(), "ts")
    open_entries = entries.filter(
        "type != 'delete' AND user_id IS NOT NULL AND is_ordered IS DISTINCT FROM '1'"
    )
    return (
        open_entries.filter(idle_duration > idle_seconds)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("entry_ct"),
            total(quantity("sku_num")).alias("sku_num"),
            sum_money(gross_amount("cart_price", "sku_num")).alias("cart_amount"),
            F.max("ts").alias("last_ts"),
        )
    )


def sales_by_age_group(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate orders, buyers and sales by day, gender and ten-year age bucket starting at `age_from`.

    Age is computed as of the order date. It is null if the buyer is unknown, or if the birth date is
    missing, unparseable or later than the order.
    """
    users = pivot_dimension(
        read_store_cells(spark, input_dir),
        "dim_user_info",
        "user_id",
        gender="gender",
        born="birthday",
    )
    orders = get_inserted_rows(
        read_messages(spark, input_dir, CHANGE_TOPIC),
        "order_info",
        "user_id",
        "total_amount",
    )
    # With dates encoded as yyyyMMdd integers, each full year adds 10,000 to the difference.
    order_date, birth_date = (
        format_date(ts, COMPACT_DATE).try_cast("bigint")
        for ts in ("ts", parse_date("born"))
    )
    age_from = (
        F.when(
            birth_date <= order_date, F.floor((order_date - birth_date) / 100_000) * 10
        )
        .cast("int")
        .alias("age_from")
    )
    return (
        join_dimension(orders, users, "user_id")
        .groupBy(shop_day("ts").alias("dt"), "gender", age_from)
        .agg(
            F.count("*").alias("order_ct"),
            F.count_distinct("user_id").alias("buyer_ct"),
            sum_money(amount("total_amount")).alias("order_amount"),
        )
    )
