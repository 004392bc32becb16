"""Reports on app-defined sessions: page views grouped by device and session ID, ordered by event time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemart.functions.numbers import safe_divide, total
from tidemart.functions.payloads import may_contain_any
from tidemart.operators.chains import compute_hitting_probabilities
from tidemart.operators.graphs import page_rank
from tidemart.operators.keyed import union_by_name, sum_by
from tidemart.operators.ordered import SUM, with_next, with_running_aggregate
from tidemart.session import materialize
from tidemart.sources.logs import extract_session_views
from tidemart.sources.topics import LOG_TOPIC, read_messages

SESSION_KEY = ("mid", "sid")
EVENT_ORDER = ("ts", "seq")


def channel_session_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report sessions, visitors, page depth, duration and bounce rate by session entry date and channel."""
    views = extract_session_views(
        read_messages(spark, input_dir, LOG_TOPIC), "ch", "during_time"
    )
    sessions = views.groupBy(*SESSION_KEY).agg(
        F.min_by(F.struct("dt", "ch"), F.struct(*EVENT_ORDER)).alias("entry"),
        F.count("*").alias("pages"),
        total("during_time").alias("duration"),
    )
    return sessions.groupBy("entry.dt", "entry.ch").agg(
        F.count("*").alias("session_ct"),
        F.count_distinct("mid").alias("visitor_ct"),
        F.avg("pages").alias("avg_pages"),
        F.avg("duration").alias("avg_duration_ms"),
        F.expr("avg(int(pages = 1)) AS bounce_rate"),
    )


def page_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute transition counts and shares per session step and source page. A null target indicates an exit."""
    views = extract_session_views(
        read_messages(spark, input_dir, LOG_TOPIC), "page_id"
    ).filter("page_id IS NOT NULL")
    views = materialize(views.drop("dt").withColumn("step_no", F.lit(1)))
    numbered_views = with_running_aggregate(
        views, SESSION_KEY, EVENT_ORDER, SUM, ["step_no"]
    )
    transitions = (
        with_next(materialize(numbered_views), SESSION_KEY, EVENT_ORDER, ["page_id"])
        .selectExpr(
            "int(step_no) AS step_no",
            "page_id AS source_page",
            "next.page_id AS target_page",
            "1L AS move_ct",
        )
        .transform(sum_by, ["step_no", "source_page", "target_page"])
    )
    outgoing_total = F.sum("move_ct").over(Window.partitionBy("step_no", "source_page"))
    return transitions.withColumn("move_share", safe_divide("move_ct", outgoing_total))


def display_click_through(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute click-through rate per page and display position, counting a click if the product is opened next."""
    views = extract_session_views(
        read_messages(spark, input_dir, LOG_TOPIC), "page_id", "item", "displays"
    )
    views = views.withColumn(
        "opened", F.expr("IF(page_id = 'good_detail', item, NULL)")
    ).drop("item", "dt")
    views_with_next = with_next(
        materialize(views), SESSION_KEY, EVENT_ORDER, ["opened"]
    )
    impressions = views_with_next.select(
        "page_id", "next.opened", F.inline("displays")
    ).filter("item IS NOT NULL")
    counts = impressions.groupBy("page_id", "pos").agg(
        F.count("*").alias("display_ct"), F.expr("count_if(item = opened) AS click_ct")
    )
    return counts.withColumn("click_rate", safe_divide("click_ct", "display_ct"))


def sku_browse_rank(
    spark: SparkSession, input_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank products by PageRank over transitions between product pages within a session."""
    messages = read_messages(spark, input_dir, LOG_TOPIC).filter(
        may_contain_any("good_detail")
    )
    views = extract_session_views(messages, "page_id", "item").filter(
        "page_id = 'good_detail' AND item IS NOT NULL"
    )
    views_with_next = with_next(materialize(views), SESSION_KEY, EVENT_ORDER, ["item"])
    transitions = materialize(
        sum_by(
            views_with_next.selectExpr(
                "item AS src", "next.item AS dst", "1L AS weight"
            ),
            ["src", "dst"],
        )
    )

    edges = transitions.filter("src != dst")
    endpoints = union_by_name(
        transitions.selectExpr("src AS node"),
        edges.selectExpr("dst AS node", "weight AS in_weight"),
    )
    nodes = sum_by(endpoints, ["node"])
    return page_rank(nodes, edges, iterations, damping).withColumnRenamed(
        "node", "sku_id"
    )


def page_conversion_chance(
    spark: SparkSession, input_dir: str, goal: str = "payment", moves: int = 30
) -> DataFrame:
    """Compute the probability of reaching the `goal` page within `moves` transitions, per channel and starting page."""
    views = extract_session_views(
        read_messages(spark, input_dir, LOG_TOPIC), "ch", "page_id"
    ).dropna(subset=["ch", "page_id"])
    views_with_next = with_next(
        materialize(views), [*SESSION_KEY, "ch"], EVENT_ORDER, ["page_id"]
    )
    transitions = views_with_next.selectExpr(
        "ch AS chain", "page_id AS state", "next.page_id AS target", "1L AS weight"
    )
    probabilities = compute_hitting_probabilities(
        sum_by(transitions, ["chain", "state", "target"]), goal, moves
    )
    return probabilities.toDF("ch", "page_id", "view_ct", "chance")
