"""Predict each user's probability of ordering in the next week."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.clock import DAY, WEEK, day_start, midnight_epoch, shop_day
from tidemart.operators.keyed import union_by_name, sum_by
from tidemart.plans.models.evaluation import DEFAULT_CUTOFF, publish_model
from tidemart.session import materialize
from tidemart.sources.changes import parse_shop_changes
from tidemart.sources.logs import extract_page_views
from tidemart.sources.topics import CHANGE_TOPIC, LOG_TOPIC, read_messages

# Half-life of the exponential decay applied to user activity.
HALF_LIFE_DAYS = 7

_PAGE_SIGNALS = {
    "views": "1L",
    "product_views": "bigint(page_id = 'good_detail')",
    "cart_views": "bigint(page_id = 'cart')",
    "checkout_views": "bigint(page_id IN ('order', 'payment'))",
}
ACTIVITY_FEATURES = (*_PAGE_SIGNALS, "orders", "active_days")


def aggregate_daily_activity(logs: DataFrame, changes: DataFrame) -> DataFrame:
    """Aggregate `ACTIVITY_FEATURES` per user and day."""
    feature_exprs = [
        f"{expression} AS {name}" for name, expression in _PAGE_SIGNALS.items()
    ]
    views = extract_page_views(logs, "uid", "page_id").selectExpr(
        "uid AS user_id", "dt", *feature_exprs
    )
    orders = parse_shop_changes(changes, ["order_info"], ["user_id"]).filter(
        "type = 'insert'"
    )
    orders = orders.select(
        "user_id", shop_day("ts").alias("dt"), F.expr("1L AS orders")
    )
    daily_activity = sum_by(
        union_by_name(views, orders).dropna(subset=["user_id", "dt"]), ["user_id", "dt"]
    )
    return daily_activity.withColumn("active_days", F.lit(1))


def build_labelled_examples(activity: DataFrame, cutoffs: list[int]) -> DataFrame:
    """Build one example per midnight in `cutoffs` and user with an earlier page view.

    `features` uses activity before the cutoff, and the `ordered` label uses the following week.
    """
    activity_by_cutoff = activity.withColumn("moment", F.explode(F.lit(cutoffs)))
    age = F.col("moment") - day_start("dt")
    weight = F.when(age > 0, F.pow(0.5, age / (HALF_LIFE_DAYS * DAY))).otherwise(0)
    examples = activity_by_cutoff.groupBy("user_id", "moment").agg(
        F.array(
            *[F.log1p(F.sum(weight * F.col(feature))) for feature in ACTIVITY_FEATURES]
        ).alias("features"),
        F.bool_or((age <= 0) & (age > -WEEK) & (F.col("orders") > 0)).alias("ordered"),
        F.bool_or((age > 0) & (F.col("views") > 0)).alias("seen"),
    )
    return examples.filter("seen").drop("seen")


def _area_under_roc(scored: DataFrame) -> float | None:
    if scored.select("ordered").distinct().count() < 2:
        return None
    labelled = scored.selectExpr("score", "double(ordered) AS label")
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)


def purchase_propensity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return a score for each user seen before the cutoff, and whether they ordered in the following week.

    A logistic regression is trained on a snapshot from one week earlier, so its label window ends by
    the cutoff. The model is saved with its ROC AUC for the week after the cutoff.
    """
    cutoff_ts = midnight_epoch(cutoff)
    activity = aggregate_daily_activity(
        *[read_messages(spark, input_dir, topic) for topic in (LOG_TOPIC, CHANGE_TOPIC)]
    )
    examples = materialize(
        build_labelled_examples(activity, [cutoff_ts - WEEK, cutoff_ts])
    )
    # Add one all-zero example per class as a prior, so the model can be fitted even when there are no orders yet.
    zero_features = f"array_repeat(0D, {len(ACTIVITY_FEATURES)}) AS features"
    prior = spark.range(2, numPartitions=1).selectExpr(
        zero_features, "id = 1 AS ordered"
    )
    training = union_by_name(examples.filter(F.col("moment") < cutoff_ts), prior)
    training = training.select(
        array_to_vector("features").alias("features"),
        F.expr("double(ordered) AS label"),
    )
    model = LogisticRegression(regParam=0.1, maxIter=25, tol=1e-4).fit(training)

    weights = model.coefficients.toArray().tolist()
    margin = (
        sum(F.col("features")[index] * weight for index, weight in enumerate(weights))
        + model.intercept
    )
    scored = examples.filter(F.col("moment") == cutoff_ts).select(
        "user_id", (1 / (1 + F.exp(-margin))).alias("score"), "ordered"
    )
    report = {
        "area_under_roc": _area_under_roc(scored),
        "weights": dict(zip(ACTIVITY_FEATURES, weights)),
    }
    publish_model(spark, output_dir, "purchase_propensity", report, model)
    return scored
