"""Predict ratings from comment text."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, VarianceThresholdSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.functions.clock import midnight_epoch
from tidemart.functions.text import ascii_lower
from tidemart.operators.keyed import union_by_name
from tidemart.operators.keywords import HAN_PATTERN
from tidemart.plans.models.evaluation import DEFAULT_CUTOFF, publish_model
from tidemart.session import materialize
from tidemart.sources.changes import RATINGS, get_inserted_rows
from tidemart.sources.topics import CHANGE_TOPIC, read_messages

# Number of buckets for feature hashing.
NUM_HASH_FEATURES = 2**18

# A term is one Han character, one pictograph, or a run of other letters and digits.
_TERM_PATTERN = rf"{HAN_PATTERN}|\p{{So}}|[\p{{L}}\p{{N}}&&[^\p{{IsHan}}]]++"


def _with_terms(comments: DataFrame) -> DataFrame:
    text = ascii_lower(F.coalesce("comment_txt", F.lit("")))
    return comments.withColumn(
        "terms", F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0)
    )


def train_rating_model(rated_comments: DataFrame) -> PipelineModel:
    """Train a naive Bayes text classifier on comments whose `appraise` is one of the three ratings."""
    label = F.array_position(F.lit(list(RATINGS)), F.col("appraise")) - 1
    # Add one blank comment per rating as a prior, so the model always has all three classes.
    prior = rated_comments.sparkSession.range(len(RATINGS), numPartitions=1)
    prior = prior.selectExpr("id AS label", "array(space(int(id))) AS terms")
    stages = [
        HashingTF(numFeatures=NUM_HASH_FEATURES, inputCol="terms", outputCol="counts"),
        # Drop features absent from the training data, which would bias predictions to the class with the fewest terms.
        VarianceThresholdSelector(featuresCol="counts", outputCol="features"),
        NaiveBayes(),
    ]
    return Pipeline(stages=stages).fit(
        union_by_name(_with_terms(rated_comments).withColumn("label", label), prior)
    )


def predict_ratings(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """Add a `predicted` column with the rating code inferred from the full `comment_txt`."""
    rating_code = F.lit(list(RATINGS))[F.col("prediction").cast("int")]
    return model.transform(_with_terms(comments)).select(
        *comments.columns, rating_code.alias("predicted")
    )


def comment_rating_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on comments rated before the cutoff and predict ratings for all other comments.

    The model is saved with its accuracy on the comments that were rated after the cutoff.
    """
    comments = get_inserted_rows(
        read_messages(spark, input_dir, CHANGE_TOPIC),
        "comment_info",
        "appraise",
        "comment_txt",
    )
    comments = materialize(comments)
    is_rated = F.col("appraise").isin(*RATINGS).eqNullSafe(True)
    is_training = is_rated & (F.col("ts") < midnight_epoch(cutoff))

    model = train_rating_model(comments.filter(is_training))
    predictions = predict_ratings(model, comments.filter(~is_training))
    predictions = materialize(predictions.select("id", "appraise", "predicted"))
    held_out = predictions.filter(is_rated)
    report = held_out.selectExpr(
        "count(*) AS comments", "avg(int(predicted = appraise)) AS accuracy"
    ).first()
    publish_model(spark, output_dir, "comment_rating_model", report.asDict(), model)
    return predictions
