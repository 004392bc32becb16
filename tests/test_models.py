"""Tests that evaluate models on post-cutoff data, which must never leak into training."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel

from tests.compare import assert_rows_equal, collect_rows, select
from tests.inputs import DAY
from tidemart.functions.clock import WEEK, midnight_epoch
from tidemart.plans.models.demand import sku_demand_forecast
from tidemart.plans.models.evaluation import DEFAULT_CUTOFF, model_path, read_report
from tidemart.plans.models.propensity import ACTIVITY_FEATURES, purchase_propensity
from tidemart.plans.models.ratings import comment_rating_model, predict_ratings
from tidemart.plans.models.recommendations import sku_recommendations
from tidemart.plans.models.segments import customer_segments
from tidemart.sinks.table import read_table
from tidemart.sources.changes import RATINGS

CUTOFF = midnight_epoch(DEFAULT_CUTOFF)


@pytest.fixture
def large(data_dir):
    return str(data_dir / "sf0.1")


def test_propensity_ranks_next_weeks_buyers_higher(spark, large, output):
    users_df = purchase_propensity(spark, large, output)
    buyers_query = f"SELECT data['user_id'] FROM inserts WHERE tbl = 'order_info' AND ts - {CUTOFF} BETWEEN 0 AND {WEEK - 1}"
    known_users_clause = f"FROM page_views WHERE uid IS NOT NULL AND ts < {CUTOFF}000"
    assert_rows_equal(
        users_df.drop("score"),
        select(
            f"SELECT DISTINCT uid, (uid IN ({buyers_query})) IS TRUE {known_users_clause}",
            large,
        ),
    )

    _, scores, labels = map(np.array, zip(*collect_rows(users_df)))
    auc = (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2
    assert auc > 0.7 and 0 <= scores.min() and scores.max() <= 1
    assert read_report(spark, output, "purchase_propensity")[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.005)
    assert LogisticRegressionModel.load(
        model_path(spark, output, "purchase_propensity")
    ).numFeatures == len(ACTIVITY_FEATURES)


@pytest.mark.parametrize("dataset", ["large", "messy"])
def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, datasets, large, output, dataset
):
    input_dir = datasets.get(dataset, large)
    query = f"""SELECT uid, item, min(ts) < {CUTOFF}000 FROM page_views
        WHERE page_id = 'good_detail' AND uid IS NOT NULL AND item IS NOT NULL GROUP BY ALL"""
    train_skus = defaultdict(set)
    test_skus = defaultdict(set)
    recommendations = defaultdict(list)
    for user, sku, is_before_cutoff in select(query, input_dir):
        (train_skus if is_before_cutoff else test_skus)[user].add(sku)
    for user, *recommendation in sorted(
        collect_rows(sku_recommendations(spark, input_dir, output))
    ):
        recommendations[user].append(recommendation)
    viewer_counts = Counter(sku for skus in train_skus.values() for sku in skus)
    popular_skus = sorted(viewer_counts, key=lambda sku: (-viewer_counts[sku], sku))

    assert recommendations.keys() <= train_skus.keys()
    hits = baseline_hits = 0
    for user, skus in train_skus.items():
        unseen_skus = [sku for sku in popular_skus if sku not in skus]
        ranks, recommended_skus, scores = (
            [row[index] for row in recommendations[user]] for index in range(3)
        )
        assert ranks == list(range(1, len(unseen_skus[:10]) + 1)) and scores == sorted(
            scores, reverse=True
        )
        assert len(set(recommended_skus).intersection(unseen_skus)) == len(
            recommended_skus
        )
        hits += bool(test_skus[user].intersection(recommended_skus))
        baseline_hits += bool(test_skus[user].intersection(unseen_skus[:10]))
    report = read_report(spark, output, "sku_recommendations")
    assert report["hit_rate"] * report["test_users"] == pytest.approx(hits)
    assert report["baseline_hit_rate"] * report["test_users"] == pytest.approx(
        baseline_hits
    )
    assert hits >= (2 if dataset == "large" else 1) * baseline_hits


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_five_segments_explain_most_of_the_variance(spark, data_dir, output, size):
    input_dir = str(data_dir / size)
    buyers_df = customer_segments(spark, input_dir, output)
    query = """SELECT user_id, ((SELECT max(ts) FROM placed_orders) - max(ts)) // 86400, count(*),
        sum(greatest(money['total_amount'], 0)) FROM placed_orders WHERE user_id IS NOT NULL GROUP BY user_id"""
    assert_rows_equal(buyers_df.drop("segment"), select(query, input_dir))

    buyer_matrix = np.array(collect_rows(buyers_df.drop("user_id")), dtype=float)
    features = np.column_stack([buyer_matrix[:, 0], np.log1p(buyer_matrix[:, 1:3])])
    features = (features - features.mean(0)) / features.std(0)
    clusters = [features[buyer_matrix[:, 3] == segment] for segment in range(5)]
    assert (
        sum(cluster.var(0).sum() * len(cluster) for cluster in clusters)
        <= 0.35 * (features**2).sum()
    )
    centroids = (
        read_table(spark, f"{output}/segment_centres").orderBy("segment").collect()
    )
    assert np.allclose(
        [centroid.scaled_centre for centroid in centroids],
        [cluster.mean(0) for cluster in clusters],
    )


def test_identical_buyers_share_a_segment(spark, inputs):
    for user in range(3):
        inputs.change(
            "order_info", "insert", 0, id=user, user_id=user, total_amount="n/a"
        )
    assert_rows_equal(
        customer_segments(spark, inputs.deliver()),
        [(str(user), 0, 1, 0, 0) for user in range(3)],
    )


def test_rating_model_is_accurate_on_held_out_comments(spark, large, output):
    labeled_rows = [
        row
        for row in comment_rating_model(spark, large, output).collect()
        if row.appraise in RATINGS
    ]
    accuracy = np.mean([row.predicted == row.appraise for row in labeled_rows])
    assert accuracy > 0.85
    report = read_report(spark, output, "comment_rating_model")
    assert report == {
        "comments": len(labeled_rows),
        "accuracy": pytest.approx(accuracy),
    }


def test_saved_rating_model_uses_full_text_and_is_case_insensitive(
    spark, inputs, output
):
    # Synthetic comments.
    for comment_id, (text, rating) in enumerate(
        [("great", "1201"), ("great", "1201"), ("awful", "1203")]
    ):
        inputs.change(
            "comment_info",
            "insert",
            0,
            id=comment_id,
            comment_txt=text,
            appraise=rating,
        )
    inputs.change("comment_info", "insert", 9 * DAY, id="blank", comment_txt=None)
    assert_rows_equal(
        comment_rating_model(spark, inputs.deliver(), output), [("blank", None, "1201")]
    )
    model = PipelineModel.load(model_path(spark, output, "comment_rating_model"))
    comments_df = spark.createDataFrame(
        [("well " * 50_000 + "AWFUL",)], "comment_txt string"
    )
    assert predict_ratings(model, comments_df).first().predicted == "1203"


def test_forecast_beats_last_week_and_zero_baselines(spark, large, output):
    forecast_df = sku_demand_forecast(spark, large, output)
    query = f"""SELECT sku_id, sum(if(week = -1, units, 0)), sum(if(week = 0, units, 0))
        FROM (SELECT sku_id, floor((ts - {CUTOFF}) / {WEEK}) AS week, greatest(whole['sku_num'], 0) AS units
              FROM order_lines)
        WHERE sku_id IS NOT NULL GROUP BY sku_id HAVING min(week) < 0"""
    assert_rows_equal(forecast_df.drop("forecast_units"), select(query, large))

    last_week, actual, forecast = np.array(collect_rows(forecast_df.drop("sku_id"))).T
    error = np.abs(forecast - actual).sum()
    assert forecast.min() >= 0 and error < 0.85 * min(
        np.abs(last_week - actual).sum(), actual.sum()
    )
    assert read_report(spark, output, "sku_demand_forecast")["error"] == pytest.approx(
        error
    )


@pytest.mark.parametrize(
    "model, key, learned",
    [
        (purchase_propensity, "user_id", "score"),
        (sku_recommendations, "struct(user_id, sku_id)", "score"),
        (sku_demand_forecast, "sku_id", "forecast_units"),
    ],
)
def test_post_cutoff_records_do_not_leak_into_predictions(
    spark, datasets, tmp_path, model, key, learned
):
    sample_dir = datasets["sample"]
    for topic, pre_cutoff_clause in (
        ("topic_log", f"logs WHERE ts < {CUTOFF}000"),
        ("topic_db", f"changes WHERE ts < {CUTOFF}"),
    ):
        pre_cutoff_seqs = pa.array(
            [
                seq
                for (seq,) in select(f"SELECT seq FROM {pre_cutoff_clause}", sample_dir)
            ]
        )
        messages = pq.read_table(f"{sample_dir}/{topic}.parquet").filter(
            pc.field("seq").isin(pre_cutoff_seqs)
        )
        pq.write_table(messages, tmp_path / f"{topic}.parquet")
    with_future_data, without_future_data = (
        dict(model(spark, input_dir).selectExpr(key, learned).collect())
        for input_dir in (sample_dir, str(tmp_path))
    )
    assert with_future_data == pytest.approx(without_future_data, abs=1e-6)
