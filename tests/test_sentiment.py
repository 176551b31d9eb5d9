"""Tests for pluggable sentiment classifiers and classifier training."""

from unittest import mock

import pytest

from tagloom.operators import sentiment, sentiment_model
from tagloom.plans import training_sets
from tagloom.queries import posts_sql
from tagloom.queries.sentiment import (
    evaluate_supplied_classifier,
    train_sentiment_classifier,
)
from tests.helpers import run_sql, collect_sorted_tuples


def labels(spark, classifier, *texts):
    classified_df = sentiment.classify(
        spark.createDataFrame(enumerate(texts), "id long, text string"), classifier
    )
    return [
        label for _, label in collect_sorted_tuples(classified_df.select("id", "label"))
    ]


def test_classify_falls_back_to_emoticons_without_classifier(spark):
    assert labels(spark, None, "great:) :( :(", ":) :(", "bad :(", None) == [
        "pos",
        "net",
        "neg",
        "net",
    ]


def test_predictor_classifier_accepts_any_object_with_predict(spark):
    class LengthPredictor:
        def predict(self, batch):
            return ["pos" if len(text) > 3 else "neg" for text in batch]

    assert labels(
        spark, sentiment.predictor_classifier(LengthPredictor()), "lovely", "no", None
    ) == ["pos", "neg", "neg"]


def test_evaluation_uses_saved_predictor_even_with_low_limits(
    spark, awkward_dir, partitioned
):
    class AlwaysNegativePredictor:
        def predict(self, batch):
            return ["neg"] * len(batch)

    original_save = training_sets.save_predictor
    with mock.patch.object(
        training_sets,
        "save_predictor",
        lambda session, _, path: original_save(
            session, AlwaysNegativePredictor(), path
        ),
    ):
        confusion_df = evaluate_supplied_classifier(spark, awkward_dir)
    assert {row.predicted for row in confusion_df.collect() if row.post_count} == {
        "neg"
    }


def test_oversized_predictor_is_rejected(spark, awkward_dir):
    with mock.patch.object(sentiment, "MAX_PREDICTOR_BYTES", 100):
        with pytest.raises(ValueError, match="may take 100 bytes"):
            evaluate_supplied_classifier(spark, awkward_dir)
        with pytest.raises(ValueError, match="may take 100 bytes"):
            sentiment.predictor_classifier(bytes(200))


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        (["net", "net", "neg"], (0, 1, 2, 3, "Negative :(")),
        (["pos", "neg", "other"], (1, 1, 0, 3, "Positive :)")),
    ],
)
def test_aggregate_sentiment_counts_missing_labels_as_zero_and_treats_ties_as_positive(
    spark, given, expected
):
    assert collect_sorted_tuples(
        sentiment.aggregate_sentiment(spark.createDataFrame(zip(given), "label string"))
    ) == [expected]


def test_saved_classifier_preprocesses_raw_text_and_ignores_emoticons(spark, tmp_path):
    examples = (
        [("sunny day :)", "pos")] * 30
        + [("rainy day :(", "neg")] * 3
        + [("a,b :)", "pos")] * 30
    )
    sentiment_model.fit(
        spark.createDataFrame(examples, "text string, label string")
    ).save(str(tmp_path / "model"))
    raw_texts = [
        "RT SUNNY @rainy http://rainy :( :( :(",
        "RAINY :) :) sunny:) a,b a,b a,b",
    ]
    assert labels(
        spark, training_sets.load_classifier(spark, str(tmp_path / "model")), *raw_texts
    ) == ["pos", "neg"]


def test_fit_supports_single_label(spark):
    model = sentiment_model.fit(
        spark.createDataFrame([("sunny", "pos")], "text string, label string")
    )
    assert labels(spark, sentiment_model.as_classifier(model), "sunny") == ["pos"]


def test_predictions_cover_exactly_the_held_out_posts(spark, awkward_dir):
    expected = run_sql(
        f"SELECT id, label FROM ({posts_sql.NON_NEUTRAL_ORIGINAL_POSTS}) WHERE id % 5 = 0",
        awkward_dir,
    )
    rows = collect_sorted_tuples(train_sentiment_classifier(spark, awkward_dir))
    assert [row[:2] for row in rows] == sorted(zip(*expected.to_pydict().values()))
    assert {row[2] for row in rows} <= {"pos", "neg"}


def test_classifier_meets_macro_recall_threshold_on_held_out_posts(
    spark, large_sample_dir
):
    predictions = train_sentiment_classifier(spark, large_sample_dir).toPandas()
    recalls = (
        (predictions["label"] == predictions["predicted"])
        .groupby(predictions["label"])
        .mean()
    )
    assert len(predictions) >= 1000
    assert recalls.mean() >= 0.65
