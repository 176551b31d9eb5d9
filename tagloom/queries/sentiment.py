"""Sentiment analysis queries based on emoticon labels or classifier predictions."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.functions import emoticons
from tagloom.operators import filters, posts, regions, sentiment
from tagloom.plans import analysis, training_sets
from tagloom.sources import captures, corpora
from tagloom.sources.tables import read_table, unpack_table
from tagloom.sources.workspace import make_unique_path


def load_supplied_classifier(
    spark: SparkSession, data_dir: str
) -> sentiment.Classifier:
    """Build a linear classifier from the ``sentiment_weights`` table."""
    return sentiment.linear_classifier(read_table(spark, data_dir, "sentiment_weights"))


def _classify_raw_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    denoised_df = posts.denoised(
        read_table(spark, data_dir, "posts").select("id", "text")
    )
    return sentiment.classify(denoised_df, load_supplied_classifier(spark, data_dir))


def classify_stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored posts with the supplied classifier's scores and label."""
    stored_df = read_table(spark, data_dir, "stored_posts").select("id", "text")
    return sentiment.classify(stored_df, load_supplied_classifier(spark, data_dir))


def analyze_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words per emoticon label (positive, negative, neutral), excluding retweets."""
    stop_words_df = read_table(spark, data_dir, "stop_words")
    return analysis.frequent_words_by_sentiment(
        read_table(spark, data_dir, "posts"), stop_words_df
    )


def classify_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplied classifier's scores and label for every post."""
    return _classify_raw_posts(spark, data_dir).drop("text")


def append_sentiment_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the predicted sentiment to each stored post's text as an extra token."""
    return sentiment.with_label_token(classify_stored_posts(spark, data_dir)).select(
        "id", "text"
    )


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emoticon totals, predicted label counts and the overall sentiment across all posts."""
    return sentiment.summary(_classify_raw_posts(spark, data_dir))


def top_words_by_predicted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent terms in the stored posts for each predicted label."""
    return sentiment.top_terms(
        classify_stored_posts(spark, data_dir),
        read_table(spark, data_dir, "stop_words"),
    )


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the predicted sentiment of the stored posts by hashtag."""
    return sentiment.sentiment_by_hashtag(classify_stored_posts(spark, data_dir))


def batch_sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sentiment time series from the raw capture files, with one row per timestamped file."""
    posts_df = captures.read_posts(
        spark, unpack_table(spark, data_dir, "capture_lines"), ["text"]
    )
    labelled_df = sentiment.classify(
        posts.denoised(posts_df), load_supplied_classifier(spark, data_dir)
    )
    timeline_df = captures.with_batch(
        sentiment.aggregate_sentiment(labelled_df, ["file_name"])
    ).dropna(subset="batch_time")
    return timeline_df.select(
        "file_name", "batch_time", *emoticons.LABELS, "total", "overall"
    )


def state_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts with each emoticon label by state and day, excluding retweets."""
    dated_df = posts.with_creation_day(
        filters.exclude_retweets(read_table(spark, data_dir, "posts"))
    )
    geocoded_df = regions.with_state(
        dated_df, read_table(spark, data_dir, "state_centroids")
    )
    return (
        sentiment.classify(posts.denoised(geocoded_df))
        .groupBy("state", "day")
        .agg(*emoticons.label_counts())
    )


def export_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export positive and negative posts, excluding retweets, as a shuffled CSV training set and read it back."""
    path = make_unique_path(spark, "training-csv")
    labelled_df = training_sets.label_posts(
        read_table(spark, data_dir, "posts"), keep_neutral=False
    )
    training_sets.export_csv(labelled_df, path)
    return corpora.read_training_csv(spark, path)


def export_training_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export posts with their three-class labels, excluding retweets, as JSON Lines and read them back."""
    path = make_unique_path(spark, "training-json")
    training_sets.export_json(
        training_sets.label_posts(read_table(spark, data_dir, "posts")), path
    )
    return corpora.read_training_json(spark, path)


def evaluate_supplied_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the supplied classifier's confusion matrix on an export of all posts with their emoticon labels.

    The classifier is saved as a predictor object and reloaded before evaluation.
    """
    examples_path = make_unique_path(spark, "training-json")
    predictor_path = make_unique_path(spark, "predictor")
    labelled_df = training_sets.label_posts(
        read_table(spark, data_dir, "posts"), keep_retweets=True
    )
    training_sets.export_json(labelled_df, examples_path)
    weights_df = read_table(spark, data_dir, "sentiment_weights")
    training_sets.save_predictor(
        spark, sentiment.WeightPredictor.of(weights_df), predictor_path
    )
    classifier = training_sets.load_classifier(spark, predictor_path)
    return training_sets.evaluate(
        corpora.read_training_json(spark, examples_path), classifier
    )


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on emoticon labels and return its predictions for the 20% holdout set."""
    labelled_df = training_sets.label_posts(
        read_table(spark, data_dir, "posts"), keep_neutral=False
    )
    return training_sets.train_classifier(
        labelled_df, make_unique_path(spark, "classifier")
    )
