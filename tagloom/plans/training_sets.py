"""Build training sets and train a sentiment classifier from emoticon-labelled posts."""

from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagloom.operators import corpus, evaluation, filters, sentiment, sentiment_model
from tagloom.operators.posts import denoised, with_emoticon_sentiment
from tagloom.operators.sentiment import Classifier
from tagloom.sources import corpora
from tagloom.sources.folders import Folder
from tagloom.sources.versioned import publish, resolve_published_path

_PREDICTOR_FILE = "predictor.pickle"


def label_posts(
    posts: DataFrame, keep_neutral: bool = True, keep_retweets: bool = False
) -> DataFrame:
    """Denoise posts and label them by emoticon sentiment. A null retweet flag is treated as a retweet."""
    filtered = posts if keep_retweets else filters.exclude_retweets(posts)
    if keep_neutral:
        return with_emoticon_sentiment(denoised(filtered))
    # Both emoticons start with a colon, so posts without one can be filtered out before denoising.
    return filters.exclude_neutral(
        with_emoticon_sentiment(denoised(filtered.where(col("text").contains(":"))))
    )


def export_csv(
    labelled: DataFrame, path: str, shuffle_seed: int | None = corpus.SEED
) -> str:
    """Write headerless ``text,label`` CSV, shuffled unless the seed is ``None``, and return the output directory."""
    examples = sentiment_model.build_training_set(
        labelled, sentiment_model.LABEL_LEAK_MARKERS_AND_COMMA
    )
    return corpora.write_training_csv(corpus.shuffle_rows(examples, shuffle_seed), path)


def export_json(labelled: DataFrame, path: str, shuffle_seed: int | None = None) -> str:
    """Write ``text`` and ``label`` as JSON Lines, shuffled if a seed is given, and return the output directory."""
    examples = sentiment_model.build_training_set(labelled)
    return corpora.write_training_json(
        corpus.shuffle_rows(examples, shuffle_seed), path
    )


def train_classifier(labelled: DataFrame, path: str) -> DataFrame:
    """Fit and save a classifier, then reload it and return ``id, label, predicted`` for the held-out posts."""
    spark = labelled.sparkSession
    train_df, test_df = filters.split_by_id(labelled.select("id", "text", "sent_lab"))
    publish(
        spark,
        path,
        sentiment_model.fit(train_df.withColumnRenamed("sent_lab", "label")).save,
    )
    return load_classifier(spark, path)(test_df).selectExpr(
        "id", "sent_lab AS label", "label AS predicted"
    )


def save_predictor(
    spark: SparkSession, predictor: sentiment.Predictor, path: str
) -> None:
    """Pickle any object with a ``predict`` method for use with ``load_classifier``."""
    publish(
        spark,
        path,
        lambda folder: Folder(spark, folder).write(
            _PREDICTOR_FILE, [cloudpickle.dumps(predictor)]
        ),
    )


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load the classifier saved at ``path`` by ``train_classifier`` or ``save_predictor``.

    Unpickling a predictor can execute arbitrary code, so only load from trusted locations.
    """
    folder = Folder(spark, resolve_published_path(spark, path))
    if folder.exists(_PREDICTOR_FILE):
        return sentiment.predictor_classifier(
            cloudpickle.loads(folder.read(_PREDICTOR_FILE))
        )
    return sentiment_model.as_classifier(PipelineModel.load(folder.uri))


def evaluate(examples: DataFrame, classifier: Classifier) -> DataFrame:
    """Compute a classifier's confusion matrix (see ``evaluation.confusion``) on ``text, label`` examples."""
    predictions = classifier(examples.withColumnRenamed("label", "truth"))
    return evaluation.confusion(
        predictions.selectExpr("truth AS label", "label AS predicted")
    )
