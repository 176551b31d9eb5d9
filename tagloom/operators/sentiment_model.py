"""Train a binary sentiment classifier on posts labelled by their emoticons."""

import re
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, when

from tagloom.functions import text
from tagloom.functions.emoticons import (
    FROWNEY,
    NEGATIVE,
    POSITIVE,
    SMILEY,
    label_counts,
)
from tagloom.operators.sentiment import Classifier
from tagloom.operators.sizing import get_parallelism
from tagloom.sources.workspace import checkpoint

#: Labels are derived from emoticons, so tokens that contain one must be dropped to prevent label leakage.
LABEL_LEAK_MARKERS = (SMILEY, FROWNEY)
#: CSV training sets and the classifier itself also drop tokens that contain a comma.
LABEL_LEAK_MARKERS_AND_COMMA = (*LABEL_LEAK_MARKERS, ",")


def build_training_set(
    posts: DataFrame, excluded_markers: Sequence[str] = LABEL_LEAK_MARKERS
) -> DataFrame:
    """Return the lowercased ``text``, without tokens that contain an excluded marker, and the emoticon ``label``."""
    filtered_text = text.drop_tokens_containing(lower("text"), excluded_markers)
    return posts.select(filtered_text.alias("text"), col("sent_lab").alias("label"))


def fit(examples: DataFrame, num_features: int = 1 << 16) -> PipelineModel:
    """Fit a naive Bayes model on ``text`` and ``label`` (``pos`` or ``neg``). It accepts raw or denoised text.

    Terms are hashed to a fixed number of features, so the model's size does not grow with the data.
    Class weights are balanced because smileys are far more common than frowneys.
    """
    examples = checkpoint(examples.select("text", "label"))
    # Add one empty post per label so that the model has both classes, even if the training data lacks one.
    examples = examples.union(
        examples.sparkSession.sql(f"VALUES ('', '{POSITIVE}'), ('', '{NEGATIVE}')")
    )
    positive_count, negative_count, _ = examples.agg(*label_counts()).first()
    is_positive = col("label") == POSITIVE
    weight = min(positive_count, negative_count) / when(
        is_positive, positive_count
    ).otherwise(negative_count)

    excluded_pattern = "|".join(map(re.escape, LABEL_LEAK_MARKERS_AND_COMMA))
    terms_sql = f"regexp_extract_all(lower({text.denoise_sql('text')}), r'(?<![^ ])(?![^ ]*?(?:{excluded_pattern}))[^ ]+', 0)"
    stages = [
        SQLTransformer(statement=f"SELECT *, {terms_sql} AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features),
        NaiveBayes(labelCol="is_positive", weightCol="weight"),
    ]
    weighted = examples.select(
        "text", is_positive.cast("double").alias("is_positive"), weight.alias("weight")
    )
    # Each partition emits one dense count vector per label, so coalesce to at most one partition per core.
    return Pipeline(stages=stages).fit(weighted.coalesce(get_parallelism(weighted)))


def as_classifier(model: PipelineModel) -> Classifier:
    """Wrap a model returned by ``fit`` as a ``Classifier``."""

    def apply(posts: DataFrame) -> DataFrame:
        label = when(col("prediction") == 1, POSITIVE).otherwise(NEGATIVE)
        return model.transform(posts).select(
            *posts.drop("label").columns, label.alias("label")
        )

    return apply
