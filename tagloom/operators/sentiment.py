"""Classify posts by sentiment and aggregate the resulting labels.

A classifier is any function that takes a DataFrame with a ``text`` column and adds a ``label`` column.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, Protocol, Self

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    lower,
    pandas_udf,
    when,
)

from tagloom.functions import emoticons, hashtags, text
from tagloom.functions.emoticons import LABELS, NEGATIVE, NEUTRAL, POSITIVE
from tagloom.operators.corpus import exclude_stop_words, count_terms, tokenized
from tagloom.operators.lookups import lookup_tokens
from tagloom.operators.ranking import top_counts
from tagloom.operators.sizing import estimate_size_bytes

Classifier = Callable[[DataFrame], DataFrame]

#: Maximum predictor size. Every Python worker holds a copy, so use ``linear_classifier`` for larger weight tables.
MAX_PREDICTOR_BYTES = 512 << 20


class Predictor(Protocol):
    def predict(self, texts: pd.Series) -> Any:
        """Return one label per text."""


@dataclass(frozen=True)
class WeightPredictor:
    """Serializable equivalent of ``linear_classifier``, for weights that fit in memory."""

    terms: pd.Index
    #: One row per term: the neutral, positive and negative weight per occurrence. The column order breaks ties.
    weights: np.ndarray

    @classmethod
    def of(cls, weights: DataFrame) -> Self:
        """Build a predictor from a weight table. Raises ``ValueError`` if the table is too large."""
        _check_predictor_size(estimate_size_bytes(weights))
        terms, *weight_columns = (
            weights.select("term", "net_weight", "pos_weight", "neg_weight")
            .toArrow()
            .columns
        )
        return cls(pd.Index(terms.to_pylist()), np.column_stack(weight_columns))

    def predict(self, texts: pd.Series) -> np.ndarray:
        tokens = texts.reset_index(drop=True).str.lower().str.split().explode()
        term_indices = self.terms.get_indexer(tokens)
        scores = np.zeros((len(texts), 3), np.int64)
        np.add.at(
            scores,
            tokens.index.to_numpy()[term_indices >= 0],
            self.weights[term_indices[term_indices >= 0]],
        )
        return np.array([NEUTRAL, POSITIVE, NEGATIVE], object)[scores.argmax(axis=1)]


def emoticon_classifier(posts: DataFrame) -> DataFrame:
    """Label each post by its polarity: the smiley score minus the frowney score."""
    polarity = emoticons.marker_score(
        "text", emoticons.SMILEY
    ) - emoticons.marker_score("text", emoticons.FROWNEY)
    return posts.withColumn("label", polarity).withColumn(
        "label", emoticons.polarity_label("label")
    )


def linear_classifier(weights: DataFrame) -> Classifier:
    """Build a classifier from a table of per-label weights keyed by lowercase ``term``.

    The classifier also adds ``pos_score``, ``neg_score`` and ``net_score``. Ties resolve to neutral, then positive.
    """

    def score(label: str) -> Column:
        token_weights = col("_weights")[f"{label}_weight"]
        return aggregate(
            token_weights,
            lit(0).cast("long"),
            lambda acc, weight: coalesce(acc + weight, acc),
        )

    def apply(posts: DataFrame) -> DataFrame:
        with_weights = lookup_tokens(
            posts, text.tokens(lower("text")), weights, "_weights"
        )
        scored = with_weights.withColumns(
            {f"{label}_score": score(label) for label in LABELS}
        ).drop("_weights")
        pos, neg, net = (col(f"{label}_score") for label in LABELS)
        label = (
            when(net >= greatest(pos, neg), NEUTRAL)
            .when(pos >= neg, POSITIVE)
            .otherwise(NEGATIVE)
        )
        return scored.withColumn("label", label)

    return apply


def predictor_classifier(predictor: Predictor) -> Classifier:
    """Build a classifier from a picklable object whose ``predict`` method is called on batches of texts.

    The predictor is broadcast and unpickled once per task. Raises ``ValueError`` if it is too large.
    """
    pickled = cloudpickle.dumps(predictor)
    _check_predictor_size(len(pickled))

    def apply(posts: DataFrame) -> DataFrame:
        broadcast_predictor = posts.sparkSession.sparkContext.broadcast(pickled)

        @pandas_udf("string")
        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            local_predictor = cloudpickle.loads(broadcast_predictor.value)
            return (
                pd.Series(list(local_predictor.predict(texts)), dtype=object)
                for texts in batches
            )

        return posts.withColumn("label", predict(text.null_to_empty("text")))

    return apply


def _check_predictor_size(size: int) -> None:
    if size > MAX_PREDICTOR_BYTES:
        raise ValueError(
            f"A predictor object may take {MAX_PREDICTOR_BYTES} bytes, but this one takes {size}"
        )


def classify(posts: DataFrame, classifier: Classifier | None = None) -> DataFrame:
    """Add a ``label`` column, using ``emoticon_classifier`` by default."""
    return (classifier or emoticon_classifier)(posts)


def with_label_token(labelled: DataFrame) -> DataFrame:
    """Append the label to the text as a separate token, so that a word vector model learns an embedding for it."""
    return labelled.withColumn(
        "text",
        concat(text.null_to_empty("text"), lit(" " + emoticons.LABEL_MARKER), "label"),
    )


def aggregate_sentiment(
    labelled: DataFrame, by: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Return each group's ``extra`` aggregates, label counts, ``total`` and ``overall`` sentiment."""
    counts = labelled.groupBy(*by).agg(
        *extra, *emoticons.label_counts(), count("*").alias("total")
    )
    return counts.withColumn("overall", emoticons.overall_sentiment())


def summary(labelled: DataFrame) -> DataFrame:
    """Return one row with the total emoticon scores and the ``aggregate_sentiment`` columns for all posts."""
    markers = {"smiley_total": emoticons.SMILEY, "frowney_total": emoticons.FROWNEY}
    totals = [
        coalesce(F.sum(emoticons.marker_score("text", marker)), lit(0)).alias(name)
        for name, marker in markers.items()
    ]
    return aggregate_sentiment(labelled, extra=totals)


def top_terms(
    labelled: DataFrame, stop_words: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the most frequent terms per label, excluding stop words."""
    counts = exclude_stop_words(
        count_terms(tokenized(labelled), by=["label"]), stop_words
    )
    return top_counts(counts, ["label"], "term", limit)


def sentiment_by_hashtag(labelled: DataFrame) -> DataFrame:
    """Return each hashtag's post count, label counts and ``balance``, from -1 (all negative) to 1 (all positive)."""
    tags = array_distinct(text.tokens_containing("text", hashtags.HASHTAG_PREFIX))
    counts = (
        labelled.where(hashtags.contains_hashtag("text"))
        .select(explode(tags).alias("tag"), "label")
        .groupBy("tag")
        .agg(count("*").alias("post_count"), *emoticons.label_counts())
    )
    return counts.withColumn(
        "balance", (col(POSITIVE) - col(NEGATIVE)) / col("post_count")
    )
