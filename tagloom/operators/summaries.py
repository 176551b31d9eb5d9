"""Extractive summaries of topics: TextRank with BM25 edge weights (Barrios et al. 2016).

The input comes from ``search.build_topics``: one row per topic with a bounded array of sentences. Spark builds,
truncates and distributes the topics; PageRank is then solved exactly on each topic's small sentence graph.
"""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    floor,
    inline_outer,
    lit,
    pandas_udf,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tagloom.functions import text
from tagloom.functions.columns import evaluate_once
from tagloom.operators.search import SENTENCE_SEPARATOR

DAMPING = 0.85
BM25_K1 = 1.2
BM25_B = 0.75


def centrality(sentences: Sequence[str]) -> np.ndarray:
    """Return the PageRank of each sentence, given as space-separated tokens. The scores sum to 1."""
    num_sentences = len(sentences)
    vocabulary = {}
    token_coords = [
        (row, vocabulary.setdefault(token, len(vocabulary)))
        for row, sentence in enumerate(sentences)
        for token in sentence.split(" ")
    ]
    counts = np.zeros((num_sentences, len(vocabulary)))
    np.add.at(counts, tuple(zip(*token_coords)), 1)

    doc_freq = (counts > 0).sum(axis=0)
    lengths = counts.sum(axis=1, keepdims=True)
    idf = np.log1p((num_sentences - doc_freq + 0.5) / (doc_freq + 0.5))
    saturated_tf = (
        counts
        * (BM25_K1 + 1)
        / (counts + BM25_K1 * (1 - BM25_B + BM25_B * lengths / lengths.mean()))
    )
    weights = counts @ (idf * saturated_tf).T
    np.fill_diagonal(weights, 0)

    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.divide(
        weights,
        out_weights,
        out=np.full_like(weights, 1 / num_sentences),
        where=out_weights > 0,
    )
    scores = np.linalg.solve(
        np.eye(num_sentences) - DAMPING * transition_matrix.T, np.ones(num_sentences)
    )
    return scores / scores.sum()


def _compute_centralities(topics: pd.Series) -> pd.Series:
    return topics.map(centrality)


def _with_scores(topics: DataFrame) -> DataFrame:
    scores = pandas_udf(_compute_centralities, "array<double>")(col("sentences.text"))

    def attach_score(sentence: Column, index: Column) -> Column:
        post_fields = (sentence[field].alias(field) for field in ("id", "text"))
        return struct(
            (index + 1).alias("sentence_no"),
            *post_fields,
            col("_scores")[index].alias("score")
        )

    return topics.withColumn("_scores", evaluate_once(scores)).select(
        "term", transform("sentences", attach_score).alias("scored")
    )


def rank_sentences(topics: DataFrame) -> DataFrame:
    """Return one ``term, sentence_no, id, text, score`` row per sentence."""
    return _with_scores(topics).select("term", inline_outer("scored"))


def summarize(
    topics: DataFrame, word_count: int | None = 100, ratio: float = 0.5
) -> DataFrame:
    """Return each topic's most central sentences in their original order, their counts, and the ``topic_sentences`` total.

    Sentences are selected greedily by descending score, skipping any that would exceed ``word_count`` tokens.
    With ``word_count=None``, the top ``ratio`` of sentences is selected. At least one is always selected.
    """

    def with_sort_key(sentence: Column) -> Column:
        # Round so that scores differing only by floating-point error tie.
        return struct(
            (-F.round(sentence["score"], 6)).alias("worse"),
            struct(
                sentence["sentence_no"].alias("number"), sentence["text"].alias("text")
            ).alias("sentence"),
        )

    def append_if_within_limit(acc: Column, sentence: Column) -> Column:
        total_words = acc["words"] + size(text.tokens(sentence["text"]))
        next_acc = struct(
            total_words.alias("words"),
            array_append(acc["taken"], sentence).alias("taken"),
        )
        return when(total_words <= word_count, next_acc).otherwise(acc)

    if word_count is None:
        selected = F.slice(
            "best_first", 1, floor(size("best_first") * Decimal(str(ratio))).cast("int")
        )
    else:
        acc_schema = (
            "struct<words: int, taken: array<struct<number: int, text: string>>>"
        )
        selected = aggregate(
            "best_first",
            struct(lit(0), array()).cast(acc_schema),
            append_if_within_limit,
        )["taken"]

    selected_or_top = when(size("choice") > 0, col("choice")).otherwise(
        F.slice("best_first", 1, 1)
    )
    return (
        _with_scores(topics)
        .withColumn(
            "best_first", sort_array(transform("scored", with_sort_key))["sentence"]
        )
        .withColumn("choice", selected)
        .withColumn("texts", sort_array(selected_or_top)["text"])
        .select(
            "term",
            array_join("texts", SENTENCE_SEPARATOR).alias("summary"),
            size("texts").alias("sentence_count"),
            size(text.tokens(text.join_tokens("texts"))).alias("word_count"),
            size("scored").alias("topic_sentences"),
        )
    )
