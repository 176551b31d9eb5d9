"""Check keyword ranking and topic summaries against brute-force reference implementations."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tagloom.operators import corpus, keywords, search, summaries
from tagloom.queries.corpus import rank_keywords
from tagloom.queries.search import (
    rank_topic_posts,
    summarize_topics,
    summarize_topics_by_ratio,
)
from tests.helpers import read_stored_tokens, read_table_rows, collect_sorted_tuples


def assert_fixed_point(ranked_df, edges):
    terms = sorted({term for edge in edges for term in edge})
    adjacency = np.array(
        [[(a, b) in edges or (b, a) in edges for b in terms] for a in terms],
        dtype=float,
    )
    degrees = adjacency.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(terms)) - 0.85 * adjacency / degrees, np.full(len(terms), 0.15)
    )
    rows = collect_sorted_tuples(ranked_df)
    assert [row[:2] for row in rows] == list(zip(terms, degrees))
    assert [row[2] for row in rows] == pytest.approx(scores, rel=1e-7)


def test_keyword_scores_converge_to_fixed_point(spark, data_dir):
    posts = [tokens for _, tokens in read_stored_tokens(data_dir)]
    counts = Counter(token for tokens in posts for token in tokens)
    candidates = {
        term
        for term, count in counts.items()
        if count >= 15 and re.fullmatch("[a-z]+", term)
    }
    candidates -= {row["word"] for row in read_table_rows(data_dir, "stop_words")}
    edges = {
        (a, b)
        for tokens in posts
        for a, b in pairwise(tokens)
        if a != b and {a, b} <= candidates
    }
    assert_fixed_point(rank_keywords(spark, data_dir), edges)


def test_text_rank_converges_on_star_and_chain_graphs(spark, either_path):
    star = {("hub", f"spoke{n}") for n in range(30)}
    chain = {(f"chain{n}", f"chain{n + 1}") for n in range(30)}
    edges = star | chain | {("a", "b")}
    edges_df = spark.createDataFrame(
        [*edges, *((b, a) for a, b in edges)], "term string, neighbour string"
    )
    assert_fixed_point(keywords.text_rank(edges_df), edges)


def reference_scores(sentences):
    num_sentences = len(sentences)
    term_freqs = [Counter(tokens) for tokens in sentences]
    if num_sentences == 1:
        return [1.0]
    doc_freqs = Counter(token for counts in term_freqs for token in counts)
    mean_length = sum(map(len, sentences)) / num_sentences

    def compute_bm25(i, j):
        length_norm = 1.2 * (0.25 + 0.75 * len(sentences[j]) / mean_length)
        shared_freqs = (
            (doc_freqs[token], term_freqs[j][token])
            for token in sentences[i]
            if token in term_freqs[j]
        )
        return sum(
            math.log(1 + (num_sentences - n + 0.5) / (n + 0.5))
            * 2.2
            * f
            / (f + length_norm)
            for n, f in shared_freqs
        )

    weights = np.array(
        [
            [compute_bm25(i, j) if i != j else 0 for j in range(num_sentences)]
            for i in range(num_sentences)
        ]
    )
    scores = np.full(num_sentences, 1 / num_sentences)
    for _ in range(200):
        scores = 0.15 / num_sentences + 0.85 * (scores / weights.sum(axis=1)) @ weights
    return scores.tolist()


def reference_topics(data_dir):
    posts = sorted(
        (post_id, " ".join(tokens), tokens)
        for post_id, tokens in read_stored_tokens(data_dir)
    )
    for term in sorted(
        {
            term
            for row in read_table_rows(data_dir, "requests")
            for term in row["terms"] or []
            if term
        }
    ):
        if topic_posts := [post for post in posts if term in post[2]][:30]:
            yield term, topic_posts, reference_scores(
                [tokens for *_, tokens in topic_posts]
            )


def test_topic_post_scores_match_reference_page_rank(spark, data_dir):
    expected = [
        (term, position, post_id, text, pytest.approx(score, abs=1e-10))
        for term, posts, scores in reference_topics(data_dir)
        for position, ((post_id, text, _), score) in enumerate(zip(posts, scores), 1)
    ]
    assert collect_sorted_tuples(rank_topic_posts(spark, data_dir)) == expected


def test_summaries_select_top_sentences_within_word_limit(spark, data_dir):
    expected = []
    for term, posts, scores in reference_topics(data_dir):
        ranked_indices, selected_indices = (
            sorted(range(len(posts)), key=lambda n: -round(scores[n], 6)),
            [],
        )
        for n in ranked_indices:
            if sum(len(posts[m][2]) for m in [*selected_indices, n]) <= 100:
                selected_indices.append(n)
        _, texts, tokens = zip(
            *(posts[n] for n in sorted(selected_indices or ranked_indices[:1]))
        )
        expected.append((term, " . ".join(texts), len(texts), sum(map(len, tokens))))
    assert collect_sorted_tuples(summarize_topics(spark, data_dir)) == expected


def test_summaries_by_ratio_select_top_half_of_sentences(spark, data_dir):
    expected = []
    for term, posts, scores in reference_topics(data_dir):
        ranked_indices = sorted(range(len(posts)), key=lambda n: -round(scores[n], 6))
        _, texts, tokens = zip(
            *(posts[n] for n in sorted(ranked_indices[: max(1, len(posts) // 2)]))
        )
        expected.append(
            (term, " . ".join(texts), len(texts), sum(map(len, tokens)), len(posts))
        )
    assert collect_sorted_tuples(summarize_topics_by_ratio(spark, data_dir)) == expected


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({"word_count": 1}, "tea with milk"),
        ({"word_count": 5}, "tea with milk . tea time"),
        ({"word_count": None, "ratio": 0.5}, "tea with milk . tea with milk"),
    ],
)
def test_summarize_applies_word_count_and_ratio_options(spark, options, expected):
    texts = ["tea with milk", "tea with milk", "tea time", "tea is so odd"]
    posts_df = corpus.tokenized(
        spark.createDataFrame(enumerate(texts), "id long, text string")
    )
    topics_df = search.build_topics(
        search.find_matches(posts_df, spark.createDataFrame([("tea",)], "term string"))
    )
    assert summaries.summarize(topics_df, **options).first()["summary"] == expected


def test_sentences_without_shared_tokens_have_equal_centrality():
    assert summaries.centrality(["a", "b c"]) == pytest.approx([0.5, 0.5])
