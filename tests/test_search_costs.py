"""Tests for search shuffle size, partition skew and match numbering."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tagloom import limits
from tagloom.operators import corpus, search
from tagloom.queries.search import search_posts
from tests.helpers import settings, collect_sorted_tuples, work_done, write_tables

WORDS = [f"word{n}" for n in range(200)]


def make_corpus_df(spark, rows):
    return corpus.tokenized(spark.createDataFrame(rows, "id long, text string"))


def make_terms_df(spark, terms):
    return spark.createDataFrame(list(zip(terms)), "term string")


@pytest.fixture
def texts():
    # Synthetic posts built from random words.
    rng = random.Random(0)
    return [
        " ".join([*rng.sample(WORDS, 20), rng.randbytes(40).hex()]) for _ in range(3000)
    ]


def test_text_is_not_shuffled_once_per_matching_term(spark, tmp_path, texts):
    data_dir = write_tables(
        tmp_path, {"stored_posts": list(enumerate(texts)), "requests": [(1, WORDS)]}
    )
    with work_done(spark) as metrics:
        assert search_posts(spark, data_dir).toArrow().num_rows == 20 * len(texts)
    assert metrics["shuffled_bytes"] < 3 * sum(map(len, texts))


def test_unmatched_posts_are_not_shuffled(spark, texts):
    posts_df = make_corpus_df(spark, [*enumerate(texts), (7, "rare")])
    with work_done(spark) as metrics:
        assert collect_sorted_tuples(
            search.find_numbered_matches(posts_df, make_terms_df(spark, ["rare"]))
        ) == [("rare", 1, 7, "rare", 1)]
    assert metrics["shuffled_bytes"] < 0.05 * sum(map(len, texts))


def test_duplicates_of_long_post_do_not_skew_partitions(spark):
    rows = [*[(5, " ".join(WORDS))] * 100, *((n, WORDS[0]) for n in range(400))]
    with settings(spark, {limits.RUN_POSTS.key: 25}):
        hits = search.find_numbered_matches(
            make_corpus_df(spark, rows).coalesce(1), make_terms_df(spark, WORDS)
        )
        hits = hits.select(
            "term", "hit_no", spark_partition_id().alias("task")
        ).collect()
    assert max(Counter(hit.task for hit in hits).values()) < 0.2 * len(hits)
    assert sorted(hit.hit_no for hit in hits if hit.term == WORDS[0]) == list(
        range(1, 501)
    )


@pytest.mark.parametrize(
    "bounds", [{}, {limits.INLINE_ROWS.key: 0}, {limits.BROADCAST_BYTES.key: 0}]
)
def test_matches_are_numbered_by_id_then_text_with_null_blank_duplicate_and_long_posts(
    spark, bounds
):
    long_post = " ".join(["tea", *WORDS, "tea", "jam"])
    rows = [
        (2, "tea b"),
        (2, " tea  a tea"),
        (2, "tea b"),
        (None, "tea"),
        (1, long_post),
        (3, None),
        (4, " "),
    ]
    posts_df = make_corpus_df(spark, rows)
    terms_df = make_terms_df(spark, ["tea", "tea", "jam", "none", "", None])
    ordered_posts = [
        (None, "tea"),
        (1, long_post),
        (2, "tea a tea"),
        (2, "tea b"),
        (2, "tea b"),
    ]
    expected = [
        ("jam", 1, 1, long_post, 1),
        *(("tea", n, *post, 5) for n, post in enumerate(ordered_posts, 1)),
    ]
    with settings(spark, bounds):
        assert (
            collect_sorted_tuples(search.find_numbered_matches(posts_df, terms_df))
            == expected
        )
        assert (
            collect_sorted_tuples(
                search.find_numbered_matches(posts_df, terms_df.where("term = 'none'"))
            )
            == []
        )
