"""Tests for the co-occurrence recommender's shuffle size and exact counts."""

import random

from pyspark.sql.functions import explode

from tagloom.operators import cooccurrence, corpus
from tests.helpers import collect_sorted_tuples, work_done


def test_cooccurring_queries_shuffle_less_than_all_pairs_baseline(spark):
    # Synthetic posts of random words. Every word is also a query term.
    rng = random.Random(0)
    words = [rng.randbytes(5).hex() for _ in range(400)]
    posts = spark.createDataFrame(
        [(rng.sample(words, 20),) for _ in range(2000)], "tokens array<string>"
    )
    queries = spark.createDataFrame(zip(words), "term string")
    stop_words = spark.createDataFrame([], "word string")
    with work_done(spark) as baseline_metrics:
        pairs = posts.withColumn("query", explode("tokens")).withColumn(
            "term", explode("tokens")
        )
        pairs.groupBy("query", "term").count().write.format("noop").mode(
            "append"
        ).save()
    with work_done(spark) as recommend_metrics:
        assert len(
            collect_sorted_tuples(
                cooccurrence.recommend(posts, queries, stop_words, limit=2)
            )
        ) == 2 * len(words)
    assert (
        recommend_metrics["shuffled_bytes"] < 0.6 * baseline_metrics["shuffled_bytes"]
    )


def test_counts_are_exact_per_query_with_null_and_duplicate_rows(spark, either_path):
    rows = [
        *[(1, "tea tea tea milk the")] * 2,
        (1, "milk #am c#"),
        (None, "the jam"),
        (2, None),
        (3, " "),
    ]
    posts = corpus.tokenized(spark.createDataFrame(rows, "id long, text string"))
    queries = spark.createDataFrame(
        zip(["tea", "tea", "milk", "the", "c#", "none", "", None]), "term string"
    )
    stop_words = spark.createDataFrame([("the",)], "word string")
    assert collect_sorted_tuples(
        cooccurrence.recommend(posts, queries, stop_words)
    ) == [
        ("c#", "hashtag", 1, "#am", 1),
        ("c#", "word", 1, "milk", 1),
        ("milk", "hashtag", 1, "#am", 1),
        ("milk", "word", 1, "tea", 6),
        ("milk", "word", 2, "milk", 3),
        ("tea", "word", 1, "tea", 6),
        ("tea", "word", 2, "milk", 2),
        ("the", "word", 1, "tea", 6),
        ("the", "word", 2, "milk", 2),
        ("the", "word", 3, "jam", 1),
    ]
    assert (
        collect_sorted_tuples(
            cooccurrence.recommend(posts, queries.limit(0), stop_words)
        )
        == []
    )
