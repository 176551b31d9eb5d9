"""Tests for the partitioning of count-based hashtag suggestions."""

import pytest

from tagloom import limits
from tagloom.operators import cooccurrence
from tests.helpers import settings


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_scoring_partition_count_scales_with_post_count(spark, broadcast_bytes):
    corpus_df = spark.createDataFrame(
        [(["a", "b", "#x"],), (["a", "#y"],)], "tokens array<string>"
    )
    stop_words_df = spark.createDataFrame([("the",)], "word string")
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    posts_df = spark.range(10 * num_partitions).selectExpr(
        "id", "array('a', 'b') AS tokens"
    )
    limit_overrides = {
        limits.TASK_CANDIDATES.key: 200,
        limits.BROADCAST_BYTES.key: broadcast_bytes,
    }
    with settings(
        spark, {**limit_overrides, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        suggestions_df = cooccurrence.suggest_hashtags(
            posts_df, corpus_df, stop_words_df
        )
        assert [row.suggestions for row in suggestions_df.collect()] == [
            [("#x", 2), ("#y", 1)]
        ] * (10 * num_partitions)
        assert suggestions_df.rdd.getNumPartitions() == num_partitions
