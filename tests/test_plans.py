"""Tests for physical plan properties that affect performance on large inputs."""

import re

import pytest

from tagloom.operators import sizing
from tagloom.queries import corpus, counts, posts, sentiment
from tests.helpers import get_physical_plan, settings


@pytest.fixture
def plan_of(spark, sample_dir):
    """Yield a function that returns a query's final physical plan, using many input splits to mimic large tables."""
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.maxMetadataStringLength": 10_000,
        },
    ):
        yield lambda query: get_physical_plan(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [
        posts.flatten_posts,
        posts.filter_geo_boxes,
        posts.drop_retweets_and_neutral,
        corpus.remove_stop_words,
        sentiment.classify_sentiment,
    ],
)
def test_cleaning_and_classification_avoid_shuffles_joins_and_python_udfs(
    plan_of, query
):
    assert not re.search("Exchange|Python|Join", plan_of(query))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(counts.recommend_from_raw_posts)
    assert "EqualTo(lang,en)" in plan
    assert "ReadSchema: struct<text:string,lang:string>" in plan
    assert "StringContains(text,roast)" in plan_of(corpus.match_substring_tokens)


def test_pairs_are_partially_aggregated_and_limited_before_shuffle(plan_of):
    plan = plan_of(counts.recommend_by_cooccurrence)
    assert "partial_sum(copies" in plan
    assert "row_number(), 10, Partial" in plan
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)


def test_pairs_for_normal_length_posts_are_generated_without_shuffle(plan_of):
    plan = plan_of(counts.recommend_by_cooccurrence)
    aggregate_subplan = plan[plan.index("partial_sum(copies") :]
    aggregate_to_scan = aggregate_subplan[
        : aggregate_subplan.index("stored_posts.parquet")
    ]
    assert "<= 250" in aggregate_to_scan and "Exchange" not in aggregate_to_scan


def test_ensure_parallelism_repartitions_only_with_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=cores)
    assert sizing.ensure_parallelism(partitioned_df) is partitioned_df
    assert sizing.ensure_parallelism(
        partitioned_df.coalesce(1)
    ).rdd.getNumPartitions() == (cores if cores >= 4 else 1)
