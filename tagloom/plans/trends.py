"""Detect trending hashtags by comparing the indexes of a recent window and a longer baseline window."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, try_divide

from tagloom.functions import hashtags
from tagloom.operators import corpus
from tagloom.operators.batches import BatchChoice
from tagloom.plans import processing, training
from tagloom.sources import messages
from tagloom.sources.workspace import stage_as_parquet


def trending_hashtags(
    spark: SparkSession,
    capture_dir: str,
    index_dir: str,
    baseline_filter: BatchChoice,
    recent_days: int = 1,
) -> DataFrame:
    """Save the full and short hashtag indexes for both windows in ``index_dir`` and compare the full indexes.

    Returns ``tag, entries, recent_entries, lift`` for every tag in the baseline window. ``lift`` is the tag's share of
    recent entries divided by its share of all entries, or null if the recent index is empty. Each file is parsed once.
    """
    if recent_days < 0 or 0 <= baseline_filter.days < recent_days:
        raise ValueError(
            f"The {recent_days} recent days must be among the last {baseline_filter.days}"
        )
    recent_filter = replace(baseline_filter, days=recent_days)
    posts = messages.parse_posts(
        processing.read_selected_lines(spark, capture_dir, baseline_filter),
        "line",
        ["text"],
    )
    tagged = stage_as_parquet(
        corpus.tokenize_raw_posts(
            posts.where(hashtags.contains_hashtag("text"))
        ).select("batch_key", "id", "tokens")
    )

    outputs = [
        training.TrainingOutput(spark, index_dir, batch_filter.label)
        for batch_filter in (baseline_filter, recent_filter)
    ]
    for batch_filter, output in zip((baseline_filter, recent_filter), outputs):
        training.save_indexes(
            tagged.where(batch_filter.is_recent(col("batch_key"))), output
        )

    baseline_index, recent_index = (output.index.load() for output in outputs)
    baseline_counts = baseline_index.groupBy("tag").agg(count("*").alias("entries"))
    counts = baseline_counts.join(
        recent_index.groupBy("tag").agg(count("*").alias("recent_entries")),
        "tag",
        "left",
    ).fillna(0)
    recent_share = try_divide("recent_entries", recent_index.agg(count("*")).scalar())
    return counts.withColumn(
        "lift",
        recent_share / (col("entries") / baseline_index.agg(count("*")).scalar()),
    )
