"""Approximate counts using sketches that can be merged across partitions."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from tagloom.functions import hashtags
from tagloom.sources.workspace import checkpoint

# 2^14 registers give a standard error under 1% in at most 8 KB; small sets take far less and are exact.
_HLL_BITS = 14


def _heavy_hitters(
    counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's Misra-Gries summary, merging batch by batch (Agarwal et al. 2012)."""
    schema = pa.schema([("term", pa.string()), ("count", pa.int64())])
    summary, total = schema.empty_table(), 0
    for batch in batches:
        terms = batch["tokens"].flatten()
        total += len(terms)
        combined = pa.concat_tables(
            [summary, pa.table(terms.value_counts().flatten(), schema=schema)]
        )
        merged = combined.group_by("term", use_threads=False).aggregate(
            [("count", "sum")]
        )
        counts = merged["count_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table([merged["term"], counts], schema=schema).filter(counts > 0)
    yield from summary.to_batches()
    yield pa.record_batch([[None], [total]], schema=schema)


def estimate_frequent_terms(corpus: DataFrame, support: float = 0.001) -> DataFrame:
    """Find all terms with a relative frequency of at least ``support``, and none below 3/4 of it, in one pass.

    Each partition keeps ``4 / support`` counters. The ``estimate`` never overcounts, and undercounts by at most
    ``support / 4`` of ``total_occurrences``, which is exact.
    """
    summarize = partial(_heavy_hitters, int(np.ceil(4 / support)))
    summaries = corpus.select("tokens").mapInArrow(summarize, "term string, count long")
    estimates = checkpoint(
        summaries.groupBy("term").agg(F.sum("count").alias("estimate"))
    )
    total = estimates.where("term IS NULL").agg(F.sum("estimate")).scalar()
    candidates = estimates.dropna(subset="term").withColumn("total_occurrences", total)
    return candidates.where(
        col("estimate") >= 0.75 * support * col("total_occurrences")
    )


def estimate_vocabulary_growth(corpus: DataFrame) -> DataFrame:
    """Return exact occurrences and approximate daily and cumulative distinct term counts per ``day`` and ``kind``."""
    daily = (
        corpus.select("day", explode("tokens").alias("term"))
        .groupBy("day", hashtags.kind("term").alias("kind"))
        .agg(
            count("*").alias("occurrences"),
            hll_sketch_agg("term", _HLL_BITS).alias("sketch"),
        )
    )
    # The window runs over one sketch per day rather than over individual tokens.
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("kind").orderBy("day")
    )
    return daily.select(
        "day",
        "kind",
        "occurrences",
        hll_sketch_estimate("sketch").alias("day_terms"),
        hll_sketch_estimate(cumulative_sketch).alias("terms_so_far"),
    )


def estimate_hashtag_reach(posts: DataFrame) -> DataFrame:
    """Return the exact ``post_count`` and the approximate number of distinct ``authors`` for each reported hashtag."""
    hashtag_users = posts.select(
        explode(hashtags.distinct_hashtags()).alias("hashtag"), "user_id"
    )
    author_count = hll_sketch_estimate(hll_sketch_agg("user_id", _HLL_BITS))
    return hashtag_users.groupBy("hashtag").agg(
        count("*").alias("post_count"), author_count.alias("authors")
    )
