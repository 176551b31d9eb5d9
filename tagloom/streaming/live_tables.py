"""Streaming aggregates maintained incrementally in a persisted table.

Posts are counted no matter how late they arrive, so a watermark could never evict any state. The persisted
table holds the state instead: each micro-batch is aggregated independently and appended, so the cost depends
only on the batch. Reads merge the appended parts into one row per key, and the table is compacted periodically.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, count, explode, expr
from pyspark.sql.streaming import StreamingQuery

from tagloom.functions import emoticons, hashtags, text, times
from tagloom.functions.columns import evaluate_once
from tagloom.operators import (
    cooccurrence,
    corpus,
    filters,
    hashtag_index,
    regions,
    sentiment,
)
from tagloom.operators.lookups import lookup_join
from tagloom.operators.posts import denoised, with_first_hashtag
from tagloom.operators.sizing import ensure_parallelism
from tagloom.sources import messages, schemas
from tagloom.sources.versioned import VersionedTable
from tagloom.sources.workspace import checkpoint
from tagloom.streaming.sinks import AVAILABLE_NOW, Trigger, write_exactly_once

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LiveTable:
    """A persisted aggregate and the two transforms that update it incrementally."""

    table: VersionedTable
    #: Aggregates a micro-batch into rows of the table.
    aggregate: Transform
    #: Merges partial aggregates from several batches. Must equal aggregating all their input as one batch.
    merge: Transform
    max_parts: int = 32

    def follow(
        self, stream_df: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start aggregating a stream into the table, resuming from the table's checkpoint."""
        return write_exactly_once(stream_df, self.table, self.add_batch, trigger)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        base_version = self.table.current()
        aggregated_df = self.aggregate(ensure_parallelism(batch_df))
        parts = base_version.parts
        if len(parts) >= self.max_parts:
            aggregated_df = self.merge(
                aggregated_df.unionByName(self.table.read(parts))
            )
            parts = ()
        self.table.commit(aggregated_df, base_version, parts, last_batch=batch_id)

    def read(self) -> DataFrame:
        """Return the aggregate over all batches committed so far."""
        parts = self.table.current().parts
        df = self.table.read(parts)
        return self.merge(df) if len(parts) > 1 else df

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new data available in the stream and return the updated aggregate."""
        self.follow(stream_df).awaitTermination()
        return self.read()


def _make_merge_transform(*keys: str, **aggregates: str) -> Transform:
    """Return a transform that groups by ``keys`` and applies the named aggregate function to each given column."""
    agg_exprs = [
        expr(f"{agg_func}({col_name}) AS {col_name}")
        for col_name, agg_func in aggregates.items()
    ]
    return lambda df: df.groupBy(*keys).agg(*agg_exprs)


def keyword_counts(spark: SparkSession, path: str, terms: DataFrame) -> LiveTable:
    """Count the English posts in the feed that contain each ``term`` as a token, ignoring ASCII case.

    Also tracks when each term was first and last seen.
    """
    keywords_df = checkpoint(
        terms.select(text.ascii_lower("term").alias("keyword")).distinct()
    )

    def aggregate(feed_df: DataFrame) -> DataFrame:
        posts_df = filters.filter_by_language(
            messages.parse_posts(feed_df, "message", ["lang", "text"])
        )
        token_col = explode(array_distinct(text.tokens(text.ascii_lower("text"))))
        return (
            lookup_join(
                posts_df.select(token_col.alias("keyword"), "received_at"),
                keywords_df,
                ["keyword"],
                "semi",
            )
            .groupBy("keyword")
            .agg(
                count("*").alias("message_count"),
                times.as_utc(F.min("received_at")).alias("first_seen"),
                times.as_utc(F.max("received_at")).alias("last_seen"),
            )
        )

    schema = "keyword string, message_count bigint, first_seen timestamp, last_seen timestamp"
    merge = _make_merge_transform(
        "keyword", message_count="sum", first_seen="min", last_seen="max"
    )
    return LiveTable(VersionedTable(spark, path, schema), aggregate, merge)


def hourly_hashtags(spark: SparkSession, path: str) -> LiveTable:
    """Count posts by hour and first hashtag. Late-arriving posts update the hour they were created in."""

    def aggregate(posts_df: DataFrame) -> DataFrame:
        hourly_df = with_first_hashtag(posts_df).withColumn(
            "hour_start", evaluate_once(times.utc_hour(times.parse_created_at()))
        )
        return (
            hourly_df.dropna(subset="hour_start")
            .groupBy("hour_start", "hashtag")
            .agg(count("*").alias("post_count"))
        )

    table = VersionedTable(
        spark, path, "hour_start timestamp, hashtag string, post_count bigint"
    )
    return LiveTable(
        table,
        aggregate,
        _make_merge_transform("hour_start", "hashtag", post_count="sum"),
    )


def state_sentiment(
    spark: SparkSession,
    path: str,
    centroids: DataFrame | None,
    classifier: sentiment.Classifier | None = None,
) -> LiveTable:
    """Count the posts classified as positive, negative and neutral in each state."""

    def aggregate(posts_df: DataFrame) -> DataFrame:
        located_df = regions.with_state(posts_df, centroids).select("state", "text")
        return (
            sentiment.classify(denoised(located_df), classifier)
            .groupBy("state")
            .agg(*emoticons.label_counts())
        )

    table = VersionedTable(
        spark, path, "state string, pos bigint, neg bigint, net bigint"
    )
    return LiveTable(
        table,
        aggregate,
        _make_merge_transform("state", pos="sum", neg="sum", net="sum"),
    )


def short_index(
    spark: SparkSession, path: str, cap: int = hashtag_index.SHORT_INDEX_CAP
) -> LiveTable:
    """Index stored posts by hashtag, keeping each tag's first ``cap`` entries and its usage count.

    A late-arriving post with a lower id can replace an existing entry.
    """

    def aggregate(posts_df: DataFrame) -> DataFrame:
        return hashtag_index.first_entries(
            hashtag_index.entries(
                corpus.tokenize_posts_containing(posts_df, hashtags.HASHTAG_PREFIX)
            ),
            cap,
        )

    if cap < 1:
        raise ValueError(f"A live index keeps at least one entry per tag, not {cap}")
    table = VersionedTable(spark, path, schemas.SHORT_INDEX_ENTRY_SCHEMA)
    return LiveTable(
        table, aggregate, lambda df: hashtag_index.merge_first_entries(df, cap)
    )


def cooccurrence_counts(spark: SparkSession, path: str, terms: DataFrame) -> LiveTable:
    """Count how often each hashtag co-occurs with each ``term`` in stored posts."""

    def aggregate(posts_df: DataFrame) -> DataFrame:
        return cooccurrence.count_cooccurring_hashtags(
            corpus.tokenize_posts_containing(posts_df, hashtags.HASHTAG_PREFIX), terms
        )

    table = VersionedTable(
        spark, path, "query string, hashtag string, occurrences bigint"
    )
    return LiveTable(
        table, aggregate, _make_merge_transform("query", "hashtag", occurrences="sum")
    )
