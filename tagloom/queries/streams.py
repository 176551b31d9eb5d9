"""Streaming jobs that each read a table as a stream and stop once all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.functions import emoticons
from tagloom.operators import search
from tagloom.operators.batches import BatchChoice
from tagloom.operators.ranking import top_counts
from tagloom.plans import processing
from tagloom.queries.captures import RUN_DATE, copy_stored_posts
from tagloom.queries.sentiment import load_supplied_classifier
from tagloom.sources.post_store import PostStore
from tagloom.sources.tables import read_table, stream_table, unpack_table
from tagloom.sources.workspace import make_unique_path
from tagloom.streaming import capture, ingest, live_tables


def capture_usa_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the feed's English posts from the continental US into rolling capture files."""
    collector = capture.RollingCapture(spark, make_unique_path(spark, "captures"))
    collector.start(stream_table(spark, data_dir, "feed_messages")).awaitTermination()
    return collector.read()


def capture_keyword_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the first 75 English posts that contain a smiley or come from the Bay Area."""
    feed_df = stream_table(spark, data_dir, "feed_messages")
    backlog_df = read_table(spark, data_dir, "feed_messages")
    return capture.capture_keyword(
        feed_df, f"{make_unique_path(spark, 'keyword')}/capture.txt", backlog=backlog_df
    )


def stream_process_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean capture files as they arrive and append their posts to an initially empty stored-posts table."""
    store = PostStore(spark, make_unique_path(spark, "stored-posts"))
    ingest.ingest_captures(
        spark, unpack_table(spark, data_dir, "capture_lines"), store
    ).awaitTermination()
    return store.read()


def feed_to_stored_posts(
    spark: SparkSession,
    data_dir: str,
    batch_filter: BatchChoice = BatchChoice(days=26, step=1, run_date=RUN_DATE),
) -> DataFrame:
    """Capture the feed, ingest it into a copy of the stored posts in three passes, and return that copy.

    The batch job loads the recent files, the streaming job loads the rest, and the batch rerun is a no-op. Each
    new row records its source file in ``batch_key`` and the load that ingested it in ``loaded_by``.
    """
    capture_dir = make_unique_path(spark, "captures")
    store = copy_stored_posts(spark, data_dir)
    capture.RollingCapture(spark, capture_dir).start(
        stream_table(spark, data_dir, "feed_messages")
    ).awaitTermination()
    processing.append_captures(spark, capture_dir, batch_filter, store)
    ingest.ingest_captures(spark, capture_dir, store).awaitTermination()
    processing.append_captures(spark, capture_dir, batch_filter, store)
    return store.read(with_origin=True)


def stream_track_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of the feed's English posts for each requested term."""
    terms_df = search.explode_request_terms(read_table(spark, data_dir, "requests"))
    counts_table = live_tables.keyword_counts(
        spark, make_unique_path(spark, "keyword-counts"), terms_df
    )
    return counts_table.catch_up(stream_table(spark, data_dir, "feed_messages"))


def stream_hourly_hashtags(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top hashtags per hour, including late-arriving posts."""
    hourly_table = live_tables.hourly_hashtags(
        spark, make_unique_path(spark, "hourly-hashtags")
    )
    counts_df = hourly_table.catch_up(stream_table(spark, data_dir, "posts"))
    return top_counts(counts_df, ["hour_start"], "hashtag", limit, "post_count")


def stream_state_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running label counts and the overall sentiment for each state."""
    centroids_df = read_table(spark, data_dir, "state_centroids")
    classifier = load_supplied_classifier(spark, data_dir)
    totals_table = live_tables.state_sentiment(
        spark, make_unique_path(spark, "state-sentiment"), centroids_df, classifier
    )
    return totals_table.catch_up(stream_table(spark, data_dir, "posts")).withColumn(
        "overall", emoticons.overall_sentiment()
    )


def stream_hashtag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the short hashtag index and its usage counts as posts are stored."""
    index_table = live_tables.short_index(spark, make_unique_path(spark, "live-index"))
    entries_df = index_table.catch_up(stream_table(spark, data_dir, "stored_posts"))
    return entries_df.select("tag", "slot", "id", "text", "entry_count")


def stream_cooccurrence(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top co-occurring hashtags for each requested term, updated incrementally as posts are stored."""
    terms_df = search.distinct_request_terms(read_table(spark, data_dir, "requests"))
    counts_table = live_tables.cooccurrence_counts(
        spark, make_unique_path(spark, "live-cooccurrence"), terms_df
    )
    return top_counts(
        counts_table.catch_up(stream_table(spark, data_dir, "stored_posts")),
        ["query"],
        "hashtag",
        limit,
    )
