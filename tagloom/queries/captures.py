"""Queries that ingest the feed and its capture files into stored posts and corpora."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, get, lit, size

from tagloom.functions import geo, hashtags, text
from tagloom.operators import batches, corpus, posts
from tagloom.operators.batches import ALL_BATCHES, BatchChoice
from tagloom.plans import processing, replay, training, trends, upkeep
from tagloom.sources import captures, corpora, messages, text_files
from tagloom.sources.post_store import COLUMNS, PostStore
from tagloom.sources.tables import read_table, unpack_table
from tagloom.sources.workspace import make_unique_path

logger = logging.getLogger(__name__)

RUN_DATE = date(2015, 9, 12)
# In the archive directory, suffixed file names are stray copies rather than streaming collector output.
DAILY_SAMPLE = BatchChoice(days=1, step=15, run_date=RUN_DATE, allow_suffix=False)
LAST_FIVE_DAYS = BatchChoice(days=5, step=1, run_date=RUN_DATE, allow_suffix=False)
LAST_26_DAYS = BatchChoice(days=26, step=1, run_date=RUN_DATE, allow_suffix=False)


def cut_capture_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived feed into capture files of exactly 5000 English US posts."""
    return replay.replay_feed(
        read_table(spark, data_dir, "feed_messages"),
        make_unique_path(spark, "captures"),
    )


def scan_batches(
    spark: SparkSession, data_dir: str, choice: BatchChoice = DAILY_SAMPLE
) -> DataFrame:
    """List capture files with their batch key, timestamp and daily job skip reason, without opening them."""
    listing = captures.list_files(spark, unpack_table(spark, data_dir, "capture_lines"))
    return captures.list_batches(listing).withColumn(
        "skip_reason", choice.skip_reason()
    )


def read_capture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the capture files into typed records, skipping lines that are not JSON objects."""
    array_cols = {
        "hashtag_count": col("entities.hashtags"),
        "ring_points": get(geo.coordinates(), 0),
    }
    return captures.read_records(
        spark, unpack_table(spark, data_dir, "capture_lines")
    ).select(
        *("batch_key", "batch_time", "id", "text", "lang", "retweeted", "created_at"),
        *(
            coalesce(array_size(array_col), lit(0)).alias(name)
            for name, array_col in array_cols.items()
        ),
    )


def process_recent_batches(
    spark: SparkSession, data_dir: str, choice: BatchChoice = DAILY_SAMPLE
) -> DataFrame:
    """Run the daily job: clean every 15th file from the last day and write the stored-posts table and two corpora."""
    capture_dir = unpack_table(spark, data_dir, "capture_lines")
    output_dir = make_unique_path(spark, "processed")
    return processing.process_captures(
        spark,
        capture_dir,
        choice,
        PostStore(spark, f"{output_dir}/stored-posts"),
        output_dir,
    )


def process_all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job as a full rebuild from all capture files."""
    return process_recent_batches(spark, data_dir, ALL_BATCHES)


def append_stored_posts(
    spark: SparkSession, data_dir: str, choice: BatchChoice = LAST_FIVE_DAYS
) -> DataFrame:
    """Append the last five days of captures to a copy of the stored posts and return the result."""
    store = copy_stored_posts(spark, data_dir)
    processing.append_captures(
        spark, unpack_table(spark, data_dir, "capture_lines"), choice, store
    )
    return store.read()


def upsert_stored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new posts by id into a copy of the stored posts and return the result."""
    store = copy_stored_posts(spark, data_dir)
    processing.merge_posts(read_table(spark, data_dir, "posts"), store)
    return store.read()


def prune_stored_posts(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    days: int = upkeep.WINDOW_DAYS,
) -> DataFrame:
    """Return the stored posts and the feed's US posts that remain after removing expired and deleted posts.

    Loads and indexes the table first, then runs the retention job on the table and both hashtag indexes.
    """
    feed = read_table(spark, data_dir, "feed_messages")
    store = copy_stored_posts(spark, data_dir)
    us_messages = batches.filter_english_in_boxes(feed).select("message")
    store.append(
        posts.clean_for_storage(messages.parse_posts(us_messages, "message", COLUMNS))
    )
    indexes = training.TrainingOutput(spark, make_unique_path(spark, "indexes"))
    training.save_indexes(
        corpus.tokenize_posts_containing(store.read(), hashtags.HASHTAG_PREFIX), indexes
    )
    upkeep.prune(store, upkeep.select_expired_or_deleted(feed, run_date, days), indexes)
    return store.read()


def copy_stored_posts(spark: SparkSession, data_dir: str) -> PostStore:
    """Create a new store initialised with a copy of the ``stored_posts`` table."""
    store = PostStore(spark, make_unique_path(spark, "stored-posts"))
    store.replace(read_table(spark, data_dir, "stored_posts"))
    return store


def batch_status_report(
    spark: SparkSession, data_dir: str, choice: BatchChoice = DAILY_SAMPLE
) -> DataFrame:
    """Report whether the daily job processes, skips or finds no posts in each capture file."""
    report = processing.build_status_report(
        spark, unpack_table(spark, data_dir, "capture_lines"), choice
    )
    logger.info("Capture files processed: %d", processing.count_processed_files(report))
    return report.drop("error")


def batch_time_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creation time of the middle post in each capture file."""
    lines = read_table(spark, data_dir, "capture_lines").where(
        captures.is_capture_file()
    )
    midpoints = posts.get_batch_midpoints(
        messages.parse_posts(lines, "line", ["created_at"]), "file_name", "line_no"
    )
    return midpoints.withColumnsRenamed(
        {"id": "center_id", "created_at": "time_center"}
    )


def combine_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the per-batch text files into a training corpus and a punctuated corpus, and read both back."""
    output_dir = make_unique_path(spark, "corpora")
    names = processing.combine_batch_corpora(
        spark, unpack_table(spark, data_dir, "corpus_lines"), output_dir
    )
    corpus_dfs = (
        corpora.read_corpus(spark, f"{output_dir}/{name}").withColumn(
            "corpus", lit(name)
        )
        for name in names
    )
    return reduce(DataFrame.union, corpus_dfs).select("corpus", "line")


def write_batch_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two cleaned text files per capture file, combine them into two corpora, and return the per-batch lines."""
    batch_text_dir = make_unique_path(spark, "batch-texts")
    processing.write_batch_texts(
        spark,
        unpack_table(spark, data_dir, "capture_lines"),
        ALL_BATCHES,
        batch_text_dir,
    )
    processing.combine_batch_corpora(
        spark, batch_text_dir, make_unique_path(spark, "corpora")
    )
    return text_files.read_numbered_lines(spark, batch_text_dir)


def trending_hashtags(
    spark: SparkSession,
    data_dir: str,
    longer: BatchChoice = LAST_26_DAYS,
    recent_days: int = 1,
) -> DataFrame:
    """Index hashtags for the last day and the last 26 days, and compute each tag's lift."""
    capture_dir = unpack_table(spark, data_dir, "capture_lines")
    return trends.trending_hashtags(
        spark, capture_dir, make_unique_path(spark, "indexes"), longer, recent_days
    )


def read_corpus_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the per-batch training files as sentences. Blank lines become sentences with no tokens."""
    sentences = corpora.read_corpus(
        spark, unpack_table(spark, data_dir, "corpus_lines"), corpora.TRAINING_PATTERN
    )
    return sentences.select(
        "file_name",
        text.join_tokens("tokens").alias("text"),
        size("tokens").alias("token_count"),
    )
