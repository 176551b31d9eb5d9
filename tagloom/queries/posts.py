"""Queries that filter, flatten and clean raw posts."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tagloom.functions import emoticons, geo, hashtags, text
from tagloom.operators import filters, posts, regions
from tagloom.plans.training_sets import label_posts
from tagloom.sources import corpora
from tagloom.sources.tables import read_centroids, read_table, write_centroids
from tagloom.sources.workspace import make_unique_path


def flatten_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten posts with ``operators.posts.flatten`` and drop the place coordinates."""
    centroids = read_table(spark, data_dir, "state_centroids")
    return posts.flatten(read_table(spark, data_dir, "posts"), centroids).drop("place")


def split_posts_by_language(
    spark: SparkSession, data_dir: str, column: str = "lang", value: Any = "en"
) -> DataFrame:
    """Label each post ``match`` if ``column`` equals ``value`` (English by default), and ``rest`` otherwise."""
    return filters.with_match_side(
        read_table(spark, data_dir, "posts"), column, value
    ).select("side", "id", "lang", "text")


def filter_geo_boxes(
    spark: SparkSession, data_dir: str, boxes: Sequence[geo.Box] = geo.CONTINENTAL_US
) -> DataFrame:
    """Apply the collector's filter to parsed posts: keep English posts whose place intersects the continental US."""
    return filters.filter_by_bounding_boxes(
        filters.filter_by_language(read_table(spark, data_dir, "posts")), boxes
    ).select("id", "text")


def filter_track_keyword(
    spark: SparkSession, data_dir: str, keyword: str = emoticons.SMILEY
) -> DataFrame:
    """Return all English posts that contain ``keyword`` or come from the Bay Area, with no row limit."""
    return filters.filter_by_keyword_or_boxes(
        filters.filter_by_language(read_table(spark, data_dir, "posts")), keyword
    ).select("id", "text")


def drop_retweets_and_neutral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-retweets with a positive or negative emoticon label, plus the underlying scores and tokens."""
    return label_posts(read_table(spark, data_dir, "posts"), keep_neutral=False).select(
        *("id", "text", "smiley", "frowney"),
        col("sent_lab").alias("label"),
        emoticons.concat_marker_tokens("text", emoticons.SMILEY).alias("smiley_tokens"),
        emoticons.concat_marker_tokens("text", emoticons.FROWNEY).alias(
            "frowney_tokens"
        ),
    )


def assign_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's coordinates and nearest state, reading the centroids from CSV as the jobs do."""
    centroid_file = f"{make_unique_path(spark, 'centroids')}/centroids.csv"
    write_centroids(read_table(spark, data_dir, "state_centroids"), centroid_file)
    geocoded = regions.with_state(
        read_table(spark, data_dir, "posts"), read_centroids(spark, centroid_file)
    )
    return geocoded.select("id", "longitude", "latitude", "state")


def clean_text_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's text with one column per cleaning step, to inspect each step's effect on real data."""
    return posts.with_clean_texts(read_table(spark, data_dir, "posts")).select(
        "id",
        text.trim("text").alias("trimmed_text"),
        text.denoise("text").alias("denoised_text"),
        "orig_text",
        text.strip_punctuation("orig_text").alias("bare_text"),
        "stored_text",
        "corpus_text",
    )


def write_corpus_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the cleaned posts as a text corpus, one per line, and read it back."""
    path = make_unique_path(spark, "corpus")
    corpora.write_corpus(
        posts.with_clean_texts(read_table(spark, data_dir, "posts")),
        path,
        "corpus_text",
    )
    return corpora.read_corpus(spark, path).select("line")


def pad_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denoise posts and pad punctuation with spaces so that a classifier treats the symbols as tokens."""
    padded = text.pad_symbols(text.denoise("text"))
    return read_table(spark, data_dir, "posts").select(
        "id", padded.alias("padded_text")
    )


def drop_escape_residue(
    spark: SparkSession, data_dir: str, substrings: Sequence[str] = text.ESCAPE_RESIDUE
) -> DataFrame:
    """Remove tokens that look like fragments of byte escape sequences from each post."""
    return posts.drop_tokens_containing(
        read_table(spark, data_dir, "posts").select("id", "text"), substrings
    )


def post_length_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by text length before and after denoising."""
    return posts.count_by_length(read_table(spark, data_dir, "posts"))


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hashtags from each post's text, alongside the first hashtag reported by the feed."""
    tagged = read_table(spark, data_dir, "posts").withColumn(
        "written", text.tokens_containing("text", hashtags.HASHTAG_PREFIX)
    )
    return tagged.select(
        "id",
        text.join_tokens("written").alias("hashtags"),
        size("written").alias("hashtag_count"),
        hashtags.first_hashtag().alias("first_hashtag"),
    )


def append_first_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip all punctuation from each post, then append its first hashtag."""
    stripped_text = text.strip_punctuation(text.to_readable_text("text"))
    tagged_text = hashtags.append_hashtag(stripped_text, hashtags.first_hashtag())
    return read_table(spark, data_dir, "posts").select("id", tagged_text.alias("text"))
