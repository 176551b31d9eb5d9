"""Recommendation queries based on co-occurrence counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, exists, get, lit

from tagloom.functions import hashtags, text
from tagloom.operators import (
    cooccurrence,
    corpus,
    evaluation,
    filters,
    posts,
    regions,
    search,
)
from tagloom.sources.keyed_table import KeyedTable
from tagloom.sources.schemas import WORD_LIST_ENTRY_SCHEMA
from tagloom.sources.tables import read_table
from tagloom.sources.workspace import make_unique_path


def recommend_by_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words and ten hashtags that co-occur most often with each requested term."""
    stored_posts = corpus.tokenized(read_table(spark, data_dir, "stored_posts"))
    terms = search.distinct_request_terms(read_table(spark, data_dir, "requests"))
    return cooccurrence.recommend(
        stored_posts, terms, read_table(spark, data_dir, "stop_words")
    )


def recommend_from_raw_posts(
    spark: SparkSession, data_dir: str, term: str = "coffee"
) -> DataFrame:
    """Return the top words and hashtags co-occurring with ``term`` in raw English posts, with a URL per hashtag."""
    matching_posts = corpus.filter_raw_by_token(
        filters.filter_by_language(read_table(spark, data_dir, "posts")), term
    )
    return cooccurrence.recommend_for_term(
        matching_posts, term, read_table(spark, data_dir, "stop_words")
    )


def hashtags_for_every_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and load a lookup table of the top ten hashtags for each frequent word."""
    stored_posts = corpus.tokenized(read_table(spark, data_dir, "stored_posts"))
    table = KeyedTable(
        spark, make_unique_path(spark, "word-lists"), WORD_LIST_ENTRY_SCHEMA, "word"
    )
    table.replace(
        cooccurrence.top_hashtags_per_word(
            stored_posts, read_table(spark, data_dir, "stop_words")
        )
    )
    return table.load()


def recommend_by_state(
    spark: SparkSession, data_dir: str, term: str = "coffee"
) -> DataFrame:
    """Return the top hashtags co-occurring with ``term`` in each state, to capture regional usage."""
    matching_posts = corpus.filter_raw_by_token(
        filters.filter_by_language(read_table(spark, data_dir, "posts")), term
    )
    geocoded = regions.with_state(
        matching_posts, read_table(spark, data_dir, "state_centroids")
    )
    return cooccurrence.top_hashtags_by(geocoded, "state")


def top_hashtags_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's ten most frequent first hashtags, with their lift relative to overall usage."""
    tagged = posts.with_first_hashtag(read_table(spark, data_dir, "posts"))
    geocoded = regions.with_state(
        tagged, read_table(spark, data_dir, "state_centroids")
    )
    return cooccurrence.top_hashtags_with_lift(geocoded, "state")


def suggest_tags_by_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest hashtags for each untagged stored post from word-hashtag co-occurrence counts."""
    stored_posts = read_table(spark, data_dir, "stored_posts")
    untagged = (
        corpus.tokenized(stored_posts)
        .where(~exists("tokens", hashtags.starts_with_mark))
        .select("id", "tokens")
    )
    tagged = corpus.tokenize_posts_containing(stored_posts, hashtags.HASHTAG_PREFIX)
    return cooccurrence.suggest_hashtags(
        untagged, tagged, read_table(spark, data_dir, "stop_words")
    ).select(
        "id",
        text.join_tokens("suggestions.term").alias("hashtags"),
        coalesce(get("suggestions.score", 0), lit(0)).alias("best_score"),
    )


def evaluate_count_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rates of the count-based suggestions against the actual hashtags of held-out posts."""
    tagged = corpus.tokenize_posts_containing(
        read_table(spark, data_dir, "stored_posts"), hashtags.HASHTAG_PREFIX
    )
    train_df, held_out_df = filters.split_by_id(tagged)
    test_df = held_out_df.where(exists("tokens", hashtags.starts_with_mark)).select(
        "tokens"
    )
    return evaluation.hit_rates(
        cooccurrence.suggest_hashtags(
            test_df, train_df, read_table(spark, data_dir, "stop_words")
        )
    )
