"""Queries that preprocess and profile the training corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size

from tagloom.functions import text
from tagloom.operators import corpus, keywords, posts, sketches, stemming
from tagloom.plans import training
from tagloom.sources.tables import read_table
from tagloom.sources.workspace import make_unique_path


def _read_stored_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.tokenized(read_table(spark, data_dir, "stored_posts")).select(
        "id", "tokens"
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each stored post and report how many were removed."""
    with_counts = _read_stored_corpus(spark, data_dir).withColumn(
        "before", size("tokens")
    )
    filtered = corpus.without_stop_words(
        with_counts, read_table(spark, data_dir, "stop_words")
    )
    return filtered.select(
        "id",
        text.join_tokens("tokens").alias("text"),
        expr("before - size(tokens) AS removed"),
    )


def stem_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem the words in each stored post and drop its hashtags."""
    stemmed = stemming.stem_tokens(_read_stored_corpus(spark, data_dir))
    return stemmed.select(
        "id",
        text.join_tokens("tokens").alias("text"),
        size("tokens").alias("token_count"),
    )


def shuffle_corpus(
    spark: SparkSession, data_dir: str, seed: int = corpus.SEED
) -> DataFrame:
    """Save and return the stored posts in a reproducible random order."""
    return training.save_shuffled(
        read_table(spark, data_dir, "stored_posts"),
        make_unique_path(spark, "shuffled"),
        seed,
    )


def model_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model vocabulary of words and hashtags, with each term's subsampling keep probability."""
    return corpus.vocabulary(_read_stored_corpus(spark, data_dir))


def subsample_frequent_tokens(
    spark: SparkSession,
    data_dir: str,
    threshold: float = corpus.SAMPLE_THRESHOLD,
    seed: int = corpus.SEED,
) -> DataFrame:
    """Return each stored post alongside its subsampled text for one training epoch."""
    subsampled = corpus.subsample_corpus(
        read_table(spark, data_dir, "stored_posts").select("id", "text"),
        threshold,
        seed=seed,
    )
    return subsampled.select(
        "id", "text", text.join_tokens("tokens").alias("kept_text")
    )


def match_term_tokens(
    spark: SparkSession, data_dir: str, term: str = "coffee"
) -> DataFrame:
    """Return all tokens of the posts that contain ``term``."""
    return corpus.explode_tokens(
        corpus.filter_by_token(
            corpus.tokenize_posts_containing(
                read_table(spark, data_dir, "stored_posts"), term
            ),
            term,
        )
    )


def match_substring_tokens(
    spark: SparkSession, data_dir: str, substring: str = "roast"
) -> DataFrame:
    """Return every token that contains ``substring``, such as a word's inflections and related hashtags."""
    tokens = corpus.explode_tokens(
        corpus.tokenize_posts_containing(
            read_table(spark, data_dir, "stored_posts"), substring
        )
    )
    return tokens.where(col("token").contains(substring))


def rank_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the corpus keywords by their centrality in the co-occurrence graph."""
    return keywords.rank_keywords(
        _read_stored_corpus(spark, data_dir), read_table(spark, data_dir, "stop_words")
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent words and hashtags without keeping a count for every rare term."""
    filtered = corpus.without_stop_words(
        _read_stored_corpus(spark, data_dir), read_table(spark, data_dir, "stop_words")
    )
    return sketches.estimate_frequent_terms(filtered)


def approx_daily_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct word and hashtag counts and vocabulary growth, to help size the training window."""
    return sketches.estimate_vocabulary_growth(
        corpus.tokenized(
            posts.with_creation_day(read_table(spark, data_dir, "stored_posts"))
        )
    )


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per hashtag, to distinguish popular tags from single-account spam."""
    return sketches.estimate_hashtag_reach(read_table(spark, data_dir, "posts"))
