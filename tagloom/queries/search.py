"""Queries that index, search and summarise the stored posts."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.functions.hashtags import HASHTAG_PREFIX, contains_hashtag
from tagloom.operators import corpus, filters, hashtag_index, search, summaries
from tagloom.plans import serving
from tagloom.sources.keyed_table import KeyedTable
from tagloom.sources.schemas import INDEX_ENTRY_SCHEMA, SHORT_INDEX_ENTRY_SCHEMA
from tagloom.sources.tables import read_table
from tagloom.sources.workspace import make_unique_path


def _read_index_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return hashtag_index.entries(
        corpus.tokenize_posts_containing(
            read_table(spark, data_dir, "stored_posts"), HASHTAG_PREFIX
        )
    )


def _save_index(entries: DataFrame, schema: str) -> KeyedTable:
    index = KeyedTable(
        entries.sparkSession,
        make_unique_path(entries.sparkSession, "hashtag-index"),
        schema,
        "tag",
    )
    index.replace(entries)
    return index


def build_hashtag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the full inverted index from hashtags to posts, and return its numbered entries."""
    index = _save_index(_read_index_entries(spark, data_dir), INDEX_ENTRY_SCHEMA)
    return hashtag_index.numbered(index.load()).select("tag", "entry_no", "id", "text")


def sample_hashtag_index(
    spark: SparkSession,
    data_dir: str,
    cap: int = hashtag_index.SHORT_INDEX_CAP,
    seed: int = corpus.SEED,
) -> DataFrame:
    """Build, save and load the short index with a random sample of posts for each tag."""
    sampled = hashtag_index.random_entries(
        _read_index_entries(spark, data_dir), cap, seed
    )
    return _save_index(sampled, SHORT_INDEX_ENTRY_SCHEMA).load()


def lookup_hashtag_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the first two posts for each requested hashtag in the saved short index."""
    index = _save_index(
        hashtag_index.first_entries(_read_index_entries(spark, data_dir)),
        SHORT_INDEX_ENTRY_SCHEMA,
    )
    return serving.look_up_hashtags(
        read_table(spark, data_dir, "requests"), index.load()
    )


def refresh_hashtag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally add the new English posts to the saved index and report the growth per tag."""
    index = _save_index(_read_index_entries(spark, data_dir), INDEX_ENTRY_SCHEMA)
    new_posts = filters.filter_by_language(read_table(spark, data_dir, "posts")).where(
        contains_hashtag("text")
    )
    index.add(
        hashtag_index.entries(corpus.tokenize_raw_posts(new_posts)), segment="new-posts"
    )
    return serving.compute_index_growth(index)


def _read_corpus_and_terms(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    stored_posts = read_table(spark, data_dir, "stored_posts")
    requests = read_table(spark, data_dir, "requests")
    return corpus.tokenized(stored_posts), search.distinct_request_terms(requests)


def search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all posts that contain each requested term, numbered in order, with the hit count."""
    return search.find_numbered_matches(*_read_corpus_and_terms(spark, data_dir))


def topic_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested term's match count and the concatenated text of its first 30 posts."""
    return search.digests(*_read_corpus_and_terms(spark, data_dir))


def rank_topic_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the first 30 posts for each requested term by their centrality within that set."""
    return summaries.rank_sentences(
        search.build_topics(
            search.find_matches(*_read_corpus_and_terms(spark, data_dir))
        )
    )


def summarize_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an extractive summary of about 100 words for each requested term from its most central posts."""
    topics = search.build_topics(
        search.find_matches(*_read_corpus_and_terms(spark, data_dir))
    )
    return summaries.summarize(topics).drop("topic_sentences")


def summarize_topics_by_ratio(
    spark: SparkSession,
    data_dir: str,
    ratio: float = 0.5,
    posts_per_topic: int = search.POSTS_PER_TOPIC,
) -> DataFrame:
    """Summarise each requested term with the most central ``ratio`` of its first posts, regardless of word count."""
    topics = search.build_topics(
        search.find_matches(*_read_corpus_and_terms(spark, data_dir)), posts_per_topic
    )
    return summaries.summarize(topics, word_count=None, ratio=ratio)
