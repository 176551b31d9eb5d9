"""Serve requests from saved models and indexes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from tagloom.functions import hashtags
from tagloom.operators import hashtag_index, search, similarity
from tagloom.operators.lookups import lookup_join
from tagloom.sources.keyed_table import BASE, KeyedTable
from tagloom.sources.workspace import checkpoint


def look_up_hashtags(requests: DataFrame, short_index: DataFrame) -> DataFrame:
    """Return ``request_id, tag, slot, id, text`` for each request's distinct terms that match a tag in the index."""
    requested_tags = search.explode_request_terms(requests).withColumnRenamed(
        "term", "tag"
    )
    return lookup_join(requested_tags, short_index, ["tag"]).select(
        "request_id", "tag", "slot", "id", "text"
    )


def hashtags_with_examples(
    requests: DataFrame, model: DataFrame, short_index: DataFrame
) -> DataFrame:
    """Return each request's recommended hashtags, with their URLs, usage counts and example posts."""
    recommended = similarity.recommend(requests, model).where(
        col("kind") == hashtags.HASHTAG
    )
    in_vocab_entries = short_index.join(
        model.select(col("term").alias("tag")), "tag", "semi"
    )
    examples = checkpoint(
        hashtag_index.examples(in_vocab_entries).withColumnRenamed("tag", "term")
    )
    return lookup_join(recommended, examples, ["term"], "left").select(
        "request_id",
        "rank",
        col("term").alias("hashtag"),
        "similarity",
        hashtags.page_url("term").alias("url"),
        coalesce("entry_count", lit(0)).alias("entry_count"),
        "example_1",
        "example_2",
    )


def compute_index_growth(index: KeyedTable) -> DataFrame:
    """Return each tag's entry counts in the base segment and in later segments, and its minimum and maximum id."""
    return (
        index.load(with_segment=True)
        .groupBy("tag")
        .agg(
            count_if(col("segment") == BASE).alias("old_entries"),
            count_if(col("segment") != BASE).alias("new_entries"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )
