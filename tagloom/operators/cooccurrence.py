"""Co-occurrence-based recommendations.

Pairs are generated within each post and pre-aggregated before the shuffle, so even a term that appears in a third
of all posts shuffles at most one count per co-occurring term and partition.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    size,
    struct,
    when,
)

from tagloom.functions import hashtags
from tagloom.functions.columns import evaluate_once
from tagloom.limits import TASK_CANDIDATES
from tagloom.operators.corpus import (
    MIN_COUNT,
    exclude_stop_words,
    filter_by_token,
    count_terms,
    count_terms_and_posts,
    without_stop_words,
)
from tagloom.operators.lookups import lookup_join
from tagloom.operators.ranking import (
    most_frequent,
    top_counts,
    with_ranked_list,
    with_row_id,
)
from tagloom.operators.sizing import fits_broadcast, get_parallelism
from tagloom.sources.workspace import checkpoint

LIST_LENGTH = 10

_TOKENS_PER_CHUNK = 250


def _prepare_tagged_posts(corpus: DataFrame) -> DataFrame:
    tags = evaluate_once(F.filter("tokens", hashtags.starts_with_mark))
    return corpus.withColumns({"partners": tags, "copies": lit(1)}).where(
        size("partners") > 0
    )


def _chunk_posts(corpus: DataFrame) -> DataFrame:
    """Split posts into chunks and return ``tokens, held, copies``, where ``held`` has the whole post's tokens.

    A post yields one pair per query and token in it. A normal post is a single chunk and is not shuffled. Only very
    long posts are shuffled, to collapse duplicates into a count and to distribute their chunks across tasks.
    """
    is_long = size("tokens") > _TOKENS_PER_CHUNK
    chunk_starts = explode(sequence(lit(1), size("tokens"), lit(_TOKENS_PER_CHUNK)))
    chunks = (
        corpus.where(is_long)
        .select("tokens", array_distinct("tokens").alias("held"))
        .withColumn("start", chunk_starts)
        .groupBy(
            F.slice("tokens", col("start"), _TOKENS_PER_CHUNK).alias("tokens"), "held"
        )
        .agg(count("*").alias("copies"))
    )
    return (
        corpus.where(~is_long)
        .selectExpr("tokens", "tokens AS held", "1L AS copies")
        .union(chunks)
    )


def _count_pairs(
    posts: DataFrame, queries: DataFrame, partner_col: str, mutual: bool = False
) -> DataFrame:
    """For each query, count the terms in ``partners`` across the posts whose ``tokens`` contain the query.

    ``mutual`` is an optimization hint that partners are often queries themselves. It does not affect the counts.
    """
    post_terms = posts.select(
        explode(array_distinct("tokens")).alias("query"), "partners", "copies"
    )
    if mutual and fits_broadcast(queries):
        return _count_symmetric_pairs(post_terms, queries).toDF(
            "query", partner_col, "occurrences"
        )
    matched = lookup_join(
        post_terms, queries.select(col("term").alias("query")), ["query"], "semi"
    )
    pairs = matched.select("query", explode("partners").alias(partner_col), "copies")
    return pairs.groupBy("query", partner_col).agg(F.sum("copies").alias("occurrences"))


def _count_symmetric_pairs(post_terms: DataFrame, queries: DataFrame) -> DataFrame:
    """Count pairs like ``_count_pairs``, shuffling fewer and narrower rows. The queries must fit in a broadcast.

    Queries are encoded as numeric ids. Two queries that co-occur share one row, keyed by the id of the longer one.
    The two directions have different counts when a post repeats one of the terms, so the row stores two sums.
    """
    longest_first = (
        queries.select("term").distinct().orderBy(desc(octet_length("term")), "term")
    )
    query_ids = with_row_id(longest_first, "number")
    matched = lookup_join(
        post_terms, query_ids.toDF("query", "query_number"), ["query"]
    )
    pairs = matched.withColumn("partner", explode("partners"))
    pairs = pairs.join(
        broadcast(query_ids.toDF("partner", "partner_number")), "partner", "left"
    )

    is_swapped = col("partner_number") < col("query_number")
    other_term = when(is_swapped, col("query")).otherwise(col("partner"))
    sums = pairs.groupBy(
        least("query_number", "partner_number").alias("number"),
        other_term.alias("other"),
    ).agg(
        F.sum("copies").alias("total"),
        F.sum(when(is_swapped, col("copies")).otherwise(0)).alias("swapped"),
    )
    unpivot_expr = "stack(2, term, other, total - swapped, other, term, swapped) AS (query, partner, occurrences)"
    return (
        sums.join(broadcast(query_ids), "number")
        .selectExpr(unpivot_expr)
        .where("occurrences > 0")
    )


def _top_terms_per_kind(
    counts: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    classified = counts.withColumn(
        "kind", evaluate_once(hashtags.strict_kind("term"))
    ).dropna(subset="kind")
    return top_counts(classified, [*keys, "kind"], "term", limit)


def count_cooccurring_hashtags(corpus: DataFrame, queries: DataFrame) -> DataFrame:
    """Return ``query, hashtag, occurrences`` for each ``term`` in ``queries`` and every co-occurring hashtag."""
    return _count_pairs(_prepare_tagged_posts(corpus), queries, "hashtag")


def top_hashtags(
    corpus: DataFrame, queries: DataFrame, limit: int = LIST_LENGTH
) -> DataFrame:
    """Return the top rows of ``count_cooccurring_hashtags`` for each query, with their ``rank``."""
    return top_counts(
        count_cooccurring_hashtags(corpus, queries), ["query"], "hashtag", limit
    )


def recommend(
    corpus: DataFrame,
    queries: DataFrame,
    stop_words: DataFrame,
    limit: int = LIST_LENGTH,
) -> DataFrame:
    """For each ``term`` in ``queries``, return the most frequent words and hashtags in the posts that contain it."""
    chunks = without_stop_words(_chunk_posts(corpus), stop_words)
    posts = chunks.selectExpr("held AS tokens", "tokens AS partners", "copies")
    return _top_terms_per_kind(
        _count_pairs(posts, queries, "term", mutual=True), ["query"], limit
    )


def recommend_for_term(
    corpus: DataFrame, term: str, stop_words: DataFrame, limit: int = LIST_LENGTH
) -> DataFrame:
    """Like ``recommend`` for a single term, which needs no query join. Also adds each hashtag's ``url``."""
    top = _top_terms_per_kind(
        exclude_stop_words(count_terms(filter_by_token(corpus, term)), stop_words),
        [],
        limit,
    )
    return top.withColumn(
        "url", when(col("kind") == hashtags.HASHTAG, hashtags.page_url("term"))
    )


def top_hashtags_by(
    corpus: DataFrame, group_col: str, limit: int = LIST_LENGTH
) -> DataFrame:
    """Return the most frequent hashtags among each group's tokens."""
    tags = corpus.select(group_col, explode("tokens").alias("hashtag")).where(
        hashtags.starts_with_mark("hashtag")
    )
    return most_frequent(tags, [group_col], "hashtag", limit)


def top_hashtags_with_lift(
    posts: DataFrame, group_col: str, limit: int = LIST_LENGTH
) -> DataFrame:
    """Return each group's most frequent ``hashtag`` values with ``lift``: in-group share divided by overall share."""
    counts = checkpoint(
        posts.groupBy(group_col, "hashtag").agg(count("*").alias("post_count"))
    )
    top = top_counts(counts, [group_col], "hashtag", limit, "post_count")
    for key, total_col in ((group_col, "in_group"), ("hashtag", "with_tag")):
        top = top.join(
            counts.groupBy(key).agg(F.sum("post_count").alias(total_col)), key
        )
    total_posts = counts.agg(F.sum("post_count")).scalar()
    lift = (col("post_count") / col("in_group")) / (col("with_tag") / total_posts)
    return top.select(group_col, "rank", "hashtag", "post_count", lift.alias("lift"))


def top_hashtags_per_word(
    corpus: DataFrame,
    stop_words: DataFrame,
    min_count: int = MIN_COUNT,
    limit: int = LIST_LENGTH,
) -> DataFrame:
    """Return ``top_hashtags`` for every frequent word, with ``word_posts``, the number of posts containing it."""
    word_counts = count_terms_and_posts(corpus, min_count).where(
        hashtags.is_word("term")
    )
    words = checkpoint(
        exclude_stop_words(word_counts, stop_words).select("term", "post_count")
    )
    top = top_hashtags(corpus, words, limit).withColumnRenamed("query", "word")
    return top.join(words.toDF("word", "word_posts"), "word")


def suggest_hashtags(
    posts: DataFrame, corpus: DataFrame, stop_words: DataFrame, limit: int = LIST_LENGTH
) -> DataFrame:
    """Add ``suggestions`` to each post: up to ``limit`` structs of ``term`` and ``score``, highest score first.

    Each word is mapped to a list of its top hashtags in ``corpus``. A hashtag's score is the sum of its
    counts across the lists of the post's distinct words.
    """
    rows = with_row_id(posts, "_row")
    terms = (
        rows.select(explode("tokens").alias("term"))
        .where(hashtags.is_word("term"))
        .distinct()
    )
    top = top_hashtags(corpus, checkpoint(exclude_stop_words(terms, stop_words)), limit)
    tag_lists = checkpoint(
        top.groupBy("query").agg(
            collect_list(struct("hashtag", "occurrences")).alias("list")
        )
    )

    # Spark would size partitions by bytes, which ignores that each word later explodes into a list of candidates.
    max_candidates = limit * (rows.agg(F.sum(array_size("tokens"))).first()[0] or 0)
    num_partitions = max(
        get_parallelism(rows), math.ceil(max_candidates / TASK_CANDIDATES.of(rows))
    )
    word = explode(array_distinct("tokens")).alias("query")
    if fits_broadcast(tag_lists):
        # Repartition by post before exploding, so the aggregation below needs no further shuffle.
        joined = (
            rows.repartition(num_partitions, "_row")
            .select("_row", word)
            .join(broadcast(tag_lists), "query")
        )
    else:
        joined = lookup_join(
            rows.select("_row", word), tag_lists, ["query"]
        ).repartition(num_partitions, "_row")
    scores = (
        joined.select("_row", inline("list"))
        .groupBy("_row", col("hashtag").alias("term"))
        .agg(F.sum("occurrences").alias("score"))
    )
    return with_ranked_list(
        rows,
        top_counts(scores, ["_row"], "term", limit, "score"),
        "_row",
        "suggestions",
    )
