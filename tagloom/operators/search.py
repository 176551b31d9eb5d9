"""Search the corpus for posts that contain any term in a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    exists,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
)
from pyspark.sql.types import BooleanType

from tagloom.functions import text
from tagloom.functions.columns import dictionary
from tagloom.limits import RUN_POSTS
from tagloom.operators.lookups import lookup_join
from tagloom.operators.ranking import (
    RUN_COLUMN,
    split_into_sorted_runs,
    number_rows,
    top_per_key,
)
from tagloom.operators.sizing import fits_broadcast, collect_if_small
from tagloom.sources.workspace import checkpoint

MATCH_ORDER = ("id", "text")
POSTS_PER_TOPIC = 30
SENTENCE_SEPARATOR = " . "

_TERMS_PER_CHUNK = 30


def explode_request_terms(requests: DataFrame) -> DataFrame:
    """Return one ``request_id, term`` row for each distinct non-null element of a request's ``terms``."""
    return requests.select(
        "request_id", explode(array_distinct("terms")).alias("term")
    ).dropna(subset="term")


def distinct_request_terms(requests: DataFrame) -> DataFrame:
    """Return the distinct ``term`` values across all requests, checkpointed for use as a lookup table."""
    return checkpoint(explode_request_terms(requests).select("term").distinct())


def find_matches(
    corpus: DataFrame,
    terms: DataFrame,
    among: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one ``term, id, text`` row for each term and each post that contains it as a token.

    ``among`` restricts the search to a subset of a post's distinct tokens. Columns in ``keep`` are passed through.
    """
    among = array_distinct("tokens") if among is None else among
    posts = corpus.withColumn("text", text.join_tokens("tokens"))
    post_terms = posts.select(explode(among).alias("term"), "id", "text", *keep)
    return lookup_join(post_terms, terms, ["term"], "semi")


def numbered(matches: DataFrame, buckets: int | None = None) -> DataFrame:
    """Add a per-term row number ``hit_no``, ordered by id and text, and the term's ``hit_count`` to each match.

    Pass ``buckets`` if the posts were presorted by ``split_into_sorted_runs``; see ``number_rows``.
    """
    hits = number_rows(matches, ["term"], MATCH_ORDER, "hit_no", "hit_count", buckets)
    return hits.select("term", "hit_no", "id", "text", "hit_count")


def find_numbered_matches(corpus: DataFrame, terms: DataFrame) -> DataFrame:
    """Compute ``numbered(find_matches(corpus, terms))``, sorting the posts before exploding them by term."""
    if not fits_broadcast(terms):
        # Without a broadcast, the join shuffles the matches, which would lose the sort order of the posts.
        return numbered(find_matches(corpus, terms))
    chunks = checkpoint(_find_candidate_chunks(corpus, terms))
    sorted_chunks, buckets = split_into_sorted_runs(
        chunks, MATCH_ORDER, RUN_POSTS.of(chunks)
    )
    matches = find_matches(
        sorted_chunks.withColumn("tokens", split("text", " ")),
        terms,
        among=_slice_token_chunk(),
        keep=[RUN_COLUMN],
    )
    return numbered(matches, buckets)


def _slice_token_chunk() -> Column:
    return F.slice(array_distinct("tokens"), col("start"), _TERMS_PER_CHUNK)


def _find_candidate_chunks(corpus: DataFrame, terms: DataFrame) -> DataFrame:
    """Return ``id, text, start`` for each chunk of a post's distinct tokens that may contain a search term.

    A typical post fits in one chunk. Long posts are split to avoid skew in the number of matches per sorted run.
    """
    chunk_starts = sequence(
        lit(1), greatest(size("tokens"), lit(1)), lit(_TERMS_PER_CHUNK)
    )
    if (term_rows := collect_if_small(terms.select("term").dropna())) is not None:
        may_match = exists(
            _slice_token_chunk(),
            dictionary({row.term: True for row in term_rows}, BooleanType()),
        )
    else:
        may_match = size(_slice_token_chunk()) > 0
    chunks = corpus.withColumn("start", explode(chunk_starts)).where(may_match)
    return chunks.select("id", text.join_tokens("tokens").alias("text"), "start")


def build_topics(matches: DataFrame, limit: int = POSTS_PER_TOPIC) -> DataFrame:
    """Return one row per matched term, with its first ``limit`` matches in the sorted array ``sentences``."""
    top_matches = top_per_key(matches, ["term"], MATCH_ORDER, limit)
    return top_matches.groupBy("term").agg(
        sort_array(collect_list(struct(*MATCH_ORDER))).alias("sentences")
    )


def digests(
    corpus: DataFrame, terms: DataFrame, limit: int = POSTS_PER_TOPIC
) -> DataFrame:
    """Return each term's total ``hit_count`` and a ``digest`` that concatenates its first ``limit`` matching posts."""
    matches = find_matches(corpus, terms)
    counts = matches.groupBy("term").agg(count("*").alias("hit_count"))
    digest = concat(
        array_join(col("sentences.text"), SENTENCE_SEPARATOR), lit(SENTENCE_SEPARATOR)
    )
    return (
        terms.join(counts, "term", "left")
        .join(build_topics(matches, limit), "term", "left")
        .select(
            "term",
            coalesce("hit_count", lit(0)).alias("hit_count"),
            text.null_to_empty(digest).alias("digest"),
        )
    )
