"""Operators on a corpus: any DataFrame with a ``tokens`` column. Other columns pass through."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    posexplode,
    size,
    sqrt,
    when,
    xxhash64,
    zip_with,
)

from tagloom.functions import hashtags, text
from tagloom.functions.columns import ColumnOrName, evaluate_once, uniform
from tagloom.operators.lookups import lookup_join, lookup_tokens
from tagloom.operators.ranking import number_copies, number_rare_copies, number_rows
from tagloom.operators.sizing import collect_if_small
from tagloom.sources.workspace import checkpoint

MIN_COUNT = 15
SAMPLE_THRESHOLD = 1e-5
SEED = 42


def tokenized(posts: DataFrame) -> DataFrame:
    """Split each post's ``text`` into a ``tokens`` column."""
    return posts.withColumn("tokens", evaluate_once(text.tokens("text")))


def tokenize_raw_posts(posts: DataFrame) -> DataFrame:
    """Add the ``tokens`` that raw posts would have after being cleaned and stored."""
    return posts.withColumn("tokens", evaluate_once(text.training_tokens("text")))


def filter_raw_by_token(posts: DataFrame, term: str) -> DataFrame:
    """Like ``filter_by_token(tokenize_raw_posts(posts), term)``, but skips cleaning posts that cannot match."""
    return filter_by_token(
        tokenize_raw_posts(posts.where(text.may_hold("text", term))), term
    )


def tokenize_posts_containing(posts: DataFrame, substring: str) -> DataFrame:
    """Filter to posts whose text contains ``substring``, then tokenize only those."""
    return tokenized(posts.where(col("text").contains(substring)))


def filter_by_token(corpus: DataFrame, term: str) -> DataFrame:
    """Return the posts that contain ``term`` as a whole token."""
    return corpus.where(array_contains("tokens", term))


def explode_tokens(corpus: DataFrame) -> DataFrame:
    """Return one row per token: the post's ``id``, the zero-based ``position`` and the ``token``."""
    return corpus.select("id", posexplode("tokens").alias("position", "token"))


def without_stop_words(corpus: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove tokens that match a ``word`` in ``stop_words``, preserving order, duplicates and posts left empty."""
    if (stop_word_rows := collect_if_small(stop_words)) is not None:
        words = [row.word for row in stop_word_rows]
        return corpus.withColumn(
            "tokens",
            evaluate_once(F.filter("tokens", lambda token: ~token.isin(words))),
        )
    lookup = stop_words.select(col("word").alias("term"), lit(True).alias("listed"))
    filtered_tokens = array_compact(
        zip_with("tokens", "_stops", lambda token, stop: when(stop.isNull(), token))
    )
    return (
        lookup_tokens(corpus, col("tokens"), lookup, "_stops")
        .withColumn("tokens", evaluate_once(filtered_tokens))
        .drop("_stops")
    )


def exclude_stop_words(
    counts: DataFrame, stop_words: DataFrame, column: str = "term"
) -> DataFrame:
    """Remove stop words with an anti join. The rows should already be aggregated, so that no term is a hot key."""
    return counts.join(stop_words.select(col("word").alias(column)), column, "anti")


def shuffle_with_position(frame: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the rows in random order with a one-based ``position``. Duplicate rows are placed independently.

    The order depends only on the seed and the rows, not on how they are sorted or partitioned.
    """
    keyed = with_random_key(frame, seed)
    return number_rows(keyed, [], ["draw", *frame.columns], "position").drop("draw")


def shuffle_rows(frame: DataFrame, seed: int | None = SEED) -> DataFrame:
    """Like ``shuffle_with_position``, for output that needs no position. A ``None`` seed disables shuffling."""
    return (
        frame
        if seed is None
        else with_random_key(frame, seed).orderBy("draw").drop("draw")
    )


def with_random_key(
    frame: DataFrame, seed: int, numbering_fn: Callable[..., DataFrame] = number_copies
) -> DataFrame:
    """Add ``draw``, a deterministic 64-bit random key. ``numbering_fn`` numbers duplicate rows so their keys differ."""
    random_key = xxhash64(lit(seed), *frame.columns, "_copy")
    return (
        numbering_fn(frame, "_copy")
        .withColumn("draw", evaluate_once(random_key))
        .drop("_copy")
    )


def count_terms(
    corpus: DataFrame, min_count: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Return the terms that occur at least ``min_count`` times, with their ``occurrences``."""
    terms = corpus.select(*by, explode("tokens").alias("term"))
    return (
        terms.groupBy(*by, "term")
        .agg(count("*").alias("occurrences"))
        .where(col("occurrences") >= min_count)
    )


def count_terms_and_posts(corpus: DataFrame, min_count: int = 1) -> DataFrame:
    """Like ``count_terms``, but also returns ``post_count``, the number of posts that contain the term."""
    # Compute both counts in one pass by exploding each post's tokens followed by its distinct tokens.
    exploded_terms = posexplode(concat("tokens", array_distinct("tokens"))).alias(
        "position", "term"
    )
    counts = (
        corpus.select(exploded_terms, size("tokens").alias("length"))
        .groupBy("term")
        .agg(
            expr("count_if(position < length) AS occurrences"),
            expr("count_if(position >= length) AS post_count"),
        )
    )
    return counts.where(col("occurrences") >= min_count)


def with_keep_probability(
    counts: DataFrame, threshold: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``keep_probability``: ``sqrt(threshold / relative frequency)``, capped at 1.

    This is the subsampling rule of Mikolov et al. (2013). A threshold of 0 keeps everything.
    """
    if threshold <= 0:
        return counts.withColumn("keep_probability", lit(1.0))
    totals = counts.groupBy(*by).agg(F.sum("occurrences").alias("_total"))
    counts = (
        lookup_join(counts, totals, by)
        if by
        else counts.withColumn("_total", totals.scalar())
    )
    probability = least(
        lit(1.0), sqrt(threshold / (col("occurrences") / col("_total")))
    )
    return counts.withColumn("keep_probability", probability).drop("_total")


def subsample_array(entries: ColumnOrName, *seed_cols: ColumnOrName) -> Column:
    """Sample each struct in an array with its own ``keep_probability``, seeded by ``seed_cols``. Nulls are dropped."""
    return F.filter(
        entries,
        lambda entry, position: uniform(*seed_cols, position)
        < entry["keep_probability"],
    )


def subsample_corpus(
    posts: DataFrame,
    threshold: float = SAMPLE_THRESHOLD,
    min_count: int = MIN_COUNT,
    seed: int = SEED,
) -> DataFrame:
    """Tokenize ``posts``, drop rare terms and subsample frequent ones, sampling each occurrence independently.

    A subsampled term has a relative frequency above ``threshold``, so there are fewer than ``1 / threshold`` of them.
    These are all looked up map-side. Only occurrences of rarer terms are shuffled, to check them against ``min_count``.
    """
    counts = checkpoint(count_terms(tokenized(posts), min_count))
    keep_probs = with_keep_probability(counts, threshold).select(
        "term", col("term").alias("token"), "keep_probability"
    )
    keyed = with_random_key(posts, seed, number_rare_copies)
    max_subsampled_terms = int(1 / threshold) if threshold > 0 else 0
    with_probs = lookup_tokens(
        keyed, text.tokens("text"), keep_probs, "_chances", counts, max_subsampled_terms
    )
    return with_probs.withColumn(
        "tokens", subsample_array("_chances", "draw")["token"]
    ).drop("_chances", "draw")


def vocabulary(
    corpus: DataFrame, min_count: int = MIN_COUNT, threshold: float = SAMPLE_THRESHOLD
) -> DataFrame:
    """Return the terms that a model would learn, ranked by frequency, with each term's ``keep_probability``."""
    frequent_terms = checkpoint(count_terms_and_posts(corpus, min_count))
    ranked = number_rows(
        with_keep_probability(frequent_terms, threshold),
        [],
        [desc("occurrences"), "term"],
        "rank",
    )
    kind = hashtags.kind("term").alias("kind")
    return ranked.select(
        "term", kind, "occurrences", "post_count", "rank", "keep_probability"
    )
