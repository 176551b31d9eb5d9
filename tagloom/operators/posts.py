"""Transformations that flatten nested posts and prepare them for storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    create_map,
    explode,
    length,
    lit,
    lower,
    size,
    trim,
)

from tagloom.functions import emoticons, geo, hashtags, text, times
from tagloom.functions.columns import evaluate_once
from tagloom.operators.ranking import number_rows, top_per_key
from tagloom.operators.regions import with_state
from tagloom.sources.workspace import checkpoint


def denoised(posts: DataFrame) -> DataFrame:
    """Apply ``text.denoise`` to each post's ``text``."""
    return posts.withColumn("text", evaluate_once(text.denoise("text")))


def with_emoticon_sentiment(posts: DataFrame) -> DataFrame:
    """Add the scores ``smiley`` and ``frowney``, their difference ``sent_val`` and its label ``sent_lab``."""
    scores = {
        "smiley": emoticons.marker_score("text", emoticons.SMILEY),
        "frowney": emoticons.marker_score("text", emoticons.FROWNEY),
    }
    return (
        posts.withColumns(scores)
        .withColumn("sent_val", col("smiley") - col("frowney"))
        .withColumn("sent_lab", emoticons.polarity_label("sent_val"))
    )


def with_creation_day(posts: DataFrame) -> DataFrame:
    """Add ``day``, the UTC creation date, and drop posts whose creation time cannot be parsed."""
    return posts.withColumn(
        "day", evaluate_once(times.utc_date(times.parse_created_at()))
    ).where(col("day").isNotNull())


def with_first_hashtag(posts: DataFrame) -> DataFrame:
    """Add ``hashtag``, the first hashtag reported by the feed in lower case, and drop posts without one."""
    first_hashtag = hashtags.first_hashtag()
    return posts.where(first_hashtag != "").withColumn("hashtag", lower(first_hashtag))


def flatten(
    posts: DataFrame, centroids: DataFrame | None = None, remove_noise: bool = True
) -> DataFrame:
    """Build the flat post table: one row per post, with state, time, first hashtag and emoticon sentiment."""
    posts = (
        denoised(posts)
        if remove_noise
        else posts.withColumn("text", text.null_to_empty("text"))
    )
    flat = with_state(posts, centroids).select(
        "id",
        "text",
        "lang",
        "retweeted",
        geo.coordinates().alias("place"),
        "state",
        "created_at",
        times.parse_created_at().alias("time_obj"),
        hashtags.first_hashtag().alias("hashtag"),
    )
    return with_emoticon_sentiment(flat)


def with_clean_texts(posts: DataFrame) -> DataFrame:
    """Add ``orig_text`` (punctuation kept), ``stored_text`` (for storage) and its trimmed form ``corpus_text``."""
    return (
        posts.withColumn("orig_text", text.to_readable_text("text"))
        .withColumn("stored_text", text.to_storable_text("orig_text"))
        .withColumn("corpus_text", trim("stored_text"))
    )


def clean_for_storage(posts: DataFrame) -> DataFrame:
    """Clean each post's ``text`` for the stored-posts table."""
    return posts.withColumn(
        "text", text.to_storable_text(text.to_readable_text("text"))
    )


def deduplicate_by_id(posts: DataFrame) -> DataFrame:
    """Keep one row per id, preferring the longest text because redelivered posts may be truncated."""
    order = [length("text").desc(), "text", asc_nulls_last("created_at")]
    return top_per_key(posts, ["id"], order, 1, "_rank").drop("_rank")


def drop_tokens_containing(
    posts: DataFrame, substrings: Sequence[str] = text.ESCAPE_RESIDUE
) -> DataFrame:
    """Drop tokens containing any of the substrings, then non-ASCII characters. ``dropped`` counts removed tokens."""
    filtered_tokens = F.filter(
        "_tokens", lambda token: ~text.contains_any(token, substrings)
    )
    return (
        posts.withColumn("_tokens", text.tokens("text"))
        .withColumn("_kept", filtered_tokens)
        .withColumns(
            {
                "text": text.to_ascii(text.join_tokens("_kept")),
                "dropped": size("_tokens") - size("_kept"),
            }
        )
        .drop("_tokens", "_kept")
    )


def count_by_length(posts: DataFrame) -> DataFrame:
    """Count posts by text length in code points, for the ``raw`` and ``denoised`` stages."""
    length_by_stage = create_map(
        lit("raw"),
        length(text.null_to_empty("text")),
        lit("denoised"),
        length(text.denoise("text")),
    )
    lengths = posts.select(explode(length_by_stage).alias("stage", "text_len"))
    return lengths.groupBy("stage", "text_len").agg(count("*").alias("post_count"))


def get_batch_midpoints(posts: DataFrame, batch_col: str, order_col: str) -> DataFrame:
    """Return each batch's ``post_count`` and its middle post's ``id`` and ``created_at`` (third of four or five)."""
    numbered = number_rows(
        checkpoint(posts.select(batch_col, order_col, "id", "created_at")),
        [batch_col],
        [order_col],
        "_number",
        "post_count",
    )
    return numbered.where("_number = post_count div 2 + 1").select(
        batch_col, "post_count", "id", "created_at"
    )
