"""Hashtag detection and extraction.

Three definitions are in use. The feed reports hashtags as *entities*. Indexes and embedding models accept
any token that *contains* ``#``. Count-based recommenders accept only tokens that *start* with it, so they
treat ``c#`` as neither a word nor a hashtag.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    substr,
    transform,
    when,
)

from tagloom.functions.columns import ColumnOrName, as_column
from tagloom.functions.text import null_to_empty

HASHTAG_PREFIX = "#"
WORD, HASHTAG = "word", "hashtag"
HASHTAG_BASE_URL = "https://twitter.com/hashtag/"


def contains_hashtag(term: ColumnOrName) -> Column:
    return as_column(term).contains(HASHTAG_PREFIX)


def starts_with_mark(term: ColumnOrName) -> Column:
    return as_column(term).startswith(HASHTAG_PREFIX)


def is_word(term: ColumnOrName) -> Column:
    return ~contains_hashtag(term)


def kind(term: ColumnOrName) -> Column:
    """Return ``hashtag`` if the term contains ``#``, else ``word``."""
    return when(contains_hashtag(term), HASHTAG).otherwise(WORD)


def strict_kind(term: ColumnOrName) -> Column:
    """Return ``hashtag`` if the term starts with ``#``, ``word`` if it contains no ``#``, else null."""
    return when(starts_with_mark(term), HASHTAG).when(is_word(term), WORD)


def first_hashtag(entities: ColumnOrName = "entities") -> Column:
    """Return the first hashtag entity in its original case and without ``#``, or an empty string if there is none."""
    return null_to_empty(get(as_column(entities)["hashtags"], 0)["text"])


def distinct_hashtags(entities: ColumnOrName = "entities") -> Column:
    """Return the distinct non-empty hashtag entities, lowercased."""
    non_empty_tags = F.filter(
        as_column(entities)["hashtags"]["text"], lambda text: text != ""
    )
    return array_distinct(transform(non_empty_tags, lower))


def append_hashtag(text: ColumnOrName, hashtag: ColumnOrName) -> Column:
    """Append a lowercased hashtag to a text whose ``#`` characters were stripped during cleaning."""
    suffix = when(
        as_column(hashtag) != "", concat(lit(" " + HASHTAG_PREFIX), lower(hashtag))
    )
    return concat_ws("", text, suffix)


def page_url(hashtag: ColumnOrName, base_url: str = HASHTAG_BASE_URL) -> Column:
    """Build a hashtag's page URL from ``base_url`` and the hashtag minus its first character, without URL encoding."""
    return concat(lit(base_url), substr(hashtag, lit(2)))
