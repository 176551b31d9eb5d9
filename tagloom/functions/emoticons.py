"""Emoticon-based sentiment labels and their aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, count_if, floor, length, when

from tagloom.functions.columns import ColumnOrName, as_column
from tagloom.functions.text import tokens_containing

SMILEY, FROWNEY = ":)", ":("
POSITIVE, NEGATIVE, NEUTRAL = LABELS = ("pos", "neg", "net")
#: Prefix for label tokens such as ``!pos``, which cannot collide with tokens from cleaned post text.
LABEL_MARKER = "!"


def concat_marker_tokens(text: ColumnOrName, marker: str) -> Column:
    """Concatenate the tokens that contain ``marker``, with no separator."""
    return array_join(tokens_containing(text, marker), "")


def marker_score(text: ColumnOrName, marker: str) -> Column:
    """Floor-divide the total length of tokens containing ``marker`` by its length: ``:)`` scores 1, ``great:)`` 3."""
    return floor(length(concat_marker_tokens(text, marker)) / len(marker))


def polarity_label(polarity: ColumnOrName) -> Column:
    """Map the sign of ``polarity`` to ``pos``, ``neg`` or ``net``."""
    polarity = as_column(polarity)
    return when(polarity > 0, POSITIVE).when(polarity < 0, NEGATIVE).otherwise(NEUTRAL)


def overall_sentiment(
    positive_count: ColumnOrName = POSITIVE, negative_count: ColumnOrName = NEGATIVE
) -> Column:
    """Return the majority sentiment from the two counts; ties are positive."""
    return when(
        as_column(positive_count) >= as_column(negative_count), "Positive :)"
    ).otherwise("Negative :(")


def label_counts(label: ColumnOrName = "label") -> list[Column]:
    """Return aggregates that count the rows per label, aliased ``pos``, ``neg`` and ``net``."""
    label = as_column(label)
    return [count_if(label == name).alias(name) for name in LABELS]
