"""Tokenization and cleaning of post text. Null text is treated as empty throughout."""

import operator
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    contains,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    translate,
    when,
)

from tagloom.functions.columns import ColumnOrName

#: Unicode whitespace, for use inside a regex character class.
WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
NON_ASCII = r"[^\x00-\x7f]"

#: Punctuation stripped from stored and training text. Excludes ``#``, ``!`` and ``?``.
MINOR_PUNCTUATION = "\"/\\|}{[]@^*+-.,`)(:;'"
#: Symbols that are padded with a space on each side to separate them from words.
PADDED_SYMBOLS = '"/\\|}{[]@^*+-.`!?='
#: Fragments of byte escapes such as ``\xe2\x80``, left in the text by incorrect decoding.
ESCAPE_RESIDUE = ("xe", "xf", "x8", "xc")
#: Tokens that contain one of these are links, mentions or HTML entities.
NOISE_MARKERS = ("http", "@", "&")
RETWEET_MARKER = "RT"

# Fast path: most posts are printable ASCII, and this check is much cheaper than the replacements it skips.
_PRINTABLE_ASCII_PATTERN = r"\A[ -~]*\z"


def _regex_char_class(characters: str) -> str:
    return "[" + "".join("\\" + character for character in characters) + "]"


def null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def tokens(text: ColumnOrName) -> Column:
    """Split on Unicode whitespace into non-empty tokens."""
    return regexp_extract_all(null_to_empty(text), lit(f"[^{WHITE_SPACE}]+"), 0)


def join_tokens(token_list: ColumnOrName) -> Column:
    return array_join(token_list, " ")


def contains_any(token: Column, substrings: Sequence[str]) -> Column:
    return reduce(
        operator.or_,
        (token.contains(substring) for substring in substrings),
        lit(False),
    )


def tokens_containing(text: ColumnOrName, substring: str) -> Column:
    """Return the tokens that contain ``substring``, skipping tokenization for texts without it."""
    matching_tokens = F.filter(tokens(text), lambda token: token.contains(substring))
    return when(contains(text, lit(substring)), matching_tokens).otherwise(array())


def tokens_without(text: ColumnOrName, substrings: Sequence[str]) -> Column:
    """Return the tokens that contain none of ``substrings``."""
    return F.filter(tokens(text), lambda token: ~contains_any(token, substrings))


def to_ascii(text: ColumnOrName) -> Column:
    """Remove all non-ASCII characters."""
    return regexp_replace(text, NON_ASCII, "")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` strips only spaces."""
    return regexp_replace(
        null_to_empty(text),
        rf"\A[{WHITE_SPACE}]+|(?<![{WHITE_SPACE}])[{WHITE_SPACE}]++\z",
        "",
    )


def _split_on_spaces(text: Column) -> Column:
    return array_remove(split(text, " "), "")


def denoise(text: ColumnOrName) -> Column:
    """Drop ``RT``, links, mentions and HTML entities, then remove non-ASCII characters.

    Non-ASCII characters are removed last, so an emoji between two words leaves two spaces.
    """

    def join_clean_tokens(token_list: Column) -> Column:
        return join_tokens(
            F.filter(
                array_remove(token_list, RETWEET_MARKER),
                lambda token: ~token.contains("@"),
            )
        )

    # Normalize every noise marker to @ so that each token needs only one check.
    normalized = text = null_to_empty(text)
    for marker in NOISE_MARKERS:
        normalized = (
            normalized if marker == "@" else replace(normalized, lit(marker), lit("@"))
        )
    return when(
        text.rlike(_PRINTABLE_ASCII_PATTERN),
        join_clean_tokens(_split_on_spaces(normalized)),
    ).otherwise(to_ascii(join_clean_tokens(tokens(normalized))))


def denoise_sql(column: str) -> str:
    """Return ``denoise`` as a Spark SQL expression, so that it can be persisted in an ML pipeline."""
    tokens_sql = f"regexp_extract_all(coalesce({column}, ''), r'[^{WHITE_SPACE}]+', 0)"
    is_clean_sql = (
        f"token != '{RETWEET_MARKER}' AND token NOT RLIKE '{'|'.join(NOISE_MARKERS)}'"
    )
    return f"regexp_replace(array_join(filter({tokens_sql}, token -> {is_clean_sql}), ' '), r'{NON_ASCII}', '')"


def strip_punctuation(text: ColumnOrName) -> Column:
    """Remove all ASCII punctuation, including ``#``, and leave spaces unchanged."""
    return regexp_replace(null_to_empty(text), r"\p{Punct}", "")


def strip_minor_punctuation(text: ColumnOrName) -> Column:
    """Remove ``MINOR_PUNCTUATION`` and collapse repeated spaces. This preserves hashtags but not emoticons."""
    return regexp_replace(
        regexp_replace(null_to_empty(text), _regex_char_class(MINOR_PUNCTUATION), ""),
        "  +",
        " ",
    )


def pad_symbols(text: ColumnOrName) -> Column:
    """Pad ``PADDED_SYMBOLS`` with one space on each side, and apostrophes with two."""
    padded = regexp_replace(
        null_to_empty(text), _regex_char_class(PADDED_SYMBOLS), " $0 "
    )
    return replace(padded, lit("'"), lit("  '  "))


def drop_tokens_containing(text: ColumnOrName, substrings: Sequence[str]) -> Column:
    """Drop the tokens that contain any of ``substrings`` and join the rest with single spaces."""
    return join_tokens(tokens_without(text, substrings))


def to_readable_text(raw_text: ColumnOrName) -> Column:
    """Denoise and lowercase the text, preserving punctuation."""
    return lower(denoise(raw_text))


def _pad_remaining_symbols(text: Column) -> Column:
    """Pad ``!``, ``?`` and ``=``. Equivalent to ``pad_symbols`` once ``MINOR_PUNCTUATION`` has been stripped."""
    for symbol in sorted(set(PADDED_SYMBOLS) - set(MINOR_PUNCTUATION)):
        text = replace(text, lit(symbol), lit(f" {symbol} "))
    return text


def to_storable_text(readable_text: ColumnOrName) -> Column:
    """Normalize ``to_readable_text`` output for storage and training: strip minor punctuation and pad symbols."""
    return _pad_remaining_symbols(strip_minor_punctuation(readable_text))


def training_tokens(raw_text: ColumnOrName) -> Column:
    """Compute ``tokens(to_storable_text(to_readable_text(raw_text)))`` in fewer passes over the text."""
    stripped = regexp_replace(
        to_readable_text(raw_text), _regex_char_class(MINOR_PUNCTUATION), ""
    )
    return _split_on_spaces(_pad_remaining_symbols(stripped))


def may_hold(raw_text: ColumnOrName, term: str) -> Column:
    """Cheaply prefilter for ``term`` in ``training_tokens``, with possible false positives but no false negatives.

    Cleaning never removes ASCII letters or digits from a token, so those of the term must appear in sequence.
    """
    alnum_chars = (
        character for character in term if character.isascii() and character.isalnum()
    )
    return null_to_empty(raw_text).rlike("(?i)" + r"[^a-z0-9 ]*+".join(alnum_chars))
