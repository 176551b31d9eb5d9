"""Quality rules based on repetition coverage: the fraction of a text made up of duplicate n-grams and lines.

The default thresholds come from Rae et al. 2021, "Scaling Language Models", table A1. Each document is evaluated
independently in a single pass, without a shuffle.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from tagloom.llm.frames import with_struct_fields
from tagloom.llm.texts import (
    HASH_MULTIPLIER,
    TextBuffer,
    as_struct,
    mix64,
    sum_between_bounds,
    apply_text_kernel,
)

#: Characters that are rare in prose and common in markup and spam.
SYMBOLS = "#*$%&|<>"
#: Window size, in words, used to compute ``n_repeat_words``.
WINDOW_WORDS = 3

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    min_words: int = 50
    #: Maximum percentage of words in three-word windows that occur more than once in the text.
    repeat_word_percent: int = 50
    #: Maximum fraction of line characters in lines that duplicate an earlier line.
    line_coverage: float = 0.20
    #: Maximum fraction of word characters in n-grams that duplicate an earlier n-gram, keyed by n.
    ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )

    @property
    def coverage_limits(self) -> dict[str, float]:
        ngram_limits = {
            f"dup_{n}gram_coverage": limit
            for n, limit in sorted(self.ngram_coverage.items())
        }
        return {"dup_line_coverage": self.line_coverage, **ngram_limits}


def apply_repetition_rules(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics, computed over each full text, and the results of the quality rules.

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line)
      and ``n_repeat_words`` (words in three-word windows that occur more than once, including the first occurrence).
    - ``dup_line_coverage`` and ``dup_<n>gram_coverage``: see ``RepetitionRules``. Overlaps are counted once.
    - ``base_failed``: the text has too few words, or too many words in repeated windows.
    - ``failed_rule``: the first rule that failed, or null. ``kept``: all rules passed.

    Null text is treated as empty: all its metrics are 0 and it fails ``min_words``. Duplicate rows get identical
    results. Empty input produces empty output.
    """
    limits = rules.coverage_limits
    return_schema = ", ".join(
        [
            *(f"{name} long" for name in _COUNT_COLUMNS),
            *(f"{name} double" for name in limits),
        ]
    )
    metrics = apply_text_kernel(
        lambda batch: _compute_metrics(TextBuffer(batch), rules),
        return_schema,
        col("text"),
    )
    violations = {
        "min_words": col("n_words") < rules.min_words,
        "repeat_words": 100 * col("n_repeat_words")
        > rules.repeat_word_percent * col("n_words"),
        **{name: col(name) > limit for name, limit in limits.items()},
    }
    failed_rule = coalesce(
        *(when(is_violated, name) for name, is_violated in violations.items())
    )
    base_failed = violations["min_words"] | violations["repeat_words"]
    result_columns = {
        "base_failed": base_failed,
        "failed_rule": failed_rule,
        "kept": failed_rule.isNull(),
    }
    return with_struct_fields(docs, metrics).withColumns(result_columns)


class Repeats(NamedTuple):
    """Sorted positions of items repeated within a text: ``every`` includes first occurrences, ``later`` omits them."""

    every: np.ndarray
    later: np.ndarray


def find_repeated_lines(texts: TextBuffer) -> Repeats:
    return find_repeats(texts.hashes(texts.lines), texts.lines.owners)


def find_repeated_ngrams(
    texts: TextBuffer, max_n: int
) -> Iterator[tuple[int, Repeats]]:
    """Yield the starting word positions of repeated n-grams for each n from 1 to ``max_n``.

    An n-gram's hash is computed incrementally from the hash of its (n - 1)-word prefix. An n-gram can only repeat
    if both its prefix and its (n - 1)-word suffix do, so for typical text almost all candidates are pruned after n = 2.
    """
    word_hashes = texts.hashes(texts.words)
    text_indices = texts.words.owners
    starts = np.arange(len(word_hashes))
    hashes = word_hashes
    for n in range(1, max_n + 1):
        repeated, duplicates = find_repeats(hashes, text_indices[starts])
        yield n, Repeats(starts[repeated], starts[duplicates])
        starts = starts[repeated]
        hashes = hashes[repeated]
        extendable = np.flatnonzero(
            (np.diff(starts) == 1) & (np.diff(text_indices[starts]) == 0)
        )
        starts, hashes = (
            starts[extendable],
            hashes[extendable] * HASH_MULTIPLIER + word_hashes[starts[extendable] + n],
        )


def find_repeats(hashes: np.ndarray, text_indices: np.ndarray) -> Repeats:
    keys = hashes + mix64(text_indices.astype(np.uint64))
    order = np.argsort(keys)
    equals_next = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(keys), bool)
    is_repeated[order[equals_next]] = is_repeated[order[equals_next + 1]] = True
    repeated = np.flatnonzero(is_repeated)
    return Repeats(
        repeated, np.delete(repeated, np.unique(keys[repeated], return_index=True)[1])
    )


def compute_coverage(
    starts: np.ndarray, n: int, prefix_sums: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return, per text, the total size of the items covered by the ``n``-item windows beginning at ``starts``.

    ``prefix_sums[i]`` is the total size of the items before item ``i``.
    """
    ends = np.minimum(starts + n, np.append(starts, len(prefix_sums))[1:])
    return sum_between_bounds(
        prefix_sums[ends] - prefix_sums[starts], np.searchsorted(starts, bounds)
    )


def _compute_metrics(texts: TextBuffer, rules: RepetitionRules) -> pa.StructArray:
    words, lines = texts.words, texts.lines
    word_char_sums, line_char_sums = (
        np.concatenate([[0], np.cumsum(texts.characters(spans))])
        for spans in (words, lines)
    )
    ngram_repeats = dict(
        find_repeated_ngrams(texts, max([WINDOW_WORDS, *rules.ngram_coverage]))
    )
    duplicate_lines = find_repeated_lines(texts).later
    symbol_offsets = np.flatnonzero(
        np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS.encode()])
    )

    def coverage_ratio(
        starts: np.ndarray, n: int, prefix_sums: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        return compute_coverage(starts, n, prefix_sums, bounds) / np.maximum(
            np.diff(prefix_sums[bounds]), 1
        )

    coverages = [
        coverage_ratio(duplicate_lines, 1, line_char_sums, lines.bounds),
        *(
            coverage_ratio(ngram_repeats[n].later, n, word_char_sums, words.bounds)
            for n in sorted(rules.ngram_coverage)
        ),
    ]
    return as_struct(
        n_words=words.counts,
        word_chars=np.diff(word_char_sums[words.bounds]),
        n_symbols=np.diff(np.searchsorted(symbol_offsets, texts.offsets)),
        n_dup_lines=np.diff(np.searchsorted(duplicate_lines, lines.bounds)),
        n_repeat_words=compute_coverage(
            ngram_repeats[WINDOW_WORDS].every,
            WINDOW_WORDS,
            np.arange(len(word_char_sums)),
            words.bounds,
        ),
        **dict(zip(rules.coverage_limits, coverages)),
    )
