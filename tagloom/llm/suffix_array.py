"""Word-level suffix array over one shard of texts, with vectorised binary search for the suffixes of other texts.

Suffixes are sorted by prefix doubling (Manber and Myers 1993); each round re-sorts only those that are still tied. The
suffixes that share a prefix form an *interval* of the array. Given the intervals of two phrases, one binary search
finds the interval of their concatenation, regardless of their length. Phrases are therefore matched in chunks of 1, 2,
4... words, and a match of ``n`` words takes about ``2 log n`` searches. Words are compared exactly, not by hash.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tagloom.llm.texts import TextBuffer, in_ascii_range


class WordSequence(NamedTuple):
    """Texts encoded as one sequence of word IDs. A word is a run of ASCII letters, digits and non-ASCII characters.

    Each text ends with a unique sentinel ID above the vocabulary's range, so matches cannot cross text boundaries.
    """

    numbers: np.ndarray
    #: Start offset of each text, followed by the end offset of the last one.
    bounds: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, batch: pa.Array) -> Self:
        """Tokenise and dictionary-encode a batch of texts, lower-casing ASCII letters. Nulls are treated as empty."""
        texts = TextBuffer(batch, fold_case=True)
        in_word = (
            in_ascii_range(texts.data, "a", "z")
            | in_ascii_range(texts.data, "0", "9")
            | (texts.data > 127)
        )
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        buffers = (
            None,
            pa.py_buffer(np.append(0, np.cumsum(ends - starts))),
            pa.py_buffer(texts.data[in_word]),
        )
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        bounds = np.searchsorted(starts, texts.offsets)
        sentinels = np.arange(len(texts) + 1)
        word_ids = np.insert(
            encoded.indices.to_numpy(),
            bounds[1:],
            len(encoded.dictionary) + sentinels[:-1],
        )
        return cls(word_ids, bounds + sentinels, encoded.dictionary)

    @property
    def counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.diff(self.bounds) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.bounds, positions, "right") - 1


class Matches(NamedTuple):
    """The match length in words and the matching suffix array interval for each query suffix."""

    lengths: np.ndarray
    #: Two rows: the start rank (inclusive) and end rank (exclusive) of each interval.
    intervals: np.ndarray


class SuffixArray:
    """``places`` holds the suffix start positions in sorted order, and ``ranks`` is its inverse permutation."""

    def __init__(self, words: WordSequence):
        self.words = words
        self.places, self.ranks = _sort_suffixes(words.numbers)

    def narrowed(
        self,
        intervals: np.ndarray,
        lengths: np.ndarray | int,
        next_intervals: np.ndarray,
    ) -> np.ndarray:
        """Narrow the intervals of phrases of ``lengths`` words to those followed by the ``next_intervals`` phrases."""
        low, high, offsets = (
            np.tile(row, 2)
            for row in (*intervals, np.broadcast_to(lengths, intervals.shape[1]))
        )
        targets = next_intervals.ravel()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_before = (
                self.ranks[self.places[middle] + offsets[active]] < targets[active]
            )
            low[active[is_before]], high[active[~is_before]] = (
                middle[is_before] + 1,
                middle[~is_before],
            )
            active = active[low[active] < high[active]]
        return low.reshape(2, -1)


class PatternSearch:
    """Finds occurrences of the suffixes of ``patterns`` in a suffix array."""

    def __init__(self, index: SuffixArray, patterns: WordSequence):
        self.index, corpus = index, index.words
        # Out-of-vocabulary words and sentinels map to the first unused ID, whose interval is empty.
        unknown_id = len(corpus.vocabulary) + len(corpus.counts)
        first_ranks = np.append(
            0, np.cumsum(np.bincount(corpus.numbers, minlength=unknown_id + 1))
        ).astype(np.int32)
        id_map = (
            pc.index_in(patterns.vocabulary, corpus.vocabulary)
            .fill_null(unknown_id)
            .to_numpy()
        )
        word_ids = np.append(id_map, unknown_id).take(patterns.numbers, mode="clip")

        #: Level ``k`` holds, for every pattern position, the interval of the ``2 ** k`` words starting there.
        self.levels = []
        intervals = first_ranks[np.array([word_ids, word_ids + 1])]
        while len(matched := np.flatnonzero(intervals[0] < intervals[1])):
            length = 1 << len(self.levels)
            self.levels.append(previous := intervals)
            matched = matched[
                previous[0, matched + length] < previous[1, matched + length]
            ]
            intervals = np.zeros_like(previous)
            intervals[:, matched] = index.narrowed(
                previous[:, matched], length, previous[:, matched + length]
            )

    def longest(
        self, starts: np.ndarray, max_lengths: np.ndarray | float = np.inf
    ) -> Matches:
        """Find the longest matching prefix, up to ``max_lengths`` words, of each pattern suffix at ``starts``."""
        lengths = np.zeros(len(starts), np.int64)
        intervals = np.tile(
            np.array([[0], [len(self.index.places)]], np.int32), len(starts)
        )
        for level, level_intervals in reversed(list(enumerate(self.levels))):
            chunks = level_intervals[:, starts + lengths]
            candidates = np.flatnonzero(
                (chunks[0] < chunks[1]) & (lengths + (1 << level) <= max_lengths)
            )
            # The first chunk uses its own interval; later chunks narrow the interval matched so far.
            ongoing = candidates[lengths[candidates] > 0]
            chunks[:, ongoing] = self.index.narrowed(
                intervals[:, ongoing], lengths[ongoing], chunks[:, ongoing]
            )
            extended = candidates[chunks[0, candidates] < chunks[1, candidates]]
            intervals[:, extended] = chunks[:, extended]
            lengths[extended] += 1 << level
        return Matches(lengths, intervals)


def _sort_suffixes(word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its inverse. During sorting, tied suffixes share the lowest rank of their group."""
    bits = max(1, int(word_ids.max()).bit_length())
    size = len(word_ids)
    depth, keys = 63 // bits, np.zeros(size, np.int64)
    for offset in range(min(depth, size)):
        keys <<= bits
        keys[: size - offset] |= word_ids[offset:]

    suffixes = np.arange(size, dtype=np.int32)
    ranks = np.empty(size, np.int32)
    tied = np.arange(size, dtype=np.int32)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = reordered = suffixes[tied][order]
        is_first = np.diff(keys[order], prepend=-1) != 0
        ranks[reordered] = np.maximum.accumulate(tied * is_first)
        tied = tied[~(is_first & np.append(is_first[1:], True))]
        # Sentinels are unique, so a suffix that is still tied is longer than ``depth`` and the lookup is in bounds.
        keys = (
            ranks[suffixes[tied]].astype(np.int64) << 32 | ranks[suffixes[tied] + depth]
        )
        depth *= 2
    return suffixes, ranks
