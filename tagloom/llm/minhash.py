"""Shingling, circulant MinHash signatures and exact Jaccard similarity for the texts within a single task.

Circulant MinHash (Li and Li 2022, "C-MinHash") needs two permutations instead of one per signature coordinate. The
first shuffles the set's elements; the second, circularly shifted by one more position per coordinate, ranks them.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tagloom.llm.components import union_groups
from tagloom.llm.texts import (
    HASH_MULTIPLIER,
    TextBuffer,
    concat_ranges,
    mix64,
    iter_text_slices,
    sum_between_bounds,
)

_UNIVERSE_BITS = 20
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHashConfig:
    #: Minimum Jaccard similarity, in percent, for two documents to be linked as near-duplicates.
    percent: int = 80
    shingle_words: int = 5
    #: Signature coordinates per LSH band. Lower values need fewer bands but produce more false-positive candidates.
    band_rows: int = 6
    #: Probability that two documents exactly at the similarity threshold share no band. Determines the number of bands.
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(
                f"A similarity must be above 0 and at most 100 percent: {self.percent}"
            )

    @property
    def bands(self) -> int:
        collision_prob = (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )


class ShingleSets(NamedTuple):
    """Distinct shingle hashes for a batch of texts. Text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a 128-bit digest of each set, as two 64-bit halves, for detecting identical sets."""
        return tuple(
            sum_between_bounds(half, self.bounds).view(np.int64)
            for half in (self.hashes, mix64(self.hashes))
        )


def build_shingle_sets(batch: pa.Array, shingle_size: int) -> ShingleSets:
    """Hash the distinct ``shingle_size``-word shingles of each text, lowercasing ASCII letters only.

    A shorter text yields a single shingle, or none if it has no words.
    """
    # Hashing needs many times more memory than its output, so process the texts in small chunks.
    chunks = [
        _hash_shingles(TextBuffer(batch[rows], fold_case=True), shingle_size)
        for rows in iter_text_slices(batch)
    ]
    sizes = np.concatenate([[0], *(chunk.sizes for chunk in chunks)])
    return ShingleSets(
        np.concatenate([chunk.hashes for chunk in chunks]), np.cumsum(sizes)
    )


def _hash_shingles(texts: TextBuffer, shingle_size: int) -> ShingleSets:
    words = texts.words
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    lengths = np.repeat(words.counts, counts)
    word_hashes = texts.hashes(words)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        hashes = hashes * HASH_MULTIPLIER + word_hashes.take(
            starts + offset, mode="clip"
        ) * (offset < lengths)

    hashes = mix64(hashes)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    for text_hashes in np.split(hashes, bounds[1:-1]):
        text_hashes.sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[bounds[:-1][counts > 0]] = True
    return ShingleSets(
        hashes[is_first], np.searchsorted(np.flatnonzero(is_first), bounds)
    )


def permutations(config: MinHashConfig) -> tuple[np.ndarray, np.ndarray]:
    """Generate the two permutations (4 MB each). The second is wrap-padded so every circular shift is a plain slice."""
    rng = np.random.default_rng(config.seed)
    initial_permutation, ranks = (
        rng.permutation(1 << _UNIVERSE_BITS).astype(np.int32) for _ in range(2)
    )
    return initial_permutation, np.resize(
        ranks, len(ranks) + config.bands * config.band_rows - 1
    )


def compute_signatures(
    sets: ShingleSets, initial_permutation: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return one signature per set. Coordinate ``k`` is the minimum ``ranks[initial_permutation[shingle] + k]`` in the set."""
    shifts = sliding_window_view(ranks, len(ranks) - len(initial_permutation) + 1)
    positions = initial_permutation[sets.hashes >> 64 - _UNIVERSE_BITS].astype(np.intp)
    signatures = np.full(
        (len(sets.sizes), shifts.shape[1]), len(initial_permutation), np.int32
    )
    for signature, set_positions in zip(
        signatures, np.split(positions, sets.bounds[1:-1])
    ):
        for start in range(0, len(set_positions), _SHINGLE_BATCH_SIZE):
            np.minimum(
                signature,
                shifts[set_positions[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                out=signature,
            )
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one row of LSH band keys per signature. Each key hashes the band's index and its coordinates."""
    keys = mix64(np.arange(num_bands, dtype=np.uint64))
    for coordinates in np.hsplit(
        signatures.astype(np.uint64), signatures.shape[1] // num_bands
    ):
        keys = mix64(keys + coordinates)
    return keys.view(np.int64)


def union_similar_sets(
    sets: ShingleSets, band_keys: np.ndarray, roots: np.ndarray, threshold_percent: int
) -> None:
    """Union the sets that share a band key and meet the exact Jaccard threshold, updating ``roots`` in place.

    Sets already in the same group are not compared, so a large cluster of duplicates costs one comparison per member.
    """
    shingles, shingle_ids = np.unique(sets.hashes, return_inverse=True)
    in_current_set = np.zeros(len(shingles), bool)
    sizes = sets.sizes
    for i, current_shingles in enumerate(np.split(shingle_ids, sets.bounds[1:-1])):
        candidates = i + np.flatnonzero(roots[i:] != roots[i])
        candidates = candidates[(band_keys[candidates] == band_keys[i]).any(axis=1)]
        candidates = candidates[
            100 * np.minimum(sizes[candidates], sizes[i])
            >= threshold_percent * np.maximum(sizes[candidates], sizes[i])
        ]
        if not len(candidates):
            continue
        in_current_set[current_shingles] = True
        candidate_shingles = shingle_ids[
            concat_ranges(sets.bounds[candidates], sizes[candidates])
        ]
        overlap = sum_between_bounds(
            in_current_set[candidate_shingles],
            np.concatenate([[0], np.cumsum(sizes[candidates])]),
        )
        in_current_set[current_shingles] = False
        matches = candidates[
            (overlap > 0)
            & (
                100 * overlap
                >= threshold_percent * (sizes[i] + sizes[candidates] - overlap)
            )
        ]
        union_groups(roots, np.full(len(matches), i), matches)
