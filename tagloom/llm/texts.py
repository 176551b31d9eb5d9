"""Vectorised tokenisation and hashing over a batch of texts stored as a single NumPy byte array."""

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from tagloom.llm.memory import retain_freed_memory

#: Regular expression that matches one word.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Multiplier for all rolling hashes: an odd number near 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Bytes of text per kernel call, sized for the CPU caches, and the approximate memory the kernel's arrays then use.
_SLICE_BYTES, _SLICE_MEGABYTES = 1 << 19, 48
_HASH_STRIDE_BYTES = 8


class Spans(NamedTuple):
    """Byte ranges in ``TextBuffer.data``. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of spans in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """Index of the text that contains each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


class TextBuffer:
    """The concatenated UTF-8 bytes of a batch of texts, with nulls treated as empty.

    A newline is appended to each text so that words and lines never cross text boundaries.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        raw = texts.cast(pa.large_binary()).fill_null(b"")
        empty = pa.scalar(b"", raw.type)
        newline = pa.scalar(b"\n", raw.type)
        self.data, self.offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(raw, empty, newline)
        )
        if fold_case:
            self.data = (
                self.data | in_ascii_range(self.data, "A", "Z").view(np.uint8) << 5
            )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def words(self) -> Spans:
        in_word = ~((self.data == ord(" ")) | in_ascii_range(self.data, "\t", "\r"))
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return self.spans(starts, ends)

    @cached_property
    def lines(self) -> Spans:
        """Spans of the non-blank lines."""
        ends = np.flatnonzero(self.data == ord("\n"))
        starts = np.concatenate([[0], ends + 1])[:-1]
        has_word = np.diff(np.searchsorted(self.words.starts, ends), prepend=0) > 0
        return self.spans(starts[has_word], ends[has_word])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, spans: Spans) -> np.ndarray:
        return hash_bytes(self.data, spans.starts, spans.ends)

    def characters(self, spans: Spans) -> np.ndarray:
        """Count the code points in each span."""
        return self._characters_up_to[spans.ends] - self._characters_up_to[spans.starts]

    @cached_property
    def _characters_up_to(self) -> np.ndarray:
        return np.cumsum(self.data & 0xC0 != 0x80, dtype=np.int32)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    if not len(values) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes from ``first`` to ``last`` inclusive. Smaller bytes underflow and are excluded."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers in which every bit affects all others."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range of ``data``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(_HASH_STRIDE_BYTES, np.uint8)])
    chunk_view = np.ndarray(len(data), "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        # The remaining byte count encodes both the chunk's position and the length of a partial final chunk.
        remaining = remaining.astype(np.uint64)
        content = chunk_view[positions] << 8 * (
            _HASH_STRIDE_BYTES - np.minimum(remaining, _HASH_STRIDE_BYTES)
        )
        return mix64(content + remaining * HASH_MULTIPLIER)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > _HASH_STRIDE_BYTES)
    n_tails = (lengths[long_spans] - 1) // _HASH_STRIDE_BYTES
    offsets = _HASH_STRIDE_BYTES * concat_ranges(np.ones_like(n_tails), n_tails)
    tails = hash_chunks(
        np.repeat(starts[long_spans], n_tails) + offsets,
        np.repeat(lengths[long_spans], n_tails) - offsets,
    )
    hashes[long_spans] += np.add.reduceat(tails, np.cumsum(n_tails) - n_tails)
    return hashes


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def sum_between_bounds(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean ``values`` between each pair of consecutive ``bounds``."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])


def iter_text_slices(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of similar byte size. Each exceeds ``target_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    total = int(sizes.sum())
    splits = np.linspace(0, total, -(-total // target_bytes) + 1)
    return (
        slice(*pair)
        for pair in pairwise(
            np.unique(np.searchsorted(np.cumsum(sizes) - sizes, splits)).tolist()
        )
    )


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column,
    slice_bytes: int = _SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF, one slice at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        retain_freed_memory(_SLICE_MEGABYTES)
        return (
            kernel(batch[rows])
            for batch in batches
            for rows in iter_text_slices(batch, slice_bytes)
        )

    # The UDF is deterministic. The flag only stops Spark from re-evaluating it for each filter that references it.
    return arrow_udf(apply, return_type).asNondeterministic()(text.cast("string"))


def valid_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 replaced by U+FFFD, for kernels that decode characters."""
    return make_valid_utf8(col("text").cast("string"))


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
