"""Find every fixed-width word window that duplicates an earlier one, without shuffling one row per word.

A window's *anchor* is its minimizer: the minimum hash of the shorter n-grams in it. Equal windows therefore have
equal anchors. Consecutive windows with the same anchor form a *segment*. A segment with a unique anchor contains
no duplicates, and a segment equal to an earlier one contains only duplicates. Only the remaining segments, at the
boundaries of copied passages and in periodic text, are compared window by window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, struct

from tagloom.functions.matrices import as_list_array
from tagloom.llm.frames import join_results, document_key, join_skewed_aggregate
from tagloom.llm.occurrences import find_duplicate_occurrences
from tagloom.llm.scratch import ScratchSpace
from tagloom.llm.texts import (
    HASH_MULTIPLIER,
    TextBuffer,
    as_struct,
    concat_ranges,
    mix64,
    iter_text_slices,
    sum_between_bounds,
    apply_text_kernel,
)

_SEGMENTS_SCHEMA = (
    "array<struct<start: int, end: int, digest: long, anchor: long, recurs: boolean>>"
)
_WINDOWS_SCHEMA = "document struct<doc_id: long, content: long>, windows array<struct<start: int, digest: long>>"
_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))


def find_repeated_windows(
    docs: DataFrame, width: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``document, start, end`` spans covering exactly the words in windows that occurred earlier.

    Spans may overlap. Two windows are equal if their ``width`` words are equal, ignoring whitespace between words.
    """
    segments_col = apply_text_kernel(
        lambda batch: _split_into_segments(TextBuffer(batch), width),
        _SEGMENTS_SCHEMA,
        col("text"),
    )
    segments = scratch.store(
        docs.select(document_key(), segments_col.alias("pieces")).select(
            "document", inline("pieces")
        )
    )
    candidates = scratch.store(_filter_repeated_anchors(segments))
    scratch.drop(segments)

    first_occurrence = F.min(
        struct("document", "start", "end", "anchor", "recurs")
    ).alias("first")
    distinct_segments = scratch.store(
        candidates.groupBy("digest").agg(first_occurrence).select("first.*")
    )
    spans = collect_list(struct("start", "end")).alias("spans")
    unresolved_spans = scratch.store(
        _filter_repeated_anchors(distinct_segments).groupBy("document").agg(spans)
    )
    texts = join_results(
        docs.select(document_key(), col("text").cast("string")),
        unresolved_spans,
        "document",
    )
    windows = texts.mapInArrow(
        lambda batches: _hash_windows(batches, width), _WINDOWS_SCHEMA
    )
    duplicate_windows = find_duplicate_occurrences(
        scratch.store(windows.select("document", inline("windows")))
    )
    duplicate_segments = find_duplicate_occurrences(
        candidates.select("document", "start", "end", "digest")
    )
    return duplicate_segments.unionByName(
        duplicate_windows.withColumn("end", col("start") + width)
    ).drop("digest")


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of ``width`` values, computed by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _filter_repeated_anchors(segments: DataFrame) -> DataFrame:
    """Keep segments whose anchor also appears in another segment or repeats within the segment (``recurs``)."""
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(1 + col("recurs").cast("int")).alias("occurrences")
    )
    return join_skewed_aggregate(
        segments, anchor_counts.where("occurrences > 1").select("anchor"), "anchor"
    )


def _rolling_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the rolling hash of each window of ``width`` consecutive word hashes."""
    prefix_sums = np.append(
        np.uint64(0),
        np.cumsum(word_hashes * np.cumprod(np.full(len(word_hashes), HASH_MULTIPLIER))),
    )
    window_sums = prefix_sums[width:] - prefix_sums[:-width]
    return mix64(
        window_sums * np.cumprod(np.full(len(window_sums), _MULTIPLIER_INVERSE))
    )


def _split_into_segments(texts: TextBuffer, width: int) -> pa.ListArray:
    """Return each text's segments as half-open word index ranges that extend to the end of their last window."""
    word_hashes = texts.hashes(texts.words)
    text_indices = texts.words.owners
    # Trade-off: longer n-grams repeat less often by chance, while shorter ones produce fewer segments.
    ngram_size = 1 + 2 * width // 5
    ngram_hashes = _rolling_hashes(word_hashes, ngram_size)
    ngrams_per_window = width - ngram_size + 1
    anchors = sliding_minimum(ngram_hashes, ngrams_per_window)
    window_starts = np.flatnonzero(
        text_indices[: len(anchors)] == text_indices[width - 1 :]
    )
    is_segment_start = np.ones(len(window_starts), bool)
    is_segment_start[1:] = (np.diff(anchors[window_starts]) != 0) | (
        np.diff(text_indices[window_starts]) != 0
    )
    segment_starts = window_starts[is_segment_start]
    bounds = np.append(np.flatnonzero(is_segment_start), len(window_starts))

    window_counts = np.diff(bounds)
    relative_starts = segment_starts - texts.words.bounds[text_indices[segment_starts]]
    ngram_counts = window_counts + ngrams_per_window - 1
    is_anchor = ngram_hashes[concat_ranges(segment_starts, ngram_counts)] == np.repeat(
        anchors[segment_starts], ngram_counts
    )
    segments = as_struct(
        start=relative_starts.astype(np.int32),
        end=(relative_starts + window_counts + width - 1).astype(np.int32),
        digest=sum_between_bounds(
            _rolling_hashes(word_hashes, width)[window_starts], bounds
        ).view(np.int64),
        anchor=anchors[segment_starts].view(np.int64),
        recurs=sum_between_bounds(is_anchor, np.append(0, np.cumsum(ngram_counts))) > 1,
    )
    return as_list_array(
        segments, np.bincount(text_indices[segment_starts], minlength=len(texts))
    )


def _hash_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the start index and digest of every window within each document's ``spans``."""
    for docs in (
        batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
    ):
        texts, spans, span_counts = (
            TextBuffer(docs["text"]),
            docs["spans"].flatten(),
            docs["spans"].value_lengths().to_numpy(),
        )
        span_starts, span_ends = (
            spans.field(name).to_numpy() for name in ("start", "end")
        )
        windows_per_span = span_ends - span_starts - width + 1
        starts = concat_ranges(span_starts, windows_per_span)
        windows_per_doc = sum_between_bounds(
            windows_per_span, np.append(0, np.cumsum(span_counts))
        )
        absolute_starts = starts + np.repeat(texts.words.bounds[:-1], windows_per_doc)
        digests = _rolling_hashes(texts.hashes(texts.words), width)[absolute_starts]
        windows = as_struct(
            start=starts.astype(np.int32), digest=digests.view(np.int64)
        )
        yield pa.record_batch(
            {
                "document": docs["document"],
                "windows": as_list_array(windows, windows_per_doc),
            }
        )
