"""Substring deduplication: remove passages that occurred earlier, regardless of line boundaries.

Texts are split by content-defined chunking, with boundaries at local minima of a gear rolling hash. A boundary
depends only on the few surrounding words, so an insertion only shifts nearby boundaries and a copied passage yields
the same chunks in every document. Chunk matching misses the words outside a passage's outermost boundaries, so long
passages are also matched word for word by ``find_repeated_windows``. Only digests and positions are compared.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from tagloom.functions.columns import evaluate_once
from tagloom.functions.matrices import as_list_array
from tagloom.llm.frames import join_results, document_key, nest_rows
from tagloom.llm.occurrences import find_duplicate_occurrences
from tagloom.llm.repeated_windows import find_repeated_windows, sliding_minimum
from tagloom.llm.scratch import ScratchSpace, store
from tagloom.llm.texts import (
    WORD_PATTERN,
    Spans,
    TextBuffer,
    as_struct,
    mix64,
    apply_text_kernel,
)

_CHUNKS_SCHEMA = "array<struct<start: int, end: int, digest: long>>"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"
# A 16-bit gear hash depends only on the last 16 bytes, which is about three words.
_GEAR_BITS = 16


@dataclass(frozen=True)
class ChunkingConfig:
    #: A boundary follows each word whose hash is the minimum within this many words on either side. A chunk between
    #: two such boundaries is therefore longer than the radius, and about twice as long on average.
    radius: int = 4
    #: Minimum number of words for a run of duplicate chunks to be removed. Shorter runs are common phrases.
    min_run_words: int = 13
    #: Maximum words per chunk. If this many words have no boundary, as in periodic text, one is forced after the
    #: word with the minimum hash.
    max_words: int = 16
    #: Duplicate passages of at least this many words are removed in full, regardless of chunk boundaries.
    window_words: int = 51


def remove_repeated_passages(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove runs of chunks and word windows that occurred earlier from ``text``, keeping every row.

    ``removed_spans`` lists the removed passages as zero-based, half-open word index ranges, and ``removed_words``
    counts their words. For passages shorter than a window, words outside the outermost chunk boundaries are kept.
    "Earlier" means in a document with a smaller ``doc_id`` or at a lower position in the same document. Null IDs
    sort first, and different texts with the same ID are ordered by hash. Duplicate rows are treated as one document
    and get identical results. Null, empty and very short texts are unchanged. Empty input produces empty output.
    """
    chunks_col = apply_text_kernel(
        lambda batch: _hash_chunks(TextBuffer(batch), config),
        _CHUNKS_SCHEMA,
        col("text"),
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        chunks = scratch.store(
            docs.select(document_key(), chunks_col.alias("all")).select(
                "document", inline("all")
            )
        )
        duplicate_runs = _merge_spans(find_duplicate_occurrences(chunks)).select(
            "document", inline("spans")
        )
        long_runs = scratch.store(
            duplicate_runs.where(col("end") - col("start") >= config.min_run_words)
        )
        scratch.drop(chunks)
        spans_to_remove = store(
            _merge_spans(
                long_runs.unionByName(
                    find_repeated_windows(docs, config.window_words, scratch)
                )
            )
        )

    with_spans = join_results(
        nest_rows(docs, document_key()), spans_to_remove, "document", "left"
    )
    original_text = when(col("spans").isNotNull(), col("row.text").cast("string"))
    tokenized = with_spans.withColumn(
        "words",
        evaluate_once(
            regexp_extract_all(
                original_text, lit(WORD_PATTERN + _WHITESPACE_PATTERN), 0
            )
        ),
    )
    deduplicated_text = concat(
        regexp_extract(original_text, _WHITESPACE_PATTERN, 0),
        array_join(_words_outside_spans("words", "spans"), ""),
    )
    spans = coalesce("spans", array())
    removed_words = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    updated_row = col("row").withField("text", coalesce(deduplicated_text, "row.text"))
    updated_row = updated_row.withField("removed_spans", spans).withField(
        "removed_words", removed_words
    )
    return tokenized.select(updated_row.alias("row")).select("row.*")


def _merge_spans(intervals: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping intervals into a sorted ``spans`` array for each ``document``."""
    grouped = intervals.groupBy("document").agg(
        collect_set(struct("start", "end")).alias("all")
    )
    endpoints = grouped.select(
        "document",
        *(
            evaluate_once(sort_array(f"all.{name}")).alias(name)
            for name in ("start", "end")
        ),
    )
    # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    merged_starts = F.filter(
        "start", lambda start, i: (i == 0) | (start > get("end", i - 1))
    )
    merged_ends = F.filter(
        "end", lambda end, i: (i == size("end") - 1) | (end < get("start", i + 1))
    )
    spans = zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return endpoints.select("document", spans.alias("spans"))


def _words_outside_spans(words_col: str, spans_col: str) -> Column:
    """Return the words not covered by any span."""
    starts = array_prepend(f"{spans_col}.end", 0)
    ends = array_append(f"{spans_col}.start", array_size(words_col))
    return flatten(
        zip_with(
            starts, ends, lambda start, end: F.slice(words_col, start + 1, end - start)
        )
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Return ``hash = 2 * hash + gear[byte]`` after each byte, computed by repeatedly doubling the window size."""
    hashes = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16).take(data)
    for width in (1 << power for power in range(_GEAR_BITS.bit_length() - 1)):
        hashes[width:] += hashes[:-width] << width
    return hashes


def split_into_chunks(
    texts: TextBuffer, radius: int, max_words: int = ChunkingConfig.max_words
) -> Spans:
    """Split texts into word-aligned chunks, each spanning from the start of its first word to the end of its last."""
    words = texts.words
    text_indices = texts.words.owners
    # Ignore hashes near the start of a text, where they still depend on bytes from the previous text.
    has_valid_hash = words.ends - texts.offsets[text_indices] >= _GEAR_BITS
    hashes = np.where(
        has_valid_hash,
        gear_hashes(texts.data)[words.ends - 1].astype(np.int32),
        1 << _GEAR_BITS,
    )
    is_boundary = has_valid_hash.copy()
    for step in range(1, radius + 1):
        is_different_text = text_indices[step:] != text_indices[:-step]
        is_boundary[step:] &= is_different_text | (hashes[step:] < hashes[:-step])
        is_boundary[:-step] &= is_different_text | (hashes[:-step] <= hashes[step:])
    is_first_word = np.diff(text_indices, prepend=-1) > 0
    chunk_ids = np.cumsum(np.roll(is_boundary, 1) | is_first_word)
    # Pack the word index into the low bits to recover the argmin and break ties in favor of the first word.
    min_positions = (
        sliding_minimum(
            hashes.astype(np.int64) << 32 | np.arange(len(hashes)), max_words
        )
        & 0xFFFFFFFF
    )
    is_boundary[min_positions[:-1][chunk_ids[max_words:] == chunk_ids[:-max_words]]] = (
        True
    )
    chunk_starts = np.flatnonzero(np.roll(is_boundary, 1) | is_first_word)
    return texts.spans(
        words.starts[chunk_starts],
        words.ends[np.append(chunk_starts, len(text_indices))[1:] - 1],
    )


def _hash_chunks(texts: TextBuffer, config: ChunkingConfig) -> pa.ListArray:
    """Return each text's chunks as half-open word index ranges with their digests."""
    chunks = split_into_chunks(texts, config.radius, config.max_words)
    words = texts.words
    word_ranges = (
        np.searchsorted(words.starts, [chunks.starts, chunks.ends])
        - words.bounds[chunks.owners]
    )
    starts, ends = word_ranges.astype(np.int32)
    return as_list_array(
        as_struct(start=starts, end=ends, digest=texts.hashes(chunks).view(np.int64)),
        chunks.counts,
    )
