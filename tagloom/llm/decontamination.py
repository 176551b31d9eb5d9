"""Detect benchmark contamination in training documents, using one suffix array per shard of documents.

Each task builds a suffix array over a few megabytes of whole documents and searches it for every suffix of every
benchmark item. This yields each suffix's longest exact match and all of its occurrences. Documents are never
shuffled, and the occurrences of a passage form a single interval in each suffix array, however often it repeats.

Benchmark items are broadcast. A benchmark larger than ``portion_bytes`` is split into chunks, each of which
requires one pass over the documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    concat_ws,
    get,
    isnull,
    min_by,
    octet_length,
    size,
    sort_array,
    struct,
    zip_with,
)

from tagloom.functions.columns import hash_bucket
from tagloom.functions.matrices import as_array, as_list_array
from tagloom.llm.frames import with_struct_fields
from tagloom.llm.scratch import ScratchSpace, store
from tagloom.llm.suffix_array import PatternSearch, SuffixArray, WordSequence
from tagloom.llm.texts import (
    as_struct,
    concat_ranges,
    iter_text_slices,
    apply_text_kernel,
)

_OVERLAP_SCHEMA = "n_words long, hits array<int>, item_ids array<string>"
_MATCH_SCHEMA = "item_id string, item_start long, length long, occurrences long, doc_id long, doc_start long"


@dataclass(frozen=True)
class OverlapConfig:
    #: Number of words per n-gram. A shorter, non-empty item counts as a single n-gram.
    window_words: int = 10
    #: Bytes of text per suffix array, and bytes of items per broadcast. Neither affects the result.
    shard_bytes: int = 2 << 20
    portion_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if min(self.window_words, self.shard_bytes, self.portion_bytes) < 1:
            raise ValueError(f"All sizes must be positive: {self}")


@dataclass(frozen=True)
class _BenchmarkBatch:
    """A batch of benchmark items that are searched for together."""

    ids: pa.Array
    words: WordSequence


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add columns describing the n-gram overlap between each full ``text`` and a ``benchmark`` of ``item_id, text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word is a hit if it lies
    within any occurrence of an item's n-gram. The added columns are ``n_words``, ``n_hit``, ``contaminated`` (whether
    there are any hits), ``spans`` (zero-based ``[start, stop)`` ranges of hits) and ``item_ids`` (the ids of the
    matching items, as sorted strings).

    Null or empty text has no words. Rows are processed independently: duplicates get identical results, document ids
    are not read, and empty input gives empty output. Items that share an id are listed once; an item with a null id
    produces hits but is not listed. An empty benchmark marks nothing as contaminated.
    """
    hits = col("found.hits")
    span_starts = F.filter(hits, lambda hit, i: ~get(hits, i - 1).eqNullSafe(hit - 1))
    span_ends = F.filter(hits, lambda hit, i: ~get(hits, i + 1).eqNullSafe(hit + 1))
    summary = struct(
        "found.n_words",
        size(hits).cast("long").alias("n_hit"),
        (size(hits) > 0).alias("contaminated"),
        zip_with(
            span_starts,
            span_ends,
            lambda a, b: struct(a.alias("start"), (b + 1).alias("stop")),
        ).alias("spans"),
        "found.item_ids",
    )
    temp_col = "_" * (1 + max(map(len, docs.columns)))
    summarized = (
        _with_overlaps(docs, benchmark, config)
        .select("row", summary.alias(temp_col))
        .select("row.*", temp_col)
    )
    return with_struct_fields(summarized, col(temp_col)).drop(temp_col)


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows that ``mark_contamination`` would not flag, unchanged."""
    return (
        _with_overlaps(docs, benchmark, config)
        .where("size(found.hits) = 0")
        .select("row.*")
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the longest exact match for each ``item_id`` that shares at least one word with a document.

    The match spans ``length`` words from ``item_start`` (the earliest on ties) and appears ``occurrences`` times.
    ``doc_id`` and ``doc_start`` locate its first occurrence, with null ids sorted last. Word offsets are zero-based.
    """

    def search_chunk(chunk: Broadcast) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in (
                batch[rows]
                for batch in batches
                for rows in iter_text_slices(batch["text"], config.shard_bytes)
            ):
                shard = shard.sort_by("doc_id")
                index = SuffixArray(WordSequence.of(shard["text"]))
                yield from (
                    _longest_match_per_item(index, shard["doc_id"], items)
                    for items in chunk.value
                )

        texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        first_occurrence = F.min(
            struct(isnull("doc_id").alias("is_last"), "doc_id", "doc_start")
        ).alias("first")
        matches = texts.mapInArrow(search_partition, _MATCH_SCHEMA).groupBy(
            "item_id", "item_start", "length"
        )
        return matches.agg(F.sum("occurrences").alias("occurrences"), first_occurrence)

    with ScratchSpace(docs.sparkSession) as scratch:
        matches = scratch.store_together(
            map(search_chunk, _broadcast_benchmark_chunks(benchmark, config))
        )
        match = struct(
            "item_start", "length", "occurrences", "first.doc_id", "first.doc_start"
        )
        longest_match = min_by(match, struct(-col("length"), "item_start")).alias(
            "best"
        )
        return store(
            matches.groupBy("item_id").agg(longest_match).select("item_id", "best.*")
        )


def _broadcast_benchmark_chunks(
    benchmark: DataFrame, config: OverlapConfig
) -> Iterator[Broadcast]:
    """Yield one or more broadcast ``_BenchmarkBatch`` lists, each exceeding ``portion_bytes`` by at most one item."""
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).dropna(subset="text")
    items, num_chunks = store(items.distinct()), 1
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    is_too_large = (F.sum(item_bytes) - F.max(item_bytes) > config.portion_bytes).alias(
        "is_too_large"
    )
    while (
        not items.groupBy(hash_bucket(num_chunks, *items.columns))
        .agg(is_too_large)
        .where("is_too_large")
        .isEmpty()
    ):
        num_chunks *= 2
    for bucket in range(num_chunks):
        ids, texts = map(
            as_array,
            items.where(hash_bucket(num_chunks, *items.columns) == bucket)
            .toArrow()
            .columns,
        )
        chunk = [
            _BenchmarkBatch(pa.concat_arrays([ids[rows]]), WordSequence.of(texts[rows]))
            for rows in iter_text_slices(texts)
        ]
        yield benchmark.sparkSession.sparkContext.broadcast(chunk)


def _with_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return each document as a ``row`` struct, with its overlaps across all chunks in ``found`` (``_OVERLAP_SCHEMA``)."""

    def build_overlap_column(chunk: Broadcast) -> Column:
        def search_batch(batch: pa.Array) -> pa.StructArray:
            return _find_overlaps(batch, chunk.value, config.window_words)

        return apply_text_kernel(
            search_batch, _OVERLAP_SCHEMA, col("row.text"), config.shard_bytes
        )

    def union_field(name: str) -> Column:
        return sort_array(array_union(f"found.{name}", f"more.{name}")).alias(name)

    chunks = _broadcast_benchmark_chunks(benchmark, config)
    df = docs.select(struct("*").alias("row")).withColumn(
        "found", build_overlap_column(previous_chunk := next(chunks))
    )
    for chunk in chunks:
        df = store(df).withColumn("more", build_overlap_column(chunk))
        df = df.select(
            "row",
            struct("found.n_words", union_field("hits"), union_field("item_ids")).alias(
                "found"
            ),
        )
        previous_chunk.unpersist()
        previous_chunk = chunk
    return df


def _find_overlaps(
    batch: pa.Array, chunk: list[_BenchmarkBatch], window_words: int
) -> pa.StructArray:
    index = SuffixArray(words := WordSequence.of(batch))
    # Exclusive end offset of the longest matching n-gram that starts at each position.
    match_ends = np.zeros(len(words.numbers), np.int32)
    match_tables = [
        pa.table(
            {"text": pa.array([], pa.int64()), "item_id": pa.array([], pa.string())}
        )
    ]
    for items in chunk:
        search = PatternSearch(index, items.words)
        starts = np.arange(len(items.words.numbers))
        min_lengths = np.repeat(
            np.clip(items.words.counts, 1, window_words), items.words.counts + 1
        )
        starts = starts[search.longest(starts).lengths >= min_lengths]
        lengths, intervals = search.longest(starts, min_lengths[starts])

        # Identical n-grams share an interval, so each occurrence is visited once even if many items contain it.
        (low, high, length), item_ngram_ids = np.unique(
            np.vstack([intervals, lengths]), axis=1, return_inverse=True
        )
        positions = index.places[concat_ranges(low, high - low)]
        text_ngram_ids = np.repeat(np.arange(len(low)), high - low)
        np.maximum.at(match_ends, positions, positions + length[text_ngram_ids])
        text_ngrams = _drop_duplicates(
            pa.table({"window": text_ngram_ids, "text": words.owners(positions)})
        )
        item_ngrams = _drop_duplicates(
            pa.table(
                {
                    "window": item_ngram_ids,
                    "item_id": items.ids.take(items.words.owners(starts)),
                }
            )
        )
        match_tables.append(
            text_ngrams.join(item_ngrams, "window", use_threads=False).select(
                ["text", "item_id"]
            )
        )

    matches = (
        _drop_duplicates(pa.concat_tables(match_tables))
        .drop_null()
        .sort_by([("text", "ascending"), ("item_id", "ascending")])
    )
    item_ids = as_list_array(
        as_array(matches["item_id"]),
        np.bincount(matches["text"].to_numpy(), minlength=len(batch)),
    )
    positions = np.flatnonzero(
        np.maximum.accumulate(match_ends) > np.arange(len(match_ends), dtype=np.int32)
    )
    text_idx = words.owners(positions)
    hits = as_list_array(
        pa.array(positions - words.bounds[text_idx], pa.int32()),
        np.bincount(text_idx, minlength=len(batch)),
    )
    return as_struct(n_words=words.counts, hits=hits, item_ids=item_ids)


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _longest_match_per_item(
    index: SuffixArray, doc_ids: pa.Array, items: _BenchmarkBatch
) -> pa.RecordBatch:
    """Return a ``_MATCH_SCHEMA`` row for each item that matches the shard. Documents must be sorted by id."""
    starts = np.arange(len(items.words.numbers))
    lengths, intervals = PatternSearch(index, items.words).longest(starts)
    best_starts = np.lexsort([-lengths, items.words.owners(starts)])[
        items.words.bounds[:-1]
    ]
    best_starts = best_starts[lengths[best_starts] > 0]
    item_idx, (low, high) = items.words.owners(best_starts), intervals[
        :, best_starts
    ].astype(np.int64)
    # End-of-text sentinels sort last and lie outside every interval, so `high` is always a valid reduceat index.
    first_positions = np.minimum.reduceat(
        index.places, np.column_stack([low, high]).ravel()
    )[::2]
    text_idx = index.words.owners(first_positions)
    item_columns = {
        "item_id": items.ids.take(item_idx),
        "item_start": best_starts - items.words.bounds[item_idx],
        "length": lengths[best_starts],
    }
    doc_columns = {
        "doc_id": doc_ids.take(text_idx),
        "doc_start": first_positions - index.words.bounds[text_idx],
    }
    return pa.record_batch(item_columns | {"occurrences": high - low} | doc_columns)
