"""Encode a corpus as blocks of token IDs that a language model can scan cheaply.

A text is tokenised into its words, with ASCII letters lower-cased, followed by one end token. A block is a row holding
a few megabytes of documents: their ``doc_ids``, whether each is used for training (``learned``), their ``sizes``, all
their packed ``tokens``, and the distinct tokens as ``keys``. Frequent words get small IDs, and out-of-vocabulary
words get ID 0.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from tagloom.functions.matrices import as_list_array
from tagloom.llm import counts
from tagloom.llm.counts import Entries
from tagloom.llm.memory import retain_freed_memory
from tagloom.llm.scratch import ScratchSpace, store
from tagloom.llm.texts import TextBuffer, iter_text_slices

#: Maximum bit width of a word ID, so that two IDs fit in one bigram key.
WORD_BITS = 32

_DOCUMENTS_SCHEMA = (
    "doc_ids array<long>, learned array<boolean>, sizes array<long>, tokens binary"
)
_BLOCK_BYTES = 8 << 20
_END_TOKEN_HASH = 0
_MIN_SHARDS = 4
# Approximate ratio of distinct bigrams to distinct words in a block. Word tables need proportionally fewer shards.
_BIGRAMS_PER_WORD = 5


@dataclass(frozen=True)
class Vocabulary:
    #: An aggregated ``counts`` table mapping each word hash to the word's ID and count.
    table: DataFrame
    #: The total and distinct numbers of training tokens.
    tokens: int
    size: int
    #: Shard counts for tables keyed by word and for tables keyed by bigram.
    shards: int
    bigram_shards: int

    def counts_by_number(self) -> DataFrame:
        """Return a ``counts`` table mapping each word ID to the word's count and 32 bits of its hash."""

        def key_by_word_id(row: pa.RecordBatch) -> Entries:
            hashes = (counts.keys_of(row) >> 32).astype(np.int64)
            values = np.column_stack([counts.unpack_matrix(row["values"], 2), hashes])
            values = values[
                np.argsort(values[:, 0])[np.count_nonzero(values[:, 0] == 0) :]
            ]
            return Entries(values[:, 0].astype(np.uint64), values[:, 1:])

        sharded = counts.split_by_shard(
            self.table.select("part", "keys", "values"), key_by_word_id, self.shards
        )
        return counts.sum_by_key(sharded, 2, self.shards)


def learn_vocabulary(
    docs: DataFrame, is_training: Column, tokens_per_shard: int, scratch: ScratchSpace
) -> tuple[Vocabulary, DataFrame]:
    """Build a vocabulary from the documents where ``is_training`` is true; return it with all documents' blocks."""
    hashed = _build_hashed_blocks(docs, is_training, scratch)
    tokens = hashed.agg(F.sum("learned_tokens")).first()[0] or 0
    shards, bigram_shards = (
        max(_MIN_SHARDS, math.ceil(tokens / tokens_per_shard / n))
        for n in (_BIGRAMS_PER_WORD, 1)
    )

    def allocate_ids(shard: int, word_counts: np.ndarray) -> np.ndarray:
        word_ids = (1 + shard + shards * _ranks(word_counts)) * (word_counts > 0)
        if word_ids.max() >> WORD_BITS:
            raise ValueError(
                f"The vocabulary has more words than {WORD_BITS} bits can number"
            )
        return np.column_stack([word_ids, word_counts])

    def count_known_words(row: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"size": [np.count_nonzero(counts.unpack_matrix(row["values"], 2)[:, 0])]}
        )

    sharded = counts.split_by_shard(
        hashed.select("part", "keys", "values"),
        lambda block: counts.read(block, 1),
        shards,
    )
    table = store(counts.aggregate_with_senders(sharded, shards, allocate_ids))
    size = (
        counts.map_rows(table.select("values"), count_known_words, "size long")
        .agg(F.sum("size"))
        .first()[0]
        or 0
    )
    responses = counts.respond_to_senders(
        table, lambda row: counts.unpack_matrix(row["values"], 2)[:, :1].copy()
    )
    return Vocabulary(table, tokens, size, shards, bigram_shards), _assign_word_ids(
        hashed, responses, 1, shards, scratch
    )


def encode_blocks(
    docs: DataFrame, vocabulary: Vocabulary, scratch: ScratchSpace
) -> DataFrame:
    """Encode held-out documents as blocks using an existing vocabulary."""
    hashed = _build_hashed_blocks(docs, lit(False), scratch)
    table = vocabulary.table.select("part", "keys", "values")
    responses = counts.lookup_keys(
        hashed.select("part", "keys"), table, 2, vocabulary.shards
    )
    return _assign_word_ids(hashed, responses, 2, vocabulary.shards, scratch)


def get_token_ids(block: pa.RecordBatch) -> np.ndarray:
    return counts.unpack(block["tokens"])[0]


def get_document_sizes(block: pa.RecordBatch) -> np.ndarray:
    return block["sizes"].flatten().to_numpy()


def get_training_mask(block: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the block's tokens that belong to training documents."""
    return np.repeat(
        block["learned"].flatten().to_numpy(zero_copy_only=False),
        get_document_sizes(block),
    )


def to_bigram_keys(tokens: np.ndarray) -> np.ndarray:
    """Pack each token and its predecessor into one key. A document's first word is preceded by an end token."""
    return np.roll(tokens, 1) << WORD_BITS | tokens


def distinct(keys: np.ndarray) -> np.ndarray:
    # return_counts forces NumPy to sort, which is many times faster for these keys than its default hashing.
    return np.unique(keys, return_counts=True)[0]


def _build_hashed_blocks(
    docs: DataFrame, is_training: Column, scratch: ScratchSpace
) -> DataFrame:
    """Build blocks with word hashes as ``keys`` and their counts in the training documents as ``values``.

    Each token is stored as its word's frequency rank within the block, and ``ranks`` holds the rank of each key.
    """

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        retain_freed_memory(counts.ROW_MEGABYTES)
        return (
            _build_hashed_block(batch[rows])
            for batch in batches
            for rows in iter_text_slices(batch["text"], _BLOCK_BYTES)
        )

    training_flag = coalesce(is_training, lit(False)).alias("learned")
    rows = docs.select(
        col("doc_id").cast("long"), training_flag, col("text").cast("string")
    )
    blocks = rows.mapInArrow(
        split_into_blocks,
        f"{counts.TABLE_SCHEMA}, {_DOCUMENTS_SCHEMA}, ranks binary, learned_tokens long",
    )
    return scratch.store(blocks.withColumn("part", monotonically_increasing_id()))


def _build_hashed_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    chunks = (
        _hash_tokens(docs["text"][rows]) for rows in iter_text_slices(docs["text"])
    )
    hashes, sizes = map(np.concatenate, zip(*chunks))
    words, word_indices, word_counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    train_tokens = word_indices[
        np.repeat(docs["learned"].to_numpy(zero_copy_only=False), sizes)
    ]
    ranks = _ranks(word_counts)
    doc_columns = {
        "doc_ids": docs["doc_id"],
        "learned": docs["learned"],
        "sizes": pa.array(sizes),
    }
    return pa.record_batch(
        counts.as_columns(
            0, Entries(words, np.bincount(train_tokens, minlength=len(words)))
        )
        | {
            name: as_list_array(values, [len(docs)])
            for name, values in doc_columns.items()
        }
        | {
            "tokens": counts.pack(ranks[word_indices]),
            "ranks": counts.pack(ranks),
            "learned_tokens": [len(train_tokens)],
        }
    )


def _hash_tokens(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens in a batch of texts, and the token count of each text."""
    texts = TextBuffer(batch, fold_case=True)
    return (
        np.insert(texts.hashes(texts.words), texts.words.bounds[1:], _END_TOKEN_HASH),
        texts.words.counts + 1,
    )


def _assign_word_ids(
    hashed: DataFrame,
    responses: DataFrame,
    width: int,
    shards: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Re-encode blocks with word IDs, the first value of each response, replacing ``hashed`` in ``scratch``."""

    def encode_block(block: pa.RecordBatch) -> pa.RecordBatch:
        ids_by_key = counts.decode_responses(
            block["answers"], counts.keys_of(block), width, shards
        )[:, 0]
        ids_by_rank = np.empty(len(ids_by_key), np.uint32)
        ids_by_rank[counts.unpack(block["ranks"])[0]] = ids_by_key
        tokens = counts.pack(ids_by_rank[get_token_ids(block).view(np.int64)])
        keys = counts.pack(distinct(ids_by_rank), None, True)
        documents = block.select(["part", "doc_ids", "learned", "sizes"])
        return documents.append_column("tokens", tokens).append_column("keys", keys)

    joined = hashed.drop("values").join(responses, "part")
    encoded = scratch.store(
        counts.map_rows(
            joined, encode_block, f"part long, {_DOCUMENTS_SCHEMA}, keys binary"
        )
    )
    scratch.drop(hashed)
    return encoded


def _ranks(word_counts: np.ndarray) -> np.ndarray:
    """Return zero-based ranks by descending count, breaking ties by position."""
    ranks = np.empty_like(word_counts)
    ranks[np.argsort(-word_counts, kind="stable")] = np.arange(len(word_counts))
    return ranks
