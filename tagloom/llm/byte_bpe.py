"""Byte-level BPE encoding and decoding with a given vocabulary, in a single pass with no shuffle.

Each text is split into pre-tokens, and each distinct pre-token is resolved in two stages. A minimal perfect hash
finds those already in the vocabulary. The rest are merged using a heap over a linked list of bytes (``pair_merges``).
"""

import base64
import os
from collections.abc import Iterable, Iterator, Mapping
from itertools import batched, chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tagloom.llm.frames import with_struct_fields
from tagloom.llm.pair_merges import PairMerger
from tagloom.llm.perfect_hash import PerfectHash
from tagloom.llm.texts import (
    as_struct,
    get_bytes_and_offsets,
    hash_bytes,
    apply_text_kernel,
    valid_utf8_text,
)

#: GPT-2 pre-tokenization pattern: contractions, and runs of letters, digits, other symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Default rank file, read from the directory given by the TOKENIZER_DIR environment variable.
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# These batch sizes bound per-task memory usage regardless of text length.
_PRETOKEN_BATCH_SIZE = 250_000
_DECODE_BATCH_ROWS = 256


class Tokenizer:
    """Byte-level BPE tokenizer. A token's id is also its merge rank, and lower ranks are merged first."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._merger = PairMerger(ranks)
        self._pattern = regex.compile(pattern)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        keys = _hash_pretokens(pa.array(ranks.keys(), pa.binary()))
        self._perfect_hash = PerfectHash(keys)
        self._id_in_slot = np.empty(len(keys), np.int32)
        self._id_in_slot[self._perfect_hash.slots(keys)] = list(ranks.values())

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a local file with one base64 token and its rank per line. The vocabulary is shipped with the job."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb"
        ) as lines:
            entries = (
                (base64.b64decode(token), int(rank))
                for token, rank in filter(None, map(bytes.split, lines))
            )
            return cls({token: rank for token, rank in entries if token}, pattern)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add a ``token_ids`` column encoding the full ``text``. There are no special tokens; duplicate rows are kept.

        Null or empty text has no tokens. Invalid UTF-8 bytes are encoded as U+FFFD. Empty input gives empty output.
        """
        return docs.withColumn(
            "token_ids",
            apply_text_kernel(self.encode_batch, "array<int>", valid_utf8_text()),
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a binary ``decoded`` column, null if the list is null or has a null or unknown id."""

        @arrow_udf("binary")
        def decode(id_lists: pa.Array) -> pa.Array:
            starts = range(0, len(id_lists), _DECODE_BATCH_ROWS)
            return pa.concat_arrays(
                [
                    self.decode_batch(id_lists.slice(start, _DECODE_BATCH_ROWS))
                    for start in starts
                ]
            )

        return encoded.withColumn("decoded", decode("token_ids"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` using one Python worker per task instead of two."""

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = self.encode_batch(texts)
            return as_struct(token_ids=ids, decoded=self.decode_batch(ids))

        return with_struct_fields(
            docs,
            apply_text_kernel(
                encode_and_decode,
                "token_ids array<int>, decoded binary",
                valid_utf8_text(),
            ),
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        pretoken_batches = batched(
            chain.from_iterable(self._pretokens(texts)), _PRETOKEN_BATCH_SIZE
        )
        id_lists = pa.concat_arrays(
            [self._look_up(pa.array(batch, pa.string())) for batch in pretoken_batches]
        )
        end_offsets = id_lists.offsets[1:].filter(id_lists.is_null())
        return pa.ListArray.from_arrays(
            pa.concat_arrays([id_lists.offsets[:1], end_offsets]), id_lists.values
        )

    def decode_batch(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    def _pretokens(self, texts: pa.Array) -> Iterator[Iterable[str | None]]:
        """Yield each text's pre-tokens, then a null sentinel. Very long texts are split lazily to bound memory."""
        for text in texts.fill_null("").to_pylist():
            use_findall = len(text) <= _PRETOKEN_BATCH_SIZE and not self._pattern.groups
            yield (
                self._pattern.findall(text)
                if use_findall
                else (match[0] for match in self._pattern.finditer(text))
            )
            yield (None,)

    def _look_up(self, pretokens: pa.Array) -> pa.ListArray:
        """Return the token ids of each pre-token, preserving nulls."""
        encoded = pretokens.cast(pa.binary()).dictionary_encode()
        distinct = encoded.dictionary
        ids = self._id_in_slot[self._perfect_hash.slots(_hash_pretokens(distinct))]
        misses = np.flatnonzero(pc.not_equal(self._tokens.take(ids), distinct))

        single_ids = pa.ListArray.from_arrays(
            np.arange(len(ids) + 1, dtype=np.int32), ids
        )
        merged_ids = self._merger.merge(distinct.take(misses))
        indices = np.arange(len(ids))
        indices[misses] = len(ids) + np.arange(len(misses))
        return pa.concat_arrays([single_ids, merged_ids]).take(
            pa.array(indices).take(encoded.indices)
        )


def _hash_pretokens(pretokens: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(pretokens)
    return hash_bytes(data, offsets[:-1], offsets[1:])
