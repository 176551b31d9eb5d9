import base64
import hashlib
import os
import struct

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import queries
from tagloom.llm.byte_bpe import DEFAULT_RANKS, SPLIT_PATTERN, Tokenizer
from tagloom.llm.pair_merges import PairMerger
from tagloom.llm.perfect_hash import PerfectHash
from tagloom.llm.texts import mix64
from tests.helpers import read_table_rows
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def load_tiktoken_encoding(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=[DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
def pair(request):
    return Tokenizer.load(
        os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    ), load_tiktoken_encoding(request.param)


def assert_same_as_tiktoken(tokenizer_pair, texts):
    tokenizer, reference_encoding = tokenizer_pair
    token_ids = tokenizer.encode_batch(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [
        reference_encoding.encode_ordinary(text or "") for text in texts
    ]
    assert tokenizer.decode_batch(token_ids).to_pylist() == [
        (text or "").encode() for text in texts
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 100, 60_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    keys = mix64(np.arange(size, dtype=np.uint64))
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(size))


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    merger = PairMerger({**BYTE_RANKS, b"bc": 300, b"ab": 301, b"aa": 302})
    merged = merger.merge(pa.array([b"a" * 201, b"abc", b"aaa", b"z"])).to_pylist()
    assert merged == [
        [302] * 100 + [ord("a")],
        [ord("a"), 300],
        [302, ord("a")],
        [ord("z")],
    ]


def test_matches_whole_pretoken_unreachable_by_merges():
    token_ids = Tokenizer({**BYTE_RANKS, b"abc": 300}).encode_batch(
        pa.array(["abc", "abcd"])
    )
    assert token_ids.to_pylist() == [[300], list(b"abcd")]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})


def test_edge_case_and_long_texts_match_tiktoken(pair):
    long_texts = [make_random_text(300_000, 1, "abc"), " " * 5000 + "x", "ab" * 20_000]
    assert_same_as_tiktoken(
        pair,
        [
            *EDGE_CASE_TEXTS,
            "it's I'LL <|endoftext|>  two  \n\n end ",
            *long_texts,
            None,
        ],
    )


@given(
    st.lists(
        st.text(
            st.characters(exclude_categories=["Cs", "Cn"]) | st.sampled_from(" 'st\n1")
        ),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=200)
def test_arbitrary_text_matches_tiktoken(pair, texts):
    assert_same_as_tiktoken(pair, texts)


def test_sample_token_digests_match_tiktoken(spark, sample_dir):
    encoding = load_tiktoken_encoding(DEFAULT_RANKS)
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        token_ids = encoding.encode_ordinary(row["text"] or "")
        payloads = struct.pack(
            f"<{len(token_ids)}I", *token_ids
        ), encoding.decode_bytes(token_ids)
        expected.append(
            (
                row["doc_id"],
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(
        map(tuple, queries.token_digests(spark, sample_dir).collect())
    ) == sorted(expected)


def test_round_trip_preserves_rows_and_other_columns(spark):
    tokenizer = Tokenizer.load()
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[None] * len(texts))
    )
    rows = tokenizer.decode(tokenizer.encode(docs_df)).collect()
    assert sorted(row.decoded for row in rows) == sorted(
        (text or "").encode() for text in texts
    )
    assert_columns_preserved(rows, replaced=["token_ids", "decoded"])
    assert sorted(map(str, tokenizer.round_trip(docs_df).collect())) == sorted(
        map(str, rows)
    )
    assert tokenizer.decode(tokenizer.encode(docs_df.limit(0))).collect() == []


def test_handles_invalid_utf8_and_unknown_token_ids(spark):
    tokenizer = Tokenizer(BYTE_RANKS)
    # The text is deliberately invalid UTF-8.
    assert tokenizer.encode(
        spark.sql("SELECT string(X'61FF') AS text")
    ).first().token_ids == list("a�".encode())
    token_ids_df = spark.createDataFrame(
        [([97],), ([],), (None,), ([97, 256],), ([-1],), ([None],)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in tokenizer.decode(token_ids_df).collect()] == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
    ]
