from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm.texts import TextBuffer, iter_text_slices
from tests.llm.documents import EDGE_CASE_TEXTS, words_of

BATCHES = st.lists(st.none() | st.text("aAbé日\x00 \n\t\r", max_size=40), max_size=8)


def pieces(texts, spans):
    return [
        texts.data[start:end].tobytes().decode()
        for start, end in zip(spans.starts, spans.ends)
    ]


@given(BATCHES, st.booleans())
@settings(deadline=None)
def test_words_and_lines_match_reference_implementation(batch, fold_case):
    texts = TextBuffer(pa.array(["skipped", *batch], pa.string())[1:], fold_case)
    words = [words_of(text, fold_case) for text in batch]
    assert pieces(texts, texts.words) == sum(words, [])
    assert texts.words.counts.tolist() == list(map(len, words))
    assert texts.characters(texts.words).tolist() == [
        len(word) for word in sum(words, [])
    ]
    lines = [
        [line for line in (text or "").split("\n") if words_of(line)] for text in batch
    ]
    assert texts.lines.counts.tolist() == list(map(len, lines))


def test_only_equal_words_have_equal_hashes():
    similar = " ".join(
        "a" * left + char + "a" * right
        for left, right, char in product(range(20), range(20), "ab\0")
    )
    texts = TextBuffer(pa.array([*EDGE_CASE_TEXTS, similar, *EDGE_CASE_TEXTS]))
    words = pieces(texts, texts.words)
    hashes = texts.hashes(texts.words).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@given(BATCHES, st.integers(1, 50))
def test_slices_cover_every_text_once_and_respect_soft_byte_limit(batch, byte_limit):
    slices = list(iter_text_slices(pa.array(batch, pa.string()), byte_limit))
    assert sum((batch[row_slice] for row_slice in slices), []) == batch
    assert all(
        np.sum([len((text or "").encode()) for text in batch[row_slice][:-1]])
        <= byte_limit
        for row_slice in slices
    )
