import random
import re
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagloom.llm import decontamination, queries, queries_sql
from tagloom.llm.decontamination import OverlapConfig
from tagloom.llm.suffix_array import PatternSearch, SuffixArray, WordSequence
from tests.helpers import assert_same_table, get_physical_plan, collect_sorted_tuples
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    make_documents_df,
    make_random_text,
    run_sql,
    with_conflicting_columns,
)

SMALL_SHARD_CONFIG = OverlapConfig(shard_bytes=300, portion_bytes=400)
small_vocab_texts = st.lists(
    st.lists(st.sampled_from("aab"), max_size=60).map(" ".join), min_size=1, max_size=4
)


def words_in(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_overlap(text, items):
    """Return the word count, the matched word positions and the IDs of the matching benchmark items."""
    words = words_in(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words_in(item_text))
        for item_id, item_text in items
        if words_in(item_text)
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.fixture(scope="module")
def planted():
    """Return synthetic benchmark items and documents with full, partial, reformatted and near-miss overlaps."""
    rng = random.Random(0)
    first = make_random_text(30, 1).split()
    second = make_random_text(14, 2).split()
    items = [
        (9, " ".join(first)),
        (10, " ".join(first[15:] + second)),
        (100, "École?"),
        (100, "12, 34"),
        (5, None),
    ]
    items += [
        (6, "?!"),
        (None, "one two"),
        (7, "ha " * 40),
        (8, " ".join(rng.choices("ab", k=40))),
    ] * 2
    texts = [
        " ".join(first),
        "—".join(first),
        "_\n".join(first[:10]).upper(),
        " ".join(first[:9]),
    ]
    texts += [
        " ".join(first[9:18]),
        " ".join([*first[:12], "gap", *first[12:], *second]),
        "ha " * 9,
        "x " + "ha " * 10,
    ]
    texts += [" ".join(rng.choices("ab", k=80)) for _ in range(20)] + [
        make_random_text(99, 3),
        *EDGE_CASE_TEXTS,
        texts[0],
    ]
    return items, texts


@given(small_vocab_texts, small_vocab_texts)
def test_suffix_search_finds_longest_match_and_all_occurrences(texts, patterns):
    index = SuffixArray(WordSequence.of(pa.array(texts)))
    query_words = WordSequence.of(pa.array([*patterns, "a unknown a"]))
    suffixes = [index.words.numbers[pos:].tolist() for pos in index.places]
    assert suffixes == sorted(suffixes) and index.ranks[index.places].tolist() == list(
        range(len(suffixes))
    )

    corpus = "".join(text.replace(" ", "") + "$" for text in texts)
    query = "".join(pattern.replace(" ", "") + "#" for pattern in [*patterns, "a?a"])
    lengths, intervals = PatternSearch(index, query_words).longest(
        np.arange(len(query))
    )
    for start, (low, high) in enumerate(intervals.T):
        prefix_lengths = np.array(
            [
                len(commonprefix([query[start:], corpus[pos:]]))
                for pos in range(len(corpus))
            ]
        )
        assert lengths[start] == prefix_lengths.max()
        assert (
            sorted(index.places[low:high])
            == np.flatnonzero(prefix_lengths == prefix_lengths.max()).tolist()
        )


@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(), SMALL_SHARD_CONFIG],
    ids=["whole", "in shards and portions"],
)
def test_mark_contamination_matches_brute_force(spark, planted, overlap):
    items, texts = planted
    docs = with_conflicting_columns(make_documents_df(spark, texts))
    rows = collect_by_id(
        decontamination.mark_contamination(
            docs, make_benchmark_df(spark, items), overlap
        )
    )
    assert_columns_preserved(list(rows.values()), replaced=["spans"])
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        hit_positions = [pos for span in row.spans for pos in range(*span)]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_overlap(
            text, items
        )
        assert (row.n_hit, row.contaminated) == (
            len(hit_positions),
            bool(hit_positions),
        )
    assert (rows[5].spans, rows[5].item_ids) == ([(0, 12), (13, 45)], ["10", "9"])


def test_remove_contaminated_preserves_clean_rows_without_shuffle(spark, planted):
    items, texts = planted
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[None] * len(texts))
    )
    clean_df = decontamination.remove_contaminated(
        docs, make_benchmark_df(spark, items)
    )
    assert clean_df.columns == docs.columns
    assert get_physical_plan(clean_df).count("Exchange") == get_physical_plan(
        docs
    ).count("Exchange")
    expected_texts = [text for text in texts if not brute_force_overlap(text, items)[1]]
    assert sorted((row.text for row in clean_df.collect()), key=repr) == sorted(
        expected_texts, key=repr
    )


@pytest.mark.parametrize(
    "overlap",
    [OverlapConfig(), SMALL_SHARD_CONFIG],
    ids=["whole", "in shards and portions"],
)
def test_finds_longest_match_per_item_across_shards(spark, planted, overlap):
    items = dict(planted[0])
    doc_words = list(map(words_in, planted[1]))
    expected = set()
    positions = [
        (doc_id, pos)
        for doc_id, words in enumerate(doc_words)
        for pos in range(len(words))
    ]
    for item_id, item_words in zip(items, map(words_in, items.values())):
        candidates = (
            (start, doc_id, pos)
            for start in range(len(item_words))
            for doc_id, pos in positions
        )
        matches = sorted(
            (
                -len(commonprefix([item_words[start:], doc_words[doc_id][pos:]])),
                start,
                doc_id,
                pos,
            )
            for start, doc_id, pos in candidates
        )
        if matches and (best := matches[0])[0]:
            occurrences = sum(match[:2] == best[:2] for match in matches)
            expected.add(
                (item_id and str(item_id), best[1], -best[0], occurrences, *best[2:])
            )
    benchmark = make_benchmark_df(spark, [*items.items(), (11, "unheard")])
    assert (
        set(
            collect_sorted_tuples(
                decontamination.find_longest_matches(
                    make_documents_df(spark, planted[1]), benchmark, overlap
                )
            )
        )
        == expected
    )


def test_handles_long_and_repetitive_texts_and_items(spark):
    long_text = make_random_text(150_000, 1)
    docs = make_documents_df(
        spark,
        [
            f"preface {long_text}",
            "ha " * 300_000,
            long_text[-100:],
            make_random_text(150_000, 2),
        ],
    )
    marked_df = decontamination.mark_contamination(
        docs, make_benchmark_df(spark, [(1, long_text), (2, "ha " * 50_000)])
    )
    tail_word_count = len(long_text[-100:].split()) - (long_text[-101:-99].isalpha())
    expected = [
        (0, 150_000, ["1"]),
        (1, 300_000, ["2"]),
        (2, tail_word_count, ["1"]),
        (3, 0, []),
    ]
    assert (
        collect_sorted_tuples(marked_df.select("doc_id", "n_hit", "item_ids"))
        == expected
    )


def test_empty_tables(spark):
    docs = make_documents_df(spark, ["two words"])
    benchmark = make_benchmark_df(spark, [(1, "two words")])
    assert decontamination.mark_contamination(docs.limit(0), benchmark).collect() == []
    result_df = decontamination.mark_contamination(docs, benchmark.limit(0))
    assert collect_sorted_tuples(result_df) == [(0, "two words", 2, 0, False, [], [])]
    assert (
        decontamination.find_longest_matches(docs, benchmark.limit(0)).collect() == []
    )


def test_sample_data_matches_reference_sql(spark, sample_dir):
    tables = {
        name: queries.read_table(spark, sample_dir, name)
        for name in ("documents", "benchmark")
    }
    result = queries.benchmark_overlap(spark, sample_dir).toArrow()
    assert_same_table(result, run_sql(queries_sql.BENCHMARK_OVERLAP, **tables))
    assert any(result["contaminated"].to_pylist())
