import re
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from tagloom.llm import queries, substring_dedup
from tagloom.llm.texts import TextBuffer, mix64
from tests.helpers import read_table_rows
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)

GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).tolist()


def brute_force_chunks(data):
    rolling_hash, byte_hashes = 0, []
    for byte in data:
        rolling_hash = (2 * rolling_hash + GEAR_TABLE[byte]) % 65536
        byte_hashes.append(rolling_hash)
    words = list(re.finditer(rb"[^\x20\x09-\x0D]+", data))
    end_hashes = [
        byte_hashes[word.end() - 1] if word.end() >= 16 else 65536 for word in words
    ]
    boundaries = set()
    for i, end_hash in enumerate(end_hashes[:-1]):
        if end_hash < min([65536, *end_hashes[max(0, i - 4) : i]]) and end_hash <= min(
            end_hashes[i : i + 5]
        ):
            boundaries.add(i)
    windows = (range(i, i + 16) for i in range(len(words) - 16))
    boundaries |= {
        min(window, key=end_hashes.__getitem__)
        for window in windows
        if boundaries.isdisjoint(window)
    }
    starts = [
        word.start() for i, word in enumerate(words) if i == 0 or i - 1 in boundaries
    ]
    return [data[start:end] for start, end in pairwise([*starts, len(data)])]


def find_words_in_repeated_windows(texts):
    seen = set()
    covered = {doc_id: set() for doc_id in texts}
    for doc_id, text in sorted(texts.items()):
        words = (text or "").encode().split()
        for start in range(len(words) - 50):
            window = b" ".join(words[start : start + 51])
            if window in seen:
                covered[doc_id].update(range(start, start + 51))
            seen.add(window)
    return covered


def get_removed_positions(row):
    return {
        position for start, end in row.removed_spans for position in range(start, end)
    }


def make_periodic_text(period, num_words, seed):
    return " ".join((make_random_text(period, seed).split() * num_words)[:num_words])


def assert_equal_to_brute_force(rows, texts):
    seen = set()

    def check_and_mark_seen(chunk):
        is_duplicate = chunk.rstrip() in seen
        seen.add(chunk.rstrip())
        return is_duplicate

    assert rows.keys() == texts.keys()
    covered = find_words_in_repeated_windows(texts)
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        runs = [
            (is_duplicate, b"".join(run).split())
            for is_duplicate, run in groupby(
                brute_force_chunks(data), check_and_mark_seen
            )
        ]
        in_long_run = [
            is_duplicate and len(run) >= 13 for is_duplicate, run in runs for _ in run
        ]
        removed = covered[doc_id] | {
            position
            for position, should_remove in enumerate(in_long_run)
            if should_remove
        }
        indent = data[: len(data) - len(data.lstrip())]
        remaining = indent + b"".join(
            word
            for i, word in enumerate(re.findall(rb"\S+\s*", data))
            if i not in removed
        )
        assert rows[doc_id].text == (text and remaining.decode())
        span_bounds = sorted(removed ^ {position + 1 for position in removed})
        assert [
            bound for span in rows[doc_id].removed_spans for bound in span
        ] == span_bounds
        assert rows[doc_id].removed_words == len(removed)


def test_chunks_have_at_most_sixteen_words():
    texts = TextBuffer(
        pa.array(
            [
                make_random_text(5000, 0),
                *(make_periodic_text(period, 500, period) for period in range(1, 9)),
            ]
        )
    )
    chunks = substring_dedup.split_into_chunks(texts, 4)
    assert (
        np.diff(
            np.searchsorted(texts.words.starts, [chunks.starts, chunks.ends]), axis=0
        ).max()
        <= 16
    )


def test_deduplicates_periodic_passages_regardless_of_length_and_context(
    spark, either_path
):
    passages = [
        make_periodic_text(period, num_words, period)
        for period in range(1, 9)
        for num_words in (51, 51, 52, 93, 60, 1100)
    ]
    texts = [
        f"{make_random_text(i % 5 * 7, 100 + i)} {passage} {make_random_text(i % 7 * 5, 200 + i)}"
        for i, passage in enumerate(passages)
    ]
    texts += [
        make_periodic_text(period, 51 + period, 300 + period) for period in range(1, 40)
    ]
    rows = collect_by_id(
        substring_dedup.remove_repeated_passages(make_documents_df(spark, texts))
    )
    covered = find_words_in_repeated_windows(dict(enumerate(texts)))
    assert sum(map(bool, covered.values())) == len(texts) - 8
    assert all(covered[i] <= get_removed_positions(row) for i, row in rows.items())
    assert_equal_to_brute_force(rows, dict(enumerate(texts)))


def test_removes_entire_long_duplicate_passage_regardless_of_line_breaks(spark):
    texts = [
        f"{make_random_text(i, 100 + i)} {make_random_text(51, 0, line_words=1 + i)} {make_random_text(20, 200 + i)}"
        for i in range(40)
    ]
    rows = collect_by_id(
        substring_dedup.remove_repeated_passages(make_documents_df(spark, texts))
    )
    assert [rows[i].removed_spans for i in range(40)] == [
        [],
        *([(i, i + 51)] for i in range(1, 40)),
    ]


def test_insertion_changes_only_nearby_chunks():
    text = make_random_text(2000, 1)
    texts = TextBuffer(pa.array([text, f"{text[:5000]}something new {text[5000:]}"]))
    chunks = substring_dedup.split_into_chunks(texts, 4)
    before, after = map(set, np.split(texts.hashes(chunks), chunks.bounds[1:2]))
    assert len(before) > 150 and len(before - after) <= 3


def test_keeps_only_first_occurrence_of_shared_passage(spark):
    passage = make_random_text(51, 0)
    texts_with_passage = [
        f"{make_random_text(40 + seed, seed)} {passage} {make_random_text(30, -seed - 1000)}"
        for seed in range(1, 101)
    ]
    unique_texts = [make_random_text(200, seed, "abc") for seed in range(200, 300)]
    rows = collect_by_id(
        substring_dedup.remove_repeated_passages(
            make_documents_df(spark, texts_with_passage + unique_texts)
        )
    )
    assert [rows[i].text for i in (0, *range(100, 200))] == [
        texts_with_passage[0],
        *unique_texts,
    ]
    for i in range(1, 100):
        [(start, end)] = rows[i].removed_spans
        assert (
            " ".join(texts_with_passage[i].split()[start:end])
            in " ".join(passage.split())
            and rows[i].removed_words >= 20
        )


def test_edge_case_and_long_texts_match_brute_force(spark, either_path):
    long_text = make_random_text(100_000, 1, "aé日")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"  {long_text} {long_text}",
        long_text[77:],
        "spam " * 5000,
        "spam " * 5000,
    ]
    rows = collect_by_id(
        substring_dedup.remove_repeated_passages(make_documents_df(spark, texts))
    )
    assert_equal_to_brute_force(rows, dict(enumerate(texts)))


def test_sample_data_matches_brute_force(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    assert_equal_to_brute_force(
        collect_by_id(queries.texts_without_repeated_passages(spark, sample_dir)), texts
    )


def test_handles_duplicate_rows_duplicate_and_null_ids_and_extra_columns(spark):
    first, second, third = (make_random_text(60, seed) for seed in range(3))
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [first, first, second, third, second], ids=[1, 1, 2, 2, None]
        )
    )
    rows = substring_dedup.remove_repeated_passages(docs).collect()
    assert sorted(row.text for row in rows) == sorted([first, first, "", third, second])
    assert_columns_preserved(rows)
    assert substring_dedup.remove_repeated_passages(docs.limit(0)).collect() == []
