from collections import Counter

import pytest

from tagloom.llm import queries, repetition
from tests.helpers import get_physical_plan, read_table_rows
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
    words_of,
)


def brute_force_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeated_positions = {
        i + offset
        for i in range(len(words))
        if trigram_counts[tuple(words[i : i + 3])] > 1
        for offset in range(3)
    }
    duplicate_lines = [
        line for line, count in Counter(lines).items() for _ in range(count - 1)
    ]
    metrics = {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
        "dup_line_coverage": sum(map(len, duplicate_lines))
        / max(1, sum(map(len, lines))),
    }
    for n in range(5, 11):
        first_seen, covered = {}, set()
        for i in range(len(words) - n + 1):
            if first_seen.setdefault(tuple(words[i : i + n]), i) < i:
                covered.update(range(i, i + n))
        metrics[f"dup_{n}gram_coverage"] = sum(len(words[i]) for i in covered) / max(
            1, metrics["word_chars"]
        )
    return metrics


def assert_equal_to_brute_force(rows, texts):
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        expected = brute_force_metrics(text)
        assert {name: rows[doc_id][name] for name in expected} == pytest.approx(
            expected
        )
        assert not (rows[doc_id].base_failed and rows[doc_id].kept)


def test_edge_case_and_repetitive_texts_match_brute_force(spark):
    texts = [*EDGE_CASE_TEXTS, "a a a", "a a a a", "a b", "a b", "é b c d e f " * 40]
    texts += [make_random_text(400, 1, "a"), make_random_text(200_000, 2) * 2]
    assert_equal_to_brute_force(
        collect_by_id(
            repetition.apply_repetition_rules(make_documents_df(spark, texts))
        ),
        dict(enumerate(texts)),
    )


def test_sample_data_matches_brute_force_without_shuffle(spark, sample_dir):
    report = queries.repetition_report(spark, sample_dir)
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    assert_equal_to_brute_force(collect_by_id(report), texts)
    assert "Exchange" not in get_physical_plan(report)
    assert get_physical_plan(report.where("kept")).count("ArrowEvalPython") == 1


def test_reports_first_failed_rule(spark):
    clean = make_random_text(120, 1)
    line = "abcdefghijklmnopqrstuvwxyz" * 8
    phrase = make_random_text(40, 2, line_words=40)
    texts = [clean, make_random_text(49, 1), clean + " spam" * 150]
    texts += ["\n".join([clean, line, line, line]), f"{phrase} {clean} {phrase}"]
    rows = collect_by_id(
        repetition.apply_repetition_rules(make_documents_df(spark, texts))
    )
    expected = [
        None,
        "min_words",
        "repeat_words",
        "dup_line_coverage",
        "dup_5gram_coverage",
    ]
    assert [(rows[i].failed_rule, rows[i].kept) for i in range(5)] == [
        (rule, rule is None) for rule in expected
    ]


def test_preserves_duplicate_rows_null_ids_and_extra_columns(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [make_random_text(60, 1)] * 3, ids=[7, 7, None])
    )
    rows = repetition.apply_repetition_rules(docs).collect()
    assert [row.kept for row in rows] == [True] * 3
    assert_columns_preserved(rows, replaced=["kept"])
    assert repetition.apply_repetition_rules(docs.limit(0)).collect() == []
