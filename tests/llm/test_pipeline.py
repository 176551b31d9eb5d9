from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tagloom.llm.scratch import ScratchSpace, store
from tests.helpers import read_table_rows
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents_df,
    replace_random_words,
    make_random_text,
    with_conflicting_columns,
)


def run_stages(spark, docs):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs.columns
        docs = store(stage(spark, docs, "unused"))
        assert docs.columns == input_columns or name == "byte_bpe"
        results[name] = docs.collect()
    return results


@pytest.fixture(scope="module")
def docs(spark):
    body = make_random_text(200, 0, "abcdefgh")
    footer = make_random_text(36, 1, "abcdefgh")
    dirty_texts = [
        f"{body}\n{footer}",
        f"{make_random_text(200, 2, 'abcdefgh')}\n{footer}",
        f"{body}\n{footer}",
        replace_random_words(f"{body} {footer}", 1, 3),
        "1234 5678",
    ]
    clean_texts = [
        make_random_text(100, seed, ["abcdefgh", "stuvwxyz"][seed % 2])
        for seed in range(100, 140)
    ]
    texts = [*dirty_texts, *clean_texts, *EDGE_CASE_TEXTS]
    labels = ["aa"] * 5 + ["aa", "zz"] * 20 + [None] * len(EDGE_CASE_TEXTS)
    sources = [["one", "two", None][i % 3] for i in range(len(texts))]
    return with_conflicting_columns(
        make_documents_df(spark, texts, lang=labels, source=sources).selectExpr(
            "*", "0L AS n_chars"
        )
    )


def test_each_stage_produces_expected_rows(spark, docs):
    null_id_df = docs.where("doc_id = 5").withColumns(
        {"doc_id": lit(None), "text": lit(make_random_text(99, 9, "abcdefgh"))}
    )
    results = run_stages(spark, docs.union(docs.where("doc_id = 10")).union(null_id_df))
    id_counts = {
        name: Counter(row.doc_id for row in rows if row.doc_id in range(45))
        for name, rows in results.items()
    }
    clean_ids = list(range(5, 45))
    assert id_counts["language_id"] == Counter([0, 1, 2, 3, 10, *clean_ids])
    assert id_counts["line_dedup"] == Counter([0, 1, 3, 10, *clean_ids])
    assert id_counts["near_dedup"] == Counter([0, 1, *clean_ids])
    assert (
        id_counts["mix_sources"].keys() < id_counts["near_dedup"].keys()
        and max(id_counts["mix_sources"].values()) > 1
    )
    assert id_counts["byte_bpe"] == id_counts["mix_sources"]

    [deduped_row] = (row for row in results["line_dedup"] if row.doc_id == 1)
    assert (deduped_row.text, deduped_row.n_chars) == (
        make_random_text(200, 2, "abcdefgh"),
        len(deduped_row.text),
    )
    assert all(
        row.restores_text and row.n_tokens == len(row.token_ids) > 0
        for row in results["byte_bpe"]
    )
    assert_columns_preserved(results["byte_bpe"], replaced=["token_ids", "n_tokens"])

    # Language ID drops edge-case texts with no letters. Those it accepts and the null-ID row are unique, so dedup keeps them.
    edge_case_ids = {
        name: {row.doc_id for row in rows if row.doc_id not in range(45)}
        for name, rows in results.items()
    }
    assert (
        edge_case_ids["language_id"]
        == edge_case_ids["line_dedup"]
        == edge_case_ids["near_dedup"]
        >= edge_case_ids["mix_sources"]
        == edge_case_ids["byte_bpe"]
    )
    assert None in edge_case_ids["language_id"]
    assert all(
        any(map(str.isalpha, EDGE_CASE_TEXTS[doc_id - 45]))
        for doc_id in edge_case_ids["language_id"] - {None}
    )


def test_all_stages_handle_empty_input(spark, docs):
    assert not any(run_stages(spark, docs.limit(0)).values())


def test_pipeline_tokenizes_sample_data(spark, sample_dir):
    rows = (
        corpus_pipeline.run(spark, sample_dir)
        .select("doc_id", "restores_text")
        .collect()
    )
    assert len(rows) > len(read_table_rows(sample_dir, "documents")) / 2
    assert (
        all(row.restores_text for row in rows)
        and max(Counter(row.doc_id for row in rows).values()) <= 3
    )


def test_scratch_space_deletes_only_its_own_tables(spark):
    external_df = store(spark.range(3))
    with ScratchSpace(spark) as scratch:
        first_df = scratch.store(external_df)
        second_df = scratch.store(external_df)
        files = [
            Path(urlparse(df.inputFiles()[0]).path)
            for df in (first_df, second_df, external_df)
        ]
        scratch.drop(first_df)
        scratch.drop(external_df)
        assert [file.exists() for file in files] == [False, True, True]
    assert [file.exists() for file in files] == [False, False, True]
