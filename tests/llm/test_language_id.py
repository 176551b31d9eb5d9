import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tagloom.llm import language_id, queries
from tests.helpers import read_table_rows
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
)

# Synthetic languages with different alphabets. Adjacent languages share most of their letters.
ALPHABETS = {f"l{i}": "abcdefghijklmnopqrstuvwxyzäöüéñ"[3 * i :][:10] for i in range(8)}


@pytest.fixture(scope="module")
def model(spark):
    labels = list(ALPHABETS) * 30
    texts = [
        make_random_text(80, seed, ALPHABETS[label])
        for seed, label in enumerate(labels)
    ]
    edge_case_labels = [None, "und", "l0"] * (len(EDGE_CASE_TEXTS) // 3)
    return language_id.train(
        make_documents_df(
            spark, [*texts, *EDGE_CASE_TEXTS[:-1], None], lang=labels + edge_case_labels
        ),
        20,
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 40])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(languages):
    codewords = language_id.codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2) + codewords.shape[
        1
    ] * np.eye(languages)
    assert distances.min() >= codewords.shape[1] / 4
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decode_corrects_flipped_bits(model):
    margins = 2.0 * model.codewords
    margins[:, :3] *= -1
    assert model.decode(margins).argmax(axis=1).tolist() == list(range(len(ALPHABETS)))


def test_decode_downweights_unreliable_bits():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[1.0, -2.0]])
    uniform_weights = np.ones((2, 2))
    skewed_weights = np.array([[1.9, 0.1], [1.9, 0.1]])
    assert (
        language_id.LanguageIdModel(["a", "b"], codewords, None, uniform_weights)
        .decode(margins)
        .argmax()
        == 1
    )
    assert (
        language_id.LanguageIdModel(["a", "b"], codewords, None, skewed_weights)
        .decode(margins)
        .argmax()
        == 0
    )


def test_identify_uses_full_text_and_ignores_existing_label(spark, model):
    texts = [
        make_random_text(30, 999, alphabet).upper() for alphabet in ALPHABETS.values()
    ]
    texts.append(
        make_random_text(2000, 1, ALPHABETS["l0"])
        + " "
        + make_random_text(200_000, 2, ALPHABETS["l5"])
    )
    rows = collect_by_id(
        model.identify(make_documents_df(spark, texts, lang=["l1"] * len(texts)))
    )
    assert [rows[i].lang_pred for i in range(len(texts))] == [*ALPHABETS, "l5"]
    assert not any(row.ambiguous for row in rows.values())


def test_filters_out_texts_without_letters_or_in_unknown_languages(spark, model):
    texts = [
        None,
        "",
        " \n",
        "12 34 ?!",
        "🙂",
        "日本語のテキスト" * 9,
        make_random_text(30, 1, ALPHABETS["l2"]),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, texts))
    rows = collect_by_id(model.identify(docs))
    assert [(rows[i].lang_pred, rows[i].score) for i in range(5)] == [("und", 0)] * 5
    assert rows[5].lang_pred in ALPHABETS
    assert_columns_preserved(list(rows.values()), replaced=["score", "lang_pred"])
    identified_df = model.keep_identified(docs.union(docs))
    assert (identified_df.columns, [row.doc_id for row in identified_df.collect()]) == (
        docs.columns,
        [6, 6],
    )
    assert model.identify(docs.limit(0)).collect() == []


def test_tied_languages_are_ambiguous(spark):
    docs = make_documents_df(spark, ["same words"] * 2, lang=["b", "a"])
    assert {
        tuple(row)[-3:] for row in language_id.train(docs).identify(docs).collect()
    } == {("a", 0.5, True)}


@pytest.mark.parametrize(
    "label, expected", [(None, ("und", 0, False)), ("only", ("only", 1, False))]
)
def test_model_with_zero_or_one_language(spark, label, expected):
    docs = make_documents_df(spark, ["some words", None], lang=[label] * 2)
    rows = collect_by_id(language_id.train(docs).identify(docs))
    assert [tuple(rows[i])[-3:] for i in range(2)] == [expected, ("und", 0, True)]


def test_train_ignores_labels_whose_texts_have_no_letters(spark):
    docs = make_documents_df(
        spark, ["some words", None, "", "12 34"], lang=["en", "xx", "yy", "zz"]
    )
    assert language_id.train(docs).languages == ["en"]


def test_train_counts_duplicate_rows(spark):
    docs = make_documents_df(
        spark, ["same words"] * 4, ids=[1] * 4, lang=["a", "b", "b", "b"]
    )
    assert {
        tuple(row)[-3:] for row in language_id.train(docs).identify(docs).collect()
    } == {("b", 0.75, False)}


def test_second_english_label_does_not_cause_misclassification(spark, large_sample_dir):
    docs = queries.read_table(spark, large_sample_dir, "documents").repartition(4)
    model = language_id.train(
        docs.withColumn(
            "lang", expr("if(lang = 'en' AND doc_id % 120 = 0, 'en-US', lang)")
        )
    )
    english_df = model.identify(docs.where("lang = 'en'"))
    error_rate, ambiguous_rate = english_df.selectExpr(
        "avg(int(lang_pred NOT LIKE 'en%'))", "avg(int(ambiguous))"
    ).first()
    assert "en-US" in model.languages and error_rate < 0.005 and ambiguous_rate < 0.005


def test_scores_match_reference_implementation(spark):
    def count_hashed_ngrams(text):
        data = re.sub(rb"[^a-z\x80-\xff]+", b"\0", f"{text.lower()} ".encode()).lstrip(
            b"\0"
        )
        ngrams = (
            (n, data[max(0, end - n) : end])
            for n in (2, 3, 4)
            for end in range(1, len(data) + 1)
        )
        return Counter(
            (int.from_bytes(ngram) + (n << 29)) * 0x9E3779B1 % 2**32 >> 15
            for n, ngram in ngrams
        )

    def predict_probs(text):
        """Return per-language probabilities. Three distinct languages give three equally weighted one-vs-rest bits."""
        ngram_counts, losses = count_hashed_ngrams(text), [0.0] * 3
        for target_index, target in enumerate(profiles):
            others = [profile for profile in profiles if profile is not target]

            def weighted_log_ratio(
                weights, smoothing=0.02 / 2**17, target=target, others=others
            ):
                ratios = (
                    (target[ngram] + smoothing)
                    / ((others[0][ngram] + others[1][ngram]) / 2 + smoothing)
                    for ngram in weights
                )
                return sum(
                    weight * math.log(ratio)
                    for weight, ratio in zip(weights.values(), ratios)
                )

            high = weighted_log_ratio(target)
            low = max(map(weighted_log_ratio, others))
            n_known = sum(
                count
                for ngram, count in ngram_counts.items()
                if any(ngram in profile for profile in profiles)
            )
            margin = (
                (weighted_log_ratio(ngram_counts) - n_known * (high + low) / 2)
                * 4
                / (high - low)
                / (ngram_counts.total() + 3 * 8)
            )
            losses = [
                loss + math.log1p(math.exp(-margin if i == target_index else margin))
                for i, loss in enumerate(losses)
            ]
        return [
            math.exp(-loss) / sum(math.exp(-other) for other in losses)
            for loss in losses
        ]

    labels = ["l0", "l1", "l7"] * 20
    texts = [
        make_random_text(80, seed, ALPHABETS[label])
        for seed, label in enumerate(labels)
    ]
    counts_by_language = [
        sum(map(count_hashed_ngrams, texts[language::3]), Counter())
        for language in range(3)
    ]
    profiles = [
        Counter({ngram: n / total for ngram, n in counts.items()})
        for counts in counts_by_language
        if (total := counts.total())
    ]
    eval_texts = [
        make_random_text(n_words, 99, alphabet)
        for n_words in (1, 40)
        for alphabet in ALPHABETS.values()
    ] + ["¿ABC, def?"]
    rows = collect_by_id(
        language_id.train(make_documents_df(spark, texts, lang=labels)).identify(
            make_documents_df(spark, eval_texts)
        )
    )
    for doc_id, expected in enumerate(map(predict_probs, eval_texts)):
        assert rows[doc_id].score == pytest.approx(max(expected), abs=1e-4)
        assert expected[labels.index(rows[doc_id].lang_pred)] == pytest.approx(
            max(expected), abs=1e-4
        )


def test_train_raises_on_too_many_languages(spark):
    with pytest.raises(ValueError, match="different values"):
        language_id.train(
            spark.range(300).selectExpr("'words' AS text", "string(id) AS lang")
        )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = collect_by_id(queries.predicted_languages(spark, sample_dir))
    assert rows.keys() == labels.keys()
    assert all(0 <= row.score <= 1 for row in rows.values())
    assert (
        np.mean(
            [
                row.lang_pred == labels[row.doc_id]
                for row in rows.values()
                if row.held_out
            ]
        )
        >= 0.95
    )
