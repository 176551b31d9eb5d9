import math
import string
from bisect import bisect

import numpy as np
import pyarrow as pa
import pytest

from tagloom.llm import quality, queries
from tests.helpers import read_table_rows
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    make_documents_df,
    make_random_text,
    with_conflicting_columns,
    words_of,
)

CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,",
    "!?",
]
CHAR_CLASSES += [":;'\"-()", "#$%&*+=@^_`~", "/<>[\\]{|}"]


def plain_features(text):
    def class_fractions(classes, num_classes):
        return [
            classes.count(class_id) / max(len(classes), 1)
            for class_id in range(num_classes)
        ]

    def char_class_fractions(data):
        return class_fractions(
            [
                next(
                    (
                        n
                        for n, chars in enumerate(CHAR_CLASSES, 1)
                        if chr(byte) in chars
                    ),
                    0,
                )
                for byte in data
            ],
            11,
        )

    def coverage(starts, n):
        return len({start + offset for start in starts for offset in range(n)}) / max(
            len(words), 1
        )

    def find_repeated_ngram_starts(n):
        first_seen = {}
        return [
            i
            for i in range(len(words) - n + 1)
            if first_seen.setdefault(tuple(words[i : i + n]), i) < i
        ]

    words = [word.encode() for word in words_of(text)]
    lines = list(filter(words_of, (text or "").split("\n")))
    metrics = [
        1,
        *char_class_fractions(f"{text or ''}\n".encode()),
        *char_class_fractions(word[-1] for word in words),
    ]
    metrics += class_fractions(
        [bisect((2, 3, 4, 6, 9, 13, 21), len(word)) for word in words], 8
    )
    metrics += [coverage(find_repeated_ngram_starts(n), n) for n in (1, 2, 3, 5)]
    metrics.append(
        coverage([i for i in range(len(words) - 1) if words[i] == words[i + 1]], 2)
    )
    return [
        math.sqrt(metric)
        for metric in [*metrics, (len(lines) - len(set(lines))) / max(len(lines), 1)]
    ]


def junk(seed):
    """Generate one of three kinds of low-quality text, selected by the seed."""
    words = make_random_text(80, seed).split()
    return ["$$$ ".join(words), " ".join(words[:4] * 20), "!! ".join(words).upper()][
        seed % 3
    ]


#: 70% high-quality texts, then 30% low-quality. Every third high-quality text is a labeled positive.
TEXTS = [make_random_text(80, seed) for seed in range(1400)] + [
    junk(seed) for seed in range(1400, 2000)
]
TRUSTED_IDS = range(0, 1400, 3)


@pytest.fixture(scope="module")
def model(spark):
    positives = spark.createDataFrame(
        [(doc_id,) for doc_id in [*TRUSTED_IDS, 0, None, -5]], "doc_id long"
    )
    return quality.train(
        with_conflicting_columns(make_documents_df(spark, TEXTS)), positives
    )


def test_estimates_class_prior(model):
    assert model.prior == pytest.approx(0.7, abs=0.03)


def test_coefficients_locally_minimize_non_negative_risk(model):
    features = quality.features(pa.array(TEXTS)).astype(float)
    config = quality.TrainingConfig()
    variances = features[TRUSTED_IDS, 1:].var(axis=0) + config.least_variance

    def compute_risk(coefficients):
        margins = features @ coefficients
        negative_loss = np.logaddexp(0, margins)
        positive_loss = np.logaddexp(0, -margins)
        negative_risk = (
            negative_loss.mean() - model.prior * negative_loss[TRUSTED_IDS].mean()
        )
        penalty = (
            config.ridge * variances @ coefficients[1:] ** 2
            + config.modesty * margins[TRUSTED_IDS].mean() ** 2
        )
        return (
            model.prior * positive_loss[TRUSTED_IDS].mean()
            + max(0, negative_risk)
            + penalty / 2
        )

    perturbations = (
        np.random.default_rng(0).normal(size=(300, len(model.coefficients)))
        * np.geomspace(1e-3, 1, 300)[:, None]
    )
    assert (
        compute_risk(model.coefficients)
        <= min(map(compute_risk, model.coefficients + perturbations)) + 1e-4
    )


def test_classifies_unseen_documents_using_full_text(spark, model):
    good = [make_random_text(60, seed) for seed in range(3000, 3020)]
    bad = [
        *map(junk, range(3020, 3040)),
        make_random_text(5000, 1) + " spam$$$" * 200_000,
    ]
    rows = collect_by_id(model.score(make_documents_df(spark, good + bad)))
    assert [rows[i].score >= 0.7 for i in range(len(rows))] == [True] * len(good) + [
        False
    ] * len(bad)


def test_features_and_scores_match_reference_implementation(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *TEXTS[1398:1403],
        "So, so so (1).\n<b>\n \nSo, so so (1).",
        string.printable,
    ]
    rows = collect_by_id(model.score(make_documents_df(spark, texts)))
    expected = np.array(list(map(plain_features, texts)))
    assert quality.features(pa.array(texts)) == pytest.approx(expected, abs=1e-6)
    scores = 1 / (1 + np.exp(-expected @ model.coefficients))
    assert [rows[i].score for i in range(len(texts))] == pytest.approx(scores, abs=1e-5)


def test_scores_all_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, EDGE_CASE_TEXTS * 2, ids=[None] * 2 * len(EDGE_CASE_TEXTS)
        )
    )
    rows = model.score(docs).collect()
    scores = {row.text: row.score for row in rows}
    assert len(rows) == 2 * len(scores) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[None] == pytest.approx(scores[""])
    assert_columns_preserved(rows, replaced=["score"])
    assert model.score(docs.limit(0)).collect() == []


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_scores_default_to_half_without_positives(spark, texts):
    docs = make_documents_df(spark, texts)
    assert [
        row.score for row in quality.train(docs, docs.limit(0)).score(docs).collect()
    ] == [0.5] * len(texts)


def test_trains_with_single_positive_among_edge_case_rows(spark):
    docs = make_documents_df(spark, [make_random_text(80, 1), *EDGE_CASE_TEXTS])
    assert all(
        0 <= row.score <= 1
        for row in quality.train(docs, docs.where("doc_id = 0")).score(docs).collect()
    )


def test_predicts_held_out_labels_on_sample_data(spark, sample_dir):
    rows = collect_by_id(queries.quality_scores(spark, sample_dir))
    assert len(rows) == len(read_table_rows(sample_dir, "documents"))
    held_out = [
        label
        for label in read_table_rows(sample_dir, "labels")
        if rows[label["doc_id"]].held_out
    ]
    for true_label in (0, 1):
        predictions = [
            rows[label["doc_id"]].predicted
            for label in held_out
            if label["quality"] == true_label
        ]
        assert predictions.count(true_label) >= 0.9 * len(predictions) > 0
