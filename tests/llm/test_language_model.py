import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import chain, pairwise
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tagloom.llm import counts, language_model, queries, seating
from tagloom.llm.dice import KeyedRandom
from tagloom.llm.language_model import PitmanYorConfig
from tests.helpers import read_table_rows
from tests.llm import restaurants
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    with_conflicting_columns,
    words_of,
)

FAST_SETTINGS = PitmanYorConfig(burn_in=1, samples=2)
RNG = KeyedRandom(np.arange(20_000))


def tokenize_with_eos(text):
    return [*words_of(text, fold_case=True), None]


def sentence(seed, words=30):
    """Generate text from a cyclic 12-word vocabulary, where each word is usually followed by the next in the cycle."""
    rng = random.Random(seed)
    return " ".join(
        f"w{step % 12}"
        for step in np.cumsum(rng.choices([1, 2, 5], [8, 1, 1], k=words))
    )


def assert_counts_equal_brute_force(rows, texts, training_texts):
    token_counts = Counter(
        token for text in training_texts for token in tokenize_with_eos(text)
    )
    total = token_counts.total()
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        tokens, row = tokenize_with_eos(text), rows[doc_id]
        assert (row.n_tokens, row.train_tokens) == (len(tokens), total)
        assert row.n_known == sum(token in token_counts for token in tokens)
        probs = [
            (token_counts[token] + 1) / (total + len(token_counts) + 1)
            for token in tokens
        ]
        assert row.base_score == pytest.approx(sum(map(math.log10, probs)))
        assert -math.inf < row.score < 0


def compute_exact_table_probs(customers, rate, discount):
    """Return the exact Chinese restaurant process table-count distribution by summing over all seating sequences."""
    log_weights = np.array([-np.inf, 0.0])
    for n_seated in range(1, customers):
        log_existing = log_weights + np.log(
            n_seated - discount * np.arange(n_seated + 1)
        )
        log_new = log_weights + math.log(rate)
        log_weights = np.logaddexp(
            np.append(log_existing, -np.inf), np.append(-np.inf, log_new)
        )
    return np.exp(log_weights - np.logaddexp.reduce(log_weights))


@given(st.lists(st.lists(st.integers(0, 2**64 - 1))), st.booleans())
def test_pack_unpack_round_trip(groups, ascending):
    values = [
        value for group in groups for value in (sorted(group) if ascending else group)
    ]
    with mock.patch.object(counts, "_AT_ONCE", 11):
        packed = counts.pack(
            np.array(values, np.uint64),
            np.array(list(map(len, groups)), int),
            ascending,
        )
        assert [part.tolist() for part in counts.unpack(packed, ascending)] == [
            values,
            list(map(len, groups)),
        ]


@pytest.mark.parametrize(
    "customers, rate",
    [(1, 1), (2, 0.3), (7, 1), (60, 8), (512, 40), (600, 40), (600, 2000)],
)
def test_sampled_table_counts_match_exact_mean_and_std(customers, rate):
    samples = seating.sample_table_counts(
        np.full(20_000, customers), np.full(20_000, rate), 0.8, RNG, exact_customers=512
    )
    probs = compute_exact_table_probs(customers, rate, 0.8)
    table_counts = np.arange(customers + 1)
    mean = probs @ table_counts
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.std() == pytest.approx(
        math.sqrt(probs @ (table_counts - mean) ** 2), rel=0.05
    )


@pytest.mark.parametrize("exact_customers, distance", [(None, 0.015), (512, 0.03)])
@pytest.mark.parametrize("rate", [300, 3000])
def test_table_counts_match_exact_distribution_for_large_customer_counts(
    exact_customers, distance, rate
):
    batch_rngs = (RNG.take(indices) for indices in np.arange(20_000).reshape(10, -1))
    samples = [
        seating.sample_table_counts(
            np.full(2000, 3000), np.full(2000, rate), 0.85, rng, exact_customers
        )
        for rng in batch_rngs
    ]
    frequencies = np.bincount(np.concatenate(samples), minlength=3001) / 20_000
    assert (
        np.abs(
            (frequencies - compute_exact_table_probs(3000, rate, 0.85)).cumsum()
        ).max()
        < distance
    )


@pytest.mark.parametrize("shape", [0.15, 1, 12.5, 1e6])
def test_keyed_random_samples_gamma_distribution_independently_of_batching(shape):
    samples = RNG.gamma(shape)
    expected = np.random.default_rng(0).gamma(shape, size=200_000)
    assert (
        np.abs(
            np.searchsorted(np.sort(expected), np.sort(samples)) / 200_000
            - RNG.keys / 20_000
        ).max()
        < 0.015
    )
    assert RNG.take(np.arange(70, 7, -3)).gamma(shape) == pytest.approx(
        samples[70:7:-3]
    )
    assert abs(np.corrcoef(samples, RNG.turned(5).gamma(shape))[0, 1]) < 0.03


def test_gibbs_sampling_of_rates_and_table_counts_matches_posterior():
    customers = np.array([4, 3])
    parent_probs = np.array([0.2, 0.5])
    strength = 1.5
    discount = 0.6
    first_probs, second_probs = (
        compute_exact_table_probs(count, prob, discount)
        for count, prob in zip(customers, parent_probs)
    )
    new_table_weights = np.array(
        [
            math.prod(strength + discount * k for k in range(1, n_tables))
            for n_tables in range(8)
        ]
    )
    posterior_weights = (
        np.outer(first_probs, second_probs)
        * new_table_weights[np.add.outer(range(5), range(4))]
    )

    table_counts = np.ones((20_000, 2), int)
    for sweep in range(15):
        rates = (
            seating.sample_rates(
                table_counts.sum(axis=1), strength, discount, RNG.turned(sweep, 0)
            )[:, None]
            * parent_probs
        )
        rng = KeyedRandom(np.arange(table_counts.size)).turned(sweep, 1)
        table_counts = seating.sample_table_counts(
            np.tile(customers, len(table_counts)), rates.ravel(), discount, rng
        ).reshape(-1, 2)
    frequencies = np.bincount(table_counts @ [4, 1], minlength=20) / len(table_counts)
    assert frequencies == pytest.approx(
        posterior_weights.ravel() / posterior_weights.sum(), abs=0.01
    )


TRAINING_TEXTS = [
    *map(sentence, range(200)),
    sentence(200, 200_000),
    *EDGE_CASE_TEXTS,
    "W1 W2",
]


@pytest.fixture(scope="module")
def model(spark):
    return language_model.train(make_documents_df(spark, TRAINING_TEXTS), FAST_SETTINGS)


def test_counts_match_brute_force_and_score_depends_on_word_order(spark, model):
    shuffled = " ".join(random.Random(0).sample(sentence(999).split(), 30))
    texts = [sentence(999), shuffled, "never seen w1", *EDGE_CASE_TEXTS]
    rows = collect_by_id(
        model.score(with_conflicting_columns(make_documents_df(spark, texts)))
    )
    assert_counts_equal_brute_force(rows, dict(enumerate(texts)), TRAINING_TEXTS)
    assert rows[0].score > rows[0].base_score > rows[1].score
    assert rows[0].perplexity == pytest.approx(10 ** (-rows[0].score / 31))
    assert model.score(make_documents_df(spark, [])).collect() == []


def test_text_probabilities_sum_to_one(spark):
    """Derive the transition probabilities from texts of up to two words, then sum over texts of all lengths."""
    rng = random.Random(0)
    words = ["a", "b", "c", "unknown"]
    training_texts = [
        " ".join(rng.choices(words[:3], [5, 2, 1], k=rng.randrange(4)))
        for _ in range(60)
    ]
    eval_texts = [
        "",
        *words,
        *(f"{first} {second}" for first in words for second in words),
    ]
    docs = make_documents_df(spark, eval_texts + training_texts)
    rows = collect_by_id(
        language_model.train_and_score(
            docs, col("doc_id") >= len(eval_texts), FAST_SETTINGS
        )
    )
    empty_prob, one_word_probs, two_word_probs = np.split(
        np.array([10 ** rows[i].score for i in range(len(eval_texts))]), [1, 5]
    )
    transitions = two_word_probs.reshape(4, 4) / one_word_probs[:, None]
    assert empty_prob[0] + (
        one_word_probs @ np.linalg.inv(np.eye(4) - transitions)
    ).sum() == pytest.approx(1)


def test_scores_match_sequential_gibbs_sampler(spark):
    def make_zipf_text(rng, words=np.arange(1, 151)):
        """Generate Zipf-distributed text in which each word is often followed by a token unique to that word."""
        sampled_words = rng.choices(words, 1 / words, k=10)
        return " ".join(
            f"w{word} x{word}" if rng.random() < 0.4 else f"w{word}"
            for word in sampled_words
        )

    texts = [make_zipf_text(random.Random(seed)) for seed in range(240)]
    n_held_out = 40
    bigrams = [list(pairwise([None, *tokenize_with_eos(text)])) for text in texts]
    rows = collect_by_id(
        language_model.train_and_score(
            make_documents_df(spark, texts), col("doc_id") >= n_held_out
        )
    )

    def compute_reference_scores(**overrides):
        probs = restaurants.estimate_predictive_probs(
            list(chain(*bigrams[n_held_out:])),
            set(chain(*bigrams)),
            PitmanYorConfig(**overrides),
        )
        return np.array(
            [
                np.log10([probs[bigram] for bigram in doc_bigrams]).mean()
                for doc_bigrams in bigrams
            ]
        )

    # Short runs are noisy, so base the tolerance on the gap between short and long runs of the reference sampler.
    converged_scores = compute_reference_scores(burn_in=50, samples=100, seed=1)
    noise = np.abs(compute_reference_scores() - converged_scores)
    errors = (
        np.array(
            [rows[doc_id].score / rows[doc_id].n_tokens for doc_id in range(len(texts))]
        )
        - converged_scores
    )
    assert (
        np.abs(errors).mean() < 1.25 * noise.mean()
        and np.abs(errors).max() < 1.5 * noise.max()
    )
    assert max(abs(errors[:n_held_out].mean()), abs(errors[n_held_out:].mean())) < 0.005
    for misconfigured_scores in compute_reference_scores(
        discount=0.75
    ), compute_reference_scores(parent_strength=1000):
        assert np.abs(misconfigured_scores - converged_scores).mean() > 3 * noise.mean()


def test_scores_are_independent_of_partitioning_sharding_and_ids(
    spark, model, partitioned
):
    docs = make_documents_df(
        spark, TRAINING_TEXTS, ids=[None, 7] * (len(TRAINING_TEXTS) // 2)
    ).repartition(5)
    small_shard_config = replace(FAST_SETTINGS, shard_tokens=9000)
    result_df = language_model.train_and_score(docs, lit(True), small_shard_config)
    expected_df = model.score(docs)
    assert np.sort(result_df.toArrow()["score"]) == pytest.approx(
        np.sort(expected_df.toArrow()["score"])
    )


@pytest.mark.parametrize("texts", [[], ["nothing learned", None]])
def test_scores_are_zero_without_training_data(spark, texts):
    scores_df = language_model.train_and_score(
        make_documents_df(spark, texts),
        lit(None),
        PitmanYorConfig(burn_in=0, samples=1),
    )
    assert [
        (row.n_known, row.base_score, row.score) for row in scores_df.collect()
    ] == [(0, 0, 0)] * len(texts)


def test_sample_counts_match_brute_force_and_held_out_scores_beat_unigram_baseline(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = collect_by_id(queries.language_model_scores(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 7 == 2)
        for doc_id, row in rows.items()
    )
    assert_counts_equal_brute_force(
        rows,
        texts,
        [text for doc_id, text in texts.items() if not rows[doc_id].held_out],
    )
    assert sum(row.score - row.base_score for row in rows.values() if row.held_out) > 0
