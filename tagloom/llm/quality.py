"""Text quality classifier trained with positive-unlabelled (PU) learning, without negative examples.

The negative-class risk cannot be measured directly, but the risk on all documents minus the prior-weighted risk on
positives is an unbiased estimate of it. Training clamps that estimate at zero (Kiryo et al. 2017,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator"). The class prior, the fraction of good documents, is
estimated from the data (Garg et al. 2021, "Mixture Proportion Estimation and PU Learning").

Training reads the texts once to extract features. Each later step aggregates a few small matrices over the features
of all documents, so no sampling is needed and the cost per step is independent of text length.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tagloom.functions.columns import hash_bucket
from tagloom.functions.matrices import as_matrix, as_vectors
from tagloom.llm.frames import join_results
from tagloom.llm.repetition import (
    compute_coverage,
    find_repeated_lines,
    find_repeated_ngrams,
)
from tagloom.llm.scratch import ScratchSpace
from tagloom.llm.texts import TextBuffer, apply_text_kernel

# Byte classes whose frequencies are used as features. All other bytes, including non-ASCII, form one extra class.
_BYTE_CLASSES = (
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    " \t",
    "\n\r",
    ".,",
    "!?",
)
_BYTE_CLASSES += (":;'\"-()", "#$%&*+=@^_`~", "/<>[\\]{|}")
# Bin edges for the word-length histogram, in bytes.
_WORD_LENGTHS = (2, 3, 4, 6, 9, 13, 21)
_NGRAM_LENGTHS = (1, 2, 3, 5)
_NUM_FEATURES = (
    3 + 2 * (len(_BYTE_CLASSES) + 1) + (len(_WORD_LENGTHS) + 1) + len(_NGRAM_LENGTHS)
)

_SCORE_BINS = 512
# 99% confidence bound term, which penalises thresholds that few documents pass when estimating the prior.
_CONFIDENCE = np.log(4 / 0.01) / 2


@dataclass(frozen=True)
class TrainingConfig:
    #: Class prior, the fraction of documents that are good. Estimated from the data if ``None``.
    prior: float | None = None
    #: Each coefficient's L2 penalty is ``ridge * (variance + least_variance)``, using its feature's variance among
    #: the positives. Features that barely vary in good texts are therefore only lightly regularised.
    ridge: float = 0.5
    least_variance: float = 1e-3
    #: Penalty on the squared margin of the mean positive example, which keeps scores from saturating at 1.
    modesty: float = 3e-3
    #: Training stops when a step would reduce the risk by less than this, or after ``max_steps``.
    tolerance: float = 1e-5
    max_steps: int = 30


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model over character, word-length and repetition features."""

    coefficients: np.ndarray
    prior: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole text is good. Null texts are treated as empty."""
        coefficients = self.coefficients
        score = apply_text_kernel(
            lambda batch: pa.array(_sigmoid(features(batch) @ coefficients)),
            "double",
            col("text"),
        )
        return docs.withColumn("score", score)


def train(
    docs: DataFrame, positives: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model using all ``docs`` as unlabelled examples and those with a ``doc_id`` in ``positives`` as positive.

    Duplicate rows in ``docs`` each count, ``positives`` is deduplicated, and a null id is never positive. If no
    document is positive, the returned model scores every text 0.5.
    """
    feature_col = apply_text_kernel(
        lambda batch: as_vectors(features(batch)), "array<float>", col("text")
    )
    # Split into two folds by text hash, so duplicates of a document land in the same fold.
    rows = docs.select(
        "doc_id",
        hash_bucket(2, col("text").cast("string")).alias("half"),
        feature_col.alias("features"),
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        positive_ids = scratch.store(
            positives.select("doc_id").distinct().withColumn("positive", lit(True))
        )
        examples = scratch.store(
            join_results(rows, positive_ids, "doc_id", "left")
            .fillna({"positive": False})
            .drop("doc_id")
        )
        if examples.where("positive").isEmpty():
            return QualityModel(np.zeros(_NUM_FEATURES), 0.5)
        moments = _sum_statistic(examples, _compute_moments).reshape(
            2, 2, _NUM_FEATURES, _NUM_FEATURES
        )
        penalty = _regularization_matrix(moments[:, 0].sum(axis=0), config)
        prior = (
            _estimate_prior(examples, moments, penalty)
            if config.prior is None
            else config.prior
        )
        return QualityModel(_minimise_risk(examples, prior, penalty, config), prior)


def features(batch: pa.Array) -> np.ndarray:
    """Return one feature row per text: an intercept, the distributions of byte classes, word endings and word lengths,
    and the coverage of repeated n-grams, doubled words and repeated lines. A square root amplifies small fractions.
    """
    texts = TextBuffer(batch)
    words, lines = texts.words, texts.lines

    def compute_fractions(
        text_indices: np.ndarray, classes: np.ndarray, num_classes: int
    ) -> np.ndarray:
        counts = np.bincount(
            text_indices * num_classes + classes, minlength=len(texts) * num_classes
        ).reshape(-1, num_classes)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_BYTE_CLASSES, 1):
        byte_to_class[list(characters.encode())] = class_id
    byte_classes = byte_to_class.take(texts.data)
    length_bins = np.digitize(np.arange(_WORD_LENGTHS[-1] + 1), _WORD_LENGTHS)

    def compute_word_coverage(starts: np.ndarray, n: int) -> np.ndarray:
        return compute_coverage(
            starts, n, np.arange(len(words.starts) + 1), words.bounds
        ) / np.maximum(words.counts, 1)

    ngrams = dict(find_repeated_ngrams(texts, max(_NGRAM_LENGTHS)))
    doubled_words = np.flatnonzero(
        (np.diff(texts.hashes(words)) == 0) & (np.diff(words.owners) == 0)
    )
    columns = (
        np.ones(len(texts)),
        compute_fractions(
            np.repeat(np.arange(len(texts)), np.diff(texts.offsets)),
            byte_classes,
            len(_BYTE_CLASSES) + 1,
        ),
        compute_fractions(
            words.owners, byte_classes[words.ends - 1], len(_BYTE_CLASSES) + 1
        ),
        compute_fractions(
            words.owners,
            length_bins.take(words.ends - words.starts, mode="clip"),
            len(_WORD_LENGTHS) + 1,
        ),
        *(compute_word_coverage(ngrams[n].later, n) for n in _NGRAM_LENGTHS),
        compute_word_coverage(doubled_words, 2),
        np.diff(np.searchsorted(find_repeated_lines(texts).later, lines.bounds))
        / np.maximum(lines.counts, 1),
    )
    return np.sqrt(np.column_stack(columns)).astype(np.float32)


class _Examples(NamedTuple):
    features: np.ndarray
    #: Two 0/1 masks, selecting the positive examples and the unlabelled examples (all of them).
    samples: np.ndarray
    #: Two 0/1 masks, selecting the first and the second fold.
    halves: np.ndarray


def _sum_statistic(
    examples: DataFrame, statistic: Callable[[_Examples], np.ndarray]
) -> np.ndarray:
    """Sum a fixed-shape array statistic over all examples and return it flattened."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            positive, fold = (
                batch[name].to_numpy(zero_copy_only=False) * 1.0
                for name in ("positive", "half")
            )
            sample_masks = np.stack([positive, np.ones_like(fold)])
            fold_masks = np.stack([1 - fold, fold])
            total += statistic(
                _Examples(as_matrix(batch["features"]), sample_masks, fold_masks)
            ).ravel()
        yield pa.record_batch(
            {"cell": np.arange(np.size(total)), "value": np.atleast_1d(total)}
        )

    sums = (
        examples.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    return sums.toArrow().sort_by("cell").column(1).to_numpy()


def _compute_moments(batch: _Examples) -> np.ndarray:
    """Return the feature Gram matrix for each fold and sample. Its first (intercept) row holds the feature sums."""
    x = batch.features
    return np.array(
        [
            [(x.T * (fold * sample)) @ x for sample in batch.samples]
            for fold in batch.halves
        ]
    )


def _regularization_matrix(
    positive_moments: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    means = positive_moments[0] / positive_moments[0, 0]
    mean_squares = positive_moments.diagonal() / positive_moments[0, 0]
    variances = np.append(0, (mean_squares - means**2 + config.least_variance)[1:])
    return config.ridge * np.diag(variances) + config.modesty * np.outer(means, means)


def _estimate_prior(
    examples: DataFrame, moments: np.ndarray, penalty: np.ndarray
) -> float:
    """Estimate the class prior as the ratio of the unlabelled to the positive pass rate at a score threshold that only
    good documents pass. Scores are least-squares density ratio estimates, each fitted on the other fold.
    """
    means = moments / np.maximum(moments[..., :1, :1], 1)
    fold_coefs = [
        np.linalg.solve(unlabelled + penalty, positive[0])
        for positive, unlabelled in means
    ]

    def compute_histograms(batch: _Examples) -> np.ndarray:
        ratios = sum(
            fold * (batch.features @ coefs)
            for fold, coefs in zip(batch.halves, reversed(fold_coefs))
        )
        bins = ((0.5 - np.arctan(ratios) / np.pi) * (_SCORE_BINS - 1)).astype(int)
        return np.array(
            [np.bincount(bins, sample, _SCORE_BINS) for sample in batch.samples]
        )

    pass_counts = (
        _sum_statistic(examples, compute_histograms)
        .reshape(2, _SCORE_BINS)
        .cumsum(axis=1)
    )
    positive_rate, unlabelled_rate = (
        pass_counts[:, pass_counts[0] > 0] / pass_counts[:, -1:]
    )
    best_bin = np.argmin(
        (unlabelled_rate + np.sqrt(_CONFIDENCE / pass_counts[:, -1]).sum())
        / positive_rate
    )
    return float(min(1, unlabelled_rate[best_bin] / positive_rate[best_bin]))


def _minimise_risk(
    examples: DataFrame, prior: float, penalty: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Minimise ``positive risk + max(0, negative risk)`` by Newton's method. It is convex under the logistic loss."""
    best_coefs = np.zeros(_NUM_FEATURES)
    best_risk = np.inf
    step = np.zeros(_NUM_FEATURES)
    expected_gain = np.inf
    for _ in range(config.max_steps):
        coefs = best_coefs + step
        positive_risk, negative_risk = _compute_risk_expansions(examples, coefs, prior)
        positive_risk += _pack_taylor_expansion(
            coefs @ penalty @ coefs / 2, penalty @ coefs, penalty
        )
        if (risk := positive_risk[0, 0] + max(0, negative_risk[0, 0])) < best_risk:
            step, predicted_risk = _newton_step(positive_risk, negative_risk)
            best_coefs = coefs
            best_risk = risk
            expected_gain = risk - predicted_risk
        else:
            step, expected_gain = step / 2, expected_gain / 2
        if expected_gain < config.tolerance:
            break
    return best_coefs


def _pack_taylor_expansion(
    value: float, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Pack a second-order Taylor expansion into the block matrix ``[[value, gradient], [gradient.T, hessian]]``."""
    return np.block([[value, gradient], [gradient[:, None], hessian]])


def _compute_risk_expansions(
    examples: DataFrame, coefficients: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Taylor expansions of the positive-class risk and the estimated negative-class risk."""

    def compute_losses(batch: _Examples) -> np.ndarray:
        x, (positive, unlabelled) = batch.features, batch.samples
        margin = x @ coefficients

        def expand_loss(sample: np.ndarray, sign: int) -> np.ndarray:
            error = _sigmoid(-sign * margin)
            hessian = (x.T * (sample * error * (1 - error))) @ x
            return _pack_taylor_expansion(
                sample @ np.logaddexp(0, -sign * margin),
                -sign * (sample * error) @ x,
                hessian,
            ).ravel()

        return np.concatenate(
            [
                batch.samples.sum(axis=1),
                expand_loss(positive, 1),
                expand_loss(positive, -1),
                expand_loss(unlabelled, -1),
            ]
        )

    (num_positives, num_docs), sums = np.split(
        _sum_statistic(examples, compute_losses), [2]
    )
    pos_loss, pos_as_neg_loss, all_as_neg_loss = sums.reshape(
        3, _NUM_FEATURES + 1, _NUM_FEATURES + 1
    )
    return (
        prior * pos_loss / num_positives,
        all_as_neg_loss / num_docs - prior * pos_as_neg_loss / num_positives,
    )


def _newton_step(
    positive_risk: np.ndarray, negative_risk: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the step that minimises the quadratic approximation of the risk, and the predicted minimum.

    The negative-class risk gets full weight if it stays above zero. Otherwise, bisection finds the weight at which
    it is zero after the step.
    """
    low, high = 0.0, 1.0
    for _ in range(40):
        weight = (low + high) / 2
        objective = positive_risk + weight * negative_risk
        step = -np.linalg.solve(objective[1:, 1:], objective[0, 1:])
        low, high = (
            (weight, high)
            if _evaluate_expansion(negative_risk, step) > 0
            else (low, weight)
        )
    return step, _evaluate_expansion(objective, step)


def _evaluate_expansion(expansion: np.ndarray, step: np.ndarray) -> float:
    return (
        expansion[0, 0] + expansion[0, 1:] @ step + step @ expansion[1:, 1:] @ step / 2
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
