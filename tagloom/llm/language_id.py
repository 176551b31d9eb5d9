"""Language identification using error-correcting output codes.

Each language is assigned a codeword. For each bit, a binary classifier over byte n-grams separates the languages
with that bit set from the rest (Dietterich and Bakiri 1995). A text is assigned to the language whose codeword has
the lowest loss, with each bit weighted by its reliability for that language (Escalera et al. 2008,
"Loss-Weighted Decoding for Error-Correcting Output Coding"). Decoding therefore tolerates a few wrong bits.

Two labels may denote nearly the same language. A bit that has to separate them is noisy, so its margins are scaled
down until they cannot override other bits, and such labels split their probability in proportion to their text counts.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, lit, struct

from tagloom.functions.columns import uniform
from tagloom.llm.frames import with_struct_fields
from tagloom.llm.texts import (
    TextBuffer,
    as_struct,
    in_ascii_range,
    iter_text_slices,
    apply_text_kernel,
    valid_utf8_text,
)

#: Language code for texts with no identifiable language.
UNDETERMINED = "und"
#: Maximum number of languages in a model. Together with the bucket count, this caps the model size at 42 MB.
MAX_LANGUAGES = 256

_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"
_NGRAM_BYTES = (2, 3, 4)
_BUCKET_BITS = 17
# Probability mass spread uniformly over each language's n-gram buckets, so no single n-gram rules a language out.
_SMOOTHING = 0.02
# The margin of a long, typical text in the language closest to a classifier's decision boundary.
_TYPICAL_MARGIN = 2.0
# Text length in bytes at which margins are halved, since short texts provide little evidence.
_SHRINKAGE_BYTES = 8
# A bit gets full weight if, on at least one side, every language's mean margin reaches this many standard deviations.
_AMBIGUITY_STDDEVS = 3
_LETTER_PATTERN = r"\pL"


@dataclass(frozen=True)
class LanguageIdModel:
    languages: list[str]
    #: One row of +1 and -1 per language.
    codewords: np.ndarray
    #: Classifier weights, with one row per bit and one column per n-gram hash bucket.
    classifiers: np.ndarray
    #: Decoding weight per language and bit, with the same shape as ``codewords``. Each row has mean 1.
    reliability: np.ndarray
    #: Each language's prior among the languages that decoding confuses with it; 1 if there are none.
    shares: np.ndarray | float = 1.0

    def identify(self, docs: DataFrame, min_score_gap: float = 0.2) -> DataFrame:
        """Add ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag. Only ``text`` is read.

        A text is ambiguous if the top two scores differ by less than ``min_score_gap``; ties are broken by language
        name. Texts that are null or contain no letters are labelled ``und``, with score 0, and flagged as ambiguous.
        A model with no languages labels all other texts ``und`` too, but does not flag them as ambiguous.
        """
        return with_struct_fields(docs, self._prediction(min_score_gap))

    def keep_identified(self, docs: DataFrame, min_score_gap: float = 0.2) -> DataFrame:
        """Return the rows that ``identify`` does not flag as ambiguous, unchanged."""
        scored = docs.select(
            struct("*").alias("row"),
            self._prediction(min_score_gap).alias("prediction"),
        )
        return scored.where("NOT prediction.ambiguous").select("row.*")

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert classifier margins, one row per text, to language probabilities."""
        is_set = self.codewords > 0
        losses = np.logaddexp(0, -margins) @ (self.reliability * is_set).T
        losses += np.logaddexp(0, margins) @ (self.reliability * ~is_set).T
        odds = np.exp(losses.min(axis=1, keepdims=True) - losses) * self.shares
        return odds / odds.sum(axis=1, keepdims=True)

    def _prediction(self, min_score_gap: float) -> Column:
        def predict(batch: pa.Array) -> pa.StructArray:
            has_letter = (
                pc.match_substring_regex(batch, _LETTER_PATTERN)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            # The last two columns stay 0, as placeholders for ``und`` and for the runner-up in a single-language model.
            probs = np.zeros((len(batch), len(self.languages) + 2))
            if self.languages:
                probs[:, :-2] = (
                    self.decode(_compute_margins(batch, self.classifiers))
                    * has_letter[:, None]
                )
            second, best = np.sort(probs, axis=1)[:, -2:].T
            labels = pa.array([*self.languages, UNDETERMINED])
            predicted = labels.take(
                np.where(best > 0, probs.argmax(axis=1), len(self.languages))
            )
            is_close = (best - second < min_score_gap) & bool(self.languages)
            return as_struct(
                lang_pred=predicted, score=best, ambiguous=is_close | ~has_letter
            )

        return apply_text_kernel(predict, _PREDICTION_SCHEMA, valid_utf8_text())


def train(docs: DataFrame, examples_per_language: int = 20_000) -> LanguageIdModel:
    """Train a model on ``text`` and ``lang``. Rows are skipped if the text is null or has no letters, or the label is
    null or ``und``, so a label with only such rows is never predicted. Duplicate rows count separately.

    Languages with more than ``examples_per_language`` rows are downsampled to about that many by hashing the text.
    The examples stay on the executors; only per-language sums are collected to the driver.
    """
    labelled = docs.select(valid_utf8_text().alias("text"), col("lang").cast("string"))
    labelled = labelled.where(
        (col("lang") != UNDETERMINED) & col("text").rlike(_LETTER_PATTERN)
    )
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values"
        )
    if not doc_counts:
        return LanguageIdModel([], *np.empty((3, 0, 0)))

    language_idx = array_position(lit(list(doc_counts)), col("lang")).cast("int") - 1
    sample_rate = get(
        lit([examples_per_language / count for count in doc_counts.values()]),
        language_idx,
    )
    examples = labelled.where(uniform("text") < sample_rate).select(
        "text", language_idx.alias("language")
    )

    def count_ngrams(batch: pa.Array) -> np.ndarray:
        return sum(
            np.bincount(buckets, minlength=1 << _BUCKET_BITS)
            for buckets in _hash_ngrams(batch)[0]
        )

    codebook = codewords(len(doc_counts))
    classifiers = _fit_classifiers(
        _sum_by_language(examples, count_ngrams, (len(doc_counts), 1 << _BUCKET_BITS)),
        codebook,
    )

    def compute_margin_stats(batch: pa.Array) -> np.ndarray:
        margins = _compute_margins(batch, classifiers)
        return np.hstack(
            [np.ones_like(margins), margins > 0, margins, margins**2]
        ).sum(axis=0)

    margin_stats = _sum_by_language(
        examples, compute_margin_stats, (len(doc_counts), 4 * codebook.shape[1])
    )
    return _build_calibrated_model(doc_counts, codebook, classifiers, margin_stats)


def _build_calibrated_model(
    doc_counts: dict[str, int],
    codebook: np.ndarray,
    classifiers: np.ndarray,
    margin_stats: np.ndarray,
) -> LanguageIdModel:
    """Calibrate the model from margin statistics per language and bit: count, positive count, sum and sum of squares."""
    num_examples, num_positive, total, sum_squares = np.hsplit(
        margin_stats.astype(float), 4
    )
    positive_rate = (num_positive + 1) / (num_examples + 2)
    accuracy = np.where(codebook > 0, positive_rate, 1 - positive_rate)

    mean = total / np.maximum(num_examples, 1)
    mean_square = sum_squares / np.maximum(num_examples, 1)
    z_scores = codebook * mean / np.sqrt(np.maximum(mean_square - mean**2, 1e-4))
    separation = np.max(
        [np.where(codebook == side, z_scores, np.inf).min(axis=0) for side in (1, -1)],
        axis=0,
    )
    scale = (np.clip(separation / _AMBIGUITY_STDDEVS, 0, 1) ** 2).astype(np.float32)

    model = LanguageIdModel(
        list(doc_counts),
        codebook,
        classifiers * scale[:, None],
        accuracy / accuracy.mean(axis=1)[:, None],
    )
    confusion = model.decode(_TYPICAL_MARGIN * codebook * scale)
    counts = np.array(list(doc_counts.values()))
    return replace(model, shares=counts * confusion.diagonal() / (confusion @ counts))


def codewords(num_languages: int) -> np.ndarray:
    """Return an exhaustive code (one bit per binary split) for up to six languages, else the best of many random codes."""
    if num_languages <= 6:
        splits = np.arange(1, max(2, 1 << num_languages - 1))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    balanced = np.tile(
        np.resize([1, -1], num_languages)[:, None],
        math.ceil(10 * math.log2(num_languages)),
    )
    rng = np.random.default_rng(0)
    return min(
        (rng.permuted(balanced, axis=0) for _ in range(100)),
        key=lambda code: np.tril(code @ code.T, -1).max(),
    )


def _fit_classifiers(ngram_counts: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Fit a log-likelihood ratio classifier per bit, scaled so the closest languages on each side have equal margins."""
    profiles = ngram_counts / np.maximum(ngram_counts.sum(axis=1, keepdims=True), 1)
    is_seen = ngram_counts.any(axis=0)
    floor = _SMOOTHING / ngram_counts.shape[1]
    classifiers = np.zeros((codebook.shape[1], ngram_counts.shape[1]), np.float32)
    for bit, is_set in enumerate(codebook.T > 0):
        if is_set.all():
            continue
        log_ratio = np.log(profiles[is_set].mean(axis=0) + floor) - np.log(
            profiles[~is_set].mean(axis=0) + floor
        )
        expected_scores = profiles @ log_ratio
        low = expected_scores[~is_set].max()
        high = expected_scores[is_set].min()
        # Indistinguishable languages leave no gap, so clamp the denominator to avoid inflating their margins.
        classifiers[bit] = (
            is_seen
            * (log_ratio - (high + low) / 2)
            * _TYPICAL_MARGIN
            / max((high - low) / 2, 0.05)
        )
    return classifiers


def _hash_ngrams(batch: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket of the n-gram ending at each byte, per n-gram length, and the byte offsets of the texts.

    Texts are lowercased, and each run of ASCII non-letter characters is collapsed to a single zero byte.
    """
    texts = TextBuffer(pc.utf8_lower(batch))
    letters = texts.data * (in_ascii_range(texts.data, "a", "z") | (texts.data > 127))
    keep_mask = (letters > 0) | (np.roll(letters, 1) > 0)
    # Keep at least one byte per text, so per-text sums need no special case for empty texts.
    keep_mask[texts.offsets[:-1]] |= ~np.logical_or.reduceat(
        keep_mask, texts.offsets[:-1]
    )
    keep_idx = np.flatnonzero(keep_mask)
    letters = letters[keep_idx].astype(np.uint32)
    offsets = np.searchsorted(keep_idx, texts.offsets)

    buckets, ngrams = [], letters
    for length in range(2, max(_NGRAM_BYTES) + 1):
        prefixes = np.roll(ngrams, 1)
        prefixes[offsets[:-1]] = 0
        ngrams = prefixes << 8 | letters
        if length in _NGRAM_BYTES:
            buckets.append(
                (
                    (ngrams + (length << 29)) * np.uint32(0x9E3779B1)
                    >> 32 - _BUCKET_BITS
                ).astype(np.intp)
            )
    return buckets, offsets


def _compute_margins(batch: pa.Array, classifiers: np.ndarray) -> np.ndarray:
    """Return the mean n-gram weight per text (row) and bit (column), shrunk toward zero for short texts."""
    buckets, offsets = _hash_ngrams(batch)
    sums = [
        np.add.reduceat(sum(map(weights.take, buckets)), offsets[:-1], dtype=float)
        for weights in classifiers
    ]
    return (
        np.column_stack(sums)
        / (len(buckets) * (np.diff(offsets) + _SHRINKAGE_BYTES))[:, None]
    )


def _sum_by_language(
    examples: DataFrame,
    stats_fn: Callable[[pa.Array], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum the output of ``stats_fn`` over each language's texts, returning one row per language."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                totals[language] = sum(
                    (stats_fn(texts[chunk]) for chunk in iter_text_slices(texts)),
                    totals.get(language, 0),
                )
        for language, total in totals.items():
            nonzero_idx = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "cell": language * shape[1] + nonzero_idx,
                    "value": total[nonzero_idx].astype(float),
                }
            )

    flat_idx, values = (
        examples.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
        .columns
    )
    sums = np.zeros(shape, np.float32)
    sums.flat[flat_idx.to_numpy()] = values.to_numpy()
    return sums
