"""Document scoring with a hierarchical Pitman-Yor bigram language model (Teh 2006).

The model uses the Chinese restaurant process representation. Each context word has a restaurant whose
customers are the words that follow it. Each of its tables is a customer of a shared parent restaurant, whose
base distribution is uniform over the vocabulary plus one unknown word. Gibbs sampling resamples the seating of
all restaurants for several sweeps (see ``seating``), and a word's probability is its predictive probability
averaged over the last few sweeps.

No words or bigrams are pruned. The model is stored in sharded ``counts`` tables that grow with the corpus;
only three totals per sweep are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from tagloom.llm import counts, seating, token_blocks
from tagloom.llm.counts import Entries
from tagloom.llm.dice import KeyedRandom
from tagloom.llm.scratch import ScratchSpace, store
from tagloom.llm.token_blocks import (
    WORD_BITS,
    Vocabulary,
    to_bigram_keys,
    distinct,
    get_token_ids,
)

_SCORES_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"
# Joiners are customers who joined an existing table (customers minus tables). The many bigrams that occur once
# have none, so sampling skips them. A seating stores three values per word: its joiners as a context, its joiners
# as a dish (the predicted word) across all restaurants, and its table count in the parent restaurant.
_SEATING_VALUES = 3
# Sampler state for one shard's bigrams with more than one customer. The keys are their word ids, and the values are
# the joiner counts by context and by dish. Per bigram, these columns hold the indices of its two words in the keys,
# its customer count, and its joiner count summed over all samples.
_BIGRAM_COLUMNS = ("words", "customers", "sampled")
_SEATING_SCHEMA = ", ".join(
    [counts.TABLE_SCHEMA, *(f"{name} binary" for name in _BIGRAM_COLUMNS)]
)


@dataclass(frozen=True)
class PitmanYorConfig:
    #: Discount and strength parameters of the context restaurants and of the parent restaurant.
    discount: float = 0.85
    strength: float = 10.0
    parent_discount: float = 0.7
    parent_strength: float = 10.0
    #: Number of initial sweeps to discard, and number of subsequent sweeps whose predictions are averaged.
    burn_in: int = 3
    samples: int = 3
    #: Table counts for dishes with more customers than this use a normal approximation. With ``None`` all sampling
    #: is exact, at a cost quadratic in the largest count.
    exact_customers: int | None = 512
    #: Training tokens per model shard. Random numbers are keyed by word and bigram, so this does not affect
    #: the scores.
    shard_tokens: int = 2_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.discount < 1 and 0 < self.parent_discount < 1 and self.samples > 0
        ):
            raise ValueError(
                f"Discounts must lie between 0 and 1, and there must be a sample: {self}"
            )


class _ParentRestaurant(NamedTuple):
    """Customer count, table count and total sampled dish weight of the parent restaurant in one sweep."""

    customers: int
    tables: int
    weight: float


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    #: Per word: its count, followed by its ``_SEATING_VALUES`` values for each sample.
    words: DataFrame
    #: Per bigram: its customer count. ``sampled`` holds the joiner counts of bigrams with more than one customer.
    bigrams: DataFrame
    parents: list[_ParentRestaurant]
    settings: PitmanYorConfig

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents, returning the same columns as ``train_and_score``."""
        with ScratchSpace(docs.sparkSession) as scratch:
            blocks = token_blocks.encode_blocks(docs, self.vocabulary, scratch)
            bigrams = counts.map_rows(
                self.bigrams.drop("senders", "places"),
                _to_counts_row,
                counts.TABLE_SCHEMA,
            )
            requests = blocks.select("part", "tokens")
            shards = self.vocabulary.bigram_shards
            responses = counts.lookup_keys(
                requests,
                bigrams,
                2,
                shards,
                lambda block: distinct(to_bigram_keys(get_token_ids(block))),
            )
            return _score(self, blocks, responses)


def train(
    docs: DataFrame, settings: PitmanYorConfig = PitmanYorConfig()
) -> LanguageModel:
    """Train a model on all tokens in ``docs``. The model's tables remain in the shared directory."""
    with ScratchSpace(docs.sparkSession) as scratch:
        return _train(docs, lit(True), settings, scratch)[0]


def train_and_score(
    docs: DataFrame, is_training: Column, settings: PitmanYorConfig = PitmanYorConfig()
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and score all rows, reading the texts only once.

    Returns ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10
    probability under an add-one smoothed unigram model), ``score`` (log10 probability under the model),
    ``train_tokens`` and ``perplexity`` for each row. A null or empty text is a single end token. Duplicate rows are
    counted separately and get equal scores; ids are only passed through. With no training rows, every token maps to
    the unknown word and all scores are 0.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        model, blocks = _train(docs, is_training, settings, scratch)
        return _score(
            model,
            blocks,
            counts.respond_to_senders(model.bigrams, _customers_and_joiners),
        )


def _train(
    docs: DataFrame,
    is_training: Column,
    settings: PitmanYorConfig,
    scratch: ScratchSpace,
) -> tuple[LanguageModel, DataFrame]:
    def count_bigrams(block: pa.RecordBatch) -> Entries:
        bigrams = to_bigram_keys(get_token_ids(block))
        keys, customers = np.unique(bigrams, return_counts=True)
        np.subtract.at(
            customers,
            np.searchsorted(
                keys, np.sort(bigrams[~token_blocks.get_training_mask(block)])
            ),
            1,
        )
        return Entries(keys, customers[:, None])

    vocabulary, blocks = token_blocks.learn_vocabulary(
        docs, is_training, settings.shard_tokens, scratch
    )
    sharded_counts = counts.split_by_shard(
        blocks.drop("keys"), count_bigrams, vocabulary.bigram_shards
    )
    return (
        _GibbsSampler(vocabulary, settings, scratch).run(
            store(
                counts.aggregate_with_senders(sharded_counts, vocabulary.bigram_shards)
            )
        ),
        blocks,
    )


class _GibbsSampler:
    """Gibbs sampler that alternates a per-word step (parent seating, context rates) and a per-bigram step (context seating)."""

    def __init__(
        self, vocabulary: Vocabulary, settings: PitmanYorConfig, scratch: ScratchSpace
    ):
        self.vocabulary = vocabulary
        self.shards = vocabulary.shards
        self.settings = settings
        self.scratch = scratch
        self.word_counts = scratch.store(vocabulary.counts_by_number())

    def run(self, bigrams: DataFrame) -> LanguageModel:
        state = self._first_seating(bigrams)
        words, parent = self._seat_parent(state, self.vocabulary.size, 0)
        samples, parents = [], []
        for sweep in range(1, self.settings.burn_in + self.settings.samples + 1):
            state = self._seat_contexts(state, words, parent, sweep)
            if not samples:
                self.scratch.drop(words)
            words, parent = self._seat_parent(state, parent.tables, sweep)
            if sweep > self.settings.burn_in:
                samples.append(words)
                parents.append(parent)

        bigrams = bigrams.join(store(state.select("part", "sampled")), "part", "left")
        return LanguageModel(
            self.vocabulary,
            self._side_by_side(samples),
            bigrams,
            parents,
            self.settings,
        )

    def _first_seating(self, bigrams: DataFrame) -> DataFrame:
        """Initialize the state of bigrams with more than one customer, using the Pitman-Yor power law for table counts."""
        discount = self.settings.discount

        def initialize_shard(row: pa.RecordBatch) -> pa.RecordBatch:
            keys, values = counts.read(row, 1)
            keys = keys[values[:, 0] > 1]
            customers = values[values > 1]
            words, word_indices = np.unique(
                np.divmod(keys, 1 << WORD_BITS), return_inverse=True
            )
            joiners = _sum_joiners_by_word(
                customers - np.rint(customers**discount), word_indices, len(words)
            )
            packed = dict(
                zip(
                    _BIGRAM_COLUMNS,
                    map(
                        counts.pack, (word_indices, customers, np.zeros_like(customers))
                    ),
                )
            )
            return pa.record_batch(
                counts.as_columns(row["part"][0].as_py(), Entries(words, joiners))
                | packed
            )

        return self.scratch.store(
            counts.map_rows(
                bigrams.select("part", "keys", "values"),
                initialize_shard,
                _SEATING_SCHEMA,
            )
        )

    def _seat_parent(
        self, state: DataFrame, parent_tables: int, sweep: int
    ) -> tuple[DataFrame, _ParentRestaurant]:
        """Resample the parent restaurant and return the per-word state and the parent's totals.

        The per-word state holds each word's ``_SEATING_VALUES`` values, with its context rate and dish weight in ``draws``.
        """
        settings = self.settings
        base_prob = 1 / (self.vocabulary.size + 1)
        discount = settings.parent_discount
        strength = settings.parent_strength
        rate = (
            base_prob
            * seating.sample_rates(
                parent_tables,
                strength,
                discount,
                _make_rng(np.zeros(1), settings, sweep),
            )[0]
        )

        def resample_shard(word_rows: pa.Table, joiner_rows: pa.Table) -> pa.Table:
            shard, (words, word_stats), joiner_entries = (
                word_rows["part"][0].as_py(),
                counts.read(word_rows, 2),
                counts.read(joiner_rows, 2),
            )
            joiners = np.zeros((len(words), 2), np.int64)
            joiners[np.searchsorted(words, joiner_entries.keys)] = joiner_entries.values
            word_counts, (context_joiners, dish_joiners) = word_stats[:, 0], joiners.T

            customers = word_counts - dish_joiners
            rates = np.full(len(words), rate)
            rng = _make_rng(word_stats[:, 1], settings, sweep, 1)
            tables = seating.sample_table_counts(
                customers, rates, discount, rng.turned(0), settings.exact_customers
            )
            # Approximate the mass of unoccupied tables with a gamma draw matching its mean and variance under the process.
            unoccupied_mass = rng.turned(1).gamma(rate / (1 - discount)) * (
                1 - discount
            )
            weights = (
                rng.turned(2).gamma(customers - discount * tables) + unoccupied_mass
            )
            context_rates = seating.sample_rates(
                word_counts - context_joiners,
                settings.strength,
                settings.discount,
                rng.turned(3),
            )

            columns = counts.as_columns(
                shard, Entries(words, np.column_stack([joiners, tables]))
            )
            draws = counts.pack(
                np.column_stack([context_rates, weights])
                .astype(np.float32)
                .view(np.uint32)
            )
            totals = {
                "customers": [customers.sum()],
                "tables": [tables.sum()],
                "weight": [weights.sum()],
            }
            return pa.table({**columns, "draws": draws, **totals})

        sharded_joiners = counts.split_by_shard(
            state.select("part", "keys", "values"),
            lambda row: counts.read(row, 2),
            self.shards,
        )
        cogrouped = counts.group_by_shard(self.word_counts, self.shards).cogroup(
            counts.group_by_shard(sharded_joiners, self.shards)
        )
        schema = f"{counts.TABLE_SCHEMA}, draws binary, customers long, tables long, weight double"
        words = self.scratch.store(cogrouped.applyInArrow(resample_shard, schema))
        return words, _ParentRestaurant(
            *words.agg(
                *(zeroifnull(F.sum(field)) for field in _ParentRestaurant._fields)
            ).first()
        )

    def _seat_contexts(
        self, state: DataFrame, words: DataFrame, parent: _ParentRestaurant, sweep: int
    ) -> DataFrame:
        settings, shards = self.settings, self.shards

        def resample_shard(row: pa.RecordBatch) -> pa.RecordBatch:
            draws = counts.decode_responses(
                row["answers"], counts.keys_of(row), 2, shards
            )
            context_rates, weights = (
                draws.astype(np.uint32).view(np.float32).astype(float).T
            )
            word_indices, customers, sampled = (
                counts.unpack_matrix(row[name], 1)[:, 0] for name in _BIGRAM_COLUMNS
            )
            contexts, dishes = word_indices.reshape(2, -1)
            # Word ids depend on the sharding, so key the RNG on each word's draws, which identify it and do not.
            word_rng = KeyedRandom(draws[:, 0] << 32 | draws[:, 1])
            rng = _make_rng(
                word_rng.turned(0).keys[contexts] + word_rng.turned(1).keys[dishes],
                settings,
                sweep,
                2,
            )
            rates = context_rates[contexts] * weights[dishes] / parent.weight
            tables = seating.sample_table_counts(
                customers, rates, settings.discount, rng, settings.exact_customers
            )
            joiners = customers - tables
            sampled += joiners * (sweep > settings.burn_in)
            updates = {
                "values": counts.pack(
                    _sum_joiners_by_word(joiners, word_indices, len(draws))
                ),
                "sampled": counts.pack(sampled),
            }
            return pa.record_batch(
                dict(zip(row.column_names, row.columns)) | updates
            ).drop_columns("answers")

        draws = words.selectExpr("part", "keys", "draws AS values")
        responses = counts.lookup_keys(state.select("part", "keys"), draws, 2, shards)
        new_state = self.scratch.store(
            counts.map_rows(
                state.join(responses, "part"), resample_shard, _SEATING_SCHEMA
            )
        )
        self.scratch.drop(state)
        return new_state

    def _side_by_side(self, samples: list[DataFrame]) -> DataFrame:
        """Combine the word counts and each sample's values into one wide table. All inputs must list the same words."""

        def combine(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("sample")
            word_stats = counts.unpack_matrix(rows["values"][:1], 2)
            seatings = counts.unpack_matrix(rows["values"][1:], _SEATING_VALUES)
            values = counts.pack(
                np.hstack([word_stats[:, :1], *np.vsplit(seatings, len(rows) - 1)])
            )
            return rows.select(["part", "keys"])[:1].append_column("values", values)

        tables = enumerate([self.word_counts, *samples])
        numbered = (
            table.select("part", "keys", "values", lit(n).alias("sample"))
            for n, table in tables
        )
        grouped = counts.group_by_shard(reduce(DataFrame.union, numbered), self.shards)
        return store(grouped.applyInArrow(combine, counts.TABLE_SCHEMA))


def _score(
    model: LanguageModel, blocks: DataFrame, bigram_responses: DataFrame
) -> DataFrame:
    settings = model.settings
    parents = model.parents
    width = 1 + _SEATING_VALUES * len(model.parents)
    train_tokens = model.vocabulary.tokens
    vocab_size_with_unk = model.vocabulary.size + 1
    shards = model.vocabulary.shards
    bigram_shards = model.vocabulary.bigram_shards

    def iter_backoff_terms(
        values: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per sample, each word's unnormalized backoff weight and its probability in the parent restaurant."""
        for parent, sample_values in zip(
            parents, np.hsplit(values[:, 1:], len(parents))
        ):
            context_joiners, dish_joiners, tables = sample_values.T
            unoccupied_mass = (
                settings.parent_strength + settings.parent_discount * parent.tables
            ) / vocab_size_with_unk
            weights = (
                values[:, 0]
                - dish_joiners
                - settings.parent_discount * tables
                + unoccupied_mass
            )
            backoff_weights = settings.strength + settings.discount * (
                values[:, 0] - context_joiners
            )
            yield backoff_weights, weights / (
                settings.parent_strength + parent.customers
            )

    def score_block(block: pa.RecordBatch) -> pa.RecordBatch:
        bigrams, bigram_indices = np.unique(
            to_bigram_keys(get_token_ids(block)), return_inverse=True
        )
        customers, joiners = counts.decode_responses(
            block["bigram_answers"], bigrams, 2, bigram_shards
        ).T
        weights = customers - settings.discount * (customers - joiners / len(parents))

        # Every word in a block is the context of some bigram, and each bigram's dish is the next bigram's context.
        contexts = np.cumsum(
            np.diff(bigrams >> WORD_BITS, prepend=bigrams[0] >> WORD_BITS) > 0
        )
        dishes = np.empty_like(contexts)
        sizes = token_blocks.get_document_sizes(block)
        dishes[bigram_indices] = np.roll(contexts[bigram_indices], -1)
        values = counts.decode_responses(
            block["answers"], counts.keys_of(block), width, shards
        )
        for backoff_weights, parent_probs in iter_backoff_terms(values):
            weights += (backoff_weights / len(parents))[contexts] * parent_probs[dishes]

        def sum_by_document(
            bigram_values: np.ndarray, dtype: type = float
        ) -> np.ndarray:
            return np.add.reduceat(
                bigram_values[bigram_indices], np.cumsum(sizes) - sizes, dtype=dtype
            )

        word_counts = values[:, 0].copy()
        return pa.record_batch(
            {
                "doc_id": block["doc_ids"].flatten(),
                "learned": block["learned"].flatten(),
                "n_tokens": sizes,
                "n_known": sum_by_document((word_counts > 0)[dishes], np.int64),
                "base_score": sum_by_document(
                    np.log10((word_counts + 1) / (train_tokens + vocab_size_with_unk))[
                        dishes
                    ]
                ),
                "score": sum_by_document(
                    np.log10(weights / (settings.strength + word_counts)[contexts])
                ),
            }
        )

    word_responses = counts.lookup_keys(
        blocks.select("part", "keys"), model.words, width, shards
    )
    joined = blocks.join(bigram_responses.toDF("part", "bigram_answers"), "part").join(
        word_responses, "part"
    )
    scores = store(counts.map_rows(joined, score_block, _SCORES_SCHEMA))
    perplexity = F.pow(10, -col("score") / col("n_tokens"))
    return scores.withColumns(
        {"train_tokens": lit(train_tokens).cast("long"), "perplexity": perplexity}
    )


def _customers_and_joiners(row: pa.RecordBatch) -> np.ndarray:
    """Return each bigram's customer count and total joiners over all samples, for a row of ``LanguageModel.bigrams``."""
    values = np.pad(counts.unpack_matrix(row["values"], 1), ((0, 0), (0, 1)))
    values[values[:, 0] > 1, 1:] = counts.unpack_matrix(row["sampled"], 1)
    return values


def _to_counts_row(row: pa.RecordBatch) -> pa.RecordBatch:
    return row.select(["part", "keys"]).append_column(
        "values", counts.pack(_customers_and_joiners(row))
    )


def _sum_joiners_by_word(
    joiners: np.ndarray, word_indices: np.ndarray, num_words: int
) -> np.ndarray:
    """Sum per-bigram joiner counts by context index and by dish index."""
    return np.column_stack(
        [
            np.bincount(indices, joiners, num_words)
            for indices in word_indices.reshape(2, -1)
        ]
    ).astype(np.int64)


def _make_rng(
    keys: np.ndarray, settings: PitmanYorConfig, *stream_ids: int
) -> KeyedRandom:
    """Create an RNG that depends only on the keys, the seed and the stream ids, so task retries are deterministic."""
    return KeyedRandom(keys).turned(settings.seed, *stream_ids)
