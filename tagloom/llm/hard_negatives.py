"""Mine (anchor, positive, hard negative) triplets from labelled embeddings using exact search.

Each vector is quantized to integers and stored once with its norm and its angles to a few reference directions. Two
searches follow: one for each anchor's positives, and one for the negatives in the score window set by each positive.
In both, a task takes a block of anchors and a block of candidates, and ``angular`` scores only the pairs whose bounds
overlap a window. Blocks are hash-partitioned, so many identical vectors or one dominant label cannot skew them.

Anchor blocks are processed one per round, and each round's results are materialized. The shuffle therefore never holds
much more than twice the index, and losing an executor costs one round. Pruning is most effective on clustered vectors.
On isotropic vectors it saves little, and the cost is anchors times rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from tagloom.functions.columns import hash_bucket
from tagloom.functions.matrices import as_array, as_matrix, as_vectors
from tagloom.llm import angular
from tagloom.llm.scratch import ScratchSpace, store
from tagloom.llm.texts import as_struct
from tagloom.operators.ranking import top_per_key
from tagloom.operators.sizing import get_parallelism

_POINT_COLUMNS = ("id", "label", "vector", "angles", "norm")
_CANDIDATE_SCHEMA = "serial long, window int, score long, id long"
_MAX_SCORE = 2**62


@dataclass(frozen=True)
class MiningConfig:
    #: Quantization scale: each component ``x`` becomes ``floor(scale * x)``.
    scale: int = 256
    #: Number of positives per anchor, and of negatives per positive.
    positives: int = 5
    negatives: int = 10
    #: Inclusive bounds on a negative's score, in percent of its positive's. Higher scores are likely false negatives.
    least_percent: int = 30
    most_percent: int = 90
    #: This and the remaining settings only tune performance and do not affect the result.
    references: int = 16
    #: Maximum number of vectors sampled to fit the reference directions.
    sample_vectors: int = 2048
    #: Number of vector elements per block. Also caps the size of the sample.
    block_numbers: int = 2_000_000

    def __post_init__(self) -> None:
        if (
            min(
                self.positives,
                self.negatives,
                self.references,
                self.sample_vectors,
                self.block_numbers,
            )
            < 1
        ):
            raise ValueError(f"Counts and sizes must be positive: {self}")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triplets from rows of ``vec_id, embedding, label``.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    The score is the integer inner product with the anchor. Candidates are ranked by descending score, with ties broken
    by smaller id. An anchor's positives are the top rows with the same label and a different id. A positive's negatives,
    ranked from 1, are the top rows with a different label that score within its window. The window is empty if the
    positive's score is below zero.

    Rows are skipped if the id, label or vector is null, or the vector contains a null or non-finite value. Shorter
    vectors, including empty ones, are zero-padded. Duplicate rows count separately, both as anchors and as candidates.
    Other columns are only used to evaluate ``is_anchor``. Empty input gives empty output. Raises ``ValueError`` if a
    vector's norm is so large that its scores might overflow 64 bits.
    """
    with ScratchSpace(embeddings.sparkSession) as scratch:
        index = _AngularIndex(
            _quantize_embeddings(embeddings, is_anchor, config.scale), config, scratch
        )
        return store(
            scratch.store_together(
                index.triples(round_idx) for round_idx in range(index.turns)
            )
        )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return embeddings.where(
        is_finite & isnotnull("vec_id") & isnotnull("label")
    ).select(
        col("vec_id").cast("long").alias("id"),
        col("label").cast("string"),
        transform(vector, lambda x: floor(scale * x)).alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )


class _AngularIndex:
    """A search index over all rows, materialized with their ``angles``, ``norm`` and a unique row id (``serial``)."""

    def __init__(
        self, quantized: DataFrame, config: MiningConfig, scratch: ScratchSpace
    ):
        self.mining, self.scratch = config, scratch
        num_rows, num_anchors, width = quantized.agg(
            count("*"), count_if("is_anchor"), F.max(size("vector"))
        ).first()
        width = width or 1
        rows_per_block = max(1, config.block_numbers // (width + config.references))
        self.blocks = max(
            get_parallelism(quantized), math.ceil(num_rows / rows_per_block)
        )
        self.turns = max(1, math.ceil(num_anchors / rows_per_block))

        padded = quantized.withColumn(
            "vector", expr(f"vector || array_repeat(0L, {width} - size(vector))")
        )
        sample = (
            padded.select("vector")
            .where("exists(vector, x -> x != 0)")
            .orderBy(xxhash64("vector"))
        )
        sample = as_matrix(
            sample.limit(min(config.sample_vectors, rows_per_block)).toArrow()["vector"]
        )
        directions = angular.fit_reference_directions(
            sample if len(sample) else np.ones((1, width)), config.references
        )

        @arrow_udf("angles array<float>, norm double")
        def compute_features(vectors: pa.Array) -> pa.Array:
            angles, norms = angular.compute_angles_and_norms(
                as_matrix(vectors), directions
            )
            return as_struct(angles=as_vectors(angles), norm=norms)

        with_features = padded.withColumn(
            "measures", compute_features("vector")
        ).select(*padded.columns, "measures.*")
        self.rows = scratch.store(
            with_features.withColumn("serial", monotonically_increasing_id())
        )
        if (
            overflow_row := self.rows.where(col("norm") > math.sqrt(_MAX_SCORE))
            .select("id")
            .first()
        ):
            raise ValueError(
                f"The scores of vector {overflow_row.id} might not fit 64 bits; use a smaller scale"
            )

    def triples(self, round_idx: int) -> DataFrame:
        """Mine the triplets for one block of anchors."""
        config = self.mining
        anchors = self.rows.where(
            col("is_anchor") & (hash_bucket(self.turns, "serial", lit(0)) == round_idx)
        )
        unbounded = {"lows": array(lit(-(2**63))), "highs": array(lit(2**63 - 1))}
        positives = self.scratch.store(
            self._search(
                anchors.withColumns(unbounded), config.positives, same_label=True
            )
        )

        def scale_scores(percent: int, rounding: str) -> Column:
            return expr(
                f"transform(scores, score -> bigint({rounding}(score::decimal(19) * {percent} / 100)))"
            )

        scores = positives.groupBy("serial").agg(
            sort_array(collect_list("score"), asc=False).alias("scores")
        )
        windows = {
            "lows": scale_scores(config.least_percent, "ceil"),
            "highs": scale_scores(config.most_percent, "floor"),
        }
        windowed = anchors.join(scores, "serial").withColumns(windows)
        negatives = self._search(windowed, config.negatives, same_label=False)
        window_positives = positives.selectExpr(
            "serial",
            "rank - 1 AS window",
            "id AS positive_id",
            "score AS positive_score",
        )
        return (
            negatives.join(window_positives, ["serial", "window"])
            .join(anchors.selectExpr("serial", "id AS anchor_id"), "serial")
            .withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
            .select(
                "anchor_id",
                "positive_id",
                "rank",
                "negative_id",
                "positive_score",
                "negative_score",
            )
        )

    def _search(self, anchors: DataFrame, limit: int, same_label: bool) -> DataFrame:
        """Return the top candidates (``_CANDIDATE_SCHEMA`` plus ``rank``) in each window from ``lows`` to ``highs``."""

        def search_block(queries: pa.Table, block: pa.Table) -> pa.Table:
            top_k = (
                _top_k_in_block(queries, block, limit, same_label)
                if queries and block
                else np.empty((4, 0), np.int64)
            )
            anchor_idx, window_idx, scores, ids = top_k
            serials = queries["serial"].take(anchor_idx)
            return pa.table(
                {
                    "serial": serials,
                    "window": window_idx.astype(np.int32),
                    "score": scores,
                    "id": ids,
                }
            )

        # Repartition first so the explode runs in parallel, even if the anchors fit in a few partitions.
        replicas = anchors.select(
            "serial", "lows", "highs", *_POINT_COLUMNS
        ).repartition(self.blocks)
        replicas = replicas.withColumn(
            "block", explode(sequence(lit(0), lit(self.blocks - 1)))
        )
        rows = self.rows.select(
            hash_bucket(self.blocks, "serial").alias("block"), *_POINT_COLUMNS
        )
        # Re-alias the columns with toDF, because Spark cannot cogroup two DataFrames that share a column reference.
        sides = (
            side.toDF(*side.columns).repartitionById(self.blocks, "block")
            for side in (replicas, rows)
        )
        grouped_anchors, grouped_rows = (side.groupBy("block") for side in sides)
        candidates = grouped_anchors.cogroup(grouped_rows).applyInArrow(
            search_block, _CANDIDATE_SCHEMA
        )
        return top_per_key(
            candidates, ["serial", "window"], [desc("score"), "id"], limit
        )


def _top_k_in_block(
    queries: pa.Table, block: pa.Table, limit: int, same_label: bool
) -> np.ndarray:
    def to_points(table: pa.Table) -> angular.Points:
        labels = (
            pc.index_in(table["label"], queries["label"].unique())
            .fill_null(-1)
            .to_numpy()
        )
        vectors = as_matrix(table["vector"], np.int64)
        angles = as_matrix(table["angles"], np.float32)
        return angular.Points(
            table["id"].to_numpy(), labels, vectors, angles, table["norm"].to_numpy()
        )

    def pad_bounds(col_name: str, fill_value: int) -> np.ndarray:
        bounds = as_array(queries[col_name])
        sizes = bounds.value_lengths().to_numpy()
        matrix = np.full((len(bounds), sizes.max()), fill_value)
        matrix[np.arange(sizes.max()) < sizes[:, None]] = bounds.flatten()
        return matrix

    # Anchors with fewer windows than the others are padded with empty windows (low 1, high 0).
    return angular.top_k_in_windows(
        to_points(queries),
        pad_bounds("lows", 1),
        pad_bounds("highs", 0),
        to_points(block),
        limit,
        same_label,
    )
