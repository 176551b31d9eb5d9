"""Distributed k-means over many vector models at once, run to exact convergence.

MLlib's ``KMeans`` fits one model per job and may leave clusters empty. Here each model is partitioned into blocks,
and only their partial sums are shuffled. Lloyd's algorithm starts with one cluster, and until there are enough, each
iteration adds a centroid sampled from the whole model, as in k-means++. Sums are exact and random draws are
deterministic per term, so the result does not depend on how a model is partitioned.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    lit,
    log,
    sort_array,
    struct,
    transform,
)

from tagloom.functions.columns import hash_bucket, uniform
from tagloom.functions.matrices import iter_row_slices, unit_rows
from tagloom.limits import BLOCK_VECTORS
from tagloom.operators.corpus import SEED
from tagloom.operators.lookups import lookup_join
from tagloom.sources.workspace import checkpoint

_DISTANCE_EPSILON = 1e-10
# Coordinates are summed as integer multiples of this step, so sums do not depend on the order of addition.
_QUANTIZATION_STEP = 2.0**-40
_CENTROIDS_SCHEMA = "model_key string, centres array<double>, settled boolean"
_CLUSTER_STATS_SCHEMA = (
    "sums array<long>, sizes array<long>, bid double, bidder array<double>"
)


class _ClusterStats(NamedTuple):
    sums: np.ndarray
    sizes: np.ndarray
    #: The highest k-means++ sampling priority and its point, which is the candidate for the next centroid.
    bid: float
    bidder: np.ndarray


def _assign_clusters(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the distance to it."""
    labels = np.empty(len(points), dtype=np.int64)
    for rows in iter_row_slices(len(points), len(centroids)):
        scores = (centroids**2).sum(axis=1) - 2 * points[rows] @ centroids.T
        labels[rows] = scores.argmin(axis=1)
        # The matrix product is fast but too imprecise for near ties, so resolve those with direct distances.
        for row in rows.start + np.flatnonzero(
            (scores < scores.min(axis=1, keepdims=True) + 1e-9).sum(axis=1) > 1
        ):
            labels[row] = np.linalg.norm(centroids - points[row], axis=1).argmin()
    return labels, np.linalg.norm(points - centroids[labels], axis=1)


def _compute_cluster_stats(
    points: np.ndarray, random_draws: np.ndarray, centroids: np.ndarray
) -> _ClusterStats:
    labels, distances = _assign_clusters(points, centroids)
    quantized = np.rint(points / _QUANTIZATION_STEP).astype(np.int64)
    sums = np.stack(
        [quantized[labels == label].sum(axis=0) for label in range(len(centroids))]
    )
    # With exponential draws, a point has the highest priority with probability proportional to its squared distance.
    priorities = np.where(distances > _DISTANCE_EPSILON, distances**2 / random_draws, 0)
    return _ClusterStats(
        sums.ravel(),
        np.bincount(labels, minlength=len(centroids)),
        priorities.max(),
        points[priorities.argmax()],
    )


def _update_centroids(
    centroids: np.ndarray, block_stats: Sequence[_ClusterStats], clusters: int
) -> tuple[np.ndarray, bool]:
    """Return the new centroids and whether they converged. If there are too few, add the highest-priority point."""
    sizes = sum(stats.sizes for stats in block_stats)
    sums = (
        sum(stats.sums.astype(object) for stats in block_stats)
        .astype(float)
        .reshape(centroids.shape)
    )
    means = _QUANTIZATION_STEP * sums[sizes > 0] / sizes[sizes > 0, None]
    best = max(block_stats, key=lambda stats: stats.bid)
    if len(means) < clusters and best.bid > 0:
        means = np.vstack([means, best.bidder])
    return means, np.array_equal(means, centroids)


def _unpack_blocks(
    batches: Iterator[pd.DataFrame],
) -> Iterator[tuple[NamedTuple, np.ndarray]]:
    """Yield each block row with its matrix of unit vectors."""
    for batch in batches:
        for block in batch.itertuples():
            yield block, unit_rows(
                block.values.astype(np.float64).reshape(len(block.terms), -1)
            )


def _build_blocks(models: DataFrame, seed: int) -> DataFrame:
    """Build one row per model block: its sorted ``terms``, their random draws (``lots``) and flattened vectors."""
    block_counts = checkpoint(
        models.groupBy("model_key").agg(
            ceil(count("*") / BLOCK_VECTORS.of(models)).alias("count")
        )
    )
    random_draws = transform(
        "members.term", lambda term: -log(uniform(lit(seed), term))
    )
    return checkpoint(
        lookup_join(models, block_counts, ["model_key"])
        .groupBy("model_key", hash_bucket(col("count"), "term").alias("block"))
        .agg(sort_array(collect_list(struct("term", "vector"))).alias("members"))
        .withColumn("lots", random_draws)
        .selectExpr(
            "model_key",
            "block",
            "members.term AS terms",
            "lots",
            "flatten(members.vector) AS values",
        )
    )


def _init_centroids(blocks: DataFrame, clusters: int) -> DataFrame:
    """Start each model with one centroid at the origin. Single-block models need no shuffle and are fully fit here."""

    def init_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, points in _unpack_blocks(batches):
            centroids = np.zeros((1, points.shape[1]))
            converged = False
            while block.alone and not converged:
                centroids, converged = _update_centroids(
                    centroids,
                    [_compute_cluster_stats(points, block.lots, centroids)],
                    clusters,
                )
            yield pd.DataFrame([(block.model_key, centroids.ravel(), converged)])

    first_blocks = blocks.groupBy("model_key").agg(
        F.min("block").alias("block"), (count("*") == 1).alias("alone")
    )
    return checkpoint(
        lookup_join(blocks, first_blocks, ["model_key", "block"]).mapInPandas(
            init_partition, _CENTROIDS_SCHEMA
        )
    )


def _lloyd_step(blocks: DataFrame, centroids: DataFrame, clusters: int) -> DataFrame:
    def compute_block_stats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, points in _unpack_blocks(batches):
            stats = _compute_cluster_stats(
                points, block.lots, block.centres.reshape(-1, points.shape[1])
            )
            yield pd.DataFrame([(block.model_key, block.centres, *stats)])

    def merge_block_stats(block_stats: pd.DataFrame) -> pd.DataFrame:
        rows = list(block_stats.itertuples())
        means, converged = _update_centroids(
            rows[0].centres.reshape(len(rows[0].sizes), -1), rows, clusters
        )
        return pd.DataFrame([(rows[0].model_key, means.ravel(), converged)])

    updated = (
        lookup_join(blocks, centroids.where("NOT settled"), ["model_key"])
        .mapInPandas(
            compute_block_stats,
            f"model_key string, centres array<double>, {_CLUSTER_STATS_SCHEMA}",
        )
        .groupBy("model_key")
        .applyInPandas(merge_block_stats, _CENTROIDS_SCHEMA)
    )
    return checkpoint(
        updated.union(centroids.where("settled")).repartition("model_key")
    )


def cluster_terms(models: DataFrame, clusters: int = 10, seed: int = SEED) -> DataFrame:
    """Run k-means on the L2-normalised vectors of each ``model_key``. Vectors must be non-zero.

    Returns ``model_key, term, theme, distance``, where ``theme`` is the cluster's lexicographically smallest term and
    ``distance`` is the Euclidean distance from the term's unit vector to the cluster centroid.
    """
    blocks = _build_blocks(models, seed)
    centroids = _init_centroids(blocks, clusters)
    while not centroids.where("NOT settled").isEmpty():
        centroids = _lloyd_step(blocks, centroids, clusters)

    def assign_labels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, points in _unpack_blocks(batches):
            labels, distances = _assign_clusters(
                points, block.centres.reshape(-1, points.shape[1])
            )
            columns = {
                "model_key": block.model_key,
                "term": block.terms,
                "cluster": labels,
                "distance": distances,
            }
            yield pd.DataFrame(columns)

    schema = "model_key string, term string, cluster long, distance double"
    assignments = checkpoint(
        lookup_join(blocks, centroids, ["model_key"]).mapInPandas(assign_labels, schema)
    )
    themes = assignments.groupBy("model_key", "cluster").agg(
        F.min("term").alias("theme")
    )
    return lookup_join(assignments, themes, ["model_key", "cluster"]).select(
        "model_key", "term", "theme", "distance"
    )
