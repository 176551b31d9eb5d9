"""Approximate nearest-neighbour search over terms with an inverted file (IVF) index (Jégou et al. 2011).

The model is partitioned into cells by k-means over all its term vectors, and a query is compared only with the terms
in the cells it probes. Cells are selected per query: the similarity to a cell's mean and the spread of its vectors
give an estimate of how many of the query's nearest neighbours the cell holds. Reported similarities are exact.

If the model's measured size is small enough, its cells are broadcast. Otherwise, queries are shuffled to
the cells they probe. Both strategies return the same rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, lit, size, xxhash64

from tagloom.functions.matrices import (
    as_list_array,
    as_matrix,
    iter_row_slices,
    unit_rows,
)
from tagloom.operators.corpus import SEED
from tagloom.operators.neighbours import (
    NEIGHBOURS,
    best_of,
    known,
    query_vectors,
    search_blocks,
)
from tagloom.operators.sizing import fits_broadcast
from tagloom.operators.term_matrix import TermMatrix
from tagloom.sources.workspace import checkpoint

# Coordinates are summed as integer multiples of this step, so sums do not depend on how the model is partitioned.
_QUANTIZATION_STEP = 2.0**-28


def find_nearest_terms(
    queries: DataFrame,
    model: DataFrame,
    key: str,
    limit: int = 10,
    recall: float = 0.99,
    num_cells: int | None = None,
    num_iterations: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """Return ``key, rank, term, similarity`` for the ``limit`` approximate nearest terms of each query.

    Each query probes enough cells to reach an expected recall of ``recall``. The number of cells defaults to
    the square root of the number of terms, so the cell means take 50 MB for a billion terms.
    """
    queries = queries.select(key, "terms")
    model = known(model).select("term", "vector")
    seed_terms = model.orderBy(xxhash64(lit(seed), "term")).limit(
        num_cells or math.isqrt(model.count())
    )
    centroids = unit_rows(as_matrix(seed_terms.toArrow()["vector"]))
    cells = _CellIndex(centroids, centroids, np.ones(len(centroids)))
    for _ in range(num_iterations + 1 if len(centroids) else 0):
        cells = _build_cell_index(model, unit_rows(cells.means))
    search = _search_broadcast if fits_broadcast(model) else _search_partitioned
    return search(queries, model, cells, limit, recall).select(
        key, "rank", "term", "similarity"
    )


@dataclass(frozen=True)
class _CellIndex:
    #: Cell centroids. Each term is assigned to the nearest one.
    centres: np.ndarray
    #: The mean and count of the unit vectors in each cell.
    means: np.ndarray
    sizes: np.ndarray

    def visits(
        self, vectors: np.ndarray, top_k: np.ndarray, recall: float
    ) -> pa.ListArray:
        """Select the fewest cells to probe per query that hold ``top_k`` terms and are expected to reach ``recall``."""
        probes = []
        for rows in iter_row_slices(len(vectors), len(self.sizes)):
            shares = self._shares(unit_rows(vectors[rows]), top_k[rows, None])
            order = np.argsort(-shares, kind="stable")
            shares = np.take_along_axis(shares, order, 1)
            sizes = self.sizes[order]
            is_needed = (shares.cumsum(axis=1) - shares < recall) | (
                sizes.cumsum(axis=1) - sizes < top_k[rows, None]
            )
            probes.append(
                as_list_array(pa.array(order[is_needed]), is_needed.sum(axis=1))
            )
        return pa.concat_arrays(probes)

    def _shares(self, vectors: np.ndarray, top_k: np.ndarray) -> np.ndarray:
        """Estimate the fraction of each query's ``top_k`` nearest terms that lies in each cell.

        Cosine similarities within a cell are modelled as a logistic distribution, whose heavy tails allow for unevenly
        spread terms. Bisection finds the similarity threshold that ``top_k`` terms exceed across all cells.
        """
        mean_similarity = vectors @ self.means.T
        scale = np.sqrt(
            np.maximum(1 - (self.means**2).sum(axis=1), 1e-6)
            / max(self.means.shape[1], 1)
        )

        def count_above(cosine: np.ndarray) -> np.ndarray:
            return (
                self.sizes * (1 + np.tanh((mean_similarity - cosine) / (2 * scale))) / 2
            )

        threshold = np.full((len(vectors), 1), -2.0)
        for step in 2.0 ** -np.arange(-1, 11):
            threshold += step * (
                count_above(threshold + step).sum(axis=1, keepdims=True) >= top_k
            )
        return count_above(threshold) / count_above(threshold).sum(
            axis=1, keepdims=True
        )


def _assign_cells(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    cells = np.zeros(len(vectors), dtype=np.int64)
    for rows in iter_row_slices(len(vectors), len(centroids)):
        cells[rows] = np.rint(vectors[rows] @ centroids.T / _QUANTIZATION_STEP).argmax(
            axis=1
        )
    return cells


def _build_cell_index(model: DataFrame, centroids: np.ndarray) -> _CellIndex:
    """Assign every term to its nearest centroid and build an index of the non-empty cells."""
    shape = len(centroids), centroids.shape[1] + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            vectors = unit_rows(as_matrix(batch["vector"]))
            rows = np.column_stack(
                [np.rint(vectors / _QUANTIZATION_STEP), np.ones(len(vectors))]
            ).astype(np.int64)
            np.add.at(sums, _assign_cells(vectors, centroids), rows)
        yield pa.record_batch({"place": np.flatnonzero(sums), "value": sums[sums != 0]})

    partial_sums = model.select("vector").mapInArrow(
        sum_partition, "place long, value long"
    )
    flat_indices, values = partial_sums.groupBy("place").sum("value").toArrow().columns
    totals = np.bincount(flat_indices, values, math.prod(shape)).reshape(shape)
    is_used = totals[:, -1] > 0
    return _CellIndex(
        centroids[is_used],
        _QUANTIZATION_STEP * totals[is_used, :-1] / totals[is_used, -1:],
        totals[is_used, -1],
    )


def _search_broadcast(
    queries: DataFrame, model: DataFrame, cells: _CellIndex, limit: int, recall: float
) -> DataFrame:
    key = queries.columns[0]
    model_bc = queries.sparkSession.sparkContext.broadcast(
        _with_cell(model, cells).toArrow()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = model_bc.value
        vocabulary = TermMatrix(terms)
        term_cells = terms["cell"].to_numpy()
        terms_by_cell = {
            cell: TermMatrix(terms.filter(term_cells == cell))
            for cell in np.unique(term_cells)
        }
        for batch in batches:
            sums, unknown_counts = vocabulary.sums(batch["terms"])
            excluded_counts = (
                batch["terms"].value_lengths().fill_null(0).to_numpy() - unknown_counts
            )
            probes = cells.visits(sums, limit + excluded_counts, recall)
            query_indices = probes.value_parent_indices().to_numpy()
            probed_cells = probes.flatten().to_numpy()
            for cell, candidates in terms_by_cell.items():
                rows = query_indices[probed_cells == cell]
                neighbours = candidates.nearest(
                    sums[rows], batch["terms"].take(rows), limit
                )
                yield pa.record_batch(
                    {key: batch[key].take(rows), "neighbours": neighbours}
                )

    schema = queries.select(key, lit(None).cast(NEIGHBOURS).alias("neighbours")).schema
    return best_of(queries.mapInArrow(search_partition, schema), [key], limit)


def _search_partitioned(
    queries: DataFrame, model: DataFrame, cells: _CellIndex, limit: int, recall: float
) -> DataFrame:
    @arrow_udf("array<long>")
    def select_probe_cells(vectors: pa.Array, top_k: pa.Array) -> pa.Array:
        return cells.visits(as_matrix(vectors), top_k.to_numpy(), recall)

    key = queries.columns[0]
    indexed_terms = checkpoint(_with_cell(model, cells))
    cell = explode(select_probe_cells("vector", limit + size("excluded")))
    routed_queries = checkpoint(
        query_vectors(queries, model, key).withColumn("cell", cell)
    )
    return search_blocks(
        routed_queries, indexed_terms, key, limit, within=["cell"], merge_groups=True
    )


def _with_cell(model: DataFrame, cells: _CellIndex) -> DataFrame:
    @arrow_udf("long")
    def find_nearest_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(_assign_cells(unit_rows(as_matrix(vectors)), cells.centres))

    return model.withColumn("cell", find_nearest_cell("vector"))
