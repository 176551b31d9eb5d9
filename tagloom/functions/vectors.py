"""Double-precision vector arithmetic on array columns. A null vector produces a null result.

Spark evaluates higher-order array functions one element at a time, without code generation. For vectors with
hundreds of dimensions Arrow is several times faster, so most of these functions are Arrow UDFs.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, arrow_udf
from pyspark.sql.types import DoubleType

from tagloom.functions.columns import ColumnOrName, array_literal
from tagloom.functions.matrices import as_matrix, as_vectors, segment_sum, unit_rows

_VECTOR_BATCH_SIZE = 1024


def vector_literal(values: Sequence[float]) -> Column:
    return array_literal(list(values), DoubleType())


def is_nonzero(vector: ColumnOrName) -> Column:
    return (array_max(vector) != 0) | (array_min(vector) != 0)


def _apply_to_non_null(func: Callable[..., np.ndarray], *columns: pa.Array) -> pa.Array:
    is_valid = np.logical_and.reduce(
        [column.is_valid().to_numpy(zero_copy_only=False) for column in columns]
    )
    result = func(*(as_matrix(column.filter(is_valid)) for column in columns))
    return _restore_nulls(
        is_valid, as_vectors(result) if result.ndim == 2 else pa.array(result)
    )


def _restore_nulls(is_valid: np.ndarray, results: pa.Array) -> pa.Array:
    return results.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))


def norm_and_unit(vector: ColumnOrName) -> Column:
    """Return a struct of the L2 norm (``norm``) and the normalized vector (``unit``), computed in one pass."""

    @arrow_udf("norm double, unit array<double>")
    def compute_norm_and_unit(vectors: pa.Array) -> pa.Array:
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        matrix = as_matrix(vectors.filter(is_valid))
        norms = np.linalg.norm(matrix, axis=1)
        unit_vectors = as_vectors(matrix / np.where(norms > 0, norms, 1)[:, None])
        return _restore_nulls(
            is_valid,
            pa.StructArray.from_arrays([norms, unit_vectors], ["norm", "unit"]),
        )

    return compute_norm_and_unit(vector)


def l2_normalize(vector: ColumnOrName) -> Column:
    """Scale the vector to unit length. A zero vector is returned unchanged."""

    @arrow_udf("array<double>")
    def unit_vector(vectors: pa.Array) -> pa.Array:
        return _apply_to_non_null(unit_rows, vectors)

    return unit_vector(vector)


def cosine(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the cosine similarity of two vectors, or 0 if either is a zero vector."""

    @arrow_udf("double")
    def vector_cosine(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        return _apply_to_non_null(
            lambda a, b: (unit_rows(a) * unit_rows(b)).sum(axis=1),
            left_vectors,
            right_vectors,
        )

    return vector_cosine(left, right)


def weighted_sum(
    vectors: ColumnOrName, weights: ColumnOrName, of_units: bool = False
) -> Column:
    """Return the weighted sum of a non-empty array of vectors, L2-normalizing each first if ``of_units`` is set."""

    @arrow_udf("array<double>")
    def vector_sum(vector_groups: pa.Array, weight_groups: pa.Array) -> pa.Array:
        return _compute_weighted_sums(vector_groups, weight_groups, of_units)

    return vector_sum(vectors, weights)


def _compute_weighted_sums(
    groups: pa.ListArray, weights: pa.ListArray, of_units: bool
) -> pa.ListArray:
    """Sum each group, upcasting to double in chunks because a batch limits the number of groups but not vectors."""
    _, starts = np.unique(
        groups.offsets.to_numpy()[:-1] // _VECTOR_BATCH_SIZE, return_index=True
    )
    sums = []
    for start, stop in pairwise([0, *starts[1:], len(groups)]):
        chunk = groups[start:stop]
        matrix = as_matrix(chunk.flatten())
        weighted = (unit_rows(matrix) if of_units else matrix) * weights[
            start:stop
        ].flatten().to_numpy()[:, None]
        sums.append(
            segment_sum(weighted, chunk.value_parent_indices().to_numpy(), len(chunk))
        )
    return as_vectors(np.concatenate(sums))
