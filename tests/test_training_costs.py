"""Tests for how training shuffle size and memory usage scale with the corpus."""

import numpy as np
import pyarrow as pa
import pytest
from tagloom.functions import vectors
from tagloom.functions.matrices import as_list_array, as_matrix, as_vectors
from tests.helpers import measure_peak_memory, settings


def test_weighted_sums_use_less_memory_than_input_vectors():
    rng = np.random.default_rng(0)
    group_sizes = rng.integers(1, 60, 1000)
    input_vectors = rng.random((group_sizes.sum(), 200), np.float32)
    weights = rng.random(group_sizes.sum())
    vector_groups = as_list_array(as_vectors(input_vectors), group_sizes)
    weight_groups = as_list_array(pa.array(weights), group_sizes)
    assert (
        measure_peak_memory(
            lambda: vectors._compute_weighted_sums(vector_groups, weight_groups, False)
        )
        < input_vectors.nbytes / 2
    )
    expected = np.add.reduceat(
        input_vectors * weights[:, None], group_sizes.cumsum() - group_sizes
    )
    np.testing.assert_allclose(
        as_matrix(
            vectors._compute_weighted_sums(vector_groups[3:], weight_groups[3:], False)
        ),
        expected[3:],
    )
