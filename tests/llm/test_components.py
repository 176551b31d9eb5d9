import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tagloom.llm.components import EDGE_SCHEMA, connected_components, union_groups
from tests.llm.documents import find_connected_components


def test_chain_star_and_random_graphs_match_brute_force(spark):
    rng = random.Random(0)
    edges = (
        [(i, i + 1) for i in range(100)]
        + [(999, i) for i in range(200, 400)]
        + [(500, 500), (-3, 501), (501, -3)]
    )
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        spark.createDataFrame([*edges, (None, 7)], EDGE_SCHEMA)
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_edge_list_returns_no_components(spark):
    assert connected_components(spark.createDataFrame([], EDGE_SCHEMA)).collect() == []


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_local_union_find_matches_brute_force(edges):
    roots = np.arange(20)
    union_groups(roots, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == find_connected_components(range(20), edges)
