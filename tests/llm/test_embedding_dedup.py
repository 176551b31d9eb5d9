import math
from unittest import mock

import numpy as np
import pytest

from tagloom.functions.matrices import unit_rows
from tagloom.llm import embedding_dedup, queries, queries_sql, scratch
from tagloom.llm.embedding_dedup import SearchConfig
from tagloom.llm.small_world import HnswIndex
from tests.helpers import assert_same_table, collect_sorted_tuples, work_done
from tests.llm.documents import (
    collect_by_id,
    find_connected_components,
    run_sql,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def test_hnsw_recall_improves_with_beam_width():
    rng = np.random.default_rng(0)
    vectors = unit_rows(rng.normal(size=(4000, 32)))
    index = HnswIndex.build(vectors, degree=16, beam=32)
    query_vectors = unit_rows(rng.normal(size=(500, 32)))
    narrow_recall, wide_recall = (
        np.mean(
            index.search(query_vectors, beam)[:, 0]
            == (query_vectors @ vectors.T).argmax(axis=1)
        )
        for beam in (2, 64)
    )
    assert [len(layer) for layer in index.layers] == [4000, 250, 16, 1]
    assert narrow_recall < wide_recall and wide_recall >= 0.95


def test_dense_clusters_chains_and_edge_cases_match_reference_sql(spark):
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(300, 24))
    cluster = originals[0] + 0.2 * rng.normal(size=(400, 24))
    chain = [[math.cos(angle), math.sin(angle)] for angle in (0, 0.3175, 0.635, 0.9526)]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [5.0],
        [7.0],
        [-1.0],
    ]
    vectors = [
        *np.vstack(
            [originals, cluster, 3 * originals[:40], originals[[5] * 30]]
        ).tolist(),
        *chain,
        *edge_cases,
    ]
    embeddings = spark.createDataFrame(
        zip(rng.permutation(len(vectors)).tolist(), vectors), SCHEMA
    )
    result_df = embedding_dedup.find_similar_vectors(
        with_conflicting_columns(embeddings)
    )
    assert_same_table(
        result_df.toArrow(),
        run_sql(queries_sql.EMBEDDING_GROUPS, embeddings=embeddings),
    )


@pytest.mark.parametrize("wanted, least, most", [(0.0, 0.0, 0.8), (0.98, 0.95, 1.0)])
def test_beam_widens_when_recall_is_below_target(spark, wanted, least, most):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(3000, 48))
    vectors = unit_rows(
        np.vstack([originals, originals[:600] + 0.28 * rng.normal(size=(600, 48))])
    )
    embeddings = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    rows = collect_by_id(
        embedding_dedup.find_similar_vectors(
            embeddings, SearchConfig(degree=3, beam=5, recall=wanted)
        ),
        "vec_id",
    )
    link_counts = np.array([rows[i].n_links for i in range(len(rows))])
    exact_counts = (vectors @ vectors.T >= 0.95).sum(axis=1) - 1
    assert (link_counts <= exact_counts).all()
    assert least <= link_counts.sum() / exact_counts.sum() <= most


def make_near_duplicate_vectors(count, dimensions):
    """Return input rows and the expected output, computed by brute force. Some vectors start a chain of two near-duplicates."""
    rng = np.random.default_rng(2)
    originals = rng.normal(size=(count, dimensions))
    drift = 0.25 * rng.normal(size=(2, count // 4, dimensions)).cumsum(axis=0)
    vectors = (
        np.vstack([originals, *(originals[: count // 4] + drift)])
        .astype(np.float32)
        .astype(float)
    )
    adjacency = unit_rows(vectors) @ unit_rows(vectors).T >= 0.95
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return list(enumerate(vectors.tolist())), [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in component_ids
    ]


def test_high_dimensional_near_duplicates_match_brute_force(spark, tmp_path):
    rows, expected = make_near_duplicate_vectors(60, 3000)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert (
        collect_sorted_tuples(queries.embedding_groups(spark, str(tmp_path)))
        == expected
    )


def test_more_shards_keep_shuffle_size_bounded_and_preserve_links(spark):
    (rows, expected), original_store, max_shuffle_bytes = (
        make_near_duplicate_vectors(400, 64),
        scratch.store,
        {},
    )

    def store_with_metrics(*args):
        with work_done(spark) as metrics:
            stored_df = original_store(*args)
        max_shuffle_bytes[n_shards] = max(
            max_shuffle_bytes.get(n_shards, 0), metrics["shuffled_bytes"]
        )
        return stored_df

    for n_shards in (5, 16):
        with mock.patch.object(scratch, "store", store_with_metrics):
            result_df = embedding_dedup.find_similar_vectors(
                spark.createDataFrame(rows, SCHEMA), SearchConfig(min_shards=n_shards)
            )
        assert collect_sorted_tuples(result_df) == expected
    assert max_shuffle_bytes[16] < 1.4 * max_shuffle_bytes[5]


def test_handles_duplicate_rows_null_ids_and_large_values(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0]), (2, [1e200, 2e200])]
    result_df = embedding_dedup.find_similar_vectors(
        spark.createDataFrame(rows, SCHEMA)
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
        (None, 0, None, True),
    ]


def test_shared_id_merges_connected_components(spark):
    id_axis_pairs = [
        (1, 0),
        (5, 0),
        (5, 1),
        (7, 1),
        (2, 2),
        (3, 3),
        (9, 2),
        (9, 3),
        (4, 4),
    ]
    embeddings = spark.createDataFrame(
        [(vec_id, np.eye(5)[axis].tolist()) for vec_id, axis in id_axis_pairs], SCHEMA
    )
    rows = (
        embedding_dedup.find_similar_vectors(embeddings)
        .select("vec_id", "component_id")
        .collect()
    )
    assert sorted(rows) == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 4),
        (5, 1),
        (5, 1),
        (7, 1),
        (9, 2),
        (9, 2),
    ]


def test_links_are_counted_per_vector_not_per_id(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.01]), (1, [0.0, 1.0]), (2, [1.0, 0.02])]
    result_df = embedding_dedup.find_similar_vectors(
        spark.createDataFrame(rows, SCHEMA)
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 0, 1, True),
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        embedding_dedup.find_similar_vectors(
            spark.createDataFrame([], SCHEMA)
        ).collect()
        == []
    )


def test_sample_data_matches_reference_sql(spark, sample_dir):
    expected = run_sql(
        queries_sql.EMBEDDING_GROUPS,
        embeddings=queries.read_table(spark, sample_dir, "embeddings"),
    )
    assert_same_table(queries.embedding_groups(spark, sample_dir).toArrow(), expected)
