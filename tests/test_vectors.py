"""Tests for approximate nearest-neighbour search and clustering against brute-force results."""

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tagloom.limits import BLOCK_VECTORS
from tagloom.operators import cell_index, clustering
from tagloom.sources.tables import read_table
from tests.helpers import settings, read_table_rows, collect_sorted_tuples


def l2_normalize(vector):
    return np.array(vector, dtype=float) / np.linalg.norm(np.array(vector, dtype=float))


def read_table_tuples(data_dir, table):
    return [tuple(row.values()) for row in read_table_rows(data_dir, table)]


def assert_near_neighbours(neighbours_df, requests, model):
    """Assert full-length ranked results with correct cosine similarities and overall recall@10 of at least 90%."""
    model = {term: l2_normalize(vector) for term, vector in model if any(vector)}
    neighbours_by_request = dict(
        list(neighbours_df.toPandas().sort_values("rank").groupby("request_id"))
    )
    hits = []
    for request_id, terms in requests:
        vector_sum = sum(model[term] for term in terms or [] if term in model)
        if np.linalg.norm(vector_sum) < 1e-10:
            continue
        query_vector = l2_normalize(vector_sum)
        similarities = {
            term: round(float(vector @ query_vector), 12)
            for term, vector in model.items()
            if term not in terms
        }
        exact_ranking, rows = sorted(
            similarities, key=lambda term: (-similarities[term], term)
        ), neighbours_by_request.pop(request_id)
        assert list(rows["rank"]) == list(range(1, min(10, len(exact_ranking)) + 1))
        assert list(rows["term"]) == sorted(set(rows["term"]), key=exact_ranking.index)
        assert list(rows["similarity"]) == pytest.approx(
            [similarities[term] for term in rows["term"]], abs=1e-9
        )
        hits += [term in exact_ranking[:10] for term in rows["term"]]
    assert not neighbours_by_request
    assert np.mean(hits) >= 0.9


@pytest.mark.parametrize("terms", [4, 900])
def test_approximate_search_maintains_recall_on_unclustered_vectors(spark, terms):
    random_vectors = np.random.default_rng(4).normal(size=(terms, 30)).tolist()
    model = [(f"w{n}", random_vectors[n]) for n in range(terms)]
    requests = [(n, [f"w{n}"]) for n in range(terms)]
    neighbours_df = cell_index.find_nearest_terms(
        spark.createDataFrame(requests, "request_id long, terms array<string>"),
        spark.createDataFrame(model, "term string, vector array<double>"),
        "request_id",
    )
    assert_near_neighbours(neighbours_df, requests, model)


def assert_fixed_point(assignments_df, models, num_clusters):
    assignments_df = assignments_df.toDF(
        "model_key", "term", "theme", "distance"
    ).toPandas()
    vectors = {
        (model_key, term): l2_normalize(vector)
        for model_key, term, vector in models
        if "#" in term and any(vector)
    }
    assert sorted(zip(assignments_df["model_key"], assignments_df["term"])) == sorted(
        vectors
    )
    for model_key, members in assignments_df.groupby("model_key"):
        points = np.array([vectors[model_key, term] for term in members["term"]])
        centroids = {
            theme: points[(members["theme"] == theme).to_numpy()].mean(axis=0)
            for theme in set(members["theme"])
        }
        assigned_distances = np.linalg.norm(
            points - [centroids[theme] for theme in members["theme"]], axis=1
        )
        assert len(centroids) == min(
            num_clusters, len(np.unique(points.round(9), axis=0))
        )
        assert list(members.groupby("theme")["term"].min().items()) == [
            (theme, theme) for theme in sorted(centroids)
        ]
        assert list(members["distance"]) == pytest.approx(assigned_distances, abs=1e-9)
        assert all(
            (
                np.linalg.norm(points - centroid, axis=1) >= assigned_distances - 1e-9
            ).all()
            for centroid in centroids.values()
        )


def test_multi_block_clustering_converges_with_mostly_duplicate_vectors(spark):
    random_vectors = np.random.default_rng(5).normal(size=(60, 3)).tolist()
    models = [("scattered", f"#{n}", vector) for n, vector in enumerate(random_vectors)]
    models += [
        ("copies", f"#{n}", random_vectors[n] if n < 3 else [n * 1.0, n * 2.0, 0.0])
        for n in range(80)
    ]
    models += [("two", f"#{n}", random_vectors[n % 2]) for n in range(30)]
    models_df = spark.createDataFrame(
        models, "model_key string, term string, vector array<double>"
    )
    with settings(spark, {BLOCK_VECTORS.key: 10}):
        assignments_df = clustering.cluster_terms(models_df, clusters=4)
        assert_fixed_point(assignments_df, models, 4)
        assert collect_sorted_tuples(
            clustering.cluster_terms(models_df.orderBy(desc("term")), clusters=4)
        ) == collect_sorted_tuples(assignments_df)
