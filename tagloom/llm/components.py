"""Connected components of an edge list, computed by alternating large-star and small-star steps.

Implements Kiveris et al. 2014, "Connected Components in MapReduce and Beyond". Adjacency lists are never
collected: each step is a partially aggregated minimum followed by a join whose skewed keys Spark can split.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from tagloom.llm.frames import join_skewed_aggregate
from tagloom.sources.workspace import checkpoint

#: Schema of an edge list. Edges are undirected.
EDGE_SCHEMA = "node long, other long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` pairs, where ``component`` is the smallest reachable node. Roots are omitted."""
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    edges = checkpoint(edges.where("node != other").select(*endpoints).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "component")


def merge_shared_ids(
    components: DataFrame, id_digests: DataFrame, node_digests: DataFrame
) -> DataFrame:
    """Merge the ``components`` returned by ``connected_components`` that contain rows with the same id.

    ``id_digests`` holds (id, content digest) pairs and ``node_digests`` holds (node, digest) pairs.
    """
    id_digests = id_digests.toDF("other", "digest")
    node_digests = node_digests.toDF("node", "digest")
    digest_hash = xxhash64("digest")
    ids = id_digests.groupBy("other").agg(
        (F.min(digest_hash) < F.max(digest_hash)).alias("is_shared")
    )
    shared_ids = checkpoint(ids.where("is_shared"))
    if shared_ids.isEmpty():
        return components
    edges = (
        join_skewed_aggregate(id_digests, shared_ids, "other", "semi")
        .join(node_digests, "digest")
        .select("node", "other")
    )
    return connected_components(edges.union(components))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select("node", lit(True).alias("is_leaf")).union(
        edges.select("other", lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), count("*").alias("degree")
    )
    return not degrees.where("is_leaf AND degree > 1").count()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_skewed_aggregate(
        edges, _min_neighbours(edges).toDF("other", "least"), "other", "left"
    )
    return joined.select("node", coalesce("least", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    joined = join_skewed_aggregate(edges, _min_neighbours(edges), "node")
    return joined.select(source_node, "least").toDF("node", "other").distinct()


def union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run task-local union-find on ``left``/``right`` pairs in place. ``roots`` maps each node to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents
