"""Cluster near-duplicate embeddings using one HNSW index per shard.

Identical vectors are first deduplicated into a single node. Nodes are hash-partitioned into shards, and each shard's
index is built once. Each pair of shards is then processed by one task, which queries each shard's index with the
other's vectors. The task measures recall against brute force and widens the beam until it reaches the target, verifies
every match in double precision, and returns only link counts and a spanning forest, never the pairs themselves.

The cost of querying every shard is the number of vectors times the number of shards, so use the largest shards for
which two still fit in a task. Shard pairs are processed in rounds, each materialized before the next, so the shuffle
never holds more than six copies of a vector and losing an executor costs one round.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tagloom.functions.columns import hash_bucket
from tagloom.functions.matrices import (
    as_array,
    as_list_array,
    as_matrix,
    iter_row_slices,
    unit_rows,
)
from tagloom.llm.components import connected_components, merge_shared_ids, union_groups
from tagloom.llm.scratch import ScratchSpace, store
from tagloom.llm.small_world import HnswIndex

# ``lot`` is a hash of the node's vector. It sets the index insertion order and distinguishes nodes that share an id.
_NODE_SCHEMA = "node long, lot long"
_GRAPH_SCHEMA = f"shard int, dimensions int, {_NODE_SCHEMA}, copies long, vector array<double>, place long, neighbours array<int>"
_MATCH_SCHEMA = f"{_NODE_SCHEMA}, other long, linked long"
# Shards form a ring. Each round pairs every shard with those at this many offsets, in both directions.
_SHARD_OFFSETS_PER_ROUND = 3

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchConfig:
    #: Minimum cosine similarity for two vectors to be linked.
    cosine: float = 0.95
    shard_vectors: int = 50_000
    min_shards: int = 4
    degree: int = 16
    #: Beam width for building an index, and the initial beam width for searching it.
    beam: int = 32
    #: Minimum mean per-query recall required to pass the recall check.
    recall: float = 0.98
    #: The recall check uses this many real queries, plus as many synthetic ones just within the ``cosine`` threshold.
    audit_queries: int = 256


def find_similar_vectors(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id, embedding``.

    ``n_links`` counts the other directly linked rows, including duplicate rows. ``component_id`` is the smallest id in
    the connected component, and ``kept`` flags that id. A row has no links if its id is null, or its vector is null,
    empty, all zeros or contains a null or non-finite value. Vectors of different dimensions are never linked. Distinct
    vectors that share an id have separate link counts but belong to the same component. Empty input gives empty output.
    Vectors are never truncated and a task holds two shards in double precision, so lower ``shard_vectors`` for
    high-dimensional embeddings.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    digest = when(
        is_valid,
        struct(xxhash64(vector).alias("high"), xxhash64(lit(1), vector).alias("low")),
    )
    rows = embeddings.select(
        col("vec_id").cast("long"), digest.alias("digest"), vector.alias("vector")
    )

    with ScratchSpace(embeddings.sparkSession) as scratch:
        node_aggs = (
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        nodes = scratch.store(
            rows.dropna(subset="digest").groupBy("digest").agg(*node_aggs)
        )
        nodes = nodes.withColumn("lot", col("digest.low"))
        num_shards = max(
            config.min_shards, math.ceil(nodes.count() / config.shard_vectors)
        )
        graphs = scratch.store(_build_shard_graphs(nodes, num_shards, config))
        rounds = batched(range(num_shards // 2 + 1), _SHARD_OFFSETS_PER_ROUND)
        matches = scratch.store_together(
            _search_shard_pairs(graphs, num_shards, offsets, config)
            for offsets in rounds
        )

        link_counts = matches.groupBy("node", "lot").agg(
            F.sum("linked").alias("linked")
        )
        valid_rows = rows.dropna(subset="digest").select("vec_id", "digest")
        components = merge_shared_ids(
            connected_components(matches), valid_rows, nodes.select("node", "digest")
        )
        node_stats = (
            nodes.drop("vector")
            .join(link_counts, ["node", "lot"], "left")
            .join(components, "node", "left")
        )
        n_links = zeroifnull(col("copies") - 1) + zeroifnull("linked")
        component = coalesce("component", "node", "vec_id")
        component_cols = component.alias("component_id"), component.eqNullSafe(
            col("vec_id")
        ).alias("kept")
        # Invalid rows bypass the join: they all have a null digest, which would be a hot key.
        result = valid_rows.join(node_stats, "digest").unionByName(
            rows.where("digest IS NULL"), allowMissingColumns=True
        )
        return store(result.select("vec_id", n_links.alias("n_links"), *component_cols))


def _build_shard_graphs(
    nodes: DataFrame, num_shards: int, config: SearchConfig
) -> DataFrame:
    """Index each shard, adding each node's position (``place``) and its ``neighbours``, concatenated layer by layer."""

    def build_graph(table: pa.Table) -> pa.Table:
        table = table.sort_by("lot")
        layers = HnswIndex.build(
            _normalize_vectors(table), config.degree, config.beam
        ).layers
        positions = np.concatenate([np.arange(len(layer)) for layer in layers])
        adjacency = np.concatenate(layers)[np.argsort(positions, kind="stable")]
        neighbours = as_list_array(
            pa.array(adjacency.ravel()), np.bincount(positions) * adjacency.shape[1]
        )
        return table.append_column("place", [np.arange(len(table))]).append_column(
            "neighbours", neighbours
        )

    shard = hash_bucket(num_shards, "digest.high").alias("shard")
    sharded = nodes.select(
        shard,
        array_size("vector").alias("dimensions"),
        "node",
        "lot",
        "copies",
        "vector",
    )
    return (
        sharded.repartitionById(num_shards, "shard")
        .groupBy("shard", "dimensions")
        .applyInArrow(build_graph, _GRAPH_SCHEMA)
    )


def _search_shard_pairs(
    graphs: DataFrame, num_shards: int, offsets: Sequence[int], config: SearchConfig
) -> DataFrame:
    """Return, per shard pair, each linked node's link count (``linked``) and its component's smallest id (``other``)."""

    def search_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by([("shard", "ascending"), ("place", "ascending")])
        copies = table["copies"].to_numpy()
        link_counts = np.zeros(len(table), np.int64)
        roots = np.arange(len(table))
        for left, right in _iter_similar_pairs(table, config):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_groups(roots, left, right)
        min_ids = table["node"].to_numpy().copy()
        np.minimum.at(min_ids, roots, table["node"].to_numpy())
        matches = pa.table(
            {
                "node": table["node"],
                "lot": table["lot"],
                "other": min_ids[roots],
                "linked": link_counts,
            }
        )
        return matches.filter(link_counts > 0)

    # Key each pair by the shard whose partner is ahead of it in the ring, or by the smaller shard if that holds for both.
    ahead, behind = (
        pmod(col("shard") + sign * col("distance"), num_shards) for sign in (1, -1)
    )
    replicas = graphs.select(
        "*", posexplode(lit(list(offsets))).alias("turn", "distance")
    )
    replicas = replicas.withColumn(
        "partner", explode(array_distinct(array(ahead, behind)))
    )
    key_shard = when(ahead == behind, least("shard", "partner")).when(
        col("partner") == ahead, col("shard")
    )
    keyed = replicas.withColumn(
        "meeting", col("turn") * num_shards + key_shard.otherwise(col("partner"))
    )
    partitioned = keyed.drop("turn", "distance").repartitionById(
        num_shards * len(offsets), "meeting"
    )
    return partitioned.groupBy("meeting", "dimensions").applyInArrow(
        search_pair, _MATCH_SCHEMA
    )


def _iter_similar_pairs(table: pa.Table, config: SearchConfig) -> Iterator[Pairs]:
    """Yield each link between the rows of a shard pair exactly once, in batches of bounded size.

    A vector with too many links for the beam is *saturated* and falls back to a brute-force scan of the other shard.
    """
    vectors = _normalize_vectors(table)
    shards = table["shard"].to_numpy()
    partners = table["partner"].to_numpy()
    sides = [
        (np.flatnonzero(partners == shard), np.flatnonzero(shards == shard))
        for shard in np.unique(shards)
    ]
    is_saturated = np.zeros(len(table), bool)
    pairs = []
    for query_rows, index_rows in sides:
        index = _ShardIndex(
            vectors[index_rows], as_array(table["neighbours"].take(index_rows)), config
        )
        (query_idx, match_idx), is_saturated[query_rows] = index.links(
            vectors[query_rows], index.audited_beam(vectors[query_rows])
        )
        pairs.append(np.sort([query_rows[query_idx], index_rows[match_idx]], axis=0))

    left, right = np.unique(np.hstack(pairs), axis=1)
    is_sparse = (left != right) & ~is_saturated[left] & ~is_saturated[right]
    yield left[is_sparse], right[is_sparse]

    for query_rows, index_rows in sides:
        query_rows = query_rows[is_saturated[query_rows]]
        index_vectors = vectors[index_rows]
        for chunk in iter_row_slices(len(query_rows), len(index_rows)):
            query_idx, match_idx = np.nonzero(
                vectors[query_rows[chunk]] @ index_vectors.T >= config.cosine
            )
            left = query_rows[chunk][query_idx]
            right = index_rows[match_idx]
            is_canonical = ~is_saturated[right] | (left < right)
            yield left[is_canonical], right[is_canonical]


class _ShardIndex:
    """A shard's HNSW index, deserialized from its rows, with the full-precision vectors used to verify matches."""

    def __init__(
        self, vectors: np.ndarray, neighbours: pa.ListArray, config: SearchConfig
    ):
        adjacency = neighbours.flatten().to_numpy().reshape(-1, 2 * config.degree)
        layer_counts = neighbours.value_lengths().to_numpy() // adjacency.shape[1]
        starts = np.cumsum(layer_counts) - layer_counts
        self.graph = HnswIndex(
            vectors,
            [
                adjacency[starts[layer_counts > level] + level]
                for level in range(layer_counts.max())
            ],
        )
        self.vectors, self.search = vectors, config

    def links(self, queries: np.ndarray, beam: int) -> tuple[Pairs, np.ndarray]:
        """Search the index and return the verified (query, match) pairs and a mask of saturated queries."""
        nearest = self.graph.search(queries, beam)
        cosines = np.array(
            [np.vecdot(queries, self.vectors[candidates]) for candidates in nearest.T]
        ).T
        is_link = (nearest >= 0) & (cosines >= self.search.cosine)
        # If every narrower beam failed the recall check, fall back to brute force for all queries.
        is_exhausted = beam > max(
            self.search.beam, len(self.vectors) // self.search.degree
        )
        return (np.nonzero(is_link)[0], nearest[is_link]), (
            4 * is_link.sum(axis=1) >= self.search.beam
        ) | is_exhausted

    def audited_beam(self, queries: np.ndarray) -> int:
        """Double the beam width until a sample of queries reaches the target recall, and return that width."""
        sample = np.vstack(
            [queries[: self.search.audit_queries], self._borderline_queries()]
        )
        cosine_chunks = (
            sample[chunk] @ self.vectors.T
            for chunk in iter_row_slices(len(sample), len(self.vectors))
        )
        true_counts = np.concatenate(
            [(cosines >= self.search.cosine).sum(axis=1) for cosines in cosine_chunks]
        )
        sample, true_counts, beam = (
            sample[true_counts > 0],
            true_counts[true_counts > 0],
            self.search.beam,
        )
        while True:
            (query_idx, _), is_saturated = self.links(sample, beam)
            found_counts = np.where(
                is_saturated, true_counts, np.bincount(query_idx, minlength=len(sample))
            )
            if (
                is_saturated.all()
                or np.mean(found_counts / true_counts) >= self.search.recall
            ):
                return beam
            beam *= 2

    def _borderline_queries(self) -> np.ndarray:
        """Generate worst-case queries just within the threshold, so recall is measurable even if duplicates are rare."""
        targets = self.vectors[-self.search.audit_queries :]
        noise = np.random.default_rng(0).normal(size=targets.shape)
        orthogonal = unit_rows(noise - np.vecdot(noise, targets)[:, None] * targets)
        angle = 0.99 * math.acos(self.search.cosine)
        return math.cos(angle) * targets + math.sin(angle) * orthogonal


def _normalize_vectors(table: pa.Table) -> np.ndarray:
    """L2-normalize the vectors, first dividing each by its largest absolute value to avoid overflow when squaring."""
    vectors = as_matrix(table["vector"])
    return unit_rows(vectors / np.abs(vectors).max(axis=1, keepdims=True))
