"""Near-duplicate document detection using circulant MinHash, LSH banding and exact Jaccard similarity.

1. Documents with the same shingle set collapse into one *node*, identified by their minimum id.
2. Nodes whose signatures match in a band share an LSH *bucket*. Only those nodes are candidates.
3. Each candidate is assigned to the *block* of its ``home``, the best-connected node it shares a bucket with. One
   task compares a block's texts and links all similar pairs. Large ``home`` groups are salted into slices, with the
   home node replicated to each slice, so a large cluster of duplicates is resolved in linear time.
4. A bucket that spans multiple blocks and still contains multiple components is *unresolved*. Two of its members can
   be similar only if they share one of their rarest shingles (prefix filtering; Xiao et al. 2008, "Efficient
   Similarity Joins for Near Duplicate Detection"). Those that do are compared in a second pass, by pairs of slices.
   Every pair in a bucket is therefore compared, already connected, or known to be below the threshold.

Candidate pairs are never materialized as rows, and bucket sizes are not capped. Pages that share only a template
produce huge buckets, but have no rare shingle in common and are pruned. Cost is quadratic in the number of slices only
for groups that share their rarest shingles without reaching the threshold, and that work is spread over as many tasks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    first,
    inline,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tagloom.functions.columns import hash_bucket
from tagloom.functions.matrices import as_array, as_list_array, as_vectors
from tagloom.llm import minhash
from tagloom.llm.components import EDGE_SCHEMA, connected_components, merge_shared_ids
from tagloom.llm.frames import (
    join_results,
    document_key,
    nest_rows,
    join_skewed_aggregate,
    deduplicate_by_document,
)
from tagloom.llm.minhash import MinHashConfig
from tagloom.llm.scratch import ScratchSpace, store
from tagloom.llm.texts import as_struct, apply_text_kernel
from tagloom.operators.sizing import get_parallelism

#: Target number of shingles a task compares at once. Affects partitioning only, not the result.
BLOCK_SHINGLES = 500_000

_SKETCH_SCHEMA = (
    "n_shingles long, set_id struct<high: long, low: long>, buckets array<long>"
)
# Fixed per-node overhead added to the shingle count, which limits the number of rows in a block of very short texts.
_NODE_WEIGHT = 200
_SLICES_PER_BLOCK = 2


def find_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the minimum id in the document's connected component, and the document with that id is kept.
    Documents with no words, a null text or a null id match nothing and are kept. Rows that share an id are treated as
    one document with the union of their edges. Empty input produces empty output.
    Texts are never truncated; a task needs a few tens of bytes of memory per word.
    """
    return _find_duplicate_groups(docs, config, block_shingles).drop("document")


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, unchanged and deduplicated by id and text."""
    groups = _find_duplicate_groups(docs, config, block_shingles)
    unique_docs = deduplicate_by_document(nest_rows(docs, document_key()), groups)
    return join_results(
        unique_docs, groups.where("NOT kept").select("document"), "document", "anti"
    ).select("row.*")


def _find_duplicate_groups(
    docs: DataFrame, config: MinHashConfig, block_shingles: int
) -> DataFrame:
    with ScratchSpace(docs.sparkSession) as scratch:
        search = _NearDuplicateSearch(docs, config, block_shingles, scratch)
        sketches = search.sketch()
        is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        weight = (first("n_shingles") + _NODE_WEIGHT).alias("weight")
        by_set = sketches.where(is_eligible).groupBy("set_id")
        nodes = scratch.store(
            by_set.agg(
                F.min("doc_id").alias("node"), weight, first("buckets").alias("buckets")
            )
        )

        members = sketches.where(is_eligible).select("doc_id", "set_id")
        components = merge_shared_ids(
            search.connect(nodes), members, nodes.select("node", "set_id")
        )
        min_ids = nodes.join(components, "node", "left").select(
            "set_id", coalesce("component", "node").alias("least")
        )
        # Bypass the join for these rows: all texts without words share one set_id, which would be a hot key.
        singletons = sketches.where(~is_eligible).withColumn("least", col("doc_id"))
        assignments = (
            sketches.where(is_eligible).join(min_ids, "set_id").unionByName(singletons)
        )
        result_exprs = "least AS component_id", "least <=> doc_id AS kept"
        return store(
            assignments.selectExpr("document", "doc_id", "n_shingles", *result_exprs)
        )


class _NearDuplicateSearch:
    """Stages of a single search, sharing the input documents, broadcast permutations and intermediate tables."""

    def __init__(
        self,
        docs: DataFrame,
        config: MinHashConfig,
        block_shingles: int,
        scratch: ScratchSpace,
    ):
        self.docs = docs
        self.similarity = config
        self.block_shingles = block_shingles
        self.scratch = scratch
        self.permutations = docs.sparkSession.sparkContext.broadcast(
            minhash.permutations(config)
        )

    def sketch(self) -> DataFrame:
        config = self.similarity
        permutations = self.permutations

        def sketch_batch(batch: pa.Array) -> pa.StructArray:
            sets = minhash.build_shingle_sets(batch, config.shingle_words)
            band_keys = minhash.compute_band_keys(
                minhash.compute_signatures(sets, *permutations.value), config.bands
            )
            high, low = sets.digests()
            return as_struct(
                n_shingles=sets.sizes,
                set_id=as_struct(high=high, low=low),
                buckets=as_vectors(band_keys),
            )

        sketches = self.docs.select(
            document_key(),
            apply_text_kernel(sketch_batch, _SKETCH_SCHEMA, col("text")).alias(
                "sketch"
            ),
        )
        return self.scratch.store(
            sketches.select("document", "document.doc_id", "sketch.*")
        )

    def connect(self, nodes: DataFrame) -> DataFrame:
        """Return the ``connected_components`` of the verified similarity edges between nodes."""
        candidates = self.scratch.store(
            self._sliced(self._with_homes(self._candidates(nodes)), "home")
        )
        texts = self._texts(candidates)

        block = hash_bucket(self._blocks_for(candidates), "home", "slice").alias(
            "block"
        )
        block_nodes = candidates.select(
            block, explode(array("node", "home")).alias("node")
        ).distinct()
        components = connected_components(
            self._links(block_nodes.withColumn("label", col("node")), texts)
        )

        labelled = candidates.join(components, "node", "left").withColumn(
            "label", coalesce("component", "node")
        )
        members = labelled.select(
            "node", "weight", "home", "label", block, explode("buckets").alias("bucket")
        )
        unresolved = self.scratch.store(_filter_unresolved_buckets(members))
        if (
            unresolved.isEmpty()
            or (unresolved := self._by_rare_shingles(unresolved, texts)).isEmpty()
        ):
            return components
        return connected_components(
            components.toDF("node", "other").union(
                self._links(self._meetings(unresolved), texts)
            )
        )

    def _candidates(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes that share a bucket, with those ``buckets`` and the sum of their sizes as ``pull``."""
        members = nodes.select("node", "weight", explode("buckets").alias("bucket"))
        collisions = join_skewed_aggregate(
            members, members.groupBy("bucket").count().where("count > 1"), "bucket"
        )
        node_aggs = F.sum("count").alias("pull"), collect_list("bucket").alias(
            "buckets"
        )
        return self.scratch.store(collisions.groupBy("node", "weight").agg(*node_aggs))

    @staticmethod
    def _with_homes(candidates: DataFrame) -> DataFrame:
        members = candidates.select(
            "node", "weight", "pull", explode("buckets").alias("bucket")
        )
        leaders = members.groupBy("bucket").agg(
            F.max(struct("pull", "node")).alias("leader")
        )
        node_aggs = F.max("leader")["node"].alias("home"), collect_list("bucket").alias(
            "buckets"
        )
        return (
            join_skewed_aggregate(members, leaders, "bucket")
            .groupBy("node", "weight")
            .agg(*node_aggs)
        )

    def _slices_needed(self) -> Column:
        return (
            ceil(F.sum("weight") * _SLICES_PER_BLOCK / self.block_shingles)
            .cast("int")
            .alias("slices")
        )

    def _sliced(self, nodes: DataFrame, group_col: str) -> DataFrame:
        """Salt each group by adding its number of ``slices`` and each node's ``slice`` index."""
        with_slices = join_skewed_aggregate(
            nodes, nodes.groupBy(group_col).agg(self._slices_needed()), group_col
        )
        return with_slices.withColumn("slice", hash_bucket(col("slices"), "node"))

    def _blocks_for(self, nodes: DataFrame) -> int:
        total_weight = nodes.agg(F.sum("weight")).first()[0] or 0
        return max(
            get_parallelism(nodes), math.ceil(total_weight / self.block_shingles)
        )

    def _texts(self, candidates: DataFrame) -> DataFrame:
        texts = self.docs.select(
            col("doc_id").cast("long").alias("node"), col("text").cast("string")
        )
        return self.scratch.store(
            join_results(texts, candidates.select("node"), "node", "semi").distinct()
        )

    def _by_rare_shingles(self, unresolved: DataFrame, texts: DataFrame) -> DataFrame:
        """Prefix-filter to the nodes that may match a node with another label, adding the shared shingles as ``clues``.

        With every set sorted rarest shingle first, two similar sets must share a shingle that is in both the *prefix*
        of the larger set (which omits about the required overlap) and the shorter *core* prefix of the smaller set.
        """
        shingle_words = self.similarity.shingle_words
        percent = self.similarity.percent

        def hash_shingles(batch: pa.Array) -> pa.ListArray:
            sets = minhash.build_shingle_sets(batch, shingle_words)
            return as_list_array(pa.array(sets.hashes.view(np.int64)), sets.sizes)

        node_texts = join_results(
            texts, unresolved.select("node", "label"), "node"
        ).withColumn("content", xxhash64("text"))
        sets = node_texts.withColumn(
            "shingles", apply_text_kernel(hash_shingles, "array<long>", col("text"))
        ).drop("text")
        sets = self.scratch.store(
            sets.withColumn("size", size("shingles").cast("long"))
        )
        postings = sets.withColumn("shingle", explode("shingles")).drop("shingles")
        freq_aggs = count("*").alias("holders"), (
            F.min("label") < F.max("label")
        ).alias("is_shared")
        doc_freqs = self.scratch.store(
            postings.groupBy("shingle")
            .agg(*freq_aggs)
            .where("is_shared")
            .drop("is_shared")
        )

        # Shingles confined to one label sort first and cannot add new edges, so rank from the end of the set.
        rank_window = Window.partitionBy("node", "content").orderBy(
            desc("holders"), "shingle"
        )
        ranked = join_results(postings, doc_freqs, "shingle").withColumn(
            "from_end", row_number().over(rank_window).cast("long")
        )
        in_core = expr(f"{100 + percent} * from_end >= {2 * percent} * size AS in_core")
        prefixes = ranked.where(f"100 * from_end >= {percent} * size").select(
            "node", "label", "shingle", in_core
        )
        prefixes = self.scratch.store(prefixes)
        self.scratch.drop(sets)
        may_link = (F.max("in_core") & (F.min("label") < F.max("label"))).alias(
            "may_link"
        )
        matches = join_skewed_aggregate(
            prefixes,
            prefixes.groupBy("shingle").agg(may_link).where("may_link"),
            "shingle",
        )
        node_shingles = matches.groupBy("node").agg(
            collect_set(struct("shingle", "in_core")).alias("clues")
        )
        return self.scratch.store(unresolved.join(node_shingles, "node"))

    def _meetings(self, unresolved: DataFrame) -> DataFrame:
        """Assign nodes to second-pass blocks, returning ``block, node, label``. Two nodes with different labels share
        a block if they have a ``clues`` shingle in common that is in the core prefix of either.

        Nodes are grouped by ``party``. A label that spans multiple slices forms its own group, whose slices are already
        connected and need not be compared with each other. All other nodes are grouped by ``home``.
        """
        labels = unresolved.groupBy("label").agg(
            (self._slices_needed() > 1).alias("is_linked")
        )
        group_key = struct("is_linked", expr("if(is_linked, label, home) AS name"))
        keyed_nodes = join_skewed_aggregate(unresolved, labels, "label").withColumn(
            "party", group_key
        )
        members = self.scratch.store(self._sliced(keyed_nodes, "party")).select(
            "*", inline("clues")
        )

        # The slices of a connected group have mostly the same shingles, so list it once with its full slice range.
        slice_range = (
            "if(party.is_linked, 0, slice) AS first",
            "if(party.is_linked, slices - 1, slice) AS last",
        )
        targets = members.selectExpr(
            "shingle", "in_core AS is_host_core", "party AS host", *slice_range
        ).distinct()
        core_matches = members.where("in_core").join(targets, "shingle")
        non_core_matches = members.where("NOT in_core").join(
            targets.where("is_host_core"), "shingle"
        )
        matches = core_matches.union(non_core_matches).where(
            "party != host OR NOT party.is_linked"
        )
        matches = matches.select(
            "node", "weight", "label", "party", "slice", "host", "first", "last"
        ).distinct()
        matches = matches.withColumn("host_slice", explode(sequence("first", "last")))
        slice_pair_key = sort_array(
            array(xxhash64("party", "slice"), xxhash64("host", "host_slice"))
        )
        assignments = self.scratch.store(
            matches.select("node", "weight", "label", slice_pair_key.alias("meeting"))
        )
        return assignments.select(
            hash_bucket(self._blocks_for(assignments), "meeting").alias("block"),
            "node",
            "label",
        ).distinct()

    def _links(self, block_nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges spanning each block's components. Nodes with the same ``label`` are already connected."""
        config = self.similarity
        permutations = self.permutations

        def find_edges(block: pa.Table) -> pa.Table:
            block = block.sort_by("node")
            sets = minhash.build_shingle_sets(
                as_array(block["text"]), config.shingle_words
            )
            band_keys = minhash.compute_band_keys(
                minhash.compute_signatures(sets, *permutations.value), config.bands
            )
            _, first_rows, label_indices = np.unique(
                block["label"], return_index=True, return_inverse=True
            )
            roots = first_rows[label_indices]
            minhash.union_similar_sets(sets, band_keys, roots, config.percent)
            return pa.table(
                {
                    "node": block["node"].take(first_rows),
                    "other": block["node"].take(roots[first_rows]),
                }
            )

        return (
            block_nodes.join(texts, "node")
            .groupBy("block")
            .applyInArrow(find_edges, EDGE_SCHEMA)
        )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the nodes in buckets that span multiple blocks and multiple labels."""
    is_unresolved = (F.min("block") < F.max("block")) & (
        F.min("label") < F.max("label")
    )
    buckets = (
        members.groupBy("bucket").agg(is_unresolved.alias("is_open")).where("is_open")
    )
    return (
        join_skewed_aggregate(members, buckets, "bucket", "semi")
        .select("node", "weight", "home", "label")
        .distinct()
    )
