"""Keyword ranking: TextRank on the word adjacency graph (Mihalcea and Tarau 2004)."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    greatest,
    inline,
    least,
    size,
    when,
)

from tagloom.functions.columns import hash_bucket
from tagloom.operators.corpus import MIN_COUNT, exclude_stop_words, count_terms
from tagloom.operators.lookups import lookup_join
from tagloom.sources.workspace import checkpoint

DAMPING = 0.85

# Each update is extrapolated by this fraction of its difference from the scores two iterations back. On an undirected
# graph, this scales the error by 0.56 per iteration instead of 0.85 (Golub and Varga 1961), with the same fixed point.
_MOMENTUM = (DAMPING / (1 + math.sqrt(1 - DAMPING**2))) ** 2
_STEPS_PER_CHECKPOINT = 5
_NEIGHBOURS_PER_ROW = 10_000


def links(corpus: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return distinct ``term, neighbour`` edges in both directions between adjacent candidates, without self-loops."""
    next_tokens = F.slice("tokens", 2, size("tokens"))
    pairs = corpus.select(inline(arrays_zip("tokens", next_tokens))).toDF(
        "term", "neighbour"
    )
    for endpoint in pairs.columns:
        pairs = lookup_join(pairs, candidates.toDF(endpoint), [endpoint], "semi")
    edges = (
        pairs.where("term != neighbour")
        .select(least(*pairs.columns), greatest(*pairs.columns))
        .distinct()
    )
    return edges.toDF("a", "b").selectExpr("stack(2, a, b, b, a) AS (term, neighbour)")


def _build_adjacency_lists(graph: DataFrame, degrees: DataFrame) -> DataFrame:
    """Group each term's ``neighbours`` into arrays of bounded length, so iterations join terms rather than edges.

    Every term also gets a self-loop, which carries its previous scores forward and avoids a second join.
    """
    bucket = hash_bucket(ceil(col("degree") / _NEIGHBOURS_PER_ROW), "neighbour").alias(
        "piece"
    )
    adjacency = (
        lookup_join(graph, degrees, ["term"])
        .groupBy("term", bucket)
        .agg(collect_list("neighbour"))
    )
    return (
        adjacency.drop("piece")
        .union(degrees.select("term", array("term")))
        .toDF("term", "neighbours")
    )


def text_rank(graph: DataFrame, tolerance: float = 1e-8) -> DataFrame:
    """Compute each term's ``degree`` and ``score``, iterating until every relative change is below ``tolerance``."""
    graph = checkpoint(graph)
    degrees = checkpoint(graph.groupBy("term").agg(count("*").alias("degree")))
    adjacency = checkpoint(_build_adjacency_lists(graph, degrees))
    scores = degrees.selectExpr("term", "degree", "1D AS score", "1D AS previous")

    def get_self_loop_value(column: str) -> Column:
        return F.max(when(col("sender") == col("term"), col(column)))

    base_score = (
        1 - DAMPING + DAMPING * expr("sum(if(sender = term, 0D, score / degree))")
    )
    update_exprs = [
        get_self_loop_value("degree").alias("degree"),
        (base_score + _MOMENTUM * (base_score - get_self_loop_value("previous"))).alias(
            "score"
        ),
        get_self_loop_value("score").alias("previous"),
    ]
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            # Each iteration leaves the scores partitioned by term, which is the next iteration's join key.
            messages = adjacency.join(
                scores.hint("shuffle_hash"), "term"
            ).withColumnRenamed("term", "sender")
            scores = (
                messages.withColumn("term", explode_outer("neighbours"))
                .groupBy("term")
                .agg(*update_exprs)
            )
        scores = checkpoint(scores)
        if scores.where(expr("abs(1 - previous / score)") >= tolerance).isEmpty():
            return scores.drop("previous")


def rank_keywords(
    corpus: DataFrame, stop_words: DataFrame, min_count: int = MIN_COUNT
) -> DataFrame:
    """Run ``text_rank`` on the frequent terms that contain only the letters a-z and are not stop words."""
    frequent_terms = exclude_stop_words(
        count_terms(corpus, min_count), stop_words
    ).select("term")
    return text_rank(
        links(
            corpus, checkpoint(frequent_terms).where(col("term").rlike(r"\A[a-z]+\z"))
        )
    )
