"""Post filters. All filters are stateless, so they also work on streaming DataFrames."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, lit, lower, when

from tagloom.functions import geo, text
from tagloom.functions.columns import evaluate_once

ENGLISH = ("en",)


def where_equal(frame: DataFrame, column: str, value: Any) -> DataFrame:
    """Return the rows whose ``column`` equals ``value``; ``None`` matches nulls."""
    return frame.where(col(column).eqNullSafe(value))


def where_not_equal(frame: DataFrame, column: str, value: Any) -> DataFrame:
    """Return the complement of ``where_equal``, including nulls unless ``value`` is ``None``."""
    return frame.where(~col(column).eqNullSafe(value))


def with_match_side(frame: DataFrame, column: str, value: Any) -> DataFrame:
    """Add ``side`` in a single pass: ``match`` for the rows that ``where_equal`` keeps and ``rest`` for the others."""
    return frame.withColumn(
        "side", when(col(column).eqNullSafe(value), "match").otherwise("rest")
    )


def filter_by_language(
    posts: DataFrame, languages: Sequence[str] = ENGLISH
) -> DataFrame:
    return posts.where(col("lang").isin(*languages))


def exclude_retweets(posts: DataFrame) -> DataFrame:
    """Keep posts whose ``retweeted`` flag is false. A null flag drops the post; an ``RT`` in its text does not."""
    return where_equal(posts, "retweeted", False)


def exclude_neutral(posts: DataFrame) -> DataFrame:
    """Drop posts whose emoticon sentiment score is zero."""
    return where_not_equal(posts, "sent_val", 0)


def filter_by_bounding_boxes(posts: DataFrame, boxes: Sequence[geo.Box]) -> DataFrame:
    """Keep posts whose place intersects any bounding box. Overlapping boxes do not produce duplicates."""
    return _filter_by_boxes_or(posts, boxes, lit(False))


def filter_by_keyword_or_boxes(
    posts: DataFrame, keyword: str, boxes: Sequence[geo.Box] = (geo.BAY_AREA,)
) -> DataFrame:
    """Keep posts with ``keyword`` as a token (case-insensitive) or that intersect a box. An empty keyword keeps all."""
    if not keyword:
        return posts
    return _filter_by_boxes_or(
        posts, boxes, array_contains(text.tokens(lower("text")), keyword.lower())
    )


def split_by_id(posts: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Split into training and holdout sets, holding out ids divisible by ``folds``. Duplicates stay in the same set."""
    is_holdout = col("id") % folds == 0
    return posts.where(~is_holdout), posts.where(is_holdout)


def _filter_by_boxes_or(
    posts: DataFrame, boxes: Sequence[geo.Box], or_condition: Column
) -> DataFrame:
    with_extent = posts.withColumn("_ring", geo.outer_ring()).withColumn(
        "_extent", evaluate_once(geo.envelope("_ring"))
    )
    return with_extent.where(geo.intersects_any("_extent", boxes) | or_condition).drop(
        "_ring", "_extent"
    )
