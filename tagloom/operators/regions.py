"""Assign each post to the state whose centroid is nearest to its place."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, element_at, expr, when
from pyspark.sql.types import StringType

from tagloom.functions import geo
from tagloom.functions.columns import array_literal
from tagloom.sources.workspace import checkpoint

NO_STATE = "ZZ"

# Centroids are inlined into the query plan, this many at a time, so the posts are never shuffled.
_CENTROIDS_PER_PASS = 100


def with_location(posts: DataFrame) -> DataFrame:
    """Add ``longitude`` and ``latitude``: the unweighted mean of the place's outer ring, or null if it has none."""
    mean_coords = {
        "longitude": geo.mean(geo.longitudes("_ring")),
        "latitude": geo.mean(geo.latitudes("_ring")),
    }
    return (
        posts.withColumn("_ring", geo.outer_ring())
        .withColumns(mean_coords)
        .drop("_ring")
    )


def with_state(posts: DataFrame, centroids: DataFrame | None) -> DataFrame:
    """Add the location and the nearest ``state`` by Manhattan distance in degrees, breaking ties alphabetically.

    There is no distance limit. Without a usable place, or without centroids, the state is ``ZZ``.
    """
    nearest = with_location(posts).selectExpr(
        "*",
        "coalesce(longitude, 0D) AS _x",
        "coalesce(latitude, 0D) AS _y",
        "double('inf') AS _distance",
        f"'{NO_STATE}' AS state",
    )
    for index, page in enumerate(
        _paginate_centroids(centroids) if centroids is not None else ()
    ):
        nearest = _update_nearest_state(checkpoint(nearest) if index else nearest, page)
    return nearest.drop("_x", "_y", "_distance")


def _paginate_centroids(centroids: DataFrame) -> Iterator[list[Row]]:
    remaining = centroids
    while page := remaining.orderBy("state").take(_CENTROIDS_PER_PASS):
        yield page
        if len(page) < _CENTROIDS_PER_PASS:
            return
        remaining = centroids.where(col("state") > page[-1].state)


def _update_nearest_state(posts: DataFrame, page: list[Row]) -> DataFrame:
    distances_sql = ", ".join(
        f"abs(_x - ({c.longitude!r}D)) + abs(_y - ({c.latitude!r}D))" for c in page
    )
    states = array_literal([centroid.state for centroid in page], StringType())
    nearest_state = element_at(
        states, expr("int(array_position(_distances, array_min(_distances)))")
    )
    is_nearer = expr("longitude IS NOT NULL AND array_min(_distances) < _distance")
    updates = {
        "state": when(is_nearer, nearest_state).otherwise(col("state")),
        "_distance": expr("least(_distance, array_min(_distances))"),
    }
    return (
        posts.withColumn("_distances", expr(f"array({distances_sql})"))
        .withColumns(updates)
        .drop("_distances")
    )
