"""Geometry helpers for places: rings of [longitude, latitude] points, centroids and bounding box intersection."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    forall,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)

from tagloom.functions.columns import ColumnOrName, as_column


class Box(NamedTuple):
    """A longitude/latitude bounding box, in degrees."""

    west: float
    south: float
    east: float
    north: float

    @classmethod
    def around(cls, points: Iterable[tuple[float, float]]) -> "Box":
        """Return the minimum bounding box of the (longitude, latitude) points."""
        longitudes, latitudes = zip(*points)
        return cls(min(longitudes), min(latitudes), max(longitudes), max(latitudes))


#: Three overlapping bounding boxes that roughly cover the continental United States.
CONTINENTAL_US = (
    Box(-126.815871, 32.133527, -84.793685, 48.365264),
    Box(-100.035939, 25.379009, -71.457544, 41.044785),
    Box(-90.807590, 28.809587, -68.449868, 42.716732),
)
#: Keyword captures include posts from this area in addition to keyword matches.
BAY_AREA = Box(-122.75, 36.8, -121.75, 37.8)


def coordinates(place: ColumnOrName = "place") -> Column:
    """Return the raw coordinate rings of the place's bounding box."""
    return as_column(place)["bounding_box"]["coordinates"]


def outer_ring(place: ColumnOrName = "place") -> Column:
    """Return the place's first ring, or null if it is missing, empty or has a point that isn't two finite numbers."""
    ring = get(coordinates(place), 0)
    infinity = lit(float("inf"))

    def is_valid_point(point: Column) -> Column:
        return (
            (size(point) == 2)
            & (F.abs(get(point, 0)) < infinity)
            & (F.abs(get(point, 1)) < infinity)
        )

    return when((size(ring) > 0) & forall(ring, is_valid_point), ring)


def longitudes(ring: ColumnOrName) -> Column:
    return transform(ring, lambda point: point[0])


def latitudes(ring: ColumnOrName) -> Column:
    return transform(ring, lambda point: point[1])


def mean(values: ColumnOrName) -> Column:
    """Return the mean of an array, summing from left to right."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x) / size(values)


def envelope(ring: ColumnOrName) -> Column:
    """Return the ring's bounding box as a struct with the fields of ``Box``."""
    xs, ys = longitudes(ring), latitudes(ring)
    bounds = (array_min(xs), array_min(ys), array_max(xs), array_max(ys))
    return struct(*(bound.alias(name) for bound, name in zip(bounds, Box._fields)))


def intersects_any(extent: ColumnOrName, boxes: Sequence[Box]) -> Column:
    """Check whether an ``envelope`` overlaps or touches any of ``boxes``; null if the place has no envelope."""
    west, south, east, north = (as_column(extent)[name] for name in Box._fields)
    conditions = (
        (west <= box.east)
        & (east >= box.west)
        & (south <= box.north)
        & (north >= box.south)
        for box in boxes
    )
    return reduce(operator.or_, conditions, lit(False))
