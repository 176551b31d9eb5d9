"""General helpers for building column expressions."""

import json
import zlib
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    crc32,
    explode,
    from_json,
    get,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row. Use it as a top-level column.

    Predicate pushdown inlines a derived column's expression at every reference in a filter. Filters on a
    generator's output are not pushed down, so a single-element ``explode`` acts as an optimization barrier.
    """
    return explode(array(expr))


def array_literal(values: list, element_type: DataType) -> Column:
    """Build an array literal of any size and nesting depth, passing the values to the JVM in a single call."""
    return from_json(
        lit(json.dumps(values)), ArrayType(element_type), {"mode": "FAILFAST"}
    )


def dictionary(
    entries: Mapping[str, Any], value_type: DataType
) -> Callable[[Column], Column]:
    """Return a function that looks up a key column in ``entries``, yielding null for missing keys.

    Spark scans map literals linearly, so the entries are stored in hash buckets instead.
    """
    num_buckets = max(1, len(entries) // 2)
    buckets = [[] for _ in range(num_buckets)]
    for key in entries:
        buckets[zlib.crc32(key.encode()) % num_buckets].append(key)
    keys = array_literal(buckets, ArrayType(StringType()))
    values = array_literal(
        [[entries[key] for key in bucket] for bucket in buckets], ArrayType(value_type)
    )

    def lookup(key: Column) -> Column:
        bucket = (crc32(key) % num_buckets).cast("int")
        position = array_position(get(keys, bucket), key).cast("int")
        return get(get(values, bucket), position - 1)

    return lookup


def uniform(*keys: ColumnOrName) -> Column:
    """Hash ``keys`` to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def hash_bucket(num_buckets: Column | int, *keys: ColumnOrName) -> Column:
    """Hash ``keys`` to a uniformly distributed bucket index in [0, ``num_buckets``)."""
    return pmod(xxhash64(*keys), num_buckets).cast("int")
