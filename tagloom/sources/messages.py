"""Parse posts from raw feed messages, in batch or streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    from_json,
    get,
    inline,
    inline_outer,
    json_object_keys,
    lit,
    transform,
    when,
    xxhash64,
)

from tagloom.sources.schemas import MESSAGE_FIELDS, POST_FIELDS

ALL_FIELDS = tuple(POST_FIELDS)


def _parse_object_array(column: str, fields: Sequence[str]) -> Column:
    """Return an array containing the parsed message if it is exactly one JSON object, or an empty array otherwise."""
    # Spark ignores anything after the first JSON value, so wrap the message in an array between two sentinels. A
    # message cannot contain its own hash, so it is a single value if exactly one element lies between the sentinels.
    sentinel = xxhash64(column)
    wrapped = concat(
        lit('{"items":[{"seal":'),
        sentinel,
        lit("},"),
        column,
        lit(',{"seal":'),
        sentinel,
        lit("}]}"),
    )
    fields_ddl = ", ".join(f"`{name}`: {MESSAGE_FIELDS[name]}" for name in fields)
    options = {"columnNameOfCorruptRecord": "broken", "allowSingleQuotes": "false"}
    parsed = from_json(
        wrapped,
        f"items array<struct<{fields_ddl}, seal: bigint>>, broken string",
        options,
    )

    def extract_object(result: Column) -> Column:
        prefix, post, suffix = (get(result["items"], i) for i in range(3))
        # A type mismatch also marks the record as corrupt; json_object_keys distinguishes that from malformed JSON.
        is_valid_json = result["broken"].isNull() | json_object_keys(column).isNotNull()
        return when(
            (prefix["seal"] == sentinel)
            & (suffix["seal"] == prefix["seal"])
            & is_valid_json,
            post,
        )

    return transform(
        array_compact(transform(array(parsed), extract_object)),
        lambda post: post.dropFields("seal"),
    )


def parse_objects(
    df: DataFrame, column: str, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Add the post ``fields`` to the rows whose ``column`` is exactly one JSON object, and drop the others.

    Blank lines, malformed JSON, scalars and arrays are dropped; notices are kept. Missing or mistyped fields are null.
    """
    return df.select("*", inline(_parse_object_array(column, fields)))


def parse_posts(
    df: DataFrame, column: str, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Like ``parse_objects``, but drop notices, keeping only objects with a top-level integer ``id``."""
    return parse_objects(df, column, list(dict.fromkeys(["id", *fields]))).where(
        "id IS NOT NULL"
    )


def with_post_fields(
    df: DataFrame, column: str, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Like ``parse_objects``, but keep all rows. The fields are null where the message is not a JSON object."""
    return df.select("*", inline_outer(_parse_object_array(column, fields)))


def extract_deleted_ids(df: DataFrame, column: str) -> DataFrame:
    """Return the ``id`` from each message that is exactly one JSON object with an integer at ``delete.status.id``."""
    # Prefilter to avoid parsing most messages: the key either appears literally or contains a Unicode escape.
    candidates = df.select(column).where(col(column).rlike(r'"delete"|\\u00[67]'))
    return (
        parse_objects(candidates, column, ["delete"])
        .select("delete.status.id")
        .dropna()
    )


def is_post(column: str) -> Column:
    """Return a boolean column that is true where ``parse_posts`` would keep the message."""
    return get(_parse_object_array(column, ["id"]), 0)["id"].isNotNull()
