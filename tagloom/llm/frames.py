"""Helpers for joining results back to document DataFrames with arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from tagloom.functions.columns import evaluate_once
from tagloom.operators.sizing import fits_broadcast
from tagloom.sources.workspace import checkpoint


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns of the same name."""
    temp_name = "_" * (1 + max(map(len, docs.columns)))
    df = docs.withColumn(temp_name, struct_col)
    return df.withColumns(
        {name: col(temp_name)[name] for name in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def document_key(*extra_cols: str) -> Column:
    """Build the ``document`` key column, which identifies documents even if their ids are null or duplicated.

    Keys are equal only for rows with the same id, text and ``extra_cols``. They sort by id, nulls first.
    """
    content_hash = xxhash64(
        *(col(name).cast("string") for name in ("text", *extra_cols))
    )
    return struct(
        col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    ).alias("document")


def nest_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest all columns in a ``row`` struct to avoid name collisions in later joins."""
    return docs.select(key, struct("*").alias("row"))


def join_results(
    df: DataFrame, results: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join wide rows to a materialized results table.

    The table is broadcast if its measured size allows, which avoids shuffling the wide rows. Otherwise both sides
    are shuffled, and adaptive query execution splits the partitions skewed by hot keys.
    """
    return df.join(broadcast(results) if fits_broadcast(results) else results, on, how)


def join_skewed_aggregate(
    df: DataFrame, aggregate: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join rows with hot keys to an aggregate over the same key.

    Spark only applies skew join optimization when the join shuffles both sides. Recreating the join key as a new
    column prevents it from reusing the aggregate's partitioning.
    """
    return df.join(aggregate.withColumn(on, evaluate_once(col(on))), on, how)


def deduplicate_by_document(nested_rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep one row per ``document``. Only rows whose key is duplicated in ``keys`` go through ``dropDuplicates``."""
    duplicate_keys = checkpoint(
        keys.groupBy("document").count().where("count > 1").select("document")
    )
    if duplicate_keys.isEmpty():
        return nested_rows
    deduplicated = join_results(
        nested_rows, duplicate_keys, "document", "semi"
    ).dropDuplicates(["document"])
    return join_results(nested_rows, duplicate_keys, "document", "anti").unionByName(
        deduplicated
    )
