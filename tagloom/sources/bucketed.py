"""Bucketed Parquet tables, which avoid a shuffle for joins and aggregations on the bucket columns.

Spark reads bucketing metadata only from a catalog. Each table is registered as an external table just long enough
to create its DataFrame; dropping it leaves the data files in place.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

#: Spark's default limit on the number of buckets per table.
MAX_BUCKETS = 100_000


def write_bucketed(
    df: DataFrame, path: str, num_buckets: int, bucket_columns: Sequence[str]
) -> DataFrame:
    """Write ``df`` to a new directory and read it back. Each task writes one file per bucket it has rows for."""
    writer = (
        df.write.format("parquet")
        .bucketBy(num_buckets, *bucket_columns)
        .option("path", path)
    )
    return _load_via_temp_table(df.sparkSession, writer.saveAsTable)


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: str,
    num_buckets: int,
    bucket_columns: Sequence[str],
) -> DataFrame:
    """Read a table written by ``write_bucketed`` with the same ``num_buckets`` and ``bucket_columns``."""
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    storage_ddl = f"USING parquet CLUSTERED BY ({', '.join(bucket_columns)}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
    return _load_via_temp_table(
        spark,
        lambda table_name: spark.sql(
            f"CREATE TABLE {table_name} ({schema}) {storage_ddl}"
        ),
    )


def _load_via_temp_table(
    spark: SparkSession, register_table: Callable[[str], object]
) -> DataFrame:
    table_name = f"tagloom_{uuid.uuid4().hex}"
    try:
        register_table(table_name)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
