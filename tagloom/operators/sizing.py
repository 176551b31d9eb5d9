"""Estimate DataFrame sizes to choose an execution strategy. This scans the data, so pass a stored table or checkpoint."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, lit, octet_length, zeroifnull
from pyspark.sql.types import ArrayType, NumericType, StructField

from tagloom.limits import BROADCAST_BYTES, INLINE_ROWS

#: Memory overhead per row, excluding its values.
ROW_OVERHEAD_BYTES = 48


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to broadcast to every executor."""
    return estimate_size_bytes(df) <= BROADCAST_BYTES.of(df)


def estimate_size_bytes(df: DataFrame) -> int:
    return _measure_size(df).bytes


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect the rows, or return ``None`` if they are too many or too large to inline in a query plan."""
    size = _measure_size(df)
    return (
        df.collect()
        if size.rows <= INLINE_ROWS.of(df) and size.bytes <= BROADCAST_BYTES.of(df)
        else None
    )


def _measure_size(df: DataFrame) -> Row:
    row_bytes = lit(sum(map(_estimate_field_bytes, df.schema), ROW_OVERHEAD_BYTES))
    return df.agg(
        count("*").alias("rows"), zeroifnull(F.sum(row_bytes)).alias("bytes")
    ).first()


def _estimate_field_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, NumericType):
        return 8
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        return 8 + 8 * zeroifnull(array_size(field.name))
    return 8 + zeroifnull(octet_length(col(field.name).cast("string")))


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism, i.e. the number of concurrent tasks."""
    return df.sparkSession.sparkContext.defaultParallelism


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has so few partitions that most would idle; otherwise return it as is."""
    num_cores = get_parallelism(df)
    return (
        df.repartition(num_cores) if 4 * df.rdd.getNumPartitions() <= num_cores else df
    )
