"""Readers for the collector's output: ``USA-*.txt`` capture files with one raw message per line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, left, length, lit

from tagloom.functions import times
from tagloom.functions.columns import ColumnOrName, as_column
from tagloom.operators.ranking import number_rows
from tagloom.sources import messages, text_files
from tagloom.sources.folders import Folder
from tagloom.sources.listing import FileListing

EXTENSION = ".txt"
PATTERN = f"{times.BATCH_PREFIX}*{EXTENSION}"


def is_capture_file(file_name: ColumnOrName = "file_name") -> Column:
    return as_column(file_name).like(PATTERN.replace("*", "%"))


def to_file_name(batch_key: ColumnOrName) -> Column:
    return concat(batch_key, lit(EXTENSION))


def to_batch_key(file_name: ColumnOrName) -> Column:
    return left(file_name, length(file_name) - len(EXTENSION))


def with_batch(df: DataFrame, allow_suffix: bool = False) -> DataFrame:
    """Add ``batch_key`` and ``batch_time`` columns derived from ``file_name``."""
    keyed_df = df.withColumn("batch_key", to_batch_key("file_name"))
    return keyed_df.withColumn(
        "batch_time", times.parse_batch_time("batch_key", allow_suffix)
    )


def list_files(spark: SparkSession, folder: str | Folder) -> FileListing:
    """List the capture files in a directory without opening them."""
    return FileListing.of(spark, folder, PATTERN)


def list_batches(listing: FileListing, allow_suffix: bool = False) -> DataFrame:
    """Return one row per capture file, including empty files, with a zero-based ``position`` in file name order."""
    numbered_df = number_rows(listing.names(), [], ["file_name"], "position")
    return with_batch(
        numbered_df.withColumn("position", col("position") - 1), allow_suffix
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all capture files with ``text_files.read_lines``."""
    return text_files.read_lines(spark, folder, PATTERN)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every line that is a JSON object, including non-post notices, and add the batch columns."""
    return with_batch(messages.parse_objects(read_lines(spark, folder), "line"))


def read_posts(
    spark: SparkSession, folder: str, fields: Sequence[str] = messages.ALL_FIELDS
) -> DataFrame:
    """Read the posts from all capture files and add the batch columns."""
    return with_batch(messages.parse_posts(read_lines(spark, folder), "line", fields))


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``batch_key, line`` rows from existing and newly arriving capture files."""
    lines_df = text_files.stream_lines(spark, folder, PATTERN, files_per_batch)
    return lines_df.select(to_batch_key("file_name").alias("batch_key"), "line")
