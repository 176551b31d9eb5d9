"""Read and write folders of named text files.

Folders are read recursively, and files with the same name are treated as chunks of one logical file.
"""

import posixpath
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    format_string,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    struct,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tagloom.limits import FILE_LINES
from tagloom.sources.folders import Folder, file_stream


def _decode_file_name(name: Column | str = "_metadata.file_name") -> Column:
    """Decode Spark's percent-encoded file name, preserving plus signs, which ``url_decode`` would turn into spaces."""
    return url_decode(replace(name, lit("+"), lit("%2B")))


def _scan(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    pattern: str,
    whole: bool = False,
) -> DataFrame:
    return reader.options(pathGlobFilter=pattern, recursiveFileLookup=True).text(
        folder, wholetext=whole
    )


def read_lines(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    is_wanted: Callable[[Column], Column] | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Read the files that match ``pattern`` into ``file_name, line`` rows.

    Files whose names fail the ``is_wanted`` predicate are never opened. ``ordered`` adds ``reading_order``, a sort key.
    """
    lines = _scan(spark.read, folder, pattern)
    file_name = _decode_file_name()
    if is_wanted:
        lines = lines.where(is_wanted(file_name))
    columns = [file_name.alias("file_name"), col("value").alias("line")]
    if ordered:
        path = col("_metadata.file_path")
        split_start = col("_metadata.file_block_start")
        # Lines within a split are always read in the same order, so their ids are stable across task retries.
        sort_key = struct(
            file_name, length(path), path, split_start, monotonically_increasing_id()
        )
        columns.append(sort_key.alias("reading_order"))
    return lines.select(*columns)


def stream_lines(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Like ``read_lines``, but return a streaming DataFrame that also picks up new files."""
    lines = _scan(file_stream(spark, files_per_batch), folder, pattern)
    return lines.select(
        _decode_file_name().alias("file_name"), col("value").alias("line")
    )


def read_numbered_lines(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> DataFrame:
    """Read ``write_files`` output as ``file_name, line_no, line``. Files are read whole, which avoids a shuffle."""
    files = _scan(spark.read, folder, pattern, whole=True)
    lines = regexp_extract_all("value", lit(r"([^\n]*)\n"))
    numbered = files.select(
        _decode_file_name().alias("file_name"),
        posexplode(lines).alias("line_no", "line"),
    )
    return numbered.withColumn("line_no", col("line_no").cast("long") + 1)


def write_files(lines: DataFrame, folder: str) -> None:
    """Write each ``file_name``'s ``line`` values in ``line_no`` order. A null line only ensures the file exists.

    Each file is streamed by a single task, so keep file sizes bounded. Writes are atomic and idempotent: a file
    appears only once it is complete, and a retried task writes the same content under the same name.
    """
    partitioned = lines.select("file_name", "line_no", "line").repartition("file_name")
    write_sorted_lines(
        partitioned.sortWithinPartitions("file_name", "line_no"), folder
    ).write.format("noop").mode("append").save()


def write_sorted_lines(
    sorted_lines: DataFrame, folder: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Like ``write_files``, but for lines that are already partitioned by file and sorted.

    The write is lazy and runs when the result is evaluated. The result has the given ``columns`` of every line
    whose file has been fully written.
    """
    target = Folder(sorted_lines.sparkSession, folder)
    target.create()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, file_batches in groupby(
            _split_batches_by_file(batches),
            key=lambda batch: batch["file_name"][0].as_py(),
        ):
            output_batches = []
            target.write(
                name, _iter_file_contents(file_batches, columns, output_batches)
            )
            yield from output_batches

    lines = sorted_lines.select(
        "file_name", expr(r"coalesce(line || '\n', '') AS line"), *columns
    )
    return lines.mapInArrow(
        write_partition, lines.select(*columns or ["file_name"]).schema
    )


def write_file(lines: DataFrame, path: str) -> None:
    """Like ``write_files``, but for a single file, which is created even if there are no lines."""
    folder, name = posixpath.split(Folder(lines.sparkSession, path).uri)
    placeholder = lines.sparkSession.sql("SELECT 0L AS line_no, string(NULL) AS line")
    write_files(
        lines.unionByName(placeholder).withColumn("file_name", lit(name)), folder
    )


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices of consecutive rows with the same ``file_name``."""
    for batch in batches:
        run_ends = pc.run_end_encode(batch["file_name"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))


def _iter_file_contents(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str], output_batches: list
) -> Iterator[pa.Buffer]:
    """Yield the concatenated lines of each batch, appending its ``columns``, if any, to ``output_batches``."""
    for batch in batches:
        if columns:
            output_batches.append(batch.select(columns))
        lines = pa.ListArray.from_arrays([0, len(batch)], batch["line"])
        yield pc.binary_join(lines, pa.scalar("", batch["line"].type))[0].as_buffer()


def unpack_archive(archive: DataFrame, folder: str) -> None:
    """Restore the original text files from a table of ``file_name, line_no, line``.

    A very long file is split into same-named chunks in numbered subfolders, so that tasks can write it in parallel.
    """
    chunk_index = expr(f"greatest(line_no - 1, 0) div {FILE_LINES.of(archive)}")
    subfolder = when(chunk_index > 0, format_string("continued-%09d", chunk_index))
    write_files(
        archive.withColumn("file_name", concat_ws("/", subfolder, "file_name")), folder
    )
