"""Distributed file listing, for selecting text files before they are opened.

Spark's built-in reader lists a folder centrally, can only filter files with a predicate on each name, and either fails
on an unreadable file or skips it silently. Here the listing runs in tasks and produces a DataFrame that can be
numbered, joined and filtered like any other. Tasks then open only the files that remain in it.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from functools import reduce
from itertools import batched
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    struct,
)

from tagloom.limits import READ_BYTES
from tagloom.operators.sizing import get_parallelism
from tagloom.sources.folders import Folder
from tagloom.sources.workspace import checkpoint

_ENTRY_SCHEMA = "file_name string, path string, bytes long"
_ENTRY_ARROW_TYPE = pa.struct(
    {"file_name": pa.string(), "path": pa.string(), "bytes": pa.int64()}
)
_ENTRIES_PER_BATCH = 10_000
_SPLITS_PER_TASK = 8
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 1 << 20


@dataclass(frozen=True)
class FileListing:
    """A snapshot of files in a folder and its subfolders. Files with the same name are chunks of one logical file."""

    folder: Folder
    #: Columns: ``file_name``, ``path`` (relative to the folder) and ``bytes``.
    files: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, folder: str | Folder, pattern: str = "*") -> Self:
        """List files matching ``pattern``, including empty ones. Hidden and in-progress entries are skipped."""
        folder = folder if isinstance(folder, Folder) else Folder(spark, folder)
        if not folder.exists():
            raise FileNotFoundError(folder.uri)

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parents = (
                parent for batch in batches for parent in batch["path"].to_pylist()
            )
            entries = (
                entry
                for parent in parents
                for entry in _list_entries(folder, parent, pattern)
            )
            for entry_batch in batched(entries, _ENTRIES_PER_BATCH):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(entry_batch, _ENTRY_ARROW_TYPE)
                )

        levels, parents = [], spark.range(1, numPartitions=1).select(
            lit("").alias("path")
        )
        while True:
            levels.append(checkpoint(parents.mapInArrow(list_folders, _ENTRY_SCHEMA)))
            parents = levels[-1].where("bytes IS NULL")
            if parents.isEmpty():
                return cls(
                    folder, reduce(DataFrame.union, levels).where("bytes IS NOT NULL")
                )
            parents = parents.repartition(get_parallelism(parents))

    def names(self) -> DataFrame:
        """Return the distinct ``file_name`` values."""
        return self.files.select("file_name").distinct()

    def where(self, condition: Column) -> Self:
        return replace(self, files=self.files.where(condition))

    def only(self, selected_files: DataFrame) -> Self:
        """Filter the listing to files whose ``file_name`` is in ``selected_files``."""
        return replace(
            self, files=checkpoint(self.files.join(selected_files, "file_name", "semi"))
        )

    def read(self, strict: bool = True) -> DataFrame:
        """Read only the listed files into ``file_name, line, error`` and the sort key ``reading_order``.

        Every file produces at least one row; a null ``line`` is a placeholder. An unreadable file fails a ``strict``
        read. Otherwise it produces a row with the ``error``, in addition to any lines from its readable splits.
        """
        folder = self.folder
        split_bytes = READ_BYTES.of(self.files)

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for split in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                try:
                    lines, error = (
                        _read_line_range(
                            folder,
                            split["path"][0].as_py(),
                            split["start"][0].as_py(),
                            split_bytes,
                        ),
                        None,
                    )
                except OSError as exc:
                    if strict:
                        raise
                    lines, error = [], str(exc)
                with_lines = split.append_column(
                    "lines", pa.array([lines], pa.list_(pa.binary()))
                )
                yield with_lines.append_column("error", pa.array([error], pa.string()))

        split_start = explode(
            sequence(lit(0), greatest(col("bytes") - 1, lit(0)), lit(split_bytes))
        )
        total_cost = (
            self.files.agg(F.sum(col("bytes") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
        )
        num_partitions = max(
            get_parallelism(self.files),
            math.ceil(
                total_cost / (_SPLITS_PER_TASK * (split_bytes + _FILE_OPEN_COST_BYTES))
            ),
        )
        splits = self.files.select(
            "file_name", "path", split_start.alias("start")
        ).repartition(num_partitions)
        schema = "file_name string, path string, start long, lines array<binary>, error string"
        lines = splits.mapInArrow(read_splits, schema).select(
            "*", posexplode_outer("lines").alias("place", "line")
        )
        sort_key = struct("file_name", F.length("path"), "path", "start", "place")
        return lines.select(
            "file_name",
            col("line").cast("string"),
            "error",
            sort_key.alias("reading_order"),
        )


def _list_entries(
    folder: Folder, parent: str, pattern: str
) -> Iterator[tuple[str, str, int | None]]:
    """Yield the name, path and size of each matching file in ``parent``, and of each subfolder (size ``None``)."""
    for name, size in folder.entries(parent):
        # Skip the same names as Spark's file readers.
        is_hidden = (
            name.startswith(".")
            or name.endswith("._COPYING_")
            or (name.startswith("_") and "=" not in name)
        )
        if not is_hidden and (size is None or fnmatchcase(name, pattern)):
            yield name, f"{parent}/{name}" if parent else name, size


def _read_line_range(folder: Folder, path: str, start: int, length: int) -> list[bytes]:
    """Read the lines that begin in the byte range ``(start, start + length]``, plus the first if ``start`` is 0."""
    with io.BufferedReader(folder.open(path)) as file:
        if start:
            file.seek(start)
            length -= len(file.readline(length + 1))
        content = file.read(length) + file.readline() if length >= 0 else b""
    return (
        content if start else content.removeprefix("\N{BYTE ORDER MARK}".encode())
    ).splitlines()
