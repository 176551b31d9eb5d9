"""Materialize intermediate tables of multi-step jobs in shared storage and delete them once no longer needed."""

import threading
import uuid
from collections.abc import Iterable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tagloom.sources.workspace import make_unique_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A single row can be several megabytes, and by default Parquet only checks its buffer size every 100 rows.
_WIDE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def store(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``frame`` to a new directory in shared storage and read it back, so the data survives executor loss.

    The upstream shuffle files are not needed after the write, so Spark is configured to delete them immediately.
    """
    spark = frame.sparkSession
    folder = folder or make_unique_path(spark, "result")
    with _ShuffleCleanup.of(spark):
        frame.write.options(**_WIDE_ROW_WRITE_OPTIONS).parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


class _ShuffleCleanup:
    """Reference-counted context manager that enables shuffle file cleanup.

    The setting is session-wide, so with concurrent writes the first enables it and the last restores it. Any other
    query started in the meantime also has its shuffle files deleted on completion, which does not affect results.
    """

    def __init__(self, spark: SparkSession):
        self._conf = spark.conf
        self._lock = threading.Lock()
        self._writes = 0
        self._before = None

    @classmethod
    def of(cls, spark: SparkSession) -> Self:
        # Store the instance on the session: module globals are shipped to executors, and locks cannot be pickled.
        return vars(spark).setdefault("_tagloom_shuffle_removal", cls(spark))

    def __enter__(self) -> None:
        with self._lock:
            if not self._writes:
                self._before = self._conf.get(_SHUFFLE_CLEANUP_CONF)
                self._conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            self._writes += 1

    def __exit__(self, *exc_info: object) -> None:
        with self._lock:
            self._writes -= 1
            if not self._writes:
                self._conf.set(_SHUFFLE_CLEANUP_CONF, self._before)


class ScratchSpace:
    """Temporary directory for tables scoped to a ``with`` block. DataFrames that outlive it must not read them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = make_unique_path(spark, "scratch")
        self._tables: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._remove(self._folder)

    def store(self, frame: DataFrame) -> DataFrame:
        self._tables.append(store(frame, f"{self._folder}/{len(self._tables)}"))
        return self._tables[-1]

    def store_together(self, frames: Iterable[DataFrame]) -> DataFrame:
        """Materialize one or more DataFrames and return their union. Each is written before the next is requested."""
        folder = f"{self._folder}/{uuid.uuid4().hex}"
        for index, frame in enumerate(frames):
            schema = store(frame, f"{folder}/{index}").schema
        return self._spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)

    def drop(self, table: DataFrame) -> None:
        """Delete a table before the block exits. Does nothing if ``table`` was not returned by ``store``."""
        for index, stored_table in enumerate(self._tables):
            if stored_table is table:
                self._remove(f"{self._folder}/{index}")

    def _remove(self, folder: str) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
