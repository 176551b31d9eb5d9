"""Processing status of each capture file, from the latest run and any subsequent backfills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from tagloom.sources.versioned import VersionedTable

PROCESSED = "processed"
SKIPPED = "skipped"
FAILED = "failed"

_COLUMNS = ("file_name", "batch_key", "daily_status", "status", "reason")


class RunRecord:
    """One row per file: its ``daily_status`` from the run, its current ``status``, and that status's ``reason``."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, ", ".join(f"{name} string" for name in _COLUMNS)
        )

    def read(self) -> DataFrame:
        if not self.table.current().parts:
            raise FileNotFoundError(
                f"No run has been recorded in {self.table.folder.uri}"
            )
        return self.table.read()

    def pending(self) -> DataFrame:
        """Return the files whose current status is skipped or failed."""
        return self.read().where(col("status") != PROCESSED)

    def save_run(self, files: DataFrame, failures: DataFrame) -> None:
        """Overwrite the record with all ``files``, deriving status from ``skip_reason`` and any failure ``error``."""
        status = (
            when(isnotnull("skip_reason"), SKIPPED)
            .when(isnotnull("error"), FAILED)
            .otherwise(PROCESSED)
        )
        status_columns = {
            "daily_status": status,
            "status": status,
            "reason": coalesce("skip_reason", "error"),
        }
        self.table.commit(
            files.join(failures, "file_name", "left")
            .withColumns(status_columns)
            .select(*_COLUMNS)
        )

    def save_backfill(self, failures: DataFrame) -> None:
        """Mark all files as processed, except those with an ``error`` in ``failures``."""
        status_columns = {
            "status": when(isnull("error"), PROCESSED).otherwise(FAILED),
            "reason": col("error"),
        }
        self.table.commit(
            self.read()
            .join(failures, "file_name", "left")
            .withColumns(status_columns)
            .select(*_COLUMNS)
        )
