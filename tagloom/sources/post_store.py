"""The stored-posts table of ``id, text, created_at``. It has no primary key."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, shiftright, zeroifnull

from tagloom.operators.lookups import lookup_join
from tagloom.sources import schemas
from tagloom.sources.growing_table import AppendableTable
from tagloom.sources.versioned import Version, VersionedTable
from tagloom.sources.workspace import stage_as_parquet

COLUMNS = ("id", "text", "created_at")
_LINEAGE_COLUMNS = ("batch_key", "loaded_by")
# Ids increase over time, so posts whose ids differ only in these low-order bits span a few days at most.
# This gives 65,536 possible partitions (``section`` values), of which a load, repair or expiry touches only a few.
_ID_RANGE_BITS = 48
# The ledger is compacted into one part when it reaches this many, which caps the number of parts a load opens.
_LEDGER_PARTS = 32


class RowFilter(NamedTuple):
    """Matches rows whose ``id`` is in the materialized DataFrame ``ids``, or for which ``condition`` is true."""

    ids: DataFrame
    condition: Column | bool = False

    def within(self, rows: DataFrame) -> DataFrame:
        """Return the matching rows, scanning ``rows`` only once."""
        ids = self.ids.select("id")
        if self.condition is False:
            return lookup_join(rows, ids, ["id"], "semi").select(rows.columns)
        flagged_ids = ids.distinct().withColumn("_listed", lit(True))
        flagged_rows = lookup_join(
            rows.withColumn("_met", self._is_met()), flagged_ids, ["id"], "left"
        )
        return flagged_rows.where("_met OR _listed").select(rows.columns)

    def outside(self, rows: DataFrame) -> DataFrame:
        return lookup_join(
            rows.where(~self._is_met()), self.ids.select("id"), ["id"], "anti"
        )

    def _is_met(self) -> Column:
        return lit(self.condition).eqNullSafe(True)


class PostStore:
    """A Parquet post store partitioned by id range. Writes are atomic: an interrupted one leaves the table unchanged.

    Rows may include the ``batch_key`` of their capture file and the name of the load, ``loaded_by``. The keys are
    recorded in a ledger that is committed together with the rows, so no file is loaded twice, even by different jobs.
    """

    def __init__(self, spark: SparkSession, path: str):
        partition_expr = shiftright(zeroifnull(col("id").cast("long")), _ID_RANGE_BITS)
        self.table = AppendableTable(
            spark,
            path,
            f"{schemas.STORED_POST_SCHEMA}, batch_key string, loaded_by string",
            partition_expr,
        )
        self._ledger = VersionedTable(spark, path, "batch_key string")

    def read(self, with_origin: bool = False) -> DataFrame:
        """Read all rows, optionally with the lineage columns ``batch_key`` and ``loaded_by``."""
        return self.table.read().select(
            *COLUMNS, *(_LINEAGE_COLUMNS if with_origin else ())
        )

    def replace(self, posts: DataFrame) -> None:
        self._commit(posts, self.table.current()._replace(parts=(), ledger=()))

    def unloaded(self, rows: DataFrame, version: Version | None = None) -> DataFrame:
        """Return the rows whose ``batch_key`` is not in the ledger."""
        ledger = (version or self.table.current()).ledger
        if not ledger or "batch_key" not in rows.columns:
            return rows
        return lookup_join(rows, self._ledger.read(ledger), ["batch_key"], "anti")

    def append(self, posts: DataFrame, **changes: object) -> None:
        """Append the posts, skipping those from already loaded files. ``changes`` sets fields of the new version."""
        base = self.table.current()
        self._commit(self.unloaded(posts, base), base._replace(**changes))

    def upsert(self, posts: DataFrame, captures: DataFrame | None = None) -> None:
        """Upsert the posts by ``id``, replacing all matching rows. Only partitions with a match are rewritten.

        Pass ``captures``, the ``batch_key`` of every capture file to mark as loaded, if some files produced no posts.
        """
        incoming = stage_as_parquet(_select_stored_columns(posts))
        base = self.table.current()
        candidates = self.table.read(base).where(
            col("section").isin(self._sections_of(incoming))
        )
        affected_partitions, retained_rows = self._without(
            candidates, RowFilter(incoming)
        )
        merged = retained_rows.unionByName(incoming, allowMissingColumns=True)
        self._commit(
            merged,
            base,
            affected_partitions,
            self.unloaded(incoming if captures is None else captures, base),
        )

    def remove(self, row_filter: RowFilter, ids: DataFrame | None = None) -> None:
        """Delete the matching rows, rewriting only the affected partitions. Their files remain marked as loaded.

        Pass the distinct ``ids`` of the matching rows, if already known, to avoid a table scan.
        """
        base = self.table.current()
        affected_partitions, retained_rows = self._without(
            self.table.read(base), row_filter, ids
        )
        if affected_partitions:
            self.table.switch_to(
                self.table.write_load(retained_rows, base, affected_partitions)
            )

    def compact(self) -> None:
        """Compact the small files left by appends into larger ones."""
        base = self.table.current()
        rows = self.table.read(base).hint("rebalance", "section")
        self.table.switch_to(self.table.write_load(rows, base._replace(parts=())))

    def _sections_of(self, rows: DataFrame) -> list[int]:
        return rows.agg(collect_set(self.table.section)).first()[0]

    def _without(
        self, rows: DataFrame, row_filter: RowFilter, ids: DataFrame | None = None
    ) -> tuple[list[int], DataFrame]:
        """Return the partitions that contain matching rows, and the non-matching rows in those partitions."""
        affected_partitions = self._sections_of(
            row_filter.within(rows) if ids is None else ids
        )
        return affected_partitions, row_filter.outside(
            rows.where(col("section").isin(affected_partitions))
        )

    def _commit(
        self,
        posts: DataFrame,
        base: Version,
        replacing: Sequence[int] = (),
        loaded: DataFrame | None = None,
    ) -> None:
        """Commit the posts to the table, and their batch keys (or those of ``loaded``, if given) to the ledger."""
        posts = _select_stored_columns(posts)
        version = self.table.write_load(posts, base, replacing)
        ledger = list(base.ledger)
        if loaded is None:
            loaded = self.table.read_last_load(version).select(posts.columns)
        if "batch_key" in loaded.columns:
            keys = loaded.select("batch_key").dropna()
            if len(ledger) >= _LEDGER_PARTS:
                keys = keys.union(self._ledger.read(ledger))
                ledger = []
            ledger.append(self._ledger.write_part(keys.distinct()))
        self.table.switch_to(version, ledger=ledger)


def _select_stored_columns(posts: DataFrame) -> DataFrame:
    return posts.select(
        *COLUMNS, *(name for name in _LINEAGE_COLUMNS if name in posts.columns)
    )
