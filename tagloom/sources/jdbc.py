"""JDBC-backed post store, for tools that read posts from a SQL database."""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit

from tagloom.operators.lookups import lookup_join
from tagloom.sources.post_store import COLUMNS, RowFilter
from tagloom.sources.versioned import ConflictError
from tagloom.sources.workspace import stage_as_parquet

_UPLOAD_ATTEMPTS = 3
# A batch key is part of a file name, and common file systems limit names to this length.
_KEY_TYPE = "VARCHAR(255)"
_FULL_ID_RANGE = (-(2**63), 2**63 - 1)
# Maximum number of times oversized id ranges are split and recounted. Only affects how balanced read partitions are.
_MAX_RANGE_REFINEMENTS = 4


class _IdRange(NamedTuple):
    lowest: int
    highest: int
    rows: int

    def pieces(self, target_rows: float) -> list[tuple[int, int]]:
        """Return inclusive bounds of equal-width subranges of about ``target_rows`` rows, assuming uniform ids."""
        width = self.highest - self.lowest + 1
        num_splits = min(width, math.ceil(self.rows / target_rows))
        starts = (self.lowest + width * i // num_splits for i in range(num_splits + 1))
        return [(start, next_start - 1) for start, next_start in pairwise(starts)]


class _CheckedStatement(NamedTuple):
    """A SQL statement and its expected affected row count. A mismatch means the table changed since it was read."""

    statement: str
    rows: int


@dataclass(frozen=True)
class JdbcPostStore:
    """A database table of ``id, text, created_at``, read and written over at most ``connections`` connections.

    Spark commits each partition separately, so an interrupted job would leave a partial load, and a task retried
    after committing would duplicate its rows. Loads are therefore written to a staging table, validated by row
    count, and copied to the target table in one transaction.

    Rows may include the ``batch_key`` of their capture file. The same transaction adds those keys to the ledger
    ``<table>_files``, so no file is loaded twice. If concurrent loads include the same file, the ledger's primary
    key lets only the first commit; the other raises ``ConflictError`` and can be retried.
    """

    spark: SparkSession
    url: str
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self) -> DataFrame:
        """Read the table, partitioned into ``id`` ranges with similar row counts. Spark prunes unused columns."""
        id_column = self._quoted("id")
        boundaries = self._cuts()
        predicates = [
            f"{id_column} >= {low} AND {id_column} < {high}"
            for low, high in pairwise(boundaries)
        ]
        if boundaries:
            predicates = [
                f"{id_column} < {boundaries[0]} OR {id_column} IS NULL",
                *predicates,
                f"{id_column} >= {boundaries[-1]}",
            ]
        properties = {"fetchsize": "10000", **self.properties}
        return self.spark.read.jdbc(
            self.url, self.table, predicates=predicates or None, properties=properties
        )

    @property
    def ledger(self) -> str:
        return f"{self.table}_files"

    def unloaded(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ``batch_key`` is not in the ledger."""
        if "batch_key" not in rows.columns or not self._exists(self.ledger):
            return rows
        loaded_keys = stage_as_parquet(
            self._reader().load(
                dbtable=self.ledger, customSchema="batch_key string", fetchsize=10_000
            )
        )
        return lookup_join(rows, loaded_keys, ["batch_key"], "anti")

    def replace(self, posts: DataFrame) -> None:
        self._load(posts, self._clear_ledger, f"DELETE FROM {self.table}")

    def append(self, posts: DataFrame) -> None:
        """Append the posts, skipping those from files that are already loaded."""
        self._load(self.unloaded(posts))

    def upsert(self, posts: DataFrame, captures: DataFrame | None = None) -> None:
        """Upsert the posts by ``id`` in one transaction, replacing all matching rows without fetching stored posts.

        Pass ``captures``, the ``batch_key`` of every capture file to mark as loaded, if some files produced no posts.
        """
        incoming = stage_as_parquet(_with_batch_key(posts))
        with self._deletion(incoming) as delete_sql:
            self._commit(
                incoming,
                self.unloaded(incoming if captures is None else captures),
                delete_sql,
            )

    def remove(self, row_filter: RowFilter, ids: DataFrame | None = None) -> None:
        """Delete the matching rows in one transaction. Their files remain marked as loaded.

        The table has no primary key, so all rows of an affected id are deleted and the non-matching ones reinserted.
        If another job changes their count concurrently, this raises ``ConflictError`` and can be retried.
        ``ids`` optionally supplies the precomputed distinct ids of the matching rows.
        """
        rows = stage_as_parquet(self.read())
        if ids is None:
            ids = stage_as_parquet(row_filter.within(rows).select("id").distinct())
        if ids.isEmpty():
            return
        affected = lookup_join(rows, ids, ["id"], "semi")
        null_clause = ""
        if not ids.where("id IS NULL").isEmpty():
            affected = affected.unionByName(rows.where("id IS NULL"))
            null_clause = f" OR {self._quoted('id')} IS NULL"
        with self._deletion(ids) as delete_sql:
            self._load(
                row_filter.outside(affected),
                _CheckedStatement(delete_sql + null_clause, affected.count()),
            )

    def _cuts(self) -> list[int]:
        """Return the ``id`` partition boundaries that balance rows across connections. Counts run in the database.

        Equal-width ranges are prone to skew: a single outlier id would put all the other rows in one task.
        """
        if self.connections < 2 or not (ranges := self._counted([_FULL_ID_RANGE])):
            return []
        target_rows = ranges[0].rows / self.connections
        for _ in range(_MAX_RANGE_REFINEMENTS):
            if oversized := [
                r for r in ranges if r.rows > target_rows / 2 and r.lowest < r.highest
            ]:
                subranges = self._counted(
                    [bounds for r in oversized for bounds in r.pieces(target_rows / 4)]
                )
                ranges = sorted(
                    [*subranges, *(r for r in ranges if r not in oversized)]
                )
        ranges_by_offset = dict(
            zip(accumulate((r.rows for r in ranges), initial=0), ranges)
        )
        boundary_offsets = (
            min(ranges_by_offset, key=lambda offset: abs(offset - i * target_rows))
            for i in range(1, self.connections)
        )
        return [ranges_by_offset[offset].lowest for offset in boundary_offsets]

    def _counted(self, bounds: Sequence[tuple[int, int]]) -> list[_IdRange]:
        """Return the min id, max id and row count of each non-empty range in ``bounds``, using a single scan."""
        id_column = self._quoted("id")
        cases = " ".join(
            f"WHEN {id_column} BETWEEN {low} AND {high} THEN {n}"
            for n, (low, high) in enumerate(bounds)
        )
        subquery = (
            f"SELECT {id_column}, CASE {cases} ELSE -1 END AS piece FROM {self.table}"
        )
        aggregates = (
            f"min({id_column}) AS lowest, max({id_column}) AS highest, count(*) AS held"
        )
        query = f"SELECT {aggregates} FROM ({subquery}) placed WHERE piece >= 0 GROUP BY piece"
        return [
            _IdRange(*map(int, row))
            for row in self._reader().load(query=query).collect()
        ]

    @property
    def _clear_ledger(self) -> str:
        return f"DELETE FROM {self.ledger}"

    def _load(self, posts: DataFrame, *pre_statements: str | _CheckedStatement) -> None:
        posts = stage_as_parquet(_with_batch_key(posts))
        self._commit(posts, posts, *pre_statements)

    def _commit(
        self,
        posts: DataFrame,
        loaded: DataFrame,
        *pre_statements: str | _CheckedStatement,
    ) -> None:
        """Run ``pre_statements``, record the batch keys of ``loaded`` and insert the posts, all in one transaction."""
        rows = posts.select(*COLUMNS)
        keys = loaded.select("batch_key").dropna().distinct()
        self._upload(rows.limit(0), self.table)
        if not self._exists(self.ledger):
            self._transact(
                f"CREATE TABLE {self.ledger} ({self._quoted('batch_key')} {_KEY_TYPE} PRIMARY KEY)"
            )
        with self._insertion(keys, self.ledger) as insert_keys, self._insertion(
            rows, self.table
        ) as insert_rows:
            try:
                self._transact(*pre_statements, insert_keys, insert_rows)
            except Py4JJavaError as error:
                if (
                    self._clear_ledger not in pre_statements
                    and self.unloaded(keys).count() < keys.count()
                ):
                    raise ConflictError(
                        f"Another load has brought some of these files to {self.table}"
                    ) from error
                raise

    @contextmanager
    def _insertion(self, rows: DataFrame, target_table: str) -> Iterator[str]:
        """Stage the rows and yield the statement that inserts them into ``target_table``."""
        columns = ", ".join(map(self._quoted, rows.columns))
        with self._staged(rows) as staging_table:
            yield f"INSERT INTO {target_table} ({columns}) SELECT {columns} FROM {staging_table}"

    @contextmanager
    def _deletion(self, rows: DataFrame) -> Iterator[str]:
        """Stage the ids of the rows and yield the statement that deletes stored posts with a matching ``id``."""
        id_column = self._quoted("id")
        with self._staged(rows.select("id").dropna().distinct()) as staging_table:
            self._transact(
                f"CREATE UNIQUE INDEX {staging_table}_id ON {staging_table} ({id_column})"
            )
            yield f"DELETE FROM {self.table} WHERE {id_column} IN (SELECT {id_column} FROM {staging_table})"

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        """Write the rows to a staging table, verify the row count and yield its name. The table is dropped on exit."""
        expected_count = rows.count()
        staging_table = f"{self.table}_load_{uuid.uuid4().hex[:8]}"
        self._upload(rows.limit(0), staging_table)
        try:
            for _ in range(_UPLOAD_ATTEMPTS):
                self._upload(rows, staging_table)
                if (
                    self._ask(f"SELECT count(*) AS uploaded FROM {staging_table}")[0]
                    == expected_count
                ):
                    yield staging_table
                    return
                self._transact(f"DELETE FROM {staging_table}")
            raise RuntimeError(
                f"Retried tasks doubled rows in {_UPLOAD_ATTEMPTS} uploads; {self.table} is unchanged"
            )
        finally:
            self._transact(f"DROP TABLE {staging_table}")

    def _upload(self, rows: DataFrame, table: str) -> None:
        """Append the rows to a table, creating it if it does not exist."""
        type_options = (
            {"createTableColumnTypes": f"batch_key {_KEY_TYPE}"}
            if "batch_key" in rows.columns
            else {}
        )
        writer = rows.write.options(
            batchsize=10_000, numPartitions=self.connections, **type_options
        )
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def _exists(self, table: str) -> bool:
        """Check whether a table exists by querying it, as Spark's JDBC writer does."""
        with self._connection() as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT 1 FROM {table} WHERE 1 = 0"
                )
            except Py4JJavaError:
                return False
        return True

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(url=self.url, **self.properties)

    def _ask(self, query: str) -> tuple:
        return self._reader().load(query=query).first()

    def _quoted(self, column: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    def _transact(self, *statements: str | _CheckedStatement) -> None:
        with self._connection() as connection:
            for statement in statements:
                if isinstance(statement, str):
                    connection.createStatement().executeUpdate(statement)
                elif (
                    connection.createStatement().executeLargeUpdate(statement.statement)
                    != statement.rows
                ):
                    raise ConflictError(
                        f"Another job has changed {self.table} since it was read"
                    )
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator:
        """Yield a JDBC connection with autocommit disabled. Uncommitted changes are rolled back on exit."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


def _with_batch_key(posts: DataFrame) -> DataFrame:
    batch_key = (
        col("batch_key") if "batch_key" in posts.columns else lit(None).cast("string")
    )
    return posts.select(*COLUMNS, batch_key.alias("batch_key"))
