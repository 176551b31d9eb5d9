"""A partitioned Parquet table with atomic loads whose cost does not grow with the number of previous loads.

Rows are stored under ``load=<number>/section=<number>``. The version file stays small because it records which load
numbers are valid instead of listing every load or file. A read is a scan filtered on the two partition columns.
"""

from collections.abc import Collection
from contextlib import suppress
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.types import LongType

from tagloom.functions.columns import dictionary
from tagloom.sources.versioned import Version, VersionedFolder


class AppendableTable(VersionedFolder):
    """A versioned Parquet table whose sections can be overwritten independently.

    ``section`` is the partition expression that assigns each row to a section. It must have a bounded range.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, section: Column | None = None
    ):
        super().__init__(spark, path)
        self.schema = schema
        self.section = lit(0) if section is None else section

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version (the current one by default), including the ``section`` column."""
        version = version or self.current()
        if not version.parts:
            return self.spark.createDataFrame([], f"{self.schema}, section long").limit(
                0
            )
        min_load = zeroifnull(
            dictionary(version.rewritten, LongType())(col("section").cast("string"))
        )
        is_visible = col("load").between(min_load, version.last_load) & ~col(
            "load"
        ).isin(list(version.void_loads))
        return (
            self._scan(*version.parts, "load long, section long")
            .where(is_visible)
            .drop("load")
        )

    def read_last_load(self, version: Version) -> DataFrame:
        """Read only the rows added by ``version``, without listing the files of earlier loads."""
        return self._scan(
            f"{version.parts[0]}/load={version.last_load}", "section long"
        )

    def write_load(
        self, df: DataFrame, base_version: Version, replacing: Collection[int] = ()
    ) -> Version:
        """Stage ``df`` as a new load on top of ``base_version``, superseding the sections in ``replacing``.

        The rows become visible once the returned version is committed with ``switch_to``. If ``base_version``
        has no parts, the table starts from empty.
        """
        if not base_version.parts:
            base_version = base_version._replace(
                parts=[self.new_part()], last_load=0, void_loads=(), rewritten={}
            )
        load_id = self._claim_load(*base_version.parts, base_version.last_load + 1)
        writer = df.withColumn("section", self.section).write.partitionBy("section")
        writer.parquet(
            self.folder / f"{base_version.parts[0]}/load={load_id}", mode="append"
        )
        return base_version._replace(
            last_load=load_id,
            void_loads=[
                *base_version.void_loads,
                *range(base_version.last_load + 1, load_id),
            ],
            rewritten={
                **base_version.rewritten,
                **{str(section): load_id for section in replacing},
            },
        )

    def unused_parts(self) -> list[str]:
        """Return the paths of replaced parts, sections of uncommitted (void) loads, and superseded sections."""
        version, unused_paths = self.current(), []
        for part in version.parts:
            for load_id in range(1, version.last_load + 1):
                load_dir = f"{part}/load={load_id}"
                stale_sections = {
                    f"section={section}"
                    for section, min_load in version.rewritten.items()
                    if min_load > load_id
                }
                section_dirs = (
                    name
                    for name in self.folder.names(load_dir)
                    if name.startswith("section=")
                )
                unused_paths += [
                    f"{load_dir}/{name}"
                    for name in section_dirs
                    if name in stale_sections or load_id in version.void_loads
                ]
        return [*super().unused_parts(), *(self.folder / name for name in unused_paths)]

    def _claim_load(self, part: str, start_id: int) -> int:
        """Reserve the lowest load ID at or above ``start_id`` that no other writer, active or stopped, has claimed."""
        for load_id in count(start_id):
            with suppress(FileExistsError):
                self.folder.write(f"{part}/load={load_id}/_CLAIMED", [], replace=False)
                return load_id

    def _scan(self, subfolder: str, partition_schema: str) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, {partition_schema}").parquet(
            self.folder / subfolder
        )
