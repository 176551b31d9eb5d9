"""Versioned outputs with atomic commits. Data from earlier versions is never deleted.

Overwriting or appending to a plain folder leaves partial output if the job fails. Here every write goes to a new
subfolder, a *part*, and becomes visible only once a small version file lists it. Commits use optimistic concurrency:
each names its base version, and if another writer has committed first, it raises ``ConflictError`` and can be retried.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tagloom.sources.folders import Folder

_VERSIONS_DIR = "_versions"
# Stores a recent version number, to avoid listing all version files.
_VERSION_HINT_FILE = f"{_VERSIONS_DIR}/.recent"


class Version(NamedTuple):
    number: int = 0
    #: The parts, or subfolders of parts, that contain this version's data.
    parts: Sequence[str] = ()
    #: The id of the last micro-batch written by a stream, used to detect replayed batches.
    last_batch: int = -1
    #: The parts that record which input files have been loaded.
    ledger: Sequence[str] = ()
    #: For an ``AppendableTable``: the latest load, earlier loads that were never committed, and a mapping from each
    #: rewritten partition (``section``) to the load that rewrote it.
    last_load: int = 0
    void_loads: Sequence[int] = ()
    rewritten: Mapping[str, int] = {}


class ConflictError(RuntimeError):
    """Raised when another writer modified the output concurrently. The failed change has no effect."""


class VersionedFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def current(self) -> Version:
        """Return the latest version, or an empty version if nothing has been committed."""
        number = (
            int(self.folder.read(_VERSION_HINT_FILE))
            if self.folder.exists(_VERSION_HINT_FILE)
            else 0
        )
        if not self.folder.exists(_get_version_path(number)):
            number = max(
                (
                    int(name.removesuffix(".json"))
                    for name in self.folder.names(_VERSIONS_DIR)
                ),
                default=0,
            )
        while self.folder.exists(_get_version_path(number + 1)):
            number += 1
        return (
            Version(**json.loads(self.folder.read(_get_version_path(number))))
            if number
            else Version()
        )

    @property
    def checkpoint_path(self) -> str:
        """The checkpoint location of the stream that writes this output, colocated so that the two stay together."""
        return self.folder / "_checkpoint"

    def new_part(self) -> str:
        """Return a unique subfolder name for the next version's data."""
        return f"part={self.current().number + 1:09d}-{uuid.uuid4().hex[:8]}"

    def switch_to(self, base: Version, **changes: object) -> None:
        """Commit ``base`` with ``changes`` as the next version, whose ``parts`` must already be fully written.

        This is the only step that is visible to readers.
        """
        version = base._replace(number=base.number + 1, **changes)
        content = json.dumps(version._asdict()).encode()
        try:
            self.folder.write(
                _get_version_path(version.number), [content], replace=False
            )
        except FileExistsError:
            raise ConflictError(
                f"{self.folder.uri} is no longer at version {base.number}"
            ) from None
        self.folder.write(_VERSION_HINT_FILE, [str(version.number).encode()])

    def unused_parts(self) -> list[str]:
        """Return the paths of superseded and orphaned parts, for a retention job to delete once no reader uses them."""
        current = self.current()
        next_part_prefix = self.new_part().split("-")[0]
        in_use = {part.split("/")[0] for part in (*current.parts, *current.ledger)}
        return [
            self.folder / name
            for name in self.folder.names()
            if "part=" < name < next_part_prefix and name not in in_use
        ]


def _get_version_path(number: int) -> str:
    return f"{_VERSIONS_DIR}/{number:09d}.json"


class VersionedTable(VersionedFolder):
    """A versioned Parquet table. Columns of ``schema`` may be stored as ``name=value`` partitions within a part."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self.schema = schema

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the given parts, or the current version by default."""
        paths = [
            self.folder / part
            for part in (self.current().parts if parts is None else parts)
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(f"{self.schema}, part string").option(
            "basePath", self.folder.uri
        )
        return reader.parquet(*paths).drop("part")

    def write_part(self, df: DataFrame) -> str:
        """Write ``df`` to a new, uncommitted part and return its name."""
        part = self.new_part()
        df.write.parquet(self.folder / part)
        return part

    def commit(
        self,
        df: DataFrame,
        base: Version | None = None,
        keep: Sequence[str] = (),
        **changes: object,
    ) -> None:
        """Commit ``df`` and the ``keep`` parts of ``base`` (default: the current version) as the new table contents."""
        base = base or self.current()
        self.switch_to(base, parts=[*keep, self.write_part(df)], **changes)


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> str:
    """Call ``write_fn`` with a new folder, atomically publish it as the output at ``path``, and return that folder."""
    output = VersionedFolder(spark, path)
    base, part = output.current(), output.new_part()
    write_fn(output.folder / part)
    output.switch_to(base, parts=[part])
    return output.folder / part


def resolve_published_path(spark: SparkSession, path: str) -> str:
    """Return the current data folder of an output written by ``publish``. Any other path is returned unchanged."""
    output = VersionedFolder(spark, path)
    return next((output.folder / part for part in output.current().parts), path)
