"""Direct file access on shared storage, for operations that Spark's readers and writers do not support."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

from tagloom.limits import BATCH_BYTES


class Folder:
    """A directory on the local file system, HDFS or an object store. Serializable, so it can be used on executors."""

    def __init__(self, spark: SparkSession, path: str):
        # Qualify the path through Hadoop so that it resolves to the same location as in Spark's readers.
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = file_system.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def _locate(self, name: str = "") -> tuple[fs.FileSystem, str]:
        file_system, root = fs.FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", self.uri), safe="/:@")
        )
        return file_system, posixpath.join(root, name) if name else root

    def create(self) -> None:
        file_system, root = self._locate()
        file_system.create_dir(root)

    def exists(self, name: str = "") -> bool:
        file_system, path = self._locate(name)
        return file_system.get_file_info(path).type != fs.FileType.NotFound

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        return sorted(
            name for name, _ in self.entries(subfolder) if not name.startswith(".")
        )

    def entries(self, subfolder: str = "") -> Iterator[tuple[str, int | None]]:
        """Yield ``(name, size)`` for each entry if the directory exists. The size is ``None`` for subdirectories."""
        file_system, path = self._locate(subfolder)
        if file_system.get_file_info(path).type == fs.FileType.Directory:
            for entry in file_system.get_file_info(fs.FileSelector(path)):
                yield entry.base_name, (
                    None if entry.type == fs.FileType.Directory else entry.size or 0
                )

    def open(self, name: str) -> NativeFile:
        file_system, path = self._locate(name)
        return file_system.open_input_file(path)

    def read(self, name: str) -> bytes:
        with self.open(name) as file:
            return file.readall()

    def remove(self, subfolder: str) -> None:
        """Delete a subdirectory. Only use this on directories that the caller created during the current run."""
        file_system, path = self._locate(subfolder)
        file_system.delete_dir(path)

    def write(self, name: str, chunks: Iterable[bytes], replace: bool = True) -> None:
        """Write to a hidden temporary file and then rename it, so readers never see a partial file.

        With ``replace=False``, raise ``FileExistsError`` if the file exists. The existence check and rename are
        atomic on local and mounted file systems; elsewhere there is a brief race window between them.
        """
        file_system, path = self._locate(name)
        parent_dir = posixpath.dirname(path)
        temp_path = posixpath.join(parent_dir, f".{uuid.uuid4().hex}")
        file_system.create_dir(parent_dir)
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            for chunk in chunks:
                stream.write(chunk)
        if replace:
            file_system.move(temp_path, path)
        elif not _rename_if_absent(file_system, temp_path, path):
            file_system.delete_file(temp_path)
            raise FileExistsError(self / name)


def _rename_if_absent(file_system: fs.FileSystem, temp_path: str, path: str) -> bool:
    """Rename ``temp_path`` to ``path`` unless ``path`` exists. Return whether the file was renamed."""
    if isinstance(file_system, fs.LocalFileSystem):
        try:
            os.link(temp_path, path)
        except FileExistsError:
            return False
        file_system.delete_file(temp_path)
    elif file_system.get_file_info(path).type == fs.FileType.NotFound:
        file_system.move(temp_path, path)
    else:
        return False
    return True


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader with micro-batches limited by ``files_per_batch`` if set, else ``BATCH_BYTES``."""
    # By default, Spark skips files more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES.of(spark))
