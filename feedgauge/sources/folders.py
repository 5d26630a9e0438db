"""Directory operations for tables, built on the Hadoop FileSystem API."""

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_VERSIONS = 2**24


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._location = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        """Return the entry `name` in this directory."""
        return Folder(self._spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        if not self._files.exists(self._location):
            self._files.mkdirs(self._location)

    def names(self) -> Iterator[str]:
        """Yield the entry names, or nothing if the directory does not exist."""
        if self._files.exists(self._location):
            for entry in self._files.listStatus(self._location):
                yield entry.getPath().getName()

    def has(self, name: str) -> bool:
        """Return whether the entry `name` exists."""
        return self._files.exists(self._location.suffix(f"/{name}"))

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.createNewFile(self.child(name)._location)

    def write_note(self, name: str, text: str) -> None:
        """Atomically write a new version of a small metadata file."""
        versions_dir = self.child(name)
        temp_path = versions_dir.child(f"_{uuid.uuid4().hex}")._location
        stream = self._files.create(temp_path)
        stream.write(text.encode())
        stream.close()
        target = versions_dir.child(str(versions_dir._last_version() + 1))
        if not self._files.rename(temp_path, target._location):
            raise OSError(f"could not write {target.path}")

    def read_note(self, name: str) -> str | None:
        """Read the latest version of a metadata file, or return `None` if there is none."""
        versions_dir = self.child(name)
        if not (version := versions_dir._last_version()):
            return None
        stream = self._files.open(versions_dir.child(str(version))._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _last_version(self) -> int:
        """Binary search for the latest version to avoid a listing. Versions are gapless from 1."""
        return bisect_left(
            range(1, MAX_VERSIONS), True, key=lambda n: not self.has(str(n))
        )

    @contextmanager
    def scratch(self) -> Iterator["Folder"]:
        """Yield a temporary subdirectory, deleting it only if the `with` block succeeds."""
        temp_dir = self.child(uuid.uuid4().hex)
        temp_dir.create()
        yield temp_dir
        self._files.delete(temp_dir._location, True)
