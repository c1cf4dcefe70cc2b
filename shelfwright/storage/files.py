"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on the cluster's shared storage, such as HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """List the names in this folder that match a glob pattern, in sorted order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this folder that matches a glob pattern, if any."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file at this path. Fails if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: SharedPath) -> None:
        """Rename this path. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.exists(target._path.getParent()):
            self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def _matches(self, pattern: str):
        return self._system.globStatus((self / pattern)._path) or []


class TemporaryFolder:
    """A context manager that provides a unique folder under ``parent`` and deletes only that folder on exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._folder = SharedPath(spark, unique_folder(parent, prefix))

    def __enter__(self) -> str:
        return str(self._folder)

    def __exit__(self, *exc_info: object) -> None:
        self._folder._system.delete(self._folder._path, True)


def unique_folder(parent: str, prefix: str) -> str:
    """Return a path under ``parent`` that is unique across runs."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
