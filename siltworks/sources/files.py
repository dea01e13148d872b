"""Basic file operations on any file system that Spark is configured to access."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on a Hadoop-compatible file system. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @cached_property
    def uri(self) -> str:
        """The normalized, fully qualified URI of the directory."""
        return self._system.makeQualified(self._path_class(self.path)).toString()

    def _locate(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._locate(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted names of the non-hidden entries in a subdirectory."""
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._locate(name))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a subdirectory."""
        return self._system.getContentSummary(self._locate(name)).getLength()

    def remove(self) -> None:
        """Delete the directory recursively. Use only on a directory the caller just created."""
        self._system.delete(self._path_class(self.path), True)

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file. The file must not already exist."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._system.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(
            self._locate(temp_name), self._locate(name)
        ):
            raise FileExistsError(
                f"cannot publish {self.path}/{name}: is another writer at work?"
            )
