"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on the Hadoop file system resolved from `path`. Name arguments are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def has_file(self, name: str) -> bool:
        return self._system.isFile(self._at(name))

    def paths(self, pattern: str) -> Iterator[str]:
        """Return the full paths that match a glob pattern, in descending order."""
        statuses = self._system.globStatus(self._at(pattern)) or []
        return (
            statuses[index].getPath().toString()
            for index in reversed(range(len(statuses)))
        )

    def names(self, pattern: str) -> Iterator[str]:
        """Return the base names of the paths that match a glob pattern, in descending path order."""
        return (path.rpartition("/")[2] for path in self.paths(pattern))

    def files(self, name: str) -> list[str]:
        """Recursively list the files in a subdirectory, relative to it. Return an empty list if it is missing."""
        file_paths = []
        for status in self._system.listStatus(self._at(name)) if self.has(name) else []:
            entry = status.getPath().getName()
            file_paths += (
                [entry]
                if status.isFile()
                else [f"{entry}/{file}" for file in self.files(f"{name}/{entry}")]
            )
        return file_paths

    def delete(self, name: str) -> None:
        """Recursively delete a file or directory. Use only on paths created by the running job."""
        self._system.delete(self._at(name), True)

    def make(self, name: str) -> None:
        self._system.mkdirs(self._at(name))

    def rename(self, name: str, new_name: str) -> None:
        target = self._at(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._at(name), target
        ):
            raise OSError(
                f"Cannot create {self.path}/{new_name}; is another job writing there?"
            )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._at(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a staging subdirectory that Spark's readers ignore, and delete it on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        self.make(name)
        try:
            yield name
        finally:
            self.delete(name)
