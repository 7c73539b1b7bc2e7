"""Minimal file system helpers that work on any file system Spark can read."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession

from venuemill.jvm import get_hadoop_configuration, get_java_class


class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    @cached_property
    def _path(self):
        return get_java_class(self.spark, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(get_hadoop_configuration(self.spark))

    def absolute(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def holds_data(self) -> bool:
        """Return whether this is a file, or a folder with entries that Spark would not skip as hidden."""
        return self._files.isFile(self._path) or bool(
            self._files.globStatus((self / "[!_.]*")._path)
        )

    def names(self) -> list[str]:
        """List the entry names in this folder, excluding dotfiles. Return an empty list if it does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else None
        if not statuses:
            return []
        # Fetch one ``{path,path}`` string, because a Py4J call per entry would take seconds for a long commit history.
        paths = get_java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined_paths = get_java_class(
            self.spark, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        names = f",{joined_paths[1:-1]}".split(f",{paths[0].getParent().toString()}/")[
            1:
        ]
        return [name for name in names if not name.startswith(".")]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def size(self) -> int:
        """Return the total size of this file or folder in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def create_file(self, text: str = "") -> None:
        """Create a file atomically. Raise an error if it already exists."""
        temp_file = Location(
            self.spark, f"{self.uri.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: Location) -> None:
        """Rename this file or folder to ``target``, which must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Cannot rename {self.uri} to {target.uri}.")


class TemporaryFolder(Location):
    """A new, randomly named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, f"{parent.uri}/venuemill-{uuid.uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
