"""Small-file I/O on any Hadoop-compatible file system (local, HDFS, object stores)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from learnframe.errors import SettingsError


def get_file_size(spark: SparkSession, uri: str) -> int:
    java_uri = getattr(spark._jvm, "java.net.URI")(uri)
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(java_uri)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .getFileStatus(path)
        .getLen()
    )


class Folder:
    """A directory that is created lazily on the first write."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())
        if self._files.isFile(self._at("")):
            raise SettingsError(f"{self.path} is a file, not a folder")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._at("")).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted names of the entries in a subdirectory."""
        entries = self._files.listStatus(self._at(subdir)) if self.has(subdir) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def sizes(self) -> dict[str, int]:
        """List files recursively and return their sizes in bytes, keyed by relative path."""
        root_uri = self._files.makeQualified(self._at("")).toUri()
        file_sizes = {}
        entries = self._files.listFiles(self._at(""), True)
        while entries.hasNext():
            entry = entries.next()
            file_sizes[root_uri.relativize(entry.getPath().toUri()).getPath()] = (
                entry.getLen()
            )
        return file_sizes

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        with self.drafting(name) as staging_path:
            stream = self._files.create(self._path_class(staging_path), False)
            try:
                stream.write(content)
            finally:
                stream.close()

    @contextmanager
    def drafting(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path, then rename it to ``name`` so the write appears atomic."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        yield f"{self.path}/{staging_name}"
        self.publish(staging_name, name)

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or subdirectory to ``name``, which must not already exist."""
        target = self._at(name)
        self._files.mkdirs(target.getParent())
        if self.has(name) or not self._files.rename(self._at(staging_name), target):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def discard(self, name: str) -> None:
        """Recursively delete an entry that the caller created earlier in this run."""
        self._files.delete(self._at(name), True)

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")
