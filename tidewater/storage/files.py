"""Utilities for listing, moving and writing small files on any file system Spark is configured for."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterator

from pyspark.sql import SparkSession


def is_hidden(name: str) -> bool:
    """Return whether Spark readers ignore a file or folder with this name."""
    return name.startswith((".", "_")) or name.endswith("._COPYING_")


class Folder:
    """A folder on any Hadoop file system, such as HDFS, an object store or a local disk.

    All paths accepted and returned by its methods are relative to this folder. An instance can delete only the
    folders it created, which protects data written by other runs or programs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(root)
        self.path: str = self._root.toString()
        self._made: set[str] = set()

    @property
    def depth(self) -> int:
        """The number of segments in the folder's absolute path."""
        return self._root.depth()

    def _child(self, relative_path: str):
        return self._new_path(f"{self.path}/{relative_path}")

    def exists(self, relative_path: str = "") -> bool:
        """Return whether a file or folder exists at the path."""
        return self._fs.exists(self._child(relative_path))

    def is_folder(self, relative_path: str) -> bool:
        """Return whether the path is an existing folder."""
        return (
            self.exists(relative_path)
            and self._fs.getFileStatus(self._child(relative_path)).isDirectory()
        )

    def names(self, relative_path: str = "") -> list[str]:
        """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
        if not self.exists(relative_path):
            return []
        # Fetch the paths from the JVM as a single string; one Py4J call per entry is very slow for large listings.
        statuses = self._fs.listStatus(self._child(relative_path))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            posixpath.basename(path) for path in joined_paths.split("\0") if path
        )

    def data_files(self, relative_path: str) -> Iterator[str]:
        """Recursively yield the files Spark would read, skipping hidden files and folders (see `is_hidden`)."""
        if not self.exists(relative_path):
            return
        for status in self._fs.listStatus(self._child(relative_path)):
            name = status.getPath().getName()
            if is_hidden(name):
                continue
            if status.isDirectory():
                yield from self.data_files(f"{relative_path}/{name}")
            else:
                yield f"{relative_path}/{name}"

    def make_folder(self, relative_path: str = "") -> None:
        """Create a folder and its parents if they do not exist."""
        self._fs.mkdirs(self._child(relative_path))

    def new_folder(self, relative_path: str) -> str:
        """Create a folder and track it as owned by this instance. Raise `FileExistsError` if the path exists."""
        if self.exists(relative_path):
            raise FileExistsError(f"{self.path}/{relative_path} already exists")
        self.make_folder(relative_path)
        self._made.add(relative_path)
        return relative_path

    def remove_if_own(self, relative_path: str) -> None:
        """Delete a folder if this instance created it with `new_folder`; otherwise do nothing."""
        if relative_path in self._made:
            self._fs.delete(self._child(relative_path), True)
            self._made.remove(relative_path)

    def size(self, relative_path: str) -> int:
        """Return the total size in bytes of all files in a folder, including subfolders."""
        return self._fs.getContentSummary(self._child(relative_path)).getLength()

    def move(self, source: str, target: str) -> None:
        """Move a file or folder. Raise `FileExistsError` if the target exists."""
        if self.exists(target):
            raise FileExistsError(f"{self.path}/{target} already exists")
        destination = self._child(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._child(source), destination):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def write_text(self, relative_path: str, text: str) -> None:
        """Write a small UTF-8 text file, such as a metrics file."""
        stream = self._fs.create(self._child(relative_path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_json(self, relative_path: str, document: object) -> None:
        """Write a small JSON document, such as a report or a linear model."""
        self.write_text(relative_path, json.dumps(document, ensure_ascii=False) + "\n")

    def read_json(self, relative_path: str):
        """Read a small JSON document."""
        stream = self._fs.open(self._child(relative_path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
