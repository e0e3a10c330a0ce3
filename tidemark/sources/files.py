"""File operations that Spark's readers and writers do not provide, for any file system Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Renaming to an existing path fails on HDFS but overwrites on other file systems, so serialize renames across threads.
_NAMING_LOCK = Lock()
# Folder paths allocated by this process. These are the only folders it may delete.
_OWNED_FOLDERS: set[str] = set()


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``location``, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return (
            self.exists(path)
            and self._system.getFileStatus(self._path(path)).isDirectory()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the base name of each path that matches a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path(pattern)) or ()
        ]

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if the path already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        with _NAMING_LOCK:
            if not self.exists(path) and self._system.rename(
                temp_path, self._path(path)
            ):
                return
        raise (
            FileExistsError(path)
            if self.exists(path)
            else OSError(f"could not create {path}")
        )

    def new_folder(self, parent: str, prefix: str = "") -> str:
        """Allocate a unique folder path owned by this process, without creating the folder."""
        folder = f"{parent}/{prefix}{uuid.uuid4().hex}"
        _OWNED_FOLDERS.add(folder)
        return folder

    def remove_if_own(self, folder: str) -> bool:
        """Delete a folder and return True if ``new_folder`` allocated it in this process; otherwise return False."""
        if folder not in _OWNED_FOLDERS:
            return False
        self._system.delete(self._path(folder), True)
        _OWNED_FOLDERS.discard(folder)
        return True

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Yield a unique temporary folder under the location. Only that folder is deleted on exit."""
        temp_folder = self.new_folder(self._location, "temporary-")
        self._system.mkdirs(self._path(temp_folder))
        try:
            yield temp_folder
        finally:
            self.remove_if_own(temp_folder)
