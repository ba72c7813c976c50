"""File operations not covered by the DataFrame API, for any storage that Spark supports."""

import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop FileSystem wrapper for small-file I/O and directory listings under a root path."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._root = self._jvm.org.apache.hadoop.fs.Path(str(root))
        self._fs = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified_root(self) -> str:
        """Return the fully qualified root path, including its scheme."""
        return self._fs.makeQualified(self._root).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        path = self._path(folder)
        if not self._fs.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(path)
        )

    def files_where(
        self, predicate: Callable[[str, int], bool]
    ) -> Iterator[tuple[str, int, int]]:
        """Recursively yield the relative path, size and modification time (ms) of matching files.

        ``predicate`` is called with the path and size of every file, regardless of its name.
        """
        prefix_len = len(self.qualified_root().rstrip("/")) + 1
        folders = [self._root]
        while folders:
            for status in self._fs.listStatus(folders.pop()):
                if status.isDirectory():
                    folders.append(status.getPath())
                    continue
                path = status.getPath().toString()[prefix_len:]
                size = status.getLen()
                if predicate(path, size):
                    yield path, size, status.getModificationTime()

    def exists(self, name: str) -> bool:
        """Return whether a file or folder exists."""
        return self._fs.exists(self._path(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._path(name)):
            raise FileExistsError(self._path(name).toString())

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or folder. The destination must not already exist."""
        target = self._path(new_name)
        self._fs.mkdirs(target.getParent())
        if self.exists(new_name) or not self._fs.rename(self._path(name), target):
            raise OSError(f"cannot move {name} to {target.toString()}")

    def remove_root(self) -> None:
        """Recursively delete the root. Use only on a folder created by the current run."""
        self._fs.delete(self._root, True)

    def _path(self, name: str):
        return self._root.suffix(f"/{name}")
