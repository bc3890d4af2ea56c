"""File operations used by tables, backed by the Hadoop file system that Spark is configured with.

Replaced data is moved aside and left to the lake's retention policy. Only a `UniqueFolder`, which
generates its own name, can be deleted.
"""

import time
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Storage:
    """A file system wrapper that resolves all paths relative to `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = str(root)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path("").getFileSystem(hadoop_conf)

    def _path(self, relative_path: str):
        return self._path_class(f"{self._root}/{relative_path}")

    @cached_property
    def name(self) -> str:
        """The last component of the root path."""
        return self._path("").getName()

    def qualified_root(self) -> str:
        """Return the fully qualified root path, including its scheme, as Spark reports it."""
        return self._fs.makeQualified(self._path("")).toString()

    def exists(self, path: str = "") -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str = "") -> bool:
        return self._fs.isDirectory(self._path(path))

    def size(self, path: str = "") -> int:
        """Return the total size in bytes of the files under a path, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def age(self, path: str) -> float:
        """Return the number of seconds since a file or folder was last modified."""
        return (
            time.time()
            - self._fs.getFileStatus(self._path(path)).getModificationTime() / 1000
        )

    def make_folder(self, path: str = "") -> None:
        self._fs.mkdirs(self._path(path))

    def entries(self, folder: str = "", depth: int = 1) -> list[str]:
        """List the non-hidden paths `depth` levels below a folder, relative to that folder."""
        if not self.is_folder(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        visible_names = sorted(
            name for name in names if not name.startswith((".", "_"))
        )
        if depth <= 1:
            return visible_names
        return [
            f"{name}/{subpath}"
            for name in visible_names
            for subpath in self.entries(f"{folder}/{name}", depth - 1)
        ]

    def first_file(self, folder: str = "") -> str | None:
        """Return the relative path of the first non-hidden file at any depth under a folder, or None."""
        for name in self.entries(folder):
            if not self.is_folder(f"{folder}/{name}"):
                return name
            if subpath := self.first_file(f"{folder}/{name}"):
                return f"{name}/{subpath}"
        return None

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        target_path = self._path(target)
        if self._fs.exists(target_path):
            raise FileExistsError(f"{self._root}/{target}")
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target} in {self._root}")

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def read_bytes(self, path: str) -> bytes:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()


class UniqueFolder(Storage):
    """A randomly named folder under `parent`. It holds only its owner's files, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/{uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._fs.delete(self._path(""), True)
