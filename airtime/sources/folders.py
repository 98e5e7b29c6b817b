"""File system operations that DataFrame readers and writers don't provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class UnknownSchemeError(ValueError):
    """No file system is configured for a path's URI scheme."""


def get_hadoop_conf(spark: SparkSession):
    """Return the Hadoop configuration with session settings applied, as Spark's readers use it."""
    return spark._jsparkSession.sessionState().newHadoopConf()


class Folder:
    """A folder on any file system available through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = self._hadoop("Path")
        root = self._path_class(path)
        try:
            self._fs = root.getFileSystem(get_hadoop_conf(spark))
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                != "UnsupportedFileSystemException"
            ):
                raise
            raise UnknownSchemeError(
                f"the session has no file system for {path}"
            ) from None
        self.path: str = self._fs.makeQualified(root).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _hadoop(self, class_name: str):
        return getattr(self._jvm, f"org.apache.hadoop.fs.{class_name}")

    def _at(self, name: str):
        return self._path_class(self / name)

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._fs.exists(self._at(name))

    def names(self, subfolder: str) -> list[str]:
        """List the names of the entries in a subfolder."""
        paths = self._hadoop("FileUtil").stat2Paths(
            self._fs.listStatus(self._at(subfolder))
        )
        # Join the paths in the JVM to avoid several Py4J round trips per entry.
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def partitions(self, subfolder: str, depth: int) -> list[str]:
        """List the leaf ``column=value`` partition folders that Spark wrote under a subfolder."""
        if not depth:
            return [subfolder]
        children = (
            f"{subfolder}/{name}" for name in self.names(subfolder) if "=" in name
        )
        return [
            folder for child in children for folder in self.partitions(child, depth - 1)
        ]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a UTF-8 text file with :meth:`create_file`."""
        return self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> bool:
        """Atomically create a small file. Return False if it already exists."""
        parent, _, _ = name.rpartition("/")
        temp_name = f"{parent}/.draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self.rename(temp_name, name)

    def rename(self, src: str, dst: str) -> bool:
        """Rename a file or subfolder. Return False if the destination already exists."""
        renamed = not self.has(dst) and self._fs.rename(self._at(src), self._at(dst))
        if not renamed and not self.has(dst):
            raise OSError(f"{self / src} couldn't be renamed to {dst}")
        return renamed

    def create(self, name: str) -> str:
        """Create a subfolder and return its path."""
        self._fs.mkdirs(self._at(name))
        return self / name

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        path = self.create(name)
        self._fs.deleteOnExit(self._at(name))
        return path

    @contextmanager
    def working_folder(self, prefix: str) -> Iterator[str]:
        """Yield a new, uniquely named subfolder and delete it when the context exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        path = self.create(name)
        try:
            yield path
        finally:
            self._fs.delete(self._at(name), True)


def create_output_folder(spark: SparkSession, path: str) -> Folder:
    """Create an output folder. Raise if it isn't empty; existing contents are never deleted."""
    folder = Folder(spark, path)
    folder.create("")
    if folder.names(""):
        raise FileExistsError(f"{folder.path} isn't empty")
    return folder
