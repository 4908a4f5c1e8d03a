"""File utilities built on the Hadoop FileSystem API, so they work on any file system that Spark can read."""

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class TemporaryFolder(NamedTuple):
    """A temporary directory created by this run. This module cannot delete any other path."""

    path: str
    remove: Callable[[], object]


class FileSystem:
    """Hadoop FileSystem wrapper for listings, headers and small metadata files. Spark jobs handle all data I/O."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._java("org.apache.hadoop.fs.Path")

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a directory. The path must exist."""
        fs, hadoop_path = self._resolve(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def names(self, folder: str, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with ``prefix``, or an empty list if the directory does not exist."""
        fs, hadoop_path = self._resolve(folder)
        if not fs.exists(hadoop_path):
            return []
        entry_names = (
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )
        return sorted(name for name in entry_names if name.startswith(prefix))

    def size(self, path: str) -> int:
        """Return the size in bytes of an existing file or directory."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def first_data_file(self, folder: str) -> str | None:
        """Return the first non-empty, non-hidden file found, if any, without listing the entire directory."""
        fs, hadoop_path = self._resolve(folder)
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            status = statuses.next()
            name = status.getPath().getName()
            if not name.startswith(("_", ".")) and status.getLen() > 0:
                return f"{folder}/{name}"
        return None

    def first_line(self, path: str) -> str:
        """Read the first line of an optionally compressed UTF-8 file, without the line ending."""
        fs, hadoop_path = self._resolve(path)
        codec = self._java("org.apache.hadoop.io.compress.CompressionCodecFactory")(
            self._settings
        ).getCodec(hadoop_path)
        stream = (
            codec.createInputStream(fs.open(hadoop_path))
            if codec
            else fs.open(hadoop_path)
        )
        stream_reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
        reader = self._java("java.io.BufferedReader")(stream_reader)
        try:
            return reader.readLine() or ""
        finally:
            reader.close()

    def write_line(self, path: str, line: str) -> None:
        """Atomically create a single-line file."""
        self._write(f"{path}.draft", line, overwrite=False)
        self.rename(f"{path}.draft", path)

    def write_hint(self, path: str, line: str) -> None:
        """Overwrite a single-line hint file. Readers may see a partial write, so correctness must not depend on it."""
        self._write(path, line, overwrite=True)

    def read_hint(self, path: str) -> str:
        """Read a :meth:`write_hint` file, returning an empty string if it is missing or being written."""
        try:
            return self.first_line(path) if self.exists(path) else ""
        except Py4JJavaError:
            return ""

    def _write(self, path: str, line: str, overwrite: bool) -> None:
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, overwrite)
        try:
            stream.write(f"{line}\n".encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        fs, hadoop_path = self._resolve(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not rename {source} to {target}")

    def temporary_folder(self, parent: str, prefix: str) -> TemporaryFolder:
        """Create a uniquely named directory that is deleted when the application exits."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return TemporaryFolder(path, remove=lambda: fs.delete(hadoop_path, True))
