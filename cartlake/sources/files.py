"""File utilities for any Hadoop-compatible file system accessible to Spark."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API for listings, renames and small marker files."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file or directory tree, or 0 if it does not exist."""
        fs, hadoop_path = self._resolve(path)
        return (
            fs.getContentSummary(hadoop_path).getLength()
            if fs.exists(hadoop_path)
            else 0
        )

    def children(self, directory: str) -> list[str]:
        """Return sorted entry names, skipping those Spark hides. Empty for a missing directory."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern such as ``table/day=*/part``."""
        fs, hadoop_path = self._resolve(pattern)
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        ]

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        fs, hadoop_path = self._resolve(path)
        if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
            raise OSError(f"cannot create {path}")
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named directory that is deleted when the context exits."""
        path = self.make_temporary_folder(parent, prefix)
        fs, hadoop_path = self._resolve(path)
        try:
            yield path
        finally:
            fs.delete(hadoop_path, True)

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        fs, destination_path = self._resolve(destination)
        if fs.exists(destination_path):
            raise FileExistsError(destination)
        fs.mkdirs(destination_path.getParent())
        if not fs.rename(self._path(source), destination_path):
            raise OSError(f"cannot move {source} to {destination}")

    def set_modified(self, path: str, epoch_millis: int) -> None:
        fs, hadoop_path = self._resolve(path)
        fs.setTimes(hadoop_path, epoch_millis, -1)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "") -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file via a temp file and rename, so partial writes are never visible."""
        directory, name = path.rsplit("/", 1)
        temp_path = f"{directory}/.{name}.draft"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path
