"""Directory listing and small-file I/O via the Hadoop FileSystem API (local, HDFS, object stores)."""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def contains_files(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file or contains a non-hidden file at any depth."""
    return is_file(spark, path) or any(
        contains_files(spark, f"{path}/{name}") for name in list_directory(spark, path)
    )


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> Iterator[str]:
    """List non-hidden entry names in arbitrary order. A missing directory is treated as empty."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    names = (entry.getPath().getName() for entry in entries)
    return (name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    write_bytes(spark, folder, name, text.encode())


def write_bytes(spark: SparkSession, folder: str, name: str, content: bytes) -> str:
    """Atomically create a small file and return its URI."""
    fs, temp_path = _get_filesystem_and_path(spark, f"{folder}/.{uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    _, target_path = _get_filesystem_and_path(spark, f"{folder}/{name}")
    if not fs.rename(temp_path, target_path):
        raise OSError(f"could not write {folder}/{name}")
    return qualify_path(spark, f"{folder}/{name}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with the scheme and host Spark would use for the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


class UniqueDirectory:
    """A directory with a unique random name. These are the only paths the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._spark = spark
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)

    def move_into(self, parent: str, name: str | None = None) -> None:
        """Atomically move this directory into an existing parent directory."""
        path = f"{parent}/{name or self.name}"
        _, target = _get_filesystem_and_path(self._spark, path)
        if self._file_system.exists(target) or not self._file_system.rename(
            self._location, target
        ):
            raise OSError(f"could not move {self.path} to {path}")
        self.path, self._location = path, target

    def discard(self) -> None:
        """Delete the directory and everything this run wrote to it."""
        self._file_system.delete(self._location, True)

    def discard_on_exit(self) -> None:
        """Create the directory and mark it for deletion when the Spark application exits."""
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
