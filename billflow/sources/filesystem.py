"""Lightweight file and metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or directory on a file system accessible to Spark.

    Only `write_files` transfers bulk data, streaming it through a fixed buffer in the driver JVM.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def absolute(self) -> str:
        """The fully qualified path, including its scheme, as accepted by Spark's readers."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def mounted(self) -> str | None:
        """The OS path if this location is on a local or mounted disk, otherwise `None`."""
        match = re.fullmatch(r"file:(?://[^/]*)?(/.*)", self.absolute, re.DOTALL)
        return match[1] if match else None

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """List the entry names in this directory. Intended for small directories only."""
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def length_and_time(self) -> tuple[int, int]:
        """Return the file's size in bytes and its modification time in epoch microseconds."""
        status = self._fs.getFileStatus(self._path)
        return status.getLen(), 1000 * status.getModificationTime()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write `text` to a new file. Fails if the file already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(text.encode())

    def write_files(self, source_paths: Iterable[str]) -> None:
        """Concatenate `source_paths` in order into a new file. Fails if the file already exists."""
        copy_bytes = getattr(self._spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
        with closing(self._fs.create(self._path, False)) as output_stream:
            for source in (Location(self._spark, path) for path in source_paths):
                with closing(source._fs.open(source._path)) as input_stream:
                    copy_bytes(input_stream, output_stream, self._fs.getConf(), False)

    def rename(self, target: str) -> None:
        """Move to `target` without overwriting. Raises `FileExistsError` if it already exists."""
        destination = Location(self._spark, target)
        if destination.exists():
            raise FileExistsError(f"{target} exists already")
        if not self._fs.rename(self._path, destination._path):
            raise OSError(f"cannot move {self.absolute} to {target}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
