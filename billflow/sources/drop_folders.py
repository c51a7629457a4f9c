"""List and read drop folder files on the executors.

Spark's built-in readers list files on the driver, skip empty and hidden files, and fail the whole
job if one file is missing. This module represents folders and files as DataFrame rows, and tasks
access them through PyArrow file systems: local or mounted disks, HDFS, S3, GCS and Azure. Per-file
errors are reported in the `failure` column:

- `vanished`: the file was listed but no longer exists;
- `changed`: the file was modified after listing, so it counts as a new arrival;
- `cannot_open`: the file system returned an error;
- `too_large`: the file must be read into memory in full but exceeds the size limit.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from billflow.workspace import materialize_with_metrics

_BATCH_BYTES = 16 * 2**20
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode()

_ENTRY_TYPE = pa.struct(
    {
        "path": pa.string(),
        "kind": pa.string(),
        "length": pa.int64(),
        "modified": pa.int64(),
    }
)

# Hadoop URI schemes mapped to their PyArrow equivalents.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


class _FileSystemAdapter:
    """Resolve a Hadoop URI to a PyArrow file system and convert paths between the two formats."""

    def __init__(self, path: str) -> None:
        uri_match = re.match(r"([^:]+):(?://([^/]*))?", path)
        scheme = _SCHEME_ALIASES.get(uri_match[1], uri_match[1])
        authority = uri_match[2] or ""
        self.files, base = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
        self._prefix = uri_match[0]
        self._base = base.rstrip("/")

    def inner(self, path: str) -> str:
        return self._base + path.removeprefix(self._prefix)

    def outer(self, path: str) -> str:
        return self._prefix + path.removeprefix(self._base)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list files at `root` with their `path`, `length` and `modified` (microseconds).

    Traversal is breadth-first: one Spark job per level, with its folders distributed across tasks.
    """
    folders = spark.createDataFrame(pa.table({"path": [root]}))
    files_by_level = []
    while True:
        entries, metrics = materialize_with_metrics(
            folders.mapInArrow(
                _list_paths, "path STRING, kind STRING, length BIGINT, modified BIGINT"
            ),
            folders="count_if(kind = 'folder')",
            closed="count_if(kind = 'closed')",
            example="min(IF(kind = 'closed', path, NULL))",
        )
        files_by_level.append(entries.where("kind = 'file'").drop("kind"))
        if metrics["closed"]:
            message = (
                "%(closed)d folders or names cannot be listed, such as in %(example)s"
            )
            logging.getLogger(__name__).warning(message, metrics)
        if not metrics["folders"]:
            return reduce(DataFrame.union, files_by_level)
        num_partitions = min(metrics["folders"], _get_shuffle_partitions(spark))
        folders = (
            entries.where("kind = 'folder'")
            .select("path")
            .repartition(num_partitions, "path")
        )


def open_files(listing: DataFrame, max_bytes: int) -> DataFrame:
    """Add `content` and `failure` to the output of `list_files`. Only metadata is shuffled."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = batch.select(["path", "length", "modified"]).to_pylist()
            adapter = _FileSystemAdapter(files[0]["path"])
            results = []
            buffered_bytes = 0
            for num_read, file in enumerate(files, start=1):
                results.append(_read(adapter, max_bytes, **file))
                buffered_bytes += file["length"]
                if buffered_bytes >= _BATCH_BYTES or num_read == len(files):
                    contents, failures = zip(*results)
                    yield (
                        batch[num_read - len(results) : num_read]
                        .append_column("content", pa.array(contents, pa.binary()))
                        .append_column("failure", pa.array(failures, pa.string()))
                    )
                    results, buffered_bytes = [], 0

    partitioned = (
        listing.repartition(_get_shuffle_partitions(listing.sparkSession), "path")
        if max_bytes
        else listing
    )
    return partitioned.mapInArrow(
        read_partition, f"{listing.schema.toDDL()}, content BINARY, failure STRING"
    )


def read_lines(paths: DataFrame, max_line_bytes: int) -> DataFrame:
    """Return a (`path`, `line`) row per line, splitting on line feeds like Spark's text reader.

    Each file is streamed by one task. Reading stops silently at an I/O error or an oversized line.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"]):
            for lines in filter(None, _iter_line_batches(path.as_py(), max_line_bytes)):
                yield pa.record_batch(
                    {"path": pa.repeat(path, len(lines)), "line": lines}
                )

    partitioned = paths.repartition(_get_shuffle_partitions(paths.sparkSession), "path")
    return partitioned.mapInArrow(read_partition, "path STRING, line BINARY")


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _list_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch["path"].to_pylist()
        adapter = _FileSystemAdapter(paths[0])
        for path in paths:
            yield pa.RecordBatch.from_struct_array(
                pa.array(_iter_entries(adapter, path), _ENTRY_TYPE)
            )


def _iter_entries(adapter: _FileSystemAdapter, path: str) -> Iterator[tuple]:
    try:
        infos = [adapter.files.get_file_info(adapter.inner(path))]
        if infos[0].type == fs.FileType.Directory:
            infos = adapter.files.get_file_info(
                fs.FileSelector(adapter.inner(path), True)
            )
    except OSError:
        yield path, "closed", None, None
        return
    for info in infos:
        try:
            if info.type == fs.FileType.Directory:
                yield adapter.outer(info.path), "folder", None, None
            elif info.is_file:
                yield adapter.outer(info.path), "file", *_get_file_version(info)
        except UnicodeDecodeError:
            yield path, "closed", None, None


def _get_file_version(info: fs.FileInfo) -> tuple[int, int]:
    return info.size, info.mtime_ns // 1000


def _read(
    adapter: _FileSystemAdapter, max_bytes: int, path: str, length: int, modified: int
) -> tuple[bytes | None, str | None]:
    try:
        with adapter.files.open_input_file(adapter.inner(path)) as file:
            content = file.read(length) if length <= max_bytes else None
        info_after_read = adapter.files.get_file_info(adapter.inner(path))
    except FileNotFoundError:
        return None, "vanished"
    except OSError:
        return None, "cannot_open"
    if not info_after_read.is_file:
        return None, "vanished"
    if _get_file_version(info_after_read) != (length, modified):
        return None, "changed"
    return content, "too_large" if content is None else None


def _iter_line_batches(path: str, max_line_bytes: int) -> Iterator[list[bytes]]:
    adapter = _FileSystemAdapter(path)
    try:
        with adapter.files.open_input_file(adapter.inner(path)) as file:
            remainder = file.read(len(_BYTE_ORDER_MARK)).removeprefix(_BYTE_ORDER_MARK)
            while len(remainder) <= max_line_bytes:
                chunk = file.read(_BATCH_BYTES)
                *lines, remainder = (remainder + chunk).split(b"\n")
                yield lines if chunk or not remainder else [*lines, remainder]
                if not chunk:
                    return
    except OSError:
        return
