"""Parse large CSV files into records in parallel, with multiple tasks per file.

Spark's text scan gives each task the lines of a split, but a task cannot know whether its first
line is inside a quoted field or how many records precede it. Files are therefore read in two passes:

1. Summarize each split for both possible initial quote states: whether it ends inside quotes, and
   how many records end in it. A prefix sum over the summaries gives each split's actual start state.
2. Join each split's lines into numbered records, within the task that reads them.

No text is shuffled, so callers can mask it before it is written to disk. The exception is a record
with a quoted line break on a split boundary, whose fragments are encrypted before being shuffled.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from operator import itemgetter
from typing import Any, NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from billflow.functions.csv_text import ends_inside_quotes
from billflow.functions.sealing import generate_key, encrypt, decrypt
from billflow.session import copy_session
from billflow.sources.drop_folders import read_lines
from billflow.sources.export_files import FILE_COLUMNS
from billflow.sources.filesystem import escape_glob

# A record must fit in a task's memory, so a file with a larger record may be rejected.
MOST_RECORD_BYTES = 256 * 2**20

# Spark skips file names starting with `_` or `.`, and Hadoop treats a colon as a scheme separator.
_UNSUPPORTED_PATH_PATTERN = re.compile(r"/[_.][^/]*\Z|(?<![:/])/.*:", re.DOTALL)

# Line metadata is bit-packed into one integer, since transferring rows to Python has a per-column
# cost. From the lowest bit: ends inside quotes when starting outside; ends inside quotes when
# starting inside; invalid UTF-8; length; checksum.
_OPENS, _STAYS, _NOT_UTF8 = 1, 2, 4
_LENGTH_BIT, _CHECKSUM_BIT = 3, 32

_SPLIT_SUMMARY_SCHEMA = """
    split STRING, lines BIGINT, bytes BIGINT, checksum BIGINT, is_utf8 BOOLEAN,
    ends_inside ARRAY<BOOLEAN>, records ARRAY<BIGINT>
"""
_BLOCK_SCHEMA = (
    "file_id BIGINT, rows_before BIGINT, piece BIGINT, records ARRAY<STRING>"
)


class _SplitStart(NamedTuple):
    """Parser state at the start of a split, plus the split's statistics from the first pass."""

    file_id: int
    offset: int
    rows_before: int
    inside_quotes: bool
    lines: int
    checksum: int
    lacks_line_end: bool


def scan_in_splits(files: DataFrame) -> DataFrame:
    """Read `files` as blocks (see `csv_statements`). Requires `path`, `length` and `failure`.

    A file that cannot be read to its listed length gets the problem `incomplete`. A file that
    changes between the two passes fails the job that consumes the result. One row per file and per
    split is collected to the driver, which is no more than Spark holds to plan the scan.
    """
    spark = files.sparkSession
    listing = files.select(*FILE_COLUMNS, "path", "length", "failure")
    metadata = listing.toArrow()
    readable_files = [file for file in metadata.to_pylist() if file["failure"] is None]
    starts, problems = {}, {}
    if readable_files:
        lines = _read_split_lines(spark, [file["path"] for file in readable_files])
        summaries = _summaries(lines)
        for file in readable_files:
            problem, file_starts = _compute_split_starts(
                file, summaries.get(_normalize_path(file["path"]), [])
            )
            problems[file["file_id"]] = problem
            starts |= {} if problem else file_starts

    scan_problems = pa.array(
        map(problems.get, metadata["file_id"].to_pylist()), pa.string()
    )
    scanned_ids = pa.array({start.file_id for start in starts.values()}, pa.int64())
    metadata = metadata.append_column(
        "problem", pc.coalesce(metadata["failure"], scan_problems)
    )
    metadata = metadata.append_column(
        "has_records", pc.is_in(metadata["file_id"], scanned_ids)
    )
    schema = f"{listing.schema.toDDL()}, problem STRING, has_records BOOLEAN"
    metadata_df = spark.createDataFrame(metadata, schema)
    empty_blocks = metadata_df.where("NOT has_records").selectExpr(
        *FILE_COLUMNS,
        "problem",
        "0L AS rows_before",
        "CAST(NULL AS ARRAY<STRING>) AS records",
    )
    if not starts:
        return empty_blocks
    blocks = _assemble_blocks(lines, starts).join(F.broadcast(metadata_df), "file_id")
    return blocks.select(*empty_blocks.columns).union(empty_blocks)


def _read_split_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each `line` with its bit-packed `marks` and its split's `file` and `start` offset."""
    unsupported_paths = [
        path for path in paths if _UNSUPPORTED_PATH_PATTERN.search(path)
    ]
    supported_paths = [
        escape_glob(path)
        for path in paths
        if not _UNSUPPORTED_PATH_PATTERN.search(path)
    ]
    scans = []
    if supported_paths:
        reader = _fixed_splits_session(spark).read.options(
            lineSep="\n", recursiveFileLookup=True
        )
        reader.option(
            "mapreduce.input.linerecordreader.line.maxlength", MOST_RECORD_BYTES
        )
        text_df = reader.text(supported_paths)
        scans.append(
            text_df.select("_metadata.file_path", "_metadata.file_block_start", "value")
        )
    if unsupported_paths:
        fallback_df = read_lines(
            spark.createDataFrame(pa.table({"path": unsupported_paths})),
            MOST_RECORD_BYTES,
        )
        scans.append(
            fallback_df.selectExpr("replace(path, '%', '%25')", "0L", "string(line)")
        )
    marks_sql = f"""
        IF({ends_inside_quotes("line")}, {_OPENS}, 0)
        | IF({ends_inside_quotes("line", starts_inside=True)}, {_STAYS}, 0)
        | shiftleft(bigint(octet_length(line)), {_LENGTH_BIT})
        | shiftleft(crc32(line), {_CHECKSUM_BIT})
    """
    lines = reduce(DataFrame.union, scans).toDF("file", "start", "line")
    return lines.withColumn("marks", F.expr(marks_sql))


def _fixed_splits_session(spark: SparkSession) -> SparkSession:
    """Return a session whose split boundaries stay stable as executors are added or removed."""
    conf_key = "spark.sql.files.minPartitionNum"
    min_partitions = spark.conf.get(conf_key, None) or str(
        spark.sparkContext.defaultParallelism
    )
    return copy_session(spark, {conf_key: min_partitions})


def _normalize_path(path: str) -> str:
    return path.replace(":///", ":/", 1)


def _summaries(lines: DataFrame) -> dict[str, list[Row]]:
    """Run the first pass and return split summaries keyed by file path and sorted by offset."""
    marks_sql = f"marks | IF(is_valid_utf8(line), 0, {_NOT_UTF8}) AS marks"
    summaries = (
        lines.selectExpr("start || ' ' || file AS split", marks_sql)
        .mapInArrow(_summarize_splits, _SPLIT_SUMMARY_SCHEMA)
        .selectExpr(
            "*", "bigint(split(split, ' ', 2)[0]) start", "split(split, ' ', 2)[1] file"
        )
        .withColumn("split", F.xxhash64("file", "start"))
        .collect()
    )
    by_file = itertools.groupby(
        sorted(summaries, key=itemgetter("file", "start")), itemgetter("file")
    )
    return {_normalize_path(unquote(file)): list(splits) for file, splits in by_file}


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split, split_batches in _group_by_split(batches):
        summary = {
            "split": split,
            "lines": 0,
            "bytes": 0,
            "checksum": 0,
            "is_utf8": True,
        }
        in_quotes, record_counts = [False, True], [0, 0]
        for marks in (batch["marks"].to_numpy() for batch in split_batches):
            summary["lines"] += len(marks)
            summary["bytes"] += len(marks) + int(
                (marks.astype(np.uint32) >> _LENGTH_BIT).sum()
            )
            summary["checksum"] += int((marks >> _CHECKSUM_BIT).sum())
            summary["is_utf8"] &= not (marks & _NOT_UTF8).any()
            for initial_state in (0, 1):
                states = _compute_quote_states(marks, in_quotes[initial_state])
                in_quotes[initial_state] = bool(states[-1])
                record_counts[initial_state] += int(np.count_nonzero(~states))
        yield pa.RecordBatch.from_pylist(
            [summary | {"ends_inside": in_quotes, "records": record_counts}]
        )


def _compute_split_starts(
    file: Mapping, splits: Sequence[Row]
) -> tuple[str | None, dict[int, _SplitStart]]:
    """Return the file's problem, if any, and the start state of each of its splits."""
    # Byte counts include a line feed for every line and exclude the three-byte BOM, if present.
    size_diff = sum(split.bytes for split in splits) - file["length"]
    starts = {}
    row_count = 0
    in_quotes = False
    pending_bytes = 0
    max_pending_bytes = 0
    for split in splits:
        stats = (
            split.lines,
            split.checksum,
            split is splits[-1] and size_diff in (1, -2),
        )
        starts[split.split] = _SplitStart(
            file["file_id"], split.start, row_count, in_quotes, *stats
        )
        pending_bytes = 0 if split.records[in_quotes] else pending_bytes + split.bytes
        max_pending_bytes = max(max_pending_bytes, pending_bytes)
        row_count = row_count + split.records[in_quotes]
        in_quotes = split.ends_inside[in_quotes]
    problems = {
        "incomplete": size_diff not in (0, 1, -3, -2),
        "not_utf8": not all(split.is_utf8 for split in splits),
        "open_quote": in_quotes,
        "too_large": max_pending_bytes > MOST_RECORD_BYTES,
    }
    return next(filter(problems.get, problems), None), starts


def _assemble_blocks(lines: DataFrame, starts: Mapping[int, _SplitStart]) -> DataFrame:
    """Run the second pass and return blocks with `file_id`, `rows_before` and `records`."""
    keyed_lines = lines.selectExpr("xxhash64(file, start) AS split", "line", "marks")
    blocks = keyed_lines.mapInArrow(partial(_join_lines, starts=starts), _BLOCK_SCHEMA)
    complete_blocks = blocks.where("piece IS NULL").drop("piece")
    if not any(start.inside_quotes for start in starts.values()):
        return complete_blocks

    encryption_key = generate_key(lines.sparkSession)
    encrypted_fragment = F.struct(
        "piece", encrypt(F.col("records")[0], encryption_key).alias("text")
    )
    decrypted_fragments = F.transform(
        "pieces.text", lambda text: decrypt(text, F.col("key"))
    )
    cross_split_blocks = (
        blocks.where("piece IS NOT NULL")
        .select("file_id", "rows_before", encrypted_fragment.alias("piece"))
        .groupBy("file_id", "rows_before")
        .agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
        .withColumn("key", encryption_key)
        .select(
            "file_id", "rows_before", F.array(F.array_join(decrypted_fragments, "\n"))
        )
    )
    return complete_blocks.union(cross_split_blocks)


def _join_lines(
    batches: Iterator[pa.RecordBatch], starts: Mapping[int, _SplitStart]
) -> Iterator[pa.RecordBatch]:
    for split, split_batches in _group_by_split(batches):
        if split not in starts:
            continue
        start = starts[split]
        for rows_before, is_fragment, records in _iter_split_records(
            split_batches, start
        ):
            yield pa.record_batch(
                {
                    "file_id": [start.file_id],
                    "rows_before": [rows_before],
                    "piece": pa.array(
                        [start.offset if is_fragment else None], pa.int64()
                    ),
                    "records": pa.ListArray.from_arrays([0, len(records)], records),
                }
            )


def _iter_split_records(
    split_batches: Iterator[pa.RecordBatch], start: _SplitStart
) -> Iterator[tuple[int, bool, pa.Array]]:
    """Yield `(rows_before, is_fragment, records)` tuples for one split.

    Complete records are batched. Fragments of records that span splits are yielded individually.
    """
    row_count = start.rows_before
    in_quotes = start.inside_quotes
    pending_lines, line_count, checksum = [], 0, 0
    for batch in split_batches:
        marks = batch["marks"].to_numpy()
        line_count += len(marks)
        checksum += int((marks >> _CHECKSUM_BIT).sum())
        states = _compute_quote_states(marks, in_quotes)
        in_quotes = states[-1]
        record_ends = np.flatnonzero(~states) + 1 + sum(map(len, pending_lines))
        pending_lines.append(batch["line"])
        if not len(record_ends):
            continue
        lines = pa.concat_arrays(pending_lines)
        pending_lines = [lines[record_ends[-1] :]]
        records = _concat_record_lines(lines, record_ends)
        has_crlf = pc.ends_with(records, "\r").to_numpy(zero_copy_only=False)
        has_crlf[-1] &= not (start.lacks_line_end and line_count == start.lines)
        if has_crlf.any():
            records = pc.if_else(
                has_crlf, pc.utf8_slice_codeunits(records, 0, -1), records
            )
        fragment_count = int(start.inside_quotes and row_count == start.rows_before)
        if fragment_count:
            yield row_count, True, records[:1]
        if len(records) > fragment_count:
            yield row_count + fragment_count, False, records[fragment_count:]
        row_count += len(records)
    if (line_count, checksum) != (start.lines, start.checksum):
        raise OSError(f"file {start.file_id} changed while it was being read")
    if in_quotes:
        lines = pa.concat_arrays(pending_lines)
        yield row_count, True, _concat_record_lines(lines, [len(lines)])


def _concat_record_lines(lines: pa.Array, record_ends: Sequence[int]) -> pa.Array:
    offsets = np.concatenate([[0], record_ends]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")


def _compute_quote_states(marks: np.ndarray, in_quotes: bool) -> np.ndarray:
    """Return whether the parser is inside quotes after each line of a batch.

    Each line either resets the state to a fixed value, preserves it or toggles it. The state is
    therefore the value of the latest reset, XORed with all subsequent toggles.
    """
    opens_quote = marks & _OPENS > 0
    stays_quoted = marks & _STAYS > 0
    values = np.append(in_quotes, opens_quote)
    is_reset = np.append(True, opens_quote == stays_quoted)
    toggle_parity = np.logical_xor.accumulate(values & ~is_reset)
    last_reset = np.maximum.accumulate(np.arange(len(is_reset)) * is_reset)
    return (values[last_reset] ^ toggle_parity[last_reset] ^ toggle_parity)[1:]


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Any, Iterator[pa.RecordBatch]]]:
    """Slice batches at split boundaries and group by split. Tasks read splits sequentially."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["split"]).run_ends.to_pylist()
            yield from (
                batch[start:end] for start, end in itertools.pairwise([0, *run_ends])
            )

    return itertools.groupby(iter_slices(), lambda batch: batch["split"][0].as_py())
