"""Read statement exports as a table: `file_id`, `folder`, `file_name`, `arrived_at`, `content`.

A location is either a tree of drop folders or, if its name ends in `.parquet`, an archive with
one file per row. Archives let large deployments avoid listing and opening millions of small
files. Downstream processing is the same for both.

In drop folders, `file_id` is a hash of the path, modification time and size, so a file that is
saved again gets a new ID. Every file is listed, regardless of name or size. After reading, a file
has no content if `failure` is set (see `drop_folders`) or if `is_long` is true, which marks a
large CSV file that is read in parallel from its `path`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.operators.joins import prefilter_scan
from billflow.operators.ordering import add_running_totals
from billflow.schemas import EXPORT_FILES
from billflow.sources.drop_folders import list_files, open_files
from billflow.sources.filesystem import Location
from billflow.sources.tables import read_parquet
from billflow.workspace import estimate_bytes, materialize, materialize_with_metrics

# File name prefix of the wallet's statement exports.
STATEMENT_PREFIX = "微信支付账单"

FILE_COLUMNS = ("file_id", "folder", "file_name", "arrived_at")
FILE_DDL = ", ".join(
    f"{column} {EXPORT_FILES.columns[column]}" for column in FILE_COLUMNS
)

# Failures unrelated to a file's content, for which a retry may succeed.
FAILURES = ("vanished", "changed", "cannot_open", "too_large", "incomplete")

# Larger CSV files are read in splits. Larger workbooks fail because they are not splittable.
_MAX_WHOLE_FILE_BYTES = {".csv": 4 * 2**20, ".xlsx": 2**30}


@dataclass(frozen=True)
class BatchLimits:
    """Size limits for one commit, which also bound the work lost in a crash.

    `files` limits the number of file IDs broadcast per batch. `bytes` is a soft limit that the
    last file in a batch may exceed.
    """

    files: int = 2_000_000
    bytes: int = 64 * 2**30


@dataclass(frozen=True)
class FileListing:
    """The `files` at a location, with their `length`. Content is read only for selected files."""

    files: DataFrame

    @property
    def listing(self) -> DataFrame:
        return self.files.drop("content")

    def read_all(self) -> DataFrame:
        return (
            self.files
            if "content" in self.files.columns
            else _read_file_contents(self.files)
        )

    def waves(
        self, selected_df: DataFrame, limits: BatchLimits = BatchLimits()
    ) -> Iterator[DataFrame]:
        """Yield the selected files with their content, batched in arrival order."""
        time_range_exprs = {
            "since": "string(min(arrived_at))",
            "until": "string(max(arrived_at))",
        }
        selected_df, metrics = materialize_with_metrics(
            selected_df, files="count(*)", bytes="sum(length)", **time_range_exprs
        )
        if (
            metrics["files"]
            and metrics["files"] <= limits.files
            and metrics["bytes"] <= limits.bytes
        ):
            yield self._read(selected_df, metrics["since"], metrics["until"])
        elif metrics["files"]:
            increments = {"files": F.lit(1), "bytes": F.col("length")}
            batch_id_sql = f"(files - 1) DIV {limits.files:d} + (bytes - length) DIV {limits.bytes:d} AS wave"
            batched_df = add_running_totals(
                selected_df, ["arrived_at", "file_id"], increments
            )
            batched_df = materialize(
                batched_df.selectExpr(*selected_df.columns, batch_id_sql)
            )
            time_ranges_df = batched_df.groupBy("wave").agg(
                *map(F.expr, time_range_exprs.values())
            )
            for batch_id, since, until in sorted(time_ranges_df.collect()):
                yield self._read(
                    batched_df.where(F.col("wave") == batch_id).drop("wave"),
                    since,
                    until,
                )

    def _read(self, batch_df: DataFrame, since: str, until: str) -> DataFrame:
        """Read the content of one batch without opening other files or shuffling the content."""
        if "content" not in self.files.columns:
            return _read_file_contents(batch_df)
        file_ids_df = batch_df.select("file_id")
        time_filter = (
            f"arrived_at BETWEEN TIMESTAMP_NTZ '{since}' AND TIMESTAMP_NTZ '{until}'"
        )
        return prefilter_scan(self.files.where(time_filter), file_ids_df).join(
            F.broadcast(file_ids_df), "file_id", "semi"
        )


def open_inbox(spark: SparkSession, location: str) -> FileListing:
    """List the files at `location`. For an archive, `length` is the estimated average file size."""
    source = Location(spark, location)
    if not source.exists():
        raise FileNotFoundError(f"there are no exports at {location}")
    if location.rstrip("/").endswith(".parquet"):
        archive_df = read_parquet(spark, location, EXPORT_FILES)
        avg_file_bytes = estimate_bytes(archive_df) // max(archive_df.count(), 1)
        return FileListing(
            archive_df.withColumn("length", F.lit(avg_file_bytes).cast("long"))
        )
    return FileListing(_select_file_metadata(list_files(spark, source.absolute)))


def read_exports(spark: SparkSession, location: str, extension: str = "") -> DataFrame:
    """Read the files at `location` with their content, optionally filtered by `extension`."""
    return FileListing(
        filter_by_extension(open_inbox(spark, location).files, extension)
    ).read_all()


def single_file(spark: SparkSession, path: str) -> DataFrame:
    """Return a one-row listing for a file that will be read from its `path`.

    The file can have any name and be on any file system that Spark supports.
    """
    source = Location(spark, path)
    if not source.is_file():
        raise FileNotFoundError(f"there is no file at {path}")
    metadata = dict(
        zip(
            ("path", "length", "modified"), (source.absolute, *source.length_and_time())
        )
    )
    listing_df = spark.createDataFrame(pa.Table.from_pylist([metadata]))
    return _select_file_metadata(listing_df).selectExpr(
        "*", failure_column_sql(listing_df)
    )


def max_whole_file_bytes(spark: SparkSession, extension: str) -> int:
    """Return the maximum size of a file read as one value, capped by Spark's `binaryFile` limit."""
    spark_limit = int(spark.conf.get("spark.sql.sources.binaryFile.maxLength"))
    return min(_MAX_WHOLE_FILE_BYTES[extension], spark_limit)


def is_archived(files_df: DataFrame) -> bool:
    return "path" not in files_df.columns


def failure_column_sql(files_df: DataFrame) -> str:
    """Return SQL that selects `failure`, or null if the column is missing, as in archives."""
    return "failure" if "failure" in files_df.columns else "string(NULL) AS failure"


def _select_file_metadata(listing_df: DataFrame) -> DataFrame:
    """Add the file metadata columns. `arrived_at` is the modification time in UTC."""
    return listing_df.selectExpr(
        "xxhash64(path, modified, length) AS file_id",
        "regexp_extract(path, '(?s)(.*)/') AS folder",
        "substring_index(path, '/', -1) AS file_name",
        "TIMESTAMP_NTZ '1970-01-01' + INTERVAL 1 MICROSECOND * modified AS arrived_at",
        *listing_df.columns,
    )


def _read_file_contents(listing_df: DataFrame) -> DataFrame:
    """Read the content of the listed files. Large CSV files are only checked for readability."""
    spark = listing_df.sparkSession
    file_name = F.col("file_name")
    is_large_csv = file_name.endswith(".csv") & (
        F.col("length") > max_whole_file_bytes(spark, ".csv")
    )
    whole_files_df = open_files(
        listing_df.where(~is_large_csv), max_whole_file_bytes(spark, ".xlsx")
    )
    probed_df = open_files(listing_df.where(is_large_csv), 0)
    large_csv_df = probed_df.withColumn(
        "failure", F.expr("nullif(failure, 'too_large')")
    )
    return whole_files_df.selectExpr("*", "false AS is_long").union(
        large_csv_df.selectExpr("*", "true")
    )


def filter_by_extension(files_df: DataFrame, extension: str) -> DataFrame:
    """Return the files whose name ends in `extension` (case-sensitive)."""
    return files_df.where(F.col("file_name").endswith(extension))


def latest_export(files_df: DataFrame, prefix: str = STATEMENT_PREFIX) -> DataFrame:
    """Return each folder's last statement workbook by name, and the number of `candidates`.

    File names include the statement period, so this selects the latest period rather than the
    latest upload. Ties are broken by latest arrival. Folders with no candidates get a null
    `file_id` and `file_name`.
    """
    file_name = F.col("file_name")
    is_candidate = file_name.startswith(prefix) & file_name.endswith(".xlsx")
    candidate = F.when(is_candidate, F.struct("file_name", "arrived_at", "file_id"))
    return (
        files_df.groupBy("folder")
        .agg(
            F.max(candidate).alias("pick"), F.count_if(is_candidate).alias("candidates")
        )
        .select("folder", "pick.file_id", "pick.file_name", "candidates")
    )
