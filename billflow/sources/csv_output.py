"""Write CSV copies of statement files with Spark's text writer.

The output folder stores each readable file as a single part file in `batch=<n>/file=<id>/`.
`batch=index/` holds one JSON line per file, with its name, arrival time, and `path` or `problem`.

Each batch is written by one task, which commits all its copies with a single rename. The job commit
therefore moves one folder per task, regardless of the number of files.

On a local or mounted disk, Hadoop may spawn a process for every folder and file that it creates.
To avoid this, tasks write small copies directly to a staging folder, which is renamed to the output
folder once all writes finish.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from billflow.functions.csv_text import format_line
from billflow.operators.joins import lookup_join_single_pass
from billflow.schemas import BILL_FIELDS
from billflow.session import copy_session
from billflow.sources.export_files import (
    FILE_COLUMNS,
    FILE_DDL,
    FileListing,
    max_whole_file_bytes,
)
from billflow.sources.filesystem import Location, escape_glob
from billflow.sources.joined_files import concat_part_files, open_at_offset
from billflow.workspace import create_scratch_folder

_WRITE_OPTIONS = {
    # Stop Hadoop from writing a checksum file next to every copy on a local disk.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "compression": "none",
}

_INDEX_PARTITION = "batch=index/file=index"
_SINGLE_PART_FILE = "part-00000.txt"


def write_csv_blocks(blocks: DataFrame, folder: str) -> DataFrame:
    """Write record blocks as CSV files to a new `folder` and return its index.

    Single-block files are written by the task that holds them. Only the other files are shuffled.
    """
    lines_sql = f"transform(records, (record, n) -> {format_line('record', 'rows_before + n + 1')})"
    text = F.expr(rf"IF(size(records) > 0, array_join({lines_sql}, '\n'), NULL)")
    chunks = blocks.withColumn("text", text)
    single_block, multi_block = (
        _pieces_to_outputs(chunks.where(cond)) for cond in ("is_whole", "NOT is_whole")
    )
    repartitioned = _repartition_by_file(multi_block).selectExpr(
        "*", "false AS is_whole"
    )
    return _publish(
        single_block.selectExpr("*", "true AS is_whole").union(repartitioned), folder
    )


def write_csv_files(records: DataFrame, folder: str) -> DataFrame:
    """Write file records as CSV files to a new `folder` and return its index.

    Missing rows are padded with records of empty fields to preserve row numbers.
    """
    return _publish(_repartition_by_file(_records_to_outputs(records)), folder)


def write_large_csv_files(records: DataFrame, folder: str) -> DataFrame:
    """Like `write_csv_files`, but for a few files of any size. Evaluates `records` more than once.

    Records are range-partitioned so that multiple tasks write each file in parallel. This requires
    a local or mounted disk; other file systems fall back to one writer per file.
    """
    spark = records.sparkSession
    parts_dir = create_scratch_folder(spark)
    outputs = _records_to_outputs(records)
    if not (Location(spark, folder).mounted and Location(spark, parts_dir).mounted):
        return write_csv_files(records, folder)

    def write_and_concat_parts(staging_dir: str) -> None:
        sorted_text = outputs.where("text IS NOT NULL").orderBy(
            "file_id", "rows_before"
        )
        writer = sorted_text.select("file_id", "text").write.options(**_WRITE_OPTIONS)
        writer.partitionBy("file_id").mode("append").text(parts_dir)
        files = (
            _read_index(spark, staging_dir)
            .where("path IS NOT NULL AND NOT is_empty")
            .collect()
        )
        concat_part_files(
            spark,
            {
                f"{staging_dir}/{f.path}/{_SINGLE_PART_FILE}": f"{parts_dir}/file_id={f.file_id}"
                for f in files
            },
        )

    return _publish(
        outputs.where("rows_before = 0 AND entry IS NOT NULL"),
        folder,
        write_and_concat_parts,
    )


def open_copies(spark: SparkSession, folder: str) -> FileListing:
    """List the CSV copies in `folder` with their source files' IDs, folders and arrival times."""
    if not Location(spark, f"{folder}/{_INDEX_PARTITION}").exists():
        raise FileNotFoundError(f"there are no copies of statements at {folder}")
    csv_name = F.expr("IF(endswith(file_name, '.csv'), file_name, file_name || '.csv')")
    index = _read_index(spark, folder).withColumn("file_name", csv_name)
    reader = _small_files_session(spark).read
    part_files = reader.load(
        f"{escape_glob(folder)}/*/*", "binaryFile", recursiveFileLookup=True
    )
    # Filters on `_metadata` are applied before a file is opened.
    written_files = part_files.selectExpr(
        "try_cast(substr(split_part(_metadata.file_path, '/', -2), 6) AS BIGINT) AS file_id",
        "_metadata.file_size AS length",
        "string(NULL) AS failure",
        "path",
        "content",
    )
    copies = lookup_join_single_pass(
        written_files, index.select(*FILE_COLUMNS), "file_id", "inner"
    )
    is_large = F.col("length") > max_whole_file_bytes(spark, ".csv")
    empty_files = index.where("is_empty").selectExpr(
        *FILE_COLUMNS, "X'' AS content", "0L AS length"
    )
    small_files = copies.where(~is_large).unionByName(
        empty_files, allowMissingColumns=True
    )
    if written_files.where(is_large).isEmpty():
        return FileListing(small_files)
    large_files = (
        copies.where(is_large).drop("content").selectExpr("*", "true AS is_long")
    )
    return FileListing(
        small_files.selectExpr("*", "false AS is_long").unionByName(large_files, True)
    )


def _small_files_session(spark: SparkSession) -> SparkSession:
    """Return a session tuned for reading many small files.

    By default, Spark launches one listing task per folder and assumes a 4 MB open cost per file.
    """
    listing_parallelism = str(4 * spark.sparkContext.defaultParallelism)
    overrides = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism,
        "spark.sql.files.openCostInBytes": "64k",
    }
    return copy_session(spark, overrides)


def _records_to_outputs(records: DataFrame) -> DataFrame:
    padding = F.repeat(F.lit("," * (len(BILL_FIELDS) - 1) + "\n"), "absent_before")
    text = F.concat(padding, F.expr(format_line("record", "row_no")))
    rows_before = F.expr("coalesce(row_no - absent_before - 1, 0)")
    return _pieces_to_outputs(
        records.withColumns({"text": text, "rows_before": rows_before})
    )


def _pieces_to_outputs(chunks: DataFrame) -> DataFrame:
    """Return a `text` row per chunk, plus an index `entry` row for each file's first chunk."""
    entry_sql = """
        struct(
            file_id, folder, file_name, string(arrived_at) AS arrived_at, problem,
            problem IS NULL AND text IS NULL AS is_empty
        )
    """
    stack_sql = f"stack(2, text, NULL, NULL, IF(rows_before = 0, {entry_sql}, NULL)) AS (text, entry)"
    return chunks.selectExpr("file_id", "rows_before", stack_sql).dropna(
        "all", subset=["text", "entry"]
    )


def _repartition_by_file(outputs: DataFrame) -> DataFrame:
    num_partitions = int(outputs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return outputs.repartition(num_partitions, "file_id")


def _write_direct_and_get_pending(
    outputs: DataFrame, staging_dir: str | None
) -> DataFrame:
    """Return the rows left for Spark's writer, with their partition ID as `task`.

    If a mounted `staging_dir` is given, single-block files are written directly to it when the
    result is evaluated, and their text rows are dropped.
    """

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partition_keys = zip(
                batch["task"].to_pylist(), batch["file_id"].to_pylist()
            )
            for (task, file_id), text in zip(partition_keys, batch["text"]):
                if text.is_valid:
                    with open_at_offset(
                        f"{staging_dir}/batch={task}/file={file_id}/{_SINGLE_PART_FILE}"
                    ) as out:
                        out.writelines([text.as_buffer(), b"\n"])
            yield batch.filter(batch["text"].is_null())

    task = F.spark_partition_id().alias("task")
    if not staging_dir or "is_whole" not in outputs.columns:
        return outputs.select("*", task)
    single_block, multi_block = (
        outputs.where(cond).select("*", task) for cond in ("is_whole", "NOT is_whole")
    )
    return single_block.mapInArrow(write_files, single_block.schema.toNullable()).union(
        multi_block
    )


def _publish(
    outputs: DataFrame,
    folder: str,
    pre_commit: Callable[[str], None] = lambda staging_dir: None,
) -> DataFrame:
    """Write `outputs` to a staging folder, rename it to `folder` and return the index.

    `pre_commit` receives the staging path before the rename and can add any remaining files.
    """
    spark = outputs.sparkSession
    observation = Observation()
    target = Location(spark, folder)
    if target.exists():
        raise FileExistsError(f"{folder} exists already")
    staging_dir = f"{target.absolute}.draft-{uuid.uuid4().hex}"
    path = F.expr(
        "IF(entry.problem IS NULL, 'batch=' || task || '/file=' || file_id, NULL)"
    )
    lines = (
        _write_direct_and_get_pending(outputs, Location(spark, staging_dir).mounted)
        .observe(observation, F.count_if("entry.is_empty").alias("empty"))
        .select(
            F.expr("IF(entry IS NULL, string(task), 'index') AS batch"),
            F.expr("IF(entry IS NULL, string(file_id), 'index') AS file"),
            F.coalesce("text", F.to_json(F.col("entry").withField("path", path))).alias(
                "line"
            ),
            "rows_before",
        )
    )
    try:
        _create_writer(lines.sortWithinPartitions("batch", "file", "rows_before")).text(
            staging_dir
        )
        Location(spark, f"{staging_dir}/{_INDEX_PARTITION}").make_folder()
        if observation.get["empty"]:
            _write_empty_files(
                _read_index(spark, staging_dir).where("is_empty"), staging_dir
            )
        pre_commit(staging_dir)
        Location(spark, staging_dir).rename(folder)
    finally:
        Location(spark, staging_dir).remove()
    return _read_index(spark, folder)


def _write_empty_files(files: DataFrame, staging_dir: str) -> None:
    """Create an empty file in `staging_dir` for each index entry in `files`."""
    local_root = Location(files.sparkSession, staging_dir).mounted

    def touch_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                open_at_offset(f"{local_root}/{path}/{_SINGLE_PART_FILE}").close()
            yield batch

    if local_root:
        created_paths = files.select("path").mapInArrow(touch_files, "path STRING")
        created_paths.write.format("noop").mode("append").save()
    else:
        # Only the CSV writer can create an empty file, because it skips all-null rows.
        partition_exprs = r"regexp_extract(path, r'(\d+)') AS batch", "file_id AS file"
        _create_writer(files.selectExpr(*partition_exprs, "string(NULL) line")).csv(
            staging_dir, "append"
        )


def _create_writer(lines: DataFrame) -> DataFrameWriter:
    writer = lines.select("batch", "file", "line").write.options(**_WRITE_OPTIONS)
    return writer.partitionBy("batch", "file")


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    schema = f"{FILE_DDL}, problem STRING, path STRING, is_empty BOOLEAN"
    path = f"{escape_glob(folder)}/{_INDEX_PARTITION}"
    index = spark.read.json(path, schema.replace("TIMESTAMP_NTZ", "STRING"))
    return index.withColumn("arrived_at", F.expr("CAST(arrived_at AS TIMESTAMP_NTZ)"))
