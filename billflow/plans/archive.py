"""Split a single export of any size into an archive of masked monthly statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.functions.calendar import UNDATED, month_of
from billflow.functions.csv_text import split_fields
from billflow.functions.parsing import parse_time
from billflow.plans.load import RejectedInputError
from billflow.sources.csv_output import open_copies, write_large_csv_files
from billflow.sources.csv_statements import (
    IS_DATA_ROW,
    explode_blocks,
    csv_records,
    read_large_file_blocks,
    mask_blocks,
)
from billflow.sources.export_files import single_file
from billflow.workspace import materialize_with_metrics, scratch_scope


def archive_export(
    spark: SparkSession, export_file: str, archive_dir: str
) -> DataFrame:
    """Write one masked statement per month of a CSV export to the new directory `archive_dir`.

    Each statement contains the export's header records followed by that month's records in their
    original order. Records without a valid timestamp, including blank ones, go to the `undated`
    statement, so none are dropped. Reading, masking and writing each month are parallelized
    across tasks. Unmasked data is never written.

    The archive is a directory of masked copies that `rebuild_store` can load. Returns its index.
    Raises `RejectedInputError` if the export is unreadable.
    """
    records = explode_blocks(
        mask_blocks(read_large_file_blocks(single_file(spark, export_file)))
    )
    timestamped_df = records.withColumn(
        "trade_time", parse_time(split_fields("record")[0])
    )
    month = F.when(
        F.expr(IS_DATA_ROW), F.coalesce(month_of("trade_time"), F.lit(UNDATED))
    )
    with scratch_scope():
        with_month_df, metrics = materialize_with_metrics(
            timestamped_df.withColumn("trade_month", month).drop("trade_time"),
            problem="max(problem)",
            months="array_join(collect_set(trade_month), ' ')",
        )
        if metrics["problem"]:
            raise RejectedInputError(
                f"{export_file} is unreadable: {metrics['problem']}"
            )
        all_months = F.array_remove(F.split(F.lit(metrics["months"]), " "), "")
        target_months = F.when(F.expr(IS_DATA_ROW), F.array("trade_month")).otherwise(
            all_months
        )
        statements = with_month_df.withColumn(
            "trade_month", F.explode(target_months)
        ).withColumns(
            {
                "file_id": F.xxhash64("file_id", "trade_month"),
                "file_name": F.expr("trade_month || '.csv'"),
            }
        )
        return write_large_csv_files(statements, archive_dir)


def read_archived_records(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive's data rows as `trade_month`, `row_no` (within its file) and `fields`."""
    records = csv_records(open_copies(spark, archive_dir).read_all()).where(IS_DATA_ROW)
    month = F.expr("substring_index(file_name, '.', 1) AS trade_month")
    return records.select(month, "row_no", split_fields("record").alias("fields"))
