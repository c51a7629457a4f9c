"""Queries on exported statement files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billflow.functions.csv_text import split_fields
from billflow.plans.exports import mask_exports
from billflow.queries.inputs import QueryInputs
from billflow.schemas import BILL_FIELDS
from billflow.sources import export_files
from billflow.sources.csv_output import open_copies, write_csv_files
from billflow.sources.csv_statements import csv_records, scan_bill_csv, unreadable_files
from billflow.sources.workbooks import scan_bill_xlsx, workbook_records
from billflow.workspace import materialize, new_folder, repartition_if_small


def scan_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV statements into eleven string fields and write a list of unreadable files."""
    files = export_files.read_exports(spark, QueryInputs(spark, data_dir).inbox)
    records = materialize(csv_records(files))
    unreadable_files(records).write.parquet(new_folder(spark, "unreadable-files"))
    return scan_bill_csv(records).select(
        "file_id", "row_no", "field_count", *BILL_FIELDS
    )


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each workbook's active sheet to a CSV file and return its data rows."""
    files = export_files.read_exports(spark, QueryInputs(spark, data_dir).inbox)
    records = materialize(
        workbook_records(repartition_if_small(files, core_megabytes=128))
    )
    write_csv_files(records, new_folder(spark, "converted"))
    return scan_bill_xlsx(records).select("file_id", "row_no", *BILL_FIELDS)


def latest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest workbook in each drop folder."""
    return export_files.latest_export(QueryInputs(spark, data_dir).files)


def mask_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a masked copy of every readable CSV statement and return the masked records."""
    output_dir = new_folder(spark, "masked")
    mask_exports(spark, QueryInputs(spark, data_dir).inbox, output_dir)
    masked_records = csv_records(open_copies(spark, output_dir).read_all()).where(
        "row_no IS NOT NULL"
    )
    return masked_records.select(
        "file_id", "row_no", split_fields("record").alias("fields")
    )
