"""Read and mask CSV statements.

Statements are positional: data starts at the 19th record, even if some of the first 18 are empty
or span multiple lines. Spark's CSV reader drops empty lines and does not number records, so files
loaded as a single value are parsed with SQL expressions, and large files with `csv_splits`. In both
cases records stay in the tasks that read them, so they can be masked before any shuffle or write.

Records are first read as *blocks*, which have the file metadata columns, `problem` (set if the file
is unreadable), a `records` array, `rows_before` (the number of preceding rows) and `is_whole`
(whether this is the file's only block). A file without records has a single block.

All statement formats also share the *file records* schema: the file metadata columns, `problem`,
`row_no` (1-based), `record` (CSV text) and `absent_before` (the number of missing rows before the
record, for workbooks only). A file without records has one row with a null `row_no`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.functions.csv_text import (
    ends_inside_quotes,
    replace_field,
    split_fields,
    split_records,
)
from billflow.functions.masking import mask_identifier
from billflow.schemas import BILL_FIELDS, HEADER_RECORD_COUNT
from billflow.sources.csv_splits import scan_in_splits
from billflow.sources.export_files import (
    FILE_COLUMNS,
    failure_column_sql,
    filter_by_extension,
)

IS_DATA_ROW = f"row_no > {HEADER_RECORD_COUNT}"


def read_csv_blocks(files: DataFrame) -> DataFrame:
    """Read the `.csv` files in `files` as blocks, including the preamble and header."""
    csv_files = filter_by_extension(files, ".csv")
    if "is_long" not in files.columns:
        return _parse_whole_files(csv_files)
    return _parse_whole_files(csv_files.where("NOT is_long")).unionByName(
        read_large_file_blocks(csv_files.where("is_long"))
    )


def read_large_file_blocks(files: DataFrame) -> DataFrame:
    """Read large files from their `path` as blocks, using multiple tasks per file."""
    return scan_in_splits(files).withColumn("is_whole", F.lit(False))


def explode_blocks(blocks: DataFrame) -> DataFrame:
    """Explode blocks into file records."""
    position_exprs = "rows_before + place + 1 AS row_no", "0 AS absent_before"
    return blocks.selectExpr(
        "*", "posexplode_outer(records) AS (place, record)"
    ).selectExpr(*FILE_COLUMNS, "problem", *position_exprs, "record")


def csv_records(files: DataFrame) -> DataFrame:
    """Read the `.csv` files in `files` as file records."""
    return explode_blocks(read_csv_blocks(files))


def with_bill_fields(records: DataFrame) -> DataFrame:
    """Add `field_count` and the `BILL_FIELDS` columns. Missing fields become empty strings."""
    field_exprs = (
        f"coalesce(get(fields, {i}), '') AS {name}"
        for i, name in enumerate(BILL_FIELDS)
    )
    return records.withColumn("fields", split_fields("record")).selectExpr(
        *records.columns, "size(fields) AS field_count", *field_exprs
    )


def scan_bill_csv(records: DataFrame) -> DataFrame:
    """Parse the data rows from `csv_records` into raw bill rows."""
    return with_bill_fields(records.where(IS_DATA_ROW)).drop(
        "problem", "absent_before", "record"
    )


def unreadable_files(records: DataFrame) -> DataFrame:
    """Return the metadata and `problem` of each unreadable file in `records`."""
    return records.where("problem IS NOT NULL").select(*FILE_COLUMNS, "problem")


def mask_records(records: DataFrame) -> DataFrame:
    """Mask the transaction number in file records, leaving all other characters unchanged."""
    return records.withColumn("record", F.expr(_mask_record_sql("record", "row_no")))


def mask_blocks(blocks: DataFrame) -> DataFrame:
    """Mask the transaction number in blocks, as `mask_records` does for file records."""
    masked_sql = f"transform(records, (record, n) -> {_mask_record_sql('record', 'rows_before + n + 1')})"
    return blocks.withColumn("records", F.expr(masked_sql))


def _mask_record_sql(record: str, row_no: str) -> str:
    masked_sql = replace_field(record, BILL_FIELDS.index("trans_no"), mask_identifier)
    return f"IF({row_no} > {HEADER_RECORD_COUNT}, {masked_sql}, {record})"


def _parse_whole_files(files: DataFrame) -> DataFrame:
    strip_bom_sql = (
        "string(IF(startswith(content, X'EFBBBF'), substring(content, 4), content))"
    )
    problem_sql = f"""
        CASE
            WHEN text IS NULL THEN coalesce(failure, 'no_content')
            WHEN NOT is_valid_utf8(text) THEN 'not_utf8'
            WHEN {ends_inside_quotes("text")} THEN 'open_quote'
        END
    """
    return (
        files.selectExpr(
            *FILE_COLUMNS, failure_column_sql(files), f"{strip_bom_sql} AS text"
        )
        .withColumn("problem", F.expr(problem_sql))
        .withColumn("records", F.when(F.expr("problem IS NULL"), split_records("text")))
        .selectExpr(
            *FILE_COLUMNS, "problem", "0L AS rows_before", "records", "true AS is_whole"
        )
    )
