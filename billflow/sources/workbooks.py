"""Read the active sheet of many xlsx workbooks, decoding each in the task that loads it."""

from __future__ import annotations

import io
import itertools
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.functions.csv_text import join_fields
from billflow.schemas import BILL_FIELDS
from billflow.sources.csv_statements import IS_DATA_ROW, with_bill_fields
from billflow.sources.export_files import (
    FILE_COLUMNS,
    FILE_DDL,
    failure_column_sql,
    filter_by_extension,
)

# Built-in date/time number format ids and worksheet size limits (ECMA-376).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_MAX_ROWS = 1_048_576
_MAX_COLUMNS = 16_384

_ROWS_PER_BATCH = 10_000

_CORRUPT_FILE_ERRORS = (
    ArithmeticError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    zipfile.BadZipFile,
    zlib.error,
)


def workbook_records(files: DataFrame) -> DataFrame:
    """Parse the `.xlsx` files in `files` into file records (see `csv_statements`).

    Each non-empty sheet row yields a record of at least eleven fields, and `row_no` is its row
    number in the sheet.
    """
    row_ddl = "problem STRING, row_no BIGINT, absent_before INT, cells ARRAY<STRING>"
    return (
        filter_by_extension(files, ".xlsx")
        .selectExpr(*FILE_COLUMNS, failure_column_sql(files), "content")
        .mapInArrow(_decode_workbooks, f"{FILE_DDL}, failure STRING, {row_ddl}")
        .withColumns(
            {
                "record": join_fields("cells"),
                "problem": F.coalesce("failure", "problem"),
            }
        )
        .drop("cells", "failure")
    )


def scan_bill_xlsx(records: DataFrame) -> DataFrame:
    """Return the data rows of `workbook_records` with a value in columns A to K, as a raw bill."""
    all_empty = f"startswith(record || ',', '{',' * len(BILL_FIELDS)}')"
    bill = with_bill_fields(records.where(f"{IS_DATA_ROW} AND NOT {all_empty}"))
    return bill.drop("problem", "absent_before", "record", "field_count")


def _decode_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    column_types = {
        "problem": pa.string(),
        "row_no": pa.int64(),
        "absent_before": pa.int32(),
        "cells": pa.list_(pa.string()),
    }
    for batch in batches:
        contents = enumerate(batch["content"])
        rows = (
            (index, *row)
            for index, data in contents
            for row in _read_workbook(data.as_py())
        )
        while chunk := list(itertools.islice(rows, _ROWS_PER_BATCH)):
            file_indices, *columns = zip(*chunk)
            decoded = batch.drop_columns("content").take(pa.array(file_indices))
            for (name, arrow_type), values in zip(column_types.items(), columns):
                decoded = decoded.append_column(name, pa.array(values, arrow_type))
            yield decoded


def _read_workbook(content: bytes | None) -> Iterator[tuple]:
    """Yield `(problem, row_no, absent_before, cells)` for each row.

    Corruption anywhere invalidates all rows, so a sheet too large to buffer is validated in a
    separate pass first.
    """
    problem, rows = "no_content", []
    if content is not None:
        try:
            workbook = _Workbook(zipfile.ZipFile(io.BytesIO(content)))
            row_iter = workbook.active_rows()
            first_batch = list(itertools.islice(row_iter, _ROWS_PER_BATCH))
            problem, rows = None, (
                workbook.active_rows() if sum(1 for _ in row_iter) else first_batch
            )
        except _CORRUPT_FILE_ERRORS:
            problem = "not_a_workbook"
    prev_row_no = 0
    for row_no, cells in rows:
        yield None, row_no, row_no - prev_row_no - 1, cells
        prev_row_no = row_no
    if not prev_row_no:
        yield problem, None, 0, None


class _Workbook:
    """A minimal xlsx parser that reads the active sheet's cells as text."""

    def __init__(self, archive: zipfile.ZipFile) -> None:
        def parse_part(target: str) -> ElementTree.Element:
            return ElementTree.parse(self._open(target)).getroot()

        self.archive = archive
        if archive.testzip() is not None:
            raise ValueError("a part does not match its checksum")
        workbook = parse_part("workbook.xml")
        rels = [rel.attrib for rel in parse_part("_rels/workbook.xml.rels")]
        targets_by_id = {rel["Id"]: rel["Target"] for rel in rels}
        targets_by_type = {
            rel["Type"].rpartition("/")[2]: rel["Target"] for rel in rels
        }

        views = workbook.findall("{*}bookViews/{*}workbookView")
        active_tab = int(views[0].get("activeTab", 0)) if views else 0
        active_sheet = workbook.findall("{*}sheets/{*}sheet")[active_tab]
        (rel_id,) = (
            value for name, value in active_sheet.items() if name.endswith("}id")
        )
        self.sheet = targets_by_id[rel_id]
        self.ns = workbook.tag.removesuffix("workbook")

        shared_strings_part = targets_by_type.get("sharedStrings")
        items = (
            self._children(shared_strings_part, "sst") if shared_strings_part else ()
        )
        self.strings = [self._joined_runs(item) for item in items]
        self.date_styles = (
            _find_date_styles(parse_part(targets_by_type["styles"]))
            if "styles" in targets_by_type
            else set()
        )
        uses_1904_epoch = any(
            p.get("date1904") in ("1", "true")
            for p in workbook.findall("{*}workbookPr")
        )
        self.epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

    def active_rows(self) -> Iterator[tuple[int, list[str]]]:
        """Yield the row number and fields of each non-empty row in the active sheet."""
        prev_row_no = 0
        for row in self._children(self.sheet, "sheetData"):
            row_no = _check_bounds(int(row.get("r", prev_row_no + 1)), _MAX_ROWS)
            if row_no <= prev_row_no:
                raise ValueError("the rows are out of order")
            prev_row_no = row_no
            fields = [""] * len(BILL_FIELDS)
            column = 0
            for cell in row.iter(f"{self.ns}c"):
                column = _parse_column_number(cell.get("r", "")) or column + 1
                if text := self._cell_text(cell):
                    fields += [""] * (_check_bounds(column, _MAX_COLUMNS) - len(fields))
                    fields[column - 1] = text
            if any(fields):
                yield row_no, fields

    def _open(self, target: str) -> IO[bytes]:
        return self.archive.open(
            posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")
        )

    def _children(self, target: str, tag: str) -> Iterator[ElementTree.Element]:
        """Stream the children of a part's `tag` element, freeing each one after it is yielded."""
        parent, tag = None, self.ns + tag
        for event, element in ElementTree.iterparse(
            self._open(target), ("start", "end")
        ):
            if element.tag == tag:
                parent = element
            elif (
                event == "end"
                and parent is not None
                and len(parent)
                and element is parent[0]
            ):
                yield element
                del parent[0]

    def _cell_text(self, cell: ElementTree.Element) -> str:
        cell_type = cell.get("t", "n")
        value = cell.findtext(f"{self.ns}v")
        if cell_type == "inlineStr":
            return "".join(map(self._joined_runs, cell.iter(f"{self.ns}is")))
        if not value:
            return ""
        if cell_type == "s":
            return self.strings[int(value)]
        if cell_type == "b":
            return str(value == "1")
        if cell_type == "d":
            return _format_timestamp(datetime.fromisoformat(value).replace(tzinfo=None))
        if cell_type != "n":
            return value
        if int(cell.get("s", 0)) in self.date_styles:
            try:
                return _format_timestamp(self.epoch + timedelta(days=float(value)))
            except OverflowError:
                pass
        return _format_number(value)

    def _joined_runs(self, item: ElementTree.Element) -> str:
        """Concatenate a string item's rich text runs, excluding phonetic runs."""
        text = item.findtext(f"{self.ns}t", "")
        for run in item.iter(f"{self.ns}r"):
            text += run.findtext(f"{self.ns}t", "")
        return text


def _find_date_styles(styles: ElementTree.Element) -> set[int]:
    """Return the ids of cell styles whose number format has date/time tokens outside literals."""
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        tokens = re.sub(
            r'"[^"]*"|\[[^]]*]|[\\_*].', "", custom_format.get("formatCode", "")
        )
        is_date[int(custom_format.attrib["numFmtId"])] = bool(
            re.search("[ymdhs]", tokens.lower())
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    )
    return {
        style_id
        for style_id, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _check_bounds(index: int, limit: int) -> int:
    if index > limit:
        raise ValueError("a cell lies outside the sheet")
    return index


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _format_timestamp(timestamp: datetime) -> str:
    return (timestamp + timedelta(milliseconds=500)).isoformat(" ", "seconds")


def _format_number(value: str) -> str:
    """Return the shortest decimal form without an exponent. All-digit values stay exact."""
    if value.isdigit():
        return str(int(value))
    return format(Decimal(repr(float(value) + 0.0)).normalize(), "f")
