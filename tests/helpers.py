"""Helpers for building small test inputs and comparing results."""

import csv
import io
import os
import threading
import zipfile
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from billflow.functions.csv_text import split_fields
from billflow.schemas import BILL_FIELDS, HEADER_RECORD_COUNT, RULES, Table

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DECIMAL(10,2)": pa.decimal128(10, 2),
    "ARRAY<STRING>": pa.list_(pa.string()),
}


def make_arrow_table(table, rows):
    """Build an Arrow table from tuples or dicts. Omitted columns are null."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, table, rows):
    """Build a DataFrame from a `Table` definition or a `name TYPE, name TYPE` schema string."""
    if isinstance(table, str):
        table = Table("rows", dict(column.split() for column in table.split(", ")))
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def make_rules(spark, *pairs):
    """Build a rules DataFrame from (keyword, label) pairs in rank order."""
    return make_df(
        spark, RULES, [(rank, *pair) for rank, pair in enumerate(pairs, start=1)]
    )


def write_table(folder, table, rows):
    pq.write_table(
        make_arrow_table(table, rows), Path(folder) / f"{table.name}.parquet"
    )


def read_rows(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table.name}.parquet").to_pylist()


def to_tuples(result, *columns):
    """Collect a DataFrame or Arrow table as tuples in row order, optionally selecting columns."""
    selected = result.select(list(columns)) if columns else result
    table = selected if isinstance(selected, pa.Table) else selected.toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_same_rows(result, expected):
    """Assert that the rows match, ignoring order but counting duplicates."""
    actual_rows = _to_multiset(to_tuples(result))
    expected_rows = _to_multiset(expected)
    assert (
        not expected_rows - actual_rows
    ), f"missing rows; unexpected are {list(actual_rows - expected_rows)[:5]}"
    assert not actual_rows - expected_rows, "unexpected rows"


def _to_multiset(rows):
    def normalize(value):
        if isinstance(value, float):
            return round(value, 9)
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize, row)) for row in rows)


def connect_duckdb(data_dir, **overrides):
    """Open a DuckDB connection with a view per table, optionally overridden by Arrow tables."""
    connection = duckdb.connect()
    tables = {
        path.stem: pq.read_table(path) for path in Path(data_dir).glob("*.parquet")
    }
    for name, table in (tables | overrides).items():
        connection.register(name, table)
    return connection


def record(
    number, name="北门面馆", amount="10.00", time="2026-04-10 12:00:00", **others
):
    """Return the eleven fields of a synthetic payment record."""
    values = [
        time,
        "商户消费",
        name,
        "/",
        "支出",
        amount,
        "零钱",
        "支付成功",
        number,
        "/",
        "/",
    ]
    return list((dict(zip(BILL_FIELDS, values)) | others).values())


def bill_rows(file_id, records, folder="inbox/a"):
    """Convert records to the rows of a statement that arrived on day `file_id` of the month."""
    arrived_at = datetime(2026, 5, file_id)
    numbered_records = enumerate(records, start=HEADER_RECORD_COUNT + 1)
    return [
        (file_id, row_no, folder, arrived_at, *fields)
        for row_no, fields in numbered_records
    ]


def with_preamble(records):
    preamble = [["statement"], [], ["two\nlines, quoted"]] + [["note"]] * (
        HEADER_RECORD_COUNT - 4
    )
    return [*preamble, list(BILL_FIELDS), *records]


def make_csv_statement(records, line_end="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(with_preamble(records))
    return buffer.getvalue().encode()


def drop_files(folder, files):
    """Write files to a drop folder, with modification times increasing in the order given."""
    for arrival_index, (name, content) in enumerate(files.items()):
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (0, 1_700_000_000 + arrival_index))
    return str(folder)


def read_copy(folder, path):
    """Read the bytes of the copy listed under `path` in the folder's index."""
    (part_file,) = Path(folder, path).glob("part-*")
    return part_file.read_bytes()


def list_copy_files(folder):
    return [
        part
        for part in Path(folder).rglob("part-*")
        if part.parent.name != "file=index"
    ]


def capture_text_part_sizes(monkeypatch):
    """Patch Spark's text writer and return a list that collects the size of each part file."""
    sizes, original_text = [], DataFrameWriter.text

    def patched_text(writer, path, **options):
        original_text(writer, path, **options)
        parts = Path(path.removeprefix("file:")).rglob("part-*-*")
        sizes.extend(part.stat().st_size for part in parts)

    monkeypatch.setattr(DataFrameWriter, "text", patched_text)
    return sizes


@contextmanager
def passes_over(spark, monkeypatch):
    """Yield a function that counts the block's actions whose input paths contain a substring."""
    input_files, df_class = [], type(spark.range(0))

    def record_inputs(action, df_arg_index):
        def wrapper(*args):
            input_files.append(args[df_arg_index].inputFiles())
            return action(*args)

        return wrapper

    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrameWriter, "__init__", record_inputs(DataFrameWriter.__init__, 1)
        )
        for name in ("collect", "count", "toArrow"):
            patch.setattr(df_class, name, record_inputs(getattr(df_class, name), 0))
        yield lambda substring: sum(
            any(substring in path for path in paths) for paths in input_files
        )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def plan_nodes(df):
    """Yield each operator in the executed plan with the names of its ancestors, root first."""
    stack = [(df._jdf.queryExecution().executedPlan(), [])]
    while stack:
        node, ancestors = stack.pop()
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            stack.append((node.executedPlan(), ancestors))
        elif name.endswith("QueryStage"):
            stack.append((node.plan(), ancestors))
        else:
            yield node, ancestors
            stack += (
                (children.apply(n), [*ancestors, name]) for n in range(children.size())
            )


@contextmanager
def shuffled_bytes(spark):
    """Capture the contents of shuffle files written in the block before Spark can delete them."""
    # The environment or an earlier session may have overridden `spark.local.dir`.
    local_dirs = spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    folders = [Path(local_dir.getPath()) for local_dir in local_dirs]
    contents = {}

    def list_shuffle_files():
        return {file for folder in folders for file in folder.rglob("shuffle_*.data")}

    existing_files = list_shuffle_files()
    stop_event = threading.Event()

    def poll_shuffle_files():
        is_last_poll = False
        while not is_last_poll:
            is_last_poll = stop_event.wait(0.2)
            for file in list_shuffle_files() - existing_files - contents.keys():
                with suppress(FileNotFoundError):
                    contents[file] = file.read_bytes()

    with ThreadPoolExecutor(1) as pool:
        poll_future = pool.submit(poll_shuffle_files)
        try:
            yield contents.values()
        finally:
            stop_event.set()
        poll_future.result()


def fields_by_file(records_df):
    """Map each file name to its records as lists of values, or to None if it is unreadable."""
    fields_df = records_df.select(
        "file_name", "problem", "row_no", split_fields("record")
    )
    records_by_file = {}
    for name, problem, row_no, fields in sorted(to_tuples(fields_df)):
        file_records = records_by_file.setdefault(name, None if problem else [])
        if row_no:
            assert row_no == len(file_records) + 1
            file_records.append(fields)
    return records_by_file


def workbook(sheets, active=0, strings="", styles="", properties=""):
    """Build an xlsx file from the inner XML of each sheet's `sheetData` and of the other parts."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = [
        (
            "worksheet",
            f"<worksheet {main_xmlns}><sheetData>{rows}</sheetData></worksheet>",
        )
        for rows in sheets
    ]
    parts.append(("sharedStrings", f"<sst {main_xmlns}>{strings}</sst>"))
    parts.append(("styles", f"<styleSheet {main_xmlns}>{styles}</styleSheet>"))
    sheets_xml = "".join(
        f'<sheet name="s{n}" r:id="r{n}"/>' for n in range(len(sheets))
    )
    rels_xml = "".join(
        f'<Relationship Id="r{n}" Type="{rels_ns}/{part_type}" Target="part{n}.xml"/>'
        for n, (part_type, _) in enumerate(parts)
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {main_xmlns} xmlns:r="{rels_ns}">{properties}<bookViews>'
            f'<workbookView activeTab="{active}"/></bookViews><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        for n, (_, xml) in enumerate(parts):
            archive.writestr(f"xl/part{n}.xml", xml)
    return buffer.getvalue()


def make_xlsx_statement(records):
    rows = (
        f'<row r="{row_no}">'
        + "".join(
            f'<c r="{letter}{row_no}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for letter, text in zip("ABCDEFGHIJKLM", fields)
            if text
        )
        + "</row>"
        for row_no, fields in enumerate(with_preamble(records), start=1)
        if any(fields)
    )
    return workbook(["".join(rows)])
