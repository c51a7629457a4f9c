"""Tests for CSV and workbook file I/O. All statements, including corrupt ones, are synthetic."""

import os
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from billflow.functions.csv_text import join_fields, split_fields
from billflow.plans.exports import convert_workbooks, mask_exports
from billflow.schemas import EXPORT_FILES
from billflow.sources import csv_output
from billflow.sources.csv_statements import csv_records, mask_records, unreadable_files
from billflow.sources.export_files import read_exports
from billflow.sources.workbooks import scan_bill_xlsx, workbook_records
from tests import brute_force
from tests.awkward_tables import masked
from tests.helpers import (
    assert_same_rows,
    list_copy_files,
    read_copy,
    make_csv_statement,
    drop_files,
    fields_by_file,
    make_df,
    record,
    to_tuples,
    workbook,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


@pytest.fixture(scope="module")
def jumbles(tmp_path_factory):
    """Create an input directory of fuzzed files built from CSV special characters."""
    folder, rng = tmp_path_factory.mktemp("inbox") / "账单 100% #1", random.Random(4)
    folder.mkdir()
    tokens = [*',,,,,""\n\r\\ a店', '""', "\r\n", ',"x,\ny",', BYTE_ORDER_MARK]
    for n in range(120):
        text = "".join(rng.choices(tokens, k=rng.choice([1, 3, 8, 40])))
        (folder / f"{n}.csv").write_bytes(
            text.encode() + (b"\xe5\xba" if n % 20 == 0 else b"")
        )
    return folder


@pytest.mark.parametrize("archived", [False, True])
def test_csv_parsing_matches_reference_parser(spark, jumbles, archived):
    expected = {
        file.name: brute_force.csv_records(file.read_bytes())
        for file in jumbles.iterdir()
    }
    files_df = read_exports(spark, str(jumbles))
    files_df = files_df.select(*EXPORT_FILES.columns) if archived else files_df
    assert fields_by_file(csv_records(files_df)) == expected


def test_unquoted_files_are_split_only_at_line_boundaries(spark):
    rng = random.Random(5)
    tokens = [*",\n\n\ra店🌙", "\r\n", "long line" * 5]
    contents = {
        f"{n}.csv": "".join(rng.choices(tokens, k=n)).encode() for n in range(150)
    }
    rows = [
        (0, "inbox", name, datetime(2026, 1, 1), data)
        for name, data in contents.items()
    ]
    actual = fields_by_file(csv_records(make_df(spark, EXPORT_FILES, rows)))
    assert actual == {
        name: brute_force.csv_records(data) for name, data in contents.items()
    }


def test_csv_write_preserves_records_after_repartition(spark, jumbles, tmp_path):
    records_df = csv_records(read_exports(spark, str(jumbles))).repartition(3)
    output = tmp_path / "副本 1"
    index_df = csv_output.write_csv_files(records_df, str(output))
    index_rows = to_tuples(index_df, "file_name", "problem", "path")
    assert len(index_rows) == 120
    for name, problem, path in index_rows:
        original = brute_force.csv_records((jumbles / name).read_bytes())
        assert (problem is None) == (path is not None) == (original is not None)
        if path:
            assert brute_force.csv_records(read_copy(output, path)) == original
    assert len(list_copy_files(output)) == sum(
        path is not None for *_, path in index_rows
    )


def test_csv_write_supports_hadoop_only_filesystems(spark, jumbles, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.mounted.link./data", tmp_path.as_uri())
    records_df = csv_records(read_exports(spark, str(jumbles)))
    output = "viewfs://mounted/data/out"
    assert csv_output.write_csv_files(records_df, output).count() == 120
    columns = ("file_id", "row_no", "record")
    actual_df = csv_records(csv_output.open_copies(spark, output).read_all()).select(
        *columns
    )
    assert_same_rows(
        actual_df, to_tuples(records_df.where("problem IS NULL"), *columns)
    )


def test_failed_write_leaves_no_partial_files(spark, jumbles, tmp_path):
    records_df = csv_records(read_exports(spark, str(jumbles)))
    failing_expr = F.expr("IF(row_no = 3, raise_error('made-up failure'), record)")
    with pytest.raises(Exception, match="made-up failure"):
        csv_output.write_csv_files(
            records_df.withColumn("record", failing_expr), str(tmp_path / "out")
        )
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_masks_only_ninth_field_regardless_of_other_fields(spark):
    rng = random.Random(6)
    raw_fields = [
        "",
        "1",
        " 2\t",
        '""',
        '"3,4"',
        '"5\n"',
        '"6""7"',
        '8"',
        '"9"x"y',
        "店",
    ]
    lines = [
        ",".join(rng.choices(raw_fields, k=rng.randint(7, 12))) for _ in range(400)
    ]
    content = "\n".join(lines).encode()
    expected = brute_force.csv_records(content)
    for fields in expected[18:]:
        fields[8:9] = [trans_no and masked(trans_no) for trans_no in fields[8:9]]
    files_df = make_df(
        spark, EXPORT_FILES, [(1, "inbox", "a.csv", datetime(2026, 1, 1), content)]
    )
    assert fields_by_file(mask_records(csv_records(files_df))) == {"a.csv": expected}


def test_long_quoted_fields_round_trip(spark):
    values = ['a"\n,' * 50_000, "", "\r", '"']
    cells_df = make_df(spark, "cells ARRAY<STRING>", [(values,)])
    lines_df = cells_df.withColumn("line", join_fields("cells"))
    assert to_tuples(lines_df, split_fields("line")) == [(values,)]


def test_unreadable_files_are_reported_with_error_type(spark):
    contents = {
        "no_content": None,
        "not_utf8": b"\xff",
        "open_quote": b'a,"b',
        "fine": b'a"b',
    }
    rows = [
        (0, "inbox", f"{n}.csv", datetime(2026, 1, 1), data)
        for n, data in contents.items()
    ]
    records_df = csv_records(make_df(spark, EXPORT_FILES, rows))
    unreadable_df = unreadable_files(records_df).select("file_name", "problem")
    assert_same_rows(
        unreadable_df, [(f"{name}.csv", name) for name in contents if name != "fine"]
    )


def test_mask_exports_handles_duplicate_file_names_and_never_overwrites(
    spark, tmp_path
):
    for owner in "ab":
        (tmp_path / "inbox" / owner).mkdir(parents=True)
        statement = make_csv_statement([record(f"42{owner}", amount="1,234.50")])
        (tmp_path / "inbox" / owner / "bill.csv").write_bytes(statement)
    inbox = str(tmp_path / "inbox")
    output = tmp_path / "masked"
    paths_by_folder = dict(
        to_tuples(mask_exports(spark, inbox, str(output)), "folder", "path")
    )
    assert len(paths_by_folder) == 2
    for folder, path in paths_by_folder.items():
        expected = make_csv_statement(
            [record(masked(f"42{folder[-1]}"), amount="1,234.50")]
        )
        assert read_copy(output, path) == expected
    with pytest.raises(FileExistsError):
        mask_exports(spark, inbox, str(output))


def test_multi_block_statement_is_masked_into_single_file(spark, tmp_path):
    def build_statement(format_trans_no):
        notes = ['two\nlines, "quoted"'] * 10_000 + ["/"] * 40_000
        return make_csv_statement(
            [
                record(format_trans_no(str(n)), raw_note=note)
                for n, note in enumerate(notes)
            ]
        )

    inbox = drop_files(tmp_path / "inbox", {"large.csv": build_statement(str)})
    assert os.path.getsize(f"{inbox}/large.csv") > 4 * 2**20
    ((path,),) = to_tuples(mask_exports(spark, inbox, str(tmp_path / "masked")), "path")
    assert read_copy(tmp_path / "masked", path) == build_statement(masked)


@pytest.mark.parametrize("name", ["bill.csv", "_bill.csv"])
def test_read_exports_accepts_single_file_path(spark, tmp_path, name):
    (tmp_path / name).write_text("a,b")
    assert to_tuples(
        csv_records(read_exports(spark, str(tmp_path / name))), "record"
    ) == [("a,b",)]


def test_resaved_file_gets_new_id_and_arrival_time(spark, tmp_path):
    arrivals = []
    for day in (1, 2):
        (tmp_path / "bill.csv").write_text("same")
        os.utime(
            tmp_path / "bill.csv", (0, datetime(2026, 1, day, tzinfo=UTC).timestamp())
        )
        arrivals += to_tuples(
            read_exports(spark, str(tmp_path)), "file_id", "arrived_at"
        )
    assert arrivals[0][0] != arrivals[1][0]
    assert [arrived_at for _, arrived_at in arrivals] == [
        datetime(2026, 1, 1),
        datetime(2026, 1, 2),
    ]


STYLES = """
    <numFmts>
        <numFmt numFmtId="164" formatCode="yyyy/m/d"/>
        <numFmt numFmtId="165" formatCode="[Red]0.00&quot; days&quot;"/>
    </numFmts>
    <cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
"""

CELLS = {
    '<c s="1"><v>45658.999999999</v></c>': "2025-01-02 00:00:00",
    '<c s="2"><v>45658.5</v></c>': "2025-01-01 12:00:00",
    '<c t="s"><v>0</v></c>': " 北门, 面馆",
    '<c t="inlineStr"><is><t>a\n"b"</t></is></c>': 'a\n"b"',
    '<c s="3"/>': "",
    '<c s="3"><v>1234.50</v></c>': "1234.5",
    "<c><v>1.2E1</v></c>": "12",
    "<c><v>1E-7</v></c>": "0.0000001",
    "<c><v>4200000000000000000000000001</v></c>": "4200000000000000000000000001",
    '<c t="str"><f>A1</f><v>007</v></c>': "007",
    "<c><v>67.810000000000002</v></c>": "67.81",
}


def test_all_cell_types_are_converted_to_strings(spark, tmp_path):
    shared_strings = (
        "<si><r><rPr/><t> 北门,</t></r><r><t> 面馆</t></r><rPh><t>guide</t></rPh></si>"
    )
    out_of_range_row = '<row r="20"><c r="L20"><v>1</v></c></row>'
    sheet = f'{out_of_range_row}<row r="22">{"".join(CELLS)}</row><row><c r="K23"><v>-0.0</v></c></row>'
    inactive_sheet = '<row r="19"><c><v>1</v></c></row>'
    (tmp_path / "a.xlsx").write_bytes(
        workbook([inactive_sheet, sheet], 1, shared_strings, STYLES)
    )
    bill_df = scan_bill_xlsx(workbook_records(read_exports(spark, str(tmp_path))))
    expected = [(22, *CELLS.values()), (23, *[""] * 10, "0")]
    assert_same_rows(
        bill_df.drop("file_id", "folder", "file_name", "arrived_at"), expected
    )


def test_conversion_preserves_row_numbers_and_reports_corrupt_workbooks(
    spark, tmp_path
):
    sheet = '<row r="3"><c r="B3" s="1"><v>1</v></c></row>'
    valid_workbook = workbook(
        [sheet], styles=STYLES, properties='<workbookPr date1904="1"/>'
    )
    corrupt_workbooks = {
        "cut.xlsx": valid_workbook[:-30],
        "bad_xml.xlsx": workbook(["<row>"]),
        "no_sheet.xlsx": workbook([sheet], active=4),
        "no_string.xlsx": workbook(['<row><c t="s"><v>3</v></c></row>']),
    }
    (tmp_path / "inbox").mkdir()
    for name, content in {"intact.xlsx": valid_workbook, **corrupt_workbooks}.items():
        (tmp_path / "inbox" / name).write_bytes(content)
    index_df = convert_workbooks(spark, str(tmp_path / "inbox"), str(tmp_path / "out"))

    problems = dict(to_tuples(index_df, "file_name", "problem"))
    assert problems == {
        "intact.xlsx": None,
        **dict.fromkeys(corrupt_workbooks, "not_a_workbook"),
    }
    (output_file,) = list_copy_files(tmp_path / "out")
    assert output_file.read_text().splitlines() == ["," * 10] * 2 + [
        ",1904-01-02 00:00:00" + "," * 9
    ]


def test_decodes_only_non_empty_rows(spark, tmp_path):
    def build_rows_xml(*row_numbers):
        return "".join(f'<row r="{n}"><c><v>{n}</v></c></row>' for n in row_numbers)

    odd_rows = range(1, 50_000, 2)
    files = {
        "sparse.xlsx": workbook(
            [build_rows_xml(20) + '<row r="1048576"><c r="XFD1048576"/></row>']
        ),
        "long.xlsx": workbook([build_rows_xml(*odd_rows)]),
        "damaged_late.xlsx": workbook(
            [build_rows_xml(*odd_rows) + '<row><c t="s"><v>3</v></c></row>']
        ),
    }
    records_df = workbook_records(read_exports(spark, drop_files(tmp_path, files)))
    expected = [
        ("sparse.xlsx", 20),
        ("damaged_late.xlsx", None),
        *(("long.xlsx", n) for n in odd_rows),
    ]
    assert_same_rows(records_df.select("file_name", "row_no"), expected)
