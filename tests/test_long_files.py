"""Tests for large CSV files read in splits. All statements, valid or corrupt, are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from billflow import workspace
from billflow.operators.classify import Classifier
from billflow.plans.archive import archive_export, read_archived_records
from billflow.plans.exports import load_exports, mask_exports, rebuild_store
from billflow.plans.load import RejectedInputError
from billflow.schemas import FACTS
from billflow.session import settings
from billflow.sources import csv_splits
from billflow.sources.csv_statements import csv_records, unreadable_files
from billflow.sources.export_files import read_exports
from billflow.sources.filesystem import Location
from tests import brute_force
from tests.awkward_tables import masked
from tests.helpers import (
    assert_same_rows,
    read_copy,
    make_csv_statement,
    drop_files,
    fields_by_file,
    record,
    make_rules,
    shuffled_bytes,
    capture_text_part_sizes,
    to_tuples,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
NUMBER_START = "42000098765"


def force_split_reads(spark, split_bytes, batch_lines=10_000):
    """Return a context manager that forces every CSV file to be read in splits."""
    overrides = {
        "spark.sql.sources.binaryFile.maxLength": "0",
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxPartitionNum": "8",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_lines),
    }
    return settings(spark, overrides)


def make_long_statement(format_number):
    """Build a statement over 4 MB. Most newlines are quoted, many within transaction numbers."""
    numbers = (
        f"{NUMBER_START}{n}" + f"\n{NUMBER_START}" * (n % 2 * 9) for n in range(26_000)
    )
    return make_csv_statement(
        [record(format_number(number), raw_note='a\n"b",\r\nc') for number in numbers]
    )


@pytest.mark.parametrize("split_bytes, batch_lines", [(7, 10_000), (40, 2)])
def test_split_parsing_matches_brute_force_parser(
    spark, tmp_path, split_bytes, batch_lines
):
    rng = random.Random(split_bytes)
    tokens = [*',,,"\n\n\r a店', '""', "\r\n", ',"x,\ny",', BYTE_ORDER_MARK]
    tokens.append(',"\r' + "\n" * 15 + '",')
    texts = [
        "".join(rng.choices(tokens, k=rng.choice([1, 2, 8, 30]))) for _ in range(90)
    ]
    texts += [
        BYTE_ORDER_MARK + suffix
        for suffix in ("", "\n", "\r", "a\r\n", BYTE_ORDER_MARK, '"\n"\r')
    ]
    prefixes = ["", "", "", "_", ".", "12:00 ", "_100% [a]+/"]
    files = {
        f"{prefixes[n % 7]}{n}.csv": text.encode()
        + (b"\xe5\xba" if n % 20 == 1 else b"")
        for n, text in enumerate(texts)
    }
    with force_split_reads(spark, split_bytes, batch_lines):
        actual = fields_by_file(
            csv_records(read_exports(spark, drop_files(tmp_path, files)))
        )
    assert actual == {
        Path(name).name: brute_force.csv_records(data) for name, data in files.items()
    }


def test_large_file_is_read_by_multiple_tasks_after_config_change(spark, tmp_path):
    inbox = drop_files(tmp_path, {"long.csv": make_long_statement(str)})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500k"}):
        records_df = csv_records(read_exports(spark, inbox))
    agg_exprs = (
        "count(DISTINCT task)",
        "count(DISTINCT row_no)",
        "count(*)",
        "max(row_no)",
    )
    num_tasks, *row_counts = (
        records_df.selectExpr("*", "spark_partition_id() task")
        .selectExpr(*agg_exprs)
        .first()
    )
    assert num_tasks >= 8 and row_counts == [26_018] * 3


def test_plaintext_numbers_in_large_file_are_never_shuffled_or_written(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Location, "remove", Location.remove_at_exit)
    monkeypatch.setattr(
        workspace, "shared_root", lambda _: str(tmp_path / "out" / "shared")
    )
    inbox = drop_files(tmp_path / "inbox", {"long.csv": make_long_statement(str)})
    assert (tmp_path / "inbox" / "long.csv").stat().st_size > 4 * 2**20
    copies_dir, store_dir, archive_dir = (
        str(tmp_path / "out" / name) for name in ("a", "b", "c")
    )
    split_settings = settings(spark, {"spark.sql.files.maxPartitionBytes": "200k"})
    with split_settings, shuffled_bytes(spark) as shuffled:
        ((path,),) = to_tuples(mask_exports(spark, inbox, copies_dir), "path")
        store = load_exports(spark, inbox, store_dir, Classifier(make_rules(spark)))
        archive_export(spark, f"{inbox}/long.csv", archive_dir)
    assert read_copy(copies_dir, path) == make_long_statement(masked)
    assert store.read(FACTS).count() == 26_000

    def read_decoded_bytes(file):
        if file.suffix == ".parquet":
            return str(pq.ParquetFile(file).read().to_pydict()).encode()
        return file.read_bytes()

    written = (
        read_decoded_bytes(file)
        for file in (tmp_path / "out").rglob("*")
        if file.is_file()
    )
    for content in map(b"".join, (shuffled, written)):
        assert content.count(masked(f"{NUMBER_START}0").encode()) >= 3
        assert content.count(NUMBER_START.encode()) == 0


def test_oversized_record_fails_only_its_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_splits, "MOST_RECORD_BYTES", 1000)
    files = {
        "line.csv": b"a\n" + b"x" * 5000,
        "run.csv": b'"%b"' % (b"x\n" * 2500),
        "a.csv": b"a",
    }
    with force_split_reads(spark, 400):
        records_df = csv_records(read_exports(spark, drop_files(tmp_path, files)))
        errors = dict(to_tuples(unreadable_files(records_df), "file_name", "problem"))
    assert errors == {"line.csv": "incomplete", "run.csv": "too_large"}


def test_archive_partitions_export_by_month_and_rebuilds_store(spark, tmp_path):
    times_by_month = {
        "2026-01": ["2026-01-31 23:59:59", "2026-01-01 00:00:00"],
        "2025-12": ["2025-12-05 08:00:00"],
        "undated": ["", "2026-02-30 10:00:00", "2026/01/01 10:00"],
    }
    months = random.Random(1).choices(list(times_by_month), k=300)

    def make_records(format_number):
        return [
            record(
                format_number(str(n)) if n % 9 else "",
                time=(times_by_month[m] * 2)[n % 2],
                raw_note=' "a",\r\n',
            )
            for n, m in enumerate(months)
        ]

    (tmp_path / "export").write_bytes(make_csv_statement(make_records(str), "\r\n"))
    archive_dir = str(tmp_path / "archive")
    with force_split_reads(spark, 3000):
        index_df = archive_export(spark, str(tmp_path / "export"), archive_dir)
        archived_records = read_archived_records(spark, archive_dir).toArrow()
    expected = {
        m: [r for r, month in zip(make_records(masked), months) if month == m]
        for m in times_by_month
    }
    statements = {
        name: read_copy(archive_dir, path)
        for name, path in to_tuples(index_df, "file_name", "path")
    }
    assert statements == {
        f"{month}.csv": make_csv_statement(records)
        for month, records in expected.items()
    }
    expected_rows = [
        (month, *row)
        for month, records in expected.items()
        for row in enumerate(records, start=19)
    ]
    assert_same_rows(archived_records, expected_rows)

    store = rebuild_store(
        spark, archive_dir, str(tmp_path / "store"), Classifier(make_rules(spark))
    )
    valid_hashes = [
        (fields[8],)
        for month, _, fields in expected_rows
        if fields[8] and month != "undated"
    ]
    assert_same_rows(store.read(FACTS).select("trans_hash"), valid_hashes)


def test_archive_accepts_empty_export_and_rejects_corrupt_export(spark, tmp_path):
    contents = {
        "empty": b"",
        "_header": make_csv_statement([]),
        "cut": make_csv_statement([]) + b'"a',
    }
    drop_files(tmp_path, contents)
    for name in ("empty", "_header"):
        assert archive_export(
            spark, str(tmp_path / name), f"{tmp_path}/of{name}"
        ).isEmpty()
        assert read_archived_records(spark, f"{tmp_path}/of{name}").isEmpty()
    with pytest.raises(RejectedInputError, match="open_quote"):
        archive_export(spark, str(tmp_path / "cut"), str(tmp_path / "none"))
    assert not (tmp_path / "none").exists()


@pytest.mark.parametrize("is_mounted", [True, False])
def test_single_month_is_written_in_parallel_when_mounted(
    spark, tmp_path, monkeypatch, as_if_large, is_mounted
):
    def make_statement(format_number):
        return make_csv_statement(
            [record(format_number(str(n)), raw_note="a\nb") for n in range(2000)]
        )

    if not is_mounted:
        monkeypatch.setattr(Location, "mounted", None)
    (tmp_path / "export").write_bytes(make_statement(str))
    part_sizes = capture_text_part_sizes(monkeypatch)
    archive_dir = str(tmp_path / "archive 100%")
    ((path,),) = to_tuples(
        archive_export(spark, str(tmp_path / "export"), archive_dir), "path"
    )
    assert read_copy(archive_dir, path) == make_statement(masked)
    assert (max(part_sizes) < sum(part_sizes) / 4) == is_mounted
