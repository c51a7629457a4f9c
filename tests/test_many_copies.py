"""Tests for the per-file overhead of many small masked copies. All statements are synthetic."""

import pytest
from pyspark.sql import DataFrameWriter

from billflow.plans.exports import mask_exports
from billflow.session import settings
from billflow.sources.csv_output import open_copies
from billflow.sources.filesystem import Location
from tests.awkward_tables import masked
from tests.helpers import (
    read_copy,
    make_csv_statement,
    drop_files,
    record,
    capture_text_part_sizes,
    to_tuples,
)


def make_statements(format_number):
    return {
        f"{n}.csv": make_csv_statement([record(format_number(str(n)))])
        for n in range(40)
    } | {"e.csv": b""}


def test_small_copies_are_read_into_few_partitions(spark, tmp_path):
    copies_dir = str(tmp_path / "copies")
    mask_exports(
        spark, drop_files(tmp_path / "inbox", make_statements(str)), copies_dir
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8m"}):
        files_df = open_copies(spark, copies_dir).read_all()
        assert dict(to_tuples(files_df, "file_name", "content")) == make_statements(
            masked
        )
        assert len(set(to_tuples(files_df.selectExpr("spark_partition_id()")))) <= 5


@pytest.mark.parametrize("is_mounted", [True, False])
def test_small_copies_are_written_directly_when_mounted(
    spark, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(Location, "mounted", None)
    copies_dir = str(tmp_path / "copies")
    hadoop_part_sizes = capture_text_part_sizes(monkeypatch)
    index_df = mask_exports(
        spark, drop_files(tmp_path / "inbox", make_statements(str)), copies_dir
    )
    written = {
        name: read_copy(copies_dir, path)
        for name, path in to_tuples(index_df, "file_name", "path")
    }
    assert written == make_statements(masked)
    assert (len(hadoop_part_sizes) < len(written) / 2) == is_mounted


def test_empty_copies_are_written_directly(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(DataFrameWriter, "csv")
    copies_dir = str(tmp_path / "copies")
    files = {"a.csv": b"", "_b.csv": b""}
    index_df = mask_exports(spark, drop_files(tmp_path / "inbox", files), copies_dir)
    written = {
        name: read_copy(copies_dir, path)
        for name, path in to_tuples(index_df, "file_name", "path")
    }
    assert written == files
