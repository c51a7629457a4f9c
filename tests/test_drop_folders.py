"""Tests for drop folder listing and file failure handling. All statements are synthetic."""

import os
from pathlib import Path

import pytest
from py4j.java_gateway import GatewayClient

from billflow.operators.classify import Classifier
from billflow.plans import exports
from billflow.schemas import FACTS, LOAD_LOG
from billflow.session import settings
from billflow.sources import csv_splits
from billflow.sources.export_files import open_inbox
from billflow.sources.store import Store
from billflow.streaming import watch
from billflow.streaming.sink import SinkConfig
from tests.awkward_tables import masked
from tests.helpers import (
    assert_same_rows,
    make_csv_statement,
    drop_files,
    record,
    make_rules,
    to_tuples,
    make_xlsx_statement,
)

# Simulates the 2 GB limit on a single binary value.
LOW_MAX_LENGTH_CONF = {"spark.sql.sources.binaryFile.maxLength": "2000"}


def statement(name, num_records=1):
    return make_csv_statement([record(f"{name} {n}") for n in range(num_records)])


def outcomes(store):
    log = to_tuples(store.read(LOAD_LOG), "file_name", "outcome", "problem")
    return {name: problem or outcome for name, outcome, problem in log}


def test_lists_nested_files_without_per_file_py4j_calls(spark, tmp_path, monkeypatch):
    def count_listing_calls(folder, num_files):
        names = [f"{n % 7}/_{n % 3}/.{n}.csv" for n in range(num_files)] + [
            "top 100%.csv",
            "a/b/c/d",
        ]
        inbox = drop_files(folder, dict.fromkeys(names, b""))
        calls = []
        original_send = GatewayClient.send_command

        def counting_send(client, command, *args, **kwargs):
            calls.append(command.startswith("c"))
            return original_send(client, command, *args, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(GatewayClient, "send_command", counting_send)
            files = (
                open_inbox(spark, inbox).read_all().select("path", "content").toArrow()
            )
        assert_same_rows(files, [(f"file:{inbox}/{name}", b"") for name in names])
        return sum(calls)

    baseline_calls = count_listing_calls(tmp_path / "few", 30)
    assert 0 < count_listing_calls(tmp_path / "many", 3000) < 1.2 * baseline_calls


def test_listing_skips_undecodable_names_and_broken_symlinks(spark, tmp_path):
    inbox = drop_files(tmp_path, {"a.csv": b""})
    Path(os.fsdecode(inbox.encode() + b"/\xff.csv")).write_bytes(b"")
    (tmp_path / "broken.csv").symlink_to(tmp_path / "nowhere")
    assert to_tuples(open_inbox(spark, inbox).listing, "file_name") == [("a.csv",)]


def test_logs_files_that_fail_after_listing_and_loads_the_rest(
    spark, tmp_path, monkeypatch
):
    record_counts = {
        "good": 1,
        "long": 40,
        "gone": 1,
        "long_gone": 40,
        "closed": 1,
        "resaved": 1,
    }
    input_dir = tmp_path / "feed"
    drop_files(
        input_dir,
        {
            f"{name}.csv": statement(name, count)
            for name, count in record_counts.items()
        },
    )

    def list_then_modify_files(*args):
        inbox = open_inbox(*args)
        for name in ("gone", "long_gone", "closed"):
            (input_dir / f"{name}.csv").rename(tmp_path / name)
        (input_dir / "closed.csv").mkdir()
        (input_dir / "resaved.csv").write_bytes(statement("again"))
        return inbox

    sink_config = SinkConfig(
        str(tmp_path / "store"), str(tmp_path / "progress"), until_idle=True
    )
    classifier = Classifier(make_rules(spark))
    with monkeypatch.context() as patch, settings(spark, LOW_MAX_LENGTH_CONF):
        patch.setattr(watch, "open_inbox", list_then_modify_files)
        job_args = (spark, str(input_dir), sink_config, classifier)
        watch.watch_exports(*job_args, settle_seconds=0).awaitTermination()
    store = Store(spark, sink_config.store)
    expected = [
        "committed",
        "committed",
        "vanished",
        "vanished",
        "cannot_open",
        "changed",
    ]
    assert outcomes(store) == {
        f"{name}.csv": outcome for name, outcome in zip(record_counts, expected)
    }
    assert store.read(FACTS).count() == 41

    (tmp_path / "gone").rename(input_dir / "gone.csv")
    exports.clear_failed_files(store)
    retried = exports.load_exports(spark, str(input_dir), store.location, classifier)
    assert set(outcomes(retried).values()) == {"committed"}
    new_facts_df = retried.read(FACTS).where("trans_id > 41").select("trans_hash")
    assert_same_rows(new_facts_df, [(masked("gone 0"),), (masked("again 0"),)])


@pytest.mark.parametrize("fate", ["vanished", "changed"])
def test_logs_large_file_that_fails_between_scans(spark, tmp_path, monkeypatch, fate):
    inbox = drop_files(
        tmp_path / "in", {"a.csv": statement("a", 40), "b.csv": statement("b", 40)}
    )
    first_scan = csv_splits._summaries
    target_file = tmp_path / "in" / "b.csv"

    def scan_then_modify_file(lines):
        summaries = first_scan(lines)
        target_file.write_bytes(statement("c", 40))
        if fate == "vanished":
            target_file.unlink()
        return summaries

    monkeypatch.setattr(csv_splits, "_summaries", scan_then_modify_file)
    with settings(spark, LOW_MAX_LENGTH_CONF):
        store = exports.load_exports(
            spark, inbox, f"{tmp_path}/store", Classifier(make_rules(spark))
        )
    assert outcomes(store) == {"a.csv": "committed", "b.csv": fate}
    assert store.read(FACTS).count() == 40


def test_logs_oversized_workbook(spark, tmp_path):
    files = {
        "a/微信支付账单(1).xlsx": make_xlsx_statement([record("1")]),
        "b/微信支付账单(2).xlsx": make_xlsx_statement(
            [record(str(n)) for n in range(200)]
        ),
    }
    paths = (
        drop_files(tmp_path / "in", files),
        str(tmp_path / "store"),
        str(tmp_path / "report"),
    )
    with settings(spark, LOW_MAX_LENGTH_CONF):
        exports.workbook_to_report(spark, *paths, Classifier(make_rules(spark)))
    assert sorted(outcomes(Store(spark, paths[1])).values()) == [
        "committed",
        "too_large",
    ]
