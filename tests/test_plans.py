"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from billflow.operators.facts import match_existing_facts
from billflow.operators.proposals import (
    flatten_proposal,
    validate_keywords,
    parse_proposals,
)
from billflow.plans.exports import mask_exports, find_unprocessed_files
from billflow.queries import get_named_queries
from billflow.queries.inputs import QueryInputs
from billflow.sources import csv_output
from billflow.sources.csv_statements import csv_records, mask_records
from billflow.sources.export_files import BatchLimits, open_inbox
from billflow.sources.workbooks import workbook_records
from billflow.workspace import repartition_if_small
from tests.helpers import drop_files, plan_nodes


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Return a function that gets the physical plan of a DataFrame or a named query."""

    def explain_query(query):
        df = (
            get_named_queries()[query](spark, sample_dir)
            if isinstance(query, str)
            else query
        )
        df.explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "name", ["match_rules", "uncovered_merchants", "shadowed_rules"]
)
def test_keyword_matching_avoids_cross_joins_and_python_udfs(plan_of, name):
    assert not re.search("NestedLoop|Cartesian|Python|Arrow", plan_of(name))


@pytest.mark.parametrize("name", ["match_rules", "category_drift", "check_integrity"])
def test_large_inputs_are_not_broadcast(plan_of, name, as_if_large):
    assert "Broadcast" not in plan_of(name)


def test_reports_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("daily_expense")
    assert "EqualTo(direction,1)" in plan
    assert "struct<trade_time:timestamp_ntz,amount:decimal(10,2),direction:int>" in plan


def test_top_merchants_applies_group_limit_before_shuffle(plan_of):
    assert plan_of("top_merchants_by_category").count(") WindowGroupLimit") == 2


def test_latest_export_does_not_read_file_content(plan_of):
    assert "content" not in plan_of("latest_export")


def test_deduplication_uses_partial_aggregation_and_parses_once(plan_of):
    plan = plan_of("first_per_transaction")
    assert "partial_min" in plan
    assert "Window" not in plan
    assert plan.count("as timestamp_ntz") == 1


def test_archived_statements_are_parsed_and_masked_in_jvm(spark, sample_dir, plan_of):
    masked_df = mask_records(csv_records(QueryInputs(spark, sample_dir).files))
    assert not re.search("Python|Arrow|Window", plan_of(masked_df))


def test_unsplit_files_are_masked_and_written_without_shuffle(
    spark, tmp_path, monkeypatch
):
    published_dfs = []
    monkeypatch.setattr(
        csv_output, "_publish", lambda outputs, _: published_dfs.append(outputs)
    )
    mask_exports(
        spark, drop_files(tmp_path, {"a.csv": b"a,b"}), str(tmp_path / "unused")
    )
    (ancestors,) = (
        ancestors
        for node, ancestors in plan_nodes(published_dfs[0])
        if node.nodeName() == "MapInArrow"
    )
    assert "Exchange" not in ancestors


def test_batches_are_arrival_ranges_pushed_down_to_scan(spark, awkward_dir, plan_of):
    inbox = open_inbox(spark, QueryInputs(spark, awkward_dir).inbox)
    sort_columns = ["arrived_at", "file_id"]
    file_size = inbox.listing.first().length
    for limits in (BatchLimits(files=15), BatchLimits(bytes=15 * file_size)):
        batches = [
            batch.select(sort_columns) for batch in inbox.waves(inbox.listing, limits)
        ]
        arrivals = [sorted(batch.collect()) for batch in batches]
        assert list(map(len, arrivals)) == [15, 15, 10]
        assert sum(arrivals, []) == sorted(inbox.listing.select(sort_columns).collect())
        assert "GreaterThanOrEqual(arrived_at" in plan_of(batches[1])


@pytest.mark.parametrize(
    "extension, decode", [(".csv", csv_records), (".xlsx", workbook_records)]
)
def test_files_are_selected_by_name_without_shuffling_content(
    spark, awkward_dir, plan_of, as_if_large, extension, decode
):
    inputs = QueryInputs(spark, awkward_dir)
    inbox = open_inbox(spark, inputs.inbox)
    (batch,) = inbox.waves(
        find_unprocessed_files(inbox.listing, inputs.empty_store(), extension)
    )
    assert ") Exchange" not in plan_of(decode(batch))


def test_proposals_are_parsed_once_without_broadcasts(
    spark, awkward_dir, plan_of, as_if_large
):
    inputs = QueryInputs(spark, awkward_dir)
    fail_on_read_df = inputs.proposals.withColumn(
        "reply", F.expr("string(raise_error('read too early'))")
    )
    candidates_df = flatten_proposal(parse_proposals(fail_on_read_df, inputs.taxonomy))
    assert (
        plan_of(validate_keywords(candidates_df, inputs.merchants)).count(
            ") ArrowEvalPython"
        )
        == 1
    )


def test_small_load_joins_large_history_without_shuffle(spark, plan_of):
    history_df, incoming_df = (
        spark.range(n).selectExpr("string(id) AS trans_hash") for n in (10**12, 1000)
    )
    assert "hashpartitioning" not in plan_of(
        match_existing_facts(history_df, incoming_df)
    )


def test_only_small_scans_are_repartitioned(spark, plan_of):
    assert "Exchange" in plan_of(repartition_if_small(spark.range(1000)))
    assert "Exchange" not in plan_of(repartition_if_small(spark.range(10**12)))
