"""Tests for the cost of small loads whose facts span many partitions of a large store."""

import pytest

from billflow.schemas import FACTS
from billflow.sources.layout import LookupKeys
from billflow.sources.store import Store
from billflow.workspace import materialize
from tests.helpers import assert_same_rows, physical_plan

STORED_ROW_COUNT = 400_000


def facts(spark, *range_args):
    time_expr = "make_timestamp_ntz(2026, 1 + id % 6, 1, 0, 0, 0) AS trade_time"
    return spark.range(*range_args).selectExpr(
        "id AS trans_id", time_expr, "1L AS category_id"
    )


@pytest.fixture
def store(spark, tmp_path):
    facts(spark, STORED_ROW_COUNT).write.parquet(str(tmp_path / "facts"))
    txn = Store(spark, str(tmp_path / "store")).begin()
    txn.attach(FACTS, str(tmp_path / "facts"))
    return txn.commit()


@pytest.mark.parametrize("step, is_listed", [(200, False), (100_000, True)])
def test_in_filter_is_pushed_down_only_when_it_skips_pages(
    spark, store, step, is_listed
):
    keys_df = materialize(
        facts(spark, 0, STORED_ROW_COUNT + 1, step).select("trans_id")
    )
    matched_df = store.find(FACTS, keys_df).select("trans_id")
    assert_same_rows(matched_df, zip(range(0, STORED_ROW_COUNT, step)))
    assert ("In(trans_id" in physical_plan(matched_df)) == is_listed


def test_key_filter_is_skipped_for_long_key_lists(spark):
    df = spark.range(10)
    assert_same_rows(LookupKeys("id", [[1], [2, 30]]).among(df), [(1,), (2,)])
    assert LookupKeys("id", [range(2000), range(2000, 4000)]).among(df) is df


def test_small_appends_and_updates_are_written_by_multiple_tasks(
    spark, store, tmp_path
):
    txn = store.begin()
    updates_df = facts(spark, 300).replace(1, 2, "category_id")
    txn.append(FACTS, facts(spark, STORED_ROW_COUNT, STORED_ROW_COUNT + 300))
    txn.update(FACTS, "category_id", updates_df)
    counts_df = txn.commit().read(FACTS).groupBy("category_id").count()
    assert_same_rows(counts_df, [(1, STORED_ROW_COUNT), (2, 300)])
    for table in (FACTS.name, f"{FACTS.name}.category_id"):
        files = list((tmp_path / "store" / table).rglob("*.parquet"))
        assert len(files) == 6 * store.parts[FACTS.name].buckets
        assert len({file.name.split("-")[1] for file in files}) >= 3
