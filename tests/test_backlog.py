"""Test loading a backlog in batches. All records are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from billflow.operators import joins
from billflow.operators.classify import Classifier
from billflow.operators.facts import denormalize_facts
from billflow.plans.load import LoadOptions, ingest_bills, split_backlog
from billflow.schemas import (
    BILL_ROWS,
    CATEGORIES,
    CHANGE_LOG,
    FACT_KEYS,
    FACTS,
    MERCHANTS,
    QUARANTINE,
)
from billflow.sources.store import Store, attach_star_schema
from billflow.workspace import materialize, scratch_scope
from tests.awkward_tables import masked
from tests.helpers import (
    assert_same_rows,
    bill_rows,
    make_df,
    passes_over,
    record,
    make_rules,
    to_tuples,
    write_table,
)


@pytest.fixture
def bill(spark):
    first_rows = bill_rows(
        1, [record("1"), record("2", None), record(None), record("3", "新店")]
    )
    invalid_rows = bill_rows(2, [record("4", amount="none"), record("5", time=None)])
    last_rows = bill_rows(
        3, [record("2", "南门面馆"), record("6", "新店", time="2026-05-01 08:00:00")]
    )
    return materialize(
        make_df(
            spark, BILL_ROWS, last_rows + first_rows + first_rows[:2] + invalid_rows
        )
    )


@pytest.fixture
def classifier(spark):
    def failing_model(names_df):
        return names_df.withColumn("reply", F.lit(None).cast("string"))

    return Classifier(make_rules(spark, ("面馆", "餐饮")), model=failing_model)


def test_batched_load_matches_direct_load(spark, tmp_path, bill, classifier, any_size):
    direct_store, batched_store = (
        Store(spark, str(tmp_path / name)) for name in ("direct", "batched")
    )
    for batch_id, batch in split_backlog(bill, "int(file_id)", classifier).items():
        options = LoadOptions(name=str(batch_id))
        direct_store = ingest_bills(
            bill.where(f"file_id = {batch_id}"), direct_store, classifier, options
        )
        batched_store = ingest_bills(batch, batched_store, classifier, options)
    assert_same_rows(
        denormalize_facts(*batched_store.star()),
        to_tuples(denormalize_facts(*direct_store.star())),
    )
    assert_same_rows(
        batched_store.read(QUARANTINE), to_tuples(direct_store.read(QUARANTINE))
    )
    assert_same_rows(
        batched_store.read(CHANGE_LOG),
        [
            ("1", "2026-04", 3, 30, 0, 3, 30),
            ("3", "2026-04", 0, 0, 1, 3, 30),
            ("3", "2026-05", 1, 10, 0, 1, 10),
        ],
    )


def test_attached_facts_are_scanned_once_for_all_batches(
    spark, tmp_path, monkeypatch, bill, classifier, any_size
):
    # Covers a duplicate fact, an ID with two hashes, a hash with two IDs, and a null hash.
    keys = [
        (1, masked("2")),
        (1, masked("2")),
        (1, masked("8")),
        (2, masked("2")),
        (3, None),
    ]
    facts = [
        {
            "trans_id": n,
            "trans_hash": key,
            "trade_time": datetime(2026, n, 1),
            "category_id": 5,
        }
        for n, key in [*keys, (4, masked("1"))]
    ]
    for table, rows in ((FACTS, facts), (MERCHANTS, []), (CATEGORIES, [(5, "交通")])):
        write_table(tmp_path, table, rows)
    baseline_store, store = (
        attach_star_schema(spark, str(tmp_path), str(tmp_path / name)) for name in "ab"
    )
    batches = split_backlog(
        bill.where("file_id != 2"), "int(file_id)", classifier, store=store
    )
    for batch_id, batch in batches.items():
        options = LoadOptions(name=str(batch_id))
        baseline_store = ingest_bills(
            batch._replace(excerpts=()), baseline_store, classifier, options
        )
        with passes_over(spark, monkeypatch) as count_scans:
            store = ingest_bills(batch, store, classifier, options)
        # The attached facts may only be scanned to merge updates into their monthly partitions.
        assert count_scans(f"{FACTS.name}.parquet") <= (
            joins.get_broadcast_threshold(spark) < 0
        )
    for table in (FACTS, FACT_KEYS, CHANGE_LOG):
        assert_same_rows(store.read(table), to_tuples(baseline_store.read(table)))
    assert to_tuples(store.read(FACTS).where("category_id = 5"), "trans_id") == [(3,)]


def test_batch_reads_only_its_own_masked_records(bill, classifier):
    with scratch_scope():
        batches = split_backlog(bill, "int(file_id)", classifier)
        assert list(batches) == [1, 2, 3]
        input_files = [
            path for batch in batches.values() for path in batch.records.inputFiles()
        ]
        assert len(input_files) == len(set(input_files) - set(bill.inputFiles()))
        assert_same_rows(
            batches[3].records.select("trans_hash"), zip(map(masked, "26"))
        )


def test_counterparty_is_classified_once_across_batches(
    spark, tmp_path, bill, classifier
):
    requested_names = []

    def spy_model(names_df):
        requested_names.extend(to_tuples(names_df, "counterparty"))
        return classifier.model(names_df)

    spy_classifier = Classifier(classifier.rules, model=spy_model)
    store = Store(spark, str(tmp_path))
    for batch in split_backlog(bill, "int(file_id)", spy_classifier).values():
        store = ingest_bills(batch, store, spy_classifier)
    assert sorted(requested_names) == [("",), ("新店",)]


def test_empty_backlog_yields_no_batches_and_null_batch_key_raises(bill, classifier):
    assert split_backlog(bill.where("file_id < 0"), "int(file_id)", classifier) == {}
    with pytest.raises(ValueError, match="2 rows"):
        split_backlog(bill, "nullif(int(file_id), 2)", classifier)


def test_hot_keys_are_salted_without_extra_scan(spark, monkeypatch, as_if_large):
    monkeypatch.delattr(joins, "frequent_keys")
    skewed_df = spark.range(200).selectExpr(
        "id", "IF(id < 100, 'hot', nullif(string(id), '199')) name"
    )
    counts_df = skewed_df.groupBy("name").agg(F.expr("count(*) AS records"))
    joined_df = joins.lookup_join(
        skewed_df, counts_df, "name", counts=joins.KeyCounts(counts_df, 200)
    )
    assert_same_rows(
        joined_df.groupBy("records").count(), [(100, 100), (1, 99), (None, 1)]
    )
    assert (
        joined_df.where("name = 'hot'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_appended_facts_are_counted_and_summed_in_one_pass(
    spark, tmp_path, monkeypatch
):
    april_fields = {
        "trade_time": datetime(2026, 4, 1),
        "amount": Decimal("1.25"),
        "direction": 1,
    }
    facts_df = make_df(
        spark,
        FACTS,
        [{"trans_id": 1, **april_fields}, {"trans_id": 1, **april_fields}, (2,)],
    )
    monkeypatch.setattr(type(facts_df), "count", None)
    transaction = Store(spark, str(tmp_path)).begin()
    expected = [("2026-04", 2, Decimal("2.50")), ("undated", 1, 0)]
    assert_same_rows(transaction.append_facts(facts_df), expected)
    assert_same_rows(transaction.commit().monthly_totals(), expected)
