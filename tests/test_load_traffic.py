"""Test how often store jobs scan or shuffle each record. All records are synthetic."""

from billflow.functions.masking import pack_hashes, unpack_hashes
from billflow.operators import joins
from billflow.operators.classify import Classifier, recorded_model
from billflow.operators.facts import denormalize_facts
from billflow.operators.versions import build_label_periods
from billflow.plans.load import LoadOptions, ingest_bills
from billflow.plans.withdrawal import withdraw_statements
from billflow.schemas import (
    BILL_ROWS,
    CATEGORIES,
    CATEGORY_TRAIL,
    FACT_KEYS,
    FACTS,
    LOADED_RECORDS,
    MERCHANTS,
    MODEL_REPLIES,
)
from billflow.sources.store import Store
from tests.awkward_tables import masked
from tests.helpers import (
    assert_same_rows,
    bill_rows,
    make_df,
    passes_over,
    record,
    make_rules,
    shuffled_bytes,
    to_tuples,
)

STATUS_MARKER = "marked status"

# Number of times a record's values appear in the shuffle data of an initial load.
MAX_DATA_TRANSFERS = 6


def load(spark, store_dir, rows, **options):
    """Run a load and return the updated store and the bytes it shuffled."""
    bill_df = make_df(spark, BILL_ROWS, rows)
    store = Store(spark, str(store_dir))
    classifier = Classifier(make_rules(spark, ("面馆", "餐饮")))
    with shuffled_bytes(spark) as shuffle_chunks:
        store = ingest_bills(bill_df, store, classifier, LoadOptions(**options))
    return store, b"".join(shuffle_chunks)


def test_hash_packing_round_trips_any_format(spark):
    digest = masked("1")
    hashes = [
        digest,
        digest.upper(),
        digest[:16],
        digest[1:],
        f"{digest}\n",
        "0" * 32,
        "",
        "\0",
        "店",
        None,
    ]
    df = make_df(spark, "trans_hash STRING", zip(hashes))
    assert_same_rows(unpack_hashes(pack_hashes(df).distinct()), zip(hashes))


def test_load_groups_by_transaction_once(spark, tmp_path, as_if_large):
    store, shuffle_data = load(
        spark, tmp_path, bill_rows(1, [record("1", status=STATUS_MARKER), record("2")])
    )
    facts = store.read(FACTS).select("trans_id", "trans_hash")
    assert_same_rows(facts, [(1, masked("1")), (2, masked("2"))])
    assert shuffle_data.count(STATUS_MARKER.encode()) == MAX_DATA_TRANSFERS
    assert shuffle_data.count(masked("1").encode()) < shuffle_data.count(
        bytes.fromhex(masked("1"))
    )


def test_direction_forward_fill_shuffles_only_records_missing_direction(
    spark, tmp_path, as_if_large
):
    records = [
        record("1", direction_raw="/"),
        record("2", status=STATUS_MARKER),
        record("3", direction_raw="/"),
        record("4", direction_raw="收入", amount="none"),
        record("5", time=""),
        record("6", direction_raw="/"),
    ]
    store, shuffle_data = load(
        spark, tmp_path, bill_rows(1, records), carry_direction=True
    )
    expected = zip(map(masked, "1236"), [None, 1, 1, 0])
    assert_same_rows(store.read(FACTS).select("trans_hash", "direction"), expected)
    assert shuffle_data.count(STATUS_MARKER.encode()) == MAX_DATA_TRANSFERS
    assert shuffle_data.count(masked("2").encode()) < shuffle_data.count(
        bytes.fromhex(masked("2"))
    )


def test_keep_history_does_not_reshuffle_records(spark, tmp_path, as_if_large):
    rows = bill_rows(1, [record("1", status=STATUS_MARKER), record("2", "新店")])
    _, baseline_shuffle_data = load(spark, tmp_path / "without", rows)
    store, shuffle_data = load(spark, tmp_path / "with", rows, keep_history=True)
    history = store.read(LOADED_RECORDS).select(
        "trans_hash", "main_cat", "source", "load_no"
    )
    assert_same_rows(
        history, [(masked("1"), "餐饮", "rule", 1), (masked("2"), None, "none", 1)]
    )
    assert (
        0
        < shuffle_data.count(STATUS_MARKER.encode())
        == baseline_shuffle_data.count(STATUS_MARKER.encode())
    )


def test_small_lookup_does_not_shuffle_unrelated_replies(spark):
    replies = [
        (1, "a", "earlier"),
        (2, "a", "latest"),
        (3, "b", STATUS_MARKER),
        (4, None, STATUS_MARKER),
    ]
    model = recorded_model(make_df(spark, MODEL_REPLIES, replies))
    with shuffled_bytes(spark) as shuffle_chunks:
        result = model(make_df(spark, "counterparty STRING", zip(["a", "c", None])))
        assert_same_rows(result, [("a", "latest"), ("c", None), (None, None)])
    shuffle_data = b"".join(shuffle_chunks)
    assert b"latest" in shuffle_data and STATUS_MARKER.encode() not in shuffle_data


def test_category_trail_is_shuffled_with_packed_hashes(spark):
    trail = make_df(
        spark, CATEGORY_TRAIL, [(7, masked("1"), None, 1, 1), (7, None, None, 3, 2)]
    )
    with shuffled_bytes(spark) as shuffle_chunks:
        periods = build_label_periods(
            trail, make_df(spark, CATEGORIES, [(1, "餐饮"), (2, "交通")])
        )
        expected = [(masked("1"), 1, 3, "餐饮"), (masked("1"), 3, None, "交通")]
        assert_same_rows(periods.drop("fix_id", "file_id"), expected)
    shuffle_data = b"".join(shuffle_chunks)
    assert (
        bytes.fromhex(masked("1")) in shuffle_data
        and masked("1").encode() not in shuffle_data
    )


def test_withdrawal_shuffles_remaining_records_with_packed_hashes(
    spark, tmp_path, as_if_large
):
    rows = bill_rows(1, [record("1"), record("2")]) + bill_rows(
        2, [record("2"), record("3")]
    )
    store, _ = load(spark, tmp_path, rows, keep_history=True)
    with shuffled_bytes(spark) as shuffle_chunks:
        store = withdraw_statements(
            spark, store.location, make_df(spark, "file_id BIGINT", [(1,)])
        )
    facts = store.read(FACTS).select("trans_id", "trans_hash", "first_file_id")
    assert_same_rows(facts, [(2, masked("2"), 2), (3, masked("3"), 2)])
    shuffle_data = b"".join(shuffle_chunks)
    assert shuffle_data.count(masked("3").encode()) < shuffle_data.count(
        bytes.fromhex(masked("3"))
    )


def test_withdrawal_avoids_count_only_table_scans(
    spark, tmp_path, monkeypatch, as_if_large
):
    first_file_rows = bill_rows(
        1, [record("1", None), record("2", "新店"), record("4", "旧店")]
    )
    rows = (
        first_file_rows + first_file_rows[:1] + bill_rows(2, [record("2"), record("3")])
    )
    store, _ = load(spark, tmp_path, rows, keep_history=True)
    # A manually inserted fact retains a merchant that appears only in the withdrawn statement.
    txn = store.begin()
    txn.append(
        FACTS, make_df(spark, FACTS, [{"trans_id": 9, "peer_id": 3}, {"trans_id": 10}])
    )
    txn.commit()
    with passes_over(spark, monkeypatch) as count_scans:
        withdrawn_ids_df = make_df(spark, "file_id BIGINT", [(1,), (1,), (None,)])
        store = withdraw_statements(spark, store.location, withdrawn_ids_df)
    # Both tables are scanned to find the rows to delete, then rewritten. The history is also
    # grouped by transaction and by name, and the key table is read to look up transaction ids.
    # With broadcast disabled, five joins from the history to statements or categories each scan
    # for hot keys first.
    assert (
        count_scans(f"/{LOADED_RECORDS.name}/"),
        count_scans(f"/{FACT_KEYS.name}/"),
    ) == (4 + 5, 3)
    assert_same_rows(store.read(FACTS).select("trans_id"), zip([2, 4, 9, 10]))
    assert_same_rows(
        store.read(MERCHANTS).select("original_name"), zip(["旧店", "北门面馆"])
    )
    assert to_tuples(store.read(CATEGORIES), "main_cat") == [("餐饮",)]


def test_bulk_delete_affects_only_matching_key_range(spark, tmp_path, as_if_large):
    num_keys = joins.MAX_INLINE_KEYS + 1
    txn = Store(spark, str(tmp_path)).begin()
    ids_df = spark.range(2 * num_keys).selectExpr("nullif(id, 0) AS category_id")
    txn.append(CATEGORIES, ids_df.union(ids_df.where("category_id = 5")))
    txn = txn.commit().begin()
    assert txn.remove(CATEGORIES, ids_df.where("false")) == 0
    assert (
        txn.remove(CATEGORIES, ids_df.where(f"nvl(category_id, 0) <= {num_keys}"))
        == num_keys + 1
    )
    remaining_df = txn.commit().read(CATEGORIES).select("category_id")
    assert_same_rows(remaining_df, zip([None, *range(num_keys + 1, 2 * num_keys)]))


def test_hot_merchant_detection_is_reused_across_snapshots(
    spark, monkeypatch, as_if_large
):
    rows = [{"trans_id": n, "peer_id": 1 if n else None} for n in range(100)]
    facts = make_df(spark, FACTS, rows)
    merchants = make_df(spark, MERCHANTS, [(1, "面馆")])
    shared_args = (
        merchants,
        make_df(spark, CATEGORIES, [(1, "餐饮")]),
        joins.KeySketch(facts),
    )
    denormalize_facts(facts, *shared_args)
    scanned_keys = []
    monkeypatch.setattr(
        joins, "frequent_keys", lambda rows, key, share: scanned_keys.append(key)
    )
    result = denormalize_facts(facts.where("trans_id < 90"), *shared_args)
    assert "peer_id" not in scanned_keys
    assert_same_rows(result.groupBy("merchant_name").count(), [("面馆", 89), (None, 1)])
