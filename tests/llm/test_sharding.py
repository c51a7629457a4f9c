"""Test shard assignment against the optimum computed by dynamic programming."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from billflow.llm import queries
from billflow.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import documents, edge_case_rows, sample, table


def optimal_capacity(sizes, num_shards):
    prefix_sums = np.cumsum([0, *sizes])
    last_shard_loads = np.where(
        np.tri(len(prefix_sums), dtype=bool),
        prefix_sums[:, None] - prefix_sums,
        prefix_sums[-1],
    )
    max_loads = prefix_sums
    for _ in range(num_shards - 1):
        max_loads = np.maximum(max_loads, last_shard_loads).min(axis=1)
    return max_loads[-1]


def assert_optimal(assignments, num_shards):
    """Assert that `(group, size, shard, slot)` rows form a valid, optimal range partitioning."""
    assignments = sorted(assignments, key=lambda row: row[2:])
    assert [row[0] for row in assignments] == sorted(row[0] for row in assignments)
    group_sizes = Counter()
    shard_loads = Counter()
    slots_by_shard = defaultdict(list)
    for group, size, shard, slot in assignments:
        group_sizes[group] += size
        shard_loads[shard] += size
        slots_by_shard[shard].append(slot)
    assert len({(group, shard) for group, _, shard, _ in assignments}) == len(
        group_sizes
    )
    assert list(slots_by_shard) == list(range(min(num_shards, len(group_sizes))))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert max(shard_loads.values()) == optimal_capacity(
        group_sizes.values(), num_shards
    )


def size_distributions():
    rng = random.Random(0)
    return {
        "heavy tail": [(n, int(rng.paretovariate(1.2) * 10)) for n in range(1500)],
        "hot group": [
            (500 if n % 3 == 0 else n, rng.randint(1, 99)) for n in range(1200)
        ],
        "all equal": [(n, 5) for n in range(18)],
        "few groups": [(n % 3, n) for n in range(9)],
        "no sizes": [(n, 0) for n in range(40)],
    }


@pytest.mark.parametrize(
    ("shape", "shards"), [*((s, 8) for s in size_distributions()), ("heavy tail", 1)]
)
def test_minimizes_max_shard_size(spark, as_if_large, shape, shards):
    df = table(spark, size_distributions()[shape], group="int64", size="int64")
    size_col = F.col("size")
    assignments = assign_shards(
        df, shards, size_col, F.col("group"), size_col, fetch_rows=128
    ).collect()
    assert sorted(row[:2] for row in assignments) == sorted(size_distributions()[shape])
    assert_optimal(assignments, shards)


@pytest.mark.parametrize("hot", [[0], [130], [700], [1499], [300, 301, 1100]])
def test_balances_remaining_shards_around_hot_groups(spark, hot):
    rng = random.Random(1)
    sizes = [(n, 40_000 if n in hot else rng.randint(1, 99)) for n in range(1500)]
    df = table(spark, sizes, group="int64", size="int64")
    size_col = F.col("size")
    assignments = assign_shards(
        df, 16, size_col, F.col("group"), size_col, fetch_rows=1024
    ).collect()
    assert_optimal(assignments, 16)
    shard_loads = np.bincount(
        [row.shard for row in assignments], [row.size for row in assignments]
    )
    remaining_loads = np.sort(shard_loads)[: -len(hot)]
    assert remaining_loads[-1] <= 2 * remaining_loads[0]


def test_writes_edge_case_rows_ordered_by_shard_and_slot(spark, tmp_path):
    docs = documents(spark, edge_case_rows()).withColumn("Shard", F.lit("old"))
    sharded_df = assign_shards(
        docs, 3, F.length("text"), F.col("text"), F.col("doc_id")
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    rows = pq.read_table(tmp_path / "shards").to_pylist()
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        edge_case_rows()
    )
    assert rows == sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    assert all(row["size"] == "size" for row in rows)
    group_keys = [(row["text"] is not None, row["text"] or "") for row in rows]
    assert_optimal(
        [(key, len(key[1]), r["shard"], r["slot"]) for key, r in zip(group_keys, rows)],
        3,
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    column_args = (F.length("text"), F.col("text"), F.col("doc_id"))
    assert assign_shards(documents(spark, []), 4, *column_args).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        assign_shards(documents(spark, []), 0, *column_args)


def test_sample_documents_are_sharded_optimally(spark, sample_dir):
    encoded_texts = {
        doc["doc_id"]: doc["text"].encode() for doc in sample(sample_dir, "documents")
    }
    actual = queries.balanced_shards(spark, sample_dir).collect()
    assert sorted((*row[:4], row.grown_shard) for row in actual) == sorted(
        (doc_id, len(raw) + 1, zlib.crc32(raw), "bytes", None)
        for doc_id, raw in encoded_texts.items()
    )
    digests = {
        doc_id: hashlib.sha256(raw).digest() for doc_id, raw in encoded_texts.items()
    }
    assert_optimal([(digests[r.doc_id], r.size, r.shard, r.slot) for r in actual], 16)
