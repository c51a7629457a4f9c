"""Test SimHash fingerprints, covering codes and near-duplicate groups against brute force."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from billflow.llm import queries
from billflow.llm.simhash import (
    build_covering_codes,
    drop_near_duplicates,
    link_fingerprints,
    group_near_duplicates,
)
from billflow.session import settings
from tests.llm.corpora import documents, edge_case_rows, random_text, sample, table


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s, seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    ]


def reference_components(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_close_pairs(set(fingerprints), 4)
    )
    doc_fingerprints = [(doc_id, f) for (doc_id, _), f in zip(rows, fingerprints)]
    return Counter(
        (
            doc_id,
            f,
            min(
                (
                    i
                    for i, g in doc_fingerprints
                    if g in components[f] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, f in doc_fingerprints
    )


def flip_bits(rng, value, num_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


@pytest.mark.parametrize("distance", range(12))
def test_codes_satisfy_pigeonhole_bound_and_covering_radius(distance):
    codes = build_covering_codes(distance)
    assert sum(code.threshold + 1 for code in codes) == distance + 1
    assert all(flips[0].bit_count() <= 1 for code in codes for flips in code.flips())


@pytest.mark.parametrize(("distance", "tile_rows"), [(4, 8192), (4, 16), (7, 8192)])
def test_connected_components_match_brute_force(spark, distance, tile_rows):
    rng = random.Random(distance)
    values = {0, 2**63, 2**64 - 1}
    for _ in range(300):
        value = rng.getrandbits(64)
        values |= {value, flip_bits(rng, value, distance + rng.randint(0, 1))}
    cluster_center = rng.getrandbits(64)
    values |= {flip_bits(rng, cluster_center, rng.randint(3, 5)) for _ in range(300)}

    signed_values = np.array(list(values), np.uint64).view(np.int64)
    fingerprints_df = table(spark, signed_values[:, None].tolist(), fingerprint="int64")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "997"}):
        edge_rows = (
            link_fingerprints(fingerprints_df, distance, tile_rows).distinct().collect()
        )
    edges = [(a % 2**64, b % 2**64) for a, b in edge_rows]
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_close_pairs(values, distance)
    )


def test_dense_cluster_yields_far_fewer_edges_than_pairs(spark):
    values = [(1 << a | 1 << b,) for a in range(40) for b in range(a)]
    assert link_fingerprints(
        table(spark, values, fingerprint="int64")
    ).count() < 50 * len(values)


def test_assigns_components_to_edge_case_rows(spark, any_size):
    rows = [
        *edge_case_rows(),
        (50, random_text(7, 900)),
        (51, random_text(7, 899).upper()),
        (None, random_text(7, 900)),
    ]
    actual = group_near_duplicates(documents(spark, rows)).collect()
    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == (reference_components(rows))
    assert sum(row.component_id == 50 for row in actual) == 3


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = documents(spark, edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, 3, *range(3, 12), 13, None]
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_documents_match_reference(spark, sample_dir):
    expected = reference_components(
        [(d["doc_id"], d["text"]) for d in sample(sample_dir, "documents")]
    )
    actual = queries.near_duplicates(spark, sample_dir).collect()
    assert sorted(actual) == sorted(
        (doc_id, f"{f:016x}", component_id) for doc_id, f, component_id in expected
    )
