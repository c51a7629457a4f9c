"""Tests for the join, ordering and graph primitives that the operators are built on."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from billflow.operators.graphs import connected_components, find_nearest_sources
from billflow.operators.joins import lookup_join
from billflow.operators.ordering import forward_fill, add_row_numbers, with_previous_row
from billflow.operators.substrings import find_keywords
from billflow.workspace import materialize, run_concurrently, scratch_scope, shared_root
from tests.helpers import assert_same_rows, make_df, to_tuples


def test_lookup_join_spreads_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(90_000).selectExpr("id", "IF(id % 3 = 0, 7, id) AS key")
    joined = lookup_join(
        df, spark.range(90_000).selectExpr("id AS key", "-id AS value"), "key"
    )
    sizes = dict(
        to_tuples(joined.where("value = -key").groupBy(F.spark_partition_id()).count())
    )
    assert sum(sizes.values()) == 90_000
    assert max(sizes.values()) < 90_000 / 5


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    keys = [None] * 30 + ["hot"] * 40 + ["hot and missing"] * 30 + list("abcdef")
    df = make_df(spark, "id BIGINT, key STRING", list(enumerate(keys)) * 2)
    lookup_df = make_df(
        spark, "key STRING, value INT", [("hot", 1), ("a", 2), (None, 3), ("z", 4)]
    )
    assert_same_rows(
        lookup_join(df, lookup_df, "key", how),
        to_tuples(df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("count", [0, 3, 500])
def test_add_row_numbers(spark, any_size, count):
    values = random.Random(1).sample(range(-999, 999), count)
    df = make_df(spark, "value BIGINT", [(value,) for value in values])
    expected = [(value, n) for n, value in enumerate(sorted(values), start=2**40 + 1)]
    assert_same_rows(add_row_numbers(df, ["value"], "number", after=2**40), expected)


def test_with_previous_row_crosses_block_boundaries(spark, as_if_large):
    result = with_previous_row(spark.range(20), ["id"], block_rows=3).select(
        "id", "previous.id"
    )
    assert_same_rows(
        result.toDF("a", "b"), [(n, n - 1 if n else None) for n in range(20)]
    )


def test_forward_fill_crosses_blocks_but_not_groups(spark):
    known_values = {("a", 2): 1, ("a", 3): 0, ("a", 17): 1, ("b", 9): 0}
    keys = [
        (group, position)
        for group in "ab"
        for position in range(-5, 30)
        if position not in (12, 13)
    ]
    rows = [(*key, known_values.get(key)) for key in keys]
    df = make_df(spark, "owner STRING, place BIGINT, value INT", rows)
    latest, expected = {}, []
    for group, position in keys:
        latest[group] = known_values.get((group, position), latest.get(group))
        expected.append((group, position, latest[group]))
    assert_same_rows(
        forward_fill(df, "value", "place", ["owner"], block_rows=2), expected
    )


def test_find_keywords_matches_naive_substring_search(spark, any_size):
    rng = random.Random(2)

    def random_strings(count, max_length):
        return {
            "".join(rng.choices("aA店🌙%", k=rng.randint(0, max_length)))
            for _ in range(count)
        }

    texts = (
        random_strings(150, 12) | random_strings(60, 150) | {"", "a" * 3000 + "the end"}
    )
    keywords = random_strings(120, 6) | {"", "the end", "a" * 2999}
    matches_df = find_keywords(
        make_df(spark, "text STRING", [(text,) for text in [*texts, None]]),
        "text",
        make_df(spark, "keyword STRING", [(keyword,) for keyword in keywords]),
    )
    expected = [
        (text, keyword) for text in texts for keyword in keywords if keyword in text
    ]
    assert_same_rows(matches_df.where("keyword IS NOT NULL").distinct(), expected)
    assert_same_rows(
        matches_df.where("keyword IS NULL"), [(text, None) for text in [*texts, None]]
    )


def test_connected_components_handles_long_chain_hub_and_self_loop(spark, any_size):
    chain = random.Random(3).sample(range(-2000, 0), 2000)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, n) for n in range(1, 600)),
        (2**62, 2**62),
    ]
    members = {}
    for node, component in to_tuples(
        connected_components(make_df(spark, "a BIGINT, b BIGINT", edges))
    ):
        members.setdefault(component, set()).add(node)
    assert sorted(members.values(), key=len) == [
        {2**62},
        {1000, *range(1, 600)},
        set(chain),
    ]


def test_find_nearest_sources_breaks_ties_by_lowest_source(spark, any_size):
    edges_df = make_df(
        spark, "a BIGINT, b BIGINT", [*zip(range(200), range(1, 201)), (300, 301)]
    )
    seeds = [(0, 1, 70), (200, 1, 60), (400, 1, 5)]
    seeds_df = make_df(spark, "node BIGINT, hops INT, source BIGINT", seeds)
    expected = [
        (n, 1 + min(n, 200 - n), 70 if n < 100 else 60) for n in range(201)
    ] + seeds[2:]
    assert_same_rows(find_nearest_sources(edges_df, seeds_df), expected)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def exists_on_disk(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_dfs = run_concurrently(spark, *[lambda: materialize(spark.range(1))] * 2)
        assert all(map(exists_on_disk, scoped_dfs))
    assert not any(map(exists_on_disk, scoped_dfs))
    assert exists_on_disk(unscoped_df)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_root(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_cluster_session({}))
