"""Connected components of merchants (linked by name) and statements (by shared transactions)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billflow.functions.masking import mask_identifier
from billflow.operators.dimensions import join_categories
from billflow.operators.graphs import connected_components, find_nearest_sources
from billflow.operators.joins import lookup_join
from billflow.operators.substrings import find_keywords
from billflow.workspace import materialize, repartition_if_small

# Shorter names match unrelated ones by chance, so they are excluded from the graph.
MIN_LINK_NAME_LENGTH = 3

_IS_LINKABLE = f"length(original_name) >= {MIN_LINK_NAME_LENGTH}"


def merchant_families(merchants: DataFrame) -> DataFrame:
    """Return each merchant's `family_id` and `family_size`.

    A family is a connected component in which two names are linked if one contains the other.
    Merchants with the same name share a node, so duplicate names never produce pairwise edges.
    """
    nodes = _build_name_nodes(merchants, F.expr("count(*) AS members"))
    families = _add_component_aggregates(
        nodes,
        materialize(_build_name_edges(nodes)),
        F.expr("min(node) AS family_id"),
        F.expr("sum(members) AS family_size"),
    ).select("original_name", "family_id", "family_size")
    return lookup_join(merchants, materialize(families), "original_name").selectExpr(
        "peer_id",
        "coalesce(family_id, peer_id) AS family_id",
        "coalesce(family_size, 1) AS family_size",
    )


def inherit_family_categories(merchants: DataFrame, categories: DataFrame) -> DataFrame:
    """For each uncategorised merchant, find the nearest categorised family member and its label."""
    labelled = join_categories(merchants, categories, how="left")
    nodes = _build_name_nodes(
        labelled, F.expr("min(IF(main_cat IS NULL, NULL, peer_id)) AS source")
    )
    edges = materialize(_build_name_edges(nodes))

    # A merchant with the same name counts as one hop away, like one with an adjacent name.
    sources = nodes.where("source IS NOT NULL").select("node", "source")
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    seeds = (
        sources.union(
            lookup_join(directed_edges, sources, "node", "inner").select(
                "neighbour", "source"
            )
        )
        .groupBy("node")
        .agg(F.expr("min(source) AS source"), F.expr("1 AS hops"))
    )
    paths = find_nearest_sources(edges, seeds)

    unlabelled = labelled.where("main_cat IS NULL").select("peer_id", "original_name")
    with_node = lookup_join(
        unlabelled, nodes.select("original_name", "node"), "original_name"
    )
    source_categories = merchants.selectExpr("peer_id AS source", "category_id")
    with_source = lookup_join(
        lookup_join(with_node, paths, "node"), source_categories, "source"
    )
    return join_categories(with_source, categories, how="left").selectExpr(
        "peer_id", "hops", "source AS source_peer_id", "main_cat"
    )


def statement_chains(bill: DataFrame) -> DataFrame:
    """Assign each file to a chain: a connected component of files sharing transaction numbers.

    Each file is linked only to the lowest `file_id` per transaction number, not to all the others.
    """
    # Keep records without a transaction number, so that a file with only those still gets a chain.
    file_numbers = materialize(
        bill.selectExpr("file_id", f"{mask_identifier('trans_no')} AS number")
    )
    numbers = materialize(
        file_numbers.where("number IS NOT NULL")
        .groupBy("number")
        .agg(
            F.expr("min(file_id) AS home"),
            F.expr("min(file_id) < max(file_id) AS shared"),
        )
    )
    edges = (
        lookup_join(file_numbers, numbers.where("shared"), "number", "inner")
        .selectExpr("home AS a", "file_id AS b")
        .where("a != b")
        .distinct()
    )
    nodes = (
        file_numbers.selectExpr("file_id AS node", "0 AS numbers")
        .union(numbers.selectExpr("home", "1"))
        .groupBy("node")
        .agg(F.expr("sum(numbers) AS numbers"))
    )
    return _add_component_aggregates(
        materialize(nodes),
        materialize(edges),
        F.expr("min(node) AS chain_id"),
        F.expr("count(*) AS chain_files"),
        F.expr("sum(numbers) AS chain_numbers"),
    ).selectExpr("node AS file_id", "chain_id", "chain_files", "chain_numbers")


def _build_name_nodes(merchants: DataFrame, *aggregates: Column) -> DataFrame:
    """Build one `node` per linkable name, identified by its lowest `peer_id`."""
    grouped = merchants.where(_IS_LINKABLE).groupBy("original_name")
    return materialize(grouped.agg(F.expr("min(peer_id) AS node"), *aggregates))


def _build_name_edges(nodes: DataFrame) -> DataFrame:
    names = repartition_if_small(nodes.selectExpr("node AS a", "original_name"))
    keywords = nodes.selectExpr("original_name AS keyword", "node AS b")
    return (
        find_keywords(names, "original_name", keywords).where("a != b").select("a", "b")
    )


def _add_component_aggregates(
    nodes: DataFrame, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Compute the aggregates per connected component and add them to each node."""
    joined = nodes.join(connected_components(edges), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    return lookup_join(
        joined, materialize(joined.groupBy("component").agg(*aggregates)), "component"
    )
