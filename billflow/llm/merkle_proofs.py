"""Batch generation and verification of inclusion proofs against a Merkle manifest.

Proofs for adjacent leaves share nearly all their nodes, and most of those can be computed from the
leaves themselves (the Octopus algorithm in Aumasson and Endignoux, "Improving stateless hash-based
signatures", 2018). Each partition of leaves therefore finds the minimal set of nodes it cannot
derive, fetches them with one join, hashes the shared internal nodes, and then expands one proof per
leaf. A partition of consecutive leaves fetches less than two full sibling groups per level.

A proof has one step per level, from the leaf through the subroot to the root. Each step holds the
concatenated sibling digests to the `left` and `right` of the node on the path.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billflow.llm.frames import salt_sort_order, restore_columns, add_working_columns
from billflow.llm.merkle import NODE_KEY_COLUMNS, TOP_TREE, Manifest
from billflow.operators.joins import lookup_join
from billflow.operators.ordering import add_row_numbers
from billflow.workspace import materialize

LEAVES_PER_PARTITION = 2048

_NODE_TYPE = pa.struct({"tree": pa.int64(), "level": pa.int32(), "place": pa.int64()})
_PROOF_STEP_TYPE = pa.struct({"left": pa.string(), "right": pa.string()})
_DIGEST_HEX_LENGTH = 2 * hashlib.sha256().digest_size

Node = tuple[int, int, int]


class Multiproof(NamedTuple):
    """The nodes needed to compute the root from a set of leaves.

    `derived` maps each ancestor of the leaves, in bottom-up order, to its inputs: its children or,
    for a leaf of the top tree, the corresponding subroot. `missing` lists the inputs that are not
    on any leaf-to-root path and must be fetched.
    """

    derived: dict[Node, list[Node]]
    missing: list[Node]


def plan_multiproof(
    leaf_widths: Mapping[Node, int], num_trees: int, fanout: int
) -> Multiproof:
    """Plan the multiproof for a set of leaves, each mapped to the width of its tree."""
    plan = Multiproof({}, [])

    def add_paths_to_root(tree: int, known_indices: set[int], width: int) -> Node:
        level = 0
        while width > 1:
            parents = {index // fanout for index in known_indices}
            for parent in sorted(parents):
                children = range(parent * fanout, min((parent + 1) * fanout, width))
                plan.derived[tree, level + 1, parent] = [
                    (tree, level, index) for index in children
                ]
                plan.missing.extend(
                    (tree, level, index)
                    for index in children
                    if index not in known_indices
                )
            level, known_indices, width = level + 1, parents, -(-width // fanout)
        return tree, level, 0

    for tree, group in itertools.groupby(sorted(leaf_widths), key=lambda leaf: leaf[0]):
        tree_leaves = list(group)
        subroot = add_paths_to_root(
            tree, {index for *_, index in tree_leaves}, leaf_widths[tree_leaves[0]]
        )
        plan.derived[TOP_TREE, 0, tree] = [subroot]
    add_paths_to_root(TOP_TREE, {tree for tree, *_ in leaf_widths}, num_trees)
    return plan


def prove_leaves(
    manifest: Manifest,
    leaves: DataFrame,
    leaves_per_partition: int = LEAVES_PER_PARTITION,
) -> DataFrame:
    """Add `subroot`, `root` and `proof` columns to any subset of `manifest.leaves`.

    The input may contain duplicate rows and extra columns; existing columns with the output names
    are overwritten. A leaf that is itself the root has an empty proof, and empty input returns an
    empty result. Each task holds at most `leaves_per_partition` rows at a time, regardless of skew
    across trees or leaves.
    """
    num_trees = manifest.trees
    fanout = manifest.scheme.fanout
    required_cols = ("tree", "place", "width", "leaf")
    working_df = add_working_columns(
        leaves, **{name: F.col(name) for name in required_cols}
    )
    numbered = add_row_numbers(
        working_df, salt_sort_order("tree", "place"), "partition", after=-1
    )
    partitioned = numbered.withColumn(
        "partition", F.expr(f"partition DIV {leaves_per_partition:d}")
    )

    def plan_partition(partition: pa.Table) -> tuple[list[Node], Multiproof]:
        tree_ids, indices, widths = (
            partition[name].to_pylist() for name in required_cols[:3]
        )
        leaf_nodes = list(zip(tree_ids, itertools.repeat(0), indices))
        return leaf_nodes, plan_multiproof(
            dict(zip(leaf_nodes, widths)), num_trees, fanout
        )

    def list_missing_nodes(partition: pa.Table) -> pa.Table:
        missing = pa.array(plan_partition(partition)[1].missing, _NODE_TYPE)
        partition_ids = pa.repeat(partition["partition"][0], len(missing))
        return pa.table({"partition": partition_ids, "node": missing})

    def build_proofs(partition: pa.Table, fetched: pa.Table) -> pa.Table:
        leaf_nodes, multiproof = plan_partition(partition)
        nodes = zip(*(fetched[name].to_pylist() for name in NODE_KEY_COLUMNS))
        digests = dict(zip(nodes, fetched["digest"].to_pylist()))
        digests.update(zip(leaf_nodes, partition["leaf"].to_pylist()))
        subroots, proofs = _expand_multiproof(leaf_nodes, multiproof, digests)
        return partition.append_column("subroot", subroots).append_column(
            "proof", proofs
        )

    requested_nodes = materialize(
        partitioned.select("partition", *required_cols[:3])
        .groupBy("partition")
        .applyInArrow(
            list_missing_nodes,
            "partition long, node struct<tree: long, level: int, place: long>",
        )
    )
    manifest_nodes = manifest.nodes.select(
        F.struct(*NODE_KEY_COLUMNS).alias("node"), "digest"
    )
    matched_nodes = materialize(
        manifest_nodes.join(requested_nodes.select("node").distinct(), "node", "semi")
    )
    fetched = lookup_join(requested_nodes, matched_nodes, "node", "inner").select(
        "partition", "node.*", "digest"
    )

    # Proofs are far larger than their leaves, so AQE must not coalesce these partitions by size.
    num_partitions = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped_leaves, grouped_nodes = (
        df.repartition(num_partitions, "partition").groupBy("partition")
        for df in (partitioned, fetched)
    )
    proof_schema = "subroot string, proof array<struct<left: string, right: string>>"
    with_proofs = grouped_leaves.cogroup(grouped_nodes).applyInArrow(
        build_proofs, f"{partitioned.schema.toDDL()}, {proof_schema}"
    )
    with_root = with_proofs.withColumn("root", F.lit(manifest.root).cast("string"))
    return restore_columns(with_root, "subroot", "root", "proof")


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf digest and its proof, the only computation a verifier needs."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["left"], acc, step["right"]), 256),
    )


def audit_rows(
    manifest: Manifest, df: DataFrame, leaves_per_partition: int = LEAVES_PER_PARTITION
) -> DataFrame:
    """Verify each row of `df`, a full or partial copy of the dataset, against the manifest.

    Returns the row's `key` and actual digest (`presented`); the expected `leaf` with its `subroot`,
    `root` and `proof`; the root recomputed from `presented` and that proof (`folded_root`); and a
    `verified` flag. Each row is matched to the first leaf with the same key and digest, falling
    back to the first leaf with the same key. Key matching is null-safe. If no leaf has the key,
    `verified` is false and the leaf and proof columns are null. Duplicate rows get equal results.
    """
    config = manifest.scheme
    row_digests = materialize(
        df.select(config.key, config.leaf()).toDF("key", "presented")
    )
    matched = row_digests.selectExpr(
        "*", "struct(key) by_key", "struct(key, presented leaf) by_both"
    )
    expected = manifest.leaves.selectExpr(
        "*", "struct(key) by_key", "struct(key, leaf) by_both"
    )
    for join_key in ("by_key", "by_both"):
        first_leaf = F.expr(
            f"min(struct(tree, place, width, leaf)) AS first_{join_key}"
        )
        matched = lookup_join(
            matched, expected.groupBy(join_key).agg(first_leaf), join_key
        )
    matched = materialize(
        matched.selectExpr(
            "key", "presented", "coalesce(first_by_both, first_by_key) AS first"
        )
    )

    matched_leaves = matched.where("first IS NOT NULL").select(
        "key", "presented", "first.*"
    )
    return (
        prove_leaves(manifest, matched_leaves, leaves_per_partition)
        .withColumn(
            "folded_root", compute_root_from_proof(F.col("presented"), F.col("proof"))
        )
        .unionByName(
            matched.where("first IS NULL").drop("first"), allowMissingColumns=True
        )
        .withColumn("verified", F.expr("coalesce(folded_root = root, false)"))
        .drop("tree", "place", "width")
    )


def _expand_multiproof(
    leaves: list[Node], multiproof: Multiproof, digests: dict[Node, str]
) -> tuple[pa.Array, pa.Array]:
    """Return each leaf's subroot and proof, given the `digests` of the leaves and missing nodes."""
    preimages = {}
    for node, children in multiproof.derived.items():
        preimages[node] = preimage = "".join(digests[child] for child in children)
        digests[node] = (
            hashlib.sha256(preimage.encode()).hexdigest() if node[1] else preimage
        )

    # Traverse top-down: each node on a path prepends its own step to its parent's steps.
    steps = []
    path_nodes = {*leaves, *multiproof.derived}
    proof_by_node: dict[Node, tuple[str | None, list[int]]] = {}
    for node, children in reversed(multiproof.derived.items()):
        subroot, path = proof_by_node.get(node, (None, []))
        if not node[1]:
            proof_by_node[children[0]] = digests[node], path
            continue
        for start, child in zip(itertools.count(0, _DIGEST_HEX_LENGTH), children):
            if child in path_nodes:
                proof_by_node[child] = subroot, [len(steps), *path]
                steps.append(
                    (
                        preimages[node][:start],
                        preimages[node][start + _DIGEST_HEX_LENGTH :],
                    )
                )

    subroots, paths = zip(*(proof_by_node[leaf] for leaf in leaves))
    step_indices = pa.array(paths, pa.list_(pa.int32()))
    flat_steps = pa.array(steps, _PROOF_STEP_TYPE).take(step_indices.values)
    return pa.array(subroots, pa.string()), pa.ListArray.from_arrays(
        step_indices.offsets, flat_steps
    )
