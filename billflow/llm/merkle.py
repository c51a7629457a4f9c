"""Merkle manifests: a single root digest that commits to every row of a dataset.

Each group of rows forms the leaves of one tree. Every `fanout` consecutive nodes are hashed into a
parent on the next level until one node remains, the group's subroot. The subroots are the leaves of
the top tree, whose root is the manifest root. Digests are lowercase hex SHA-256 strings, and parent
nodes hash that hex text. See `merkle_proofs` for inclusion proofs against a manifest.

A node is keyed by its `tree`, `level` and `place` (index within the level), all zero-based.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.llm.frames import salt_sort_order
from billflow.operators.joins import lookup_join
from billflow.operators.ordering import add_row_numbers
from billflow.workspace import materialize

TOP_TREE = -1

NODE_KEY_COLUMNS = ("tree", "level", "place")

_SUMMARY_SCHEMA = "root string, trees long, fields array<string>, group string, key string, fanout int"


class MerkleConfig(NamedTuple):
    """Tree settings: the `fields` to hash, the `group` column (one tree each) and the sort `key`."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "source"
    key: str = "doc_id"
    fanout: int = 16

    def leaf(self) -> Column:
        """Return the row digest. Fields are encoded as `<byte length>:<value>`, or `-` if null."""
        values = (F.col(field).cast("string") for field in self.fields)
        length_prefixed = (
            F.concat(F.octet_length(value), F.lit(":"), value) for value in values
        )
        return F.sha2(
            F.concat(*(F.coalesce(part, F.lit("-")) for part in length_prefixed)), 256
        )


@dataclass(frozen=True)
class Manifest:
    """The Merkle `root`, the number of group `trees`, and the tables used to generate proofs.

    `leaves` holds each row's `key`, `group`, digest (`leaf`), `tree` and `place`, plus the tree's
    leaf count (`width`). `nodes` holds the key columns and `digest` of every node.
    """

    scheme: MerkleConfig
    root: str | None
    trees: int
    leaves: DataFrame
    nodes: DataFrame

    def write(self, path: str) -> None:
        """Write the manifest to a new directory. `summary` holds the root and is written last."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.nodes.write.parquet(f"{path}/nodes")
        spark = self.leaves.sparkSession
        summary = (self.root, self.trees, *self.scheme)
        spark.createDataFrame([summary], _SUMMARY_SCHEMA).repartition(1).write.json(
            f"{path}/summary"
        )


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load a manifest saved by `Manifest.write`."""
    root, num_trees, fields, *config_args = spark.read.json(
        f"{path}/summary", _SUMMARY_SCHEMA
    ).first()
    leaves, nodes = (
        spark.read.parquet(f"{path}/{name}") for name in ("leaves", "nodes")
    )
    return Manifest(
        MerkleConfig(tuple(fields), *config_args), root, num_trees, leaves, nodes
    )


def build_manifest(df: DataFrame, config: MerkleConfig = MerkleConfig()) -> Manifest:
    """Hash every row and build the Merkle trees over the digests.

    Groups, and keys within a group, are sorted ascending with nulls first and strings in UTF-8 byte
    order. Ties on the key are broken by digest, and duplicate rows each get a leaf. A single leaf
    is its own subroot, and a single subroot is the root. Empty input has a null root. Nulls and
    empty strings hash differently, and strings are never truncated. Columns not listed in `config`
    are ignored and cannot cause name collisions.

    Digests are shuffled instead of full rows. Leaves are numbered with a range sort and each level
    aggregates at most `fanout` nodes per parent, so skewed group sizes are not a problem.
    """
    if config.fanout < 2:
        raise ValueError("fanout must be at least 2")
    # Wrap the group in a struct to make the join key null-safe.
    hashed = df.select(
        F.struct(F.col(config.group).alias("name")).alias("group"),
        F.col(config.key).alias("key"),
        config.leaf().alias("leaf"),
    )
    numbered = add_row_numbers(
        materialize(hashed), salt_sort_order("group", "key", "leaf"), "position"
    )
    group_ranges = numbered.groupBy("group").agg(
        F.expr("min(position) first"), F.expr("count(*) width")
    )
    groups = add_row_numbers(group_ranges, ["first"], "tree", after=-1)
    num_trees, max_width = groups.selectExpr(
        "count(*)", "coalesce(max(width), 0)"
    ).first()
    leaves = materialize(
        lookup_join(numbered, groups, "group", "inner").selectExpr(
            "key",
            "group.name AS group",
            "leaf",
            "tree",
            "position - first AS place",
            "width",
        )
    )

    group_nodes = _build_tree_levels(
        leaves.selectExpr("tree", "place", "width", "leaf AS digest"), max_width, config
    )
    subroots = group_nodes.where("width = 1").selectExpr(
        f"{TOP_TREE}L AS tree", "tree AS place", f"{num_trees}L AS width", "digest"
    )
    top_nodes = _build_tree_levels(materialize(subroots), num_trees, config)
    (root,) = top_nodes.where("width = 1").selectExpr("max(digest)").first()
    return Manifest(
        config, root, num_trees, leaves, group_nodes.union(top_nodes).drop("width")
    )


def _build_tree_levels(
    leaves: DataFrame, max_width: int, config: MerkleConfig
) -> DataFrame:
    """Build the trees bottom-up from `leaves` and return every node with its level's `width`."""
    levels = [leaves.selectExpr("tree", "0 AS level", "place", "width", "digest")]
    while max_width > 1:
        max_width = -(-max_width // config.fanout)
        child_digests_sql = "sort_array(collect_list(struct(child, digest))).digest"
        parents = (
            levels[-1]
            .where("width > 1")
            .selectExpr(
                "tree",
                "level + 1 AS level",
                f"place DIV {config.fanout:d} AS place",
                f"(width - 1) DIV {config.fanout:d} + 1 AS width",
                "place AS child",
                "digest",
            )
            .groupBy(*NODE_KEY_COLUMNS, "width")
            .agg(F.expr(f"sha2(array_join({child_digests_sql}, ''), 256) AS digest"))
        )
        levels.append(materialize(parents))
    return reduce(DataFrame.union, levels)
