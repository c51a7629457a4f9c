"""Connected components and nearest sources in graphs of edges `a` - `b` between integer ids.

Both algorithms alternate a shuffle with a partition-local step in which each task solves the
problem for its own chunk of edges. The chunk size is bounded, even around high-degree nodes.
Each iteration is materialized to the shared workspace, and iterations run until convergence.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.operators.joins import lookup_join
from billflow.workspace import materialize

# Maximum number of edges that a task holds in memory at once.
_CHUNK_ROWS = 2_000_000

# Most paths converge within this many iterations, so only then is it worth handling long chains.
_PASSES_BEFORE_REPARTITION = 4

_UNREACHED = np.iinfo(np.int64).max


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edges with the id of its connected `component`.

    Each iteration contracts every node into the lowest-hash node reachable within its task, and
    keeps only the edges between different contracted nodes. Rehashing on every iteration removes a
    constant fraction of the nodes, so even long chains take a logarithmic number of iterations
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    for seed in itertools.count():
        arcs = _to_bidirectional_arcs(edges).selectExpr(
            "*", f"xxhash64(a, {seed}) AS hash_a", f"xxhash64(b, {seed}) AS hash_b"
        )
        mapping = materialize(
            _combine_in_partitions(
                arcs, _local_components, "node BIGINT, root BIGINT, hash BIGINT"
            )
            .groupBy("node")
            .agg(F.expr("min_by(root, hash) AS component"))
        )
        mappings.append(mapping)
        remapped = _remap_nodes(_remap_nodes(edges, "a", mapping), "b", mapping).where(
            "a != b"
        )
        edges = materialize(
            remapped.selectExpr("least(a, b) a", "greatest(a, b) b").distinct()
        )
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = materialize(_remap_nodes(mapping, "component", components))
    return components


def find_nearest_sources(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Find shortest paths from `starts` (`node`, `hops`, `source`), at one hop per edge.

    Returns each reachable node with its minimum `hops` and the lowest `source` at that distance.
    """
    arcs = materialize(_to_bidirectional_arcs(edges))
    best_paths = materialize(
        starts.selectExpr("node", "hops", "source", "true AS improved")
    )
    converged_paths = []
    for iteration in itertools.count():
        frontier = best_paths.where("improved").selectExpr(
            "node AS a", "hops", "source"
        )
        if frontier.isEmpty():
            break
        if iteration == _PASSES_BEFORE_REPARTITION:
            # Partition by component so that a task can traverse any chain in one iteration.
            components = connected_components(edges).toDF("a", "party")
            arcs = materialize(lookup_join(arcs.drop("party"), components, "a"))
        if iteration >= _PASSES_BEFORE_REPARTITION:
            # A component without a frontier has converged, so exclude it from later iterations.
            active = materialize(
                components.join(frontier, "a", "semi").select("party").distinct()
            )
            arcs = materialize(lookup_join(arcs, active, "party", "semi"))
            components = materialize(lookup_join(components, active, "party", "semi"))
            active_nodes = components.selectExpr("a AS node")
            converged_paths.append(
                materialize(best_paths.join(active_nodes, "node", "anti"))
            )
            best_paths = best_paths.join(active_nodes, "node", "semi")
        # The frontier is small after the first iteration: shuffle only its arcs until repartitioning.
        frontier_only = 0 < iteration < _PASSES_BEFORE_REPARTITION
        joined = lookup_join(arcs, frontier, "a", "inner" if frontier_only else "left")
        candidates = _combine_in_partitions(
            joined, _local_shortest_paths, "node BIGINT, hops INT, source BIGINT"
        )
        # Ties keep the existing path, because false sorts first.
        best_paths = materialize(
            best_paths.withColumn("improved", F.lit(False))
            .union(candidates.withColumn("improved", F.lit(True)))
            .groupBy("node")
            .agg(F.expr("min(struct(hops, source, improved)) AS path"))
            .select("node", "path.*")
        )
    return functools.reduce(DataFrame.union, converged_paths, best_paths).drop(
        "improved"
    )


def _to_bidirectional_arcs(edges: DataFrame) -> DataFrame:
    """Expand each edge into two directed arcs, with `party` as the partition key."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)").selectExpr(
        "*", "a AS party"
    )


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node ids in `column` with their component ids, keeping unmapped ids."""
    lookup_df = mapping.selectExpr(f"node AS {column}", "component AS merged_into")
    remapped = lookup_join(df, lookup_df, column).withColumn(
        column, F.coalesce("merged_into", column)
    )
    return remapped.select(*df.columns)


def _combine_in_partitions(
    arcs: DataFrame, combine: Callable[[pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `combine` to bounded chunks of arcs. Rebalancing splits skewed `party` partitions."""

    def combine_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= _CHUNK_ROWS:
                yield combine(pa.Table.from_batches(chunk))
                chunk = []
        if chunk:
            yield combine(pa.Table.from_batches(chunk))

    return arcs.hint("rebalance", "party").mapInArrow(combine_chunks, schema)


def _local_components(arcs: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-hash node of its connected component within the chunk."""
    nodes, first_index, endpoints = np.unique(
        np.concatenate([arcs["a"], arcs["b"]]), return_index=True, return_inverse=True
    )
    hashes = np.concatenate([arcs["hash_a"], arcs["hash_b"]])[first_index]
    hash_order = np.argsort(hashes, kind="stable")
    nodes = nodes[hash_order]
    hashes = hashes[hash_order]
    a, b = np.split(np.argsort(hash_order)[endpoints], 2)

    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        roots_differ = root[a] != root[b]
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
    return pa.record_batch({"node": nodes, "root": nodes[root], "hash": hashes[root]})


def _local_shortest_paths(arcs: pa.Table) -> pa.RecordBatch:
    """Compute shortest paths within the chunk, from the arc tails that have `hops` and `source`."""
    arcs = arcs.sort_by("a")
    nodes, endpoints = np.unique(
        np.concatenate([arcs["a"], arcs["b"]]), return_inverse=True
    )
    a, b = np.split(endpoints, 2)
    arc_offsets = np.searchsorted(a, np.arange(len(nodes) + 1))

    # Encode a path's hop count and source rank as a single comparable integer cost.
    seeds = arcs.drop_null()
    sources, ranks = np.unique(seeds["source"], return_inverse=True)
    hop_cost = max(len(sources), 1)
    cost = np.full(len(nodes), _UNREACHED)
    cost[np.searchsorted(nodes, seeds["a"])] = (
        np.asarray(seeds["hops"], np.int64) * hop_cost + ranks
    )

    frontier = np.flatnonzero(cost != _UNREACHED)
    while len(frontier):
        degrees = arc_offsets[frontier + 1] - arc_offsets[frontier]
        shifts = np.repeat(arc_offsets[frontier + 1] - degrees.cumsum(), degrees)
        out_arcs = shifts + np.arange(len(shifts))
        heads = b[out_arcs]
        candidate_cost = cost[a[out_arcs]] + hop_cost
        frontier = np.unique(heads[candidate_cost < cost[heads]])
        np.minimum.at(cost, heads, candidate_cost)

    reached = cost != _UNREACHED
    hops, ranks = np.divmod(cost[reached], hop_cost)
    return pa.record_batch(
        {
            "node": nodes[reached],
            "hops": hops.astype(np.int32),
            "source": sources[ranks],
        }
    )
