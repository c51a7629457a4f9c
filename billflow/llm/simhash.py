"""Near-duplicate detection using SimHash fingerprints bucketed by covering-code anchor points.

Every bit string is within the covering radius of some anchor, called its home anchor. Any string
within Hamming distance t of it is therefore within radius + t of that anchor. Replicating each
string to all anchors in that range, and comparing it with the strings whose home anchor that is,
finds every pair within distance t (Afrati, Das Sarma, Rajaraman, Rule, Salihoglu and Ullman,
"Anchor-points algorithms for Hamming and edit distances", 2014).

No code over all 64 bits is both selective and cheap to replicate to, so the fingerprint is split
into segments, each covered by a Hamming code of radius 1. Fingerprints that differ in at most
4 bits differ in at most 2 of the first 32 or at most 1 of the last 32. This gives 188 anchors per
fingerprint, where it is compared with one in 720,000 unrelated fingerprints. No match is missed.
"""

from __future__ import annotations

import functools
import itertools
import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billflow.llm.frames import (
    document_key,
    array_literal,
    restore_columns,
    add_working_columns,
)
from billflow.llm.text_arrays import make_text_udf, to_utf8_bytes
from billflow.operators.graphs import connected_components
from billflow.operators.joins import lookup_join
from billflow.workspace import materialize

_SEED = 42
_PROBES_PER_TASK = 2_000_000
_MAX_PAIRS_PER_BLOCK = 1 << 20
_SAMPLES_PER_TILE = 64


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed integer.

    The text is split on ASCII whitespace and A-Z are lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, counting duplicates. A text with fewer than
    `shingle_words` words is a single shingle. Null texts and texts without words hash to zero.
    """

    def fingerprint_text(text_bytes: bytes) -> bytes:
        words = text_bytes.lower().split()
        shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, shingles), itertools.repeat(_SEED)
        )
        bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(
            -1, 64
        )
        return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(fingerprint_text, to_utf8_bytes(texts))), np.int64
            )
        )

    return make_text_udf(fingerprint_batch, "bigint")(text)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Assign each document to a group of near-duplicates.

    Returns one row per document: `doc_id`, `text_hash`, `fingerprint`, `component_id`, `is_first`.
    Fingerprints are linked if they differ in at most `max_distance` bits. `component_id` is the
    smallest `doc_id` in the connected component, and `is_first` flags that document.

    Null and empty texts share the fingerprint zero, so they form one group. Duplicate rows are
    preserved and get identical results. A null `doc_id` sorts last, so it becomes the
    `component_id` only if the group has no other ID. Long texts are not truncated, other columns
    are ignored regardless of their names, and empty input returns no rows.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprinted = materialize(docs.select(document_key().alias("key"), fingerprint))
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    edges = materialize(link_fingerprints(distinct.select("fingerprint"), max_distance))
    components = connected_components(edges).toDF("fingerprint", "component")
    members = materialize(distinct.join(components, "fingerprint"))
    leaders = materialize(
        members.groupBy("component").agg(F.min("first").alias("leader"))
    )
    member_leaders = lookup_join(members, leaders, "component").select(
        "fingerprint", "leader"
    )
    canonical_keys = materialize(
        distinct.join(member_leaders, "fingerprint", "left").select(
            "fingerprint", F.coalesce("leader", "first")["key"].alias("first")
        )
    )
    return lookup_join(fingerprinted, canonical_keys, "fingerprint").selectExpr(
        "key.*",
        "fingerprint",
        "first.doc_id AS component_id",
        "key = first AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group: the one with the lowest `doc_id`."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    canonical_keys = groups.where("is_first").select(
        F.struct("doc_id", "text_hash").alias("key")
    )
    deduplicated = add_working_columns(docs, key=document_key()).dropDuplicates(["key"])
    return restore_columns(deduplicated.join(canonical_keys.distinct(), "key"))


@dataclass(frozen=True)
class CoveringCode:
    """A code with covering radius 1 over `width` bits of the fingerprint, starting at `offset`.

    Bit `i` is labelled `i` modulo the largest power of two not exceeding `width`. A segment's
    syndrome is the XOR of the labels of its set bits. The anchors are the values with syndrome
    zero, which form a Hamming code lengthened by the extra bits. Flipping the bit indexed by the
    syndrome gives the home anchor.
    """

    offset: int
    width: int
    threshold: int

    @property
    def labels(self) -> int:
        return 1 << (self.width.bit_length() - 1)

    def flips(self) -> list[list[int]]:
        """Return, per syndrome, all XOR masks of up to radius + threshold bits giving an anchor."""
        masks_by_syndrome = [[] for _ in range(self.labels)]
        for distance in range(self.threshold + 2):
            for bits in itertools.combinations(range(self.width), distance):
                syndrome = functools.reduce(operator.xor, bits, 0) % self.labels
                masks_by_syndrome[syndrome].append(sum(1 << bit for bit in bits))
        return masks_by_syndrome

    def visits(self, fingerprints: DataFrame) -> DataFrame:
        """Explode each `fingerprint` to one row per `anchor` in range, flagging its `home`."""
        segment = F.shiftrightunsigned("fingerprint", self.offset).bitwiseAND(
            (1 << self.width) - 1
        )
        syndrome = F.lit(0)
        for syndrome_bit in range(self.labels.bit_length() - 1):
            parity_mask = sum(
                1 << bit for bit in range(self.width) if bit >> syndrome_bit & 1
            )
            syndrome += F.shiftleft(
                F.bit_count(segment.bitwiseAND(parity_mask)) % 2, syndrome_bit
            )
        sorted_masks = array_literal(self.flips(), "array<array<bigint>>")[syndrome]
        anchor = segment.bitwiseXOR(F.col("flip")) + (self.offset << 32)
        return fingerprints.select(
            "*", F.posexplode(sorted_masks).alias("place", "flip")
        ).select(
            anchor.alias("anchor"), "fingerprint", (F.col("place") == 0).alias("home")
        )


def build_covering_codes(max_distance: int) -> list[CoveringCode]:
    """Build one covering code per fingerprint segment.

    Any pair within `max_distance` is within the threshold of at least one segment.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    num_segments = max(2, math.ceil((max_distance + 1) / 3))
    bounds = [64 * i // num_segments for i in range(num_segments + 1)]
    thresholds = [(max_distance - i) // num_segments for i in range(num_segments)]
    return [
        CoveringCode(start, end - start, threshold)
        for (start, end), threshold in zip(itertools.pairwise(bounds), thresholds)
        if threshold >= 0
    ]


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, tile_rows: int = 8192
) -> DataFrame:
    """Return edges (`a`, `b`) that connect near-duplicates among distinct fingerprints.

    The edges give the same connected components as all pairs within `max_distance`, but each task
    emits only a spanning forest of its matches. To handle skew, an anchor with more than about
    `tile_rows` rows is split into a grid of tiles that can run in different tasks.
    """
    spark = fingerprints.sparkSession
    codes = build_covering_codes(max_distance)
    replication_factor = sum(max(map(len, code.flips())) for code in codes)
    target_partitions = math.ceil(
        fingerprints.count() * replication_factor / _PROBES_PER_TASK
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        min(target_partitions, shuffle_partitions),
    )

    def explode_anchors(df: DataFrame) -> DataFrame:
        return functools.reduce(DataFrame.union, (code.visits(df) for code in codes))

    # The sample only affects grid sizes. Every pair lands in exactly one tile regardless.
    stride = max(1, tile_rows // _SAMPLES_PER_TILE)
    grid_sizes = materialize(
        explode_anchors(fingerprints.where(F.xxhash64("fingerprint") % stride == 0))
        .groupBy("anchor")
        .agg(
            F.ceil(F.count_if("home") * stride / tile_rows).alias("grid_rows"),
            F.ceil(F.count("*") * stride / tile_rows).alias("grid_columns"),
        )
        .where("grid_columns > 1")
    )
    replicas = explode_anchors(fingerprints.repartition(num_partitions, "fingerprint"))
    return (
        _assign_tiles(lookup_join(replicas, grid_sizes, "anchor"))
        .repartition(num_partitions, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            functools.partial(_link_tiles, max_distance=max_distance), "a long, b long"
        )
    )


def _assign_tiles(replicas: DataFrame) -> DataFrame:
    """Assign each replica to one column of its anchor's grid as `guest`, and one row as `host`.

    `host` and `guest` mark the two sides of the self-join. A fingerprint is a host only at its
    home anchor. Both flags are set on the tile where its row and column intersect.
    """
    num_rows = F.greatest("grid_rows", F.lit(1))
    num_columns = F.coalesce("grid_columns", F.lit(1))
    row_salt = F.pmod(F.hash("fingerprint", F.lit(0)), num_rows)
    column_salt = F.pmod(F.hash("fingerprint", F.lit(1)), num_columns)
    is_host = F.col("home") & (F.col("row") == row_salt)
    target_columns = F.when(is_host, F.sequence(F.lit(0), num_columns - 1)).otherwise(
        F.array(column_salt)
    )
    # Tile ID collisions are harmless: the colliding tiles are processed as one.
    tile_id = F.shiftleft(F.col("row") * num_columns + F.col("column"), 38).bitwiseXOR(
        F.col("anchor")
    )
    return (
        replicas.withColumn("row", F.explode(F.sequence(F.lit(0), num_rows - 1)))
        .withColumn("column", F.explode(target_columns))
        .select(
            tile_id.alias("tile"),
            "fingerprint",
            is_host.alias("host"),
            (F.col("column") == column_salt).alias("guest"),
        )
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from batches sorted by tile, buffering the last tile until it is complete."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        tiles = buffer["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield _build_spanning_forest(buffer[:last_tile_start], max_distance)
        buffer = buffer[last_tile_start:]
    if buffer is not None:
        yield _build_spanning_forest(buffer, max_distance)


def _build_spanning_forest(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare `host` and `guest` rows per tile, and link each match to its union-find root."""
    tiles = batch["tile"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    hosts = np.flatnonzero(batch["host"])
    guests = np.flatnonzero(batch["guest"])
    guest_starts = np.searchsorted(tiles[guests], tiles[hosts], "left")
    guest_counts = np.searchsorted(tiles[guests], tiles[hosts], "right") - guest_starts

    root = np.arange(len(batch))
    splits = np.flatnonzero(np.diff(guest_counts.cumsum() // _MAX_PAIRS_PER_BLOCK)) + 1
    for block_hosts, starts, counts in zip(
        *(np.split(column, splits) for column in (hosts, guest_starts, guest_counts))
    ):
        a = np.repeat(block_hosts, counts)
        b = guests[
            np.arange(len(a)) + np.repeat(starts + counts - counts.cumsum(), counts)
        ]
        distance = np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
        a = a[distance <= max_distance]
        b = b[distance <= max_distance]
        while (unmerged := root[a] != root[b]).any():
            a, b = root[a[unmerged]], root[b[unmerged]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent

    has_edge = fingerprints != fingerprints[root]
    return pa.record_batch(
        {"a": fingerprints[has_edge], "b": fingerprints[root[has_edge]]}
    )
