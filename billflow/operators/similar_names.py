"""An exact similarity join on merchant names that never compares all pairs.

A name is the set of its pairs of adjacent code points ("grams"), and similarity is the Jaccard
index. With each set sorted from its rarest gram to its commonest, two similar sets must agree on
several of their first few grams (prefix filtering; Wang, Li and Feng, "Can we beat the prefix
filtering?", 2012). Combinations of those grams are the join keys, so a brand or a word for "shop"
that many names share brings no names together by itself.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.operators.joins import lookup_join, lookup_join_single_pass
from billflow.workspace import materialize, repartition_if_small

# Merchants with equal sets are paired up in tiles of about this many by this many.
_MEMBER_TILE_SIZE = 1000

# Sets that share a key are compared in tiles of about this many sets.
_KEY_TILE_SIZE = 512


def find_similar_names(merchants: DataFrame, threshold: float = 0.7) -> DataFrame:
    """All pairs `peer_id_a` < `peer_id_b` whose names have at least this `similarity`."""
    points = "transform(regexp_extract_all(lower(original_name), '(?s).', 0), text -> ascii(text))"
    # A code point fits in 21 bits, so a gram is exactly one integer.
    gram = "(next, n) -> shiftleft(bigint(points[n]), 21) + next"
    grams = f"transform(slice(points, 2, size(points)), {gram})"
    members = materialize(
        repartition_if_small(merchants)
        .selectExpr("peer_id", f"{points} AS points")
        .selectExpr("peer_id", f"sort_array(array_distinct({grams})) AS grams")
    ).where("size(grams) > 0")
    sets = materialize(
        members.groupBy("grams").agg(
            F.expr("min(peer_id) AS set_id"), F.expr("count(*) AS members")
        )
    )
    candidates = _find_candidate_pairs(
        materialize(_sort_grams_by_frequency(sets)), Fraction(str(threshold))
    )
    pairs = materialize(candidates).union(
        sets.where("members > 1").select("set_id", "set_id")
    )
    for side in "ab":
        described = sets.toDF(f"grams_{side}", f"set_{side}", f"members_{side}")
        pairs = lookup_join(pairs, described, f"set_{side}", "inner")
    similar = (
        pairs.selectExpr("*", "size(array_intersect(grams_a, grams_b)) AS shared")
        .selectExpr(
            "*", "shared / (size(grams_a) + size(grams_b) - shared) AS similarity"
        )
        .where(F.col("similarity") >= threshold)
    )
    return _expand_to_merchant_pairs(
        similar, lookup_join(members, sets, "grams", "inner")
    )


def _sort_grams_by_frequency(sets: DataFrame) -> DataFrame:
    """Each set's grams by rising frequency, and a 64-bit summary of them."""
    grams = sets.selectExpr("set_id", "explode(grams) AS gram")
    return (
        lookup_join(grams, grams.groupBy("gram").count(), "gram", "inner")
        .groupBy("set_id")
        .agg(
            F.expr("sort_array(collect_list(struct(count, gram))).gram AS grams"),
            F.expr("bit_or(shiftleft(1L, pmod(hash(gram), 64))) AS bits"),
            F.expr("CAST(count(*) AS INT) AS size"),
        )
    )


def _ceil_share_sql(share: Fraction, size: str) -> str:
    """SQL for `share * size`, rounded up, in exact arithmetic."""
    return f"int((({size}) * {share.numerator}L + {share.denominator - 1}) DIV {share.denominator})"


def _find_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Pairs `set_a`, `set_b` of different sets, among them all that are similar enough."""
    # What a set shares with a partner of its own size or more, and with any partner.
    with_larger = 2 * threshold / (1 + threshold)
    with_any = threshold

    def depth(size: str) -> str:
        """How many grams make a key. Long names would have too many combinations of three."""
        wanted = f"CASE WHEN {size} <= 16 THEN 3 WHEN {size} <= 48 THEN 2 ELSE 1 END"
        return f"least({wanted}, {_ceil_share_sql(with_larger, size)})"

    sets = repartition_if_small(sets)
    partner_sizes = f"sequence({_ceil_share_sql(with_any, 'size')}, size)"
    partner_depths = (
        f"explode(array_distinct(transform({partner_sizes}, n -> {depth('n')})))"
    )
    larger, smaller = _salt_hot_keys(
        _build_prefix_keys(sets, partner_depths, with_any, "a"),
        _build_prefix_keys(sets, depth("size"), with_larger, "b"),
    )

    overlap = _ceil_share_sql(threshold / (1 + threshold), "size_a + size_b")
    plausible = f"""
        key_a = key_b
        AND (size_a > size_b OR size_a = size_b AND set_a > set_b)
        AND least(size_a - skipped_a, size_b - skipped_b) >= {overlap}
        AND bit_count(bits_a ^ bits_b) <= size_a + size_b - 2 * {overlap}
    """
    # The keys far outnumber the sets that their size would be estimated from.
    joined = larger.join(smaller.hint("merge"), F.expr(plausible))
    return joined.select("set_a", "set_b").distinct()


def _salt_hot_keys(
    larger: DataFrame, smaller: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Turn each crowded key into a grid of keys, in one of which any two of its sets meet."""
    keys = larger.selectExpr("key_a AS key").union(smaller.select("key_b"))
    crowded = keys.groupBy("key").count().where(f"count > {_KEY_TILE_SIZE}")
    grids = materialize(
        crowded.selectExpr("key", f"int(ceil(count / {_KEY_TILE_SIZE})) AS grid")
    )

    def tiled(keyed: DataFrame, side: str, cell: str) -> DataFrame:
        key = f"key_{side}"
        return (
            lookup_join_single_pass(keyed, grids.toDF(key, "grid"), key)
            .withColumn("own", F.expr(f"pmod(hash(set_{side}), coalesce(grid, 1))"))
            .withColumn("other", F.expr("explode(sequence(0, coalesce(grid, 1) - 1))"))
            .withColumn(key, F.expr(f"xxhash64({key}, {cell})"))
            .select(*keyed.columns)
        )

    return tiled(larger, "a", "own, other"), tiled(smaller, "b", "other, own")


def _build_prefix_keys(
    sets: DataFrame, depth: str, shared: Fraction, side: str
) -> DataFrame:
    """Every choice of `depth` grams that could be the first that a set shares with a partner."""
    return (
        sets.selectExpr(
            "*",
            f"{depth} AS depth",
            f"size - {_ceil_share_sql(shared, 'size')} AS spare",
        )
        .selectExpr("*", "explode(sequence(0, spare)) AS i")
        .selectExpr("*", "explode_outer(IF(depth > 1, sequence(i, spare), NULL)) AS j")
        .selectExpr("*", "explode_outer(IF(depth > 2, sequence(j, spare), NULL)) AS k")
        .selectExpr(
            f"xxhash64(depth, get(grams, i), get(grams, j + 1), get(grams, k + 2)) AS key_{side}",
            f"coalesce(k, j, i) AS skipped_{side}",
            f"set_id AS set_{side}",
            f"size AS size_{side}",
            f"bits AS bits_{side}",
        )
    )


def _expand_to_merchant_pairs(set_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The merchants behind pairs of sets. No task has to pair up the whole of a large set."""
    pairs = set_pairs
    for side in "ab":
        tiled = members.selectExpr(
            f"set_id AS set_{side}",
            f"pmod(xxhash64(peer_id), members DIV {_MEMBER_TILE_SIZE} + 1) AS tile",
            f"peer_id AS {side}",
        )
        tiles = f"explode(sequence(0L, members_{side} DIV {_MEMBER_TILE_SIZE})) AS tile"
        pairs = (
            pairs.selectExpr("*", tiles)
            .join(tiled, [f"set_{side}", "tile"])
            .drop("tile")
        )
    return pairs.where("set_a != set_b OR a < b").selectExpr(
        "least(a, b) AS peer_id_a", "greatest(a, b) AS peer_id_b", "similarity"
    )
