"""URL filtering using allow/block rules and trust scores propagated over the host link graph.

Trust propagates forward from trusted hosts (Gyöngyi, Garcia-Molina and Pedersen, "Combating web
spam with TrustRank", 2004). Distrust propagates backward, to hosts that link to blocked ones
(Krishnan and Raj, "Web spam detection with Anti-Trust Rank", 2006). Only built-in DataFrame
functions are used.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billflow.llm.frames import let, array_literal, restore_columns, add_working_columns
from billflow.operators.joins import lookup_join
from billflow.workspace import materialize, materialize_with_metrics

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#\s"'<>]+)"""
)

# Aggregate the power series terms whenever this many accumulate, to keep query plans small.
_MAX_TERMS = 16


class Rule(NamedTuple):
    """An allow/block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    damping: float = 0.85,
    tolerance: float = 1e-4,
    min_distrust: float = 0.1,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `trust` and `distrust` to pages (`url`, `html`).

    The longest matching rule applies, with ties going to the first. A host is a trusted seed if
    the rules allow most of its pages, and a blocked seed if they block most. If no rule matches, a
    page is blocked when its host's distrust is at least `min_distrust` and exceeds its trust.

    A null URL, or one without `://`, gets an empty host and path, is excluded from the graph and
    is allowed. Null HTML has no links, and long HTML is not truncated. Duplicate rows are
    preserved, and each counts as a page of its host. Empty input returns no rows, and existing
    columns with the same names as the output columns are overwritten.
    """
    parsed = add_working_columns(
        pages, host=_lower_ascii(_extract_url_part(1)), path=_extract_url_part(2)
    )
    with_rules = parsed.withColumn(
        "ruling", _match_longest_rule(F.col("host"), F.col("path"), rules)
    )
    scores = propagate_trust(
        extract_host_links(pages), _select_seed_hosts(with_rules), damping, tolerance
    )
    with_scores = lookup_join(with_rules, scores, "host").fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce(
        "ruling.verdict", F.when(is_distrusted, "block").otherwise("allow")
    )
    classified = with_scores.withColumns(
        {"rule": F.col("ruling.name"), "verdict": verdict}
    )
    return restore_columns(
        classified, "host", "path", "rule", "verdict", "trust", "distrust"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (`source`, `target`) links between hosts, excluding self-links."""
    targets = F.transform(
        F.regexp_extract_all("html", F.lit(_LINK_PATTERN), 1), _lower_ascii
    )
    return (
        pages.select(
            _lower_ascii(_extract_url_part(1)).alias("source"),
            F.explode(F.array_distinct(targets)).alias("target"),
        )
        .where("source != '' AND source != target")
        .distinct()
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Compute `trust` and `distrust` per `host` using personalised PageRank.

    Each row of `seeds` (`host`, `trusted`) starts with a mass of 1. In every iteration, a host
    splits `damping` times the mass it just received among its neighbours, and its score is the
    total mass it receives. This is the power series of personalised PageRank up to a constant
    factor, which is omitted so that thresholds are independent of graph size. Hosts that are
    unreachable from the seeds are not returned.

    Iteration stops once the total mass left to propagate is at most `tolerance`.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "damping must be at least 0 and below 1, and tolerance above 0"
        )
    bidirectional = links.selectExpr(
        "stack(2, source, target, true, target, source, false) AS (a, b, trusted)"
    )
    edges = materialize(
        bidirectional.select(
            _graph_node("a").alias("node"), _graph_node("b").alias("neighbour")
        )
    )
    degrees = materialize(edges.groupBy("node").agg(F.count("*").alias("degree")))
    edges = materialize(lookup_join(edges, degrees, "node", "inner"))

    next_term = seeds.select(
        _graph_node("host").alias("node"), F.lit(1.0).alias("mass")
    )
    terms = []
    while True:
        term, metrics = materialize_with_metrics(
            next_term, mass="coalesce(sum(mass), 0)"
        )
        terms.append(term)
        if metrics["mass"] * damping / (1 - damping) <= tolerance:
            break
        if len(terms) == _MAX_TERMS:
            combined = functools.reduce(DataFrame.union, terms)
            terms = [
                materialize(combined.groupBy("node").agg(F.sum("mass").alias("mass")))
            ]
        next_term = (
            lookup_join(edges, term, "node", "inner")
            .groupBy(F.col("neighbour").alias("node"))
            .agg(F.sum(damping * F.col("mass") / F.col("degree")).alias("mass"))
        )

    # Round so that ties do not depend on floating-point summation order.
    return materialize(
        functools.reduce(DataFrame.union, terms)
        .groupBy(F.col("node.host").alias("host"))
        .agg(
            F.expr("round(sum(if(node.trusted, mass, 0)), 12) AS trust"),
            F.expr("round(sum(if(node.trusted, 0, mass)), 12) AS distrust"),
        )
    )


def _graph_node(host_column: str) -> Column:
    """Build the node key for a host in the forward (trust) or reversed (distrust) graph."""
    return F.struct(F.col(host_column).alias("host"), "trusted")


def _select_seed_hosts(pages_with_rules: DataFrame) -> DataFrame:
    return (
        pages_with_rules.where("host != ''")
        .groupBy("host")
        .agg(
            F.expr("2 * count_if(ruling.verdict = 'allow') > count(*) AS trusted"),
            F.expr("2 * count_if(ruling.verdict = 'block') > count(*) AS blocked"),
        )
        .where("trusted OR blocked")
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    named_rules = [{**rule._asdict(), "name": rule.host + rule.path} for rule in rules]
    sorted_rules = array_literal(
        sorted(named_rules, key=lambda rule: -len(rule["name"])),
        "array<struct<verdict: string, host: string, path: string, name: string>>",
    )

    def find_first_match(dotted_host: Column) -> Column:
        def matches(rule: Column) -> Column:
            in_domain = dotted_host.endswith(F.concat(F.lit("."), rule["host"]))
            return in_domain & path.startswith(rule["path"])

        return F.get(F.filter(sorted_rules, matches), 0)

    return let(F.concat(F.lit("."), host), find_first_match)


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
