"""Normalising keyword lists into a valid rule dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.functions.keywords import match_pattern_label, label_position
from billflow.functions.text import strip
from billflow.operators.proposals import validate_keywords
from billflow.operators.substrings import find_keywords
from billflow.taxonomy import FALLBACK_LABEL, Taxonomy
from billflow.workspace import materialize

# Every category in a rebuilt dictionary has the subcategory "general" and is marked essential.
REBUILT_SUB_CAT = "综合"
REBUILT_IS_ESSENTIAL = 1


def resolve_keyword_conflicts(rules: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Deduplicate keywords, keeping the category with the lowest `conflict_rank`.

    `rule_rank` is the keyword's lowest rank in that category. `categories` and `entries` count
    its distinct categories and total occurrences. Labels outside the taxonomy are ignored.
    """
    return (
        rules.withColumn(
            "strength",
            label_position(F.col("main_cat"), taxonomy.labels_by_conflict_rank),
        )
        .where("strength IS NOT NULL")
        .groupBy("keyword")
        .agg(
            F.expr("min(struct(strength, rule_rank, main_cat)) AS owner"),
            F.expr("CAST(size(collect_set(strength)) AS BIGINT) AS categories"),
            F.expr("count(*) AS entries"),
        )
        .select("keyword", "owner.main_cat", "owner.rule_rank", "categories", "entries")
    )


def move_keywords(rules: DataFrame, overrides: DataFrame) -> DataFrame:
    """Upsert `overrides` into `rules` by keyword, replacing all of its existing categories.

    Returns the distinct (`keyword`, `main_cat`) pairs with a `moved` flag.
    """
    unchanged = (
        rules.select("keyword", "main_cat")
        .distinct()
        .join(overrides, "keyword", "anti")
    )
    return unchanged.selectExpr("*", "false AS moved").unionByName(
        overrides.selectExpr("keyword", "main_cat", "true AS moved")
    )


def pin_keywords(rules: DataFrame, pins: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Upsert the user's keyword pins into `rules` and flag them as `pinned`.

    The latest pin for each keyword is used. Pins to labels outside the taxonomy are ignored.
    """
    latest_pins = (
        pins.where(F.col("main_cat").isin(taxonomy.labels))
        .groupBy("keyword")
        .agg(F.expr("max_by(main_cat, pin_id) AS main_cat"))
    )
    return move_keywords(rules, latest_pins).withColumnRenamed("moved", "pinned")


def override_by_pattern(rules: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Reassign keywords to the category whose pattern they contain and flag them as `matched`."""
    return (
        rules.withColumn("forced", match_pattern_label(F.col("keyword"), taxonomy))
        .withColumn("main_cat", F.expr("coalesce(forced, main_cat)"))
        .withColumn("matched", F.expr("forced IS NOT NULL"))
        .drop("forced")
    )


def uncovered_merchants(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the rows whose `original_name` contains no keyword. `names` must be distinct."""
    return (
        find_keywords(names, "original_name", rules.select("keyword").distinct())
        .groupBy(*names.columns)
        .agg(F.expr("count(keyword) AS hits"))
        .where("hits = 0")
        .drop("hits")
    )


def backfill_uncovered(merchants: DataFrame, rules: DataFrame) -> DataFrame:
    """Build fallback rules for names that match no keyword, to avoid further model calls.

    A name is added verbatim, provided that its stripped form passes keyword validation.
    """
    uncovered = uncovered_merchants(merchants.select("original_name").distinct(), rules)
    validated = validate_keywords(
        uncovered.withColumn("keyword", strip("original_name")), merchants
    )
    return validated.where("verdict = 'kept'").select(
        F.expr("original_name AS keyword"), F.lit(FALLBACK_LABEL).alias("main_cat")
    )


def normalize_rules(
    candidates: DataFrame, merchants: DataFrame, pins: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Build a dictionary with one `main_cat` per `keyword` from candidates that have a `verdict`.

    `origin` records the label's source, in order of precedence: pattern, pin, proposal. Backfill
    runs once at the end, so backfilled names are not overridden by patterns or matched against
    each other.
    """
    accepted = candidates.where("verdict = 'kept'").selectExpr(
        "keyword", "main_cat", "pos AS rule_rank"
    )
    pinned = pin_keywords(resolve_keyword_conflicts(accepted, taxonomy), pins, taxonomy)
    origin_expr = "CASE WHEN matched THEN 'pattern' WHEN pinned THEN 'pin' ELSE 'proposal' END AS origin"
    resolved = materialize(
        override_by_pattern(pinned, taxonomy).selectExpr(
            "keyword", "main_cat", origin_expr
        )
    )
    backfilled = backfill_uncovered(merchants, resolved)
    return resolved.unionByName(backfilled.selectExpr("*", "'backfill' AS origin"))


def build_category_headings(spark: SparkSession, taxonomy: Taxonomy) -> DataFrame:
    """Return a rebuilt dictionary's category headings, including labels without keywords."""
    labels = F.posexplode(F.lit(taxonomy.dictionary_labels))
    return spark.range(1, numPartitions=1).select(
        labels.alias("place", "main_cat"),
        F.lit(REBUILT_SUB_CAT).alias("sub_cat"),
        F.lit(REBUILT_IS_ESSENTIAL).alias("is_essential"),
    )


def rule_counts(rules: DataFrame, dropped: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Count the `keywords` and `dropped` candidates per label, including labels with none."""
    labels = build_category_headings(rules.sparkSession, taxonomy)
    return (
        labels.selectExpr("main_cat", "0 AS keywords", "0 AS dropped")
        .union(rules.selectExpr("main_cat", "1", "0"))
        .union(dropped.selectExpr("main_cat", "0", "1"))
        .groupBy("main_cat")
        .agg(F.expr("sum(keywords) AS keywords"), F.expr("sum(dropped) AS dropped"))
    )
