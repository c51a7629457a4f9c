"""Audits of rule and model classification quality, and impact analysis for rule changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.functions.keywords import label_position
from billflow.functions.money import IS_EXPENSE, total
from billflow.functions.text import char_ngrams
from billflow.operators.classify import match_rules, sanitize_replies
from billflow.operators.dimensions import join_categories
from billflow.operators.facts import aggregate_merchant_activity
from billflow.operators.joins import lookup_join
from billflow.operators.reports import with_month
from billflow.operators.rules import uncovered_merchants
from billflow.operators.substrings import find_keywords
from billflow.taxonomy import Taxonomy
from billflow.workspace import materialize, repartition_if_small


def summarize_activity_by_name(merchants: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the merchant count, fact count and total expense per exact `original_name`."""
    return (
        merchants.join(aggregate_merchant_activity(facts), "peer_id", "left")
        .groupBy("original_name")
        .agg(
            F.expr("count(*) AS merchants"),
            F.expr("coalesce(sum(facts), 0) AS facts"),
            total("expense").alias("expense"),
        )
    )


def uncovered_spending(
    merchants: DataFrame, facts: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the merchant names that match no keyword, with their total expense."""
    return uncovered_merchants(summarize_activity_by_name(merchants, facts), rules)


def rule_usage(rules: DataFrame, merchants: DataFrame, facts: DataFrame) -> DataFrame:
    """Count the merchants each rule matches, and the merchants and facts it actually classifies."""
    keywords = rules.groupBy("keyword").agg(F.expr("min(rule_rank) AS first_rank"))
    # Each window partition holds only the distinct keywords found in one name.
    is_top_match_expr = (
        "first_rank = min(first_rank) OVER (PARTITION BY original_name) AS wins"
    )
    usage = (
        find_keywords(
            summarize_activity_by_name(merchants, facts).drop("expense"),
            "original_name",
            keywords,
        )
        .where("keyword IS NOT NULL")
        .distinct()
        .selectExpr("*", is_top_match_expr)
        .groupBy("keyword", "first_rank")
        .agg(
            F.expr("sum(merchants) AS matched"),
            F.expr("sum(IF(wins, merchants, 0)) AS merchants"),
            F.expr("sum(IF(wins, facts, 0)) AS facts"),
        )
    )
    return lookup_join(rules, materialize(usage), "keyword").selectExpr(
        "rule_rank",
        "keyword",
        "coalesce(matched, 0) AS matched_merchants",
        "IF(rule_rank = first_rank, merchants, 0) AS won_merchants",
        "IF(rule_rank = first_rank, facts, 0) AS won_facts",
    )


def shadowed_rules(rules: DataFrame) -> DataFrame:
    """Find rules that can never fire because their keyword contains an earlier rule's keyword."""
    candidates = rules.selectExpr(
        "rule_rank AS own_rank", "keyword AS text", "main_cat AS own_cat"
    )
    return (
        match_rules(
            repartition_if_small(candidates),
            "text",
            rules.select("rule_rank", "keyword", "main_cat"),
        )
        .where("rule.rule_rank < own_rank")
        .selectExpr(
            "own_rank AS rule_rank",
            "text AS keyword",
            "rule.rule_rank AS shadow_rank",
            "rule.keyword AS shadow_keyword",
            "rule.main_cat != own_cat AS changes_label",
        )
    )


def rule_change_impact(
    old_rules: DataFrame,
    new_rules: DataFrame,
    merchants: DataFrame,
    facts: DataFrame,
    taxonomy: Taxonomy,
) -> DataFrame:
    """Aggregate merchants and spending by their labels under the old and rebuilt dictionaries."""
    label_rank = label_position(F.col("main_cat"), taxonomy.dictionary_labels)
    columns = ("rule_rank", "keyword", "main_cat")
    old_tagged = old_rules.selectExpr(*columns, "false AS is_new")
    new_tagged = new_rules.withColumn("rule_rank", label_rank).selectExpr(
        *columns, "true AS is_new"
    )
    # Union the dictionaries so that both are matched in a single pass over the names.
    keywords = (
        old_tagged.union(new_tagged)
        .groupBy("keyword")
        .agg(
            F.expr("min(struct(rule_rank, main_cat)) FILTER (WHERE NOT is_new) AS old"),
            F.expr("min(struct(rule_rank, main_cat)) FILTER (WHERE is_new) AS new"),
        )
    )
    name_activity = summarize_activity_by_name(merchants, facts).drop("facts")
    return (
        find_keywords(name_activity, "original_name", keywords)
        .groupBy(*name_activity.columns)
        .agg(
            F.expr("coalesce(min(old).main_cat, 'none') AS old_label"),
            F.expr("coalesce(min(new).main_cat, 'none') AS new_label"),
        )
        .groupBy("old_label", "new_label")
        .agg(F.expr("sum(merchants) AS merchants"), total("expense").alias("expense"))
    )


def rule_model_agreement(
    replies: DataFrame, rules: DataFrame, taxonomy: Taxonomy
) -> DataFrame:
    """Count names by rule label and latest model label, and how many got inconsistent replies."""
    model_labels = (
        sanitize_replies(replies, taxonomy)
        .groupBy("merchant_name")
        .agg(
            F.expr("coalesce(max_by(main_cat, call_id), 'none') AS model_label"),
            F.expr("min(main_cat) != max(main_cat) AS unstable"),
        )
    )
    return (
        match_rules(
            model_labels,
            "merchant_name",
            rules.select("rule_rank", "keyword", "main_cat"),
        )
        .groupBy(F.expr("coalesce(rule.main_cat, 'none') AS rule_label"), "model_label")
        .agg(
            F.expr("count(*) AS names"), F.expr("count_if(unstable) AS unstable_names")
        )
    )


def classification_coverage(labelled: DataFrame) -> DataFrame:
    """Summarise transactions by month and label source (rule, model or none)."""
    return (
        with_month(labelled)
        .groupBy("trade_month", "source")
        .agg(
            F.expr("count(*) AS transactions"),
            F.expr("count(DISTINCT counterparty) AS names"),
            total(where=IS_EXPENSE).alias("expense"),
        )
        .selectExpr(
            "*",
            "transactions / sum(transactions) OVER (PARTITION BY trade_month) share",
        )
    )


def category_drift(
    facts: DataFrame, merchants: DataFrame, categories: DataFrame
) -> DataFrame:
    """Summarise facts whose label differs from their merchant's, grouped by label pair."""
    fact_totals = facts.groupBy("peer_id", "category_id").agg(
        F.expr("count(*) AS facts"), total(where=IS_EXPENSE).alias("expense")
    )
    merchant_labels = join_categories(merchants, categories, "merchant_label", "left")
    return (
        join_categories(fact_totals, categories, "fact_label", "left")
        .join(merchant_labels.select("peer_id", "merchant_label"), "peer_id")
        .fillna("none", ["merchant_label", "fact_label"])
        .where("merchant_label != fact_label")
        .groupBy("merchant_label", "fact_label")
        .agg(
            F.expr("sum(facts) AS facts"),
            F.expr("count(DISTINCT peer_id) AS merchants"),
            total("expense").alias("expense"),
        )
    )


def mine_keyword_fragments(
    merchants: DataFrame,
    categories: DataFrame,
    min_support: int = 4,
    min_purity: float = 0.8,
) -> DataFrame:
    """Find merchant name n-grams of 2 to 4 code points that strongly predict one category."""
    return (
        join_categories(repartition_if_small(merchants), categories)
        .select(
            "main_cat", F.explode(char_ngrams("original_name", 2, 4)).alias("fragment")
        )
        .groupBy("fragment", "main_cat")
        .agg(F.expr("count(*) AS hits"))
        .groupBy("fragment")
        .agg(
            F.expr("sum(hits) AS support"), F.expr("max(struct(hits, main_cat)) AS top")
        )
        .selectExpr(
            "fragment",
            "top.main_cat",
            "support",
            "top.hits",
            "top.hits / support purity",
        )
        .where((F.col("support") >= min_support) & (F.col("purity") >= min_purity))
    )
