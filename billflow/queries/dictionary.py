"""Queries that rebuild the keyword dictionary, as individual steps and end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billflow.operators import dimensions, proposals, rule_audits, rules
from billflow.plans import dictionary
from billflow.queries.inputs import QueryInputs
from billflow.sources.chat import get_session_endpoint
from billflow.sources.rule_files import scan_rules, write_rules
from billflow.workspace import materialize, new_folder


def distinct_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct names a dictionary must cover, with the merchant count for each."""
    return dimensions.count_merchants_by_name(QueryInputs(spark, data_dir).merchants)


def batch_merchant_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rule-drafting prompts and return each name's batch assignment."""
    inputs = QueryInputs(spark, data_dir)
    batched = proposals.batch_names(inputs.merchants)
    proposals.build_prompts(batched, inputs.taxonomy).write.json(
        new_folder(spark, "prompts")
    )
    return batched


def propose_rules_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft a dictionary for each batch of names using the session's configured model."""
    inputs = QueryInputs(spark, data_dir)
    drafts = proposals.propose_rules(
        inputs.merchants, inputs.taxonomy, get_session_endpoint(spark)
    )
    return proposals.parse_proposals(drafts, inputs.taxonomy).drop("candidates")


def review_rules_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review and correct each batch's latest draft using the session's configured model."""
    inputs = QueryInputs(spark, data_dir)
    reviews = proposals.review_rules(
        inputs.proposals, inputs.taxonomy, get_session_endpoint(spark)
    )
    return proposals.parse_proposals(reviews, inputs.taxonomy).drop("candidates")


def parse_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each proposal's parse outcome and write unusable responses with their raw text."""
    parsed = materialize(_parse_input_proposals(QueryInputs(spark, data_dir)))
    unusable = parsed.where("outcome != 'usable'").drop("candidates")
    unusable.write.parquet(new_folder(spark, "unusable-replies"))
    return parsed.selectExpr(
        "proposal_id", "outcome", "bigint(array_size(candidates)) candidates"
    )


def screen_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate proposed keywords and return each verdict: kept, repeat, noise or not_merchant."""
    inputs = QueryInputs(spark, data_dir)
    candidates = proposals.flatten_proposal(_parse_input_proposals(inputs))
    validated = proposals.flag_duplicate_keywords(
        proposals.validate_keywords(candidates, inputs.merchants)
    )
    return validated.select("proposal_id", "main_cat", "pos", "keyword", "verdict")


def dropped_keyword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 keywords rejected by a dictionary rebuild and a count of the rest."""
    dropped = proposals.dropped_keywords(
        _get_final_candidates(QueryInputs(spark, data_dir))
    )
    return proposals.sample_dropped_keywords(materialize(dropped))


def review_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keywords that the model's review pass added, removed or moved in each draft."""
    return proposals.review_changes(
        _parse_input_proposals(QueryInputs(spark, data_dir))
    )


def pin_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dictionary with the user's pinned keywords applied."""
    inputs = QueryInputs(spark, data_dir)
    return rules.pin_keywords(inputs.rules, inputs.pins, inputs.taxonomy)


def override_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's category before and after applying the taxonomy's pattern overrides."""
    inputs = QueryInputs(spark, data_dir)
    original_rules = inputs.rules.selectExpr(
        "rule_rank", "keyword", "main_cat AS old_main_cat", "main_cat"
    )
    return rules.override_by_pattern(original_rules, inputs.taxonomy)


def resolve_keyword_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dictionary with each keyword assigned to exactly one category."""
    inputs = QueryInputs(spark, data_dir)
    return rules.resolve_keyword_conflicts(inputs.rules, inputs.taxonomy)


def backfill_uncovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fallback rules for the merchants that match no keyword."""
    inputs = QueryInputs(spark, data_dir)
    return rules.backfill_uncovered(inputs.merchants, inputs.rules)


def normalize_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a valid dictionary from the model's proposals and write the dropped keywords."""
    inputs = QueryInputs(spark, data_dir)
    candidates = materialize(_get_final_candidates(inputs))
    proposals.dropped_keywords(candidates).write.parquet(
        new_folder(spark, "dropped-keywords")
    )
    return rules.normalize_rules(
        candidates, inputs.merchants, inputs.pins, inputs.taxonomy
    )


def rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keywords in the rebuilt dictionary and the dropped keywords, per label."""
    inputs = QueryInputs(spark, data_dir)
    candidates = materialize(_get_final_candidates(inputs))
    new_rules = rules.normalize_rules(
        candidates, inputs.merchants, inputs.pins, inputs.taxonomy
    )
    return rules.rule_counts(
        new_rules, proposals.dropped_keywords(candidates), inputs.taxonomy
    )


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the merchants and spending that the rebuilt dictionary would reclassify."""
    inputs = QueryInputs(spark, data_dir)
    merchants = inputs.merchants
    taxonomy = inputs.taxonomy
    new_rules = rules.normalize_rules(
        _get_final_candidates(inputs), merchants, inputs.pins, taxonomy
    )
    return rule_audits.rule_change_impact(
        inputs.rules, materialize(new_rules), merchants, inputs.facts, taxonomy
    )


def regenerate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the dictionary; return the new rules, or the old ones if unpublished."""
    inputs = QueryInputs(spark, data_dir)
    taxonomy = inputs.taxonomy
    location = new_folder(spark, "dictionary")
    result = dictionary.regenerate_rules(
        spark,
        inputs.new_store().location,
        location,
        inputs.proposals,
        inputs.pins,
        taxonomy,
    )
    if not result.published:
        null_exprs = (
            "int(NULL) category_pos",
            "string(NULL) sub_cat",
            "int(NULL) is_essential",
        )
        old_rules = inputs.rules.select("main_cat", "keyword").distinct()
        return old_rules.selectExpr("*", *null_exprs, "false AS published")

    return scan_rules(spark, location).selectExpr(
        "main_cat",
        "keyword",
        "category_pos",
        "sub_cat",
        "is_essential",
        "true AS published",
    )


def rules_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rules as a JSON dictionary, then read them back with their scan order."""
    rules_path = write_rules(
        QueryInputs(spark, data_dir).rules, new_folder(spark, "dictionary")
    )
    return scan_rules(spark, rules_path).selectExpr(
        "rule_rank AS scan_rank",
        "category_pos",
        "keyword_pos",
        "main_cat",
        "sub_cat",
        "is_essential",
        "keyword",
    )


def _parse_input_proposals(inputs: QueryInputs) -> DataFrame:
    return proposals.parse_proposals(inputs.proposals, inputs.taxonomy)


def _get_final_candidates(inputs: QueryInputs) -> DataFrame:
    parsed = proposals.parse_proposals(
        inputs.proposals.where("stage = 'review'"), inputs.taxonomy
    )
    candidates = proposals.flatten_proposal(proposals.get_final_proposals(parsed))
    return proposals.validate_keywords(candidates, inputs.merchants)
