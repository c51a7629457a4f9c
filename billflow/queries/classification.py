"""Queries that classify merchants and measure classification quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billflow.operators import classify, records, rule_audits
from billflow.queries.inputs import QueryInputs
from billflow.sources.chat import get_session_endpoint
from billflow.workspace import repartition_if_small


def match_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stored merchant to the first rule whose keyword occurs in its name."""
    inputs = QueryInputs(spark, data_dir)
    names = repartition_if_small(inputs.merchants.select("peer_id", "original_name"))
    matched_df = classify.match_rules(names, "original_name", inputs.rules)
    return matched_df.select(*names.columns, "rule.*")


def sanitize_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the recorded model replies to the taxonomy."""
    inputs = QueryInputs(spark, data_dir)
    return classify.sanitize_replies(
        inputs.replies.select("call_id", "reply"), inputs.taxonomy
    )


def classify_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each counterparty using the rules, falling back to the recorded model reply."""
    inputs = QueryInputs(spark, data_dir)
    return classify.classify_merchants(
        _distinct_counterparties(inputs), inputs.classifier
    )


def classify_by_live_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each counterparty using the rules, falling back to the session's configured model.

    If no model is configured, no requests are sent and names that match no rule stay unlabelled.
    """
    inputs = QueryInputs(spark, data_dir)
    model = classify.live_model(get_session_endpoint(spark), inputs.taxonomy)
    classifier = classify.Classifier(inputs.rules, inputs.taxonomy, model)
    return classify.classify_merchants(_distinct_counterparties(inputs), classifier)


def last_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label a load would store for each incoming transaction: its records' last one."""
    inputs = QueryInputs(spark, data_dir)
    valid_df = inputs.valid.select(*records.INPUT_ORDER, "trans_hash", "counterparty")
    labelled_df = classify.label_records(valid_df, inputs.classifier)
    return labelled_df.groupBy("trans_hash").agg(records.last_label())


def uncovered_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchant names that match no keyword, with their spending."""
    inputs = QueryInputs(spark, data_dir)
    return rule_audits.uncovered_spending(inputs.merchants, inputs.facts, inputs.rules)


def classification_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down incoming spending per month by label source: rules, model or neither."""
    inputs = QueryInputs(spark, data_dir)
    value_fields = ("trade_time", "counterparty", "amount", "direction")
    transactions = records.first_per_transaction(inputs.valid, *value_fields).select(
        *value_fields
    )
    labelled_df = classify.label_records(transactions, inputs.classifier)
    return rule_audits.classification_coverage(labelled_df)


def rule_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rule labels with model labels to find disagreements."""
    inputs = QueryInputs(spark, data_dir)
    return rule_audits.rule_model_agreement(
        inputs.replies, inputs.rules, inputs.taxonomy
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where fact categories have drifted from their merchants' categories."""
    inputs = QueryInputs(spark, data_dir)
    return rule_audits.category_drift(inputs.facts, inputs.merchants, inputs.categories)


def rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the merchants and facts that each rule matches, and those it actually labels."""
    inputs = QueryInputs(spark, data_dir)
    return rule_audits.rule_usage(inputs.rules, inputs.merchants, inputs.facts)


def shadowed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules that can never fire because an earlier keyword is a substring of theirs."""
    return rule_audits.shadowed_rules(QueryInputs(spark, data_dir).rules)


def _distinct_counterparties(inputs: QueryInputs) -> DataFrame:
    return inputs.bill.selectExpr(
        "coalesce(counterparty, '') AS counterparty"
    ).distinct()
