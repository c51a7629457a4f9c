"""Queries that suggest categories and names from stored data only, without an external model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billflow.operators import display_names, families, rule_audits
from billflow.operators.similar_names import find_similar_names
from billflow.plans.training import (
    learn_merchant_categories,
    learn_transaction_categories,
)
from billflow.queries.inputs import QueryInputs
from billflow.workspace import new_folder


def merchant_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group brands, their branches and joint names into families by substring matching."""
    return families.merchant_families(QueryInputs(spark, data_dir).merchants)


def inherit_family_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each uncategorised merchant's category from the nearest labelled one in its family."""
    inputs = QueryInputs(spark, data_dir)
    return families.inherit_family_categories(inputs.merchants, inputs.categories)


def similar_merchant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of merchants with near-duplicate names."""
    return find_similar_names(QueryInputs(spark, data_dir).merchants)


def mine_keyword_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find short name substrings that strongly predict one category, as candidate patterns."""
    inputs = QueryInputs(spark, data_dir)
    return rule_audits.mine_keyword_fragments(inputs.merchants, inputs.categories)


def learn_merchant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a merchant name classifier, and return its prediction for every merchant."""
    inputs = QueryInputs(spark, data_dir)
    model_dir = new_folder(spark, "name-model")
    return learn_merchant_categories(inputs.merchants, inputs.categories, model_dir)


def learn_transaction_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each uncategorised or held-out fact from payment and time features."""
    inputs = QueryInputs(spark, data_dir)
    model_dir = new_folder(spark, "payment-model")
    return learn_transaction_categories(inputs.facts, inputs.categories, model_dir)


def suggest_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a short display name for every merchant that lacks one."""
    return display_names.suggest_display_names(QueryInputs(spark, data_dir).merchants)
