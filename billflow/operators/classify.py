"""Classify merchant names with ordered keyword rules, falling back to a model if none matches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.functions.prompts import build_label_prompt
from billflow.functions.replies import sanitize_label, extract_label
from billflow.operators.inference import ChatFactory, ask
from billflow.operators.joins import fits_broadcast, choose_join_strategy, lookup_join
from billflow.operators.substrings import KeywordIndex, find_keywords, index_keywords
from billflow.sources.layout import materialize_bucketed
from billflow.taxonomy import DEFAULT_TAXONOMY, Taxonomy
from billflow.workspace import materialize

# Adds the raw `reply` to rows with distinct `counterparty` values; null means a failed call.
Model = Callable[[DataFrame], DataFrame]

MAX_LABEL_TOKENS = 16

_RULE_COLUMNS = ("rule_rank", "keyword", "main_cat")


@dataclass(frozen=True)
class Classifier:
    """Rules, taxonomy and optional model for labelling names. No model means no external calls."""

    rules: DataFrame
    taxonomy: Taxonomy = DEFAULT_TAXONOMY
    model: Model | None = None
    _indexed: tuple[DataFrame, KeywordIndex] | None = None

    @property
    def index(self) -> KeywordIndex | None:
        """The keyword index, or None if it was not built or was built for different rules."""
        rules, index = self._indexed or (None, None)
        return index if rules is self.rules else None

    def with_index(self) -> Classifier:
        """Return a copy with the rules eagerly indexed in a scratch folder, for repeated loads."""
        index = self.index or index_keywords(
            deduplicate_rules(self.rules.select(*_RULE_COLUMNS))
        )
        return replace(self, _indexed=(self.rules, index))


def recorded_model(replies: DataFrame) -> Model:
    """Build a model that returns the latest recorded reply for each name.

    If the names are small enough to broadcast, only their replies are sorted and shuffled.
    """

    def predict(names: DataFrame) -> DataFrame:
        recorded = replies.withColumnRenamed("merchant_name", "counterparty")
        if fits_broadcast(names):
            recorded = lookup_join(
                recorded, names.select("counterparty"), "counterparty", "semi"
            )
        return names.join(_get_latest_replies(recorded), "counterparty", "left")

    return predict


def indexed_model(replies: DataFrame) -> Model:
    """Build a `recorded_model` that avoids sorting and shuffling the replies on every load.

    The latest reply per name is computed eagerly and bucketed in a scratch folder, unless the
    replies are small enough to broadcast.
    """
    if fits_broadcast(replies):
        return recorded_model(replies)
    recorded = replies.withColumnRenamed("merchant_name", "counterparty")
    index = materialize_bucketed(_get_latest_replies(recorded), "counterparty")

    def predict(names: DataFrame) -> DataFrame:
        latest = index
        if fits_broadcast(names):
            latest = lookup_join(
                index, names.select("counterparty"), "counterparty", "semi"
            )
        return names.join(
            latest.hint(choose_join_strategy(index)), "counterparty", "left"
        )

    return predict


def _get_latest_replies(replies: DataFrame) -> DataFrame:
    return replies.groupBy("counterparty").agg(
        F.expr("max_by(reply, call_id) AS reply")
    )


def live_model(
    chat_factory: ChatFactory, taxonomy: Taxonomy = DEFAULT_TAXONOMY
) -> Model:
    """Build a model that sends one short chat request per name."""

    def predict(names: DataFrame) -> DataFrame:
        prompts = names.withColumn(
            "prompt", build_label_prompt(F.col("counterparty"), taxonomy)
        )
        return ask(prompts, chat_factory, MAX_LABEL_TOKENS)

    return predict


def deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Keep the rule with the lowest `rule_rank` for each keyword, as the struct column `rule`."""
    rule_fields = ", ".join(column for column in rules.columns if column != "rule_rank")
    return rules.groupBy("keyword").agg(
        F.expr(f"min(struct(rule_rank, {rule_fields})) AS rule")
    )


def match_rules(
    df: DataFrame, name_col: str, rules: DataFrame, index: KeywordIndex | None = None
) -> DataFrame:
    """Add a `rule` struct holding the first rule whose keyword occurs in `name_col`.

    The rows of `df` must be distinct. Matching is literal and case-sensitive. The lowest
    `rule_rank` takes precedence, regardless of keyword length. `rule` has the columns of `rules`
    and is null if nothing matches. Pass an `index` built from `deduplicate_rules(rules)` to avoid
    rereading the rules.
    """
    matches = find_keywords(df, name_col, index or deduplicate_rules(rules))
    return matches.groupBy(*df.columns).agg(F.expr("min(rule) AS rule"))


def sanitize_replies(replies: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Replace `reply` with its `main_cat` and an `outcome`: accepted, fallback or failed."""
    outcome = "CASE WHEN reply = main_cat THEN 'accepted' WHEN reply IS NULL THEN 'failed' END"
    return (
        replies.withColumn("reply", extract_label(F.col("reply")))
        .withColumn("main_cat", sanitize_label(F.col("reply"), taxonomy))
        .withColumn("outcome", F.expr(f"coalesce({outcome}, 'fallback')"))
        .drop("reply")
    )


def classify_by_model(names: DataFrame, model: Model, taxonomy: Taxonomy) -> DataFrame:
    """Add the model's `main_cat`: the fallback for an invalid reply, null for a failed call."""
    return sanitize_replies(model(names), taxonomy).drop("outcome")


def classify_merchants(names: DataFrame, classifier: Classifier) -> DataFrame:
    """Add `main_cat` and its `source` (rule, model or none) to distinct `counterparty` rows."""
    rules = classifier.rules.select(*_RULE_COLUMNS)
    matched = match_rules(names, "counterparty", rules, classifier.index)
    matched = matched.selectExpr(*names.columns, "rule.main_cat")
    if classifier.model is None:
        return _with_label_source(matched, "rule")

    matched = materialize(matched)
    unmatched = matched.where("main_cat IS NULL").drop("main_cat")
    model_labels = classify_by_model(unmatched, classifier.model, classifier.taxonomy)
    rule_labels = matched.where("main_cat IS NOT NULL")
    return _with_label_source(rule_labels, "rule").unionByName(
        _with_label_source(model_labels, "model")
    )


def _with_label_source(labelled: DataFrame, source: str) -> DataFrame:
    return labelled.withColumn(
        "source", F.expr(f"IF(main_cat IS NULL, 'none', '{source}')")
    )


def label_records(records: DataFrame, classifier: Classifier) -> DataFrame:
    """Add `main_cat` and `source` to records, classifying each distinct `counterparty` once."""
    records = materialize(records)
    labels = classify_merchants(records.select("counterparty").distinct(), classifier)
    return lookup_join(records, materialize(labels), "counterparty")
