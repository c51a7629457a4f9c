"""Train local classifiers, and load one as a replacement for the language model."""

from __future__ import annotations

import json
import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from billflow.operators.classify import Model
from billflow.operators.learning import (
    NAME_BUCKETS,
    PAYMENT_BUCKETS,
    compute_holdout_accuracy,
    predict,
    train,
    with_name_tokens,
    with_payment_tokens,
    with_split_roles,
)
from billflow.sources.filesystem import Location
from billflow.taxonomy import MAX_LABELS
from billflow.workspace import materialize, run_concurrently, repartition_if_small

log = logging.getLogger(__name__)


def learn_merchant_categories(
    merchants: DataFrame,
    categories: DataFrame,
    output_dir: str,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Train a category classifier on merchant names and score every merchant.

    Writes the model and its holdout accuracy to the new directory `output_dir`.
    """
    names = repartition_if_small(
        merchants.select("peer_id", "original_name", "category_id")
    )
    tokenized_df = with_name_tokens(with_split_roles(names, "peer_id", categories))
    model = train(tokenized_df, NAME_BUCKETS, max_labels)
    predictions = predict(
        tokenized_df.select("peer_id", "role", "known_cat", "tokens"), model
    )
    save_tasks = [] if model is None else [lambda: model.save(f"{output_dir}/model")]
    return run_concurrently(
        merchants.sparkSession,
        lambda: _write_evaluation(predictions, output_dir),
        *save_tasks,
    )[0]


def learn_transaction_categories(
    facts: DataFrame,
    categories: DataFrame,
    output_dir: str,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Train a category classifier on payment features and score holdout and uncategorised facts.

    Writes the holdout accuracy to the new directory `output_dir`.
    """
    tokenized_df = with_payment_tokens(
        with_split_roles(repartition_if_small(facts), "trans_id", categories)
    )
    scoring_df = tokenized_df.where("role != 'train'").select(
        "trans_id", "role", "known_cat", "tokens"
    )
    model = train(tokenized_df, PAYMENT_BUCKETS, max_labels)
    return _write_evaluation(predict(scoring_df, model).drop("confidence"), output_dir)


def load_saved_model(location: str) -> Model:
    """Load a saved name classifier as the fallback model for names that match no rule."""
    model = PipelineModel.load(f"{location}/model")

    def predict_categories(names: DataFrame) -> DataFrame:
        predictions = predict(with_name_tokens(names, "counterparty"), model)
        return predictions.selectExpr(*names.columns, "predicted_cat AS reply")

    return predict_categories


def _write_evaluation(predictions: DataFrame, output_dir: str) -> DataFrame:
    predictions = materialize(predictions)
    accuracy_json = json.dumps(compute_holdout_accuracy(predictions).first().asDict())
    Location(predictions.sparkSession, f"{output_dir}/accuracy.json").write_text(
        accuracy_json
    )
    log.info("held-out accuracy: %s", accuracy_json)
    return predictions
