"""Category classifiers trained on the stored data, so that no data has to leave the cluster.

Both are naive Bayes models over hashed tokens. Training is a single aggregation of integer counts,
so it takes one pass and yields the same model regardless of partitioning. Scoring requires no
shuffle.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billflow.functions.keywords import label_position
from billflow.functions.text import char_ngrams, name_key
from billflow.operators.dimensions import join_categories
from billflow.taxonomy import MAX_LABELS

# Every fifth labelled row is held out to measure accuracy.
HOLDOUT_MODULUS = 5

# Hash buckets per token type. Smoothing applies to every bucket, used or not, so it is kept low.
NAME_BUCKETS = 1 << 16
PAYMENT_BUCKETS = 1 << 11
_SMOOTHING = 0.2


def with_split_roles(df: DataFrame, key: str, categories: DataFrame) -> DataFrame:
    """Add each row's `known_cat` and its split `role`: train, test or unlabelled."""
    role = f"""
        CASE
            WHEN known_cat IS NULL THEN 'unlabelled'
            WHEN {key} % {HOLDOUT_MODULUS} = 0 THEN 'test'
            ELSE 'train'
        END
    """
    return join_categories(df, categories, "known_cat", "left").withColumn(
        "role", F.expr(role)
    )


def with_name_tokens(
    merchants: DataFrame, name_col: str = "original_name"
) -> DataFrame:
    """Add `tokens`: the character n-grams of a name, ignoring case and accents.

    An end marker is appended because the suffix of a name usually indicates the business type.
    """
    normalized = merchants.withColumn(
        "tokens", F.concat(name_key(name_col), F.lit("\n"))
    )
    return normalized.withColumn("tokens", char_ngrams("tokens", 2, 3))


def with_payment_tokens(facts: DataFrame) -> DataFrame:
    """Add `tokens` for each fact's payment and time features. Null is treated as its own value."""
    amount_bucket = "floor(2 * log2(1 + abs(amount)))"
    features = {
        "kind": ("trade_type", "direction"),
        "method": ("payment_method",),
        "status": ("status",),
        "hour": ("hour(trade_time)",),
        "weekday": ("weekday(trade_time)",),
        "amount": (amount_bucket, "amount = floor(amount)"),
    }
    return facts.withColumn(
        "tokens", F.array(*(_build_token(*feature) for feature in features.items()))
    )


def _build_token(name: str, exprs: tuple[str, ...]) -> Column:
    string_exprs = ", ".join(f"coalesce(string({expr}), '?')" for expr in exprs)
    return F.expr(f"concat_ws('|', '{name}', {string_exprs})")


def train(
    df: DataFrame, num_buckets: int, max_labels: int = MAX_LABELS
) -> PipelineModel | None:
    """Fit a model that predicts `known_cat` from `tokens`; return None without training rows.

    The model stores a weight per label and bucket, so exceeding `max_labels` raises a ValueError.
    """
    train_df = df.where("role = 'train'")
    label_rows = train_df.select("known_cat").distinct().take(max_labels + 1)
    if len(label_rows) > max_labels:
        raise ValueError(f"the rows have more than max_labels = {max_labels} labels")
    if not label_rows:
        return None
    labels = sorted(label for (label,) in label_rows)
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_buckets
    )
    indexed_df = train_df.withColumn(
        "label", label_position(F.col("known_cat"), labels) - 1
    )
    classifier = NaiveBayes(smoothing=_SMOOTHING).fit(hashing_tf.transform(indexed_df))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_cat", labels=labels
    )
    return PipelineModel([hashing_tf, classifier, label_decoder])


def predict(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Replace `tokens` with `predicted_cat` and `confidence`, which are null without a model."""
    passthrough_cols = [column for column in df.columns if column != "tokens"]
    if model is None:
        return df.selectExpr(
            *passthrough_cols,
            "string(NULL) AS predicted_cat",
            "double(NULL) AS confidence",
        )
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    return model.transform(df).select(*passthrough_cols, "predicted_cat", confidence)


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the number of `test_rows` and the `accuracy` on them."""
    return predictions.where("role = 'test'").selectExpr(
        "count(*) AS test_rows", "avg(int(predicted_cat <=> known_cat)) AS accuracy"
    )
