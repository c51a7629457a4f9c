"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, including any extra ones. Empty input produces
empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.llm import queries
from billflow.llm.decontamination import drop_contaminated
from billflow.llm.frames import restore_columns, add_working_columns
from billflow.llm.packing import pack_pieces
from billflow.llm.quality_classifier import drop_low_quality, fit_quality_model
from billflow.llm.secret_scan import redact_secrets
from billflow.llm.simhash import drop_near_duplicates
from billflow.llm.tokenization import tokenize_pieces
from billflow.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts.

    The classifier is trained on the `labels` table. If there are no usable labels, every document
    with at least one word is kept.
    """
    model = fit_quality_model(docs, queries.read_training_labels(spark, sf_dir))
    return drop_low_quality(
        queries.ensure_parallelism(docs), model, queries.MIN_QUALITY
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(
        queries.ensure_parallelism(docs),
        queries.SHINGLE_WORDS,
        queries.MAX_BIT_DISTANCE,
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the `benchmark` table."""
    return drop_contaminated(
        queries.ensure_parallelism(docs), queries.read(spark, sf_dir, "benchmark")
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, keeping all rows and updating `n_chars` (if present) for changed text."""
    if "n_chars" not in docs.columns:
        return redact_secrets(queries.ensure_parallelism(docs))
    text = F.col("text")
    working_df = add_working_columns(
        queries.ensure_parallelism(docs),
        text=text,
        original=text,
        n_chars=F.col("n_chars"),
    )
    n_chars = F.expr("if(text <=> original, n_chars, length(text))")
    return restore_columns(
        redact_secrets(working_df).withColumn("n_chars", n_chars), "text", "n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and position in a packed sequence."""
    chunks_df = tokenize_pieces(
        queries.ensure_parallelism(docs),
        queries.get_tokenizer_path(),
        queries.SEQUENCE_TOKENS,
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
