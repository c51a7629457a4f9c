"""Queries that run the corpus operators with production settings on a Parquet data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.llm.bpe import Codec, decode_ids, encode_texts
from billflow.llm.decontamination import find_contamination
from billflow.llm.language_id import identify_language, fit_language_profiles
from billflow.llm.packing import pack_pieces
from billflow.llm.pseudo_likelihood import score_pseudo_likelihood
from billflow.llm.quality_classifier import fit_quality_model, score_quality
from billflow.llm.repetition import apply_quality_rules
from billflow.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from billflow.llm.sharding import assign_shards
from billflow.llm.simhash import group_near_duplicates
from billflow.llm.tokenization import tokenize_pieces
from billflow.llm.url_filter import Rule, filter_urls
from billflow.workspace import materialize, repartition_if_small

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_QUALITY = 0.3
NUM_SHARDS = 16
SEQUENCE_TOKENS = 2048


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def ensure_parallelism(docs: DataFrame) -> DataFrame:
    """Repartition the corpus if it is too small to have an input split per core."""
    return repartition_if_small(docs, core_megabytes=4)


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return a tokenizer's path in `TOKENIZER_DIR`, by default the one for training sequences."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding the 20% held out for evaluating the classifier."""
    return read(spark, data_dir, "labels").where(_assign_fold(5) != 0)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the URL rules, falling back to its host's propagated trust."""
    verdicts = filter_urls(read(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the first document in its near-duplicate group."""
    groups = group_near_duplicates(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing a benchmark item, with the item, location and match closeness."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return find_contamination(docs, read(spark, data_dir, "benchmark")).drop("text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on a 75% training split."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", _assign_fold(4).eqNullSafe(2)
    )
    profiles = fit_language_profiles(docs.where("NOT held_out"))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the pattern-based ones."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(_read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign shards and slots. Ordering by digest mixes the corpus and co-locates duplicates."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    doc_stats = materialize(
        read(spark, data_dir, "documents").select(
            "doc_id",
            (F.length(content).cast("long") + 1).alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.unhex(F.sha2(content, 256)).alias("digest"),
        )
    )
    sharded = assign_shards(
        doc_stats, NUM_SHARDS, F.col("size"), F.col("digest"), F.col("doc_id")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked model trained on the whole corpus."""
    return score_pseudo_likelihood(_read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document piece in the packed training sequences."""
    pieces = tokenize_pieces(
        _read_documents(spark, data_dir), get_tokenizer_path(), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a kNN classifier fitted on the training labels."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality_model(docs, read_training_labels(spark, data_dir))
    return score_quality(docs, model).select(
        "doc_id",
        _assign_fold(5).eqNullSafe(0).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics and whether it passes the rules."""
    return apply_quality_rules(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    codec = Codec(get_tokenizer_path("word_bpe_49k.json"))
    return decode_ids(
        encode_texts(_read_documents(spark, data_dir), codec), codec
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read(spark, data_dir, "documents"))


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
