"""Rebuild the keyword dictionary without recategorising stored facts or merchants."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.functions.prompts import build_review_prompt
from billflow.operators.classify import Classifier
from billflow.operators.dimensions import count_merchants_by_name
from billflow.operators.inference import ChatFactory
from billflow.operators.proposals import (
    batch_names,
    build_prompts,
    draft_rules,
    sample_dropped_keywords,
    dropped_keywords,
    get_final_proposals,
    flatten_proposal,
    validate_keywords,
    parse_proposals,
    review_rules,
)
from billflow.operators.rules import build_category_headings, normalize_rules
from billflow.plans.load import DEFAULT_OPTIONS, LoadOptions, ingest_bills
from billflow.schemas import BILL_ROWS, MERCHANTS, PROPOSALS, Table
from billflow.sources.rule_files import scan_rules, write_rules
from billflow.sources.store import Store, open_existing_store
from billflow.sources.tables import read_parquet
from billflow.taxonomy import Taxonomy
from billflow.workspace import materialize, run_concurrently, scratch_scope

log = logging.getLogger(__name__)

KNOWN_NAMES = Table("known_names", {"original_name": "STRING", "merchants": "BIGINT"})

UNUSABLE_REPLIES = Table("unusable_replies", {**PROPOSALS.columns, "outcome": "STRING"})

# `request` is the cache key: a hash of a batch's full model input (names, labels and guidelines).
SAVED_REVIEWS = Table("saved_reviews", {"request": "STRING", "reply": "STRING"})

DROPPED_KEYWORDS = Table(
    "dropped_keywords",
    {
        "proposal_id": "BIGINT",
        "main_cat": "STRING",
        "pos": "INT",
        "keyword": "STRING",
        "verdict": "STRING",
    },
)


@dataclass(frozen=True)
class RegenerationResult:
    """Summary of a regeneration run. `first_dropped` holds (category, keyword) pairs."""

    published: bool
    names: int
    failed_batches: int
    dropped: int
    first_dropped: list[tuple[str, str]]


def open_findings_store(spark: SparkSession, dictionary_location: str) -> Store:
    """Open the store of the last run's `KNOWN_NAMES`, `UNUSABLE_REPLIES` and `DROPPED_KEYWORDS`."""
    return Store(spark, f"{dictionary_location}/findings")


def generate_rules(
    spark: SparkSession,
    store_location: str,
    dictionary_location: str,
    chat_factory: ChatFactory,
    pins: DataFrame,
    taxonomy: Taxonomy,
    guidelines: Sequence[str] = (),
    resume: bool = False,
) -> RegenerationResult:
    """Draft and review rules for all stored merchants with an LLM, then run `regenerate_rules`.

    Reviews are cached. With `resume`, batches whose request got a usable review in the previous
    run reuse it, so a few failed calls do not force a full rerun.
    """
    merchants = open_existing_store(spark, store_location).read(MERCHANTS)
    findings_store = open_findings_store(spark, dictionary_location)
    with scratch_scope():
        prompts = build_prompts(batch_names(merchants), taxonomy)
        request_hash = F.sha2(
            build_review_prompt(F.col("prompt"), taxonomy, guidelines), 256
        )
        requests = materialize(prompts.withColumn("request", request_hash))
        review_id_expr = f"batch_id + {requests.count():d}L AS proposal_id"
        expected_reviews = requests.selectExpr(
            review_id_expr, "batch_id", "'review' AS stage", "request"
        )

        cached_reviews = expected_reviews.join(
            findings_store.read(SAVED_REVIEWS).where(F.lit(resume)), "request"
        )
        usable_reviews = parse_proposals(cached_reviews, taxonomy).where(
            "outcome = 'usable'"
        )
        reused_reviews = materialize(usable_reviews.select("batch_id", "reply"))
        drafts = draft_rules(
            requests.join(reused_reviews, "batch_id", "anti"), chat_factory
        )
        new_reviews = review_rules(drafts, taxonomy, chat_factory, guidelines).select(
            "batch_id", "reply"
        )
        reviews = expected_reviews.join(reused_reviews.union(new_reviews), "batch_id")

        txn = findings_store.begin()
        txn.replace(SAVED_REVIEWS, reviews)
        txn.commit()
        proposals = drafts.unionByName(reviews.drop("request"))
        return regenerate_rules(
            spark, store_location, dictionary_location, proposals, pins, taxonomy
        )


def regenerate_rules(
    spark: SparkSession,
    store_location: str,
    dictionary_location: str,
    proposals: DataFrame,
    pins: DataFrame,
    taxonomy: Taxonomy,
) -> RegenerationResult:
    """Publish a dictionary built from a model's reviewed `proposals`.

    If any batch lacks a usable review, its merchants would all end up in the catch-all category,
    so nothing is published and the existing dictionary remains active.
    """
    merchants = open_existing_store(spark, store_location).read(MERCHANTS)
    with scratch_scope():
        parsed_proposals = materialize(parse_proposals(proposals, taxonomy))
        candidates = flatten_proposal(get_final_proposals(parsed_proposals))
        validated_keywords, (batch_count, failed_batch_count) = run_concurrently(
            spark,
            lambda: materialize(validate_keywords(candidates, merchants)),
            lambda: _count_batches(parsed_proposals),
        )
        should_publish = batch_count > 0 and failed_batch_count == 0

        def publish() -> None:
            if should_publish:
                rules = materialize(
                    normalize_rules(validated_keywords, merchants, pins, taxonomy)
                )
                headings = build_category_headings(spark, taxonomy)
                write_rules(rules, dictionary_location, headings, order="keyword")

        dropped_df = materialize(dropped_keywords(validated_keywords))
        txn = open_findings_store(spark, dictionary_location).begin()
        txn.replace(KNOWN_NAMES, count_merchants_by_name(merchants))
        txn.replace(UNUSABLE_REPLIES, parsed_proposals.where("outcome != 'usable'"))
        txn.replace(DROPPED_KEYWORDS, dropped_df)
        sample_df = sample_dropped_keywords(dropped_df)
        sample_rows, findings_store, _ = run_concurrently(
            spark, sample_df.collect, txn.commit, publish
        )

    result = RegenerationResult(
        published=should_publish,
        names=findings_store.row_count(KNOWN_NAMES),
        failed_batches=failed_batch_count,
        dropped=sample_rows[0].dropped_total if sample_rows else 0,
        first_dropped=[(row.main_cat, row.keyword) for row in sorted(sample_rows)],
    )
    log.log(logging.INFO if should_publish else logging.WARNING, "%s", result)
    return result


def refresh_and_load(
    spark: SparkSession,
    records_location: str,
    store_location: str,
    dictionary_location: str,
    proposals: DataFrame,
    pins: DataFrame,
    classifier: Classifier,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> Store:
    """Run `regenerate_rules`, then load a table of raw records using the published rules file.

    Falls back to the classifier's existing rules if nothing is published.
    """
    common_args = (spark, store_location, dictionary_location)
    with scratch_scope():
        if regenerate_rules(
            *common_args, proposals, pins, classifier.taxonomy
        ).published:
            published_rules = materialize(scan_rules(spark, dictionary_location))
            classifier = replace(classifier, rules=published_rules)
        bill_df = read_parquet(spark, records_location, BILL_ROWS)
        return ingest_bills(bill_df, Store(spark, store_location), classifier, options)


def _count_batches(parsed_proposals: DataFrame) -> tuple[int, int]:
    """Return the total number of batches and the number without a usable review."""
    has_usable_review = F.expr(
        "bool_or(stage = 'review' AND outcome = 'usable') AS reviewed"
    )
    batches = parsed_proposals.groupBy("batch_id").agg(has_usable_review)
    return tuple(batches.selectExpr("count(*)", "count_if(NOT reviewed)").first())
