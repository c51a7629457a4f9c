"""Generate keyword dictionary proposals with an LLM, then parse and validate them."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NoReturn

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.functions.keywords import is_noise
from billflow.functions.prompts import build_draft_prompt, build_review_prompt
from billflow.functions.replies import strip_code_fence
from billflow.functions.text import strip
from billflow.operators.dimensions import count_merchants_by_name
from billflow.operators.inference import ChatFactory, ask
from billflow.operators.joins import lookup_join_single_pass
from billflow.operators.ordering import add_row_numbers
from billflow.taxonomy import Taxonomy

NAMES_PER_REQUEST = 200
DROPPED_SAMPLE_SIZE = 20

_PARSED_SCHEMA = "outcome STRING, candidates ARRAY<STRUCT<{}>>".format(
    "main_cat STRING, category_pos INT, pos INT, keyword STRING"
)


def batch_names(merchants: DataFrame, size: int = NAMES_PER_REQUEST) -> DataFrame:
    """Split the distinct merchant names into request batches, adding `batch_no` and `line_no`.

    The names are sorted first, which keeps a brand and its branches in the same request.
    """
    numbered = add_row_numbers(
        count_merchants_by_name(merchants), ["original_name"], "place", after=-1
    )
    return numbered.selectExpr(
        "original_name",
        "merchants",
        f"place DIV {size:d} + 1 AS batch_no",
        f"CAST(place % {size:d} + 1 AS INT) AS line_no",
    )


def build_prompts(batched: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Build one draft `prompt` per `batch_id` from the output of `batch_names`."""
    names = F.expr(
        "sort_array(collect_list(struct(line_no, original_name))).original_name"
    )
    by_batch = batched.groupBy(F.expr("batch_no AS batch_id"))
    return by_batch.agg(build_draft_prompt(names, taxonomy).alias("prompt"))


def propose_rules(
    merchants: DataFrame, taxonomy: Taxonomy, chat_factory: ChatFactory
) -> DataFrame:
    """Prompt the model to draft a dictionary for each batch of names; return `draft` proposals."""
    return draft_rules(build_prompts(batch_names(merchants), taxonomy), chat_factory)


def draft_rules(prompts: DataFrame, chat_factory: ChatFactory) -> DataFrame:
    """Return the model's `draft` proposals for the given rows of `build_prompts` output."""
    replies = ask(prompts.select("batch_id", "prompt"), chat_factory)
    return replies.selectExpr(
        "batch_id AS proposal_id", "batch_id", "'draft' AS stage", "reply"
    )


def review_rules(
    proposals: DataFrame,
    taxonomy: Taxonomy,
    chat_factory: ChatFactory,
    guidelines: Sequence[str] = (),
) -> DataFrame:
    """Prompt the model to correct each batch's latest draft; return `review` proposals.

    The prompt includes the draft but not the merchant list. A draft need not be valid JSON, since
    the review may repair it. The new ids are higher than those of the input proposals.
    """
    drafts = (
        proposals.where("stage = 'draft' AND reply IS NOT NULL")
        .groupBy("batch_id")
        .agg(F.expr("max(struct(proposal_id, reply)) AS draft"))
    )
    draft_text = F.coalesce(
        strip_code_fence(F.col("draft.reply")), F.col("draft.reply")
    )
    id_offset = (
        proposals.selectExpr("max(proposal_id) - min(proposal_id) + 1").first()[0] or 0
    )
    prompts = drafts.select(
        F.expr(f"draft.proposal_id + {id_offset:d}L AS proposal_id"),
        "batch_id",
        F.lit("review").alias("stage"),
        build_review_prompt(draft_text, taxonomy, guidelines).alias("prompt"),
    )
    return ask(prompts, chat_factory)


def parse_proposals(proposals: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Add each reply's parse `outcome` and, if it is usable, its array of `candidates`.

    The other outcomes are no_reply, bad_fence, bad_json and bad_shape. Parsing runs in a Python
    UDF because Spark's JSON functions either reject duplicate keys or lose key order, and they
    accept trailing text.
    """
    labels = frozenset(taxonomy.labels)

    def parse_batch(texts: pa.Array) -> pa.Array:
        str_type, int_type = pa.string(), pa.int32()
        fields = {
            "main_cat": str_type,
            "category_pos": int_type,
            "pos": int_type,
            "keyword": str_type,
        }
        result_type = pa.struct(
            {"outcome": str_type, "candidates": pa.list_(pa.struct(fields))}
        )
        return pa.array(
            [_parse_proposal(t or "", labels) for t in texts.to_pylist()], result_type
        )

    # Marked nondeterministic so that a filter on the outcome does not parse every reply twice.
    parse_udf = F.arrow_udf(parse_batch, _PARSED_SCHEMA).asNondeterministic()
    outcome = """
        CASE
            WHEN reply IS NULL THEN 'no_reply'
            WHEN body IS NULL THEN 'bad_fence'
            ELSE parsed.outcome
        END AS outcome
    """
    return (
        proposals.withColumn("body", strip_code_fence(F.col("reply")))
        .withColumn("parsed", parse_udf("body"))
        .selectExpr(*proposals.columns, outcome, "parsed.candidates")
    )


def _parse_proposal(
    text: str, labels: frozenset[str]
) -> tuple[str, list[tuple] | None]:
    try:
        document = json.loads(
            text, parse_int=float, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        return "bad_json", None
    if not isinstance(document, dict):
        return "bad_shape", None
    keyword_lists = [
        (label, category_pos, entry.get("keywords", []))
        for category_pos, (label, entry) in enumerate(document.items(), start=1)
        if label in labels and isinstance(entry, dict)
    ]
    if not all(isinstance(keywords, list) for _, _, keywords in keyword_lists):
        return "bad_shape", None
    return "usable", [
        (label, category_pos, pos, _sanitize_utf8(keyword))
        for label, category_pos, keywords in keyword_lists
        for pos, keyword in enumerate(keywords, start=1)
        if isinstance(keyword, str)
    ]


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not standard JSON")


def _sanitize_utf8(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def get_latest_usable_proposals(parsed: DataFrame) -> DataFrame:
    """Return the `proposal_id` and `candidates` of the latest usable reply per batch and stage."""
    return (
        parsed.where("outcome = 'usable'")
        .groupBy("batch_id", "stage")
        .agg(
            F.expr("max(proposal_id) AS proposal_id"),
            F.expr("max_by(candidates, proposal_id) AS candidates"),
        )
    )


def get_final_proposals(parsed: DataFrame) -> DataFrame:
    """Return each batch's latest usable review. Only these are used to build a dictionary."""
    return get_latest_usable_proposals(parsed.where("stage = 'review'"))


def flatten_proposal(parsed: DataFrame) -> DataFrame:
    """Explode candidates into one row per trimmed keyword, with its category and reply positions."""
    exploded = parsed.selectExpr(
        "proposal_id", "batch_id", "stage", "inline(candidates)"
    )
    return exploded.withColumn("keyword", strip("keyword"))


def validate_keywords(candidates: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add a `verdict` for each `keyword`: noise, not_merchant or kept.

    Only full merchant names are kept, which prevents the model from inventing substrings that
    would match unrelated names.
    """
    names = merchants.selectExpr(
        "original_name AS keyword", "true AS is_name"
    ).distinct()
    verdict = F.when(is_noise(F.col("keyword")), "noise").otherwise(
        F.expr("IF(is_name, 'kept', 'not_merchant')")
    )
    joined = lookup_join_single_pass(candidates, names, "keyword")
    return joined.withColumn("verdict", verdict).drop("is_name")


def flag_duplicate_keywords(validated: DataFrame) -> DataFrame:
    """Set the verdict to `repeat` for duplicates of a kept keyword within a proposal and category."""
    first_pos = "min(pos) OVER (PARTITION BY proposal_id, main_cat, keyword)"
    return validated.withColumn(
        "verdict",
        F.expr(f"IF(verdict = 'kept' AND pos > {first_pos}, 'repeat', verdict)"),
    )


def dropped_keywords(validated: DataFrame) -> DataFrame:
    return validated.where("verdict IN ('noise', 'not_merchant')")


def sample_dropped_keywords(
    dropped: DataFrame, sample_size: int = DROPPED_SAMPLE_SIZE
) -> DataFrame:
    """Return the first `sample_size` dropped keywords in proposal order, with the omitted count."""
    order_by = ["proposal_id", "category_pos", "pos"]
    return (
        dropped.orderBy(*order_by)
        .limit(sample_size)
        .withColumn("dropped_total", dropped.selectExpr("count(*)").scalar())
        .selectExpr(
            f"row_number() OVER (ORDER BY {', '.join(order_by)}) AS position",
            "proposal_id",
            "main_cat",
            "keyword",
            "dropped_total",
            f"greatest(dropped_total - {sample_size:d}, 0) AS omitted",
        )
    )


def review_changes(parsed: DataFrame) -> DataFrame:
    """Return the keywords that each batch's review added, removed or moved relative to its draft."""
    both_stages = (
        get_latest_usable_proposals(parsed.where("stage IN ('draft', 'review')"))
        .withColumn("stages", F.expr("count(*) OVER (PARTITION BY batch_id)"))
        .where("stages = 2")
    )
    category_aggs = (
        F.expr(
            f"sort_array(collect_set(IF(stage = '{stage}', main_cat, NULL))) AS {stage}_cats"
        )
        for stage in ("draft", "review")
    )
    change_type = """
        CASE
            WHEN size(draft_cats) = 0 THEN 'added'
            WHEN size(review_cats) = 0 THEN 'removed'
            ELSE 'moved'
        END
    """
    return (
        flatten_proposal(both_stages)
        .groupBy("batch_id", "keyword")
        .agg(*category_aggs)
        .where("draft_cats != review_cats")
        .withColumn("change", F.expr(change_type))
    )
