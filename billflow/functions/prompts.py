"""LLM prompt builders. Prompts contain merchant names but no payment details."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from billflow.taxonomy import Taxonomy

_RESPONSE_FORMAT = (
    "Answer with a single JSON object and nothing else, in this form:\n"
    '{"<category>": {"main_cat": "<category>", "sub_cat": "<subcategory>", '
    '"is_essential": 1, "keywords": ["<merchant name>"]}}\n'
)


def _format_allowed_categories(taxonomy: Taxonomy) -> str:
    return f"The only allowed categories are: {', '.join(taxonomy.labels)}.\n"


def build_label_prompt(merchant_name: Column, taxonomy: Taxonomy) -> Column:
    """Build a prompt to classify a single merchant."""
    task = (
        "Which spending category fits the payee below? Reply with the category alone.\n"
    )
    return F.concat(
        F.lit(f"{task}{_format_allowed_categories(taxonomy)}Payee:\n"), merchant_name
    )


def build_draft_prompt(merchant_names: Column, taxonomy: Taxonomy) -> Column:
    """Build a prompt to draft a dictionary that categorizes an array of merchant names."""
    task = (
        "Sort every payee below into a spending category, copying each name exactly.\n"
    )
    header = f"{task}{_format_allowed_categories(taxonomy)}{_RESPONSE_FORMAT}Payees, one per line:\n"
    return F.concat(F.lit(header), F.array_join(merchant_names, "\n"))


def build_review_prompt(
    draft: Column, taxonomy: Taxonomy, guidelines: Sequence[str] = ()
) -> Column:
    """Build a prompt to correct a draft using the taxonomy's patterns and the user's guidelines."""
    instructions = [
        *(
            f"Names with words like {', '.join(category.patterns)} belong to {category.main_cat}."
            for category in taxonomy.overriding
        ),
        *guidelines,
        "Move keywords where needed, but do not invent or reword any.",
    ]
    task = "Correct the dictionary of payees below by these guidelines:\n"
    bullet_list = "".join(f"- {instruction}\n" for instruction in instructions)
    return F.concat(
        F.lit(
            f"{task}{bullet_list}{_format_allowed_categories(taxonomy)}{_RESPONSE_FORMAT}Dictionary:\n"
        ),
        draft,
    )
