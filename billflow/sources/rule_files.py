"""Read and write the keyword dictionary as an ordered JSON document.

    {
      "<label>": {
        "main_cat": "<label>",
        "sub_cat": "...",
        "is_essential": 1,
        "keywords": [
          "<keyword>",
          "<keyword>"
        ]
      }
    }

The order of categories and keywords determines rule precedence. The dictionary grows with the
number of merchants, so its keywords are sorted, written and read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billflow.operators.joins import lookup_join, lookup_join_single_pass
from billflow.operators.ordering import BLOCK_ROWS, add_row_numbers
from billflow.sources.editions import get_current_document_path, publish_lines
from billflow.workspace import materialize

_DOCUMENT_SCHEMA = "MAP<STRING, STRUCT<{}>>".format(
    "main_cat STRING, sub_cat STRING, is_essential INT, keywords ARRAY<STRING>"
)

# Documents are split into fragments on this delimiter, so they do not need line breaks.
_FRAGMENT_DELIMITER = '",'

# Matches a fragment that is a JSON string without its closing quote. Text after a closing quote
# starts with punctuation and cannot match, so a match lies between two commas: it is a list item.
_IS_LIST_ITEM = r"""value RLIKE r'\A\s*+"(?!\s*+[,:\]}])(?:[^"\\]++|\\.)*+\z'"""

# In the document skeleton, a run of consecutive list items is replaced by this prefix followed by
# the run's first and last fragment numbers.
_RUN_PLACEHOLDER_PREFIX = (
    "\N{OBJECT REPLACEMENT CHARACTER}\N{INVISIBLE SEPARATOR}pieces "
)


def _to_json_sql(value_sql: str) -> str:
    """Return SQL that serializes a string, number or null as JSON."""
    return f"btrim(to_json(array({value_sql})), '[]')"


def _from_json_sql(json_sql: str, schema: str) -> str:
    return f"from_json({json_sql}, '{schema}', map('mode', 'FAILFAST'))"


def write_rules(
    rules: DataFrame,
    location: str,
    headers_df: DataFrame | None = None,
    order: str = "rule_rank",
) -> str:
    """Publish `rules` as the next version of the dictionary at `location` and return its path.

    Keywords are sorted by the `order` column, which must be unique within each category.
    `headers_df` provides the `place` (sort position), `sub_cat` and `is_essential` of each
    `main_cat`. By default, these come from the category's first rule.
    """
    if headers_df is None:
        first_rule_sql = (
            "min(struct(rule_rank AS place, sub_cat, is_essential)) AS first"
        )
        headers_df = (
            rules.groupBy("main_cat")
            .agg(F.expr(first_rule_sql))
            .select("main_cat", "first.*")
        )
    last_entries_df = rules.groupBy("main_cat").agg(F.max(order).alias("last_entry"))
    categories_df = materialize(
        headers_df.join(last_entries_df, "main_cat", "left").selectExpr(
            "*", "max(place) OVER () AS last_place"
        )
    )

    header_sql = rf"""
        concat_ws(
            '\n',
            '  ' || {_to_json_sql("main_cat")} || ': {{',
            '    "main_cat": ' || {_to_json_sql("main_cat")} || ',',
            '    "sub_cat": ' || {_to_json_sql("sub_cat")} || ',',
            '    "is_essential": ' || {_to_json_sql("is_essential")} || ',',
            '    "keywords": [' || IF(last_entry IS NULL, ']', '')
        )
    """
    footer_sql = r"IF(last_entry IS NULL, '', '    ]\n') || IF(place = last_place, '  }', '  },')"
    category_lines_df = categories_df.selectExpr(
        "1 AS section",
        "place",
        f"stack(2, 0, {header_sql}, 2, {footer_sql}) AS (part, line)",
    )
    positions_df = categories_df.select("main_cat", "place", "last_entry")
    keyword_lines_df = lookup_join(rules, positions_df, "main_cat", "inner").selectExpr(
        "1 AS section",
        "place",
        "1 AS part",
        f"{order} AS entry",
        f"'      ' || {_to_json_sql('keyword')} || IF({order} = last_entry, '', ',') AS line",
    )
    braces_df = rules.sparkSession.sql(
        "VALUES (0, '{'), (2, '}') AS braces(section, line)"
    )
    lines_df = keyword_lines_df.unionByName(category_lines_df, True).unionByName(
        braces_df, True
    )
    document_df = lines_df.orderBy("section", "place", "part", "entry").select("line")
    return publish_lines(document_df, location)


def scan_rules(spark: SparkSession, location: str) -> DataFrame:
    """Read a dictionary file, or the latest version at `location`, as a DataFrame of rules.

    `rule_rank`, `category_pos` and `keyword_pos` are 1-based and follow document order. A
    duplicate category keeps the position of its first occurrence and the value of its last.

    All keywords except the first and last of each list are parsed in parallel, regardless of JSON
    formatting. A single task parses the remaining skeleton, which is a few fragments per category.
    """
    fragments_df = spark.read.text(
        get_current_document_path(spark, location), lineSep=_FRAGMENT_DELIMITER
    ).selectExpr(
        "value",
        f"{_IS_LIST_ITEM} AS is_listed",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
    )
    numbered_df = add_row_numbers(fragments_df, ["block", "place"], "piece_no").drop(
        "block", "place"
    )
    entries_df = materialize(
        _explode_keywords(_build_skeleton(numbered_df.where("NOT is_listed")))
    )

    blocks_sql = f"explode(sequence(first_piece DIV {BLOCK_ROWS}, last_piece DIV {BLOCK_ROWS})) block"
    runs_df = (
        entries_df.where("first_piece IS NOT NULL")
        .drop("keyword")
        .selectExpr("*", blocks_sql)
    )
    keyword_array_sql = _from_json_sql("""'[' || value || '"]'""", "ARRAY<STRING>")
    list_items_df = numbered_df.where("is_listed").selectExpr(
        "piece_no",
        f"piece_no DIV {BLOCK_ROWS} AS block",
        f"{keyword_array_sql}[0] AS keyword",
    )
    return (
        lookup_join_single_pass(list_items_df, runs_df, "block", "inner")
        .where("piece_no BETWEEN first_piece AND last_piece")
        .unionByName(entries_df.where("first_piece IS NULL"), allowMissingColumns=True)
        .selectExpr(
            "rule_rank + coalesce(piece_no - first_piece, 0) AS rule_rank",
            "keyword",
            "main_cat",
            "sub_cat",
            "is_essential",
            "category_pos",
            "keyword_pos + coalesce(piece_no - first_piece, 0) AS keyword_pos",
        )
    )


def _build_skeleton(structural_fragments_df: DataFrame) -> DataFrame:
    """Reassemble `document`, replacing each run of list items with a fragment range placeholder."""
    placeholder_sql = f"""IF(gap < piece_no, format_string('"{_RUN_PLACEHOLDER_PREFIX}%d %d",', gap, piece_no - 1), '')"""
    return (
        structural_fragments_df.withColumn(
            "gap", F.expr("lag(piece_no, 1, 0) OVER (ORDER BY piece_no) + 1")
        )
        .selectExpr(
            f"sort_array(collect_list(struct(piece_no, {placeholder_sql} || value AS text))) AS parts"
        )
        .selectExpr(f"array_join(parts.text, '{_FRAGMENT_DELIMITER}') AS document")
    )


def _explode_keywords(skeleton_df: DataFrame) -> DataFrame:
    """Explode a document skeleton into one row per keyword, with its position.

    Placeholder rows give the fragment range of their run in `first_piece` and `last_piece`.
    """
    categories_df = (
        skeleton_df.selectExpr(
            f"posexplode({_from_json_sql('document', _DOCUMENT_SCHEMA)})"
        )
        .groupBy("key")
        .agg(F.expr("min(pos) AS first_pos"), F.expr("max_by(value, pos) AS value"))
        .withColumn("category_pos", F.expr("row_number() OVER (ORDER BY first_pos)"))
    )
    fragment_no_template = f"IF(startswith(keyword, '{_RUN_PLACEHOLDER_PREFIX}'), bigint(split_part(keyword, ' ', {{}})), NULL)"
    offset_template = "sum(size) OVER ({} ORDER BY category_pos, place) - size"
    return (
        categories_df.selectExpr(
            "coalesce(value.main_cat, key) AS main_cat",
            "value.sub_cat",
            "value.is_essential",
            "category_pos",
            "posexplode(value.keywords) AS (place, keyword)",
        )
        .selectExpr(
            "*",
            f"{fragment_no_template.format(2)} AS first_piece",
            f"{fragment_no_template.format(3)} AS last_piece",
        )
        .selectExpr("*", "coalesce(last_piece - first_piece + 1, 1) AS size")
        .selectExpr(
            "*",
            f"{offset_template.format('')} + 1 AS rule_rank",
            f"{offset_template.format('PARTITION BY category_pos')} + 1 AS keyword_pos",
        )
    )
