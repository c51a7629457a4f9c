"""Repair the structure of chat transcripts with minimum-cost edits.

A conversation is well formed if it is empty, or if it has an optional system turn followed by
alternating turns that start with the user and end with the assistant. Roles are identified by
their first letter.

Conversations are repaired in *segments* of bounded size, and nearly all fit in one. For a longer
conversation, each segment is summarized in parallel by its best path between each pair of states.
A pass over the summaries determines the states at the segment boundaries, and each segment is then
decoded independently. The edits are identical to those of a single pass over the conversation.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import operator
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from billflow.llm.edit_decoding import EMPTY, END, EditCosts, SegmentPath, EditDecoder
from billflow.llm.frames import salt_sort_order
from billflow.llm.text_arrays import CHUNK_ROWS, make_text_udf
from billflow.operators.joins import lookup_join
from billflow.operators.ordering import add_running_totals
from billflow.workspace import materialize

SEGMENT_BYTES = 2 << 20

# Per-turn overhead added to the role and text size, which also bounds the turns per segment.
TURN_BYTES = 512

FAULTS = ("blank", "duplicate", "truncated")
REPORT_METRICS = ("gaps", *FAULTS, "illegal", "cost")

_TURN_SORT_COLUMNS = ("turn", "role", "text")
_LAST_CHAR_SQL = r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM text), 1)"
_FAULT_SQL = f"""
    CASE
        WHEN {_LAST_CHAR_SQL} = '' THEN 'blank'
        WHEN is_repeat THEN 'duplicate'
        WHEN {_LAST_CHAR_SQL} NOT IN ('.', '!', '?') THEN 'truncated'
    END
"""
_SORTED_TURNS_SQL = f"sort_array(collect_list(struct({', '.join(_TURN_SORT_COLUMNS)}, is_repeat, {_FAULT_SQL} AS fault)))"
_SIGNATURE_SQL = """
    array_join(transform(turns, t -> rpad(t.role, 1) || CASE
        WHEN t.fault IS NULL THEN '-' WHEN t.fault = 'truncated' THEN 't' ELSE 'x'
    END), '')
"""

_EDITS_TYPE = pa.list_(
    pa.struct(
        {
            "edit": pa.string(),
            "role": pa.string(),
            "cost": pa.int64(),
            "place": pa.int32(),
        }
    )
)
_SEGMENT_PATHS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(SegmentPath._fields, pa.int64()))
)

_Fold = Callable[[Iterable[dict]], Iterator[dict]]


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Return the minimum-cost edits for `turns` (`conv_id`, `turn`, `role`, `text`) per segment.

    Each row is one segment, and `steps` lists its edits in order. A step has the one-letter `edit`
    code and its `cost`; the `turn`, `old_role` and `fault` of the input row (null for an
    insertion); and the resulting `role` (null for a deletion) and `text`. A conversation with
    `is_whole` set has one row. Otherwise its rows are ordered by `segment`, and each has the
    `previous` turn and role and the number of preceding output turns in `turns_before`. Pass the
    result to `get_repaired_turns` or `build_repair_report`.

    A row's fault is the first that applies of blank (only ASCII whitespace), duplicate (role and
    text seen earlier in the conversation) and truncated (not ending in `.`, `!` or `?`). Blank and
    duplicate rows are deleted, and a repeated input row counts as a duplicate. Other rows can be
    kept, deleted or assigned the expected role, and empty turns can be inserted. Ties between
    equal-cost repairs are broken by the ASCII order of their edit codes.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated
    as empty, and rows with a null `conv_id` form one conversation. Texts are never split or
    shortened. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    decoder = EditDecoder(costs)
    turn_size = F.expr(
        f"bigint(octet_length(role)) + octet_length(text) + {TURN_BYTES}"
    )
    # Wrap the ID in a struct to make the join key null-safe.
    turns_df = turns.selectExpr(
        "struct(conv_id) AS conversation",
        "bigint(turn) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    sizes_df = turns_df.groupBy("conversation").agg(F.sum(turn_size).alias("weight"))
    long_ids_df = materialize(
        sizes_df.where(F.col("weight") > segment_bytes).select("conversation")
    )
    if long_ids_df.isEmpty():
        return _decode_segments(_segment_short_conversations(turns_df), decoder)
    long_df = _segment_long_conversations(
        lookup_join(turns_df, long_ids_df, "conversation", "semi"),
        turn_size,
        segment_bytes,
    )
    short_df = _segment_short_conversations(
        lookup_join(turns_df, long_ids_df, "conversation", "anti")
    )
    return _decode_segments(
        short_df.unionByName(_add_boundary_states(long_df, decoder)), decoder
    )


def get_repaired_turns(segments: DataFrame) -> DataFrame:
    """Return the repaired turns: `conv_id`, `turn` (consecutive from 0), `role` and `text`."""
    retained_steps_sql = (
        "posexplode(filter(steps, step -> step.edit != 'D')) AS (place, step)"
    )
    return segments.selectExpr(
        "conv_id", "turns_before", retained_steps_sql
    ).selectExpr("conv_id", "turns_before + place AS turn", "step.role", "step.text")


def build_repair_report(segments: DataFrame) -> DataFrame:
    """Summarize the faults found and the edits applied for each `conv_id`.

    `gaps` counts skipped turn numbers, each fault column counts rows with that fault, and `illegal`
    counts invalid role transitions. `audit` concatenates the edit codes and `cost` is their total
    cost. `repaired_sha256` is the digest of the repaired turns as `role:text` lines. The digest
    must be computed sequentially, so each long conversation is streamed through a single task.
    """
    input_steps_sql = "filter(steps, s -> s.edit != 'I')"
    input_turns_sql = (
        f"transform({input_steps_sql}, s -> struct(s.turn AS turn, s.old_role AS role))"
    )
    pairs_sql = "transform(given, (b, n) -> struct(IF(n = 0, previous, given[n - 1]) AS a, b AS b))"
    transition_sql = "rpad(p.a.role, 1) || rpad(p.b.role, 1)"
    lines_sql = r"transform(steps, s -> '\n' || s.role || ':' || s.text)"
    segment_reports_df = (
        segments.selectExpr("*", f"{input_turns_sql} AS given")
        .selectExpr("*", f"{pairs_sql} AS pairs")
        .selectExpr(
            "conv_id",
            "is_whole",
            "segment",
            "aggregate(pairs, 0L, (n, p) -> n + greatest(p.b.turn - p.a.turn - 1, 0)) AS gaps",
            *(
                f"bigint(size(filter(steps, s -> s.fault = '{fault}'))) AS {fault}"
                for fault in FAULTS
            ),
            f"bigint(size(filter(pairs, p -> {transition_sql} NOT IN ('su', 'ua', 'au')))) AS illegal",
            "aggregate(steps.cost, 0L, (a, b) -> a + b) AS cost",
            "array_join(steps.edit, '') AS audit",
            f"substring(binary(array_join({lines_sql}, '')), IF(turns_before = 0, 2, 1)) AS lines",
        )
    )
    short_reports_df = segment_reports_df.where("is_whole").selectExpr(
        "conv_id", *REPORT_METRICS, "audit", "sha2(lines, 256) AS repaired_sha256"
    )
    return short_reports_df.union(
        _fold_sorted_segments(
            segment_reports_df.where("NOT is_whole"),
            "conv_id",
            _merge_segment_reports,
            short_reports_df,
        )
    )


def _segment_short_conversations(turns_df: DataFrame) -> DataFrame:
    """Build one segment per short conversation. The window and aggregation share one shuffle."""
    is_repeat_sql = (
        "row_number() OVER (PARTITION BY conversation, role, text ORDER BY turn) > 1"
    )
    return (
        turns_df.repartition("conversation")
        .withColumn("is_repeat", F.expr(is_repeat_sql))
        .groupBy("conversation")
        .agg(F.expr(f"{_SORTED_TURNS_SQL} AS turns"))
        .selectExpr(
            "*",
            "true AS is_whole",
            "0L AS segment",
            f"{EMPTY}L AS entry",
            f"{END}L AS exit",
            "0L AS turns_before",
            "CAST(NULL AS STRUCT<turn: BIGINT, role: STRING>) AS previous",
        )
    )


def _segment_long_conversations(
    turns_df: DataFrame, turn_size: Column, segment_bytes: int
) -> DataFrame:
    """Range-sort the turns of long conversations and split them into segments by cumulative size."""
    positioned_df = add_running_totals(
        turns_df,
        salt_sort_order("conversation", *_TURN_SORT_COLUMNS),
        {"weight_so_far": turn_size},
    )
    first_occurrences_df = (
        positioned_df.groupBy("conversation", "role", F.sha2("text", 256))
        .agg(F.min("position").alias("position"))
        .selectExpr("position", "false AS is_repeat")
    )
    return materialize(
        positioned_df.join(first_occurrences_df, "position", "left")
        .fillna(True, ["is_repeat"])
        .groupBy(
            "conversation",
            F.expr(f"weight_so_far DIV {segment_bytes:d}").alias("segment"),
        )
        .agg(F.expr(f"{_SORTED_TURNS_SQL} AS turns"))
    )


def _add_boundary_states(segments: DataFrame, decoder: EditDecoder) -> DataFrame:
    """Add each segment's entry and exit states on its conversation's minimum-cost path."""

    def compute_segment_paths(signatures: pa.Array) -> pa.Array:
        paths = [
            list(decoder.crossings(signature)) for signature in signatures.to_pylist()
        ]
        return pa.array(paths, _SEGMENT_PATHS_TYPE)

    def resolve_boundaries(summaries: Iterable[dict]) -> Iterator[dict]:
        candidates = (
            (s, [SegmentPath(**path) for path in s["crossings"]]) for s in summaries
        )
        best_paths = itertools.chain(decoder.route(candidates), [None])
        turns_before, previous = 0, None
        for (summary, path), next_segment in itertools.pairwise(best_paths):
            states = {"entry": path.entry, "exit": path.exit if next_segment else END}
            yield summary | states | {
                "turns_before": turns_before,
                "previous": previous,
            }
            turns_before = turns_before + path.size
            previous = summary["last"]

    segment_paths = make_text_udf(
        compute_segment_paths, from_arrow_type(_SEGMENT_PATHS_TYPE)
    )(F.expr(_SIGNATURE_SQL))
    last_turn_sql = "struct(element_at(turns, -1).turn AS turn, element_at(turns, -1).role AS role) AS last"
    summaries_df = segments.select(
        "conversation",
        "segment",
        F.expr(last_turn_sql),
        segment_paths.alias("crossings"),
    )
    template_df = summaries_df.selectExpr(
        "conversation",
        "segment",
        "0L entry",
        "0L exit",
        "0L turns_before",
        "last AS previous",
    )
    boundaries_df = materialize(
        _fold_sorted_segments(
            summaries_df, "conversation", resolve_boundaries, template_df
        )
    )
    return segments.join(boundaries_df, ["conversation", "segment"]).withColumn(
        "is_whole", F.lit(False)
    )


def _decode_segments(segments: DataFrame, decoder: EditDecoder) -> DataFrame:
    def decode(
        signatures: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        @functools.cache
        def get_indexed_edits(*args: Any) -> list[tuple]:
            turn_indices = itertools.count()
            return [
                (*e, None if e.initial == "I" else next(turn_indices))
                for e in decoder.edits(*args)
            ]

        segment_edits = map(
            get_indexed_edits,
            *(column.to_pylist() for column in (signatures, entry_states, exit_states)),
        )
        return pa.array(segment_edits, _EDITS_TYPE)

    edits = F.arrow_udf(decode, from_arrow_type(_EDITS_TYPE))(
        F.expr(_SIGNATURE_SQL), "entry", "exit"
    )
    step_sql = """
        struct(
            e.edit AS edit,
            e.cost AS cost,
            get(turns, e.place).turn AS turn,
            get(turns, e.place).role AS old_role,
            get(turns, e.place).fault AS fault,
            IF(e.edit = 'K', get(turns, e.place).role, e.role) AS role,
            coalesce(get(turns, e.place).text, '') AS text
        )
    """
    return segments.withColumn("edits", edits).selectExpr(
        "conversation.conv_id",
        "is_whole",
        "segment",
        "previous",
        "turns_before",
        f"transform(edits, e -> {step_sql}) AS steps",
    )


def _merge_segment_reports(parts: Iterable[dict]) -> Iterator[dict]:
    """Merge a conversation's ordered segment reports into a single report row."""
    totals, audit, digest = dict.fromkeys(REPORT_METRICS, 0), [], hashlib.sha256()
    for part in parts:
        totals = {"conv_id": part["conv_id"]} | {
            m: totals[m] + part[m] for m in REPORT_METRICS
        }
        audit.append(part["audit"])
        digest.update(part["lines"])
    yield totals | {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def _fold_sorted_segments(
    segments: DataFrame, key: str, fold: _Fold, template_df: DataFrame
) -> DataFrame:
    """Stream each `key`'s sorted segments through `fold`, using `template_df`'s schema for output."""
    schema = template_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        groups = itertools.groupby(rows, operator.itemgetter(key))
        results = (result for _, group in groups for result in fold(group))
        while chunk := list(itertools.islice(results, CHUNK_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        segments.repartition(key)
        .sortWithinPartitions(key, "segment")
        .mapInArrow(fold_partition, schema)
    )
