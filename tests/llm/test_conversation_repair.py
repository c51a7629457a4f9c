"""Test conversation repair against a search over all edit scripts. All turns are synthetic."""

import hashlib
import heapq
import itertools
import random
import re

import pyarrow as pa
import pytest

from billflow.llm.conversation_repair import (
    TURN_BYTES,
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from billflow.llm.edit_decoding import END, EditCosts, EditDecoder
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, table

COLUMNS = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}
SPEAKERS = ("user", "assistant")
WELL_FORMED = re.compile("(s?(ua)+)?")
VALID_PREFIX = re.compile("s?(ua)*u?")


def find_min_cost_edit_script(rows, costs=EditCosts()):
    """Return the cost, edit codes and turns of the best script for (role, text, fault) rows.

    Uniform-cost search expands every possible edit and returns the first complete script,
    breaking cost ties by the lexicographic order of the edit codes.
    """
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, pos, turns = heapq.heappop(queue)
        role_codes = "".join(role[:1] or "?" for role, _ in turns)
        if not VALID_PREFIX.fullmatch(role_codes) or (pos, role_codes[-1:]) in visited:
            continue
        visited.add((pos, role_codes[-1:]))
        if pos == len(rows) and WELL_FORMED.fullmatch(role_codes):
            return cost, audit, turns
        edits = [("I", costs.insert, 0, [(role, "")]) for role in SPEAKERS]
        for role, text, fault in rows[pos : pos + 1]:
            edits.append(("D", costs.delete, 1, []))
            if fault not in ("blank", "duplicate"):
                penalty = costs.truncated if fault else 0
                edits.append(("K", penalty, 1, [(role, text)]))
                edits += (
                    ("R", costs.rerole + penalty, 1, [(new_role, text)])
                    for new_role in SPEAKERS
                )
        for edit_code, edit_cost, consumed, added in edits:
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + edit_code, pos + consumed, (*turns, *added)),
            )


def reference_repair(rows):
    """Return the report row and repaired turns for a conversation's (turn, role, text) rows."""
    rows = sorted(
        (turn is not None, turn, role or "", text or "") for turn, role, text in rows
    )
    labeled_rows = []
    for _, _, role, text in rows:
        stripped = text.strip(" \t\n\v\f\r")
        checks = {
            "blank": not stripped,
            "duplicate": (role, text) in [previous[:2] for previous in labeled_rows],
            "truncated": stripped[-1:] not in ".!?",
        }
        labeled_rows.append(
            (role, text, next((fault for fault in checks if checks[fault]), None))
        )
    turn_numbers = {turn for has_turn, turn, *_ in rows if has_turn}
    num_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = [
        sum(row[2] == f for row in labeled_rows)
        for f in ("blank", "duplicate", "truncated")
    ]
    transitions = [a[0][:1] + b[0][:1] for a, b in itertools.pairwise(labeled_rows)]
    num_illegal = sum(
        transition not in ("su", "ua", "au") for transition in transitions
    )
    cost, audit, turns = find_min_cost_edit_script(labeled_rows)
    digest = hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
    return (num_gaps, *fault_counts, num_illegal, cost, audit, digest), turns


def rows_from_signature(signature):
    faults = {"x": "blank", "t": "truncated", "-": None}
    return [
        (role, "", faults[code]) for role, code in zip(signature[::2], signature[1::2])
    ]


def outcome(edits):
    edits = list(edits)
    return sum(edit.cost for edit in edits), "".join(edit.initial for edit in edits)


def make_conversations():
    """Generate short random conversations, a null id, and a skewed id with a third of the rows."""
    rng = random.Random(3)
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "admin", "", None]
    texts = [
        *EDGE_CASE_TEXTS,
        "Again.",
        "Again.",
        "Really?! \n",
        "cut off\xa0",
        "Done.\x0b",
    ]

    def make_row(conv_id, turn_limit):
        turn = rng.choice([None, *rng.choices(range(-2, turn_limit), k=9)])
        text = rng.choice(texts) if rng.random() < 0.35 else f"Line {rng.random()}."
        return conv_id, turn, rng.choice(roles), text

    short_rows = [
        make_row(n, 9) for n in [None, *range(1, 70)] for _ in range(rng.randint(1, 9))
    ]
    user_only_rows = [(-1, turn, "user", f"Line {turn}.") for turn in range(41)]
    return [
        *short_rows,
        *short_rows[:9],
        *user_only_rows,
        *(make_row(0, 150) for _ in range(190)),
    ]


def test_all_short_conversations_get_lexicographically_first_min_cost_script():
    decoder = EditDecoder(EditCosts())
    turn_codes = ["s-", "u-", "a-", "?-", "st", "ut", "at", "ux"]
    for length in range(5):
        for signature in map("".join, itertools.product(turn_codes, repeat=length)):
            assert (
                outcome(decoder.edits(signature))
                == find_min_cost_edit_script(rows_from_signature(signature))[:2]
            )


def test_long_conversations_match_reference_for_any_costs_and_segment_size():
    rng = random.Random(4)
    for _ in range(400):
        costs = EditCosts(*(rng.randint(min_cost, 5) for min_cost in (0, 0, 1, 0)))
        decoder, roles = EditDecoder(costs), rng.choice(["u", "a", "ua", "suuaa?"])
        turns = [
            rng.choice(roles) + rng.choice("-----tx") for _ in range(rng.randint(1, 40))
        ]
        expected = find_min_cost_edit_script(
            rows_from_signature("".join(turns)), costs
        )[:2]
        assert outcome(decoder.edits("".join(turns))) == expected

        segment_size = rng.randint(1, 9)
        segments = [
            "".join(turns[n : n + segment_size])
            for n in range(0, len(turns), segment_size)
        ]
        *leading, (last, crossing) = decoder.route(
            (seg, list(decoder.crossings(seg))) for seg in segments
        )
        tasks = [
            *((seg, crossing.entry, crossing.exit) for seg, crossing in leading),
            (last, crossing.entry, END),
        ]
        assert (
            outcome(edit for task in tasks for edit in decoder.edits(*task)) == expected
        )


def test_edits_are_emitted_incrementally_with_low_memory_use():
    rng = random.Random(5)
    decoder = EditDecoder(EditCosts())
    turns = (
        "ua"[(n + (rng.random() < 0.1)) % 2] + rng.choice("-----tx")
        for n in range(20_000)
    )
    trellis = decoder.trellis()
    num_emitted = 0
    max_unresolved = 0
    for transitions in decoder.steps("s-" + "".join(turns)):
        num_emitted += len(trellis.advance(transitions))
        max_unresolved = max(max_unresolved, trellis.unresolved)
    assert max_unresolved < 60 and num_emitted > 19_950


@pytest.mark.parametrize(
    "turns, audit", [(6000, "KR" * 3000), (6001, "KI" + "KR" * 3000)]
)
def test_tie_stays_unresolved_while_last_turn_can_affect_first_edits(turns, audit):
    assert outcome(EditDecoder(EditCosts()).edits("u-" * turns))[1] == audit


def test_rejects_zero_insertion_cost():
    with pytest.raises(ValueError, match="insertion"):
        EditDecoder(EditCosts(insert=0))


@pytest.mark.parametrize(
    "size, segment_turns", [("small", 10**5), ("small", 7), ("large", 1)]
)
def test_report_and_repaired_turns_match_reference(spark, request, size, segment_turns):
    if size == "large":
        request.getfixturevalue("as_if_large")
    rows = make_conversations()
    input_df = table(spark, rows, **COLUMNS).selectExpr(
        "*", "1 conversation", "2 steps", "3 position"
    )
    segments_df = repair_conversations(
        input_df, segment_bytes=segment_turns * TURN_BYTES
    )
    expected = {
        conv_id: reference_repair([row[1:] for row in rows if row[0] == conv_id])
        for conv_id in {row[0] for row in rows}
    }
    assert_same_rows(
        build_repair_report(segments_df),
        [(n, *report) for n, (report, _) in expected.items()],
    )
    expected_turns = [
        (n, pos, *turn)
        for n, (_, repaired) in expected.items()
        for pos, turn in enumerate(repaired)
    ]
    assert_same_rows(get_repaired_turns(segments_df), expected_turns)
    max_turns = segments_df.selectExpr(
        "max(size(filter(steps, s -> s.edit != 'I')))"
    ).first()[0]
    assert max_turns <= segment_turns


def test_short_conversation_texts_are_shuffled_once(spark):
    input_df = spark.createDataFrame([(1, 0, "user", "Hello.")], list(COLUMNS))
    assert (
        physical_plan(build_repair_report(repair_conversations(input_df))).count(
            "Exchange"
        )
        == 1
    )


def test_text_longer_than_segment_is_not_split(spark):
    rows = [(1, 0, "user", "word " * 600_000 + "end."), (1, 1, "assistant", "Yes.")]
    assert_same_rows(
        get_repaired_turns(repair_conversations(table(spark, rows, **COLUMNS))), rows
    )


def test_empty_input_returns_no_rows(spark):
    segments_df = repair_conversations(table(spark, [], **COLUMNS))
    assert (
        build_repair_report(segments_df).count()
        == get_repaired_turns(segments_df).count()
        == 0
    )
