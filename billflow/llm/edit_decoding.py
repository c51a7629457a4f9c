"""Find the minimum-cost edits that make chat turns match `(system? (user assistant)+)?`.

The decoder takes a *signature* of two characters per turn: the first letter of the role (`s`, `u`,
`a` or any other), then a fault code: `x` if the turn must be deleted, `t` if it is truncated, or
`-` otherwise. Each trellis step handles one turn and any insertions before it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import Any, NamedTuple

from billflow.llm.trellis import Move, Survivor, Trellis

STATES = EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# Sentinel exit state: the conversation ends here, in whichever state has the lowest total cost.
END = -1

_TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
_EXPECTED_ROLES = ("user", "user", "assistant", "user")
_INSERTS_TO_END = (0, 2, 1, 0)


class EditCosts(NamedTuple):
    """The cost of each edit, plus the penalty for a `truncated` turn that is not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Edit(NamedTuple):
    """An edit with its code in `initial` (Keep, Rerole, Delete, Insert) and any assigned `role`."""

    initial: str
    role: str | None
    cost: int


class SegmentPath(NamedTuple):
    """The minimum-cost path through a segment between two states, with `size` output turns."""

    entry: int
    exit: int
    cost: int
    size: int


class EditDecoder:
    """Finds minimum-cost edit sequences, breaking ties by the ASCII order of their edit codes."""

    def __init__(self, costs: EditCosts) -> None:
        if min(costs) < 0 or not costs.insert:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )
        self.costs = costs
        self._endings = [
            self._inserts(state, _INSERTS_TO_END[state]) for state in STATES
        ]
        self._moves = {
            role_code
            + fault_code: [
                self._moves_from(state, role_code, fault_code) for state in STATES
            ]
            for role_code in "sua?"
            for fault_code in "xt-"
        }
        # Any continuation valid from EMPTY or AFTER_SYSTEM is also valid from AFTER_ASSISTANT,
        # except for a system turn.
        self._slack = [[math.inf] * len(STATES) for _ in STATES]
        self._slack[EMPTY][AFTER_ASSISTANT] = costs.delete
        self._slack[AFTER_SYSTEM][AFTER_ASSISTANT] = 0

    def trellis(self, entry_state: int = EMPTY) -> Trellis:
        return Trellis(entry_state, self._slack)

    def steps(self, signature: str) -> Iterator[list[list[Move]]]:
        """Yield the moves from every state for each turn. Move labels are tuples of edits."""
        for role_code, fault_code in zip(signature[::2], signature[1::2]):
            yield self._moves.get(role_code + fault_code) or self._moves[
                "?" + fault_code
            ]

    def edits(
        self, signature: str, entry_state: int = EMPTY, exit_state: int = END
    ) -> Iterator[Edit]:
        """Yield the minimum-cost edits for the turns, from `entry_state` to `exit_state`."""
        trellis = self.trellis(entry_state)
        for moves in self.steps(signature):
            for label in trellis.advance(moves):
                yield from label
        best = self._best(trellis.survivors, exit_state)
        for label in trellis.suffix(best):
            yield from label
        if exit_state == END:
            yield from self._endings[best.state].label

    def crossings(self, signature: str) -> Iterator[SegmentPath]:
        """Yield a segment's best paths between states, ordered by edit codes per entry state."""
        for entry_state in STATES:
            trellis = self.trellis(entry_state)
            prefix_size = sum(
                _count_output_turns(trellis.advance(moves))
                for moves in self.steps(signature)
            )
            for survivor in trellis.survivors:
                size = prefix_size + _count_output_turns(trellis.suffix(survivor))
                yield SegmentPath(entry_state, survivor.state, survivor.cost, size)

    def route(
        self, segments: Iterable[tuple[Any, Sequence[SegmentPath]]]
    ) -> Iterator[tuple[Any, SegmentPath]]:
        """Yield each segment with the path it takes in the conversation's minimum-cost repair."""
        trellis = self.trellis()
        for segment, paths in segments:
            moves: list[list[Move]] = [[] for _ in STATES]
            for path in paths:
                moves[path.entry].append(Move(path.exit, path.cost, (segment, path)))
            yield from trellis.advance(moves)
        yield from trellis.suffix(self._best(trellis.survivors, END))

    def _best(self, survivors: list[Survivor], exit_state: int) -> Survivor:
        if exit_state == END:
            return min(
                survivors, key=lambda path: path.cost + self._endings[path.state].cost
            )
        return next(path for path in survivors if path.state == exit_state)

    def _inserts(self, state: int, count: int) -> Move:
        edits = []
        for _ in range(count):
            edits.append(Edit("I", _EXPECTED_ROLES[state], self.costs.insert))
            state = _TRANSITIONS[state][_EXPECTED_ROLES[state][0]]
        return Move(state, count * self.costs.insert, tuple(edits))

    def _moves_from(
        self, source_state: int, role_code: str, fault_code: str
    ) -> list[Move]:
        """Return the moves for one turn from `source_state`, with up to two insertions before it.

        A third insertion would only return to the state reached by the first.
        """
        penalty = self.costs.truncated if fault_code == "t" else 0
        moves = []
        for state, insert_cost, insertions in (
            self._inserts(source_state, count) for count in range(3)
        ):
            expected_role = _EXPECTED_ROLES[state]
            choices = [(state, Edit("D", None, self.costs.delete))]
            if fault_code != "x" and role_code in _TRANSITIONS[state]:
                choices.append(
                    (_TRANSITIONS[state][role_code], Edit("K", None, penalty))
                )
            if fault_code != "x":
                choices.append(
                    (
                        _TRANSITIONS[state][expected_role[0]],
                        Edit("R", expected_role, self.costs.rerole + penalty),
                    )
                )
            moves += (
                Move(next_state, insert_cost + edit.cost, (*insertions, edit))
                for next_state, edit in choices
            )
        return sorted(moves, key=lambda move: [edit.initial for edit in move.label])


def _count_output_turns(labels: Iterable[Sequence[Edit]]) -> int:
    return sum(edit.initial != "D" for label in labels for edit in label)
