"""An online Viterbi decoder that emits labels as soon as they are final.

Each state has one survivor, its best path so far, and the survivors form a tree of backpointers.
Nodes are reference-counted and pruned when their count reaches zero. Once the root has a single
child, all survivors pass through that child, so it is emitted and freed (Šrámek, Brejová
and Vinař, "On-line Viterbi algorithm for analysis of long biological sequences", 2007). Only the
unresolved suffixes are kept in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any, NamedTuple


class Move(NamedTuple):
    """A state transition, with the `label` to emit if it is on the best path."""

    target: int
    cost: int
    label: Any


class _Branch:
    """A backpointer tree node. `references` counts its `children` and any survivor ending here."""

    __slots__ = ("children", "label", "parent", "references")

    def __init__(self, parent: _Branch | None, label: Any) -> None:
        self.parent = parent
        self.label = label
        self.references = 1
        self.children: list[_Branch] = []
        if parent is not None:
            parent.children.append(self)
            parent.references += 1


class Survivor(NamedTuple):
    state: int
    cost: int
    tip: _Branch


class Trellis:
    """Find the minimum-cost path from `start`, breaking ties lexicographically by label.

    `survivors` is kept sorted by full unresolved suffix. Two extensions are ordered by survivor,
    then by move, so ties are broken by the earliest difference between the paths without having
    to backtrack to it.

    `slack[a][b]` is an upper bound on how much more any continuation from state `a` costs when
    started from `b`. A survivor in `a` whose cost exceeds that of `b` by more than this can
    neither win nor tie, and is pruned so that it does not delay output.
    """

    def __init__(self, start: int, slack: Sequence[Sequence[float]]) -> None:
        self._root = _Branch(None, None)
        self._slack = slack
        self.survivors = [Survivor(start, 0, self._root)]
        self.unresolved = 0

    def advance(self, moves: Sequence[Iterable[Move]]) -> list[Any]:
        """Advance one step, given each state's moves in label order. Return newly final labels."""
        best: dict[int, tuple[int, _Branch, Any]] = {}
        for state, path_cost, tip in self.survivors:
            for target, cost, label in moves[state]:
                if target not in best or path_cost + cost < best[target][0]:
                    best.pop(target, None)
                    best[target] = path_cost + cost, tip, label

        previous_survivors, self.survivors = self.survivors, []
        for state, (cost, tip, label) in best.items():
            slack = self._slack[state]
            if all(
                cost <= candidate[0] + slack[other] for other, candidate in best.items()
            ):
                self.survivors.append(Survivor(state, cost, _Branch(tip, label)))
        self.unresolved += len(self.survivors)
        for survivor in previous_survivors:
            self._release(survivor.tip)
        return self._coalesce()

    def suffix(self, survivor: Survivor) -> list[Any]:
        """Return the labels on a survivor's path that `advance` has not emitted yet."""
        labels, node = [], survivor.tip
        while node is not self._root:
            labels.append(node.label)
            node = node.parent
        return labels[::-1]

    def _release(self, node: _Branch) -> None:
        node.references -= 1
        while not node.references:
            node.parent.children.remove(node)
            node = node.parent
            node.references -= 1
            self.unresolved -= 1

    def _coalesce(self) -> list[Any]:
        resolved_labels = []
        while self._root.references == len(self._root.children) == 1:
            (self._root,) = self._root.children
            self._root.parent = None
            resolved_labels.append(self._root.label)
        self.unresolved -= len(resolved_labels)
        return resolved_labels
