"""A DFA that accepts exactly the token sequences produced by a list of BPE merges.

Transitions are labelled with tokens. With no merges, the DFA has a single state with a self-loop
for every symbol. Merges are then applied in order, each as a small gadget (Berglund, Martens and
van der Merwe, "Constructing a BPE tokenization DFA", 2024). The gadget for `left + right`

- adds a transition on the merged token wherever `left` has one, to the target of `right`, and
- redirects transitions on `left` to a new copy of their target, with no transition on `right`.

All transitions on a token share one target state. If states are numbered so that each is followed
by its copies, the states from which a gadget removes a transition form a contiguous range. The
transition table therefore needs two entries per merge instead of one per state and token.
"""

from __future__ import annotations

import bisect
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

START_STATE = 0
_HAS_ARC = -1

# One NumPy step costs about as much as this many steps in pure Python.
_MIN_VECTORIZED_BATCH = 32


class Merge(NamedTuple):
    """The IDs of two adjacent tokens and of the token that replaces them."""

    left: int
    right: int
    merged: int


class TokenAutomaton(NamedTuple):
    """A run-length encoded transition table, indexed by `token * states + state`.

    `cells` holds the start index of each run. The matching entry in `detours` is `_HAS_ARC` if the
    transition exists, or else the fallback: the merged token whose gadget removed it. `targets`
    and `lengths` give each token's target state and the number of symbols it consumes.
    """

    states: int
    cells: np.ndarray
    detours: np.ndarray
    targets: np.ndarray
    lengths: np.ndarray

    def encode(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word `symbols[bounds[i]:bounds[i + 1]]`, returning tokens and bounds.

        Every prefix of a word has exactly one accepted path. Each symbol first tries its own
        transition from the state of the preceding prefix. If a gadget has removed that transition,
        it falls back to the merged token, tried from the state of the shorter prefix before that
        token, and so on.
        """
        last_tokens = symbols.astype(np.int64)
        prefix_states = np.zeros(len(symbols), np.int64)
        is_token_end = np.zeros(len(symbols), bool)
        sizes = np.diff(bounds)
        size_cutoff = (
            np.sort(sizes)[-_MIN_VECTORIZED_BATCH]
            if len(sizes) >= _MIN_VECTORIZED_BATCH
            else 0
        )
        is_batched = (sizes > 0) & (sizes <= size_cutoff)
        self._walk_abreast(
            last_tokens,
            prefix_states,
            is_token_end,
            bounds[:-1][is_batched],
            bounds[1:][is_batched],
        )
        for word in np.flatnonzero(sizes > size_cutoff):
            span = slice(bounds[word], bounds[word + 1])
            self._walk_alone(
                *(
                    memoryview(column[span])
                    for column in (last_tokens, prefix_states, is_token_end)
                )
            )
        token_ends = np.flatnonzero(is_token_end)
        return last_tokens[token_ends], token_ends.searchsorted(bounds)

    def _walk_abreast(
        self,
        last_tokens: np.ndarray,
        prefix_states: np.ndarray,
        is_token_end: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Run a vectorized forward pass over many words, then backtrack to mark token ends."""
        active_words, depth = np.arange(len(starts)), 0
        while len(active_words):
            positions = starts[active_words] + depth
            while len(positions):
                tokens = last_tokens[positions]
                lengths = self.lengths[tokens]
                sources = np.where(
                    lengths > depth, START_STATE, prefix_states[positions - lengths]
                )
                run_ids = (
                    self.cells.searchsorted(tokens * self.states + sources, "right") - 1
                )
                fallbacks = self.detours[run_ids]
                prefix_states[positions] = self.targets[tokens]
                needs_fallback = fallbacks != _HAS_ARC
                positions = positions[needs_fallback]
                last_tokens[positions] = fallbacks[needs_fallback]
            depth += 1
            active_words = active_words[
                starts[active_words] + depth < ends[active_words]
            ]

        while len(ends):
            is_token_end[ends - 1] = True
            ends = ends - self.lengths[last_tokens[ends - 1]]
            starts, ends = starts[ends > starts], ends[ends > starts]

    def _walk_alone(
        self,
        last_tokens: memoryview,
        prefix_states: memoryview,
        is_token_end: memoryview,
    ) -> None:
        """Run the scalar version of `_walk_abreast` on a word too long to batch with others."""
        cells, fallbacks, targets, lengths = map(memoryview, self[1:])
        for pos, candidate in enumerate(last_tokens):
            while candidate != _HAS_ARC:
                token = candidate
                source = (
                    START_STATE
                    if lengths[token] > pos
                    else prefix_states[pos - lengths[token]]
                )
                candidate = fallbacks[
                    bisect.bisect_right(cells, token * self.states + source) - 1
                ]
            last_tokens[pos], prefix_states[pos] = token, targets[token]

        end = len(last_tokens)
        while end:
            is_token_end[end - 1] = True
            end -= lengths[last_tokens[end - 1]]


def compile_merges(merges: Sequence[Merge], vocab_size: int) -> TokenAutomaton:
    """Compile `merges`, given in priority order, into a DFA over token IDs below `vocab_size`.

    Each merged token must be produced by exactly one merge, before its first use, as is the case
    after any BPE training.
    """
    targets = [START_STATE] * vocab_size
    lengths = [1] * vocab_size
    seen = set()
    copied_from = [START_STATE]
    for new_state, (left, right, merged) in enumerate(merges, start=1):
        seen.update((left, right))
        if merged in seen:
            raise ValueError(
                f"merge {new_state} makes a token that was made or used before"
            )
        seen.add(merged)
        targets[merged], lengths[merged] = (
            targets[right],
            lengths[left] + lengths[right],
        )
        copied_from.append(targets[left])
        targets[left] = new_state

    num_states = len(copied_from)
    state_ranges = _renumber_state_copies(copied_from)
    removals = sorted(
        (
            right * num_states + state_range.start,
            right * num_states + state_range.stop,
            merged,
        )
        for (_, right, merged), state_range in zip(merges, state_ranges[1:])
    )
    cells, fallbacks = [0], [_HAS_ARC]
    for start, stop, merged in removals:
        # Skip ranges nested in an earlier gadget's range: the transition is already removed.
        if start >= cells[-1]:
            cells += start, stop
            fallbacks += merged, _HAS_ARC
    columns = (
        cells,
        fallbacks,
        [state_ranges[state].start for state in targets],
        lengths,
    )
    return TokenAutomaton(
        num_states, *(np.array(column, np.int64) for column in columns)
    )


def _renumber_state_copies(copied_from: Sequence[int]) -> list[range]:
    """Return a preorder ID range per state: its new ID, then those of its transitive copies."""
    subtree_sizes = [1] * len(copied_from)
    for state in range(len(subtree_sizes) - 1, START_STATE, -1):
        subtree_sizes[copied_from[state]] += subtree_sizes[state]
    state_ranges = [range(subtree_sizes[START_STATE])]
    next_free = [START_STATE + 1]
    for parent, size in zip(copied_from[1:], subtree_sizes[1:]):
        start = next_free[parent]
        next_free[parent] += size
        state_ranges.append(range(start, start + size))
        next_free.append(start + 1)
    return state_ranges
