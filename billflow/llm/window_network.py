"""A small neural network that predicts a symbol from its left and right context.

The group embeddings of the context symbols feed one hidden layer. The output is factored as in
Goodman, "Classes for fast maximum entropy training" (2001): one softmax predicts a class of groups,
and a per-class softmax predicts the member group. The first groups hold one symbol each. For the
rest, a third softmax predicts a leaf from a low-dimensional projection of the hidden layer, as in
Grave et al., "Efficient softmax approximation for GPUs" (2017). Exact probabilities over tens of
thousands of symbols therefore cost only two or three small softmaxes per prediction.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

PAD_SYMBOL = 0

# Batches of these sizes fit in the CPU cache.
_SCORE_BATCH_SIZE = 4096
_UPDATE_BATCH_SIZE = 16_384


class Layers(NamedTuple):
    """Per-layer views into a flat parameter vector."""

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    members: np.ndarray
    member_bias: np.ndarray
    projection: np.ndarray
    leaves: np.ndarray
    leaf_bias: np.ndarray


class _ForwardCache(NamedTuple):
    """Forward-pass values cached for backpropagation. Outputs have one column per prediction."""

    context: np.ndarray
    inputs: np.ndarray
    state: np.ndarray
    class_chances: np.ndarray
    member_chances: np.ndarray
    spans: list[tuple[int, slice]]


class _LeafForwardCache(NamedTuple):
    """Cached values of the leaf softmax, which applies only to predictions from index `first`."""

    first: int
    tables: np.ndarray
    own_leaf: np.ndarray
    vectors: np.ndarray
    projected: np.ndarray
    chances: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """Network architecture. The context is `reach` symbols per side, padded with `PAD_SYMBOL`.

    There are `classes` squared groups. The first `singles` hold one symbol each, and the rest
    hold `leaves` symbols each.
    """

    reach: int = 2
    classes: int = 44
    embedding: int = 12
    hidden: int = 32
    singles: int = 1024
    leaves: int = 52
    projection: int = 4

    def __post_init__(self) -> None:
        if self.singles > self.groups or self.symbols > 1 << 16:
            raise ValueError(
                "a network needs a group for each single, and at most 65,536 symbols"
            )

    @property
    def groups(self) -> int:
        return self.classes**2

    @property
    def symbols(self) -> int:
        return self.singles + (self.groups - self.singles) * self.leaves

    @cached_property
    def group_of(self) -> np.ndarray:
        """Lookup table from symbol to group index."""
        sizes = np.where(np.arange(self.groups) < self.singles, 1, self.leaves)
        return np.repeat(np.arange(self.groups, dtype=np.uint16), sizes)

    @property
    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.groups, self.embedding),
            (self.hidden, 2 * self.reach * self.embedding),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
            (self.classes, self.classes, self.hidden),
            (self.classes, self.classes, 1),
            (self.projection, self.hidden),
            (self.groups - self.singles, self.projection, self.leaves),
            (self.groups - self.singles, self.leaves),
        ]

    def layers(self, parameters: np.ndarray) -> Layers:
        parts = np.split(
            parameters, np.cumsum([math.prod(shape) for shape in self._shapes])
        )
        return Layers(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes))
        )

    def initial(self, counts: np.ndarray) -> np.ndarray:
        """Return initial parameters that predict the unigram distribution, ignoring context."""
        parameters = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        layers = self.layers(parameters)
        rng = np.random.default_rng(0)
        layers.embeddings[:] = rng.normal(0, 0.3, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, layers.hidden.shape[1] ** -0.5, layers.hidden.shape
        )
        layers.projection[:] = rng.normal(0, self.hidden**-0.5, layers.projection.shape)
        counts = counts + 0.01
        group_counts = np.bincount(self.group_of, counts).reshape(
            self.classes, self.classes, 1
        )
        layers.class_bias[:] = np.log(group_counts.sum(axis=1) / group_counts.sum())
        layers.member_bias[:] = np.log(
            group_counts / group_counts.sum(axis=1, keepdims=True)
        )
        leaf_counts = counts[self.singles :].reshape(layers.leaf_bias.shape)
        layers.leaf_bias[:] = np.log(
            leaf_counts / leaf_counts.sum(axis=1, keepdims=True)
        )
        return parameters

    def log_likelihoods(
        self, parameters: np.ndarray, texts: Sequence[bytes]
    ) -> np.ndarray:
        """Sum the log-probability of each 16-bit symbol given its context, per text."""
        layers, (stream, positions) = self.layers(parameters), self._stream(texts)
        log_probs = np.zeros(len(stream))
        for start in range(0, len(positions), _SCORE_BATCH_SIZE):
            batch = _sort_by_symbol(
                stream, positions[start : start + _SCORE_BATCH_SIZE]
            )
            cache = self._forward(layers, stream, batch)
            leaf_cache = self._to_leaves(layers, cache.state, stream[batch])
            target_class, target_member = np.divmod(
                self.group_of.take(stream[batch]), self.classes
            )
            cols = np.arange(len(batch))
            probs = (
                cache.class_chances[target_class, cols]
                * cache.member_chances[target_member, cols]
            )
            probs[leaf_cache.first :] *= leaf_cache.chances[
                leaf_cache.own_leaf, np.arange(len(leaf_cache.own_leaf))
            ]
            log_probs[batch] = np.log(np.maximum(probs, np.finfo(np.float32).tiny))
        text_ids = np.repeat(np.arange(len(texts)), [len(text) // 2 for text in texts])
        return np.bincount(text_ids, log_probs[positions], len(texts)).astype(
            np.float64
        )

    def train(
        self,
        parameters: np.ndarray,
        texts: Sequence[bytes],
        learning_rate: float,
        steps: int,
    ) -> np.ndarray:
        """Run one epoch of Adam in `steps` shuffled mini-batches and return the new parameters."""
        parameters, (stream, positions) = parameters.copy(), self._stream(texts)
        avg_grad = np.zeros_like(parameters)
        avg_sq_grad = np.zeros_like(parameters)
        shuffled = np.random.default_rng(0).permutation(positions)
        for step, batch in enumerate(
            filter(len, np.array_split(shuffled, steps)), start=1
        ):
            gradient = self.gradient(parameters, stream, batch)
            step_size = learning_rate * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for start in range(0, len(parameters), _UPDATE_BATCH_SIZE):
                chunk = slice(start, start + _UPDATE_BATCH_SIZE)
                avg_grad[chunk] += 0.1 * (gradient[chunk] - avg_grad[chunk])
                avg_sq_grad[chunk] += 0.01 * (
                    np.square(gradient[chunk]) + 1e-12 - avg_sq_grad[chunk]
                )
                parameters[chunk] -= (
                    step_size * avg_grad[chunk] / (np.sqrt(avg_sq_grad[chunk]) + 1e-4)
                )
        return parameters

    def gradient(
        self, parameters: np.ndarray, stream: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of the symbols at `positions`."""
        gradient = np.zeros_like(parameters)
        layers = self.layers(parameters)
        grads = self.layers(gradient)
        positions = _sort_by_symbol(stream, positions)
        context, inputs, state, class_error, member_error, spans = self._forward(
            layers, stream, positions
        )
        target_class, target_member = np.divmod(
            self.group_of.take(stream[positions]), self.classes
        )
        class_error[target_class, np.arange(len(positions))] -= 1
        member_error[target_member, np.arange(len(positions))] -= 1

        grads.classes[:] = class_error @ state.T
        grads.class_bias[:, 0] = class_error.sum(axis=1)
        state_error = layers.classes.T @ class_error
        for class_id, span in spans:
            grads.members[class_id] = member_error[:, span] @ state[:, span].T
            grads.member_bias[class_id, :, 0] = member_error[:, span].sum(axis=1)
            state_error[:, span] += layers.members[class_id].T @ member_error[:, span]
        self._add_leaf_slopes(layers, grads, state, state_error, stream[positions])
        state_error *= state > 0
        grads.hidden[:] = state_error @ inputs
        grads.hidden_bias[:, 0] = state_error.sum(axis=1)
        input_error = (layers.hidden.T @ state_error).reshape(
            -1, self.embedding, len(positions)
        )
        for context_groups, errors in zip(
            context.T.astype(np.intp, order="C"), input_error
        ):
            for column, error in zip(grads.embeddings.T, errors):
                column += np.bincount(context_groups, error, self.groups)
        gradient /= len(positions)
        return gradient

    def _add_leaf_slopes(
        self,
        layers: Layers,
        grads: Layers,
        state: np.ndarray,
        state_error: np.ndarray,
        symbols: np.ndarray,
    ) -> None:
        """Backpropagate through the leaf softmax, updating `grads` and `state_error` in place."""
        start, table_ids, target_leaf, weights, projected, error = self._to_leaves(
            layers, state, symbols
        )
        error[target_leaf, np.arange(len(target_leaf))] -= 1
        error = np.ascontiguousarray(error.T)
        # Fancy-indexed += does not accumulate duplicate indices, so add in batches of unique ids.
        ranks = np.arange(len(table_ids)) - table_ids.searchsorted(table_ids)
        for batch in np.split(np.argsort(ranks), np.cumsum(np.bincount(ranks))[:-1]):
            grads.leaves[table_ids[batch]] += (
                projected[batch, :, None] * error[batch, None, :]
            )
            grads.leaf_bias[table_ids[batch]] += error[batch]
        projected_error = np.einsum("npl,nl->pn", weights, error)
        grads.projection[:] = projected_error @ state[:, start:].T
        state_error[:, start:] += layers.projection.T @ projected_error

    def _stream(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Pad and concatenate the texts, returning the stream and its non-padding positions."""
        stream = np.frombuffer(bytes(2 * self.reach).join([b"", *texts, b""]), "<u2")
        return stream, np.flatnonzero(stream != PAD_SYMBOL)

    def _forward(
        self, layers: Layers, stream: np.ndarray, positions: np.ndarray
    ) -> _ForwardCache:
        """Predict the groups at `positions` (sorted by symbol) from their context alone."""
        offsets = np.delete(np.arange(-self.reach, self.reach + 1), self.reach)
        context = self.group_of.take(stream.take(positions[:, None] + offsets))
        inputs = layers.embeddings.take(context, axis=0).reshape(len(positions), -1)
        state = np.maximum(layers.hidden @ inputs.T + layers.hidden_bias, 0)

        target_class = self.group_of.take(stream[positions]) // self.classes
        bounds = np.searchsorted(target_class, np.arange(self.classes + 1))
        spans = [
            (n, slice(a, b))
            for n, (a, b) in enumerate(itertools.pairwise(bounds))
            if a < b
        ]
        member_logits = np.empty((self.classes, len(positions)), state.dtype)
        for n, span in spans:
            np.add(
                layers.members[n] @ state[:, span],
                layers.member_bias[n],
                out=member_logits[:, span],
            )
        class_logits = layers.classes @ state + layers.class_bias
        return _ForwardCache(
            context,
            inputs,
            state,
            _softmax(class_logits),
            _softmax(member_logits),
            spans,
        )

    def _to_leaves(
        self, layers: Layers, state: np.ndarray, symbols: np.ndarray
    ) -> _LeafForwardCache:
        """Compute the leaf softmax for the sorted `symbols` that belong to multi-symbol groups."""
        start = int(symbols.searchsorted(self.singles))
        table_ids, target_leaf = np.divmod(
            symbols[start:].astype(np.intp) - self.singles, self.leaves
        )
        weights = layers.leaves.take(table_ids, axis=0)
        projected = state[:, start:].T @ layers.projection.T
        logits = np.einsum("npl,np->nl", weights, projected) + layers.leaf_bias.take(
            table_ids, axis=0
        )
        return _LeafForwardCache(
            start, table_ids, target_leaf, weights, projected, _softmax(logits.T.copy())
        )


def _sort_by_symbol(stream: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return positions[np.argsort(stream[positions], kind="stable")]


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=0)
    return logits
