"""A generalised suffix automaton over token IDs, stored as flat arrays for broadcasting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np

# Input is split into lanes of this many tokens, which are advanced together as one vector.
LANE_TOKENS = 64


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts every substring of the input sequences. State 0 is the initial state."""

    # Sorted transition keys: source state in the upper 32 bits, token in the lower 32 bits.
    edges: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, sequences: Iterable[Sequence[int]]) -> SuffixAutomaton:
        builder = _AutomatonBuilder()
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = builder.extend(state, token)
        transitions = builder.moves
        keys = (
            state << 32 | token
            for state, outgoing in enumerate(transitions)
            for token in outgoing
        )
        edges = np.fromiter(keys, np.int64)
        targets = np.fromiter(
            (target for outgoing in transitions for target in outgoing.values()),
            np.int32,
        )
        order = np.argsort(edges)
        links = np.maximum(np.array(builder.links, np.int32), 0)
        return cls(
            edges[order], targets[order], links, np.array(builder.lengths, np.int32)
        )

    def stream(self, tokens: np.ndarray, enough: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest match ending at each token.

        Negative tokens never match. Each lane overlaps the preceding `enough` - 1 tokens, so
        lengths below `enough` are exact and longer matches are reported as at least `enough`.
        """
        overlap = enough - 1
        num_lanes = -(-len(tokens) // LANE_TOKENS)
        padded = np.full(overlap + num_lanes * LANE_TOKENS, -1)
        padded[overlap : overlap + len(tokens)] = tokens
        state, length = np.zeros((2, num_lanes), np.int64)
        states, lengths = np.zeros((2, num_lanes, LANE_TOKENS), np.int64)
        for step in range(overlap + LANE_TOKENS):
            self._advance(state, length, padded[step::LANE_TOKENS][:num_lanes])
            if step >= overlap:
                states[:, step - overlap], lengths[:, step - overlap] = state, length
        return states.ravel()[: len(tokens)], lengths.ravel()[: len(tokens)]

    def _advance(
        self, state: np.ndarray, length: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Consume one token per lane in place, following suffix links on a mismatch."""
        state[tokens < 0] = length[tokens < 0] = 0
        pending = np.flatnonzero(tokens >= 0)
        while len(pending) and len(self.edges):
            edge_keys = state[pending] << 32 | tokens[pending]
            edge_indices = np.searchsorted(self.edges, edge_keys)
            has_edge = self.edges.take(edge_indices, mode="clip") == edge_keys
            matched = pending[has_edge]
            pending = pending[~has_edge & (state[pending] > 0)]
            state[matched] = self.targets[edge_indices[has_edge]]
            length[matched] += 1
            state[pending] = self.links[state[pending]]
            length[pending] = self.lengths[state[pending]]

    def shortened(self, states: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the state for the suffix of `lengths` tokens of each match in `states`."""
        states = states.copy()
        while (too_long := self.lengths[self.links[states]] >= lengths).any():
            states[too_long] = self.links[states[too_long]]
        return states


class _AutomatonBuilder:
    """Builds the automaton online, restarting from state 0 for each sequence."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]

    def extend(self, last: int, token: int) -> int:
        if token in self.moves[last]:
            return self._next_exactly(last, token)
        new_state = self._add({}, 0, self.lengths[last] + 1)
        state = last
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._next_exactly(state, token)
        return new_state

    def _next_exactly(self, state: int, token: int) -> int:
        """Return the state whose longest string is that of `state` plus `token`, cloning if needed."""
        target = self.moves[state][token]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._add(dict(self.moves[target]), self.links[target], length)
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.links[state]
        return clone

    def _add(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.moves) - 1
