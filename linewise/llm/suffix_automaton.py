"""Generalised suffix automaton: a compact index of all substrings of a set of sequences."""

from collections.abc import Iterable, Sequence

import numpy as np

from linewise.llm.arrays import split_spans, find_sorted

ROOT = 0

_MIN_LANE_LENGTH = 512


class _AutomatonBuilder:
    """Builds the automaton incrementally. A state groups substrings with the same end positions."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.depths = [0]

    def _add_state(self, depth: int, link: int, transitions: dict[int, int]) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.depths.append(depth)
        return len(self.depths) - 1

    def _successor(self, state: int, symbol: int) -> int:
        """Follow a transition, first cloning its target if it also represents longer substrings."""
        target = self.moves[state][symbol]
        depth = self.depths[state] + 1
        if self.depths[target] == depth:
            return target
        clone = self._add_state(depth, self.links[target], self.moves[target].copy())
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone

    def extend(self, state: int, symbol: int) -> int:
        """Append ``symbol`` to the prefix ending in ``state`` and return the resulting state."""
        if symbol in self.moves[state]:
            return self._successor(state, symbol)
        new_state = self._add_state(self.depths[state] + 1, ROOT, {})
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._successor(state, symbol)
        return new_state


class SuffixAutomaton:
    """Suffix automaton over sequences of non-negative 32-bit symbols, stored in flat arrays.

    Attributes:
        links: Each state's suffix link. The root links to itself.
        depths: The length of each state's longest substring.
        prefix_states: The state after every symbol of every sequence, in input order.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]) -> None:
        builder, prefix_states = _AutomatonBuilder(), []
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = builder.extend(state, symbol)
                prefix_states.append(state)
        transitions = builder.moves
        keys = (
            state << 32 | symbol
            for state, out in enumerate(transitions)
            for symbol in out
        )
        edges = np.fromiter(keys, int)
        targets = np.fromiter(
            (target for out in transitions for target in out.values()), int
        )
        order = np.argsort(edges)
        self._edges = edges[order]
        self._targets = targets[order]
        self.links = np.maximum(builder.links, ROOT)
        self.depths = np.array(builder.depths)
        self.prefix_states = np.array(prefix_states, int)

    def suffix_states(self, length: int) -> np.ndarray:
        """Map each state to the state that represents its suffix of ``length`` symbols."""
        states = np.where(
            self.depths[self.links] >= length, self.links, np.arange(len(self.links))
        )
        while not np.array_equal(ancestors := states[states], states):
            states = ancestors
        return states

    def longest_matches(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Match spans of symbols in parallel. Each of their symbols must occur in the automaton.

        Returns:
            For each position, the state and length of the longest matching substring ending there.
            Both are zero outside the spans.
        """
        # No match exceeds the longest sequence, so a long span can be split into overlapping lanes.
        overlap = int(self.depths.max())
        lane_starts, lane_sizes, lane_counts = split_spans(
            starts, sizes, max(overlap, _MIN_LANE_LENGTH)
        )
        pos = np.maximum(lane_starts - overlap, np.repeat(starts, lane_counts))
        ends = lane_starts + lane_sizes
        state, length = np.zeros((2, len(pos)), int)
        states, lengths = np.zeros((2, len(symbols)), int)
        while len(pos):
            edge_indices = find_sorted(self._edges, state << 32 | symbols[pos])
            matched = edge_indices >= 0
            state = np.where(matched, self._targets[edge_indices], self.links[state])
            length = np.where(matched, length + 1, self.depths[state])
            emit_mask = matched & (pos >= lane_starts)
            states[pos[emit_mask]], lengths[pos[emit_mask]] = (
                state[emit_mask],
                length[emit_mask],
            )
            pos += matched
            active_lanes = np.stack([pos, lane_starts, ends, state, length])[
                :, pos < ends
            ]
            pos, lane_starts, ends, state, length = active_lanes
        return states, lengths
