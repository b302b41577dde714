"""An Aho-Corasick automaton over word ids, stored in flat arrays."""

from __future__ import annotations

import numpy as np

# Memory used per state, across all arrays.
BYTES_PER_STATE = 16
_ROOT, _LANE_WORDS = 0, 128


class WordAutomaton:
    """Finds all occurrences of many word patterns in one pass. Word id 0 occurs in no pattern.

    States are numbered by depth, then by parent and word. The edges, each encoded as one integer,
    are therefore sorted, and edge ``i`` leads to state ``i + 1``.
    """

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Build the automaton for the slices of ``words`` given by ``starts`` and ``lengths``."""
        self._base = int(words.max(initial=0)) + 1
        self._longest = int(lengths.max(initial=0))
        # The terminal state of each pattern.
        self.ends = np.zeros(len(starts), np.int32)
        levels = [np.zeros(0, np.int64)]
        level_starts = [1]
        for depth in range(self._longest):
            patterns = np.flatnonzero(lengths > depth)
            edge_keys = self._edge(self.ends[patterns], words[starts[patterns] + depth])
            edges, edge_indices = np.unique(edge_keys, return_inverse=True)
            self.ends[patterns] = level_starts[-1] + edge_indices
            levels.append(edges)
            level_starts.append(level_starts[-1] + len(edges))
        self._edges = np.concatenate(levels)
        self._level_starts = np.array(level_starts)
        self._from_root = np.zeros(self._base, np.int32)
        for first_words in levels[1:2]:
            self._from_root[first_words] = np.arange(len(first_words)) + 1

        # Failure links (longest proper suffix) and output links (longest suffix that is a pattern).
        self._failure, self._output = np.zeros((2, level_starts[-1]), np.int32)
        self._output[self.ends] = self.ends
        for start, edges in zip(level_starts[1:], levels[2:]):
            states, (parents, last_words) = slice(start, start + len(edges)), np.divmod(
                edges, self._base
            )
            self._failure[states] = self._step(self._failure[parents], last_words)
            direct = self._output[states]
            inherited = self._output[self._failure[states]]
            self._output[states] = np.where(direct, direct, inherited)

    def matches(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the last word's position, the length and the terminal state of every match."""
        outputs = self._output[self._states(words)]
        positions = np.flatnonzero(outputs)
        layers = [(positions, outputs[positions])]
        while len(layers[-1][0]):
            positions = layers[-1][0]
            suffixes = self._output[self._failure[layers[-1][1]]]
            layers.append((positions[suffixes > 0], suffixes[suffixes > 0]))
        positions, end_states = map(np.concatenate, zip(*layers))
        return (
            positions,
            np.searchsorted(self._level_starts, end_states, side="right"),
            end_states,
        )

    def _states(self, words: np.ndarray) -> np.ndarray:
        """Return the automaton state after each word.

        A state depends on at most as many words as the longest pattern has. The text is therefore
        split into lanes processed in lockstep, each overlapping the preceding text by that length.
        """
        padded = np.pad(words, (self._longest, -len(words) % _LANE_WORDS))
        lane_starts = np.arange(0, len(words), _LANE_WORDS)
        states = np.zeros((self._longest + _LANE_WORDS + 1, len(lane_starts)), np.int32)
        for step in range(len(states) - 1):
            states[step + 1] = self._step(states[step], padded[lane_starts + step])
        return states[-_LANE_WORDS:].T.ravel()[: len(words)]

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by one word, following failure links until an edge matches."""
        next_states = self._from_root[words]
        pending = np.flatnonzero((states != _ROOT) & (words != 0))
        states = states[pending]
        while len(pending):
            edge_keys = self._edge(states, words[pending])
            edge_indices = np.searchsorted(self._edges, edge_keys)
            has_edge = self._edges.take(edge_indices, mode="clip") == edge_keys
            next_states[pending[has_edge]] = edge_indices[has_edge] + 1
            states = self._failure[states]
            unresolved = ~has_edge & (states != _ROOT)
            pending = pending[unresolved]
            states = states[unresolved]
        return next_states

    def _edge(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self._base + words
