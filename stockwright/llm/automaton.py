"""An array-backed Aho-Corasick automaton over all windows (n-grams) of word id sequences.

Overlapping windows would make a plain trie many times larger than the sequences, so the trie is
stored implicitly in the sequences. A state is a ``(position, depth)`` pair that represents the
``depth`` words starting at ``position``, their first occurrence. Only edges that branch off the
sequence are stored, at most one per position. The trie also has a path for every suffix of a
sequence, so a state's failure link just drops its first word and needs no storage either.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from stockwright.llm.words import concat_ranges, sorted_unique

MAX_WINDOW_WORDS = 63

# Sentinel id for out-of-vocabulary words. It also separates texts and terminates each sequence.
NO_WORD = -1

# Long inputs are split into lanes of this many words, which are processed in lockstep.
_LANE_WORDS = 96

_ROOT = 0


class Matches(NamedTuple):
    """Window matches: the start offset, end offset and window id of each match in the input."""

    starts: np.ndarray
    ends: np.ndarray
    windows: np.ndarray


class WindowAutomaton:
    """Matches every ``width``-word window of each sequence, and shorter sequences in full.

    ``ids`` holds the concatenated sequences, and ``offsets`` holds the start of each followed by
    the end of the last. The arrays use under 30 bytes per word, and the hash index as much again.
    """

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, width: int) -> None:
        if not 1 <= width <= MAX_WINDOW_WORDS:
            raise ValueError(f"a window must have from 1 to {MAX_WINDOW_WORDS} words")
        self._width = width
        self._n_sequences = max(len(offsets) - 1, 1)
        self._words = np.append(np.insert(ids, offsets[1:], NO_WORD), NO_WORD).astype(
            np.int32
        )
        # For each position, the state of the longest prefix shared with an earlier position.
        self._fork = np.full(len(self._words), _ROOT, np.int32)
        self._fork_depth = np.zeros(len(self._words), np.uint8)
        self._find_forks()

        positions = np.arange(len(self._words))
        labels = self._words[positions + self._fork_depth]
        has_branch = (labels != NO_WORD) & (self._fork_depth < width)
        edges = np.where(
            has_branch, _encode_edge(self._fork, self._fork_depth, labels), ~positions
        )
        self._edges = pd.Index(edges)

        # For each position, a bitmask of the lengths of the windows that end just before it.
        self._endings = np.zeros(len(self._words), np.min_scalar_type(1 << width))
        # Inverted index: sorted (window, sequence) pairs, each packed into one integer.
        self._holdings = self._mark_windows(offsets)

    def _find_forks(self) -> None:
        """Find each position's branch point by advancing all paths while they share a prefix."""
        active = np.arange(len(self._words), dtype=np.int32)
        states = np.full_like(active, _ROOT)
        for depth in range(self._width):
            has_next = self._words[active + depth] != NO_WORD
            active = active[has_next]
            states = states[has_next]
            edges = _encode_edge(states, depth, self._words[active + depth])
            order = np.argsort(edges, kind="stable")
            active = active[order]
            is_first = np.diff(edges[order], prepend=-1) != 0
            states = active[is_first][np.cumsum(is_first, dtype=np.int32) - 1]
            duplicates = active[~is_first]
            self._fork[duplicates], self._fork_depth[duplicates] = (
                states[~is_first],
                depth + 1,
            )
            is_shared = ~(is_first & np.roll(is_first, -1))
            active = active[is_shared]
            states = states[is_shared]

    def _mark_windows(self, offsets: np.ndarray) -> np.ndarray:
        sizes = np.diff(offsets)
        postings = [np.zeros(0, np.int64)]
        lengths = np.minimum(sizes, self._width)
        for length in np.unique(lengths[lengths > 0]).tolist():
            states = self._spelling(np.arange(len(self._words), dtype=np.int32), length)
            sequences = np.flatnonzero(lengths == length)
            counts = sizes[sequences] - length + 1
            final_states = states[concat_ranges(offsets[sequences] + sequences, counts)]
            self._endings[np.flatnonzero(np.isin(states, final_states)) + length] |= (
                1 << length
            )
            postings.append(
                _encode_state(final_states, length) * self._n_sequences
                + sequences.repeat(counts)
            )
        return sorted_unique(np.concatenate(postings))

    def _spelling(self, positions: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        """Return the first occurrence of the ``depths`` words starting at each position."""
        while (
            has_earlier := (self._fork_depth[positions] >= depths)
            & (positions != _ROOT)
        ).any():
            positions = np.where(has_earlier, self._fork[positions], positions)
        return positions

    def _advance(
        self, positions: np.ndarray, depths: np.ndarray, ids: np.ndarray
    ) -> None:
        """Advance each state by one word in place, following failure links if no edge matches."""
        is_unknown = ids == NO_WORD
        positions[is_unknown], depths[is_unknown] = _ROOT, 0
        lanes = np.flatnonzero(~is_unknown)
        while len(lanes):
            position = positions[lanes]
            depth = depths[lanes]
            word = ids[lanes]
            has_implicit_edge = (self._words[position + depth] == word) & (
                depth < self._width
            )
            branch = self._edges.get_indexer(_encode_edge(position, depth, word))
            target = np.where(has_implicit_edge, position, branch)
            matched = target >= 0
            positions[lanes[matched]], depths[lanes[matched]] = (
                target[matched],
                depth[matched] + 1,
            )
            failed = ~matched & (depth > 0)
            lanes, depth = lanes[failed], depth[failed] - 1
            positions[lanes], depths[lanes] = (
                self._spelling(position[failed] + 1, depth),
                depth,
            )

    def matches(self, ids: np.ndarray) -> Matches:
        """Return all window matches in an array of word ids, ordered by start offset.

        A state depends only on the last ``width`` words, so lanes overlap by ``width - 1`` words.
        """
        overlap = self._width - 1
        n_lanes = len(ids) // _LANE_WORDS + 1
        padded = np.full(overlap + n_lanes * _LANE_WORDS, NO_WORD)
        padded[overlap : overlap + len(ids)] = ids
        states = np.zeros((2, n_lanes), np.int64)
        visited = np.empty((2, n_lanes, _LANE_WORDS), np.int32)
        for step in range(-overlap, _LANE_WORDS):
            self._advance(*states, padded[overlap + step :: _LANE_WORDS][:n_lanes])
            visited[:, :, max(step, 0)] = states

        positions, depths = visited.reshape(2, -1)
        last_idx = np.flatnonzero(self._endings[positions + depths])
        depths, state_ends = depths[last_idx], positions[last_idx] + depths[last_idx]
        hits = []
        for length in range(1, self._width + 1):
            is_match = (self._endings[state_ends] >> length & 1 == 1) & (
                depths >= length
            )
            windows = _encode_state(
                self._spelling(state_ends[is_match] - length, length), length
            )
            hits.append(
                [last_idx[is_match] + 1 - length, last_idx[is_match] + 1, windows]
            )
        hits = np.concatenate(hits, axis=1)
        return Matches(*hits[:, np.argsort(hits[0], kind="stable")])

    def holders(self, windows: np.ndarray) -> np.ndarray:
        """Return the indices of the sequences that contain any of the given windows."""
        min_keys = sorted_unique(windows) * self._n_sequences
        start, end = np.searchsorted(
            self._holdings, [min_keys, min_keys + self._n_sequences]
        )
        return sorted_unique(
            self._holdings[concat_ranges(start, end - start)] % self._n_sequences
        )


def _encode_state(positions: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
    return positions.astype(np.int64) * (MAX_WINDOW_WORDS + 1) + depths


def _encode_edge(
    positions: np.ndarray, depths: np.ndarray | int, ids: np.ndarray
) -> np.ndarray:
    """Pack a state and a word id into one integer. Supports 2**28 positions and 2**28 ids."""
    return _encode_state(positions, depths) << 28 | ids
