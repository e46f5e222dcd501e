"""Re-Pair (Larsson and Moffat, 2000) grammar compression for a batch of word id sequences.

The most frequent pair of adjacent symbols is repeatedly replaced by a new nonterminal until no pair
occurs twice. A pair that is more frequent than every pair it overlaps is unaffected by earlier
replacements, so each round replaces all such pairs at once.
"""

import numpy as np
import pandas as pd

NO_RULE = -1

# Multiplying by this odd constant permutes the 32-bit integers, which breaks ties uniformly.
_HASH_MULTIPLIER = 0x9E3779B1


class Grammar:
    """Binary derivation trees for a batch of sequences.

    A node is identified by its *boundary*, the position where its right child begins. It derives
    the words from ``starts[boundary]`` up to ``ends[boundary]``. All nodes of a nonterminal share
    the same entry in ``rules``, which is the boundary of one of them. The start of a sequence is
    never a node boundary and maps to :data:`NO_RULE`.
    """

    def __init__(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Build the grammar from ``ids``, the concatenated sequences, with values below ``len(ids)``."""
        self._symbols = ids.astype(np.int64)
        self.starts = np.arange(-1, len(ids))
        self.ends = np.arange(1, len(ids) + 2)
        self.rules = np.full(len(ids) + 1, NO_RULE)
        is_interior = np.ones(len(ids) + 1, bool)
        is_interior[offsets] = False

        boundaries = np.flatnonzero(is_interior)
        while len(boundaries):
            boundaries = self._replace_pairs(boundaries)
        # Merge each sequence's remaining symbols into a balanced tree of single-use nonterminals.
        boundaries = np.flatnonzero(is_interior & (self.rules == NO_RULE))
        while len(boundaries):
            self._join(boundaries[::2], boundaries[::2])
            boundaries = boundaries[1::2]

    def _join(self, boundaries: np.ndarray, rules: np.ndarray) -> None:
        starts = self.starts[boundaries]
        ends = self.ends[boundaries]
        self.rules[boundaries], self._symbols[starts] = (
            rules,
            len(self._symbols) + rules,
        )
        self.ends[starts], self.starts[ends] = ends, starts

    def _replace_pairs(self, boundaries: np.ndarray) -> np.ndarray:
        """Run one replacement round and return the boundaries whose pairs may still repeat."""
        left_starts = self.starts[boundaries]
        index = np.arange(len(boundaries))
        pair_ids, _ = pd.factorize(
            self._symbols[left_starts] << 32 | self._symbols[boundaries]
        )
        overlaps_prev = left_starts == np.roll(boundaries, 1)
        equals_prev = pair_ids == np.roll(pair_ids, 1)

        # In a run of identical symbols, only every other pair can be replaced.
        run_starts = np.maximum.accumulate(
            np.where(overlaps_prev & equals_prev, 0, index)
        )
        replaceable = (index - run_starts) % 2 == 0
        counts = np.bincount(pair_ids[replaceable])[pair_ids]

        priorities = counts << 32 | pair_ids * _HASH_MULTIPLIER & (1 << 32) - 1
        conflicts = np.flatnonzero(overlaps_prev & ~equals_prev)
        deferred = np.zeros(len(boundaries), bool)
        deferred[
            pair_ids[conflicts - (priorities[conflicts] > priorities[conflicts - 1])]
        ] = True

        selected = replaceable & (counts > 1) & ~deferred[pair_ids]
        rule_by_pair = np.empty_like(boundaries)
        rule_by_pair[pair_ids[selected]] = boundaries[selected]
        self._join(boundaries[selected], rule_by_pair[pair_ids[selected]])
        return boundaries[(counts > 1) & ~selected]
