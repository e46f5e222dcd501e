"""Find all periodic runs in sequences of word ids using their Re-Pair grammars.

Every run crosses the boundary of the lowest derivation tree node that contains it. Periodic spans
that cross a boundary are therefore computed once per nonterminal, regardless of how often it
occurs, and then shifted to each occurrence. Spans truncated by a node are merged into the full run.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from stockwright.llm.re_pair import NO_RULE, Grammar
from stockwright.llm.words import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least ``min_length`` words and ``min_repeats`` full periods."""

    min_length: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run must have its period at least twice")


class _BlockRanks:
    """Ranks of the blocks of 1, 2, 4... words at each position; equal blocks have equal ranks.

    Supports exact span comparison in logarithmic time (Karp, Miller and Rosenberg, 1972). Unique
    blocks have negative ranks, and ``levels`` stops once all blocks are unique.
    """

    def __init__(self, ids: np.ndarray) -> None:
        self.levels: list[np.ndarray] = []
        positions, codes = np.arange(len(ids)), ids
        while (is_repeated := np.bincount(codes)[codes] > 1).any():
            ranks = ~np.arange(len(ids) + 1, dtype=np.int32)
            positions = positions[is_repeated]
            ranks[positions], width = codes[is_repeated], 1 << len(self.levels)
            self.levels.append(ranks)
            positions = positions[ranks[positions + width] >= 0]
            codes, _ = pd.factorize(
                ranks[positions].astype(np.int64) << 32 | ranks[positions + width]
            )

    def agree(
        self, level: int, positions: np.ndarray, periods: np.ndarray
    ) -> np.ndarray:
        """Return whether each block repeats one period later; undefined when out of bounds."""
        ranks = self.levels[level]
        return ranks.take(positions, mode="clip") == ranks.take(
            positions + periods, mode="clip"
        )

    def stretches(
        self,
        positions: np.ndarray,
        periods: np.ndarray,
        min_starts: np.ndarray,
        max_ends: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each period left and right within the limits, and return the starts and ends."""
        starts, last_starts = positions, positions
        for level in reversed(range(len(self.levels))):
            width = 1 << level
            extend_left = (starts - width >= min_starts) & self.agree(
                level, starts - width, periods
            )
            extend_right = (last_starts + periods + width <= max_ends) & self.agree(
                level, last_starts, periods
            )
            starts = starts - width * extend_left
            last_starts = last_starts + width * extend_right
        return starts, last_starts + periods


def _candidate_periods(
    grammar: Grammar, block_ranks: _BlockRanks, rule: RunRule
) -> Iterator[np.ndarray]:
    """Yield rows of candidate boundaries, positions and periods for one node per nonterminal.

    A span that crosses a boundary has a full period immediately before or after it, and extends at
    least half a period further in one direction. Each level checks the periods for which its
    blocks fit within that half period.
    """
    sizes = grammar.ends - grammar.starts
    nodes = np.flatnonzero(
        (grammar.rules == np.arange(len(sizes))) & (sizes >= rule.min_length)
    )
    for level, ranks in enumerate(block_ranks.levels):
        width = 1 << level
        min_period = 2 * width - 1
        is_repeated = (ranks[nodes] >= 0) | (
            ranks.take(nodes - width, mode="clip") >= 0
        )
        nodes = nodes[is_repeated & (sizes[nodes] >= rule.min_repeats * min_period)]
        counts = np.minimum(
            sizes[nodes] // rule.min_repeats - min_period + 1, 2 * width
        )
        boundaries, periods = nodes.repeat(counts), concat_ranges(min_period, counts)
        for positions in (boundaries, boundaries - periods):
            right_match, left_match = (
                block_ranks.agree(level, pos, periods)
                for pos in (positions, positions - width)
            )
            matches = np.flatnonzero(right_match | left_match)
            yield np.stack([boundaries[matches], positions[matches], periods[matches]])


def find_crossing_runs(grammar: Grammar, ids: np.ndarray, rule: RunRule) -> np.ndarray:
    """Find the runs within each nonterminal that cross its boundary, with their smallest periods.

    Returns rows of boundaries, starts, ends and periods, sorted by boundary.
    """
    block_ranks = _BlockRanks(ids)
    candidates = np.concatenate(
        [np.zeros((3, 0), np.int64), *_candidate_periods(grammar, block_ranks, rule)],
        axis=1,
    )
    boundaries, positions, periods = candidates
    min_starts = grammar.starts[boundaries]
    max_ends = grammar.ends[boundaries]
    starts, ends = block_ranks.stretches(positions, periods, min_starts, max_ends)
    is_crossing = (
        (min_starts <= starts)
        & (starts < boundaries)
        & (boundaries < ends)
        & (ends <= max_ends)
    )
    is_long = ends - starts >= np.maximum(rule.min_length, rule.min_repeats * periods)
    runs = np.stack([boundaries, starts, ends, periods])[:, is_crossing & is_long]
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:3], prepend=-1).any(axis=0)]


def find_runs(ids: np.ndarray, bounds: np.ndarray, rule: RunRule) -> np.ndarray:
    """Return rows of starts, ends and periods for all runs, sorted by start and then by period.

    ``ids`` holds the concatenated sequences. Each id must be less than ``len(ids)`` and occur in
    only one sequence. ``bounds`` holds each sequence's start offset, then the end of the last one.
    """
    grammar = Grammar(ids, bounds)
    boundaries, starts, ends, periods = find_crossing_runs(grammar, ids, rule)

    counts = np.bincount(boundaries, minlength=len(grammar.rules))
    nodes = np.flatnonzero((grammar.rules != NO_RULE) & (counts[grammar.rules] > 0))
    rules = grammar.rules[nodes]
    run_indices = concat_ranges(lengths_to_offsets(counts)[rules], counts[rules])
    shifts = (nodes - rules).repeat(counts[rules])
    return _merge_overlapping_runs(
        starts[run_indices] + shifts, ends[run_indices] + shifts, periods[run_indices]
    )


def _merge_overlapping_runs(
    starts: np.ndarray, ends: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Merge spans that have the same period and overlap by at least one full period."""
    order = np.lexsort([starts, periods])
    starts = starts[order]
    ends = ends[order]
    periods = periods[order]
    period_offsets = periods * (ends.max(initial=0) + 1)
    prev_max_ends = np.maximum.accumulate(np.append(0, period_offsets + ends))[:-1]
    first_indices = np.flatnonzero(period_offsets + starts + periods > prev_max_ends)
    runs = np.stack(
        [
            starts[first_indices],
            np.maximum.reduceat(ends, first_indices),
            periods[first_indices],
        ]
    )
    return runs[:, np.lexsort([runs[2], runs[0]])]
