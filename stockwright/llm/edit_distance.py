"""Bounded Levenshtein distance checks using banded bit-parallel dynamic programming."""

from os.path import commonprefix

import numpy as np

from stockwright.llm.words import GOLDEN_GAMMA

# One edit removes at most two character bigrams and adds at most two.
SKETCH_BITS_PER_EDIT = 4


def bigram_sketch(text: str) -> int:
    """Return a 64-bit XOR sketch of character bigrams, for a cheap lower bound on edit distance."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    bit_positions = (code_points[:-1] << 21 | code_points[1:]) * GOLDEN_GAMMA >> 58
    return int(np.bitwise_xor.reduce(np.uint64(1) << bit_positions))


def is_within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``.

    Uses Myers's bit-vector algorithm with Hyyrö's diagonal band. One integer holds the deltas
    between a column's cells within ``max_edits`` of the diagonal, so the running time is linear in
    the string length. Exits early once the diagonal of the final cell exceeds the limit.
    """
    shorter, longer = sorted((first, second), key=len)
    distance = len(longer) - len(shorter)
    if distance > max_edits:
        return False
    for _ in ("start", "end"):
        prefix_len = len(commonprefix((shorter, longer)))
        shorter = shorter[prefix_len:][::-1]
        longer = longer[prefix_len:][::-1]

    high_bit = 1 << 2 * max_edits
    band_mask = 2 * high_bit - 1
    final_diagonal_bit = 1 << max_edits + distance
    vert_pos = band_mask >> max_edits << max_edits
    vert_neg = 0
    # Per character of the longer string: the column where it last entered the band, and its row
    # bitmask at that column.
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-max_edits, len(shorter)):
        if column + max_edits < len(longer):
            last_column, mask = char_masks.get(longer[column + max_edits], (column, 0))
            char_masks[longer[column + max_edits]] = (
                column,
                mask >> column - last_column | high_bit,
            )
        if column < 0:
            continue
        last_column, mask = char_masks.get(shorter[column], (column, 0))
        matches = mask >> column - last_column
        diag_zero = (
            (matches & vert_pos) + vert_pos ^ vert_pos | matches | vert_neg
        ) & band_mask
        distance += not diag_zero & final_diagonal_bit
        if distance > max_edits:
            return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_neg = diag_zero >> 1 & horiz_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
    return True
