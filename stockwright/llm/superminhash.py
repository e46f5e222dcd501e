"""SuperMinHash signatures (Ertl, 2017) and banding for locality-sensitive hashing (LSH)."""

from collections.abc import Sequence
from math import ceil, log

import numpy as np

from stockwright.llm.words import GOLDEN_GAMMA, mix64

_EMPTY_SLOT = np.iinfo(np.uint64).max
_FRACTION_BITS = 40
_CHOICE_BITS = 64 - _FRACTION_BITS


def compute_signatures(sets: Sequence[np.ndarray], n_slots: int) -> np.ndarray:
    """Compute a signature row of ``n_slots`` values for each set of 64-bit hashes.

    Two signatures match in a slot with probability equal to the sets' Jaccard similarity. Each
    element generates a permutation of the slots and gives the slot of rank ``j`` the candidate
    value ``j`` plus a random fraction; each slot keeps the minimum. Since one element rarely
    supplies the minimum of two slots, the variance can be as low as half that of plain MinHash.

    All sets are processed one rank at a time. A set stops early once every slot is filled, since
    later ranks cannot produce smaller values. A large set therefore costs one step per element.
    """
    signatures = np.full((len(sets), n_slots), _EMPTY_SLOT, np.uint64)
    rng_states = np.concatenate(sets)
    set_ids = np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])
    swaps = np.empty((0, len(rng_states)), np.int32)
    for rank in range(n_slots):
        rng_states = rng_states + GOLDEN_GAMMA
        random_bits = mix64(rng_states)
        slot_offsets = (random_bits & (1 << _CHOICE_BITS) - 1) * (
            n_slots - rank
        ) >> _CHOICE_BITS
        slots = rank + slot_offsets.astype(np.int32)
        swaps = np.vstack([swaps, slots])
        # Implicit Fisher-Yates shuffle: trace earlier swaps back to find the slot at this position.
        for prev_rank in reversed(range(rank)):
            slots[slots == swaps[prev_rank]] = prev_rank
        candidates = random_bits >> _CHOICE_BITS | rank << _FRACTION_BITS
        np.minimum.at(signatures.ravel(), set_ids * n_slots + slots, candidates)

        active = (signatures.max(axis=1) == _EMPTY_SLOT)[set_ids]
        if not active.any():
            break
        rng_states = rng_states[active]
        set_ids = set_ids[active]
        swaps = swaps.compress(active, axis=1)
    return signatures


def choose_band_layout(threshold: float, miss_rate: float) -> tuple[int, int]:
    """Return (bands, slots per band) with a false negative rate at ``threshold`` within ``miss_rate``.

    Bands are sized so that a pair at the threshold matches in about a third of them.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("the threshold and the miss rate must be shares above 0")
    similarity = min(threshold, 0.95)
    slots_per_band = max(round(log(1 / 3, similarity)), 1)
    return ceil(log(miss_rate, 1 - similarity**slots_per_band)), slots_per_band


def compute_band_keys(
    sets: Sequence[np.ndarray], n_bands: int, slots_per_band: int
) -> np.ndarray:
    """Compute one signed 64-bit key per band of each set's signature."""
    signatures = compute_signatures(sets, n_bands * slots_per_band)
    signatures += mix64(np.arange(1, n_bands * slots_per_band + 1, dtype=np.uint64))
    return (
        mix64(signatures)
        .reshape(-1, n_bands, slots_per_band)
        .sum(axis=2)
        .view(np.int64)
    )
