"""SuperMinHash signatures (Ertl, 2017) and their LSH band keys."""

import numpy as np

from rackgauge.llm.arrays import GOLDEN_GAMMA, Ragged, mix64

EMPTY_SLOT = np.uint64(2**64 - 1)

_FRACTION_BITS = 40


def compute_signatures(sets: Ragged, size: int) -> np.ndarray:
    """Compute a signature of ``size`` slots for each set of hashes.

    The fraction of matching slots in two signatures estimates the Jaccard similarity of their sets.

    Each element permutes the slots, one Fisher-Yates step at a time, and generates the candidate
    value ``j`` plus a random fraction for the slot at rank ``j``. Each slot keeps its minimum. As an
    element has exactly one slot per rank, the slots sample a set more evenly than independent hashes
    would. A set exits early once all its slots are filled, since later ranks can't lower them.
    """
    signatures = np.full((len(sets), size), EMPTY_SLOT)
    seeds, set_ids = sets.values, sets.owners
    for rank in range(size):
        seeds = seeds + GOLDEN_GAMMA
        random_bits = mix64(seeds)
        steps = (random_bits >> _FRACTION_BITS) * np.uint64(
            size - rank
        ) >> 64 - _FRACTION_BITS
        swap_idx = rank + steps.view(np.int64)
        candidates = random_bits & 2**_FRACTION_BITS - 1 | rank << _FRACTION_BITS
        if rank == 0:
            # Large sets finish here, before any per-element permutations are allocated.
            np.minimum.at(signatures.ravel(), set_ids * size + swap_idx, candidates)
            is_active = (signatures.max(axis=1) == EMPTY_SLOT)[set_ids]
            offsets = np.arange(np.count_nonzero(is_active)) * size
            slots = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size)), len(offsets)
            )
        else:
            np.minimum.at(
                signatures.ravel(),
                set_ids * size + slots[offsets + swap_idx],
                candidates,
            )
            is_active = (signatures.max(axis=1) == EMPTY_SLOT)[set_ids]
            offsets = offsets[is_active]
        if not len(offsets):
            break
        slots[offsets + swap_idx[is_active]] = slots[offsets + rank]
        seeds = seeds[is_active]
        set_ids = set_ids[is_active]
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal bands and hash each band to a 64-bit key."""
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for slots in np.hsplit(signatures, signatures.shape[1] // n_bands):
        keys = mix64(keys + slots)
    return keys.view(np.int64)
