"""Fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) and their LSH band keys."""

import numpy as np

from changewake.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64

_EMPTY = np.iinfo(np.uint64).max
_ROUND_BITS = 16


def compute_similarity_sketches(sets: RaggedArray, num_bins: int) -> np.ndarray:
    """Return a sketch with `num_bins` bins for each set of 64-bit hashes.

    The probability that two sketches match in a bin equals the Jaccard similarity of their sets,
    and the fraction of matching bins satisfies Chernoff bounds regardless of set size.

    Each of the first `num_bins` rounds hashes every element to a bin and a value. A bin keeps its
    minimum value, with earlier rounds taking precedence, so a set can stop as soon as all its bins
    are filled (after one round for a large set). Another `num_bins` rounds each assign all elements
    to one fixed bin, which guarantees that every bin of a non-empty set is filled.
    """
    sketches = np.full((len(sets), num_bins), _EMPTY, np.uint64)
    seeds = mix64(np.arange(1, 2 * num_bins + 1, dtype=np.uint64) * GOLDEN_GAMMA)
    pending_rows = np.flatnonzero(sets.sizes)
    elements = sets.values.view(np.uint64)
    row_offsets = sets.owners * num_bins
    for round_idx, seed in enumerate(seeds):
        if not len(pending_rows):
            break
        hashes = mix64(elements ^ seed)
        bins = (
            (hashes % np.uint64(num_bins)).view(np.int64)
            if round_idx < num_bins
            else round_idx - num_bins
        )
        values = np.uint64(round_idx << (64 - _ROUND_BITS)) | (
            hashes >> np.uint64(_ROUND_BITS)
        )
        np.minimum.at(sketches.reshape(-1), row_offsets + bins, values)

        has_empty_bins = (sketches[pending_rows] == _EMPTY).any(axis=1)
        if not has_empty_bins.all():
            pending_rows = pending_rows[has_empty_bins]
            pending_sets = sets.take(pending_rows)
            elements = pending_sets.values.view(np.uint64)
            row_offsets = pending_rows[pending_sets.owners] * num_bins
    return sketches


def compute_band_keys(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each band's index and values into a signed 64-bit LSH bucket key."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(sketches), 1))
    for bin_values in np.split(sketches, sketches.shape[1] // num_bands, axis=1):
        keys = mix64(keys * GOLDEN_GAMMA + bin_values)
    return keys.view(np.int64)
