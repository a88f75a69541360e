"""A log-frequency Bloom filter: approximate counts in a few bits per key, without storing keys.

Each count is quantised to a level on a logarithmic scale, and its key is inserted once per level
up to that one. A lookup probes the levels in order until the first miss, so it never underestimates
the level, and the probability of overestimating by d levels decays exponentially in d. See Talbot
and Osborne, "Smoothed Bloom Filter Language Models" (2007).
"""

from collections.abc import Iterator

import numpy as np

from tallyloom.llm.arrays import GOLDEN_GAMMA, hash_to_bucket, mix64

LOG_BASE = 1.5
BITS_PER_INSERTION = 16
BITS_PER_PROBE = 6

# Lower bounds on the count start at level 1; mean counts start at level 0.
_LEVEL_LOWER_BOUNDS = np.unique(np.ceil(LOG_BASE ** np.arange(90)))
_LEVEL_MEANS = np.concatenate(
    [
        [0],
        (_LEVEL_LOWER_BOUNDS[:-1] + _LEVEL_LOWER_BOUNDS[1:] - 1) / 2,
        _LEVEL_LOWER_BOUNDS[-1:],
    ]
)
_LEVEL_SALTS = (
    np.arange(1, len(_LEVEL_LOWER_BOUNDS) + 1, dtype=np.uint64) * GOLDEN_GAMMA
)


def _compute_probes(
    keys: np.ndarray, sizes: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one cell index and bitmask per key, so each probe needs only one memory read."""
    hashes = mix64(keys)
    hash_bits = hashes * GOLDEN_GAMMA >> 64 - 6 * BITS_PER_PROBE
    masks = np.zeros(len(keys), np.uint64)
    for _ in range(BITS_PER_PROBE):
        masks |= np.uint64(1) << (hash_bits & 63)
        hash_bits >>= 6
    return hash_to_bucket(hashes, sizes), masks


def _levels(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(_LEVEL_LOWER_BOUNDS, counts, side="right")


def quantize(counts: np.ndarray) -> np.ndarray:
    """Return the estimates a filter would give for these counts without false positives."""
    return _LEVEL_MEANS[_levels(counts)]


def _iter_salted_keys(keys: np.ndarray, levels: np.ndarray) -> Iterator[np.ndarray]:
    for level in range(levels.max(initial=0)):
        keys = keys[levels > level]
        levels = levels[levels > level]
        yield keys + _LEVEL_SALTS[level]


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter for these counts as 64-bit cells, sized by the number of insertions."""
    levels = _levels(counts)
    cells = np.zeros(levels.sum() * BITS_PER_INSERTION // 64 + 1, np.uint64)
    for salted_keys in _iter_salted_keys(keys, levels):
        np.bitwise_or.at(cells, *_compute_probes(salted_keys, len(cells)))
    return cells


def estimate_counts(
    cells: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Estimate the count of each `keys[i]` from the filter of `sizes[i]` cells at `starts[i]`."""
    levels = np.zeros(len(keys), np.int64)
    active_indices = np.arange(len(keys))
    for salt in _LEVEL_SALTS:
        cell_indices, masks = _compute_probes(keys + salt, sizes)
        hits = np.flatnonzero(cells[starts + cell_indices] & masks == masks)
        if not len(hits):
            break
        active_indices = active_indices[hits]
        keys = keys[hits]
        starts = starts[hits]
        sizes = sizes[hits]
        levels[active_indices] += 1
    return _LEVEL_MEANS[levels]
