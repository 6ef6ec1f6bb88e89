"""64-bit word and rolling-window hashes that are deterministic across machines."""

import numpy as np
from xxhash import xxh3_64_intdigest


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_multiplier(seed: int) -> np.uint64:
    """Return a deterministic pseudorandom odd number for ``seed``. Multiplying by it permutes the hash space."""
    return np.uint64(xxh3_64_intdigest(b"", seed=seed) | 1)


def hash_multipliers(count: int, first: int = 0) -> np.ndarray:
    return np.array(
        [hash_multiplier(seed) for seed in range(first, first + count)], np.uint64
    )


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return one hash per window of ``window_size`` consecutive hashes. The covered span doubles on each pass."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        hashes = hashes[:-step] * hash_multiplier(span) + hashes[step:]
        span += step
    return hashes


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each window of ``window_size`` consecutive values."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
