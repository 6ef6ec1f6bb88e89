"""In-memory suffix sorting for a single bucket."""

from dataclasses import dataclass

import numpy as np

_TOKEN_BYTES = 8


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a token matrix (Bentley and Sedgewick, 1997).

    Each partition is split three ways around a pivot token from a random row, and only rows equal to the
    pivot advance to the next token. Each step is vectorized across all active partitions.
    """
    num_rows, width = keys.shape
    order = np.arange(num_rows)
    rng = np.random.default_rng(0)
    start = np.array([0])
    size = np.array([num_rows])
    depth = np.array([0])
    while (is_active := (size > 1) & (depth < width)).any():
        start = start[is_active]
        size = size[is_active]
        depth = depth[is_active]
        partition_ids = np.repeat(np.arange(len(size)), size)
        positions = (
            np.arange(len(partition_ids))
            + (start - np.cumsum(size) + size)[partition_ids]
        )
        rows = order[positions]
        token = keys[rows, depth[partition_ids]]
        pivot = keys[order[start + rng.integers(size)], depth][partition_ids]
        new_partition_ids = 3 * partition_ids + (token >= pivot) + (token > pivot)
        order[positions] = rows[np.argsort(new_partition_ids, kind="stable")]
        size = np.bincount(new_partition_ids, minlength=3 * len(size)).reshape(-1, 3)
        start = start[:, None] + np.cumsum(size, axis=1) - size
        depth = depth[:, None] + [0, 1, 0]
    return order


@dataclass(frozen=True)
class SuffixArray:
    """Each string's sorted position (``rank``) and the longest common prefix (LCP) array (``common``).

    ``common[i]`` is the number of leading bytes shared by the strings at sorted positions ``i - 1`` and ``i``.
    """

    rank: np.ndarray
    common: np.ndarray

    @classmethod
    def of(cls, strings: list[bytes], max_length: int) -> "SuffixArray":
        """Sort strings of up to ``max_length`` bytes. Shorter strings are compared as if zero-padded."""
        width = (max_length // _TOKEN_BYTES + 1) * _TOKEN_BYTES
        matrix = (
            np.array(strings, f"S{width}").view(np.uint8).reshape(len(strings), width)
        )
        order = multikey_quicksort(matrix.view(">u8").astype(np.uint64))
        matrix = matrix[order]
        mismatches = matrix[1:] != matrix[:-1]
        mismatches[:, -1] = True
        return cls(np.argsort(order), np.concatenate([[0], mismatches.argmax(axis=1)]))

    def classes(self, indices: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return equivalence class IDs for the strings at ``indices``, based on their first ``prefix_length`` bytes."""
        return np.cumsum(self.common < prefix_length)[self.rank[indices]]
