"""Vectorized tokenization and feature hashing for batches of texts."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np

from pacelake.llm.hashing import hash_multipliers

FEATURE_BITS = 21
PREFIX_LENGTHS = (3, 4, 5, 6, 7)
BIAS = 0

_BASE, _MIXER = hash_multipliers(2, first=1 << 24)
_UNSEEN = np.uint32(0xFFFFFFFF)


@dataclass(frozen=True)
class Tokens:
    """Tokens (runs of Unicode letters, marks and digits) for a batch of texts.

    The tokens of text ``i`` are at ``borders[i]:borders[i + 1]``. ``start`` and ``end`` are code point
    offsets within the token's source text. Each row of ``features`` holds the feature indices of the
    lowercased word, its prefixes (which generalize to unseen inflections) and the bias term.
    """

    borders: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> "Tokens":
        texts = [text or "" for text in texts]
        code_points = _fold_case(
            np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
        )
        is_token_char = code_points > 0
        token_bounds = np.flatnonzero(is_token_char[1:] != is_token_char[:-1]) + 1
        start, end = token_bounds[::2], token_bounds[1::2]

        # Polynomial hash: prefix sums of code_point * base ** position give any substring's hash in O(1).
        prefix_sums = np.cumsum(
            code_points * np.cumprod(np.full(len(code_points), _BASE))
        )
        inverse_powers = np.cumprod(
            np.full(len(code_points), np.uint64(pow(int(_BASE), -1, 1 << 64)))
        )[start]
        start_sums = prefix_sums[start - 1]
        features = np.full((len(start), len(PREFIX_LENGTHS) + 2), BIAS, np.int32)
        for feature_type, stop in enumerate(
            [end, *(np.minimum(end, start + length) for length in PREFIX_LENGTHS)]
        ):
            hashes = (
                (prefix_sums[stop - 1] - start_sums) * inverse_powers * _BASE
                + np.uint64(feature_type)
            ) * _MIXER
            features[:, feature_type] = np.maximum(
                hashes >> np.uint64(64 - FEATURE_BITS), BIAS + 1
            )

        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        text_bounds = np.searchsorted(start, text_starts)
        base_offsets = np.repeat(text_starts[:-1], np.diff(text_bounds))
        return cls(text_bounds, start - base_offsets, end - base_offsets, features)

    @property
    def owner(self) -> np.ndarray:
        """The index of each token's source text."""
        return np.repeat(np.arange(len(self.borders) - 1), np.diff(self.borders))

    @property
    def linked(self) -> np.ndarray:
        """Whether each token is preceded by another token in the same text."""
        return np.diff(self.owner, prepend=-1) == 0


@cache
def _get_case_fold_table() -> np.ndarray:
    return np.full(sys.maxunicode + 1, _UNSEEN)


def _fold_case(code_points: np.ndarray) -> np.ndarray:
    """Lowercase code points and map token separators to 0, using a lazily populated lookup table."""
    table = _get_case_fold_table()
    folded = table[code_points]
    uncached = np.unique(code_points[folded == _UNSEEN]).tolist()
    for code_point in uncached:
        table[code_point] = (
            ord(chr(code_point).lower()[0])
            if unicodedata.category(chr(code_point))[0] in "LMN"
            else 0
        )
    return table[code_points] if uncached else folded
