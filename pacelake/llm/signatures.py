"""b-bit MinHash signatures (Li and König, 2010) with multi-index hashing (Norouzi, Punjani and Fleet, 2012)."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.llm.hashing import hash_multiplier, hash_multipliers

SYMBOL = np.dtype("<u2")
_SHINGLES_PER_PASS = 1024


@dataclass(frozen=True)
class HammingIndex:
    """Index for Hamming distance search over signatures of ``hashes`` symbols with ``bits`` bits each.

    Distance is the number of mismatched symbols. Signatures are split into enough chunks that, by the
    pigeonhole principle, any two within ``radius`` have a chunk with at most ``chunk_errors`` mismatches.
    Each chunk is indexed once per combination of that many masked positions, so every pair within the
    radius shares at least one key.
    """

    radius: int
    hashes: int = 96
    bits: int = 16
    chunk_errors: int = 1

    def __post_init__(self):
        if not 1 <= self.bits <= 8 * SYMBOL.itemsize:
            raise ValueError("A symbol has from 1 to 16 bits")
        if self.radius < 0 or not 0 <= self.chunk_errors < self.hashes // self.chunks:
            raise ValueError(
                "The radius leaves no symbol in a chunk that has to agree; use more hashes"
            )

    @classmethod
    def for_similarity(
        cls,
        similarity: float,
        miss_rate: float = 1e-6,
        hashes: int = 96,
        bits: int = 16,
        chunk_errors: int = 1,
    ) -> "HammingIndex":
        """Build the smallest-radius index with a false negative rate below ``miss_rate`` at this Jaccard similarity."""
        mismatch_prob = (1 - similarity) * (1 - 2.0**-bits)
        tail_prob = 1.0
        for radius in range(hashes + 1):
            tail_prob -= (
                math.comb(hashes, radius)
                * mismatch_prob**radius
                * (1 - mismatch_prob) ** (hashes - radius)
            )
            if tail_prob < miss_rate:
                break
        return cls(radius, hashes, bits, chunk_errors)

    @property
    def chunks(self) -> int:
        return self.radius // (self.chunk_errors + 1) + 1

    @cached_property
    def _permutations(self) -> np.ndarray:
        return hash_multipliers(self.hashes, first=1 << 16)[:, None]

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature of a non-empty set of 64-bit shingle hashes."""
        min_hashes = [
            (self._permutations * shingles[start : start + _SHINGLES_PER_PASS]).min(
                axis=1
            )
            for start in range(0, len(shingles), _SHINGLES_PER_PASS)
        ]
        return (
            (
                np.minimum.reduce(min_hashes) * hash_multiplier(0)
                >> np.uint64(64 - self.bits)
            )
            .astype(SYMBOL)
            .tobytes()
        )

    def within_radius(
        self, signature: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        return (candidates != signature).sum(axis=-1) <= self.radius

    def entries(self, signatures: DataFrame) -> DataFrame:
        """Return one ``(doc_id, key)`` row for each index key of a document's ``signature``."""
        chunk_bounds = [
            self.hashes * chunk // self.chunks for chunk in range(self.chunks + 1)
        ]
        probes = [
            [start - 1, *masked_positions, end]
            for start, end in pairwise(chunk_bounds)
            for masked_positions in combinations(range(start, end), self.chunk_errors)
        ]
        segment_bounds = [F.col("probe")[i] for i in range(self.chunk_errors + 2)]
        segments = [
            F.substring(
                "signature",
                (left + 1) * SYMBOL.itemsize + 1,
                (right - left - 1) * SYMBOL.itemsize,
            )
            for left, right in pairwise(segment_bounds)
        ]
        exploded = signatures.withColumn(
            "probe", F.explode(F.from_json(F.lit(str(probes)), "array<array<int>>"))
        )
        return exploded.select(
            "doc_id", F.xxhash64(*segment_bounds, *segments).alias("key")
        )
