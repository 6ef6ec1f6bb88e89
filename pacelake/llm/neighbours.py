"""Cosine nearest-neighbour search using randomly rotated one-bit codes (RaBitQ; Gao and Long, 2024).

Each unit vector is quantized to the sign bits of its rotated residual from the centroid, plus three
scalars. These give an unbiased estimate of its inner product with any query and an error bound. A vector
is reranked with its exact score only if its upper bound reaches the query's current k-th best score.

The index and queries are partitioned into size-bounded blocks and cogrouped; neither is broadcast. Each
side is shuffled once per block of the other, so blocks stay packed and are unpacked in small batches.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacelake.llm.tasks import arrow_schema, as_table, map_slices, ship_package
from pacelake.workspace import write_and_read_back

_CODES_SCHEMA = "vec_id bigint, dim int, code binary, scale double, error double, shift double, vector binary"
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"

_QUERIES_PER_STEP, _CODES_PER_STEP = 64, 8192
_BYTES_PER_MATCH = 24
_SCALAR_BYTES = 48
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer with a centroid per vector dimension. Pads short vectors to ``min_bits`` for tighter bounds."""

    centroids: dict[int, np.ndarray]
    min_bits: int
    seed: int

    def rotated(self, unit_vectors: np.ndarray) -> np.ndarray:
        dim = unit_vectors.shape[1]
        return (unit_vectors - self.centroids[dim]) @ _random_rotation_matrix(
            dim, 64 * math.ceil(max(dim, self.min_bits) / 64), self.seed
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each vector's packed sign bits, bias-correcting scale factor, standard error and centroid offset."""
        unit_vectors = vectors / _l2_norms(vectors)[:, None]
        centroid = self.centroids[unit_vectors.shape[1]]
        rotated = self.rotated(unit_vectors)
        bits = rotated.shape[1]
        squared_norms = _l2_norms(rotated) ** 2
        scale = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        error = np.sqrt(np.maximum(bits * scale**2 - squared_norms, 0) / (bits - 1))
        return (
            np.packbits(rotated > 0, axis=1),
            scale,
            error,
            (unit_vectors - centroid) @ centroid,
        )


@dataclass(frozen=True)
class OneBitIndex:
    quantizer: Quantizer
    codes: DataFrame


def build_index(
    vectors_df: DataFrame, min_bits: int = 256, seed: int = 0
) -> OneBitIndex:
    """Index every valid ``vec_id`` and ``embedding`` row. Centroids are averaged over all valid rows, without sampling."""

    def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[Sequence]:
        for _, matrix in _group_by_dimension(batch):
            (count, dim), total = matrix.shape, (
                matrix / _l2_norms(matrix)[:, None]
            ).sum(axis=0)
            yield np.full(dim, dim), np.arange(dim), total, np.full(dim, count)

    valid_df = write_and_read_back(_get_valid_vectors(vectors_df))
    sums_df = map_slices(
        valid_df, compute_partial_sums, "dim int, axis int, total double, count bigint"
    )
    means = (
        sums_df.groupBy("dim", "axis")
        .agg(F.sum("total") / F.sum("count"))
        .toArrow()
        .sort_by("axis")
    )
    dims, _, mean = (column.to_numpy() for column in means.columns)
    # Round the centroids so that floating-point summation order does not affect the codes.
    quantizer = Quantizer(
        {dim: mean[dims == dim].round(6) for dim in set(dims.tolist())}, min_bits, seed
    )

    def encode_batch(batch: pa.RecordBatch) -> Iterator[Sequence]:
        for ids, matrix in _group_by_dimension(batch):
            codes, *scalars = quantizer.encode(matrix)
            yield ids, np.full(len(ids), matrix.shape[1]), list(
                map(bytes, codes)
            ), *scalars, _serialize_vectors(matrix)

    return OneBitIndex(
        quantizer,
        write_and_read_back(map_slices(valid_df, encode_batch, _CODES_SCHEMA)),
    )


def find_nearest_neighbours(
    index: OneBitIndex,
    queries_df: DataFrame,
    k: int = 5,
    confidence: float = 3.0,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return each query's ``k`` nearest neighbours, excluding itself: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Scores are exact double-precision cosine similarities, with ties broken by the smaller id. ``confidence``
    is the width of the error bound in standard errors; at 3, about 0.1% of borderline matches are missed.

    Vectors that are null, empty or all zeros, contain a null or non-finite value, or have no id are dropped.
    Duplicate ids keep the lexicographically smallest vector. Only vectors of equal dimension are compared.
    A query with fewer than ``k`` candidates returns all of them. Other columns are ignored, and empty
    input produces empty output.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for")
    spark = queries_df.sparkSession
    quantizer = index.quantizer
    schema = arrow_schema(_MATCHES_SCHEMA)
    ship_package(spark)
    queries_df = write_and_read_back(
        _get_valid_vectors(queries_df).withColumn("dim", F.size("embedding"))
    )

    def estimate_num_blocks(df: DataFrame, row_bytes: Column) -> int:
        return math.ceil((df.agg(F.sum(row_bytes)).first()[0] or 1) / block_bytes)

    num_shards = estimate_num_blocks(
        index.codes, F.length("code") + F.length("vector") + _SCALAR_BYTES
    )
    num_blocks = estimate_num_blocks(
        queries_df, 8 * F.col("dim") + k * _BYTES_PER_MATCH
    )
    num_buckets = {
        "shard": max(num_shards, spark.sparkContext.defaultParallelism),
        "block": num_blocks,
    }

    def bucket_and_replicate(df: DataFrame, bucket_col: str, replica_col: str):
        bucketed_df = df.withColumn(
            bucket_col,
            F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets[bucket_col])).cast("int"),
        )
        replicated_df = bucketed_df.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), F.lit(num_buckets[replica_col] - 1))),
        )
        return replicated_df.groupBy("dim", "shard", "block")

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(shard) or not len(query_block):
            return schema.empty_table()
        return as_table(
            _search_shard(quantizer, shard, query_block, k, confidence), schema
        )

    matches_df = (
        bucket_and_replicate(index.codes, "shard", "block")
        .cogroup(bucket_and_replicate(queries_df, "block", "shard"))
        .applyInArrow(search, _MATCHES_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _search_shard(
    quantizer: Quantizer,
    shard: pa.Table,
    query_block: pa.Table,
    k: int,
    confidence: float,
) -> tuple[np.ndarray, ...]:
    """Return each query's top-k matches in one shard, pruning candidates against the running k-th best score."""
    ((query_ids, queries),) = _group_by_dimension(query_block)
    dim, query_norms, k = queries.shape[1], _l2_norms(queries), min(k, len(shard))
    best_ids = np.zeros((len(queries), k), np.int64)
    best_scores = np.full((len(queries), k), -np.inf)

    def scan_codes(codes: pa.Table) -> None:
        ids, scale, error, shift = (
            codes[name].to_numpy() for name in ("vec_id", "scale", "error", "shift")
        )
        packed = _binary_column_to_numpy(codes["code"], np.uint8).reshape(
            len(codes), -1
        )
        signs = np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1
        vectors = _deserialize_vectors(codes["vector"], dim)
        norms = _l2_norms(vectors)

        def rerank(query_idx: int, rows: np.ndarray) -> None:
            rows = rows[ids[rows] != query_ids[query_idx]]
            # Use row-wise sums instead of a matrix product so that identical vectors tie exactly.
            exact_scores = (vectors[rows] * queries[query_idx]).sum(axis=1) / (
                norms[rows] * query_norms[query_idx]
            )
            candidate_ids = np.append(best_ids[query_idx], ids[rows])
            scores = np.append(best_scores[query_idx], exact_scores)
            top_k = np.lexsort((candidate_ids, -scores))[:k]
            best_ids[query_idx], best_scores[query_idx] = (
                candidate_ids[top_k],
                scores[top_k],
            )

        for batch_start in range(0, len(queries), _QUERIES_PER_STEP):
            batch = slice(batch_start, batch_start + _QUERIES_PER_STEP)
            unit_vectors = queries[batch] / query_norms[batch, None]
            rotated = quantizer.rotated(unit_vectors)
            centroid_dots = unit_vectors @ quantizer.centroids[dim]
            estimates = (
                (rotated.astype(np.float32) @ signs.T) * scale
                + shift
                + centroid_dots[:, None]
            )
            upper_bounds = (
                estimates
                + np.outer(confidence * _l2_norms(rotated), error)
                + _ROUNDING_TOLERANCE
            )
            for i in np.flatnonzero(upper_bounds.max(axis=1) >= best_scores[batch, -1]):
                query_idx, top_candidates = (
                    batch_start + i,
                    np.argpartition(-estimates[i], min(k, len(ids) - 1))[: k + 1],
                )
                rerank(query_idx, top_candidates)
                upper_bounds[i, top_candidates] = -np.inf
                rerank(
                    query_idx,
                    np.flatnonzero(upper_bounds[i] > best_scores[query_idx, -1]),
                )

    for start in range(0, len(shard), _CODES_PER_STEP):
        scan_codes(shard.slice(start, _CODES_PER_STEP))
    has_match = np.isfinite(best_scores)
    return (
        np.repeat(query_ids, has_match.sum(axis=1)),
        best_ids[has_match],
        best_scores[has_match],
    )


def _get_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _group_by_dimension(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ids and vectors per dimension. Power-of-two scaling preserves cosines and avoids overflow and underflow."""
    dims = pc.list_value_length(batch["embedding"]).to_numpy()
    for dim in np.unique(dims):
        group = batch.filter(dims == dim)
        matrix = pc.list_flatten(group["embedding"]).to_numpy().reshape(-1, dim)
        yield group["vec_id"].to_numpy(), np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _serialize_vectors(vectors: np.ndarray) -> list[bytes]:
    """Serialize each vector as float32 when lossless, as it is for most embeddings, and as float64 otherwise."""
    vectors_f32 = vectors.astype(np.float32)
    lossless_mask = (vectors_f32 == vectors).all(axis=1)
    return [
        bytes(f32 if is_lossless else f64)
        for f32, f64, is_lossless in zip(vectors_f32, vectors, lossless_mask)
    ]


def _deserialize_vectors(serialized: pa.ChunkedArray, dim: int) -> np.ndarray:
    vectors = np.empty((len(serialized), dim))
    is_float32 = pc.binary_length(serialized).to_numpy() == 4 * dim
    for mask, dtype in ((is_float32, np.float32), (~is_float32, np.float64)):
        vectors[mask] = _binary_column_to_numpy(serialized.filter(mask), dtype).reshape(
            -1, dim
        )
    return vectors


def _binary_column_to_numpy(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


@lru_cache(maxsize=4)
def _random_rotation_matrix(dim: int, bits: int, seed: int) -> np.ndarray:
    """Return ``dim`` rows of a random ``bits`` x ``bits`` orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dim)))
    return (q * np.sign(np.diag(r))).T
