import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pacelake.llm.corpus import read_table
from pacelake.llm.neighbours import Quantizer, build_index, find_nearest_neighbours
from pacelake.llm.queries import nearest_embeddings
from tests.llm.texts import collect_records
from tests.support import get_data_dir, collect_sorted_rows, create_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def check_scores_and_get_recall(result_df, vectors, query_ids):
    """Assert that scores match the exact cosine similarities and return recall@5."""
    cosines = l2_normalise(vectors) @ l2_normalise(vectors).T
    neighbours = collect_sorted_rows(result_df)
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert [row[3] for row in neighbours] == pytest.approx(
        [cosines[row[0], row[2]] for row in neighbours], abs=1e-12
    )
    np.fill_diagonal(cosines, -2)
    return np.mean([row[2] in np.argsort(-cosines[row[0]])[:5] for row in neighbours])


def test_quantizer_estimates_are_unbiased_and_match_reported_error():
    rng = np.random.default_rng(0)
    vectors = rng.normal(0.3, 1, (5000, 48))
    query = l2_normalise(rng.normal(0.3, 1, (1, 48)))
    quantizer = Quantizer(
        {48: l2_normalise(vectors).mean(axis=0)}, min_bits=256, seed=0
    )
    codes, scale, error, shift = quantizer.encode(vectors)
    rotated = quantizer.rotated(query)[0]
    estimates = (
        (np.unpackbits(codes, axis=1) * 2.0 - 1) @ rotated * scale
        + shift
        + query[0] @ quantizer.centroids[48]
    )
    z_scores = (estimates - l2_normalise(vectors) @ query[0]) / (
        error * np.linalg.norm(rotated)
    )
    assert codes.shape == (5000, 32)
    assert abs(z_scores.mean()) < 0.1 and 0.8 < z_scores.std() < 1.1
    assert (
        np.mean(
            estimates + 3 * error * np.linalg.norm(rotated)
            >= np.sort(l2_normalise(vectors) @ query[0])[-5]
        )
        < 0.1
    )


def test_recall_on_clustered_vectors_across_many_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(1, 1, (12, 70))[rng.integers(12, size=900)] + rng.normal(
        0, 0.3, (900, 70)
    )
    vectors_df = create_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df),
        vectors_df.filter("vec_id % 3 = 0"),
        block_bytes=150_000,
    )
    assert check_scores_and_get_recall(neighbours_df, vectors, range(0, 900, 3)) >= 0.99


def test_large_mixed_precision_shards_return_exact_scores(spark):
    vectors = np.random.default_rng(2).normal(
        size=(9000 * spark.sparkContext.defaultParallelism, 6)
    )
    vectors[::2] = vectors[::2].astype(np.float32)
    vectors_df = create_df(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    neighbours = collect_sorted_rows(
        find_nearest_neighbours(
            build_index(vectors_df), vectors_df.filter("vec_id < 10"), confidence=5
        )
    )
    cosines = l2_normalise(vectors[:10]) @ l2_normalise(vectors).T
    np.fill_diagonal(cosines, -2)
    assert [row[2] for row in neighbours] == np.argsort(-cosines)[
        :, :5
    ].ravel().tolist()
    assert [row[3] for row in neighbours] == pytest.approx(
        [cosines[row[0], row[2]] for row in neighbours], abs=1e-14
    )


def test_handles_ties_invalid_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 2.0]),
        (2, [1e300, 1e300]),
        (1, [2.0, 2.0]),
        (1, [2.0, 2.0]),
        (4, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors_df = create_df(
        spark,
        [
            *valid_rows,
            *enumerate(invalid_vectors, start=10),
            (None, [1.0, 0.0]),
            (20, [1.0, 0.0, 0.0]),
        ],
        VECTORS_SCHEMA,
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["dim", "score", "shard"], F.lit("mine"))
    )
    neighbours = collect_sorted_rows(
        find_nearest_neighbours(
            build_index(vectors_df), vectors_df.filter("vec_id = 0 or vec_id >= 10")
        )
    )
    ranked_ids = [row[2] for row in neighbours]
    assert [row[:2] for row in neighbours] == [(0, 1), (0, 2), (0, 3), (0, 4)]
    assert ranked_ids.index(1) < ranked_ids.index(3) and ranked_ids[-1] == 4
    assert [row[3] for row in neighbours] == pytest.approx([0.5**0.5] * 3 + [-1])


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark):
    vectors_df = create_df(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(300)], VECTORS_SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 2")
    )
    assert collect_sorted_rows(neighbours_df, "rank", "vec_id") == [
        (1, 0),
        (2, 1),
        (3, 3),
        (4, 4),
        (5, 5),
    ]


def test_empty_table(spark):
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    assert find_nearest_neighbours(build_index(empty_df), empty_df).count() == 0


def test_query_recall(spark):
    data_dir = get_data_dir("sf0.1")
    vectors = np.array(
        [
            row["embedding"]
            for row in collect_records(
                read_table(spark, data_dir, "embeddings"), "vec_id"
            )
        ]
    )
    assert (
        check_scores_and_get_recall(
            nearest_embeddings(spark, data_dir), vectors, range(0, len(vectors), 50)
        )
        >= 0.99
    )
