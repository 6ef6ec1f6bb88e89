import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pacelake.llm import repeats
from pacelake.llm.corpus import read_table
from pacelake.llm.queries import repeated_passages
from pacelake.llm.repeats import remove_duplicate_substrings
from pacelake.llm.suffix_sort import SuffixArray, multikey_quicksort
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    apply_random_edits,
    generate_text,
    collect_records,
)
from tests.support import get_data_dir, get_final_plan, collect_sorted_rows, create_df


def compute_expected_removals(texts, min_length):
    """Yield the removed byte spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    substring_counts = Counter(
        data[start : start + min_length]
        for data in encoded
        for start in range(len(data) - min_length + 1)
    )
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if substring_counts[data[start : start + min_length]] > 1:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield [
            match.span() for match in re.finditer(b"\1+", duplicate_mask)
        ], remaining_bytes


def assert_matches_brute_force(spark, texts, min_length, **options):
    results = collect_records(
        remove_duplicate_substrings(
            create_documents_df(spark, texts), min_length, **options
        )
    )
    actual = [
        ([(span["start"], span["end"]) for span in row["spans"]], row["kept"])
        for row in results
    ]
    assert actual == list(compute_expected_removals(texts, min_length))
    assert all(row["n_bytes"] == row["n_removed"] + len(row["kept"]) for row in results)


@pytest.mark.parametrize("count", [0, 1, 2, 500])
def test_multikey_quicksort_sorts_rows(count):
    keys = np.random.default_rng(count).integers(3, size=(count, 6))
    assert keys[multikey_quicksort(keys)].tolist() == sorted(keys.tolist())


def test_suffix_array_computes_ranks_and_longest_common_prefixes():
    suffix_array = SuffixArray.of([b"banana"[start:] for start in range(6)], 6)
    assert np.argsort(suffix_array.rank).tolist() == [5, 3, 1, 0, 4, 2]
    assert suffix_array.common.tolist() == [0, 1, 3, 0, 0, 2]


def test_handles_edge_case_texts_at_production_min_length(spark):
    at_threshold = "".join(random.Random(1).choices("abcdef", k=200))
    below_threshold = generate_text(2, 60)[:150]
    long_text = generate_text(3, 25_000)
    texts = [
        None,
        "",
        "short",
        "short",
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{at_threshold[:199]}6",
        at_threshold,
    ]
    texts += [
        below_threshold + generate_text(4, 50),
        generate_text(5, 50) + below_threshold,
        "z" * 200,
        "y" * 201,
        "\0" * 199 + "x",
        "é€" * 300,
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 6, 900),
        f"{generate_text(7, 40)} | {generate_text(8, 30)} | {generate_text(7, 40)}",
    ]
    assert_matches_brute_force(spark, texts, 200)


@pytest.mark.parametrize(
    "length, alphabet", [(1, "abcdefghijklmnopqrstuvwxyzé"), (9, "ab\0"), (16, "ab")]
)
def test_dense_repeats_across_many_bucket_boundaries(spark, length, alphabet):
    rng = random.Random(length)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(300))) for _ in range(40)]
    assert_matches_brute_force(spark, texts, length, suffixes_per_bucket=100)


def test_oversized_buckets_are_sorted_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MAX_BUCKETS", 3)
    assert_matches_brute_force(
        spark,
        [apply_random_edits(generate_text(1, 300), seed, 20) for seed in range(10)],
        64,
        suffixes_per_bucket=20,
    )


def test_frequent_passage_does_not_skew_buckets(spark, monkeypatch):
    bucketed_dfs = []
    original_repeated_spans = repeats._repeated_spans
    monkeypatch.setattr(
        repeats,
        "_repeated_spans",
        lambda df, windows: bucketed_dfs.append(df)
        or original_repeated_spans(df, windows),
    )
    assert_matches_brute_force(
        spark,
        ["".join(random.Random(1).choices("abcdef", k=200))] * 2000,
        200,
        suffixes_per_bucket=200,
    )
    bucket_sizes = [
        count
        for _, count in collect_sorted_rows(bucketed_dfs[0].groupBy("bucket").count())
    ]
    assert len(bucket_sizes) >= 10 and max(bucket_sizes) < 500


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    duplicate_text = generate_text(1, 60)
    unique_text = generate_text(2, 60)
    docs_df = create_df(
        spark,
        [
            (1, duplicate_text),
            (1, duplicate_text),
            (1, unique_text),
            (None, unique_text),
        ],
        DOCUMENTS_SCHEMA,
    )
    result_df = remove_duplicate_substrings(
        docs_df.withColumns(
            dict.fromkeys(["data", "spans", "version", "kept"], F.lit(7))
        )
    )
    n_bytes = len(duplicate_text.encode())
    assert collect_sorted_rows(result_df, "doc_id", "n_removed") == [
        (1, 0),
        (1, n_bytes),
        (1, n_bytes),
    ]


def test_empty_table(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force_and_uses_only_equi_joins(spark):
    data_dir = get_data_dir("sf0.001")
    texts = [
        row["text"] for row in collect_records(read_table(spark, data_dir, "documents"))
    ]
    expected = [
        (len(spans), hashlib.sha256(remaining_bytes).hexdigest())
        for spans, remaining_bytes in compute_expected_removals(texts, 200)
    ]
    result_df = repeated_passages(spark, data_dir)
    assert [
        (row["n_spans"], row["kept_sha256"]) for row in collect_records(result_df)
    ] == expected
    assert not re.search("Cartesian|NestedLoop", get_final_plan(result_df))
