import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pacelake.llm.components import connected_components
from pacelake.llm.corpus import read_table
from pacelake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from pacelake.llm.queries import near_duplicate_documents
from pacelake.llm.signatures import SYMBOL, HammingIndex
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    apply_random_edits,
    generate_text,
    collect_records,
    generate_words,
    split_words,
)
from tests.support import get_data_dir, collect_sorted_rows, session_settings, create_df


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def cluster_by_brute_force(texts, shingle_size, threshold_percent):
    def get_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = list(map(get_shingles, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    roots = find_component_roots(
        range(len(shingle_sets)),
        [
            (i, j)
            for (i, a), (j, b) in pairs
            if a and 100 * len(a & b) >= threshold_percent * len(a | b)
        ],
    )
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def collect_components(df):
    return collect_sorted_rows(df, "doc_id", "n_shingles", "component_id", "kept")


@pytest.mark.parametrize(
    "index", [HammingIndex(33), HammingIndex(11, 48, 4, 0), HammingIndex(20, 64, 8, 2)]
)
def test_all_signatures_within_the_radius_share_a_key(spark, index):
    rng = np.random.default_rng(0)
    signatures = np.tile(
        rng.integers(1 << index.bits, size=index.hashes).astype(SYMBOL), (102, 1)
    )
    signatures[1, np.arange(index.radius) * index.hashes // index.radius] ^= 1
    for signature in signatures[2:-1]:
        signature[rng.choice(index.hashes, index.radius, replace=False)] ^= 1
    signatures[-1] ^= 1
    entries = collect_sorted_rows(
        index.entries(
            create_df(
                spark,
                list(enumerate(map(bytes, signatures))),
                "doc_id bigint, signature binary",
            )
        )
    )
    first_doc_keys = {key for doc_id, key in entries if doc_id == 0}
    assert {doc_id for doc_id, key in entries if key in first_doc_keys} == set(
        range(101)
    )


def test_signatures_estimate_jaccard_similarity():
    index = HammingIndex.for_similarity(0.8)
    rng = np.random.default_rng(0)
    distances = []
    for _ in range(200):
        shingles = rng.integers(1 << 64, size=2000, dtype=np.uint64)
        first, second = (
            np.frombuffer(index.signature(subset), SYMBOL)
            for subset in (shingles[:1800], shingles[200:])
        )
        distances.append((first != second).sum())
    assert np.mean(distances) == pytest.approx(0.2 * index.hashes, rel=0.06)
    assert max(distances) <= index.radius


@pytest.mark.parametrize("links_per_task", [10, 10_000])
def test_connected_components_handles_chains_stars_and_duplicate_edges(
    spark, links_per_task
):
    nodes = random.Random(0).sample(range(-100, 200), 160)
    edges = [
        *zip(nodes[:80], nodes[1:81]),
        *((999, leaf) for leaf in nodes[90:]),
        (nodes[85], nodes[85]),
    ]
    components_df = connected_components(
        create_df(spark, edges * 2, "a bigint, b bigint"), links_per_task
    )
    assert collect_sorted_rows(components_df) == sorted(
        item
        for item in find_component_roots([*nodes, 999], edges).items()
        if item[0] != item[1]
    )


def test_single_task_receives_only_edges_remaining_after_contraction(
    spark, monkeypatch
):
    star_edges = [(hub, hub + offset) for hub in (0, 100) for offset in range(1, 50)]
    edges_df = create_df(spark, [*star_edges, (49, 149)], "a bigint, b bigint")
    map_in_arrow = type(edges_df).mapInArrow
    captured_edges = []

    def spy_map_in_arrow(df, *args):
        captured_edges.extend(collect_sorted_rows(df, "a", "b"))
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(edges_df), "mapInArrow", spy_map_in_arrow)
    assert collect_sorted_rows(connected_components(edges_df)) == [
        (node, 0) for node in [*range(1, 50), *range(100, 150)]
    ]
    assert captured_edges == [(100, 0)]


def test_handles_edge_case_texts_and_pair_exactly_at_threshold(spark):
    words = generate_words(1, 39)
    long_text = generate_text(2, 60_000)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "One two",
        "one\x0bTWO",
        "two one",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "a a a a a",
        "a a a",
    ]
    texts += [
        " ".join(words[:22]),
        " ".join(words[:19]),
        " ".join(words[20:]),
        " ".join(words[20:36]),
    ]
    texts += [long_text, apply_random_edits(long_text, 3, 500)]
    expected = cluster_by_brute_force(texts, 3, 85)
    assert [row[2] for row in expected[13:]] == [13, 13, 15, 16, 17, 17]
    assert (
        collect_components(
            find_near_duplicate_groups(create_documents_df(spark, texts), 3, 0.85)
        )
        == expected
    )


def test_dense_clusters_near_threshold_match_brute_force_when_split_into_blocks(spark):
    base_text = generate_text(1, 150)
    boilerplate = generate_text(2, 100)
    texts = [apply_random_edits(base_text, seed, 1 + seed % 4) for seed in range(150)]
    texts += [
        f"{boilerplate} {generate_text(seed, 10 + seed % 40)}"
        for seed in range(100, 180)
    ]
    texts += [apply_random_edits(text, 999, 1) for text in texts[::7]]
    random.Random(0).shuffle(texts)
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.pacelake.maxBroadcastBytes": "0",
    }
    with session_settings(spark, no_broadcast_conf):
        actual = collect_components(
            find_near_duplicate_groups(
                create_documents_df(spark, texts), shingles_per_block=6000
            )
        )
    assert actual == cluster_by_brute_force(texts, 5, 80)
    assert 20 < sum(row[3] for row in actual) < len(texts) - 100


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    docs_df = create_df(
        spark,
        [
            (5, text),
            (5, text),
            (7, apply_random_edits(text, 1, 1)),
            (8, None),
            (9, None),
            (None, "no id"),
        ],
        DOCUMENTS_SCHEMA,
    )
    conflicting_columns = dict.fromkeys(
        ["version", "carried", "kept", "signature"], F.lit("mine")
    )
    result_df = drop_near_duplicates(docs_df.withColumns(conflicting_columns))
    assert result_df.columns == ["doc_id", "text", *conflicting_columns]
    assert collect_sorted_rows(result_df) == [
        (doc_id, doc_text, *["mine"] * 4)
        for doc_id, doc_text in [(5, text), (8, None), (9, None)]
    ]


def test_empty_table(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.001")
    texts = [
        row["text"] for row in collect_records(read_table(spark, data_dir, "documents"))
    ]
    assert collect_components(
        near_duplicate_documents(spark, data_dir)
    ) == cluster_by_brute_force(texts, 3, 85)
