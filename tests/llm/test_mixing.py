import json
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from pacelake.llm import mixing
from pacelake.llm.corpus import read_table, word_count
from pacelake.llm.mixing import (
    Shares,
    TemperatureWeights,
    mix_to_targets,
    rake,
    topic_by_phrases,
)
from pacelake.llm.queries import balanced_mixture
from tests.llm.texts import create_documents_df, collect_records, uses_python_udf
from tests.support import get_data_dir, collect_sorted_rows, create_df

DOCS_SCHEMA = "doc_id bigint, text string, source string, lang string"


def compute_raked_probabilities(spark, tokens, targets, token_share, **options):
    indices = list(product(*map(range, tokens.shape)))
    cells = [
        (json.dumps(list(map(str, index))), int(tokens[index])) for index in indices
    ]
    result = rake(
        create_df(spark, cells, "cell string, tokens bigint"),
        targets,
        token_share,
        **options,
    )
    probabilities = dict(collect_sorted_rows(result, "cell", "probability"))
    return np.array([probabilities.get(cell, 0) for cell, _ in cells]).reshape(
        tokens.shape
    )


def test_raking_matches_reference_when_no_cell_is_saturated(spark):
    tokens = np.random.default_rng(0).integers(100, 1000, (3, 2, 2))
    topic_weights = tokens.sum(axis=(0, 1)) ** 0.5
    shares = [
        np.array([0.5, 0.3, 0.2]),
        np.array([0.25, 0.75]),
        topic_weights / topic_weights.sum(),
    ]
    weights = tokens.astype(float)
    for axis in list(range(3)) * 100:
        marginals = weights.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        weights *= (
            0.1 * tokens.sum() * shares[axis].reshape(marginals.shape) / marginals
        )
    targets = [
        Shares({"0": 5, "1": 3, "absent": 9}, otherwise=2),
        Shares({"0": 0.25, "1": 0.75}),
        TemperatureWeights(0.5),
    ]
    assert (weights < tokens).all()
    assert compute_raked_probabilities(spark, tokens, targets, 0.1) == pytest.approx(
        weights / tokens, rel=1e-3
    )


def test_raking_compensates_for_saturated_cell(spark):
    tokens = np.array([[7000, 1400], [1400, 200]])
    probabilities = compute_raked_probabilities(
        spark, tokens, [TemperatureWeights(0), TemperatureWeights(0)], 0.24
    )
    assert probabilities.max() == probabilities[1, 1] == 1
    assert [
        *(probabilities * tokens).sum(axis=0),
        *(probabilities * tokens).sum(axis=1),
    ] == pytest.approx([1200] * 4, rel=2e-3)


def test_job_count_per_sweep_is_bounded(spark):
    sc = spark.sparkContext
    tokens = np.random.default_rng(0).integers(100, 1000, (3, 2, 2))

    def count_jobs(sweeps):
        sc.setLocalProperty("spark.jobGroup.id", f"{sweeps} sweeps")
        try:
            compute_raked_probabilities(
                spark,
                tokens,
                [TemperatureWeights(0)] * 3,
                0.1,
                tolerance=0,
                max_sweeps=sweeps,
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(f"{sweeps} sweeps"))

    assert 0 < count_jobs(3) - count_jobs(2) <= tokens.ndim + 3


def test_join_fallback_applies_only_above_window_limit_and_preserves_probabilities(
    spark, monkeypatch
):
    tokens = np.random.default_rng(0).integers(100, 1000, (5, 2))
    targets = [TemperatureWeights(0.5), TemperatureWeights(0)]
    join_keys, original_lookup = [], mixing.lookup
    monkeypatch.setattr(
        mixing,
        "lookup",
        lambda *args: join_keys.append(args[2]) or original_lookup(*args),
    )
    window_result = compute_raked_probabilities(
        spark, tokens, targets, 0.5, max_sweeps=2, cells_per_window=5
    )
    assert join_keys.count(["value"]) == 0
    assert compute_raked_probabilities(
        spark, tokens, targets, 0.5, max_sweeps=2, cells_per_window=4
    ) == pytest.approx(window_result, rel=1e-12)
    assert join_keys.count(["value"]) == 2


def test_raking_warns_when_not_converged(spark, caplog):
    cells = create_df(
        spark,
        [('["a","x"]', 900), ('["a","y"]', 50), ('["b","y"]', 50)],
        "cell string, tokens bigint",
    )
    rake(cells, [TemperatureWeights(0), TemperatureWeights(0)], 0.05, max_sweeps=1)
    assert "still moved after 1 sweeps" in caplog.text


def test_sample_meets_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            "w " * rng.randint(1, 30),
            *rng.choices(["web", "books", None], [6, 2, 2]),
            rng.choice("aab"),
        )
        for doc_id in range(20_000)
    ]
    docs = create_df(spark, rows, DOCS_SCHEMA)
    targets = {
        "source": Shares({"web": 2, "books": 1, None: 1}),
        "lang": TemperatureWeights(0),
    }
    result = mix_to_targets(docs, targets, token_share=0.4)
    sampled_rows = collect_records(result)
    token_counts = Counter()
    for row in sampled_rows:
        token_counts.update(
            {row["source"]: row["n_tokens"], row["lang"]: row["n_tokens"]}
        )
    budget = 0.4 * sum(len(row[1].split()) for row in rows)
    expected_shares = {"web": 0.5, "books": 0.25, None: 0.25, "a": 0.5, "b": 0.5}
    assert {
        value: count / budget for value, count in token_counts.items()
    } == pytest.approx(expected_shares, abs=0.02)
    assert collect_records(
        mix_to_targets(docs.repartition(3), targets, 0.4).drop("probability")
    ) == collect_records(result.drop("probability"))
    assert not uses_python_udf(result)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a b", None, None),
        (1, None, None, None),
        (2, "", None, None),
        *[(3, "w " * 100_000, "s", "")] * 2,
    ]
    docs = create_df(spark, [*rows, (4, " ", "no tokens", None)], DOCS_SCHEMA)
    docs = docs.withColumns(
        dict.fromkeys(["cell", "tokens", "probability"], F.lit("mine"))
    )
    full_sample = mix_to_targets(
        docs,
        {"source": TemperatureWeights(1), "cell": TemperatureWeights(1)},
        token_share=1,
    )
    assert collect_sorted_rows(full_sample, "doc_id", "text", "source", "lang") == rows
    assert collect_sorted_rows(full_sample, "n_tokens", "tokens") == [
        (count, "mine") for count in (0, 0, 2, 100_000, 100_000)
    ]
    assert mix_to_targets(docs, {"source": Shares({"absent": 1})}).count() == 0


def test_empty_table(spark):
    assert (
        mix_to_targets(
            create_df(spark, [], DOCS_SCHEMA), {"source": TemperatureWeights(0.5)}
        ).count()
        == 0
    )


def test_assigns_first_matching_topic(spark):
    topic = topic_by_phrases({"tyres": ["soft", "hard"], "weather": ["rain"]}).alias(
        "topic"
    )
    docs = create_documents_df(spark, ["rain on hard tyres", "rain", "sun", None])
    assert [row["topic"] for row in collect_records(docs.select("doc_id", topic))] == [
        "tyres",
        "weather",
        "general",
        "general",
    ]


def test_query_samples_half_of_tokens_and_upweights_low_resource_languages(spark):
    data_dir = get_data_dir("sf0.1")
    input_tokens = dict(
        collect_sorted_rows(
            read_table(spark, data_dir, "documents")
            .groupBy("lang")
            .agg(F.sum(word_count()))
        )
    )
    sampled_tokens = dict(
        collect_sorted_rows(
            balanced_mixture(spark, data_dir).groupBy("lang").sum("n_tokens")
        )
    )
    scale = (
        sum(input_tokens.values())
        / 2
        / sum(count**0.7 for count in input_tokens.values())
    )
    assert sampled_tokens == pytest.approx(
        {lang: count**0.7 * scale for lang, count in input_tokens.items()}, rel=0.1
    )
