import itertools
import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from pacelake.llm.corpus import read_table
from pacelake.llm.crf import ChainCrf, forward_backward
from pacelake.llm.queries import toxicity_scores
from pacelake.llm.token_features import Tokens
from pacelake.llm.toxicity import (
    SPANS_TYPE,
    ToxicityModel,
    drop_toxic,
    build_calibration_features,
    score_toxicity,
)
from pacelake.llm.toxicity_training import calibrate, fit_tagger, fit_toxicity
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    generate_text,
    collect_records,
    generate_words,
)
from tests.support import get_data_dir, collect_sorted_rows, create_df

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic toxic words for these tests.
INSULTS = ("zorgle", "quaxnik", "yibberjay")


def make_toxic_text(seed):
    words = generate_words(seed, 60)
    rng = random.Random(seed)
    for position in rng.sample(range(60), 3):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(seed) if seed % 8 == 0 else generate_text(seed, 60)
        for seed in range(240)
    ]
    labels = [(seed, int(seed % 8 == 0)) for seed in range(240)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (240, 0),
        (999, 1),
    ]
    return fit_toxicity(
        create_documents_df(spark, [*texts, None]),
        create_df(spark, labels, LABELS_SCHEMA),
    )


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 2.5])
def test_forward_backward_matches_brute_force(coupling):
    scores = np.random.default_rng(0).normal(0, 2, 11)
    linked = ~np.isin(np.arange(11), [0, 4, 5])
    label_sequences = np.array(list(itertools.product([0, 1], repeat=11)))
    pairs = label_sequences * np.roll(label_sequences, 1, axis=1) * linked
    weights = np.exp(label_sequences @ scores + coupling * pairs.sum(axis=1))
    unary_marginals, pairwise_marginals, log_partition = forward_backward(
        scores, linked, coupling
    )
    assert unary_marginals == pytest.approx(weights @ label_sequences / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())
    assert log_partition.sum() == pytest.approx(np.log(weights.sum()))


def test_forward_backward_is_stable_on_long_chains_with_extreme_scores():
    scores = np.random.default_rng(0).choice([-900.0, 0.0, 900.0], 200_000)
    unary_marginals, _, _ = forward_backward(scores, np.arange(len(scores)) > 0, 8.0)
    assert unary_marginals[scores > 0] == pytest.approx(1) and unary_marginals[
        scores < 0
    ] == pytest.approx(0)


def test_crf_disambiguates_token_using_adjacent_token():
    chains = [([1, 2], [True, True]), ([3, 2], [False, False])] * 50
    features, labels = (np.concatenate(column) for column in zip(*chains))
    linked = np.arange(len(labels)) % 2 == 1
    crf = ChainCrf.fit(features[:, None], linked, labels, np.ones(len(labels)), 4)
    assert crf.marginals(features[:4, None], linked[:4]).round().tolist() == [
        1,
        1,
        0,
        0,
    ]


def test_tokens_have_code_point_offsets_and_ignore_case():
    tokens = Tokens.of(["😀 Été, 42!", None, "", "éTÉ"])
    assert (tokens.borders.tolist(), tokens.start.tolist(), tokens.end.tolist()) == (
        [0, 2, 2, 2, 3],
        [2, 7, 0],
        [5, 9, 3],
    )
    assert (
        tokens.features[0].tolist()
        == tokens.features[2].tolist()
        != tokens.features[1].tolist()
    )


def test_tagger_learns_phrases_from_annotated_spans(spark):
    def make_annotated_row(seed):
        prefix = f"{generate_text(seed, 20)} "
        return f"{prefix}zorgle face {generate_text(-seed, 20)}", [
            {"start": len(prefix), "end": len(prefix) + 11}
        ]

    rows = [
        *map(make_annotated_row, range(1, 40)),
        (generate_text(50, 500), []),
        (None, None),
        ("", [{"start": 3, "end": 9}]),
    ]
    tagger = fit_tagger(create_df(spark, rows, f"text string, spans {SPANS_TYPE}"))
    assert ToxicityModel(tagger).judge(["bake Zorgle Face limo"])[-1].to_pylist() == [
        [{"start": 5, "end": 16}]
    ]


def test_model_learns_toxic_spans_from_document_labels(spark, model):
    texts = [
        make_toxic_text(1000),
        f"{generate_text(1, 100_000)} {make_toxic_text(1001)}",
        generate_text(2, 100_000),
        generate_text(1002, 60),
    ]
    results = collect_records(score_toxicity(create_documents_df(spark, texts), model))
    assert [row["score"] >= 0.3 for row in results] == [True, True, False, False]
    for text, row in zip(texts, results):
        flagged_text = " ".join(
            text[span["start"] : span["end"]] for span in row["spans"]
        )
        assert flagged_text.split() == [
            word for word in text.split() if word in INSULTS
        ]


def test_calibration_is_robust_to_toxic_labels_without_toxic_words(spark):
    def compute_calibrated_scores(rows):
        weights = calibrate(
            create_df(spark, rows, "label int, peak_toxic double, n_tokens bigint")
        )
        return 1 / (
            1
            + np.exp(
                -build_calibration_features(np.array([0.0, 1.0, 4.0]), np.full(3, 199))
                @ weights
            )
        )

    noise_free_rows = (
        [(0, 0.0, 199)] * 2000 + [(0, 1.0, 199)] * 30 + [(1, 4.0, 199)] * 300
    )
    noisy_scores = compute_calibrated_scores(noise_free_rows + [(1, 0.0, 199)] * 40)
    assert noisy_scores == pytest.approx(
        compute_calibrated_scores(noise_free_rows), abs=0.02
    )
    assert noisy_scores[1] < 0.1 and noisy_scores[2] > 0.9


def test_score_is_independent_of_other_texts_in_batch(model):
    text = make_toxic_text(7)
    assert (
        model.judge([text])[0][0]
        == model.judge([make_toxic_text(8), None, text, "zorgle"])[0][2]
    )


def test_scores_edge_case_rows_and_preserves_conflicting_columns(spark, model):
    docs_df = create_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "?!"),
            (None, "bake"),
            (4, "limo"),
            (4, "limo"),
            (5, make_toxic_text(5)),
        ],
        DOCUMENTS_SCHEMA,
    )
    assert [row["score"] for row in collect_records(score_toxicity(docs_df, model))][
        :3
    ] == [0, 0, 0]
    conflicting_df = docs_df.withColumns(
        dict.fromkeys(["score", "carried", "spans"], F.lit("mine"))
    )
    assert collect_sorted_rows(
        drop_toxic(conflicting_df, model)
    ) == collect_sorted_rows(conflicting_df.filter("doc_id is distinct from 5"))
    assert score_toxicity(docs_df.limit(0), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_model_trained_without_toxic_examples_scores_near_zero(spark, labels):
    model = fit_toxicity(
        create_documents_df(spark, [generate_text(1, 30), None][: len(labels)]),
        create_df(spark, labels, LABELS_SCHEMA),
    )
    assert model.judge([make_toxic_text(1)])[0][0] < 0.01


def test_query_precision_and_recall_on_held_out_documents(spark):
    data_dir = get_data_dir("sf0.01")
    labels_by_id = dict(
        collect_sorted_rows(read_table(spark, data_dir, "labels"), "doc_id", "toxic")
    )
    rows = collect_records(toxicity_scores(spark, data_dir))
    assert len(rows) == read_table(spark, data_dir, "documents").count()
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in rows
    )
    outcomes = [
        (labels_by_id[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels_by_id
    ]
    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_positives / (true_positives + false_negatives) >= 0.8
        and true_positives / (true_positives + false_positives) >= 0.8
    )
