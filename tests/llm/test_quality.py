import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pacelake.llm.corpus import read_table
from pacelake.llm.quality import (
    QualityRule,
    apply_cutoffs,
    binomial_cdf,
    calibrate_cutoffs,
    evaluate_quality,
)
from pacelake.llm.queries import quality_verdicts
from tests.llm.texts import generate_text, collect_records, split_words
from tests.support import get_data_dir, collect_sorted_rows, create_df

DOCS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, quality int"
SIGNALS_SCHEMA = (
    "doc_id bigint, stratum string, n_words bigint, n_repeat_words bigint, noise double"
)
BASE_SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_binomial_cdf_matches_exact_values():
    pmf = [
        math.comb(60, count) * 0.05**count * 0.95 ** (60 - count) for count in range(61)
    ]
    assert binomial_cdf(60, 0.05) == pytest.approx(
        [sum(pmf[: count + 1]) for count in range(61)], rel=1e-9
    )
    assert binomial_cdf(0, 0.05).tolist() == [1]


def test_signals_match_reference_on_edge_case_rows(spark):
    phrase = generate_text(1, 9)
    texts = [
        None,
        "",
        " \n\r\n",
        "a\xa0b\x1cc 😀#\x0b<",
        "x\nx\r\nx\n \n \nx",
        "w " * 8,
        "w " * 9,
        generate_text(2, 19),
        generate_text(2, 20),
    ]
    texts += [
        f"{phrase} {generate_text(3, 42)} {phrase}",
        f"{phrase} {generate_text(3, 41)} {phrase}",
        generate_text(4, 50_000) * 2,
    ]
    rows = (
        [(doc_id, text, None) for doc_id, text in enumerate(texts)]
        + [(99, "twice", "en")] * 2
        + [(None, "no id", "")]
    )
    docs_df = create_df(spark, rows, DOCS).withColumns(
        dict.fromkeys(["kept", "stratum", "n_words", "version"], F.lit("mine"))
    )
    results = collect_records(
        evaluate_quality(
            docs_df, create_df(spark, [(8, 1), (8, 0), (9, None), (None, 1)], LABELS)
        )
    )
    assert [tuple(row[name] for name in BASE_SIGNAL_COLUMNS) for row in results] == [
        compute_expected_signals(row[1]) for row in rows
    ]
    assert [row["doc_id"] for row in results if row["kept"]] == [8, 9]


def test_cutoffs_bound_false_rejection_rate_in_every_stratum(spark):
    """Noise is uniform for good documents, so a cutoff c has a true false rejection rate of 1 - c.

    Noise for bad documents overlaps that range, which could push calibration towards too low a cutoff.
    """
    rng = random.Random(0)
    strata = [None, *map(str, range(19))]
    samples = [(stratum, 1, rng.random()) for stratum in strata for _ in range(600)]
    samples += [
        (stratum, 0, rng.uniform(0.7, 1)) for stratum in strata for _ in range(600)
    ]
    samples += [("few labels", 1, 0.1 + i / 1000) for i in range(20)] + [
        ("few labels", 0, 0.9)
    ]
    signals_df = create_df(
        spark,
        [
            (doc_id, sample[0], 50, 0, sample[2])
            for doc_id, sample in enumerate(samples)
        ],
        SIGNALS_SCHEMA,
    )
    labels_df = create_df(
        spark, [(doc_id, sample[1]) for doc_id, sample in enumerate(samples)], LABELS
    )
    cutoffs = collect_records(
        calibrate_cutoffs(
            signals_df, labels_df, [QualityRule("noise", "noise", 0.1)], error_rate=0.05
        ),
        "stratum",
    )
    assert {row["stratum"] for row in cutoffs} == set(strata)
    for row in cutoffs:
        assert 0.9 <= row["cutoff"] < 0.98
        assert row["good_rejected"] == sum(
            sample[:2] == (row["stratum"], 1) and sample[2] > row["cutoff"]
            for sample in samples
        )
        assert (
            row["p_value"] == binomial_cdf(600, 0.1)[row["good_rejected"]] <= 0.05 / 21
        )


def test_value_equal_to_cutoff_passes(spark):
    signals_df = create_df(
        spark,
        [(0, None, 50, 0, 0.25), (1, None, 50, 0, 0.251), (2, "other", 50, 0, 0.9)],
        SIGNALS_SCHEMA,
    )
    cutoffs_df = create_df(
        spark, [(None, "noise", 0.25)], "stratum string, rule string, cutoff double"
    )
    result_df = apply_cutoffs(
        signals_df, cutoffs_df, [QualityRule("noise", "noise", 0.1)]
    )
    assert collect_sorted_rows(result_df, "doc_id", "kept", "failed_rules") == [
        (0, True, []),
        (1, False, ["noise"]),
        (2, True, []),
    ]


def test_empty_tables(spark):
    assert (
        evaluate_quality(
            create_df(spark, [], DOCS), create_df(spark, [], LABELS)
        ).count()
        == 0
    )


def test_query_rejects_low_quality_and_keeps_good_documents(spark):
    data_dir = get_data_dir("sf0.01")
    docs = collect_records(read_table(spark, data_dir, "documents"))
    results = collect_records(quality_verdicts(spark, data_dir))
    assert [tuple(row[name] for name in BASE_SIGNAL_COLUMNS) for row in results] == [
        compute_expected_signals(doc["text"]) for doc in docs
    ]
    labels_by_id = dict(
        collect_sorted_rows(read_table(spark, data_dir, "labels"), "doc_id", "quality")
    )
    outcomes = Counter(
        (labels_by_id.get(row["doc_id"]), row["kept"])
        for row in results
        if not row["base_failed"]
    )
    assert outcomes[1, False] <= 0.02 * outcomes[1, True] and outcomes[0, False] >= 5
