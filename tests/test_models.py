"""Tests for the ML jobs: row parity with the reference SQL, holdout accuracy and data leakage."""

import inspect
import json
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pacelake.models import text
from pacelake.models.pit_stops import build_pit_stop_features
from pacelake.models.race_outcome import OPENING_LAPS, build_outcome_features
from tests.support import collect_sorted_rows, run_sql, create_df


def parametrize_on_sample(*names):
    return pytest.mark.parametrize(
        ("name", "tables"), [(name, "sample") for name in names]
    )


@pytest.fixture(scope="module")
def train_rows(folders):
    return run_sql(
        folders["sample"], "SELECT * FROM training_laps WHERE data_split = 'train'"
    ).to_pandas()


def test_pit_stop_features_do_not_leak_future_laps(awkward):
    def collect_early_features(laps_df):
        features_df = build_pit_stop_features(laps_df, awkward["track_sessions"]).where(
            "lap_number <= 3"
        )
        return collect_sorted_rows(
            features_df.withColumn("features", F.col("features").cast("string")).drop(
                "pits_next"
            )
        )

    is_future_lap = F.col("lap_number") > 3
    overrides = {
        "lap_time_ms": 1,
        "pit_out_time": "12:00",
        "compound": "WET",
        "stint": 9,
    }
    perturbed_columns = {
        name: F.when(is_future_lap, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    assert collect_early_features(
        awkward["laps"].withColumns(perturbed_columns)
    ) == collect_early_features(awkward["laps"])


def test_outcome_features_use_only_opening_laps_and_prior_seasons(awkward):
    def collect_features(laps_df):
        features_df = build_outcome_features({**awkward, "laps": laps_df}, 2024).where(
            "season = 2024"
        )
        return collect_sorted_rows(features_df.drop("finish_position", "finish_share"))

    prior_session_keys = [
        key
        for (key,) in collect_sorted_rows(
            awkward["track_sessions"].where("season < 2024"), "session_key"
        )
    ]
    known_at_prediction_time = (F.col("lap_number") <= OPENING_LAPS) | F.col(
        "session_key"
    ).isin(prior_session_keys)
    assert collect_features(
        awkward["laps"].where(known_at_prediction_time)
    ) == collect_features(awkward["laps"])


def test_text_model_ignores_held_out_labels(spark, tmp_path):
    # Synthetic posts. Only the held-out rows, which are the majority, label "fine day" as negative.
    posts = [
        (1, "fine day", "positive"),
        (2, "grim night", "negative"),
        (3, "!", "neutral"),
        (4, "fine day", "odd"),
    ]
    posts += [(5 * index, "fine day", "negative") for index in range(1, 9)]
    archive_df = create_df(
        spark, posts, "post_no bigint, post_text string, sentiment_label string"
    )
    predictions = dict(
        collect_sorted_rows(
            text.label_archive(archive_df, text.SENTIMENT, str(tmp_path)),
            "post_no",
            "sentiment",
        )
    )
    assert [predictions[post_no] for post_no in range(1, 6)] == [
        "positive",
        "negative",
        "no text",
        "positive",
        "positive",
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/confusion")) == [
        ("negative", "positive", 8)
    ]


def test_text_model_without_labels_predicts_default(spark):
    posts_df = create_df(
        spark, [("some words", None)], "cleaned_text string, language_label string"
    )
    model = text.fit_text_model(posts_df, text.LANGUAGE)
    assert collect_sorted_rows(
        text.classify(posts_df, model, text.LANGUAGE), "language"
    ) == [("unknown",)]
