"""Test physical plan properties that query results on small tables would not reveal."""

import re

import pytest

from pacelake.catalog import discover_queries
from pacelake.operators.joins import BROADCAST_CONF_KEY
from pacelake.plans.history.session_files import get_latest_files
from pacelake.plans.timing.feed import lap_events
from tests.support import get_final_plan, session_settings


@pytest.fixture
def plan_of(spark, folders):
    return lambda name: get_final_plan(
        discover_queries()[name](spark, folders["awkward"])
    )


@pytest.mark.parametrize("name", ["post_text_clean", "post_lexicon_sentiment"])
def test_text_queries_use_no_python_udfs_joins_or_aggregations(plan_of, name):
    assert not re.search("Python|Join|Aggregate\\(", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "race_classification",
        "post_arrival_gaps",
        "session_backfill_plan",
        "message_delay_report",
    ],
)
def test_windows_avoid_single_partition_shuffle(plan_of, name):
    plan = plan_of(name)
    assert "Window" in plan and "SinglePartition" not in plan


def test_top_hashtags_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan_of("hashtag_daily_top"))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("circuit_altitudes")
    assert "EqualTo(data_split,train)" in plan
    assert (
        "ReadSchema: struct<data_split:string,circuit:string,altitude:double>" in plan
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1000000"])
def test_get_latest_files_avoids_sorting_file_content(spark, awkward, broadcast_bytes):
    broadcast_conf = dict.fromkeys(
        [BROADCAST_CONF_KEY, "spark.sql.autoBroadcastJoinThreshold"], broadcast_bytes
    )
    with session_settings(spark, broadcast_conf):
        assert "Sort" not in get_final_plan(
            get_latest_files(awkward["session_messages"])
        )


def test_laps_and_results_are_exploded_in_one_pass(plan_of):
    assert plan_of("lap_stats_with_results").count("Generate posexplode") == 1


def test_lap_events_push_session_key_range_down_to_scan(spark, awkward):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        [scan] = [
            line
            for line in get_final_plan(lap_events(awkward, 2024)).splitlines()
            if "/laps.parquet" in line
        ]
    assert (
        "GreaterThanOrEqual(session_key" in scan
        and "LessThanOrEqual(session_key" in scan
    )
