"""Test the reports on small tables with hand-computed expected results."""

from datetime import timedelta

import pytest

from pacelake.plans.dashboard.races import RACE_DASHBOARD_SCHEMA, refresh_dashboard
from pacelake.plans.messages import compute_daily_delays
from pacelake.plans.timing.pits import compute_pit_time_loss, find_unmatched_stops
from pacelake.plans.timing.races import compute_season_standings
from pacelake.schemas import (
    DRIVERS,
    LAPS,
    MEETINGS,
    MESSAGES,
    PIT_STOPS,
    TRACK_SESSIONS,
)
from pacelake.sinks.serving import ServingTable
from tests.awkward_tables import BASE_TIME
from tests.support import collect_sorted_rows, create_df


@pytest.fixture
def sessions(spark):
    return create_df(
        spark,
        [(1, 9, 2024, "Race"), (2, 9, 2024, "Race"), (3, 9, 2024, "Practice")],
        TRACK_SESSIONS,
    )


def create_timing_df(spark, extra_columns, rows):
    """Create clear-track laps from (session_key, driver_number, lap_number, *extra_columns) rows in arrival order."""
    columns = ["session_key", "driver_number", "lap_number", *extra_columns]
    laps = [
        {"lap_row_id": row_id, "track_status": "1", **dict(zip(columns, row))}
        for row_id, row in enumerate(rows)
    ]
    return create_df(spark, laps, LAPS)


def test_standings_sum_race_points_and_give_ties_the_same_rank(spark, sessions):
    positions = [
        (1, 7, 1, 1),
        (1, 8, 1, 2),
        (1, 9, 1, 3),
        (2, 8, 1, 1),
        (2, 7, 1, 2),
        (3, 9, 1, 1),
    ]
    standings_df = compute_season_standings(
        create_timing_df(spark, ["lap_position"], positions),
        sessions,
        create_df(spark, [], DRIVERS),
    )
    assert collect_sorted_rows(
        standings_df, "driver_number", "races", "wins", "points", "season_rank"
    ) == [
        (7, 2, 1, 43, 1),
        (8, 2, 1, 43, 1),
        (9, 1, 0, 15, 3),
    ]


def test_pit_time_loss_is_weighted_by_stop_count_and_excludes_opening_laps(
    spark, sessions
):
    one_stop = [
        (1, 7, 1, 999, None),
        (1, 7, 2, 90, None),
        (1, 7, 3, 92, ""),
        (1, 7, 4, 121, "14:00"),
    ]
    two_stops = [
        (1, 8, 2, 80, None),
        (1, 8, 3, 100, "14:00"),
        (1, 8, 4, 102, "14:02"),
        (1, 9, 2, 500, "14:00"),
    ]
    laps_df = create_timing_df(
        spark, ["lap_time_ms", "pit_out_time"], one_stop + two_stops
    )
    meetings_df = create_df(
        spark,
        [{"meeting_key": 9, "season": 2024, "circuit_short_name": "Bel"}],
        MEETINGS,
    )
    assert collect_sorted_rows(
        compute_pit_time_loss(laps_df, sessions, meetings_df)
    ) == [("bel", 3, (30 + 20 + 22) / 3)]


def test_find_unmatched_stops_reports_each_mismatch_type(spark, sessions):
    laps_df = create_timing_df(
        spark,
        ["pit_out_time"],
        [(1, 7, 1, "14:00"), (1, 7, 2, "14:02"), (1, 7, 3, "14:04"), (1, 7, 3, "")],
    )
    stops_df = create_df(
        spark,
        [
            (1, 1, 7, 1, 20.0),
            (2, 1, 7, 3, 21.0),
            (3, 1, 7, 4, 22.0),
            (4, 3, 7, 1, 23.0),
        ],
        PIT_STOPS,
    )
    unmatched_rows = collect_sorted_rows(
        find_unmatched_stops(laps_df, stops_df, sessions),
        "lap_number",
        "pit_duration",
        "problem",
    )
    assert unmatched_rows == [
        (2, None, "untimed"),
        (3, 21.0, "unflagged"),
        (4, 22.0, "no_lap"),
    ]


def test_message_delay_is_measured_from_max_preceding_timestamp(spark):
    noon = BASE_TIME.replace(hour=12, minute=0, second=0)
    seconds_from_noon = [0, 100, 40, 39, 4_000, 0, -200_000, 4_001]
    messages = [
        (10 * index, None, noon + timedelta(seconds=seconds))
        for index, seconds in enumerate(seconds_from_noon)
    ]
    logs = {
        "laps": create_df(spark, messages[::-1], MESSAGES),
        "posts": create_df(spark, [(99, "", noon)], MESSAGES),
    }
    assert collect_sorted_rows(compute_daily_delays(logs)) == [
        ("laps", noon.date() - timedelta(days=2), 1, 1, 1, 1, 204_000.0),
        ("laps", noon.date(), 7, 2, 1, 0, 4_000.0),
        ("posts", noon.date(), 1, 0, 0, 0, 0.0),
    ]


def test_refreshing_one_season_leaves_other_seasons_unchanged(spark, awkward, tmp_path):
    target = ServingTable.in_folder(f"{tmp_path}/dashboard")
    refresh_dashboard(awkward, target, archive_season=2024)
    other_season_rows = collect_sorted_rows(
        target.read(spark, RACE_DASHBOARD_SCHEMA).filter("season <> 2024")
    )
    laps_df = awkward["laps"]
    refresh_dashboard(
        {
            **awkward,
            "laps": laps_df.withColumn("lap_time_ms", laps_df.lap_number * 0 + 7),
        },
        target,
        2024,
        [2024],
    )
    refreshed_df = target.read(spark, RACE_DASHBOARD_SCHEMA)
    assert (
        other_season_rows
        and collect_sorted_rows(refreshed_df.filter("season <> 2024"))
        == other_season_rows
    )
    assert set(
        collect_sorted_rows(refreshed_df.filter("season = 2024"), "fastest_lap_ms")
    ) == {(7,)}
