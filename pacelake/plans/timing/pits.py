"""Pit stop analytics: team rankings, time loss per stop and record reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacelake.operators.joins import lookup
from pacelake.operators.summaries import lower_median
from pacelake.plans.timing.circuits import get_race_circuits
from pacelake.plans.timing.laps import (
    LAP_KEY,
    RUN_KEY,
    deduplicate_drivers,
    is_clear_lap,
    is_pit_out_lap,
    get_race_laps,
    get_race_sessions,
)


def get_latest_pit_durations(pit_stops: DataFrame) -> DataFrame:
    """Return the latest non-null ``pit_duration`` for each lap. A later null does not overwrite it."""
    timed_stops = pit_stops.filter(
        F.col("lap_number").isNotNull() & F.col("pit_duration").isNotNull()
    )
    return timed_stops.groupBy(*LAP_KEY).agg(
        F.max_by("pit_duration", "pit_row_id").alias("pit_duration")
    )


def rank_teams_by_pit_duration(
    pit_stops: DataFrame, sessions: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Rank each season's teams by median race pit stop duration, which is robust to outliers."""
    stops = lookup(
        get_latest_pit_durations(pit_stops),
        get_race_sessions(sessions),
        ["session_key"],
        "inner",
    )
    stops = lookup(
        stops,
        deduplicate_drivers(drivers).dropna(subset=["constructor"]),
        ["driver_number"],
        "inner",
    )
    return lower_median(stops, ["season", "constructor"], "pit_duration").select(
        "season",
        "constructor",
        F.col("count").alias("stops"),
        F.col("minimum").alias("fastest_seconds"),
        F.col("median").alias("median_seconds"),
        F.rank()
        .over(Window.partitionBy("season").orderBy("median"))
        .alias("season_rank"),
    )


def compute_pit_time_loss(
    laps: DataFrame, sessions: DataFrame, meetings: DataFrame
) -> DataFrame:
    """Compute the mean time lost on pit-out laps per circuit, relative to the car's other laps in the same race.

    Only laps on a clear track are used, excluding opening laps, to isolate the effect of the stop.
    """
    lap_time = F.col("lap_time_ms")
    flagged_laps = laps.withColumns({"pits": is_pit_out_lap(), "clear": is_clear_lap()})
    runs = (
        get_race_laps(flagged_laps, sessions, "lap_time_ms", "pits", "clear")
        .filter("clear")
        .groupBy(*RUN_KEY)
        .agg(
            F.count_if("pits").alias("stops"),
            (
                F.avg(F.when(F.col("pits"), lap_time))
                - F.avg(F.when(~F.col("pits"), lap_time))
            ).alias("loss"),
        )
    )
    return (
        lookup(
            runs.dropna(),
            get_race_circuits(sessions, meetings),
            ["session_key"],
            "inner",
        )
        .groupBy("circuit")
        .agg(
            F.sum("stops").alias("stops"),
            (F.sum(F.col("loss") * F.col("stops")) / F.sum("stops")).alias(
                "avg_loss_ms"
            ),
        )
    )


def find_unmatched_stops(
    laps: DataFrame, pit_stops: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return race stops where timing rows and pit lane records disagree, with the reason in ``problem``.

    The lap event feed takes its pit flag from timing rows and its pit time from pit lane records. A stop is
    ``untimed`` if it has no duration, ``unflagged`` if its lap has no pit flag, and ``no_lap`` if no lap matches.
    """
    pit_flags = get_race_laps(
        laps.withColumn("pits", is_pit_out_lap()), sessions, "pits"
    )
    stops = lookup(
        get_latest_pit_durations(pit_stops),
        get_race_sessions(sessions),
        ["session_key"],
        "left_semi",
    )
    is_pit = F.col("pits")
    is_timed = F.col("pit_duration").isNotNull()
    reason = (
        F.when(is_pit.isNull(), "no_lap")
        .when(is_pit & ~is_timed, "untimed")
        .when(is_timed & ~is_pit, "unflagged")
    )
    joined = pit_flags.join(stops, list(LAP_KEY), "full").select(
        *LAP_KEY, "pit_duration", reason.alias("problem")
    )
    return joined.dropna(subset=["problem"])
