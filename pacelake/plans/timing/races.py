"""Race results derived from laps: finishing order, standings, tyre strategies and form."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacelake.functions.numbers import positive_or_null
from pacelake.functions.times import time_or_null
from pacelake.operators.joins import lookup
from pacelake.operators.ordered import with_preceding_sum
from pacelake.plans.features.averages import DEFAULT_AVERAGES
from pacelake.plans.timing.circuits import get_race_circuits
from pacelake.plans.timing.laps import (
    RUN_KEY,
    deduplicate_drivers,
    first_compound,
    get_race_laps,
    get_race_sessions,
)
from pacelake.workspace import materialize

# Championship points for the first ten places.
POINTS = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)


def _lap_number_with_position() -> Column:
    """Return the lap number if the lap has a known position, otherwise null."""
    return F.when(F.col("lap_position") > 0, F.col("lap_number"))


def _with_finish_position(runs: DataFrame) -> DataFrame:
    """Add ``finish_position``, ranking by most laps, then last position. Each window partition has one row per car."""
    rank_window = Window.partitionBy("session_key").orderBy(
        F.desc("last_lap"), F.asc_nulls_last("last_position"), "driver_number"
    )
    return runs.withColumn("finish_position", F.row_number().over(rank_window))


def summarise_runs(laps: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate race laps to one row per race and car, with ``last_lap``, ``finish_position`` and ``extra_aggs``."""
    runs = laps.groupBy(*RUN_KEY, "season").agg(
        F.max("lap_number").alias("last_lap"),
        F.max_by("lap_position", _lap_number_with_position()).alias("last_position"),
        *extra_aggs
    )
    return _with_finish_position(runs)


def classify_races(
    laps: DataFrame, sessions: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Return the finishing order of every race, with each driver's places gained and best lap."""
    runs = summarise_runs(
        get_race_laps(laps, sessions, "lap_position", "lap_time_ms"),
        F.min_by("lap_position", _lap_number_with_position()).alias("first_position"),
        F.min(positive_or_null("lap_time_ms")).alias("best_lap_ms"),
    )
    places_gained = (F.col("first_position") - F.col("finish_position")).alias(
        "places_gained"
    )
    return lookup(runs, deduplicate_drivers(drivers), ["driver_number"]).select(
        *RUN_KEY,
        "driver",
        "constructor",
        "last_lap",
        "finish_position",
        places_gained,
        "best_lap_ms"
    )


def compute_season_standings(
    laps: DataFrame, sessions: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Rank each season's drivers by points, then wins, then podiums. Each window partition has one row per driver."""
    results = summarise_runs(get_race_laps(laps, sessions, "lap_position"))
    position = F.col("finish_position")
    rank_window = Window.partitionBy("season").orderBy(
        F.desc("points"), F.desc("wins"), F.desc("podiums")
    )
    standings = (
        results.groupBy("season", "driver_number")
        .agg(
            F.count("*").alias("races"),
            F.count_if(position == 1).alias("wins"),
            F.count_if(position <= 3).alias("podiums"),
            F.sum(F.coalesce(F.get(F.lit(list(POINTS)), position - 1), F.lit(0))).alias(
                "points"
            ),
        )
        .withColumn("season_rank", F.rank().over(rank_window))
    )
    return lookup(
        standings, deduplicate_drivers(drivers).drop("last_name"), ["driver_number"]
    )


def compute_strategy_outcomes(
    laps: DataFrame, sessions: DataFrame, meetings: DataFrame
) -> DataFrame:
    """Compute runs, wins and mean finishing position per circuit and compound sequence, such as ``SOFT>HARD``."""
    stints = (
        get_race_laps(laps, sessions, "lap_position", "stint", "compound")
        .groupBy(*RUN_KEY, "stint")
        .agg(
            first_compound().alias("compound"),
            F.max("lap_number").alias("last_lap"),
            F.max(_lap_number_with_position()).alias("last_placed_lap"),
            F.max_by("lap_position", _lap_number_with_position()).alias(
                "last_position"
            ),
        )
    )
    ordered_stints = F.sort_array(
        F.collect_list(
            F.when(F.col("stint").isNotNull(), F.struct("stint", "compound"))
        )
    )
    runs = stints.groupBy(*RUN_KEY).agg(
        F.array_join(ordered_stints["compound"], ">").alias("strategy"),
        F.max("last_lap").alias("last_lap"),
        F.max_by("last_position", "last_placed_lap").alias("last_position"),
    )
    race_circuits = get_race_circuits(sessions, meetings)
    return (
        lookup(
            _with_finish_position(runs).filter(F.col("strategy") != ""),
            race_circuits,
            ["session_key"],
            "inner",
        )
        .groupBy("circuit", "strategy")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("finish_position") == 1).alias("wins"),
            F.avg("finish_position").alias("avg_finish"),
        )
    )


def compute_pre_race_form(
    laps: DataFrame, sessions: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Compute mean driver and team finishing positions over strictly earlier races to avoid target leakage."""
    race_starts = get_race_sessions(sessions).select(
        "session_key", time_or_null(F.col("date_start")).alias("starts_at")
    )
    classification = classify_races(laps, sessions, drivers).select(
        *RUN_KEY, "constructor", "finish_position"
    )
    results = materialize(
        lookup(classification, race_starts.dropna(), ["session_key"], "inner")
    )

    def compute_prior_stats(key: str, count_column: str, avg_column: str) -> DataFrame:
        # Aggregate by start time first, so simultaneous races are excluded from each other's history.
        totals = results.groupBy(key, "starts_at").agg(
            F.count("*").alias("results"), F.sum("finish_position").alias("places")
        )
        prior_totals = with_preceding_sum(
            totals, [key], ["starts_at"], seen=F.col("results"), total=F.col("places")
        )
        return prior_totals.select(
            key,
            "starts_at",
            F.col("seen").alias(count_column),
            F.try_divide("total", "seen").alias(avg_column),
        )

    by_driver = compute_prior_stats("driver_number", "prior_races", "avg_driver_finish")
    by_team = compute_prior_stats(
        "constructor", "prior_team_results", "avg_constructor_finish"
    )
    form = lookup(
        lookup(results, by_driver, ["driver_number", "starts_at"]),
        by_team,
        ["constructor", "starts_at"],
    )
    return form.select(
        *RUN_KEY, "starts_at", "constructor", "prior_races", *DEFAULT_AVERAGES
    ).fillna(DEFAULT_AVERAGES)
