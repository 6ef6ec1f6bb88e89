"""Pace analytics: tyre degradation, lap time quantiles and driver ratings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacelake.functions.text import fill_unknown
from pacelake.operators.joins import fits_broadcast, lookup
from pacelake.plans.timing.laps import (
    RUN_KEY,
    get_latest_laps,
    first_compound,
    is_clear_lap,
    is_pit_out_lap,
    get_race_laps,
)
from pacelake.workspace import cached, materialize

MIN_SLOPE = 1e-6
QUANTILES = {"p10_ms": 0.1, "p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
# The relative rank error within a group is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
RATING_ITERATIONS = 10


def compute_tyre_degradation(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute the least-squares slope of lap time against tyre age for each race stint, in milliseconds per lap.

    Only timed laps on a clear track are used, excluding opening laps and pit-out laps.
    """
    flagged_laps = laps.withColumn("is_clean", is_clear_lap() & ~is_pit_out_lap())
    race_laps = get_race_laps(
        flagged_laps,
        sessions,
        "is_clean",
        "lap_time_ms",
        "stint",
        "compound",
        "tyre_life",
    )
    clean_laps = race_laps.filter("is_clean").dropna(subset=["stint", "tyre_life"])
    slope = F.when(
        F.min("tyre_life") < F.max("tyre_life"),
        F.regr_slope("lap_time_ms", "tyre_life"),
    )
    return clean_laps.groupBy(*RUN_KEY, "stint").agg(
        first_compound().alias("compound"),
        F.count("*").alias("laps"),
        F.avg("lap_time_ms").alias("avg_lap_ms"),
        F.when(F.abs(slope) < MIN_SLOPE, 0.0).otherwise(slope).alias("ms_per_lap"),
    )


def compute_lap_time_quantiles(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute approximate lap time quantiles per season, session type and compound using mergeable sketches."""
    timed_laps = get_latest_laps(laps, "lap_time_ms", "compound").filter(
        F.col("lap_time_ms") > 0
    )
    session_types = sessions.select("session_key", "season", "session_type").distinct()
    approx_quantiles = F.percentile_approx(
        "lap_time_ms", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        lookup(timed_laps, session_types, ["session_key"], "inner")
        .groupBy("season", "session_type", fill_unknown("compound").alias("compound"))
        .agg(
            F.count("*").alias("laps"),
            F.min("lap_time_ms").alias("fastest_ms"),
            *[
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def compute_pace_ratings(
    laps: DataFrame, iterations: int = RATING_ITERATIONS
) -> DataFrame:
    """Factorize best lap times into session pace multiplied by driver ``rating``; lower is faster.

    Paces and ratings are estimated by alternating updates. If the ratings can be broadcast, each session
    is small too, so best laps are partitioned by session once and each iteration transfers only ratings.
    Otherwise both steps use joins that can split skewed keys.
    """
    timed_laps = get_latest_laps(laps, "lap_time_ms").filter(F.col("lap_time_ms") > 0)
    best_laps = materialize(
        timed_laps.groupBy(*RUN_KEY).agg(F.min("lap_time_ms").alias("best"))
    )
    session_count = F.count("*").alias("sessions")
    ratings = materialize(
        best_laps.groupBy("driver_number").agg(
            session_count, F.lit(1.0).alias("rating")
        )
    )
    can_broadcast_ratings = fits_broadcast(ratings)

    pace = F.avg(F.col("best") / F.col("rating"))
    rating = F.avg(F.col("best") / F.col("pace"))
    with cached(
        best_laps.repartition("session_key").sortWithinPartitions("session_key")
    ) as laps_by_session:
        for _ in range(iterations):
            if can_broadcast_ratings:
                laps_with_rating = laps_by_session.join(
                    F.broadcast(ratings), "driver_number"
                )
                laps_with_pace = laps_with_rating.withColumn(
                    "pace", pace.over(Window.partitionBy("session_key"))
                )
            else:
                paces = (
                    lookup(best_laps, ratings, ["driver_number"])
                    .groupBy("session_key")
                    .agg(pace.alias("pace"))
                )
                laps_with_pace = lookup(best_laps, paces, ["session_key"])
            ratings = materialize(
                laps_with_pace.groupBy("driver_number").agg(
                    session_count, rating.alias("rating")
                )
            )
    return ratings
