"""Build one row per race with its result, pit stops, weather and fan sentiment."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.functions.times import time_or_null, utc_day
from pacelake.operators.joins import lookup
from pacelake.operators.parallel import repartition_across_cores
from pacelake.plans.posts.archive import with_cleaned_text
from pacelake.plans.posts.reports import (
    count_posts_around_race_starts,
    get_races_with_hashtags,
)
from pacelake.plans.posts.sentiment import Lexicon
from pacelake.plans.timing.circuits import join_circuit_list
from pacelake.plans.timing.laps import get_race_sessions
from pacelake.plans.timing.races import classify_races
from pacelake.plans.weather.payloads import to_readings
from pacelake.plans.weather.reports import summarise_daily_weather
from pacelake.schemas import conform_to_schema
from pacelake.sinks.serving import ServingTable

RACE_DASHBOARD_SCHEMA = """session_key bigint, season int, event_name string, starts_at timestamp, cars bigint,
    winner_number bigint, winner string, fastest_lap_ms int, stops bigint, avg_temp_k double, rain_readings bigint,
    posts_during bigint, positive_during bigint, negative_during bigint"""


def refresh_dashboard(
    tables: Mapping[str, DataFrame],
    target: ServingTable,
    archive_season: int,
    seasons: Sequence[int] | None = None,
) -> None:
    """Overwrite ``seasons`` in ``target`` (all by default). The post archive covers only ``archive_season``."""
    sessions_df = tables["track_sessions"]
    if seasons is not None:
        sessions_df = sessions_df.filter(F.col("season").isin(list(seasons)))
    overview_df = build_race_overview(
        {**tables, "track_sessions": sessions_df}, archive_season
    )
    target.replace_parts(overview_df, RACE_DASHBOARD_SCHEMA, "season", seasons)


def build_race_overview(
    tables: Mapping[str, DataFrame], archive_season: int
) -> DataFrame:
    """Return one row per race that has laps. Each source is aggregated by race or day before joining."""
    sessions_df = tables["track_sessions"]
    meetings_df = (
        tables["meetings"]
        .select("meeting_key", "event_name", "circuit_short_name")
        .distinct()
    )
    races_df = (
        lookup(
            get_race_sessions(sessions_df),
            join_circuit_list(meetings_df, tables["circuits"]),
            ["meeting_key"],
        )
        .withColumn("starts_at", time_or_null(F.col("date_start")))
        .withColumn("reading_day", utc_day("starts_at"))
    )
    results_df = (
        classify_races(tables["laps"], sessions_df, tables["drivers"])
        .groupBy("session_key")
        .agg(
            F.count("*").alias("cars"),
            F.min_by("driver_number", "finish_position").alias("winner_number"),
            F.min_by("driver", "finish_position").alias("winner"),
            F.min("best_lap_ms").alias("fastest_lap_ms"),
        )
    )
    timed_stops_df = tables["pit_stops"].filter(F.col("pit_duration").isNotNull())
    stop_counts_df = timed_stops_df.groupBy("session_key").agg(
        F.count_distinct("driver_number", "lap_number").alias("stops")
    )
    weather_df = summarise_daily_weather(
        to_readings(
            repartition_across_cores(tables["weather_payloads"], "payload_id"),
            tables["circuits"],
        )
    )
    posts_df = with_cleaned_text(
        repartition_across_cores(tables["fan_posts"], "post_no")
    )
    labelled_posts_df = Lexicon.built_in(sessions_df.sparkSession).label(
        posts_df, "post_no"
    )
    post_counts_df = count_posts_around_race_starts(
        labelled_posts_df,
        get_races_with_hashtags(sessions_df, tables["meetings"], archive_season),
    ).drop("starts_at")

    overview_df = results_df.join(
        lookup(races_df, weather_df, ["list_no", "reading_day"]), "session_key"
    )
    overview_df = overview_df.join(stop_counts_df, "session_key", "left").join(
        post_counts_df, "session_key", "left"
    )
    return conform_to_schema(overview_df.fillna({"stops": 0}), RACE_DASHBOARD_SCHEMA)
