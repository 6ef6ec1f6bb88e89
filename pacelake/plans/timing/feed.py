"""The lap event feed: a season's race laps enriched with the inputs of the lap time model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.functions.numbers import whole_milliseconds
from pacelake.functions.times import iso_text, time_or_null
from pacelake.operators.joins import broadcast_if_small, lookup
from pacelake.operators.parallel import repartition_across_cores
from pacelake.plans.timing.circuits import resolve_meeting_coordinates
from pacelake.plans.timing.lap_messages import parse_lap_messages, to_lap_messages
from pacelake.plans.timing.laps import (
    LAP_KEY,
    RUN_KEY,
    deduplicate_drivers,
    is_pit_out_lap,
    get_race_sessions,
)
from pacelake.plans.timing.pits import get_latest_pit_durations
from pacelake.schemas import TRACED_MESSAGES
from pacelake.sources.logs import FileLog, MessageLog
from pacelake.workspace import materialize

# Defaults for event fields that are null in the timing data.
EVENT_DEFAULTS = {
    "lap_position": -1,
    "pit_count": 1,
    "pit_time_ms": 0,
    "lap_time_ms": 0,
}


def lap_events(tables: Mapping[str, DataFrame], season: int) -> DataFrame:
    """Build one event per timing row of the season's races, dropping rows with no matching meeting or driver."""
    races = get_race_sessions(tables["track_sessions"]).filter(
        F.col("season") == season
    )
    coordinates = resolve_meeting_coordinates(
        tables["meetings"], tables["circuits"]
    ).drop("origin", "list_no")
    race_circuits = materialize(lookup(races, coordinates, ["meeting_key"], "inner"))

    # Session keys are chronological, so Parquet predicate pushdown on this range skips other seasons.
    in_season = F.col("session_key").between(
        *race_circuits.agg(F.min("session_key"), F.max("session_key")).first()
    )
    stops = get_latest_pit_durations(
        lookup(
            tables["pit_stops"].filter(in_season), races, ["session_key"], "left_semi"
        )
    )
    laps = lookup(
        tables["laps"].filter(in_season),
        broadcast_if_small(race_circuits),
        ["session_key"],
        "inner",
    )
    laps = lookup(
        laps, deduplicate_drivers(tables["drivers"]), ["driver_number"], "inner"
    )
    events = lookup(laps, stops, LAP_KEY).select(
        "lap_row_id",
        F.concat_ws("_", "season", *LAP_KEY).alias("id"),
        F.concat("circuit", F.lit(f"_{season}")).alias("race"),
        F.col("date_start").alias("race_date"),
        "circuit",
        "latitude",
        "longitude",
        "altitude",
        "driver",
        F.col("driver_number").alias("car_number"),
        "constructor",
        "lap_number",
        "lap_position",
        is_pit_out_lap().cast("int").alias("pit_stop"),
        F.col("stint").alias("pit_count"),
        whole_milliseconds(F.col("pit_duration")).alias("pit_time_ms"),
        "lap_time_ms",
        iso_text(F.current_timestamp()).alias("emitted_at"),
    )
    return events.fillna(EVENT_DEFAULTS)


def publish_lap_events(
    tables: Mapping[str, DataFrame], season: int, event_log: MessageLog
) -> None:
    event_log.publish(to_lap_messages(lap_events(tables, season)))


def read_published_lap_events(spark: SparkSession, event_log: FileLog) -> DataFrame:
    """Read the published lap events, using the column types of the timing tables."""
    events = parse_lap_messages(
        repartition_across_cores(event_log.read(spark, TRACED_MESSAGES), "source_id"),
        car_number="bigint",
    )
    return (
        events.drop("msg_value", "well_formed")
        .withColumnRenamed("source_id", "lap_row_id")
        .withColumn("emitted_at", time_or_null(F.col("emitted_at")))
    )


def audit_dropped_rows(tables: Mapping[str, DataFrame], season: int) -> DataFrame:
    """Count all timing rows by season and outcome: either ``published`` or the first applicable drop reason."""

    def get_flagged_keys(table: str, key: str) -> DataFrame:
        return (
            tables[table].select(key).distinct().withColumn(f"in_{table}", F.lit(True))
        )

    sessions = tables["track_sessions"].drop("date_start").distinct()
    runs = tables["laps"].groupBy(*RUN_KEY).agg(F.count("*").alias("lap_rows"))
    runs = lookup(
        runs,
        lookup(sessions, get_flagged_keys("meetings", "meeting_key"), ["meeting_key"]),
        ["session_key"],
    )
    runs = lookup(runs, get_flagged_keys("drivers", "driver_number"), ["driver_number"])
    outcome = (
        F.when(F.col("meeting_key").isNull(), "no_session")
        .when(F.col("season") != season, "other_season")
        .when(~F.col("session_type").eqNullSafe("Race"), "not_race")
        .when(F.col("in_meetings").isNull(), "no_meeting")
        .when(F.col("in_drivers").isNull(), "no_driver")
        .otherwise("published")
    )
    return runs.groupBy("season", outcome.alias("outcome")).agg(
        F.sum("lap_rows").alias("lap_rows"),
        F.count_distinct("session_key").alias("sessions"),
        F.count_distinct("driver_number").alias("cars"),
    )
