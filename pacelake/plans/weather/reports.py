"""Weather reports: daily summaries, forecast accuracy, and race pace by weather conditions."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.functions.times import MICROS_PER_DAY, utc_day, utc_hour, floor_div_micros
from pacelake.operators.dedup import last_wins
from pacelake.operators.joins import lookup, lookup_as_of
from pacelake.plans.timing.circuits import join_circuit_list
from pacelake.plans.timing.laps import get_latest_laps_for_sessions, get_race_sessions
from pacelake.workspace import materialize

# A precipitation probability at or above this value counts as a rain prediction.
RAIN_PROBABILITY_THRESHOLD = 0.5
MAX_READING_AGE = timedelta(minutes=60)


def filter_observations(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("kind").isin("current", "historical"))


def summarise_daily_weather(readings: DataFrame) -> DataFrame:
    """Aggregate observations per circuit and UTC day, keeping the last reading received per circuit and timestamp."""
    dedup_keys = ["list_no", "valid_at"]
    order_by = ["payload_id", "item_no"]
    observations = filter_observations(readings).select(
        *dedup_keys, *order_by, "temp_k", "wind_speed", "is_rain"
    )
    return (
        last_wins(observations, dedup_keys, order_by)
        .groupBy("list_no", utc_day("valid_at").alias("reading_day"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if("is_rain").alias("rain_readings"),
            F.min("temp_k").alias("min_temp_k"),
            F.max("temp_k").alias("max_temp_k"),
            F.avg("temp_k").alias("avg_temp_k"),
            F.max("wind_speed").alias("max_wind_speed"),
        )
    )


def join_forecasts_to_observations(readings: DataFrame) -> DataFrame:
    """Join forecasts with non-negative ``lead_micros`` to the circuit's hourly ``observed_temp_k`` and ``is_wet``."""
    readings_with_temp = materialize(
        readings.dropna(subset=["temp_k"]).withColumn("hour", utc_hour("valid_at"))
    )
    hourly_observations = (
        filter_observations(readings_with_temp)
        .groupBy("list_no", "hour")
        .agg(
            F.avg("temp_k").alias("observed_temp_k"),
            (F.count_if("is_rain") > 0).alias("is_wet"),
        )
    )
    lead_micros = F.try_subtract(F.unix_micros("valid_at"), F.unix_micros("fetched_at"))
    readings_with_lead = readings_with_temp.withColumn("lead_micros", lead_micros)
    forecasts = readings_with_lead.filter(
        (F.col("kind") == "forecast") & (F.col("lead_micros") >= 0)
    )
    return lookup(forecasts, hourly_observations, ["list_no", "hour"], "inner")


def compute_accuracy_by_lead_time(readings: DataFrame) -> DataFrame:
    """Compute temperature MAE and rain hits, misses and false alarms, per circuit and lead time in whole days."""
    rain_predicted = (F.col("pop") >= RAIN_PROBABILITY_THRESHOLD).eqNullSafe(True)
    rain_observed = F.col("is_wet")
    return (
        join_forecasts_to_observations(readings)
        .groupBy(
            "list_no",
            floor_div_micros(F.col("lead_micros"), MICROS_PER_DAY)
            .cast("int")
            .alias("lead_days"),
        )
        .agg(
            F.count("*").alias("pairs"),
            F.avg(F.abs(F.col("temp_k") - F.col("observed_temp_k"))).alias("temp_mae"),
            F.count_if(rain_predicted & rain_observed).alias("hits"),
            F.count_if(~rain_predicted & rain_observed).alias("misses"),
            F.count_if(rain_predicted & ~rain_observed).alias("false_alarms"),
        )
    )


def compute_pace_by_conditions(
    tables: Mapping[str, DataFrame], readings: DataFrame
) -> DataFrame:
    """Compute race pace per circuit in ``wet``, ``dry`` and ``unknown`` conditions, as of each lap's start."""
    meetings = tables["meetings"].select("meeting_key", "circuit_short_name").distinct()
    matched_meetings = join_circuit_list(meetings, tables["circuits"]).dropna(
        subset=["list_no"]
    )
    session_circuits = lookup(
        get_race_sessions(tables["track_sessions"]),
        matched_meetings,
        ["meeting_key"],
        "inner",
    )
    session_circuits = materialize(session_circuits.select("session_key", "list_no"))
    laps = get_latest_laps_for_sessions(
        tables["laps"], session_circuits, "started_at", "lap_time_ms"
    ).filter(F.col("lap_time_ms") > 0)

    observations = readings.filter(
        (F.col("kind") == "current") & F.col("is_rain").isNotNull()
    )
    observations = observations.select(
        "list_no",
        F.col("valid_at").alias("started_at"),
        "payload_id",
        "is_rain",
        "temp_k",
    )
    weather = last_wins(observations, ["list_no", "started_at"], ["payload_id"]).drop(
        "payload_id"
    )

    conditions = (
        F.when(F.col("is_rain"), "wet")
        .when(~F.col("is_rain"), "dry")
        .otherwise("unknown")
    )
    return (
        lookup_as_of(laps, weather, ["list_no"], "started_at", MAX_READING_AGE)
        .groupBy("list_no", conditions.alias("conditions"))
        .agg(
            F.count("*").alias("laps"),
            F.avg("lap_time_ms").alias("avg_lap_ms"),
            F.min("lap_time_ms").alias("fastest_lap_ms"),
            F.avg("temp_k").alias("avg_temp_k"),
        )
    )
