"""Parse current, forecast and historical weather payloads into tagged JSON records and typed readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.functions.json_text import (
    has_object_like_strings,
    parse_json_object,
    upsert_json_fields,
    escape_object_like_strings,
)
from pacelake.functions.numbers import finite_or_null
from pacelake.functions.text import folded
from pacelake.functions.times import MICROS_PER_SECOND
from pacelake.operators.columns import with_materialized_column
from pacelake.operators.dedup import first_wins
from pacelake.operators.joins import lookup
from pacelake.operators.ordered import with_row_number
from pacelake.operators.quality import split_rejects
from pacelake.sinks.files import write_quarantine
from pacelake.sinks.serving import ServingTable
from pacelake.workspace import cached

# Place alias that resolves to the first circuit in the circuit list.
DEFAULT_PLACE = "current"

RECORDS_SCHEMA = """payload_id bigint, period_no int, data_type string, list_no bigint,
    lat double, lon double, dt bigint, record string"""
READINGS_SCHEMA = """payload_id bigint, item_no int, list_no bigint, kind string, valid_at timestamp,
    temp_k double, humidity double, pressure double, wind_speed double, pop double, is_rain boolean"""

# Parse nested values as JSON strings first, to preserve unknown fields and isolate malformed elements.
_BODY_SCHEMA = (
    "dt: bigint, list: array<string>, `current`: string, hourly: array<string>"
)
_RAW_READING_SCHEMA = """dt: bigint, main: struct<temp: double, humidity: double, pressure: double>, wind: struct<speed: double>,
    temp: double, humidity: double, pressure: double, wind_speed: double, pop: double, weather: array<string>"""
# Largest absolute value, in epoch seconds, that fits in a timestamp.
_MAX_EPOCH_SECONDS = (1 << 63) // MICROS_PER_SECOND


def build_place_lookup(circuits: DataFrame) -> DataFrame:
    """Map each supported ``place`` to the ``list_no``, ``lat`` and ``lon`` of its first circuit."""
    place_names = F.array(folded("place"), F.lit(DEFAULT_PLACE))
    return first_wins(
        circuits.select(F.explode(place_names).alias("place"), "list_no", "lat", "lon"),
        ["place"],
        ["list_no"],
    )


def resolve_payloads(payloads: DataFrame, circuits: DataFrame) -> DataFrame:
    """Add the circuit's ``list_no``, ``lat`` and ``lon`` (null if unmatched) and the parsed ``body`` (null if malformed)."""
    enriched = lookup(
        payloads.withColumn("place", folded("circuit")),
        build_place_lookup(circuits),
        ["place"],
    ).drop("place")
    return with_materialized_column(
        enriched,
        "body",
        parse_json_object(escape_object_like_strings(F.col("payload")), _BODY_SCHEMA),
    )


def rejection_reason() -> Column:
    """Return the rejection reason for a resolved payload, or null if it is valid."""
    return F.when(F.col("body").isNull(), "malformed").when(
        F.col("list_no").isNull(), "unknown_circuit"
    )


def to_records(resolved_payloads: DataFrame) -> DataFrame:
    """Convert valid payloads to JSON records tagged with data type and coordinates.

    Emits one record per forecast period, or a single record for any other payload.
    """
    has_periods = (F.col("data_type") == "forecast") & F.col("body.list").isNotNull()
    # ``body`` identifies which elements are objects. If that required escaping strings, reparse the original payload.
    payload = F.col("payload")
    unescaped_periods = F.zip_with(
        "body.list",
        parse_json_object(payload, _BODY_SCHEMA)["list"],
        lambda escaped, raw: F.when(escaped.startswith("{"), raw),
    )
    periods = F.when(has_object_like_strings(payload), unescaped_periods).otherwise(
        F.col("body.list")
    )
    records = resolved_payloads.select(
        "payload_id",
        has_periods.alias("is_period"),
        F.when(has_periods, "forecast_period")
        .otherwise(F.col("data_type"))
        .alias("data_type"),
        "list_no",
        "lat",
        "lon",
        F.when(has_periods, periods).otherwise(F.array("payload")).alias("texts"),
    )
    records = records.select("*", F.posexplode("texts").alias("place", "text"))
    record_json = F.col("text")
    return records.filter(~F.col("is_period") | record_json.startswith("{")).select(
        "payload_id",
        F.when(F.col("is_period"), F.col("place") + 1).otherwise(0).alias("period_no"),
        "data_type",
        "list_no",
        "lat",
        "lon",
        parse_json_object(record_json, "dt: bigint")["dt"].alias("dt"),
        upsert_json_fields(
            record_json,
            data_type=F.col("data_type"),
            circuit_coords=F.struct("lat", "lon"),
        ).alias("record"),
    )


def to_weather_messages(records: DataFrame) -> DataFrame:
    """Convert records to messages, ordered by payload and period and keyed by circuit and event time."""
    return with_row_number(
        records, [], ["payload_id", "period_no"], "msg_offset"
    ).select(
        "msg_offset",
        F.concat_ws("_", "list_no", F.coalesce("dt", "payload_id")).alias("msg_key"),
        F.col("record").alias("msg_value"),
    )


def to_readings(payloads: DataFrame, circuits: DataFrame) -> DataFrame:
    """Return one typed reading per timestamped item in each valid payload, with the payload's ``fetched_at``."""
    return (
        _extract_timestamped_items(payloads, circuits)
        .dropna(subset=["valid_at"])
        .drop("dt")
    )


def load_readings(
    payloads: DataFrame, circuits: DataFrame, target: ServingTable, quarantine_dir: str
) -> None:
    """Overwrite ``target`` with the readings, quarantining those whose ``dt`` is outside the timestamp range."""
    with cached(_extract_timestamped_items(payloads, circuits)) as items:
        readings, rejects = split_rejects(
            items, F.when(F.col("valid_at").isNull(), "impossible_time")
        )
        target.replace(readings, READINGS_SCHEMA)
        write_quarantine(rejects, quarantine_dir)


def _extract_timestamped_items(payloads: DataFrame, circuits: DataFrame) -> DataFrame:
    kind = F.col("kind")
    # The array index becomes ``item_no``. Only forecast periods are numbered from 1.
    items = (
        F.when(kind == "current", F.array("payload"))
        .when(
            kind == "forecast", F.array_prepend("body.list", F.lit(None).cast("string"))
        )
        .when(
            kind == "historical",
            F.concat(F.array("body.current"), F.coalesce("body.hourly", F.array())),
        )
    )
    valid_payloads = (
        resolve_payloads(payloads, circuits)
        .filter(rejection_reason().isNull())
        .withColumnRenamed("data_type", "kind")
    )
    raw_items = valid_payloads.select(
        "payload_id",
        "fetched_at",
        "list_no",
        "kind",
        F.posexplode(items).alias("item_no", "text"),
    )
    parsed_items = with_materialized_column(
        raw_items, "item", parse_json_object(F.col("text"), _RAW_READING_SCHEMA)
    )

    def get_measurement(flat_field: str, nested_field: str) -> Column:
        return finite_or_null(
            F.when(kind == "historical", F.col(f"item.{flat_field}")).otherwise(
                F.col(f"item.{nested_field}")
            )
        )

    has_rain = F.exists(
        "item.weather",
        lambda condition: F.get_json_object(condition, "$.main").eqNullSafe("Rain"),
    )
    dt = F.col("item.dt")
    return parsed_items.filter(dt.isNotNull()).select(
        "payload_id",
        "item_no",
        "list_no",
        "kind",
        dt,
        F.when(
            dt.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.timestamp_seconds(dt)
        ).alias("valid_at"),
        get_measurement("temp", "main.temp").alias("temp_k"),
        get_measurement("humidity", "main.humidity").alias("humidity"),
        get_measurement("pressure", "main.pressure").alias("pressure"),
        get_measurement("wind_speed", "wind.speed").alias("wind_speed"),
        finite_or_null(F.col("item.pop")).alias("pop"),
        F.when(F.size("item.weather") > 0, has_rain).alias("is_rain"),
        "fetched_at",
    )
