"""JSON serialization and parsing of lap events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.functions.json_text import parse_json_object, to_json_with_nulls
from pacelake.functions.numbers import finite_or_null
from pacelake.operators.columns import with_materialized_column

# The 17 fields of a lap message, as (column name, JSON key, data type).
LAP_FIELDS = (
    ("id", "id", "string"),
    ("race", "race", "string"),
    ("race_date", "date", "string"),
    ("circuit", "circuit", "string"),
    ("latitude", "latitude", "double"),
    ("longitude", "longitude", "double"),
    ("altitude", "altitude", "double"),
    ("driver", "driver", "string"),
    ("car_number", "carNumber", "int"),
    ("constructor", "constructor", "string"),
    ("lap_number", "lapNumber", "int"),
    ("lap_position", "lapPosition", "int"),
    ("pit_stop", "pitStop", "int"),
    ("pit_count", "pitCount", "int"),
    ("pit_time_ms", "pitTime_ms", "double"),
    ("lap_time_ms", "lapTime_ms", "int"),
    ("emitted_at", "timestamp", "string"),
)


def parse_lap_messages(messages: DataFrame, **type_overrides: str) -> DataFrame:
    """Parse ``msg_value`` into 17 columns and a ``well_formed`` flag. Missing or wrongly typed fields are null.

    ``type_overrides`` maps column names to data types that replace those declared in ``LAP_FIELDS``.
    """
    fields = [
        (column, json_key, type_overrides.get(column, data_type))
        for column, json_key, data_type in LAP_FIELDS
    ]
    schema = ", ".join(
        f"`{json_key}`: {data_type}" for _, json_key, data_type in fields
    )
    lap = F.col("lap")
    return with_materialized_column(
        messages, "lap", parse_json_object(F.col("msg_value"), schema)
    ).select(
        *messages.columns,
        lap.isNotNull().alias("well_formed"),
        *[
            (
                finite_or_null(lap[json_key])
                if data_type == "double"
                else lap[json_key]
            ).alias(column)
            for column, json_key, data_type in fields
        ],
    )


def to_lap_messages(events: DataFrame) -> DataFrame:
    """Serialize lap events to JSON messages, with ``id`` as the key and ``lap_row_id`` as the offset."""
    body = F.struct(
        *[F.col(column).alias(json_key) for column, json_key, _ in LAP_FIELDS]
    )
    return events.select(
        F.col("lap_row_id").alias("msg_offset"),
        F.col("id").alias("msg_key"),
        to_json_with_nulls(body).alias("msg_value"),
    )
