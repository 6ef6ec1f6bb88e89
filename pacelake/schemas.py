"""Explicit schemas for the raw tables. No job relies on schema inference."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CIRCUITS = """list_no bigint, circuit_code string, circuit_name string, place string,
    lat double, lon double, alt int, zoom int"""

DRIVERS = "entry_no bigint, driver_number bigint, name_acronym string, last_name string, team_name string"

MEETINGS = """meeting_key bigint, season int, round_number int, event_name string,
    event_date date, session5_date date, session4_date date, session3_date date,
    circuit_short_name string, circuit_latitude double, circuit_longitude double, circuit_altitude double"""

TRACK_SESSIONS = "session_key bigint, meeting_key bigint, season int, session_type string, date_start string"

LAPS = """lap_row_id bigint, session_key bigint, driver_number bigint, lap_number int,
    started_at timestamp, lap_time_ms int, lap_position int, pit_out_time string, stint int,
    track_status string, compound string, tyre_life int, fresh_tyre boolean"""

PIT_STOPS = "pit_row_id bigint, session_key bigint, driver_number bigint, lap_number int, pit_duration double"

TRAINING_LAPS = """row_id bigint, data_split string, race_id bigint, race_date string, race_time string,
    race string, circuit string, latitude double, longitude double, altitude double,
    driver string, car_number bigint, constructor string, avg_driver_finish double, avg_constructor_finish double,
    lap_number int, lap_position int, pit_stop int, pit_count int, pit_time_ms double, lap_time_ms int"""

POST_ARCHIVE = """post_no bigint, user_name string, user_location string, user_description string,
    user_created string, user_followers string, user_friends string, user_favourites string, user_verified string,
    post_date string, post_text string, hashtags string, post_source string, is_retweet string"""

FAN_POSTS = f"{POST_ARCHIVE}, language_label string, sentiment_label string"

# The first column of a message log is its offset, which defines arrival order.
MESSAGES = "msg_offset bigint, msg_value string, sent_at timestamp"
KEYED_MESSAGES = (
    "msg_offset bigint, msg_key string, msg_value string, sent_at timestamp"
)
# A file-based log also records the source row ID of each published message.
TRACED_MESSAGES = "source_id bigint, msg_value string"
WEATHER_PAYLOADS = "payload_id bigint, fetched_at timestamp, circuit string, data_type string, payload string"

RAW_TABLES = {
    "circuits": CIRCUITS,
    "drivers": DRIVERS,
    "meetings": MEETINGS,
    "track_sessions": TRACK_SESSIONS,
    "laps": LAPS,
    "pit_stops": PIT_STOPS,
    "training_laps": TRAINING_LAPS,
    "fan_posts": FAN_POSTS,
    "session_messages": KEYED_MESSAGES,
    "lap_messages": MESSAGES,
    "post_messages": MESSAGES,
    "weather_payloads": WEATHER_PAYLOADS,
}


def column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).fieldNames()


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    return df.select(
        *[df[field.name].cast(field.dataType) for field in StructType.fromDDL(schema)]
    )
