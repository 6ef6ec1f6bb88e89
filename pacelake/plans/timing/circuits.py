"""Read the circuit reference list and match meetings to it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.functions.text import folded
from pacelake.operators.dedup import first_wins
from pacelake.operators.joins import lookup
from pacelake.plans.timing.laps import get_race_sessions
from pacelake.schemas import CIRCUITS
from pacelake.sinks.files import write_quarantine
from pacelake.sources.files import read_json_array
from pacelake.workspace import write_and_read_back

CIRCUIT_NAME_COLUMNS = ("place", "circuit_name", "circuit_code")
# Aliases that geospatial circuit lists use for the three name columns.
_SOURCE_FIELD_MAPPING = {
    "location": "place",
    "name": "circuit_name",
    "id": "circuit_code",
}

# Maps each coordinate to its (meeting column, circuit list column).
_COORDINATE_COLUMNS = {
    "latitude": ("circuit_latitude", "lat"),
    "longitude": ("circuit_longitude", "lon"),
    "altitude": ("circuit_altitude", "alt"),
}


def read_circuit_list(spark: SparkSession, path: str) -> DataFrame:
    """Read circuits from a JSON array file. A missing ``list_no`` defaults to the entry's position in the file."""
    circuits = read_json_array(
        spark,
        path,
        ", ".join([CIRCUITS, *[f"{alias} string" for alias in _SOURCE_FIELD_MAPPING]]),
    )
    name_columns = {
        name: F.coalesce(name, alias) for alias, name in _SOURCE_FIELD_MAPPING.items()
    }
    numbered = circuits.withColumn(
        "list_no", F.coalesce("list_no", F.monotonically_increasing_id() + 1)
    )
    return numbered.withColumns(name_columns).drop(*_SOURCE_FIELD_MAPPING)


def get_race_circuits(sessions: DataFrame, meetings: DataFrame) -> DataFrame:
    """Return each race that has a meeting, with that meeting's trimmed and lower-cased ``circuit``."""
    circuits = meetings.select(
        "meeting_key", folded("circuit_short_name").alias("circuit")
    ).distinct()
    return lookup(get_race_sessions(sessions), circuits, ["meeting_key"], "inner")


def join_circuit_list(
    meetings: DataFrame,
    circuits: DataFrame,
    name_columns: Sequence[str] = CIRCUIT_NAME_COLUMNS,
) -> DataFrame:
    """Add ``list_no``, ``lat``, ``lon`` and ``alt`` from the first circuit that matches ``circuit_short_name``."""
    by_name = circuits.select(
        F.explode(F.array(*map(folded, name_columns))).alias("name"),
        "list_no",
        "lat",
        "lon",
        "alt",
    )
    circuit_lookup = first_wins(
        by_name.filter(F.col("name") != ""), ["name"], ["list_no"]
    )
    return lookup(
        meetings.withColumn("name", folded("circuit_short_name")),
        circuit_lookup,
        ["name"],
    ).drop("name")


def resolve_meeting_coordinates(meetings: DataFrame, circuits: DataFrame) -> DataFrame:
    """Return each meeting's coordinates, with their source in ``origin``.

    Fall back to the circuit list if any of the meeting's three coordinates is null. Sources are never mixed.
    """
    coords = [column for column, _ in _COORDINATE_COLUMNS.values()]
    has_all_coords = (
        F.col(coords[0]).isNotNull()
        & F.col(coords[1]).isNotNull()
        & F.col(coords[2]).isNotNull()
    )
    use_fallback = ~has_all_coords & F.col("list_no").isNotNull()
    return join_circuit_list(
        meetings.select("meeting_key", "circuit_short_name", *coords).distinct(),
        circuits,
    ).select(
        "meeting_key",
        F.col("circuit_short_name").alias("circuit"),
        *[
            F.when(use_fallback, F.col(list_column))
            .otherwise(F.col(meeting_column))
            .alias(name)
            for name, (meeting_column, list_column) in _COORDINATE_COLUMNS.items()
        ],
        F.when(has_all_coords, "meeting")
        .when(use_fallback, "list")
        .otherwise("none")
        .alias("origin"),
        F.when(use_fallback, F.col("list_no")).alias("list_no"),
    )


def find_unmatched_circuits(coordinates: DataFrame) -> DataFrame:
    """Return the circuit names missing from the list, with the number of unresolved meetings for each."""
    return (
        coordinates.filter(F.col("origin") == "none")
        .groupBy("circuit")
        .agg(F.count("*").alias("meetings"))
    )


def fill_coordinates(
    meetings: DataFrame, circuit_list_path: str, output_folder: str
) -> DataFrame:
    """Resolve meeting coordinates from a circuit list file. Write ``coordinates``; quarantine ``unlocated`` names."""
    circuits = read_circuit_list(meetings.sparkSession, circuit_list_path)
    coordinates = write_and_read_back(
        resolve_meeting_coordinates(meetings, circuits), f"{output_folder}/coordinates"
    )
    write_quarantine(find_unmatched_circuits(coordinates), f"{output_folder}/unlocated")
    return coordinates
