"""Parse session files: messages keyed by ``season_gp_session`` whose value is a complete CSV file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.functions.csv_text import get_csv_field, split_csv_line, csv_lines
from pacelake.functions.numbers import number_or_null
from pacelake.functions.text import flag_or_null, fill_unknown
from pacelake.operators.columns import with_materialized_column
from pacelake.operators.joins import fits_broadcast
from pacelake.operators.parallel import repartition_across_cores
from pacelake.workspace import materialize

# CSV headers for the two session file formats.
LAP_FILE_HEADER = (
    "Driver,LapNumber,LapTimeSeconds,TrackStatus,Position,Compound,TyreLife,FreshTyre"
)
RESULT_FILE_HEADER = "driver,position,time"

KEY_PARTS = ("season", "gp", "session")
MIN_LAP_FIELDS = 6


def is_session_key(key: Column) -> Column:
    """Check whether a key has exactly three non-empty parts separated by ``_``."""
    return key.rlike(r"\A[^_]+_[^_]+_[^_]+\z")


def rejection_reason() -> Column:
    """Return the reason a message is not a valid session file, or null if it is valid."""
    return (
        F.when(F.col("msg_key").isNull(), "no_key")
        .when(F.col("msg_value").isNull(), "no_value")
        .when(~is_session_key(F.col("msg_key")), "bad_key")
    )


def with_key_parts(files: DataFrame) -> DataFrame:
    """Split ``msg_key`` into the string columns ``season``, ``gp`` and ``session``."""
    return files.withColumns(
        {
            name: F.get(F.split("msg_key", "_"), index)
            for index, name in enumerate(KEY_PARTS)
        }
    )


def get_valid_files(messages: DataFrame) -> DataFrame:
    """Return all versions of each valid session file as ``msg_key``, ``msg_offset`` and ``content``."""
    valid = messages.dropna(subset=["msg_key", "msg_value"]).filter(
        is_session_key(F.col("msg_key"))
    )
    return valid.select("msg_key", "msg_offset", F.col("msg_value").alias("content"))


def get_latest_files(messages: DataFrame) -> DataFrame:
    """Return the latest version of each session file, selected by offset alone to avoid sorting file content."""
    files = get_valid_files(messages)
    latest_offsets = materialize(
        files.groupBy("msg_key").agg(F.max("msg_offset").alias("msg_offset"))
    )
    join_hint = "broadcast" if fits_broadcast(latest_offsets) else "shuffle_hash"
    return repartition_across_cores(
        files.join(
            latest_offsets.hint(join_hint), ["msg_key", "msg_offset"], "left_semi"
        ),
        "msg_offset",
        messages,
    )


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode ``content`` into ``line`` and a 1-based ``line_no``. An empty file yields one row with both null."""
    other_columns = [name for name in files.columns if name != "content"]
    lines = files.select(
        *other_columns,
        F.posexplode_outer(csv_lines(F.col("content"))).alias("line_no", "line"),
    )
    return lines.withColumn("line_no", F.col("line_no") + 1)


def parse_lap_seconds(fields: Column) -> Column:
    """Parse the lap time from a line's fields. A line is a lap line if and only if the result is not null."""
    return F.when(
        F.size(fields) >= MIN_LAP_FIELDS, number_or_null(get_csv_field(fields, 2))
    )


def is_lap_line(line: Column) -> Column:
    return parse_lap_seconds(split_csv_line(line)).isNotNull()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into the eight typed lap columns. ``lap_time_seconds`` is null for non-lap lines."""
    with_fields = with_materialized_column(
        lines, "fields", split_csv_line(F.col("line"))
    )
    with_lap_time = with_materialized_column(
        with_fields, "lap_time_seconds", parse_lap_seconds(F.col("fields"))
    )
    return with_lap_time.select(
        *[name for name in lines.columns if name != "line"],
        get_csv_field("fields", 0).alias("driver"),
        number_or_null(get_csv_field("fields", 1)).alias("lap_number"),
        "lap_time_seconds",
        get_csv_field("fields", 3).alias("track_status"),
        number_or_null(get_csv_field("fields", 4)).alias("lap_position"),
        fill_unknown(get_csv_field("fields", 5)).alias("compound"),
        number_or_null(get_csv_field("fields", 6)).alias("tyre_life"),
        flag_or_null(get_csv_field("fields", 7)).alias("fresh_tyre"),
    )


def parse_lap_lines(lines: DataFrame) -> DataFrame:
    """Parse lap lines into typed columns, dropping headers and malformed lines."""
    return parse_lines(lines).filter(F.col("lap_time_seconds").isNotNull())


def get_latest_lap_lines(messages: DataFrame) -> DataFrame:
    """Return the parsed lap lines of the latest files, with their message key parts as columns."""
    return parse_lap_lines(
        explode_file_lines(with_key_parts(get_latest_files(messages)))
    )
