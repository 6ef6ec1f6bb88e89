"""Convert result files with ``minute:second`` times to the lap file schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.functions.csv_text import get_csv_field, split_csv_line
from pacelake.functions.numbers import clock_seconds
from pacelake.functions.text import fill_unknown
from pacelake.operators.columns import with_materialized_column
from pacelake.operators.parallel import run_concurrently
from pacelake.operators.quality import split_rejects
from pacelake.plans.history.lake import with_partition_columns
from pacelake.plans.history.session_files import (
    KEY_PARTS,
    LAP_FILE_HEADER,
    RESULT_FILE_HEADER,
    explode_file_lines,
    parse_lap_seconds,
)
from pacelake.sinks.files import csv_writer, write_quarantine
from pacelake.workspace import materialize, write_and_read_back

_LAP_FILE_COLUMNS = (
    "driver",
    "lap_number",
    "lap_time_seconds",
    "track_status",
    "lap_position",
    "compound",
    "tyre_life",
    "fresh_tyre",
)


def filter_result_files(files: DataFrame) -> DataFrame:
    """Return the files whose first line is the result header."""
    return files.filter(_is_result_file())


def _is_result_file() -> Column:
    content = F.col("content")
    return content.startswith(RESULT_FILE_HEADER) & content.rlike(
        rf"\A{RESULT_FILE_HEADER}(?:\r?\n|\z)"
    )


def parse_results_as_laps(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse each result row as a single lap and return the laps and the rejected lines."""
    lines = explode_file_lines(filter_result_files(files)).filter(F.col("line_no") > 1)
    with_fields = with_materialized_column(
        lines, "fields", split_csv_line(F.col("line"))
    )
    with_lap_time = with_materialized_column(
        with_fields, "lap_time_seconds", clock_seconds(get_csv_field("fields", 2))
    )
    reason = F.when(F.size("fields") < 3, "short_line").when(
        F.col("lap_time_seconds").isNull(), "bad_time"
    )
    valid, rejected = split_rejects(with_lap_time, reason)
    laps = valid.withColumns(
        {
            "driver": get_csv_field("fields", 0),
            "lap_number": F.lit(1),
            "lap_position": get_csv_field("fields", 1),
        }
        | dict.fromkeys(
            ["track_status", "compound", "tyre_life", "fresh_tyre"], F.lit("")
        )
    )
    return laps.select(
        *lines.drop("line").columns, *_LAP_FILE_COLUMNS
    ), rejected.select(*lines.columns, "reason")


def convert_results(files: DataFrame, output_folder: str) -> DataFrame:
    """Write each result file as a lap file under ``laps`` and its rejected lines under ``quarantine``.

    ``keys`` maps each message key to its partition values, since invalid directory names are hashed.
    """
    result_files = materialize(filter_result_files(files).select("msg_key", "content"))
    laps, rejected = parse_results_as_laps(result_files)
    csv_columns = [
        F.col(name).alias(header)
        for name, header in zip(_LAP_FILE_COLUMNS, LAP_FILE_HEADER.split(","))
    ]
    sorted_laps = with_partition_columns(laps).sortWithinPartitions(
        *KEY_PARTS, "line_no"
    )
    writer = csv_writer(sorted_laps.select(*csv_columns, *KEY_PARTS)).partitionBy(
        *KEY_PARTS
    )
    run_concurrently(
        files.sparkSession,
        lambda: writer.save(f"{output_folder}/laps"),
        lambda: write_and_read_back(
            with_partition_columns(result_files.select("msg_key")),
            f"{output_folder}/keys",
        ),
        lambda: write_quarantine(rejected, f"{output_folder}/quarantine"),
    )
    return laps


def union_laps_and_results(files: DataFrame) -> DataFrame:
    """Return the driver, compound and lap time of every lap line and converted result row in ``files``."""
    lines = explode_file_lines(files.withColumn("is_result", _is_result_file()))
    with_fields = with_materialized_column(
        lines, "fields", split_csv_line(F.col("line"))
    )
    with_lap_time = with_materialized_column(
        with_fields, "of_lap", parse_lap_seconds(F.col("fields"))
    )
    result_seconds = F.when(
        F.col("is_result"), clock_seconds(get_csv_field("fields", 2))
    )
    return (
        with_materialized_column(
            with_lap_time, "lap_time_seconds", F.coalesce("of_lap", result_seconds)
        )
        .dropna(subset=["lap_time_seconds"])
        .select(
            *files.drop("content").columns,
            get_csv_field("fields", 0).alias("driver"),
            fill_unknown(
                F.when(F.col("of_lap").isNotNull(), get_csv_field("fields", 5))
            ).alias("compound"),
            "lap_time_seconds",
        )
    )
