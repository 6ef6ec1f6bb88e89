"""Load each driver's average lap time from TSV files into the serving table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pacelake.functions.numbers import finite_or_null
from pacelake.functions.text import empty_to_null
from pacelake.operators.joins import lookup
from pacelake.operators.quality import split_rejects
from pacelake.sinks.files import write_quarantine, write_tsv
from pacelake.sinks.serving import ServingTable
from pacelake.sources.files import read_tsv
from pacelake.workspace import materialize

log = logging.getLogger(__name__)

DRIVER_AVERAGES_SCHEMA = "driver string, avg_lap_time float, created_at timestamp"
MAX_DRIVER_LENGTH = 255
SAMPLE_ROWS = 5


@dataclass(frozen=True)
class LoadReport:
    total: int
    rejected: int
    sample: list[Row]


def write_load_files(stats: DataFrame, folder: str) -> None:
    """Write the per-driver total rows of the lap statistics as TSV input for the serving load."""
    write_tsv(stats.filter("is_total").select("driver", "avg_lap_time"), folder)


def validate_driver_averages(averages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check the serving table's constraints and return the valid rows and the rejected rows with a reason."""
    driver_counts = averages.groupBy("driver").agg(F.count("*").alias("copies"))
    reason = (
        F.when(F.col("unreadable_line").isNotNull(), "unreadable")
        .when(empty_to_null("driver").isNull(), "no_driver")
        .when(F.length("driver") > MAX_DRIVER_LENGTH, "long_driver")
        .when(finite_or_null(F.col("avg_lap_time").cast("float")).isNull(), "bad_mean")
        .when(F.col("copies") > 1, "repeated_driver")
    )
    return split_rejects(lookup(averages, driver_counts, ["driver"]), reason)


def load_driver_averages(
    spark: SparkSession, input_folder: str, target: ServingTable, quarantine_folder: str
) -> LoadReport:
    """Overwrite the serving table with the valid rows from the load files and quarantine the rest."""
    averages = materialize(
        read_tsv(spark, input_folder, "driver string, avg_lap_time double")
    )
    valid, rejected = validate_driver_averages(averages)
    sample = averages.select("driver", "avg_lap_time").take(SAMPLE_ROWS)
    report = LoadReport(
        averages.count(), write_quarantine(rejected, quarantine_folder), sample
    )
    log.info(
        "Loading %d of %d rows, such as %s",
        report.total - report.rejected,
        report.total,
        sample,
    )
    target.replace(
        valid.withColumn("created_at", F.current_timestamp()), DRIVER_AVERAGES_SCHEMA
    )
    return report
