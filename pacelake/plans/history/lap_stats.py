"""Compute mean and fastest lap times from the lap lines in session files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacelake.plans.history.lake import read_session_lines
from pacelake.plans.history.session_files import parse_lap_lines
from pacelake.workspace import write_and_read_back

LAP_STATS_SCHEMA = """driver string, compound string, is_total boolean,
    laps bigint, avg_lap_time double, fastest_lap_time double"""


def lap_stats(laps_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean and minimum of ``lap_time_seconds`` per driver and compound, plus driver totals.

    Total rows use the compound ``ALL``; ``is_total`` distinguishes them from a real compound with that name.
    """
    lap_seconds = F.col("lap_time_seconds")
    return merge_lap_sums(
        laps_df.withColumns(
            {"laps": F.lit(1), "total": lap_seconds, "fastest": lap_seconds}
        ),
        by,
    )


def merge_lap_sums(partial_sums_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial ``laps``, ``total`` and ``fastest`` aggregates into the output of :func:`lap_stats`."""
    driver_keys = [*by, "driver"]
    driver_compound_keys = [*driver_keys, "compound"]
    return (
        partial_sums_df.groupingSets(
            [driver_compound_keys, driver_keys], *driver_compound_keys
        )
        .agg(
            (F.grouping("compound") == 1).alias("is_total"),
            F.sum("laps").alias("laps"),
            (F.sum("total") / F.sum("laps")).alias("avg_lap_time"),
            F.min("fastest").alias("fastest_lap_time"),
        )
        .withColumn(
            "compound", F.when(F.col("is_total"), "ALL").otherwise(F.col("compound"))
        )
    )


def with_stats_line(stats_df: DataFrame) -> DataFrame:
    """Add a comma-separated ``line`` with the driver, compound, and mean and fastest lap times to three decimals."""
    line = F.format_string(
        "%s,%s,%.3f,%.3f", "driver", "compound", "avg_lap_time", "fastest_lap_time"
    )
    return stats_df.withColumn("line", line)


def summarise_lake(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Compute, write and return lap statistics for all CSV files under a folder."""
    return summarise_lines(read_session_lines(spark, input_folder), output_folder)


def summarise_lines(lines_df: DataFrame, output_folder: str) -> DataFrame:
    """Compute, write and return lap statistics from the ``line`` column of session files.

    Overwrites two output subfolders: ``table`` with the typed rows and ``lines`` with their text form.
    """
    stats_df = with_stats_line(
        write_and_read_back(
            lap_stats(parse_lap_lines(lines_df)), f"{output_folder}/table"
        )
    )
    stats_df.select("line").write.mode("overwrite").text(f"{output_folder}/lines")
    return stats_df


def read_summary(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the typed rows written by :func:`summarise_lines`."""
    return spark.read.schema(LAP_STATS_SCHEMA).parquet(f"{output_folder}/table")


def rank_drivers_by_fastest_lap(laps_df: DataFrame) -> DataFrame:
    """Rank the drivers of each ``gp`` by their fastest lap; ties share a rank."""
    return (
        laps_df.groupBy("gp", "driver")
        .agg(
            F.count("*").alias("laps"),
            F.min("lap_time_seconds").alias("fastest_lap_time"),
        )
        .withColumn(
            "lap_rank",
            F.rank().over(Window.partitionBy("gp").orderBy("fastest_lap_time")),
        )
    )


def compare_qualifying_to_race_pace(laps_df: DataFrame) -> DataFrame:
    """Compare each driver's best qualifying lap with their median race lap, per event.

    All drivers with a qualifying time are ranked, but only those who also raced are returned. An exact
    median is safe here because each group is a subset of one file, which fits in a single message.
    """
    lap_seconds = F.col("lap_time_seconds")
    race_seconds = F.when(F.col("session") == "R", lap_seconds)
    qualifying_window = Window.partitionBy("season", "gp").orderBy("qualifying_best")
    return (
        laps_df.filter(F.col("session").isin("Q", "R") & (lap_seconds > 0))
        .groupBy("season", "gp", "driver")
        .agg(
            F.min(F.when(F.col("session") == "Q", lap_seconds)).alias(
                "qualifying_best"
            ),
            F.count(race_seconds).alias("race_laps"),
            F.median(race_seconds).alias("race_median"),
        )
        .filter(F.col("qualifying_best").isNotNull())
        .withColumn("qualifying_rank", F.rank().over(qualifying_window))
        .filter(F.col("race_laps") > 0)
        .select(
            "season",
            "gp",
            "driver",
            "qualifying_best",
            "qualifying_rank",
            "race_laps",
            "race_median",
        )
        .withColumn("pace_ratio", F.col("race_median") / F.col("qualifying_best"))
    )
