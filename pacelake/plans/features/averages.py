"""Mean finishing positions of drivers and constructors, used as a lookup table for live scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.operators.dedup import last_wins
from pacelake.operators.joins import lookup
from pacelake.sinks.serving import ServingTable
from pacelake.workspace import materialize

FINISH_AVERAGES_SCHEMA = "driver_name string, constructor_name string, driver_avg double, constructor_avg double, races bigint"

# Defaults apply to driver-constructor pairs with no history; constants apply to all laps when there is no table.
DEFAULT_AVERAGES = {"avg_driver_finish": 15.0, "avg_constructor_finish": 10.0}
CONSTANT_AVERAGES = {"avg_driver_finish": 12.5, "avg_constructor_finish": 8.2}


def compute_finish_averages(training_df: DataFrame) -> DataFrame:
    """Return each driver-constructor pair's race count and the overall mean finish of its driver and constructor.

    A driver's finishing position is their last valid lap position in the race.
    """
    laps_df = training_df.select(
        "race_id", "driver", "constructor", "lap_number", "row_id", "lap_position"
    )
    results_df = last_wins(
        laps_df.dropna().filter(F.col("lap_position") > 0),
        ["race_id", "driver"],
        ["lap_number", "row_id"],
    )
    agg_exprs = [F.count("*").alias("races"), F.sum("lap_position").alias("places")]
    averages_df = pair_totals_df = materialize(
        results_df.groupBy("driver", "constructor").agg(*agg_exprs)
    )
    for group_key in ("driver", "constructor"):
        means_df = pair_totals_df.groupBy(group_key).agg(
            (F.sum("places") / F.sum("races")).alias(f"{group_key}_avg")
        )
        averages_df = lookup(averages_df, means_df, [group_key])
    return averages_df.select(
        F.col("driver").alias("driver_name"),
        F.col("constructor").alias("constructor_name"),
        "driver_avg",
        "constructor_avg",
        "races",
    )


def refresh_averages(training_df: DataFrame, target: ServingTable) -> DataFrame:
    """Overwrite the stored averages and return the refreshed table."""
    target.replace(compute_finish_averages(training_df), FINISH_AVERAGES_SCHEMA)
    return read_averages(training_df.sparkSession, target)


def read_averages(spark: SparkSession, table: ServingTable | None) -> DataFrame | None:
    """Read the current averages. Without a table, return None so that scoring falls back to constants."""
    return None if table is None else table.read(spark, FINISH_AVERAGES_SCHEMA)


def select_average_features(averages_df: DataFrame) -> DataFrame:
    """Select the stored averages, renamed to match the lap and feature columns."""
    selected_df = averages_df.select(
        "driver_name", "constructor_name", "driver_avg", "constructor_avg"
    )
    return selected_df.toDF("driver", "constructor", *DEFAULT_AVERAGES)


def with_averages(laps_df: DataFrame, averages_df: DataFrame | None) -> DataFrame:
    """Join both finish averages on driver and constructor, or add constants if ``averages_df`` is None."""
    if averages_df is None:
        return laps_df.withColumns(
            {name: F.lit(value) for name, value in CONSTANT_AVERAGES.items()}
        )
    return lookup(
        laps_df, select_average_features(averages_df), ["driver", "constructor"]
    ).fillna(DEFAULT_AVERAGES)
