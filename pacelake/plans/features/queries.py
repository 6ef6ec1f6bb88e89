"""Run the feature jobs against a folder of raw tables. Each run writes its outputs to a new folder."""

from pyspark.sql import DataFrame, SparkSession

from pacelake.plans.features import averages, drift, training
from pacelake.plans.timing.lap_messages import parse_lap_messages
from pacelake.sinks.serving import ServingTable
from pacelake.sources.tables import Tables
from pacelake.workspace import new_run_folder


def training_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column and in total for the train and test splits."""
    return training.count_missing_values(Tables(spark, data_dir)["training_laps"])


def circuit_altitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct circuit-altitude pairs in the train split, used to maintain the circuit list."""
    return training.get_circuit_altitudes(Tables(spark, data_dir)["training_laps"])


def historical_finish_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the lookup table of mean driver and constructor finishes used for live scoring."""
    target = ServingTable.in_folder(new_run_folder(spark, "finish_averages"))
    return averages.refresh_averages(Tables(spark, data_dir)["training_laps"], target)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often live features are missing or outside the training range."""
    tables = Tables(spark, data_dir)
    return drift.compute_feature_drift(
        tables["training_laps"], parse_lap_messages(tables.for_parsing("lap_messages"))
    )
