"""Weather jobs that run on a directory of raw tables. Each run writes to a new output directory."""

from pyspark.sql import DataFrame, SparkSession

from pacelake.plans.weather import reports
from pacelake.plans.weather.payloads import READINGS_SCHEMA, load_readings, to_readings
from pacelake.sinks.serving import ServingTable
from pacelake.sources.tables import Tables
from pacelake.workspace import new_run_folder


def _read_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return to_readings(tables.for_parsing("weather_payloads"), tables["circuits"])


def weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all three weather payload types into one serving table of typed readings and return its contents."""
    tables = Tables(spark, data_dir)
    run_dir = new_run_folder(spark, "weather_readings")
    target = ServingTable.in_folder(f"{run_dir}/readings")
    load_readings(
        tables.for_parsing("weather_payloads"),
        tables["circuits"],
        target,
        f"{run_dir}/quarantine",
    )
    return target.read(spark, READINGS_SCHEMA)


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise observed weather per circuit and day, deduplicating readings by circuit and timestamp."""
    return reports.summarise_daily_weather(_read_weather_readings(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast accuracy against observed weather, per circuit and lead time in days."""
    return reports.compute_accuracy_by_lead_time(
        _read_weather_readings(spark, data_dir)
    )


def lap_pace_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wet and dry race pace per circuit, using the latest weather observation as of each lap."""
    return reports.compute_pace_by_conditions(
        Tables(spark, data_dir), _read_weather_readings(spark, data_dir)
    )
