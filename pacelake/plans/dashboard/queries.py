"""Run the dashboard job against a folder of raw tables. Each run writes its table to a new folder."""

from pyspark.sql import DataFrame, SparkSession

from pacelake.plans.dashboard.races import RACE_DASHBOARD_SCHEMA, refresh_dashboard
from pacelake.plans.timing.queries import DEFAULT_SEASON
from pacelake.sinks.serving import ServingTable
from pacelake.sources.tables import Tables
from pacelake.workspace import new_run_folder


def race_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and return the serving table of race results, pit stops, weather and fan sentiment."""
    target = ServingTable.in_folder(new_run_folder(spark, "race_dashboard"))
    refresh_dashboard(Tables(spark, data_dir), target, archive_season=DEFAULT_SEASON)
    return target.read(spark, RACE_DASHBOARD_SCHEMA)
