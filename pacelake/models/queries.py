"""Model jobs that run on a directory of raw tables. Each run writes its models and reports to a new directory.

The lap time jobs use ``BRISK_SETTINGS`` here: the default depth, iteration limit and early stopping, with a higher learning rate.
"""

from pyspark.sql import DataFrame, SparkSession

from pacelake.models import text
from pacelake.models.pit_stops import forecast_pit_stops
from pacelake.models.race_outcome import forecast_finishes
from pacelake.models.scoring import rescore_season
from pacelake.models.track_conditions import forecast_conditions
from pacelake.operators.parallel import run_concurrently
from pacelake.plans.features.averages import refresh_averages
from pacelake.plans.timing.queries import DEFAULT_SEASON
from pacelake.plans.weather.payloads import to_readings
from pacelake.sinks.serving import ServingTable
from pacelake.sources.tables import Tables
from pacelake.workspace import new_run_folder


def _read_training_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["training_laps"]


def post_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language detector on the labelled posts and classify the whole archive."""
    archive = Tables(spark, data_dir).for_parsing("fan_posts")
    return text.label_archive(
        archive, text.LANGUAGE, new_run_folder(spark, "language_model")
    )


def post_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment classifier on the labelled posts and classify the whole archive."""
    archive = Tables(spark, data_dir).for_parsing("fan_posts")
    return text.label_archive(
        archive, text.SENTIMENT, new_run_folder(spark, "sentiment_model")
    )


def race_outcome_forecast(
    spark: SparkSession, data_dir: str, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Predict the finishing order of each race in the season from its first five laps and earlier seasons."""
    return forecast_finishes(Tables(spark, data_dir), season)


def pit_stop_forecast(
    spark: SparkSession, data_dir: str, season: int = DEFAULT_SEASON
) -> DataFrame:
    """For each race lap in the season, predict the probability that the next lap begins with a pit stop."""
    tables = Tables(spark, data_dir)
    return forecast_pit_stops(tables["laps"], tables["track_sessions"], season)


def track_condition_forecast(
    spark: SparkSession, data_dir: str, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Predict circuit temperature and wet track probability with models trained on past forecasts and observations."""
    tables = Tables(spark, data_dir)
    return forecast_conditions(
        to_readings(tables.for_parsing("weather_payloads"), tables["circuits"]), season
    )
