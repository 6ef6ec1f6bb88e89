"""Score lap events with a saved lap time model."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from pacelake.models.lap_time import LapTimeModel
from pacelake.operators.dedup import last_wins
from pacelake.plans.features.averages import read_averages, with_averages
from pacelake.plans.timing.feed import lap_events
from pacelake.schemas import column_names
from pacelake.sinks.serving import ServingTable
from pacelake.workspace import write_and_read_back

PREDICTIONS_SCHEMA = """id string, race string, race_date string, circuit string, driver string, constructor string,
    lap_number int, lap_time_ms int, predicted_lap_time_ms double"""


def score_laps(
    events: DataFrame, model: LapTimeModel, averages: ServingTable | None
) -> DataFrame:
    """Add finish averages and the predicted lap time to lap events. Name columns are returned unencoded."""
    return model.predict(
        with_averages(events, read_averages(events.sparkSession, averages))
    )


def rescore_season(
    tables: Mapping[str, DataFrame],
    season: int,
    model_dir: str,
    averages: ServingTable | None,
    output_dir: str,
) -> DataFrame:
    """Recompute and return the predictions for every race lap in a season.

    Overwrites only the ``season=N`` partition of the predictions table.
    """
    events = last_wins(
        lap_events(tables, season).drop("emitted_at"), ["id"], ["lap_row_id"]
    )
    predictions = score_laps(
        events, LapTimeModel.load(events.sparkSession, model_dir), averages
    )
    return write_and_read_back(
        predictions.select(*column_names(PREDICTIONS_SCHEMA)),
        f"{output_dir}/season={season}",
    )
