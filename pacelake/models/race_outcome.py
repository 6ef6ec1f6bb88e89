"""Predict a race's finishing order from its opening laps and earlier seasons."""

import logging
from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacelake.functions.numbers import positive_or_null
from pacelake.operators.joins import lookup
from pacelake.plans.timing.laps import RUN_KEY, deduplicate_drivers, get_race_laps
from pacelake.plans.timing.races import summarise_runs
from pacelake.workspace import materialize

log = logging.getLogger(__name__)

OPENING_LAPS = 5
MIDFIELD_SHARE = 0.5
# Smooth historical form with a prior of this many midfield finishes, so that one outlier cannot dominate.
_PRIOR_RACES = 3
# Cap the relative gap to the fastest lap, since larger gaps carry no extra signal.
_MAX_PACE_GAP = 0.05

_FEATURES = (
    "position_share",
    "pace_share",
    "pace_gap",
    "laps_down",
    "driver_number_form",
    "constructor_form",
)


def build_outcome_features(tables: Mapping[str, DataFrame], season: int) -> DataFrame:
    """Return one row per car and race through ``season``, with its result and features as of the opening laps.

    Positions are normalized by field size, from 0 (front) to 1 (back), so races of any size are comparable.
    """
    sessions = tables["track_sessions"].filter(F.col("season") <= season)
    opening_lap = F.when(F.col("lap_number") <= OPENING_LAPS, F.col("lap_number"))
    runs = summarise_runs(
        get_race_laps(tables["laps"], sessions, "lap_position", "lap_time_ms"),
        F.max_by("lap_position", F.when(F.col("lap_position") > 0, opening_lap)).alias(
            "opening_position"
        ),
        F.min(F.when(opening_lap.isNotNull(), positive_or_null("lap_time_ms"))).alias(
            "opening_best"
        ),
        F.greatest(F.max(opening_lap), F.lit(0)).alias("opening_reach"),
    )
    race_window = Window.partitionBy("session_key")

    def normalize_position(position: Column) -> Column:
        return (position - 0.5) / F.count("*").over(race_window)

    def normalized_rank(column: str) -> Column:
        rank = F.rank().over(race_window.orderBy(F.asc_nulls_last(column)))
        return F.when(F.col(column).isNotNull(), normalize_position(rank)).otherwise(
            MIDFIELD_SHARE
        )

    runs = runs.select(
        *RUN_KEY,
        "season",
        "finish_position",
        normalize_position(F.col("finish_position")).alias("finish_share"),
        normalized_rank("opening_position").alias("position_share"),
        normalized_rank("opening_best").alias("pace_share"),
        F.least(
            F.col("opening_best") / F.min("opening_best").over(race_window) - 1,
            F.lit(_MAX_PACE_GAP),
        ).alias("pace_gap"),
        (F.max("opening_reach").over(race_window) - F.col("opening_reach")).alias(
            "laps_down"
        ),
    )
    teams = deduplicate_drivers(tables["drivers"]).select(
        "driver_number", "constructor"
    )
    examples = runs = materialize(lookup(runs, teams, ["driver_number"]))
    for entity_key in ("driver_number", "constructor"):
        examples = lookup(
            examples, _compute_historical_form(runs, entity_key), [entity_key, "season"]
        ).fillna({f"{entity_key}_form": MIDFIELD_SHARE})
    return examples


def forecast_finishes(tables: Mapping[str, DataFrame], season: int) -> DataFrame:
    """Train on earlier seasons and return each car's actual and predicted position in the season's races."""
    examples = materialize(
        build_outcome_features(tables, season).withColumn(
            "features", array_to_vector(F.array(*_FEATURES))
        )
    )
    train_df = examples.filter(F.col("season") < season)
    test_df = examples.filter(F.col("season") == season)
    if train_df.isEmpty():
        log.warning(
            "No race before %d to learn from; the order after the opening laps stands",
            season,
        )
        predictions = test_df.withColumn("prediction", F.col("position_share"))
    else:
        model = LinearRegression(
            labelCol="finish_share", regParam=1e-3, solver="normal"
        ).fit(train_df)
        predictions = model.transform(test_df)

    race_window = Window.partitionBy("session_key")
    ranked = materialize(
        predictions.select(
            *RUN_KEY,
            "finish_position",
            F.row_number()
            .over(race_window.orderBy("prediction", "driver_number"))
            .alias("predicted_position"),
            ((F.count("*").over(race_window) + 1) / 2).alias("middle_place"),
        )
    )
    mae_exprs = [
        F.avg(F.abs(F.col(column) - F.col("finish_position")))
        for column in ("predicted_position", "middle_place")
    ]
    log.info(
        "Mean position error: %s, against %s for the middle place",
        *ranked.agg(*mae_exprs).first(),
    )
    return ranked.drop("middle_place")


def _compute_historical_form(runs: DataFrame, entity_key: str) -> DataFrame:
    """Compute each entity's smoothed mean ``finish_share`` over prior seasons. The window has one row per season."""
    season_totals = runs.groupBy(entity_key, "season").agg(
        F.count("*").alias("races"), F.sum("finish_share").alias("shares")
    )
    history_window = (
        Window.partitionBy(entity_key)
        .orderBy("season")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    form = (F.sum("shares").over(history_window) + _PRIOR_RACES * MIDFIELD_SHARE) / (
        F.sum("races").over(history_window) + _PRIOR_RACES
    )
    return season_totals.select(entity_key, "season", form.alias(f"{entity_key}_form"))
