"""Predict after each race lap whether the next lap begins with a pit stop."""

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pacelake.functions.numbers import positive_or_null
from pacelake.functions.text import empty_to_null
from pacelake.models.vectors import in_training_order, tree_features
from pacelake.plans.timing.laps import LAP_KEY, RUN_KEY, is_pit_out_lap, get_race_laps
from pacelake.workspace import materialize

log = logging.getLogger(__name__)

COMPOUNDS = ("SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET")
# Fallback probability when there is no training data: about one lap in twenty ends in a pit stop.
_BASE_RATE = 0.05
_RANDOM_FOREST_PARAMS = {
    "numTrees": 12,
    "maxDepth": 7,
    "minInstancesPerNode": 20,
    "featureSubsetStrategy": "0.6",
    "seed": 42,
}


def build_pit_stop_features(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each race lap that has a next lap, with the ``pits_next`` label and ``features`` as of that lap."""
    encoded_columns = {
        "pits": is_pit_out_lap(),
        "clear_track": F.col("track_status") == "1",
        "compound_no": F.array_position(
            F.lit(list(COMPOUNDS)), F.upper(empty_to_null("compound"))
        ),
    }
    race_laps = get_race_laps(
        laps.withColumns(encoded_columns),
        sessions,
        *encoded_columns,
        "stint",
        "tyre_life",
        "lap_time_ms"
    )

    lap_window = Window.partitionBy(*RUN_KEY).orderBy("lap_number")
    cumulative_window = lap_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lap = F.col("lap_number").cast("bigint")
    lap_time = positive_or_null("lap_time_ms")
    derived_columns = {
        "laps_since_stop": lap
        - F.coalesce(
            F.max(F.when(F.col("pits"), lap)).over(cumulative_window), F.lit(1)
        ),
        "stops": F.count_if("pits").over(cumulative_window),
        "last_compound": F.last("compound_no", ignorenulls=True).over(
            cumulative_window
        ),
        "slowdown": lap_time / F.min(lap_time).over(cumulative_window),
    }
    examples = race_laps.withColumns(
        {
            **derived_columns,
            "next_lap": F.lead(lap).over(lap_window),
            "pits_next": F.lead("pits").over(lap_window),
        }
    )
    features = tree_features(
        ["lap_number", "stint", "tyre_life", "clear_track", *derived_columns]
    )
    return examples.filter(F.col("next_lap") == lap + 1).select(
        *LAP_KEY, "season", "pits_next", features.alias("features")
    )


def forecast_pit_stops(laps: DataFrame, sessions: DataFrame, season: int) -> DataFrame:
    """Predict the pit stop ``probability`` for the season's laps with a random forest trained on earlier seasons.

    A random forest trains all its trees in the same passes. Leaf values are pit stop rates, so their mean is too.
    """
    examples = build_pit_stop_features(laps, sessions.filter(F.col("season") <= season))
    examples = materialize(
        examples.withColumn("label", F.col("pits_next").cast("double"))
    )
    train_df = examples.filter(F.col("season") < season)
    test_df = examples.filter(F.col("season") == season)
    train_count = train_df.count()
    if train_count == 0:
        log.warning(
            "No race lap before %d to learn from; every lap gets the same chance",
            season,
        )
        predictions = test_df.withColumn("probability", F.lit(_BASE_RATE))
    else:
        forest = RandomForestRegressor(
            predictionCol="probability", **_RANDOM_FOREST_PARAMS
        )
        predictions = forest.fit(
            in_training_order(train_df, train_count, LAP_KEY)
        ).transform(test_df)

    predictions = materialize(
        predictions.select(*LAP_KEY, "pits_next", "probability", "label")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        predictions
    )
    log.info("Area under the ROC curve for the stops of %d: %.3f", season, auc)
    return predictions.drop("label")
