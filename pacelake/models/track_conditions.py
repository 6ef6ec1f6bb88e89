"""Calibrate weather forecasts against historical observations."""

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.functions.times import MICROS_PER_DAY, utc_day
from pacelake.plans.weather.reports import join_forecasts_to_observations
from pacelake.workspace import materialize

log = logging.getLogger(__name__)

_EXAMPLE_COLUMNS = (
    "payload_id",
    "item_no",
    "list_no",
    "valid_at",
    "observed_temp_k",
    "is_wet",
)


def _clip_probability(value: Column) -> Column:
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))


def _rain_probability() -> Column:
    """Return the forecast probability of rain, falling back to the ``is_rain`` flag and then to 0.5."""
    return _clip_probability(
        F.coalesce("pop", F.col("is_rain").cast("double"), F.lit(0.5))
    )


def forecast_conditions(readings: DataFrame, year: int) -> DataFrame:
    """Return ``predicted_temp_k`` and ``wet_probability`` for each forecast with an observation, from ``year`` on.

    Linear corrections for temperature and rain probability are fitted on earlier forecasts, in one
    pass each. If there is no training data, the forecast is used uncorrected.
    """
    lead_days = F.col("lead_micros") / MICROS_PER_DAY
    rain_probability = _rain_probability()
    examples = materialize(
        join_forecasts_to_observations(readings).select(
            *_EXAMPLE_COLUMNS,
            "temp_k",
            rain_probability.alias("rain_chance"),
            (F.year(utc_day("valid_at")) < year).alias("is_past"),
            F.array(
                lead_days, rain_probability, lead_days * (rain_probability - 0.5)
            ).alias("inputs"),
        )
    )
    train_df = examples.filter("is_past").withColumns(
        {
            "features": array_to_vector("inputs"),
            "temp_error": F.col("observed_temp_k") - F.col("temp_k"),
            "wet": F.col("is_wet").cast("double"),
        }
    )
    mean_temp, mean_wet = train_df.agg(F.avg("observed_temp_k"), F.avg("wet")).first()
    if mean_temp is None:
        log.warning("No verified forecast before %d to learn from", year)
        correction = F.lit(0.0)
        wet_probability = F.col("rain_chance")
    else:
        temp_model = LinearRegression(
            labelCol="temp_error", regParam=0.1, solver="normal"
        ).fit(train_df)
        wet_model = LinearRegression(
            labelCol="wet", regParam=1e-3, solver="normal"
        ).fit(train_df)
        correction = _linear_score(temp_model)
        wet_probability = _clip_probability(_linear_score(wet_model))

    forecasts = examples.filter(~F.col("is_past")).select(
        *_EXAMPLE_COLUMNS,
        (F.col("temp_k") + correction).alias("predicted_temp_k"),
        wet_probability.alias("wet_probability"),
    )
    _log_mean_squared_errors(forecasts, mean_temp, mean_wet)
    return forecasts


def _linear_score(model: LinearRegressionModel) -> Column:
    """Convert a fitted model to a column expression over ``inputs``, so scoring stays in whole-stage codegen."""
    weights = model.coefficients.toArray().tolist()
    return sum(
        (F.col("inputs")[i] * weight for i, weight in enumerate(weights)),
        F.lit(model.intercept),
    )


def _log_mean_squared_errors(
    forecasts: DataFrame, mean_temp: float | None, mean_wet: float | None
) -> None:
    temp = F.col("observed_temp_k")
    wet = F.col("is_wet").cast("double")
    residuals = [
        temp - F.col("predicted_temp_k"),
        temp - mean_temp,
        wet - F.col("wet_probability"),
        wet - mean_wet,
    ]
    log.info(
        "Mean squared errors: temperature %s against %s for a constant; wet track %s against %s",
        *forecasts.agg(*[F.avg(residual * residual) for residual in residuals]).first(),
    )
