"""Detect feature drift between live laps and the model's training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.operators.dedup import last_wins
from pacelake.plans.features.scaling import fit_ranges
from pacelake.plans.features.training import filter_split

# Numeric features read directly from a lap message.
MEASURED_FEATURES = (
    "latitude",
    "longitude",
    "altitude",
    "car_number",
    "lap_number",
    "lap_position",
    "pit_stop",
    "pit_count",
    "pit_time_ms",
)


def compute_feature_drift(
    training_df: DataFrame, parsed_messages_df: DataFrame
) -> DataFrame:
    """For each feature, count live values that are missing or below, above or within the training range.

    Laps are deduplicated by ``id``, keeping the latest message.
    """
    train_ranges = fit_ranges(filter_split(training_df, "train"), MEASURED_FEATURES)
    keyed_messages_df = parsed_messages_df.select(
        "id", "msg_offset", *MEASURED_FEATURES
    ).dropna(subset=["id"])

    def build_drift_stats(feature: str) -> Column:
        value = F.col(feature)
        train_min, train_max = (
            F.lit(bound).cast("double") for bound in train_ranges[feature]
        )
        below_count = F.count_if(value < train_min)
        above_count = F.count_if(value > train_max)
        return F.struct(
            F.lit(feature).alias("feature"),
            train_min.alias("train_min"),
            train_max.alias("train_max"),
            F.count_if(value.isNull()).alias("missing"),
            below_count.alias("below"),
            above_count.alias("above"),
            (F.count(value) - below_count - above_count).alias("inside"),
        )

    latest_laps_df = last_wins(keyed_messages_df, ["id"], ["msg_offset"])
    return latest_laps_df.agg(
        F.array(*map(build_drift_stats, MEASURED_FEATURES)).alias("tallies")
    ).select(F.inline("tallies"))
