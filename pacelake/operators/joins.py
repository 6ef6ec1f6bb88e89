"""Lookup joins that tolerate skewed join keys."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacelake.functions.times import floor_div_micros
from pacelake.workspace import write_and_read_back

BROADCAST_CONF_KEY = "spark.pacelake.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 128 << 20

_BYTES_PER_VALUE = 16
_BUCKETS_PER_MAX_AGE = 12
_MAX_TIMESTAMP_MICROS = (1 << 63) - 1


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a table of numeric and string columns and return whether its estimated size is within the broadcast limit."""
    string_sizes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in table.dtypes
        if dtype == "string"
    ]
    size_bytes = (
        table.agg(
            F.sum(sum(string_sizes, F.lit(_BYTES_PER_VALUE * len(table.columns))))
        ).first()[0]
        or 0
    )
    return size_bytes <= int(
        table.sparkSession.conf.get(BROADCAST_CONF_KEY, str(MAX_BROADCAST_BYTES))
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of numeric and string columns if it is small enough."""
    return F.broadcast(table) if fits_broadcast(table) else table


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *also: Column,
) -> DataFrame:
    """Join ``rows`` to a table with few rows per key, with extra join conditions in ``also``. Null keys never match.

    No join hint is added: Spark broadcasts the table if it is below the session's threshold.
    Otherwise, adaptive query execution splits skewed partitions across tasks, but only if the join does
    not share its shuffle with an upstream or downstream aggregation. A redundant join key, equal for
    every match, forces a separate shuffle.
    """
    right_keys = [f"_their_{key}" for key in keys]
    key_conditions = [
        F.col(left_key) == F.col(right_key)
        for left_key, right_key in zip(keys, right_keys)
    ]
    redundant_condition = F.isnull(keys[0]) == F.isnull(right_keys[0])
    renamed = table.withColumnsRenamed(dict(zip(keys, right_keys)))
    return rows.join(renamed, [*key_conditions, redundant_condition, *also], how).drop(
        *right_keys
    )


def lookup_as_of(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    time_column: str,
    max_age: timedelta,
) -> DataFrame:
    """As-of join each row to the latest table row for its key at or before its timestamp, at most ``max_age`` old.

    Both sides must have ``keys`` and ``time_column``, and ``table`` must be unique on those columns.
    Unmatched rows get nulls.

    Time is split into short buckets, and each table row is replicated to the buckets in which it is the latest.
    Each input row is compared only with the few entries in its bucket, so ``rows`` needs no sorting.
    """
    max_age_micros = max_age // timedelta(microseconds=1)
    time_micros = F.unix_micros(time_column)
    expiry = (
        F.least(time_micros, F.lit(_MAX_TIMESTAMP_MICROS - max_age_micros))
        + max_age_micros
    )

    def to_bucket(micros: Column) -> Column:
        return floor_div_micros(micros, max(1, max_age_micros // _BUCKETS_PER_MAX_AGE))

    replaced_at = F.lead(time_micros).over(
        Window.partitionBy(*keys, "_slot").orderBy(time_column)
    )
    intervals = write_and_read_back(
        table.withColumn(
            "_slot", F.explode(F.sequence(to_bucket(time_micros), to_bucket(expiry)))
        )
        .withColumns({"_first": time_micros, "_last": F.least(expiry, replaced_at - 1)})
        .filter(to_bucket(F.col("_last")) >= F.col("_slot"))
        .drop(time_column)
    )
    in_interval = time_micros.between(F.col("_first"), F.col("_last"))
    joined = lookup(
        rows.withColumn("_slot", to_bucket(time_micros)),
        intervals,
        [*keys, "_slot"],
        "left",
        in_interval,
    )
    return joined.drop("_slot", "_first", "_last")
