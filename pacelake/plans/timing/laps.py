"""Deduplication of the polled timing tables, the first step of most timing jobs."""

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.functions.text import empty_to_null, fill_unknown
from pacelake.operators.dedup import first_wins, last_wins
from pacelake.operators.joins import fits_broadcast, lookup
from pacelake.schemas import LAPS
from pacelake.sinks.keyed_table import KeyedTable

# A run is one car in one session.
RUN_KEY = ("session_key", "driver_number")
LAP_KEY = (*RUN_KEY, "lap_number")


def get_latest_laps(laps: DataFrame, *columns: str) -> DataFrame:
    """Return the lap key and ``columns`` from the latest record for each lap.

    Filter on those columns only after deduplication, or a corrected lap could revert to a stale record.
    """
    return last_wins(
        laps.select(*LAP_KEY, "lap_row_id", *columns), LAP_KEY, ["lap_row_id"]
    ).drop("lap_row_id")


def get_race_sessions(sessions: DataFrame) -> DataFrame:
    """Return the distinct race sessions."""
    return (
        sessions.filter(F.col("session_type") == "Race").drop("session_type").distinct()
    )


def get_latest_laps_for_sessions(
    laps: DataFrame, sessions: DataFrame, *columns: str, partitions: int | None = None
) -> DataFrame:
    """Return the latest lap records joined to ``sessions``, which must have one row per session.

    If ``sessions`` can be broadcast, the join filters laps before any shuffle. Otherwise laps are deduplicated
    first, so the join processes each lap once and leaves them partitioned by session for downstream steps.

    On the broadcast path, ``partitions`` repartitions the filtered rows by session into that many partitions, so
    grouping by session needs no second shuffle. Duplicates are then shuffled too, so no session may be very large.
    """
    if fits_broadcast(sessions):
        session_columns = sessions.drop("session_key").columns
        session_laps = laps.join(F.broadcast(sessions), "session_key")
        if partitions is not None:
            session_laps = session_laps.repartition(partitions, "session_key")
        return get_latest_laps(session_laps, *columns, *session_columns)
    return lookup(get_latest_laps(laps, *columns), sessions, ["session_key"], "inner")


def get_race_laps(laps: DataFrame, sessions: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record for each race lap, with its ``season``."""
    return get_latest_laps_for_sessions(
        laps,
        get_race_sessions(sessions.select("session_key", "session_type", "season")),
        *columns
    )


def deduplicate_drivers(drivers: DataFrame) -> DataFrame:
    """Return the first entry per car number, with ``driver`` (the acronym), ``last_name`` and ``constructor``."""
    return first_wins(drivers, ["driver_number"], ["entry_no"]).select(
        "driver_number",
        F.col("name_acronym").alias("driver"),
        "last_name",
        F.col("team_name").alias("constructor"),
    )


def is_pit_out_lap() -> Column:
    """Return whether the lap begins with a pit stop."""
    return empty_to_null("pit_out_time").isNotNull()


def is_clear_lap() -> Column:
    """Return whether the lap is comparable with others: timed, on a clear track and not the opening lap."""
    return (
        (F.col("lap_number") > 1)
        & (F.col("track_status") == "1")
        & (F.col("lap_time_ms") > 0)
    )


def first_compound() -> Column:
    """Return an aggregate expression for the first non-empty compound in lap order."""
    return fill_unknown(
        F.min_by("compound", F.when(F.col("compound") != "", F.col("lap_number")))
    )


def get_lap_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table that stores the latest record for each lap."""
    return KeyedTable(spark, path, LAPS, keys=LAP_KEY, newest_by=["lap_row_id"])


def split_into_batches(laps: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split timing rows into ``num_batches`` ranges in arrival order, allowing Parquet predicate pushdown."""
    row_id = F.col("lap_row_id")
    quantiles = [index / num_batches for index in range(1, num_batches)]
    boundaries = (
        laps.agg(F.percentile_approx(row_id, quantiles)).first()[0]
        if quantiles
        else None
    )
    remaining = laps
    for boundary in boundaries or []:
        yield remaining.filter(row_id <= boundary)
        remaining = laps.filter(row_id > boundary)
    yield remaining


def upsert_lap_batches(batches: Iterable[DataFrame], table: KeyedTable) -> DataFrame:
    """Upsert batches into the lap table in order and return its contents.

    Each batch is committed separately, but only the last one rewrites existing data.
    """
    pending_batches = list(batches)
    for batch_number, batch in enumerate(pending_batches, 1):
        table.upsert(batch, more_follow=batch_number < len(pending_batches))
    stored_laps = table.read()
    return stored_laps.select(*LAP_KEY, *stored_laps.drop(*LAP_KEY).columns)
