"""Publish each historical session as one message containing its laps as CSV."""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.functions.csv_text import to_csv_line, quote_csv_field
from pacelake.functions.numbers import seconds_text
from pacelake.operators.joins import lookup
from pacelake.plans.history.schedule import (
    BackfillConfig,
    message_key,
    get_task_statuses,
)
from pacelake.plans.history.session_files import LAP_FILE_HEADER
from pacelake.plans.timing.laps import get_latest_laps_for_sessions, deduplicate_drivers
from pacelake.sources.logs import MessageLog
from pacelake.workspace import write_and_read_back

log = logging.getLogger(__name__)

# A session with more timing rows than this is too large to send to one task before deduplication.
MAX_SESSION_ROWS = 50_000
# Above this many timing rows per lap, shuffling every row once costs more than shuffling every lap twice.
MAX_ROWS_PER_LAP = 2

_LINE_END = "\r\n"


@dataclass(frozen=True)
class ExportReport:
    planned: int
    sent: int


def build_lap_files(
    laps_df: DataFrame,
    sessions_df: DataFrame,
    drivers_df: DataFrame,
    num_partitions: int | None = None,
) -> DataFrame:
    """Serialise each session's latest lap records to CSV in ``msg_value``.

    Laps are deduplicated before collection, so each group has one line per car and lap and is bounded
    by the message size. ``num_partitions`` is passed to :func:`get_latest_laps_for_sessions`.
    """
    columns = (
        "lap_time_ms",
        "track_status",
        "lap_position",
        "compound",
        "tyre_life",
        "fresh_tyre",
    )
    latest_laps_df = get_latest_laps_for_sessions(
        laps_df, sessions_df.select("session_key"), *columns, partitions=num_partitions
    )
    line = to_csv_line(
        quote_csv_field(F.col("driver")),
        F.col("lap_number"),
        seconds_text(F.col("lap_time_ms")),
        quote_csv_field(F.col("track_status")),
        F.col("lap_position"),
        quote_csv_field(F.col("compound")),
        F.col("tyre_life"),
        F.when(F.col("fresh_tyre"), "True").when(~F.col("fresh_tyre"), "False"),
    )
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("driver_number", "lap_number", line.alias("line")))
    )["line"]
    return (
        lookup(latest_laps_df, deduplicate_drivers(drivers_df), ["driver_number"])
        .groupBy("session_key")
        .agg(
            F.concat_ws(
                _LINE_END, F.lit(LAP_FILE_HEADER), sorted_lines, F.lit("")
            ).alias("msg_value")
        )
    )


def _build_messages(
    laps_df: DataFrame, sessions_df: DataFrame, drivers_df: DataFrame
) -> DataFrame:
    """Add ``msg_value`` to ``sessions_df``, which must include ``timing_rows`` and ``estimated_laps``.

    Regular sessions are shuffled once, directly to the task that writes their message. Large sessions
    are first deduplicated in a shuffle by lap, as are all sessions when most rows are duplicates.
    """

    def with_lap_files(
        selected_sessions_df: DataFrame,
        candidate_laps_df: DataFrame,
        num_partitions: int | None = None,
    ) -> DataFrame:
        files_df = build_lap_files(
            candidate_laps_df, selected_sessions_df, drivers_df, num_partitions
        )
        # Each task has few sessions, so use a shuffle hash join. A sort-merge join would sort the CSV payloads.
        return files_df.join(
            selected_sessions_df.drop("timing_rows", "estimated_laps").hint(
                "shuffle_hash"
            ),
            "session_key",
        )

    is_large = F.col("timing_rows") > MAX_SESSION_ROWS
    regular_row_count, regular_lap_count, min_large_key, max_large_key = (
        sessions_df.agg(
            *[
                F.sum(F.when(~is_large, F.col(name)))
                for name in ("timing_rows", "estimated_laps")
            ],
            *[
                agg_func(F.when(is_large, F.col("session_key")))
                for agg_func in (F.min, F.max)
            ],
        ).first()
    )
    if (
        regular_row_count is None
        or regular_row_count > MAX_ROWS_PER_LAP * regular_lap_count
    ):
        return with_lap_files(sessions_df, laps_df)

    # Each task both deduplicates and collects lines, so it gets half the rows of a normal shuffle partition.
    # Use at least two partitions, since a single partition would be shuffled again for the join.
    max_partitions = 2 * int(
        laps_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        2, min(max_partitions, math.ceil(regular_row_count / MAX_SESSION_ROWS))
    )
    regular_messages_df = with_lap_files(
        sessions_df.filter(~is_large), laps_df, num_partitions
    )
    if min_large_key is None:
        return regular_messages_df
    laps_in_range_df = laps_df.filter(
        F.col("session_key").between(min_large_key, max_large_key)
    )
    return regular_messages_df.unionByName(
        with_lap_files(sessions_df.filter(is_large), laps_in_range_df)
    )


def export_sessions(
    tables: Mapping[str, DataFrame], config: BackfillConfig, output_log: MessageLog
) -> ExportReport:
    """Publish every ready session in the backfill, using its ``session_key`` as the offset."""
    size_aggs = {
        "timing_rows": F.count("*"),
        "estimated_laps": F.approx_count_distinct(
            F.xxhash64("driver_number", "lap_number"), rsd=0.2
        ),
    }
    statuses_df = get_task_statuses(tables, config, **size_aggs)
    tasks_df = write_and_read_back(
        statuses_df.select(
            "session_key", message_key().alias("msg_key"), "status", *size_aggs
        )
    )
    is_ready = F.col("status") == "ready"
    messages_df = _build_messages(
        tables["laps"], tasks_df.filter(is_ready), tables["drivers"]
    )
    output_log.publish(messages_df.withColumnRenamed("session_key", "msg_offset"))

    report = ExportReport(*tasks_df.agg(F.count("*"), F.count_if(is_ready)).first())
    log.info("Sent %d of %d planned sessions", report.sent, report.planned)
    return report


def summarise_exported_sessions(messages_df: DataFrame) -> DataFrame:
    """Return exported messages keyed by ``session_key``, with each message's lap count in ``laps``."""
    unquoted_text = F.regexp_replace("msg_value", '"[^"]*+"', "")
    lap_count = F.regexp_count(unquoted_text, F.lit(_LINE_END)).cast("bigint") - 1
    return messages_df.select(
        F.col("msg_offset").alias("session_key"),
        "msg_key",
        "msg_value",
        lap_count.alias("laps"),
    )
