"""Backfill planning: select and order the historical sessions to load."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.functions.times import time_or_null, utc_day
from pacelake.operators.joins import lookup
from pacelake.operators.ordered import with_row_number
from pacelake.operators.summaries import subtotals

# Session types to backfill, mapped to their labels in message keys.
SESSION_LABELS = {"Qualifying": "Q", "Race": "R"}
# Events whose name contains any of these are tests, not race weekends.
TEST_EVENT_WORDS = ("pre-season", "test")
TASKS_PER_BATCH = 6


@dataclass(frozen=True)
class BackfillConfig:
    """Backfill settings: an inclusive season range, an ``as_of`` cutoff date and an optional event name filter."""

    first_season: int
    last_season: int
    as_of: date
    events: Sequence[str] | None = None


def get_completed_events(meetings: DataFrame, backfill: BackfillConfig) -> DataFrame:
    """Return completed or undated race weekends, with the best available date as ``held_on``."""
    event_name = F.col("event_name")
    held_on = F.coalesce(
        "event_date", "session5_date", "session4_date", "session3_date"
    )
    events = meetings.filter(
        F.col("season").between(backfill.first_season, backfill.last_season)
        & ~event_name.rlike("(?i)" + "|".join(TEST_EVENT_WORDS))
        & (held_on.isNull() | (held_on <= backfill.as_of))
    )
    if backfill.events:
        events = events.filter(event_name.isin(*backfill.events))
    return events.select(
        "meeting_key", "season", "round_number", "event_name", held_on.alias("held_on")
    ).distinct()


def build_session_tasks(meetings: DataFrame, backfill: BackfillConfig) -> DataFrame:
    """Build a qualifying task and a race task for each completed event, distinguished by ``session``."""
    return get_completed_events(meetings, backfill).withColumn(
        "session", F.explode(F.lit(list(SESSION_LABELS.values())))
    )


def message_key() -> Column:
    """Build the message key used to publish a task's file."""
    return F.concat_ws("_", "season", "event_name", "session")


def get_task_statuses(
    tables: Mapping[str, DataFrame], backfill: BackfillConfig, **lap_aggs: Column
) -> DataFrame:
    """Return the tasks with their ``session_key`` and ``status``: ``ready`` or the reason they can't be loaded.

    ``lap_aggs`` adds per-session aggregates, computed in the same pass that checks whether a session has laps.
    """
    session_label = F.coalesce(
        *[
            F.when(F.col("session_type") == session_type, label)
            for session_type, label in SESSION_LABELS.items()
        ]
    )
    sessions = (
        tables["track_sessions"]
        .filter(F.col("session_type").isin(*SESSION_LABELS))
        .groupBy("meeting_key", session_label.alias("session"))
        .agg(
            F.min("session_key").alias("session_key"),
            F.min_by(utc_day(time_or_null(F.col("date_start"))), "session_key").alias(
                "day"
            ),
        )
    )
    agg_exprs = [expr.alias(name) for name, expr in lap_aggs.items()]
    lap_summary = (
        tables["laps"]
        .groupBy("session_key")
        .agg(F.lit(True).alias("has_laps"), *agg_exprs)
    )
    status = (
        F.when(F.col("session_key").isNull(), "no_session")
        .when(F.col("day").isNull(), "no_date")
        .when(F.col("day") > backfill.as_of, "future")
        .when(F.col("has_laps").isNull(), "no_laps")
        .otherwise("ready")
    )
    return (
        build_session_tasks(tables["meetings"], backfill)
        .join(
            lookup(sessions, lap_summary, ["session_key"]),
            ["meeting_key", "session"],
            "left",
        )
        .withColumn("status", status)
        .select(
            "meeting_key",
            "session",
            "season",
            "event_name",
            "round_number",
            "session_key",
            "status",
            *lap_aggs
        )
    )


def with_task_number(tasks: DataFrame) -> DataFrame:
    """Add a 1-based ``task_no`` per season in calendar order, with qualifying before the race."""
    with_null_flag = tasks.withColumn("unplaced", F.col("round_number").isNull())
    numbered = with_row_number(
        with_null_flag,
        ["season"],
        ["unplaced", "round_number", "meeting_key", "session"],
        "task_no",
    )
    return numbered.select(
        "meeting_key",
        "session",
        "season",
        "event_name",
        "task_no",
        "session_key",
        "status",
    )


def build_load_report(plan: DataFrame, batch_size: int = TASKS_PER_BATCH) -> DataFrame:
    """Count attempts and successes of numbered tasks per batch, per season and overall."""
    batch_no = F.call_function("div", F.col("task_no") - 1, F.lit(batch_size)) + 1
    return subtotals(
        plan.select("season", batch_no.alias("batch_no"), "status"),
        {"batch": ["season", "batch_no"], "season": ["season"], "all": []},
        F.count("status").alias("attempts"),
        F.count_if(F.col("status") == "ready").alias("successes"),
    ).select("scope", "season", "batch_no", "attempts", "successes")
