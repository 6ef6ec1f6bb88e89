"""Entry points for the timing jobs, which read a folder of raw tables. Outputs go to a new folder for each run."""

from pyspark.sql import DataFrame, SparkSession

from pacelake.plans.messages import write_parsed_and_quarantine_malformed
from pacelake.plans.timing import feed, laps, pace, pits, races
from pacelake.plans.timing.lap_messages import parse_lap_messages
from pacelake.sources.logs import FileLog
from pacelake.sources.tables import Tables
from pacelake.workspace import new_run_folder

DEFAULT_SEASON = 2024


def lap_event_feed(
    spark: SparkSession, data_dir: str, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Publish the season's race laps with circuit, driver and pit data as JSON events, and read them back."""
    event_log = FileLog(new_run_folder(spark, "lap_events"))
    feed.publish_lap_events(Tables(spark, data_dir), season, event_log)
    return feed.read_published_lap_events(spark, event_log)


def lap_feed_drop_audit(
    spark: SparkSession, data_dir: str, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Count the timing rows published to the lap event feed, and the dropped rows by reason."""
    return feed.audit_dropped_rows(Tables(spark, data_dir), season)


def lap_messages_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lap messages into 17 typed columns, flagging and quarantining malformed messages."""
    parsed = parse_lap_messages(
        Tables(spark, data_dir).for_parsing("lap_messages").drop("sent_at")
    )
    return write_parsed_and_quarantine_malformed(
        parsed, new_run_folder(spark, "parsed_laps")
    )


def lap_table_upsert(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Upsert the timing rows in ``deliveries`` batches into a table holding the latest record for each lap."""
    table = laps.get_lap_table(spark, new_run_folder(spark, "current_laps"))
    return laps.upsert_lap_batches(
        laps.split_into_batches(Tables(spark, data_dir)["laps"], deliveries), table
    )


def race_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finishing order of every race, with each driver's best lap and places gained."""
    tables = Tables(spark, data_dir)
    return races.classify_races(
        tables["laps"], tables["track_sessions"], tables["drivers"]
    )


def championship_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's drivers by championship points."""
    tables = Tables(spark, data_dir)
    return races.compute_season_standings(
        tables["laps"], tables["track_sessions"], tables["drivers"]
    )


def pit_strategy_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate race results by circuit and tyre strategy."""
    tables = Tables(spark, data_dir)
    return races.compute_strategy_outcomes(
        tables["laps"], tables["track_sessions"], tables["meetings"]
    )


def driver_form_before_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time average finishing positions for drivers and constructors before each race."""
    tables = Tables(spark, data_dir)
    return races.compute_pre_race_form(
        tables["laps"], tables["track_sessions"], tables["drivers"]
    )


def pit_stop_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's teams by median race pit stop duration."""
    tables = Tables(spark, data_dir)
    return pits.rank_teams_by_pit_duration(
        tables["pit_stops"], tables["track_sessions"], tables["drivers"]
    )


def pit_stop_time_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the milliseconds lost per pit stop at each circuit, for comparison with tyre degradation."""
    tables = Tables(spark, data_dir)
    return pits.compute_pit_time_loss(
        tables["laps"], tables["track_sessions"], tables["meetings"]
    )


def pit_record_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find race stops that appear in either the timing rows or the pit lane records, but not both."""
    tables = Tables(spark, data_dir)
    return pits.find_unmatched_stops(
        tables["laps"], tables["pit_stops"], tables["track_sessions"]
    )


def tyre_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the milliseconds lost per lap of tyre age for every race stint."""
    tables = Tables(spark, data_dir)
    return pace.compute_tyre_degradation(tables["laps"], tables["track_sessions"])


def lap_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lap time quantiles per season, session type and compound."""
    tables = Tables(spark, data_dir)
    return pace.compute_lap_time_quantiles(tables["laps"], tables["track_sessions"])


def driver_pace_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each driver's pace, controlling for track and field strength."""
    return pace.compute_pace_ratings(Tables(spark, data_dir)["laps"])
