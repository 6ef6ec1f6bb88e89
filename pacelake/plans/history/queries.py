"""History jobs that run on a directory of raw tables. Each run writes to a new output directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pacelake.plans.history import (
    audits,
    export,
    lake,
    lap_stats,
    results,
    schedule,
    serving,
)
from pacelake.plans.history.end_to_end import run_history
from pacelake.plans.history.session_files import (
    get_valid_files,
    get_latest_files,
    get_latest_lap_lines,
    with_key_parts,
)
from pacelake.schemas import KEYED_MESSAGES
from pacelake.sinks.serving import ServingTable
from pacelake.sources.logs import FileLog
from pacelake.sources.tables import Tables
from pacelake.workspace import new_run_folder

DEFAULT_BACKFILL = schedule.BackfillConfig(
    first_season=2018, last_season=2024, as_of=date(2024, 9, 1)
)


def _read_session_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["session_messages"]


def past_events(
    spark: SparkSession,
    data_dir: str,
    backfill: schedule.BackfillConfig = DEFAULT_BACKFILL,
) -> DataFrame:
    """Return the events eligible for backfill: completed or undated, excluding test events."""
    return schedule.get_completed_events(Tables(spark, data_dir)["meetings"], backfill)


def session_backfill_plan(
    spark: SparkSession,
    data_dir: str,
    backfill: schedule.BackfillConfig = DEFAULT_BACKFILL,
) -> DataFrame:
    """Return each past event's qualifying and race tasks with their status, numbered in calendar order."""
    return schedule.with_task_number(
        schedule.get_task_statuses(Tables(spark, data_dir), backfill)
    )


def backfill_load_report(
    spark: SparkSession,
    data_dir: str,
    backfill: schedule.BackfillConfig = DEFAULT_BACKFILL,
) -> DataFrame:
    """Count attempted and successful session loads per batch of six, per season and overall."""
    return schedule.build_load_report(session_backfill_plan(spark, data_dir, backfill))


def historical_session_export(
    spark: SparkSession,
    data_dir: str,
    backfill: schedule.BackfillConfig = DEFAULT_BACKFILL,
) -> DataFrame:
    """Publish each past qualifying and race session as one CSV message and return a summary of the log."""
    output_log = FileLog(new_run_folder(spark, "session_export"))
    export.export_sessions(Tables(spark, data_dir), backfill, output_log)
    return export.summarise_exported_sessions(output_log.read(spark, KEYED_MESSAGES))


def lap_stats_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average and fastest lap times per driver and compound, with totals, from the lake's CSV files."""
    run_folder = new_run_folder(spark, "lap_stats")
    lake.write_season_files(
        get_latest_files(_read_session_messages(spark, data_dir)), f"{run_folder}/lake"
    )
    return lap_stats.summarise_lake(spark, f"{run_folder}/lake", f"{run_folder}/stats")


def lap_stats_serving_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each driver's average lap time via TSV files and return the serving table."""
    run_folder = new_run_folder(spark, "serving_load")
    target = ServingTable.in_folder(f"{run_folder}/driver_means")
    serving.write_load_files(
        lap_stats.lap_stats(
            get_latest_lap_lines(_read_session_messages(spark, data_dir))
        ),
        f"{run_folder}/load",
    )
    serving.load_driver_averages(
        spark, f"{run_folder}/load", target, f"{run_folder}/quarantine"
    )
    return target.read(spark, serving.DRIVER_AVERAGES_SCHEMA)


def historical_end_to_end(
    spark: SparkSession,
    data_dir: str,
    backfill: schedule.BackfillConfig = DEFAULT_BACKFILL,
) -> DataFrame:
    """Publish, ingest, aggregate and load past sessions in one run and return the serving table."""
    run_folder = new_run_folder(spark, "history")
    target = ServingTable.in_folder(f"{run_folder}/serving")
    run_history(spark, Tables(spark, data_dir), backfill, run_folder, target)
    return target.read(spark, lap_stats.LAP_STATS_SCHEMA)


def race_results_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert result files with minute:second times to the eight-column lap file schema."""
    return results.convert_results(
        get_latest_files(_read_session_messages(spark, data_dir)),
        new_run_folder(spark, "results"),
    )


def lap_stats_with_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lap statistics per season over the union of lap files and converted result files."""
    files = with_key_parts(get_latest_files(_read_session_messages(spark, data_dir)))
    return lap_stats.lap_stats(results.union_laps_and_results(files), by=["season"])


def lake_laps(
    spark: SparkSession,
    data_dir: str,
    season: str | None = None,
    session: str | None = None,
) -> DataFrame:
    """Parse the latest session files into the typed lap table and read it back."""
    folder = new_run_folder(spark, "lap_table")
    lake.write_lap_table(
        get_latest_files(_read_session_messages(spark, data_dir)), folder
    )
    return lake.read_lap_table(spark, folder, season=season, session=session)


def lake_season_read(
    spark: SparkSession, data_dir: str, season: str = "2024", session: str = "R"
) -> DataFrame:
    """Read one season's races from the lake and rank each event's drivers by fastest lap."""
    return lap_stats.rank_drivers_by_fastest_lap(
        lake_laps(spark, data_dir, season, session)
    )


def lake_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, header, short, invalid-time and valid lines in the latest version of each session file."""
    return audits.audit_lines(
        get_latest_files(_read_session_messages(spark, data_dir)),
        new_run_folder(spark, "bad_lines"),
    )


def lake_backfill_gaps(
    spark: SparkSession,
    data_dir: str,
    backfill: schedule.BackfillConfig = DEFAULT_BACKFILL,
) -> DataFrame:
    """Find scheduled qualifying and race files that are missing or contain no laps."""
    tasks = schedule.build_session_tasks(Tables(spark, data_dir)["meetings"], backfill)
    return audits.find_backfill_gaps(
        tasks, get_latest_files(_read_session_messages(spark, data_dir))
    )


def session_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, added and removed lap lines in each republished session file."""
    return audits.diff_revisions(
        get_valid_files(_read_session_messages(spark, data_dir))
    )


def qualifying_vs_race_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver's fastest qualifying lap with their median race lap, per event."""
    return lap_stats.compare_qualifying_to_race_pace(
        get_latest_lap_lines(_read_session_messages(spark, data_dir))
    )
