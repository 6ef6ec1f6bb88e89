"""End-to-end history job: publish sessions, land them, summarise them and load the serving table."""

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pacelake import storage
from pacelake.operators.parallel import repartition_across_cores
from pacelake.plans.history.export import export_sessions
from pacelake.plans.history.lake import SessionLake
from pacelake.plans.history.lap_stats import (
    LAP_STATS_SCHEMA,
    read_summary,
    summarise_lines,
)
from pacelake.plans.history.schedule import BackfillConfig
from pacelake.plans.history.session_files import explode_file_lines
from pacelake.schemas import KEYED_MESSAGES
from pacelake.sinks.serving import ServingTable
from pacelake.sources.logs import FileLog

log = logging.getLogger(__name__)


def run_history(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    config: BackfillConfig,
    root: str,
    target: ServingTable,
) -> dict[str, int]:
    """Run the four stages under ``root`` and return each stage's output row count.

    Completed stages are checkpointed in ``root``. The next call with the same config resumes an
    interrupted run at its first incomplete stage. After a complete run, all stages run again.
    """
    progress_file = f"{root}/progress.json"
    progress = storage.read_control_file(spark, progress_file)
    if progress.get("backfill") != repr(config) or "loaded" in progress["rows"]:
        progress = {"backfill": repr(config), "rows": {}}

    lake = SessionLake(spark, f"{root}/lake")
    stats_folder = f"{root}/stats"

    def publish_sessions() -> int:
        # Logs are append-only, so each attempt uses a new one to avoid ingesting earlier attempts' messages.
        progress["log"] = f"messages/{uuid.uuid4().hex}"
        return export_sessions(
            tables, config, FileLog(f"{root}/{progress['log']}")
        ).sent

    def land_sessions() -> int:
        messages_df = FileLog(f"{root}/{progress['log']}").read(spark, KEYED_MESSAGES)
        return lake.land(repartition_across_cores(messages_df, "msg_offset"))

    def load_serving_table() -> int:
        stats_df = read_summary(spark, stats_folder)
        target.replace(stats_df, LAP_STATS_SCHEMA)
        return stats_df.count()

    stages = {
        "published": publish_sessions,
        "landed": land_sessions,
        "summarised": lambda: summarise_lines(
            explode_file_lines(lake.read()), stats_folder
        ).count(),
        "loaded": load_serving_table,
    }
    for name, run_stage in stages.items():
        if name not in progress["rows"]:
            progress["rows"][name] = run_stage()
            storage.write_control_file(spark, progress_file, progress)
        log.info("History job: %s %d rows", name, progress["rows"][name])
    return progress["rows"]
