"""Session file audits: line validation, revision diffs and backfill gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.functions.csv_text import split_csv_line, csv_lines
from pacelake.operators.columns import with_materialized_column
from pacelake.operators.joins import lookup
from pacelake.operators.ordered import with_lag
from pacelake.operators.parallel import repartition_across_cores
from pacelake.plans.history.schedule import message_key
from pacelake.plans.history.session_files import (
    LAP_FILE_HEADER,
    MIN_LAP_FIELDS,
    explode_file_lines,
    is_lap_line,
    is_session_key,
    parse_lap_seconds,
)
from pacelake.sinks.files import write_quarantine
from pacelake.workspace import materialize, write_and_read_back

LINE_CLASSES = ("blank", "header", "short", "bad_time", "valid")
_INVALID_LINE_CLASSES = ("short", "bad_time")


def classify_lines(files_df: DataFrame) -> DataFrame:
    """Explode files into lines and set ``line_class`` to the first matching entry in ``LINE_CLASSES``."""
    line, fields = F.col("line"), F.col("fields")
    line_class = (
        F.when(line == "", "blank")
        .when(line == LAP_FILE_HEADER, "header")
        .when(F.array_size(fields) < MIN_LAP_FIELDS, "short")
        .when(parse_lap_seconds(fields).isNotNull(), "valid")
        .when(line.isNotNull(), "bad_time")
    )
    return with_materialized_column(
        with_materialized_column(
            explode_file_lines(files_df), "fields", split_csv_line(line)
        ),
        "line_class",
        line_class,
    )


def audit_lines(files_df: DataFrame, quarantine_folder: str) -> DataFrame:
    """Count each file's lines by class and quarantine the invalid ones.

    Invalid lines are collected in the same aggregation as the counts, so each line is parsed only once.
    The collected lines are bounded by the size of their source message.
    """
    line_class = F.col("line_class")
    invalid_line = F.when(
        line_class.isin(*_INVALID_LINE_CLASSES),
        F.struct("line_no", "line", line_class.alias("reason")),
    )
    audit_df = materialize(
        classify_lines(files_df)
        .groupBy("msg_key", "msg_offset")
        .agg(
            F.count("line").alias("lines"),
            *[
                F.count_if(line_class == name).alias(f"{name}_lines")
                for name in LINE_CLASSES
            ],
            F.collect_list(invalid_line).alias("faults"),
        )
    )
    write_quarantine(audit_df.select("msg_key", F.inline("faults")), quarantine_folder)
    return audit_df.drop("faults")


def diff_revisions(versions_df: DataFrame) -> DataFrame:
    """Count the lap lines kept, added and removed between consecutive versions of each file.

    Only offsets are sorted. Content is joined back on the unique offset, so comparisons for a hot key
    are distributed across all executors.
    """
    offsets_df = materialize(versions_df.drop("content"))
    offset_pairs_df = with_lag(
        offsets_df, ["msg_key"], ["msg_offset"], "msg_offset", "previous_offset"
    ).dropna()
    required_versions_df = write_and_read_back(
        offset_pairs_df.withColumn(
            "version", F.explode(F.array("msg_offset", "previous_offset"))
        )
    )

    def get_content_at(offset_column: str) -> Column:
        return F.max(F.when(F.col("version") == F.col(offset_column), F.col("content")))

    content_pairs_df = (
        lookup(
            versions_df.select(F.col("msg_offset").alias("version"), "content"),
            required_versions_df,
            ["version"],
            "inner",
        )
        .groupBy(*offset_pairs_df.columns)
        .agg(
            get_content_at("msg_offset").alias("content"),
            get_content_at("previous_offset").alias("previous"),
        )
    )

    revision_columns = [*offset_pairs_df.columns, "is_identical"]
    content_map = F.create_map(F.lit(True), "content", F.lit(False), "previous")
    line_counts_df = (
        repartition_across_cores(content_pairs_df, "msg_offset", versions_df)
        .withColumn("is_identical", F.col("content") == F.col("previous"))
        .select(*revision_columns, F.explode(content_map).alias("is_new", "text"))
        .select(
            *revision_columns,
            "is_new",
            F.explode_outer(csv_lines(F.col("text"))).alias("line"),
        )
        .groupBy(*revision_columns, "line")
        .agg(
            F.count_if("is_new").alias("new"), F.count_if(~F.col("is_new")).alias("old")
        )
    )
    unchanged_count = F.least("new", "old")
    diff_counts = {
        "kept": unchanged_count,
        "added": F.col("new") - unchanged_count,
        "removed": F.col("old") - unchanged_count,
    }
    return (
        with_materialized_column(line_counts_df, "is_lap", is_lap_line(F.col("line")))
        .groupBy(*revision_columns)
        .agg(
            *[
                F.sum(F.when(F.col("is_lap"), line_count).otherwise(0)).alias(name)
                for name, line_count in diff_counts.items()
            ]
        )
        .select(
            "msg_offset", "msg_key", "previous_offset", *diff_counts, "is_identical"
        )
    )


def find_backfill_gaps(tasks_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return each scheduled session's ingestion state: ``landed`` or the reason for the gap."""
    lap_count = F.size(F.filter(csv_lines(F.col("content")), is_lap_line)).cast(
        "bigint"
    )
    landed_df = files_df.select("msg_key", "msg_offset", lap_count.alias("laps"))
    state = (
        F.when(~is_session_key(F.col("msg_key")), "bad_key")
        .when(F.col("msg_offset").isNull(), "missing")
        .when(F.col("laps") == 0, "no_laps")
        .otherwise("landed")
    )
    scheduled_df = tasks_df.select(
        "meeting_key", "session", message_key().alias("msg_key")
    )
    return (
        lookup(scheduled_df, landed_df, ["msg_key"])
        .fillna({"laps": 0})
        .withColumn("state", state)
    )
