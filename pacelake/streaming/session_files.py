"""Streaming consumers of the session file log: lake ingestion, raw archiving and live lap statistics."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.operators.joins import lookup
from pacelake.plans.history.lake import (
    SessionLake,
    safe_partition_value,
    upsert_offsets_and_keep_latest,
    get_offset_index,
)
from pacelake.plans.history.lap_stats import LAP_STATS_SCHEMA, merge_lap_sums
from pacelake.plans.history.session_files import (
    get_valid_files,
    get_latest_files,
    explode_file_lines,
    rejection_reason,
    parse_lines,
)
from pacelake.schemas import KEYED_MESSAGES
from pacelake.sinks.files import batch_folder, read_batches, write_parquet_and_count
from pacelake.sinks.keyed_table import KeyedTable
from pacelake.sinks.objects import put_objects
from pacelake.sinks.serving import ServingTable
from pacelake.sources.logs import MessageLog
from pacelake.streaming.runner import run_batches
from pacelake.workspace import cached

log = logging.getLogger(__name__)

_RECEIPTS_SCHEMA = (
    "msg_offset bigint, msg_key string, failure string, size_bytes bigint"
)
_AGGREGATES_FIELD = "sums array<struct<driver: string, compound: string, laps: bigint, total: double, fastest: double>>"
_FILE_AGGREGATES_SCHEMA = (
    f"block bigint, msg_key string, msg_offset bigint, {_AGGREGATES_FIELD}"
)
_BUCKET_AGGREGATES_SCHEMA = f"block bigint, batch_id bigint, {_AGGREGATES_FIELD}"
_NUM_BUCKETS = 1024


def land_session_files(
    spark: SparkSession, source: MessageLog, root: str, every: str | None = None
) -> SessionLake:
    """Incrementally ingest the log into the lake at ``root`` and return the lake."""
    lake = SessionLake(spark, root)
    run_batches(spark, source, KEYED_MESSAGES, lake.land, root, every)
    return lake


def _archive_path(segments: Column) -> Column:
    return F.concat(F.lit("historical/"), F.array_join(segments, "/"), F.lit(".csv"))


def object_name(key: Column | str) -> Column:
    """Return the archive object name for a key, escaped to prevent path traversal and collisions."""
    escaped = F.transform(
        F.split(key, "_"),
        lambda segment: F.replace(
            F.url_encode(safe_partition_value(segment)), F.lit("."), F.lit("%2E")
        ),
    )
    return _archive_path(escaped)


def archive_session_files(
    spark: SparkSession, source: MessageLog, root: str, every: str | None = None
) -> DataFrame:
    """Archive each key's latest value as a raw object under ``objects`` and return every message's outcome."""
    index = get_offset_index(spark, f"{root}/index")
    receipts_path = f"{root}/receipts"

    def archive_batch(batch: DataFrame, batch_id: int) -> None:
        size = F.octet_length("msg_value").cast("bigint")
        receipts = batch.select(
            "msg_offset",
            "msg_key",
            rejection_reason().alias("failure"),
            size.alias("size_bytes"),
        )
        received_count = write_parquet_and_count(
            receipts, batch_folder(receipts_path, batch_id)
        )
        latest_files = upsert_offsets_and_keep_latest(get_valid_files(batch), index)
        archived_count = put_objects(
            latest_files.withColumn("name", object_name("msg_key")), f"{root}/objects"
        )
        log.info(
            "Batch %d: archived %d of %d messages",
            batch_id,
            archived_count,
            received_count,
        )

    run_batches(spark, source, KEYED_MESSAGES, archive_batch, root, every)

    latest_offsets = index.read().select(
        "msg_offset", F.lit("stored").alias("standing")
    )
    return (
        read_batches(spark, receipts_path, _RECEIPTS_SCHEMA)
        .join(latest_offsets, "msg_offset", "left")
        .select(
            "msg_offset",
            F.coalesce("failure", "standing", F.lit("superseded")).alias("outcome"),
            F.when(
                F.col("failure").isNull(), _archive_path(F.split("msg_key", "_"))
            ).alias("path"),
            "size_bytes",
        )
    )


def aggregate_laps_by_file(files: DataFrame) -> DataFrame:
    """Aggregate each file's laps by driver and compound into ``sums``, which is empty for a file without laps."""
    lap_time = F.col("lap_time_seconds")
    lap_metrics = {
        "laps": lap_time.isNotNull().cast("int"),
        "total": lap_time,
        "fastest": lap_time,
    }
    return _collect_aggregates(
        parse_lines(explode_file_lines(files)).withColumns(lap_metrics),
        ["msg_key", "msg_offset"],
    )


def _collect_aggregates(
    partial_aggregates: DataFrame, group_keys: list[str]
) -> DataFrame:
    aggregates = partial_aggregates.groupBy(*group_keys, "driver", "compound").agg(
        F.sum("laps").alias("laps"),
        F.sum("total").alias("total"),
        F.min("fastest").alias("fastest"),
    )
    non_empty_aggregate = F.when(
        F.col("laps") > 0, F.struct(*aggregates.drop(*group_keys).columns)
    )
    return aggregates.groupBy(*group_keys).agg(
        F.collect_list(non_empty_aggregate).alias("sums")
    )


def maintain_lap_stats(
    spark: SparkSession,
    source: MessageLog,
    target: ServingTable,
    root: str,
    every: str | None = None,
) -> None:
    """Refresh the lap statistics in ``target`` after every micro-batch.

    A minimum can't be retracted, so partial aggregates are stored per file and replaced by each new version.
    Files are hashed into a fixed number of buckets (the ``block`` column). Only the buckets affected by
    a batch are re-aggregated, and the bucket aggregates are then merged into the final statistics.
    """
    file_table = KeyedTable(
        spark,
        f"{root}/file_sums",
        _FILE_AGGREGATES_SCHEMA,
        keys=["block", "msg_key"],
        newest_by=["msg_offset"],
    )
    bucket_table = KeyedTable(
        spark,
        f"{root}/block_sums",
        _BUCKET_AGGREGATES_SCHEMA,
        keys=["block"],
        newest_by=["batch_id"],
    )

    def refresh_stats(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("msg_key"), F.lit(_NUM_BUCKETS))
        with cached(
            aggregate_laps_by_file(get_latest_files(batch)).withColumn("block", bucket)
        ) as updates:
            file_table.upsert(updates)
            affected_rows = lookup(
                file_table.read(near=updates),
                updates.select("block").distinct(),
                ["block"],
                "left_semi",
            )
            bucket_aggregates = _collect_aggregates(
                affected_rows.select("block", F.inline_outer("sums")), ["block"]
            )
            bucket_table.upsert(
                bucket_aggregates.withColumn("batch_id", F.lit(batch_id))
            )
        target.replace(
            merge_lap_sums(bucket_table.read().select(F.inline("sums"))),
            LAP_STATS_SCHEMA,
        )

    run_batches(spark, source, KEYED_MESSAGES, refresh_stats, root, every)
