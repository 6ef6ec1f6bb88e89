"""Streaming consumers of the weather log: the record feed and the latest forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.functions.text import folded
from pacelake.operators.quality import split_rejects
from pacelake.plans.weather.payloads import (
    RECORDS_SCHEMA,
    build_place_lookup,
    rejection_reason,
    resolve_payloads,
    to_readings,
    to_records,
    to_weather_messages,
)
from pacelake.schemas import WEATHER_PAYLOADS
from pacelake.sinks.files import batch_folder, write_quarantine, read_batches
from pacelake.sinks.keyed_table import KeyedTable
from pacelake.sources.logs import FileLog, MessageLog
from pacelake.streaming.runner import run_batches
from pacelake.workspace import cached

_FORECASTS_SCHEMA = """list_no bigint, valid_at timestamp, fetched_at timestamp, payload_id bigint,
    temp_k double, wind_speed double, pop double, is_rain boolean, item_no int"""


def stream_weather_records(
    spark: SparkSession,
    source: FileLog,
    circuits: DataFrame,
    root: str,
    circuit: str | None = None,
    every: str | None = None,
    copy_to: MessageLog | None = None,
) -> DataFrame:
    """Append tagged weather records to ``records``, optionally filtered by ``circuit``, and return that table.

    If ``copy_to`` is set, each batch's records are also published to it with at-least-once delivery.
    """
    circuit_filter = F.lit(True)
    if circuit is not None:
        place = (
            build_place_lookup(circuits)
            .filter(F.col("place") == folded(F.lit(circuit)))
            .first()
        )
        if place is None:
            raise ValueError(f"The circuit list has no place named {circuit!r}")
        circuit_filter = F.col("list_no") == place.list_no

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_path = batch_folder(f"{root}/records", batch_id)
        with cached(
            resolve_payloads(batch, circuits).filter(circuit_filter)
        ) as resolved:
            valid, rejected = split_rejects(resolved, rejection_reason())
            write_quarantine(
                rejected.select(*batch.columns, "reason"),
                batch_folder(f"{root}/quarantine", batch_id),
            )
            to_records(valid).write.mode("overwrite").parquet(batch_path)
        if copy_to is not None:
            copy_to.publish(
                to_weather_messages(
                    spark.read.schema(RECORDS_SCHEMA).parquet(batch_path)
                )
            )

    run_batches(spark, source, WEATHER_PAYLOADS, process_batch, root, every)
    return read_batches(spark, f"{root}/records", RECORDS_SCHEMA).drop("batch_id")


def maintain_latest_forecasts(
    spark: SparkSession,
    source: FileLog,
    circuits: DataFrame,
    root: str,
    every: str | None = None,
) -> DataFrame:
    """Upsert the most recently fetched forecast per circuit and period into ``forecasts`` and return that table."""
    forecasts = KeyedTable(
        spark,
        f"{root}/forecasts",
        _FORECASTS_SCHEMA,
        keys=["valid_at", "list_no"],
        newest_by=["fetched_at", "payload_id", "item_no"],
    )

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        forecasts.upsert(
            to_readings(batch.filter(F.col("data_type") == "forecast"), circuits)
        )

    run_batches(spark, source, WEATHER_PAYLOADS, upsert_batch, root, every)
    return forecasts.read().drop("item_no")
