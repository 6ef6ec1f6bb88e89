"""Lap event consumers: features, predictions, deduplication, the leaderboard and driver-constructor counts."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.functions.numbers import positive_or_null
from pacelake.models.lap_time import LapTimeModel
from pacelake.models.scoring import PREDICTIONS_SCHEMA, score_laps
from pacelake.operators.dedup import last_wins
from pacelake.operators.joins import lookup
from pacelake.operators.quality import split_rejects
from pacelake.plans.features.averages import select_average_features, with_averages
from pacelake.plans.features.codes import CODED_FEATURES, with_codes
from pacelake.plans.messages import REJECTED_MESSAGES_SCHEMA
from pacelake.plans.timing.lap_messages import parse_lap_messages
from pacelake.schemas import MESSAGES, column_names, conform_to_schema
from pacelake.sinks.files import batch_folder, write_quarantine
from pacelake.sinks.keyed_table import KeyedTable
from pacelake.sinks.serving import ServingTable
from pacelake.sources.logs import MessageLog
from pacelake.storage import read_if_present
from pacelake.streaming.runner import (
    open_stream,
    run_batches,
    append_stream_to_files,
    upsert_stream_to_table,
)
from pacelake.workspace import cached, write_and_read_back

# Deduplication key: messages that match on all of these columns are duplicates of the same lap version.
LAP_VERSIONS_SCHEMA = "id string, lap_position int, pit_stop int, pit_count int, pit_time_ms double, lap_time_ms int"

_LEADERBOARD_LAPS_SCHEMA = """id string, race_key string, car string, msg_offset bigint,
    driver string, lap_number int, lap_position int, pit_stop int, lap_time_ms int"""
_LEADERBOARD_SCHEMA = """race_key string, car string, driver string, last_lap int, lap_position int,
    laps bigint, pit_stops bigint, avg_lap_ms double, fastest_lap_ms int, batch_id bigint"""
_PAIRS_SCHEMA = (
    "driver string, constructor string, messages bigint, first_offset bigint"
)


def stream_features(
    spark: SparkSession,
    source: MessageLog,
    codes: DataFrame,
    averages: DataFrame | None,
    root: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Append the 15 model features of each lap message with an ``id`` to ``features``, and return that table.

    If ``averages`` is None, all laps use constant finish averages.
    """
    laps = parse_lap_messages(open_stream(spark, source, MESSAGES, root)).dropna(
        subset=["id"]
    )
    features = with_codes(with_averages(laps, averages), codes).select(
        "msg_offset", "id", *CODED_FEATURES
    )
    append_stream_to_files(features, f"{root}/features", root, trigger_interval)
    return read_if_present(spark, f"{root}/features", features.schema.toDDL())


def get_predictions_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the predictions table, keyed by lap ``id``. IDs are prefixed by race, which co-locates a race's laps."""
    schema = f"{PREDICTIONS_SCHEMA}, msg_offset bigint"
    return KeyedTable(
        spark, f"{root}/predictions", schema, keys=["id"], newest_by=["msg_offset"]
    )


def score_lap_stream(
    spark: SparkSession,
    source: MessageLog,
    model_dir: str,
    averages: ServingTable | None,
    root: str,
    trigger_interval: str | None = None,
    copy_to: ServingTable | None = None,
) -> DataFrame:
    """Score each lap's latest message with the saved model, upsert the predictions, and return the table.

    ``averages`` is reloaded for every micro-batch; if it is None, all laps use constant averages.
    If ``copy_to`` is set, each micro-batch's predictions are also appended to it.
    """
    model = LapTimeModel.load(spark, model_dir)
    predictions_table = get_predictions_table(spark, root)
    reject_reason = F.when(~F.col("well_formed"), "malformed").when(
        F.col("id").isNull(), "no_id"
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_lap_messages(batch_df).withColumn(
            "msg_value", F.when(reject_reason.isNotNull(), F.col("msg_value"))
        )
        # A backlog can arrive as one micro-batch. Writing it to storage is cheaper than caching and uses no memory.
        laps, rejects = split_rejects(
            write_and_read_back(parsed.drop("sent_at", "emitted_at")), reject_reason
        )
        write_quarantine(
            conform_to_schema(rejects, REJECTED_MESSAGES_SCHEMA),
            batch_folder(f"{root}/quarantine", batch_id),
        )
        latest_laps = last_wins(
            laps.drop("msg_value", "well_formed"), ["id"], ["msg_offset"]
        )
        scored_laps = score_laps(latest_laps, model, averages)
        with nullcontext() if copy_to is None else cached(scored_laps):
            predictions_table.upsert(scored_laps, one_per_key=True)
            if copy_to is not None:
                copy_to.append_batch(scored_laps, PREDICTIONS_SCHEMA, batch_id)

    run_batches(spark, source, MESSAGES, score_batch, root, trigger_interval)
    return predictions_table.read().drop("msg_offset")


def deduplicate_lap_stream(
    spark: SparkSession,
    source: MessageLog,
    root: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Append the first occurrence of each lap version to ``versions``, and return that table.

    Duplicates can arrive arbitrarily late, so a watermark would miss some and a state store would
    grow without bound. Each micro-batch is deduplicated against the output table instead.
    """
    versions_table = KeyedTable(
        spark,
        f"{root}/versions",
        LAP_VERSIONS_SCHEMA,
        keys=column_names(LAP_VERSIONS_SCHEMA),
    )

    def insert_new_versions(batch_df: DataFrame, _batch_id: int) -> None:
        versions_table.insert_new(parse_lap_messages(batch_df).dropna(subset=["id"]))

    run_batches(spark, source, MESSAGES, insert_new_versions, root, trigger_interval)
    return versions_table.read()


def compute_standings(laps: DataFrame) -> DataFrame:
    """Return the latest position and totals per ``race_key`` and ``car``, not counting laps with a null number."""
    has_lap_number = F.col("lap_number").isNotNull()
    latest_lap = F.max_by(
        F.struct("driver", "lap_number", "lap_position"),
        F.struct("lap_number", "msg_offset"),
    )
    lap_time = F.when(has_lap_number, positive_or_null("lap_time_ms"))
    return laps.groupBy("race_key", "car").agg(
        latest_lap["driver"].alias("driver"),
        latest_lap["lap_number"].alias("last_lap"),
        latest_lap["lap_position"].alias("lap_position"),
        F.count("lap_number").alias("laps"),
        F.count_if(has_lap_number & (F.col("pit_stop") == 1)).alias("pit_stops"),
        F.avg(lap_time).alias("avg_lap_ms"),
        F.min(lap_time).alias("fastest_lap_ms"),
    )


def maintain_leaderboard(
    spark: SparkSession,
    source: MessageLog,
    root: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Incrementally update the standings per race and car in ``board``, and return the leaderboard.

    A correction can change any earlier lap, so the latest message for each lap is stored and used
    to recompute the standings of the cars in each micro-batch. A car whose laps were all retracted
    stays in the stored table with 0 laps.
    """
    car_keys = ["race_key", "car"]
    laps_table = KeyedTable(
        spark,
        f"{root}/laps",
        _LEADERBOARD_LAPS_SCHEMA,
        keys=["race_key", "id"],
        newest_by=["msg_offset"],
    )
    leaderboard_table = KeyedTable(
        spark,
        f"{root}/board",
        _LEADERBOARD_SCHEMA,
        keys=car_keys,
        newest_by=["batch_id"],
    )

    def update_leaderboard(batch_df: DataFrame, batch_id: int) -> None:
        id_parts = F.split("id", "_")
        updates = parse_lap_messages(batch_df).filter(F.size(id_parts) == 4)
        updates = updates.withColumns(
            {"race_key": F.substring_index("id", "_", 2), "car": F.get(id_parts, 2)}
        )
        with cached(conform_to_schema(updates, _LEADERBOARD_LAPS_SCHEMA)) as updates:
            laps_table.upsert(updates)
            affected_laps = lookup(
                laps_table.read(near=updates),
                updates.select(*car_keys).distinct(),
                car_keys,
                "left_semi",
            )
            leaderboard_table.upsert(
                compute_standings(affected_laps).withColumn("batch_id", F.lit(batch_id))
            )

    run_batches(spark, source, MESSAGES, update_leaderboard, root, trigger_interval)
    return leaderboard_table.read().filter(F.col("laps") > 0).drop("batch_id")


def count_driver_constructor_pairs(
    spark: SparkSession,
    source: MessageLog,
    averages: DataFrame,
    root: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Count the messages per driver-constructor pair, and return the counts.

    ``has_averages`` is joined at read time, so it stays current when the averages are rebuilt.
    """
    pair_keys = ["driver", "constructor"]
    pairs_table = KeyedTable(
        spark, f"{root}/pairs", _PAIRS_SCHEMA, keys=pair_keys, newest_by=["messages"]
    )
    laps = parse_lap_messages(open_stream(spark, source, MESSAGES, root)).filter(
        "well_formed"
    )
    counts = laps.groupBy(*pair_keys).agg(
        F.count("*").alias("messages"), F.min("msg_offset").alias("first_offset")
    )
    upsert_stream_to_table(counts, pairs_table, root, trigger_interval)

    pairs_with_averages = select_average_features(averages).select(
        *pair_keys, F.lit(True).alias("has_averages")
    )
    return lookup(pairs_table.read(), pairs_with_averages, pair_keys).fillna(
        {"has_averages": False}
    )
