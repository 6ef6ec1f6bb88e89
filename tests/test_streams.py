"""Test that streaming results are independent of micro-batch boundaries, message order, restarts and replays."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pacelake.plans.features.averages import compute_finish_averages
from pacelake.plans.history.lap_stats import LAP_STATS_SCHEMA
from pacelake.plans.posts.language import build_profile
from pacelake.plans.posts.post_messages import flatten_documents
from pacelake.plans.posts.sentiment import Lexicon
from pacelake.schemas import KEYED_MESSAGES, MESSAGES, RAW_TABLES
from pacelake.sinks.serving import ServingTable
from pacelake.sources.logs import FileLog
from pacelake.sources.tables import Tables
from pacelake.streaming import laps, posts, raw_lake, session_files, weather
from pacelake.streaming.ledger import PostLedger
from pacelake.streaming.runner import checkpoint_location, run_batches
from tests.awkward_tables import (
    EDGE_CASE_ROWS,
    BASE_TIME,
    make_lap_event,
    make_log_rows,
)
from tests.support import collect_sorted_rows, write_parquet


def make_session_files_job(spark, tables):
    return lambda log, root: session_files.land_session_files(spark, log, root).read()


def make_live_stats_job(spark, tables):
    def run(log, root):
        target = ServingTable.in_folder(f"{root}/serving")
        session_files.maintain_lap_stats(spark, log, target, root)
        return target.read(spark, LAP_STATS_SCHEMA)

    return run


def make_lap_pairs_job(spark, tables):
    return lambda log, root: laps.count_driver_constructor_pairs(
        spark, log, compute_finish_averages(tables["training_laps"]), root
    )


def make_scored_posts_job(spark, tables):
    scorers = posts.Scorers.from_tables(
        build_profile(tables["fan_posts"]), Lexicon.built_in(spark)
    )
    return lambda log, root: flatten_documents(
        posts.store_scored_posts(spark, log, scorers, root)
    ).drop("processed_at")


def make_hourly_sentiment_job(spark, tables):
    return lambda log, root: posts.count_hourly_sentiment(
        spark, log, Lexicon.built_in(spark), root
    )


def make_ledger_job(spark, tables):
    def run(log, root):
        PostLedger(spark, root).run(log)
        return PostLedger(spark, root).reconcile()

    return run


def make_weather_records_job(spark, tables):
    return lambda log, root: weather.stream_weather_records(
        spark, log, tables["circuits"], root
    ).drop("record")


def make_latest_forecasts_job(spark, tables):
    return lambda log, root: weather.maintain_latest_forecasts(
        spark, log, tables["circuits"], root
    )


def make_job_factory(job):
    return lambda spark, tables: lambda log, root: job(spark, log, root)


def delete_checkpoint_commit(root, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash between writing the batch and committing it."""
    commits_dir = Path(checkpoint_location(root), "commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


def run_with_batch_replay(job, log_name, base_dir):
    """Run the job on the middle third of a log, then on the remaining rows, then replay that second batch."""
    rows = EDGE_CASE_ROWS[log_name]
    log = FileLog(f"{base_dir}/log")
    root = f"{base_dir}/root"
    third = len(rows) // 3
    for batch_id, batch_rows in enumerate(
        [rows[third:-third], rows[:third] + rows[-third:]]
    ):
        write_parquet(
            base_dir / "log" / f"{batch_id}.parquet", batch_rows, RAW_TABLES[log_name]
        )
        job(log, root)
    delete_checkpoint_commit(root, 1)
    return job(log, root).toArrow()


def test_stateful_stream_writes_one_file_for_small_batch(spark, folders, tmp_path):
    authors_df = posts.maintain_authors(
        spark, Tables(spark, folders["sample"]).log("post_messages"), str(tmp_path)
    )
    assert len(authors_df.inputFiles()) == 1


def test_raw_lake_partitions_late_messages_by_sent_day(spark, tmp_path):
    def persist_and_read(log, root):
        raw_lake.persist_raw_messages(spark, {"laps": log}, root)
        return raw_lake.read_raw_messages(spark, root)

    messages = EDGE_CASE_ROWS["lap_messages"]
    assert run_with_batch_replay(
        persist_and_read, "lap_messages", tmp_path
    ).num_rows == len(messages)
    single_day_df = raw_lake.read_raw_messages(
        spark, f"{tmp_path}/root", "laps", BASE_TIME.date(), BASE_TIME.date()
    )
    assert collect_sorted_rows(single_day_df.drop("topic", "sent_day")) == [
        row for row in messages if row[2].date() == BASE_TIME.date()
    ]


def test_retracted_lap_removes_car_from_leaderboard(spark, tmp_path):
    snapshots = []
    for message in make_log_rows([make_lap_event(), make_lap_event(lapNumber=None)]):
        write_parquet(tmp_path / "log" / f"{message[0]}.parquet", [message], MESSAGES)
        leaderboard_df = laps.maintain_leaderboard(
            spark, FileLog(f"{tmp_path}/log"), f"{tmp_path}/root"
        )
        snapshots.append(collect_sorted_rows(leaderboard_df, "race_key", "car", "laps"))
    assert snapshots == [[("2024_10", "1", 1)], []]


def test_batches_respect_start_position_and_batch_size_limit(spark, tmp_path):
    def write_message(offset):
        write_parquet(
            tmp_path / "log" / f"{offset}.parquet",
            [(offset, "text", BASE_TIME)],
            MESSAGES,
        )

    def collect_batches(root, **options):
        batches = []
        log = FileLog(f"{tmp_path}/log", **options)
        run_batches(
            spark,
            log,
            MESSAGES,
            lambda batch_df, _: batches.append(
                collect_sorted_rows(batch_df, "msg_offset")
            ),
            str(root),
        )
        return sorted(batches)

    write_message(1)
    assert collect_batches(tmp_path / "from_now", start="latest") == []
    write_message(2)
    write_message(3)
    assert collect_batches(tmp_path / "from_now", start="latest") == [[(2,), (3,)]]
    assert collect_batches(tmp_path / "capped", start=2, intake_cap=1) == [
        [(2,)],
        [(3,)],
    ]


def test_polling_job_ingests_new_files_and_propagates_errors(spark, tmp_path):
    seen_offsets = []

    def process_batch(batch_df, batch_id):
        seen_offsets.extend(collect_sorted_rows(batch_df, "msg_offset"))
        if batch_id > 0:
            raise ConnectionError("sink is gone")
        write_parquet(tmp_path / "next.parquet", [(2, "text", BASE_TIME)], MESSAGES)
        (tmp_path / "next.parquet").rename(tmp_path / "log" / "2.parquet")

    write_parquet(tmp_path / "log" / "1.parquet", [(1, "text", BASE_TIME)], MESSAGES)
    with pytest.raises(StreamingQueryException, match="sink is gone"):
        run_batches(
            spark,
            FileLog(f"{tmp_path}/log"),
            MESSAGES,
            process_batch,
            f"{tmp_path}/root",
            every="1 second",
        )
    assert seen_offsets == [(1,), (2,)]


def test_weather_stream_filters_by_circuit_and_publishes_to_topic(
    spark, awkward, tmp_path
):
    def run_stream(circuit):
        source = awkward.log("weather_payloads")
        return weather.stream_weather_records(
            spark, source, awkward["circuits"], str(tmp_path), circuit, copy_to=topic
        )

    topic = FileLog(f"{tmp_path}/topic")
    stored_df = run_stream(" Cor d'OZ")
    assert collect_sorted_rows(stored_df, "data_type", "lat") == [("historical", 7.0)]
    [(value,)] = collect_sorted_rows(topic.read(spark, KEYED_MESSAGES), "msg_value")
    assert json.loads(value)["circuit_coords"] == {"lat": 7.0, "lon": 8.0}
    with pytest.raises(ValueError, match="atlantis"):
        run_stream("atlantis")
