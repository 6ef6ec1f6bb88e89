"""Tests for circuit lists, message quarantine, and log and table URIs. No broker or database is contacted."""

import json

import pytest

from pacelake.plans.messages import write_parsed_and_quarantine_malformed
from pacelake.plans.posts.archive import publish_posts, published_posts
from pacelake.plans.timing.circuits import fill_coordinates, read_circuit_list
from pacelake.plans.timing.feed import publish_lap_events, read_published_lap_events
from pacelake.plans.timing.lap_messages import parse_lap_messages
from pacelake.schemas import CIRCUITS, KEYED_MESSAGES, column_names
from pacelake.sinks.serving import ServingTable, open_table
from pacelake.sources.logs import (
    FileLog,
    from_kafka_records,
    open_log,
    to_kafka_records,
)
from tests.awkward_tables import EDGE_CASE_ROWS, MALFORMED_PAYLOADS, BASE_TIME
from tests.support import assert_matches_sql, collect_sorted_rows, create_df


def test_fills_meeting_coordinates_from_json_array_file(awkward, folders, tmp_path):
    entries = [
        dict(zip(column_names(CIRCUITS), circuit))
        for circuit in EDGE_CASE_ROWS["circuits"]
    ]
    (tmp_path / "circuits.json").write_text(json.dumps(entries, indent=2))
    enriched_df = fill_coordinates(
        awkward["meetings"], f"{tmp_path}/circuits.json", str(tmp_path)
    )
    assert_matches_sql(enriched_df.toArrow(), folders["awkward"], "located_meetings")
    unmatched_df = enriched_df.sparkSession.read.parquet(f"{tmp_path}/unlocated")
    assert collect_sorted_rows(unmatched_df) == [(None, 1), ("", 1), ("Nowhere", 1)]


def test_read_circuit_list_numbers_entries_and_renames_fields(spark, tmp_path):
    entries = [
        {"place": "Bel"},
        {"id": "ar-1", "name": "Arvo Ring", "location": "Árvo"},
    ]
    (tmp_path / "circuits.json").write_text(json.dumps(entries, indent=2))
    second_entry_df = read_circuit_list(spark, f"{tmp_path}/circuits.json").filter(
        "place > 'Bel'"
    )
    assert collect_sorted_rows(second_entry_df) == [
        (2, "ar-1", "Arvo Ring", "Árvo", None, None, None, None)
    ]


def test_quarantine_preserves_raw_malformed_payloads(spark, awkward, tmp_path):
    write_parsed_and_quarantine_malformed(
        parse_lap_messages(awkward["lap_messages"]), str(tmp_path)
    )
    assert [
        value
        for _, value, _ in collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/quarantine")
        )
    ] == MALFORMED_PAYLOADS


def test_open_log_resolves_file_and_kafka_uris():
    assert open_log("s3a://bucket/laps", "latest", 3) == FileLog(
        "s3a://bucket/laps", "latest", 3
    )
    assert open_log(
        "kafka://one:9092,two:9092/laps", "latest", 1000
    ).stream_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "laps",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000",
    }


def test_republishing_assigns_new_offsets_and_preserves_row_numbers(
    spark, awkward, tmp_path, monkeypatch
):
    post_log = FileLog(f"{tmp_path}/posts")
    lap_log = FileLog(f"{tmp_path}/laps")

    def publish():
        with monkeypatch.context() as patch:
            patch.delattr(FileLog, "read")
            publish_posts(awkward["fan_posts"], post_log)
            publish_lap_events(awkward, 2024, lap_log)
        return collect_sorted_rows(
            published_posts(spark, post_log), "post_no"
        ), collect_sorted_rows(read_published_lap_events(spark, lap_log), "lap_row_id")

    for log, rows_after_first, rows_after_second in zip(
        (post_log, lap_log), publish(), publish()
    ):
        assert rows_after_second == sorted(rows_after_first * 2)
        assert (
            len(set(collect_sorted_rows(log.read(spark, KEYED_MESSAGES), "msg_offset")))
            == len(rows_after_second)
            > 0
        )


def test_kafka_records_get_unique_offsets_and_preserve_per_key_order(spark):
    rows = [
        (b"a", b"second", 0, 8, BASE_TIME),
        (b"a", "först".encode(), 0, 7, BASE_TIME),
        (None, None, 1, 7, BASE_TIME),
    ]
    records_df = create_df(
        spark,
        rows,
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    messages_df = from_kafka_records(records_df, KEYED_MESSAGES)
    assert len(set(collect_sorted_rows(messages_df, "msg_offset"))) == 3
    assert [
        record.value for record in to_kafka_records(messages_df).collect() if record.key
    ] == ["först", "second"]


def test_jdbc_table_enables_truncate_and_hides_password(monkeypatch):
    # Dummy credentials for this test.
    monkeypatch.setenv("PACELAKE_DB_USER", "reporter")
    monkeypatch.setenv("PACELAKE_DB_PASSWORD", "not-a-real-one")
    table = open_table("jdbc:postgresql://db.example/racing#means")
    assert (
        table.options.items()
        >= {
            "dbtable": "means",
            "truncate": "true",
            "password": "not-a-real-one",
        }.items()
    )
    assert "not-a-real-one" not in repr(table)
    with pytest.raises(ValueError, match="table's name"):
        open_table("jdbc:postgresql://db.example/racing")


def test_serving_table_propagates_write_errors(spark):
    with pytest.raises(Exception, match="No suitable driver"):
        ServingTable.in_database("jdbc:nothing:at-all", "means").replace(
            spark.range(1), "id bigint"
        )
