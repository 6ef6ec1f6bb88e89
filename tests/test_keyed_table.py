"""Tests for KeyedTable upserts, checked against a reference dict, and for recovery from interrupted writes."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from pacelake import storage
from pacelake.plans.timing.laps import get_lap_table, upsert_lap_batches
from pacelake.schemas import LAPS
from pacelake.sinks.keyed_table import KeyedTable
from tests.support import get_final_plan, collect_sorted_rows, create_df

SCHEMA = "race string, lap int, version bigint, note string"


@pytest.fixture
def stored(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), SCHEMA, keys=["race", "lap"], newest_by=["version"]
    )


def test_out_of_order_upserts_keep_latest_row_per_key(spark, stored):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["a", "a", "b", "c", None]),
            rng.randrange(9),
            version,
            rng.choice(["x", None]),
        )
        for version in range(120)
    ]
    latest_by_key = {row[:2]: row for row in rows}
    rng.shuffle(rows)
    assert collect_sorted_rows(stored.read()) == []
    for batch in ([], rows[:40], rows[40:], rows[:40], []):
        stored.upsert(create_df(spark, batch, SCHEMA))
    actual = collect_sorted_rows(stored.read())
    assert len(actual) == len(latest_by_key) and set(actual) == set(
        latest_by_key.values()
    )


def create_laps_df(spark, lap_ids, version):
    return create_df(
        spark,
        [(f"race {lap_id // 50:04}", lap_id % 50, version, None) for lap_id in lap_ids],
        SCHEMA,
    )


def count_rows_by_file(table_dir):
    return {
        path: pq.read_metadata(path).num_rows for path in table_dir.rglob("*.parquet")
    }


@pytest.mark.parametrize("size", [3_000, 30_000])
def test_sparse_upsert_writes_only_changed_rows_regardless_of_table_size(
    spark, stored, tmp_path, size
):
    stored.upsert(create_laps_df(spark, range(size), 0))
    before = count_rows_by_file(tmp_path)
    stored.upsert(create_laps_df(spark, range(0, size, size // 30), 1))
    after = count_rows_by_file(tmp_path)
    assert before.items() <= after.items() and sum(after.values()) == size + 30
    assert collect_sorted_rows(stored.read().groupBy("version").count()) == [
        (0, size - 30),
        (1, 30),
    ]


def test_compaction_bounds_file_count_without_rewriting_base_files(
    spark, stored, tmp_path
):
    stored.upsert(create_laps_df(spark, range(2_000), 0))
    base_files, latest_versions = count_rows_by_file(tmp_path), dict.fromkeys(
        range(2_000), 0
    )
    for version in range(1, 17):
        lap_ids = range(1_950 + 7 * version, 1_960 + 7 * version)
        stored.upsert(create_laps_df(spark, lap_ids, version))
        latest_versions |= dict.fromkeys(lap_ids, version)
        assert (
            base_files.items() <= count_rows_by_file(tmp_path).items()
            and len(count_rows_by_file(tmp_path)) <= 6
        )
    assert collect_sorted_rows(stored.read(), "version") == [
        (version,) for version in sorted(latest_versions.values())
    ]


def test_read_near_pushes_down_key_filter(spark, stored):
    stored.upsert(create_laps_df(spark, range(20_000), 0))
    small_df, large_df = (
        stored.read(near=create_laps_df(spark, lap_ids, 1))
        for lap_ids in ([50, 9_999], range(15_000))
    )
    assert (small_df.count(), large_df.count()) == (100, 15_000)
    assert "PushedFilters: [Or(In(race" in get_final_plan(small_df)


def test_interrupted_upsert_is_atomic_and_retryable(spark, stored, monkeypatch):
    first_batch = [("a", 1, 0, "old"), ("a", 2, 0, "old")]
    second_batch = [("a", 1, 1, "new")]
    write_text = storage.write_text

    def fail_mid_write(spark, path, text):
        write_text(spark, path, text[: len(text) // 2])
        raise ConnectionError

    for batch, expected in (
        (first_batch, first_batch),
        (second_batch, [*second_batch, first_batch[1]]),
    ):
        before = collect_sorted_rows(stored.read())
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(storage, "write_text", fail_mid_write)
            stored.upsert(create_df(spark, batch, SCHEMA))
        assert collect_sorted_rows(stored.read()) == before
        stored.upsert(create_df(spark, batch, SCHEMA))
        assert collect_sorted_rows(stored.read()) == expected


def test_backlog_is_compacted_once_without_rereading_for_row_counts(
    spark, tmp_path, monkeypatch
):
    paths_per_read = []
    read_parquet = DataFrameReader.parquet

    def spy_read_parquet(reader, *paths):
        paths_per_read.append(len(paths))
        return read_parquet(reader, *paths)

    def create_batch(session_key):
        return create_df(
            spark,
            [(1_000 * session_key + lap, session_key, 1, lap) for lap in range(1_000)],
            LAPS,
        )

    monkeypatch.setattr(DataFrameReader, "parquet", spy_read_parquet)
    merged_df = upsert_lap_batches(
        map(create_batch, range(5)), get_lap_table(spark, str(tmp_path))
    )
    # The first read compacts the first four batches with the last one; the second loads the result.
    assert paths_per_read == [4, 1]
    assert merged_df.count() == 5_000 and "Exchange" not in get_final_plan(merged_df)


def test_uncompacted_upserts_are_visible_and_empty_final_batch_compacts_them(
    spark, stored, tmp_path
):
    first_batch = [
        ("a", 1, 1, "old"),
        ("a", 1, 1, "old"),
        (None, None, 2, "old"),
        ("b", 1, 9, "newest"),
    ]
    second_batch = [("a", 1, 3, None), (None, None, 4, "new"), ("b", 1, 5, "late")]
    initial_rows = [first_batch[2], first_batch[0], first_batch[3]]
    final_rows = [second_batch[1], second_batch[0], first_batch[3]]
    for batch, expected in (
        ([], []),
        (first_batch, initial_rows),
        (second_batch, final_rows),
        (first_batch, final_rows),
    ):
        stored.upsert(create_df(spark, batch, SCHEMA), more_follow=True)
        assert collect_sorted_rows(stored.read()) == expected
    stored.upsert(create_df(spark, [], SCHEMA))
    assert collect_sorted_rows(stored.read()) == final_rows
    assert [
        size
        for _, size in storage.read_control_file(spark, f"{tmp_path}/version-0.json")[
            "runs"
        ]
    ] == [3]


@pytest.mark.parametrize("polls", [0, 3])
def test_empty_backlog_produces_empty_table(spark, tmp_path, polls):
    assert (
        collect_sorted_rows(
            upsert_lap_batches(
                [create_df(spark, [], LAPS)] * polls,
                get_lap_table(spark, str(tmp_path)),
            )
        )
        == []
    )


def test_insert_new_appends_only_new_keys_with_null_safe_matching(spark, stored):
    null_key_row = (None, None, 0, None)
    keyed_row = ("a", 1, 0, None)
    for batch in ([null_key_row, null_key_row], [null_key_row, keyed_row, keyed_row]):
        stored.insert_new(create_df(spark, batch, SCHEMA))
    assert collect_sorted_rows(stored.read()) == [null_key_row, keyed_row]
