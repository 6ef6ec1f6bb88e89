"""Test the DataFrame operators against brute-force results, on skewed data where one key has half the rows."""

import random
import statistics
import time
from collections import defaultdict
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pacelake.operators.columns import with_materialized_column
from pacelake.operators.dedup import first_wins, last_wins
from pacelake.operators.joins import lookup, lookup_as_of
from pacelake.operators.ordered import with_lag, with_row_number, with_preceding_sum
from pacelake.operators.parallel import repartition_across_cores, run_concurrently
from pacelake.operators.services import TextService, call_service_with_cache
from pacelake.workspace import SHARED_FOLDER_SETTING, new_run_folder, shared_folder
from tests.support import (
    get_final_plan,
    collect_sorted_rows,
    session_settings,
    create_df,
)

_rng = random.Random(3)
ROWS = [
    (
        _rng.choice(["hot"] * 4 + ["a", "z", "", None]),
        position * 2**33,
        _rng.choice([None, *range(-2, 9)]),
    )
    for position in range(600)
]


def rows_by_key():
    by_key = defaultdict(list)
    for row in ROWS:
        by_key[row[0]].append(row)
    return by_key


def get_max_partition_fraction(df):
    sizes = [
        size
        for _, size in collect_sorted_rows(
            df.groupBy(F.spark_partition_id().alias("task")).count()
        )
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Yield ROWS as a DataFrame, with AQE coalescing disabled so small shuffles keep multiple partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield create_df(spark, ROWS[::-1], "key string, place bigint, value int")


@pytest.mark.parametrize("kind", ["int", "string"])
def test_dedup_keeps_entire_first_or_last_row_per_key(skewed, kind):
    df = skewed.withColumn("value", F.col("value").cast(kind))
    for deduplicate, index in ((first_wins, 0), (last_wins, -1)):
        deduped_df = deduplicate(df, ["key"], ["place"]).withColumn(
            "value", F.col("value").cast("int")
        )
        assert set(collect_sorted_rows(deduped_df)) == {
            group[index] for group in rows_by_key().values()
        }


def test_dedup_aggregates_before_shuffle_and_avoids_sort_for_numeric_values(skewed):
    plan = get_final_plan(last_wins(skewed, ["key"], ["place"]))
    assert plan.index("Exchange") < plan.index("partial_max_by") and "Sort" not in plan


def test_preceding_sum_carries_across_block_boundaries(skewed):
    expected = {
        (*row, sum(preceding_row[2] or 0 for preceding_row in group[:index]))
        for group in rows_by_key().values()
        for index, row in enumerate(group)
    }
    assert (
        set(
            collect_sorted_rows(
                with_preceding_sum(skewed, ["key"], ["place"], before=F.col("value"))
            )
        )
        == expected
    )


def test_lag_preserves_nulls(skewed):
    expected = [
        (position, ROWS[index - 1][2] if index else None)
        for index, (_, position, _) in enumerate(ROWS)
    ]
    assert (
        collect_sorted_rows(
            with_lag(skewed, [], ["place"], "value", "previous"), "place", "previous"
        )
        == expected
    )


def test_global_row_number_uses_multiple_partitions(skewed):
    numbered_df = with_row_number(skewed, [], ["place"], "number")
    assert collect_sorted_rows(numbered_df, "place", "number") == [
        (row[1], number) for number, row in enumerate(ROWS, start=1)
    ]
    assert get_max_partition_fraction(numbered_df.filter("number > 0")) < 0.25


def test_as_of_lookup(spark, skewed):
    def timestamp_at(minute):
        return datetime(2024, 1, 1) + timedelta(minutes=minute)

    readings = [
        (key, timestamp_at(minute), value)
        for minute, (key, _, value) in enumerate(ROWS)
        if minute % 7 == 0
    ]
    events = [
        (key, timestamp_at(minute)) for minute, (key, _, _) in enumerate(ROWS)
    ] + [("hot", None)]
    max_age = timedelta(minutes=10)

    def get_expected_value(key, event_ts):
        if key is None or event_ts is None:
            return None
        matches = [
            value
            for reading_key, ts, value in readings
            if reading_key == key and event_ts - max_age <= ts <= event_ts
        ]
        return matches[-1] if matches else None

    events_df = create_df(spark, events, "key string, moment timestamp")
    readings_df = create_df(spark, readings, "key string, moment timestamp, value int")
    joined_df = lookup_as_of(events_df, readings_df, ["key"], "moment", max_age)
    assert set(collect_sorted_rows(joined_df)) == {
        (*row, get_expected_value(*row)) for row in events
    }


def test_lookup_matches_across_numeric_types_but_not_on_null_keys(spark):
    df = create_df(spark, [(1,), (2,), (None,)], "key int")
    names = [(1, "one"), (None, "none")]
    joined_df = lookup(df, create_df(spark, names, "key bigint, name string"), ["key"])
    assert collect_sorted_rows(joined_df) == [(None, None), (1, "one"), (2, None)]


def test_lookup_uses_skew_join_when_table_is_too_large_to_broadcast(spark, tmp_path):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    spark.range(60_000, numPartitions=8).select(
        skewed_key.alias("key"), F.rand(1).alias("x")
    ).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "4m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = lookup(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.sum(F.col("x") / F.col("count")))
        )


def test_materialized_column_is_not_inlined_into_filters(awkward):
    parsed_df = with_materialized_column(
        awkward["lap_messages"],
        "lap",
        F.from_json("msg_value", "id string, driver string"),
    )
    assert (
        get_final_plan(parsed_df.filter("lap.id > '' AND lap.driver > ''")).count(
            "from_json("
        )
        == 1
    )


def test_repartitions_only_when_source_has_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=cores)
    assert repartition_across_cores(partitioned_df, "id") is partitioned_df
    assert (
        repartition_across_cores(
            spark.range(100, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == cores
    )


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "done") == [3, "done"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_service_calls_are_deduplicated_cached_and_retried_on_failure(spark, tmp_path):
    call_log_path = tmp_path / "calls"

    def make_service(failing_text):
        def call(text):
            with call_log_path.open("a") as log:
                print(text, time.time(), file=log)
            if text == failing_text:
                raise TimeoutError(text)
            return text.upper()

        return TextService(lambda: call, calls_per_second=10, connections=1, attempts=2)

    texts_df = create_df(spark, [("a",), ("a",), ("b",), (None,)], "text string")
    cache_path = f"{tmp_path}/answers"
    assert collect_sorted_rows(
        call_service_with_cache(texts_df, make_service(failing_text="b"), cache_path)
    ) == [("a", "A")]
    assert collect_sorted_rows(
        call_service_with_cache(texts_df, make_service(failing_text="a"), cache_path)
    ) == [("a", "A"), ("b", "B")]
    requested_texts, call_times = zip(
        *(line.split() for line in call_log_path.read_text().splitlines())
    )
    assert sorted(requested_texts) == ["a", "b", "b", "b"]
    assert float(call_times[2]) - float(call_times[0]) > 0.15


def test_run_folder_is_under_configured_shared_folder(spark):
    assert new_run_folder(spark, "job").startswith(
        spark.conf.get(SHARED_FOLDER_SETTING)
    )


def test_shared_folder_setting_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(cluster_session)
