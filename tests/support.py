"""Shared test helpers."""

import math
import os
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from functools import cache, partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pacelake.schemas import RAW_TABLES
from pacelake.sql_definitions import load_sql


def get_data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    # Tests run a lot of short-lived generated code, which suits the C1 JIT compiler best.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    if sys.platform == "linux":
        # Hadoop spawns a process for every local file it creates; vfork reduces that overhead.
        jvm_options += " -Djdk.lang.Process.launchMechanism=vfork"
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": jvm_options,
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    spark = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str | None]
) -> Iterator[None]:
    """Temporarily override the session config. A value of None unsets the key."""

    def apply_settings(values: Mapping[str, str | None]) -> None:
        for name, value in values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

    original_settings = {name: spark.conf.get(name, None) for name in settings}
    apply_settings(settings)
    try:
        yield
    finally:
        apply_settings(original_settings)


def get_selected_params(
    request: pytest.FixtureRequest, *param_names: str
) -> list[tuple]:
    """Return the values of the named parameters for the selected tests in the requesting module."""
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    ]
    test_params = [test.callspec.params for test in tests]
    return [
        tuple(params[name] for name in param_names)
        for params in test_params
        if set(param_names) <= set(params)
    ]


@contextmanager
def computed_ahead(compute: Callable, cases: Iterable[tuple]) -> Iterator[Callable]:
    """Yield a memoized ``compute``, precomputing cases concurrently because small jobs leave most cores idle."""
    pool = ThreadPoolExecutor(max_workers=5)
    submit_once = cache(partial(pool.submit, compute))
    for case in cases:
        submit_once(*case)
    try:
        yield lambda *case: submit_once(*case).result()
    finally:
        pool.shutdown(cancel_futures=True)


def create_arrow_table(rows: Sequence[Mapping | tuple], schema: str) -> pa.Table:
    """Create an Arrow table from tuples or mappings keyed by column name. Omitted columns are null."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.fieldNames(), row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_df(
    spark: SparkSession, rows: Sequence[Mapping | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: Sequence[Mapping | tuple], schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to naive UTC."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in RAW_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float error from summation order."""
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(
    actual: pa.Table,
    data_dir: str,
    query_name: str,
    excluded_columns: Sequence[str] = (),
) -> None:
    """Assert that a table matches the named query. Excluded columns, which SQL can't reproduce, must be non-null."""
    assert_same_table(
        actual.drop_columns(list(excluded_columns)),
        run_sql(data_dir, load_sql(query_name)),
    )
    assert all(actual[name].null_count == 0 for name in excluded_columns)


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_spark_jobs(spark: SparkSession, func: Callable[[], object]) -> int:
    """Call ``func`` and return the number of Spark jobs it triggered."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        func()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc._jsc.sc().statusTracker().getJobIdsForTag(tag))


def _normalize_type(arrow_type: pa.DataType) -> str:
    if pa.types.is_list(arrow_type):
        return f"list of {_normalize_type(arrow_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def to_naive_utc(value):
        return (
            value.replace(tzinfo=None) - value.utcoffset()
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def floats_last_key(row: tuple) -> tuple:
        keys = [
            (
                value is not None,
                repr(value) if isinstance(value, (list, dict)) else value,
            )
            for value in row
        ]
        return tuple(
            key
            for float_pass in (False, True)
            for key, is_float in zip(keys, float_mask)
            if is_float == float_pass
        )

    return sorted(
        (tuple(map(to_naive_utc, row.values())) for row in table.to_pylist()),
        key=floats_last_key,
    )


def _values_equal(found, wanted) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_values_equal, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
