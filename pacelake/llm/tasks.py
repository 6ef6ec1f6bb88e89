"""Helpers for running vectorized operator code in Spark tasks on size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import pacelake
from pacelake.storage import get_qualified_uri, write_bytes
from pacelake.workspace import new_run_folder

SLICE_BYTES = 1 << 20
_ROWS_PER_BATCH = 4096

_shipped_contexts = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to executors once per application, so they do not need it installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(pacelake.__file__).parent
        zip_buffer = io.BytesIO()
        if package_dir.is_dir():
            with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
                for module_path in package_dir.rglob("*.py"):
                    archive.write(
                        module_path, module_path.relative_to(package_dir.parent)
                    )
            path = f"{new_run_folder(spark, 'source')}/pacelake-source.zip"
            write_bytes(spark, path, zip_buffer.getvalue())
            spark.sparkContext.addPyFile(get_qualified_uri(spark, path))
        _shipped_contexts.add(spark.sparkContext)


def arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def as_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column if isinstance(column, pa.Array) else pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, names=schema.names)


def as_table(columns: Sequence, schema: pa.Schema) -> pa.Table:
    return pa.Table.from_batches([as_batch(columns, schema)])


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func``, which yields output columns, to batch slices of about 1 MB plus at most one row."""
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _slice_batch(batch):
                for columns in func(batch_slice):
                    yield as_batch(columns, output_schema)

    return df.mapInArrow(process_batches, schema)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and emit the rows it yields as Arrow batches."""

    def process_slice(batch_slice: pa.RecordBatch) -> Iterator[Sequence]:
        input_rows = zip(*(column.to_pylist() for column in batch_slice.columns))
        output_rows = (row for values in input_rows for row in func(*values))
        while batch := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield list(zip(*batch))

    return map_slices(df, process_slice, schema)


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if not batch.num_rows:
        return
    row_sizes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        else:
            row_sizes += column.nbytes // batch.num_rows
    starts = np.unique(
        (np.cumsum(row_sizes) - row_sizes) // SLICE_BYTES, return_index=True
    )[1].tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)
