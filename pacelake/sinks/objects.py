"""Read and write one storage object per row, preserving its exact bytes.

Spark's built-in writers generate their own file names, append a separator to every record, and commit and
list every directory in a single process. Here, tasks access objects by name through PyArrow file systems.
"""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.storage import get_qualified_uri

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_OBJECTS_PER_BATCH = 32


def put_objects(df: DataFrame, base_path: str) -> int:
    """Write each row's ``content`` to the relative path in ``name`` and return the number of objects.

    Each object is written to a temporary path and then moved over any existing object, so a failed task
    leaves no partial object and can be safely retried.
    """
    uri = _to_arrow_uri(df.sparkSession, base_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        file_system.create_dir(f"{root}/_incoming")
        temp_path = f"{root}/_incoming/{uuid.uuid4().hex}"
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                file_system.create_dir(posixpath.dirname(f"{root}/{name}"))
                file_system.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    return (
        df.select("name", F.col("content").cast("binary"))
        .mapInArrow(write_partition, "name string")
        .count()
    )


def get_objects(df: DataFrame, base_path: str) -> DataFrame:
    """Add the ``content`` of the object that each row's ``name`` points to. Rows with a missing object are dropped."""
    uri = _to_arrow_uri(df.sparkSession, base_path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)

        def read_object(name: str) -> bytes | None:
            try:
                with file_system.open_input_stream(
                    f"{root}/{name}", compression=None
                ) as stream:
                    return stream.read()
            except FileNotFoundError:
                return None

        for batch in batches:
            for start in range(0, batch.num_rows, _OBJECTS_PER_BATCH):
                chunk = batch.slice(start, _OBJECTS_PER_BATCH)
                yield chunk.append_column(
                    "content",
                    pa.array(map(read_object, chunk["name"].to_pylist()), pa.binary()),
                )

    return df.mapInArrow(read_partition, f"{df.schema.toDDL()}, content binary").dropna(
        subset=["content"]
    )


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    scheme, _, rest = get_qualified_uri(spark, path).partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
