"""Control file I/O and existence checks for any Hadoop file system available to the Spark session."""

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_FILES_AT_ONCE, _BYTES_PER_READ = 16, 4096


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, defaulting to the session's scheme and host."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a control file, or an empty string if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_lines(spark: SparkSession, uris: Sequence[str]) -> dict[str, str]:
    """Return the first line (up to the first LF) of each non-empty file, keyed by its ``_metadata.file_path``."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    uri_class = spark._jvm.java.net.URI
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    open_decompressed = (
        spark._jvm.org.apache.spark.sql.execution.datasources.CodecStreams.createInputStream
    )

    def read_head(uri: str) -> tuple[str, str]:
        # Rebuild the path from its string form, as Spark does, to normalise file:///name to file:/name.
        path = path_class(path_class(uri_class(uri)).toString())
        stream = open_decompressed(hadoop_conf, path)
        buffer = bytearray()
        try:
            while chunk := stream.readNBytes(_BYTES_PER_READ):
                buffer += chunk
                if b"\n" in chunk:
                    break
        finally:
            stream.close()
        return path.toUri().toString(), buffer.decode("utf-8-sig", "replace")

    with ThreadPoolExecutor(_FILES_AT_ONCE) as pool:
        return {
            file_path: head.partition("\n")[0]
            for file_path, head in pool.map(read_head, uris)
            if head
        }


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_control_file(spark: SparkSession, path: str) -> dict:
    """Parse a JSON control file, returning an empty dict if it is missing or partially written."""
    try:
        return json.loads(read_text(spark, path))
    except json.JSONDecodeError:
        return {}


def write_control_file(spark: SparkSession, path: str, note: dict) -> None:
    write_text(spark, path, json.dumps(note))


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small local DataFrame, e.g. for report metrics, that can be read without running Spark tasks."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def read_if_present(
    spark: SparkSession, path: str, schema: str, file_format: str = "parquet", **options
) -> DataFrame:
    """Read an output directory, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return create_local_df(spark, [], schema)
    return spark.read.format(file_format).schema(schema).options(**options).load(path)
