"""Storage for intermediate results that tolerates executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from pacelake.storage import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_paths: ContextVar[list[str]] = ContextVar("scratch_paths")


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="pacelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """Return a unique path in the shared directory for the outputs of one run."""
    return f"{shared_folder(spark)}/pacelake/{job}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage with a reliable checkpoint."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_and_read_back(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as a Parquet table, overwriting any existing one, and read it back.

    Spark has accurate size statistics for a stored table, so a lookup table written this way is
    broadcast while it is under the session's broadcast threshold and shuffled otherwise.
    """
    spark = rows.sparkSession
    if path is None:
        path = new_run_folder(spark, "table")
        _scratch_paths.get([]).append(path)
    rows.write.mode("overwrite").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """On normal exit, delete the temporary tables that :func:`write_and_read_back` created within the block.

    Any data needed after the block must be written to an explicit path before it exits.
    """
    created_paths: list[str] = []
    token = _scratch_paths.set(created_paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
    for file_system, hadoop_path in (
        resolve_hadoop_path(spark, path) for path in created_paths
    ):
        file_system.delete(hadoop_path, True)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the block and unpersist on exit. Lost partitions are recomputed."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
