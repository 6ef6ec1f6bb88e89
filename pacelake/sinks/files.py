"""File sinks: delimited text, writes with row counts, and one directory per micro-batch."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from pacelake.sources.files import CSV_DIALECT, TSV_DIALECT
from pacelake.storage import read_if_present

log = logging.getLogger(__name__)


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that adds a header to each file and writes nulls and empty strings as empty fields."""
    return (
        df.write.format("csv")
        .options(**CSV_DIALECT, header=True, emptyValue="")
        .mode("overwrite")
    )


def write_tsv(df: DataFrame, path: str) -> None:
    df.write.options(**TSV_DIALECT).mode("overwrite").csv(path)


def rebalance_for_write(
    df: DataFrame, partition_cols: Sequence[str], salt: Column
) -> DataFrame:
    """Shuffle by the output partition columns, so that not every task writes a file to every partition.

    Adaptive query execution splits skewed partitions across tasks. When it is disabled, ``salt`` is used instead.
    """
    aqe_enabled = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return (
        df.hint("rebalance", *partition_cols)
        if aqe_enabled
        else df.repartition(*partition_cols, salt)
    )


def write_and_count(df: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Call ``write_fn`` on the DataFrame and return the observed row count, without a second pass over the data."""
    observation = Observation()
    write_fn(df.observe(observation, F.count(F.lit(1)).alias("rows")))
    return observation.get["rows"]


def write_parquet_and_count(df: DataFrame, path: str) -> int:
    """Overwrite a Parquet directory and return the number of rows written."""
    return write_and_count(
        df, lambda observed_df: observed_df.write.mode("overwrite").parquet(path)
    )


def write_quarantine(rejects: DataFrame, path: str) -> int:
    """Write rejected rows for inspection and return the row count."""
    count = write_parquet_and_count(rejects, path)
    if count:
        log.info("Quarantined %d rows in %s", count, path)
    return count


def batch_folder(base_path: str, batch_id: int) -> str:
    """Return a micro-batch's output path. A replayed batch overwrites its own directory, which prevents duplicates."""
    return f"{base_path}/batch_id={batch_id}"


def read_batches(spark: SparkSession, base_path: str, schema: str) -> DataFrame:
    """Read the output of all micro-batches under ``base_path``, including the ``batch_id`` column."""
    return read_if_present(spark, base_path, f"{schema}, batch_id bigint")
