"""Run streaming queries with a micro-batch handler or a file sink."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pacelake.operators.parallel import repartition_across_cores
from pacelake.sinks.keyed_table import KeyedTable
from pacelake.sources.logs import MessageLog
from pacelake.workspace import scratch_tables

BatchHandler = Callable[[DataFrame, int], object]


def checkpoint_location(root: str) -> str:
    return f"{root}/progress"


def open_stream(
    spark: SparkSession, source: MessageLog, schema: str, root: str
) -> DataFrame:
    """Open a log as a stream for the job under ``root``, repartitioned across all cores for parsing."""
    stream = source.stream(spark, schema, checkpoint_location(root))
    return repartition_across_cores(
        stream, stream.columns[0], source.read(spark, schema)
    )


def run_batches(
    spark: SparkSession,
    source: MessageLog,
    schema: str,
    handler: BatchHandler,
    root: str,
    every: str | None = None,
) -> None:
    """Call ``handler`` on each non-empty micro-batch. It must be idempotent, as batches can be replayed."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            with scratch_tables(spark):
                handler(repartition_across_cores(batch, batch.columns[0]), batch_id)

    stream = source.stream(spark, schema, checkpoint_location(root))
    _run_query(stream.writeStream.foreachBatch(process_batch), root, every)


def upsert_stream_to_table(
    aggregates: DataFrame, table: KeyedTable, root: str, every: str | None = None
) -> None:
    """Upsert the updated rows of a streaming aggregation into ``table`` on each micro-batch."""
    _run_query(
        aggregates.writeStream.outputMode("update").foreachBatch(
            lambda updates, _: table.upsert(updates)
        ),
        root,
        every,
    )


def append_stream_to_files(
    stream: DataFrame,
    path: str,
    root: str,
    every: str | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Append a stream to a Parquet directory. The file sink's metadata log prevents duplicates on replay."""
    _run_query(
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by),
        root,
        every,
    )


def _run_query(writer: DataStreamWriter, root: str, every: str | None) -> None:
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    query = (
        writer.option("checkpointLocation", checkpoint_location(root))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
