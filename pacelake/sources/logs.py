"""Message logs backed by a directory of Parquet files or a Kafka topic.

Streaming jobs read both backends with the same schema, and producers can publish to either. A log
also configures the starting offset and the maximum micro-batch size.
"""

import json
import math
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pacelake import storage
from pacelake.schemas import column_names
from pacelake.workspace import new_run_folder, write_and_read_back

KAFKA_SCHEME = "kafka://"
MAX_KAFKA_PARTITIONS = 1 << 16


class MessageLog(Protocol):
    def stream(
        self, spark: SparkSession, schema: str, checkpoint_location: str
    ) -> DataFrame:
        """Return a streaming DataFrame of messages for the query checkpointed at ``checkpoint_location``."""

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all messages currently in the log."""

    def publish(self, messages: DataFrame) -> None:
        """Append ``msg_key`` and ``msg_value`` rows to the end of the log, ordered by ``msg_offset``."""

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``msg_key`` of every message published so far."""


@dataclass(frozen=True)
class FileLog:
    """A message log stored as Parquet files.

    ``start`` is ``earliest``, ``latest`` or the first offset to read. ``intake_cap`` is the maximum
    number of files per micro-batch.
    """

    path: str
    start: str | int = "earliest"
    intake_cap: int | None = None

    def stream(
        self, spark: SparkSession, schema: str, checkpoint_location: str
    ) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if self.intake_cap is not None:
            reader = reader.option("maxFilesPerTrigger", self.intake_cap)
        messages = reader.parquet(self._as_stream_path(spark))
        if self.start == "earliest":
            return messages
        first_offset = self._first_offset(spark, schema, checkpoint_location)
        return (
            messages
            if first_offset is None
            else messages.filter(messages[0] >= first_offset)
        )

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append messages, shifting their offsets past the log's last offset if necessary.

        ``source_id`` preserves the original offset. Only one writer may publish at a time. The last
        offset is saved in a control file so that the next writer does not have to scan the log.
        """
        spark = messages.sparkSession
        last_offset = self._last_offset(messages.sparkSession)
        if last_offset is None:
            observation = Observation()
            self._append(
                messages.observe(observation, F.max("msg_offset").alias("last")),
                shift=0,
            )
            storage.write_control_file(spark, self._offset_note, observation.get)
            return
        messages = write_and_read_back(messages)
        min_offset, max_offset = messages.agg(
            F.min("msg_offset"), F.max("msg_offset")
        ).first()
        if min_offset is not None:
            shift = max(0, last_offset + 1 - min_offset)
            # Reserve the offsets first, so a failed write leaves a gap instead of causing duplicate offsets.
            storage.write_control_file(
                spark, self._offset_note, {"last": max_offset + shift}
            )
            self._append(messages, shift)

    def keys(self, spark: SparkSession) -> DataFrame:
        return storage.read_if_present(spark, self.path, "msg_key string")

    @property
    def _offset_note(self) -> str:
        return f"{self.path}/_last_offset.json"

    def _last_offset(self, spark: SparkSession) -> int | None:
        last_offset = storage.read_control_file(spark, self._offset_note).get("last")
        if last_offset is None and storage.exists(spark, self.path):
            return (
                self.read(spark, "msg_offset bigint")
                .agg(F.max("msg_offset"))
                .first()[0]
            )
        return last_offset

    def _append(self, messages: DataFrame, shift: int) -> None:
        source_offset = F.col("msg_offset")
        sent_at = F.current_timestamp().alias("sent_at")
        shifted_offset = (source_offset + shift).alias("msg_offset")
        records = messages.select(
            shifted_offset,
            "msg_key",
            "msg_value",
            sent_at,
            source_offset.alias("source_id"),
        )
        records.write.parquet(self.path, "append")

    def _as_stream_path(self, spark: SparkSession) -> str:
        """Convert a single-file path to a glob, since the streaming file source only accepts directories and globs."""
        if not storage.is_file(spark, self.path):
            return self.path
        parent_dir, separator, file_name = self.path.rpartition("/")
        return f"{parent_dir}{separator}{{{file_name}}}"

    def _first_offset(
        self, spark: SparkSession, schema: str, checkpoint_location: str
    ) -> int | None:
        if self.start != "latest":
            return int(self.start)
        # Resolve "latest" once and persist it; otherwise a restart would skip messages that arrived between runs.
        offset_path = f"{checkpoint_location}/first_offset.json"
        if not storage.read_text(spark, offset_path):
            messages = self.read(spark, schema)
            storage.write_text(
                spark,
                offset_path,
                json.dumps(messages.agg(F.max(messages[0]) + 1).first()[0]),
            )
        return json.loads(storage.read_text(spark, offset_path))


@dataclass(frozen=True)
class KafkaLog:
    """A message log backed by a Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``start`` is ``earliest``, ``latest`` or a JSON string of partition offsets. ``intake_cap`` is the
    maximum number of messages per micro-batch.
    """

    servers: str
    topic: str
    start: str = "earliest"
    intake_cap: int | None = None

    def stream_options(self) -> dict[str, str]:
        rate_limit = (
            {}
            if self.intake_cap is None
            else {"maxOffsetsPerTrigger": str(self.intake_cap)}
        )
        return {**self._subscription(), "startingOffsets": self.start, **rate_limit}

    def stream(
        self, spark: SparkSession, schema: str, checkpoint_location: str
    ) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.stream_options()).load(),
            schema,
        )

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self._subscription()).load(), schema
        )

    def publish(self, messages: DataFrame) -> None:
        writer = to_kafka_records(messages).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.topic
        ).save()

    def keys(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "msg_key string")

    def _subscription(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "subscribe": self.topic}


def from_kafka_records(records: DataFrame, schema: str) -> DataFrame:
    """Convert Kafka records to the message schema.

    Kafka offsets are per partition. Encoding the partition in ``msg_offset`` makes it unique across
    the topic while preserving per-key ordering.
    """
    return records.select(
        (F.col("offset") * MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "msg_offset"
        ),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("sent_at"),
    ).select(*column_names(schema))


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, sorted by ``msg_offset`` per key because Kafka assigns new offsets."""
    sorted_messages = messages.repartition("msg_key").sortWithinPartitions("msg_offset")
    return sorted_messages.select(
        F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def open_log(
    location: str, start: str = "earliest", intake_cap: int | None = None
) -> MessageLog:
    """Return a ``KafkaLog`` for a ``kafka://servers/topic`` URI, or a ``FileLog`` for a path."""
    if location.startswith(KAFKA_SCHEME):
        servers, _, topic = location.removeprefix(KAFKA_SCHEME).partition("/")
        return KafkaLog(servers, topic, start, intake_cap)
    return FileLog(location, start, intake_cap)


def limit_batch_size(
    spark: SparkSession, log: FileLog, schema: str, min_batches: int
) -> FileLog:
    """Return the log with a files-per-trigger limit that splits it into at least ``min_batches`` micro-batches.

    This lets a long reprocessing run checkpoint along the way. Micro-batches consist of whole files,
    so a log with too few files is first copied into smaller ones.
    """
    messages = log.read(spark, schema)
    file_count = len(messages.inputFiles())
    if file_count < min_batches:
        log = replace(log, path=new_run_folder(spark, "log"))
        messages.write.option(
            "maxRecordsPerFile", max(1, math.ceil(messages.count() / min_batches))
        ).parquet(log.path)
        file_count = len(log.read(spark, schema).inputFiles())
    return replace(log, intake_cap=max(1, file_count // min_batches))
