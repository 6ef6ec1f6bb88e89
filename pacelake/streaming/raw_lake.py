"""Store raw messages unchanged, partitioned by topic and day, for audit and reprocessing."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.functions.times import utc_day
from pacelake.schemas import MESSAGES
from pacelake.sinks.files import rebalance_for_write
from pacelake.sources.logs import MessageLog
from pacelake.storage import read_if_present
from pacelake.streaming.runner import checkpoint_location, append_stream_to_files

_PARTITION_COLUMNS = ("topic", "sent_day")
_OFFSETS_PER_FILE = 1_000_000


def persist_raw_messages(
    spark: SparkSession,
    sources: Mapping[str, MessageLog],
    root: str,
    every: str | None = None,
) -> None:
    """Append each log's messages to ``messages/topic=/sent_day=``. Late messages go to their ``sent_day`` partition."""
    streams = [
        source.stream(
            spark, MESSAGES, f"{checkpoint_location(root)}/topics/{topic}"
        ).withColumn("topic", F.lit(topic))
        for topic, source in sorted(sources.items())
    ]
    messages = reduce(DataFrame.unionByName, streams).withColumn(
        "sent_day", utc_day("sent_at")
    )
    rebalanced = rebalance_for_write(
        messages,
        _PARTITION_COLUMNS,
        salt=F.floor(F.col("msg_offset") / _OFFSETS_PER_FILE),
    )
    append_stream_to_files(
        rebalanced, f"{root}/messages", root, every, partition_by=_PARTITION_COLUMNS
    )


def read_raw_messages(
    spark: SparkSession,
    root: str,
    topic: str | None = None,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Read stored messages, optionally pruning partitions by topic and an inclusive date range."""
    messages = read_if_present(
        spark, f"{root}/messages", f"{MESSAGES}, topic string, sent_day date"
    )
    if topic is not None:
        messages = messages.filter(F.col("topic") == topic)
    if start_date is not None:
        messages = messages.filter(F.col("sent_day") >= start_date)
    if end_date is not None:
        messages = messages.filter(F.col("sent_day") <= end_date)
    return messages


def summarise_daily_partitions(messages: DataFrame) -> DataFrame:
    """Return message counts, payload size and offset range for each topic and day."""
    return messages.groupBy(*_PARTITION_COLUMNS).agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("msg_value").isNull()).alias("null_values"),
        F.sum(F.coalesce(F.octet_length("msg_value"), F.lit(0))).alias("value_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
