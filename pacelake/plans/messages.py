"""Shared message log operations: previews, delay metrics and quarantining of malformed messages."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pacelake.functions.times import MICROS_PER_SECOND, utc_day
from pacelake.operators.ordered import with_preceding_max
from pacelake.sinks.files import write_quarantine
from pacelake.workspace import write_and_read_back

PREVIEW_MESSAGE_COUNT = 5
REJECTED_MESSAGES_SCHEMA = "msg_offset bigint, msg_value string, reason string"
# Thresholds for counting late messages, in seconds.
DELAY_THRESHOLDS_SECONDS = {
    "over_a_minute": 60,
    "over_an_hour": 3_600,
    "over_a_day": 86_400,
}


def preview_logs(
    logs: Mapping[str, DataFrame], limit: int = PREVIEW_MESSAGE_COUNT
) -> DataFrame:
    """Return the first ``limit`` raw messages of each log, with its name as ``topic`` and its message count."""

    def preview_log(topic: str, messages: DataFrame) -> DataFrame:
        key = (
            F.col("msg_key")
            if "msg_key" in messages.columns
            else F.lit(None).cast("string")
        )
        # Find the cutoff offset first so Parquet predicate pushdown can skip values outside the preview.
        cutoff_offset, total_messages = _get_preview_cutoff_and_count(messages, limit)
        preview = messages.filter(F.col("msg_offset") <= cutoff_offset)
        return preview.select(
            F.lit(topic).alias("topic"),
            "msg_offset",
            key.alias("msg_key"),
            "msg_value",
            "sent_at",
        ).withColumn("total_messages", F.lit(total_messages).cast("bigint"))

    return reduce(
        DataFrame.unionByName,
        [preview_log(topic, messages) for topic, messages in logs.items()],
    )


def _get_preview_cutoff_and_count(
    messages: DataFrame, limit: int
) -> tuple[int | None, int]:
    """Return the highest of the first ``limit`` offsets and the total message count, in one pass where possible."""
    observation = Observation()
    offsets = messages.select("msg_offset").observe(
        observation, F.count("*").alias("size"), F.max("msg_offset").alias("last")
    )
    preview_rows = offsets.orderBy("msg_offset").take(limit)
    cutoff_offset = preview_rows[-1].msg_offset if preview_rows else None
    if cutoff_offset is None or cutoff_offset == observation.get["last"]:
        # The observed count is unreliable: Spark may skip the scan for an empty preview, or scan a fully previewed log twice.
        return cutoff_offset, messages.count()
    return cutoff_offset, observation.get["size"]


def compute_daily_delays(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Compute late-arrival metrics per log and UTC send date.

    Offsets define arrival order. A message's delay is how far its ``sent_at`` lags the maximum
    ``sent_at`` of earlier arrivals, which is the watermark delay needed to include it.
    """
    timestamp_dfs = [
        messages.select(F.lit(topic).alias("topic"), "msg_offset", "sent_at")
        for topic, messages in logs.items()
    ]
    sent_micros = F.unix_micros("sent_at")
    delay = F.greatest(F.col("latest") - sent_micros, F.lit(0)) / MICROS_PER_SECOND
    return (
        with_preceding_max(
            reduce(DataFrame.union, timestamp_dfs),
            ["topic"],
            ["msg_offset"],
            latest=sent_micros,
        )
        .groupBy("topic", utc_day("sent_at").alias("sent_day"))
        .agg(
            F.count("*").alias("messages"),
            *[
                F.count_if(delay > threshold).alias(name)
                for name, threshold in DELAY_THRESHOLDS_SECONDS.items()
            ],
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def get_malformed_messages(parsed: DataFrame) -> DataFrame:
    """Return the messages that are not valid JSON objects, in the quarantine schema."""
    return parsed.filter(~F.col("well_formed")).select(
        "msg_offset", "msg_value", F.lit("malformed").alias("reason")
    )


def write_parsed_and_quarantine_malformed(
    parsed: DataFrame, output_folder: str
) -> DataFrame:
    """Write parsed messages under ``parsed`` and the raw text of malformed messages under ``quarantine``.

    The log is parsed only once. Returns all parsed rows without their raw text.
    """
    raw_if_malformed = F.when(~F.col("well_formed"), F.col("msg_value"))
    stored = write_and_read_back(
        parsed.withColumn("msg_value", raw_if_malformed), f"{output_folder}/parsed"
    )
    write_quarantine(get_malformed_messages(stored), f"{output_folder}/quarantine")
    return stored.drop("msg_value")
