"""Read and publish the post archive, a set of CSV files with all-string columns."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pacelake.functions.numbers import count_or_zero
from pacelake.functions.text import clean_text, comma_list, flag_or_null
from pacelake.functions.times import MICROS_PER_SECOND, iso_text, time_or_null
from pacelake.operators.columns import with_materialized_column
from pacelake.operators.ordered import with_lag
from pacelake.operators.quality import split_rejects
from pacelake.plans.posts.post_messages import (
    parse_post_messages,
    serialize_post_message,
)
from pacelake.schemas import POST_ARCHIVE, TRACED_MESSAGES, column_names
from pacelake.sinks.files import write_and_count, write_quarantine
from pacelake.sources.files import with_record_number, read_csv
from pacelake.sources.logs import FileLog, MessageLog
from pacelake.workspace import new_run_folder, write_and_read_back

log = logging.getLogger(__name__)

# Minimum and maximum delay between consecutive posts in a throttled replay, in seconds.
MIN_DELAY, MAX_DELAY = 0.1, 5.0


def read_post_archive(
    spark: SparkSession, path: str, quarantine_folder: str | None = None
) -> DataFrame:
    """Read the archive files into one row per record. Empty fields are read as empty strings.

    Records that don't match the header are quarantined with their ``file``, ``content`` and ``reason``.
    By default they are written to a new directory whose path is logged.
    """
    return _read_valid_records(spark, path, POST_ARCHIVE, quarantine_folder).drop(
        "file", "place"
    )


def read_post_export(
    spark: SparkSession,
    path: str,
    quarantine_folder: str | None = None,
    tally: Observation | None = None,
) -> DataFrame:
    """Read raw exports like :func:`read_post_archive`. Exports lack ``post_no`` and may omit the ``post_`` prefix.

    Posts are numbered by file name, then by position in the file. The ``tally`` observation collects
    the ``read`` and ``quarantined`` record counts.
    """
    column_aliases = {
        name: sorted({name, name.removeprefix("post_")})
        for name in column_names(POST_ARCHIVE)[1:]
    }
    schema = ", ".join(
        f"{alias} string" for aliases in column_aliases.values() for alias in aliases
    )
    optional_columns = [
        alias
        for aliases in column_aliases.values()
        if len(aliases) > 1
        for alias in aliases
    ]
    records = with_record_number(
        _read_valid_records(
            spark, path, schema, quarantine_folder, optional_columns, tally
        ),
        "post_no",
    )
    return records.select(
        "post_no",
        *[F.concat(*aliases).alias(name) for name, aliases in column_aliases.items()],
    )


def _read_valid_records(
    spark: SparkSession,
    path: str,
    schema: str,
    quarantine_folder: str | None,
    optional_columns: Collection[str] = (),
    tally: Observation | None = None,
) -> DataFrame:
    records = read_csv(spark, path, schema, optional_columns, strict=False)
    corrupt_record = F.col("unreadable_record")
    if tally is not None:
        records = records.observe(
            tally,
            F.count("*").alias("read"),
            F.count(corrupt_record).alias("quarantined"),
        )
    valid, rejected = split_rejects(
        write_and_read_back(records),
        F.when(corrupt_record.isNotNull(), "does_not_fit_header"),
    )
    folder = quarantine_folder or new_run_folder(spark, "bad_records")
    write_quarantine(
        rejected.select("file", corrupt_record.alias("content"), "reason"), folder
    )
    return valid.drop(corrupt_record).fillna("")


def with_cleaned_text(posts: DataFrame) -> DataFrame:
    """Add ``cleaned_text``, the normalised ``post_text`` used as input by all scorers."""
    return with_materialized_column(posts, "cleaned_text", clean_text("post_text"))


def filter_dated_posts(posts: DataFrame) -> DataFrame:
    """Parse ``post_date`` into ``posted_at`` and drop posts without a valid date."""
    return with_materialized_column(
        posts, "posted_at", time_or_null(F.col("post_date"))
    ).dropna(subset=["posted_at"])


def to_post_messages(archive: DataFrame) -> DataFrame:
    """Convert archive rows to typed, nested messages. Invalid counts default to 0 and flags to false, so no row fails."""
    typed = archive.withColumns(
        {
            "followers": count_or_zero(F.col("user_followers")),
            "friends": count_or_zero(F.col("user_friends")),
            "favourites": count_or_zero(F.col("user_favourites")),
            "verified": flag_or_null(F.col("user_verified")).eqNullSafe(True),
            "is_retweet": flag_or_null(F.col("is_retweet")).eqNullSafe(True),
            "hashtags": comma_list(F.col("hashtags")),
            "processed_at": iso_text(F.current_timestamp()),
        }
    )
    return typed.select(
        F.col("post_no").alias("msg_offset"),
        F.col("post_no").cast("string").alias("msg_key"),
        serialize_post_message().alias("msg_value"),
    )


def publish_posts(archive: DataFrame, output_log: MessageLog) -> int:
    """Publish all archived posts and return the number published."""
    published_count = write_and_count(to_post_messages(archive), output_log.publish)
    log.info("Published %d posts", published_count)
    return published_count


def published_posts(spark: SparkSession, output_log: FileLog) -> DataFrame:
    """Read posts from the feed's log, parsing counts as ``bigint`` to match the type they were written with."""
    posts = parse_post_messages(
        output_log.read(spark, TRACED_MESSAGES), count_type="bigint"
    )
    return (
        posts.drop("msg_value", "well_formed")
        .withColumnRenamed("source_id", "post_no")
        .withColumn("processed_at", time_or_null(F.col("processed_at")))
    )


def compute_interarrival_times(archive: DataFrame, speed: float = 1.0) -> DataFrame:
    """Compute the seconds between consecutive posts and the clamped delay for a replay at ``speed``."""
    timestamps = archive.select(
        "post_no", time_or_null(F.col("post_date")).alias("posted_at")
    )
    gap = (
        F.unix_micros("posted_at") - F.unix_micros("previous_at")
    ) / MICROS_PER_SECOND
    delay = F.when(
        gap.isNotNull(),
        F.least(F.greatest(gap / speed, F.lit(MIN_DELAY)), F.lit(MAX_DELAY)),
    )
    return with_lag(timestamps, [], ["post_no"], "posted_at", "previous_at").select(
        "post_no", "posted_at", gap.alias("gap_seconds"), delay.alias("delay_seconds")
    )
