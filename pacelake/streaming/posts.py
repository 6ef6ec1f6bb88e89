"""Post stream consumers: scored documents, hourly sentiment and author profiles."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.functions.times import utc_hour
from pacelake.operators.joins import lookup
from pacelake.plans.messages import get_malformed_messages
from pacelake.plans.posts.archive import filter_dated_posts, with_cleaned_text
from pacelake.plans.posts.documents import DocumentStore
from pacelake.plans.posts.language import with_language
from pacelake.plans.posts.post_messages import (
    POST_DOCUMENTS_SCHEMA,
    parse_valid_posts,
    parse_post_messages,
    to_documents,
)
from pacelake.plans.posts.sentiment import Lexicon
from pacelake.schemas import MESSAGES, conform_to_schema
from pacelake.sinks.files import batch_folder, write_quarantine, write_parquet_and_count
from pacelake.sinks.keyed_table import KeyedTable
from pacelake.sinks.serving import ServingTable
from pacelake.sources.logs import MessageLog
from pacelake.streaming.runner import open_stream, run_batches, upsert_stream_to_table
from pacelake.workspace import cached

log = logging.getLogger(__name__)

Transform = Callable[[DataFrame], DataFrame]

_COUNTED_POSTS_SCHEMA = "hour_start timestamp, digest string, sentiment string, is_retweet boolean, followers int"
_HOURLY_SENTIMENT_SCHEMA = (
    "hour_start timestamp, sentiment string, posts bigint, reposts bigint, reach bigint"
)
_AUTHORS_SCHEMA = """user_name string, msg_offset bigint, user_location string, followers int, verified boolean,
    first_seen_at timestamp, last_seen_at timestamp, messages bigint"""


@dataclass(frozen=True)
class Scorers:
    """Pluggable transforms for the post stream. Each takes posts with ``msg_offset`` and ``cleaned_text``.

    ``language`` and ``sentiment`` each add a column of the same name. The optional ``translation``
    adds ``english_text``, which then becomes the input to sentiment scoring.
    """

    language: Transform
    sentiment: Transform
    translation: Transform | None = None

    @classmethod
    def from_tables(cls, profile: DataFrame, lexicon: Lexicon) -> "Scorers":
        """Build scorers that require only a language profile and a sentiment lexicon."""
        return cls(
            partial(with_language, profile=profile, key="msg_offset"),
            partial(lexicon.label, key="msg_offset"),
        )

    def score(self, posts: DataFrame) -> DataFrame:
        enriched_posts = self.language(posts)
        if self.translation is not None:
            enriched_posts = self.translation(enriched_posts).withColumn(
                "cleaned_text", F.col("english_text")
            )
        return self.sentiment(enriched_posts)


def store_scored_posts(
    spark: SparkSession,
    source: MessageLog,
    scorers: Scorers,
    root: str,
    trigger_interval: str | None = None,
    copy_to: ServingTable | None = None,
) -> DataFrame:
    """Write each well-formed post to ``documents`` with its language and sentiment, and return the documents.

    If ``copy_to`` is set, each micro-batch's documents are also appended to it.
    """
    document_store = DocumentStore(spark, root)

    def store_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = batch_folder(document_store.batches_folder, batch_id)
        parsed = parse_post_messages(batch_df).withColumn(
            "msg_value", F.when(~F.col("well_formed"), F.col("msg_value"))
        )
        with cached(with_cleaned_text(parsed)) as posts:
            write_quarantine(
                get_malformed_messages(posts),
                batch_folder(f"{root}/quarantine", batch_id),
            )
            stored_count = write_parquet_and_count(
                to_documents(scorers.score(posts.filter("well_formed"))), batch_dir
            )
        log.info("Batch %d: stored %d documents", batch_id, stored_count)
        if copy_to is not None:
            copy_to.append_batch(
                spark.read.schema(POST_DOCUMENTS_SCHEMA).parquet(batch_dir),
                POST_DOCUMENTS_SCHEMA,
                batch_id,
            )

    run_batches(spark, source, MESSAGES, store_batch, root, trigger_interval)
    return document_store.read()


def count_hourly_sentiment(
    spark: SparkSession,
    source: MessageLog,
    lexicon: Lexicon,
    root: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Aggregate posts, reposts and reach by posting hour and sentiment into ``hours``, and return that table.

    Retries and late posts can arrive at any time, so posts are stored and deduplicated by message
    hash. The hours affected by each micro-batch are then recomputed from the stored posts.
    """
    posts_table = KeyedTable(
        spark, f"{root}/counted", _COUNTED_POSTS_SCHEMA, keys=["hour_start", "digest"]
    )
    hourly_table = KeyedTable(
        spark,
        f"{root}/hours",
        _HOURLY_SENTIMENT_SCHEMA,
        keys=["hour_start", "sentiment"],
        newest_by=["posts"],
    )

    def update_hourly_counts(batch_df: DataFrame, _batch_id: int) -> None:
        posts = lexicon.label(
            with_cleaned_text(filter_dated_posts(parse_valid_posts(batch_df))),
            "msg_offset",
        )
        posts = posts.withColumns(
            {"hour_start": utc_hour("posted_at"), "digest": F.sha2("msg_value", 256)}
        )
        with cached(conform_to_schema(posts, _COUNTED_POSTS_SCHEMA)) as incoming_posts:
            posts_table.insert_new(incoming_posts)
            candidates = posts_table.read(near=incoming_posts)
            affected_posts = lookup(
                candidates,
                incoming_posts.select("hour_start").distinct(),
                ["hour_start"],
                "left_semi",
            )
            hourly_table.upsert(
                affected_posts.groupBy("hour_start", "sentiment").agg(
                    F.count("*").alias("posts"),
                    F.count_if("is_retweet").alias("reposts"),
                    F.sum(F.coalesce("followers", F.lit(0))).alias("reach"),
                )
            )

    run_batches(spark, source, MESSAGES, update_hourly_counts, root, trigger_interval)
    return hourly_table.read()


def get_latest_author_profiles(posts: DataFrame) -> DataFrame:
    """Return each author's profile from their most recently sent message. Supports batch and streaming input."""
    profile_columns = ["msg_offset", "user_location", "followers", "verified"]
    latest_profile = F.max_by(
        F.struct(*profile_columns), F.struct("sent_at", "msg_offset")
    )
    return (
        posts.dropna(subset=["user_name"])
        .groupBy("user_name")
        .agg(
            *[latest_profile[name].alias(name) for name in profile_columns],
            F.min("sent_at").alias("first_seen_at"),
            F.max("sent_at").alias("last_seen_at"),
            F.count("*").alias("messages"),
        )
    )


def maintain_authors(
    spark: SparkSession,
    source: MessageLog,
    root: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Upsert each author's latest profile into ``authors``, and return that table."""
    authors_table = KeyedTable(
        spark,
        f"{root}/authors",
        _AUTHORS_SCHEMA,
        keys=["user_name"],
        newest_by=["messages"],
    )
    posts = parse_valid_posts(open_stream(spark, source, MESSAGES, root))
    upsert_stream_to_table(
        get_latest_author_profiles(posts), authors_table, root, trigger_interval
    )
    return authors_table.read()
