"""Multi-stage post pipelines: backfill an external store from CSV exports, and reprocess posts from the raw lake."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pacelake.models import text
from pacelake.plans.messages import write_parsed_and_quarantine_malformed, preview_logs
from pacelake.plans.posts.archive import (
    publish_posts,
    read_post_export,
    with_cleaned_text,
)
from pacelake.plans.posts.documents import DocumentStore
from pacelake.plans.posts.language import UNKNOWN_LANGUAGE
from pacelake.plans.posts.post_messages import parse_post_messages, to_documents
from pacelake.schemas import KEYED_MESSAGES
from pacelake.sinks.serving import ServingTable
from pacelake.sources.logs import MessageLog
from pacelake.streaming.posts import Scorers, store_scored_posts
from pacelake.streaming.raw_lake import read_raw_messages
from pacelake.workspace import write_and_read_back

log = logging.getLogger(__name__)

POST_TOPIC = "post_messages"


def backfill_post_archive(
    spark: SparkSession,
    csv_dir: str,
    posts_log: MessageLog,
    scorers: Scorers,
    target: ServingTable,
    root: str,
) -> dict[str, int]:
    """Read CSV exports, publish them to a dedicated log, score the posts, and write the documents to ``target``.

    Returns the total ``read``, ``quarantined``, ``published`` and ``delivered`` record counts. The job is
    safe to rerun after an interruption, or after adding files whose names sort later: it publishes only
    posts missing from the log, and the stream resumes from its checkpoint.
    """
    observation = Observation()
    posts = read_post_export(spark, csv_dir, f"{root}/bad_records", observation)
    published_keys = posts_log.keys(spark).select(
        F.col("msg_key").try_cast("bigint").alias("post_no")
    )
    publish_posts(posts.join(published_keys, "post_no", "left_anti"), posts_log)
    for message in preview_logs(
        {"posts": posts_log.read(spark, KEYED_MESSAGES)}
    ).collect():
        log.info(
            "Message %d of %d: %s",
            message.msg_offset,
            message.total_messages,
            message.msg_value,
        )

    documents = store_scored_posts(spark, posts_log, scorers, root, copy_to=target)
    read_count = observation.get["read"]
    quarantined_count = observation.get["quarantined"]
    report = {
        "read": read_count,
        "quarantined": quarantined_count,
        "published": read_count - quarantined_count,
    }
    report["delivered"] = documents.count()
    log.info("Post archive: %s", report)
    return report


def reprocess_posts(
    spark: SparkSession,
    lake_root: str,
    model_dir: str,
    document_store: DocumentStore,
    start_date: date | None = None,
    end_date: date | None = None,
    topic: str = POST_TOPIC,
) -> DataFrame:
    """Rescore raw lake posts, optionally within a date range, with a saved sentiment model and replace their documents.

    Each post keeps its detected language, and unchanged documents are not rewritten.
    Returns the number of ``documents`` per ``first_sentiment`` and ``sentiment``.
    """
    run_dir = (
        f"{document_store.root}/replays/{start_date or 'first'}_{end_date or 'last'}"
    )
    messages = read_raw_messages(spark, lake_root, topic, start_date, end_date)
    posts = write_parsed_and_quarantine_malformed(
        parse_post_messages(messages), run_dir
    ).filter("well_formed")

    # Apart from late messages, each day is a contiguous offset range, so predicate pushdown skips most of the store.
    in_offset_range = F.col("msg_offset").between(
        *posts.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    )
    existing = (
        document_store.read()
        .filter(in_offset_range)
        .select("msg_offset", _document_content().alias("stored"))
    )
    language = F.coalesce("stored.detected_language", F.lit(UNKNOWN_LANGUAGE))
    scored = text.load_classifier(model_dir, text.SENTIMENT)(with_cleaned_text(posts))
    rescored = write_and_read_back(
        to_documents(
            scored.join(existing, "msg_offset", "left").withColumn("language", language)
        )
    )
    document_store.revise(
        rescored.join(existing, "msg_offset", "left").filter(
            ~_document_content().eqNullSafe(F.col("stored"))
        )
    )

    comparison = rescored.join(
        _get_original_labels(document_store).filter(in_offset_range),
        "msg_offset",
        "left",
    )
    label_groups = comparison.groupBy("first_sentiment", "tweet.sentiment")
    return write_and_read_back(
        label_groups.agg(F.count("*").alias("documents")), f"{run_dir}/label_changes"
    )


def compare_post_labels(
    spark: SparkSession,
    lake_root: str,
    document_store: DocumentStore,
    topic: str = POST_TOPIC,
) -> DataFrame:
    """Return every stored post with its ``sent_day`` and its original and current sentiment labels."""
    sent_days = read_raw_messages(spark, lake_root, topic).select(
        "msg_offset", "sent_day"
    )
    return (
        document_store.read()
        .join(sent_days, "msg_offset", "left")
        .join(_get_original_labels(document_store), "msg_offset", "left")
        .select(
            "msg_offset",
            "sent_day",
            F.col("tweet.text").alias("post_text"),
            "first_sentiment",
            "tweet.sentiment",
        )
    )


def _get_original_labels(document_store: DocumentStore) -> DataFrame:
    return document_store.as_first_scored().select(
        "msg_offset", F.col("tweet.sentiment").alias("first_sentiment")
    )


def _document_content() -> Column:
    """Return a struct of the document's fields, excluding its timestamp."""
    return F.struct("user", "tweet", "metadata.detected_language")
