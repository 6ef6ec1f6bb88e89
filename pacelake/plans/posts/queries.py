"""Fan post jobs that run on a directory of raw tables. Each run writes to a new output directory."""

from pyspark.sql import DataFrame, SparkSession

from pacelake.plans.messages import write_parsed_and_quarantine_malformed
from pacelake.plans.posts import archive, language, reports, translation
from pacelake.plans.posts.post_messages import (
    to_archive_columns,
    parse_valid_posts,
    parse_post_messages,
)
from pacelake.plans.posts.sentiment import Lexicon
from pacelake.plans.timing.queries import DEFAULT_SEASON
from pacelake.sources.logs import FileLog
from pacelake.sources.tables import Tables
from pacelake.workspace import new_run_folder


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).for_parsing("fan_posts")


def _read_post_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).for_parsing("post_messages")


def _read_labelled_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lexicon.built_in(spark).label(
        archive.with_cleaned_text(_read_archive(spark, data_dir)), "post_no"
    )


def _read_cleaned_live_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.with_cleaned_text(
        parse_valid_posts(_read_post_messages(spark, data_dir))
    )


def post_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the all-string archive as typed, nested JSON messages and return the published posts."""
    output_log = FileLog(new_run_folder(spark, "post_events"))
    archive.publish_posts(_read_archive(spark, data_dir), output_log)
    return archive.published_posts(spark, output_log)


def post_arrival_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between consecutive archived posts and the clamped replay delay."""
    return archive.compute_interarrival_times(Tables(spark, data_dir)["fan_posts"])


def post_messages_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten live posts into the 13 archive columns with parsed dates, quarantining malformed messages."""
    parsed = parse_post_messages(_read_post_messages(spark, data_dir).drop("sent_at"))
    return to_archive_columns(
        write_parsed_and_quarantine_malformed(
            parsed, new_run_folder(spark, "parsed_posts")
        ).filter("well_formed")
    )


def post_text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove links, mentions, emoji and symbols from each post's text."""
    return archive.with_cleaned_text(_read_archive(spark, data_dir)).select(
        "post_no", "cleaned_text"
    )


def language_token_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the per-language token weights used for language detection."""
    return language.build_profile(
        _read_archive(spark, data_dir), new_run_folder(spark, "language_profile")
    )


def post_language_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of each live post using token weights from the labelled archive."""
    profile = language_token_profile(spark, data_dir)
    return language.detect_language(
        _read_cleaned_live_posts(spark, data_dir), profile, "msg_offset"
    )


def post_translation_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and queue non-English texts so each is translated only once."""
    posts = _read_cleaned_live_posts(spark, data_dir)
    profile = language_token_profile(spark, data_dir)
    return translation.queue_for_translation(
        posts, profile, new_run_folder(spark, "pending_translations")
    )


def post_lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each post as positive, neutral or negative using the built-in lexicon."""
    return _read_labelled_archive(spark, data_dir).select(
        "post_no", "score", "sentiment"
    )


def hashtag_daily_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most used hashtags per day, with their author counts."""
    return reports.get_daily_top_hashtags(_read_archive(spark, data_dir))


def hashtag_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct author count per hashtag across the archive and the live log."""
    return reports.compute_hashtag_reach(
        _read_archive(spark, data_dir),
        parse_valid_posts(_read_post_messages(spark, data_dir)),
    )


def frequent_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent terms in positive, neutral and negative posts."""
    return reports.find_frequent_terms(_read_labelled_archive(spark, data_dir))


def driver_mention_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly mentions of each driver and summarise their sentiment."""
    return reports.count_driver_mentions(
        _read_labelled_archive(spark, data_dir), Tables(spark, data_dir)["drivers"]
    )


def race_buzz(
    spark: SparkSession, data_dir: str, season: int = DEFAULT_SEASON
) -> DataFrame:
    """Summarise the volume and sentiment of posts tagged for a race in the two hours before and after its start."""
    tables = Tables(spark, data_dir)
    races = reports.get_races_with_hashtags(
        tables["track_sessions"], tables["meetings"], season
    )
    return reports.count_posts_around_race_starts(
        _read_labelled_archive(spark, data_dir), races
    )
