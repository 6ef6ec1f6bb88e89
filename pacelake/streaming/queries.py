"""Run the streaming jobs over all available messages in a directory of raw tables. Each run uses a new root."""

from pyspark.sql import DataFrame, SparkSession

from pacelake.models import text
from pacelake.operators.parallel import run_concurrently
from pacelake.plans.features.queries import historical_finish_averages
from pacelake.plans.history.lap_stats import LAP_STATS_SCHEMA
from pacelake.plans.messages import compute_daily_delays, preview_logs
from pacelake.plans.posts.documents import DocumentStore
from pacelake.plans.posts.post_messages import flatten_documents
from pacelake.plans.posts.queries import language_token_profile
from pacelake.plans.posts.sentiment import Lexicon
from pacelake.schemas import KEYED_MESSAGES, MESSAGES
from pacelake.sinks.serving import ServingTable
from pacelake.sources.logs import limit_batch_size
from pacelake.sources.tables import Tables
from pacelake.storage import read_if_present
from pacelake.streaming import (
    laps,
    post_history,
    posts,
    raw_lake,
    session_files,
    weather,
)
from pacelake.streaming.ledger import PostLedger
from pacelake.workspace import new_run_folder


def topic_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log's first five raw messages and message count, to check a source before a run."""
    tables = Tables(spark, data_dir)
    return preview_logs(
        {
            topic: tables[topic]
            for topic in ("session_messages", "lap_messages", "post_messages")
        }
    )


def message_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival delays of lap and post messages, showing how long live metrics can still change."""
    tables = Tables(spark, data_dir)
    return compute_daily_delays(
        {topic: tables[topic] for topic in ("lap_messages", "post_messages")}
    )


def raw_event_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the raw lap and post streams partitioned by topic and day, and summarise the partitions."""
    tables = Tables(spark, data_dir)
    root = new_run_folder(spark, "raw_lake")
    sources = {topic: tables.log(topic) for topic in ("lap_messages", "post_messages")}
    raw_lake.persist_raw_messages(spark, sources, root)
    return raw_lake.summarise_daily_partitions(raw_lake.read_raw_messages(spark, root))


def session_lake_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the session file stream into the lake with last-write-wins semantics, and return the lake's contents."""
    source = Tables(spark, data_dir).log("session_messages")
    return session_files.land_session_files(
        spark, source, new_run_folder(spark, "session_lake")
    ).read()


def session_blob_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the session files as raw objects, and return the outcome for each message."""
    source = Tables(spark, data_dir).log("session_messages")
    return session_files.archive_session_files(
        spark, source, new_run_folder(spark, "session_archive")
    )


def lap_stats_stream(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """Update the lap statistics as new versions of session files arrive, and return the final table."""
    root = new_run_folder(spark, "live_lap_stats")
    source = limit_batch_size(
        spark, Tables(spark, data_dir).log("session_messages"), KEYED_MESSAGES, batches
    )
    session_files.maintain_lap_stats(
        spark, source, ServingTable.in_folder(f"{root}/serving"), root
    )
    return read_if_present(spark, f"{root}/serving", LAP_STATS_SCHEMA)


def lap_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the lap stream, returning one row per distinct version of each lap."""
    source = Tables(spark, data_dir).log("lap_messages")
    return laps.deduplicate_lap_stream(
        spark, source, new_run_folder(spark, "lap_versions")
    )


def live_leaderboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live leaderboard per race and car: latest lap, position, pit stops, and mean and fastest lap time."""
    source = Tables(spark, data_dir).log("lap_messages")
    return laps.maintain_leaderboard(
        spark, source, new_run_folder(spark, "leaderboard")
    )


def driver_pairs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver-constructor pair in the live stream and whether it has historical averages."""
    source = Tables(spark, data_dir).log("lap_messages")
    averages = historical_finish_averages(spark, data_dir)
    return laps.count_driver_constructor_pairs(
        spark, source, averages, new_run_folder(spark, "driver_pairs")
    )


def post_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the live posts as documents with language and sentiment, and return them flattened."""
    source = Tables(spark, data_dir).log("post_messages")
    scorers = posts.Scorers.from_tables(
        language_token_profile(spark, data_dir), Lexicon.built_in(spark)
    )
    return flatten_documents(
        posts.store_scored_posts(
            spark, source, scorers, new_run_folder(spark, "post_documents")
        )
    )


def post_history_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the raw lake with a newly trained sentiment model, and compare the original and new labels."""
    tables = Tables(spark, data_dir)
    run_dir = new_run_folder(spark, "post_history")
    source = tables.log("post_messages")
    document_store = DocumentStore(spark, f"{run_dir}/store")
    scorers = posts.Scorers.from_tables(
        language_token_profile(spark, data_dir), Lexicon.built_in(spark)
    )
    run_concurrently(
        spark,
        lambda: raw_lake.persist_raw_messages(
            spark, {post_history.POST_TOPIC: source}, f"{run_dir}/lake"
        ),
        lambda: posts.store_scored_posts(spark, source, scorers, document_store.root),
        lambda: text.label_archive(
            tables.for_parsing("fan_posts"), text.SENTIMENT, f"{run_dir}/model"
        ),
    )
    post_history.reprocess_posts(
        spark, f"{run_dir}/lake", f"{run_dir}/model", document_store
    )
    return post_history.compare_post_labels(spark, f"{run_dir}/lake", document_store)


def sentiment_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live post counts and follower reach by posting hour and sentiment."""
    source = Tables(spark, data_dir).log("post_messages")
    return posts.count_hourly_sentiment(
        spark, source, Lexicon.built_in(spark), new_run_folder(spark, "post_hours")
    )


def author_profile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile for each author in the post stream."""
    source = Tables(spark, data_dir).log("post_messages")
    return posts.maintain_authors(spark, source, new_run_folder(spark, "authors"))


def post_batch_ledger(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Ingest the post log with a simulated crash and restart, and reconcile the ledger with the stored rows."""
    ledger = PostLedger(spark, new_run_folder(spark, "post_ledger"))
    ledger.rehearse_recovery(
        limit_batch_size(
            spark, Tables(spark, data_dir).log("post_messages"), MESSAGES, batches
        )
    )
    return ledger.reconcile()


def weather_record_feed(
    spark: SparkSession, data_dir: str, circuit: str | None = None
) -> DataFrame:
    """Combine all weather API responses into one log of tagged records, with one record per forecast period."""
    tables = Tables(spark, data_dir)
    root = new_run_folder(spark, "weather_records")
    return weather.stream_weather_records(
        spark, tables.log("weather_payloads"), tables["circuits"], root, circuit
    )


def latest_forecast_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast for each circuit and period."""
    tables = Tables(spark, data_dir)
    root = new_run_folder(spark, "latest_forecasts")
    return weather.maintain_latest_forecasts(
        spark, tables.log("weather_payloads"), tables["circuits"], root
    )
