"""Job entry points for schedulers. The caller specifies every input and output location."""

from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from pacelake.catalog import discover_queries
from pacelake.models import lap_time, scoring, search, text
from pacelake.models.boosting import BoostingSettings
from pacelake.operators.services import TextService
from pacelake.plans.dashboard.races import refresh_dashboard
from pacelake.plans.features import averages as finish_averages
from pacelake.plans.features.codes import find_unseen
from pacelake.plans.features.training import read_training_exports, read_training_files
from pacelake.plans.history import export, lake, lap_stats, results, serving
from pacelake.plans.history.end_to_end import run_history
from pacelake.plans.history.schedule import BackfillConfig
from pacelake.plans.history.session_files import get_latest_files
from pacelake.plans.messages import PREVIEW_MESSAGE_COUNT, preview_logs
from pacelake.plans.posts import archive, language, sentiment, translation
from pacelake.plans.posts.documents import DocumentStore
from pacelake.plans.timing import feed
from pacelake.plans.timing.circuits import fill_coordinates, read_circuit_list
from pacelake.plans.timing.laps import get_lap_table
from pacelake.schemas import KEYED_MESSAGES, LAPS
from pacelake.sinks.keyed_table import read_keyed_table
from pacelake.sinks.serving import ServingTable
from pacelake.sources.logs import MessageLog
from pacelake.sources.tables import Tables
from pacelake.streaming import (
    laps,
    post_history,
    posts,
    raw_lake,
    session_files,
    weather,
)
from pacelake.streaming.ledger import PostLedger


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a built-in query, and write its result to a new Parquet directory or show its first rows."""
    result_df = discover_queries()[name](spark, data)
    if output is None:
        result_df.show()
    else:
        result_df.write.parquet(output)


def preview(
    spark: SparkSession, source: MessageLog, count: int = PREVIEW_MESSAGE_COUNT
) -> None:
    """Show a log's size and its first raw messages, untruncated. Consumer offsets are not affected."""
    preview_df = preview_logs(
        {"source": source.read(spark, KEYED_MESSAGES)}, count
    ).drop("topic")
    preview_df.orderBy("msg_offset").show(count, truncate=False, vertical=True)


def history(
    spark: SparkSession,
    data: str,
    first_season: int,
    last_season: int,
    as_of: date,
    root: str,
    target: ServingTable,
    events: list[str] | None = None,
) -> None:
    """Backfill past sessions: publish, land, aggregate and load. An interrupted run resumes at its unfinished stage."""
    run_history(
        spark,
        Tables(spark, data),
        BackfillConfig(first_season, last_season, as_of, events),
        root,
        target,
    )


def export_sessions(
    spark: SparkSession,
    data: str,
    first_season: int,
    last_season: int,
    as_of: date,
    publish_to: MessageLog,
    events: list[str] | None = None,
) -> None:
    """Publish each past qualifying and race session as one CSV message."""
    export.export_sessions(
        Tables(spark, data),
        BackfillConfig(first_season, last_season, as_of, events),
        publish_to,
    )


def land_sessions(
    spark: SparkSession, source: MessageLog, root: str, every: str | None = None
) -> None:
    """Write the latest CSV file for each session to ROOT/files."""
    session_files.land_session_files(spark, source, root, every)


def archive_sessions(
    spark: SparkSession, source: MessageLog, root: str, every: str | None = None
) -> None:
    """Archive each session file byte for byte under ROOT/objects."""
    session_files.archive_session_files(spark, source, root, every)


def summarise_laps(spark: SparkSession, files: str, output: str) -> None:
    """Compute lap statistics from CSV files, and write the input for load-means to OUTPUT/load."""
    serving.write_load_files(
        lap_stats.summarise_lake(spark, files, output), f"{output}/load"
    )


def load_means(
    spark: SparkSession, files: str, target: ServingTable, rejects: str
) -> None:
    """Overwrite the serving table of mean lap times with rows from TSV files."""
    serving.load_driver_averages(spark, files, target, rejects)


def live_lap_stats(
    spark: SparkSession,
    source: MessageLog,
    target: ServingTable,
    root: str,
    every: str | None = None,
) -> None:
    """Refresh the lap statistics whenever session files arrive."""
    session_files.maintain_lap_stats(spark, source, target, root, every)


def unpack_laps(spark: SparkSession, data: str, output: str) -> None:
    """Parse the latest session files into a typed lap table. Existing sessions with no file are preserved."""
    lake.write_lap_table(
        get_latest_files(Tables(spark, data)["session_messages"]), output
    )


def convert_results(spark: SparkSession, data: str, output: str) -> None:
    """Convert the latest result files to lap files."""
    results.convert_results(
        get_latest_files(Tables(spark, data)["session_messages"]), output
    )


def merge_laps(spark: SparkSession, files: str, root: str) -> None:
    """Upsert a Parquet batch of timing rows into the current laps table."""
    get_lap_table(spark, root).upsert(spark.read.schema(LAPS).parquet(files))


def locate_meetings(spark: SparkSession, data: str, circuits: str, output: str) -> None:
    """Fill in meeting coordinates and report circuits with missing coordinates."""
    fill_coordinates(Tables(spark, data)["meetings"], circuits, output)


def publish_laps(
    spark: SparkSession, data: str, season: int, publish_to: MessageLog
) -> None:
    """Publish a season's race laps as JSON lap events."""
    feed.publish_lap_events(Tables(spark, data), season, publish_to)


def ingest_training(
    spark: SparkSession, files: str, output: str, raw_export: bool = False
) -> None:
    """Create a training table from the CSV files in FILES/train, FILES/test and FILES/labels."""
    read_fn = read_training_exports if raw_export else read_training_files
    read_fn(spark, f"{files}/train", f"{files}/test", f"{files}/labels").write.parquet(
        output
    )


def refresh_averages(spark: SparkSession, data: str, target: ServingTable) -> None:
    """Rebuild the finish averages lookup table used for scoring."""
    finish_averages.refresh_averages(Tables(spark, data)["training_laps"], target)


def train(
    spark: SparkSession,
    data: str,
    model: str,
    settings: BoostingSettings = BoostingSettings(),
    strict: bool = False,
) -> None:
    """Train the lap time model and save it with its reports."""
    training_df = Tables(spark, data)["training_laps"]
    if strict:
        find_unseen(training_df, strict=True)
    lap_time.train_and_report(training_df, model, settings)


def train_from_files(
    spark: SparkSession,
    train: str,
    test: str,
    labels: str,
    model: str,
    settings: BoostingSettings = BoostingSettings(),
) -> None:
    """Train the lap time model on plain CSV files, matching labels by row position, and save it with its reports."""
    lap_time.train_from_files(spark, train, test, labels, model, settings)


def tune(
    spark: SparkSession,
    data: str,
    model: str,
    settings: BoostingSettings = BoostingSettings(),
    trial_rounds: int | None = None,
) -> None:
    """Tune hyperparameters with the given settings as the baseline, and save the best lap time model."""
    training_df = Tables(spark, data)["training_laps"]
    search.tune_lap_time_model(
        training_df, model, settings, trial_rounds=trial_rounds or settings.max_rounds
    ).show()


def rescore(
    spark: SparkSession,
    data: str,
    season: int,
    model: str,
    output: str,
    averages: ServingTable | None = None,
) -> None:
    """Overwrite one season's predictions. Uses constant defaults if no averages table is given."""
    scoring.rescore_season(Tables(spark, data), season, model, averages, output)


def score_laps(
    spark: SparkSession,
    source: MessageLog,
    model: str,
    root: str,
    averages: ServingTable | None = None,
    every: str | None = None,
    copy_to: ServingTable | None = None,
) -> None:
    """Predict lap times for the lap stream. Uses constant defaults if no averages table is given."""
    laps.score_lap_stream(spark, source, model, averages, root, every, copy_to)


def drop_replays(
    spark: SparkSession, source: MessageLog, root: str, every: str | None = None
) -> None:
    """Deduplicate the lap stream, emitting each version of a lap once."""
    laps.deduplicate_lap_stream(spark, source, root, every)


def leaderboard(
    spark: SparkSession, source: MessageLog, root: str, every: str | None = None
) -> None:
    """Maintain the live leaderboard by race and car."""
    laps.maintain_leaderboard(spark, source, root, every)


def publish_posts(
    spark: SparkSession,
    files: str,
    publish_to: MessageLog,
    raw_export: bool = False,
    rejects: str | None = None,
) -> None:
    """Publish the CSV files of the post archive as JSON messages."""
    read_fn = archive.read_post_export if raw_export else archive.read_post_archive
    archive.publish_posts(read_fn(spark, files, rejects), publish_to)


def deliver_posts(
    spark: SparkSession,
    files: str,
    publish_to: MessageLog,
    profile: str,
    copy_to: ServingTable,
    root: str,
    polarities: str | None = None,
) -> None:
    """Backfill posts from raw CSV exports: publish, score and load as documents. An interrupted run can be resumed."""
    scorers = posts.Scorers.from_tables(
        language.read_profile(spark, profile), _load_lexicon(spark, polarities)
    )
    post_history.backfill_post_archive(spark, files, publish_to, scorers, copy_to, root)


def reprocess_posts(
    spark: SparkSession,
    lake_root: str,
    sentiment_model: str,
    root: str,
    first_day: date | None = None,
    last_day: date | None = None,
    topic: str = post_history.POST_TOPIC,
) -> None:
    """Rescore a date range of raw lake posts with a sentiment model and replace their documents under ROOT."""
    document_store = DocumentStore(spark, root)
    post_history.reprocess_posts(
        spark, lake_root, sentiment_model, document_store, first_day, last_day, topic
    ).show()


def train_post_scorers(spark: SparkSession, data: str, output: str) -> None:
    """Train OUTPUT/profile, OUTPUT/language and OUTPUT/sentiment on the labelled posts."""
    labelled_df = Tables(spark, data).for_parsing("fan_posts")
    language.build_profile(labelled_df, f"{output}/profile")
    for task in (text.LANGUAGE, text.SENTIMENT):
        text.label_archive(labelled_df, task, f"{output}/{task.name}")


def score_posts(
    spark: SparkSession,
    source: MessageLog,
    root: str,
    profile: str | None = None,
    language_model: str | None = None,
    translator: TextService | None = None,
    polarities: str | None = None,
    sentiment_model: str | None = None,
    hosted_model: TextService | None = None,
    every: str | None = None,
    copy_to: ServingTable | None = None,
) -> None:
    """Enrich streaming posts with language and sentiment, and store them as documents."""
    scorers = posts.Scorers(
        _build_language_step(spark, profile, language_model),
        _build_sentiment_step(
            spark, polarities, sentiment_model, hosted_model, f"{root}/model_answers"
        ),
        translator
        and partial(
            translation.translate_posts,
            translator=translator,
            answers_folder=f"{root}/translated",
        ),
    )
    posts.store_scored_posts(spark, source, scorers, root, every, copy_to)


def hourly_sentiment(
    spark: SparkSession,
    source: MessageLog,
    root: str,
    polarities: str | None = None,
    every: str | None = None,
) -> None:
    """Maintain hourly post counts by sentiment from the post stream."""
    posts.count_hourly_sentiment(
        spark, source, _load_lexicon(spark, polarities), root, every
    )


def author_profiles(
    spark: SparkSession, source: MessageLog, root: str, every: str | None = None
) -> None:
    """Maintain the latest profile for each author in the post stream."""
    posts.maintain_authors(spark, source, root, every)


def post_ledger(
    spark: SparkSession, source: MessageLog, root: str, every: str | None = None
) -> None:
    """Store post messages with a per-batch audit ledger, and show the reconciliation report."""
    ledger = PostLedger(spark, root)
    ledger.run(source, every)
    ledger.reconcile().show()


def weather_records(
    spark: SparkSession,
    source: MessageLog,
    circuits: str,
    root: str,
    circuit: str | None = None,
    every: str | None = None,
    publish_to: MessageLog | None = None,
) -> None:
    """Parse a directory of weather API responses into tagged records under ROOT/records."""
    weather.stream_weather_records(
        spark,
        source,
        read_circuit_list(spark, circuits),
        root,
        circuit,
        every,
        publish_to,
    )


def latest_forecasts(
    spark: SparkSession,
    source: MessageLog,
    circuits: str,
    root: str,
    every: str | None = None,
) -> None:
    """Maintain the latest forecast per circuit and period from a directory of weather API responses."""
    weather.maintain_latest_forecasts(
        spark, source, read_circuit_list(spark, circuits), root, every
    )


def race_dashboard(
    spark: SparkSession,
    data: str,
    target: ServingTable,
    archive_season: int,
    seasons: list[int] | None = None,
) -> None:
    """Refresh selected or all seasons in the dashboard table of race results, pit stops, weather and fan sentiment."""
    refresh_dashboard(Tables(spark, data), target, archive_season, seasons)


def keep_raw(
    spark: SparkSession,
    source: MessageLog,
    topic: str,
    root: str,
    every: str | None = None,
) -> None:
    """Store a log's raw messages under ROOT/messages, partitioned by day. Each log requires a separate root."""
    raw_lake.persist_raw_messages(spark, {topic: source}, root, every)


def serve(spark: SparkSession, files: str, target: ServingTable) -> None:
    """Overwrite a serving table with the current snapshot of an upserted table, such as a leaderboard's ROOT/board."""
    snapshot_df = read_keyed_table(spark, files)
    target.replace(snapshot_df, snapshot_df.schema.toDDL())


def _load_lexicon(spark: SparkSession, polarities: str | None) -> sentiment.Lexicon:
    if polarities is None:
        return sentiment.Lexicon.built_in(spark)
    return sentiment.Lexicon(
        spark.read.schema(sentiment.POLARITIES_SCHEMA).parquet(polarities)
    )


def _build_language_step(
    spark: SparkSession, profile: str | None, model: str | None
) -> posts.Transform:
    if (profile is None) == (model is None):
        raise ValueError("Give either a language profile or a language model")
    if model is not None:
        return text.load_classifier(model, text.LANGUAGE)
    return partial(
        language.with_language,
        profile=language.read_profile(spark, profile),
        key="msg_offset",
    )


def _build_sentiment_step(
    spark: SparkSession,
    polarities: str | None,
    model: str | None,
    hosted: TextService | None,
    answers_folder: str,
) -> posts.Transform:
    if sum(scorer is not None for scorer in (polarities, model, hosted)) > 1:
        raise ValueError(
            "Give at most one of a word table, a sentiment model and a hosted model"
        )
    if hosted is not None:
        return partial(
            sentiment.with_hosted_sentiment, model=hosted, answers_folder=answers_folder
        )
    if model is not None:
        return text.load_classifier(model, text.SENTIMENT)
    return partial(_load_lexicon(spark, polarities).label, key="msg_offset")
