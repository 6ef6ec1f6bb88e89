"""End-to-end tests for the CLI commands, chained as a scheduler would run them."""

from functools import partial

import pytest

from pacelake import cli
from pacelake.catalog import discover_queries
from pacelake.operators.services import TextService
from pacelake.plans.features.training import LABEL, filter_split
from pacelake.schemas import POST_ARCHIVE, conform_to_schema
from pacelake.session import PREFERRED_SETTINGS, build_session
from pacelake.sinks.files import csv_writer
from tests.support import (
    assert_matches_sql,
    computed_ahead,
    collect_sorted_rows,
    get_selected_params,
    session_settings,
)

# Stub translator that returns positive text for every input.
FLATTERER = TextService(
    lambda: lambda text: "superb", calls_per_second=1000, connections=2
)

_SEASON_ARGS = "--data DATA --first-season 2024 --last-season 2024 --as-of 2024-09-01"
# Commands not covered by the pipeline tests below, each mapped to a glob for its expected output files.
COMMAND_OUTPUTS = {
    f"history {_SEASON_ARGS} --root OUT --target OUT/served": "served/*.parquet",
    f"export-sessions {_SEASON_ARGS} --publish-to OUT": "*.parquet",
    "archive-sessions --source DATA/session_messages.parquet --root OUT": "objects/historical/2024/*/R.csv",
    "live-lap-stats --source DATA/session_messages.parquet --root OUT --target OUT/served": "served/*.parquet",
    "unpack-laps --data DATA --output OUT": "season=2024/*/session=R/*.parquet",
    "convert-results --data DATA --output OUT": "laps/season=2022/*/*/*.csv",
    "race-dashboard --data DATA --target OUT --archive-season 2024 --seasons 2024": "season=2024/*.parquet",
    "merge-laps --files DATA/laps.parquet --root OUT": "rows/*/*.parquet",
    "locate-meetings --data DATA --circuits LIST --output OUT": "coordinates/*.parquet",
    "drop-replays --source DATA/lap_messages.parquet --root OUT": "versions/rows/*/*.parquet",
    "leaderboard --source DATA/lap_messages.parquet --root OUT": "board/rows/*/*.parquet",
    "keep-raw --source DATA/lap_messages.parquet --topic laps --root OUT": "messages/topic=laps/*/*.parquet",
    "hourly-sentiment --source DATA/post_messages.parquet --root OUT": "hours/rows/*/*.parquet",
    "author-profiles --source DATA/post_messages.parquet --root OUT": "authors/rows/*/*.parquet",
    "post-ledger --source DATA/post_messages.parquet --root OUT": "ledger/batch_id=0/*.parquet",
    "weather-records --source DATA/weather_payloads.parquet --circuits LIST --root OUT": "records/*/*.parquet",
    "latest-forecasts --source DATA/weather_payloads.parquet --circuits LIST --root OUT": "forecasts/rows/*/*.parquet",
}


@pytest.fixture(scope="module")
def run_in(spark, folders):
    def run_command(output_dir, line):
        cli.main(
            line.replace("DATA", folders["awkward"])
            .replace("OUT", str(output_dir))
            .split()
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cli, "build_session", lambda app_name: spark)
        yield run_command


@pytest.fixture
def run(run_in, tmp_path):
    return partial(run_in, tmp_path)


@pytest.fixture(scope="module")
def files_left_by(request, run_in, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("commands")
    (base_dir / "circuits.json").write_text('[{"place": "\\u00e1rvo"}]')

    def run_and_list_outputs(line):
        output_dir = base_dir / line.split()[0]
        run_in(output_dir, line.replace("LIST", str(base_dir / "circuits.json")))
        return list(output_dir.glob(COMMAND_OUTPUTS[line]))

    with computed_ahead(
        run_and_list_outputs, get_selected_params(request, "line")
    ) as get_output_files:
        yield get_output_files


def test_list_prints_all_query_names(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )


def test_missing_option_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["publish-laps", "--data", "tables"])
    assert "--season" in capsys.readouterr().err


def test_cluster_settings_override_preferred_settings(spark):
    overrides = {"spark.sql.session.timeZone": "Asia/Tokyo"}
    with session_settings(spark, dict.fromkeys(PREFERRED_SETTINGS) | overrides):
        session = build_session()
        assert {
            name: session.conf.get(name) for name in PREFERRED_SETTINGS
        } == PREFERRED_SETTINGS | overrides


@pytest.mark.parametrize("line", COMMAND_OUTPUTS)
def test_command_writes_output_files(files_left_by, line):
    assert files_left_by(line)


def test_query_command_writes_result(spark, folders, run, tmp_path):
    run("query --name past_events --data DATA --output OUT/events")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/events").toArrow(),
        folders["awkward"],
        "past_events",
    )


def test_session_files_load_into_serving_table(spark, folders, run, tmp_path):
    run("land-sessions --source DATA/session_messages.parquet --root OUT/lake")
    run("summarise-laps --files OUT/lake/files --output OUT/stats")
    run("load-means --files OUT/stats/load --target OUT/means --rejects OUT/rejects")
    serving_table = spark.read.parquet(f"{tmp_path}/means").toArrow()
    assert_matches_sql(
        serving_table, folders["awkward"], "served_driver_means", ["created_at"]
    )


def test_streaming_scoring_matches_batch_rescoring(spark, run, tmp_path):
    run('train --data DATA --model OUT/model --settings {"max_rounds":2,"max_depth":3}')
    run("refresh-averages --data DATA --target OUT/averages")
    run("publish-laps --data DATA --season 2024 --publish-to OUT/events")
    run(
        "score-laps --source OUT/events --intake-cap 100 --model OUT/model --averages OUT/averages --root OUT/live"
    )
    run("serve --files OUT/live/predictions --target OUT/served")
    for season in (2023, 2024):
        run(
            f"rescore --data DATA --season {season} --model OUT/model --averages OUT/averages --output OUT/rescored"
        )

    rescored_df = spark.read.parquet(f"{tmp_path}/rescored")
    assert collect_sorted_rows(rescored_df.select("season").distinct()) == [
        (2023,),
        (2024,),
    ]
    # Exclude the driver whose 40-bit car number doesn't fit the live message schema.
    driver_filter = "NOT driver <=> 'BIG'"
    live_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/served")
        .filter(driver_filter)
        .drop("msg_offset")
    )
    assert live_rows and live_rows == collect_sorted_rows(
        rescored_df.filter(f"season = 2024 AND {driver_filter}").drop("season")
    )


def test_ingest_training_combines_files_into_one_table(spark, awkward, run, tmp_path):
    train_df = filter_split(awkward["training_laps"], "train").drop("data_split")
    csv_writer(train_df).save(f"{tmp_path}/train")
    csv_writer(train_df.drop(LABEL).limit(1)).save(f"{tmp_path}/test")
    (tmp_path / "labels").write_text(f"line_no,{LABEL}\n1,7\n")
    run("ingest-training --files OUT --output OUT/table")
    ingested_df = spark.read.parquet(f"{tmp_path}/table")
    assert collect_sorted_rows(filter_split(ingested_df, "test"), LABEL) == [(7,)]
    assert collect_sorted_rows(
        filter_split(ingested_df, "train"), "row_id", LABEL
    ) == collect_sorted_rows(train_df, "row_id", LABEL)


def test_archived_posts_load_into_document_store(
    spark, awkward, folders, run, tmp_path
):
    csv_writer(conform_to_schema(awkward["fan_posts"], POST_ARCHIVE)).save(
        f"{tmp_path}/archive"
    )
    run("publish-posts --files OUT/archive --publish-to OUT/log")
    run("query --name language_token_profile --data DATA --output OUT/profile")
    run(
        "score-posts --source OUT/log --profile OUT/profile --root OUT/posts --copy-to format=json&path=OUT/copy"
    )
    expected_df = discover_queries()["post_lexicon_sentiment"](
        spark, folders["awkward"]
    )
    for documents_df in (
        spark.read.parquet(f"{tmp_path}/posts/documents"),
        spark.read.json(f"{tmp_path}/copy"),
    ):
        assert collect_sorted_rows(
            documents_df, "msg_offset", "tweet.sentiment"
        ) == collect_sorted_rows(expected_df, "post_no", "sentiment")


def test_preview_prints_untruncated_messages(awkward, run, capsys):
    run("preview --source DATA/lap_messages.parquet --count 1")
    output = capsys.readouterr().out
    assert (
        output.count("-RECORD") == 1
        and collect_sorted_rows(awkward["lap_messages"])[0][1] in output
    )


def test_score_posts_uses_trained_language_model_and_translator(spark, run, tmp_path):
    run("train-post-scorers --data DATA --output OUT/scorers")
    run(
        "score-posts --source DATA/post_messages.parquet --root OUT/posts"
        " --language-model OUT/scorers/language --translator tests.test_cli:FLATTERER"
    )
    documents_df = spark.read.parquet(f"{tmp_path}/posts/documents").filter(
        "tweet.text = 'qué carrera de Borg'"
    )
    assert (
        collect_sorted_rows(
            documents_df, "metadata.detected_language", "tweet.sentiment"
        )
        == [("es", "positive")] * 2
    )
