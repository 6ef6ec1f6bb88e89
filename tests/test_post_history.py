"""Test the multi-stage post pipelines, including restarts and reruns. All posts are synthetic."""

import csv
import json
from datetime import timedelta

import pytest
from pyspark.sql import Observation

from pacelake.models import text
from pacelake.plans.messages import preview_logs
from pacelake.plans.posts.archive import read_post_export
from pacelake.plans.posts.documents import DocumentStore
from pacelake.plans.posts.language import build_profile
from pacelake.plans.posts.post_messages import POST_DOCUMENTS_SCHEMA
from pacelake.plans.posts.sentiment import Lexicon
from pacelake.schemas import MESSAGES, POST_ARCHIVE, column_names
from pacelake.sinks.serving import open_table
from pacelake.sources.logs import FileLog
from pacelake.streaming import post_history, posts, raw_lake
from tests.awkward_tables import BASE_TIME
from tests.support import (
    count_spark_jobs,
    collect_sorted_rows,
    create_df,
    write_parquet,
)
from tests.test_streams import delete_checkpoint_commit


@pytest.fixture(scope="module")
def scorers(spark, awkward):
    return posts.Scorers.from_tables(
        build_profile(awkward["fan_posts"]), Lexicon.built_in(spark)
    )


def test_backfill_resumes_without_losing_or_duplicating_documents(
    spark, scorers, tmp_path
):
    target = open_table(f"format=json&path={tmp_path}/store")
    posted_at = BASE_TIME.replace(microsecond=123_456)
    (tmp_path / "exports").mkdir()

    def write_export_and_backfill(file_name, *texts):
        with open(tmp_path / "exports" / file_name, "w", newline="") as file:
            writer = csv.DictWriter(
                file, column_names(POST_ARCHIVE)[1:], quoting=csv.QUOTE_ALL
            )
            writer.writeheader()
            writer.writerows(
                {"post_text": post, "post_date": posted_at.isoformat()}
                for post in texts
            )
            file.write("too,short\r\n")
        log = FileLog(f"{tmp_path}/log")
        return post_history.backfill_post_archive(
            spark, f"{tmp_path}/exports", log, scorers, target, f"{tmp_path}/job"
        )

    write_export_and_backfill("a.csv", "great\r\nlap", "great\r\nlap")
    delete_checkpoint_commit(f"{tmp_path}/job", 0)
    assert write_export_and_backfill("b.csv", "awful stop") == {
        "read": 5,
        "quarantined": 2,
        "published": 3,
        "delivered": 3,
    }
    assert collect_sorted_rows(
        target.read(spark, POST_DOCUMENTS_SCHEMA),
        "tweet.text",
        "tweet.sentiment",
        "tweet.date",
    ) == [
        ("awful stop", "negative", posted_at),
        *[("great\r\nlap", "positive", posted_at)] * 2,
    ]


@pytest.mark.parametrize(
    "exports, whole, short", [(0, 0, 0), (1, 0, 0), (1, 0, 2), (2, 3, 1)]
)
def test_read_and_quarantined_counts_are_observed_during_parsing(
    spark, tmp_path, exports, whole, short
):
    header = column_names(POST_ARCHIVE)[1:]
    for file_index in range(exports):
        with open(tmp_path / f"{file_index}.csv", "w", newline="") as file:
            csv.writer(file).writerows(
                [header, *[[""] * len(header)] * whole, *[["too", "short"]] * short]
            )
    observation = Observation()
    assert (
        read_post_export(spark, str(tmp_path), tally=observation).count()
        == exports * whole
    )
    assert observation.get == {
        "read": exports * (whole + short),
        "quarantined": exports * short,
    }


@pytest.mark.parametrize(
    "offsets, count, shown",
    [
        ([9, 2, 7, 4], 2, [2, 4]),
        ([3, 1, 2], 3, [1, 2, 3]),
        ([3, 1, 2], 5, [1, 2, 3]),
        ([5, None, 1, 1], 2, [1, 1]),
        ([None, 1], 1, []),
        ([1], 0, []),
        ([], 5, []),
    ],
)
def test_preview_returns_earliest_offsets_with_total_count(
    spark, tmp_path, offsets, count, shown
):
    messages = [(offset, None, BASE_TIME) for offset in offsets]
    write_parquet(tmp_path / "0.parquet", messages, MESSAGES)
    for log_df in (
        FileLog(str(tmp_path)).read(spark, MESSAGES),
        create_df(spark, messages, MESSAGES),
    ):
        preview_df = preview_logs({"posts": log_df}, count)
        assert collect_sorted_rows(preview_df, "msg_offset", "total_messages") == [
            (offset, len(offsets)) for offset in shown
        ]


def test_preview_computes_offsets_and_total_count_in_one_pass(spark, tmp_path):
    write_parquet(
        tmp_path / "0.parquet",
        [(offset, "{}", BASE_TIME) for offset in range(20)],
        MESSAGES,
    )
    log_df = FileLog(str(tmp_path)).read(spark, MESSAGES)
    # The second job fetches the previewed messages.
    assert (
        count_spark_jobs(spark, lambda: preview_logs({"posts": log_df}).collect()) == 2
    )


def test_reprocessing_overwrites_only_selected_days_and_is_idempotent(
    spark, scorers, tmp_path
):
    post = json.dumps({"tweet": {"text": "fine day"}})
    next_day = BASE_TIME + timedelta(days=1)
    write_parquet(
        tmp_path / "log/0.parquet",
        [(1, post, BASE_TIME), (2, post, next_day), (3, "{", next_day)],
        MESSAGES,
    )
    source = FileLog(f"{tmp_path}/log")
    store = DocumentStore(spark, f"{tmp_path}/store")
    raw_lake.persist_raw_messages(
        spark, {post_history.POST_TOPIC: source}, f"{tmp_path}/lake"
    )
    posts.store_scored_posts(spark, source, scorers, store.root)
    examples = [(1, "fine day", "positive"), (2, "grim night", "negative")]
    labelled_df = create_df(
        spark, examples, "post_no bigint, post_text string, sentiment_label string"
    )
    text.label_archive(labelled_df, text.SENTIMENT, f"{tmp_path}/model")

    snapshots = []
    for _ in range(2):
        changes_df = post_history.reprocess_posts(
            spark, f"{tmp_path}/lake", f"{tmp_path}/model", store, next_day.date()
        )
        assert collect_sorted_rows(changes_df) == [("neutral", "positive", 1)]
        snapshots.append(collect_sorted_rows(store.read()))
    assert snapshots[0] == snapshots[1]
    assert collect_sorted_rows(store.read(), "msg_offset", "tweet.sentiment") == [
        (1, "neutral"),
        (2, "positive"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{store.root}/replays/*/quarantine")
    ) == [(3, "{", "malformed")]
