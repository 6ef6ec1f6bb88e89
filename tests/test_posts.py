"""Test the post jobs that depend on an external table or service. All posts and responses are synthetic."""

import csv
import gzip
import random
from itertools import product

import pytest

from pacelake.operators.services import TextService
from pacelake.plans.posts import sentiment, translation
from pacelake.plans.posts.archive import (
    compute_interarrival_times,
    read_post_archive,
    read_post_export,
    with_cleaned_text,
)
from pacelake.schemas import POST_ARCHIVE, column_names
from pacelake.sources import files
from tests.awkward_tables import FAN_POSTS
from tests.support import (
    assert_matches_sql,
    count_spark_jobs,
    collect_sorted_rows,
    create_df,
)

TAGGED_POSTS_SCHEMA = "msg_offset bigint, language string, cleaned_text string"


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_archive_csv_round_trip_preserves_text(spark, tmp_path, line_end):
    header = column_names(POST_ARCHIVE)
    posts = [post[: len(header)] for post in FAN_POSTS]
    for file_index in range(2):
        with open(
            tmp_path / f"{file_index}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [header, *posts[file_index::2]]
            )
    expected = [
        tuple("" if value is None else value for value in post) for post in posts
    ]
    assert collect_sorted_rows(read_post_archive(spark, str(tmp_path))) == expected


def test_reads_mixed_quoting_and_line_endings_and_quarantines_malformed_records(
    spark, tmp_path
):
    header, rng, posts = column_names(POST_ARCHIVE), random.Random(0), []
    fragments = ["word " * 9, " ", '"', ",", "\r", "\n", "\r\n", "\\", "é"]
    (tmp_path / "files").mkdir()
    for file_index, (line_end, quoting) in enumerate(
        product(["\n", "\r\n"], [csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    ):
        file_posts = [
            (
                len(posts) + row_index,
                *(
                    "".join(rng.choices(fragments, k=rng.randrange(6)))
                    for _ in header[1:]
                ),
            )
            for row_index in range(6_000)
        ]
        with open(
            tmp_path / "files" / f"export [{file_index}].csv",
            "w",
            newline="",
            encoding="utf-8",
        ) as file:
            csv.writer(file, lineterminator=line_end, quoting=quoting).writerows(
                [header, *file_posts[:9], [0, "short"], *file_posts[9:]]
            )
        posts += file_posts
    assert (
        collect_sorted_rows(
            read_post_archive(spark, f"{tmp_path}/files", f"{tmp_path}/bad")
        )
        == posts
    )
    quarantined_rows = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/bad"))
    assert [content for _, content, _ in quarantined_rows] == [
        '"0","short"',
        "0,short",
    ] * 2


def test_exported_posts_are_numbered_in_file_order(spark, tmp_path):
    header = [name.removeprefix("post_") for name in column_names(POST_ARCHIVE)[1:]]
    for name, texts in {
        "b.csv": ["third", "the\nlongest"],
        "a.csv": ["first", "2nd"],
    }.items():
        with open(tmp_path / name, "w", newline="") as file:
            writer = csv.DictWriter(file, header)
            writer.writeheader()
            writer.writerows({"text": text} for text in texts)
    posts_df = read_post_export(spark, str(tmp_path))
    assert posts_df.columns == column_names(POST_ARCHIVE)
    assert collect_sorted_rows(posts_df, "post_no", "post_text") == list(
        enumerate(["first", "2nd", "third", "the\nlongest"], 1)
    )


def test_header_detection_runs_no_spark_jobs_and_matches_scan_fallback(
    spark, tmp_path, monkeypatch
):
    # These files are synthetic, and one is intentionally corrupt.
    contents = {
        "plain.csv": b"a,b\n1,2\n",
        "odd [name] 100%20.csv": b"a,b\r\n1,2\r\n",
        "marked.csv": "a,b\n".encode("utf-8-sig"),
        "packed.csv.gz": gzip.compress(b"a,b\r\n1,2\r\n"),
        "unended.csv": b"a,b",
        "long.csv": ("a" + "é" * 9_000 + "\n1\n").encode(),
        "broken.csv": b"a,\xff\n",
        "blank.csv": b"\na,b\n",
        "empty.csv": b"",
        "_hidden.csv": b"c\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    assert (
        count_spark_jobs(
            spark, lambda: files.read_csv(spark, str(tmp_path), "a string, b string")
        )
        == 0
    )

    def get_files_by_header():
        return {
            header: sorted(names)
            for header, names in files._group_files_by_header(
                spark, str(tmp_path)
            ).items()
        }

    direct_read_groups = get_files_by_header()
    assert (len(direct_read_groups["a,b"]), len(direct_read_groups["a,b\r"])) == (3, 2)
    monkeypatch.setattr(files, "MAX_OPENED_FILES", 0)
    assert get_files_by_header() == direct_read_groups


def test_lexicon_too_large_to_inline_matches_reference_sql(spark, awkward, folders):
    lexicon = sentiment.Lexicon(
        sentiment.get_built_in_polarities(spark), max_inline_words=3
    )
    labelled_df = lexicon.label(
        with_cleaned_text(awkward["fan_posts"]), "post_no"
    ).select("post_no", "score", "sentiment")
    assert_matches_sql(
        labelled_df.toArrow(), folders["awkward"], "post_lexicon_sentiment"
    )


@pytest.mark.parametrize("max_inline_words", [0, 100])
def test_lexicon_accepts_custom_polarities(spark, max_inline_words):
    polarities_df = create_df(
        spark,
        [("gut", 2), ("gut", 1), ("great", -1), (None, 5), ("sehr", None)],
        sentiment.POLARITIES_SCHEMA,
    )
    posts_df = create_df(
        spark, [(1, "de", "Sehr gut, great"), (2, "en", "nothing")], TAGGED_POSTS_SCHEMA
    )
    labelled_df = sentiment.Lexicon(polarities_df, max_inline_words).label(
        posts_df, "msg_offset"
    )
    assert collect_sorted_rows(labelled_df, "msg_offset", "score", "sentiment") == [
        (1, 2, "positive"),
        (2, 0, "neutral"),
    ]


def test_translates_only_non_english_posts_and_keeps_original_text_on_failure(
    spark, tmp_path
):
    texts = [
        ("en", "hola"),
        ("es", "sí"),
        ("es", "hola"),
        ("unknown", "hola"),
        ("de", "hallo"),
    ]
    posts_df = create_df(
        spark,
        [(offset, *text) for offset, text in enumerate(texts)],
        TAGGED_POSTS_SCHEMA,
    )
    translator = TextService(
        lambda: {"hola": "hello", "sí": "yes"}.__getitem__,
        calls_per_second=1000,
        connections=2,
    )
    translated_df = translation.translate_posts(
        posts_df, translator, f"{tmp_path}/answers"
    )
    assert collect_sorted_rows(
        translated_df, "msg_offset", "route", "english_text"
    ) == [
        (0, "english", "hola"),
        (1, "too_short", "sí"),
        (2, "translated", "hello"),
        (3, "translated", "hello"),
        (4, "pending", "hallo"),
    ]


def test_duplicate_translations_do_not_duplicate_posts(spark):
    translations_df = create_df(
        spark,
        [("hola", "hi"), ("hola", "hello")],
        "cleaned_text string, translation string",
    )
    joined_df = translation.with_english_text(
        create_df(spark, [(1, "es", "hola")], TAGGED_POSTS_SCHEMA), translations_df
    )
    assert collect_sorted_rows(joined_df, "english_text") == [("hello",)]


def test_hosted_model_responses_are_validated_against_allowed_labels(spark, tmp_path):
    responses = {
        "joy": " Positive\n",
        "hmm": "Probably neutral",
        "a" * sentiment.MAX_SCORED_LENGTH: "neutral",
    }
    responses_by_prompt = {
        sentiment.SENTIMENT_PROMPT + post: response
        for post, response in responses.items()
    }
    model = TextService(
        lambda: responses_by_prompt.__getitem__, calls_per_second=1000, connections=2
    )
    texts = ["joy", "hmm", "ok", "unanswered", "a" * 1500]
    posts_df = create_df(
        spark,
        [(offset, "en", text) for offset, text in enumerate(texts)],
        TAGGED_POSTS_SCHEMA,
    )
    labelled_rows = collect_sorted_rows(
        sentiment.with_hosted_sentiment(posts_df, model, f"{tmp_path}/answers"),
        "msg_offset",
        "sentiment",
    )
    assert [label for _, label in labelled_rows] == [
        "positive",
        "no model response",
        "no text",
        "error",
        "neutral",
    ]


def test_higher_replay_speed_shortens_delays(spark):
    dates = [
        (1, "2024-05-05 10:00:00"),
        (2, "2024-05-05 10:00:08"),
        (3, "2024-05-05 10:00:07"),
    ]
    gaps_df = compute_interarrival_times(
        create_df(spark, dates, "post_no bigint, post_date string"), speed=4.0
    )
    assert collect_sorted_rows(gaps_df.drop("posted_at")) == [
        (1, None, None),
        (2, 8.0, 2.0),
        (3, -1.0, 0.1),
    ]
