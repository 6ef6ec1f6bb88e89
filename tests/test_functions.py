"""Tests that compare column expressions with pure Python references on random strings built from edge-case fragments."""

import csv
import json
import math
import random
import re
from datetime import date, datetime

from pyspark.sql import functions as F

from pacelake.functions import csv_text, json_text, numbers, text, times
from tests.support import collect_sorted_rows, create_df


def evaluate(spark, expression, values, data_type="string"):
    df = create_df(spark, list(enumerate(values)), f"place int, value {data_type}")
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("place", expression(F.col("value")).alias("result"))
        )
    ]


def assert_evaluates_to(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, expression, cases, data_type))) == cases


def generate_random_strings(fragments, count=1500, max_fragments=9):
    rng = random.Random(7)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def clean_post_reference(post):
    def is_word_char(character):
        return character.isalnum() or character == "_"

    words = []
    for word in post.split():
        url_starts = [
            word.find(prefix) for prefix in ("http", "www") if prefix in word[:-1]
        ]
        cleaned, in_mention = "", False
        word = word[: min(url_starts, default=len(word))]
        for index, character in enumerate(word):
            starts_mention = character == "@" and is_word_char(
                word[index + 1 : index + 2]
            )
            in_mention = starts_mention or (in_mention and is_word_char(character))
            cleaned += "" if in_mention else character
        cleaned = re.sub("[0-9#*]\ufe0f?\u20e3", "", cleaned)
        words.append(
            "".join(
                character
                for character in cleaned
                if is_word_char(character) or character in ".!?,"
            )
        )
    return " ".join(filter(None, words))


def test_clean_text(spark):
    fragments = [
        "http",
        "www",
        "w",
        "@",
        "a",
        "É",
        "_",
        "7",
        "#",
        "\ufe0f",
        "\u20e3",
        "\u0301",
        "½",
        "🏁",
        "日",
        "!",
        "-",
    ]
    posts = generate_random_strings(
        [*fragments, " ", "\n", "\x1c", "\xa0", "\u3000", "\u200b"]
    )
    assert_evaluates_to(
        spark,
        text.clean_text,
        {post: clean_post_reference(post) for post in posts} | {None: ""},
    )


def test_trimmed_strips_unicode_whitespace(spark):
    texts = [f"{chr(code)}a{chr(code)}" for code in range(0x3100)]
    assert evaluate(spark, text.trimmed, texts) == [value.strip() for value in texts]


def test_parses_tokens_flags_and_lists(spark):
    assert_evaluates_to(
        spark, text.word_tokens, {"Año_2nd, LAP": ["año", "nd", "lap"], "12": []}
    )
    assert_evaluates_to(
        spark,
        text.flag_or_null,
        {"TRUE": True, "false": False, " true": None, "t": None, "true\n": None},
    )
    assert_evaluates_to(
        spark,
        text.comma_list,
        {" a ,,a,": ["a", "", "a", ""], " ": [""], "": [], None: []},
    )


def test_csv_fields(spark):
    def extract_fields(line):
        return F.array_compact(
            F.array(
                *[
                    csv_text.get_csv_field(csv_text.split_csv_line(line), index)
                    for index in range(10)
                ]
            )
        )

    lines = [
        line
        for line in generate_random_strings(['"', '"', ",", "a", " ", "\\", "$1"])
        if line
    ]
    assert evaluate(spark, extract_fields, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_quoted_csv_fields_round_trip(spark):
    def round_trip(value):
        line = csv_text.to_csv_line(
            F.lit(None), csv_text.quote_csv_field(value), F.lit(1)
        )
        return csv_text.get_csv_field(csv_text.split_csv_line(line), 1)

    values = generate_random_strings(['"', ",", "a", "\r", "\n", "\\"])
    assert evaluate(spark, round_trip, values) == values


def test_csv_lines(spark):
    cases = {
        "": [],
        "\n": [""],
        "a\r\nb": ["a", "b"],
        "a\n\n": ["a", ""],
        "a\rb\r": ["a\rb\r"],
        "a\r\r\n": ["a\r"],
    }
    assert_evaluates_to(spark, csv_text.csv_lines, cases)


def test_number_or_null(spark):
    def parse_number_reference(value):
        try:
            number = float(value)
        except ValueError:
            return None
        return (
            number
            if math.isfinite(number) and set(value) <= set("0123456789+-.eE ")
            else None
        )

    values = generate_random_strings(
        [
            "1",
            "07",
            "999",
            ".",
            "e",
            "E",
            "-",
            "+",
            " ",
            "_",
            "f",
            "\t",
            "１",
            "nan",
            "inf",
        ],
        3000,
        5,
    )
    assert evaluate(spark, numbers.number_or_null, values) == [
        parse_number_reference(value) for value in values
    ]


def test_count_and_duration_conversions(spark):
    assert_evaluates_to(
        spark,
        numbers.count_or_zero,
        {"47.8": 47, "-3.7": -3, "1e3": 1000, "1e19": 0, "many": 0, None: 0},
    )
    assert_evaluates_to(
        spark,
        numbers.clock_seconds,
        {"1:29.5": 89.5, " 2 : 5e0": 125.0, "89.5": None, "1:2:3": None, "x:3": None},
    )
    assert_evaluates_to(
        spark,
        numbers.seconds_text,
        {90005: "90.005", 0: "0.000", -5: "-0.005", None: None},
        "int",
    )
    assert_evaluates_to(
        spark,
        numbers.whole_milliseconds,
        {22.0625: 22063.0, 20.0004: 20000.0},
        "double",
    )


def test_time_or_null(spark):
    valid_cases = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-01T01:00:00.25+02:00": datetime(2024, 2, 29, 23, 0, 0, 250_000),
        "1969-12-31T23:59:59Z": datetime(1969, 12, 31, 23, 59, 59),
    }
    invalid_values = [
        "2023-02-29 10:00:00",
        "2024-03-01",
        "2024-3-1 1:00:00",
        "2024-03-01 10:00:00.1234567",
        "now",
        None,
    ]
    assert_evaluates_to(
        spark, times.time_or_null, valid_cases | dict.fromkeys(invalid_values)
    )


def test_timestamp_truncation_and_formatting_use_utc(spark):
    sunday_night = datetime(2024, 5, 5, 23, 59, 1)
    before_epoch = datetime(1969, 12, 31, 23, 30)
    for expression, expected in {
        times.utc_hour: [datetime(2024, 5, 5, 23), datetime(1969, 12, 31, 23)],
        times.utc_day: [date(2024, 5, 5), date(1969, 12, 31)],
        times.utc_monday: [date(2024, 4, 29), date(1969, 12, 29)],
        times.iso_text: ["2024-05-05T23:59:01", "1969-12-31T23:30:00"],
    }.items():
        assert (
            evaluate(spark, expression, [sunday_night, before_epoch], "timestamp")
            == expected
        )


def test_parse_json_object_accepts_exactly_one_object(spark):
    def is_object(value):
        try:
            return isinstance(json.loads(value), dict)
        except ValueError:
            return False

    values = generate_random_strings(
        [
            "{",
            "}",
            '{"a":',
            '"b":',
            "[",
            "]",
            ",",
            "1",
            '"x"',
            " ",
            "null",
            '{"a":1}',
            "{}",
        ],
        5000,
        5,
    )
    actual = evaluate(
        spark,
        lambda value: json_text.parse_json_object(
            value, "a: int, b: struct<a: int>"
        ).isNotNull(),
        values,
    )
    assert [
        value
        for value, is_parsed in zip(values, actual)
        if is_parsed != is_object(value)
    ] == []


def test_parse_json_object_rejects_envelope_injection(spark):
    # Deliberately malformed test payloads that try to close the enclosing JSON envelope.
    payloads = [
        '{"a":1}],"x":[',
        '{"a":1}],"body":[{"a":2}',
        '{"a":1},{"pacelake_sealed":0}]',
        '{"a":1},{"b":[1',
        "{}]",
    ]
    assert evaluate(
        spark, lambda value: json_text.parse_json_object(value, "a: int"), payloads
    ) == [None] * len(payloads)


def test_json_type_mismatch_does_not_affect_other_fields(spark):
    invalid_ints = [
        "1.5",
        "4294967296",
        '"7"',
        '""',
        "true",
        "[1, [2]]",
        '{"a": {"b": 2}}',
        "null",
    ]
    values = [f'{{"a": {invalid_int}, "b": "kept"}}' for invalid_int in invalid_ints]
    parsed = evaluate(
        spark,
        lambda value: json_text.parse_json_object(value, "a: int, b: string"),
        values,
    )
    assert parsed == [{"a": None, "b": "kept"}] * len(invalid_ints)


def test_upsert_json_fields_adds_and_replaces(spark):
    bodies = [
        {},
        {"a": [1, {"b": None}], "c": "}"},
        {"tag": 1, "none": None},
        {"inner": {"tag": 2}},
    ]
    payloads = [f" {json.dumps(body, indent=1)}\n" for body in bodies]
    tagged = evaluate(
        spark,
        lambda value: json_text.upsert_json_fields(value, tag=F.lit("new")),
        payloads,
    )
    assert [json.loads(value) for value in tagged] == [
        body | {"tag": "new"} for body in bodies
    ]
