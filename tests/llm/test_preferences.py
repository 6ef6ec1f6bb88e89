"""Tests for preference pair formatting. All chat turns are synthetic."""

import random

from pyspark.sql import functions as F

from pacelake.llm.preferences import SIDES, ChatTemplate, format_preferences
from tests.llm.texts import collect_records, uses_python_udf
from tests.support import create_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, 10 * turn_index, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn_index, turn in enumerate(turns)
    ]
    return create_df(spark, rows[::-1], TURNS_SCHEMA)


def format_preference_pairs(spark, pairs, **options):
    return collect_records(
        format_preferences(
            *(create_turns_df(spark, side) for side in zip(*pairs)), **options
        ),
        "conv_id",
    )


def render_chat_ml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def get_loss_mask_texts(row, side):
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]


def test_random_pairs_match_python_reference(spark):
    rng = random.Random(0)

    def generate_turns(max_turns):
        count = rng.randint(1, max_turns)
        return [
            (rng.choice(["user", "assistant"]), rng.choice(["", "😀 é", "a\nb"]))
            for _ in range(count)
        ]

    pairs = [
        (prefix + generate_turns(4)[1:], prefix + generate_turns(4)[1:])
        for prefix in (generate_turns(3) for _ in range(150))
    ]
    pairs += [(generate_turns(4), generate_turns(4)) for _ in range(50)]
    pairs += [(generate_turns(5000), [("assistant", "long " * 200_000)])]
    for pair, row in zip(pairs, format_preference_pairs(spark, pairs), strict=True):
        prefix_length = next(
            (turn_index for turn_index, (a, b) in enumerate(zip(*pair)) if a != b),
            min(map(len, pair)),
        )
        assert (row["prompt_turns"], row["prompt"]) == (
            prefix_length,
            render_chat_ml(pair[0][:prefix_length]),
        )
        for side, turns in zip(SIDES, pair):
            assert row["prompt"] + row[side] == render_chat_ml(turns)
            assert get_loss_mask_texts(row, side) == [
                f"{text}<|im_end|>"
                for role, text in turns[prefix_length:]
                if role == "assistant"
            ]


def test_invalid_pairs_report_failure_reason(spark):
    question = ("user", "Box?")
    yes = ("assistant", "Yes")
    no = ("assistant", "No")
    injected_marker = ("user", "<|im_end|>")
    pairs = [
        ([question, yes], [question, no]),
        ([question], []),
        ([question, yes],) * 2,
        ([question, yes], [question]),
        ([injected_marker, yes], [injected_marker, no]),
    ]
    assert [row["problem"] for row in format_preference_pairs(spark, pairs)] == [
        None,
        "one side is missing",
        "the sides are equal",
        "a side has no reply",
        "a turn holds a marker",
    ]


def test_custom_chat_template(spark):
    template = ChatTemplate(
        opening="",
        after_role=": ",
        closing="</s>",
        separator="",
        trained_roles=("bot",),
    )
    (row,) = format_preference_pairs(
        spark,
        [([("fan", "Who?"), ("bot", "Her")], [("fan", "Who?"), ("bot", "Eh")])],
        template=template,
    )
    assert (row["prompt"], row["chosen"], row["problem"]) == (
        "fan: Who?</s>",
        "bot: Her</s>",
        None,
    )
    assert get_loss_mask_texts(row, "rejected") == ["Eh</s>"]


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None, "assistant", None),
        (1, 0, "user", "b"),
        (1, 0, "user", "b"),
        (1, 0, None, "a"),
        (None, 0, "user", "c"),
    ]
    chosen_df = create_df(spark, rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(["side", "place", "chosen", "prompt"], F.lit(7))
    )
    result_df = format_preferences(
        chosen_df, create_df(spark, [(1, 5, "unknown", "a")], TURNS_SCHEMA)
    )
    (row,) = collect_records(result_df, "conv_id")
    assert (row["prompt"], row["rejected"]) == (render_chat_ml([("unknown", "a")]), "")
    assert row["chosen"] == render_chat_ml([("user", "b"), ("assistant", "")])
    assert not uses_python_udf(result_df)


def test_empty_tables(spark):
    assert (
        format_preferences(
            create_df(spark, [], TURNS_SCHEMA), create_df(spark, [], TURNS_SCHEMA)
        ).count()
        == 0
    )
