"""Format preference pairs as a shared prompt and two completions with loss masks for DPO-style trainers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, role, ``after_role``, text, ``closing`` and ``separator``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn["role"], F.lit(self.after_role))

    def rendered(self, turn: Column) -> Column:
        return F.concat(
            self.header(turn), turn["text"], F.lit(self.closing + self.separator)
        )

    def is_forged(self, turn: Column) -> Column:
        """Whether a turn holds a marker of the template, with which it could pose as several turns."""
        markers = F.lit(
            [marker for marker in (self.opening, self.closing) if marker.strip()]
        ).cast("array<string>")
        return F.exists(
            markers,
            lambda marker: turn["role"].contains(marker)
            | turn["text"].contains(marker),
        )


def format_preferences(
    chosen_df: DataFrame,
    rejected_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Match two DataFrames of ``conv_id``, ``turn``, ``role`` and ``text`` on ``conv_id`` and render each pair.

    ``prompt`` is the longest common prefix of turns by role and text, and ``prompt_turns`` is its turn count.
    ``chosen`` and ``rejected`` hold the remaining turns, so prompt plus completion is the full conversation.
    ``chosen_mask`` and ``rejected_mask`` list the spans included in the loss: the text and closing marker
    of each turn with a trained role, as zero-based, end-exclusive code point offsets into the completion.
    ``problem`` gives the reason a pair is invalid for training, or null if it is valid.

    Rows are deduplicated. Turns are ordered by ``turn`` with nulls last, then by role and text. Null text
    is treated as empty, a null role becomes ``unknown``, and rows with a null id are dropped. Other columns
    are ignored, and empty input produces empty output. Nothing is truncated: the only group collected is
    a single pair's turns, which make up its output row.
    """
    turns_df = _align_turns(chosen_df, rejected_df)
    running_window = (
        Window.partitionBy("conv_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns_df = turns_df.withColumn(
        "shared",
        F.bool_and(F.col("chosen").eqNullSafe(F.col("rejected"))).over(running_window),
    )

    for side in SIDES:
        turn = F.when(~F.col("shared"), F.col(side))
        length = F.length(template.rendered(turn))
        end = F.sum(length).over(running_window)
        span = F.struct(
            (end - length + F.length(template.header(turn))).alias("start"),
            (end - len(template.separator)).alias("end"),
        )
        is_trained = turn["role"].isin(*template.trained_roles)
        turns_df = turns_df.withColumns(
            {
                f"{side}_part": template.rendered(turn),
                f"{side}_span": F.when(is_trained, span),
            }
        )

    turns_df = turns_df.withColumns(
        {
            "prompt_part": F.when(F.col("shared"), template.rendered(F.col("chosen"))),
            "paired": F.col("chosen").isNotNull() & F.col("rejected").isNotNull(),
            "forged": F.greatest(*[template.is_forged(F.col(side)) for side in SIDES]),
        }
    )
    invalid_reason = (
        F.when(~F.bool_or("paired"), "one side is missing")
        .when(F.bool_and("shared"), "the sides are equal")
        .when(
            F.least(*[F.count(f"{side}_span") for side in SIDES]) == 0,
            "a side has no reply",
        )
        .when(F.bool_or("forged"), "a turn holds a marker")
    )
    return turns_df.groupBy("conv_id").agg(
        F.count_if("shared").alias("prompt_turns"),
        F.array_join(_collect_in_order(F.col("prompt_part")), "").alias("prompt"),
        *[
            F.array_join(_collect_in_order(F.col(f"{side}_part")), "").alias(side)
            for side in SIDES
        ],
        *[
            _collect_in_order(F.col(f"{side}_span")).alias(f"{side}_mask")
            for side in SIDES
        ],
        invalid_reason.alias("problem"),
    )


def _align_turns(chosen_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return one row per ``conv_id`` and ``place`` with each side's role and text. Later steps reuse the partitioning."""
    message = F.struct(
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    chosen_turns_df, rejected_turns_df = (
        df.select("conv_id", "turn", F.lit(side).alias("side"), message.alias("said"))
        for side, df in zip(SIDES, (chosen_df, rejected_df))
    )
    turn_window = Window.partitionBy("conv_id", "side").orderBy(
        F.asc_nulls_last("turn"), "said"
    )
    return (
        chosen_turns_df.union(rejected_turns_df)
        .filter(F.col("conv_id").isNotNull())
        .repartition("conv_id")
        .distinct()
        .withColumn("place", F.row_number().over(turn_window))
        .groupBy("conv_id", "place")
        .agg(
            *[
                F.max(F.when(F.col("side") == side, F.col("said"))).alias(side)
                for side in SIDES
            ]
        )
    )


def _collect_in_order(value: Column) -> Column:
    """Collect non-null values into an array ordered by ``place``."""
    return F.sort_array(
        F.collect_list(
            F.when(value.isNotNull(), F.struct("place", value.alias("value")))
        )
    )["value"]
