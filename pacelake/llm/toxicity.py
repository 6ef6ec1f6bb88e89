"""Toxic span detection and document scoring with a token-level conditional random field (CRF).

Scoring runs in a single pass with no shuffle. Feature hashing fixes the model size at 8 MB.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacelake.llm.corpus import pack_passthrough_columns, unpack_passthrough_columns
from pacelake.llm.crf import ChainCrf
from pacelake.llm.tasks import map_slices
from pacelake.llm.token_features import Tokens

THRESHOLD = 0.3
SPANS_TYPE = "array<struct<start: int, end: int>>"

# Sliding window size. Documents are scored on their most toxic window so long clean passages cannot dilute it.
SEGMENT_TOKENS = 200

# Prior weights for ``build_calibration_features``: one clearly toxic token in a short text scores about 0.5.
PRIOR_CALIBRATION = (-0.3, 3.0, 0.0, -0.4)

_SCORES_SCHEMA = f"score double, n_tokens bigint, expected_toxic double, peak_toxic double, spans {SPANS_TYPE}"


@dataclass(frozen=True)
class ToxicityModel:
    tagger: ChainCrf
    calibration: tuple[float, ...] = PRIOR_CALIBRATION

    def judge(self, texts: list[str | None]) -> list:
        """Score a batch of texts and return the result columns for ``score_toxicity``."""
        tokens = Tokens.of(texts)
        marginals = self.tagger.marginals(tokens.features, tokens.linked)
        text_indices = tokens.owner

        # Fixed-point sums are exact, so a score does not depend on the other texts in the batch.
        prefix_sums = np.concatenate(
            [[0], np.cumsum(np.rint(marginals * 1e9).astype(np.int64))]
        )
        window_ends = np.minimum(
            np.arange(len(text_indices)) + SEGMENT_TOKENS,
            tokens.borders[text_indices + 1],
        )
        peak_toxic = np.zeros(len(texts))
        np.maximum.at(
            peak_toxic,
            text_indices,
            (prefix_sums[window_ends] - prefix_sums[:-1]) / 1e9,
        )

        n_tokens = np.diff(tokens.borders)
        expected_toxic = np.diff(prefix_sums[tokens.borders]) / 1e9
        score = np.exp(
            -np.logaddexp(
                0,
                -(
                    build_calibration_features(peak_toxic, n_tokens) * self.calibration
                ).sum(axis=1),
            )
        )
        return [
            score * (n_tokens > 0),
            n_tokens,
            expected_toxic,
            peak_toxic,
            extract_spans(tokens, marginals >= 0.5),
        ]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score the full ``text`` of each row. No other column affects the score.

    Returns the ``keep`` columns, a ``score`` from 0 to 1, ``n_tokens``, the sum of the token marginals
    (``expected_toxic``), the maximum sum over any sliding window (``peak_toxic``), and the ``spans`` of
    tokens with a toxic probability of at least 0.5, as zero-based, end-exclusive code point offsets.

    Text that is null or has no tokens scores 0. All rows are scored, including duplicates and rows with
    a null ID. Input columns not in ``keep`` are dropped, and empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    scores_schema = StructType.fromDDL(_SCORES_SCHEMA)
    inputs = docs.select(F.struct(*keep).alias("carried"), "text")

    def score_batch(batch: pa.RecordBatch) -> Iterator[Sequence]:
        yield batch["carried"], *broadcast_model.value.judge(batch["text"].to_pylist())

    scored = map_slices(
        inputs, score_batch, StructType([inputs.schema["carried"], *scores_schema])
    )
    return unpack_passthrough_columns(
        scored, **{name: F.col(name) for name in scores_schema.names}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    scored = score_toxicity(
        docs.select("text", pack_passthrough_columns(docs)), model, keep=["carried"]
    )
    return unpack_passthrough_columns(scored.filter(F.col("score") < threshold))


def build_calibration_features(
    peak_toxic: np.ndarray, n_tokens: np.ndarray
) -> np.ndarray:
    """Build the feature matrix: intercept, log peak toxicity, and log relative length for short and long texts.

    More windows make a spurious peak more likely, so long texts get a separate weight unaffected by short ones.
    """
    log_length_ratio = np.log((n_tokens + 1) / SEGMENT_TOKENS)
    return np.column_stack(
        [
            np.ones(len(peak_toxic)),
            np.log(peak_toxic + 0.1),
            np.minimum(log_length_ratio, 0),
            np.maximum(log_length_ratio, 0),
        ]
    )


def extract_spans(tokens: Tokens, mask: np.ndarray) -> pa.Array:
    """Return, for each text, the start and end offsets of each run of consecutive tokens selected by ``mask``."""
    is_continuation = mask & np.roll(mask, 1) & tokens.linked
    first = np.flatnonzero(mask & ~is_continuation)
    last = np.flatnonzero(mask & ~np.roll(is_continuation, -1))
    span_offsets = [
        pa.array(tokens.start[first], pa.int32()),
        pa.array(tokens.end[last], pa.int32()),
    ]
    list_offsets = pa.array(np.searchsorted(first, tokens.borders), pa.int32())
    return pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(span_offsets, ["start", "end"])
    )
