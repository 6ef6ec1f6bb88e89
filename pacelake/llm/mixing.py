"""Corpus sampling that matches target token shares across several dimensions at once.

Tokens are summed per cell: a combination of source, language, topic or any other target column.
Iterative proportional fitting (Deming and Stephan, 1940) scales the cells to each dimension's targets
in turn. A cell is capped at its available tokens, so other cells make up the shortfall. The documents
themselves are only scanned: once to count tokens and once to sample.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacelake.llm.corpus import (
    pack_passthrough_columns,
    unpack_passthrough_columns,
    word_count,
)
from pacelake.operators.joins import broadcast_if_small, lookup
from pacelake.workspace import write_and_read_back

log = logging.getLogger(__name__)

# Phrases that identify each topic, in priority order.
TOPIC_PHRASES = {
    "legal": ("License", "licensed", "Copyright", "rights reserved"),
    "contact": ("@", "://"),
    "technical": ("=", "{", " | "),
}

CELLS_PER_WINDOW = 50_000

_MAX_SCALE_FACTOR = 1e12


@dataclass(frozen=True)
class Shares:
    """Explicit weights by value, normalised to sum to 1 over the values present. Unlisted values get ``otherwise``."""

    weights: Mapping[str | None, float]
    otherwise: float = 0.0

    def __post_init__(self):
        if min([self.otherwise, *self.weights.values()]) < 0:
            raise ValueError("A target weight cannot be negative")

    def weight(self, value: Column, token_count: Column) -> Column:
        cases = [
            F.when(value.eqNullSafe(name), float(weight))
            for name, weight in self.weights.items()
        ]
        return F.coalesce(*cases, F.lit(float(self.otherwise)))


@dataclass(frozen=True)
class TemperatureWeights:
    """Weights equal to token counts raised to ``exponent``: 1 keeps the corpus shares, and 0 makes them uniform."""

    exponent: float

    def weight(self, value: Column, token_count: Column) -> Column:
        return F.pow(token_count, F.lit(self.exponent))


Targets = Mapping[str, Shares | TemperatureWeights]

BALANCED = {
    "source": TemperatureWeights(0.5),
    "lang": TemperatureWeights(0.7),
    "topic": TemperatureWeights(0.9),
}


def topic_by_phrases(
    topics: Mapping[str, Sequence[str]] = TOPIC_PHRASES, otherwise: str = "general"
) -> Column:
    """Return the first topic with a phrase that occurs in ``text``. Intended for corpora without topic labels."""
    cases = [
        F.when(F.col("text").contains(phrase), topic)
        for topic, phrases in topics.items()
        for phrase in phrases
    ]
    return F.coalesce(*cases, F.lit(otherwise))


def mix_to_targets(
    docs: DataFrame,
    targets: Targets,
    token_share: float = 0.5,
    token_count: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample documents totalling ``token_share`` of all tokens, distributed according to the per-column ``targets``.

    Adds ``n_tokens`` (by default the word count of ``text``) and the sampling ``probability``. Sampling
    uses a hash of the seed, id and text, so task retries are deterministic and duplicate rows are kept
    or dropped together. If the targets cannot all be met, those listed last are matched most closely.

    Null is treated as a regular value in a target column. A null text has no tokens and is sampled at
    its cell's rate; a cell with no tokens is never sampled. Other columns pass through unless an output
    column replaces them. Empty input produces empty output.
    """
    n_tokens = (
        word_count()
        if token_count is None
        else F.greatest(token_count.cast("bigint"), F.lit(0))
    )
    cell_key = F.to_json(F.array(*[F.col(name).cast("string") for name in targets]))
    uniform_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 11
    ) / float(1 << 53)
    rows = docs.select(
        cell_key.alias("cell"),
        n_tokens.alias("tokens"),
        uniform_hash.alias("lot"),
        pack_passthrough_columns(docs),
    )

    cells = rows.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    sampling_rates = rake(cells, list(targets.values()), token_share).select(
        "cell", "probability"
    )
    sampled = lookup(
        rows,
        broadcast_if_small(sampling_rates),
        ["cell"],
        "inner",
        F.col("lot") < F.col("probability"),
    )
    return unpack_passthrough_columns(
        sampled, n_tokens=F.col("tokens"), probability=F.col("probability")
    )


def rake(
    cells: DataFrame,
    targets: Sequence[Shares | TemperatureWeights],
    token_share: float,
    tolerance: float = 1e-4,
    max_sweeps: int = 100,
    cells_per_window: int = CELLS_PER_WINDOW,
) -> DataFrame:
    """Compute the sampling ``probability`` for the ``tokens`` of each ``cell``, a JSON array with one value per target.

    Stops when a sweep reallocates at most ``tolerance`` of the token budget, or with a warning after
    ``max_sweeps``. Margins are summed over a window partitioned by value, which needs no broadcast from
    the driver. Skewed dimensions, where a value has more than ``cells_per_window`` cells (e.g. a language
    when every web domain is its own source), use partial aggregation and a join instead.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "Mixing needs a target, and a share of the tokens above 0 and at most 1"
        )
    values = F.from_json("cell", "array<string>")
    cells = write_and_read_back(
        cells.filter(F.col("tokens") > 0).select(
            "cell", "tokens", values.alias("values")
        )
    )
    margins = write_and_read_back(_compute_margins(cells, targets))
    agg_exprs = [
        F.sum("tokens").alias("tokens"),
        F.sum("weight").alias("weight"),
        F.max("cells").alias("most_cells"),
    ]
    dimension_stats = sorted(margins.groupBy("dimension").agg(*agg_exprs).collect())
    if not dimension_stats:
        return cells.select("cell", "tokens", F.lit(0.0).alias("probability"))
    token_budget = token_share * dimension_stats[0].tokens
    cells = _with_target_tokens(
        cells,
        margins,
        [token_budget / (stats.weight or 1.0) for stats in dimension_stats],
    )
    cells = cells.withColumn("factor", F.lit(float(token_share)))

    probability = F.least("factor", F.lit(1.0))
    expected_tokens = probability * F.col("tokens")
    for _ in range(max_sweeps):
        cells = cells.withColumn("before", expected_tokens)
        for stats in dimension_stats:
            cells = _scaled_to_margin(
                cells,
                stats.dimension,
                expected_tokens,
                crowded=stats.most_cells > cells_per_window,
            )
        cells = write_and_read_back(cells)
        if (
            cells.agg(F.sum(F.abs(expected_tokens - F.col("before")))).first()[0] or 0
        ) <= tolerance * token_budget:
            break
    else:
        log.warning(
            "The shares still moved after %d sweeps, so the targets are met only roughly",
            max_sweeps,
        )
    return cells.select("cell", "tokens", probability.alias("probability"))


def _scaled_to_margin(
    cells: DataFrame, dimension: int, expected_tokens: Column, crowded: bool
) -> DataFrame:
    """Scale each cell's ``factor`` by the ratio of target to expected tokens for its value in ``dimension``."""
    cells = cells.withColumn("value", F.array(F.col("values")[dimension]))
    if crowded:
        cells = lookup(
            cells,
            write_and_read_back(
                cells.groupBy("value").agg(F.sum(expected_tokens).alias("reached"))
            ),
            ["value"],
        )
    else:
        cells = cells.withColumn(
            "reached", F.sum(expected_tokens).over(Window.partitionBy("value"))
        )
    correction = F.coalesce(
        F.try_divide(F.col("wanted")[dimension], "reached"), F.lit(0.0)
    )
    factor = F.least(F.col("factor") * correction, F.lit(_MAX_SCALE_FACTOR))
    return cells.withColumn("factor", factor).drop("value", "reached")


def _explode_dimensions(cells: DataFrame) -> DataFrame:
    return cells.select("*", F.posexplode("values").alias("dimension", "value"))


def _compute_margins(
    cells: DataFrame, targets: Sequence[Shares | TemperatureWeights]
) -> DataFrame:
    """Return the target ``weight`` and the number of ``tokens`` and ``cells`` per ``dimension`` and ``value``."""
    token_count = F.sum("tokens")
    weight = F.array(
        *[target.weight(F.col("value"), token_count) for target in targets]
    )[F.col("dimension")]
    by_value = _explode_dimensions(cells).groupBy("dimension", "value")
    return by_value.agg(
        weight.alias("weight"), token_count.alias("tokens"), F.count("*").alias("cells")
    )


def _with_target_tokens(
    cells: DataFrame, margins: DataFrame, tokens_per_weight: list[float]
) -> DataFrame:
    """Add ``wanted``, a map from each dimension to the target token total for the cell's value in it."""
    null_safe_key = {"value": F.array("value")}
    weights = margins.select("dimension", "value", "weight").withColumns(null_safe_key)
    target_entry = F.struct(
        "dimension", F.col("weight") * F.lit(tokens_per_weight)[F.col("dimension")]
    )
    return (
        lookup(
            _explode_dimensions(cells).withColumns(null_safe_key),
            weights,
            ["dimension", "value"],
            "inner",
        )
        .groupBy(*cells.columns)
        .agg(F.map_from_entries(F.collect_list(target_entry)).alias("wanted"))
    )
