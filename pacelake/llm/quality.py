"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Cutoffs are selected with Learn then Test (Angelopoulos et al., 2021). For each stratum and rule, a
fixed grid is tested from lenient to strict for as long as an exact binomial test on the labelled good
documents shows that the false rejection rate is below the rule's risk. Fixed-sequence testing needs
no correction along the grid; a Bonferroni correction is applied across strata and rules. All passing
cutoffs are therefore simultaneously valid, and the one that best separates bad from good is selected.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacelake.llm.corpus import get_binary_labels, text_version
from pacelake.llm.hashing import rolling_hashes, hash_words
from pacelake.llm.tasks import arrow_schema, as_table, flat_map_rows, ship_package
from pacelake.operators.joins import lookup
from pacelake.workspace import write_and_read_back

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
GRID_STEPS = 500

_SIGNALS_SCHEMA = """doc_id bigint, stratum string, version int, n_words bigint, word_chars bigint, n_symbols bigint,
    n_dup_lines bigint, n_repeat_words bigint, n_lines bigint"""
_CUTOFFS_SCHEMA = """stratum string, rule string, cutoff double, p_value double,
    good bigint, good_rejected bigint, bad bigint, bad_rejected bigint"""


@dataclass(frozen=True)
class QualityRule:
    """``value`` is a SQL expression over the signals (0 to 1, higher is worse). ``risk`` caps the false rejection rate."""

    name: str
    value: str
    risk: float

    def step(self) -> Column:
        """Return the index of the first grid point greater than or equal to the value."""
        return F.least(
            F.ceil(F.greatest(F.expr(self.value), F.lit(0)) * GRID_STEPS),
            F.lit(GRID_STEPS),
        ).cast("int")


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, word_chars)", 0.05),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.01),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.01),
    QualityRule("short_words", "try_divide(n_words, word_chars)", 0.01),
    QualityRule("long_words", "1 - try_divide(n_words, word_chars)", 0.01),
)


def evaluate_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[QualityRule] = RULES,
    error_rate: float = 0.1,
) -> DataFrame:
    """Compute full-text signals, calibrate cutoffs on the ``quality`` label (1 is good) and classify each document.

    With probability ``1 - error_rate``, simultaneously across all strata, each rule's false rejection rate
    on good documents that pass the base checks is at most its risk. Returns the signals, ``base_failed``,
    ``kept`` and ``failed_rules``.

    Null text has no words and fails the base checks. Null is treated as its own stratum, and a stratum
    with too few labels to reach significance uses only the base checks. A value equal to its cutoff
    passes. Every row is classified, including duplicates and rows with a null id. Other columns are
    ignored, and empty input produces empty output.
    """
    signals_df = write_and_read_back(compute_text_signals(docs_df, stratum_col))
    return apply_cutoffs(
        signals_df, calibrate_cutoffs(signals_df, labels_df, rules, error_rate), rules
    ).drop("version")


def compute_text_signals(docs_df: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Count each document's words, word code points, symbols, non-blank lines, duplicate lines and repeated words.

    A word counts as repeated if it is part of a word 8-gram that occurs at least twice in the text.
    """

    def compute_row_signals(
        doc_id: int, stratum: str, version: int, text: str | None
    ) -> Iterator[tuple]:
        data = (text or "").encode()
        words = data.split()
        lines = [line for line in data.split(b"\n") if line.strip()]
        counts = (
            len(words),
            len(b"".join(words).decode()),
            len(data) - len(data.translate(None, SYMBOLS)),
        )
        yield doc_id, stratum, version, *counts, len(lines) - len(
            set(lines)
        ), _count_repeated_words(words), len(lines)

    input_df = docs_df.select(
        "doc_id",
        F.col(stratum_col).cast("string").alias("stratum"),
        text_version(),
        "text",
    )
    return flat_map_rows(input_df, compute_row_signals, _SIGNALS_SCHEMA)


def calibrate_cutoffs(
    signals_df: DataFrame,
    labels_df: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    error_rate: float = 0.1,
) -> DataFrame:
    """Return at most one cutoff per stratum and rule, with its supporting counts.

    A cutoff must pass the binomial test and reject more bad documents than good ones. Identical texts
    are deduplicated because they are not independent trials.
    """
    ship_package(signals_df.sparkSession)
    holdout_df = (
        signals_df.filter(~_fails_base_checks())
        .join(get_binary_labels(labels_df, "quality"), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    rule_steps = F.inline(
        F.array(
            *[
                F.struct(F.lit(rule.name).alias("rule"), rule.step().alias("step"))
                for rule in rules
            ]
        )
    )
    histogram_df = write_and_read_back(
        holdout_df.select("stratum", "label", rule_steps)
        .groupBy("stratum", "rule", "step")
        .agg(
            F.count_if(F.col("label") == 1).alias("good"),
            F.count_if(F.col("label") == 0).alias("bad"),
        )
    )
    adjusted_alpha = error_rate / max(
        1, histogram_df.select("stratum", "rule").distinct().count()
    )
    schema = arrow_schema(_CUTOFFS_SCHEMA)

    def select_cutoff(counts: pa.Table) -> pa.Table:
        steps = counts["step"].to_numpy()
        good, bad = (
            np.bincount(steps, counts[name].to_numpy(), GRID_STEPS + 1).astype(int)
            for name in ("good", "bad")
        )
        good_rejected = good.sum() - np.cumsum(good)
        bad_rejected = bad.sum() - np.cumsum(bad)
        rule = next(rule for rule in rules if rule.name == counts["rule"][0].as_py())
        p_values = binomial_cdf(int(good.sum()), rule.risk)[good_rejected]
        gains = np.where(p_values <= adjusted_alpha, bad_rejected - good_rejected, 0)
        if gains.max() <= 0:
            return schema.empty_table()
        tied_steps = np.flatnonzero(gains == gains.max())
        best_step = tied_steps[len(tied_steps) // 2]
        stats = (
            p_values[best_step],
            good.sum(),
            good_rejected[best_step],
            bad.sum(),
            bad_rejected[best_step],
        )
        row = counts["stratum"][0].as_py(), rule.name, best_step / GRID_STEPS, *stats
        return as_table([[value] for value in row], schema)

    return write_and_read_back(
        histogram_df.groupBy("stratum", "rule").applyInArrow(
            select_cutoff, _CUTOFFS_SCHEMA
        )
    )


def apply_cutoffs(
    signals_df: DataFrame, cutoffs_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add the ``base_failed``, ``kept`` and ``failed_rules`` columns to the signals."""
    null_safe_key = F.array("stratum").alias("stratum_key")
    cutoffs_by_rule = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff")))
    stratum_cutoffs_df = cutoffs_df.groupBy(null_safe_key).agg(
        cutoffs_by_rule.alias("limits")
    )
    violations = [
        F.when(rule.step() / GRID_STEPS > F.col("limits")[rule.name], rule.name)
        for rule in rules
    ]
    failed_rules = F.array_compact(F.array(*violations))
    return lookup(
        signals_df.select("*", null_safe_key), stratum_cutoffs_df, ["stratum_key"]
    ).select(
        *signals_df.columns,
        _fails_base_checks().alias("base_failed"),
        (~_fails_base_checks() & (F.size(failed_rules) == 0)).alias("kept"),
        failed_rules.alias("failed_rules"),
    )


def binomial_cdf(trials: int, p: float) -> np.ndarray:
    """Return the cumulative probability of at most 0, 1, ... ``trials`` successes."""
    successes = np.arange(trials + 1)
    log_coefficients = np.concatenate(
        [[0], np.cumsum(np.log((trials + 1 - successes[1:]) / successes[1:]))]
    )
    return np.cumsum(
        np.exp(
            log_coefficients
            + successes * math.log(p)
            + (trials - successes) * math.log1p(-p)
        )
    )


def _fails_base_checks() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def _count_repeated_words(words: list[bytes]) -> int:
    if len(words) <= REPEAT_WINDOW:
        return 0
    ngram_hashes = rolling_hashes(hash_words(words), REPEAT_WINDOW)
    _, inverse, counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    starts = np.flatnonzero(counts[inverse] > 1)
    return int(np.minimum(np.diff(starts, append=len(words)), REPEAT_WINDOW).sum())
