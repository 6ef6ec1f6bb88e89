"""Train the toxicity model from span annotations or document-level labels."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pacelake.llm.corpus import get_binary_labels
from pacelake.llm.crf import ChainCrf, minimise
from pacelake.llm.hashing import rolling_hashes, hash_words
from pacelake.llm.tasks import flat_map_rows, map_slices
from pacelake.llm.token_features import BIAS, FEATURE_BITS, Tokens
from pacelake.llm.toxicity import (
    PRIOR_CALIBRATION,
    SPANS_TYPE,
    ToxicityModel,
    build_calibration_features,
    score_toxicity,
    extract_spans,
)
from pacelake.operators.dedup import first_wins
from pacelake.workspace import write_and_read_back

WINDOW_TOKENS = 8

# Minimum ratio of a feature's rate in toxic documents to its rate in clean ones for it to be a toxicity cue.
CUE_RATE_RATIO = 20.0
# Maximum expected false positives across all tested features, for strong and weak cues respectively.
SURE_BY_CHANCE, WEAK_BY_CHANCE = 0.05, 8.0

_CALIBRATION_PENALTY = 0.5
_NEVER_MARKED_LOGIT = -30.0
# Prior log odds of label noise: a document labelled toxic with no evidence in its text.
_LABEL_NOISE_PRIOR = -5.0


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_windows: int = 30_000,
) -> ToxicityModel:
    """Train on ``labels.toxic`` for up to ``max_documents`` documents, sampled by a hash of ``doc_id``.

    Document labels do not identify the toxic words, so token labels come from weak supervision: a token
    is toxic if it matches a cue and occurs in a toxic document. The tagger is fitted on those labels,
    and its marginals are then calibrated against the document labels.

    Null labels and labels with no matching document are ignored, and conflicting labels resolve to toxic.
    With no toxic examples (e.g. empty input), the model flags nothing as toxic.
    """
    sample = _sample_labelled_documents(
        docs, get_binary_labels(labels, "toxic"), max_documents
    )
    tagger = fit_tagger(
        write_and_read_back(_with_cued_spans(sample, _find_cues(sample))), max_windows
    )
    return ToxicityModel(
        tagger, calibrate(score_toxicity(sample, ToxicityModel(tagger), keep=["label"]))
    )


def fit_tagger(annotated_docs: DataFrame, max_windows: int = 30_000) -> ChainCrf:
    """Fit the CRF on ``text`` annotated with toxic ``spans``, given as ``start`` and ``end`` code point offsets.

    Texts are split into eight-token windows. Training uses a stratified sample of at most ``max_windows``,
    up to half of which contain a toxic token. Each window is weighted by its inverse sampling probability.
    """
    window_count = F.ceil(
        F.regexp_count("text", F.lit(r"[\p{L}\p{M}\p{N}]+")) / WINDOW_TOKENS
    )
    estimated_toxic_windows = F.aggregate(
        "spans", F.lit(0.0), lambda acc, span: acc + 1 + (span.end - span.start) / 32
    )
    totals = annotated_docs.agg(
        F.sum(window_count), F.sum(estimated_toxic_windows)
    ).first()
    sampling_rates = np.minimum(
        1.0, [max_windows / 2 / (total or 1) for total in totals]
    )

    def sample_windows(batch: pa.RecordBatch) -> Iterator[Sequence]:
        texts, rows = batch["text"].to_pylist(), []
        tokens = Tokens.of(texts)
        for text, spans, text_start, text_end in zip(
            texts, batch["spans"].to_pylist(), tokens.borders, tokens.borders[1:]
        ):
            is_toxic = np.zeros(text_end - text_start, bool)
            for span in spans or ():
                first_token = np.searchsorted(
                    tokens.end[text_start:text_end], span["start"], "right"
                )
                is_toxic[
                    first_token : np.searchsorted(
                        tokens.start[text_start:text_end], span["end"]
                    )
                ] = True
            window_starts = np.arange(0, text_end - text_start, WINDOW_TOKENS)
            sampling_probs = sampling_rates[
                np.logical_or.reduceat(is_toxic, window_starts).astype(int)
            ]
            sampling_keys = (
                np.random.default_rng(xxh3_64_intdigest(text or "")).random(
                    len(window_starts)
                )
                / sampling_probs
            )
            for i in np.flatnonzero(sampling_keys < 1):
                window = slice(window_starts[i], window_starts[i] + WINDOW_TOKENS)
                features = tokens.features[text_start:text_end][window]
                rows.append(
                    (
                        sampling_keys[i],
                        1 / sampling_probs[i],
                        features.tobytes(),
                        is_toxic[window].tobytes(),
                    )
                )
        if rows:
            yield list(zip(*rows))

    sampled_windows = map_slices(
        annotated_docs.select("text", "spans"),
        sample_windows,
        "lot double, weight double, features binary, toxic binary",
    )
    windows = (
        sampled_windows.orderBy("lot", "toxic").limit(max_windows).toArrow().to_pydict()
    )
    is_toxic = np.frombuffer(b"".join(windows["toxic"]), bool)
    if not is_toxic.any():
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[BIAS] = _NEVER_MARKED_LOGIT
        return ChainCrf(weights, 0.0)
    window_ids = np.repeat(
        np.arange(len(windows["toxic"])), list(map(len, windows["toxic"]))
    )
    features = np.frombuffer(b"".join(windows["features"]), np.int32).reshape(
        len(is_toxic), -1
    )
    has_previous = np.diff(window_ids, prepend=-1) == 0
    return ChainCrf.fit(
        features,
        has_previous,
        is_toxic,
        np.array(windows["weight"])[window_ids],
        1 << FEATURE_BITS,
    )


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample ``text`` and ``label`` rows, deduplicated by minimum shingle hash within each label.

    Without deduplication, every word of a heavily duplicated text would become a cue.
    """

    def add_min_shingle_hash(doc_id: int, text: str, label: int) -> Iterator[tuple]:
        word_hashes = hash_words(text.encode().split() or [b""])
        yield int(
            rolling_hashes(word_hashes, min(5, len(word_hashes))).view(np.int64).min()
        ), doc_id, text, label

    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    labelled_docs = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).join(F.broadcast(sampled_labels), "doc_id")
    keyed_docs = flat_map_rows(
        labelled_docs,
        add_min_shingle_hash,
        "shingle bigint, doc_id bigint, text string, label int",
    )
    return write_and_read_back(
        first_wins(keyed_docs, ["shingle", "label"], ["doc_id", "text"]).select(
            "text", "label"
        )
    )


def _find_cues(sample: DataFrame) -> np.ndarray:
    """Return all strong cues, plus the weak cues found in toxic documents that contain no strong cue."""
    strong_cues, weak_cues = _find_enriched_features(sample)

    def find_fallback_cues(batch: pa.RecordBatch) -> Iterator[Sequence]:
        tokens = Tokens.of(batch["text"].to_pylist())
        covered_texts = tokens.owner[np.isin(tokens.features, strong_cues).any(axis=1)]
        yield (
            np.intersect1d(
                weak_cues, tokens.features[~np.isin(tokens.owner, covered_texts)]
            ),
        )

    fallback_cues = map_slices(
        sample.filter(F.col("label") == 1), find_fallback_cues, "feature int"
    ).distinct()
    return np.union1d(strong_cues, fallback_cues.toArrow()["feature"].to_numpy())


def _find_enriched_features(sample: DataFrame) -> list[np.ndarray]:
    """Return the features overrepresented in toxic documents, at the strong and weak significance thresholds.

    Each distinct word is counted once per document.
    """

    def count_features(batch: pa.RecordBatch) -> Iterator[Sequence]:
        tokens = Tokens.of(batch["text"].to_pylist())
        unique_indices = np.unique(
            tokens.owner << FEATURE_BITS | tokens.features[:, 0], return_index=True
        )[1]
        labels = batch["label"].to_numpy()[tokens.owner[unique_indices]]
        packed_keys, counts = np.unique(
            tokens.features[unique_indices] << 1 | labels[:, None], return_counts=True
        )
        yield packed_keys >> 1, counts * (packed_keys & 1), counts * (
            1 - (packed_keys & 1)
        )

    partial_counts = map_slices(
        sample, count_features, "feature int, toxic bigint, clean bigint"
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    # Safe to collect to the driver: the row count is bounded by the size of the feature hash space.
    counts_table = counts.filter(F.col("toxic") > 1).toArrow()
    features, toxic_counts, clean_counts = (
        column.to_numpy() for column in counts_table.columns
    )
    total_toxic = toxic_counts[features == BIAS].sum()
    total_clean = clean_counts[features == BIAS].sum()
    if not total_toxic or not total_clean:
        return [features[:0]] * 2
    pooled_rate = (toxic_counts + clean_counts) / (total_toxic + total_clean)
    log_likelihood_ratio = toxic_counts * np.log(
        toxic_counts / (pooled_rate * total_toxic)
    )
    log_likelihood_ratio += clean_counts * np.log(
        np.maximum(clean_counts, 1) / (pooled_rate * total_clean)
    )
    is_enriched = (
        toxic_counts / total_toxic >= CUE_RATE_RATIO * clean_counts / total_clean
    )
    thresholds = np.log(len(features) / np.array([SURE_BY_CHANCE, WEAK_BY_CHANCE]))
    return [
        features[is_enriched & (log_likelihood_ratio >= threshold)]
        for threshold in thresholds
    ]


def _with_cued_spans(sample: DataFrame, cues: np.ndarray) -> DataFrame:
    def annotate_spans(batch: pa.RecordBatch) -> Iterator[Sequence]:
        tokens = Tokens.of(batch["text"].to_pylist())
        in_toxic_text = batch["label"].to_numpy()[tokens.owner] == 1
        yield batch["text"], extract_spans(
            tokens, in_toxic_text & np.isin(tokens.features, cues).any(axis=1)
        )

    return map_slices(sample, annotate_spans, f"text string, spans {SPANS_TYPE}")


def calibrate(scored: DataFrame) -> tuple[float, ...]:
    """Fit calibration weights on a bounded sample of ``label``, ``peak_toxic`` and ``n_tokens``.

    Uses logistic regression with a jointly fitted rate of false toxic labels. Without this noise term, a
    few mislabelled documents would flatten the curve until a single incidental cue flagged a clean text.
    With few examples, regularization keeps the weights close to the prior.
    """
    table = scored.select("label", "peak_toxic", "n_tokens").toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.schema.names])
    labels, peak_toxic, n_tokens = (
        column.to_numpy() for column in sorted_table.columns
    )
    features = build_calibration_features(peak_toxic, n_tokens)
    prior = np.array([*PRIOR_CALIBRATION, _LABEL_NOISE_PRIOR])

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = np.stack([features @ weights[:-1], np.full(len(labels), weights[-1])])
        deviation = weights - prior
        hazards = np.logaddexp(0, logits)
        total_hazard = hazards.sum(axis=0)
        toxic_prob = np.maximum(-np.expm1(-total_hazard), np.finfo(float).eps)
        loss = (
            np.where(labels, -np.log(toxic_prob), total_hazard).sum()
            + _CALIBRATION_PENALTY * deviation @ deviation / 2
        )
        text_grad, noise_grad = (1 - labels / toxic_prob) * np.exp(logits - hazards)
        return (
            loss,
            np.append(features.T @ text_grad, noise_grad.sum())
            + _CALIBRATION_PENALTY * deviation,
        )

    return tuple(
        minimise(compute_loss_and_gradient, prior, steps=200, tolerance=1e-10)[
            :-1
        ].tolist()
    )
