"""Near-duplicate document detection using a multi-index Hamming join of MinHash signatures.

Two documents share an edge if their signatures are within the index's radius and their full shingle sets
confirm the similarity. Only connected components are needed, so buckets are never expanded into all pairs:

1. Deduplicate documents with identical shingle sets to one representative.
2. Bucket the representatives with the index. Compare each with the leader it shares the most buckets with,
   which connects most of a duplicate group of any size with one comparison per document.
3. Combine buckets that still span several components into neighbourhoods and split these into blocks of
   bounded size. Tasks compare the blocks, skip connected pairs, and emit only edges that merge components.

Candidates are never capped or dropped: every pair within the radius is compared or already connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from pacelake.llm.components import connected_components, map_to_roots
from pacelake.llm.corpus import (
    TEXT_KEY,
    pack_passthrough_columns,
    select_keyed_texts,
    text_version,
    unpack_passthrough_columns,
)
from pacelake.llm.hashing import rolling_hashes, hash_words
from pacelake.llm.signatures import SYMBOL, HammingIndex
from pacelake.llm.tasks import arrow_schema, as_table, flat_map_rows
from pacelake.operators.dedup import first_wins
from pacelake.operators.joins import broadcast_if_small, lookup
from pacelake.workspace import write_and_read_back

_EDGES_SCHEMA = "a bigint, b bigint"
_SIGNATURES_SCHEMA = (
    "doc_id bigint, version int, n_shingles bigint, digest binary, signature binary"
)

# Per-document overhead added to the shingle count when sizing blocks. Bounds the number of short documents per block.
_DOCUMENT_WEIGHT = 200


@dataclass(frozen=True)
class _Similarity:
    shingle_words: int
    threshold: Fraction
    index: HammingIndex

    def shingles(self, text: str | None) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles."""
        word_hashes = hash_words((text or "").encode().lower().split())
        hashes = np.sort(
            rolling_hashes(word_hashes, min(self.shingle_words, len(word_hashes)))
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def reached(self, numerator, denominator):
        """Check ``numerator / denominator >= threshold`` using integer arithmetic. Accepts arrays and columns."""
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )

    def confirmed(
        self, shingles: np.ndarray, candidate_sets: list[np.ndarray]
    ) -> np.ndarray:
        sizes = np.array([len(candidate) for candidate in candidate_sets])
        flattened = np.concatenate(candidate_sets)
        is_shared = (
            shingles.take(np.searchsorted(shingles, flattened), mode="clip")
            == flattened
        )
        intersection_sizes = np.add.reduceat(
            is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return self.reached(
            intersection_sizes, len(shingles) + sizes - intersection_sizes
        )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    index: HammingIndex | None = None,
    shingles_per_block: int = 250_000,
) -> DataFrame:
    """Label each document with the lowest id reachable over edges with Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lower-cased. A text shorter than ``shingle_words`` forms a
    single shingle. Returns one row per id: ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` (true for
    the lowest id in a group) and the ``version`` of the text that was compared. The default index has a
    false-negative rate of one in a million for pairs exactly at the threshold, and far lower above it.

    Null or blank texts have no shingles and match nothing. If rows share an id, the text with the lowest
    ``version`` is used. Rows with a null id are excluded, columns other than ``doc_id`` and ``text`` are
    ignored, and empty input produces empty output. Texts are never truncated.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle has at least one word, and the threshold lies above 0 and at most at 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    similarity = _Similarity(
        shingle_words, exact_threshold, index or HammingIndex.for_similarity(threshold)
    )

    signatures = _compute_signatures_and_representatives(
        select_keyed_texts(docs), similarity
    )
    representatives = signatures.filter(F.col("signature").isNotNull())
    buckets = _find_shared_buckets(similarity.index.entries(representatives))
    candidates = _find_candidates(select_keyed_texts(docs), representatives, buckets)

    initial_components = connected_components(
        _find_edges_to_leaders(candidates, similarity)
    )
    members = _prune_dissimilar_members(
        _build_neighbourhoods(buckets, initial_components, candidates),
        candidates,
        similarity,
        shingles_per_block,
    )
    merged_components = connected_components(
        _find_edges_in_block_pairs(
            _assign_block_pairs(members, candidates, shingles_per_block), similarity
        )
    )

    labelled = map_to_roots(
        map_to_roots(signatures, initial_components, "component_id"),
        merged_components,
        "component_id",
    )
    is_root = F.col("doc_id") == F.col("component_id")
    return labelled.select(
        "doc_id", "n_shingles", "component_id", is_root.alias("kept"), "version"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one full row per group from ``find_near_duplicate_groups``, also deduplicating repeated rows."""
    retained_keys = write_and_read_back(
        find_near_duplicate_groups(docs, shingle_words, threshold)
        .filter("kept")
        .select(*TEXT_KEY)
    )
    rows = docs.select(
        "doc_id", text_version().alias("version"), pack_passthrough_columns(docs)
    )
    deduplicated = rows.groupBy(*TEXT_KEY).agg(F.any_value("carried").alias("carried"))
    return unpack_passthrough_columns(
        deduplicated.join(retained_keys, TEXT_KEY, "left_semi")
    )


def _compute_signatures_and_representatives(
    texts: DataFrame, similarity: _Similarity
) -> DataFrame:
    """Compute signatures and initialise ``component_id`` to the lowest id with the same shingle set.

    Only that representative keeps its signature.
    """

    def compute_signature(
        doc_id: int, version: int, text: str | None
    ) -> Iterator[tuple]:
        shingles = similarity.shingles(text)
        fingerprints = (
            (xxh3_128_digest(shingles), similarity.index.signature(shingles))
            if len(shingles)
            else (None, None)
        )
        yield doc_id, version, len(shingles), *fingerprints

    signatures = write_and_read_back(
        first_wins(
            flat_map_rows(texts, compute_signature, _SIGNATURES_SCHEMA),
            ["doc_id"],
            ["version"],
        )
    )
    representative_ids = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("first")
    )
    return write_and_read_back(
        lookup(signatures, representative_ids, ["digest"]).select(
            *TEXT_KEY,
            "n_shingles",
            F.coalesce("first", "doc_id").alias("component_id"),
            F.when(F.col("first") == F.col("doc_id"), F.col("signature")).alias(
                "signature"
            ),
        )
    )


def _find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Return the index entries whose key is shared by several documents, with the lowest id as ``leader``."""
    bucket_stats = entries.groupBy("key").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    return write_and_read_back(
        lookup(
            entries,
            bucket_stats.filter(F.col("size") > 1).drop("size"),
            ["key"],
            "inner",
        )
    )


def _find_candidates(
    texts: DataFrame, representatives: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Return the text, signature and most frequent leader of each document in a shared bucket.

    Leaders other than the document itself take priority.
    """
    leader_priority = F.struct(
        F.col("leader") != F.col("doc_id"), "count", F.bitwise_not("leader")
    )
    leader_counts = buckets.groupBy("doc_id", "leader").count()
    leaders = leader_counts.groupBy("doc_id").agg(
        F.max_by("leader", leader_priority).alias("leader")
    )
    candidates = write_and_read_back(
        representatives.drop("component_id").join(leaders, "doc_id")
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select(*TEXT_KEY)), TEXT_KEY, "left_semi"
    )
    return write_and_read_back(
        candidate_texts.drop("version")
        .dropDuplicates(["doc_id"])
        .join(candidates.drop("version"), "doc_id")
    )


def _find_edges_to_leaders(candidates: DataFrame, similarity: _Similarity) -> DataFrame:
    def verify_pair(
        doc_id: int,
        signature: bytes,
        text: str,
        leader_id: int,
        leader_signature: bytes,
        leader_text: str,
    ) -> Iterator[tuple]:
        if similarity.index.within_radius(
            np.frombuffer(signature, SYMBOL), np.frombuffer(leader_signature, SYMBOL)
        ):
            if similarity.confirmed(
                similarity.shingles(text), [similarity.shingles(leader_text)]
            )[0]:
                yield doc_id, leader_id

    members = candidates.filter(F.col("leader") != F.col("doc_id")).select(
        "doc_id", "signature", "text", "leader"
    )
    leaders = candidates.select("doc_id", "signature", "text").toDF(
        "leader", "other", "other_text"
    )
    return flat_map_rows(
        lookup(members, leaders, ["leader"], "inner"), verify_pair, _EDGES_SCHEMA
    )


def _build_neighbourhoods(
    buckets: DataFrame, components: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the members of buckets that span several components.

    Buckets with the same lowest component id form one neighbourhood (``hood``).
    """
    entries = map_to_roots(
        buckets.select("key", "doc_id", F.col("doc_id").alias("group")),
        components,
        "group",
    )
    component_ranges = entries.groupBy("key").agg(
        F.min("group").alias("hood"), F.max("group").alias("last")
    )
    mixed_buckets = component_ranges.filter(F.col("hood") < F.col("last"))
    members = (
        lookup(entries, mixed_buckets, ["key"], "inner")
        .select("hood", "doc_id", "group")
        .distinct()
    )
    weights = candidates.select(
        "doc_id", (F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    )
    return write_and_read_back(members.join(weights, "doc_id"))


def _prune_dissimilar_members(
    members: DataFrame, candidates: DataFrame, similarity: _Similarity, block_size: int
) -> DataFrame:
    """Prune documents from large neighbourhoods if they have too many unshared shingles to reach the threshold.

    This removes documents that only share boilerplate with one count instead of comparing all block pairs.
    """

    def compute_shingles(doc_id: int, text: str) -> Iterator[tuple]:
        yield doc_id, similarity.shingles(text).view(np.int64)

    large_neighbourhoods = (
        members.groupBy("hood")
        .agg(F.sum("weight").alias("total"))
        .filter(F.col("total") > block_size)
    )
    members = lookup(members, large_neighbourhoods, ["hood"])
    docs_to_check = candidates.join(
        members.filter(F.col("total").isNotNull()), "doc_id", "left_semi"
    )
    doc_shingles = flat_map_rows(
        docs_to_check.select("doc_id", "text"),
        compute_shingles,
        "doc_id bigint, shingles array<bigint>",
    )
    dissimilar_docs = (
        doc_shingles.select(
            "doc_id",
            F.size("shingles").cast("bigint").alias("size"),
            F.explode("shingles").alias("shingle"),
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
        )
        .filter(F.col("holders") == 1)
        .groupBy("doc_id", "size")
        .count()
        .filter(~similarity.reached(F.col("size") - F.col("count"), F.col("size")))
        .select(F.col("doc_id").alias("loner"))
    )
    should_prune = (F.col("doc_id") == F.col("loner")) & F.col("total").isNotNull()
    return write_and_read_back(
        members.join(dissimilar_docs, should_prune, "left_anti").drop("total")
    )


def _assign_block_pairs(
    members: DataFrame, candidates: DataFrame, block_size: int
) -> DataFrame:
    """Hash each member into a block and replicate it to every block pair that includes that block.

    The component with the largest weight in a neighbourhood (``core``) gets the last blocks. These are
    already connected, so they are not paired with each other.
    """
    block_layouts = (
        members.groupBy("hood", "group")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("hood")
        .agg(
            F.max_by("group", F.struct("weight", "group")).alias("core"),
            F.ceil(F.max("weight") / block_size).alias("core_blocks"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_size).alias(
                "outer_blocks"
            ),
        )
        .filter(F.col("outer_blocks") > 0)
    )
    in_core = F.col("group") == F.col("core")
    doc_hash = F.xxhash64("doc_id")
    outer_blocks = F.col("outer_blocks")
    block_id = F.when(
        in_core, outer_blocks + F.pmod(doc_hash, "core_blocks")
    ).otherwise(F.pmod(doc_hash, outer_blocks))
    n_paired_blocks = F.when(in_core, outer_blocks).otherwise(
        outer_blocks + F.col("core_blocks")
    )
    return (
        lookup(members, block_layouts, ["hood"], "inner")
        .select(
            "hood",
            "doc_id",
            "group",
            block_id.alias("block"),
            n_paired_blocks.alias("partners"),
        )
        .join(candidates.drop("leader"), "doc_id")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1)))
        .withColumns(
            {
                "left": F.least("block", "partner"),
                "right": F.greatest("block", "partner"),
            }
        )
        .drop("partners", "partner")
    )


def _find_edges_in_block_pairs(
    block_pairs: DataFrame, similarity: _Similarity
) -> DataFrame:
    """Return edges between components. Each block pair emits fewer edges than it has components."""
    output_schema = arrow_schema(_EDGES_SCHEMA)

    def compare_blocks(table: pa.Table) -> pa.Table:
        signatures = np.frombuffer(
            b"".join(table["signature"].to_pylist()), SYMBOL
        ).reshape(len(table), -1)
        components, blocks, sizes = (
            table[name].to_numpy().copy() for name in ("group", "block", "n_shingles")
        )
        get_shingles = cache(
            lambda row: similarity.shingles(table["text"][row].as_py())
        )
        is_pending = blocks == table["right"][0].as_py()
        edges = []
        for row in np.flatnonzero(blocks == table["left"][0].as_py()).tolist():
            is_pending[row] = False
            passes_size_filter = similarity.reached(
                np.minimum(sizes, sizes[row]), np.maximum(sizes, sizes[row])
            )
            candidate_rows = np.flatnonzero(
                is_pending & passes_size_filter & (components != components[row])
            )
            candidate_rows = candidate_rows[
                similarity.index.within_radius(
                    signatures[row], signatures[candidate_rows]
                )
            ]
            if len(candidate_rows):
                is_match = similarity.confirmed(
                    get_shingles(row), list(map(get_shingles, candidate_rows.tolist()))
                )
                matched_components = np.unique(components[candidate_rows[is_match]])
                edges += [(components[row], other) for other in matched_components]
                components[np.isin(components, matched_components)] = components[row]
        return as_table(np.array(edges, np.int64).reshape(-1, 2).T, output_schema)

    return block_pairs.groupBy("hood", "left", "right").applyInArrow(
        compare_blocks, _EDGES_SCHEMA
    )
