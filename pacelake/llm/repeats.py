"""Exact substring deduplication using a distributed sparse suffix array.

A *window* is a substring of ``length`` bytes. Its *anchor* is the position of its minimizer, the 32-byte
n-gram with the smallest hash. That n-gram is the *prefix* of the suffix starting at the anchor. It depends
only on the window's content, so identical windows have the same prefix at the same offset. About 80
adjacent windows share an anchor and are shuffled as one row: the suffix and the bytes preceding it.

1. Count prefix hashes and drop anchors with a unique prefix, since none of their windows is a duplicate.
2. Sample range bounds from the remaining suffixes and range-partition them by prefix. Ties are broken by
   offset, window content and position, so a very frequent passage spreads over many buckets without skew.
3. Replicate each boundary row to both adjacent buckets. Identical windows in different buckets also match
   the boundary rows between them, so duplicates are detected across bucket boundaries.
4. Within each bucket, sort the suffixes and their reversed preceding bytes with multikey quicksort. Two
   windows are identical if their longest common prefixes in the two directions cover the whole window.

Hashes are only used to select candidates. Every removal is verified by a byte comparison.
"""

import math
import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.llm.corpus import TEXT_KEY, select_keyed_texts
from pacelake.llm.hashing import hash_multipliers, rolling_hashes, rolling_min
from pacelake.llm.suffix_sort import SuffixArray
from pacelake.llm.tasks import arrow_schema, as_table, flat_map_rows
from pacelake.operators.joins import lookup
from pacelake.workspace import write_and_read_back

PREFIX_BYTES = 32
SAMPLES_PER_BUCKET = 16

# Caps the sample size and the broadcast range bounds. Oversized buckets are sub-partitioned by prefix for sorting.
MAX_BUCKETS = 1 << 14

_BYTE_HASHES = hash_multipliers(256, first=1 << 20)
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_WINDOWS_PER_PASS = 1 << 16

_SUFFIXES_SCHEMA = "bucket int, part int, doc_id bigint, version int, anchor int, before binary, suffix binary"
_SPANS_SCHEMA = "doc_id bigint, version int, start bigint, end bigint"
_RESULT_SCHEMA = """doc_id bigint, n_bytes bigint, n_removed bigint,
    spans array<struct<start: bigint, end: bigint>>, kept binary"""


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, suffixes_per_bucket: int = 50_000
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the UTF-8 encoded texts.

    All occurrences are removed, including repeats and overlaps within one document. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, the merged removed ``spans`` (zero-based, end-exclusive) and the ``kept``
    bytes, which may be cut in the middle of a multi-byte character.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Duplicate rows count as
    separate occurrences and each produces an output row. Rows with a null ID are dropped, columns other
    than ``doc_id`` and ``text`` are ignored, and empty input produces empty output.
    """
    if not 1 <= length < 1 << 16:
        raise ValueError("The length of a repeat must be between 1 and 65,535 bytes")
    windows = _Windows(length, min(PREFIX_BYTES, (length + 1) // 2))
    texts = select_keyed_texts(docs).select(
        *TEXT_KEY, F.coalesce("text", F.lit("")).cast("binary").alias("data")
    )

    candidates = write_and_read_back(_find_anchors_with_shared_prefix(texts, windows))
    suffix_count = candidates.agg(F.sum(F.size("anchors"))).first()[0] or 0
    target_buckets = max(
        math.ceil(suffix_count / suffixes_per_bucket),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    range_bounds = _sample_range_bounds(
        texts, candidates, windows, suffix_count, min(target_buckets, MAX_BUCKETS)
    )

    # Both joins are left joins from the same DataFrame, so they reuse a single shuffle of the texts.
    suffixes = _partition_suffixes(
        texts.join(candidates, TEXT_KEY, "left"),
        windows,
        range_bounds,
        math.ceil(target_buckets / MAX_BUCKETS),
    )
    spans = _repeated_spans(
        suffixes.repartitionById(len(range_bounds) + 1, "bucket"), windows
    )
    spans_by_text = spans.groupBy(*TEXT_KEY).agg(
        F.collect_set(F.shiftleft("start", 32) + F.col("end")).alias("spans")
    )
    return flat_map_rows(
        texts.join(spans_by_text, TEXT_KEY, "left").select("doc_id", "data", "spans"),
        _remove_spans,
        _RESULT_SCHEMA,
    )


@dataclass(frozen=True)
class _Windows:
    length: int
    lead: int

    def anchors(self, data: bytes) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of anchor positions, prefix hashes, and each anchor's min and max offset within a window."""
        for chunk_start in range(0, len(data) - self.length + 1, _WINDOWS_PER_PASS):
            chunk = np.frombuffer(data, np.uint8)[
                chunk_start : chunk_start + _WINDOWS_PER_PASS + self.length - 1
            ]
            prefix_hashes = rolling_hashes(_BYTE_HASHES[chunk], self.lead)
            packed_hashes = prefix_hashes & ~_POSITION_MASK | np.arange(
                len(prefix_hashes), dtype=np.uint64
            )
            minimizers = rolling_min(packed_hashes, self.length - self.lead + 1)
            run_bounds = np.concatenate(
                [
                    [0],
                    np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1,
                    [len(minimizers)],
                ]
            )
            positions = (minimizers[run_bounds[:-1]] & _POSITION_MASK).astype(np.int32)
            yield positions + chunk_start, prefix_hashes[
                positions
            ], positions - run_bounds[1:] + 1, positions - run_bounds[:-1]

    def offsets_of(
        self, data: bytes, anchors: list[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(anchor, min_offset, max_offset)`` for the given anchors."""
        requested = np.sort(anchors)
        for positions, _, min_offsets, max_offsets in self.anchors(data):
            mask = (
                requested.take(np.searchsorted(requested, positions), mode="clip")
                == positions
            )
            yield from zip(
                positions[mask].tolist(),
                min_offsets[mask].tolist(),
                max_offsets[mask].tolist(),
            )

    def sort_key(self, doc_id: int, data: bytes, anchor: int, offset: int) -> bytes:
        """Build a key that sorts by prefix, offset, content and position, so identical windows are adjacent."""
        prefix = data[anchor : anchor + self.lead]
        window = data[anchor - offset : anchor - offset + self.length]
        return (
            prefix
            + offset.to_bytes(2, "big")
            + window
            + struct.pack(">qi", doc_id, anchor)
        )

    def lead_and_offset(self, sort_key: bytes) -> tuple[bytes, int]:
        return sort_key[: self.lead], int.from_bytes(
            sort_key[self.lead : self.lead + 2], "big"
        )


def _find_anchors_with_shared_prefix(texts: DataFrame, windows: _Windows) -> DataFrame:
    def extract_anchors(doc_id: int, version: int, data: bytes) -> Iterator[tuple]:
        for positions, prefix_hashes, _, _ in windows.anchors(data):
            yield doc_id, version, positions, prefix_hashes.view(np.int64)

    anchor_arrays = flat_map_rows(
        texts,
        extract_anchors,
        "doc_id bigint, version int, anchor array<int>, lead array<bigint>",
    )
    anchors = write_and_read_back(anchor_arrays).select(
        *TEXT_KEY, F.inline(F.arrays_zip("anchor", "lead"))
    )
    shared_prefixes = (
        anchors.groupBy("lead").count().filter(F.col("count") > 1).select("lead")
    )
    candidates = lookup(anchors, shared_prefixes, ["lead"], "left_semi")
    return candidates.groupBy(*TEXT_KEY).agg(F.collect_set("anchor").alias("anchors"))


def _sample_range_bounds(
    texts: DataFrame,
    candidates: DataFrame,
    windows: _Windows,
    suffix_count: int,
    num_buckets: int,
) -> list[bytes]:
    def build_sort_keys(
        doc_id: int, data: bytes, anchors: list[int]
    ) -> Iterator[tuple]:
        for anchor, min_offset, max_offset in windows.offsets_of(data, anchors):
            offset = min_offset + hash((doc_id, anchor)) % (max_offset - min_offset + 1)
            yield (windows.sort_key(doc_id, data, anchor, offset),)

    sample_size = num_buckets * SAMPLES_PER_BUCKET
    sampled_anchors = (
        candidates.select(*TEXT_KEY, F.explode("anchors").alias("anchor"))
        .filter(
            F.pmod(F.xxhash64(*TEXT_KEY, "anchor"), F.lit(max(suffix_count, 1)))
            < sample_size
        )
        .limit(2 * sample_size)
        .groupBy(*TEXT_KEY)
        .agg(F.collect_list("anchor").alias("anchors"))
    )
    sampled_texts = texts.join(F.broadcast(sampled_anchors), TEXT_KEY).select(
        "doc_id", "data", "anchors"
    )
    sampled_keys = flat_map_rows(
        sampled_texts, build_sort_keys, "key binary"
    ).distinct()
    keys = sorted(sampled_keys.toArrow()["key"].to_pylist())
    return (
        sorted(
            {
                keys[len(keys) * bucket // num_buckets]
                for bucket in range(1, num_buckets)
            }
        )
        if keys
        else []
    )


def _partition_suffixes(
    texts: DataFrame,
    windows: _Windows,
    range_bounds: list[bytes],
    num_subpartitions: int,
) -> DataFrame:
    """Emit one row per anchor and bucket, splitting an anchor's windows wherever a range bound falls among them."""
    splits_by_prefix = {}
    for prefix, offset in map(windows.lead_and_offset, range_bounds):
        splits_by_prefix.setdefault(prefix, set()).update((offset, offset + 1))
    broadcast_bounds = texts.sparkSession.sparkContext.broadcast(
        (range_bounds, splits_by_prefix)
    )

    def assign_buckets(
        doc_id: int, version: int, data: bytes, anchors: list[int] | None
    ) -> Iterator[tuple]:
        bounds, splits = broadcast_bounds.value
        for anchor, min_offset, max_offset in (
            windows.offsets_of(data, anchors) if anchors else ()
        ):
            prefix = data[anchor : anchor + windows.lead]
            inner_splits = sorted(
                split
                for split in splits.get(prefix, ())
                if min_offset < split <= max_offset
            )
            for start, stop in pairwise([min_offset, *inner_splits, max_offset + 1]):
                key = windows.sort_key(doc_id, data, anchor, start)
                before = data[anchor - stop + 1 : anchor]
                suffix = data[anchor : anchor - start + windows.length]
                for bucket in range(
                    bisect_left(bounds, key), bisect_right(bounds, key) + 1
                ):
                    yield bucket, crc32(
                        prefix
                    ) % num_subpartitions, doc_id, version, anchor, before, suffix

    return flat_map_rows(
        texts.select(*TEXT_KEY, "data", "anchors"), assign_buckets, _SUFFIXES_SCHEMA
    )


def _repeated_spans(suffixes: DataFrame, windows: _Windows) -> DataFrame:
    """Return the span covered by each row's duplicate windows. They all contain the anchor, so it is contiguous."""
    output_schema = arrow_schema(_SPANS_SCHEMA)

    def find_duplicate_spans(bucket: pa.Table) -> pa.Table:
        offset_limit = windows.length - windows.lead
        forward = SuffixArray.of(bucket["suffix"].to_pylist(), windows.length)
        backward = SuffixArray.of(
            pc.binary_reverse(bucket["before"]).to_pylist(), offset_limit
        )
        min_offsets = windows.length - pc.binary_length(bucket["suffix"]).to_numpy()
        max_offsets = pc.binary_length(bucket["before"]).to_numpy()

        min_dup_offsets = np.full(len(bucket), offset_limit)
        max_dup_offsets = np.full(len(bucket), -1)
        for offset in range(offset_limit + 1):
            rows = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
            window_keys = forward.classes(
                rows, windows.length - offset
            ) << 32 | backward.classes(rows, offset)
            _, group_ids, counts = np.unique(
                window_keys, return_inverse=True, return_counts=True
            )
            dup_rows = rows[counts[group_ids] > 1]
            min_dup_offsets[dup_rows], max_dup_offsets[dup_rows] = (
                np.minimum(min_dup_offsets[dup_rows], offset),
                offset,
            )

        doc_id, version, anchor = (
            bucket[name].to_numpy() for name in (*TEXT_KEY, "anchor")
        )
        spans = as_table(
            [
                doc_id,
                version,
                anchor - max_dup_offsets,
                anchor - min_dup_offsets + windows.length,
            ],
            output_schema,
        )
        return spans.filter(max_dup_offsets >= 0)

    return suffixes.groupBy("bucket", "part").applyInArrow(
        find_duplicate_spans, _SPANS_SCHEMA
    )


def _remove_spans(
    doc_id: int, data: bytes, packed_spans: list[int] | None
) -> Iterator[tuple]:
    merged_spans = []
    for start, end in (divmod(span, 1 << 32) for span in sorted(packed_spans or ())):
        if merged_spans and start <= merged_spans[-1][1]:
            merged_spans[-1] = (merged_spans[-1][0], max(merged_spans[-1][1], end))
        else:
            merged_spans.append((start, end))
    remaining_bytes = b"".join(
        data[left[1] : right[0]]
        for left, right in pairwise([(0, 0), *merged_spans, (len(data), len(data))])
    )
    yield doc_id, len(data), len(data) - len(
        remaining_bytes
    ), merged_spans, remaining_bytes
