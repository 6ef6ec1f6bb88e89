"""Pack tokenised documents into training sequences with minimal padding.

Chunks of equal length are interchangeable, so a single packing plan for the whole corpus is built from
the length histogram, which has at most ``capacity`` rows. Each chunk is then assigned a slot in the plan
by its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacelake.llm.packing_plan import PackingPattern, plan_packing
from pacelake.llm.tasks import map_slices
from pacelake.llm.tokens import TOKEN_ID, Vocabulary
from pacelake.operators.joins import broadcast_if_small, lookup
from pacelake.operators.ordered import with_row_number
from pacelake.storage import create_local_df
from pacelake.workspace import write_and_read_back

_CHUNKS_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"
_SLOTS_SCHEMA = "length bigint, first_rank bigint, last_rank bigint, copies bigint, first_sequence bigint, first_offset bigint"


def pack_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    with_ids: bool = False,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, splitting only those that exceed it.

    Returns one row per chunk with ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset
    in the document), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in the sequence, where chunks
    are contiguous. ``with_ids`` adds the token ``ids`` needed by ``assemble_sequences``.

    Null or empty text produces one chunk containing only the end-of-text token. Every row is packed,
    including duplicates and rows with a null id. Chunks of equal length are assigned slots in ``doc_id``
    order. Columns other than ``doc_id`` and ``text`` are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token")
    chunks_df = write_and_read_back(
        _split_into_chunks(docs_df, vocabulary, capacity, with_ids)
    )
    histogram = dict(chunks_df.groupBy("length").count().collect())
    slots_df = create_local_df(
        docs_df.sparkSession,
        list(_generate_slots(plan_packing(histogram, capacity))),
        _SLOTS_SCHEMA,
    )

    ranked_df = with_row_number(
        chunks_df, ["length"], ["doc_id", "piece", "ids_crc32"], "rank"
    )
    in_rank_range = F.col("rank").between(F.col("first_rank"), F.col("last_rank"))
    assigned_df = lookup(
        ranked_df, broadcast_if_small(slots_df), ["length"], "inner", in_rank_range
    )
    return assigned_df.select(
        *chunks_df.columns,
        F.expr("first_sequence + (rank - first_rank) div copies").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % copies * length").alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: token ``ids``, plus chunk ``doc_ids`` and ``offsets`` for the attention mask."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _split_into_chunks(
    docs_df: DataFrame, vocabulary: Vocabulary, capacity: int, with_ids: bool
) -> DataFrame:
    def tokenise_and_split(batch: pa.RecordBatch) -> Iterator[Sequence]:
        token_bytes, rows = TOKEN_ID.itemsize, []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), vocabulary.encode(batch["text"].to_pylist())
        ):
            for chunk_idx, start in enumerate(
                range(0, len(ids) // token_bytes, capacity)
            ):
                chunk = ids[start * token_bytes : (start + capacity) * token_bytes]
                rows.append(
                    (
                        doc_id,
                        chunk_idx,
                        start,
                        len(chunk) // token_bytes,
                        crc32(chunk),
                        chunk if with_ids else None,
                    )
                )
        yield list(zip(*rows))

    chunks_df = map_slices(
        docs_df.select("doc_id", "text"), tokenise_and_split, _CHUNKS_SCHEMA
    )
    return chunks_df if with_ids else chunks_df.drop("ids")


def _generate_slots(patterns: list[PackingPattern]) -> Iterator[tuple]:
    """Yield the rank range, chunks per sequence, first sequence id and first offset for each pattern and length."""
    assigned_counts, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in sorted(pattern.pieces.items(), reverse=True):
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += copies * pattern.sequences
            yield length, first_rank, assigned_counts[
                length
            ], copies, first_sequence, offset
            offset += copies * length
        first_sequence += pattern.sequences
