import math
import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pacelake.llm import tokens
from pacelake.llm.corpus import read_table
from pacelake.llm.packing import assemble_sequences, pack_documents
from pacelake.llm.packing_plan import best_fit_decreasing, plan_packing
from pacelake.llm.queries import packed_pieces
from pacelake.llm.tokens import TOKEN_ID, Vocabulary, load_word_vocabulary
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    generate_text,
    collect_records,
)
from tests.support import get_data_dir, create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "\xa0",
    "It's ΟΔΟΣ İ 'll",
    "e\u0301 \u0301e",
    "a\x1cb\x85c\u2003d\0",
    "x<|endoftext|>y",
    "12,5% 😀日本",
]


def encode_reference_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    encodings = [
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    ]
    return [
        np.array([*encoding.ids, vocabulary.end_id], TOKEN_ID).tobytes()
        for encoding in encodings
    ]


def count_sequences(patterns, histogram, capacity):
    packed_counts = Counter()
    for pattern in patterns:
        assert 0 < pattern.tokens <= capacity and pattern.sequences > 0
        packed_counts.update(
            {
                length: count * pattern.sequences
                for length, count in pattern.pieces.items()
            }
        )
    assert packed_counts == histogram
    return sum(pattern.sequences for pattern in patterns)


def get_sequence_lengths(pieces, capacity):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_per_word_encoding_matches_reference_tokenizer(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 100)
    for texts in (
        [*EDGE_CASE_TEXTS, generate_text(1, 5000)],
        [generate_text(1, 50), generate_text(2, 500)],
        ["\xa0\xa0"],
        [" a\x01 \x01 b "],
        [None],
    ):
        assert load_word_vocabulary().encode(texts) == encode_reference_ids(
            load_word_vocabulary(), texts
        )


def test_whitespace_preserving_vocabulary_encodes_whole_texts():
    vocabulary = Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=50256
    )
    assert vocabulary.encode(EDGE_CASE_TEXTS) == encode_reference_ids(
        vocabulary, EDGE_CASE_TEXTS
    )


def test_exact_fit_packing_uses_fewer_sequences_than_best_fit():
    histogram = {51: 6, 27: 6, 26: 6, 22: 6, 24: 6}
    assert count_sequences(plan_packing(histogram, 100), histogram, 100) == 9
    assert (
        count_sequences(
            best_fit_decreasing({5: 2, 4: 2, 3: 2}, 12), {5: 2, 4: 2, 3: 2}, 12
        )
        == 3
    )
    assert (
        count_sequences(plan_packing({5: 2, 4: 2, 3: 2}, 12), {5: 2, 4: 2, 3: 2}, 12)
        == 2
    )


@pytest.mark.parametrize("seed", range(30))
def test_plans_pack_every_piece_and_best_fit_matches_naive_implementation(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 64, 500])
    lengths = [
        rng.randint(1, rng.randint(1, capacity)) for _ in range(rng.randrange(200))
    ]
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((best_fit or capacity) - length)
    histogram = Counter(lengths)
    assert count_sequences(
        best_fit_decreasing(histogram, capacity), histogram, capacity
    ) == len(remaining_capacities)
    assert (
        count_sequences(plan_packing(histogram, capacity), histogram, capacity)
        <= len(remaining_capacities) + 1
    )


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    histogram = {length: 10**10 // (length + 300) for length in range(1, 1025)}
    patterns = plan_packing(histogram, 1024)
    assert len(patterns) < 3 * 1024
    assert (
        count_sequences(patterns, histogram, 1024)
        < 1.0001 * sum(length * count for length, count in histogram.items()) / 1024
    )


def test_packed_sequences_round_trip_every_row(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 3000), "a " * 63, "a " * 64]),
        (1, "twice"),
        (1, "twice"),
        (None, "no id"),
    ]
    docs_df = create_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(["length", "rank", "offset", "ids"], F.lit("mine"))
    )
    packed_df = pack_documents(
        docs_df, load_word_vocabulary(), capacity=64, with_ids=True
    )
    pieces = collect_records(packed_df)
    get_sequence_lengths(pieces, 64)

    ids_by_sequence = {
        row["sequence_id"]: row["ids"]
        for row in collect_records(assemble_sequences(packed_df), "sequence_id")
    }
    actual = [
        (
            p["doc_id"],
            p["start"],
            ids_by_sequence[p["sequence_id"]][4 * p["offset"] :][: 4 * p["length"]],
        )
        for p in pieces
    ]
    expected = [
        (doc_id, start // 4, ids[start : start + 256])
        for (doc_id, _), ids in zip(
            rows,
            encode_reference_ids(load_word_vocabulary(), [text for _, text in rows]),
        )
        for start in range(0, len(ids), 256)
    ]
    assert Counter(actual) == Counter(expected)


def test_empty_table(spark):
    assert (
        pack_documents(create_documents_df(spark, []), load_word_vocabulary()).count()
        == 0
    )


def test_query_packs_all_tokens_with_near_optimal_sequence_count(spark):
    data_dir = get_data_dir("sf0.001")
    docs = collect_records(read_table(spark, data_dir, "documents"))
    pieces = collect_records(packed_pieces(spark, data_dir), "doc_id", "piece")
    assert [
        (piece["doc_id"], piece["piece"], piece["ids_crc32"]) for piece in pieces
    ] == [
        (doc["doc_id"], piece_index, crc32(ids[start : start + 4 * 4096]))
        for doc, ids in zip(
            docs,
            encode_reference_ids(load_word_vocabulary(), [doc["text"] for doc in docs]),
        )
        for piece_index, start in enumerate(range(0, len(ids), 4 * 4096))
    ]
    sequence_lengths = get_sequence_lengths(pieces, 4096)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 4096) + 1
