"""Encode texts as token IDs, serialized as little-endian unsigned 32-bit integers."""

import os
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_ID = np.dtype("<u4")

_REMEMBERED_WORDS = 600_000
_WORDS_PER_CALL = 2000
_WORD_SEPARATOR = "\x01"


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` file and its end-of-document token ID. ``path`` must be readable by every executor.

    Set ``splits_at_spaces`` only if the tokenizer discards whitespace and encodes each word independently.
    Word encodings are then cached per worker, which produces the same IDs several times faster.
    """

    path: str
    end_id: int
    splits_at_spaces: bool = False

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Encode each text without special tokens and append ``end_id``. Null text is treated as empty."""
        tokenizer, word_cache = _load_tokenizer(self.path)
        texts, end_token = [text or "" for text in texts], np.array(
            [self.end_id], TOKEN_ID
        ).tobytes()
        if not self.splits_at_spaces:
            encodings = (
                tokenizer.encode(text, add_special_tokens=False) for text in texts
            )
            return [
                np.array(encoding.ids, TOKEN_ID).tobytes() + end_token
                for encoding in encodings
            ]

        if len(word_cache) > _REMEMBERED_WORDS:
            # Evict the newest half of the cache, since frequent words tend to be cached first.
            for _ in range(len(word_cache) // 2):
                word_cache.popitem()
        words_by_text = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = words_by_text.values.cast(pa.binary()).dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        ids = np.array(list(map(word_cache.get, unique_words)), object)
        cache_misses = np.flatnonzero(np.equal(ids, None))
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            ids[indices] = np.array(
                _encode_words(tokenizer, unique_words[indices].tolist()), object
            )
        word_cache.update(zip(unique_words[cache_misses], ids[cache_misses]))

        ids_by_text = pa.ListArray.from_arrays(
            words_by_text.offsets, pa.array(ids, pa.binary()).take(words.indices)
        )
        return [
            encoded + end_token
            for encoded in pc.binary_join(ids_by_text, b"").to_pylist()
        ]


def load_word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Return the uncased BPE vocabulary with end-of-word markers from ``folder`` (default: ``$TOKENIZER_DIR``)."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return Vocabulary(path, end_id=1, splits_at_spaces=True)


@lru_cache(maxsize=1)
def _load_tokenizer(path: str) -> tuple[Tokenizer, dict[bytes, bytes]]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """Encode many words in one call. Splitting on a separator token is cheaper than token-to-word alignment."""
    delimited_text = f" {_WORD_SEPARATOR} ".join(
        [*(word.decode() for word in words), ""]
    )
    separator_ids, ids = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in (_WORD_SEPARATOR, delimited_text)
    )
    ids = np.array(ids, TOKEN_ID)
    ends = np.flatnonzero(np.isin(ids, separator_ids))
    starts = np.concatenate([[0], ends + 1])
    if len(separator_ids) != 1 or len(ends) != len(words):
        encoding = tokenizer.encode(
            [word.decode() for word in words],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids, starts = np.array(encoding.ids, TOKEN_ID), np.searchsorted(
            encoding.word_ids, np.arange(len(words) + 1)
        )
        ends = starts[1:]
    data, item_size = ids.tobytes(), TOKEN_ID.itemsize
    return [
        data[start:end]
        for start, end in zip(
            (starts * item_size).tolist(), (ends * item_size).tolist()
        )
    ]
