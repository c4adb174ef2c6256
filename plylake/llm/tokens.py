"""Batch tokenization with a byte-level BPE tokenizer and a word-level cache.

Byte-level BPE never merges across word boundaries, so the token ids of a text are the concatenated
ids of its words. Most words are already cached from earlier texts and need no tokenizer call.
"""

import functools
import itertools
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from plylake.llm.arrays import to_binary_array, borders, get_bytes_and_offsets
from plylake.llm.texts import hash_spans

TOKEN_DTYPE = np.dtype("<u4")

_SLOT_DTYPE = np.dtype([("hash", np.uint64), ("start", np.int32), ("size", np.int32)])
_POOL_IDS_PER_SLOT = 4
_WORDS_PER_CALL = 512


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a `tokenizers` JSON file (default: $TOKENIZER_DIR/byte_bpe_50k.json)."""
    file = Path(path or Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    definition = file.read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_on_words = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
    )
    has_cross_word_tokens = any(
        token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
        for token in config["added_tokens"]
    )
    if config["normalizer"] or has_cross_word_tokens or not splits_on_words:
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer.")
    return definition


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token can span: text boundaries, a space or newline after a
    visible character, and a period or comma after a lowercase letter."""
    idx = np.flatnonzero(
        (data == 32) | (data == 10) | (data == ord(".")) | (data == ord(","))
    )
    idx = idx[idx >= 3]
    prev = data[idx - 1]
    # In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    visible = (
        (prev > 32)
        & (data[idx - 2] != 0xC2)
        & ((data[idx - 3] < 0xE1) | (data[idx - 3] > 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[idx] = np.where(
        data[idx] <= 32, visible, (prev >= ord("a")) & (prev <= ord("z"))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class CachedWordEncoder:
    """A tokenizer with a fixed-size cache of token ids per word, using at most 32 bytes per slot.

    The cache is direct-mapped: a word's 64-bit hash selects its slot, which points into a pool of
    token ids. A new word evicts the slot's entry, and the cache is cleared when the pool is full.
    """

    def __init__(self, definition: str, slots: int = 1 << 21):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._slots = np.zeros(slots, _SLOT_DTYPE)
        self._id_type = np.min_scalar_type(len(self._token_bytes))
        self._pool = np.zeros(_POOL_IDS_PER_SLOT * slots, self._id_type)
        self._used = 0

    def _tokenize(self, words: list[str], byte_lengths: np.ndarray) -> np.ndarray:
        """Tokenize `words`, append their ids to the pool and return their offsets in it."""
        results = (
            self._tokenizer.encode_batch_fast(
                [words[i : i + _WORDS_PER_CALL]],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            itertools.chain.from_iterable(r[0].ids for r in results), TOKEN_DTYPE
        )
        start, self._used = self._used, self._used + len(ids)
        self._pool[start : self._used] = ids
        return start + np.searchsorted(
            borders(self._token_bytes[ids]), borders(byte_lengths)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text (0 for a null text)."""
        data, text_offsets = get_bytes_and_offsets(texts.fill_null(""))
        if self._used + len(data) > len(self._pool):
            self._slots.fill(0)
            capacity = max(len(data), _POOL_IDS_PER_SLOT * len(self._slots))
            self._pool, self._used = np.zeros(capacity, self._id_type), 0
        word_offsets = _find_word_boundaries(data, text_offsets)
        hashes = hash_spans(data, word_offsets[:-1], word_offsets[1:])
        slot_idx = (hashes % len(self._slots)).view(np.int64)
        entries = self._slots.take(slot_idx)

        misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        new_idx = misses[first_idx]
        lengths = np.diff(word_offsets)
        words = to_binary_array(data, lengths).take(new_idx).cast(pa.string())
        pool_offsets = self._tokenize(
            words.to_numpy(zero_copy_only=False).tolist(), lengths[new_idx]
        )
        new_entries = np.rec.fromarrays(
            [hashes[new_idx], pool_offsets[:-1], np.diff(pool_offsets)], _SLOT_DTYPE
        )
        self._slots[slot_idx[new_idx]], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )

        offsets = borders(entries["size"])
        pool_idx = np.repeat(
            entries["start"] - offsets[:-1], entries["size"]
        ) + np.arange(offsets[-1])
        token_counts = np.diff(offsets[np.searchsorted(word_offsets, text_offsets)])
        return self._pool.take(pool_idx).astype(TOKEN_DTYPE), token_counts


@functools.lru_cache(maxsize=1)
def word_encoder(definition: str) -> CachedWordEncoder:
    """Return the encoder for this worker process, cached for reuse across tasks."""
    # Each Spark task gets one core, so tokenizer threads would only contend for it.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachedWordEncoder(definition)
