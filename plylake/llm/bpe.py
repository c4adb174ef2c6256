"""Byte-level BPE encoding and decoding using a tiktoken-format rank file.

A regex splits the text into pre-tokens. Within each, the adjacent pair whose bytes have the lowest
rank is merged, leftmost first, until no pair has a rank. Scanning all pairs for every merge is
quadratic in the pre-token length, which is slow for base64 or text without whitespace. Instead,
tokens are stored in a linked list and candidate pairs in a `RankQueue`, so the cost of a merge is
nearly independent of pre-token length. All uncached pre-tokens in a batch share one list and one
queue, and pairs with the same rank are merged together.

Encoding and decoding are column functions: no text is shuffled and only the vocabulary is broadcast.
Token ids are packed into a binary column as little-endian uint32 values, as in `packing`.
"""

import base64
import os
import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plylake.llm.arrays import (
    to_binary_array,
    borders,
    expand_group_indices,
    get_bytes_and_offsets,
    runs,
)
from plylake.llm.frames import wrap_rows_in_struct
from plylake.llm.texts import iter_slices, make_text_udf
from plylake.runtime import Batches, extend_schema, map_batches, ship_package

# The published GPT-2 split pattern, used with the 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ID_BYTES = 4

# Letters and numbers added after Unicode 16, the version tiktoken uses for splitting.
_NEWER_UNICODE_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_RANGES = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_CODE_POINTS
)
_NEWER_UNICODE_PATTERN = re.compile(rf"[^\0-\xff](?<=[{_NEWER_UNICODE_RANGES}])")

# A SPLIT_PATTERN match never continues from an ASCII character to one of a lower class. The classes
# are 3 for letters, 2 for other visible characters and 1 for whitespace.
_BYTE_CLASSES = np.array(
    [
        bytes([x]).isspace() + 2 * (32 < x < 127) + bytes([x]).isalpha()
        for x in range(256)
    ],
    np.uint8,
)

# Separates pre-tokens, and is also the rank of a pair that is not in the vocabulary.
_SENTINEL = (1 << 31) - 1
_BATCH_BYTES = 4 << 20
_MERGED_BYTES = 1 << 20
_REMEMBERED_BYTES = 32 << 20


class Vocabulary(NamedTuple):
    """A mapping from token bytes to rank (also the token id), and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN


def read_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a rank file, defaulting to $TOKENIZER_DIR/byte_bpe_multi_50k.tiktoken."""
    file = Path(
        path or Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_multi_50k.tiktoken"
    )
    lines = map(bytes.split, file.read_bytes().strip().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if len(set(ranks.values())) < len(ranks) or any(
        bytes([x]) not in ranks for x in range(256)
    ):
        raise ValueError(
            f"{file} must rank every single byte, and no two tokens alike."
        )
    if regex.compile(pattern).groups:
        raise ValueError("The split pattern may have no capturing group.")
    return Vocabulary(ranks, pattern)


class RankQueue:
    """A bucket priority queue of positions that pops the lowest rank first.

    Non-empty buckets are tracked in a three-level bitmap: a leaf word has one bit for each of 64
    buckets, a branch word one for each of 64 leaves, and the root one for each branch. Three
    find-first-set operations locate the lowest rank, regardless of the number of ranks.
    """

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._leaves = [0] * ((num_ranks >> 6) + 1)
        self._branches = [0] * ((num_ranks >> 12) + 1)
        self._root = 0

    def push(self, rank: int, positions: np.ndarray) -> None:
        if rank not in self._buckets:
            self._buckets[rank] = []
            self._leaves[rank >> 6] |= 1 << (rank & 63)
            self._branches[rank >> 12] |= 1 << (rank >> 6 & 63)
            self._root |= 1 << (rank >> 12)
        self._buckets[rank].append(positions)

    def pop(self) -> tuple[int, np.ndarray] | None:
        """Remove and return the lowest rank with its positions, or None if the queue is empty."""
        if not (root := self._root):
            return None
        branch = (root & -root).bit_length() - 1
        leaf_bits = self._branches[branch]
        leaf = (branch << 6) + (leaf_bits & -leaf_bits).bit_length() - 1
        bucket_bits = self._leaves[leaf]
        rank = (leaf << 6) + (bucket_bits & -bucket_bits).bit_length() - 1
        # Each bit on this path is the lowest set bit of its word, so x & (x - 1) clears it.
        self._leaves[leaf] = bucket_bits = bucket_bits & (bucket_bits - 1)
        if not bucket_bits:
            self._branches[branch] = leaf_bits = leaf_bits & (leaf_bits - 1)
            if not leaf_bits:
                self._root = root & (root - 1)
        return rank, np.concatenate(self._buckets.pop(rank))


class _PairRankTable:
    """A vectorized lookup from a pair of token ids to the rank of the merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._keys, self._ranks = np.array(
            [*sorted(pairs), (_SENTINEL << 32 | _SENTINEL, _SENTINEL)]
        ).T.copy()
        self.size = max(ranks.values()) + 1

    def __call__(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        keys = left << 32 | right
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _SENTINEL)


class _TokenLinkedList:
    """A doubly linked list of token ids in which _SENTINEL terminates each pre-token. A pair is
    identified by the position of its left token."""

    def __init__(self, ids: np.ndarray, rank_table: _PairRankTable):
        self._ids = ids
        self._rank_of = rank_table
        self._queue = RankQueue(rank_table.size)
        self._after, self._before = (
            np.roll(np.arange(len(ids)), shift) for shift in (-1, 1)
        )
        self._pair_rank = np.full(len(ids), _SENTINEL, np.int32)
        self._pretoken = np.cumsum(ids == _SENTINEL, dtype=np.int32)

    def _enqueue(self, positions: np.ndarray) -> None:
        self._pair_rank[positions] = ranks = self._rank_of(
            self._ids[positions], self._ids[self._after[positions]]
        )
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        ends = [*((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist(), len(positions)]
        start = 0
        for end in ends:
            if start < end and (rank := ranks.item(start)) != _SENTINEL:
                self._queue.push(rank, positions[start:end])
            start = end

    def _due(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Select the pairs that sequential BPE would merge next from a rank's sorted `positions`.

        Where pairs overlap, every other one is selected. Within a pre-token, selection stops after
        a merge that creates a lower-ranked pair.
        """
        ids = self._ids
        indices = np.arange(len(positions))
        overlaps = np.append(False, self._after[positions[:-1]] == positions[1:])
        positions = positions[
            (indices - np.maximum.accumulate(indices * ~overlaps)) % 2 == 0
        ]
        left_ids = ids[self._before[positions]]
        next_positions = self._after[self._after[positions]]
        left_ids[1:][next_positions[:-1] == positions[1:]] = rank
        is_stop = (
            np.minimum(
                self._rank_of(left_ids, rank), self._rank_of(rank, ids[next_positions])
            )
            < rank
        )
        prior_stops = np.cumsum(is_stop) - is_stop
        starts, sizes = runs(self._pretoken[positions])
        return positions[prior_stops == np.repeat(prior_stops[starts], sizes)]

    def merged(self) -> np.ndarray:
        """Merge pairs until none has a rank, and return the remaining ids."""
        ids = self._ids
        after = self._after
        before = self._before
        pair_rank = self._pair_rank
        self._enqueue(np.flatnonzero(ids != _SENTINEL))
        while bucket := self._queue.pop():
            rank, candidates = bucket
            # Pairs only ever grow, so an entry whose rank no longer matches is stale.
            candidates = candidates[pair_rank[candidates] == rank]
            if not len(candidates):
                continue
            candidates.sort()
            pretoken_indices = self._pretoken[candidates]
            positions = (
                self._due(rank, candidates)
                if (pretoken_indices[1:] == pretoken_indices[:-1]).any()
                else candidates
            )
            right_positions = after[positions]
            ids[positions], ids[right_positions], pair_rank[right_positions] = (
                rank,
                -1,
                _SENTINEL,
            )
            after[positions] = next_positions = after[right_positions]
            before[next_positions] = positions
            prev_positions = before[positions]
            self._enqueue(
                np.concatenate(
                    [
                        positions,
                        prev_positions[:1],
                        prev_positions[1:][prev_positions[1:] != positions[:-1]],
                    ]
                )
            )
            if len(positions) < len(candidates):
                self._queue.push(rank, candidates)
        return ids[ids >= 0]


def _concat_binaries(pieces: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive `group_offsets`."""
    content, piece_offsets = get_bytes_and_offsets(pieces)
    return to_binary_array(content, np.diff(piece_offsets[group_offsets]))


class Encoder:
    """Encodes batches of texts. Texts are split into words at boundaries that no pre-token crosses,
    and only words missing from a size-bounded cache are pre-tokenized and merged."""

    def __init__(self, vocabulary: Vocabulary):
        ranks = vocabulary.ranks
        self._pattern = regex.compile(vocabulary.pattern)
        self._rank_of = _PairRankTable(ranks)
        self._kinds = _BYTE_CLASSES * (vocabulary.pattern == SPLIT_PATTERN)
        self._tokens = pa.array(ranks.keys())
        self._token_ids = np.fromiter(ranks.values(), int)
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        self._words = self._word_ids = pa.array([], pa.binary())

    def _split(self, word: bytes) -> list[str]:
        text = word.decode(errors="surrogateescape")
        if text.isascii() or not _NEWER_UNICODE_PATTERN.search(text):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(_NEWER_UNICODE_PATTERN.sub("\uffff", text))
        return [text[match.start() : match.end()] for match in matches]

    def _of_pretokens(self, pretokens: pa.Array) -> pa.Array:
        """Encode pre-tokens. Those in the vocabulary map to one id; others are merged from bytes."""
        content, offsets = get_bytes_and_offsets(pretokens)
        vocab_indices = pc.index_in(pretokens, self._tokens).fill_null(-1).to_numpy()
        sizes = np.where(vocab_indices < 0, np.diff(offsets), 1) + 1
        pretoken_indices, byte_indices = expand_group_indices(sizes)
        ids = self._byte_ids[
            np.append(content, np.uint8(0))[offsets[pretoken_indices] + byte_indices]
        ]
        ids[borders(sizes)[:-1][vocab_indices >= 0]] = self._token_ids[
            vocab_indices[vocab_indices >= 0]
        ]
        ids[borders(sizes)[1:] - 1] = _SENTINEL
        ids = _TokenLinkedList(ids, self._rank_of).merged()
        sizes = np.diff(np.flatnonzero(ids == _SENTINEL), prepend=-1) - 1
        return to_binary_array(ids[ids != _SENTINEL].astype("<u4"), sizes)

    def _of_words(self, words: pa.Array) -> pa.Array:
        pieces, offsets = [], [0]
        for word in words.to_numpy(zero_copy_only=False):
            pieces += self._split(word)
            offsets.append(len(pieces))
        pretokens = pa.array(
            [x.encode(errors="surrogateescape") for x in pieces], pa.binary()
        )
        dict_encoded = pretokens.dictionary_encode()
        return _concat_binaries(
            self._of_pretokens(dict_encoded.dictionary).take(dict_encoded.indices),
            offsets,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        content, text_offsets = get_bytes_and_offsets(
            texts.cast(pa.binary()).fill_null(b"")
        )
        byte_classes = self._kinds[content]
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = (byte_classes[:-1] > byte_classes[1:]) & (
            byte_classes[1:] > 0
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(content, np.diff(word_offsets)).dictionary_encode()

        if self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            self._words = self._word_ids = pa.array([], pa.binary())
        batch_indices = (
            pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = (
            self._of_words(new_words[chunk])
            for chunk in iter_slices(new_words, _MERGED_BYTES)
        )
        self._word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        self._words = pa.concat_arrays([self._words, new_words])
        ids = self._word_ids.take(cache_indices).take(words.indices)
        return _concat_binaries(ids, word_offsets.searchsorted(text_offsets))


class Decoder:
    """Decodes batches of packed token ids."""

    def __init__(self, vocabulary: Vocabulary):
        token_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
        # The last entry is null; out-of-range ids are clamped to it.
        self._tokens = pa.array(map(token_by_id.get, range(max(token_by_id) + 2)))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Return the decoded bytes of each text."""
        content, offsets = get_bytes_and_offsets(packed_ids.fill_null(b""))
        if (offsets % ID_BYTES).any():
            raise ValueError("The last id of a text is cut off.")
        tokens = self._tokens.take(
            np.minimum(content.view("<u4"), len(self._tokens) - 1)
        )
        if tokens.null_count:
            raise ValueError("An id is not in the vocabulary.")
        return _concat_binaries(tokens, offsets // ID_BYTES)


def encode_text(
    spark: SparkSession, text: Column | str, vocabulary: Vocabulary
) -> Column:
    """Encode the full text as packed token ids, treating special-token strings as ordinary text.

    Null or empty text yields no ids. Invalid UTF-8 bytes are preserved and split like punctuation.
    """
    encoder = spark.sparkContext.broadcast(Encoder(vocabulary))

    def encode(texts: pa.Array) -> pa.Array:
        batches = (texts[chunk] for chunk in iter_slices(texts, _BATCH_BYTES))
        return pa.concat_arrays(list(map(encoder.value.encode, batches)))

    ship_package(spark)
    # Catalyst would re-evaluate a deterministic UDF for each reference to its result.
    return F.arrow_udf(encode, "binary").asNondeterministic()(text)


def decoded(spark: SparkSession, ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode packed token ids to bytes, which may end in the middle of a UTF-8 character.

    Null input yields empty bytes. An out-of-vocabulary or truncated id raises an error.
    """
    decoder = spark.sparkContext.broadcast(Decoder(vocabulary))
    return make_text_udf(
        spark, lambda packed_ids: decoder.value.decode(packed_ids), "binary"
    )(ids)


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return (row, ids, n_tokens): each input row as a struct, with its ids from `encode_text`.

    Each row is encoded independently from its text, including duplicates and rows without a doc_id.
    Other columns may have any name, and empty input produces no rows.
    """
    encoded_df = wrap_rows_in_struct(docs).withColumn(
        "ids", encode_text(docs.sparkSession, "row.text", vocabulary)
    )
    return encoded_df.withColumn(
        "n_tokens", F.expr(f"octet_length(ids) div {ID_BYTES}")
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each row's text and decode it again, returning (doc_id, ids, decoded).

    One Python worker runs both steps and yields small batches, which uses half the memory of
    chaining `encode_text` and `decoded`. Edge cases are handled as in `tokenize`.
    """
    codec = docs.sparkSession.sparkContext.broadcast(
        (Encoder(vocabulary), Decoder(vocabulary))
    )

    def encode_and_decode(batches: Batches) -> Batches:
        encoder, decoder = codec.value
        for batch in batches:
            for chunk in iter_slices(batch["text"], _BATCH_BYTES):
                ids = encoder.encode(batch["text"][chunk])
                columns = {"ids": ids, "decoded": decoder.decode(ids)}
                yield pa.record_batch({"doc_id": batch["doc_id"][chunk]} | columns)

    schema = extend_schema(docs, ["doc_id"], "ids binary, decoded binary")
    return map_batches(docs.select("doc_id", "text"), encode_and_decode, schema)
