"""Vectorised word and line splitting and hashing, operating directly on Arrow's UTF-8 buffers."""

import functools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from plylake.llm.arrays import (
    GOLDEN_GAMMA,
    borders,
    expand_group_indices,
    splitmix64,
    get_bytes_and_offsets,
)
from plylake.runtime import ship_package

SLICE_BYTES = 1 << 18

_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class Spans(NamedTuple):
    """Byte ranges ordered by text, with the number of ranges in each text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


class TextBuffer:
    """A contiguous byte buffer of newline-terminated texts. Null texts are treated as empty."""

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.borders = get_bytes_and_offsets(terminated)

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.diff(np.searchsorted(starts, self.borders)))

    @functools.cached_property
    def words(self) -> Spans:
        """Spans of the words, delimited by ASCII whitespace."""
        is_whitespace = (self.data == 32) | ((self.data >= 9) & (self.data <= 13))
        boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        return self._spans(boundaries[0::2], boundaries[1::2])

    @functools.cached_property
    def lines(self) -> Spans:
        ends = np.flatnonzero(self.data == 10)
        return self._spans(np.append(0, ends + 1)[:-1], ends)

    @functools.cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.words)

    def hashes(self, spans: Spans) -> np.ndarray:
        return hash_spans(self.data, spans.starts, spans.ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading it in eight-byte blocks."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def read_blocks(offsets: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return uint64_view[offsets] & _BYTE_MASKS.take(limits - offsets, mode="clip")

    sizes = ends - starts
    hashes = splitmix64(read_blocks(starts, ends)) + sizes.view(np.uint64)
    long_spans = np.flatnonzero(sizes > 8)
    num_tail_blocks = (sizes[long_spans] - 1) >> 3
    span_idx, block_idx = expand_group_indices(num_tail_blocks)
    tail_blocks = read_blocks(
        starts[long_spans][span_idx] + 8 * (block_idx + 1), ends[long_spans][span_idx]
    )
    salt = (block_idx + 1).view(np.uint64) * GOLDEN_GAMMA
    hashes[long_spans] += np.add.reduceat(
        splitmix64(splitmix64(tail_blocks) ^ salt), borders(num_tail_blocks)[:-1]
    )
    return splitmix64(hashes)


def hash_word_ngrams(
    word_hashes: np.ndarray, word_counts: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first word index and hash of each word n-gram.

    A text shorter than `ngram_size` yields one n-gram of all its words; one with no words yields none.
    """
    padding = ngram_size - 1
    padded = np.zeros(len(word_hashes) + (len(word_counts) + 1) * padding, np.uint64)
    padded[
        np.arange(len(word_hashes))
        + np.repeat(np.arange(len(word_counts)) * padding, word_counts)
    ] = word_hashes
    rolling_hashes = np.zeros(len(padded) - padding, np.uint64)
    for offset in range(ngram_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    text_idx, position = expand_group_indices(
        np.maximum(word_counts - padding, word_counts > 0)
    )
    first_word_idx = borders(word_counts)[text_idx] + position
    return (
        text_idx,
        first_word_idx,
        splitmix64(rolling_hashes[first_word_idx + text_idx * padding]),
    )


def find_duplicate_pairs(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs linking equal hashes within a text. Each array omits one member per group."""
    keys = hashes ^ splitmix64(text_idx)
    order = np.argsort(keys)
    is_duplicate = np.diff(keys[order]) == 0
    return order[:-1][is_duplicate], order[1:][is_duplicate]


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about `target_bytes` to bound memory use."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    split_points = np.flatnonzero(np.diff(borders(lengths)[:-1] // target_bytes)) + 1
    return map(slice, [0, *split_points], [*split_points, len(texts)])


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on slices of the text column and any extra columns."""

    def apply_in_slices(texts: pa.Array, *extra_cols: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in (texts, *extra_cols)))
            for row_slice in iter_slices(texts)
        ]
        return pa.concat_arrays(results)

    ship_package(spark)
    # Mark as nondeterministic so Catalyst does not re-evaluate the UDF for each filter on its result.
    return F.arrow_udf(apply_in_slices, result_type).asNondeterministic()
