"""Find approximate matches of benchmark passages in documents using q-gram filtering.

If a passage of m characters occurs with at most k edits, then at least m + 1 - q(k + 1) of its
q-grams occur unchanged, on at most k + 1 adjacent diagonals (the q-gram lemma). Shared q-grams are
therefore counted in overlapping bands of diagonals, and only bands that reach this threshold are
aligned. The filter has no false negatives (Rasmussen, Stoye and Myers, 2006).

The benchmark is broadcast in blocks of bounded size, and the corpus is never shuffled.
"""

import functools
import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plylake.llm.arrays import to_list_array, borders, expand_group_indices, runs
from plylake.llm.frames import wrap_rows_in_struct
from plylake.llm.texts import make_text_udf
from plylake.scratch import ScratchDir

_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint>>"
)

_SPACE = ord(" ")
_TEXT_SEPARATOR = sys.maxunicode + 1
# Code point ranges of scripts written without spaces: Thai to Myanmar, Khmer, Chinese and Japanese.
_UNSPACED_SCRIPT_BOUNDS = np.array(
    [0x0E00, 0x10A0, 0x1780, 0x1800, 0x2E80, 0xA000, 0x20000, 0x40000]
)
_QGRAM_HASH_MULTIPLIER = 0x9E3779B1
_BUCKET_BITS = 22
_STRETCH_CHARS = 1 << 16
_MAX_HITS = 1 << 19
_BANDS_AT_ONCE = 4096


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for detecting a leak, with lengths measured in characters of normalized text.

    Each item is split into passages of `passage_chars`, one every `stride_chars`; a shorter item is
    a single passage. A match may have up to `edit_percent` edits, capped so that at least one
    q-gram is guaranteed to remain intact.

    Items shorter than `min_item_chars` would match by chance if edits were allowed, so they must
    match exactly and on word boundaries. A short single-word item must match the entire text. In
    scripts written without spaces, every character counts as a word.
    """

    passage_chars: int = 80
    stride_chars: int = 20
    edit_percent: int = 10
    min_item_chars: int = 32
    q: int = 8


@functools.cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table that lowercases alphanumeric code points and maps the rest to spaces."""
    characters = map(chr, range(sys.maxunicode + 1))
    normalized = (
        ord(char.lower()[0]) if char.isalnum() else _SPACE for char in characters
    )
    return np.fromiter(normalized, np.uint32)


def normalize_texts(
    texts: list[str | None],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalize texts to lowercase alphanumeric tokens, each followed by a single space.

    Returns the concatenated code points, the length of each normalized text, and each code point's
    offset in its original text.
    """
    padded = [f"{text or ''} " for text in texts]
    codes = _build_normalization_table()[
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    ]
    in_word = codes != _SPACE
    keep_idx = np.flatnonzero(in_word | np.roll(in_word, 1))
    offsets = borders([len(text) for text in padded])
    sizes = np.diff(np.searchsorted(keep_idx, offsets))
    return codes[keep_idx], sizes, keep_idx - np.repeat(offsets[:-1], sizes)


def _hash_qgrams(codes: np.ndarray, q: int) -> np.ndarray:
    """Hash each q-gram to a bucket. Collisions only add false positives that alignment rejects."""
    hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + len(hashes)]
        hashes *= _QGRAM_HASH_MULTIPLIER
    return hashes >> (32 - _BUCKET_BITS)


def _is_spaced_letter(codes: np.ndarray) -> np.ndarray:
    is_unspaced = np.searchsorted(_UNSPACED_SCRIPT_BOUNDS, codes, side="right") % 2 == 1
    return (codes != _SPACE) & (codes != _TEXT_SEPARATOR) & ~is_unspaced


class PassageIndex:
    """Inverted q-gram index over the passages of benchmark items with at least q characters."""

    def __init__(
        self, item_ids: pa.Array, texts: list[str | None], tolerance: MatchTolerance
    ):
        self._item_ids = item_ids
        self._q = tolerance.q
        width = tolerance.passage_chars
        codes, sizes, _ = normalize_texts(texts)
        stride = tolerance.stride_chars
        lengths = sizes - 1
        num_passages = 1 + -(-np.maximum(lengths - width, 0) // stride)
        self._item, idx_in_item = expand_group_indices(
            num_passages * (lengths >= self._q)
        )
        self._length = np.minimum(lengths[self._item], width)
        offset = np.minimum(idx_in_item * stride, lengths[self._item] - self._length)
        self._codes = np.pad(codes, (0, width))
        self._start = borders(sizes)[self._item] + offset

        self._is_short = lengths[self._item] < tolerance.min_item_chars
        cum_word_breaks = borders(~_is_spaced_letter(codes))
        has_no_breaks = (
            cum_word_breaks[self._start + self._length] == cum_word_breaks[self._start]
        )
        self._is_word = self._is_short & (has_no_breaks | (self._length == 1))

        max_edits = ~self._is_short * self._length * tolerance.edit_percent // 100
        self._edits = np.minimum(max_edits, self._length // self._q - 1)
        self._needed = self._length + 1 - self._q * (self._edits + 1)
        self._slack = int(self._edits.max(initial=0))
        # A band spans two adjacent cells of this width, so any k + 1 adjacent diagonals fit in one.
        self._cell = 1 << self._slack.bit_length()
        self._reach = width + 2 * (self._cell + self._slack)

        passage, qgram_pos = expand_group_indices(self._length - self._q + 1)
        buckets = _hash_qgrams(codes, self._q)[self._start[passage] + qgram_pos]
        order = np.argsort(buckets)
        self._grams = (
            buckets[order],
            passage[order].astype(np.int32),
            qgram_pos[order].astype(np.int32),
        )

    @functools.cached_property
    def _directory(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of non-empty buckets and each bucket's offset into the sorted q-grams."""
        buckets = self._grams[0]
        occupied = np.zeros(1 << _BUCKET_BITS, bool)
        offsets = np.zeros(1 + 2**_BUCKET_BITS, np.int32)
        occupied[buckets] = True
        np.add.at(offsets, buckets + 1, 1)
        return occupied, np.cumsum(offsets, dtype=np.int32, out=offsets)

    def _bands(self, buckets: np.ndarray, low: int, high: int) -> Iterator[np.ndarray]:
        """Yield (passage, first diagonal) for bands in [low, high) that reach the q-gram threshold.

        To limit memory use, a range with too many hits is split into two overlapping halves.
        """
        occupied, offsets = self._directory
        positions = np.flatnonzero(occupied[buckets[low:high]])
        starts = offsets[buckets[low + positions]]
        sizes = offsets[buckets[low + positions] + 1] - starts
        if sizes.sum() > _MAX_HITS and high - low > 4 * self._reach:
            middle = (low + high) // 2
            yield from self._bands(buckets, low, middle + self._reach)
            yield from self._bands(buckets, middle, high)
            return
        _, passage, qgram_pos = self._grams
        hit_idx = np.repeat(starts - borders(sizes)[:-1], sizes) + np.arange(
            sizes.sum()
        )
        num_cells = (high - low + 2 * self._reach) // self._cell
        cell = (
            np.repeat(positions + self._reach, sizes) - qgram_pos[hit_idx]
        ) // self._cell
        keys = np.sort(cell + passage[hit_idx] * np.int64(num_cells))
        run_starts, counts = runs(keys)
        keys = keys[run_starts]
        counts[:-1] += counts[1:] * (np.diff(keys) == 1)
        candidates, cell = np.divmod(
            keys[counts >= self._needed[keys // num_cells]], num_cells
        )
        yield np.stack([candidates, low + cell * self._cell - self._reach])

    def _align(
        self, codes: np.ndarray, passage: np.ndarray, diagonal: np.ndarray
    ) -> np.ndarray:
        """Return (passage, start, end, edits) for each band's best alignment within the edit limit.

        The computation is vectorized across bands and advances one passage character at a time.
        Scores are encoded as edits * num_lanes + start_lane, so taking the minimum also propagates
        the start position.
        """
        num_lanes = 2 * (self._cell + self._slack)
        lane = np.arange(num_lanes, dtype=np.int32)
        origin = diagonal - self._slack
        scores = np.tile(lane, (len(passage), 1))
        windows = np.lib.stride_tricks.sliding_window_view(codes, num_lanes)
        matches, pos = [np.zeros((4, 0), np.int64)], 0
        while len(passage):
            is_mismatch = (
                windows[origin + pos] != self._codes[self._start[passage] + pos, None]
            )
            deletion_scores = scores[:, 1:] + num_lanes
            scores += is_mismatch * np.int32(num_lanes)
            np.minimum(scores[:, :-1], deletion_scores, out=scores[:, :-1])
            scores = (
                np.minimum.accumulate(scores - lane * num_lanes, axis=1)
                + lane * num_lanes
            )
            pos += 1
            edits, start_lane = np.divmod(scores.min(axis=1), num_lanes)
            within_limit = edits <= self._edits[passage]
            is_complete = within_limit & (self._length[passage] == pos)
            if is_complete.any():
                ends = origin + pos + scores.argmin(axis=1)
                matches.append(
                    np.stack([passage, origin + start_lane, ends, edits])[
                        :, is_complete
                    ]
                )
            passage, origin, scores = (
                x[within_limit & ~is_complete] for x in (passage, origin, scores)
            )
        return np.hstack(matches)

    def _stands_alone(self, codes: np.ndarray, matches: np.ndarray) -> np.ndarray:
        """Return whether each match meets the word-boundary and whole-text rules of short items."""
        passage, start, end, _ = matches
        starts_in_word, ends_in_word = (
            _is_spaced_letter(codes[pos - 1]) & _is_spaced_letter(codes[pos])
            for pos in (start, end)
        )
        has_valid_bounds = ~self._is_short[passage] | ~(starts_in_word | ends_in_word)
        is_whole_text = (codes[start - 1] == _TEXT_SEPARATOR) & (
            codes[end + 1] == _TEXT_SEPARATOR
        )
        return np.where(self._is_word[passage], is_whole_text, has_valid_bounds)

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark items found in each text, in the format of `with_leaks`."""
        normalized, sizes, original_pos = normalize_texts(texts.to_pylist())
        # Pad between texts so that no alignment within the edit limit can span two of them.
        offsets = borders(sizes)
        codes = np.insert(normalized, np.repeat(offsets, self._reach), _TEXT_SEPARATOR)
        padded_offsets = offsets + self._reach * np.arange(1, len(offsets) + 1)
        buckets = _hash_qgrams(codes, self._q)
        matches = [np.zeros((4, 0), np.int64)]
        for low in range(0, len(buckets), _STRETCH_CHARS):
            for bands in self._bands(buckets, low, low + _STRETCH_CHARS + self._reach):
                for batch_start in range(0, bands.shape[1], _BANDS_AT_ONCE):
                    matches.append(
                        self._align(
                            codes, *bands[:, batch_start : batch_start + _BANDS_AT_ONCE]
                        )
                    )
        matches = np.hstack(matches)
        passage, start, end, edits = matches[:, self._stands_alone(codes, matches)]

        text_idx = np.searchsorted(padded_offsets, (start + end) // 2, side="right") - 1
        start, last = (
            original_pos[
                offsets[text_idx]
                + np.clip(pos - padded_offsets[text_idx], 0, sizes[text_idx] - 2)
            ]
            for pos in (start, end - 1)
        )
        order = np.lexsort((self._item[passage], text_idx))
        text_idx, item_idx = text_idx[order], self._item[passage][order]
        run_starts, _ = runs(text_idx, item_idx)
        fields = {
            "item_id": self._item_ids.take(item_idx[run_starts]),
            "start": np.minimum.reduceat(start[order], run_starts),
            "end": np.maximum.reduceat(last[order], run_starts) + 1,
            "edits": np.minimum.reduceat(edits[order], run_starts),
        }
        leaks = pa.record_batch(fields).to_struct_array()
        return to_list_array(
            leaks, np.bincount(text_idx[run_starts], minlength=len(texts))
        )


def _split_benchmark(benchmark: DataFrame, block_chars: int) -> Iterator[pa.Table]:
    """Deduplicate the items and hash-partition them into blocks of up to about `block_chars`."""
    items = benchmark.selectExpr("bigint(item_id) AS item_id", "text").distinct()
    total_chars = items.selectExpr("coalesce(sum(length(text)), 0)").first()[0]
    num_blocks = max(1, math.ceil(total_chars / block_chars))
    for block in range(num_blocks):
        yield items.where(
            f"pmod(xxhash64(item_id, text), {num_blocks}) = {block}"
        ).toArrow()


def _find_block_leaks(
    spark: SparkSession, items: pa.Table, tolerance: MatchTolerance
) -> Column:
    """Return a column of the leaks found in `row.text` for one block of benchmark items.

    Items shorter than a q-gram are indexed separately, using the largest power of two that fits.
    """
    lengths = normalize_texts(items["text"].to_pylist())[1] - 1
    q_per_item = 2 ** np.log2(lengths.clip(1)).astype(int)
    q_per_item[(lengths < 1) | (lengths >= tolerance.q)] = tolerance.q

    def build_leaks_column(q: int) -> Column:
        subset = items.filter(q_per_item == q)
        ids = subset["item_id"].combine_chunks()
        texts = subset["text"].to_pylist()
        index = spark.sparkContext.broadcast(
            PassageIndex(ids, texts, replace(tolerance, q=q))
        )
        return make_text_udf(
            spark, lambda batch: index.value.leaks(batch), _LEAKS_SCHEMA
        )("row.text")

    return F.concat(
        *map(build_leaks_column, sorted({tolerance.q, *q_per_item.tolist()}))
    )


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = 1_000_000,
) -> DataFrame:
    """Return (row, leaks): each input row as a struct, with the benchmark items found in its text.

    An item leaks if any of its passages matches, ignoring case, punctuation and whitespace. Each
    leak has the `item_id`, the code point range [start, end) covering the matched passages, and the
    minimum number of `edits` among them. Null or empty texts have no leaks, null or empty items are
    skipped, and duplicate items count once. Every row of `docs` gets its own result, regardless of
    its doc_id.

    Each `block_chars` of benchmark text costs one pass over the corpus and about 70 MB per task.
    """
    spark = docs.sparkSession
    scratch = ScratchDir(spark, "leaks")
    rows = wrap_rows_in_struct(docs)
    leak_cols = (
        _find_block_leaks(spark, items, tolerance)
        for items in _split_benchmark(benchmark, block_chars)
    )
    result = rows.withColumn("leaks", next(leak_cols))
    join_key = F.struct("row.doc_id", F.xxhash64("row.text").alias("text_hash")).alias(
        "key"
    )
    extra_leak_dfs = [
        scratch.keep(
            rows.select(join_key, leak_col.alias("found")).select(
                "key", F.explode("found")
            )
        )
        for leak_col in leak_cols
    ]
    if extra_leak_dfs:
        leaks_by_key = functools.reduce(DataFrame.union, extra_leak_dfs).groupBy("key")
        result = (
            result.select("*", join_key)
            .join(leaks_by_key.agg(F.collect_set("col").alias("more")), "key", "left")
            .selectExpr("row", "concat(leaks, coalesce(more, array())) AS leaks")
        )
    return result.withColumn("leaks", F.sort_array("leaks"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return the rows of `docs` in which `with_leaks` finds no benchmark items."""
    return (
        with_leaks(docs, benchmark, tolerance).where("size(leaks) = 0").select("row.*")
    )
