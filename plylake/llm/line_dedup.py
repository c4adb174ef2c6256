"""Deduplicate lines across documents, using two Bloom filters to reduce the shuffle.

The seen-once filter holds the bits set by any line, and the seen-twice filter those set at least
twice. A duplicate line has all its bits in the seen-twice filter, so only lines that pass it are
shuffled. These candidates are confirmed by the SHA-256 of their key, and the document with the
smallest doc_id keeps the line.

Both are blocked Bloom filters: a line sets one bit in each byte of one 32-bit word. They grow with
the corpus and are never materialized on a single node: tasks emit only the words they update, and
each segment is merged by its own task. Only a seen-twice word with a bit set in every byte can
indicate a duplicate. Those words are folded into the broadcast filter, so its size scales with the
number of distinct duplicate lines rather than the total line count.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plylake.llm.arrays import to_list_array, expand_group_indices, runs
from plylake.llm.frames import (
    ShuffleCodec,
    wrap_rows_in_struct,
    join_salted,
    materialize_decisions,
    let,
)
from plylake.llm.texts import TextBuffer, iter_slices, make_text_udf
from plylake.runtime import Batches, map_batches
from plylake.scratch import ScratchDir

MAX_FILTER_BYTES = 128 << 20

_WORD_BYTES = 4
_WORDS_PER_LINE = 4
_SEGMENT_WORDS = 1 << 20
_PAGE_WORDS = 1 << 14
_FILTER_WORD_CODEC = ShuffleCodec(word=np.uint32, once=np.uint32, twice=np.uint32)


def _compute_line_keys(
    texts: pa.Array, min_chars: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the text index, line number and normalized key for keys of at least `min_chars`."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    is_long_enough = pc.utf8_length(keys).to_numpy() >= min_chars
    text_idx, line_numbers = expand_group_indices(lines.value_lengths().to_numpy())
    return (
        text_idx[is_long_enough],
        line_numbers[is_long_enough],
        keys.filter(is_long_enough),
    )


def _compute_filter_bits(
    keys: pa.Array, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask in a filter of `num_words` words."""
    buffer = TextBuffer(keys)
    hashes = buffer.hashes(buffer.lines)
    bits = [
        np.uint64(1 << 8 * byte) << (hashes >> 3 * byte & 7)
        for byte in range(_WORD_BYTES)
    ]
    return (hashes >> 3 * _WORD_BYTES) % num_words, np.bitwise_or.reduce(bits).astype(
        np.uint32
    )


@dataclass(frozen=True)
class _FoldedBloomFilter:
    """A Bloom filter of `words` words, each ORed into `folded` at its index modulo len(`folded`)."""

    words: int
    folded: np.ndarray

    def may_hold(self, keys: pa.Array) -> np.ndarray:
        word_idx, bits = _compute_filter_bits(keys, self.words)
        return self.folded[word_idx % len(self.folded)] & bits == bits


def _merge_filter_words(
    word_idx: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge entries with the same word index pairwise. A bit set in both counts as seen twice."""
    order = np.argsort(word_idx)
    once, twice = once[order], twice[order]
    starts, sizes = runs(word_idx[order])
    while len(once) > len(starts):
        is_odd = expand_group_indices(sizes)[1] % 2 == 1
        right = np.flatnonzero(is_odd)
        twice[right - 1] |= twice[right] | (once[right - 1] & once[right])
        once[right - 1] |= once[right]
        once = once[~is_odd]
        twice = twice[~is_odd]
        sizes = (sizes + 1) // 2
    return word_idx[order[starts]], once, twice


def _merge_segment(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Batches:
    """Merge one segment and yield (word, bits) for seen-twice words with a bit set in every byte."""
    seen_once, seen_twice = np.zeros((2, _SEGMENT_WORDS), np.uint32)
    for batch in batches:
        word_idx, once, twice = _merge_filter_words(*_FILTER_WORD_CODEC.unpack(batch))
        seen_twice[word_idx] |= twice | (seen_once[word_idx] & once)
        seen_once[word_idx] |= once
    word_idx = np.flatnonzero(seen_twice)
    word_idx = word_idx[
        seen_twice[word_idx].view(np.uint8).reshape(-1, _WORD_BYTES).all(axis=1)
    ]
    segment_offset = key[0].as_py() * _SEGMENT_WORDS
    yield pa.record_batch(
        {"word": segment_offset + word_idx, "bits": seen_twice[word_idx].view(np.int32)}
    )


def _merge_page(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Batches:
    page = np.zeros(_PAGE_WORDS, np.int32)
    for batch in batches:
        np.bitwise_or.at(
            page, batch["word"].to_numpy() % _PAGE_WORDS, batch["bits"].to_numpy()
        )
    yield pa.record_batch({"page": [key[0].as_py()], "bits": [page.tobytes()]})


def _fold_filter(words_df: DataFrame, max_bytes: int) -> np.ndarray:
    """Fold (word, bits) rows by page into a filter of one word per row, capped at `max_bytes`."""
    with ScratchDir(words_df.sparkSession, "filter-words") as scratch:
        words_df, metrics = scratch.keep_measured(words_df)
        num_pages = max(
            1, math.ceil(min(metrics["rows"], max_bytes / _WORD_BYTES) / _PAGE_WORDS)
        )
        pages_df = (
            words_df.withColumn("page", F.expr(f"word div {_PAGE_WORDS} % {num_pages}"))
            .groupBy("page")
            .applyInArrow(_merge_page, "page bigint, bits binary")
        )
        folded = np.zeros((num_pages, _PAGE_WORDS), np.uint32)
        for page, bits in pages_df.collect():
            folded[page] = np.frombuffer(bits, np.uint32)
    return folded.ravel()


def _build_duplicate_filter(
    texts_df: DataFrame, min_chars: int, max_bytes: int
) -> _FoldedBloomFilter:
    """Build the seen-twice filter, sized for the line count and folded to at most `max_bytes`."""
    line_count_sql = "coalesce(sum(octet_length(text) - octet_length(replace(text, '\\n', '')) + 1), 0)"
    num_lines = texts_df.selectExpr(line_count_sql).first()[0]
    num_segments = max(1, math.ceil(num_lines * _WORDS_PER_LINE / _SEGMENT_WORDS))

    def emit_filter_words(batches: Batches) -> Batches:
        for batch in batches:
            key_arrays = (
                _compute_line_keys(batch["text"][part], min_chars)[2]
                for part in iter_slices(batch["text"])
            )
            entries = [
                _compute_filter_bits(keys, num_segments * _SEGMENT_WORDS)
                for keys in key_arrays
            ]
            word_idx, bits = map(np.concatenate, zip(*entries, strict=True))
            word_idx, once, twice = _merge_filter_words(
                word_idx, bits, np.zeros_like(bits)
            )
            yield _FILTER_WORD_CODEC.pack(
                word_idx // _SEGMENT_WORDS, word_idx % _SEGMENT_WORDS, once, twice
            )

    words_df = (
        map_batches(
            texts_df.select("text"), emit_filter_words, _FILTER_WORD_CODEC.schema
        )
        .groupBy("block")
        .applyInArrow(_merge_segment, "word bigint, bits int")
    )
    return _FoldedBloomFilter(
        num_segments * _SEGMENT_WORDS, _fold_filter(words_df, max_bytes)
    )


def suspected_lines(
    docs: DataFrame, min_chars: int = 10, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return (doc_id, text_hash, line, digest) for every candidate duplicate line.

    All duplicates are included, with a false positive rate of about 1 in 400. The broadcast filter
    uses four bytes per distinct duplicate line, in 64 KB pages, up to `max_filter_bytes`. Beyond
    that the false positive rate rises, which does not affect the deduplication result.
    """
    spark = docs.sparkSession
    texts_df = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    seen_twice = spark.sparkContext.broadcast(
        _build_duplicate_filter(texts_df, min_chars, max_filter_bytes)
    )

    def find_candidates(texts: pa.Array) -> pa.Array:
        text_idx, line_numbers, keys = _compute_line_keys(texts, min_chars)
        is_candidate = seen_twice.value.may_hold(keys)
        fields = [
            line_numbers[is_candidate].astype(np.int32),
            keys.filter(is_candidate),
        ]
        candidates = pa.StructArray.from_arrays(fields, ["line", "key"])
        return to_list_array(
            candidates, np.bincount(text_idx[is_candidate], minlength=len(texts))
        )

    candidates_udf = make_text_udf(
        spark, find_candidates, "array<struct<line: int, key: string>>"
    )
    return (
        texts_df.select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            candidates_udf("text").alias("found"),
        )
        .select("doc_id", "text_hash", F.inline("found"))
        .selectExpr("doc_id", "text_hash", "line", "unhex(sha2(key, 256)) AS digest")
    )


def _remove_lines(lines: Column, dropped_indices: Column) -> Column:
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
    )
    return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")


def _deduplicate_rows(
    docs: DataFrame, min_chars: int, max_filter_bytes: int
) -> DataFrame:
    """Return each input row as a `row` struct, along with its n_dropped and kept_text."""
    with ScratchDir(docs.sparkSession, "suspected-lines") as scratch:
        candidates_df = scratch.keep(suspected_lines(docs, min_chars, max_filter_bytes))
        owners_df = (
            candidates_df.groupBy("digest")
            .agg(F.expr("min(doc_id) AS owner"), F.expr("max(doc_id) AS last"))
            .where("owner < last")
        )
        dropped_lines_df, _ = materialize_decisions(
            join_salted(candidates_df, owners_df, "digest", "doc_id", "inner")
            .where("doc_id != owner")
            .groupBy("doc_id", "text_hash")
            .agg(F.collect_set("line").alias("dropped")),
            row_bytes="40 + 4 * size(dropped)",
        )
    rows_df = wrap_rows_in_struct(docs).selectExpr(
        "row", "row.doc_id AS doc_id", "xxhash64(row.text) AS text_hash"
    )
    dropped = F.col("dropped")
    deduped_text = let(
        F.split("row.text", "\n"), lambda lines: _remove_lines(lines, dropped)
    )
    return rows_df.join(dropped_lines_df, ["doc_id", "text_hash"], "left").select(
        "row",
        F.coalesce(F.array_size(dropped), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(dropped.isNull(), F.col("row.text"))
        .otherwise(deduped_text)
        .alias("kept_text"),
    )


def deduplicate_lines(
    docs: DataFrame, min_chars: int = 10, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate lines and return (doc_id, n_lines, n_dropped, kept_text) for every row.

    Lines are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased. If a key of at least `min_chars` code points appears in multiple documents, only the
    document with the smallest doc_id keeps it, including all of its occurrences there.

    A null or empty text counts as one empty line. Rows that share a doc_id are treated as one
    document, but each gets its own output row. Rows with a null doc_id are excluded from matching
    and keep all their lines.
    """
    return _deduplicate_rows(
        docs.select("doc_id", "text"), min_chars, max_filter_bytes
    ).selectExpr(
        "row.doc_id AS doc_id",
        "bigint(size(split(coalesce(row.text, ''), '\\n'))) AS n_lines",
        "n_dropped",
        "coalesce(kept_text, '') AS kept_text",
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 10, min_words: int = 1, min_percent: int = 0
) -> DataFrame:
    """Replace each text with its `deduplicate_lines` result, updating n_chars if present.

    Documents with no lines removed are returned unchanged. Any other document is dropped if it is
    left with fewer than `min_words` words or less than `min_percent` percent of its bytes.
    """
    rows_df = _deduplicate_rows(docs, min_chars, MAX_FILTER_BYTES)
    is_changed = F.col("n_dropped") > 0
    row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_changed, length).otherwise(F.col("row.n_chars"))
        )
    whitespace = r"\x20\x09-\x0D"
    has_min_words = F.col("kept_text").rlike(
        rf"\A(?:[{whitespace}]*+[^{whitespace}]++){{{min_words}}}+"
    )
    has_min_percent = F.expr(
        f"100L * octet_length(kept_text) >= {min_percent}L * octet_length(row.text)"
    )
    return (
        rows_df.where(~is_changed | (has_min_words & has_min_percent))
        .select(row.alias("row"))
        .select("row.*")
    )
