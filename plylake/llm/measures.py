"""Text statistics used by the quality rules and the classifier."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from plylake.llm.texts import (
    TextBuffer,
    find_duplicate_pairs,
    make_text_udf,
    hash_word_ngrams,
)

REPEAT_WINDOW_WORDS = 8

COUNT_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_worded_lines",
    "n_stutters",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)

# Maps each ratio to its (numerator, denominator) count names.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_worded_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
}

# Later entries take precedence. Whitespace and UTF-8 continuation bytes are not counted.
_BYTE_CLASSES = {
    "n_others": bytes(range(256)),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_symbols": b"#*$%&|<>",
    "uncounted": string.whitespace.encode() + bytes(range(0x80, 0xC0)),
}
_BYTE_CLASS_LOOKUP = np.array(
    [
        max(i for i, members in enumerate(_BYTE_CLASSES.values()) if byte in members)
        for byte in range(256)
    ],
    np.uint8,
)


def _count_characters(texts: TextBuffer) -> dict[str, np.ndarray]:
    sizes = np.diff(texts.borders)
    num_classes = len(_BYTE_CLASSES)
    bin_idx = (
        np.repeat(np.arange(len(sizes)) * num_classes, sizes)
        + _BYTE_CLASS_LOOKUP[texts.data]
    )
    histogram = np.bincount(bin_idx, minlength=len(sizes) * num_classes).reshape(
        -1, num_classes
    )
    counts = dict(zip(_BYTE_CLASSES, histogram.T, strict=True))
    return counts | {"word_chars": sizes - counts["uncounted"]}


def _in_repeated_window(word_hashes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    text_idx, window_starts, window_hashes = hash_word_ngrams(
        word_hashes, word_counts, REPEAT_WINDOW_WORDS
    )
    repeat_starts = window_starts[
        np.concatenate(find_duplicate_pairs(text_idx, window_hashes))
    ]
    is_covered = np.zeros(len(word_hashes), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[repeat_starts + offset] = True
    return is_covered


def compute_counts(texts: TextBuffer) -> dict[str, np.ndarray]:
    """Compute the `COUNT_NAMES` statistics for each text. See `text_counts` for definitions."""
    words, lines = texts.words, texts.lines
    hashes = texts.word_hashes
    word_text_idx = words.text
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_text_idx = lines.text[has_words]
    _, duplicates = find_duplicate_pairs(line_text_idx, texts.hashes(lines)[has_words])
    repeats_previous = (np.diff(hashes) == 0) & (np.diff(word_text_idx) == 0)
    text_indices = {
        "n_words": word_text_idx,
        "n_worded_lines": line_text_idx,
        "n_dup_lines": line_text_idx[duplicates],
        "n_repeat_words": word_text_idx[_in_repeated_window(hashes, words.counts)],
        "n_stutters": word_text_idx[1:][repeats_previous],
    }
    counts = {
        name: np.bincount(idx, minlength=len(words.counts))
        for name, idx in text_indices.items()
    }
    return counts | _count_characters(texts)


def text_counts(spark: SparkSession, text: Column | str) -> Column:
    """Return a struct column with the `COUNT_NAMES` fields, all 0 for a null or blank text.

    Words are separated by ASCII whitespace, and word_chars counts their code points. n_symbols
    counts the characters #*$%&|<>, and n_punctuation all other ASCII punctuation. n_dup_lines
    counts non-blank lines that duplicate an earlier line. n_repeat_words counts the words inside
    any repeated eight-word window, and n_stutters the words that equal the previous word.
    """

    def compute_count_structs(texts: pa.Array) -> pa.Array:
        counts = compute_counts(TextBuffer(texts))
        return pa.StructArray.from_arrays(
            [pa.array(counts[name]) for name in COUNT_NAMES], COUNT_NAMES
        )

    fields = ", ".join(f"{name}: bigint" for name in COUNT_NAMES)
    return make_text_udf(spark, compute_count_structs, f"struct<{fields}>")(text)
