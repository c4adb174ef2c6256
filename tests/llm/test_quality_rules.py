import collections

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plylake.llm import quality_rules, queries
from plylake.llm.measures import compute_counts
from plylake.llm.quality_rules import FenceConfig, OutlierRule
from plylake.llm.texts import TextBuffer
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows, read_rows

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = collections.Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


TEXT_FRAGMENTS = [
    "a ",
    "a ",
    "a b c d e ",
    "\n",
    "\n",
    "é😀",
    "#|",
    "\r",
    "\x00",
    "\u00a0",
    "over-8-bytes",
]


@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_counts_match_python_reference(texts):
    counts = compute_counts(TextBuffer(pa.array(texts, pa.string())))
    actual = zip(*(counts[metric] for metric in BASE_METRICS), strict=True)
    assert list(actual) == list(map(plain_counts, texts))


def make_table_row(seed: object) -> str:
    return random_text(60, seed).replace(" ", "| ")


def test_thresholds_adapt_to_language_and_source(spark):
    docs = [(n, random_text(60, n), "en", "essays") for n in range(600)]
    docs += [(600 + n, make_table_row(n), "en", "tables") for n in range(60)]
    docs += [(700 + n, make_table_row(n), None, None) for n in range(60)]
    group_keys = [
        ("en", "tables"),
        ("en", "essays"),
        ("en", "rare"),
        (None, "rare"),
        ("xx", "rare"),
    ]
    docs += [
        (1000 + n, make_table_row("probe"), *group_key)
        for n, group_key in enumerate(group_keys)
    ]
    result_df = quality_rules.evaluate_quality(documents(spark, docs))
    assert rows(result_df.where("NOT kept"), "doc_id", "broken_rules") == [
        (doc_id, ("symbol_share",)) for doc_id in (1001, 1002, 1004)
    ]


def test_source_results_are_robust_to_empty_texts_and_one_extra_document(spark):
    docs = [(n, random_text(60, n), "en", "essays") for n in range(600)]
    docs += [(n, random_text(60, n), "en", "with gaps") for n in range(100)]
    docs += [(-1, text, "en", "with gaps") for text in (None, "") * 200]
    docs += [
        (n, make_table_row(n), "en", f"{size} tables")
        for size in (49, 50)
        for n in range(size)
    ]
    result_df = quality_rules.evaluate_quality(documents(spark, docs))
    assert rows(result_df.where("NOT kept"), "doc_id") == [(-1,)] * 400


def test_merged_sketches_estimate_quartiles_within_one_percent(spark):
    texts = [" ".join(["w" * (3 + n % 40)] * 5 + ["ab"] * (n % 7)) for n in range(401)]
    sketches = [
        quality_rules.build_quantile_sketches(
            quality_rules.with_text_counts(documents(spark, batch))
        )
        for batch in (texts[:150], texts[150:])
    ]
    quartile_config = FenceConfig(
        (OutlierRule("word_length", 0, two_sided=True),), reach=0
    )
    limits = (
        quality_rules.compute_thresholds(
            sketches[0].union(sketches[1]), quartile_config
        )
        .first()
        .limits
    )
    exact_quartiles = np.quantile(
        [np.mean(list(map(len, text.split()))) for text in texts], [0.25, 0.75]
    )
    assert list(limits.word_length) == pytest.approx(exact_quartiles, rel=0.01)


def test_handles_edge_case_rows(spark):
    phrase = random_text(15, "repeat")
    docs = [
        *[
            (1, None),
            (2, ""),
            (3, random_text(19, 1)),
            (4, random_text(20, 1)),
            (4, random_text(20, 1)),
        ],
        *[(None, random_text(40, 2)), (5, random_text(200_000, 3)), (6, "x" * 500_000)],
        *[
            (7, f"{phrase} {random_text(70, 4)} {phrase}"),
            (8, f"{phrase} {random_text(69, 4)} {phrase}"),
        ],
    ]
    input_df = with_conflicting_columns(documents(spark, docs))
    result = quality_rules.evaluate_quality(input_df).toArrow()
    assert rows(result, "doc_id", *BASE_METRICS) == rows(
        [(doc_id, *plain_counts(text)) for doc_id, text in docs]
    )
    assert [
        doc_id for doc_id, failed in rows(result, "doc_id", "base_failed") if failed
    ] == [1, 2, 3, 6, 8]
    filtered_df = quality_rules.drop_low_quality(input_df)
    assert rows(filtered_df, "doc_id") == [(4,), (4,), (5,), (7,), (None,)]
    assert_columns_preserved(filtered_df, input_df)


def test_query_rejects_low_quality_and_keeps_high_quality_documents(spark, medium_dir):
    result = queries.adaptive_quality_rules(spark, medium_dir).toArrow()
    docs = read_rows(medium_dir, "documents")
    assert rows(result, "doc_id", *BASE_METRICS) == rows(
        [(row["doc_id"], *plain_counts(row["text"])) for row in docs]
    )
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")}
    base_passed_rows = [row for row in result.to_pylist() if not row["base_failed"]]
    for label, expected_keep_rate in ((0, 0), (1, 1)):
        kept_flags = [
            row["kept"]
            for row in base_passed_rows
            if labels.get(row["doc_id"]) == label
        ]
        assert np.mean(kept_flags) == pytest.approx(expected_keep_rate, abs=0.01)
