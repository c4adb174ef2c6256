import collections
import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plylake.llm import cutting_stock, packing, queries, tokens
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import rows, read_rows

TOKENIZER_JSON = tokens.read_tokenizer()
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
TEXT_FRAGMENTS = [
    *[" ", " ", "\n", "\t", "\r", ".", ",", "'s", "'", "word", "Word", "é", "😀"],
    *["12", "\x1c", "\x00", "<|endoftext|>"],
    *["\u00a0", "\u0085", "\u1680", "\u2003", "\u2028", "\u3000", "\ufeff"],
]


def plain_ids(text: str | None) -> list[int]:
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    token_ids, token_counts = tokens.word_encoder(TOKENIZER_JSON).encode(
        pa.array(texts, pa.string())
    )
    expected = list(map(plain_ids, texts))
    assert token_counts.tolist() == list(map(len, expected))
    assert token_ids.tolist() == list(itertools.chain(*expected))


def test_encoder_is_correct_when_word_cache_overflows():
    encoder = tokens.CachedWordEncoder(TOKENIZER_JSON, slots=64)
    for seed in range(30):
        text = f"{random_text(200, seed % 7)} {'long' * seed}"
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


@given(st.lists(st.floats(-1, 1), min_size=6, max_size=6).map(np.array))
def test_knapsack_finds_optimal_pattern(prices):
    sizes = np.arange(1, 7)
    patterns = np.array(
        list(itertools.product(*(range(6 // size + 1) for size in sizes)))
    )
    best_pattern = cutting_stock.find_best_pattern(prices)
    assert best_pattern @ sizes <= 6
    assert best_pattern @ prices == pytest.approx(
        (patterns[patterns @ sizes <= 6] @ prices).max()
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=24)
)
def test_plan_satisfies_demand_exactly(demand):
    plan = cutting_stock.solve_cutting_stock(np.array(demand))
    assert all(
        0 < pattern @ np.arange(1, len(demand) + 1) <= len(demand)
        for pattern, _ in plan
    )
    assert np.all(sum(pattern * count for pattern, count in plan) == np.array(demand))


def test_plan_is_optimal_where_first_fit_decreasing_is_not():
    demand = np.zeros(100, int)
    demand[[50, 26, 25, 22]] = 600, 600, 600, 1200
    assert sum(count for _, count in cutting_stock.solve_cutting_stock(demand)) == 900


def assert_contiguous(chunks: list[dict], context_length: int) -> int:
    sequence_lengths = collections.Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert max(sequence_lengths.values()) <= context_length and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_edge_case_rows_round_trip_through_sequences(spark):
    docs = [
        (1, None),
        (2, ""),
        (3, " a" * 99),
        (4, " a" * 100),
        (5, random_text(40_000, 1)),
    ]
    docs += [
        (6, random_text(9, 2)),
        (6, random_text(9, 2)),
        (None, "no id"),
        (7, "x" * 20_000),
    ]
    packed_df = packing.pack(
        with_conflicting_columns(documents(spark, docs)), context=100
    )
    chunks = packed_df.toArrow().to_pylist()
    assert_contiguous(chunks, 100)
    sequences = {}
    for sequence_id, lengths, ids in rows(
        packing.assemble_sequences(packed_df, 100, pad_id=7)
    ):
        sequences[sequence_id], n_tokens = np.frombuffer(ids, "<u4").tolist(), sum(
            lengths
        )
        assert sequences[sequence_id][n_tokens:] == [7] * (
            0 if n_tokens.bit_count() == 1 else 100 - n_tokens
        )
    actual = [
        (
            chunk["doc_id"],
            chunk["start"],
            sequences[chunk["sequence_id"]][chunk["offset"] :][: chunk["length"]],
        )
        for chunk in chunks
    ]
    tokenized = [(doc_id, [*plain_ids(text), 0]) for doc_id, text in docs]
    expected = [
        (doc_id, pos, ids[pos : pos + 100])
        for doc_id, ids in tokenized
        for pos in range(0, len(ids), 100)
    ]
    assert rows(actual) == rows(expected)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 3, 200]), min_size=1, max_size=24).map(
        np.array
    ),
    st.sampled_from([3, 7, 24]),
    st.sampled_from([0, 1, 20, 100]),
)
def test_layout_is_contiguous_with_bounded_padding(
    histogram, num_size_classes, padding_percent
):
    capacity = len(histogram)
    sizes = np.repeat(np.arange(1, len(histogram) + 1), histogram)
    bases = cutting_stock.BinLayout(
        histogram, num_size_classes, padding_percent
    ).positions(np.arange(len(sizes)))
    offsets, positions = collections.Counter(), []
    for base, size in zip(bases.tolist(), sizes.tolist(), strict=True):
        positions += range(base + offsets[base], base + offsets[base] + size)
        offsets[base] += size
        assert padding_percent < 100 or (
            base % capacity == 0 and offsets[base] <= capacity
        )
    bin_loads = collections.Counter(pos // capacity for pos in positions)
    assert sorted(positions) == [
        n * capacity + offset
        for n in range(len(bin_loads))
        for offset in range(bin_loads[n])
    ]
    padding = capacity * len(bin_loads) - len(positions)
    assert padding < capacity or 100 * padding <= padding_percent * capacity * len(
        bin_loads
    )


def test_duplicates_over_half_context_length_are_split_instead_of_padded(spark):
    long_text = TOKENIZER.decode(plain_ids(random_text(90, 1))[:59])
    short_text = "a few words"
    docs_df = documents(spark, [long_text] * 300 + [short_text] * 20 + [None])
    unsplit_chunks = (
        packing.pack(docs_df, context=100, padding_percent=100).toArrow().to_pylist()
    )
    assert (len(unsplit_chunks), assert_contiguous(unsplit_chunks, 100)) == (321, 300)

    chunks = packing.pack(docs_df, context=100).toArrow().to_pylist()
    tokens_by_doc = [[] for _ in range(321)]
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        doc_tokens = tokens_by_doc[chunk["doc_id"]]
        assert (chunk["start"], 4 * chunk["length"]) == (
            len(doc_tokens),
            len(chunk["ids"]),
        )
        doc_tokens += np.frombuffer(chunk["ids"], "<u4").tolist()
    assert tokens_by_doc == [
        [*plain_ids(text), 0] for text in [long_text] * 300 + [short_text] * 20 + [None]
    ]
    assert sum(map(len, tokens_by_doc)) >= 99 * assert_contiguous(chunks, 100)


def test_query_packs_every_token_with_little_padding(spark, medium_dir):
    chunks = queries.cutting_stock_packing(spark, medium_dir).toArrow().to_pylist()
    tokens_by_doc = {
        row["doc_id"]: [*plain_ids(row["text"]), 0]
        for row in read_rows(medium_dir, "documents")
    }
    packed_counts = collections.Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        doc_tokens = tokens_by_doc[chunk["doc_id"]]
        assert (chunk["start"], chunk["doc_tokens"]) == (
            packed_counts[chunk["doc_id"]],
            len(doc_tokens),
        )
        packed_counts[chunk["doc_id"]] += chunk["length"]
        chunk_tokens = np.array(
            doc_tokens[chunk["start"] : packed_counts[chunk["doc_id"]]], "<u4"
        )
        assert chunk["ids_crc32"] == zlib.crc32(chunk_tokens)
    assert packed_counts == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in tokens_by_doc.items()
    }
    assert packed_counts.total() > 0.99 * 1024 * assert_contiguous(chunks, 1024)


def test_short_chunks_are_all_packed_by_cutting_patterns():
    short_hist = np.zeros(1024, np.int64)
    uniform_hist = np.full(1024, 100)
    short_hist[20:120] = 1000
    assert cutting_stock.choose_num_size_classes(uniform_hist, 256, 1) == 256
    layout = cutting_stock.BinLayout(
        short_hist, cutting_stock.choose_num_size_classes(short_hist, 256, 1), 1
    )
    assert not (layout.positions(np.arange(short_hist.sum())) % 1024).any()


def test_empty_input_produces_no_sequences(spark):
    assert (
        packing.assemble_sequences(packing.pack(documents(spark, []))).collect() == []
    )
