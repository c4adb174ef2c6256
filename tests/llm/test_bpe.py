"""Tests byte-level BPE against tiktoken. All texts, including malformed ones, are synthetic."""

import base64
import hashlib
import random
import struct
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plylake.llm import bpe, queries
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import rows, read_rows

BYTE_TOKENS = [bytes([value]) for value in range(256)]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's   they'LL  \n\n x \t\r\n",
    "<|endoftext|>",
    "\0\x1c\x1f\x85\xa0 　﻿ x",
    "Straße 日本語のテキスト ٣٤٥ Ⅷ é 👩‍👩‍👧",
    "a" * 5001,
    "=" * 3000 + " " * 3000 + "1" * 3000,
    random_text(3000, "no blanks").replace(" ", ""),
    random_text(100_000, "long"),
]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.read_vocabulary()


def build_reference_encoding(vocabulary: bpe.Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_same_ids(
    encoder: bpe.Encoder, reference: tiktoken.Encoding, texts: list[str]
) -> None:
    expected = [pack_ids(reference.encode_ordinary(text)) for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@given(st.lists(st.sampled_from([None, 0, 1, 63, 64, 4095, 4096])))
def test_rank_queue_pops_lowest_rank_bucket(ranks):
    queue, buckets = bpe.RankQueue(4097), {}
    for position, rank in enumerate(ranks + [None] * 7):
        if rank is not None:
            queue.push(rank, np.array([position]))
            buckets.setdefault(rank, []).append(position)
        elif buckets:
            min_rank, positions = queue.pop()
            assert (min_rank, positions.tolist()) == (
                min(buckets),
                buckets.pop(min_rank),
            )
        else:
            assert queue.pop() is None


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), min_size=8, unique=True),
    st.lists(st.text("ab", max_size=60), max_size=6),
)
def test_merges_match_tiktoken_when_token_ranks_before_its_parts(tokens, texts):
    ranks = {
        token: rank
        for rank, token in enumerate([*map(str.encode, tokens), *BYTE_TOKENS])
    }
    custom_vocab = bpe.Vocabulary(ranks, ".+")
    assert_same_ids(
        bpe.Encoder(custom_vocab),
        build_reference_encoding(custom_vocab),
        [*texts, "".join(texts + tokens)],
    )


def test_encoding_time_is_roughly_linear_in_pretoken_length(vocabulary):
    encoder = bpe.Encoder(vocabulary)

    def time_encoding(num_words: int) -> float:
        text = pa.array([random_text(num_words, 1).replace(" ", "")])
        start_time = time.process_time()
        encoder.encode(text)
        return time.process_time() - start_time

    assert time_encoding(200_000) < 30 * time_encoding(20_000)


def test_edge_case_and_random_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(1)
    fragments = [*"ab Z'sdtm09.\n\t\r\xa0é語😀", "'re", "'ll", "  ", "the"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)
    ]
    result = bpe.tokenize(documents(spark, texts), vocabulary).select(
        "row.doc_id",
        "n_tokens",
        "ids",
        bpe.decoded(spark, "ids", vocabulary).alias("decoded"),
    )
    expected = map(
        build_reference_encoding(vocabulary).encode_ordinary,
        (text or "" for text in texts),
    )
    assert rows(result) == [
        (doc_id, len(ids), pack_ids(ids), (texts[doc_id] or "").encode())
        for doc_id, ids in enumerate(expected)
    ]
    assert rows(bpe.round_trip(documents(spark, texts), vocabulary)) == rows(
        result.drop("n_tokens")
    )


@pytest.mark.parametrize("remembered_bytes", [0, 5000, 1 << 20])
def test_word_caching_and_eviction_do_not_change_ids(
    vocabulary, monkeypatch, remembered_bytes
):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", remembered_bytes)
    monkeypatch.setattr(bpe, "_MERGED_BYTES", 200)
    encoder = bpe.Encoder(vocabulary)
    reference = build_reference_encoding(vocabulary)
    for seed in (1, 1, 2, 3, 1, 4, 2):
        assert_same_ids(
            encoder, reference, [random_text(100, seed), random_text(10, 1)]
        )
        assert (
            encoder._words.nbytes + encoder._word_ids.nbytes < remembered_bytes + 4000
        )


def test_pretokenization_matches_tiktoken_for_all_unicode_scripts(vocabulary):
    text = "".join(
        f"{chr(code)}'s" for code in range(0x40000) if not 0xD800 <= code < 0xE000
    )
    ascii_pairs = [
        f"a{chr(first)}{chr(second)}s" for first in range(128) for second in range(128)
    ]
    assert_same_ids(
        bpe.Encoder(vocabulary),
        build_reference_encoding(vocabulary),
        [text, *ascii_pairs],
    )


def test_preserves_duplicate_rows_and_input_columns(spark, vocabulary):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a b"), (1, "a b"), (None, "a")])
    )
    result = bpe.tokenize(docs.withColumn("n_tokens", F.lit(-1)), vocabulary)
    assert rows(result.select("row.doc_id", "n_tokens")) == [(1, 2), (1, 2), (None, 1)]
    assert_columns_preserved(result.select("row.*").drop("n_tokens"), docs)
    round_tripped = rows(bpe.round_trip(docs, vocabulary), "doc_id", "decoded")
    assert round_tripped == [(1, b"a b"), (1, b"a b"), (None, b"a")]
    for operator in (bpe.tokenize, bpe.round_trip):
        assert rows(operator(documents(spark, []), vocabulary)) == []


def test_invalid_utf8_round_trips(spark, vocabulary):
    malformed_df = spark.sql("SELECT CAST(X'61FF62C3' AS string) AS text")
    ids = bpe.encode_text(spark, "text", vocabulary)
    assert (
        malformed_df.select(bpe.decoded(spark, ids, vocabulary)).first()[0]
        == b"a\xffb\xc3"
    )


@pytest.mark.parametrize(
    ("ids", "error"),
    [
        (pack_ids([50256]), "not in the vocabulary"),
        (b"\xff" * 4, "not in the"),
        (b"abc", "cut off"),
    ],
)
def test_decoding_rejects_unknown_or_truncated_ids(spark, vocabulary, ids, error):
    df = spark.createDataFrame([(ids,), (None,)], "ids binary")
    decoded_col = bpe.decoded(spark, "ids", vocabulary)
    assert df.where("ids IS NULL").select(decoded_col).first()[0] == b""
    with pytest.raises(Exception, match=error):
        df.select(decoded_col).collect()


def test_reads_custom_rank_file_if_it_covers_all_bytes(spark, tmp_path):
    rank_file = tmp_path / "ranks"
    lines = [
        b"%s %d" % (base64.b64encode(x), 900 * n)
        for n, x in enumerate([*BYTE_TOKENS, b"a b"])
    ]
    rank_file.write_bytes(b"\n".join(lines))
    custom_vocab = bpe.read_vocabulary(str(rank_file), pattern=r"[^,]+|,")
    ids = pack_ids([900 * 256, 900 * ord(",")])
    assert rows(bpe.tokenize(documents(spark, ["a b,"]), custom_vocab), "ids") == [
        (ids,)
    ]
    with pytest.raises(ValueError, match="capturing"):
        bpe.read_vocabulary(str(rank_file), pattern="(a)b")
    rank_file.write_bytes(b"\n".join(lines[1:]))
    with pytest.raises(ValueError, match="every single byte"):
        bpe.read_vocabulary(str(rank_file))


def test_query_matches_tiktoken_without_shuffle(spark, medium_dir, vocabulary, capsys):
    reference = build_reference_encoding(vocabulary)
    expected = []
    for doc in read_rows(medium_dir, "documents"):
        ids = reference.encode_ordinary(doc["text"] or "")
        digests = (
            hashlib.sha256(x).hexdigest()
            for x in (pack_ids(ids), reference.decode_bytes(ids))
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    result = queries.bpe_round_trip(spark, medium_dir)
    assert rows(result) == rows(expected)
    result.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("Arrow") == 1
