import collections
import zlib

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from plylake.llm import queries, sharding
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import rows, read_rows


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@given(st.lists(st.integers(0, 2**64 - 1)), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_scalar_reference(keys, num_shards):
    actual = sharding.jump_hash(np.array(keys, np.uint64), num_shards)
    assert actual.tolist() == [reference_jump_hash(key, num_shards) for key in keys]


def test_resharding_moves_rows_evenly_and_only_to_new_shards(spark):
    docs_df = spark.range(50_000).selectExpr("id * 1024 AS doc_id")
    move_counts = collections.Counter(
        rows(sharding.find_moved_rows(docs_df, 8, 10), "shard", "new_shard")
    )
    assert set(move_counts) == {(old, new) for old in range(8) for new in (8, 9)}
    assert list(move_counts.values()) == pytest.approx([50_000 / 80] * 16, rel=0.2)


def assert_contiguous_slots(assignments: list[tuple]) -> None:
    shard_sizes = collections.Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_handles_edge_case_rows(spark, tmp_path):
    docs = [(n, None) for n in range(-20, 20)] + [
        (7, "x" * 500_000),
        (None, ""),
        (None, ""),
    ]
    docs += [(3, "hot")] * 40
    input_df = with_conflicting_columns(documents(spark, docs))
    sharded_df = sharding.assign_shards(input_df, 3)
    assert_contiguous_slots(rows(sharded_df, "shard", "slot"))
    assert_columns_preserved(sharded_df.select("row.*"), input_df)
    assignments = rows(sharded_df.select("row.doc_id", "shard"))
    assert len(assignments) == len(docs) and len(set(assignments)) == 41

    assert sharding.write_shards(input_df, str(tmp_path / "shards"), 3) == "shard_"
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert rows(written_df, "doc_id", "shard_") == assignments
    assert_columns_preserved(written_df.drop("shard_"), input_df)


def test_empty_input_produces_no_shards_or_moved_rows(spark, tmp_path):
    empty_df = documents(spark, [])
    assert sharding.find_moved_rows(empty_df, 3, 4).collect() == []
    assert sharding.write_shards(empty_df, str(tmp_path / "shards"), 3) == "shard"
    assert not list((tmp_path / "shards").glob("shard=*"))


def test_query_assigns_every_document_to_a_shard(spark, medium_dir):
    result = queries.jump_hash_shards(spark, medium_dir).toArrow()
    encoded_docs = [
        (row["doc_id"], row["text"].encode())
        for row in read_rows(medium_dir, "documents")
    ]
    assert rows(result, "doc_id", "size", "text_crc32", "law") == rows(
        [
            (doc_id, len(text) + 1, zlib.crc32(text), "key")
            for doc_id, text in encoded_docs
        ]
    )
    assert_contiguous_slots(rows(result, "shard", "slot"))
    assert set(rows(result, "shard", "grown_shard")) == {
        (old, new) for old in range(8) for new in (old, 8)
    }
    for doc_id, *shards in rows(result, "doc_id", "shard", "grown_shard"):
        key = xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), seed=42)
        assert shards == [reference_jump_hash(key, 8), reference_jump_hash(key, 9)]
