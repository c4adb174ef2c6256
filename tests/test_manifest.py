"""Tests for the shard manifest and split-based shard reads. The corrupt files are synthetic."""

import io
import os
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from plylake.functions.boards import START_BOARD
from plylake.kernels import npz
from plylake.operators import feed
from plylake.plans import generation
from plylake.plans.selfplay import export_selfplay
from plylake.plans.training import publish_pool
from plylake.scratch import ScratchDir
from plylake.sources import files, manifest, pieces, shards
from plylake.sources.lake import Lake
from tests import slow_chess
from tests.support import (
    at,
    files_in,
    local,
    write_files,
    rows,
    make_shard_arrays,
    serialize_shard,
    table,
)

NOW = "2025-01-15T02:00:00"
VALID_SHARD = serialize_shard(**make_shard_arrays(3))


def log_selfplay(lake: Lake, ply_count: int) -> None:
    moves = list(slow_chess.build_move_index())
    boards = START_BOARD * 2
    positions = [
        {"game_id": 1, "ply": n, "uci": moves[n], "board": boards[n % 64 :][:64]}
        | {"white_to_move": n % 2 == 0}
        for n in range(ply_count)
    ]
    finished_game = {
        "game_id": 1,
        "kind": "selfplay",
        "batch": "a",
        "result": "1-0",
        "finished_at": at(0),
    }
    lake.selfplay_positions.append(table(lake.spark, "selfplay_positions", positions))
    lake.engine_games.append(table(lake.spark, "engine_games", [finished_game]))


def test_pool_and_replay_window_use_manifest_without_listing_files(
    spark, lake, small_dir, monkeypatch
):
    shards.write_shard_files(
        lake,
        shards.filter_shards(spark.read.parquet(f"{small_dir}/store_objects.parquet")),
    )
    for index, shard_path in enumerate(local(lake.shards).iterdir()):
        os.utime(shard_path, (0, index % 7))
    listing_df = shards.list_shards(lake)
    pool = rows(shards.select_samples(shards.decode(listing_df)))
    window = rows(feed.replay_window(listing_df))
    manifest.take_in(lake)
    monkeypatch.setattr(files, "list_files", None)
    assert rows(publish_pool(lake).drop("origin")) == pool != []
    assert rows(feed.replay_window(generation.get_available_shards(lake))) == window


@settings(deadline=None, max_examples=20)
@given(
    st.lists(st.integers(1, 900), min_size=1, max_size=5),
    st.integers(1, 1500),
    st.booleans(),
)
def test_splits_round_trip_all_samples(segment_sizes, samples_per_split, as_floats):
    dtypes = npz.SELFPLAY_DTYPES if as_floats else npz.GAME_DTYPES
    arrays = [
        a.astype(t)
        for a, t in zip(
            make_shard_arrays(sum(segment_sizes)).values(), dtypes, strict=True
        )
    ]
    segments = [
        map(npz.segment, np.split(array, np.cumsum(segment_sizes)[:-1]))
        for array in arrays
    ]
    stream = io.BytesIO()
    splits = pieces.write_with_split_index(
        stream, sum(segment_sizes), dtypes, segments, samples_per_split
    )
    assert (splits is None) == (sum(segment_sizes[:-1]) < samples_per_split)

    reader = pa.BufferReader(stream.getvalue())
    offset = 0
    for split in splits or []:
        assert split["first_sample"] == offset
        for states, *labels in pieces.read_split(reader, split["extents"]):
            for block, array in zip(
                (np.unpackbits(states), *labels), arrays, strict=True
            ):
                np.testing.assert_array_equal(
                    block, array[offset : offset + len(states)].ravel()
                )
            offset += len(states)
    assert offset == (sum(segment_sizes) if splits else 0)


def test_large_shard_is_read_in_parallel_unless_modified(spark, lake):
    log_selfplay(lake, 4400)
    export_selfplay(lake, piece_samples=100)
    content = files_in(lake.shards)["selfplay_a.npz"]

    def decode_shards():
        return shards.decode_in_parallel(
            manifest.current(lake), ScratchDir(spark, "test")
        )

    decoded_rows = rows(decode_shards().withColumn("task", F.spark_partition_id()))
    assert [row[:-1] for row in decoded_rows] == rows(
        shards.decode(shards.list_shards(lake))
    )
    assert len(decoded_rows) == 4400 and len({row[-1] for row in decoded_rows}) > 1

    midpoint = len(content) // 2
    corrupted = (
        content[:midpoint] + bytes([content[midpoint] ^ 1]) + content[midpoint + 1 :]
    )
    write_files(lake.shards, {"selfplay_a.npz": corrupted})
    assert rows(decode_shards(), "status", "sample_index") == [("unreadable", None)]
    write_files(lake.shards, {"selfplay_a.npz": VALID_SHARD})
    assert rows(decode_shards(), "sample_index") == [(0,), (1,), (2,)]
