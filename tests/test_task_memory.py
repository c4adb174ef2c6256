"""Tests that Python worker memory stays bounded when a task processes a large partition."""

import json
import tracemalloc
import uuid
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from plylake.functions.boards import START_BOARD
from plylake.kernels import npz
from plylake.operators import replay
from plylake.plans import bronze, gold
from plylake.runtime import parallelism, use_small_batches
from plylake.scratch import ScratchDir
from plylake.sources import files, inbox, shards
from plylake.streaming import aggregates
from tests.support import files_in, local, rows

MB = 1 << 20
HUNDRED_PLY_MOVETEXT = "Nf3 $1 Nf6 $1 Ng1 $2 Ng8 $2 " * 25


@pytest.fixture
def most_held(spark, tmp_path_factory, monkeypatch):
    """Profile mapInArrow and return a function giving a metric's maximum across tasks so far.

    Metrics are in bytes: "batch" is the largest input Arrow batch, and "allocated" is the peak
    memory traced by tracemalloc.
    """
    metrics_dir = tmp_path_factory.mktemp("tasks")
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def profiled_map_in_arrow(df, func, schema):
        def profile_partition(batches):
            batch_sizes = [0]
            tracemalloc.start()
            try:
                yield from func(
                    batch_sizes.append(batch.nbytes) or batch for batch in batches
                )
                metrics = {
                    "batch": max(batch_sizes),
                    "allocated": tracemalloc.get_traced_memory()[1],
                }
            finally:
                tracemalloc.stop()
            (metrics_dir / uuid.uuid4().hex).write_text(json.dumps(metrics))

        return original_map_in_arrow(df, profile_partition, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", profiled_map_in_arrow)
    return lambda metric: max(
        json.loads(path.read_text())[metric] for path in metrics_dir.iterdir()
    )


def long_games(spark, num_games: int):
    return spark.range(num_games, numPartitions=1).selectExpr(
        "string(id) AS game_id",
        "'1-0' AS result",
        f"'{HUNDRED_PLY_MOVETEXT}' AS full_pgn",
    )


def test_replay_uses_bounded_memory(spark, most_held):
    replayed_df = replay.replay(long_games(spark, 5000), [], ["boards"])
    assert rows(replayed_df.groupBy(F.size("boards")).count()) == [(100, 5000)]
    assert most_held("allocated") < 64 * MB


def test_raw_files_are_written_in_small_batches(spark, lake, most_held):
    raw_files_df = spark.range(200, numPartitions=1).selectExpr(
        "string(id) AS source_file", "repeat('x', 50000) AS content"
    )
    inbox.write_raw_files(lake, raw_files_df)
    assert list(files_in(lake.inbox).values()) == [b"x" * 50_000] * 200
    assert most_held("batch") < 3 * MB


def test_fetched_archives_are_written_in_small_batches(spark, lake, most_held):
    responses_df = spark.range(200, numPartitions=1).selectExpr(
        "'player' || id AS username",
        "2024L AS year",
        "1L AS month",
        "1 AS attempts",
        "200 AS status",
        "timestamp_seconds(id) AS fetched_at",
        "binary(repeat('x', 50000)) AS body",
    )
    bronze.land_archives(
        lake, SimpleNamespace(fetch=lambda _: responses_df), responses_df
    )
    assert list(files_in(lake.inbox).values()) == [b"x" * 50_000] * 200
    assert most_held("batch") < 3 * MB


def test_shard_samples_are_written_in_small_batches(spark, lake, most_held):
    game_count = lake.games.append(long_games(spark, 800 * parallelism(spark)))
    index_df = gold.rebuild_shards(lake, "run")
    assert rows(index_df.groupBy("plies").count()) == [(100, game_count)]
    assert len(files_in(lake.shards)) == game_count // 100
    assert most_held("batch") < 3 * MB


def test_large_files_are_fully_written_in_small_batches(spark, lake, most_held):
    sizes = {
        "a": 5 * MB + 1,
        "a/no folder": 2 * MB,
        "b": MB,
        "c": 0,
        "d": None,
        None: MB,
        "e": 7,
    }
    sizes_df = spark.createDataFrame(
        list(sizes.items()), "name string, size int"
    ).coalesce(1)
    files_df = sizes_df.selectExpr(
        "name",
        f"'{lake.inbox}/' || name AS location",
        f"binary(left(repeat('0123456', {MB}), size)) AS content",
    )
    with use_small_batches(spark):
        write_results = rows(
            files.write_files(files_df, lake.staging), "name", "write_error"
        )
    assert len(write_results) == len(sizes)
    assert [name for name, error in write_results if error] == ["a/no folder"]
    assert files_in(lake.inbox) == {
        name: (b"0123456" * MB)[: sizes[name]] for name in "abce"
    }
    assert most_held("batch") < 3 * MB


def test_use_small_batches_restores_session_config(spark, settings):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with use_small_batches(spark):
        assert spark.conf.get(key, None)
    assert spark.conf.get(key, None) is None
    settings(key, "1000")
    with use_small_batches(spark):
        assert spark.conf.get(key) == "1000"
    assert spark.conf.get(key) == "1000"


def test_distributed_shard_write_compresses_in_small_batches(spark, lake, most_held):
    sample_runs_df = spark.range(1000, numPartitions=1).selectExpr(
        "id % 50 || '.npz' AS file_name",
        "id",
        f"array_repeat('{START_BOARD}', 100) AS boards",
        "array_repeat(int(id), 100) AS policies",
        "array_repeat(float(1), 100) AS values",
    )
    with ScratchDir(spark, "test") as scratch_dir:
        written_df = shards.write_distributed(
            lake, sample_runs_df, ["id"], npz.SELFPLAY_DTYPES, scratch_dir
        )
        assert rows(written_df, "samples") == [(2000,)] * 50
    with np.load(local(f"{lake.shards}/7.npz")) as shard:
        assert shard["policies"].tolist() == np.arange(7, 1000, 50).repeat(100).tolist()
    assert most_held("batch") < 3 * MB


def test_streaming_position_book_processes_backlog_with_bounded_memory(
    spark, lake, most_held
):
    game_count = lake.games.append(long_games(spark, 6000 * parallelism(spark)))
    aggregates.follow_position_book(lake).awaitTermination()
    book_df = aggregates.position_book(lake).read()
    assert rows(book_df, "uci", "visits", "value_sum") == [
        (uci, 25 * game_count, 25 * game_count * value)
        for uci, value in (("f3g1", 1), ("f6g8", -1), ("g1f3", 1), ("g8f6", -1))
    ]
    assert most_held("batch") < 3 * MB
    assert most_held("allocated") < 64 * MB
