"""Queries that run the streaming jobs on the exported tables.

Each input table is split into two batches. The job stops after the first batch and resumes from
its checkpoint for the second, and the query returns the job's output table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plylake.queries.inputs import (
    RUN_TIME,
    games,
    load_games_for_replay,
    load_raw_files,
    create_temp_lake,
)
from plylake.sources import inbox
from plylake.sources.lake import Lake
from plylake.sources.tables import AppendTable, load
from plylake.streaming import aggregates, ingest, rewards, window


def _split_into_batches(df: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    in_first_batch = F.xxhash64(*keys) < 0
    return df.where(in_first_batch), df.where(~in_first_batch)


def _run_stream_in_batches(
    lake: Lake,
    job: Callable[[Lake], StreamingQuery],
    table: AppendTable,
    df: DataFrame,
    key: str,
) -> None:
    for batch_df in _split_into_batches(df, key):
        table.append(batch_df)
        job(lake).awaitTermination()


def silver_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw files as they arrive in the inbox and return the appended games."""
    lake = create_temp_lake(spark, data_dir)
    for batch_df in _split_into_batches(load_raw_files(spark, data_dir), "source_file"):
        inbox.write_raw_files(lake, batch_df)
        ingest.drain_inbox(lake, clock=lambda: RUN_TIME)
    return lake.games.read_appended().drop("full_pgn", "ingested_at")


def opening_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening statistics, updated incrementally as games are appended."""
    lake = create_temp_lake(spark)
    df = games(spark, data_dir).select(
        "game_id", "eco", "result", "white_elo", "black_elo"
    )
    _run_stream_in_batches(
        lake, aggregates.follow_opening_stats, lake.games, df, "game_id"
    )
    return aggregates.opening_stats(lake).read()


def position_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position book, updated incrementally as games are appended."""
    lake = create_temp_lake(spark)
    df = load_games_for_replay(spark, data_dir).select("game_id", "result", "full_pgn")
    _run_stream_in_batches(
        lake, aggregates.follow_position_book, lake.games, df, "game_id"
    )
    return aggregates.position_book(lake).read()


def selfplay_rewards_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the self-play positions, each labelled once its game's result has arrived."""
    lake = create_temp_lake(spark)
    position_batches = _split_into_batches(
        load(spark, data_dir, "selfplay_positions"), "game_id", "ply"
    )
    result_batches = _split_into_batches(
        load(spark, data_dir, "engine_games"), "game_id"
    )
    for positions_df, results_df in zip(position_batches, result_batches, strict=True):
        lake.selfplay_positions.append(positions_df)
        lake.engine_games.append(results_df)
        rewards.follow_selfplay(lake).awaitTermination()
    return rewards.labelled_samples_table(lake).read()


def arena_gate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live arena scoreboard, flagging challengers that pass the promotion gate."""
    lake = create_temp_lake(spark)
    df = load(spark, data_dir, "engine_games")
    _run_stream_in_batches(
        lake, aggregates.follow_scoreboard, lake.engine_games, df, "game_id"
    )
    scoreboard = aggregates.scoreboard(lake).read()
    return scoreboard.select(
        "model", "challenger", "champion", "games", "wins", "passes", "last_finished_at"
    )


def game_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ended self-play and arena games per hour, updating the counts as late data arrives."""
    lake = create_temp_lake(spark)
    df = load(spark, data_dir, "engine_games")
    _run_stream_in_batches(
        lake, aggregates.follow_game_rates, lake.engine_games, df, "game_id"
    )
    return aggregates.game_rates(lake).read()


def current_aliases_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current aliases, maintained from the stream of assignment and removal events."""
    lake = create_temp_lake(spark)
    df = load(spark, data_dir, "alias_events")
    _run_stream_in_batches(
        lake, aggregates.follow_aliases, lake.alias_events, df, "seq"
    )
    return lake.aliases.read()


def replay_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 latest shards with their status, updated incrementally as objects arrive."""
    lake = create_temp_lake(spark)
    df = load(spark, data_dir, "store_objects")
    _run_stream_in_batches(lake, window.follow_window, lake.store_objects, df, "path")
    return window.window_manifest_table(lake).read().drop("size_bytes")
