"""Queries based on game replay: positions, training samples, the opening book and opening tree."""

from pyspark.sql import DataFrame, SparkSession

from plylake.operators import book, openings, replay, samples, variations
from plylake.plans import gold, refresh
from plylake.queries.inputs import (
    RUN_TIME,
    games,
    load_games_for_replay,
    create_temp_lake,
)
from plylake.scratch import ScratchDir


def game_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the board, side to move and move played at each ply of every game."""
    return replay.explode_positions(load_games_for_replay(spark, data_dir))


def replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine games that cannot be fully replayed and return each with its invalid move."""
    rejects_df = gold.publish_replay_rejects(
        create_temp_lake(spark), load_games_for_replay(spark, data_dir)
    )
    return rejects_df.drop("full_pgn")


def final_position_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's final position and whether the recorded result contradicts it."""
    return replay.check_final_positions(load_games_for_replay(spark, data_dir))


def training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one training sample per ply and return its sparse state, move ID and outcome."""
    samples_df = gold.publish_samples(
        create_temp_lake(spark), load_games_for_replay(spark, data_dir)
    )
    encoded_df = samples.with_sparse_state(samples_df)
    return encoded_df.select("game_id", "ply", "state_ones", "policy", "value")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each game to the 100-game chunk that holds its samples."""
    return samples.with_chunk(
        games(spark, data_dir).select("game_id"), ScratchDir(spark, "chunks")
    )


def gold_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the samples as 100-game shards and return each file with its checksums."""
    lake = create_temp_lake(spark, data_dir)
    return gold.describe_chunks(
        lake, gold.rebuild_shards(lake, refresh.format_run_id(RUN_TIME))
    )


def position_move_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit count, outcomes and share of visits for each position and move."""
    return book.position_move_stats(
        book.move_visits(load_games_for_replay(spark, data_dir))
    )


def best_move_per_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most played move for each position."""
    return book.best_moves(book.move_visits(load_games_for_replay(spark, data_dir)))


def principal_variations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence of most played moves from each frequently visited position."""
    return variations.find_principal_variations(load_games_for_replay(spark, data_dir))


def frequent_positions_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent positions in the samples, with approximate visit counts."""
    return book.frequent_positions(load_games_for_replay(spark, data_dir))


def opening_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening lines played in at least five games, with their outcomes."""
    return openings.build_opening_tree(load_games_for_replay(spark, data_dir))


def opening_value_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each opening line's minimax value, assuming both sides play their best known moves."""
    return openings.back_up_values(opening_tree(spark, data_dir))
