"""Queries that train models on the silver games and return ratings or holdout predictions."""

from pyspark.sql import DataFrame, SparkSession

from plylake.models import moves, outcome, strength, value
from plylake.models.holdout import split_games
from plylake.operators import replay
from plylake.operators.statistics import build_game_features
from plylake.queries.inputs import games, load_games_for_replay
from plylake.scratch import new_temp_path


def player_strength_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a rating for each player from game results only, adjusting for opponent strength."""
    return strength.fit_strengths(games(spark, data_dir))


def outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the outcome model and predict result probabilities for each holdout game."""
    train_df, holdout_df = split_games(
        outcome.filter_rated_games(build_game_features(games(spark, data_dir)))
    )
    model_path = new_temp_path(spark, "outcome-model")
    outcome.fit(train_df, model_path)
    predictions_df = outcome.predict(holdout_df, model_path)
    return predictions_df.select("game_id", "result", *outcome.PROBABILITIES.values())


def value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the value model and predict the outcome for the side to move at each holdout ply."""
    train_df, holdout_df = split_games(load_games_for_replay(spark, data_dir))
    model_path = new_temp_path(spark, "value-model")
    value.fit(replay.explode_labelled_positions(train_df), model_path)
    predictions_df = value.predict(
        replay.explode_labelled_positions(holdout_df), model_path
    )
    return predictions_df.select("game_id", "ply", "value", "pred_value")


def move_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the move model and predict each holdout move, flagging positions seen in training."""
    train_df, holdout_df = split_games(load_games_for_replay(spark, data_dir))
    model_path = new_temp_path(spark, "move-model")
    moves.fit(train_df, model_path)
    predictions_df = moves.predict(
        replay.explode_labelled_positions(holdout_df), model_path
    )
    return predictions_df.select("game_id", "ply", "policy", "seen", "pred_policy")
