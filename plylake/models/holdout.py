"""Train/holdout split by game, so all plies of a game end up in the same set."""

from pyspark.sql import DataFrame


def split_games(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (train, holdout). Games whose id ends in 0 or 1, about 20%, are held out."""
    is_holdout = "right(game_id, 1) IN ('0', '1')"
    return games.where(f"NOT {is_holdout}"), games.where(is_holdout)
