"""Feature and statistics queries over the silver games table."""

from pyspark.sql import DataFrame, SparkSession

from plylake.operators import players, statistics
from plylake.plans import gold
from plylake.queries.inputs import games, create_temp_lake


def gold_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the per-game feature table and return its rows."""
    return gold.rebuild_features(create_temp_lake(spark, data_dir))


def gold_features_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load features for games ingested before July 2024, then incrementally upsert later games."""
    lake = create_temp_lake(spark)
    games_df = games(spark, data_dir)
    gold.update_features(
        lake, games_df.where("ingested_at IS NULL OR ingested_at < '2024-07-01'")
    )
    gold.update_features(lake, games_df)
    passthrough_cols = [
        name for name in games_df.columns if name not in ("game_id", "ingested_at")
    ]
    return lake.features.read().drop(*passthrough_cols)


def dataset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the feature table and publish all dashboard statistics as one report."""
    lake = create_temp_lake(spark, data_dir)
    gold.rebuild_features(lake)
    return gold.publish_report(lake)


def result_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total games, White wins, Black wins and draws."""
    return statistics.result_distribution(games(spark, data_dir))


def termination_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games per termination type."""
    return statistics.termination_distribution(games(spark, data_dir))


def elo_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram of both players' Elo ratings."""
    return statistics.elo_histogram(games(spark, data_dir))


def elo_diff_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram of the Elo difference (White minus Black)."""
    return statistics.elo_diff_histogram(games(spark, data_dir))


def ply_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of game length in plies."""
    return statistics.ply_count_histogram(games(spark, data_dir))


def time_control_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games per time control."""
    return statistics.time_control_counts(games(spark, data_dir))


def eco_volume_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games per ECO volume (the first letter of the opening code)."""
    return statistics.eco_volume_counts(games(spark, data_dir))


def top_eco_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most played ECO codes."""
    return statistics.top_eco_codes(games(spark, data_dir))


def white_win_rate_by_eco(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute White's win rate per ECO code."""
    return statistics.white_win_rate_by_eco(games(spark, data_dir))


def avg_elo_by_eco(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the players' average Elo rating per ECO code."""
    return statistics.avg_elo_by_eco(games(spark, data_dir))


def ply_box_by_termination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for game length per termination type."""
    return statistics.ply_box_by_termination(games(spark, data_dir))


def elo_box_by_termination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the players' average Elo rating per termination type."""
    return statistics.elo_box_by_termination(games(spark, data_dir))


def termination_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of game length and average Elo per termination type."""
    return statistics.approximate_quartiles(games(spark, data_dir))


def rating_advantage_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes by rating difference for short, medium and long games."""
    return statistics.rating_advantage_outcomes(games(spark, data_dir))


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the silver games table by type and archive month."""
    return statistics.build_quality_report(games(spark, data_dir))


def player_monthly_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's results and rating by month."""
    return players.monthly_form(games(spark, data_dir))


def distinct_players_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly and cumulative distinct player counts."""
    return players.distinct_players(games(spark, data_dir))
