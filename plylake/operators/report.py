"""Build one report of all dashboard statistics from a single scan of the feature table."""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plylake.functions import features
from plylake.operators import statistics
from plylake.operators.statistics import LENGTH_BINS, QUARTILES, RATING_BINS

# Dimensions to count games by. Those in the second tuple are also grouped by termination_type.
_STANDALONE_DIMENSIONS = ("eco", "time_control", "white_elo", "black_elo", "elo_diff")
_TERMINATION_DIMENSIONS = ("ply_count", "mean_elo")

_OUTCOME_COLUMNS = ["games", "white_wins", "black_wins", "draws"]
_BOX_PLOT_STATS = [*QUARTILES, "low_whisker", "high_whisker", "outliers"]


def compute_dashboard_counts(game_features: DataFrame) -> DataFrame:
    """Aggregate games, outcomes and mean rating by each dimension, identified in `counted_by`."""
    games = game_features.withColumns(
        {
            "termination_type": features.termination_type(F.col("termination")),
            "mean_elo": features.avg_elo(F.col("white_elo"), F.col("black_elo")),
        }
    )
    grouping_sets = [[name] for name in _STANDALONE_DIMENSIONS] + [
        ["termination_type", name] for name in _TERMINATION_DIMENSIONS
    ]
    when_clauses = " ".join(
        f"WHEN grouping({name}) = 0 THEN '{name}'"
        for name in _STANDALONE_DIMENSIONS + _TERMINATION_DIMENSIONS
    )
    return games.groupingSets(
        grouping_sets,
        *_STANDALONE_DIMENSIONS,
        *_TERMINATION_DIMENSIONS,
        "termination_type",
    ).agg(
        F.expr(f"CASE {when_clauses} END AS counted_by"),
        *features.outcome_counts(),
        F.expr("avg(mean_elo) AS avg_elo"),
    )


def _count_games_by(counts: DataFrame, label: Column) -> DataFrame:
    return counts.groupBy(label.alias("label")).sum("games").where("label IS NOT NULL")


def _histogram(counts: DataFrame, value_expr: str, num_bins: int) -> DataFrame:
    return statistics.histogram(counts, F.expr(value_expr), num_bins, "games").select(
        "bin", "frequency"
    )


def _box_plot(counts: DataFrame, value_col: str) -> DataFrame:
    box_stats = statistics.box_plot(counts, F.col(value_col), "games")
    unpivoted_stats = box_stats.unpivot(
        "termination_type", _BOX_PLOT_STATS, "figure", "value"
    )
    return unpivoted_stats.selectExpr("termination_type || ':' || figure", "value")


def build_dataset_report(counts: DataFrame) -> DataFrame:
    """Build (section, label, value) rows from the output of `compute_dashboard_counts`.

    The report is empty if there are no games.
    """
    counts_by = {
        name: counts.where(f"counted_by = '{name}'")
        for name in _STANDALONE_DIMENSIONS + _TERMINATION_DIMENSIONS
    }
    ratings = counts.where("counted_by IN ('white_elo', 'black_elo')")
    openings = counts_by["eco"].where("eco IS NOT NULL")
    outcomes = counts_by["eco"].unpivot([], _OUTCOME_COLUMNS, "kind", "games")
    sections = {
        "result_distribution": _count_games_by(outcomes, F.col("kind")),
        "termination_distribution": _count_games_by(
            counts_by["ply_count"], F.col("termination_type")
        ),
        "time_control_counts": _count_games_by(
            counts_by["time_control"], F.col("time_control")
        ),
        "eco_volume_counts": _count_games_by(
            openings, features.eco_volume(F.col("eco"))
        ),
        "top_eco_codes": statistics.get_top_openings(openings).select("eco", "games"),
        "white_win_rate_by_eco": openings.selectExpr("eco", "white_wins / games"),
        "avg_elo_by_eco": openings.select("eco", "avg_elo"),
        "elo_histogram": _histogram(
            ratings, "coalesce(white_elo, black_elo)", RATING_BINS
        ),
        "elo_diff_histogram": _histogram(
            counts_by["elo_diff"], "elo_diff", RATING_BINS
        ),
        "ply_count_histogram": _histogram(
            counts_by["ply_count"], "ply_count", LENGTH_BINS
        ),
        "ply_box_by_termination": _box_plot(counts_by["ply_count"], "ply_count"),
        "elo_box_by_termination": _box_plot(counts_by["mean_elo"], "mean_elo"),
    }
    section_dfs = [
        df.toDF("label", "value").selectExpr(
            f"'{name}' AS section", "string(label) AS label", "double(value) AS value"
        )
        for name, df in sections.items()
    ]
    return functools.reduce(DataFrame.union, section_dfs)
