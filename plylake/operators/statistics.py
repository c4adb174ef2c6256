"""Per-game features and dashboard statistics.

Distributions first count games per distinct value. This allows partial aggregation before the
shuffle, so bins and exact quartiles are computed from a few thousand rows at any input size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plylake.functions import features, fields
from plylake.relational import top

RATING_BINS = 40
LENGTH_BINS = 50
TOP_OPENINGS = 20
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _rating_columns() -> tuple[Column, Column]:
    return F.col("white_elo"), F.col("black_elo")


def _termination_type() -> Column:
    return features.termination_type(F.col("termination")).alias("termination_type")


def build_game_features(games: DataFrame) -> DataFrame:
    """Build the feature table by dropping full_pgn and adding five derived columns."""
    ratings = _rating_columns()
    plies = F.col("ply_count")
    return games.drop("full_pgn").withColumns(
        {
            "elo_diff": features.elo_diff(*ratings),
            "white_advantage_numeric": features.white_advantage_numeric(*ratings),
            "white_advantage_tri": features.white_advantage_tri(*ratings),
            "game_phase": features.game_phase(plies),
            "game_length_cat": features.game_length_cat(plies),
        }
    )


def _count_games_by(games: DataFrame, key: Column | str) -> DataFrame:
    return games.groupBy(key).agg(F.expr("count(*) AS games"))


def result_distribution(games: DataFrame) -> DataFrame:
    """Return a single row with the counts of games, White wins, Black wins and draws."""
    return games.agg(*features.outcome_counts())


def termination_distribution(games: DataFrame) -> DataFrame:
    """Count games per termination type."""
    return _count_games_by(games, _termination_type())


def time_control_counts(games: DataFrame) -> DataFrame:
    """Count games per raw time control string."""
    return _count_games_by(games.where("time_control IS NOT NULL"), "time_control")


def eco_volume_counts(games: DataFrame) -> DataFrame:
    """Count games per ECO volume (the first character of the ECO code)."""
    return _count_games_by(
        games.where("eco != ''"), features.eco_volume(F.col("eco")).alias("volume")
    )


def opening_stats(games: DataFrame) -> DataFrame:
    """Aggregate outcomes, White's win rate and mean rating per ECO code. Supports streaming input."""
    return (
        games.where("eco IS NOT NULL")
        .groupBy("eco")
        .agg(
            *features.outcome_counts(),
            features.white_win_rate(),
            F.avg(features.avg_elo(*_rating_columns())).alias("avg_elo"),
        )
    )


def white_win_rate_by_eco(games: DataFrame) -> DataFrame:
    """Return the game count and White's win rate per ECO code."""
    return opening_stats(games).select("eco", "games", "white_win_rate")


def avg_elo_by_eco(games: DataFrame) -> DataFrame:
    """Return the game count and mean rating per ECO code. Missing ratings count as 0."""
    return opening_stats(games).select("eco", "games", "avg_elo")


def get_top_openings(openings: DataFrame, limit: int = TOP_OPENINGS) -> DataFrame:
    """Return the top `opening_stats` rows by game count, breaking ties by ascending ECO code."""
    return top(openings.select("eco", "games"), [F.desc("games"), "eco"], limit)


def top_eco_codes(games: DataFrame, limit: int = TOP_OPENINGS) -> DataFrame:
    """Return the most played ECO codes, with a 1-based rank in `position`."""
    return get_top_openings(opening_stats(games), limit)


def opening_win_rates(games: DataFrame) -> DataFrame:
    """Aggregate White's wins, White's win rate and mean game length per ECO code."""
    return (
        games.where("eco IS NOT NULL")
        .groupBy("eco")
        .agg(
            *features.outcome_counts(),
            features.white_win_rate(),
            F.expr("avg(ply_count) AS avg_plies"),
        )
        .drop("black_wins", "draws")
    )


def histogram(df: DataFrame, value: Column, bins: int, weight: str = "1") -> DataFrame:
    """Count an integer `value` in equal-width bins from its min to its max, omitting empty bins."""
    counts = df.groupBy(value.alias("value")).agg(F.expr(f"sum({weight}) AS frequency"))
    # Referencing `frequency` lets the subquery reuse the exchange instead of rescanning the input.
    bounds = counts.agg(
        F.expr("struct(min(value) AS low, max(value) AS high, sum(frequency))")
    )
    offsets = counts.withColumn("extremes", bounds.scalar()).selectExpr(
        "frequency",
        "extremes.low",
        "CAST(extremes.high AS decimal(20)) - extremes.low AS span",
        "CAST(value AS decimal(20)) - extremes.low AS above_low",
    )
    bin_sql = f"CAST(if(span = 0, 0, least(above_low * {bins} div span, {bins - 1})) AS int) AS bin"
    return (
        offsets.groupBy(F.expr(bin_sql), "low", "span")
        .agg(F.expr("sum(frequency) AS frequency"))
        .selectExpr(
            "bin",
            f"low + CAST(bin * span AS double) / {bins} AS lower_edge",
            f"low + CAST((bin + 1) * span AS double) / {bins} AS upper_edge",
            "frequency",
        )
    )


def unpivot_ratings(games: DataFrame) -> DataFrame:
    """Unpivot both players' ratings into one `elo` column in a single scan."""
    return games.selectExpr("stack(2, white_elo, black_elo) AS elo")


def elo_histogram(games: DataFrame, bins: int = RATING_BINS) -> DataFrame:
    """Compute a histogram of both players' ratings."""
    return histogram(unpivot_ratings(games), F.col("elo"), bins)


def elo_diff_histogram(games: DataFrame, bins: int = RATING_BINS) -> DataFrame:
    """Compute a histogram of the rating difference (White minus Black)."""
    return histogram(games, features.elo_diff(*_rating_columns()), bins)


def ply_count_histogram(games: DataFrame, bins: int = LENGTH_BINS) -> DataFrame:
    """Compute a histogram of game length in plies."""
    return histogram(games, F.col("ply_count"), bins)


def _quantile(probability: float) -> Column:
    """Return the linearly interpolated quantile, using the cumulative frequency in `reached`."""
    index = f"{probability}D * (games - 1)"
    lower, upper = (
        f"min(if(reached > {round_fn}({index}), value, NULL)) OVER (PARTITION BY termination_type)"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(f"{lower} + ({upper} - {lower}) * ({index} - floor({index}))")


def box_plot(df: DataFrame, value: Column, weight: str = "1") -> DataFrame:
    """Compute exact quartiles, 1.5 * IQR whiskers and the outlier count per termination_type."""
    window = Window.partitionBy("termination_type")
    counts = (
        df.groupBy("termination_type", value.cast("double").alias("value"))
        .agg(F.expr(f"sum({weight}) AS frequency"))
        .withColumns(
            {
                "games": F.sum("frequency").over(window),
                "reached": F.sum("frequency").over(window.orderBy("value")),
            }
        )
        .withColumns(
            {name: _quantile(probability) for name, probability in QUARTILES.items()}
        )
    )
    is_inlier = "value BETWEEN q1 - 1.5D * (q3 - q1) AND q3 + 1.5D * (q3 - q1)"
    return counts.groupBy("termination_type").agg(
        *[F.expr(f"max({name}) AS {name}") for name in ("games", *QUARTILES)],
        F.expr(f"min(if({is_inlier}, value, NULL)) AS low_whisker"),
        F.expr(f"max(if({is_inlier}, value, NULL)) AS high_whisker"),
        F.expr(f"sum(if({is_inlier}, 0, frequency)) AS outliers"),
    )


def ply_box_by_termination(games: DataFrame) -> DataFrame:
    """Compute box plot statistics of game length per termination type."""
    return box_plot(games.select("*", _termination_type()), F.col("ply_count"))


def elo_box_by_termination(games: DataFrame) -> DataFrame:
    """Compute box plot statistics of the players' mean rating per termination type."""
    return box_plot(
        games.select("*", _termination_type()), features.avg_elo(*_rating_columns())
    )


def approximate_quartiles(games: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate the quartiles of game length and mean rating per termination type.

    The relative rank error is 1 / `accuracy`.
    """
    probabilities = list(QUARTILES.values())
    quartiles = games.groupBy(_termination_type()).agg(
        F.expr("count(*) AS games"),
        F.percentile_approx(F.expr("double(ply_count)"), probabilities, accuracy).alias(
            "ply_count"
        ),
        F.percentile_approx(
            features.avg_elo(*_rating_columns()), probabilities, accuracy
        ).alias("avg_elo"),
    )
    unpivoted = quartiles.unpivot(
        ["termination_type", "games"], ["ply_count", "avg_elo"], "measure", "quartiles"
    )
    quartile_exprs = [
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    ]
    return unpivoted.selectExpr("termination_type", "measure", "games", *quartile_exprs)


def rating_advantage_outcomes(games: DataFrame, band_width: int = 100) -> DataFrame:
    """Aggregate outcomes of finished games between rated players by rating difference and length."""
    elo_diff = features.elo_diff(*_rating_columns())
    return (
        games.where("white_elo > 0 AND black_elo > 0")
        .where(features.is_finished(F.col("result")))
        .groupBy(
            (elo_diff - F.pmod(elo_diff, band_width)).alias("diff_band"),
            features.game_length_cat(F.col("ply_count")).alias("game_length_cat"),
        )
        .agg(*features.outcome_counts(), features.white_win_rate())
    )


def build_quality_report(games: DataFrame) -> DataFrame:
    """Count the games that fail each data quality check, per archive month."""
    is_iso_date = F.col("game_date").rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    with_date = games.withColumn(
        "day", F.when(is_iso_date, F.expr("try_cast(game_date AS date)"))
    )
    white, black = (fields.player(F.col(side)) for side in ("white", "black"))
    failure_conditions = {
        "missing_rating": F.expr("white_elo = 0 OR black_elo = 0"),
        "unknown_player": F.isnull(white) | F.isnull(black),
        "bad_date": F.isnull("day"),
        "other_month": F.expr("year(day) != year OR month(day) != month"),
        "no_result": ~features.is_finished(F.col("result")),
        "no_moves": F.expr("ply_count = 0"),
        "bad_eco": ~F.coalesce("eco", F.lit("")).rlike(r"\A[A-E][0-9]{2}\z"),
        "unstamped": F.isnull("ingested_at"),
    }
    return with_date.groupBy("year", "month").agg(
        F.expr("count(*) AS games"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ],
    )
