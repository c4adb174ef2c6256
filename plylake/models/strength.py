"""Estimate player strengths from results alone: a Bradley-Terry model with a standard normal prior.

The fit is accelerated gradient descent implemented with joins, so it works for any number of
players. These are all shuffle joins: a broadcast would collect every player to the driver on each
iteration.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plylake.functions import features, fields
from plylake.scratch import ScratchDir

BASE_RATING = 1500
RATING_SCALE = 400 / math.log(10)

# Number of salt buckets that a player's pairs are spread across in a join.
_NUM_SALTS_EXPR = "ceil(games / 1000)"
_MAX_SALTED_PLAYERS = 10_000


def pairings(games: DataFrame) -> DataFrame:
    """Count finished games and the first player's points per pair of distinct, known players."""
    results = games.where(features.is_finished(F.col("result"))).select(
        fields.player(F.col("white")).alias("white"),
        fields.player(F.col("black")).alias("black"),
        features.result_score(F.col("result")).alias("score"),
    )
    return (
        results.where("white != black")
        .groupBy(
            F.expr("least(white, black) AS first"),
            F.expr("greatest(white, black) AS second"),
        )
        .agg(
            F.expr("count(*) AS games"),
            F.expr("sum(1 + if(white < black, score, -score)) / 2 AS points"),
        )
    )


def _with_salts(pairs: DataFrame, players: DataFrame) -> DataFrame:
    """Add first_salt and second_salt to spread the most active players' pairs across partitions.

    Only these hot keys are broadcast. Other players have too few of the games to cause skew.
    """
    hot_players = players.where(f"{_NUM_SALTS_EXPR} > 1")
    top_players = hot_players.orderBy(F.desc("games"), "player").limit(
        _MAX_SALTED_PLAYERS
    )
    for side in ("first", "second"):
        salt_counts = F.broadcast(
            top_players.selectExpr(f"player AS {side}", f"{_NUM_SALTS_EXPR} AS salts")
        )
        salt_expr = f"pmod(xxhash64(first, second), coalesce(salts, 1)) AS {side}_salt"
        pairs = pairs.join(salt_counts, side, "left").selectExpr(
            "* EXCEPT (salts)", salt_expr
        )
    return pairs


def _join_both_players(pairs: DataFrame, players: DataFrame, column: str) -> DataFrame:
    """Add first_<column> and second_<column> to pairs salted by `_with_salts`."""
    for side in ("first", "second"):
        salted_players = players.selectExpr(
            f"player AS {side}",
            f"explode(sequence(0, {_NUM_SALTS_EXPR} - 1)) AS {side}_salt",
            f"{column} AS {side}_{column}",
        )
        pairs = pairs.join(salted_players.hint("shuffle_hash"), [side, f"{side}_salt"])
    return pairs


def _with_player_indices(pairs: DataFrame, players: DataFrame) -> DataFrame:
    """Replace player names in salted pairs with the id in `number`, which is cheaper to shuffle."""
    return _join_both_players(pairs, players, "number").selectExpr(
        "first_number AS first",
        "second_number AS second",
        "* EXCEPT (first, second, first_number, second_number)",
    )


def _with_slope(pairs: DataFrame, players: DataFrame) -> DataFrame:
    """Add the loss gradient (`slope`) and the strength after a safe descent step (`stepped`)."""
    residual_expr = (
        "games * (1 + tanh((first_strength - second_strength) / 2)) / 2 - points"
    )
    residuals = (
        _join_both_players(pairs, players, "strength")
        .selectExpr("first", "second", f"{residual_expr} AS surplus")
        .selectExpr("stack(2, first, surplus, second, -surplus) AS (player, surplus)")
        .groupBy("player")
        .agg(F.expr("sum(surplus) AS surplus"))
    )
    return players.join(residuals.hint("shuffle_hash"), "player").selectExpr(
        "* EXCEPT (surplus)",
        "surplus + strength AS slope",
        "strength - (surplus + strength) / (1 + games / 2) AS stepped",
    )


def _run_nesterov_descent(
    pairs: DataFrame, start: DataFrame, tolerance: float, max_iter: int
) -> DataFrame:
    """Run Nesterov's accelerated gradient with adaptive restart (O'Donoghue and Candes, 2015).

    The prior makes the Hessian diagonally dominant by 1, so the largest absolute gradient bounds
    each strength's distance from the optimum. Strengths sum to 0 at the optimum, so every
    iteration recentres them.
    """
    players = start.withColumn("previous", F.col("strength"))
    momentum_steps = 0
    prev_scratch = None
    for _ in range(max_iter):
        scratch = ScratchDir(pairs.sparkSession, "strengths")
        state, metrics = scratch.keep_measured(
            _with_slope(pairs, players),
            steepest="coalesce(max(abs(slope)), 0)",
            climb="sum(slope * (stepped - previous))",
            centre="avg(stepped)",
        )
        if prev_scratch:
            prev_scratch.discard()
        if metrics["steepest"] <= tolerance:
            return state
        prev_scratch = scratch
        momentum_steps = 0 if metrics["climb"] > 0 else momentum_steps + 1
        centred = F.col("stepped") - metrics["centre"]
        lookahead = centred + (centred - F.col("previous")) * (
            momentum_steps / (momentum_steps + 3)
        )
        players = state.select(
            "player", "games", lookahead.alias("strength"), centred.alias("previous")
        )
    raise RuntimeError(f"The strengths did not converge in {max_iter} passes.")


def fit_strengths(
    games: DataFrame, tolerance: float = 0.01, max_iter: int = 2000
) -> DataFrame:
    """Return each player's games, points and rating, fitted to within `tolerance` of the optimum."""
    with ScratchDir(games.sparkSession, "pairings") as scratch:
        pairs = scratch.keep(pairings(games))
        players = ScratchDir(games.sparkSession, "players").keep(
            pairs.selectExpr(
                "games",
                "stack(2, first, points, second, games - points) AS (player, points)",
            )
            .groupBy("player")
            .agg(F.expr("sum(games) AS games"), F.expr("sum(points) AS points"))
            .withColumn("number", F.monotonically_increasing_id())
        )
        start = players.selectExpr("number AS player", "games", "0D AS strength")
        pairs = scratch.keep(_with_player_indices(_with_salts(pairs, players), players))
        fitted = _run_nesterov_descent(pairs, start, tolerance / RATING_SCALE, max_iter)
    ratings = fitted.selectExpr(
        "player AS number", f"{BASE_RATING} + {RATING_SCALE}D * strength AS rating"
    )
    return players.join(ratings.hint("shuffle_hash"), "number").drop("number")
