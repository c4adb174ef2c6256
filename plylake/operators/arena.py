"""Engine game results: arena match statistics, promotion decisions and hourly counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plylake.functions import features
from plylake.operators import registry
from plylake.relational import deduplicate_by_key

PAIRING_KEY = ["model", "challenger", "champion"]
PROMOTION_WIN_RATE = 0.55

_RESULT_STATUS_EXPR = """
    CASE WHEN game_id IS NULL OR model IS NULL OR finished_at IS NULL THEN 'incomplete'
         WHEN is_logged THEN 'known'
         WHEN accounts > 1 THEN 'conflict'
         ELSE 'new' END"""


def reconcile_results(results: DataFrame, engine_games: DataFrame) -> DataFrame:
    """Return distinct arena results in the `engine_games` schema, with a status column, `fate`.

    A result is `incomplete` if game_id, model or finished_at is null, and `known` if an identical
    row is already logged. It is a `conflict` if the log or another result has different values for
    the same game_id, and `new` otherwise.
    """
    columns = engine_games.columns
    reported_df = results.withColumns(
        {"kind": F.lit("arena"), "batch": F.expr("string(NULL)")}
    )
    logged_df = engine_games.join(
        results.select("game_id").distinct(), "game_id", "left_semi"
    )
    distinct_df = (
        reported_df.selectExpr(*columns, "false AS in_log")
        .union(logged_df.selectExpr(*columns, "true"))
        .groupBy(*columns)
        .agg(
            F.expr("bool_or(in_log) AS is_logged"),
            F.expr("bool_or(NOT in_log) AS is_reported"),
        )
    )
    counts_per_game = distinct_df.groupBy("game_id").agg(F.expr("count(*) AS accounts"))
    return (
        distinct_df.where("is_reported")
        .join(counts_per_game.where("accounts > 1"), "game_id", "left")
        .selectExpr(*columns, f"{_RESULT_STATUS_EXPR} AS fate")
    )


def score_games(engine_games: DataFrame) -> DataFrame:
    """Return deduplicated arena games between two versions, with challenger `score` 1, 0 or -1."""
    score = features.score_for_side(
        features.result_score(F.col("result")), F.expr("challenger_white IS NOT FALSE")
    )
    games = engine_games.where(
        "kind = 'arena' AND challenger IS NOT NULL AND champion IS NOT NULL"
    ).select("game_id", *PAIRING_KEY, score.alias("score"), "finished_at")
    return deduplicate_by_key(games, ["game_id"])


def tally_matches(engine_games: DataFrame) -> DataFrame:
    """Aggregate the challenger's results per pairing, counting games without a winner as draws.

    Also supports streaming DataFrames.
    """
    return (
        score_games(engine_games)
        .groupBy(*PAIRING_KEY)
        .agg(
            F.expr("count(*) AS games"),
            F.expr("count_if(score = 1) AS wins"),
            F.expr("count_if(score = -1) AS losses"),
            F.expr("count_if(score = 0) AS draws"),
            F.expr("count_if(score = 1) / count(*) AS win_rate"),
            F.expr("max(finished_at) AS last_finished_at"),
        )
    )


def passes_gate(win_rate: Column, threshold: float = PROMOTION_WIN_RATE) -> Column:
    """Return whether `win_rate` meets the promotion threshold; false if null (no games played)."""
    return F.coalesce(win_rate >= threshold, F.lit(False))


def decide_promotions(
    engine_games: DataFrame,
    alias_events: DataFrame,
    threshold: float = PROMOTION_WIN_RATE,
) -> DataFrame:
    """Return each model's current challenger-vs-champion results and the resulting champion."""
    current_aliases = alias_events.groupBy("model").agg(
        *[
            F.expr(f"max_by(version, if(alias = '{alias}', seq, NULL)) AS {alias}")
            for alias in registry.ROLES
        ]
    )
    count_columns = ["games", "wins", "losses", "draws"]
    return (
        current_aliases.join(tally_matches(engine_games), PAIRING_KEY, "left")
        .select("model", *registry.ROLES, *count_columns, "win_rate")
        .fillna(0, count_columns)
        .withColumn("promoted", passes_gate(F.col("win_rate"), threshold))
        .withColumn("new_champion", F.expr("if(promoted, challenger, champion)"))
    )


def hourly_game_counts(engine_games: DataFrame) -> DataFrame:
    """Count decisive, drawn and unfinished games per kind and UTC hour. Supports streaming."""
    games = engine_games.select(
        "game_id",
        "kind",
        F.expr(
            "timestamp_seconds(floor(unix_seconds(finished_at) / 3600) * 3600) AS hour_start"
        ),
        features.is_finished(F.col("result")).alias("finished"),
        features.result_score(F.col("result")).alias("score"),
    )
    return (
        deduplicate_by_key(games, ["game_id"])
        .groupBy("kind", "hour_start")
        .agg(
            F.expr("count(*) AS games"),
            F.expr("count_if(score != 0) AS decisive"),
            F.expr("count_if(finished AND score = 0) AS drawn"),
            F.expr("count_if(NOT finished) AS unfinished"),
        )
    )
