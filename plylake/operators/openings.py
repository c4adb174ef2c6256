"""Build the opening tree and compute its minimax values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plylake.functions import features, pgn
from plylake.operators import replay
from plylake.scratch import ScratchDir

OPENING_PLIES = 19

_LEVELS_PER_SHUFFLE = 3


def build_opening_tree(
    games: DataFrame, min_games: int = 5, max_depth: int = OPENING_PLIES
) -> DataFrame:
    """Count games and outcomes for each opening line played from the standard starting position."""
    pgn_text = F.col("full_pgn")
    fen = pgn.tag(pgn.build_tag_index(pgn.header(pgn.normalize_text(pgn_text))), "FEN")
    standard_games = games.where(~pgn_text.contains("[FEN ") | F.isnull(fen))
    lines = (
        replay.replay(standard_games, ["result"], ["ucis"], max_plies=max_depth)
        .selectExpr("result", "concat_ws(' ', ucis) AS opening", "size(ucis) AS plies")
        .where("plies > 0")
        .withColumn("depth", F.expr("explode(sequence(1, plies))"))
        .withColumn("line", F.expr("substring_index(opening, ' ', depth)"))
    )
    counts = lines.groupBy("line", "depth").agg(*features.outcome_counts())
    return counts.where(f"games >= {min_games}")


def _back_up_level(lines: DataFrame, depth: int) -> DataFrame:
    """Update each line at `depth` with the best value among its children, if it has any."""
    cost = "-backed_value" if depth % 2 == 0 else "backed_value"
    candidate = f"struct({cost} AS regret, substring_index(line, ' ', -1) AS reply, backed_value)"
    parent_key = f"if(depth = {depth + 1}, substring_index(line, ' ', {depth}), line)"
    best_child = f"min(if(depth = {depth + 1}, {candidate}, NULL)) OVER (PARTITION BY branch, {parent_key})"
    return lines.selectExpr(
        "*", f"if(depth = {depth}, {best_child}, NULL) AS best"
    ).selectExpr(
        "* EXCEPT (backed_value, best_reply, best)",
        "coalesce(best.backed_value, backed_value) AS backed_value",
        "coalesce(best.reply, best_reply) AS best_reply",
    )


def back_up_values(tree: DataFrame) -> DataFrame:
    """Compute each line's minimax value for White over the continuations in the tree.

    Levels are processed bottom-up, a few per shuffle. This limits skew: the size of such a shallow
    subtree is bounded by the number of legal moves, regardless of how popular its root line is.
    """
    lines, metrics = ScratchDir(tree.sparkSession, "tree").keep_measured(
        tree.selectExpr(
            "line", "depth", "(white_wins - black_wins) / games AS own_value"
        ),
        deepest="coalesce(max(depth), 1)",
    )
    lines = lines.selectExpr(
        "*", "own_value AS backed_value", "string(NULL) AS best_reply"
    )
    for max_depth in range(metrics["deepest"], 1, -_LEVELS_PER_SHUFFLE):
        min_depth = max(max_depth - _LEVELS_PER_SHUFFLE, 1)
        branch_key = F.expr(
            f"if(depth <= {max_depth}, substring_index(line, ' ', {min_depth}), line)"
        )
        lines = lines.withColumn("branch", branch_key).repartition("branch")
        for depth in reversed(range(min_depth, max_depth)):
            lines = _back_up_level(lines, depth)
    return lines.drop("branch")
