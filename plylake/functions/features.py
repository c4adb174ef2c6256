"""Column expressions for game features and result scoring."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_WINS = "1-0"
BLACK_WINS = "0-1"
DRAW = "1/2-1/2"

# Maps phrases in the site's termination text to classes. The first matching entry takes precedence.
TERMINATION_CLASSES = (
    ("won by checkmate", "Checkmate"),
    ("won by resignation", "Resignation"),
    ("won on time", "Time"),
    ("abandoned", "Abandoned"),
    ("drawn by agreement", "Agreement"),
    ("drawn by stalemate", "Stalemate"),
    ("drawn by insufficient material", "Insufficient Material"),
    ("drawn by 50-move rule", "50-move Rule"),
    ("drawn by repetition", "Repetition"),
)


def elo_diff(white_elo: Column, black_elo: Column) -> Column:
    return white_elo - black_elo


def avg_elo(white_elo: Column, black_elo: Column) -> Column:
    return (white_elo + black_elo) / 2


def white_advantage_numeric(white_elo: Column, black_elo: Column) -> Column:
    """Return 1 if White is rated strictly higher, else 0."""
    return (white_elo > black_elo).cast("tinyint")


def white_advantage_tri(white_elo: Column, black_elo: Column) -> Column:
    """Return 1 if White is rated higher, -1 if lower, and 0 otherwise."""
    return F.when(white_elo > black_elo, 1).when(white_elo < black_elo, -1).otherwise(0)


def game_phase(ply_count: Column) -> Column:
    """Return the phase in which a game ended."""
    return (
        F.when(ply_count < 20, "opening")
        .when(ply_count < 60, "middlegame")
        .otherwise("endgame")
    )


def game_length_cat(ply_count: Column) -> Column:
    return (
        F.when(ply_count < 30, "short").when(ply_count < 70, "medium").otherwise("long")
    )


def termination_type(termination: Column) -> Column:
    """Classify a free-text termination. Null and unrecognized values map to "Other"."""
    text = F.lower(termination)
    matches = [
        F.when(F.contains(text, F.lit(phrase)), name)
        for phrase, name in TERMINATION_CLASSES
    ]
    return F.coalesce(*matches, F.lit("Other"))


def eco_volume(eco: Column) -> Column:
    """Return the first character of an ECO opening code, or null if the code is null or empty."""
    return F.nullif(F.substring(eco, 1, 1), F.lit(""))


def is_finished(result: Column) -> Column:
    """Return whether a game was won or drawn. Never null."""
    return F.coalesce(result.isin(WHITE_WINS, BLACK_WINS, DRAW), F.lit(False))


def result_score(result: Column) -> Column:
    """Return 1 if White won, -1 if Black won, and 0 for a draw, an unfinished game or null."""
    return F.when(result == WHITE_WINS, 1).when(result == BLACK_WINS, -1).otherwise(0)


def score_for_side(score: Column, is_white: Column) -> Column:
    """Convert White's integer score to the given side's perspective. Integers avoid negative zero."""
    return F.when(is_white, score).otherwise(-score)


def outcome_counts() -> list[Column]:
    """Return the games, white_wins, black_wins and draws aggregates over a `result` column."""
    return [
        F.expr("count(*) AS games"),
        F.expr(f"count_if(result = '{WHITE_WINS}') AS white_wins"),
        F.expr(f"count_if(result = '{BLACK_WINS}') AS black_wins"),
        F.expr(f"count_if(result = '{DRAW}') AS draws"),
    ]


def white_win_rate() -> Column:
    """Aggregate `result` into White's win rate over all games, including drawn, unfinished and null."""
    return F.expr(f"count_if(result = '{WHITE_WINS}') / count(*) AS white_win_rate")
