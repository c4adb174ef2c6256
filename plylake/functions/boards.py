"""Column expressions that parse FEN records into boards.

Squares are numbered a1 = 0, b1 = 1, ..., h8 = 63. A board is a 64-character string in that order:
PNBRQK for White, lowercase for Black and "." for an empty square.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

START_BOARD = "RNBQKBNR" + "P" * 8 + "." * 32 + "p" * 8 + "rnbqkbnr"

_FEN_PATTERN = (
    r"\A\s*+(?!\S*\d\d)([1-8PNBRQKpnbrqk/]++)"
    r"\s++([wb])\s++(-|[KQkq]{1,4})\s++(-|[a-h][36])\s++\d++\s++(\d++)\s*+\z"
)
_FEN_FIELDS = ("placement", "side", "castling", "en_passant", "move_number")
_VALID_PLACEMENT_PATTERN = (
    r"\A(?=[^K]*+K[^K]*+\z)(?=[^k]*+k[^k]*+\z)(?:[^/]{8}/){7}[^/]{8}\z"
)


def extract_fen_field(fen: Column, name: str) -> Column:
    """Extract a FEN field, or an empty string unless the record has six well-formed fields."""
    return F.regexp_extract(fen, _FEN_PATTERN, _FEN_FIELDS.index(name) + 1)


def fen_board(fen: Column) -> Column:
    """Parse a FEN record into a board, or null unless it is well formed with one king per side."""
    ranks = extract_fen_field(fen, "placement")
    for empty_count in range(1, 9):
        ranks = F.replace(ranks, F.lit(str(empty_count)), F.lit("." * empty_count))
    valid_ranks = F.regexp_substr(ranks, F.lit(_VALID_PLACEMENT_PATTERN))
    return F.array_join(F.reverse(F.split(valid_ranks, "/")), "")


def move_number(fen: Column) -> Column:
    """Return the fullmove number of a FEN record, defaulting to 1 if it is missing or invalid."""
    return F.greatest(
        extract_fen_field(fen, "move_number").try_cast("smallint"), F.lit(1)
    )
