"""Column expressions for parsing and rendering PGN text.

Repeated groups in the patterns use possessive quantifiers. Java matches those iteratively, so long
files and comments cause neither stack overflows nor backtracking.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

RESULT_TOKENS = ("1-0", "0-1", "1/2-1/2", "*")
TAG_PAIR_PATTERN = r'\[[A-Za-z0-9_]+ ".*"\][ \t]*'

# Matches annotation symbols, numeric annotation glyphs (NAGs) and move numbers.
ANNOTATION_PATTERN = r"[!?]|\$[0-9]++|(?<![0-9])[0-9]++\.++"

# The (?d) flag makes LF the only line terminator.
_TAG_LINE_PATTERN = rf"(?d){TAG_PAIR_PATTERN}(?:\n|\z)"
_GAME_PATTERN = (
    rf"(?d)(?!\z)(?:{_TAG_LINE_PATTERN})*+(?:(?!{_TAG_LINE_PATTERN}).*\n?)*+"
)
_LEADING_BLANK_LINES_PATTERN = r"\A\x{FEFF}?(?:[ \t\r\f\x0B]*+(?:\n|\z))*+"
_COMMENT_PATTERN = r"\{[^}]*+\}?|;[^\n]*+"
_RESULT_PATTERN = r" (1-0|0-1|1/2-1/2|\*) "


def normalize_text(text: Column) -> Column:
    """Convert CRLF line endings to LF and strip the byte-order mark and leading blank lines."""
    return F.regexp_replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), _LEADING_BLANK_LINES_PATTERN, ""
    )


def game_texts(content: Column) -> Column:
    """Split a file into games, in order. Each block of consecutive tag lines starts a new game."""
    return F.regexp_extract_all(normalize_text(content), F.lit(_GAME_PATTERN), 0)


def header(game: Column) -> Column:
    """Extract the leading tag lines of a game."""
    return F.regexp_extract(game, rf"\A(?:{_TAG_LINE_PATTERN})*+", 0)


def movetext(game: Column, game_header: Column) -> Column:
    """Extract the text after the header. Slicing by bytes avoids scanning every character."""
    return F.substr(game.cast("binary"), F.octet_length(game_header) + 1).cast("string")


def build_tag_index(game_header: Column) -> Column:
    """Reformat the header as `[Name "value` lines enclosed in line feeds, for lookup by `tag`."""
    return F.concat(
        F.lit("\n"), F.regexp_replace(game_header, r'"\][ \t]*+(?:\n|\z)', "\n")
    )


def tag(tag_index: Column, name: str) -> Column:
    """Return the last value of tag `name` in a `build_tag_index` result, or null if it is absent."""
    prefix = f'\n[{name} "'
    value = F.substring_index(F.substring_index(tag_index, prefix, -1), "\n", 1)
    return F.when(F.contains(tag_index, F.lit(prefix)), value)


def tag_lines(tag_index: Column) -> Column:
    """Split a `build_tag_index` result into an array of `Name "value` strings."""
    return F.regexp_extract_all(tag_index, F.lit(r"\n\[([^\n]*+)"), 1)


def strip_comments_and_variations(game_movetext: Column) -> Column:
    """Remove comments and variations from a movetext, prefixing each remaining span with a space."""

    def make_state(depth: Column, main_line: Column) -> Column:
        return F.named_struct(F.lit("depth"), depth, F.lit("kept"), main_line)

    def update_state(acc: Column, chunk: Column) -> Column:
        depth, main_line = acc["depth"], acc["kept"]
        return (
            F.when(chunk == "(", make_state(depth + 1, main_line))
            .when(chunk == ")", make_state(F.greatest(depth - 1, F.lit(0)), main_line))
            .when(depth == 0, make_state(depth, F.concat(main_line, F.lit(" "), chunk)))
            .otherwise(acc)
        )

    text = F.regexp_replace(game_movetext, _COMMENT_PATTERN, " ")
    chunks = F.regexp_extract_all(text, F.lit(r"[^()]+|[()]"), 0)
    return F.aggregate(chunks, make_state(F.lit(0), F.lit("")), update_state)["kept"]


def may_have_comments_or_variations(game_movetext: Column) -> Column:
    """Cheap pre-check: if false, `strip_comments_and_variations` has nothing to remove."""
    return game_movetext.rlike("[{;()]")


def extract_main_line_tokens(game_movetext: Column) -> Column:
    """Extract the main line, without comments, variations, annotations or move numbers.

    Every token has one space on either side, which `moves` and `end_token` rely on.
    """
    main_line = F.concat(strip_comments_and_variations(game_movetext), F.lit(" "))
    return F.regexp_replace(main_line, rf"(?:\s+|{ANNOTATION_PATTERN})++", " ")


def moves(tokens: Column) -> Column:
    """Return the tokens before the first result token, separated by single spaces."""
    return F.trim(F.regexp_replace(tokens, rf"(?s){_RESULT_PATTERN}.*", ""))


def end_token(tokens: Column) -> Column:
    """Return the first result token, or null if there is none."""
    return F.trim(F.regexp_substr(tokens, F.lit(_RESULT_PATTERN)))


def ply_count(game_moves: Column) -> Column:
    """Count the plies in the output of `moves`."""
    return F.size(F.array_remove(F.split(game_moves, " "), "")).cast("bigint")


def add_move_numbers(
    game_moves: Column, first_number: Column, black_starts: Column
) -> Column:
    """Convert moves to an array of numbered moves: "1. e4 e5", or "7... Kd7" if Black starts."""
    padded = F.concat_ws(" ", F.when(black_starts, "..."), game_moves)
    pairs = F.regexp_extract_all(padded, F.lit("[^ ]+(?: [^ ]+)?"), 0)

    def prepend_number(pair: Column, index: Column) -> Column:
        separator = F.when(black_starts & (index == 0), "").otherwise(". ")
        return F.concat((first_number + index).cast("string"), separator, pair)

    return F.transform(pairs, prepend_number)


def render(game_header: Column, numbered_moves: Column, result: Column) -> Column:
    """Render a game as PGN: its tags, a blank line, then its moves and result token on one line."""
    line = F.concat_ws(" ", numbered_moves, result)
    return F.concat(F.rtrim(game_header, F.lit("\n")), F.lit("\n\n"), line)
