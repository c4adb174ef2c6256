"""Parse raw PGN files into game table rows. Parsing runs in the JVM and needs no shuffle.

`split_games` turns files into `raw_games`, the input of the other operators. Callers can
repartition the games in between, so that one large file does not cause a straggler task.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plylake.functions import boards, fields, pgn
from plylake.relational import (
    ColumnSteps,
    column_steps,
    with_pushdown_barrier,
    first_per_key,
    filter_new_rows,
    find_existing_keys,
)
from plylake.schemas import GAME_COLUMNS
from plylake.scratch import ScratchDir

GAME_KEY = ["source_file", "game_index"]
PARSED_COLUMNS = [name for name in GAME_COLUMNS if name != "ingested_at"]


@column_steps
def with_sections() -> ColumnSteps:
    """Add header, tags and movetext columns, parsed from each game's `raw_text`."""
    text, header = F.col("raw_text"), F.col("header")
    yield {"header": pgn.header(text)}
    yield {"tags": pgn.build_tag_index(header), "movetext": pgn.movetext(text, header)}


def split_games(files: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Explode (source_file, content) rows into one row per game with game_index and raw_text.

    A large file may span several rows, each with a `games_before` offset. With
    `keep_empty_files`, a file without games produces one row with a null game_index.
    """
    explode = F.posexplode_outer if keep_empty_files else F.posexplode
    games = files.select(
        "*", explode(pgn.game_texts(F.col("content"))).alias("game_index", "raw_text")
    )
    if "games_before" in files.columns:
        games = games.withColumn(
            "game_index", F.expr("CAST(games_before + game_index AS int)")
        )
    return games.select(*GAME_KEY, "raw_text")


def extract_game_sections(raw_games: DataFrame) -> DataFrame:
    """Return each game's tag line count and its whitespace-trimmed movetext."""
    return with_sections(raw_games).select(
        *GAME_KEY,
        F.size(pgn.tag_lines(F.col("tags"))).alias("tag_lines"),
        F.btrim("movetext", F.lit(string.whitespace)).alias("movetext"),
    )


def extract_game_tags(raw_games: DataFrame) -> DataFrame:
    """Return one row per game and tag name, keeping the last value of a duplicated tag."""
    games = with_sections(raw_games).withColumn("lines", pgn.tag_lines(F.col("tags")))
    sorted_tags = games.selectExpr(
        *GAME_KEY,
        """sort_array(transform(lines, (line, place) ->
               struct(substring_index(line, ' ', 1) AS tag, place, line))) AS pairs""",
    )
    deduplicated_tags = sorted_tags.selectExpr(
        *GAME_KEY,
        "inline(filter(pairs, (pair, at) -> pair.tag IS DISTINCT FROM get(pairs, at + 1).tag))",
    )
    return deduplicated_tags.selectExpr(
        *GAME_KEY, "tag", "substr(line, length(tag) + 3) AS value"
    )


@column_steps
def with_main_line() -> ColumnSteps:
    """Add moves, ply_count and end_token columns, parsed from `movetext`."""
    yield {"tokens": pgn.extract_main_line_tokens(F.col("movetext"))}
    yield {
        "moves": pgn.moves(F.col("tokens")),
        "end_token": pgn.end_token(F.col("tokens")),
    }
    yield {"ply_count": pgn.ply_count(F.col("moves"))}


def main_lines(raw_games: DataFrame) -> DataFrame:
    """Return each game's unannotated moves, ply count and terminating result token."""
    games = with_main_line(with_sections(raw_games))
    return games.select(*GAME_KEY, "moves", "ply_count", "end_token")


@column_steps
def with_archive_fields() -> ColumnSteps:
    """Add username, year and month columns, parsed from `source_file`."""
    yield fields.parse_archive_path(F.col("source_file"))


@column_steps
def _with_verdict() -> ColumnSteps:
    tags = F.col("tags")
    yield {
        "link": pgn.tag(tags, "Link"),
        "white_rating": pgn.tag(tags, "WhiteElo"),
        "black_rating": pgn.tag(tags, "BlackElo"),
    }
    yield {"game_id": fields.game_id(F.col("link"))}
    reason = (
        F.when(F.isnull("year"), "bad_file_name")
        .when(F.expr("coalesce(game_id, '') = ''"), "no_link")
        .when(fields.is_invalid_rating(F.col("white_rating")), "bad_rating")
        .when(fields.is_invalid_rating(F.col("black_rating")), "bad_rating")
    )
    yield {"reason": with_pushdown_barrier(reason)}


def validate_games(raw_games: DataFrame) -> DataFrame:
    """Add each game's sections, link, game_id and rejection `reason` (null if valid)."""
    return _with_verdict(with_sections(with_archive_fields(raw_games)))


def get_rejected_games(validated_games: DataFrame) -> DataFrame:
    """Return the games that failed validation, as quarantine rows."""
    return validated_games.where("reason IS NOT NULL").select(
        *GAME_KEY, "reason", "link", "raw_text"
    )


@column_steps
def _with_tag_columns() -> ColumnSteps:
    tags = F.col("tags")
    unknown_player = F.lit(fields.UNKNOWN_PLAYER)
    yield {
        "game_date": fields.game_date(pgn.tag(tags, "UTCDate"), pgn.tag(tags, "Date")),
        "white": F.coalesce(pgn.tag(tags, "White"), unknown_player),
        "black": F.coalesce(pgn.tag(tags, "Black"), unknown_player),
        "white_elo": fields.parse_rating(F.col("white_rating")),
        "black_elo": fields.parse_rating(F.col("black_rating")),
        "result": pgn.tag(tags, "Result"),
        "time_control": pgn.tag(tags, "TimeControl"),
        "eco": pgn.tag(tags, "ECO"),
        "eco_url": pgn.tag(tags, "ECOUrl"),
        "termination": pgn.tag(tags, "Termination"),
        "fen": pgn.tag(tags, "FEN"),
    }


@column_steps
def _with_result_and_text() -> ColumnSteps:
    result = F.col("result")
    fen = F.col("fen")
    unfinished = F.lit("*")
    # A Result tag may hold arbitrary text, which would parse as an extra move if appended as is.
    result_token = F.coalesce(
        F.when(result.isin(*pgn.RESULT_TOKENS), result), "end_token", unfinished
    )
    black_starts = boards.extract_fen_field(fen, "side") == "b"
    numbered_moves = pgn.add_move_numbers(
        F.col("moves"), boards.move_number(fen), black_starts
    )
    yield {
        "result": F.coalesce(result, "end_token", unfinished),
        "full_pgn": pgn.render(F.col("header"), numbered_moves, result_token),
    }


def with_game_columns(validated_games: DataFrame) -> DataFrame:
    """Add the remaining game table columns, except ingested_at, to `validate_games` output."""
    return _with_result_and_text(with_main_line(_with_tag_columns(validated_games)))


def normalize_pgn_texts(raw_games: DataFrame) -> DataFrame:
    """Return the normalized full_pgn of every game, including those that fail validation."""
    return with_game_columns(validate_games(raw_games)).select(*GAME_KEY, "full_pgn")


def parse_games(raw_games: DataFrame) -> DataFrame:
    """Return valid games with the game table's columns and game_index, without deduplicating."""
    valid_games = validate_games(raw_games).where("reason IS NULL")
    return with_game_columns(valid_games).select(*PARSED_COLUMNS, "game_index")


def first_copies(games: DataFrame) -> DataFrame:
    """Deduplicate by game_id, keeping the first row by file name, then position in the file."""
    return first_per_key(games, ["game_id"], GAME_KEY)


def new_games(parsed_games: DataFrame, stored_games: DataFrame) -> DataFrame:
    """Deduplicate the parsed games and return those whose game_id is not stored yet."""
    unique_games = ScratchDir(parsed_games.sparkSession, "parsed").keep(
        first_copies(parsed_games)
    )
    return filter_new_rows(unique_games, stored_games, ["game_id"])


def audit_ingestion(raw_games: DataFrame, stored_games: DataFrame) -> DataFrame:
    """Count, per file, the games an ingestion would find, reject, skip and append."""
    validated_games = ScratchDir(raw_games.sparkSession, "audit").keep(
        validate_games(raw_games).selectExpr(
            *GAME_KEY, "if(reason IS NULL, game_id, NULL) AS game_id"
        )
    )
    unique_games = first_copies(validated_games.where("game_id IS NOT NULL"))
    existing_keys = find_existing_keys(
        unique_games, stored_games, ["game_id"]
    ).withColumn("known", F.lit(True))
    stored_flags = unique_games.join(existing_keys, "game_id", "left").selectExpr(
        "source_file", "known IS NOT NULL AS is_stored"
    )
    return (
        validated_games.unionByName(stored_flags, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            F.expr("count(game_index) AS found"),
            F.expr("count(game_index) - count(game_id) AS rejected"),
            F.expr("count(game_id) - count(is_stored) AS repeated"),
            F.expr("count_if(is_stored) AS already_stored"),
            F.expr("count_if(NOT is_stored) AS appended"),
        )
    )
