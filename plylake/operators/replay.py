"""Replay stored games according to the rules of chess.

Spark reduces each game to a start position and a main line, tasks replay whole Arrow batches of
games at once, and Spark explodes the resulting arrays into plies. No shuffle is needed.
"""

import functools
import itertools
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plylake.functions import boards, features, pgn
from plylake.kernels import encoding, playback, rules
from plylake.operators.parsing import with_sections
from plylake.relational import ColumnSteps, column_steps
from plylake.runtime import Batches, extend_schema, map_batches

PLAYABLE_VARIANTS = ("standard", "from position")

# The output columns `replay` can compute, with their SQL types.
OUTPUT_TYPES = {
    "plies": "int",
    "bad_token": "string",
    "boards": "array<string>",
    "ucis": "array<string>",
    "policies": "array<int>",
    "final_board": "string",
    "ending": "string",
}

_SETUP_COLUMNS = (
    "setup_error",
    "white_starts",
    "start_board",
    "castling",
    "en_passant",
    "main_line",
)

# Bounds memory use, as a task holds several copies of a slice's boards. Much smaller slices would
# slow down the vectorized replay.
_MAX_PLIES_PER_SLICE = 100_000


@column_steps
def _with_setup() -> ColumnSteps:
    """Add each game's start position and main line, or a `setup_error` if it is not replayable."""
    tags = F.col("tags")
    fen = F.col("fen")
    movetext = F.col("movetext")
    yield {"fen": pgn.tag(tags, "FEN"), "variant": pgn.tag(tags, "Variant")}
    yield {"fen_board": boards.fen_board(fen)}
    is_unsupported_variant = ~F.lower("variant").isin(*PLAYABLE_VARIANTS)
    is_invalid_fen = F.expr("fen IS NOT NULL AND fen_board IS NULL")
    yield {
        "setup_error": F.when(is_unsupported_variant, "variant").when(
            is_invalid_fen, "bad_fen"
        )
    }
    main_line = F.when(
        pgn.may_have_comments_or_variations(movetext),
        pgn.strip_comments_and_variations(movetext),
    ).otherwise(movetext)
    yield {
        "white_starts": F.coalesce(
            boards.extract_fen_field(fen, "side") == "w", F.lit(True)
        ),
        "start_board": F.coalesce("fen_board", F.lit(boards.START_BOARD)),
        "castling": F.coalesce(
            boards.extract_fen_field(fen, "castling"), F.lit(playback.CASTLING_RIGHTS)
        ),
        "en_passant": boards.extract_fen_field(fen, "en_passant"),
        "main_line": F.when(F.isnull("setup_error"), main_line).otherwise(""),
    }


def extract_game_setups(games: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return `keep_cols` and the replay inputs from `full_pgn`, dropping tags and comments.

    `map_replayed_games` and `replay` accept these smaller rows in place of the games.
    """
    if not set(_SETUP_COLUMNS) <= set(games.columns):
        raw_games = games.select(
            *keep_cols, pgn.normalize_text(F.col("full_pgn")).alias("raw_text")
        )
        games = _with_setup(with_sections(raw_games))
    return games.select(*keep_cols, *_SETUP_COLUMNS)


def _build_start_positions(setups: pa.RecordBatch) -> rules.Positions:
    def to_uint8(values: pa.Array) -> np.ndarray:
        return values.to_numpy(zero_copy_only=False).astype(np.uint8)

    castling = sum(
        to_uint8(pc.match_substring(setups["castling"], right)) << bit
        for bit, right in enumerate(playback.CASTLING_RIGHTS)
    )
    en_passant = pc.index_in(setups["en_passant"], pa.array(encoding.SQUARE_NAMES))
    return rules.Positions(
        board=rules.from_letters(encoding.to_byte_matrix(setups["start_board"], 64)),
        side=1 - to_uint8(setups["white_starts"]).astype(np.intp),
        castling=castling,
        passant=en_passant.fill_null(rules.NO_SQUARE).to_numpy(),
    )


class ReplayedGames(NamedTuple):
    """A slice of replayed games, with one method for each column in OUTPUT_TYPES."""

    setups: pa.RecordBatch
    tokens: pa.ListArray
    played: playback.Playback

    def plies(self) -> pa.Array:
        return pa.array(self.played.plies)

    def bad_token(self) -> pa.Array:
        lengths = self.tokens.value_lengths().to_numpy()
        plies = self.played.plies
        stop_indices = pa.array(
            np.cumsum(lengths) - lengths + plies, mask=plies == lengths
        )
        stop_tokens = self.tokens.flatten().take(stop_indices).cast(pa.string())
        return pc.if_else(
            pc.is_in(stop_tokens, pa.array(pgn.RESULT_TOKENS)), None, stop_tokens
        )

    def boards(self) -> pa.ListArray:
        board_strings = encoding.from_byte_matrix(
            rules.to_letters(self.played.boards()), pa.string()
        )
        return encoding.to_list_array(board_strings, self.played.plies)

    def ucis(self) -> pa.ListArray:
        return encoding.to_list_array(
            encoding.UCI_NAMES.take(self.played.policies), self.played.plies
        )

    def policies(self) -> pa.ListArray:
        return encoding.to_list_array(self.played.policies, self.played.plies)

    def final_board(self) -> pa.Array:
        return encoding.from_byte_matrix(
            rules.to_letters(self.played.final.board), pa.string()
        )

    def ending(self) -> pa.Array:
        final = self.played.final
        terminal_status = np.where(
            rules.is_in_check(final.board, final.side), "checkmate", "stalemate"
        )
        return pa.array(np.where(rules.has_legal_move(final), "open", terminal_status))


@functools.lru_cache(maxsize=1 << 16)
def _strip_annotations(word: str) -> list[str]:
    return [token for token in re.split(pgn.ANNOTATION_PATTERN, word) if token]


def _tokens(main_lines: pa.Array) -> pa.ListArray:
    """Tokenize each game's moves and result, dictionary-encoded as words have low cardinality."""
    words = pc.ascii_split_whitespace(main_lines)
    encoded_words = words.flatten().dictionary_encode()
    cleaned = [
        _strip_annotations(word) for word in encoded_words.dictionary.to_pylist()
    ]
    cleaned = pa.array(cleaned, pa.list_(pa.dictionary(pa.int32(), pa.string())))
    tokens_per_word = cleaned.take(encoded_words.indices)
    return pa.ListArray.from_arrays(
        tokens_per_word.offsets.take(words.offsets), tokens_per_word.values
    )


def _replay_batch(
    setups: pa.RecordBatch, max_plies: int | None
) -> Iterator[ReplayedGames]:
    """Replay a batch in slices with a bounded number of plies, never splitting a game."""
    tokens = _tokens(setups["main_line"])
    if max_plies is not None:
        tokens = pc.list_slice(tokens, 0, max_plies)
    slice_ids = np.cumsum(tokens.value_lengths().to_numpy()) // _MAX_PLIES_PER_SLICE
    boundaries = [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(setups)]
    for start, end in itertools.pairwise(boundaries):
        games = setups[start:end]
        game_tokens = tokens[start:end]
        yield ReplayedGames(
            games,
            game_tokens,
            playback.replay_games(_build_start_positions(games), game_tokens),
        )


def map_replayed_games(
    games: DataFrame,
    keep_cols: Sequence[str],
    build_batch: Callable[[ReplayedGames], pa.RecordBatch],
    schema: StructType | str,
    max_plies: int | None = None,
) -> DataFrame:
    """Replay `full_pgn` and apply `build_batch` to each slice of games, including `keep_cols`."""

    def replay_partition(batches: Batches) -> Batches:
        for batch in batches:
            yield from map(build_batch, _replay_batch(batch, max_plies))

    return map_batches(extract_game_setups(games, keep_cols), replay_partition, schema)


def replay(
    games: DataFrame,
    keep_cols: Sequence[str],
    outputs: Sequence[str],
    max_plies: int | None = None,
) -> DataFrame:
    """Return one row per replayed game with `keep_cols`, setup_error, white_starts and `outputs`.

    A game stops at its first token that does not match exactly one legal move. Spark cannot prune
    columns through Python code, so the caller lists the `outputs` it needs from OUTPUT_TYPES.
    """
    passthrough_cols = [*keep_cols, "setup_error", "white_starts"]

    def build_batch(replayed: ReplayedGames) -> pa.RecordBatch:
        columns = replayed.setups.select(passthrough_cols).columns + [
            getattr(replayed, name)() for name in outputs
        ]
        return pa.record_batch(columns, names=[*passthrough_cols, *outputs])

    added_fields = [
        "setup_error string",
        "white_starts boolean",
        *(f"{name} {OUTPUT_TYPES[name]}" for name in outputs),
    ]
    schema = extend_schema(games, list(keep_cols), ", ".join(added_fields))
    return map_replayed_games(games, keep_cols, build_batch, schema, max_plies)


def white_moves_at(ply_expr: str) -> Column:
    """Return whether White is to move at the given ply of a replayed game."""
    return F.expr(f"white_starts = ({ply_expr} % 2 = 0)")


def with_score(games: DataFrame) -> DataFrame:
    """Add White's `score`, derived from the result column."""
    return games.withColumn("score", features.result_score(F.col("result")))


def explode_positions(games: DataFrame) -> DataFrame:
    """Return one row per played ply: the board before the move, the side to move and the move."""
    plies = replay(games, ["game_id"], ["boards", "ucis"]).selectExpr(
        "*", "posexplode(boards) AS (ply, board)"
    )
    return plies.withColumn("white_to_move", white_moves_at("ply")).selectExpr(
        "game_id", "ply", "white_to_move", "ucis[ply] AS uci", "board"
    )


def explode_labelled_positions(games: DataFrame) -> DataFrame:
    """Return one row per played ply, labelled with the move id and the moving side's outcome."""
    plies = replay(
        with_score(games), ["game_id", "score"], ["boards", "policies"]
    ).selectExpr("*", "posexplode(boards) AS (ply, board)")
    value = features.score_for_side(F.col("score"), F.col("white_to_move")).cast(
        "float"
    )
    return plies.withColumn("white_to_move", white_moves_at("ply")).select(
        "game_id",
        "ply",
        "board",
        "white_to_move",
        F.expr("policies[ply] AS policy"),
        value.alias("value"),
    )


def filter_failed_replays(
    replayed_games: DataFrame, keep_cols: Sequence[str] = ("game_id",)
) -> DataFrame:
    """Return the games whose replay failed, given `replay` output with plies and bad_token."""
    return replayed_games.where(
        "setup_error IS NOT NULL OR bad_token IS NOT NULL"
    ).selectExpr(
        *keep_cols,
        "coalesce(setup_error, 'bad_move') AS reason",
        "if(setup_error IS NULL, plies, NULL) AS ply",
        "bad_token AS token",
    )


def find_replay_rejects(games: DataFrame) -> DataFrame:
    """Return the games that cannot be fully replayed, with their PGN and the failure reason."""
    keep_cols = ["game_id", "full_pgn"]
    return filter_failed_replays(
        replay(games, keep_cols, ["plies", "bad_token"]), keep_cols
    )


def check_final_positions(games: DataFrame) -> DataFrame:
    """Classify each replayable game's final position and flag results that contradict it."""
    replayed_games = (
        replay(
            games,
            ["game_id", "result"],
            ["plies", "bad_token", "final_board", "ending"],
        )
        .where("setup_error IS NULL AND bad_token IS NULL")
        .withColumn("white_to_move", white_moves_at("plies"))
    )
    expected_result = f"""CASE WHEN ending = 'stalemate' THEN '{features.DRAW}'
                          WHEN white_to_move THEN '{features.BLACK_WINS}'
                          ELSE '{features.WHITE_WINS}' END"""
    return replayed_games.selectExpr(
        "game_id",
        "final_board",
        "white_to_move",
        "ending",
        f"ending != 'open' AND result IS DISTINCT FROM {expected_result} AS result_conflict",
    )
