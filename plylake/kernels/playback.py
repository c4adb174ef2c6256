"""Replay a batch of games in lockstep: step n applies ply n of every active game."""

import functools
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from plylake.kernels import rules
from plylake.kernels.encoding import SQUARE_NAMES, MOVE_VOCABULARY
from plylake.kernels.rules import (
    COLOUR_BITS,
    KING,
    NO_SQUARE,
    PAWN,
    ROOK,
    Moves,
    Positions,
)

CASTLING_RIGHTS = "KQkq"

_SAN_PATTERN = re.compile(
    r"([NBRQK]?)([a-h]?)([1-8]?)x?([a-h][1-8])(?:=?([NBRQ]))?[+#]?"
)
_CASTLING_PATTERN = re.compile(r"[O0]-[O0](-[O0])?[+#]?")
_PIECE_KIND_BY_LETTER = dict(zip(["", *"NBRQK"], rules.KINDS, strict=True))
_NO_KIND = sum(rules.KINDS)
_ANY_FILE_OR_RANK = 0xFF
_NO_CASTLING = -1

# Bitmask of the castling rights retained after a move from or to each square.
_CASTLING_RIGHTS_MASKS = np.full(64, 0b1111, np.uint8)
_CASTLING_RIGHTS_MASKS[[7, 0, 4, 63, 56, 60]] = (
    0b1110,
    0b1101,
    0b1100,
    0b1011,
    0b0111,
    0b0011,
)


def _build_policy_table() -> np.ndarray:
    table = np.zeros((64, 64, rules.QUEEN + 1), np.int32)
    for policy, (origin, target, letter) in enumerate(MOVE_VOCABULARY):
        table[
            origin, target, _PIECE_KIND_BY_LETTER[letter.upper()] if letter else 0
        ] = policy
    return table


_POLICY_TABLE = _build_policy_table()


class Playback(NamedTuple):
    plies: np.ndarray  # per game: number of plies played before the first illegal token
    policies: np.ndarray  # per played ply, ordered by game: the move id
    final: Positions
    steps: list[np.ndarray]  # the boards at the start of each step
    order: np.ndarray  # per played ply: its index into the concatenated `steps`

    def boards(self) -> np.ndarray:
        """Return the board before each played ply."""
        return np.concatenate(self.steps).take(self.order, axis=0)


@functools.lru_cache(maxsize=1 << 16)
def _parse_san_token(token: str) -> tuple[int, ...]:
    """Parse SAN into (kind, origin file mask, origin rank mask, target, promotion, castling wing)."""
    if castling_match := _CASTLING_PATTERN.fullmatch(token):
        return _NO_KIND, 0, 0, 0, 0, int(castling_match[1] is not None)
    if san_match := _SAN_PATTERN.fullmatch(token):
        piece, file, rank, target, promotion = san_match.groups()
        if (promotion is not None) == (not piece and target[1] in "18"):
            file = file or ("" if piece else target[0])
            file_mask = 1 << ord(file) - ord("a") if file else _ANY_FILE_OR_RANK
            rank_mask = 1 << int(rank) - 1 if rank else _ANY_FILE_OR_RANK
            promotion_kind = _PIECE_KIND_BY_LETTER.get(promotion, 0)
            return (
                _PIECE_KIND_BY_LETTER[piece],
                file_mask,
                rank_mask,
                SQUARE_NAMES.index(target),
                promotion_kind,
                _NO_CASTLING,
            )
    return _NO_KIND, 0, 0, 0, 0, _NO_CASTLING


def _get_castling_moves(
    positions: Positions, row: np.ndarray, wing: np.ndarray
) -> Moves:
    """Return the king moves for rows where castling is allowed; `wing` is 1 for queenside."""
    board, side, rights, _ = positions.take(row)
    indices = np.arange(len(row))
    king_square = 4 + 56 * side
    direction = 1 - 2 * wing
    rook_square = king_square + 3 - 7 * wing
    can_castle = (
        (rights >> (2 * side + wing) & 1 == 1)
        & (board[indices, king_square] == KING | COLOUR_BITS[side])
        & (board[indices, rook_square] == ROOK | COLOUR_BITS[side])
        & rules.is_path_clear(board, Moves(indices, king_square, rook_square))
        & ~rules.is_attacked(board, king_square, 1 - side)
        & ~rules.is_attacked(board, king_square + direction, 1 - side)
    )
    return Moves(row, king_square, king_square + 2 * direction).where(can_castle)


def _play_one_ply(
    positions: Positions, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Positions]:
    """Return (rows, move ids, next positions) for tokens that match exactly one legal move."""
    kind, file_mask, rank_mask, target, promotion, wing = tokens
    moves = rules.pseudo_legal_moves_to(positions, kind, target)
    origin_matches = (file_mask[moves.row] >> (moves.origin & 7)) & (
        rank_mask[moves.row] >> (moves.origin >> 3)
    )
    moves = moves.where(origin_matches & 1 == 1)
    if len(castling_rows := np.flatnonzero(wing != _NO_CASTLING)):
        castling_moves = _get_castling_moves(
            positions, castling_rows, wing[castling_rows]
        )
        moves = Moves(*map(np.append, moves, castling_moves))

    boards, is_legal = rules.apply_moves(positions, moves)
    is_unique = is_legal & (
        np.bincount(moves.row[is_legal], minlength=len(kind))[moves.row] == 1
    )
    board, (row, origin, target) = boards.compress(is_unique, axis=0), moves.where(
        is_unique
    )
    side = positions.side[row]
    promotion = promotion[row]
    if (is_promotion := promotion > 0).any():
        board[is_promotion, target[is_promotion]] = (promotion | COLOUR_BITS[side])[
            is_promotion
        ]
    is_double_push = (positions.board[row, origin] & PAWN > 0) & (
        abs(target - origin) == 16
    )
    en_passant = np.where(is_double_push, (origin + target) >> 1, NO_SQUARE)
    rights = (
        positions.castling[row]
        & _CASTLING_RIGHTS_MASKS[origin]
        & _CASTLING_RIGHTS_MASKS[target]
    )
    return (
        row,
        _POLICY_TABLE[origin, target, promotion],
        Positions(board, 1 - side, rights, en_passant),
    )


def replay_games(start_positions: Positions, tokens: pa.ListArray) -> Playback:
    """Replay each game's dictionary-encoded SAN tokens, stopping at the first illegal move."""
    lengths = tokens.value_lengths().to_numpy()
    flat_tokens = tokens.flatten()
    dictionary = [*flat_tokens.dictionary.to_pylist(), "no further move"]
    parsed_tokens = np.array([_parse_san_token(token) for token in dictionary]).T.copy()
    token_ids = np.insert(
        flat_tokens.indices.to_numpy(), np.cumsum(lengths), len(dictionary) - 1
    )
    game_offsets = np.cumsum(lengths + 1) - lengths - 1

    policies, order = np.full((2, len(token_ids)), -1, np.int32)
    plies = np.zeros(len(lengths), np.int32)
    final = Positions(*map(np.empty_like, start_positions))
    active_games = np.arange(len(lengths))
    positions = start_positions
    steps = []
    board_offset = 0
    while len(active_games):
        cursors = game_offsets[active_games] + len(steps)
        moved_rows, move_ids, next_positions = _play_one_ply(
            positions, parsed_tokens.take(token_ids[cursors], axis=1)
        )
        policies[cursors[moved_rows]], order[cursors[moved_rows]] = (
            move_ids,
            board_offset + moved_rows,
        )
        if len(moved_rows) < len(active_games):
            stopped_rows = np.delete(np.arange(len(active_games)), moved_rows)
            plies[active_games[stopped_rows]] = len(steps)
            for field, values in zip(final, positions.take(stopped_rows), strict=True):
                field[active_games[stopped_rows]] = values
        steps.append(positions.board)
        active_games, positions, board_offset = (
            active_games[moved_rows],
            next_positions,
            board_offset + len(active_games),
        )
    was_played = policies >= 0
    return Playback(plies, policies[was_played], final, steps, order[was_played])
