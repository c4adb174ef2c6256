"""Vectorized chess move generation for thousands of positions at once.

Each square has one bit set for its piece kind and one for its colour. The move tables use the same
encoding, so a single AND of a board with a table row finds the pieces that can reach a square.
"""

from typing import NamedTuple

import numpy as np

from plylake.kernels.encoding import PIECE_LETTERS

PAWN, KNIGHT, BISHOP, ROOK, QUEEN, KING = KINDS = (1, 2, 4, 8, 16, 32)
COLOUR_BITS = np.array([64, 128], np.uint8)
NO_SQUARE = -1

_BOTH_COLOURS = 64 | 128
_LETTERS = f".{PIECE_LETTERS}".encode()
_PIECE_CODES = bytes([0, *(colour | kind for colour in COLOUR_BITS for kind in KINDS)])


class Positions(NamedTuple):
    board: np.ndarray  # [n, 64] piece bits
    side: np.ndarray  # 0 if White is to move, else 1
    castling: np.ndarray  # bitmask of the castling rights K, Q, k and q
    passant: np.ndarray  # the en passant target square, or NO_SQUARE

    def take(self, rows: np.ndarray) -> "Positions":
        return Positions(*(field.take(rows, axis=0) for field in self))


class Moves(NamedTuple):
    row: np.ndarray  # index of the position the move applies to
    origin: np.ndarray
    target: np.ndarray

    def where(self, mask: np.ndarray) -> "Moves":
        (indices,) = mask.nonzero()
        return Moves(self.row[indices], self.origin[indices], self.target[indices])


def _translate(matrix: np.ndarray, old: bytes, new: bytes) -> np.ndarray:
    translated = bytearray(matrix).translate(bytes.maketrans(old, new))
    return np.frombuffer(translated, np.uint8).reshape(matrix.shape)


def from_letters(letters: np.ndarray) -> np.ndarray:
    """Convert boards from piece letters to piece bits."""
    return _translate(letters, _LETTERS, _PIECE_CODES)


def to_letters(board: np.ndarray) -> np.ndarray:
    return _translate(board, _PIECE_CODES, _LETTERS)


def _build_move_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    target, origin = np.ogrid[:64, :64]
    rank_delta = target // 8 - origin // 8
    file_delta = target % 8 - origin % 8
    distance = np.maximum(abs(rank_delta), abs(file_delta))
    is_straight = (rank_delta == 0) != (file_delta == 0)
    is_diagonal = (abs(rank_delta) == abs(file_delta)) & (distance > 0)
    non_pawn_attacks = KNIGHT * (abs(rank_delta * file_delta) == 2) + KING * (
        distance == 1
    )
    non_pawn_attacks += (BISHOP + QUEEN) * is_diagonal + (ROOK + QUEEN) * is_straight

    attacks, reach = np.zeros((2, 2, 64, 64), np.uint8)
    for side, (forward, home_rank) in enumerate([(1, 1), (-1, 6)]):
        is_pawn_advance = (rank_delta == forward) | (rank_delta == 2 * forward) & (
            origin // 8 == home_rank
        )
        attacks[side] = (
            COLOUR_BITS[side]
            + non_pawn_attacks
            + PAWN * ((rank_delta == forward) & (abs(file_delta) == 1))
        )
        reach[side] = attacks[side] + PAWN * (is_pawn_advance & (file_delta == 0))

    between = np.zeros((64, 64), np.uint64)
    for steps in range(1, 7):
        square = (origin + steps * (8 * np.sign(rank_delta) + np.sign(file_delta))) % 64
        is_between = (is_straight | is_diagonal) & (steps < distance)
        between |= is_between.astype(np.uint64) << square.astype(np.uint64)
    return attacks.reshape(128, 64), reach.reshape(128, 64), between.ravel()


# _ATTACKS and _REACH, row 64 * side + target: the pieces on each square that attack, or can move to,
# the target on an empty board. _BETWEEN, entry 64 * target + origin: bitboard of the squares between.
_ATTACKS, _REACH, _BETWEEN = _build_move_tables()
_REACH_FROM = _REACH.reshape(2, 64, 64).transpose(0, 2, 1).reshape(128, 64)


def _find_set_squares(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    (flat_indices,) = mask.ravel().nonzero()
    return flat_indices >> 6, flat_indices & 63


def _find_pieces_reaching(
    table: np.ndarray, side: np.ndarray, square: np.ndarray, pieces: np.ndarray
) -> np.ndarray:
    rows = table.take(64 * side + square, axis=0)
    return np.bitwise_and(rows, pieces, out=rows)


def piece_at(board: np.ndarray, row: np.ndarray, square: np.ndarray) -> np.ndarray:
    return board.take(64 * row + square)


def is_path_clear(board: np.ndarray, moves: Moves) -> np.ndarray:
    """Return whether the squares between each move's origin and target are empty."""
    occupied = np.packbits(board, bitorder="little").view("<u8")
    return _BETWEEN[64 * moves.target + moves.origin] & occupied[moves.row] == 0


def is_attacked(
    board: np.ndarray, square: np.ndarray, by_side: np.ndarray
) -> np.ndarray:
    """Return whether `by_side` attacks the given square of each board."""
    row, origin = _find_set_squares(
        _find_pieces_reaching(_ATTACKS, by_side, square, board)
        > COLOUR_BITS[by_side][:, None]
    )
    attacked = np.zeros(len(board), bool)
    attacked[row[is_path_clear(board, Moves(row, origin, square[row]))]] = True
    return attacked


def is_in_check(board: np.ndarray, side: np.ndarray) -> np.ndarray:
    king_square = (board == (KING | COLOUR_BITS[side])[:, None]).argmax(axis=1)
    return is_attacked(board, king_square, 1 - side)


def _filter_unobstructed(positions: Positions, moves: Moves) -> Moves:
    """Filter empty-board moves to those that satisfy the blocking and capture rules."""
    board = positions.board
    row, origin, target = moves = moves.where(is_path_clear(board, moves))
    piece = piece_at(board, row, origin)
    target_piece = piece_at(board, row, target)
    is_capture = target_piece > 0
    changes_file = (origin ^ target) & 7 > 0
    if len(
        en_passant := np.flatnonzero(changes_file & (target == positions.passant[row]))
    ):
        adjacent_piece = piece_at(
            board, row[en_passant], (origin[en_passant] & 56) | (target[en_passant] & 7)
        )
        is_capture[en_passant] |= adjacent_piece == piece[en_passant] ^ _BOTH_COLOURS
    is_valid_target = target_piece & (piece & _BOTH_COLOURS | KING) == 0
    return moves.where(
        is_valid_target & ((piece & PAWN == 0) | (changes_file == is_capture))
    )


def pseudo_legal_moves_to(
    positions: Positions, kind: np.ndarray, target: np.ndarray
) -> Moves:
    """Return the side to move's moves of piece type `kind` to `target`, ignoring king safety."""
    piece = (kind.astype(np.uint8) | COLOUR_BITS[positions.side])[:, None]
    row, origin = _find_set_squares(
        _find_pieces_reaching(_REACH, positions.side, target, positions.board) == piece
    )
    return _filter_unobstructed(positions, Moves(row, origin, target[row]))


def pseudo_legal_moves(positions: Positions) -> Moves:
    """Return all non-castling moves for the side to move, ignoring king safety."""
    is_own_piece = (positions.board & COLOUR_BITS[positions.side][:, None]) > 0
    row, origin = _find_set_squares(is_own_piece)
    piece = piece_at(positions.board, row, origin)[:, None]
    is_reachable = (
        _find_pieces_reaching(_REACH_FROM, positions.side[row], origin, piece) == piece
    )
    piece_index, target = _find_set_squares(
        is_reachable & (~is_own_piece).take(row, axis=0)
    )
    return _filter_unobstructed(
        positions, Moves(row[piece_index], origin[piece_index], target)
    )


def apply_moves(positions: Positions, moves: Moves) -> tuple[np.ndarray, np.ndarray]:
    """Return the board after each move, without promotion, and whether the mover's king is safe."""
    board, (row, origin, target) = positions.board.take(moves.row, axis=0), moves
    indices = np.arange(len(board))
    piece = piece_at(board, indices, origin)
    target_piece = piece_at(board, indices, target)
    is_en_passant = (
        (piece & PAWN > 0) & (target_piece == 0) & ((origin ^ target) & 7 > 0)
    )
    board[indices, origin] = 0
    board[indices, target] = piece
    if is_en_passant.any():
        board[is_en_passant, ((origin & 56) | (target & 7))[is_en_passant]] = 0
    if (is_castling := (piece & KING > 0) & (abs(target - origin) == 2)).any():
        rook_square = np.where(target > origin, origin + 3, origin - 4)[is_castling]
        board[is_castling, (origin + target)[is_castling] // 2] = board[
            is_castling, rook_square
        ]
        board[is_castling, rook_square] = 0
    return board, ~is_in_check(board, positions.side[row])


def has_legal_move(positions: Positions) -> np.ndarray:
    """Return whether the side to move has a legal move in each position.

    Castling can be skipped: whenever it is legal, so is the king's step towards the rook.
    """
    moves = pseudo_legal_moves(positions)
    _, is_legal = apply_moves(positions, moves)
    return np.bincount(moves.row[is_legal], minlength=len(positions.board)) > 0
