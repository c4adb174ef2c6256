"""A simple, unoptimised chess reference implementation for validating the vectorised replay.

It generates the legal moves of a position by scanning the board, then selects the one that
matches a SAN token.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

START_FEN = "rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w KQkq - 0 1"

Square = tuple[int, int]
Move = tuple[Square, Square, str]

_ORTHOGONAL_DIRECTIONS = [(1, 0), (-1, 0), (0, 1), (0, -1)]
_DIAGONAL_DIRECTIONS = [(1, 1), (1, -1), (-1, 1), (-1, -1)]
_KNIGHT_OFFSETS = [
    (1, 2),
    (2, 1),
    (-1, 2),
    (-2, 1),
    (1, -2),
    (2, -1),
    (-1, -2),
    (-2, -1),
]
_PIECE_DIRECTIONS = {
    "n": _KNIGHT_OFFSETS,
    "b": _DIAGONAL_DIRECTIONS,
    "r": _ORTHOGONAL_DIRECTIONS,
} | dict.fromkeys("qk", _ORTHOGONAL_DIRECTIONS + _DIAGONAL_DIRECTIONS)


def name(square: Square) -> str:
    return "abcdefgh"[square[0]] + str(square[1] + 1)


def uci(move: Move) -> str:
    return name(move[0]) + name(move[1]) + move[2]


class Position(NamedTuple):
    pieces: dict[Square, str]
    white: bool
    rights: str
    passant: str

    @classmethod
    def from_fen(cls, fen: str) -> "Position":
        placement, side, rights, en_passant, _, _ = fen.split()
        ranks = re.sub(r"\d", lambda match: "." * int(match[0]), placement).split("/")[
            ::-1
        ]
        pieces = {
            (x, y): c
            for y, rank in enumerate(ranks)
            for x, c in enumerate(rank)
            if c != "."
        }
        return cls(pieces, side == "w", rights, en_passant)

    def board(self) -> str:
        return "".join(self.pieces.get((x, y), ".") for y in range(8) for x in range(8))

    def _own(self, symbol: str) -> str:
        return symbol.upper() if self.white else symbol

    def _rays(self, origin: Square, piece_type: str) -> Iterator[Square]:
        for dx, dy in _PIECE_DIRECTIONS[piece_type]:
            x, y = origin[0] + dx, origin[1] + dy
            while 0 <= x < 8 and 0 <= y < 8:
                yield x, y
                if (x, y) in self.pieces or piece_type in "nk":
                    break
                x, y = x + dx, y + dy

    def _is_threatened(self, square: Square) -> bool:
        pawn_rank = square[1] + (1 if self.white else -1)
        candidates = [("p", (square[0] + dx, pawn_rank)) for dx in (-1, 1)]
        candidates += [
            (piece_type, origin)
            for piece_type in _PIECE_DIRECTIONS
            for origin in self._rays(square, piece_type)
        ]
        return any(
            self.pieces.get(origin) == self._own(piece_type).swapcase()
            for piece_type, origin in candidates
        )

    def in_check(self) -> bool:
        king = self._own("k")
        return self._is_threatened(
            next(square for square, c in self.pieces.items() if c == king)
        )

    def _pawn_targets(self, x: int, y: int) -> Iterator[Square]:
        step = 1 if self.white else -1
        if (x, y + step) not in self.pieces:
            yield x, y + step
            if y == (1 if self.white else 6) and (x, y + 2 * step) not in self.pieces:
                yield x, y + 2 * step
        for target in ((file, y + step) for file in (x - 1, x + 1) if 0 <= file < 8):
            if target in self.pieces or name(target) == self.passant:
                yield target

    def _castling_targets(self, y: int) -> Iterator[Square]:
        for right, empty_files, king_path in (
            ("k", (5, 6), (4, 5, 6)),
            ("q", (1, 2, 3), (4, 3, 2)),
        ):
            if (
                self._own(right) in self.rights
                and not any((x, y) in self.pieces for x in empty_files)
                and not any(self._is_threatened((x, y)) for x in king_path)
            ):
                yield king_path[-1], y

    def _tries(self, piece_types: str = "pnbrqk") -> Iterator[Move]:
        own_pieces = {
            square: c.lower()
            for square, c in self.pieces.items()
            if c.isupper() == self.white
        }
        for origin, piece_type in own_pieces.items():
            if piece_type not in piece_types:
                continue
            targets = list(
                self._pawn_targets(*origin)
                if piece_type == "p"
                else self._rays(origin, piece_type)
            )
            if piece_type == "k":
                targets += self._castling_targets(origin[1])
            for target in targets:
                if target not in own_pieces:
                    for promotion in (
                        "qrbn" if piece_type == "p" and target[1] in (0, 7) else [""]
                    ):
                        yield origin, target, promotion

    def after(self, move: Move) -> "Position":
        origin, target, promotion = move
        pieces, en_passant = dict(self.pieces), "-"
        piece = pieces.pop(origin)
        if piece in "Pp" and name(target) == self.passant:
            del pieces[target[0], origin[1]]
        if piece in "Pp" and abs(target[1] - origin[1]) == 2:
            en_passant = name((origin[0], (origin[1] + target[1]) // 2))
        if piece in "Kk" and abs(target[0] - origin[0]) == 2:
            rook_from, rook_to = (7, 5) if target[0] == 6 else (0, 3)
            pieces[rook_to, origin[1]] = pieces.pop((rook_from, origin[1]))
        pieces[target] = self._own(promotion) or piece
        rights_by_square = {
            "e1": "KQ",
            "h1": "K",
            "a1": "Q",
            "e8": "kq",
            "h8": "k",
            "a8": "q",
        }
        lost_rights = rights_by_square.get(name(origin), "") + rights_by_square.get(
            name(target), ""
        )
        rights = "".join(right for right in self.rights if right not in lost_rights)
        return Position(pieces, not self.white, rights, en_passant)

    def _is_legal(self, move: Move) -> bool:
        return not self.after(move)._replace(white=self.white).in_check()

    def legal_moves(self) -> list[Move]:
        return list(filter(self._is_legal, self._tries()))

    def spellings(self, move: Move) -> list[str]:
        """Return the SAN variants of a move, shortest first, omitting x, + and #."""
        origin, target, promotion = move
        piece = self.pieces[origin].upper()
        origin_name = name(origin)
        if piece == "K" and abs(origin[0] - target[0]) == 2:
            return ["O-O" if target[0] == 6 else "O-O-O"]
        disambiguators = ["", origin_name[0], origin_name[1], origin_name]
        if piece == "P" and origin[0] != target[0]:
            disambiguators = [origin_name[0], origin_name]
        suffix = f"={promotion.upper()}" if promotion else ""
        return [
            piece.strip("P") + disambiguator + name(target) + suffix
            for disambiguator in disambiguators
        ]

    def named_by(self, token: str) -> list[Move]:
        san = re.sub(r"x(?=[a-h][1-8])|[+#]$", "", token).replace("0", "O")
        piece_type = {"N": "n", "B": "b", "R": "r", "Q": "q", "K": "k", "O": "k"}.get(
            san[:1], "p"
        )
        return [
            m
            for m in self._tries(piece_type)
            if san in self.spellings(m) and self._is_legal(m)
        ]


class ReplayResult(NamedTuple):
    plies: list[tuple[str, bool, str]]
    final: Position | None
    failure: tuple[str, int | None, str | None] | None


def replay(full_pgn: str) -> ReplayResult:
    """Replay a game, recording each ply as (board, white_to_move, uci).

    The PGN must not contain comments or variations.
    """
    tags = dict(re.findall(r'(?m)^\[(\w+) "(.*)"\][ \t]*$', full_pgn))
    if tags.get("Variant", "standard").lower() not in ("standard", "from position"):
        return ReplayResult([], None, ("variant", None, None))
    if len(tags.get("FEN", START_FEN).split()) != 6:
        return ReplayResult([], None, ("bad_fen", None, None))
    position = Position.from_fen(tags.get("FEN", START_FEN))
    plies = []
    for token in re.sub(r"(?m)^\[.*$|\d+\.+", " ", full_pgn).split():
        if token in ("1-0", "0-1", "1/2-1/2", "*"):
            break
        moves = position.named_by(token)
        if len(moves) != 1:
            return ReplayResult(plies, position, ("bad_move", len(plies), token))
        plies.append((position.board(), position.white, uci(moves[0])))
        position = position.after(moves[0])
    return ReplayResult(plies, position, None)


def build_move_index() -> dict[str, int]:
    squares = [name((index % 8, index // 8)) for index in range(64)]
    moves = [a + b for a in squares for b in squares if a != b]
    for origin in [*range(8, 16), *range(48, 56)]:
        for target in (origin + step for step in (-9, -8, -7, 7, 8, 9)):
            if 0 <= target < 64:
                moves += [
                    squares[origin] + squares[target] + promotion
                    for promotion in "qrbn"
                ]
    return {move: index for index, move in enumerate(moves)}


def encode_board(board: str) -> list[int]:
    return sorted(
        64 * "PNBRQKpnbrqk".index(c) + square
        for square, c in enumerate(board)
        if c != "."
    )
