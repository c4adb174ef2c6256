"""Tests for game replay against known games, edge cases and the reference chess engine."""

import random

import pytest

from plylake.functions import boards
from plylake.kernels import encoding
from plylake.operators import replay, samples
from tests import slow_chess
from tests.slow_chess import START_FEN, Position
from tests.support import pgn, rows, table

# Standard perft positions and their node counts at depth 3.
PERFT_NODE_COUNTS = {
    START_FEN: 8902,
    "r3k2r/p1ppqpb1/bn2pnp1/3PN3/1p2P3/2N2Q1p/PPPBBPPP/R3K2R w KQkq - 0 1": 97862,
    "8/2p5/3p4/KP5r/1R3p1k/8/4P1P1/8 w - - 0 1": 2812,
    "r2q1rk1/pP1p2pp/Q4n2/bbp1p3/Np6/1B3NBn/pPPP1PPP/R3K2R b KQ - 0 1": 9467,
}

KNOWN_GAME_MOVE_IDS = {
    "1. e4 e5 2. Nf3 Nc6 3. Bb5 a6": [783, 3312, 398, 3633, 347, 3064],
    "1. f3 e5 2. g4 Qh4#": [839, 3312, 911, 3748],
    "1. d4 e6 2. Nc3 Nf6 3. Bg5 Be7 4. Qd2 O-O 5. 0-0-0 d5": [
        719,
        3320,
        80,
        3951,
        163,
        3895,
        199,
        3841,
        254,
        3248,
    ],
    "1. e4 a5 2. e5 d5 3. exd6 a4 4. dxc7 a3 5. cxb8=Q axb2 6. Qxa8 bxa1=N": [
        783,
        3056,
        1799,
        3248,
        2310,
        2040,
        2758,
        1528,
        4280,
        1017,
        3647,
        4055,
    ],
    "1. d4 e6 2. c4 Bb4+ 3. Nc3 Nf6 4. e3 O-O 5. Ne2 d5 6. a3 Nbd7": [
        719,
        3320,
        655,
        3868,
        80,
        3951,
        775,
        3841,
        389,
        3248,
        519,
        3642,
    ],
}

CASTLING_FEN = "r3k2r/8/8/8/8/8/8/R3K2R w KQkq - 0 1"

# In each case, only the last token fails to resolve to exactly one legal move.
MOVE_EDGE_CASES = [
    (START_FEN, "e4 e5 Ke3"),
    (START_FEN, "d4 d5 Nf3 Nf6 Nd2"),
    (START_FEN, "e4 d5 d5"),
    (START_FEN, "Nf3 a6 f4"),
    (START_FEN, "e4 a6 e5 d5 a3 a5 exd6"),
    (START_FEN, "e4 e5 g1f3"),
    (START_FEN, "e4 --"),
    (START_FEN, "e4=Q"),
    (START_FEN, "O-O"),
    (CASTLING_FEN, "Kg1"),
    (CASTLING_FEN, "Rf1 O-O"),
    (CASTLING_FEN, "Rg1 O-O"),
    (CASTLING_FEN, "Rb1 O-O-O Ra1 Kb8 O-O-O"),
    (CASTLING_FEN, "Ke2 Ra7 Ke1 Ra8 O-O"),
    (CASTLING_FEN, "Kd2 Ra7 Rhe1+ O-O"),
    (CASTLING_FEN.replace("KQkq", "Qk"), "O-O"),
    ("8/2p5/8/KP5r/8/8/8/7k b - - 0 1", "c5 bxc6"),
    ("7k/P7/8/8/8/8/8/K7 w - - 0 1", "a8"),
    ("7k/P7/8/8/8/8/8/K7 w - - 0 1", "a8=K"),
    ("7k/8/8/3pP3/8/8/8/K7 w - d6 0 1", "ed6 Kxg7+ d7# Kg8 d8Q Kh8"),
]

INVALID_FENS = [
    "",
    "rnbqkbnr/pppppppp/8/8",
    START_FEN.removesuffix(" 1"),
    START_FEN + " 1",
    START_FEN.replace(" w ", " x "),
    START_FEN.replace("KQkq", "HAha"),
    START_FEN.replace(" - ", " e4 "),
    START_FEN.replace("/8/8/8/8/", "/8/8/8/7/"),
    START_FEN.replace("/8/8/8/8/", "/8/8/8/44/"),
    START_FEN.replace("/8/8/8/8/", "/8/8/8/"),
    START_FEN.replace("rnbqk", "rnbkk"),
    START_FEN.replace("QKB", "QQB"),
]


def create_games_df(spark, texts, result=None):
    games = [
        {"game_id": f"{n:04d}", "full_pgn": text, "result": result}
        for n, text in enumerate(texts)
    ]
    return table(spark, "silver_games", games)


def _perft(position: Position, depth: int) -> int:
    moves = position.legal_moves()
    if depth == 1:
        return len(moves)
    return sum(_perft(position.after(move), depth - 1) for move in moves)


@pytest.mark.parametrize("fen", PERFT_NODE_COUNTS)
def test_reference_engine_matches_perft_counts(fen):
    assert _perft(Position.from_fen(fen), 3) == PERFT_NODE_COUNTS[fen]


def test_known_games_produce_expected_move_ids(spark):
    replayed_df = replay.replay(
        create_games_df(spark, KNOWN_GAME_MOVE_IDS), ["game_id"], ["policies"]
    )
    assert [list(ids) for _, ids in rows(replayed_df, "game_id", "policies")] == [
        *KNOWN_GAME_MOVE_IDS.values()
    ]


def test_replay_stops_at_first_invalid_token(spark):
    games = create_games_df(
        spark, [pgn(f"{moves} Ka1 *", FEN=fen) for fen, moves in MOVE_EDGE_CASES]
    )
    assert rows(
        replay.find_replay_rejects(games), "game_id", "reason", "ply", "token"
    ) == [
        (f"{n:04d}", "bad_move", moves.count(" "), moves.split()[-1])
        for n, (_, moves) in enumerate(MOVE_EDGE_CASES)
    ]


def test_variants_and_invalid_fens_produce_no_positions(spark):
    texts = [pgn(FEN=fen) for fen in INVALID_FENS]
    texts += [pgn(Variant="Chess960", FEN="x"), pgn(Variant="")]
    games = create_games_df(spark, [*texts, pgn(Variant="FROM position"), pgn("")])
    assert [
        row[1:] for row in rows(replay.find_replay_rejects(games).drop("full_pgn"))
    ] == ([("bad_fen", None, None)] * len(INVALID_FENS) + [("variant", None, None)] * 2)
    assert rows(replay.explode_positions(games), "uci") == [("e2e4",), ("e7e5",)]


def test_replay_skips_comments_and_variations(spark):
    text = '[Event "x"] \r\n\r\n1.e4! {[%clk 1]} (1. d4 (1. c4)) 1... e5 $2 ; Nf3\r\n2. d4 1-0 d5'
    assert rows(
        replay.explode_positions(create_games_df(spark, [text])), "ply", "uci"
    ) == [
        (0, "e2e4"),
        (1, "e7e5"),
        (2, "d2d4"),
    ]


def _generate_random_game(rng: random.Random) -> str:
    fen = rng.choice(
        [*PERFT_NODE_COUNTS, CASTLING_FEN, "k7/8/1K6/8/8/8/8/2Q5 w - - 0 1"]
    )
    position, tokens = Position.from_fen(fen), []
    for _ in range(rng.randrange(60)):
        if not (moves := position.legal_moves()):
            break
        special_moves = [m for m in moves if slow_chess.name(m[1]) == position.passant]
        special_moves += [m for m in moves if position.spellings(m)[0].startswith("O")]
        move = rng.choice(moves + special_moves * 10)
        unambiguous = [
            san for san in position.spellings(move) if len(position.named_by(san)) == 1
        ]
        possibly_invalid = [position.spellings(move)[0], "O-O", "O-O-O", *tokens[-4:]]
        tokens.append(
            rng.choice(possibly_invalid if rng.random() < 0.02 else unambiguous)
        )
        position = position.after(move)
    return pgn(" ".join(tokens), FEN=fen)


def test_random_games_match_reference_engine(spark):
    rng = random.Random(1)
    texts = [_generate_random_game(rng) for _ in range(400)]
    expected = {f"{n:04d}": slow_chess.replay(text) for n, text in enumerate(texts)}
    games = create_games_df(spark, texts, result="1-0").repartition(3)

    assert rows(replay.explode_positions(games)) == [
        (game_id, ply, white, uci, board)
        for game_id, game in expected.items()
        for ply, (board, white, uci) in enumerate(game.plies)
    ]
    assert rows(replay.find_replay_rejects(games).drop("full_pgn")) == [
        (game_id, *game.failure) for game_id, game in expected.items() if game.failure
    ]

    endings = []
    for game_id, (_, final, failure) in expected.items():
        if not failure:
            terminal_state = "checkmate" if final.in_check() else "stalemate"
            ending = "open" if final.legal_moves() else terminal_state
            conflict = ending == "stalemate" or ending == "checkmate" and final.white
            endings.append((game_id, final.board(), final.white, ending, conflict))
    assert {row[3] for row in endings} == {"open", "checkmate", "stalemate"}
    assert rows(replay.check_final_positions(games)) == endings


def test_en_passant_can_be_the_only_way_out_of_check(spark):
    fen = "8/8/6pp/6pk/7p/7K/6P1/8 w - - 0 1"
    games = create_games_df(
        spark, [pgn("g4+", FEN=fen), pgn("g4#", FEN=fen.replace("7K/6P1", "6PK/8"))]
    )
    assert rows(
        replay.check_final_positions(games), "game_id", "ending", "result_conflict"
    ) == [
        ("0000", "open", False),
        ("0001", "checkmate", True),
    ]


def test_large_batch_is_fully_replayed(spark):
    games = create_games_df(spark, ["Nf3 Nf6 Ng1 Ng8 " * 500] * 600).coalesce(1)
    replayed_df = replay.replay(games, [], ["plies", "final_board"])
    assert (
        rows(replayed_df, "plies", "final_board") == [(2000, boards.START_BOARD)] * 600
    )


@pytest.mark.parametrize(
    ("result", "values"),
    [("1-0", "1.0 -1.0 1.0"), ("0-1", "-1.0 1.0 -1.0"), (None, "0.0 0.0 0.0")],
)
def test_values_are_relative_to_side_to_move_and_never_negative_zero(
    spark, result, values
):
    labelled_df = replay.explode_labelled_positions(
        create_games_df(spark, ["1. e4 e5 2. Nf3"], result)
    )
    assert (
        " ".join(str(value) for _, value in rows(labelled_df, "ply", "value")) == values
    )


def test_sparse_and_dense_state_encodings_match_board(spark):
    positions = replay.explode_positions(create_games_df(spark, KNOWN_GAME_MOVE_IDS))
    encoded_df = samples.with_state(samples.with_sparse_state(positions))
    for board, nonzero_indices, state in rows(
        encoded_df, "board", "state_ones", "state"
    ):
        assert list(nonzero_indices) == slow_chess.encode_board(board)
        assert state == bytes(index in nonzero_indices for index in range(768))


def test_action_vocabulary_indexes_all_moves(spark):
    expected = list(slow_chess.build_move_index())
    assert rows(samples.build_action_vocabulary(spark)) == list(enumerate(expected))
    assert encoding.UCI_NAMES.to_pylist() == expected
    known_ids = {
        "a1b1": 0,
        "e2e4": 783,
        "h8g8": 4031,
        "a2a1q": 4032,
        "a7a8q": 4236,
        "h7h8n": 4407,
    }
    assert {move: expected.index(move) for move in known_ids} == known_ids
