"""Tests comparing replay-based queries with pure-Python results from the reference chess engine."""

import random
from collections import Counter, defaultdict

import pytest

from plylake import scratch
from plylake.operators import openings, replay, sketches, variations
from plylake.queries import positions, streams
from tests import slow_chess
from tests.support import assert_same_rows, export, local, rows, read_rows, table

SCORE_BY_RESULT = {"1-0": 1, "0-1": -1}


@pytest.fixture(scope="module")
def replayed(medium_dir):
    games = sorted(
        read_rows(medium_dir, "silver_games"), key=lambda game: game["game_id"]
    )
    return [(game, slow_chess.replay(game["full_pgn"])) for game in games]


def _expected_samples(replayed):
    move_index = slow_chess.build_move_index()
    for game, replay_result in replayed:
        score = SCORE_BY_RESULT.get(game["result"], 0)
        for ply, (board, white, uci) in enumerate(replay_result.plies):
            yield game["game_id"], ply, board, white, uci, move_index[uci], (
                score if white else -score
            )


@pytest.fixture(scope="module")
def outcomes(replayed):
    """Return the outcome value of every visit, grouped by position and move."""
    values_by_position = defaultdict(lambda: defaultdict(list))
    for _, _, board, white, uci, _, value in _expected_samples(replayed):
        values_by_position[board, white][uci].append(value)
    return dict(values_by_position)


def _most_played_move(moves: dict[str, list]) -> str:
    return min(moves, key=lambda uci: (-len(moves[uci]), uci))


def _count_visits(moves: dict[str, list]) -> int:
    return sum(map(len, moves.values()))


def test_positions_and_rejects(spark, medium_dir, replayed):
    assert rows(positions.game_positions(spark, medium_dir)) == [
        (game_id, ply, white, uci, board)
        for game_id, ply, board, white, uci, _, _ in _expected_samples(replayed)
    ]
    assert rows(positions.replay_rejects(spark, medium_dir)) == [
        (game["game_id"], *replay_result.failure)
        for game, replay_result in replayed
        if replay_result.failure
    ]


def test_final_positions(spark, medium_dir, replayed):
    expected = []
    for game, (_, final, failure) in replayed:
        if not failure:
            ending, expected_result = "open", game["result"]
            if not final.legal_moves():
                checkmate = ("checkmate", "0-1" if final.white else "1-0")
                ending, expected_result = (
                    checkmate if final.in_check() else ("stalemate", "1/2-1/2")
                )
            conflict = expected_result != game["result"]
            expected.append(
                (game["game_id"], final.board(), final.white, ending, conflict)
            )
    assert rows(positions.final_position_check(spark, medium_dir)) == expected


def test_training_samples(spark, medium_dir, replayed):
    assert rows(positions.training_samples(spark, medium_dir)) == [
        (game_id, ply, tuple(slow_chess.encode_board(board)), policy, value)
        for game_id, ply, board, _, _, policy, value in _expected_samples(replayed)
    ]


def test_chunk_files(spark, medium_dir, replayed):
    expected = []
    for chunk, start in enumerate(range(0, len(replayed), 100)):
        games = replayed[start : start + 100]
        _, _, boards, _, _, policies, values = zip(
            *_expected_samples(games), strict=True
        )
        id_range = games[0][0]["game_id"], games[-1][0]["game_id"]
        state_checksum = sum(sum(slow_chess.encode_board(board)) for board in boards)
        policy_checksum = sum(
            index * policy for index, policy in enumerate(policies, start=1)
        )
        name = f"20250115_020000_chunk_{chunk}.npz"
        expected.append(
            (
                chunk,
                name,
                *id_range,
                len(boards),
                state_checksum,
                policy_checksum,
                sum(values),
            )
        )
    assert rows(positions.gold_tensors(spark, medium_dir)) == expected


def test_position_book_batch_and_streaming(spark, medium_dir, outcomes):
    expected = [
        (
            *position,
            uci,
            len(values),
            sum(values),
            sum(values) / len(values),
            len(values) / _count_visits(moves),
        )
        for position, moves in outcomes.items()
        for uci, values in moves.items()
    ]
    assert_same_rows(positions.position_move_stats(spark, medium_dir), expected)
    streamed_df = streams.position_stats_stream(spark, medium_dir)
    assert_same_rows(streamed_df, [row[:5] for row in expected])


def test_best_moves(spark, medium_dir, outcomes):
    expected = []
    for position, moves in outcomes.items():
        values = moves[best_move := _most_played_move(moves)]
        mean = sum(values) / len(values)
        expected.append(
            (*position, best_move, len(values), mean, _count_visits(moves), len(moves))
        )
    assert_same_rows(positions.best_move_per_position(spark, medium_dir), expected)


def _expected_variations(replay_results, min_visits, max_plies):
    moves = defaultdict(lambda: defaultdict(list))
    transitions = {}
    for game in replay_results:
        for ply, (board, white, uci) in enumerate(game.plies, start=1):
            moves[board, white][uci].append(0)
            next_board = (
                game.plies[ply][0] if ply < len(game.plies) else game.final.board()
            )
            transitions[(board, white), uci] = next_board, not white
    for start in [
        position for position in moves if _count_visits(moves[position]) >= min_visits
    ]:
        path, line, stop_reason = [start], [], None
        while not stop_reason:
            line.append(_most_played_move(moves[path[-1]]))
            next_position = transitions[path[-1], line[-1]]
            if next_position not in moves:
                stop_reason = "out_of_book"
            elif next_position in path:
                stop_reason = "cycle"
            elif len(line) == max_plies:
                stop_reason = "depth"
            path.append(next_position)
        yield *start, " ".join(line), len(line), stop_reason


def test_principal_variations(spark, medium_dir, replayed):
    expected = list(
        _expected_variations([replay_result for _, replay_result in replayed], 10, 20)
    )
    assert_same_rows(positions.principal_variations(spark, medium_dir), expected)


@pytest.mark.parametrize(("min_visits", "max_plies"), [(1, 4), (2, 5), (2, 1), (3, 9)])
def test_variations_handle_cycles_and_transpositions(spark, min_visits, max_plies):
    texts = [
        "Nf3 Nf6 Ng1 Ng8 Nf3 Nf6 Ng1",
        "e4 e6 d4",
        "e4 e6",
        "d4 e6 e4 d5 e5 f5 exf6 Nxf6 Bd3 Bd6 Nf3 O-O",
        "a3 a6 h3 h6 Rh2 Rh7 Rh1 Rh8 Ra2 Ra7 Ra1 Ra8 Nc3 Nc6 Nb1 Nb8",
        "h3 h6 a3 a6 Rh2 Rh7",
        "b3 b6 c3 c6 Nh3 Nh6 Ng1 Ng8",
        "b3 g6",
    ]
    games = table(spark, "silver_games", [{"full_pgn": text} for text in texts])
    expected = list(
        _expected_variations(map(slow_chess.replay, texts), min_visits, max_plies)
    )
    assert_same_rows(
        variations.find_principal_variations(games, min_visits, max_plies), expected
    )


def _generate_random_moves(seed: int) -> str:
    """Generate a long random game that, like a real one, quickly diverges from all other games."""
    rng, tokens = random.Random(seed), []
    position = slow_chess.Position.from_fen(slow_chess.START_FEN)
    while len(tokens) < 100 and (moves := position.legal_moves()):
        move = rng.choice(moves)
        tokens.append(
            next(
                san
                for san in position.spellings(move)
                if len(position.named_by(san)) == 1
            )
        )
        position = position.after(move)
    return " ".join(tokens)


def test_variations_intermediate_tables_stay_under_twice_input_size(spark, monkeypatch):
    original_write, sizes = scratch.write, []

    def write_and_record_size(df, folder, *args):
        original_write(df, folder, *args)
        sizes.append(
            sum(file.stat().st_size for file in local(folder).glob("*.parquet"))
        )

    monkeypatch.setattr(scratch, "write", write_and_record_size)
    records = [{"full_pgn": _generate_random_moves(seed)} for seed in range(60)]
    games = scratch.ScratchDir(spark, "test").keep(
        table(spark, "silver_games", records).coalesce(1)
    )
    expected = _expected_variations(
        [slow_chess.replay(game["full_pgn"]) for game in records], 10, 20
    )
    assert_same_rows(variations.find_principal_variations(games), list(expected))
    assert max(sizes) < 2 * sizes[0]


def test_start_position_is_not_a_hot_key_in_repeated_occurrences(spark):
    games = spark.range(500, numPartitions=1).selectExpr(
        "id AS game", "'e4 e5' AS full_pgn"
    )
    occurrences = replay.map_replayed_games(
        games, ["game"], variations._emit_occurrences, variations._OCCURRENCE_SCHEMA
    )
    key_counts = Counter(rows(occurrences.where("repeated"), "key"))
    assert key_counts.total() == 1500 and max(key_counts.values()) == 3


@pytest.mark.parametrize("tasks", [1, 4])
def test_variations_are_independent_of_partitioning(spark, tasks):
    texts = [
        "e4 e6 d4 d5 e5",
        "d4 e6 e4",
        "Nf3 Nf6 Ng1 Ng8 Nf3",
        "e3 e6 e4 d5",
        "",
        "d4 e6 e4 c5",
    ]
    games = table(
        spark, "silver_games", [{"full_pgn": text} for text in texts]
    ).repartition(tasks)
    expected = list(_expected_variations(map(slow_chess.replay, texts), 2, 6))
    assert_same_rows(variations.find_principal_variations(games, 2, 6), expected)


def test_frequent_positions_are_within_error_bound(spark, medium_dir, outcomes):
    counts = {position: _count_visits(moves) for position, moves in outcomes.items()}
    error = 0.0001 * sum(counts.values())
    frequent_df = positions.frequent_positions_approx(spark, medium_dir)
    estimates = {row[:2]: row[2] for row in rows(frequent_df)}
    assert estimates.keys() >= {
        position for position, count in counts.items() if count >= 2 * error
    }
    assert all(
        counts[key] >= error and abs(counts[key] - n) <= error
        for key, n in estimates.items()
    )


def test_frequent_keys_are_retained_across_sketch_reductions(spark):
    keys_df = spark.range(90_000, numPartitions=3).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 30 = 1 THEN NULL ELSE id END AS key",
        "1L AS weight",
    )
    estimates = dict(
        rows(sketches.find_frequent_keys(keys_df, ["key"], "weight", error=0.01))
    )
    assert estimates.keys() == {-1, None}
    assert 30_000 - 900 <= estimates[-1] <= 30_000
    assert 3000 - 900 <= estimates[None] <= 3000


def test_opening_tree_and_minimax_values(spark, medium_dir, replayed):
    results = defaultdict(list)
    for game, replay_result in replayed:
        moves = (
            []
            if "[FEN " in game["full_pgn"]
            else [uci for _, _, uci in replay_result.plies[:19]]
        )
        for depth in range(1, len(moves) + 1):
            results[tuple(moves[:depth])].append(game["result"])
    tree = {
        line: Counter(line_results)
        for line, line_results in results.items()
        if len(line_results) >= 5
    }
    assert_same_rows(
        positions.opening_tree(spark, medium_dir),
        [
            (
                " ".join(line),
                len(line),
                counts.total(),
                counts["1-0"],
                counts["0-1"],
                counts["1/2-1/2"],
            )
            for line, counts in tree.items()
        ],
    )

    def minimax(line):
        own_value = (tree[line]["1-0"] - tree[line]["0-1"]) / tree[line].total()
        replies = [
            (minimax(child)[1], child[-1])
            for child in sorted(tree)
            if child[:-1] == line
        ]
        select_best = min if len(line) % 2 else max
        return own_value, *select_best(
            replies, key=lambda reply: reply[0], default=(own_value, None)
        )

    assert_same_rows(
        positions.opening_value_backup(spark, medium_dir),
        [(" ".join(line), len(line), *minimax(line)) for line in tree],
    )


def test_values_propagate_through_all_nineteen_levels(spark):
    prefix = "Nf3 Nf6 Ng1 Ng8 " * 4 + "e4 e5"
    endings = [
        ("d4", "1-0"),
        ("a3", "1-0"),
        ("h3", "0-1"),
        ("g3", "0-1"),
        ("f3", "0-1"),
    ]
    records = [
        {"full_pgn": f"{prefix} {move} a6", "result": result}
        for move, result in endings
    ]
    tree = openings.build_opening_tree(
        table(spark, "silver_games", records), min_games=1
    )
    values = rows(
        openings.back_up_values(tree),
        "depth",
        "own_value",
        "backed_value",
        "best_reply",
    )
    assert [row[:3] for row in values[:18]] == [
        (depth, -0.2, 1.0) for depth in range(1, 19)
    ]
    assert values[17][3] == "a2a3"
    assert [row[0] for row in values[18:]] == [19] * 5


@pytest.mark.parametrize(
    "query",
    [
        positions.training_samples,
        positions.gold_tensors,
        positions.principal_variations,
        positions.frequent_positions_approx,
        positions.opening_value_backup,
        streams.position_stats_stream,
    ],
)
@pytest.mark.parametrize(
    "games", [[], [{"game_id": "1", "full_pgn": ""}]], ids=["none", "blank"]
)
def test_input_without_plies_returns_no_rows(spark, tmp_path, query, games):
    assert rows(query(spark, export(tmp_path, silver_games=games))) == []
