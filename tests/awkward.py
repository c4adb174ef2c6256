"""A small edge-case dataset: nulls, duplicates, ties, malformed text and a skewed key.

All names, games and malformed payloads are synthetic.
"""

import json
import random
from pathlib import Path

from tests.support import (
    at,
    export,
    pgn_with_link,
    pgn,
    make_shard_arrays,
    serialize_shard,
)

START_BOARD = "RNBQKBNR" + "P" * 8 + "." * 32 + "p" * 8 + "rnbqkbnr"
RESULTS = ["1-0", "1-0", "0-1", "1/2-1/2", "*", None, " 1-0", ""]

MOVETEXTS = [
    "",
    "1.e4 e5 2.Nf3!? Nc6?! $4 3. Bb5 1/2-1/2 a6",
    "1. e4 {a (comment; with} e5 ; rest {of line\n2. d4 (2. f4 (2. c3 {x)} d5) exf4) 2... d6 0-1",
    "1. e4 ) e5 (1... c5 2. Nf3",
    "1. d4 {never closed 1-0",
    "1. e4 {\n[%clk 0:02:59.5]} 1... e5 * 1-0",
    "1. O-O 0-0-0 2. e4. $ $12. 1-0x é ♞\u00a0a 12",
    "1. e4\x0be5\x0c2. d4\rd5\u2028x\x85y",
    "e4(d4)e5{c}Nf3;x\nNc6",
    '  [Indented "tag"]\n[Broken "tag\n[Two  "spaces"]\n1. e4',
]

PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    "{}",
    '{"live_rapid": null, "status": null}',
    '{"live_rapid": {"username": "a"}, "nested": {"status": "x"}}',
    '{"live_rapid": "[]", "status": " running ", "job_id": 7}',
    '{"live_rapid": [], "entrypoint": "say \\"d\\u1ecdn\\"", "start_time": 1704400387070}',
    '{"Live_Rapid": [{"username": "a"}], "Status": "x"}',
    '{"live_rapid": [{"username": "Ann"}, {"username": "ann"}, {"username": "Ann"}], "status": ""}',
    '{"live_rapid": [{"username": "_under"}, {"username": "../out"}, {"username": "b ö"}]}',
    '{"live_rapid": [{"username": "a"}, {"username": 5}], "status": "RUNNING"}',
    '{"live_rapid": [{"username": "a"}, null], "status": "RUNNING"}',
    '{"live_rapid": [{"username": "a"}, "b"], "status": "running"}',
    '{"live_rapid": [{"username": "a"}], "status": "FAILED"} trailing',
    '{"live_rapid": [{"username": "a"}], "status": "FAILED"}]',
    '{"live_rapid": [{"username": "a"}], "status": "FAILED", "cut": [1,',
    "{'live_rapid': [{'username': 'a'}], 'status': 'FAILED'}",
    json.dumps({"live_rapid": [{"username": f"p{n}"} for n in range(20)] + [3, {}]}),
]


def _make_bronze_files(choose) -> list[dict]:
    ratings = ["1500", "", "?", " +12 ", "-3", "1234567890", "١٢", "1.5", "\t7", "007"]
    contents = [
        "",
        " \n\t\r\n",
        "\ufeff",
        "<html>Back soon</html>",
        "\ufeff\r\n"
        + (pgn_with_link(1) + pgn_with_link(2, ECO="")).replace("\n", "\r\n"),
        '[Link "x/3"]\n1. e4\n[Link "y/3//"] \t\n[Link "y/4/"]\n\n[Event "tags only"]',
        '1. e4 *\n[White "a "quoted"] name"]\n[Link "5"]\n[link "6"]\n[Result "odd one"]\n\n1. d4',
        pgn(Link="") + pgn(Link="///") + pgn(Event="no link") + '[Link "cut',
        "".join(
            pgn_with_link(10 + n, moves, ECO="A00") for n, moves in enumerate(MOVETEXTS)
        ),
        "".join(
            pgn_with_link(30 + n, WhiteElo=rating, BlackElo=choose(ratings))
            for n, rating in enumerate(ratings)
        ),
        pgn_with_link(50, UTCDate="", Date="2024.03.05")
        + pgn_with_link(51, Date="", White="Žofie 🏆"),
        pgn_with_link(52, "7... Kd7 8. Kd2 *", FEN="4k3/8/8/8/8/8/8/4K3 b - - 0 7"),
        "".join(pgn_with_link(99, "1. a3 " * n, ECO=f"B0{n % 3}") for n in range(30)),
    ]
    path_templates = [
        "bronze/raw_pgn/ann_2025_01_{}.pgn",
        "bronze/raw_pgn/_under_score_2024_3_{} (1).pgn",
        "bronze/raw_pgn/by hand/_deeper/.Ann_2025_01_{}.pgn",
        "bronze/raw_pgn/50%25 [a]*+é_2024_12_{}",
        "bronze/raw_pgn/x_2024_m7_{}.pgn",
        "bronze/raw_pgn/../../a.pgn:b_0002024_00_{}.pgn",
        "elsewhere//_2024_01_{}.pgn",
    ]
    return [
        {
            "source_file": template.format(n),
            "modified_at": at(choose([0, 9 * 1440 - 1, 9 * 1440, 20_000])),
            "content": content,
        }
        for n, content in enumerate(contents)
        for template in (
            path_templates[0],
            path_templates[1 + n % 6],
            path_templates[1 + (n + 2) % 6],
        )
    ]


def _make_silver_games(choose) -> list[dict]:
    players = ["Ann", "ann", "ann", "BOB", "cy", "?", "", "_under", "Žofie"]
    terminations = [
        "X WON ON TIME",
        "abandoned_1 won by checkmate",
        "drawn by  agreement",
        "",
        None,
    ]
    dates = ["2025-01-31", "2024-02-30", "????-??-??", "2025-1-5", "0000-01-01"]
    ply_counts = [0, 1, 19, 20, 29, 30, 59, 60, 69, 70, 500]
    return [
        {
            "game_id": str(7 * n + 1),
            "game_date": choose(dates),
            "source_file": "bronze/raw_pgn/old_2024_01_1.pgn",
            "username": choose(players),
            "year": choose([2024, 2025]),
            "month": choose([1, 1, 2, 12]),
            "white": choose(players),
            "black": choose(players),
            "white_elo": choose([0, 1, 1499, 1500, 1500, 1601, 3000, -5]),
            "black_elo": choose([0, 1500, 1500, 1600, 999_999_999]),
            "result": choose(RESULTS),
            "ply_count": choose(ply_counts),
            "time_control": choose(["180", "180+0", "-", "", "1/86400", None]),
            "full_pgn": pgn(choose(MOVETEXTS), Event="Test"),
            "eco": choose(
                ["A00", "A00", "a00", "", "B1", "🏆1", "E99\n", None, f"C{n % 30:02d}"]
            ),
            "termination": choose([*terminations, "Game drawn by 50-move rule"]),
            "ingested_at": choose(
                [None, "", "2024-06-30T23:59:59", "2024-07-01", "2024-11-02T01"]
            ),
        }
        for n in range(300)
    ]


def _make_engine_games(choose) -> list[dict]:
    games = [
        {
            "game_id": n,
            "kind": choose(
                ["selfplay"] * 4 + ["Selfplay"] if n < 20 else ["arena"] * 9 + [""]
            ),
            "batch": choose(["00aa", "00aa", "00bb", None]),
            "model": choose(["main_net", "main_net", "team/net", "unregistered"]),
            "champion": choose([1, 2, 3, None]),
            "challenger": choose([2, 3, 4, None]),
            "challenger_white": choose([True, False, None]),
            "result": choose(RESULTS),
            "finished_at": at(choose([0, 59.9999, 60, 61, -0.0001, 50_000])),
        }
        for n in range(400)
    ]
    return games + games[::3] + games[5:6] * 200


def _make_arena_results(engine_games: list[dict]) -> list[dict]:
    new_games = [game | {"game_id": game["game_id"] + 1000} for game in engine_games]
    conflicting = [
        game | {"result": "0-1"} for game in engine_games[:400:7] + new_games[:400:9]
    ]
    return (
        engine_games[:100]
        + new_games
        + conflicting
        + [new_games[0] | {"game_id": None}]
    )


def _make_selfplay_positions(choose) -> list[dict]:
    moves = ["e2e4", "e2e4", "a7a8q", "a2a1n", "h7a8b", "a7a8", "e2e2", "e4e5q"]
    moves += ["0000", "E2E4", None, "e2e4\n", "a2b8q", ""]
    boards = [
        START_BOARD,
        START_BOARD,
        START_BOARD[::-1],
        "." * 64,
        "K",
        "é" + START_BOARD[1:],
        START_BOARD + "Q",
    ]
    positions = [
        {
            "game_id": game_id,
            "ply": ply,
            "version": choose([1, 1, 2, None]),
            "white_to_move": choose([True, False]),
            "board": choose(boards),
            "uci": "e2e4" if game_id % 4 == 0 else choose(moves),
            "logged_at": at(ply),
        }
        for game_id in range(2, 26)
        for ply in choose([range(6), range(6), [0, 2, 9], [-3, 1], range(1020, 1030)])
    ]
    return positions + positions[::4] + positions[:1] * 100


def _make_registry_tables(choose) -> dict[str, list[dict]]:
    def make_pointer_json(model: str, version: int) -> str | None:
        uri = f"game-lake/models/{model}/TorchTrainer_{version}/checkpoint_1"
        uri_variants = [uri, f"s3://{uri}", "s3://x/s3://y"]
        valid = [
            json.dumps({"minio_checkpoint_uri": variant}) for variant in uri_variants
        ]
        malformed = [
            None,
            valid[0][:-3],
            valid[0] + "}",
            "{}",
            '{"minio_checkpoint_uri": 5}',
        ]
        return choose(malformed if model == "damaged" else valid)

    models = ["main_net", "team/net", "damaged", "no_aliases"]
    versions = [
        {
            "model": model,
            "version": version,
            "run_id": choose([None, f"run{version}"]),
            "created_at": at(10 * version),
            "pointer_json": make_pointer_json(model, version),
        }
        for model in models
        for version in (1, 2, 3, 4, 6, 7, 8)
    ]
    events = [
        {
            "seq": seq,
            "model": choose([*models[:3], "unregistered"]),
            "alias": choose(
                ["champion", "champion", "challenger", "Champion", "staging"]
            ),
            "version": choose([None, seq // 12 % 9, seq // 12 % 9 + 1, 2, 3]),
            "set_at": at(choose([seq, seq, seq // 10 * 10, seq + 25])),
        }
        for seq in range(150)
    ]
    return {"model_versions": versions, "alias_events": events + events[::5]}


def _make_training_runs(choose) -> list[dict]:
    losses = [1.0, 1.0, 0.5, -2.0, None, float("nan"), float("inf"), float("-inf")]

    def make_epoch_report(index: int) -> dict | None:
        report = {
            "epoch": choose([0, 1, 2, None]),
            "loss": choose(losses),
            "checkpoint_uri": choose([f'store/"{index}"', f"s3://store/{index}", None]),
        }
        return choose([report] * 9 + [None])

    return [
        {
            "run_id": f"run{n}",
            "experiment_id": choose(["1", "1", "1", "2", ""]),
            "experiment_name": choose(["loop", "Loop", "é"]),
            "model": choose(
                ["main_net", "main_net", "unregistered", "brand_new", None]
            ),
            "status": choose(["FINISHED", "FINISHED", "finished", "FAILED"]),
            "start_time": at(choose(range(40))),
            "end_time": choose([None, at(50), at(n)]),
            "params": choose(
                [None, {}, {"batch_size": "8", "learning_rate": None, "LR": "1"}]
            ),
            "metrics": choose(
                [None, {x: choose(losses) for x in ("policy_loss", "value_loss")}]
            ),
            "epochs": choose(
                [None, [], *[[make_epoch_report(index) for index in range(6)]] * 3]
            ),
        }
        for n in range(260)
    ]


def _make_store_objects(choose) -> list[dict]:
    subpaths = [
        "TorchTrainer_2/a/b",
        "TorchTrainer_2/c",
        "TorchTrainer_3/",
        "TorchTrainer_4/x",
    ]
    subpaths += ["TorchTrainer_5.lock", "torchtrainer_6/x", "logs/TorchTrainer_7/x"]
    objects = {
        f"game-lake/models/{model}/{subpath}": None
        for model in (
            "main_net",
            "main_net2",
            "team/net",
            "damaged",
            "no_aliases",
            "unregistered",
        )
        for subpath in subpaths
    }
    shard_names = [f"1_chunk_{n}.npz" for n in range(55)] + [
        "selfplay_a.npz",
        "_x y.npz",
        ".npz",
    ]
    for n, name in enumerate([*shard_names, "old/a.npz", "a.NPZ", "a.npz.tmp"]):
        content = serialize_shard(**make_shard_arrays(choose([0, 1, 8, 9, 20]), seed=n))
        corrupt = [content[:-9], b"", None]
        objects[f"game-lake/gold/tensors/{name}"] = choose([content] * 9 + corrupt)
    objects |= {"Game-Lake/gold/tensors/a.npz": None, "*/star": None}
    return [
        {
            "path": path,
            "bucket": path.split("/")[0],
            "size_bytes": choose([0, 5, 1 << 40]),
            "modified_at": at(choose(range(12))),
            "content": content,
        }
        for path, content in objects.items()
    ]


def write_tables(output_dir: Path) -> str:
    choose = random.Random(5).choice
    leaderboard_responses = [(200, body) for body in PAYLOADS * 2] + [
        (None, PAYLOADS[-1]),
        (429, PAYLOADS[-1]),
    ]
    leaderboards = [
        {
            "snapshot_id": n,
            "fetched_at": at(choose([-1, 0, 1])),
            "status": status,
            "payload": body,
        }
        for n, (status, body) in enumerate(leaderboard_responses)
    ]
    usernames = ["ann", "ANN", "_under", "../out", "b ö", "zorvath_bot"]
    archive_responses = [
        {
            "response_id": n,
            "username": choose([*usernames, f"p{n % 20}"]),
            **choose([{"year": 2025, "month": 1}, {"year": 2024, "month": 12}]),
            "fetched_at": at(choose([5, 5, 6.505])),
            "status": choose([200] * 6 + [404, None]),
            "body": choose(
                [pgn_with_link(n, White="Žofie")] * 4 + ["\ufeff\r\n", "", None]
            ),
        }
        for n in range(120)
    ]
    polls = [
        {
            "submission_id": f"job{n}",
            "polled_at": at(minute),
            "payload": PAYLOADS[n - 2 + minute],
        }
        for n in range(len(PAYLOADS))
        for minute in (0, 2, 1, 2)
    ]
    tables = dict(
        leaderboards=leaderboards,
        archive_responses=archive_responses,
        job_polls=polls,
        bronze_files=_make_bronze_files(choose),
        silver_games=_make_silver_games(choose),
        engine_games=_make_engine_games(choose),
        selfplay_positions=_make_selfplay_positions(choose),
        training_runs=_make_training_runs(choose),
        store_objects=_make_store_objects(choose),
        **_make_registry_tables(choose),
    )
    return export(
        output_dir,
        challenger_games=_make_arena_results(tables["engine_games"]),
        **tables,
    )
