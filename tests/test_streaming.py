"""Tests for streaming jobs with late data, duplicates across batches and failures during writes."""

import pytest

from plylake.operators import statistics
from plylake.sources.lake import Lake
from plylake.sources.shards import SHARD_FOLDER
from plylake.sources.tables import VersionedTable
from plylake.streaming import aggregates, rewards, window
from tests.support import (
    assert_same_rows,
    at,
    rows,
    make_shard_arrays,
    serialize_shard,
    table,
)


@pytest.fixture(params=["stop before publishing", "stop after publishing"])
def run_twice(request, lake, monkeypatch):
    """Return a runner that fails a job's micro-batch once, then restarts it from the checkpoint."""
    original_point_to = VersionedTable._point_to

    def inject_failure(*args):
        if request.param == "stop after publishing":
            original_point_to(*args)
        raise RuntimeError("stopped")

    def run(job):
        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
            patch.setattr(VersionedTable, "_point_to", inject_failure)
            job(lake).awaitTermination()
        job(lake).awaitTermination()

    return run


def test_position_book_and_opening_stats_count_games_exactly_once(
    spark, lake, run_twice
):
    for result in ("1-0", "*"):
        game = {
            "full_pgn": "e4",
            "result": result,
            "eco": "B00",
            "white_elo": 100,
            "black_elo": 0,
        }
        lake.games.append(table(spark, "silver_games", [game]))
        run_twice(aggregates.follow_position_book)
        run_twice(aggregates.follow_opening_stats)
    book_df = aggregates.position_book(lake).read()
    assert rows(book_df, "uci", "visits", "value_sum") == [("e2e4", 2, 1)]
    assert rows(aggregates.opening_stats(lake).read()) == [
        ("B00", 2, 1, 0, 0, 0.5, 50.0)
    ]


def test_late_games_update_aggregates_and_duplicates_are_ignored(
    spark, lake, run_twice
):
    pairing = {"kind": "arena", "model": "m", "champion": 1, "challenger": 2}
    won_game = pairing | {"game_id": 1, "result": "1-0", "finished_at": at(100_000)}
    late_game = pairing | {"game_id": 2, "result": None, "finished_at": at(0)}
    for games, passes in (
        ([won_game], True),
        ([won_game, late_game, late_game], False),
    ):
        lake.engine_games.append(table(spark, "engine_games", games))
        run_twice(aggregates.follow_scoreboard)
        run_twice(aggregates.follow_game_rates)
        assert rows(aggregates.scoreboard(lake).read(), "wins", "passes") == [
            (1, passes)
        ]
    hourly_rates = rows(aggregates.game_rates(lake).read())
    assert [row[2:] for row in hourly_rates] == [(1, 0, 0, 1), (1, 1, 0, 0)]


def test_out_of_order_event_does_not_restore_deleted_alias(spark, lake, run_twice):
    for seq, version, expected in [
        (1, 4, [(4,)]),
        (5, None, []),
        (3, 9, []),
        (6, 2, [(2,)]),
    ]:
        event = {
            "seq": seq,
            "model": "m",
            "alias": "a",
            "version": version,
            "set_at": at(-seq),
        }
        lake.alias_events.append(table(spark, "alias_events", [event]))
        run_twice(aggregates.follow_aliases)
        assert rows(lake.aliases.read(), "version") == expected


def test_positions_join_game_results_in_either_arrival_order(spark, lake, run_twice):
    def process_batch(plies, finished_game_ids):
        base_position = {"board": "b", "white_to_move": False, "uci": "e2e4"}
        positions = [
            base_position | {"game_id": game_id, "ply": ply} for game_id, ply in plies
        ]
        games = [
            {"game_id": game_id, "kind": "selfplay", "result": "1-0"}
            for game_id in finished_game_ids
        ]
        lake.selfplay_positions.append(table(spark, "selfplay_positions", positions))
        lake.engine_games.append(table(spark, "engine_games", games))
        run_twice(rewards.follow_selfplay)
        output_tables = rewards.labelled_samples_table(
            lake
        ), rewards.pending_positions_table(lake)
        return [
            rows(output_table.read(), "game_id", "ply")
            for output_table in output_tables
        ]

    assert process_batch([(1, 0), (1, 0), (9, 0)], [2]) == [[], [(1, 0), (9, 0)]]
    assert process_batch([(1, 0), (2, 0)], [1, 1]) == [[(1, 0), (2, 0)], [(9, 0)]]
    assert process_batch([(1, 0), (1, 1)], [2]) == [[(1, 0), (1, 1), (2, 0)], [(9, 0)]]
    assert set(
        rows(rewards.labelled_samples_table(lake).read(), "policy", "value")
    ) == {(783, -1)}


def test_batch_does_not_rewrite_positions_of_other_games(spark, lake):
    base_position = {"board": "b", "white_to_move": True, "uci": "e2e4"}
    for game_id, num_plies in [(5, 500), (1, 1), (9, 1), (7, 1)]:
        positions = [
            base_position | {"game_id": game_id, "ply": ply} for ply in range(num_plies)
        ]
        lake.selfplay_positions.append(table(spark, "selfplay_positions", positions))
        rewards.follow_selfplay(lake).awaitTermination()
    pending_table = rewards.pending_positions_table(lake)
    assert (
        spark.read.parquet(f"{pending_table.path}/rows-*").count()
        == pending_table.read().count()
        == 503
    )


def test_window_ignores_stale_shards_and_revalidates_overwritten_ones(
    spark, lake, run_twice
):
    def process_batch(*objects):
        records = [
            {
                "path": f"{SHARD_FOLDER}{name}.npz",
                "modified_at": at(minute),
                "content": content,
            }
            for name, minute, content in objects
        ]
        lake.store_objects.append(table(spark, "store_objects", records))
        run_twice(lambda lake: window.follow_window(lake, size=2))
        manifest = rows(
            window.window_manifest_table(lake).read(), "position", "path", "status"
        )
        return [
            (path.removeprefix(SHARD_FOLDER), status) for _, path, status in manifest
        ]

    valid_shard = serialize_shard(**make_shard_arrays(2))
    assert process_batch(("a", 5, b""), ("b", 6, valid_shard)) == [
        ("b.npz", "ok"),
        ("a.npz", "unreadable"),
    ]
    assert process_batch(("c", 1, valid_shard)) == [
        ("b.npz", "ok"),
        ("a.npz", "unreadable"),
    ]
    assert process_batch(("a", 7, b""), ("a", 8, valid_shard)) == [
        ("a.npz", "ok"),
        ("b.npz", "ok"),
    ]


def test_running_stream_processes_new_rows_without_leaking_session_config(spark, lake):
    query = aggregates.follow_opening_stats(lake, every="200 milliseconds")
    try:
        assert (
            spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
        )
        for expected_games in (1, 2):
            lake.games.append(table(spark, "silver_games", [{"eco": "A00"}]))
            # The first call may return based on a directory listing that started before the append.
            query.processAllAvailable()
            query.processAllAvailable()
            assert rows(aggregates.opening_stats(lake).read(), "games") == [
                (expected_games,)
            ]
    finally:
        query.stop()


def test_stream_bootstraps_from_exported_rows(spark, lake, small_dir):
    lake = Lake(spark, lake.root, export=small_dir)
    for _ in range(2):
        lake.games.append(table(spark, "silver_games", [{"eco": "A00"}]))
        aggregates.follow_opening_stats(lake).awaitTermination()
    expected = statistics.opening_stats(lake.games.read())
    assert_same_rows(aggregates.opening_stats(lake).read(), expected)
