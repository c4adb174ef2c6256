"""Tests for fetching, landing and ingestion, using synthetic games and corrupt files."""

import json
import os
import time
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from plylake import paths
from plylake.operators import parsing
from plylake.operators.leaderboards import ArchiveSelection, top_players
from plylake.plans import bronze, gold, refresh, silver
from plylake.plans.silver import IngestReport
from plylake.plans.stages import StageError
from plylake.queries import ingestion, ingestion_sql, streams
from plylake.queries.ingestion_sql import NEW_GAMES_ANTI_JOIN
from plylake.schemas import REQUEST_KEY
from plylake.scratch import ScratchDir
from plylake.sources import inbox
from plylake.sources.site import HttpSite
from plylake.sources.tables import load
from plylake.streaming.ingest import drain_inbox, follow_inbox
from tests import slow_chess
from tests.awkward import MOVETEXTS
from tests.support import (
    assert_same_rows,
    export,
    files_in,
    pgn_with_link,
    local,
    pgn,
    write_files,
    rows,
    run_sql,
    read_rows,
    table,
)

NOW = "2025-01-15T02:00:00"
MARCH_SELECTION = ArchiveSelection(category="daily", limit=4, year=2024, month=3)
INBOX_FILES = {
    "b_2024_01_1.pgn": pgn_with_link(1) + pgn_with_link(2) + pgn(Event="no link"),
    "_a_2024_01_1.pgn": pgn_with_link(2) + pgn_with_link(2, "1. d4 *"),
    "by hand/empty_2024_01_1.pgn": "",
}


@pytest.fixture
def site(spark, tmp_path):
    """Return a site backed by file:// URLs, so no HTTP server is needed."""
    players = [
        {"username": name} for name in ("Ann", "_bo b", "quiet", "gone", "fifth")
    ]
    pages = {
        "leaderboard": json.dumps({"daily": players}),
        "Ann/2024/03": pgn_with_link(1, White="Žofie")
        + pgn_with_link(2, "1. d4 " * 70),
        "_bo b/2024/03": pgn_with_link(2) + pgn_with_link(3, WhiteElo="?"),
        "quiet/2024/03": "",
    }
    write_files(str(tmp_path / "site"), pages)
    base_url = (tmp_path / "site").as_uri()
    return HttpSite(
        spark, f"{base_url}/leaderboard", base_url + "/{username}/{year}/{month:02d}"
    )


def test_fetch_reports_outcome_per_request(lake, site):
    report = bronze.fetch_top_players(lake, site, MARCH_SELECTION)
    assert rows(report, "username", "outcome") == [
        ("Ann", "saved"),
        ("_bo b", "saved"),
        ("gone", "error"),
        ("quiet", "no_data"),
    ]
    landed = {
        name.rsplit("_", 1)[0]: content
        for name, content in files_in(lake.inbox).items()
    }
    assert landed["Ann_2024_03"].startswith(pgn_with_link(1, White="Žofie").encode())
    assert (
        landed["_bo b_2024_03"]
        == (pgn_with_link(2) + pgn_with_link(3, WhiteElo="?")).encode()
    )


def test_uses_fallback_players_when_leaderboard_fetch_fails(lake, site):
    broken_site = replace(site, leaderboard_url=f"{site.leaderboard_url}-missing")
    report = bronze.fetch_top_players(
        lake, broken_site, replace(MARCH_SELECTION, fallback=["quiet"])
    )
    assert rows(report, "username", "outcome") == [("quiet", "no_data")]


def test_top_players_ignores_json_encoded_string_entries(spark):
    payload = json.dumps({"x": [json.dumps({"username": "ghost"})]})
    snapshots = table(spark, "leaderboards", [{"status": 200, "payload": payload}])
    players_df = top_players(
        snapshots, ArchiveSelection(category="x", fallback=["known"])
    )
    assert rows(players_df, "username", "fallback") == [("known", True)]


def test_quarantines_non_utf8_game_and_preserves_invalid_bytes(lake):
    latin1_pgn = pgn_with_link(1, White="Müller").encode("latin-1")
    write_files(
        lake.inbox,
        {"a_2024_01_1.pgn": latin1_pgn + pgn_with_link(2, White="Mü\ufffd").encode()},
    )
    assert silver.ingest_inbox(lake, NOW) == IngestReport(1, 2, 1, 1, 1, 1)
    assert rows(lake.games.read(), "game_id", "white") == [("2", "Mü\ufffd")]
    escaped_pgn = pgn_with_link(1, White=f"M{inbox.INVALID_BYTE_MARKER}FCller")
    assert rows(lake.quarantine.read(), "reason", "raw_text") == [
        ("bad_encoding", escaped_pgn)
    ]


@pytest.mark.parametrize(
    ("sweep_seconds", "names"),
    [(1, ["a", "_alone", "a"]), (3600, ["a", "sub dir/b%20é"])],
)
def test_running_stream_ingests_every_new_file(lake, sweep_seconds, names):
    query = follow_inbox(lake, every="500 milliseconds", sweep_seconds=sweep_seconds)
    try:
        for game_id, name in enumerate(names):
            file_path, deadline = (
                f"{lake.inbox}/{name}_2024_01_1.pgn",
                time.monotonic() + 90,
            )
            paths.write_bytes(file_path, pgn_with_link(game_id).encode(), lake.staging)
            while (
                paths.exists(file_path)
                and query.isActive
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
        assert query.exception() is None
    finally:
        query.stop()
    assert rows(lake.games.read(), "game_id") == [(str(n),) for n in range(len(names))]


def test_invalid_file_name_does_not_fail_other_requests(spark, lake, site):
    requests = spark.createDataFrame(
        [("a" * 300, 2024, 3), ("b", 2024, 3)], REQUEST_KEY
    )
    report = bronze.land_archives(
        lake, replace(site, get=lambda url: (200, "text")), requests
    )
    assert rows(report, "outcome", "size_bytes") == [("error", None), ("saved", 4)]
    assert list(files_in(lake.inbox).values()) == [b"text"]
    assert not files_in(lake.staging)


def test_file_names_round_trip_without_escaping_inbox(spark, lake, awkward_dir):
    raw_df = load(spark, awkward_dir, "bronze_files")
    inbox.write_raw_files(lake, raw_df)
    assert rows(inbox.waiting_files(lake), "source_file") == rows(raw_df, "source_file")


@pytest.mark.parametrize("piece_bytes", [7, 100, 1000])
def test_split_read_matches_whole_file_read(spark, lake, awkward_dir, piece_bytes):
    raw_df = load(spark, awkward_dir, "bronze_files")
    inbox.write_raw_files(lake, raw_df)
    listing_df = inbox.snapshot_listing(
        inbox.waiting_files(lake), ScratchDir(spark, "test")
    )
    splits_df = inbox.read_text(listing_df, piece_bytes)
    assert splits_df.count() > raw_df.count()
    columns = ("source_file", "game_index", "raw_text")
    assert rows(parsing.split_games(splits_df), *columns) == rows(
        parsing.split_games(raw_df), *columns
    )


def test_parses_large_pgn_without_truncation(spark):
    tags = {f"Tag{n}": "x" * 50 for n in range(20_000)}
    moves = (
        "{"
        + "word\n" * 200_000
        + "} e4 "
        + "( a3 " * 5000
        + ")" * 5000
        + "\n1. d4 $1" * 30_000
    )
    files_df = table(
        spark, "bronze_files", [{"content": "\n" * 100_000 + pgn(f"{moves} *", **tags)}]
    )
    games_df = parsing.split_games(files_df)
    assert rows(parsing.main_lines(games_df), "ply_count", "end_token") == [
        (30_001, "*")
    ]
    assert parsing.extract_game_tags(games_df).count() == 20_000


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_appended_games_match_sql_and_pgn_round_trips(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    appended_df = ingestion.silver_ingest(spark, data_dir)
    assert rows(appended_df.select("ingested_at").distinct()) == [(NOW,)]
    expected = run_sql(data_dir, NEW_GAMES_ANTI_JOIN)
    assert_same_rows(appended_df.drop("full_pgn", "ingested_at"), expected)

    def parse_tags_and_moves(files_df):
        validated_df = parsing.validate_games(parsing.split_games(files_df))
        valid_df = parsing.with_main_line(validated_df).where("reason IS NULL")
        matched_df = parsing.first_copies(valid_df).join(
            appended_df, "game_id", "left_semi"
        )
        return rows(matched_df, "game_id", "tags", "moves")

    rewritten_df = appended_df.selectExpr("source_file", "full_pgn AS content")
    assert parse_tags_and_moves(rewritten_df) == parse_tags_and_moves(
        load(spark, data_dir, "bronze_files")
    )


def test_stored_pgn_numbers_moves_from_start_position(spark):
    fen = "4k3/8/8/8/8/8/8/4K3 b - - 0 7"
    content = pgn_with_link(1, MOVETEXTS[2]) + pgn_with_link(
        2, "Kd7 Kd2", FEN=fen, Result="odd"
    )
    files_df = table(
        spark, "bronze_files", [{"source_file": "a_1_1_x", "content": content}]
    )
    parsed_df = parsing.parse_games(parsing.split_games(files_df))
    assert [text for (text,) in rows(parsed_df, "full_pgn")] == [
        pgn_with_link(1, "1. e4 e5 2. d4 d6 0-1").rstrip(),
        pgn_with_link(2, "7... Kd7 8. Kd2 *", FEN=fen, Result="odd").rstrip(),
    ]


def test_ingest_creates_table_reports_counts_and_archives_files(lake):
    write_files(lake.inbox, INBOX_FILES)
    assert silver.ingest_inbox(lake, NOW) == IngestReport(3, 5, 4, 2, 2, 3)
    games = rows(lake.games.read(), "game_id", "username", "ply_count")
    assert games == [("1", "b", 2), ("2", "_a", 2)]
    assert rows(lake.quarantine.read(), "reason", "raw_text") == [
        ("no_link", pgn(Event="no link"))
    ]
    assert not files_in(lake.inbox)
    assert files_in(lake.archive) == {
        name: text.encode() for name, text in INBOX_FILES.items()
    }


def test_empty_inbox_and_duplicate_games_leave_table_unchanged(lake):
    assert silver.ingest_inbox(lake, NOW) == IngestReport()
    assert not lake.games.exists()
    write_files(lake.inbox, INBOX_FILES)
    silver.ingest_inbox(lake, NOW)
    files_before = files_in(lake.games.path)
    write_files(
        lake.inbox,
        {"c_2025_01_2.pgn": pgn_with_link(1), "b_2024_01_1.pgn": pgn_with_link(2)},
    )
    assert silver.ingest_inbox(lake, "2025-02-01") == IngestReport(2, 2, 2, 2, 0, 2)
    assert files_in(lake.games.path) == files_before
    assert len(files_in(lake.archive)) == 5


def test_rerun_after_crash_before_archiving_creates_no_duplicates(lake):
    write_files(lake.inbox, INBOX_FILES)
    silver.ingest_inbox(lake, "first", archive=False)
    assert len(files_in(lake.inbox)) == 3
    write_files(lake.inbox, {"A_2024_01_2.pgn": pgn_with_link(1) + pgn_with_link(3)})
    silver.ingest_inbox(lake, "second")
    assert rows(lake.games.read(), "game_id", "username", "ingested_at") == [
        ("1", "b", "first"),
        ("2", "_a", "first"),
        ("3", "A", "second"),
    ]
    assert lake.quarantine.read().count() == 1
    assert (len(files_in(lake.inbox)), len(files_in(lake.archive))) == (0, 4)


def test_ignores_temporary_files_from_aborted_first_append(lake):
    write_files(lake.games.path, {"_temporary/0/part-0.parquet": "half a file"})
    write_files(lake.inbox, INBOX_FILES)
    assert silver.ingest_inbox(lake, NOW).appended == 2


def test_does_not_commit_task_output_from_aborted_append(spark, lake):
    stale_task_dir = f"{lake.games.path}/_temporary/0/task_202501150200_0001_m_000000"
    table(spark, "silver_games", [{"game_id": "1"}]).write.parquet(stale_task_dir)
    write_files(lake.inbox, INBOX_FILES)
    silver.ingest_inbox(lake, NOW)
    assert rows(lake.games.read(), "game_id") == [("1",), ("2",)]


def test_file_overwritten_during_ingest_is_deferred_to_next_run(lake, monkeypatch):
    original_store_games = silver.store_games

    def store_and_overwrite_file(*args):
        report = original_store_games(*args)
        write_files(lake.inbox, {"a_2024_01_1.pgn": pgn_with_link(2)})
        return report

    write_files(lake.inbox, {"a_2024_01_1.pgn": pgn_with_link(1)})
    with monkeypatch.context() as patch:
        patch.setattr(silver, "store_games", store_and_overwrite_file)
        assert silver.ingest_inbox(lake, NOW).archived == 0
    assert silver.ingest_inbox(lake, NOW).archived == 1
    assert rows(lake.games.read(), "game_id") == [("1",), ("2",)]


def test_skips_in_progress_uploads(lake):
    write_files(lake.inbox, {"a_2024_01_1.pgn._COPYING_": pgn_with_link(1)})
    assert silver.ingest_inbox(lake, NOW) == IngestReport()


def test_schema_evolution_fills_missing_columns_with_null(spark, lake):
    lake.games.append(spark.sql("SELECT '1' AS game_id, 'kept' AS note"))
    write_files(lake.inbox, INBOX_FILES)
    silver.ingest_inbox(lake, NOW)
    assert rows(gold.stored_games(lake), "game_id", "note", "ingested_at") == [
        ("1", "kept", None),
        ("2", None, NOW),
    ]


def test_corrupt_games_table_fails_ingest_and_preserves_inbox(lake):
    write_files(lake.games.path, {"part-0.parquet": "not Parquet at all"})
    write_files(lake.inbox, INBOX_FILES)
    with pytest.raises(Exception, match="(?i)footer"):
        silver.ingest_inbox(lake, NOW)
    assert len(files_in(lake.inbox)) == 3


def test_rejects_games_table_without_game_id_column(spark, lake):
    lake.games.append(spark.range(1))
    write_files(lake.inbox, INBOX_FILES)
    with pytest.raises(ValueError, match="game_id"):
        silver.ingest_inbox(lake, NOW)


def test_stream_ingests_each_file_exactly_once(lake):
    write_files(lake.inbox, INBOX_FILES)
    follow_inbox(lake).awaitTermination()
    assert not files_in(lake.inbox)
    write_files(
        lake.inbox, {"_alone_2020_01_1.pgn": pgn_with_link(1) + pgn_with_link(4)}
    )
    drain_inbox(lake)
    write_files(lake.inbox, {"b_2024_01_1.pgn": pgn_with_link(5)})
    drain_inbox(lake)
    assert rows(lake.games.read(), "game_id", "username") == [
        ("1", "b"),
        ("2", "_a"),
        ("4", "_alone"),
        ("5", "b"),
    ]
    assert lake.quarantine.read().count() == 1
    assert (len(files_in(lake.inbox)), len(files_in(lake.archive))) == (0, 5)


def test_micro_batch_includes_files_older_than_max_file_age(lake):
    write_files(lake.inbox, {"a_2024_01_1.pgn": pgn_with_link(1)})
    follow_inbox(lake).awaitTermination()
    write_files(
        lake.inbox,
        {"old_2024_01_1.pgn": pgn_with_link(2), "b_2024_01_1.pgn": pgn_with_link(3)},
    )
    os.utime(local(lake.inbox) / "old_2024_01_1.pgn", (1e9, 1e9))
    follow_inbox(lake).awaitTermination()
    assert rows(lake.games.read(), "game_id") == [("1",), ("2",), ("3",)]


@pytest.mark.parametrize("archived", [False, True])
def test_micro_batch_replay_is_idempotent(lake, monkeypatch, archived):
    original_ingest_files = silver.ingest_files

    def ingest_and_fail(*args):
        original_ingest_files(*args, archive=archived)
        raise RuntimeError("stopped")

    write_files(lake.inbox, INBOX_FILES)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(silver, "ingest_files", ingest_and_fail)
        follow_inbox(lake).awaitTermination()
    follow_inbox(lake).awaitTermination()
    assert (lake.games.read().count(), lake.quarantine.read().count()) == (2, 1)
    assert not files_in(lake.inbox)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_stream_deduplicates_new_games(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    appended_df = streams.silver_ingest_stream(spark, data_dir)
    assert rows(appended_df, "game_id") == rows(
        run_sql(data_dir, NEW_GAMES_ANTI_JOIN), "game_id"
    )
    parsed_rows = rows(
        run_sql(data_dir, ingestion_sql.PARSED_GAMES), *appended_df.columns
    )
    assert set(rows(appended_df)) <= set(parsed_rows)


def test_second_refresh_appends_no_games(lake, site):
    assert rows(refresh.refresh(lake, site, MARCH_SELECTION, NOW)) == [
        (2024, 3, 2, 2, 2, 1, 3)
    ]
    assert rows(refresh.refresh(lake, site, MARCH_SELECTION, "2025-01-16")) == [
        (2024, 3, 2, 0, 2, 1, 3)
    ]
    assert list(files_in(lake.shards)) == ["20250116_000000_chunk_0.npz"]


def test_refresh_stops_at_failed_stage(lake, site):
    with pytest.raises(StageError, match="no table") as exc_info:
        refresh.refresh(lake, site, replace(MARCH_SELECTION, category="unknown"), NOW)
    assert exc_info.value.stage == "rebuild features"
    assert not local(lake.shards).exists()


def test_refresh_of_exported_tables_matches_sql_reference(spark, small_dir, tmp_path):
    landed_files_sql = f"""SELECT DISTINCT source_file, body AS content
                 FROM ({ingestion_sql.BRONZE_INGEST})
                 JOIN archive_responses ON sha256(body) = sha256"""
    files = (
        read_rows(small_dir, "bronze_files")
        + run_sql(small_dir, landed_files_sql).to_pylist()
    )
    existing_games = read_rows(small_dir, "silver_games")
    inbox_files = list({file["source_file"]: file for file in files}.values())
    new_games = run_sql(
        export(tmp_path, bronze_files=inbox_files, silver_games=existing_games),
        f"""WITH {ingestion_sql.RAW_GAMES}
            SELECT * FROM first_copies ANTI JOIN silver_games USING (game_id)
            JOIN ({ingestion_sql.PGN_CLEAN}) USING (source_file, game_index)""",
    ).to_pylist()
    assert len(new_games) > len(run_sql(small_dir, NEW_GAMES_ANTI_JOIN))

    counts_by_month = defaultdict(list)
    for game in existing_games + new_games:
        sample_count = len(slow_chess.replay(game["full_pgn"]).plies)
        counts = 1, game in new_games, 1, game["ply_count"] >= 70, sample_count
        counts_by_month[game["year"], game["month"]].append(counts)
    expected = [
        (*month, *np.sum(game_counts, axis=0))
        for month, game_counts in counts_by_month.items()
    ]
    assert_same_rows(ingestion.lakehouse_refresh(spark, small_dir), expected)
