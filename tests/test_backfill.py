"""Tests for request retries and backfilling the game table. All API responses are synthetic."""

import json

import pytest

from plylake.operators.leaderboards import ArchiveSelection
from plylake.plans import bronze
from plylake.plans.backfill import backfill
from plylake.plans.stages import StageError
from plylake.schemas import REQUEST_KEY
from plylake.sources import files, inbox
from plylake.sources.games import GameTable
from plylake.sources.site import HttpSite, ReplayedSite
from plylake.web import RetryPolicy
from tests.support import at, files_in, pgn_with_link, pgn, write_files, rows, table

API_RESPONSES = {
    "busy": [
        (429, "slow down"),
        (None, None),
        (200, pgn_with_link(1) + pgn_with_link(2)),
    ],
    "down": [(503, None), (500, None), (599, None), (200, pgn_with_link(9))],
    "gone": [(404, "no such player"), (200, pgn_with_link(9))],
    "once": [(502, None)],
    "quick": [
        (200, pgn_with_link(2) + pgn_with_link(3) + pgn(Event="no link")),
        (500, None),
    ],
    "silent": [],
}


@pytest.fixture
def site(spark):
    leaderboard_json = json.dumps(
        {"live_rapid": [{"username": name.title()} for name in API_RESPONSES]}
    )
    snapshots = [
        {
            "snapshot_id": 1,
            "fetched_at": at(0),
            "status": 200,
            "payload": leaderboard_json,
        }
    ]
    responses = [
        {"username": name, "year": 2025, "month": 1, "status": status, "body": body}
        | {"response_id": attempt, "fetched_at": at(attempt // 2)}
        for name, player_responses in API_RESPONSES.items()
        for attempt, (status, body) in enumerate(player_responses)
    ]
    responses_df = table(spark, "archive_responses", responses[::-1])
    return ReplayedSite(table(spark, "leaderboards", snapshots), responses_df)


@pytest.mark.parametrize(
    ("statuses", "waits"),
    [
        ([200], []),
        ([404], []),
        ([600], []),
        ([429, 200], [2]),
        ([None, 500, 599, 429], [2, 4, 8]),
    ],
)
def test_retries_transient_failures_with_exponential_backoff(statuses, waits):
    sleep_calls = []
    responses = iter([(status, None) for status in [*statuses, 200]])
    response, attempts = RetryPolicy(4, first_wait=2, sleep=sleep_calls.append).persist(
        responses.__next__
    )
    assert (response[0], attempts, sleep_calls) == (statuses[-1], len(statuses), waits)


def test_http_site_retries_rate_limited_request(spark, lake):
    responses = iter([(429, None), (200, b"games")])
    site = HttpSite(
        spark,
        "",
        "{username}",
        1,
        lambda url: next(responses),
        RetryPolicy(first_wait=0),
    )
    report_df = bronze.land_archives(
        lake, site, spark.createDataFrame([("a", 2024, 3)], REQUEST_KEY)
    )
    assert rows(report_df, "attempts", "status", "outcome") == [(2, 200, "saved")]
    assert rows(site.snapshots(), "status", "payload") == [(200, "games")]


def test_land_archives_preserves_raw_bytes(spark, lake, tmp_path):
    latin1_pgn = pgn_with_link(1, White="Müller").encode("latin-1")
    write_files(f"{tmp_path}/site", {"a": latin1_pgn})
    site = HttpSite(spark, "", tmp_path.as_uri() + "/site/{username}")
    bronze.land_archives(
        lake, site, spark.createDataFrame([("a", 2024, 3)], REQUEST_KEY)
    )
    assert list(files_in(lake.inbox).values()) == [latin1_pgn]


def test_backfill_retries_requests_and_deduplicates_games(lake, site):
    report_df = backfill(
        lake, site, inbox.waiting_files(lake), ArchiveSelection(), "now"
    )
    assert rows(report_df.drop("year", "month")) == [
        (
            "busy",
            3,
            200,
            "saved",
            "bronze/raw_pgn/busy_2025_01_20250101000100.pgn",
            2,
            0,
            2,
        ),
        ("down", 3, 599, "no_data", None, 0, 0, 0),
        ("gone", 1, 404, "no_data", None, 0, 0, 0),
        ("once", 3, 502, "no_data", None, 0, 0, 0),
        (
            "quick",
            1,
            200,
            "saved",
            "bronze/raw_pgn/quick_2025_01_20250101000000.pgn",
            3,
            1,
            1,
        ),
        ("silent", 3, None, "error", None, 0, 0, 0),
    ]
    assert (len(files_in(lake.inbox)), len(files_in(lake.archive))) == (0, 2)


@pytest.mark.parametrize("stops_at", [(GameTable, "append"), (files, "move_files")])
def test_rerun_completes_interrupted_backfill(lake, site, monkeypatch, stops_at):
    with monkeypatch.context() as patch, pytest.raises(
        StageError, match="ingest games"
    ):
        patch.setattr(*stops_at, None)
        backfill(lake, site, inbox.waiting_files(lake), ArchiveSelection(), "first")
    backfill(lake, site, inbox.waiting_files(lake), ArchiveSelection(), "second")
    assert rows(lake.games.read(), "game_id") == [("1",), ("2",), ("3",)]
    assert lake.quarantine.read().count() == 1
    assert (len(files_in(lake.inbox)), len(files_in(lake.archive))) == (0, 2)
