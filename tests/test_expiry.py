"""Tests for storage expiry plans. The corrupt files are synthetic."""

import os
import re
from datetime import UTC, datetime, timedelta

import pytest
from plylake.layout import BUCKET
from plylake.plans import expiry, gold
from plylake.plans.training import publish_pool
from plylake.queries import tracking
from plylake.sources.lake import Lake
from plylake.sources.shards import SHARD_FOLDER
from tests.support import (
    export,
    files_in,
    local,
    load_reference_shards,
    write_files,
    rows,
    make_shard_arrays,
    serialize_shard,
    read_rows,
    table,
)

CUTOFF = datetime(2024, 12, 16, 2, tzinfo=UTC)
VALID_SHARD = serialize_shard(**make_shard_arrays(1))


def expected_expiry_plan(data_dir: str) -> list[tuple]:
    objects = {x["path"]: x for x in read_rows(data_dir, "store_objects")}
    modified_at = {
        path: x["modified_at"].replace(tzinfo=UTC) for path, x in objects.items()
    }
    statuses = {
        path: status for path, (status, _) in load_reference_shards(data_dir).items()
    }
    chunk_pattern = re.compile(
        rf"{SHARD_FOLDER}([0-9]{{8}}_[0-9]{{6}})_chunk_[0-9]+\.npz"
    )
    run_by_path = {
        path: match[1] for path in statuses if (match := chunk_pattern.fullmatch(path))
    }
    invalid_runs = {run for path, run in run_by_path.items() if statuses[path] != "ok"}
    current_run = max(set(run_by_path.values()) - invalid_runs, default="")
    window_paths = sorted(statuses, key=modified_at.get, reverse=True)[:50]
    plan = []
    for path in filter(lambda path: path.startswith(SHARD_FOLDER), objects):
        reasons = {
            "selfplay": path in statuses
            and path.startswith(f"{SHARD_FOLDER}selfplay_"),
            "current": path in run_by_path and run_by_path[path] >= current_run,
            "window": path in window_paths,
            "recent": modified_at[path] >= CUTOFF,
            "superseded": path in run_by_path,
            "leftover": True,
        }
        reason = next(filter(reasons.get, reasons))
        action = "delete" if reason in ("superseded", "leftover") else "keep"
        plan.append(
            (path, run_by_path.get(path), objects[path]["size_bytes"], reason, action)
        )
    return rows(plan)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_expiry_plan_matches_reference_for_exported_store(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert (
        rows(tracking.storage_expiry_plan(spark, data_dir))
        == expected_expiry_plan(data_dir)
        != []
    )


@pytest.mark.parametrize(
    ("older_chunks", "reasons"), [(VALID_SHARD, 6), (b"", 5)], ids=["ok", "damaged"]
)
def test_expiry_reasons_with_and_without_valid_run(
    spark, tmp_path, older_chunks, reasons
):
    file_specs = {
        **{f"by hand {i}.npz": (VALID_SHARD, 1) for i in range(52)},
        **{f"2024010{day}_000000_chunk_0.npz": (older_chunks, 9) for day in (1, 2, 3)},
        "20240103_000000_chunk_1.npz": (None, 9),
        "20240101_000000_chunk_٣.npz": (VALID_SHARD, 9),
        "old/20250101_000000_chunk_0.npz": (VALID_SHARD, 9),
        **dict.fromkeys(
            ["selfplay_a.npz", "selfplay_a.npz.tmp", "selfplay_/a.npz"], (None, 9)
        ),
        "on the day.json": (None, 0),
        "just before.json": (None, 1),
    }
    objects = [
        {"path": SHARD_FOLDER + name, "size_bytes": 7, "content": content}
        | {"modified_at": CUTOFF - timedelta(microseconds=micros_before_cutoff)}
        for name, (content, micros_before_cutoff) in file_specs.items()
    ]
    data_dir = export(tmp_path, store_objects=objects)
    plan = rows(tracking.storage_expiry_plan(spark, data_dir))
    assert plan == expected_expiry_plan(data_dir)
    assert len({reason for *_, reason, _ in plan}) == reasons


def test_empty_store_produces_empty_plan(spark, lake):
    assert not rows(
        expiry.plan_shard_expiry(lake, table(spark, "store_objects", []), "2025-01-01")
    )
    assert lake.table(expiry.EXPIRY_PLAN).marks() == {
        "freed_objects": 0,
        "freed_bytes": 0,
    }


def test_removing_expired_files_preserves_table_contents(spark, lake, tmp_path):
    totals_table = lake.table("live/totals", keys=("id",), max_layers=2)
    for i in range(2):
        game = {"game_id": str(i), "full_pgn": "e4", "year": 2024, "month": 1}
        lake.games.append(table(spark, "silver_games", [game]))
        lake.games.compact(lake.games)
        gold.rebuild_shards(lake, f"run{i}")
    lake.games.append(table(spark, "silver_games", [game | {"game_id": "2"}]))
    for size in (9, 1, 2):
        totals_table.merge(spark.range(size, numPartitions=1))
    uncommitted_file = f"live/totals/rows-{'f' * 32}/part-0.parquet"
    untracked_files = [
        uncommitted_file,
        f"_staging/{'0' * 32}.draft",
        "logs/plain/part-0.parquet",
    ]
    write_files(
        lake.root, dict.fromkeys([*untracked_files, "gold/tensors/notes.json"], "1")
    )

    files_before = files_in(lake.root)
    as_of = datetime.now(UTC) + timedelta(days=31)
    plan = rows(expiry.plan_expiry(lake, as_of.isoformat()), "path", "reason", "action")
    reasons = {path.removeprefix(f"{BUCKET}/"): reason for path, reason, _ in plan}
    expired = {
        path.removeprefix(f"{BUCKET}/")
        for path, _, action in plan
        if action == "delete"
    }
    assert files_in(lake.root).items() >= files_before.items() and len(reasons) == len(
        plan
    )
    assert [reasons.get(name) for name in untracked_files] == [
        "unfinished",
        "leftover",
        None,
    ]
    assert reasons["gold/retired_tensors/run0_chunk_0.npz"] == "retired"
    for folder in ("year=2024", "_compacted", "appended-1"):
        assert any(name.startswith(f"silver/games/{folder}/") for name in expired)
    assert lake.table(expiry.EXPIRY_PLAN).marks() == {
        "freed_objects": len(expired),
        "freed_bytes": sum(len(files_before[name]) for name in expired),
    }

    write_files(
        f"{tmp_path}/rest",
        {name: files_before[name] for name in files_before.keys() - expired},
    )
    vacuumed_lake = Lake(spark, f"{tmp_path}/rest")
    assert (
        rows(vacuumed_lake.games.read()) == rows(lake.games.read())
        and vacuumed_lake.games.read().count() == 3
    )
    assert rows(vacuumed_lake.table("live/totals", keys=("id",)).read()) == rows(
        spark.range(9)
    )
    assert (
        len(list(local(vacuumed_lake.root).glob("live/totals/rows-*")))
        == len(totals_table.folders()) + 1
    )
    assert publish_pool(vacuumed_lake).count() == 2
