"""Tests for directory and object store listing, and for non-Parquet table formats."""

import os

import pytest
from plylake.plans import gold, silver, upkeep
from plylake.sources import files
from plylake.sources.lake import Lake
from plylake.sources.tables import load, read_table
from plylake.streaming import aggregates
from tests.support import files_in, pgn_with_link, write_files, rows


def test_directory_listing_is_batched_lazily(tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_ENTRIES_PER_BATCH", 10)
    write_files(str(tmp_path), {f"{n}.npz": "" for n in range(25)})
    batches = files._batch_entries(files._list_recursive(str(tmp_path), ""))
    assert next(batches)["size_bytes"].to_pylist() == [0] * 10
    write_files(str(tmp_path), {f"{n}.npz": "x" for n in range(25)})
    assert [batch["size_bytes"].to_pylist() for batch in batches] == [[1] * 10, [1] * 5]


def test_jobs_support_orc_games_table(spark, small_dir, tmp_path):
    export = str(tmp_path / "export")
    root = str(tmp_path / "lake")
    source = f"{small_dir}/silver_games.parquet"
    games = upkeep.migrate_table(
        spark, source, "parquet", f"{export}/silver_games.orc", "orc"
    )
    write_files(
        Lake(spark, root, export, "orc").inbox,
        {"a_2024_01_1.pgn": pgn_with_link(1, ECO="x")},
    )
    lake = Lake(spark, root)
    assert silver.ingest_inbox(lake, "now").appended == 1
    assert any(name.endswith(".orc") for name in files_in(lake.games.path))
    assert gold.rebuild_features(lake).count() == games.count() + 1
    aggregates.follow_opening_stats(lake).awaitTermination()
    total_games = rows(aggregates.opening_stats(lake).read().selectExpr("sum(games)"))
    assert total_games == [(games.where("eco IS NOT NULL").count() + 1,)]
    with pytest.raises(ValueError, match="are orc"):
        Lake(spark, root, games_format="parquet")

    games.write.orc(f"{tmp_path}/silver_games.orc")
    assert rows(load(spark, str(tmp_path), "silver_games", "orc")) == rows(games)
