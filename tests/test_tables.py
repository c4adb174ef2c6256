"""Tests for lake tables, scratch directories, row numbering and incremental feature loads."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from plylake import paths, scratch
from plylake.operators.numbering import with_row_number
from plylake.plans import gold
from plylake.sources.lake import Lake
from plylake.sources.tables import MissingTableError
from tests.support import files_in, local, rows, table


def create_key_amount_df(spark, *records):
    return spark.createDataFrame(list(records), "key string, amount bigint").coalesce(1)


def test_reader_keeps_snapshot_when_rows_and_schema_are_replaced(spark, lake):
    target_table = lake.table("t")
    target_table.replace(create_key_amount_df(spark, ("a", 1)), mark=1)
    snapshot_df = target_table.read()
    target_table.replace(spark.range(2))
    assert rows(snapshot_df) == [("a", 1)]
    assert (target_table.read().columns, rows(target_table.read())) == (
        ["id"],
        [(0,), (1,)],
    )
    assert target_table.marks() == {}


def test_failed_write_leaves_rows_and_watermarks_unchanged(spark, lake):
    target_table = lake.table("t", keys=("key",))
    target_table.merge(create_key_amount_df(spark, ("a", 1)), batch=1)
    with pytest.raises(Exception, match="stopped"):
        target_table.merge(
            create_key_amount_df(spark, ("a", 2)).where(
                "raise_error('stopped') IS NULL"
            ),
            batch=2,
        )
    assert (rows(target_table.read()), target_table.marks()) == (
        [("a", 1)],
        {"batch": 1},
    )


@pytest.mark.parametrize("max_layers", [1, 3, 8])
def test_merge_upserts_sums_and_deletes_regardless_of_compaction(
    spark, lake, max_layers
):
    upsert_table = lake.table(
        "a", keys=("key",), removed_when="amount = 0", max_layers=max_layers
    )
    additive_table = lake.table(
        "b", keys=("key",), additive=True, max_layers=max_layers
    )
    for updates in [
        [("a", 1), ("b", 2), ("c", 3)],
        [("a", 0), ("b", 5)],
        [],
        [("b", 7), ("d", 1)],
    ]:
        upsert_table.merge(create_key_amount_df(spark, *updates))
        additive_table.merge(create_key_amount_df(spark, *updates))
    assert rows(upsert_table.read()) == [("b", 7), ("c", 3), ("d", 1)]
    assert rows(additive_table.read()) == [("a", 1), ("b", 14), ("c", 3), ("d", 1)]
    assert len(upsert_table.folders()) <= max_layers


def test_repeated_merges_have_bounded_write_amplification(spark, lake):
    additive_table = lake.table("t", keys=("id",), additive=True)
    for batch in range(33):
        additive_table.merge(
            spark.range(99 * batch, 99 * batch + 100, 1, 1).selectExpr("id", "1L AS n")
        )
    assert rows(additive_table.read().groupBy("n").count()) == [(1, 3236), (2, 32)]
    assert spark.read.parquet(f"{additive_table.path}/rows-*").count() < 2 * 3300


def test_tombstone_survives_partial_compaction(spark, lake):
    upsert_table = lake.table(
        "t", keys=("key",), removed_when="amount = 0", max_layers=2
    )
    for updates in [[(key, 1) for key in "abcde"], [("a", 0)], [("b", 2)]]:
        upsert_table.merge(create_key_amount_df(spark, *updates))
    assert len(upsert_table.folders()) == 2
    assert rows(upsert_table.read()) == [("b", 2), ("c", 1), ("d", 1), ("e", 1)]


def test_interrupted_atomic_write_keeps_original_and_removes_temp_file(lake):
    paths.write_bytes(f"{lake.root}/file", b"old", lake.staging)
    with pytest.raises(KeyError), paths.atomic_output(
        f"{lake.root}/file", lake.staging
    ) as stream:
        stream.write(b"half")
        raise KeyError
    assert files_in(lake.root) == {"file": b"old"}


def test_scratch_dir_supports_hadoop_only_filesystem(
    spark, tmp_path, monkeypatch, settings
):
    mount_key = "fs.viewfs.mounttable.shared.link./scratch"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    settings(mount_key, tmp_path.as_uri())
    monkeypatch.setattr(scratch, "shared_folder", lambda _: "viewfs://shared/scratch")
    with scratch.ScratchDir(spark, "mounted") as scratch_dir:
        assert scratch_dir.keep(spark.range(5)).count() == 5
        assert any(tmp_path.iterdir())
    assert not any(tmp_path.iterdir())


def test_scratch_dir_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = local(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(checkpoint_dir.iterdir())
    with scratch.ScratchDir(spark, "test") as scratch_dir:
        materialized_df, metrics = scratch_dir.keep_measured(
            spark.range(5), top="max(id)"
        )
        assert (materialized_df.count(), metrics) == (5, {"rows": 5, "top": 4})
        assert len(set(checkpoint_dir.iterdir()) - entries_before) == 1
    assert set(checkpoint_dir.iterdir()) == entries_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_row_numbers_are_consecutive_when_group_spans_range_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    input_df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, id % 2, 2) AS group")
    numbered = with_row_number(
        input_df, [F.desc("id")], scratch.ScratchDir(spark, "test"), ["group"]
    )
    numbered = rows(numbered, "group", "row_number", "id")
    for group in range(3):
        expected_ids = [
            n for n in reversed(range(3000)) if (2 if n % 3 else n % 2) == group
        ]
        assert [row[1:] for row in numbered if row[0] == group] == list(
            enumerate(expected_ids)
        )


def test_lake_is_pinned_to_its_initial_export(spark, lake, small_dir, medium_dir):
    with pytest.raises(MissingTableError):
        Lake(spark, lake.root, f"{small_dir}-missing")
    game_count = Lake(spark, lake.root, small_dir).games.read().count()
    assert Lake(spark, lake.root).games.read().count() == game_count > 0
    with pytest.raises(ValueError, match="starts from"):
        Lake(spark, lake.root, medium_dir)


def test_rebuild_raises_when_games_table_is_missing(lake):
    with pytest.raises(MissingTableError):
        gold.rebuild_features(lake)
    with pytest.raises(MissingTableError):
        gold.rebuild_shards(lake, "run")


def _create_timestamped_games_df(spark, **timestamps):
    games = [
        {"game_id": game_id, "ingested_at": timestamp}
        for game_id, timestamp in timestamps.items()
    ]
    return table(spark, "silver_games", games)


def test_incremental_load_processes_only_games_after_watermark(spark, lake):
    assert gold.update_features(lake, _create_timestamped_games_df(spark, a=None)) == 1
    assert (
        gold.update_features(
            lake, _create_timestamped_games_df(spark, a=None, b="2", c="1")
        )
        == 2
    )
    updated_games_df = _create_timestamped_games_df(spark, a=None, b="2", c="3", d="4")
    assert gold.update_features(lake, updated_games_df) == 2
    files_before = files_in(lake.features.path)
    assert gold.update_features(lake, updated_games_df) == 0
    assert files_in(lake.features.path) == files_before
    load_numbers = rows(lake.features.read(), "game_id", "load_number")
    assert load_numbers == [("a", 1), ("b", 2), ("c", 3), ("d", 3)]


def test_incremental_load_resumes_after_full_rebuild(spark, lake):
    lake.games.append(_create_timestamped_games_df(spark, a=None, b="2"))
    gold.rebuild_features(lake)
    assert (
        gold.update_features(
            lake, _create_timestamped_games_df(spark, a=None, b="2", c="3")
        )
        == 1
    )
    assert rows(lake.features.read(), "game_id") == [("a",), ("b",), ("c",)]
    assert "load_number" not in gold.rebuild_features(lake).columns
