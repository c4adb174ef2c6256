"""Tests for the game table's monthly partitioning, compaction and data skipping on ID lookups."""

import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from plylake.operators import skipping
from plylake.plans import gold, upkeep
from plylake.sources.games import GameTable
from plylake.sources.lake import Lake
from plylake.sources.tables import load, read_table
from plylake.streaming import aggregates
from tests.support import files_in, local, rows, table

SCAN_METRICS = ("numFiles", "numOutputRows")


def games(spark, *records):
    fields = ("game_id", "year", "month")
    game_rows = [
        dict(zip(fields, record, strict=True), eco="A00") for record in records
    ]
    return table(spark, "silver_games", game_rows)


def ids(spark, values):
    return spark.createDataFrame(pa.table({"game_id": pa.array(values, pa.string())}))


def lookup_with_scan_metrics(
    game_table: GameTable, batch_df
) -> tuple[set[str], int, int]:
    """Return the batch IDs already in the table, and the number of files and rows scanned."""
    result_df = game_table.stored_ids(batch_df)
    matched_ids = {row.game_id for row in result_df.collect()}
    leaves = result_df._jdf.queryExecution().executedPlan().collectLeaves()
    leaf_metrics = (leaves.apply(i).metrics() for i in range(leaves.size()))
    scan_metrics = [metrics for metrics in leaf_metrics if metrics.contains("numFiles")]
    return matched_ids, *(
        sum(x.apply(name).value() for x in scan_metrics) for name in SCAN_METRICS
    )


def test_month_filter_prunes_partitions(spark, lake, capsys):
    lake.games.append(
        games(spark, ("1", 2024, 1), ("2", 2024, 2), ("3", 2023, 2), ("4", None, 7))
    )
    for compacted in (False, True):
        if compacted:
            lake.games.compact(lake.games)
        february_df = gold.stored_games(lake).where("year = 2024 AND month = 2")
        february_df.explain("formatted")
        assert (
            "(month#"
            in capsys.readouterr().out.partition("PartitionFilters")[2].split("\n")[0]
        )
        assert rows(february_df, "game_id") == [("2",)]
        assert (
            gold.stored_games(lake).dtypes
            == lake.games.read().dtypes
            == games(spark).dtypes
        )
        assert rows(lake.games.read().where("year IS NULL"), "game_id", "month") == [
            ("4", 7)
        ]


@pytest.mark.parametrize("compacted", [False, True])
def test_lookup_scan_stays_bounded_as_table_grows_tenfold(
    spark, tmp_path, settings, compacted
):
    settings("spark.sql.adaptive.enabled", "false")
    late_duplicate_ids = {"1000010", "1031000"}
    late_new_ids = {"1000011", "1020001"}
    batch_df = ids(
        spark, [*late_duplicate_ids, *late_new_ids, *map(str, range(2000000, 2000500))]
    )
    scan_costs = []
    for size in (20_000, 200_000):
        game_table = Lake(spark, f"{tmp_path}/{size}").games
        history_df = spark.range(size).selectExpr(
            "string(1000000 + 2 * id) AS game_id",
            "2024L AS year",
            f"id * 4 div {size} AS month",
        )
        game_table.append(history_df)
        if compacted:
            game_table.compact(game_table, games_per_file=5000)
        matched_ids, *scan_cost = lookup_with_scan_metrics(game_table, batch_df)
        assert matched_ids == late_duplicate_ids
        scan_costs.append(scan_cost)
    (files_before, rows_before), (files_after, rows_after) = scan_costs
    assert 0 < rows_before <= rows_after <= 3100
    assert files_before == files_after == 3 or not compacted


def test_bloom_filters_skip_data_when_file_key_ranges_overlap(spark, lake, settings):
    settings("spark.sql.adaptive.enabled", "false")
    hashed_ids_df = spark.range(40_500).selectExpr(
        "*", "md5(string(id)) AS game_id", "id % 4 AS month"
    )
    lake.games.append(hashed_ids_df.where("id < 40000"))
    matched_ids, files_read, rows_read = lookup_with_scan_metrics(
        lake.games, hashed_ids_df.where("id >= 40000")
    )
    assert (matched_ids, rows_read) == (set(), 0) and files_read > 4
    assert max(map(len, files_in(lake.games.path).values())) < 1 << 18


@pytest.mark.parametrize("limit", [1, 40, 5000])
def test_key_spans_cover_all_keys_including_edge_cases(spark, limit):
    rng = random.Random(limit)
    keys = {"".join(rng.choices("01é😀'\\ ", k=rng.randint(0, 6))) for _ in range(3000)}
    keys |= {"${env:HOME}", "') OR ('1", "x" * 5000}
    batch_df = ids(spark, [*keys, None, "0", "0", "0"])
    spans = skipping.compute_key_spans(batch_df, "game_id", limit)
    assert 0 < len(spans) <= limit and spans == sorted(spans)
    assert {
        key for (key,) in rows(batch_df.where(skipping.within("game_id", spans)))
    } == keys | {"0"}
    ranges_df = batch_df.selectExpr("game_id AS low", "game_id AS high")
    assert skipping.filter_overlapping_ranges(ranges_df, spans).count() == len(keys) + 3


def test_late_arriving_ids_get_separate_spans_in_large_batch(spark):
    late_ids = [str(n) for n in range(1000000, 1900000, 50_000)]
    batch_df = ids(spark, [*late_ids, *map(str, range(2000000, 2050000))])
    spans = skipping.compute_key_spans(batch_df, "game_id", limit=100)
    history_df = spark.range(1000000, 2000000).selectExpr("string(id) AS game_id")
    assert rows(history_df.where(skipping.within("game_id", spans))) == [
        (x,) for x in late_ids
    ]


def test_compaction_minimizes_file_count_per_partition(spark, lake, medium_dir):
    source_table = pq.read_table(f"{medium_dir}/silver_games.parquet")
    os.makedirs(local(lake.games.path))
    for i in range(99):
        part = source_table.take(list(range(i, len(source_table), 99)))
        pq.write_table(part, local(lake.games.path) / f"part-{i}.parquet")
    lake.games.append(games(spark, ("new", 1999, 1)).withColumn("note", F.lit("")))
    rows_before = rows(gold.stored_games(lake))
    files_before = files_in(lake.games.path)
    assert len(rows_before) == len(source_table) + 1

    report_df = upkeep.compact_games(lake.games, lake.games, games_per_file=50)
    games_per_month = Counter(game[4:6] for game in rows_before)
    expected = [
        (*month, -(-count // 50), count)
        for month, count in sorted(games_per_month.items())
    ]
    assert rows(report_df, "year", "month", "files_after", "games") == expected
    assert rows(gold.stored_games(lake)) == rows_before
    assert rows(read_table(spark, lake.games.path, "parquet")) == rows_before
    assert files_in(lake.games.path).items() >= files_before.items()
    for file in local(lake.games.base_folders()[0]).glob("year=*/*/*.parquet"):
        game_ids = pq.ParquetFile(file).read(["game_id"])["game_id"].to_pylist()
        assert game_ids == sorted(game_ids) and len(game_ids) <= 50


def test_streams_count_each_game_exactly_once_across_compactions(
    spark, lake, small_dir
):
    lake = Lake(spark, lake.root, small_dir)
    baseline_count = lake.games.read().where("eco IS NOT NULL").count()

    def run_stream_and_count_new_games() -> int:
        aggregates.follow_opening_stats(lake).awaitTermination()
        return (
            aggregates.opening_stats(lake).read().agg(F.sum("games")).first()[0]
            - baseline_count
        )

    lake.games.append(games(spark, ("1", 2024, 1)))
    assert run_stream_and_count_new_games() == 1
    lake.games.append(games(spark, ("2", 2024, 2)))
    lake.games.compact(lake.games)
    lake.games.append(games(spark, ("3", 2024, 3)))
    assert run_stream_and_count_new_games() == 3

    new_sink_table = lake.table("live/latecomer")
    streamed_rows = []
    stream_df = aggregates.read_game_stream(new_sink_table, lake.games)
    checkpoint = f"{new_sink_table.path}/_checkpoint"
    aggregates.start(
        stream_df,
        checkpoint,
        lambda batch_df, _: streamed_rows.extend(rows(batch_df)),
        None,
    ).awaitTermination()
    assert rows(streamed_rows) == rows(lake.games.read())


def test_read_raises_on_files_outside_partition_directories(spark, lake):
    lake.games.append(games(spark, ("1", 2024, 1)))
    games(spark, ("2", 2024, 1)).write.mode("append").parquet(lake.games.path)
    with pytest.raises(ValueError, match="beside its months"):
        lake.games.read()
