"""Tests for range partitions that are sized by bytes and aligned to file boundaries."""

from pyspark.sql import functions as F

from plylake.operators.ranges import partition_by_file_ranges
from plylake.plans import gold
from plylake.scratch import ScratchDir
from plylake.sources.lake import Lake
from tests.support import files_in, rows


def partitions(df):
    agg_exprs = "min(id)", "count(*)", "sum(weight)", "min(first_row)"
    return [
        row[1:]
        for row in rows(df.groupBy(F.spark_partition_id()).agg(*map(F.expr, agg_exprs)))
    ]


def test_partition_count_scales_with_input_bytes(spark):
    task_bytes = 4000
    cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    for size in (1200 * cores, 12_000 * cores):
        weighted_df = spark.range(size).selectExpr(
            "id", f"if(id < {size // 3}, 10, 1) AS weight"
        )
        with ScratchDir(spark, "test") as scratch:
            stats = partitions(
                partition_by_file_ranges(
                    weighted_df, "id", 20, "weight", scratch, (), task_bytes
                )
            )
        assert sum(count for _, count, _, _ in stats) == size
        assert all(
            min_id == first_row and min_id % 20 == 0
            for min_id, _, _, first_row in stats
        )
        assert max(weight for _, _, weight, _ in stats) <= task_bytes + 20 * 10
        partition_counts.append(len(stats))
    assert partition_counts[1] > 5 * partition_counts[0]


def test_file_boundaries_are_computed_per_group(spark):
    group_expr = "CASE WHEN id < 13 THEN NULL WHEN id < 900 THEN 1 ELSE id END AS month"
    input_df = spark.range(1000).selectExpr("id", group_expr, "1 AS weight")
    with ScratchDir(spark, "test") as scratch:
        stats = partitions(
            partition_by_file_ranges(
                input_df, "id", 50, "weight", scratch, ["month"], task_bytes=100
            )
        )
    assert len(stats) >= 10 and sum(count for _, count, _, _ in stats) == 1000
    for min_id, _, _, first_row in stats:
        assert first_row % 50 == 0 and first_row == (
            min_id - 13 if 13 <= min_id < 900 else 0
        )


def test_range_boundaries_are_not_inlined_as_plan_literals(spark, capsys):
    input_df = spark.range(1000).selectExpr("'key' || (7000 + id) AS name")
    with ScratchDir(spark, "test") as scratch:
        partition_by_file_ranges(
            input_df, "name", 10, "1", scratch, task_bytes=10
        ).explain("extended")
    assert "key7" not in capsys.readouterr().out


def test_shards_are_independent_of_task_size(spark, tmp_path, medium_dir):
    few_tasks_lake, many_tasks_lake = (
        Lake(spark, f"{tmp_path}/{name}", medium_dir) for name in ("few", "many")
    )
    task_counts = [
        len(
            gold.rebuild_shards(
                lake, "run", games_per_chunk=10, task_bytes=size
            ).inputFiles()
        )
        for lake, size in ((few_tasks_lake, 1 << 40), (many_tasks_lake, 1 << 20))
    ]
    assert (
        task_counts[0] <= spark.sparkContext.defaultParallelism and task_counts[1] > 70
    )
    assert files_in(few_tasks_lake.shards) == files_in(many_tasks_lake.shards)
