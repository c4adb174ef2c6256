"""Tests for partition count estimation and the lifecycle of intermediate tables."""

from pathlib import Path

import pytest

from plylake.runtime import compute_bound_partitions, estimate_partitions
from plylake.scratch import ScratchDir, discarding_scratch


def test_partition_estimate_scales_with_input_size(spark):
    with ScratchDir(spark, "test") as scratch:
        small_df, large_df = (
            scratch.keep(
                spark.range(size, numPartitions=2).selectExpr("xxhash64(id) AS key")
            )
            for size in (20_000, 200_000)
        )
        n_small, n_large = (
            estimate_partitions(df.distinct(), task_bytes=100)
            for df in (small_df, large_df)
        )
        assert n_large == pytest.approx(10 * n_small, rel=0.1)
        assert estimate_partitions(
            small_df.join(large_df, "key"), 100
        ) == pytest.approx(n_small + n_large, abs=1)
        assert estimate_partitions(large_df) == compute_bound_partitions(spark)


def test_unknown_source_size_falls_back_to_compute_bound_partitions(spark):
    df = spark.createDataFrame([(1,)], "key bigint")
    assert estimate_partitions(df) == compute_bound_partitions(spark)


def test_discarding_scratch_removes_only_dirs_created_in_scope_even_on_error(spark):
    def list_scratch_labels() -> set[str]:
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        return {folder.name.split("-")[0] for folder in checkpoint_dir.iterdir()}

    outer_scratch = ScratchDir(spark, "earlier")
    with pytest.raises(OSError, match="lost"), discarding_scratch():
        materialized_df = outer_scratch.keep(
            ScratchDir(spark, "within").keep(spark.range(5))
        )
        assert "within" in list_scratch_labels()
        raise OSError("lost")
    ScratchDir(spark, "later").keep(materialized_df)
    assert list_scratch_labels() & {"earlier", "within", "later"} == {
        "earlier",
        "later",
    }
    assert materialized_df.count() == 5
