"""Test that file-writing jobs produce the same files and counts when tasks are retried."""

import subprocess
import sys
from pathlib import Path
from unittest import mock

from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from plylake.operators.leaderboards import ArchiveSelection
from plylake.plans import refresh, selfplay
from plylake.runtime import build_session
from plylake.sources import manifest
from plylake.sources.lake import Lake
from plylake.sources.site import RecordedSite
from tests.support import files_in, rows


def _snapshot_results_and_files(lake: Lake) -> list:
    site = RecordedSite(lake.leaderboards.read(), lake.archive_responses.read())
    results = refresh.refresh(
        lake, site, ArchiveSelection(), "2025-01-15"
    ), selfplay.export_selfplay(lake)
    output_dirs = lake.inbox, lake.archive, lake.shards
    manifest_df = manifest.get_shard_overview(lake).select(
        "file_name", "writer", "samples"
    )
    return [*map(rows, (*results, manifest_df)), *map(files_in, output_dirs)]


def _map_and_fail_once(frame, function, schema, map_in_arrow=DataFrame.mapInArrow):
    def fail_first_attempt(batches):
        yield from function(batches)
        task_context = TaskContext.get()
        if task_context.partitionId() == 0 and task_context.attemptNumber() == 0:
            raise OSError("lost")

    return map_in_arrow(frame, fail_first_attempt, schema)


def compare_runs(data_dir: str, work_dir: str) -> None:
    spark_conf = {
        "spark.checkpoint.dir": f"{work_dir}/shared",
        "spark.sql.shuffle.partitions": "2",
    }
    spark = build_session("local[2, 4]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    baseline = _snapshot_results_and_files(
        Lake(spark, f"{work_dir}/undisturbed", data_dir)
    )
    with mock.patch.object(DataFrame, "mapInArrow", _map_and_fail_once):
        assert (
            _snapshot_results_and_files(Lake(spark, f"{work_dir}/disturbed", data_dir))
            == baseline
        )


def test_python_stages_are_idempotent_under_task_retries(small_dir, tmp_path):
    """Run in a subprocess, because task retries are configured through the master URL.

    The subprocess runs outside the repository, which also verifies that the package is
    shipped to the workers.
    """
    script = (
        f"import sys; sys.path.insert(0, {str(Path(__file__).parents[1])!r}); "
        "from tests.test_lost_tasks import compare_runs; compare_runs(*sys.argv[1:])"
    )
    command = [sys.executable, "-c", script, small_dir, tmp_path]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=900
    )
    assert result.returncode == 0, result.stderr[-3000:]
