"""Export logged self-play games as training shards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plylake.kernels import npz
from plylake.layout import SELFPLAY_PREFIX
from plylake.operators import selfplay
from plylake.scratch import ScratchDir
from plylake.sources import manifest, shards
from plylake.sources.lake import Lake
from plylake.sources.pieces import SAMPLES_PER_SPLIT

SELFPLAY_INDEX = "gold/selfplay_index"
WRITER = "selfplay_export"


def export_selfplay(
    lake: Lake, run_time: str | None = None, piece_samples: int = SAMPLES_PER_SPLIT
) -> DataFrame:
    """Write one `selfplay_<batch>.npz` per worker batch to the shard directory.

    Returns the published index: each file's game count, sample count and latest finish time. The
    logs are append-only, so previously exported files with no new samples are skipped. Written
    files are recorded in the manifest as of `run_time`, with read splits of `piece_samples`
    samples.
    """
    rewards = selfplay.trajectory_rewards(
        lake.selfplay_positions.read(), lake.engine_games.read()
    )
    # Escape slashes in the batch name to prevent path traversal out of the shard directory.
    file_name = F.expr(f"'{SELFPLAY_PREFIX}' || replace(batch, '/', '%2F') || '.npz'")
    batch_rewards = rewards.where("batch IS NOT NULL").withColumn(
        "file_name", file_name
    )
    with ScratchDir(lake.spark, "selfplay") as scratch:
        sample_runs = scratch.keep(selfplay.sample_runs(batch_rewards))
        file_stats = sample_runs.groupBy("file_name").agg(
            F.expr("count(DISTINCT game_id) AS games"),
            F.expr("sum(size(values)) AS samples"),
            F.expr("max(finished_at) AS finished_at"),
        )
        exported = manifest.current(lake).where(F.col("writer") == WRITER)
        if lake.manifest.exists():
            stale = file_stats.join(exported, ["file_name", "samples"], "left_anti")
            sample_runs = sample_runs.join(
                scratch.keep(stale.select("file_name")), "file_name", "left_semi"
            )
        written = shards.write_distributed(
            lake,
            sample_runs,
            ["game_id", "run"],
            npz.SELFPLAY_DTYPES,
            scratch,
            piece_samples,
        )
        manifest.record(lake, written, WRITER, run_time)
        return lake.publish(SELFPLAY_INDEX, file_stats)
