"""Training input: mini-batches from the latest shards, with shard order shuffled every epoch."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plylake.kernels import encoding
from plylake.relational import top
from plylake.runtime import parallelism, ship_package


@dataclass(frozen=True)
class FeedSettings:
    window: int = 50
    epochs: int = 5
    workers: int = 4
    batch_size: int = 8
    seed: int = 0


def replay_window(shards: DataFrame, size: int = FeedSettings.window) -> DataFrame:
    """List the `size` most recently modified shards, ranked by a 1-based `position`."""
    listing = shards.select("path", "modified_at", "size_bytes")
    latest_shards = top(listing, [F.desc("modified_at"), "path"], size)
    return latest_shards.select("path", "position", "modified_at", "size_bytes")


def filter_shards_by_path(shards: DataFrame, shard_paths: list[str]) -> DataFrame:
    """Filter shards by path and repartition across all cores. The filter is pushed to the scan."""
    return shards.where(F.col("path").isin(shard_paths)).repartition(
        parallelism(shards.sparkSession)
    )


def select_window_shards(
    shards: DataFrame, size: int = FeedSettings.window
) -> DataFrame:
    """Return the shards in `replay_window`, selecting them before any file content is read."""
    return filter_shards_by_path(
        shards, [row.path for row in replay_window(shards, size).collect()]
    )


def with_batch_index(samples: DataFrame, batch_size: int) -> DataFrame:
    """Add `batch_index` to split each shard into consecutive batches; the last may be partial."""
    return samples.withColumn(
        "batch_index", F.expr(f"int(sample_index div {batch_size})")
    )


def build_minibatches(samples: DataFrame, batch_size: int) -> DataFrame:
    """Return one row per mini-batch, with packed_states, policies and values in file order."""
    sorted_samples = (
        "sort_array(collect_list(struct(sample_index, packed_state, policy, value)))"
    )
    return (
        with_batch_index(samples, batch_size)
        .groupBy("path", "batch_index")
        .agg(F.expr(f"{sorted_samples} AS members"))
        .selectExpr(
            "path",
            "batch_index",
            "members.packed_state AS packed_states",
            "members.policy AS policies",
            "members.value AS values",
        )
    )


def build_shard_schedule(shards: DataFrame, settings: FeedSettings) -> DataFrame:
    """Assign each (epoch, shard `path`) a rank in that epoch's seeded shuffle and a worker."""
    shard_epochs = shards.selectExpr(
        "path", f"explode(sequence(0, {settings.epochs - 1})) AS epoch"
    )
    sort_key = F.xxhash64(F.lit(settings.seed), "epoch", "path")
    rank = (
        F.row_number().over(Window.partitionBy("epoch").orderBy(sort_key, "path")) - 1
    )
    return shard_epochs.withColumn("shard_rank", rank).withColumn(
        "worker", F.expr(f"shard_rank % {settings.workers}")
    )


def build_training_feed(samples: DataFrame, settings: FeedSettings) -> DataFrame:
    """Return every mini-batch of `samples` once per epoch, with its shard's rank and worker."""
    schedule = build_shard_schedule(samples.where("sample_index = 0"), settings)
    return build_minibatches(samples, settings.batch_size).join(schedule, "path")


def with_float_states(feed: DataFrame) -> DataFrame:
    """Add `states`: each mini-batch unpacked to a flat float array, reshapable to [n, 12, 8, 8]."""

    @F.arrow_udf("array<float>")
    def unpack_states(packed: pa.Array) -> pa.Array:
        cells = encoding.states_of_packed(packed.flatten()).astype(np.float32).ravel()
        return encoding.to_list_array(
            cells, packed.value_lengths().to_numpy() * encoding.STATE_CELLS
        )

    ship_package(feed.sparkSession)
    return feed.withColumn("states", unpack_states("packed_states"))
