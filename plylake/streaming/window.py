"""Maintains the manifest of the latest shards as new objects arrive in the object store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plylake.operators import feed
from plylake.operators.feed import FeedSettings
from plylake.sources import shards
from plylake.sources.lake import Lake
from plylake.sources.tables import VersionedTable, empty
from plylake.streaming.micro_batches import read_append_stream, start

_MANIFEST_SCHEMA = (
    "path string, position int, modified_at timestamp, size_bytes bigint, status string, "
    "samples bigint"
)


def window_manifest_table(lake: Lake) -> VersionedTable:
    """Return the manifest table that `follow_window` maintains."""
    return lake.table("live/replay_window")


def _update_manifest(manifest: DataFrame, batch: DataFrame, size: int) -> DataFrame:
    """Return the updated manifest. Only newly added shards are read; the rest keep their status."""
    metadata_columns = ["path", "modified_at", "size_bytes"]
    candidates = manifest.select(*metadata_columns).union(
        batch.select(*metadata_columns)
    )
    latest = candidates.groupBy("path").agg(
        F.expr("max(modified_at) AS modified_at"),
        F.expr("max_by(size_bytes, modified_at) AS size_bytes"),
    )
    join_keys = ["path", "modified_at"]
    window = feed.replay_window(latest, size).join(
        manifest.select(*join_keys, "status", "samples"), join_keys, "left"
    )
    arrow_table = window.toArrow()
    window = manifest.sparkSession.createDataFrame(arrow_table)
    new_paths = arrow_table["path"].filter(arrow_table["status"].is_null()).to_pylist()
    new_shards = feed.filter_shards_by_path(batch, new_paths).join(
        window, join_keys, "left_semi"
    )
    audited = window.drop("status", "samples").join(
        shards.audit(new_shards).distinct(), "path"
    )
    return window.where("status IS NOT NULL").unionByName(audited.drop("origin"))


def follow_window(
    lake: Lake, every: str | None = None, size: int = FeedSettings.window
) -> StreamingQuery:
    """Publish the latest `size` shards and their status after every micro-batch.

    The manifest is the only state, so a shard evicted from the window never re-enters it.
    """
    table = window_manifest_table(lake)

    def publish_manifest(batch: DataFrame, _: int) -> None:
        manifest = (
            table.read() if table.exists() else empty(lake.spark, _MANIFEST_SCHEMA)
        )
        table.replace(_update_manifest(manifest, batch, size).select(*manifest.columns))

    shard_stream = shards.filter_shards(read_append_stream(lake.store_objects))
    return start(shard_stream, f"{table.path}/_checkpoint", publish_manifest, every)
