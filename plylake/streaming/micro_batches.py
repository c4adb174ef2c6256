"""Helpers for starting streams. Every job resumes from its checkpoint without double counting.

Each job takes `every`, a trigger interval such as "1 minute". If it is omitted, the job processes
all available data and stops.
"""

import functools
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from plylake import paths
from plylake.runtime import default_settings, is_local, parallelism
from plylake.sources.games import MONTH_COLUMNS, GameTable
from plylake.sources.tables import AppendTable, VersionedTable

_BYTES_PER_CORE = 64 << 20
_GAME_FILE_PATTERN = r"(?:/appended-([0-9]+))?/year=([^/]*)/month=([^/]*)/[^/]*\z"

# There is no watermark, so state is never evicted. RocksDB keeps it on disk instead of the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that limits bytes per trigger based on the cluster size."""
    return spark.readStream.option(
        "maxBytesPerTrigger", parallelism(spark) * _BYTES_PER_CORE
    )


def _read_file_streams(table: AppendTable, base_folders: list[str]) -> list[DataFrame]:
    paths.make_folder(table.path)
    reader = (
        rate_limited_reader(table.spark).format(table.file_format).schema(table.schema)
    )
    # The file source only accepts a single file or an expired folder when given as a glob pattern.
    glob_patterns = (
        "{0}/{{{2}}}".format(*base.rpartition("/")) for base in base_folders
    )
    return [
        reader.load(path, recursiveFileLookup=True)
        for path in (table.path, *glob_patterns)
    ]


def read_append_stream(table: AppendTable) -> DataFrame:
    """Read the existing and future rows of `table` as a stream."""
    return functools.reduce(
        DataFrame.union, _read_file_streams(table, table.base_folders())
    )


def read_game_stream(sink_table: VersionedTable, games: GameTable) -> DataFrame:
    """Like `read_append_stream`, but emit each game exactly once, even across compactions.

    On its first run, the stream writing to `sink_table` records the game table's current folders.
    It reads those and all later appends, and ignores files written by later compactions.
    """
    snapshot_path = f"{sink_table.path}/_first_games.json"
    if not paths.exists(snapshot_path):
        snapshot = {"folders": games.base_folders(), "compactions": games.compactions()}
        paths.write_bytes(
            snapshot_path, json.dumps(snapshot).encode(), f"{sink_table.path}/_staging"
        )
    initial_snapshot = json.loads(paths.read_bytes(snapshot_path))

    compaction_count, *partition_values = (
        F.regexp_extract("_metadata.file_path", _GAME_FILE_PATTERN, group).try_cast(
            "bigint"
        )
        for group in (1, 2, 3)
    )
    append_stream, *base_streams = _read_file_streams(
        games, initial_snapshot["folders"]
    )
    append_stream = append_stream.where(
        F.coalesce(compaction_count, F.lit(0)) >= initial_snapshot["compactions"]
    )
    partition_columns = {
        name: F.coalesce(name, value)
        for name, value in zip(MONTH_COLUMNS, partition_values, strict=True)
    }
    streams = (
        stream.withColumns(partition_columns)
        for stream in (append_stream, *base_streams)
    )
    return functools.reduce(DataFrame.union, streams)


def start(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes new or updated rows to `process_batch`, which must be idempotent."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    spark = stream.sparkSession
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition has its own state store, and the default 200 is excessive locally.
        settings["spark.sql.shuffle.partitions"] = str(parallelism(spark))
    with default_settings(spark, settings):
        return writer.start(checkpointLocation=checkpoint)


def start_upsert_stream(
    table: VersionedTable, aggregates: DataFrame, every: str | None
) -> StreamingQuery:
    """Upsert a streaming aggregation's updated rows into `table`, checkpointing under its path."""
    return start(
        aggregates,
        f"{table.path}/_checkpoint",
        lambda batch_df, _: table.merge(batch_df),
        every,
    )
