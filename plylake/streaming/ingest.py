"""Streaming ingestion of raw PGN files as they arrive in the inbox."""

import math
import time
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from plylake import paths
from plylake.plans import silver
from plylake.runtime import default_settings, parallelism
from plylake.scratch import ScratchDir
from plylake.sources import inbox
from plylake.sources.lake import Lake
from plylake.streaming.micro_batches import rate_limited_reader, start

_DISCOVERY_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def utc_now() -> str:
    """Return the current UTC time as an ISO 8601 string for ingested_at."""
    return datetime.now(UTC).replace(tzinfo=None).isoformat(timespec="microseconds")


def follow_inbox(
    lake: Lake,
    every: str | None = None,
    clock: Callable[[], str] = utc_now,
    sweep_seconds: float = 300,
) -> StreamingQuery:
    """Start a stream that ingests and archives new files, timestamping their games with `clock`.

    Games are deduplicated against the game table, so no watermark limits how late a duplicate can
    arrive and batch retries are idempotent. A batch normally processes the files found by Spark's
    file source, which skips empty or old files, names starting with an underscore, and names it has
    already seen. To catch those, the first batch and then one every `sweep_seconds` scans the
    whole inbox.
    """
    paths.make_folder(lake.inbox)
    file_stream = (
        rate_limited_reader(lake.spark)
        .options(recursiveFileLookup=True, ignoreMissingFiles=True)
        .load(lake.inbox, format="binaryFile", schema=_BINARY_FILE_SCHEMA)
        .selectExpr("path AS location")
    )
    checkpoint, next_full_scan = f"{lake.root}/silver/_ingest_checkpoint", -math.inf
    if every:
        # Heartbeats trigger batches when no files arrive, so full scans don't need a second writer.
        heartbeats = lake.spark.readStream.load(
            format="rate", rowsPerSecond=1, numPartitions=1
        )
        file_stream = file_stream.union(heartbeats.selectExpr("string(NULL)"))
        checkpoint += "_timed"

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        nonlocal next_full_scan
        if time.monotonic() >= next_full_scan:
            with ScratchDir(lake.spark, "inbox") as scratch:
                silver.ingest_files(
                    lake, inbox.waiting_files(lake, scratch=scratch), clock()
                )
            next_full_scan = time.monotonic() + sweep_seconds
        elif not (new_files := batch_df.dropna()).isEmpty():
            silver.ingest_files(lake, inbox.waiting_files(lake, new_files), clock())

    return start(file_stream, checkpoint, ingest_batch, every)


def drain_inbox(lake: Lake, clock: Callable[[], str] = utc_now) -> None:
    """Run the stream over all available files, then ingest any that did not trigger a batch.

    This covers files that Spark skips and that arrived alone, and files that reuse an earlier name.
    """
    # Otherwise Spark launches a separate listing task for each small file in a batch.
    discovery_settings = {_DISCOVERY_PARALLELISM_KEY: str(parallelism(lake.spark))}
    with default_settings(lake.spark, discovery_settings):
        follow_inbox(lake, clock=clock).awaitTermination()
    silver.ingest_inbox(lake, clock())
