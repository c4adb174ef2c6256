"""Distributed file operations on DataFrames. Listing, reading, writing and moving run in tasks.

Spark's built-in file sources are unsuitable here: they skip empty files and names that start with
an underscore, which usernames may, and the built-in writers cannot set output file names.
"""

import collections
import contextlib
import functools
import hashlib
import itertools
import logging
import math
import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plylake import paths
from plylake.runtime import (
    Batches,
    extend_schema,
    map_batches,
    parallelism,
    use_small_batches,
)
from plylake.scratch import ScratchDir, run_with_metrics
from plylake.sources import paging

log = logging.getLogger(__name__)

_BYTES_PER_TASK = 64 << 20
_OPEN_COST_BYTES = 32 << 10
_ENTRIES_PER_BATCH = 10_000
_BLOCK_BYTES = 512 << 10
_ENTRY_SCHEMA = (
    "name string, size_bytes bigint, modified_micros bigint, is_folder boolean"
)


def estimate_task_count(spark: SparkSession, files: int, size_bytes: int) -> int:
    """Estimate the number of tasks to use for the given file count and total size."""
    cost_bytes = size_bytes + files * _OPEN_COST_BYTES
    return max(parallelism(spark), math.ceil(cost_bytes / _BYTES_PER_TASK))


def _entry_from_file_info(name: str, info: fs.FileInfo) -> tuple[str, int, int, bool]:
    return (
        name,
        info.size or 0,
        (info.mtime_ns or 0) // 1000,
        info.type == fs.FileType.Directory,
    )


def _list_children(folder: str, below: str) -> Iterator[tuple[str, int, int, bool]]:
    """Yield the entries of the subdirectory `below` in `folder`. Locally mounted file systems are
    listed lazily; for other file systems, Arrow returns the whole directory listing at once.
    """
    filesystem, root = paths.resolve(folder)
    if filesystem.type_name != "local":
        infos = filesystem.get_file_info(
            fs.FileSelector(f"{root}/{below}", allow_not_found=True)
        )
        yield from (
            _entry_from_file_info(info.path[len(root) + 1 :], info) for info in infos
        )
        return
    # Skip directories and files that are moved while the listing is in progress.
    with contextlib.suppress(FileNotFoundError), os.scandir(
        f"{root}/{below}"
    ) as entries:
        for entry in entries:
            with contextlib.suppress(FileNotFoundError):
                name, stat = entry.path[len(root) + 1 :], entry.stat()
                yield name, stat.st_size, stat.st_mtime_ns // 1000, entry.is_dir()


def _list_recursive(folder: str, below: str) -> Iterator[tuple[str, int, int, bool]]:
    for name, size, modified, is_folder in _list_children(folder, below):
        yield from (
            _list_recursive(folder, name)
            if is_folder
            else [(name, size, modified, False)]
        )


def _batch_entries(entries: Iterator[tuple[str, int, int, bool]]) -> Batches:
    column_names = [field.split()[0] for field in _ENTRY_SCHEMA.split(", ")]
    while page := list(itertools.islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*page, strict=True))), column_names)


def _to_listing(entries: DataFrame, folder: str) -> DataFrame:
    return entries.where("NOT is_folder").select(
        "name",
        F.concat(F.lit(f"{folder}/"), "name").alias("location"),
        "size_bytes",
        F.expr("timestamp_micros(modified_micros) AS modified_at"),
    )


def list_files(
    spark: SparkSession,
    folder: str,
    recursive: bool = True,
    parallel_levels: int = 1,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """List files as (name, location, size_bytes, modified_at), with `name` relative to `folder`.

    Entries are streamed in batches, and subdirectories in the first `parallel_levels` levels are
    distributed across tasks. A missing directory is treated as empty. Spark cannot estimate the
    size of a listing, so materialize it before a join that might broadcast it.

    An object store prefix is partitioned by key range instead, and listed eagerly into tables in
    `scratch`.
    """
    store, key = paths.find_mounted_store(folder)
    if store and store.can_page:
        prefix = key and f"{key.rstrip('/')}/"
        scratch = scratch or ScratchDir(spark, "listing")
        objects = paging.list_objects(spark, store, prefix, recursive, scratch)
        return _to_listing(objects.withColumn("is_folder", F.lit(False)), folder)

    def expand_batches(batches: Batches, recurse: bool) -> Batches:
        walk = functools.partial(_list_recursive if recurse else _list_children, folder)
        for batch in batches:
            is_file = pc.invert(batch["is_folder"])
            yield pa.record_batch(batch.columns, batch.column_names).filter(is_file)
            subdirs = batch["name"].filter(batch["is_folder"]).to_pylist()
            yield from _batch_entries(itertools.chain.from_iterable(map(walk, subdirs)))

    def expand_dirs(entries: DataFrame, recurse: bool = False) -> DataFrame:
        return map_batches(
            entries, lambda batches: expand_batches(batches, recurse), _ENTRY_SCHEMA
        )

    entries = spark.range(1, numPartitions=1).selectExpr(
        "'' AS name", "0L AS size_bytes", "0L AS modified_micros", "true AS is_folder"
    )
    for _ in range(parallel_levels if recursive else 1):
        entries = expand_dirs(entries).repartition(parallelism(spark), "name")
    return _to_listing(
        expand_dirs(entries, recurse=True) if recursive else entries, folder
    )


def stat_files(locations: DataFrame, folder: str) -> DataFrame:
    """Return a `list_files` row for each `location` under `folder` where a file still exists."""

    def stat_batches(batches: Batches) -> Batches:
        for batch in batches:
            infos = {
                x[len(folder) + 1 :]: paths.info(x)
                for x in batch["location"].to_pylist()
            }
            yield from _batch_entries(
                _entry_from_file_info(name, x) for name, x in infos.items() if x.is_file
            )

    return _to_listing(
        map_batches(locations.select("location"), stat_batches, _ENTRY_SCHEMA), folder
    )


def _split_into_blocks(files: DataFrame) -> DataFrame:
    """Split each `content` into one or more rows, so that Python never loads a whole large file."""
    last_block_index = f"greatest(length(content) - 1, 0) div {_BLOCK_BYTES}"
    # Spark copies a binary column on every access, but does not copy a lambda argument.
    blocks = f"""transform(array(content), whole -> transform(sequence(0, {last_block_index}),
                     block -> substring(whole, block * {_BLOCK_BYTES} + 1, {_BLOCK_BYTES})))[0]"""
    return files.withColumn("_later_blocks", F.expr(last_block_index)).withColumn(
        "content", F.explode_outer(F.expr(blocks))
    )


def write_files(files: DataFrame, staging_dir: str) -> DataFrame:
    """Atomically write each row's binary `content` to its `location`.

    Returns the other columns plus `write_error`, so that one invalid name does not fail the other
    files. Rows with null content or location are not written. The writes are lazy: they happen
    when an action runs on the result.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]

    def write_file(location: str | None, blocks: Iterator[bytes | None]) -> str | None:
        first_block = next(blocks)
        try:
            if location is not None and first_block is not None:
                with paths.atomic_output(location, staging_dir) as stream:
                    stream.writelines(itertools.chain([first_block], blocks))
        except (OSError, pa.ArrowInvalid) as error:
            return str(error)
        return None

    def write_batches(batches: Batches) -> Batches:
        rows = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
        for first_row in rows:
            # If the input ends partway through a file, this raises and the file is not committed.
            remaining_rows = (
                next(rows) for _ in range(first_row["_later_blocks"][0].as_py())
            )
            blocks = (
                row["content"][0].as_py()
                for row in itertools.chain([first_row], remaining_rows)
            )
            error = write_file(first_row["location"][0].as_py(), blocks)
            collections.deque(remaining_rows, maxlen=0)
            yield first_row.select(passthrough_cols).append_column(
                "write_error", pa.array([error], pa.string())
            )

    schema = extend_schema(files, passthrough_cols, "write_error string")
    return map_batches(_split_into_blocks(files), write_batches, schema)


def write_all_files(files: DataFrame, staging_dir: str) -> None:
    """Run `write_files` eagerly and raise OSError if any file could not be written."""
    results = write_files(files.select("location", "content"), staging_dir)
    with use_small_batches(files.sparkSession):
        if error := run_with_metrics(results, error="min(write_error)")["error"]:
            raise OSError(error)


def _hash_file(location: str) -> str:
    digest = hashlib.sha256()
    with paths.open_file(location) as file:
        while block := file.read(1 << 20):
            digest.update(block)
    return digest.hexdigest()


def _move_safely(entry: dict, folder: str) -> bool:
    location = entry["location"]
    target = f"{folder}/{entry['name']}"
    try:
        info = paths.info(location)
        if info.type == fs.FileType.NotFound:
            return paths.exists(target)
        if (
            info.size != entry["size_bytes"]
            or info.mtime_ns // 1000 > entry["modified_micros"]
        ):
            return False
        if paths.exists(target) and (digest := _hash_file(location)) != _hash_file(
            target
        ):
            target = f"{target}.{digest[:16]}"
        paths.move(location, target)
    except OSError as error:
        log.warning("Could not move %s: %s", location, error)
        return False
    return True


def move_files(listing: DataFrame, folder: str) -> int:
    """Move the listed files into `folder`, preserving their names, and return the number moved.

    An existing file with different content is never overwritten: the incoming file's name is
    suffixed with its digest instead. Files moved by an earlier attempt count as moved. Files that
    have changed since they were listed, or cannot be moved, are left in place.
    """

    def move_batches(batches: Batches) -> Batches:
        for batch in batches:
            moved_count = sum(
                _move_safely(entry, folder) for entry in batch.to_pylist()
            )
            yield pa.record_batch({"moved": [moved_count]})

    files = listing.selectExpr(
        "name", "location", "size_bytes", "unix_micros(modified_at) AS modified_micros"
    )
    counts = map_batches(files, move_batches, "moved bigint")
    return run_with_metrics(counts, moved="coalesce(sum(moved), 0)")["moved"]
