"""Read and write training shards.

A shards DataFrame has path, size_bytes and modified_at, and either the shard's `content` or its
file `location`. Large files may also have a split index in `pieces`. Samples are written from runs:
rows with a `file_name` and the equal-length arrays boards, policies and values.
"""

import functools
import io
import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plylake import paths
from plylake.kernels import encoding, npz
from plylake.layout import BUCKET, SELFPLAY_PREFIX, SHARDS
from plylake.runtime import (
    Batches,
    compute_bound_partitions,
    extend_schema,
    map_batches,
    use_small_batches,
)
from plylake.scratch import ScratchDir
from plylake.sources import files, pieces
from plylake.sources.lake import Lake

SHARD_FOLDER = f"{BUCKET}/{SHARDS}/"
CHECKSUM_COLUMNS = ("samples", "state_checksum", "policy_checksum", "value_sum")

_RUN_ARRAYS = ["boards", "policies", "values"]
_SAMPLES_PER_SEGMENT = 8192
_READ_BYTES = 1 << 20
_COMPRESSED_SAMPLE_BYTES = 64
_FILE_STAT_SCHEMA = "size_bytes bigint, stored_at timestamp"
_WRITE_RESULT_SCHEMA = f"file_name string, samples bigint, {_FILE_STAT_SCHEMA}, pieces {pieces.SPLIT_INDEX_TYPE}"
_DECODED_SCHEMA = "path string, status string, sample_index int, packed_state binary, policy bigint, value float"
_SAMPLE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "status": pa.string(),
        "sample_index": pa.int32(),
        "packed_state": pa.binary(),
        "policy": pa.int64(),
        "value": pa.float32(),
    }
)


def file_name() -> Column:
    """Extract the file name from a shard's `path`."""
    return F.substring_index("path", "/", -1)


def origin() -> Column:
    """Classify a shard as self-play or real games based on its file name."""
    return F.when(file_name().startswith(SELFPLAY_PREFIX), "selfplay").otherwise(
        "games"
    )


def filter_shards(objects: DataFrame, folder: str = SHARD_FOLDER) -> DataFrame:
    """Filter an object store listing to the NPZ files directly under the shard folder."""
    path = F.col("path")
    is_direct_child = F.locate("/", path, len(folder) + 1) == 0
    return objects.where(
        path.startswith(folder) & path.endswith(".npz") & is_direct_child
    )


def list_shards(lake: Lake, scratch: ScratchDir | None = None) -> DataFrame:
    """List the lake's shard files, using the same paths as an object store listing."""
    listing = files.list_files(
        lake.spark, lake.shards, recursive=False, scratch=scratch
    )
    return filter_shards(
        listing.withColumn("path", F.concat(F.lit(SHARD_FOLDER), "name"))
    )


def write_shard_files(lake: Lake, shards: DataFrame) -> None:
    """Write each row's `content` to a shard file in the lake. Null content writes an empty file."""
    location = F.concat(F.lit(f"{lake.shards}/"), file_name()).alias("location")
    content = F.expr("coalesce(content, X'') AS content")
    files.write_all_files(shards.select(location, content), lake.staging)


def _select_source_columns(shards: DataFrame) -> DataFrame:
    return shards.select(
        [name for name in ("path", "content", "location") if name in shards.columns]
    )


def _open(location: str | None, content: bytes | None = None) -> BinaryIO:
    if location:
        return npz.StoredFile(paths.open_file(location), _READ_BYTES)
    return io.BytesIO(content)


def _read_shards(batch: pa.RecordBatch) -> Iterator[tuple[str, npz.Shard]]:
    for row in batch.to_pylist():
        open_file = functools.partial(_open, row.get("location"), row.get("content"))
        yield row["path"], npz.read(open_file)


def audit(shards: DataFrame) -> DataFrame:
    """Return the origin, status and sample count of each shard."""

    def audit_batches(batches: Batches) -> Batches:
        for batch in batches:
            statuses, counts = [], []
            for _, shard in _read_shards(batch):
                statuses.append(shard.status)
                counts.append(shard.samples)
            columns = [
                batch["path"],
                pa.array(statuses, pa.string()),
                pa.array(counts, pa.int64()),
            ]
            yield pa.record_batch(columns, names=["path", "status", "samples"])

    audited = map_batches(
        _select_source_columns(shards),
        audit_batches,
        "path string, status string, samples bigint",
    )
    return audited.select("path", origin().alias("origin"), "status", "samples")


def _compute_checksums(location: str) -> tuple[int, int, int, int]:
    cell_counts = np.zeros(encoding.STATE_CELLS, np.int64)
    sample_count = 0
    policy_checksum = 0
    with _open(location) as file:
        for packed in npz.stream_array(file, "states"):
            cell_counts += np.unpackbits(packed, axis=1).sum(axis=0, dtype=np.uint16)
        for policies in npz.stream_array(file, "policies"):
            policy_checksum += policies @ np.arange(
                sample_count + 1, sample_count + len(policies) + 1
            )
            sample_count += len(policies)
        value_sum = sum(
            values.sum(dtype=np.float64) for values in npz.stream_array(file, "values")
        )
    return (
        sample_count,
        cell_counts @ np.arange(encoding.STATE_CELLS),
        policy_checksum,
        int(value_sum),
    )


def with_checksums(lake: Lake, written_shards: DataFrame) -> DataFrame:
    """Read back each shard by `file_name` and add CHECKSUM_COLUMNS. Fails on a corrupt file.

    The checksums are the sample count, the sum of the indices of all set cells, the sum of the
    policies weighted by 1-based position, and the sum of the values.
    """
    folder = lake.shards

    def add_checksums(batches: Batches) -> Batches:
        for batch in batches:
            rows = [
                _compute_checksums(f"{folder}/{name}")
                for name in batch["file_name"].to_pylist()
            ]
            columns = np.array(rows, np.int64).reshape(-1, len(CHECKSUM_COLUMNS)).T
            yield pa.record_batch(
                [*batch.columns, *columns], [*batch.column_names, *CHECKSUM_COLUMNS]
            )

    checksum_schema = ", ".join(f"{name} bigint" for name in CHECKSUM_COLUMNS)
    repartitioned = written_shards.repartition(
        compute_bound_partitions(lake.spark), "file_name"
    )
    return map_batches(
        repartitioned,
        add_checksums,
        extend_schema(written_shards, written_shards.columns, checksum_schema),
    )


def _to_sample_batches(
    path: str, blocks: Iterable[tuple[np.ndarray, ...]], offset: int = 0
) -> Batches:
    for states, policies, values in blocks:
        indices = np.arange(offset, offset + len(values), dtype=np.int32)
        packed = encoding.from_byte_matrix(states, pa.binary())
        constant_columns = [pa.repeat(text, len(indices)) for text in (path, "ok")]
        labels = [policies.astype(np.int64), values.astype(np.float32)]
        yield pa.record_batch(
            [*constant_columns, indices, packed, *labels], schema=_SAMPLE_SCHEMA
        )
        offset += len(indices)


def decode(shards: DataFrame) -> DataFrame:
    """Decode shards into one row per sample, with normalized dtypes, and one row per invalid shard.

    Use `select_samples` and `select_skipped_shards` to get both from a single pass over the files.
    """

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for path, (status, _, blocks) in _read_shards(batch):
                if status == "ok":
                    yield from _to_sample_batches(path, blocks)
                else:
                    yield pa.RecordBatch.from_pylist(
                        [{"path": path, "status": status}], _SAMPLE_SCHEMA
                    )

    return map_batches(_select_source_columns(shards), decode_batches, _DECODED_SCHEMA)


def _open_splits(batches: Batches) -> Iterator[tuple[dict, pa.NativeFile]]:
    for batch in batches:
        for split in batch.to_pylist():
            with paths.open_file(split["location"]) as file:
                yield split, file


def _find_changed_files(batches: Batches) -> Batches:
    for split, file in _open_splits(batches):
        if file.size() != split["size_bytes"] or not pieces.checksums_match(
            file, split["extents"]
        ):
            yield pa.record_batch({"path": [split["path"]], "has_changed": [True]})


def _read_split_samples(batches: Batches) -> Batches:
    for split, file in _open_splits(batches):
        blocks = pieces.read_split(file, split["extents"])
        yield from _to_sample_batches(split["path"], blocks, split["first_sample"])


def decode_in_parallel(shards: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Like `decode`, but scale the task count to the input size and spread splits across tasks.

    Split checksums are verified first. A file that no longer matches its split index falls back to
    a whole-file read, so it still yields either all of its samples or none.
    """
    if "pieces" not in shards.columns:
        shards = shards.withColumn("pieces", F.lit(None).cast(pieces.SPLIT_INDEX_TYPE))
    totals = shards.selectExpr(
        "count(*)", "coalesce(sum(size_bytes), 0)", "count(pieces)"
    )
    file_count, total_bytes, splittable_count = totals.first()
    num_tasks = files.estimate_task_count(shards.sparkSession, file_count, total_bytes)
    if not splittable_count:
        return decode(shards.repartition(max(min(num_tasks, file_count), 1), "path"))

    def distribute_splits(df: DataFrame) -> DataFrame:
        exploded = df.select("path", "location", "size_bytes", F.inline("pieces"))
        return exploded.repartition(num_tasks, "path", "first_sample")

    changed = map_batches(
        distribute_splits(shards),
        _find_changed_files,
        "path string, has_changed boolean",
    )
    flagged = shards.join(scratch.keep(changed.distinct()), "path", "left")
    whole_files = flagged.where("pieces IS NULL OR has_changed").repartition(
        num_tasks, "path"
    )
    splits = distribute_splits(flagged.where("has_changed IS NULL"))
    return decode(whole_files).union(
        map_batches(splits, _read_split_samples, _DECODED_SCHEMA)
    )


def select_samples(decoded: DataFrame) -> DataFrame:
    """Return the sample rows from the output of `decode`."""
    return decoded.where("status = 'ok'").drop("status")


def select_skipped_shards(decoded: DataFrame) -> DataFrame:
    """Return the path and status of each invalid shard in the output of `decode`."""
    return decoded.where("status != 'ok'").select("path", "status")


def _compress(
    runs: pa.RecordBatch, dtypes: tuple[str, ...]
) -> Iterator[list[npz.DeflateSegment]]:
    """Compress the samples of consecutive runs in chunks, yielding one segment per array for each."""
    boards, policies, values = (runs[name].flatten() for name in _RUN_ARRAYS)
    for start in range(0, len(boards), _SAMPLES_PER_SEGMENT):
        chunk = slice(start, start + _SAMPLES_PER_SEGMENT)
        states = encoding.states_of_boards(boards[chunk]).view(np.int8)
        arrays = zip((states, policies[chunk], values[chunk]), dtypes, strict=True)
        yield [npz.segment(np.asarray(array, dtype)) for array, dtype in arrays]


def _stat_file(location: str) -> dict:
    info = paths.info(location)
    return {"size_bytes": info.size, "stored_at": info.mtime_ns // 1000}


def write_colocated(lake: Lake, runs: DataFrame, dtypes: tuple[str, ...]) -> DataFrame:
    """Write shards whose runs are contiguous and sorted within a single partition.

    Intended for files of bounded size. Returns the runs without their array columns, plus their
    file's size_bytes and stored_at. The write is lazy and happens when the result is evaluated.
    No file is written for a shard with no samples.
    """
    metadata_columns = [name for name in runs.columns if name not in _RUN_ARRAYS]
    stat_schema = to_arrow_schema(StructType.fromDDL(_FILE_STAT_SCHEMA))
    folder, staging = lake.shards, lake.staging

    def slice_by_file(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            names = pc.run_end_encode(batch["file_name"])
            bounds = itertools.pairwise([0, *names.run_ends.to_pylist()])
            for name, (start, end) in zip(
                names.values.to_pylist(), bounds, strict=True
            ):
                yield name, batch[start:end]

    def write_partition(batches: Batches) -> Batches:
        for name, parts in itertools.groupby(slice_by_file(batches), itemgetter(0)):
            chunks, metadata_batches, sample_count, file_stats = [], [], 0, {}
            for _, part in parts:
                chunks.extend(_compress(part, dtypes))
                sample_count += len(part["values"].flatten())
                metadata_batches.append(part.select(metadata_columns))
            if sample_count:
                with paths.atomic_output(f"{folder}/{name}", staging) as stream:
                    npz.write(stream, sample_count, dtypes, zip(*chunks, strict=True))
                file_stats = _stat_file(f"{folder}/{name}")
            for part in metadata_batches:
                stat_columns = (
                    pa.repeat(
                        pa.scalar(file_stats.get(field.name), field.type), len(part)
                    )
                    for field in stat_schema
                )
                yield pa.record_batch(
                    [*part.columns, *stat_columns],
                    [*metadata_columns, *stat_schema.names],
                )

    return map_batches(
        runs, write_partition, extend_schema(runs, metadata_columns, _FILE_STAT_SCHEMA)
    )


def write_distributed(
    lake: Lake,
    runs: DataFrame,
    order_by: list[str],
    dtypes: tuple[str, ...],
    scratch: ScratchDir,
    samples_per_split: int = pieces.SAMPLES_PER_SPLIT,
) -> DataFrame:
    """Write shards of any size from arbitrarily partitioned runs. Returns each file_name with its
    samples, size_bytes, stored_at and, if it has multiple splits, its split index in `pieces`.

    Encoding and compression account for nearly all of the work and run map-side. Only the
    compressed segments are shuffled, and a single task streams them into each file.
    """
    result_schema = StructType.fromDDL(_WRITE_RESULT_SCHEMA)
    arrow_schema = to_arrow_schema(result_schema)
    key_columns = ["file_name", *order_by]
    folder, staging = lake.shards, lake.staging

    def compress_partition(batches: Batches) -> Batches:
        for batch in batches:
            rows = []
            for i, run_key in enumerate(batch.select(key_columns).to_pylist()):
                for chunk_index, segments in enumerate(
                    _compress(batch[i : i + 1], dtypes)
                ):
                    rows += [
                        run_key
                        | {"portion": chunk_index, "array": array_index}
                        | segment._asdict()
                        for array_index, segment in enumerate(segments)
                    ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    def write_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        for name, file_rows in itertools.groupby(rows, itemgetter("file_name")):
            sample_count = next(file_rows)["size"]
            arrays = (
                (
                    npz.DeflateSegment(row["size"], row["crc"], row["deflated"])
                    for row in segments
                )
                for _, segments in itertools.groupby(file_rows, itemgetter("array"))
            )
            with paths.atomic_output(f"{folder}/{name}", staging) as stream:
                split_index = pieces.write_with_split_index(
                    stream, sample_count, dtypes, arrays, samples_per_split
                )
            result = {"file_name": name, "samples": sample_count, "pieces": split_index}
            result |= _stat_file(f"{folder}/{name}")
            yield pa.RecordBatch.from_pylist([result], arrow_schema)

    segment_schema = (
        "portion bigint, array bigint, size bigint, crc bigint, deflated binary"
    )
    segments = map_batches(
        runs, compress_partition, extend_schema(runs, key_columns, segment_schema)
    )
    # Each file gets a header row with its sample count, which sorts before its segments.
    sample_counts, totals = scratch.keep_measured(
        runs.groupBy("file_name")
        .agg(F.expr("sum(size(values)) AS size"))
        .where("size > 0"),
        bytes=f"coalesce(sum(size), 0) * {_COMPRESSED_SAMPLE_BYTES}",
    )
    sorted_segments = (
        segments.unionByName(
            sample_counts.withColumn("array", F.lit(-1)), allowMissingColumns=True
        )
        .repartition(
            files.estimate_task_count(lake.spark, totals["rows"], totals["bytes"]),
            "file_name",
        )
        .sortWithinPartitions("file_name", "array", *order_by, "portion")
    )
    with use_small_batches(lake.spark):
        return scratch.keep(
            map_batches(sorted_segments, write_partition, result_schema)
        )
