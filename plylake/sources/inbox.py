"""Write, list and read raw PGN files in the inbox."""

import codecs
import io
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plylake import paths
from plylake.functions import pgn
from plylake.layout import INBOX
from plylake.runtime import Batches, map_batches
from plylake.scratch import ScratchDir
from plylake.sources import files
from plylake.sources.lake import Lake

SPLIT_BYTES = 8 << 20

_BATCH_BYTES = 2 << 20
_SPLIT_SCHEMA = pa.schema(
    dict(
        source_file=pa.string(),
        start=pa.int64(),
        games_before=pa.int64(),
        content=pa.string(),
    )
)

# An invalid UTF-8 byte decodes to this marker (a Unicode noncharacter and "0x") plus two hex digits.
INVALID_BYTE_MARKER = "\uffff0x"

# Hadoop gives a file this suffix until its upload is complete.
_UPLOAD_SUFFIX = "._COPYING_"

# A source_file that is not a plain path inside the inbox is stored URL-encoded in this subfolder.
_ENCODED_PREFIX = "%encoded/"
_NEEDS_ENCODING_PATTERN = rf"\A(?!{INBOX}/)|\A{INBOX}/{_ENCODED_PREFIX}|/\.{{0,2}}(?:/|\z)|[:\x00]|{_UPLOAD_SUFFIX}"
_TAG_LINE = re.compile(pgn.TAG_PAIR_PATTERN.encode() + rb"(?:\r?\n)?")


def resolve_location(lake: Lake, source_file: Column) -> Column:
    """Return the inbox path for `source_file`, encoding unsafe names to prevent path traversal."""
    encoded_name = F.concat(
        F.lit(_ENCODED_PREFIX), F.url_encode(source_file), F.lit(".pgn")
    )
    plain_name = F.substr(source_file, F.lit(len(INBOX) + 2))
    name = F.when(source_file.rlike(_NEEDS_ENCODING_PATTERN), encoded_name).otherwise(
        plain_name
    )
    return F.concat(F.lit(f"{lake.inbox}/"), name)


def _decode_source_file(name: Column) -> Column:
    encoded_name = F.regexp_substr(
        name, F.lit(rf"(?<=\A{_ENCODED_PREFIX}).*(?=\.pgn\z)")
    )
    return F.coalesce(
        F.try_url_decode(encoded_name), F.concat(F.lit(f"{INBOX}/"), name)
    )


def write_raw_files(lake: Lake, raw_files: DataFrame) -> None:
    """Write (source_file, content) rows to the inbox as UTF-8 files."""
    paths.make_folder(lake.inbox)
    files_df = raw_files.select(
        resolve_location(lake, F.col("source_file")).alias("location"),
        F.expr("CAST(content AS binary) AS content"),
    )
    files.write_all_files(files_df, lake.staging)


def waiting_files(
    lake: Lake, candidates: DataFrame | None = None, scratch: ScratchDir | None = None
) -> DataFrame:
    """List the inbox recursively, adding a `source_file` column and skipping incomplete uploads.

    If `candidates` is given, look up only the files in its `location` column instead of listing.
    """
    name = F.col("name")
    if candidates is None:
        listing = files.list_files(lake.spark, lake.inbox, scratch=scratch)
    else:
        listing = files.stat_files(candidates, lake.inbox)
    return listing.where(~name.endswith(_UPLOAD_SUFFIX)).withColumn(
        "source_file", _decode_source_file(name)
    )


class InboxSnapshot(NamedTuple):
    """A materialized inbox listing, so that exactly the same files are read and archived."""

    listing: DataFrame
    files: int
    total_bytes: int
    largest_bytes: int


def snapshot_listing(listing: DataFrame, scratch: ScratchDir) -> InboxSnapshot:
    materialized_df, metrics = scratch.keep_measured(
        listing,
        total="coalesce(sum(size_bytes), 0)",
        largest="coalesce(max(size_bytes), 0)",
    )
    return InboxSnapshot(
        materialized_df, metrics["rows"], metrics["total"], metrics["largest"]
    )


def _find_next_game_start(file: io.BufferedReader, offset: int) -> int:
    """Return the position of the first game boundary detectable by scanning on from `offset`."""
    if offset == 0:
        return 0
    size = file.seek(0, io.SEEK_END)
    position = file.seek(min(offset, size)) + len(file.readline())
    prev_is_tag = True
    while line := file.readline():
        is_tag = _TAG_LINE.fullmatch(line) is not None
        if is_tag and not prev_is_tag:
            break
        prev_is_tag = is_tag
        position += len(line)
    return position


def _mark_invalid_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return f"{INVALID_BYTE_MARKER}{error.object[error.start]:02X}", error.start + 1


codecs.register_error("plylake.mark", _mark_invalid_byte)


def _read_split(location: str, start: int, length: int) -> str:
    """Read a byte range aligned to game boundaries, so adjacent splits have no gap or overlap."""
    with io.BufferedReader(paths.open_file(location)) as file:
        begin = _find_next_game_start(file, start)
        end = _find_next_game_start(file, start + length)
        file.seek(begin)
        return file.read(end - begin).decode("utf-8", errors="plylake.mark")


def _read_splits(splits: DataFrame, split_bytes: int) -> DataFrame:
    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for split in batch.to_pylist():
                # Buffer as bytes: a single emoji makes a str take four bytes per character.
                content = _read_split(
                    split["location"], split["start"], split_bytes
                ).encode()
                rows.append(split | {"content": content})
                buffered_bytes += len(content)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _SPLIT_SCHEMA)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _SPLIT_SCHEMA)

    return map_batches(
        splits.select("location", "source_file", "start", "games_before"),
        read_partition,
        "source_file string, start bigint, games_before bigint, content string",
    )


def read_text(snapshot: InboxSnapshot, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the files in `snapshot` as (source_file, games_before, content) rows.

    Files larger than `split_bytes` are read in parallel, in splits aligned to game boundaries.
    These files are read twice: the first pass counts the games preceding each split.
    """
    num_tasks = files.estimate_task_count(
        snapshot.listing.sparkSession, snapshot.files, snapshot.total_bytes
    )
    splits = snapshot.listing.selectExpr(
        "location",
        "source_file",
        "size_bytes",
        f"explode(sequence(0L, greatest(size_bytes - 1, 0), {split_bytes}L)) AS start",
        "0L AS games_before",
    )
    split_key = ["source_file", "start"]
    if snapshot.largest_bytes > split_bytes:
        non_final_splits = splits.where(
            f"start + {split_bytes} < size_bytes"
        ).repartition(num_tasks, *split_key)
        game_counts = _read_splits(non_final_splits, split_bytes).select(
            *split_key, F.size(pgn.game_texts(F.col("content"))).alias("games")
        )
        cumulative_window = Window.partitionBy("source_file").orderBy("start")
        offsets = game_counts.select(
            "source_file",
            F.expr(f"start + {split_bytes} AS start"),
            F.sum("games").over(cumulative_window).alias("games_before"),
        )
        splits = (
            splits.drop("games_before")
            .join(offsets, split_key, "left")
            .fillna(0, "games_before")
        )
    return _read_splits(splits.repartition(num_tasks, *split_key), split_bytes).drop(
        "start"
    )
