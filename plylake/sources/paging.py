"""Parallel listing of an object store prefix that scales to large, flat folders.

Object stores list keys in sorted order from any start key. Each task fetches a few pages of one key
range and splits the remainder into subranges for the next pass. Split points are derived from the
keys seen so far, so long common prefixes such as a run id still split well. Each pass is written to
a table, so a task retry cannot change range boundaries that other tasks have already used.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plylake.object_store import ObjectStore
from plylake.runtime import Batches, map_batches, parallelism
from plylake.scratch import ScratchDir

PAGES_PER_RANGE = 10

_RANGES_PER_TASK = 32
_WIDE_SPLIT_FACTOR = 16
_MAX_ALPHABET_SIZE = 64
_ROW_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "size_bytes": pa.int64(),
        "modified_micros": pa.int64(),
        "after": pa.string(),
        "until": pa.string(),
    }
)


def compute_split_points(
    first_key: str, last_key: str, until: str | None, seen_chars: set[str]
) -> list[str]:
    """Return split points for the keys after `last_key`, given a listed range from `first_key`.

    Each split point is a prefix of `last_key` followed by a higher character from `seen_chars`. The
    shortest prefixes may cover the most keys, so they get one per character; the rest get one each.
    """
    alphabet = sorted(seen_chars)[:: len(seen_chars) // _MAX_ALPHABET_SIZE + 1]
    split_points = []
    for prefix_len in range(len(commonprefix([first_key, last_key])) + 1):
        candidates = (last_key[:prefix_len] + char for char in alphabet)
        in_range = [
            x for x in candidates if last_key < x and (until is None or x < until)
        ]
        split_points += (
            in_range if len(split_points) < _WIDE_SPLIT_FACTOR else in_range[:1]
        )
    return sorted(split_points)


def list_key_range(
    store: ObjectStore, prefix: str, recursive: bool, after: str, until: str | None
) -> Iterator[list[dict]]:
    """Yield pages of files in the key range (`after`, `until`], then any subranges left to list."""
    first_key = None
    seen_chars = set()
    prefix_len = len(prefix)
    for page in itertools.islice(
        store.pages(prefix, prefix + after, recursive), PAGES_PER_RANGE
    ):
        # Skip directory markers: empty objects whose key ends in a slash.
        files = [
            {"name": key[prefix_len:], "size_bytes": size, "modified_micros": modified}
            for key, size, modified in page.objects
            if not key.endswith("/") and (until is None or key[prefix_len:] <= until)
        ]
        yield files
        if page.last is None or until is not None and page.last[prefix_len:] >= until:
            return
        last_key = page.last[prefix_len:]
        first_key = first_key or (files[0]["name"] if files else last_key)
        seen_chars.update(last_key, *(file["name"] for file in files))
    boundaries = [
        last_key,
        *compute_split_points(first_key, last_key, until, seen_chars),
        until,
    ]
    yield [
        {"after": low, "until": high} for low, high in itertools.pairwise(boundaries)
    ]


def list_objects(
    spark: SparkSession,
    store: ObjectStore,
    prefix: str,
    recursive: bool,
    scratch: ScratchDir,
) -> DataFrame:
    """List objects as (name, size_bytes, modified_micros), with names relative to `prefix`."""

    def list_partition(batches: Batches) -> Batches:
        for batch in batches:
            for key_range in batch.to_pylist():
                for rows in list_key_range(store, prefix, recursive, **key_range):
                    yield pa.RecordBatch.from_pylist(rows, _ROW_SCHEMA)

    schema = "name string, size_bytes bigint, modified_micros bigint, after string, until string"
    listings = []
    pending_ranges = spark.sql("SELECT '' AS after, string(NULL) AS until")
    num_ranges = 1
    while num_ranges:
        num_tasks = max(
            min(num_ranges, parallelism(spark)),
            math.ceil(num_ranges / _RANGES_PER_TASK),
        )
        result_df, metrics = scratch.keep_measured(
            map_batches(pending_ranges.repartition(num_tasks), list_partition, schema),
            left="count(after)",
        )
        listings.append(result_df.where("name IS NOT NULL").drop("after", "until"))
        pending_ranges = result_df.where("name IS NULL").select("after", "until")
        num_ranges = metrics["left"]
    return functools.reduce(DataFrame.union, listings)
