"""Split index that lets multiple tasks read a large shard in parallel.

Shards written by this library consist of independently decompressible deflate segments, whose
offsets the writer records. A split is a contiguous range of samples with one extent (a byte range
and its checksum) in each of the three arrays. The shard itself is a standard NPZ file.
"""

import itertools
import math
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from plylake.kernels import npz

SAMPLES_PER_SPLIT = 16_384
SPLIT_INDEX_TYPE = """array<struct<first_sample: bigint, extents: array<struct<
    offset: bigint, length: bigint, crc: bigint, samples: bigint, number_type: string>>>>"""

_SAMPLES_PER_BLOCK = 1024
_CELLS_PER_SAMPLE = [math.prod(shape) for shape in npz.ARRAY_SHAPES.values()]


def write_with_split_index(
    stream: BinaryIO,
    num_samples: int,
    dtypes: tuple[str, ...],
    arrays: Iterable[Iterable[npz.DeflateSegment]],
    samples_per_split: int = SAMPLES_PER_SPLIT,
) -> list[dict] | None:
    """Write a shard with `npz.write` and return its split index, or None if it has only one split.

    Segments must end at the same samples in all arrays. Every split except the last has at least
    `samples_per_split` samples.
    """
    extents_by_array = [[] for _ in dtypes]

    def track_extents(
        array_idx: int, segments: Iterable[npz.DeflateSegment]
    ) -> Iterator[npz.DeflateSegment]:
        extents = extents_by_array[array_idx]
        sample_bytes = (
            _CELLS_PER_SAMPLE[array_idx] * np.dtype(dtypes[array_idx]).itemsize
        )
        for segment in segments:
            if not extents or extents[-1]["samples"] >= samples_per_split:
                new_extent = {"offset": stream.tell(), "number_type": dtypes[array_idx]}
                extents.append(new_extent | {"length": 0, "crc": 0, "samples": 0})
            extents[-1]["length"] += len(segment.deflated)
            extents[-1]["crc"] = zlib.crc32(segment.deflated, extents[-1]["crc"])
            extents[-1]["samples"] += segment.size // sample_bytes
            yield segment

    npz.write(
        stream, num_samples, dtypes, itertools.starmap(track_extents, enumerate(arrays))
    )
    sample_offsets = itertools.accumulate(
        (extent["samples"] for extent in extents_by_array[0][:-1]), initial=0
    )
    splits = list(zip(sample_offsets, *extents_by_array, strict=True))
    return (
        [{"first_sample": start, "extents": extents} for start, *extents in splits]
        if splits[1:]
        else None
    )


def _read_verified_extent(file: pa.NativeFile, extent: dict) -> bytes | None:
    content = file.read_at(extent["length"], extent["offset"])
    return content if zlib.crc32(content) == extent["crc"] else None


def checksums_match(file: pa.NativeFile, extents: list[dict]) -> bool:
    """Return whether every extent of a split still matches its recorded checksum."""
    return all(_read_verified_extent(file, extent) for extent in extents)


def _inflate(
    file: pa.NativeFile, extent: dict, cells_per_sample: int
) -> Iterator[np.ndarray]:
    compressed = _read_verified_extent(file, extent)
    dtype = np.dtype(extent["number_type"])
    if compressed is None:
        raise npz.StorageError("A shard was changed while it was being read.")
    decompressor = zlib.decompressobj(wbits=-zlib.MAX_WBITS)
    for block_start in range(0, extent["samples"], _SAMPLES_PER_BLOCK):
        block_samples = min(_SAMPLES_PER_BLOCK, extent["samples"] - block_start)
        raw = decompressor.decompress(
            compressed, block_samples * cells_per_sample * dtype.itemsize
        )
        compressed = decompressor.unconsumed_tail
        yield np.frombuffer(raw, dtype).reshape(block_samples, cells_per_sample)


def read_split(
    file: pa.NativeFile, extents: list[dict]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the samples of one split in blocks of (bit-packed states, policies, values)."""
    arrays = (
        _inflate(file, extent, cells)
        for extent, cells in zip(extents, _CELLS_PER_SAMPLE, strict=True)
    )
    for states, policies, values in zip(*arrays, strict=True):
        yield np.packbits(states != 0, axis=1), policies.ravel(), values.ravel()
