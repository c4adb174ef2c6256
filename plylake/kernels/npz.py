"""Read and write training shards as NumPy-compatible NPZ files, in chunks of bounded size.

`numpy.savez_compressed` needs all of a file's samples in one process. Here, any task can compress
a range of samples into a segment, and writing a file only concatenates its segments.
"""

import functools
import io
import math
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from typing import BinaryIO, NamedTuple

import numpy as np
from numpy.lib import format as npy

from plylake.kernels.encoding import PACKED_BYTES, STATE_CELLS, STATE_SHAPE

# The per-sample shape of each array in a shard, and the array dtypes for each shard type.
ARRAY_SHAPES = {"states": STATE_SHAPE, "policies": (), "values": ()}
GAME_DTYPES = ("i1", "<i4", "<f4")
SELFPLAY_DTYPES = ("<f4", "<i8", "<f4")

_SAMPLES_PER_READ = 1024
_MAX_CACHED_BLOCKS = 32
# zlib rewrites its tables whenever its 64 KB buffer fills. A full flush just before avoids that.
_BYTES_PER_FLUSH = 63 << 10


class StorageError(Exception):
    """Raised when a file cannot be read from storage. This does not imply that it is corrupt."""


class StoredFile(io.BufferedReader):
    """A reader that raises StorageError on failed reads; `zipfile` treats OSError as corruption."""

    def read(self, size: int | None = -1) -> bytes:
        try:
            return super().read(size)
        except OSError as error:
            raise StorageError(str(error)) from error

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        # `zipfile` seeks before the start of a short file and expects an OSError when it does.
        try:
            return super().seek(offset, whence)
        except ValueError as error:
            raise OSError(str(error)) from error


class DeflateSegment(NamedTuple):
    """Self-contained deflate blocks, with the size and CRC of their uncompressed content."""

    size: int
    crc: int
    deflated: bytes


class Shard(NamedTuple):
    """A shard's status, plus its sample count and data blocks if the status is "ok" or "empty".

    Each block holds packed states, policies and values. The blocks can only be iterated once.
    """

    status: str
    samples: int | None = None
    blocks: Iterable[tuple[np.ndarray, ...]] = ()


_FINAL_BLOCK = DeflateSegment(0, 0, b"\x03\x00")


def segment(content: bytes | np.ndarray) -> DeflateSegment:
    """Compress part of an array into a segment that can be appended to any other segment."""
    view = memoryview(content)
    raw = view.cast("B")
    # With single-byte dtypes, a state mostly repeats the previous one, and such matches decompress
    # far faster than runs of zeros. Wider dtypes compress better with run-length encoding alone.
    strategy = zlib.Z_DEFAULT_STRATEGY if view.itemsize == 1 else zlib.Z_RLE
    compressor = zlib.compressobj(
        level=3, wbits=-zlib.MAX_WBITS, memLevel=6, strategy=strategy
    )
    compressed = b"".join(
        compressor.compress(raw[start : start + _BYTES_PER_FLUSH])
        + compressor.flush(zlib.Z_FULL_FLUSH)
        for start in range(0, len(raw), _BYTES_PER_FLUSH)
    )
    return DeflateSegment(len(raw), zlib.crc32(raw), compressed)


def _crc_multiply(left: int, right: int) -> int:
    """Multiply two polynomials modulo the CRC-32 polynomial, in reflected bit order."""
    product = 0
    for bit in reversed(range(32)):
        product ^= right * (left >> bit & 1)
        right = (right >> 1) ^ (0xEDB88320 * (right & 1))
    return product


@functools.lru_cache(maxsize=1 << 16)
def _crc_shift_factor(size: int) -> int:
    """Return the multiplier that shifts a CRC by `size` bytes, for combining CRCs."""
    if size <= 1:
        return 1 << 31 - 8 * size
    return _crc_multiply(
        _crc_shift_factor(size // 2), _crc_shift_factor(size - size // 2)
    )


def _build_npy_header(dtype: str, shape: tuple[int, ...]) -> DeflateSegment:
    header = io.BytesIO()
    metadata = {"descr": np.dtype(dtype).str, "fortran_order": False, "shape": shape}
    npy.write_array_header_1_0(header, metadata)
    return segment(header.getvalue())


def write(
    stream: BinaryIO,
    samples: int,
    dtypes: tuple[str, ...],
    arrays: Iterable[Iterable[DeflateSegment]],
) -> None:
    """Write the three arrays to a ZIP64 archive from their segments. The output is deterministic."""
    # ZIP version 4.5, sizes in a trailing data descriptor, deflate compression, dated 1980-01-01.
    common_header = struct.pack("<5H", 45, 8, zipfile.ZIP_DEFLATED, 0, 0x21)
    zip64_marker = 0xFFFFFFFF
    central_dir = b""
    for (array_name, shape), dtype, segments in zip(
        ARRAY_SHAPES.items(), dtypes, arrays, strict=True
    ):
        name = f"{array_name}.npy".encode()
        offset = stream.tell()
        lengths = struct.pack("<3L2H", 0, zip64_marker, zip64_marker, len(name), 20)
        stream.write(
            b"PK\3\4"
            + common_header
            + lengths
            + name
            + struct.pack("<2H2Q", 1, 16, 0, 0)
        )
        crc = size = compressed_size = 0
        for part in chain(
            [_build_npy_header(dtype, (samples, *shape))], segments, [_FINAL_BLOCK]
        ):
            stream.write(part.deflated)
            crc = _crc_multiply(_crc_shift_factor(part.size), crc) ^ part.crc
            size = size + part.size
            compressed_size = compressed_size + len(part.deflated)
        stream.write(b"PK\7\10" + struct.pack("<L2Q", crc, compressed_size, size))
        central_dir += b"PK\1\2" + struct.pack("<H", 45) + common_header
        central_dir += struct.pack(
            "<3L2H10xL", crc, zip64_marker, zip64_marker, len(name), 28, zip64_marker
        )
        central_dir += name + struct.pack("<2H3Q", 1, 24, size, compressed_size, offset)

    offset = stream.tell()
    num_entries = len(ARRAY_SHAPES)
    dir_fields = (num_entries, num_entries, len(central_dir))
    stream.write(
        central_dir
        + b"PK\6\6"
        + struct.pack("<Q2H8x4Q", 44, 45, 45, *dir_fields, offset)
    )
    stream.write(b"PK\6\7" + struct.pack("<4xQL", offset + len(central_dir), 1))
    stream.write(
        b"PK\5\6" + struct.pack("<4x2H2L2x", *dir_fields, min(offset, zip64_marker))
    )


def _read_array_blocks(
    member: BinaryIO, sample_shape: tuple[int, ...]
) -> Iterator[np.ndarray]:
    """Yield an array in one or more blocks, with states packed; none for an invalid shape or dtype."""
    is_v1 = npy.read_magic(member) == (1, 0)
    read_header = npy.read_array_header_1_0 if is_v1 else npy.read_array_header_2_0
    shape, fortran_order, dtype = read_header(member)
    if (
        dtype.kind not in "iuf"
        or not shape
        or shape[0] < 0
        or shape[1:] != sample_shape
    ):
        return
    step = max(shape[0], 1) if fortran_order else _SAMPLES_PER_READ
    for start in range(0, max(shape[0], 1), step):
        count = min(step, shape[0] - start)
        raw = member.read(count * math.prod(sample_shape) * dtype.itemsize)
        block = np.frombuffer(raw, dtype)
        block = block.reshape(
            (count, *sample_shape), order="F" if fortran_order else "C"
        )
        if sample_shape:
            block = np.packbits(block.reshape(count, STATE_CELLS) != 0).reshape(
                count, PACKED_BYTES
            )
        yield from np.split(block, range(_SAMPLES_PER_READ, count, _SAMPLES_PER_READ))


def _scan(
    member: BinaryIO, sample_shape: tuple[int, ...]
) -> tuple[int | None, list[np.ndarray]]:
    """Return an array's length (None for an invalid shape or dtype) and its first blocks."""
    blocks = _read_array_blocks(member, sample_shape)
    cached_blocks = list(islice(blocks, _MAX_CACHED_BLOCKS))
    return (
        sum(map(len, chain(cached_blocks, blocks))) if cached_blocks else None
    ), cached_blocks


def stream_array(file: BinaryIO, name: str) -> Iterator[np.ndarray]:
    """Stream one array from a valid shard of any size, block by block. Corruption raises an error."""
    with zipfile.ZipFile(file) as archive, archive.open(f"{name}.npy") as member:
        yield from _read_array_blocks(member, ARRAY_SHAPES[name])


def read(open_file: Callable[[], BinaryIO]) -> Shard:
    """Read and validate a shard of any size. Corruption is reported as a status, never raised.

    Validation caches the first blocks, so most shards are read only once. Remaining blocks are
    re-read lazily. Only Fortran-order arrays have to be loaded fully into memory.
    """
    lengths, cached_blocks = {}, {}
    with open_file() as file:
        try:
            with zipfile.ZipFile(file) as archive:
                for entry in archive.infolist():
                    name = entry.filename.removesuffix(".npy")
                    with archive.open(entry) as member:
                        if name in ARRAY_SHAPES:
                            lengths[name], cached_blocks[name] = _scan(
                                member, ARRAY_SHAPES[name]
                            )
                        # Read to the end of the member to trigger its CRC check.
                        while member.read(1 << 20):
                            pass
        except (MemoryError, StorageError):
            raise
        except Exception:
            return Shard("unreadable")
    if len(lengths) < len(ARRAY_SHAPES):
        return Shard("missing_array")
    samples = lengths["states"]
    if samples is None or len(set(lengths.values())) > 1:
        return Shard("bad_shape")

    def iter_blocks(name: str) -> Iterator[np.ndarray]:
        yield from cached_blocks[name]
        if samples > _MAX_CACHED_BLOCKS * _SAMPLES_PER_READ:
            with open_file() as reopened_file:
                yield from islice(
                    stream_array(reopened_file, name), _MAX_CACHED_BLOCKS, None
                )

    return Shard(
        "ok" if samples else "empty",
        samples,
        zip(*map(iter_blocks, ARRAY_SHAPES), strict=True),
    )
