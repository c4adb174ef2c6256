"""Encode boards as network inputs and moves as ids, converting between Arrow and NumPy.

A state has 12 x 8 x 8 cells. Cell 64 * channel + square is set if that square holds the piece
PIECE_LETTERS[channel]. Tables store either the 64-character board or the 96-byte bit-packed state,
and are expanded to 768 cells only where needed.
"""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_LETTERS = "PNBRQKpnbrqk"
STATE_SHAPE = (12, 8, 8)
STATE_CELLS = 768
PACKED_BYTES = STATE_CELLS // 8
SQUARE_NAMES = [file + rank for rank in "12345678" for file in "abcdefgh"]

_SQUARE_PAIRS = list(itertools.permutations(range(64), 2))

# (from-square, to-square, promotion letter) for the 4,408 move ids, in order: all pairs of squares,
# then promotions from ranks 2 and 7 to any square whose index differs by 7, 8 or 9.
MOVE_VOCABULARY = [(origin, target, "") for origin, target in _SQUARE_PAIRS] + [
    (origin, target, letter)
    for origin, target in _SQUARE_PAIRS
    if origin // 8 in (1, 6) and 7 <= abs(target - origin) <= 9
    for letter in "qrbn"
]
UCI_NAMES = pa.array(
    [SQUARE_NAMES[a] + SQUARE_NAMES[b] + letter for a, b, letter in MOVE_VOCABULARY]
)

_CHANNELS = np.frombuffer(PIECE_LETTERS.encode(), np.uint8).reshape(12, 1)


def to_byte_matrix(values: pa.Array, width: int) -> np.ndarray:
    """Convert string or binary values of exactly `width` bytes to the rows of a byte matrix."""
    if len(values) == 0:
        return np.zeros((0, width), np.uint8)
    fixed = values.cast(pa.binary(width))
    flat = np.frombuffer(
        fixed.buffers()[1], np.uint8, len(fixed) * width, fixed.offset * width
    )
    return flat.reshape(-1, width)


def from_byte_matrix(matrix: np.ndarray, data_type: pa.DataType) -> pa.Array:
    """Convert the rows of a byte matrix to an Arrow string or binary array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.ravel())]
    return pa.Array.from_buffers(data_type, len(matrix), buffers)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_letter_matrix(boards: pa.Array) -> np.ndarray:
    """Convert boards to an [n, 64] letter matrix. Missing or corrupt squares are treated as empty."""
    is_valid = pc.and_(
        pc.equal(pc.binary_length(boards), 64), pc.string_is_ascii(boards)
    )
    if is_valid.false_count:
        sanitized = [
            text.encode("ascii", "replace")[:64].ljust(64)
            for text in boards.to_pylist()
        ]
        boards = pa.array(sanitized)
    return to_byte_matrix(boards, 64)


def states_of_boards(boards: pa.Array) -> np.ndarray:
    """One-hot encode boards as an [n, 768] boolean array."""
    return (to_letter_matrix(boards)[:, None, :] == _CHANNELS).reshape(-1, STATE_CELLS)


def states_of_packed(packed: pa.Array) -> np.ndarray:
    """Unpack bit-packed states into an [n, 768] boolean array."""
    return np.unpackbits(to_byte_matrix(packed, PACKED_BYTES), axis=1).view(bool)


def set_cells(states: np.ndarray) -> pa.ListArray:
    """Return the indices of each state's nonzero cells, in ascending order."""
    indices = np.flatnonzero(states)
    row_offsets = np.arange(len(states) + 1) * STATE_CELLS
    counts = np.diff(indices.searchsorted(row_offsets))
    indices -= row_offsets[:-1].repeat(counts)
    return to_list_array(indices.astype(np.int32), counts)


def to_network_input(states: np.ndarray) -> np.ndarray:
    """Convert states to an [n, 12, 8, 8] float32 array."""
    return states.astype(np.float32).reshape(-1, *STATE_SHAPE)
