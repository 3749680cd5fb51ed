"""Find and hash the words of many texts at once with numpy.

All functions work on the UTF-8 bytes of an Arrow string column.  A word is a
longest run of bytes marked in a 256-entry table; it never crosses a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are handled in pieces of this many bytes; a longer text is one piece.
PIECE_BYTES = 1 << 19

_BYTE = np.arange(256)
LOWER = np.where((_BYTE >= 65) & (_BYTE <= 90), _BYTE + 32, _BYTE).astype(np.uint8)
#: Letters and digits, and everything beyond ASCII.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Everything but space and the control characters tab to carriage return.
NOT_BLANK = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])

_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the column and the n + 1 offsets of its rows; null is empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    _, ends, data = column.buffers()
    if ends is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and row offsets of consecutive rows of about ``size`` bytes."""
    return cut(*flat(column), size)


def cut(data: np.ndarray, offsets: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same for rows given as bytes and offsets."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def spans(data: np.ndarray, offsets: np.ndarray, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and the index of each row's first word (n + 1)."""
    inside = marked[data]
    begins, ceases = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ceases[:-1] &= ~inside[1:]
    heads, tails = offsets[:-1][offsets[:-1] < len(data)], offsets[1:][offsets[1:] > 0] - 1
    begins[heads] = inside[heads]
    ceases[tails] = inside[tails]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ceases) + 1, np.searchsorted(starts, offsets)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, from one running sum over all bytes."""
    global _powers, _inverses
    if len(_powers) <= len(data):
        size = max(PIECE_BYTES, 1 << len(data).bit_length())
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE, np.uint64)])
        _inverses = np.cumprod(np.r_[np.uint64(1), np.full(size, pow(_BASE, -1, 2**64), np.uint64)])
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers[:len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * _inverses[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes."""
    count = max(0, len(values) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + values[i:i + count]
    return mixed(total)
