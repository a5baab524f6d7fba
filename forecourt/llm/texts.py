"""Text columns as byte arrays, and hashes of their parts.

The helpers work on the UTF-8 bytes of an Arrow text column, so a whole piece
of a batch is hashed with a few array operations and no string is created.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19
PIECE_ROWS = 512

_BASE = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def pieces(column: pa.Array, max_bytes: int = PIECE_BYTES,
           max_rows: int = PIECE_ROWS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of rows of bounded size.

    Yields the first row, the bytes of the rows and their ``rows + 1`` offsets
    in these bytes. A null counts as an empty text; a row is never split, so a
    text above ``max_bytes`` makes a piece of its own.
    """
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, where, data = column.buffers()
    ends = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    ends = ends.astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(ends, ends[row] + max_bytes, "right")) - 1
        last = min(max(last, row + 1), row + max_rows, len(column))
        yield row, whole[ends[row]:ends[last]], ends[row:last + 1] - ends[row]
        row = last


def slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in runs whose texts, in column ``text``, are of bounded size."""
    for first, _, ends in pieces(batch.column(text)):
        yield batch.slice(first, len(ends) - 1)


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    have = _powers[base]
    if len(have) < n:
        grown = np.full(max(n, 2 * len(have)), base, np.uint64)
        grown[0] = 1
        _powers[base] = have = np.cumprod(grown, dtype=np.uint64)
    return have[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every bit depends on all of them."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHashes:
    """64-bit hashes of any spans of a byte array, each in constant time."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        values = (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
        np.cumsum(values * powers(_BASE, len(data)), out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the spans ``[start, end)``; equal bytes give equal hashes."""
        sums = self._sums[ends] - self._sums[starts]
        return mix(sums * powers(_INVERSE, len(self._sums))[starts])
