"""Splitting UTF-8 text into words inside Python tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Lower-cases A-Z and leaves every other byte.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Lower-cases A-Z, keeps digits and all bytes of non-ASCII characters, and turns the rest into spaces.
ALPHANUMERIC = bytes(LOWER[c] if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; NULL is empty."""
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]


def pieces(data: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """``data`` in pieces of about ``size`` bytes that end where a word ends, so long texts take bounded memory."""
    start = 0
    while start < len(data):
        end = start + size
        while end < len(data) and data[end] not in b" \t\n\x0b\x0c\r":
            end += 1
        yield data[start:end]
        start = end


def flat_words(column: pa.Array, table: bytes) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts in one array, after mapping bytes by ``table``, and the number of words of each text."""
    column = column.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or ends[-1] == ends[0]:
        return pa.array([], pa.large_string()), np.zeros(len(column), np.int64)
    data = column.buffers()[2].slice(int(ends[0]), int(ends[-1] - ends[0])).to_pybytes().translate(table)
    mapped = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer((ends - ends[0]).tobytes()), pa.py_buffer(data))
    split = pc.ascii_split_whitespace(mapped)
    words = split.flatten()
    filled = np.asarray(pc.binary_length(words)) > 0
    before = np.concatenate([[0], np.cumsum(filled)])
    offsets = np.asarray(split.offsets)
    offsets = offsets - offsets[0]
    return words.filter(pa.array(filled)), before[offsets[1:]] - before[offsets[:-1]]


def word_slices(column: pa.Array, table: bytes, size: int = 1 << 20) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """A text column's words, about ``size`` bytes of text at a time, so that memory depends on neither batch nor text length.

    Each slice has the row it starts at, its words, and the number of words of each
    of its rows. A text longer than ``size`` comes in several slices of one row.
    """
    column = column.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(ends, ends[row] + size, "right")) - 1
        if end > row:
            yield row, *flat_words(column.slice(row, end - row), table)
            row = end
            continue
        for piece in pieces(column[row].as_buffer().to_pybytes().translate(table), size):
            text = pa.LargeStringArray.from_buffers(1, pa.py_buffer(np.array([0, len(piece)]).tobytes()), pa.py_buffer(piece))
            yield row, *flat_words(text, table)
        row += 1
