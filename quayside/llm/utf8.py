"""Vectorised work on the UTF-8 bytes of Arrow text columns.

Python workers get texts as Arrow arrays. These helpers look at all bytes of a block of texts
at once with numpy, so no Python loop runs over characters or words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in blocks of about this many bytes, so memory does not follow the size of
# an Arrow batch: the arrays made for a block take some 50 times as much. A longer text is a block
# of its own.
BLOCK_BYTES = 1 << 18

# Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans, true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


def blocks(lengths: np.ndarray, block_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges whose byte lengths add up to about ``block_bytes``, at least one row each."""
    ends = np.cumsum(lengths)
    start = 0
    while start < len(lengths):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + block_bytes, side="right")))
        yield start, stop
        start = stop


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``block_bytes`` each.

    Arrow keeps what it has freed for later use. After every block that memory is given back, for
    workers live on when their task has ended and share the executor's memory."""
    lengths = pc.fill_null(pc.binary_length(texts), 0)
    for part in blocks(lengths.to_numpy(zero_copy_only=False).astype(np.int64), block_bytes):
        yield part
        pa.default_memory_pool().release_unused()


def map_blocks(texts: pa.Array, work: Callable[[pa.Array], pa.Array], empty: pa.DataType,
               block_bytes: int = BLOCK_BYTES) -> pa.Array:
    """Apply ``work`` to one block of texts after the other and join the results."""
    parts = [work(texts.slice(a, b - a)) for a, b in text_blocks(texts, block_bytes)]
    return pa.concat_arrays(parts) if parts else pa.array([], type=empty)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column and the offsets of its rows in them; null counts as
    empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, pa.scalar(b"", pa.binary()).cast(texts.type))
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    width = np.int64 if large else np.int32
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=width)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else \
        np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray,
         cut: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the maximal runs of ``inside`` bytes that do not cross a row.

    ``cut`` marks bytes that start a new run although the byte before is inside too. Returns
    the runs' start and end positions and, for each row, the index of its first run (with one
    more entry for the end).
    """
    first = inside.copy()
    if len(inside):
        joined = inside[:-1] if cut is None else inside[:-1] & ~cut[1:]
        first[1:] &= ~joined
        heads = offsets[:-1][offsets[:-1] < len(inside)]
        first[heads] = inside[heads]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    else:
        starts = ends = np.zeros(0, np.int64)
    return starts, ends, np.searchsorted(starts, offsets)


def words(data: np.ndarray, inside: np.ndarray, starts: np.ndarray,
          ends: np.ndarray) -> pa.Array:
    """The runs' bytes as an Arrow binary array."""
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    return pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[inside]))])
