"""Remove passages that repeat across documents, line by line.

A window is three consecutive lines with content. Windows are compared by 128-bit hashes over
the whole corpus; the first occurrence of a window stays, and every line that a later occurrence
covers goes. Because windows overlap, the lines of a long repeated passage are all covered, while
a single common line between differing neighbours is left alone. Every distinct line of the
corpus survives at least once.

The shuffled rows are hashes and positions. A window that occurs millions of times is reduced to
its first occurrence before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from xxhash import xxh3_128_digest

from quayside.llm.utf8 import byte_class, runs, text_blocks, text_bytes
from quayside.session import checkpoint_root

WINDOW_LINES = 3

LINE_FEED = byte_class((0x0A, 0x0A))
BLANK = byte_class((0x20, 0x20), (0x09, 0x0D))


def line_windows(ids: pa.Array, copies: pa.Array, texts: pa.Array, size: int) -> pa.RecordBatch:
    """One row per window of a block of texts: ``doc_id`` and ``copy`` of the text, the numbers of
    its ``lines``, and its hash as ``h`` and ``g``."""
    data, offsets = text_bytes(texts)
    starts, ends, first = runs(~LINE_FEED[data], offsets)
    # A line's number is how many line feeds of its text stand before it.
    feeds = np.concatenate([[0], np.cumsum(LINE_FEED[data])])
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    number = feeds[starts] - feeds[offsets[:-1]][row]
    marks = np.concatenate([[0], np.cumsum(~BLANK[data])])
    filled = np.flatnonzero(marks[ends] > marks[starts])
    row, number, starts, ends = row[filled], number[filled], starts[filled], ends[filled]
    buffer = data.tobytes()
    lines = [xxh3_128_digest(buffer[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
    begin = np.flatnonzero(row[size - 1:] == row[:len(row) - size + 1]) if len(row) >= size \
        else np.zeros(0, np.int64)
    hashes = b"".join(xxh3_128_digest(b"".join(lines[i:i + size])) for i in begin.tolist())
    h, g = np.frombuffer(hashes, np.int64).reshape(-1, 2).T
    covered = number[begin[:, None] + np.arange(size)].astype(np.int32)
    source = pa.array(row[begin])
    return pa.RecordBatch.from_arrays([
        ids.take(source), copies.take(source), pa.ListArray.from_arrays(
            pa.array(np.arange(len(begin) + 1) * size, pa.int32()), pa.array(covered.reshape(-1))),
        pa.array(h), pa.array(g)], ["doc_id", "copy", "lines", "h", "g"])


@F.arrow_udf(StringType())
def _without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """Texts without the lines of the given numbers."""
    kept = []
    for text, numbers in zip(texts.to_pylist(), dropped.to_pylist()):
        if numbers:
            gone = set(numbers)
            text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
        kept.append(text)
    return pa.array(kept, pa.string())


def _copy() -> Column:
    """With ``doc_id``, names a row by its text, as ids can be missing or shared."""
    return F.xxhash64("text")


def repeated_lines(documents: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """``doc_id``, ``copy`` (a hash of the text) and ``lines``: the numbers, from 0, of lines
    covered by a later occurrence of a window. Occurrences are ordered by ``doc_id`` (missing ones
    first), ``copy`` and line; rows that agree in id and text count as one document."""
    checkpoint_root(documents.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_blocks(batch.column(2)):
                yield line_windows(*(column.slice(a, b - a) for column in batch.columns),
                                   window_lines)

    windows = (documents.select("doc_id", _copy().alias("copy"), "text").mapInArrow(
        scan, "doc_id long, copy long, lines array<int>, h long, g long").checkpoint())
    place = F.struct("doc_id", "copy", "lines")
    repeated = (windows.groupBy("h", "g")
                .agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where(F.col("first") != F.col("last")).select("h", "g", "first"))
    later = windows.join(repeated, ["h", "g"]).where(place > F.col("first"))
    return (later.select("doc_id", "copy", F.explode("lines").alias("line")).distinct()
            .groupBy("doc_id", "copy").agg(F.collect_list("line").alias("lines")))


def remove_repeated_passages(documents: DataFrame,
                             window_lines: int = WINDOW_LINES) -> DataFrame:
    """Documents without the passages that an earlier document, or an earlier place in the same
    one, already has.

    Takes ``doc_id`` and ``text`` and returns all rows and columns, ``text`` shortened, with
    ``removed_lines``, the number of lines taken out (a column of that name is replaced). Null
    texts stay null, and texts with fewer lines than a window are not touched. Different texts
    may share an id or have none; rows that agree in both are shortened alike.
    """
    lines = repeated_lines(documents, window_lines).select(
        *[F.col(c).alias(f"_{c}") for c in ("doc_id", "copy", "lines")])
    columns = [c for c in documents.columns if c.lower() != "removed_lines"]
    # Only texts that change go through Python.
    changed = F.col("_lines").isNotNull()
    text = F.when(changed, _without_lines(F.when(changed, F.col("text")), "_lines")) \
        .otherwise(F.col("text"))
    return (documents.join(lines, F.col("doc_id").eqNullSafe(F.col("_doc_id"))
                           & (_copy() == F.col("_copy")), "left")
            .select(*[text.alias(c) if c == "text" else c for c in columns],
                    F.coalesce(F.size("_lines"), F.lit(0)).alias("removed_lines")))
