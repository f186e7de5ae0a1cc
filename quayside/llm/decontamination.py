"""Find benchmark text in training documents with a distributed positional inverted index.

The index is split by document: each of its segments covers a few megabytes of documents and
lists, for every term, the positions at which it stands. Segments are stored as rows of a
Parquet table, so they are built once, spread over all tasks and searched where they lie; no
posting list ever crosses the network, however frequent its term.

A phrase is searched from its rarest term: that term's positions, shifted to where the phrase
would begin, are intersected with the shifted positions of the next rarest term, and so on.
With ``slop``, a term may stand a few words off its place, which finds proximity matches too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.utf8 import LOWER, byte_class, runs, text_blocks, text_bytes, words
from quayside.session import run_location

# Word characters: digits, letters and everything beyond ASCII.
WORD = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

WINDOW = 10

# Bytes of text in a segment of the index.
SEGMENT_BYTES = 4 << 20

# Benchmark text is sent to all tasks, in about as many bytes. More than this is refused.
MAX_PHRASE_BYTES = 64 << 20

# Windows that a task looks up at once, in some 500 bytes each.
WINDOWS_AT_ONCE = 1 << 16

# Places in the text that are compared with those windows at once, in some 100 bytes each. A frequent
# word has many times more places than there are windows.
PLACES_AT_ONCE = 1 << 18

# An index row holds megabytes. Parquet looks at the size of what it gathers only after 100 rows, and
# its reader takes a whole row group at once, so both are told to work in small steps.
SEGMENT_STORAGE = {"compression": "zstd", "parquet.block.size": 4 * SEGMENT_BYTES,
                   "parquet.page.size.row.check.min": 1}

INDEX_SCHEMA = ("doc_ids array<long>, copies array<long>, first_position array<long>, terms binary, "
                "term_ends binary, posting_ends binary, positions binary")


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of a column of texts, and each row's first word."""
    parts, firsts, n = [pa.array([], pa.binary())], [np.zeros(1, np.int64)], 0
    for a, b in text_blocks(texts):
        data, offsets = text_bytes(texts.slice(a, b - a))
        inside = WORD[data]
        starts, ends, first = runs(inside, offsets)
        parts.append(words(LOWER[data], inside, starts, ends))
        firsts.append(first[1:] + n)
        n += len(starts)
    return pa.concat_arrays(parts), np.concatenate(firsts)


def _segment(ids: pa.Array, copies: pa.Array, texts: pa.Array, gap: int) -> pa.RecordBatch:
    """One index row. Positions count the words of all its documents, with ``gap`` free places
    between two documents so that no phrase reaches from one into the next."""
    terms, first = terms_of(texts)
    places = np.arange(len(terms)) + np.repeat(np.arange(len(texts)), np.diff(first)) * gap
    found = terms.dictionary_encode()
    codes = found.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    lengths = np.diff(text_bytes(found.dictionary)[1])
    row = [text_bytes(found.dictionary)[0].tobytes(),
           np.cumsum(lengths).astype("<i4").tobytes(),
           np.cumsum(np.bincount(codes, minlength=len(lengths))).astype("<i4").tobytes(),
           places[order].astype("<i4").tobytes()]
    return pa.RecordBatch.from_arrays([
        *[pa.array([numbers.tolist()], pa.list_(pa.int64()))
          for numbers in (ids, copies, first + np.arange(len(first)) * gap)],
        *[pa.array([x], pa.binary()) for x in row]],
        ["doc_ids", "copies", "first_position", "terms", "term_ends", "posting_ends", "positions"])


def _copy() -> Column:
    """With ``doc_id``, names a row by its text, as ids can be missing or shared."""
    return F.xxhash64("text")


def build_index(documents: DataFrame, path: str, slop: int = 0) -> DataFrame:
    """Index every word of every document (``doc_id``, ``text``) and store it at ``path``."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_blocks(batch.column(2), SEGMENT_BYTES):
                yield _segment(*(column.slice(a, b - a) for column in batch.columns), WINDOW + slop)

    (documents.select("doc_id", _copy().alias("copy"), "text").mapInArrow(segments, INDEX_SCHEMA)
     .write.options(**SEGMENT_STORAGE).parquet(path))
    return documents.sparkSession.read.parquet(path)


class Phrases:
    """All windows of a set of benchmark items: consecutive words, or all words of an item that
    has fewer. A window is named by the place of its first word among the words of all items."""

    def __init__(self, items: list[tuple[int | None, str]], window: int):
        self.window = window
        terms, self.first = terms_of(pa.array([text for _, text in items], pa.string()))
        found = terms.dictionary_encode()
        self.vocabulary, self.codes = found.dictionary, found.indices.to_numpy()
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(terms))
        self.begins = left >= window
        self.begins[self.first[:-1][np.diff(self.first) > 0]] = True
        # Items in order of their ids; rows without an id are one item.
        ids = sorted({item for item, _ in items}, key=lambda item: (item is None, item))
        self.items, numbers = pa.array(ids, pa.int64()), {item: n for n, item in enumerate(ids)}
        self.numbers = np.array([numbers[item] for item, _ in items], np.int64)

    def _rows(self, windows: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, windows, side="right") - 1

    def lengths(self, windows: np.ndarray) -> np.ndarray:
        return np.minimum(self.first[self._rows(windows) + 1] - windows, self.window)

    def item(self, windows: np.ndarray) -> np.ndarray:
        """The numbers of the windows' items, which are places in ``items``."""
        return self.numbers[self._rows(windows)]


def find_phrases(segment: dict, phrases: Phrases, slop: int) -> tuple[np.ndarray, ...]:
    """All occurrences in one segment: window, first position, whether it is exact."""
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    return tuple(map(np.concatenate, zip(nothing, *occurrences(segment, phrases, slop))))


def occurrences(segment: dict, phrases: Phrases, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The result of :func:`find_phrases` in parts of bounded size."""
    term_ends = np.frombuffer(segment["term_ends"], "<i4")
    known = pa.Array.from_buffers(pa.binary(), len(term_ends), [
        None, pa.py_buffer(np.concatenate([[0], term_ends]).astype(np.int32)),
        pa.py_buffer(segment["terms"])])
    ends = np.frombuffer(segment["posting_ends"], "<i4").astype(np.int64)
    positions = np.frombuffer(segment["positions"], "<i4").astype(np.int64)
    # Long, as codes are multiplied with positions.
    code = pc.fill_null(pc.index_in(phrases.vocabulary, known), -1).to_numpy().astype(np.int64)
    words = code[phrases.codes] if len(code) else phrases.codes
    # Only windows all of whose words are in the segment are looked up.
    missing = np.concatenate([[0], np.cumsum(words < 0, dtype=np.int32)])
    windows = np.flatnonzero(phrases.begins)
    windows = windows[missing[windows + phrases.lengths(windows)] == missing[windows]]
    # Postings as one sorted list: by term, then position.
    reach = int(positions.max(initial=0)) + 4 * WINDOW + slop + 2
    listed = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)) * reach + positions
    for i in range(0, len(windows), WINDOWS_AT_ONCE):
        yield from _intersect(words, windows[i:i + WINDOWS_AT_ONCE], phrases, ends, positions,
                              listed, reach, slop)


def _intersect(words: np.ndarray, windows: np.ndarray, phrases: Phrases, ends: np.ndarray,
               positions: np.ndarray, listed: np.ndarray, reach: int,
               slop: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Intersect the positions of each window's words, rarest first."""
    heads = np.concatenate([[0], ends])[:-1]
    at = windows[:, None] + np.arange(phrases.window)
    # -2 stands after the end of a short window.
    terms = np.where(np.arange(phrases.window) < phrases.lengths(windows)[:, None],
                     words[np.minimum(at, len(words) - 1)], -2)
    counts = np.where(terms >= 0, (ends - heads)[terms], np.iinfo(np.int64).max)
    rarest_first = np.argsort(counts, axis=1, kind="stable")

    def stands(window: np.ndarray, start: np.ndarray, rank: int, off: int) -> np.ndarray:
        """Whether the word of that rank is at most ``off`` places off in the windows."""
        offset = rarest_first[window, rank]
        term = terms[window, offset]
        place = term * reach + start + offset
        near = np.searchsorted(listed, np.maximum(place - off, term * reach))
        return (term < 0) | (np.append(listed, np.iinfo(np.int64).max)[near] <= place + off)

    rarest = rarest_first[:, 0]
    term = terms[np.arange(len(windows)), rarest]
    last = np.cumsum((ends - heads)[term])
    for i in range(0, int(last[-1]), PLACES_AT_ONCE):
        numbers = np.arange(i, min(i + PLACES_AT_ONCE, int(last[-1])))
        window = np.searchsorted(last, numbers, side="right")
        start = positions[ends[term[window]] - last[window] + numbers] - rarest[window]
        # The rarest term may itself stand off its place, by as much as any other.
        for rank in range(1, terms.shape[1]):
            hit = stands(window, start, rank, 2 * slop)
            window, start = window[hit], start[hit]
        shift = np.tile(np.arange(-slop, slop + 1), len(start))
        window, start = np.repeat(window, 2 * slop + 1), np.repeat(start, 2 * slop + 1) + shift
        exact = shift == 0
        window, start, exact = window[start >= 0], start[start >= 0], exact[start >= 0]
        for rank in range(1, terms.shape[1]) if slop else ():
            hit = stands(window, start, rank, slop)
            exact &= stands(window, start, rank, 0)
            window, start, exact = window[hit], start[hit], exact[hit]
        yield windows[window], start, exact


def match_phrases(index: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  slop: int = 0) -> DataFrame:
    """Search all windows of the benchmark items (``item_id``, ``text``) in an index.

    Returns one row per indexed document: ``doc_id``, ``copy`` (a hash of its text), ``n_words``,
    ``n_hit`` (words inside any exact occurrence), ``items`` (sorted ids of items with an exact
    occurrence) and ``near_items`` (of the other items with a window whose words stand up to
    ``slop`` places off). Benchmark rows without an id count as one item, listed last as null.
    """
    if window > WINDOW:
        raise ValueError(f"the index keeps documents {WINDOW} words apart")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_PHRASE_BYTES:
        raise ValueError(f"{size} bytes of benchmark text; search it in parts")
    items = [tuple(r) for r in benchmark.where("text IS NOT NULL")
             .select(F.col("item_id").cast("long"), "text").collect()]
    sent = benchmark.sparkSession.sparkContext.broadcast(Phrases(items, window))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = sent.value
        for batch in batches:
            for row in range(batch.num_rows):
                yield _documents(batch.slice(row, 1).to_pylist()[0], phrases, slop)

    return index.mapInArrow(search, "doc_id long, copy long, n_words long, n_hit long, "
                                    "items array<long>, near_items array<long>")


def _documents(segment: dict, phrases: Phrases, slop: int) -> pa.RecordBatch:
    first = np.array(segment["first_position"])
    # Words covered by any exact occurrence: +1 where one begins, -1 behind its end.
    depth = np.zeros(first[-1] + WINDOW + slop + 1, np.int64)
    # Pairs of document and item as single numbers.
    n_items = max(len(phrases.items), 1)
    exactly = pairs = np.zeros(0, np.int64)
    for found, start, exact in occurrences(segment, phrases, slop):
        np.add.at(depth, start[exact], 1)
        np.add.at(depth, start[exact] + phrases.lengths(found[exact]), -1)
        doc = np.searchsorted(first, start, side="right") - 1
        here = doc * n_items + phrases.item(found)
        exactly, pairs = np.union1d(exactly, here[exact]), np.union1d(pairs, here)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(depth) > 0)])
    items = []
    for chosen in (exactly, np.setdiff1d(pairs, exactly)):
        ends = np.searchsorted(chosen, np.arange(len(first)) * n_items)
        items.append(pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), phrases.items.take(pa.array(chosen % n_items))))
    gap = WINDOW + slop
    return pa.RecordBatch.from_arrays([
        pa.array(segment["doc_ids"], pa.int64()), pa.array(segment["copies"], pa.int64()),
        pa.array(np.diff(first) - gap),
        pa.array((covered[first[1:]] - covered[first[:-1]]).astype(np.int64)), *items],
        ["doc_id", "copy", "n_words", "n_hit", "items", "near_items"])


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       slop: int = 0) -> DataFrame:
    """Which benchmark items occur in which documents, and how many words they cover.

    Takes ``doc_id`` and ``text``, and the benchmark's ``item_id`` and ``text``. Returns the
    columns of :func:`match_phrases`, one row per input row. Null texts have no words; repeated
    rows are searched as often as they occur; other input columns are ignored.
    """
    index = build_index(documents, run_location(documents.sparkSession, "positions"), slop)
    return match_phrases(index, benchmark, window, slop)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame,
                      window: int = WINDOW) -> DataFrame:
    """The documents, with all their columns, that hold no window of any benchmark item.

    Rows are judged by their own text, also if they share an id or have none."""
    found = (find_contamination(documents, benchmark, window).where("n_hit > 0")
             .select(F.col("doc_id").alias("_doc_id"), F.col("copy").alias("_copy")).distinct())
    return documents.join(found, F.col("doc_id").eqNullSafe(F.col("_doc_id"))
                          & (_copy() == F.col("_copy")), "left_anti")
