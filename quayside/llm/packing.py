"""Pack documents into fixed-length token sequences along a space-filling curve.

Documents that stand next to each other in a training sequence should be about alike. Each
document's tokens are hashed to a vector that is projected to a few dimensions; the projected
points are ordered along a Hilbert curve, which keeps near points near each other. The ordered
documents are laid end to end and cut every ``sequence_length`` tokens, so only the very last
sequence has padding.

Texts are tokenized once and their ids stored in the shared checkpoint folder. Ordering and
placing work on rows of a few numbers per document; the ids move once, to be cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from quayside.llm.utf8 import LOWER, byte_class, map_blocks, runs, text_bytes, words
from quayside.session import run_location

SEQUENCE_LENGTH = 2048

# The id that ends every document.
END_ID = 1

# Dimensions that document vectors are projected to, and bits of each on the curve.
DIMENSIONS = 4
CURVE_BITS = 15

# The last of the Latin letters, which are single code points in composed text.
LAST_LATIN = "\u024f"

# Distinct words whose ids are remembered, in about 200 bytes each: by a worker process for all its
# tasks (the first it meets, which have the common ones), and by a task before it starts anew.
COMMON_WORDS = 60_000
REMEMBERED_WORDS = 200_000

# Tokenizers drop white space, so a text may be cut at any blank or line feed.
BLANK = byte_class((0x20, 0x20), (0x0A, 0x0A))
LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A))
# ASCII punctuation, but for the apostrophe, which can belong to the letters after it, and the
# marks < | > around the names of special tokens.
MARK = byte_class((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x3B), (0x3D, 0x3D), (0x3F, 0x40),
                  (0x5B, 0x60), (0x7B, 0x7B), (0x7D, 0x7E))


class ByteLetters(dict):
    """For each letter, how byte-level tokenizers write its UTF-8 bytes; filled on demand."""

    writer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, letter: int) -> str:
        self[letter] = self.writer.pre_tokenize_str(chr(letter))[0][0]
        return self[letter]


@cache
def common_words(path: str) -> dict[bytes, bytes]:
    """The ids of common words by a tokenizer, kept by each worker process."""
    return {}


class WordTokens:
    """Token ids of texts by a tokenizer that treats words on their own.

    Such a tokenizer (white space dropped, letters and marks split before merging) gives a text
    the ids of its words in a row. Each distinct word is therefore tokenized once and remembered.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = ByteLetters()
        self.common = common_words(path)
        self.known: dict[bytes, bytes] = {}

    def _ids(self, word: bytes) -> list[int]:
        lower = word.decode().lower()
        if lower.isalpha() and max(lower) <= LAST_LATIN:  # no normalising or splitting to do
            lower = lower if lower.isascii() else lower.translate(self.letters)
            return [token.id for token in self.model.tokenize(lower)]
        return self.tokenizer.encode(word.decode(), add_special_tokens=False).ids

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of texts, each text's followed by ``END_ID``, and row offsets."""
        data, offsets = text_bytes(texts)
        data = lower_plain(data)
        inside = ~BLANK[data]
        cut = np.zeros(len(data), bool)
        if len(data):
            letter, mark = LETTER[data], MARK[data]
            cut[1:] = letter[1:] & mark[:-1] | mark[1:] & letter[:-1]
        starts, ends, first_word = runs(inside, offsets, cut)
        found = words(data, inside, starts, ends).dictionary_encode()
        distinct = found.dictionary.to_pylist()
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        ids = []
        for word in distinct:
            found_ids = self.common.get(word) or self.known.get(word)
            if found_ids is None:
                found_ids = np.array(self._ids(word), np.uint32).tobytes()
                known = self.common if len(self.common) < COMMON_WORDS else self.known
                known[word] = found_ids
            ids.append(found_ids)
        ids.append(np.uint32(END_ID).tobytes())
        sizes = np.fromiter(map(len, ids), np.int64, count=len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        # The words' numbers in text order, with the end marker after each row's last word.
        numbers = np.insert(found.indices.to_numpy().astype(np.int64), first_word[1:],
                            len(ids) - 1)
        lengths = sizes[numbers]
        ends = np.cumsum(lengths)
        heads = np.cumsum(sizes) - sizes
        tokens = flat[np.repeat(heads[numbers] - ends + lengths, lengths)
                      + np.arange(int(lengths.sum()))]
        rows = first_word + np.arange(len(first_word))
        return tokens, np.concatenate([[0], ends])[rows]


def lower_plain(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z, as the tokenizer will, so that fewer words are distinct.

    Letters before a byte beyond ASCII stay, for a mark there may join them first; so do blocks
    that could hold the name of a special token, in which case matters."""
    if b"<|" in data.tobytes():
        return data
    return np.where(np.append(data[1:] < 0x80, True)[:len(data)], LOWER[data], data)


def _projection(ids: int) -> np.ndarray:
    """For each token id, its direction in the projected space: signs hashed from the id."""
    mixed = np.arange(ids, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    bits = mixed[:, None] >> (np.arange(DIMENSIONS, dtype=np.uint64) * np.uint64(7)
                              + np.uint64(32))
    return (bits & np.uint64(1)).astype(np.float32) * 2 - 1


def id_width(tokenizer: str) -> str:
    """The little-endian integer type that holds every id of a tokenizer."""
    return "<u2" if Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"


def tokenize(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` (packed in ``id_width`` integers), ``n_tokens`` and ``point``, the
    projected mean of the document's hashed token vector."""
    width = id_width(tokenizer)
    size = int(width[-1])
    kind = pa.struct([("ids", pa.binary()), ("n_tokens", pa.int64()),
                      ("point", pa.list_(pa.float64()))])

    def block(words: WordTokens, texts: pa.Array) -> pa.Array:
        tokens, offsets = words(texts)
        counts = np.diff(offsets)
        directions = _projection(int(tokens.max(initial=0)) + 1)
        points = np.stack([np.add.reduceat(side[tokens], offsets[:-1]) / counts
                           for side in directions.T], axis=1)
        ids = pa.Array.from_buffers(pa.binary(), len(counts), [
            None, pa.py_buffer((offsets * size).astype(np.int32)),
            pa.py_buffer(tokens.astype(width))])
        points = pa.ListArray.from_arrays(
            pa.array(np.arange(len(counts) + 1) * DIMENSIONS, pa.int32()),
            pa.array(points.reshape(-1), pa.float64()))
        return pa.StructArray.from_arrays([ids, pa.array(counts), points], fields=list(kind))

    @F.arrow_udf("ids binary, n_tokens long, point array<double>")
    def tokens_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordTokens(tokenizer)  # freed with the task: later stages need the memory
        for texts in batches:
            yield map_blocks(texts, partial(block, words), kind)

    return documents.select("doc_id", tokens_of("text").alias("t")).select("doc_id", "t.*")


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of integer points (rows) with ``bits`` bits a side.

    Works from the highest bit down: each level exchanges or inverts the lower bits of the axes
    so that the sub-cube is entered where the last one was left, then the Gray code of the axes'
    bits is undone.
    """
    axes = [column.astype(np.int64) for column in cells.T]
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i, axis in enumerate(axes):
            upper = (axis & bit) != 0
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swap)
            axes[i] = axes[i] ^ swap if i else axes[0]
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> level) & 1, (1 << level) - 1, 0)
    index = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | (((axis ^ flips) >> level) & 1)
    return index


def curve_keys(tokenized: DataFrame) -> DataFrame:
    """Add ``key``, the place of each document's ``point`` on the Hilbert curve.

    The curve covers three standard deviations around the mean of every dimension; points
    beyond it count as on its border."""
    sides = range(DIMENSIONS)
    spread = tokenized.agg(*[F.avg(F.col("point")[i]) for i in sides],
                           *[F.stddev_pop(F.col("point")[i]) for i in sides]).first()
    mean = np.array([spread[i] or 0.0 for i in sides])
    scale = np.array([spread[DIMENSIONS + i] or 1.0 for i in sides])

    @F.arrow_udf("long")
    def key(points: pa.Array) -> pa.Array:
        values = points.flatten().to_numpy().reshape(-1, DIMENSIONS)
        unit = np.clip((values - mean) / (6 * scale) + 0.5, 0, 1)
        return pa.array(hilbert_index((unit * ((1 << CURVE_BITS) - 1)).astype(np.int64),
                                      CURVE_BITS))

    return tokenized.withColumn("key", key("point"))


def place_in_order(rows: DataFrame) -> DataFrame:
    """``row`` and ``place``: how many tokens stand before it when rows are laid end to end by
    ``key``.

    Rows are range-sorted into parts; a part's first place is the sum of the parts before it,
    so no task sees more than its part."""
    parts = (rows.repartitionByRange("key", "row")
             .withColumn("part", F.spark_partition_id()).checkpoint())
    sums = {r.part: r.n for r in parts.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    before, total = {}, 0
    for part in sorted(sums):
        before[part], total = total, total + sums[part]
    starts = rows.sparkSession.createDataFrame(list(before.items()), "part int, start long")
    within = (Window.partitionBy("part").orderBy("key", "row")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (parts.withColumn("upto", F.sum("n_tokens").over(within))
            .join(F.broadcast(starts), "part")  # one row per shuffle partition
            .select("row", (F.col("start") + F.col("upto") - F.col("n_tokens")).alias("place")))


def pack(documents: DataFrame, tokenizer: str, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Cut all documents into pieces of token sequences, neighbours on the curve together.

    Takes ``doc_id`` and ``text`` (null counts as empty) and the path of a tokenizer file that
    works word by word. Returns one row per piece: ``doc_id``, ``start`` (the document's ids
    before the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (the sequence's
    ids before the piece) and ``ids`` (little-endian 32-bit). Every id of every document, with
    the ``END_ID`` after it, is in exactly one piece; all sequences but the last are full.
    Repeated rows are packed as often as they occur; other input columns are ignored.
    """
    spark, width = documents.sparkSession, id_width(tokenizer)
    stored = run_location(spark, "tokens")
    tokenize(documents, tokenizer).withColumn("row", F.monotonically_increasing_id()) \
        .write.option("compression", "zstd").parquet(stored)
    tokenized = spark.read.parquet(stored)
    places = place_in_order(curve_keys(tokenized.select("row", "n_tokens", "point"))
                            .select("key", "row", "n_tokens"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places = batch["n_tokens"].to_numpy(), batch["place"].to_numpy()
            pieces = (places + counts - 1) // sequence_length - places // sequence_length + 1
            row = np.repeat(np.arange(len(counts)), pieces)
            number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = places[row] // sequence_length + number
            begin = np.maximum(sequence * sequence_length, places[row])
            end = np.minimum((sequence + 1) * sequence_length, places[row] + counts[row])
            # Pieces follow each other as the ids do, so only the borders between them are new.
            ids = np.frombuffer(text_bytes(batch["ids"])[0], width).astype("<u4")
            borders = np.concatenate([[0], np.cumsum(end - begin)]).astype(np.int32) * 4
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(row)), pa.array(begin - places[row]),
                pa.array(end - begin), pa.array(counts[row]), pa.array(sequence),
                pa.array(begin - sequence * sequence_length),
                pa.Array.from_buffers(pa.binary(), len(row), [
                    None, pa.py_buffer(borders), pa.py_buffer(ids)])],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return (tokenized.select("row", "doc_id", "n_tokens", "ids")
            .join(places, "row").select("doc_id", "n_tokens", "ids", "place")
            .mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, "
                             "sequence_id long, offset long, ids binary"))
