"""Near-duplicate documents by SimHash fingerprints, linked through pivot distance tables.

A document's fingerprint has 64 bits: each bit is the majority of that bit over the hashes of
the document's word shingles. Documents whose fingerprints differ in few bits are near copies.

Linking works on distinct fingerprints only, so a text with millions of copies counts once.
Fingerprints at most ``distance`` bits apart agree on at least two of ``distance + 2`` blocks of
bits; every pair of blocks deals the fingerprints into buckets that Spark sorts and spreads.
Inside a bucket, the Hamming distances of every fingerprint to a set of reference fingerprints
(pivots) are tabled first. By the triangle inequality two fingerprints within ``distance`` of
each other have pivot distances that differ by no more than that, in every coordinate; pairs
that break this are discarded, and survivors are verified bit by bit. A bucket emits links that
span its groups, never all pairs, so large groups of near copies stay linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quayside.llm.utf8 import LOWER, byte_class, map_blocks, runs, text_bytes
from quayside.operators.graph import connected_components
from quayside.session import checkpoint_root

# Words end at a space, tab, line feed, vertical tab, form feed or carriage return.
SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))

HASH_SEED = 42

# Reference fingerprints: multiples of an odd constant spread over all 64 bits.
PIVOTS = (np.arange(1, 17, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

# Neighbours this many places apart in a bucket are compared for all buckets at once; what
# larger buckets leave open is compared bucket by bucket.
NEAR_PLACES = 16


def shingle_hashes(texts: pa.Array, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 (seed 42) of every shingle of a block of texts, and each row's first hash.

    A-Z are lower-cased and words joined by one space. A text with fewer words than a shingle
    has one, of all its words; a text without words has none.
    """
    data, offsets = text_bytes(texts)
    inside = ~SPACE[data]
    starts, ends, first_word = runs(inside, offsets)
    n_words = np.diff(first_word)
    lengths = ends - starts
    # Copy the words into a buffer that has exactly one space after each.
    spaced = np.full(int(lengths.sum()) + len(lengths), 0x20, np.uint8)
    place = np.cumsum(lengths + 1) - lengths - 1
    spaced[np.arange(int(lengths.sum())) + np.repeat(np.arange(len(lengths)), lengths)] = \
        LOWER[data[inside]]
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(n_shingles)])
    row = np.repeat(np.arange(len(texts)), n_shingles)
    head = first_word[:-1][row] + np.arange(first[-1]) - first[:-1][row]
    tail = np.minimum(head + shingle, first_word[1:][row]) - 1
    buffer = spaced.tobytes()
    pieces = map(buffer.__getitem__, map(slice, place[head].tolist(),
                                         (place[tail] + lengths[tail]).tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(HASH_SEED)), np.uint64,
                         count=int(first[-1]))
    return hashes, first


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per row, the 64 bits that are set in over half of its hashes; zero for no hashes."""
    counts = np.diff(first)
    filled = np.flatnonzero(counts)
    result = np.zeros(len(counts), np.uint64)
    if len(filled):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, first[:-1][filled], axis=0, dtype=np.int32)
        packed = np.packbits(ones * 2 > counts[filled, None], axis=1)
        result[filled] = packed.reshape(-1).view("<u8")
    return result


def fingerprint(text: str, shingle: int = 4):
    """A column with the 64-bit fingerprint of a text column, as a signed long."""

    def block(texts: pa.Array) -> pa.Array:
        return pa.array(majority_bits(*shingle_hashes(texts, shingle)).view(np.int64))

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return map_blocks(texts, block, pa.int64())

    return of(F.col(text))


def _near(prints: np.ndarray, table: np.ndarray, a: np.ndarray, b: np.ndarray,
          distance: int) -> np.ndarray:
    """Which of the pairs (a, b) are within ``distance``: pivot tables first, then the bits."""
    maybe = np.ones(len(a), bool)
    for column in table:
        open_pairs = np.flatnonzero(maybe)
        gap = np.abs(column[a[open_pairs]] - column[b[open_pairs]])
        maybe[open_pairs[gap > distance]] = False
    left = np.flatnonzero(maybe)
    maybe[left] = np.bitwise_count(prints[a[left]] ^ prints[b[left]]) <= distance
    return maybe


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked rows, and all that already share their group, the smallest group number."""
    while True:
        low = np.minimum(group[a], group[b])
        high = np.maximum(group[a], group[b])
        if np.array_equal(low, high):
            return
        np.minimum.at(group, high, low)
        while not np.array_equal(group, group[group]):
            group[:] = group[group]


def bucket_links(keys: np.ndarray, prints: np.ndarray,
                 distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly the fingerprints linked within each bucket.

    ``keys`` are sorted. Every fingerprint gets at most one link, to one of its group.
    """
    n = len(keys)
    table = np.stack([np.bitwise_count(prints ^ p).astype(np.int8) for p in PIVOTS])
    group = np.arange(n)
    for step in range(1, NEAR_PLACES + 1):
        a = np.flatnonzero(keys[step:] == keys[:-step])
        if not len(a):
            break
        a = a[group[a] != group[a + step]]
        a = a[_near(prints, table, a, a + step, distance)]
        _merge(group, a, a + step)
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if n else np.zeros(0, int)
    sizes = np.diff(np.append(heads, n))
    for head, size in zip(heads[sizes > NEAR_PLACES + 1], sizes[sizes > NEAR_PLACES + 1]):
        rows = np.arange(head, head + size)
        groups, counts = np.unique(group[rows], return_counts=True)
        # Pairs inside the largest group are connected already: only the others look around.
        for row in rows[group[rows] != groups[counts.argmax()]]:
            others = rows[group[rows] != group[row]]
            near = others[_near(prints, table, np.full(len(others), row), others, distance)]
            _merge(group, np.full(len(near), row), near)
    linked = np.flatnonzero(group != np.arange(n))
    return prints[linked], prints[group[linked]]


def _bucket_keys(distance: int) -> list:
    """One bucket key per pair of blocks: the pair's number and the bits of its two blocks."""
    n_blocks = distance + 2
    edges = [64 * i // n_blocks for i in range(n_blocks + 1)]
    masks = [((1 << (high - low)) - 1) << low for low, high in zip(edges, edges[1:])]
    keys = []
    for number, (i, j) in enumerate(combinations(range(n_blocks), 2)):
        mask = masks[i] | masks[j]
        mask -= (1 << 64) if mask >= 1 << 63 else 0
        keys.append(F.xxhash64(F.lit(number), F.col("print").bitwiseAND(F.lit(mask))))
    return keys


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``print``), enough to connect
    all that are at most ``distance`` bits apart."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(upto: int) -> pa.RecordBatch:
            a, b = bucket_links(keys[:upto], values[:upto], distance)
            return pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole:  # the last bucket may go on in the next batch
                yield links(whole)
                keys, values = keys[whole:], values[whole:]
        yield links(len(keys))

    buckets = prints.select(F.explode(F.array(*_bucket_keys(distance))).alias("key"), "print")
    return (buckets.repartition("key").sortWithinPartitions("key")
            .mapInArrow(scan, "a long, b long"))


def _with_roots(members: DataFrame, distance: int) -> DataFrame:
    """Add to distinct fingerprints (column ``print``) the ``root`` that their group shares."""
    groups = connected_components(fingerprint_links(members.select("print"), distance))
    return (members.join(groups.withColumnRenamed("node", "print"), "print", "left")
            .withColumn("root", F.coalesce("component", "print")))


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Fingerprint every document and name the group of near copies it belongs to.

    Takes ``doc_id`` and ``text``; returns one row per input row: ``doc_id``, ``fingerprint``
    (16 lower-case hex digits) and ``component_id``, the smallest ``doc_id`` reachable over
    fingerprints that differ in at most ``distance`` bits (its own for a document without near
    copies). Null and blank texts have fingerprint zero and are linked like any other.
    Repeated rows are kept; other input columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    marked = documents.select("doc_id", fingerprint("text", shingle).alias("print")).checkpoint()
    members = marked.groupBy("print").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = _with_roots(members, distance)
    first = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = roots.join(first, "root").select("print", "component_id")
    return marked.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_copies(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The documents without near copies of another one: of every group of near copies one row
    stays, with all its columns.

    It is the one with the smallest ``doc_id``; a row without an id stays only if its whole group
    has none. Among different texts with that id, the digest of the text decides.
    """
    checkpoint_root(documents.sparkSession)
    # Names a row by text and id, and is never null.
    copy = F.concat_ws(" ", F.md5(F.col("text").cast("binary")), F.col("doc_id").cast("string"))
    marked = documents.select(fingerprint("text", shingle).alias("print"), F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", copy.alias("copy")).alias("row"))
    members = marked.groupBy("print").agg(F.min("row").alias("first")).checkpoint()
    kept = (_with_roots(members, distance).groupBy("root").agg(F.min("first").alias("first"))
            .select(F.col("first.copy").alias("_copy")))
    return (documents.withColumn("_copy", copy).join(kept, "_copy", "left_semi")
            .dropDuplicates(["_copy"]).select(*documents.columns))
