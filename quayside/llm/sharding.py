"""Deal documents into shards of nearly equal bytes by a distributed histogram sort.

Rows are ordered by the hash of their text, then of their id, so equal texts stand together. To
find where the shards end, the exact bytes below a set of candidate borders are counted across
all partitions; each border's interval is then split finer around its target, until the bytes
below it are within tolerance or it lies between two neighbouring rows. Only then do the rows
move, once, to their shards.

Each count returns a bounded number of sums, whatever the size of the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import checkpoint_root

# Bits by which an interval is split in one count: 4,096 candidates each.
PROBE_BITS = 12

# A border is settled when the bytes below it are this close to the target, as a share of a
# shard's bytes.
TOLERANCE = 0.002

# Parts that each shard's rows are numbered in, so that no task numbers a whole shard.
PARTS = 32


@dataclass(frozen=True)
class Probe:
    """An interval of keys around one target: the first ``bits`` of the two-part key, and the
    bytes below it."""

    target: float
    prefix: int
    bits: int
    below: int


def _prefix(bits: int) -> Column:
    """The first ``bits`` of the key's 128 as one or two longs, for grouping."""
    if bits <= 64:
        return F.array(F.shiftrightunsigned("_text_hash", 64 - bits))
    return F.array(F.col("_text_hash"), F.shiftrightunsigned("_id_hash", 128 - bits))


def _longs(prefix: int, bits: int) -> list[int]:
    """The same as Python numbers."""
    parts = [prefix] if bits <= 64 else [prefix >> (bits - 64), prefix & ((1 << (bits - 64)) - 1)]
    return [p - (1 << 64) if p >= 1 << 63 else p for p in parts]


def _unsigned(parts: list[int], bits: int) -> int:
    parts = [p % (1 << 64) for p in parts]
    return parts[0] if bits <= 64 else parts[0] << (bits - 64) | parts[1]


def find_borders(sizes: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """The 128-bit keys at which shards 1, 2, ... begin.

    ``sizes`` has the key's halves ``_text_hash`` and ``_id_hash`` and the row's ``_size``."""
    total = sizes.agg(F.sum("_size")).first()[0] or 0
    probes = [Probe(total * i / shards, 0, 0, 0) for i in range(1, shards)]
    borders: dict[float, int] = {}
    while probes:
        bits = probes[0].bits
        finer = min(bits + PROBE_BITS, 128 if bits >= 64 else 64)
        rows = sizes
        if bits:
            inside = {tuple(_longs(p.prefix, bits)) for p in probes}
            rows = sizes.where(_prefix(bits).isin([F.array(*map(F.lit, x)) for x in inside]))
        counted = rows.groupBy(_prefix(finer).alias("k")).agg(F.sum("_size").alias("n")).collect()
        cells = sorted((_unsigned(list(r.k), finer), int(r.n)) for r in counted)
        left = []
        for probe in probes:
            below = probe.below
            for cell, size in cells:
                if cell >> (finer - bits) != probe.prefix:
                    continue
                if below + size > probe.target:
                    break
                below += size
            else:
                cell, size = (probe.prefix + 1) << (finer - bits), 0
            # The border can stand before or behind this cell, or inside it after another count.
            near, key = min((probe.target - below, cell), (below + size - probe.target, cell + 1))
            if near <= tolerance * total / shards or finer == 128 or not size:
                borders[probe.target] = key << (128 - finer)
            else:
                left.append(Probe(probe.target, cell, finer, below))
        probes = left
    return [borders[t] for t in sorted(borders)]


def _not_below(border: int) -> Column:
    """Whether a row's key is at or above a border. Signed longs compare as unsigned ones after
    their highest bit is turned."""
    high, low = [(x ^ (1 << 63)) - ((x ^ (1 << 63)) >> 63 << 64)
                 for x in (min(border, (1 << 128) - 1) >> 64, min(border, (1 << 128) - 1) % (1 << 64))]
    turn = F.lit(-(1 << 63))
    text, row = F.col("_text_hash").bitwiseXOR(turn), F.col("_id_hash").bitwiseXOR(turn)
    return (text > high) | ((text == high) & (row >= low))


def shard_by_bytes(documents: DataFrame, shards: int, size: Column | None = None,
                   tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to documents.

    Takes ``doc_id`` and ``text``; ``size`` is a row's weight in bytes, by default the UTF-8
    bytes of its text (null: none) plus 16. Shards differ by little more than the tolerance or
    the largest row. Equal texts share a shard unless their copies reach over a border by more
    than the tolerance. All rows and columns are kept; columns named shard or slot are replaced.
    """
    checkpoint_root(documents.sparkSession)
    weight = size if size is not None else F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    keyed = (documents.withColumn("_text_hash", F.xxhash64("text"))
             .withColumn("_id_hash", F.xxhash64(F.lit(1), "doc_id")))
    sizes = keyed.select("_text_hash", "_id_hash", weight.cast("long").alias("_size")).checkpoint()
    borders = find_borders(sizes, shards, tolerance)
    shard = sum((_not_below(b).cast("int") for b in borders), F.lit(0))
    # Rows of a shard are numbered in parts dealt by id: a text with many copies fills all parts.
    part = F.pmod("_id_hash", F.lit(PARTS)).cast("int")
    counts = (sizes.groupBy(shard.alias("_shard"), part.alias("_part"))
              .agg(F.count(F.lit(1)).alias("n")).collect())
    starts, filled = [0] * (shards * PARTS), dict.fromkeys(range(shards), 0)
    for r in sorted(counts):
        starts[r["_shard"] * PARTS + r["_part"]] = filled[r["_shard"]]
        filled[r["_shard"]] += r.n
    start = F.element_at(F.lit(starts), F.col("_shard") * PARTS + F.col("_part") + 1)
    order = Window.partitionBy("_shard", "_part").orderBy("_text_hash", "_id_hash")
    kept = [c for c in documents.columns if c.lower() not in ("shard", "slot")]
    return (keyed.withColumn("_shard", shard).withColumn("_part", part)
            .withColumn("slot", (start + F.row_number().over(order) - 1).cast("long"))
            .select(*kept, F.col("_shard").alias("shard"), "slot"))
