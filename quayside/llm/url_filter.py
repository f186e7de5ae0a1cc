"""Judge page addresses by host and path rules with a cascade of Bloom filters.

A Bloom filter over the listed keys never misses one, but lets some others through. Because every
key that can be asked is known (the hosts and path beginnings of the corpus), the others can be
listed too: a second filter holds the unlisted keys that pass the first, a third the listed keys
that pass the second, and so on until no error is left. A key is listed exactly if the number of
filters it passes before the first refusal is odd. Membership is then an expression on each row,
exact for the whole corpus, without a join against the rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import checkpoint_root

# Bits per key and hash functions of each filter: about one other key in 300 passes.
BITS_PER_KEY = 12
HASHES = 8

# The filters are sent to all tasks with the plan; more than this many bytes are refused.
MAX_FILTER_BYTES = 128 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str) -> Column:
    """What stands between the first ``://`` and the next slash, question mark or hash, with A-Z
    lower-cased; empty for null and for addresses without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       UPPER, LOWER)


def path_of(url: str) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidate_keys(host: str, path: str, path_lengths: list[int]) -> Column:
    """Every rule that could fit an address, longest first: each domain the host lies in, with
    each beginning of the path that is as long as some rule's path."""
    labels = F.split(host, r"\.")
    domains = F.filter(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), ".")), lambda x: x != "")
    beginnings = F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n))
                           for n in path_lengths])
    keys = F.flatten(F.transform(domains, lambda d: F.transform(
        F.filter(beginnings, lambda p: p.isNotNull()), lambda p: F.struct(
            -F.length(F.concat(d, p)), -F.length(d), F.concat(d, p).alias("key")))))
    return F.transform(F.array_sort(keys), lambda x: x["key"])


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    """The key's bits in the filter of a level, from two hashes."""
    one, two = (F.shiftright(F.xxhash64(F.lit(seed), key), 8) for seed in (level, -1 - level))
    return [F.pmod(one + i * two, F.lit(bits)) for i in range(HASHES)]


@dataclass(frozen=True)
class BloomFilter:
    level: int
    data: bytes

    @classmethod
    def over(cls, keys: DataFrame, level: int) -> BloomFilter:
        """A filter of all ``key`` rows; bits are merged byte by byte before they are fetched."""
        bits = max(64, -(-keys.count() * BITS_PER_KEY // 8) * 8)
        if bits > 8 * MAX_FILTER_BYTES:
            raise ValueError(f"a filter of {bits // 8} bytes is too large to send to all tasks")
        places = keys.select(F.explode(F.array(*_positions(F.col("key"), level, bits))).alias("p"))
        data = bytearray(bits // 8)
        for place, value in (places.groupBy(F.shiftright("p", 3).cast("int"))
                             .agg(F.bit_or(F.expr("shiftleft(1, cast(p % 8 as int))"))).collect()):
            data[place] = value
        return cls(level, bytes(data))

    def passes(self, key: Column) -> Column:
        data, bits = F.lit(self.data), 8 * len(self.data)

        def is_set(place: Column) -> Column:
            byte = F.conv(F.hex(F.substring(data, F.shiftright(place, 3).cast("int") + 1,
                                            F.lit(1))), 16, 10).cast("int")
            return F.getbit(byte, (place % 8).cast("int")) == 1

        return reduce(Column.__and__, map(is_set, _positions(key, self.level, bits)))


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomFilter]:
    """Filters that tell exactly which ``key`` of the universe is listed.

    The two tables are merged by one grouping, which also removes repeated keys."""
    known = (listed.select("key", F.lit(True).alias("in"))
             .unionByName(universe.select("key", F.lit(False).alias("in")))
             .where("key IS NOT NULL").groupBy("key").agg(F.max("in").alias("in")).checkpoint())
    held, others = known.where(F.col("in")), known.where(~F.col("in"))
    filters: list[BloomFilter] = []
    while not held.isEmpty():
        filters.append(BloomFilter.over(held, len(filters)))
        held, others = others.where(filters[-1].passes(F.col("key"))).checkpoint(), held
    return filters


def is_listed(key: Column, cascade: list[BloomFilter]) -> Column:
    """Exact membership of a key of the universe."""
    answer = F.lit(len(cascade) % 2 == 1)
    for level in reversed(range(len(cascade))):
        answer = F.when(cascade[level].passes(key), answer).otherwise(F.lit(level % 2 == 1))
    return answer


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url`` column.

    ``rules`` has ``action`` (allow or block), ``host`` and ``path``. A rule fits its host and all
    subdomains if the address's path begins with the rule's. The longest fitting rule decides (of
    equally long ones that with the longer host; block before allow for the same host and path);
    without any, ``rule`` is null and the page is allowed, for it is on no list. Null addresses
    and such without ``://`` have an empty host and path. Columns of these names are replaced.
    """
    checkpoint_root(pages.sparkSession)
    named = rules.select("action", F.translate("host", UPPER, LOWER).alias("host"), "path")
    lengths = sorted(r[0] for r in named.select(F.length("path")).distinct().collect()
                     if r[0] is not None)
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*kept, host_of("url").alias("host"), path_of("url").alias("path"))
    keys = candidate_keys("host", "path", lengths) if lengths else F.array().cast("array<string>")
    universe = parts.select(F.explode(keys).alias("key")).distinct().checkpoint()
    blocked, allowed = (build_cascade(named.where(F.col("action") == action).select(
        F.concat("host", "path").alias("key")), universe) for action in ("block", "allow"))
    rule = F.try_element_at(F.filter(
        keys, lambda k: is_listed(k, blocked) | is_listed(k, allowed)), F.lit(1))
    return (parts.withColumn("rule", rule)
            .withColumn("verdict", F.when(F.col("rule").isNotNull() & is_listed(
                F.col("rule"), blocked), "block").otherwise("allow")))
