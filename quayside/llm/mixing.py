"""Mix overlapping sources to target weights by min-cost flow.

A document can belong to several sources. Documents with the same sources are alike to the mix, so
they are added up to one node of a small flow network: words flow from these nodes to the sources
they belong to, up to each source's target. A node can give its words more than once, at a cost
that rises with every repetition, so the cheapest flow repeats as little as the targets allow.

The flow says how many words each node gives. Whole passes take every document; what is left over
is taken from documents in an order set by a seed. Only sums by hash range are needed to find where
that order is cut, so documents are never sorted or moved.
"""

from __future__ import annotations

import math
from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import run_location

# Hash ranges by which the words of each node are added up.
RANGES = 1 << 16

# The flow is solved on the driver. Documents may have this many different sets of sources.
MAX_PATTERNS = 10_000


def share_out(sizes: dict, weights: dict, total: float, most: float = math.inf) -> dict:
    """Targets that share ``total`` by weight, none above ``most`` times its source's size.

    What a source can't take is shared anew by the others' weights, until none is above."""
    targets, open_sources, left = {}, set(sizes), float(total)
    while open_sources:
        weight = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] > most * sizes[s] * weight}
        for source in full or open_sources:
            targets[source] = float(most * sizes[source]) if full else left * weights[source] / weight
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


class Network:
    """A flow network with capacities and costs on its arcs."""

    def __init__(self):
        self.arcs: list[list] = []  # end, capacity left, cost; the reverse of arc i is i ^ 1
        self.leaving: dict[object, list[int]] = {}

    def add(self, start: object, end: object, capacity: int, cost: int = 0) -> int:
        for node, other, room, price in ((start, end, capacity, cost), (end, start, 0, -cost)):
            self.leaving.setdefault(node, []).append(len(self.arcs))
            self.arcs.append([other, room, price])
        return len(self.arcs) - 2

    def flow(self, arc: int) -> int:
        return self.arcs[arc ^ 1][1]

    def fill(self, source: object, sink: object) -> None:
        """Send as much as possible as cheaply as possible: one cheapest path after the other."""
        while True:
            cost, via, queue = {source: 0}, {}, deque([source])
            while queue:
                node = queue.popleft()
                for arc in self.leaving.get(node, ()):
                    end, room, price = self.arcs[arc]
                    if room and cost[node] + price < cost.get(end, math.inf):
                        cost[end], via[end] = cost[node] + price, arc
                        if end not in queue:
                            queue.append(end)
            if sink not in via:
                return
            path, node = [], sink
            while node != source:
                path.append(via[node])
                node = self.arcs[via[node] ^ 1][0]
            amount = min(self.arcs[arc][1] for arc in path)
            for arc in path:
                self.arcs[arc][1] -= amount
                self.arcs[arc ^ 1][1] += amount


def route(patterns: dict[tuple, int], targets: dict, repeats: int) -> dict[tuple, int]:
    """How many words each pattern (a tuple of sources, with its words) gives, repeats counted.

    Of all ways that come as near the targets as possible, it is one with the least repetition: the
    n-th pass over a document costs n - 1 a word."""
    network = Network()
    for pattern, size in patterns.items():
        for again in range(repeats):
            network.add("all", ("pattern", pattern), size, again)
        for source in pattern:
            network.add(("pattern", pattern), ("source", source), repeats * size)
    for source, target in targets.items():
        network.add(("source", source), "mix", round(target))
    network.fill("all", "mix")
    return {pattern: sum(network.flow(arc) for arc in network.leaving[("pattern", pattern)]
                         if network.arcs[arc][0] != "all") for pattern in patterns}


def mix(documents: DataFrame, targets: dict, repeats: int = 2, seed: int = 0) -> DataFrame:
    """How many words of each document a mix takes, so that every source meets its target.

    Takes ``doc_id``, ``sources`` (an array of names, null allowed in it) and ``size`` (words; null
    counts as 0). ``targets`` gives the words wanted from each source; those it leaves out want none.
    Returns all rows and columns with ``taken`` (a column of that name is replaced): a whole number
    of passes over most documents, and a part of one document for each set of sources, so that
    targets are met to the word. No document is taken more than ``repeats`` times. A target that its
    documents can't fill is filled as far as they go. Equal seeds give equal mixes.
    """
    spark = documents.sparkSession
    stored = run_location(spark, "mix")
    columns = [c for c in documents.columns if c.lower() != "taken"]
    pattern = F.to_json(F.array_sort(F.array_distinct(F.coalesce("sources", F.array()))),
                        {"ignoreNullFields": "false"})
    ticket = F.xxhash64(F.lit(seed), F.col("doc_id"))
    documents.select(
        *columns, F.struct(
            pattern.alias("pattern"), F.greatest(F.coalesce("size", F.lit(0)), F.lit(0)).cast("long")
            .alias("size"), ticket.alias("ticket"), F.pmod(ticket, F.lit(RANGES)).alias("range"))
        .alias("_mix")).write.parquet(stored)
    rows = spark.read.parquet(stored)
    sums = rows.groupBy("_mix.pattern", "_mix.range").agg(F.sum("_mix.size").alias("size")).checkpoint()
    sizes = [tuple(r) for r in sums.groupBy("pattern").agg(F.sum("size")).limit(MAX_PATTERNS + 1).collect()]
    if len(sizes) > MAX_PATTERNS:
        raise ValueError(f"over {MAX_PATTERNS} different sets of sources")
    names = {name: members for name, members in spark.createDataFrame(
        [(p,) for p, _ in sizes], "pattern string").select(
            "pattern", F.from_json("pattern", "array<string>")).collect()}
    given = route({tuple(names[p]): n for p, n in sorted(sizes)}, targets, repeats)
    # Whole passes for all, and the words that one more pass gives in part.
    shares = spark.createDataFrame(
        [(p, given[tuple(names[p])] // n if n else 0, given[tuple(names[p])] % n if n else 0)
         for p, n in sizes], "pattern string, passes long, rest long")
    upto = F.sum("size").over(Window.partitionBy("pattern").orderBy("range"))
    cuts = (sums.withColumn("upto", upto).join(F.broadcast(shares), "pattern")
            .where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("size") < F.col("rest")))
            .groupBy("pattern").agg(F.min_by(F.struct("range", F.col("upto") - F.col("size")), "range")
                                    .alias("cut"))
            .select("pattern", F.col("cut.range").alias("cut"), F.col("cut.col2").alias("before")))
    shares = (shares.join(cuts, "pattern", "left")
              .select(F.col("pattern").alias("_pattern"), "passes", "rest", "cut", "before"))
    # At most MAX_PATTERNS rows.
    drawn = rows.join(F.broadcast(shares), F.col("_mix.pattern") == F.col("_pattern"))
    size = F.col("_mix.size")
    once = F.col("passes") * size

    def result(frame: DataFrame, taken: Column) -> DataFrame:
        return frame.select(*columns, taken.cast("long").alias("taken"))

    at_cut = F.coalesce(F.col("_mix.range") == F.col("cut"), F.lit(False))
    order = (Window.partitionBy("_pattern").orderBy("_mix.ticket", "doc_id", "_mix.size")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    left = F.col("rest") - F.col("before") - (F.sum(size).over(order) - size)
    return result(drawn.where(~at_cut), once + F.when(F.col("_mix.range") < F.col("cut"), size)
                  .otherwise(0)).unionByName(
        result(drawn.where(at_cut), once + F.greatest(F.least(left, size), F.lit(0))))
