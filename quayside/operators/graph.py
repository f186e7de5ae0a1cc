"""Terminal networks built from cargo flows: connected components and random-walk ranking.

Both read the cargo table once, to sum it up to edges, and then iterate over checkpointed edges.
Each round cuts the lineage in the shared checkpoint folder, so later rounds plan quickly and a
lost executor only recomputes from the last checkpoint. Only scalars (a row count, a change)
reach the driver to decide whether to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import checkpoint_root

# Steps of a ranking that run as one job, between two checks of how far it has come.
ROUNDS_PER_JOB = 12


def _terminal_codes(terminals: DataFrame) -> DataFrame:
    return terminals.select(F.col("CDTUP").alias("code")).distinct()


def _between_terminals(lines: DataFrame, terminals: DataFrame) -> DataFrame:
    codes = _terminal_codes(terminals)
    return (lines.where(F.col("Origem") != F.col("Destino"))
            .join(codes, F.col("Origem") == codes["code"], "left_semi")
            .join(codes, F.col("Destino") == codes["code"], "left_semi"))


def cabotage_edges(cargo: DataFrame, terminals: DataFrame,
                   operation: str = "Cabotagem") -> DataFrame:
    """Undirected edges (``a`` < ``b``) between distinct known terminals linked by at least
    one line of the given operation type. Lines, and their copies, collapse to distinct pairs."""
    lines = cargo.where(F.col("Tipo_Operacao_da_Carga") == operation)
    linked = _between_terminals(lines, terminals)
    return (linked.select(F.least("Origem", "Destino").alias("a"),
                          F.greatest("Origem", "Destino").alias("b"))
            .distinct())


def _link_summary(links: DataFrame) -> tuple:
    """Row count and order-free sum of row hashes: equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(
        F.xxhash64("child", "parent").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node on an edge with the smallest node reachable from it.

    Takes undirected edges ``a``, ``b`` of any ordered type; edges with a null end are ignored.
    Each round points the larger neighbours of a node, then its smaller ones, to the smallest
    of them (alternating stars), which ends after about log(nodes) rounds however long the
    chains are. A round reads only the links the one before checkpointed, and the job goes on
    until a round changes nothing. Returns ``node``, ``component``.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
             .select(F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent"))
             .distinct().checkpoint())
    summary, before = _link_summary(links), None
    while summary != before:
        both = links.unionByName(links.select(F.col("parent").alias("child"),
                                              F.col("child").alias("parent")))
        lowest = both.groupBy(F.col("child").alias("parent")).agg(
            F.least("child", F.min("parent")).alias("low"))
        # Only links are joined, by the end they share: a node with very many links is then a
        # plain skewed join, which adaptive execution splits.
        larger = links.join(lowest, "parent").select("child", F.col("low").alias("parent"))
        lowest = larger.groupBy("child").agg(F.min("parent").alias("low"))
        smaller = larger.join(lowest, "child").select(
            F.explode(F.array("child", "parent")).alias("child"), F.col("low").alias("parent"))
        links = smaller.distinct().checkpoint()
        before, summary = summary, _link_summary(links)
    return links.select(F.col("child").alias("node"), F.col("parent").alias("component"))


def cabotage_network_components(cargo: DataFrame, terminals: DataFrame) -> DataFrame:
    """Connected components of the domestic coastal-shipping network of terminals."""
    labels = connected_components(cabotage_edges(cargo, terminals))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("CDTUP"), F.col("component").alias("component_id"),
        "component_size")


def tonnage_edges(cargo_tons: DataFrame, terminals: DataFrame) -> DataFrame:
    """Directed edges ``src`` to ``dst`` weighted by summed tons of lines with tons above 0."""
    lines = _between_terminals(cargo_tons.where(F.col("tons") > 0), terminals)
    return (lines.groupBy(F.col("Origem").alias("src"), F.col("Destino").alias("dst"))
            .agg(F.sum("tons").alias("weight")))


def damped_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """Scores ``r`` solving r(v) = (1-d)/N + d * (sum of r(u) w(u,v) / out(u) over edges u->v
    + sum of r(x)/N over nodes x without outgoing edges). Returns ``node``, ``score`` (scores
    sum to 1).

    The weighted edges are summed up and checkpointed once. Power iteration then runs
    ``ROUNDS_PER_JOB`` steps as one job and goes on until a step changes the scores by less than
    ``tolerance`` in total; every step shrinks the change by the damping factor.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.checkpoint()
    nodes = (edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    out = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    flows = edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("share"))
    # A node without outgoing edges passes its score to all nodes alike.
    everyone = nodes.agg(F.collect_list("node").alias("all"))
    ends = nodes.join(out, nodes["node"] == out["src"], "left_anti").select(
        F.col("node").alias("src"), F.explode(everyone.scalar()).alias("dst"),
        F.lit(1.0 / n).alias("share"))
    # A share of 0 to itself keeps nodes that nothing points to.
    itself = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                          F.lit(0.0).alias("share"))
    shares = flows.unionByName(ends).unionByName(itself).checkpoint()

    def step(scores: DataFrame) -> DataFrame:
        return (shares.join(scores.withColumnRenamed("node", "src"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(((1 - damping) / n + damping * F.sum(F.col("score") * F.col("share")))
                     .alias("score")))

    scores, change = nodes.withColumn("score", F.lit(1.0 / n)), float("inf")
    while change >= tolerance:
        for _ in range(ROUNDS_PER_JOB):
            scores = step(scores)
        before = scores.checkpoint()
        scores = step(before).checkpoint()
        change = (scores.join(before.withColumnRenamed("score", "before"), "node")
                  .agg(F.sum(F.abs(F.col("score") - F.col("before")))).first()[0])
    return scores


def port_rank(cargo_tons: DataFrame, terminals: DataFrame) -> DataFrame:
    """Terminals ranked by damped random-walk score over the tonnage flow network."""
    scores = damped_rank(tonnage_edges(cargo_tons, terminals))
    order = Window.orderBy(F.desc("score"), F.asc("node"))
    # The ranked set is the terminal list (a fixed reference table), so one ordered
    # partition is bounded.
    return scores.select(F.col("node").alias("CDTUP"), "score",
                         F.row_number().over(order).cast("int").alias("rank"))
