"""A tamper-evident manifest of a dataset: hash trees kept as logs of nodes in postorder.

Every document is a leaf of its group's tree, and the tops of the groups' trees are the leaves of
one more. A node is the SHA-256 digest of up to three nodes below it. Builders work side by side:
each takes an aligned run of leaves and appends nodes to its log as they are completed, so a node
stands behind the nodes below it. How many nodes are complete after so many leaves has a closed
form, so the place of any node in a log is computed, never searched. A tree with more leaves than
one builder takes has the builders' last nodes as the leaves of a next tier.

A document's proof lists its siblings up to the root. With it, anyone can fold a copy of the
document back to the root and see whether it is unchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import run_location

# Nodes below a node, and levels that one builder completes.
WIDTH = 3
LEVELS = 7
BLOCK = WIDTH ** LEVELS

DIGEST = 64  # hex digits of a digest

LOG_SCHEMA = ("tree string, block long, size long, ids array<long>, copies array<string>, "
              "nodes string")


def leaf_digest(*columns: str | Column) -> Column:
    """The digest of a row: each value as ``bytes:value``, or ``-`` if it is null."""
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
                                F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _digest(*nodes: str) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while WIDTH ** levels < leaves:
        levels += 1
    return levels


def append_nodes(leaves: Sequence[str], levels: int) -> list[str]:
    """The nodes over some leaves, up to ``levels`` above them, in the order of completion."""
    log, waiting = [], [[] for _ in range(levels + 1)]

    def complete(node: str, level: int) -> None:
        log.append(node)
        waiting[level].append(node)

    for leaf in leaves:
        complete(leaf, 0)
        for level in range(levels):
            if len(waiting[level]) < WIDTH:
                break
            complete(_digest(*waiting[level]), level + 1)
            waiting[level] = []
    for level in range(levels):  # the right edge, where runs may be short
        if waiting[level]:
            complete(_digest(*waiting[level]), level + 1)
    return log


def completed(leaves: int) -> int:
    """How many nodes are complete after so many leaves."""
    total = 0
    while leaves:
        total, leaves = total + leaves, leaves // WIDTH
    return total


def position(level: int, index: int, leaves: int) -> int:
    """Where a log over so many leaves holds the node of this level and index."""
    last = (index + 1) * WIDTH ** level  # leaves up to the end of the node's own
    if last <= leaves:
        return completed(last - 1) + level
    full = 0  # levels whose last node has all its leaves
    while leaves % WIDTH ** (full + 1) == 0:
        full += 1
    return completed(leaves) + level - full - 1


def block_paths(nodes: str, leaves: int, levels: int) -> Iterator[str]:
    """Each leaf's siblings in a log: level by level, ``*`` standing for the node itself."""
    steps = []
    for level in range(levels):
        count = -(-leaves // WIDTH ** level)
        row = [nodes[at:at + DIGEST] for at in
               (DIGEST * position(level, index, leaves) for index in range(count))]
        runs = (row[i:i + WIDTH] for i in range(0, count, WIDTH))
        steps.append(["".join([*run[:i], "*", *run[i + 1:]]) for run in runs
                      for i in range(len(run))])
    for leaf in range(leaves):
        yield ",".join(step[leaf // WIDTH ** level] for level, step in enumerate(steps))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the proof of its place."""
    return F.when(proof == "", leaf).otherwise(F.aggregate(
        F.split(proof, ","), leaf, lambda node, step: F.sha2(F.replace(step, F.lit("*"), node), 256)))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``index`` in its ``tree``, in order of ``id`` and ``leaf``, and the tree's
    ``size``.

    Leaves are range-sorted into parts, also within a large tree, and a part's first number is
    the count of the parts before it."""
    order = ["tree", "id", "leaf", "row"]
    parts = leaves.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    tree = Window.partitionBy("tree")
    counts = (parts.groupBy("tree", "part").agg(F.count("*").alias("n"))
              .withColumn("size", F.sum("n").over(tree))
              .withColumn("before", F.sum("n").over(tree.orderBy("part")) - F.col("n")))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order[1:]))
    return (parts.withColumn("place", place).join(counts, ["tree", "part"])
            .select("tree", "id", "leaf", "copy", "size",
                    (F.col("before") + F.col("place") - 1).alias("index")))


def _build(leaves: DataFrame, path: str) -> DataFrame:
    """Write the log of every block of leaves (``tree``, ``index``, ``size``, ``id``, ``leaf``,
    ``copy``)."""

    def build(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("index")
        size = rows["size"][0].as_py()
        levels = LEVELS if size > BLOCK else height(size)
        nodes = append_nodes(rows["leaf"].to_pylist(), levels)
        return pa.table({
            "tree": [key[0].as_py()], "block": pa.array([key[1].as_py()], pa.int64()),
            "size": pa.array([size], pa.int64()),
            "ids": pa.array([rows["id"].to_pylist()], pa.list_(pa.int64())),
            "copies": pa.array([rows["copy"].to_pylist()], pa.list_(pa.string())),
            "nodes": ["".join(nodes)]})

    (leaves.withColumn("block", F.floor(F.col("index") / BLOCK)).groupBy("tree", "block")
     .applyInArrow(build, LOG_SCHEMA).write.option("compression", "zstd").parquet(path))
    return leaves.sparkSession.read.parquet(path)


def _tiers(leaves: DataFrame, path: str) -> list[DataFrame]:
    """The logs of all trees, from the leaves' tier up to the one where each tree has one block."""
    tiers = [_build(leaves, f"{path}/0")]
    while not (larger := tiers[-1].where(F.col("size") > BLOCK)).isEmpty():
        above = larger.select("tree", F.col("block").alias("index"),
                              F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("id"),
                              F.right("nodes", F.lit(DIGEST)).alias("leaf"),
                              F.lit(None).cast("string").alias("copy"))
        tiers.append(_build(above, f"{path}/{len(tiers)}"))
    return tiers


def _tops(tiers: list[DataFrame]) -> DataFrame:
    """``tree`` and its last node, ``top``."""
    tops = [tier.where(F.col("size") <= BLOCK).select("tree", F.right("nodes", F.lit(DIGEST)).alias("top"))
            for tier in tiers]
    for more in tops[1:]:
        tops[0] = tops[0].unionByName(more)
    return tops[0]


def _paths(tiers: list[DataFrame], trees: DataFrame) -> DataFrame:
    """``tree``, ``id``, ``leaf``, ``copy`` and ``path``, the siblings from each leaf to the root.

    ``trees`` gives the path from each ``tree``'s top on."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                tree, size, ids, copies, nodes, above = (
                    batch[c][i].as_py() for c in ("tree", "size", "ids", "copies", "nodes", "path"))
                levels = LEVELS if size > BLOCK else height(size)
                n = len(ids)
                paths = [",".join(filter(None, (path, above)))
                         for path in block_paths(nodes, n, levels)]
                leaves = [nodes[at:at + DIGEST] for at in
                          (DIGEST * position(0, leaf, n) for leaf in range(n))]
                yield pa.RecordBatch.from_pydict({
                    "tree": pa.array([tree] * n, pa.string()), "id": pa.array(ids, pa.int64()),
                    "leaf": pa.array(leaves, pa.string()), "copy": pa.array(copies, pa.string()),
                    "path": pa.array(paths, pa.string())})

    above = trees.select("tree", F.lit(0).cast("long").alias("block"), "path")
    for tier in reversed(tiers):
        # Trees that end at this tier go on in ``trees``; the others in the tier above.
        found = tier.join(above, ["tree", "block"]).mapInArrow(
            extract, "tree string, id long, leaf string, copy string, path string")
        if tier is not tiers[0]:
            found = found.select("tree", F.col("id").alias("block"), "path")
            below = trees.join(found.select("tree").distinct(), "tree", "left_anti")
            above = found.unionByName(below.select("tree", F.lit(0).cast("long").alias("block"), "path"))
    return found


def build_manifest(documents: DataFrame, leaf: Column, copy: Column | None = None,
                   group: str = "source") -> DataFrame:
    """A leaf, a proof and the root for every document.

    Takes ``doc_id``, the column named by ``group`` and whatever ``leaf`` is made from. In a group
    the leaves ascend by ``doc_id`` (missing first), then digest; groups ascend by the bytes of
    their names, null first. ``copy`` is the leaf of the copy to be checked, if it is not the
    document itself.

    Returns one row per input row: ``doc_id``, the group, ``leaf``, ``subroot`` (the top of the
    group's tree), ``root``, ``proof`` (see :func:`fold`) and ``folded_root``, which equals
    ``root`` exactly if the copy is unchanged. Rows that are equal have leaves of their own; other
    columns are ignored. The logs stay in the shared checkpoint folder.
    """
    spark = documents.sparkSession
    path = run_location(spark, "manifest")
    # Names of trees are not null and sort as the groups do.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    documents.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("id"), leaf.alias("leaf"),
                     (leaf if copy is None else copy).alias("copy")).write.parquet(f"{path}/leaves")
    leaves = spark.read.parquet(f"{path}/leaves").withColumn("row", F.monotonically_increasing_id())
    tiers = _tiers(_numbered(leaves), f"{path}/groups")
    # One row per group.
    names = (_tops(tiers).withColumn("id", F.row_number().over(Window.orderBy("tree")).cast("long") - 1)
             .withColumnRenamed("tree", "name").checkpoint())
    top_tiers = _tiers(names.select(
        F.lit("").alias("tree"), "id", F.col("id").alias("index"), F.col("top").alias("leaf"),
        F.lit(names.count()).alias("size"), F.lit(None).cast("string").alias("copy")), f"{path}/root")
    root = _tops(top_tiers).first()
    start = spark.createDataFrame([("", "")], "tree string, path string")
    groups = (_paths(top_tiers, start).select("id", "path").join(names, "id")
              .select(F.col("name").alias("tree"), "path", F.col("top").alias("subroot")).checkpoint())
    return (_paths(tiers, groups).join(groups.drop("path"), "tree")
            .select(F.col("id").alias("doc_id"),
                    F.when(F.col("tree") != "", F.expr("substring(tree, 2)")).alias(group),
                    "leaf", "subroot", F.lit(root.top if root else None).cast("string").alias("root"),
                    F.col("path").alias("proof"), fold(F.col("copy"), F.col("path")).alias("folded_root")))
