"""Exact nearest vectors by inner product, with a KD-tree per shard.

Vectors are dealt to shards of bounded size. In each shard they are split at the median of their
widest dimension until the leaves are small, and every leaf keeps a tight box. No vector in a box
can score higher with a query than the box's best corner, so a query visits leaves in the order
of that bound and stops when it falls below its k-th best score.

A query first searches the shard it is dealt to. The k-th score found there goes with it to all
other shards, which can then skip most leaves. Queries travel in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import checkpoint_root

SHARD_ROWS = 16_384
QUERY_ROWS = 4_096
LEAF_ROWS = 128

RESULT = "query_id long, vec_id long, score long"


class BoxTree:
    """Leaves of a KD-tree over the rows of ``points``, with their bounding boxes."""

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.leaves: list[np.ndarray] = []
        open_nodes = [np.arange(len(points))]
        while open_nodes:
            rows = open_nodes.pop()
            inside = points[rows]
            spread = inside.max(axis=0) - inside.min(axis=0)
            if len(rows) <= leaf_rows or not spread.any():
                self.leaves.append(np.sort(rows))
                continue
            half = len(rows) // 2
            order = np.argpartition(inside[:, spread.argmax()], half)
            open_nodes += [rows[order[:half]], rows[order[half:]]]
        self.low = np.stack([points[rows].min(axis=0) for rows in self.leaves])
        self.high = np.stack([points[rows].max(axis=0) for rows in self.leaves])
        self.first = np.array([rows[0] for rows in self.leaves])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product each query can have with a point of each leaf."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def search(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
           known: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The up to k best points per query that score at least ``known`` (minus infinity for all), as
    query row, point row and score. ``ids`` are sorted, so that a lower row wins a tie."""
    n = len(ids)
    tree = BoxTree(points)
    longest = np.sqrt((queries ** 2).sum(axis=1).max(initial=0) * (points ** 2).sum(axis=1).max(initial=0))
    if longest >= 1 << 52:
        raise ValueError("these vectors are too long for exact scores")
    # A score and a row as one number: higher is better, and lower rows are higher. Long vectors need
    # more digits than doubles have.
    number = np.float64 if (longest + 1) * n < 1 << 53 else np.longdouble
    known = known.astype(number)
    best = np.full((len(queries), k), 0, number)
    best[:] = (known * n - 1)[:, None]
    limits = tree.bounds(queries).astype(number) * n + (n - 1 - tree.first)
    visits = np.argsort(-limits, axis=1, kind="stable")
    own = np.searchsorted(ids, query_ids)
    own = np.where((own < n) & (ids[np.minimum(own, n - 1)] == query_ids), own, -1)
    active = np.arange(len(queries))
    for turn in range(len(tree.leaves)):
        leaf = visits[active, turn]
        going = limits[active, leaf] > best[active, 0]
        active, leaf = active[going], leaf[going]
        if not len(active):
            break
        for visited in np.unique(leaf):
            asked, rows = active[leaf == visited], tree.leaves[visited]
            values = (queries[asked] @ points[rows].T).astype(number) * n + (n - 1 - rows)
            values[own[asked][:, None] == rows] = -np.inf
            both = np.concatenate([best[asked], values], axis=1)
            both.partition(both.shape[1] - k, axis=1)
            top = both[:, -k:]
            top.partition(0, axis=1)  # the k-th best stands first
            best[asked] = top
    row, place = np.nonzero(best > (known * n - 1)[:, None])
    score, left = np.divmod(best[row, place], n)
    return row, (n - 1 - left).astype(np.int64), score.astype(np.int64)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]).to_numpy().astype(np.float64)
    return flat.reshape(len(column), -1)


def _search_groups(k: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        empty = pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        if not len(queries) or not len(vectors):
            return empty
        vectors = vectors.sort_by("vec_id")
        ids, asked = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        row, found, score = search(ids, _matrix(vectors["codes"]), asked,
                                   _matrix(queries["codes"]),
                                   queries["known"].to_numpy().astype(np.float64), k)
        return pa.table({"query_id": asked[row], "vec_id": ids[found], "score": score})

    return run


def nearest(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The k vectors with the highest inner product for each query, exactly.

    Takes ``vec_id`` and ``codes`` (an array of whole numbers); ``is_query`` is a SQL condition
    on ``vec_id`` that picks the queries. Candidates are all other ids; ties go to the smaller
    ``vec_id``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. Vectors that
    are null or hold nulls take no part, and vectors only meet those of their own length. Of rows
    that share an id, the one with the smallest vector counts.
    """
    checkpoint_root(vectors.sparkSession)
    usable = (vectors.where("vec_id IS NOT NULL AND size(codes) > 0")
              .where(~F.exists("codes", lambda x: x.isNull()))
              .groupBy("vec_id").agg(F.min("codes").alias("codes"))
              .withColumn("width", F.size("codes")).checkpoint())
    shards = max(1, -(-usable.count() // SHARD_ROWS))
    usable = usable.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    queries = usable.where(is_query).withColumnRenamed("vec_id", "query_id")
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    unknown = F.lit(float("-inf"))  # no k-th score yet: every score counts

    def meet(asked: DataFrame, held: DataFrame) -> DataFrame:
        keys = ["width", "shard", "block"]
        # Both come from the same table; new column identities tell its sides apart.
        asked, held = (side.select(*[F.col(c).alias(c) for c in side.columns])
                       for side in (asked, held))
        return (asked.groupBy(*keys).cogroup(held.groupBy(*keys))
                .applyInArrow(_search_groups(k), RESULT))

    home = meet(queries.withColumn("known", unknown).withColumn("block", F.lit(0)),
                usable.withColumn("block", F.lit(0))).checkpoint()
    kth = home.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("known"))
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: s != F.col("shard"))
    away = meet(
        queries.join(kth, "query_id", "left")
        .withColumn("known", F.coalesce(F.col("known").cast("double"), unknown))
        .withColumn("block", F.pmod(F.xxhash64(F.lit(1), "query_id"), F.lit(blocks)).cast("int"))
        .withColumn("shard", F.explode(others)),
        usable.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (home.unionByName(away).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
