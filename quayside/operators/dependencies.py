"""Find which columns determine others, exceptions allowed.

Columns determine another when rows that agree in the former also agree in the latter. How far they
are from that follows from counting values together: in every group of the former, all rows but
those of the commonest value of the latter are exceptions.

Setting the exceptions aside also leaves any part of the rows consistent, so a part never has more
of them than the whole. Most combinations have so many in a twentieth of the rows already, and most
others in a third, that they need not be counted in full.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most one row in so many may be an exception.
ROWS_PER_EXCEPTION = 100

# The first look takes one row in so many, the second more of them.
FIRST_LOOK = 20
SECOND_LOOK = 3

# Combinations of columns that one job counts.
COUNTED_TOGETHER = 500


def _exceptions(hashes: DataFrame, tries: list[tuple[int, int, int]]) -> dict[tuple[int, int, int], int]:
    """The fewest rows to set aside so that columns a and b determine column c, for each (a, b, c).

    ``hashes`` holds one number per column and row, so long texts are never grouped."""
    found = {}
    for at in range(0, len(tries), COUNTED_TOGETHER):
        part = tries[at:at + COUNTED_TOGETHER]
        listed = hashes.sparkSession.createDataFrame(
            [(i, *columns) for i, columns in enumerate(part)], "i int, a int, b int, c int")
        sums = (hashes.crossJoin(F.broadcast(listed.coalesce(1)))
                .select("i", F.xxhash64(F.get("h", "a"), F.get("h", "b")).alias("key"),
                        F.get("h", "c").alias("value"))
                .groupBy("i", "key", "value").count()
                .groupBy("i", "key").agg((F.sum("count") - F.max("count")).alias("n"))
                .groupBy("i").agg(F.sum("n").alias("n")))
        found |= {part[r.i]: r.n for r in sums.collect()}
    return found


def column_dependencies(rows: DataFrame) -> DataFrame:
    """Every column or pair of columns that determines another but for 1% of the rows.

    Values are compared exactly, and null is a value. Returns ``column_a``, ``column_b`` (null for a
    single column), ``determined`` and ``n_exceptions``. A pair is listed, in code-point order, only
    if neither of its columns determines the other column alone.
    """
    names = sorted(rows.columns)
    hashes = rows.select(F.array(*[F.xxhash64(F.struct(c)) for c in names]).alias("h")).checkpoint()
    limit = hashes.count() // ROWS_PER_EXCEPTION
    # Rows are dealt by their content, so a rerun takes the same ones.
    few, more = (hashes.where(F.pmod(F.xxhash64("h"), F.lit(n)) == 0).checkpoint()
                 for n in (FIRST_LOOK, SECOND_LOOK))

    def determined(tries: list[tuple[int, int, int]]) -> dict[tuple[int, int, int], int]:
        for part in (few, more):
            seen = _exceptions(part, tries)
            tries = [t for t in tries if seen.get(t, 0) <= limit]
        return {t: n for t, n in _exceptions(hashes, tries).items() if n <= limit}

    columns = range(len(names))
    single = determined([(a, a, c) for a in columns for c in columns if a != c])
    pairs = determined([(a, b, c) for a, b in combinations(columns, 2) for c in columns
                        if c not in (a, b) and (a, a, c) not in single and (b, b, c) not in single])
    found = [(names[a], names[b] if a != b else None, names[c], n)
             for (a, b, c), n in (single | pairs).items()]
    return rows.sparkSession.createDataFrame(
        found, "column_a string, column_b string, determined string, n_exceptions long")
