"""Find the months in which a terminal's waiting times moved to a lasting new level.

A terminal's months are cut into runs so that waits differ as little as possible from the mean of
their run. The best cut into n runs is the best cut of some first months into n - 1 runs, followed
by one more run, so all cuts are covered without trying each. Only monthly sums are looked at: a few
dozen numbers per terminal, however many calls it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import share_package

MOST_RUNS = 4
LEAST_MONTHS = 6

RUNS = ("CDTUP string, n_runs int, run_no int, first_month date, n_calls long, mean_wait double, "
        "deviation double")


def best_cuts(months: list[tuple[int, int, int, int]], most_runs: int = MOST_RUNS,
              least_months: int = LEAST_MONTHS) -> Iterator[tuple[list[int], Fraction]]:
    """For each number of runs that is possible, where the runs begin and the sum of squared
    differences from their means.

    ``months`` are those with a call, in order: number of the month, calls, sum of waits and sum of
    their squares. Sums are exact, so equally good cuts are known to be equal; then the one with the
    earlier first difference wins.
    """
    n = len(months)
    sums = [(0, 0, 0)]
    for _, calls, total, squares in months:
        sums.append(tuple(a + b for a, b in zip(sums[-1], (calls, total, squares))))

    def cost(start: int, end: int) -> Fraction:
        calls, total, squares = (b - a for a, b in zip(sums[start], sums[end]))
        return squares - Fraction(total * total, calls)

    def long_enough(start: int, end: int) -> bool:
        """A run reaches to the next one, or to the last month with a call."""
        after = months[end][0] if end < n else months[-1][0] + 1
        return after - months[start][0] >= least_months

    costs = {(i, j): cost(i, j) for i in range(n) for j in range(i + 1, n + 1)}
    fits = {span for span in costs if long_enough(*span)}
    if n:
        yield [0], costs[0, n]
    # By end of the last run: the least cost and the beginnings.
    best = {j: (costs[0, j], [0]) for j in range(1, n + 1) if (0, j) in fits}
    for _ in range(2, most_runs + 1):
        best = {j: min((best[i][0] + costs[i, j], [*best[i][1], i]) for i in best if (i, j) in fits)
                for j in range(1, n + 1) if any((i, j) in fits for i in best)}
        if n in best:
            yield best[n][1], best[n][0]


def level_shifts(parsed: DataFrame) -> DataFrame:
    """The best cut of each terminal's months into one to four runs of steady waits.

    Takes parsed current berthings; calls without a wait are left out. With two runs or more, each
    spans at least six calendar months. Returns one row per ``CDTUP``, ``n_runs`` and ``run_no``:
    ``first_month``, ``n_calls``, ``mean_wait`` in seconds and ``deviation``, the sum of squared
    differences over all runs. Numbers of runs that are not possible give no rows.
    """
    share_package(parsed.sparkSession)
    wait = F.col("TEsperaAtracacao_s").cast("decimal(38,0)")
    months = (parsed.where("TEsperaAtracacao_s IS NOT NULL")
              .groupBy("CDTUP", F.trunc(F.col("Data_Atracacao").cast("date"), "month").alias("month"))
              .agg(F.count("*").alias("calls"), F.sum(wait).alias("total"),
                   F.sum((wait * wait).cast("decimal(38,0)")).alias("squares")))

    def cut(key: tuple, rows: pa.Table) -> pa.Table:
        table = sorted((r["month"], r["calls"], int(r["total"]), int(r["squares"])) for r in rows.to_pylist())
        found = []
        for begins, deviation in best_cuts([(m.year * 12 + m.month, *rest) for m, *rest in table]):
            for number, (start, end) in enumerate(zip(begins, [*begins[1:], len(table)]), 1):
                calls, total = (sum(row[i] for row in table[start:end]) for i in (1, 2))
                found.append((key[0].as_py(), len(begins), number, table[start][0], calls, total / calls,
                              float(deviation)))
        kinds = (pa.string(), pa.int32(), pa.int32(), pa.date32(), pa.int64(), pa.float64(), pa.float64())
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*found), kinds)],
                        [field.split()[0] for field in RUNS.split(", ")])

    return months.groupBy("CDTUP").applyInArrow(cut, RUNS)
