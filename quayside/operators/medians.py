"""Medians of like rows at several levels of detail, learned in one pass.

A level is a list of columns; rows that agree in them are alike. The levels may overlap in any way,
such as terminal and navigation type, navigation type alone, and all rows together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEDIAN_ACCURACY = 10_000

# Tables of medians with up to this many rows are sent to every executor, larger ones are shuffled.
BROADCAST_ROWS = 200_000

Levels = Sequence[Sequence[str]]


def median(column: str | Column) -> Column:
    return F.percentile_approx(column, 0.5, MEDIAN_ACCURACY)


def level_medians(rows: DataFrame, levels: Levels,
                  values: Sequence[dict[str, Column]]) -> DataFrame:
    """The medians of ``values[i]`` for every group of ``levels[i]``.

    All levels have the same value names. Returns ``level`` (its position), the columns of all
    levels (NULL where a level does not use them), ``n`` (the rows in which the first value is
    known) and one median per value. The result is checkpointed.
    """
    keys = _keys(levels)
    names = list(values[0])
    cells = F.array(*[
        F.struct(F.lit(i).alias("level"),
                 *[F.when(F.lit(k in level), F.col(k)).alias(k) for k in keys],
                 *[told.cast("double").alias(name) for name, told in values[i].items()])
        for i, level in enumerate(levels)])
    return (rows.select(F.explode(cells).alias("c")).select("c.*").groupBy("level", *keys)
            .agg(F.count(names[0]).alias("n"), *[median(name).alias(name) for name in names])
            .checkpoint())


def with_level_medians(rows: DataFrame, medians: DataFrame, levels: Levels, name: str) -> DataFrame:
    """Add each row's medians of level i as struct ``{name}{i}``, NULL where its group was not seen.
    NULLs in the levels' columns match each other."""
    keys = _keys(levels)
    values = F.struct(*[c for c in medians.columns if c not in ("level", *keys)])
    small = medians.count() <= BROADCAST_ROWS
    for i, level in enumerate(levels):
        groups = medians.where(F.col("level") == i)
        if not level:
            rows = rows.withColumn(f"{name}{i}", groups.select(values).scalar())
            continue
        groups = groups.select(*[F.col(k).alias(f"_{k}") for k in level], values.alias(f"{name}{i}"))
        same = [rows[k].eqNullSafe(groups[f"_{k}"]) for k in level]
        rows = (rows.join(F.broadcast(groups) if small else groups, same, "left")
                .drop(*[f"_{k}" for k in level]))
    return rows


def _keys(levels: Levels) -> list[str]:
    return list(dict.fromkeys(k for level in levels for k in level))
