"""Estimate the weight of cargo lines that were exported without one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.medians import level_medians, with_level_medians

# A group of like lines is trusted when it has this many weighed ones.
STEADY_LINES = 30

# What makes lines alike, from the narrowest group to all lines. Containers of one kind and size
# weigh about the same whatever is in them.
WEIGHT_GROUPS = [["CDMercadoria", "ConteinerEstado", "TEU"],
                 ["Natureza_da_Carga", "ConteinerEstado", "TEU"],
                 ["CDMercadoria"], []]


def impute_cargo_weight(cargo_tons: DataFrame, train_years=(2021, 2022),
                        test_years=(2023,)) -> DataFrame:
    """Estimated tons of every line without a weight, and of the test years' lines with one.

    ``cargo_tons`` are current cargo lines with ``tons`` and ``source_year``. The estimate is the
    median of the training years' lines in the narrowest group that has ``STEADY_LINES`` of them.
    Returns ``IDCarga``, ``tons`` (NULL when missing) and ``estimated_tons``.
    """
    known = cargo_tons.where(F.col("tons").isNotNull()
                             & F.col("source_year").isin(list(train_years)))
    rows = cargo_tons.where(F.col("tons").isNull() | F.col("source_year").isin(list(test_years)))
    learned = level_medians(known, WEIGHT_GROUPS, [{"usual": F.col("tons")}] * len(WEIGHT_GROUPS))
    told = with_level_medians(rows, learned, WEIGHT_GROUPS, "m")
    estimates = [F.when((F.col(f"m{i}.n") >= STEADY_LINES) | F.lit(not group), F.col(f"m{i}.usual"))
                 for i, group in enumerate(WEIGHT_GROUPS)]
    return told.select("IDCarga", "tons", F.coalesce(*estimates, F.lit(0.0)).alias("estimated_tons"))
