"""Waiting times of any area and period from small stored summaries.

A quantile sketch per terminal and month is made once. Sketches of several terminals and months merge
into one of all their calls, so that a new question, or a new month, never reads old calls again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch size: ranks are within about 0.7% of the exact ones, at up to some 10 kB a sketch. Groups of
# up to this many waits are kept whole, so their quantiles are exact.
SKETCH_SIZE = 400

QUANTILES = {"p50_wait": 0.5, "p90_wait": 0.9, "p99_wait": 0.99}
DAY_SECONDS = 86_400

# Column of the terminals table that names the terminal's area, by kind of area.
AREAS = {"terminal": "CDTUP", "state": "UF", "region": "Regiao_Geografica", "country": None}
PERIODS = ("month", "quarter", "year")


def wait_sketches(current: DataFrame) -> DataFrame:
    """One sketch of the waiting seconds per ``CDTUP`` and ``month_start``, the month of berthing.

    Calls without a known wait are left out, as are months that have none."""
    return (current.where(F.col("TEsperaAtracacao_s").isNotNull())
            .groupBy("CDTUP", F.trunc(F.to_date("Data_Atracacao"), "month").alias("month_start"))
            .agg(F.kll_sketch_agg_bigint("TEsperaAtracacao_s", SKETCH_SIZE).alias("sketch")))


def wait_quantiles(sketches: DataFrame, terminals: DataFrame) -> DataFrame:
    """Waits of every terminal, state, region and the country by month, quarter and year.

    Returns ``area_kind``, ``area`` (NULL for terminals whose area is unknown), ``period``,
    ``period_start``, ``n_waits``, the quantiles of :data:`QUANTILES` in seconds, and
    ``share_within_day``, the share of calls that waited a day or less.
    """
    areas = F.array(*[F.struct(F.lit(kind).alias("area_kind"),
                               (F.col(c) if c else F.lit("Brasil")).alias("area"))
                      for kind, c in AREAS.items()])
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("month_start", p).alias("period_start"))
                        for p in PERIODS])
    keys = ["area_kind", "area", "period", "period_start"]
    known = terminals.select(*[c for c in AREAS.values() if c])
    merged = (sketches.join(known, "CDTUP", "left")
              .select("month_start", "sketch", F.explode(areas).alias("a"))
              .select("a.*", "sketch", F.explode(periods).alias("p")).select("area_kind", "area", "p.*", "sketch")
              .groupBy(*keys).agg(F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")))
    return merged.select(
        *keys, F.kll_sketch_get_n_bigint("sketch").alias("n_waits"),
        *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name)
          for name, q in QUANTILES.items()],
        F.kll_sketch_get_rank_bigint("sketch", F.lit(DAY_SECONDS).cast("bigint")).alias("share_within_day"))
