from __future__ import annotations

import math

import pytest
from comparing import duck

from quayside.jobs import berthing_stats as jobs
from quayside.operators.sql_views import PARSED_CURRENT_BERTHINGS_SQL, VESSEL_SQL


def test_distinct_vessels_within_bound(spark, sf01):
    exact = dict(((r[0], r[1]), (r[2], r[3])) for r in duck(sf01).sql(
        "WITH " + PARSED_CURRENT_BERTHINGS_SQL.lstrip() + f"""
        SELECT CDTUP, CAST(year(Data_Atracacao) AS INTEGER), count(*),
          count(DISTINCT {VESSEL_SQL})
        FROM current_parsed WHERE Data_Atracacao IS NOT NULL GROUP BY ALL""").fetchall())
    rows = jobs.distinct_vessels(spark, sf01).collect()
    assert len(rows) == len(exact)
    for r in rows:
        calls, vessels = exact[(r.CDTUP, r.Ano)]
        assert r.n_calls == calls
        assert abs(r.n_vessels - vessels) <= 0.05 * vessels


def test_wait_percentiles_are_observed_ranks(spark, sf01):
    waits = dict(duck(sf01).sql("WITH " + PARSED_CURRENT_BERTHINGS_SQL.lstrip() + """
        SELECT CDTUP, list(TEsperaAtracacao_s ORDER BY TEsperaAtracacao_s)
        FROM current_parsed WHERE TEsperaAtracacao_s IS NOT NULL GROUP BY 1""").fetchall())
    for r in jobs.wait_time_percentiles(spark, sf01).collect():
        ordered = waits[r.CDTUP]
        n = len(ordered)
        assert r.n_waits == n
        for p, got in ((0.5, r.p50_wait), (0.9, r.p90_wait), (0.99, r.p99_wait)):
            target = max(1, math.ceil(p * n - 1e-9))
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
