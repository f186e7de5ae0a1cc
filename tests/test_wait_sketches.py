"""Quantiles merged from stored sketches, against those of the calls themselves."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict

from quayside.jobs import berthing_stats
from quayside.jobs.common import parsed_current_berthings
from quayside.operators.wait_sketches import QUANTILES, wait_quantiles, wait_sketches
from quayside.sources.tables import read_table


def test_ranks_are_close_for_every_area_and_period(spark, sf01):
    terminals = {r.CDTUP: r for r in read_table(spark, sf01, "terminals").collect()}
    waits = defaultdict(list)
    for r in parsed_current_berthings(spark, sf01).where("TEsperaAtracacao_s IS NOT NULL").collect():
        month, home = r.Data_Atracacao.date().replace(day=1), terminals[r.CDTUP]
        for area in (("terminal", r.CDTUP), ("state", home.UF), ("region", home.Regiao_Geografica),
                     ("country", "Brasil")):
            for period, start in (("month", month), ("year", month.replace(month=1)),
                                  ("quarter", month.replace(month=(month.month - 1) // 3 * 3 + 1))):
                waits[(*area, period, start)].append(r.TEsperaAtracacao_s)
    found = berthing_stats.wait_quantiles_by_area(spark, sf01).collect()
    assert {tuple(r[:4]) for r in found} == set(waits)
    for r in found:
        exact = sorted(waits[tuple(r[:4])])
        n = len(exact)
        slack = 0.02 if n > 400 else 0
        assert r.n_waits == n
        for name, q in QUANTILES.items():
            low, high = bisect_left(exact, r[name]) / n, bisect_right(exact, r[name]) / n
            assert low - slack <= q <= high + slack + 1e-9
        assert abs(r.share_within_day - bisect_right(exact, 86_400) / n) <= slack + 1e-9


def test_odd_rows(spark):
    # Made-up calls: one at an unknown terminal, one without a terminal and one that never berthed.
    day = dt.datetime(2022, 5, 3)
    calls = spark.createDataFrame([("T1", day, 60), ("T9", day, 120), (None, day, 180), ("T1", None, None)],
                                  "CDTUP string, Data_Atracacao timestamp_ntz, TEsperaAtracacao_s bigint")
    terminals = spark.createDataFrame([("T1", "Ceará", "Nordeste")],
                                      "CDTUP string, UF string, Regiao_Geografica string")
    sketches = wait_sketches(calls)
    found = {(r.area_kind, r.area): (r.n_waits, r.p50_wait)
             for r in wait_quantiles(sketches, terminals).where("period = 'year'").collect()}
    assert found == {("terminal", "T1"): (1, 60), ("terminal", "T9"): (1, 120), ("terminal", None): (1, 180),
                     ("state", "Ceará"): (1, 60), ("state", None): (2, 120),
                     ("region", "Nordeste"): (1, 60), ("region", None): (2, 120),
                     ("country", "Brasil"): (3, 120)}
    assert wait_quantiles(wait_sketches(calls.limit(0)), terminals).collect() == []
