from __future__ import annotations

import pytest
from comparing import assert_same_rows, duck

from quayside.jobs import intervals as jobs
from quayside.operators import intervals as ops

ORACLES = [
    (jobs.berth_overlaps, ops.BERTH_OVERLAPS_SQL),
    (jobs.berth_occupancy, ops.BERTH_OCCUPANCY_SQL),
    (jobs.max_concurrent_vessels, ops.MAX_CONCURRENT_VESSELS_SQL),
    (jobs.waiting_queue_at_arrival, ops.WAITING_QUEUE_AT_ARRIVAL_SQL),
    (jobs.berth_idle_gaps, ops.BERTH_IDLE_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_interval_queries_match_brute_force(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01).collect(), duck(sf01).sql(sql).fetchall())


def _current(spark, rows):
    # Made-up calls at one berth of one terminal: (id, arrival, berthing, unberthing).
    df = spark.createDataFrame(rows, "IDAtracacao bigint, a string, b string, u string")
    return df.selectExpr("IDAtracacao", "'T1' AS CDTUP", "'B1' AS IDBerco",
                         "CAST(a AS TIMESTAMP_NTZ) AS Data_Chegada",
                         "CAST(b AS TIMESTAMP_NTZ) AS Data_Atracacao",
                         "CAST(u AS TIMESTAMP_NTZ) AS Data_Desatracacao")


def test_touching_calls_do_not_overlap_and_midnight_spans(spark):
    current = _current(spark, [
        (1, "2021-01-01 20:00:00", "2021-01-01 22:00:00", "2021-01-02 02:00:00"),
        (2, "2021-01-01 21:00:00", "2021-01-02 02:00:00", "2021-01-02 03:00:00"),
        (3, "2021-01-01 21:00:00", "2021-01-01 23:00:00", "2021-01-02 01:00:00"),
        (4, "2021-01-31 00:00:00", "2021-01-31 12:00:00", "2021-02-01 12:00:00"),
    ])
    pairs = {(r.id_a, r.id_b): r.overlap_seconds for r in ops.berth_overlaps(current).collect()}
    assert pairs == {(1, 3): 7200}
    peaks = {str(r.day): r.peak_vessels for r in ops.max_concurrent_vessels(current).collect()}
    assert peaks == {"2021-01-01": 2, "2021-01-02": 2, "2021-01-31": 1, "2021-02-01": 1}
    occ = {str(r.month_start): (r.occupied_seconds, r.n_calls)
           for r in ops.berth_occupancy(current).collect()}
    assert occ["2021-01-01"] == (5 * 3600 + 12 * 3600, 4)
    assert occ["2021-02-01"] == (12 * 3600, 1)
    queue = {r.IDAtracacao: r.queue_length
             for r in ops.waiting_queue_at_arrival(current).collect()}
    assert queue == {1: 0, 2: 2, 3: 2, 4: 0}
