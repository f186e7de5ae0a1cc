"""Queries stay exact on tables with hot keys (made-up skew added to the smallest tables)."""

from __future__ import annotations

import os

import duckdb
import pytest
from comparing import assert_same_rows, duck

from quayside.jobs import cargo, intervals, reports
from quayside.operators import cargo_reports, intervals as interval_sql
from quayside.operators import reports as report_sql

SKEW_SQL = {
    # a third of the calls moved to one terminal, and one row repeated 3,000 times
    "berthings": """
        SELECT * REPLACE (CASE WHEN hash(IDAtracacao) % 3 = 0 THEN 'T00000' ELSE CDTUP END
                          AS CDTUP) FROM src_berthings
        UNION ALL
        SELECT b.* FROM (SELECT * FROM src_berthings ORDER BY IDAtracacao LIMIT 1) b,
          range(3000)""",
    # 5,000 extra lines on one call, 1,000 lines without a call, 2,000 copies of one line
    "cargo": """
        SELECT * FROM src_cargo
        UNION ALL
        SELECT c.* REPLACE (90000000 + r.range AS IDCarga,
                            (SELECT max(IDAtracacao) FROM src_berthings) AS IDAtracacao)
        FROM (SELECT * FROM src_cargo ORDER BY IDCarga LIMIT 1) c, range(5000) r
        UNION ALL
        SELECT c.* REPLACE (95000000 + r.range AS IDCarga, NULL AS IDAtracacao)
        FROM (SELECT * FROM src_cargo ORDER BY IDCarga LIMIT 1) c, range(1000) r
        UNION ALL
        SELECT c.* FROM (SELECT * FROM src_cargo ORDER BY IDCarga DESC LIMIT 1) c, range(2000)""",
}

CHECKS = [
    (reports.monthly_report, report_sql.MONTHLY_REPORT_SQL),
    (reports.rollup_localities, report_sql.ROLLUP_LOCALITIES_SQL),
    (cargo.cargo_tonnage_monthly, cargo_reports.CARGO_TONNAGE_MONTHLY_SQL),
    (cargo.cargo_per_berthing_stats, cargo_reports.CARGO_PER_BERTHING_STATS_SQL),
    (intervals.max_concurrent_vessels, interval_sql.MAX_CONCURRENT_VESSELS_SQL),
    (intervals.waiting_queue_at_arrival, interval_sql.WAITING_QUEUE_AT_ARRIVAL_SQL),
]


@pytest.fixture(scope="module")
def skewed(sf001, scratch):
    folder = os.path.join(scratch, "skewed")
    os.makedirs(folder, exist_ok=True)
    con = duckdb.connect()
    for name in ("berthings", "cargo", "file_lines", "fact_berthings", "terminals", "berths",
                 "commodities"):
        con.sql(f"CREATE VIEW src_{name} AS SELECT * FROM '{sf001}/{name}.parquet'")
        query = SKEW_SQL.get(name, f"SELECT * FROM src_{name}")
        con.sql(f"COPY ({query}) TO '{folder}/{name}.parquet' (FORMAT parquet)")
    return folder


@pytest.mark.parametrize("job,sql", CHECKS, ids=[j.__name__ for j, _ in CHECKS])
def test_exact_under_skew(spark, skewed, job, sql):
    assert_same_rows(job(spark, skewed).collect(), duck(skewed).sql(sql).fetchall())
