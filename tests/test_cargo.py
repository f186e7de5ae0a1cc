from __future__ import annotations

import golden
import pytest
from comparing import assert_same_rows, duck
from quayside.jobs import cargo as jobs
from quayside.operators import cargo_reports as ops
from quayside.operators.cargo import current_cargo, enrich_cargo, with_tons

ORACLES = [
    (jobs.cargo_tonnage_monthly, ops.CARGO_TONNAGE_MONTHLY_SQL),
    (jobs.commodity_ranking, ops.COMMODITY_RANKING_SQL),
    (jobs.terminal_throughput_top10, ops.TERMINAL_THROUGHPUT_TOP10_SQL),
    (jobs.origin_destination_flows, ops.ORIGIN_DESTINATION_FLOWS_SQL),
    (jobs.container_teu_by_terminal, ops.CONTAINER_TEU_BY_TERMINAL_SQL),
    (jobs.cargo_per_berthing_stats, ops.CARGO_PER_BERTHING_STATS_SQL),
    (jobs.berth_productivity, ops.BERTH_PRODUCTIVITY_SQL),
    (jobs.terminal_productivity_ranking, ops.TERMINAL_PRODUCTIVITY_RANKING_SQL),
    (jobs.orphan_cargo, ops.ORPHAN_CARGO_SQL),
    (jobs.cargo_year_mismatch, ops.CARGO_YEAR_MISMATCH_SQL),
    (jobs.peso_parse_quality, ops.PESO_PARSE_QUALITY_SQL),
    (jobs.monthly_cargo_report, ops.MONTHLY_CARGO_REPORT_SQL),
    (jobs.ytd_tonnage, ops.YTD_TONNAGE_SQL),
    (jobs.cargo_direction_balance, ops.CARGO_DIRECTION_BALANCE_SQL),
    (jobs.terminal_monthly_summary, ops.TERMINAL_MONTHLY_SUMMARY_SQL),
    (jobs.dropped_cargo_years, ops.DROPPED_CARGO_YEARS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_cargo_reports_match_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01).collect(), duck(sf01).sql(sql).fetchall())


def test_golden_enrichment(spark):
    enriched, dropped = enrich_cargo(golden.cargo(spark), golden.berthings(spark))
    got = {r.IDCarga: (r.Ano_Inicio_Operacao, r.Mes_Inicio_Operacao) for r in enriched.collect()}
    assert got == golden.EXPECTED_ENRICHMENT
    assert [(r.source_year, r.n_rows) for r in dropped.collect()] == [(2022, 1)]


def test_repeated_berthing_multiplies_cargo(spark):
    berthings = golden.berthings(spark)
    doubled = berthings.unionByName(berthings.where("IDAtracacao = 1"))
    enriched, _ = enrich_cargo(golden.cargo(spark), doubled)
    assert enriched.where("IDAtracacao = 1 AND source_year = 2021").count() == 4


def test_tons_parse_and_quantiles(spark):
    tons = with_tons(current_cargo(golden.cargo(spark)))
    got = {r.IDCarga: r.tons for r in tons.collect()}
    assert got[100] == 10.5 and got[102] is None and got[105] == 7.0 and got[103] is None
    quant = {r.CDMercadoria: (r.n_weighed, r.p50_tons)
             for r in ops.tonnage_quantiles_by_commodity(tons).collect()}
    assert quant["0001"] == (5, 3.0)


def test_tonnage_quantiles_rank_bound(spark, sf01):
    rows = jobs.tonnage_quantiles_by_commodity(spark, sf01).collect()
    con = duck(sf01)
    exact = con.sql("""
        WITH t AS (
          SELECT DISTINCT ON (IDCarga) CDMercadoria,
            CASE WHEN regexp_full_match(trim(Peso_Liquido), '[0-9]+(,[0-9]+)?')
                 THEN TRY_CAST(replace(trim(Peso_Liquido), ',', '.') AS DOUBLE) END AS tons
          FROM cargo)
        SELECT CDMercadoria, list(tons ORDER BY tons) FROM t WHERE tons IS NOT NULL
        GROUP BY 1""").fetchall()
    values = dict(exact)
    for r in rows:
        ordered = values[r.CDMercadoria]
        n = len(ordered)
        assert r.n_weighed == n
        for p, got in ((0.5, r.p50_tons), (0.95, r.p95_tons)):
            target = max(1, -(-int(p * n * 1000) // 1000))
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
