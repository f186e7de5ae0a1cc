from __future__ import annotations

import os
import golden
from comparing import assert_same_rows, duck

from quayside.jobs import reports as jobs
from quayside.operators import reports
from quayside.operators.berthings import (DURATION_NAMES, current_berthings, parse_berthings,
                                          process_berthings)


def test_golden_durations(spark):
    rows = process_berthings(golden.berthings(spark)).collect()
    assert len(rows) == len(golden.BERTHING_ROWS)
    for row in rows:
        got = tuple(row[n] for n in DURATION_NAMES)
        assert got == golden.EXPECTED_DURATIONS[row["IDAtracacao"]], row["IDAtracacao"]


def test_golden_reports(spark):
    current = parse_berthings(current_berthings(golden.berthings(spark)))
    same_month = {(r.Localidade, r.Ano, r.Mes): r for r in reports.monthly_report(current).collect()}
    literal = {(r.Localidade, r.Ano, r.Mes): r
               for r in reports.monthly_report_literal(current).collect()}
    assert set(same_month) == set(golden.EXPECTED_REPORT) == set(literal)
    for key, (n, lit_var, var, wait, stay) in golden.EXPECTED_REPORT.items():
        row = same_month[key]
        assert (row.Numero_Atracoes, row.Variacao_Numero_Atracacao) == (n, var)
        assert (row.Tempo_Espera_Medio, row.Tempo_Atracado_Medio) == (wait, stay)
        assert literal[key].Variacao_Numero_Atracacao == lit_var


def test_report_is_sorted(spark, sf01):
    rows = jobs.monthly_report(spark, sf01).collect()
    keys = [(r.Localidade, r.Ano, r.Mes) for r in rows]
    assert keys == sorted(keys)
    assert all(r.Variacao_Numero_Atracacao == 0 for r in rows if r.Ano == 2021)


def test_reports_match_sql(spark, sf01):
    con = duck(sf01)
    for job, sql in [(jobs.monthly_report, reports.MONTHLY_REPORT_SQL),
                     (jobs.monthly_report_literal, reports.MONTHLY_REPORT_LITERAL_SQL),
                     (jobs.rollup_monthly_report, reports.ROLLUP_MONTHLY_REPORT_SQL),
                     (jobs.rollup_localities, reports.ROLLUP_LOCALITIES_SQL)]:
        assert_same_rows(job(spark, sf01).collect(), con.sql(sql).fetchall())


def test_rollup_localities_levels(spark):
    current = parse_berthings(current_berthings(golden.berthings(spark)))
    rows = {(r.level, r.Localidade, r.Ano, r.Mes): r.Numero_Atracoes
            for r in reports.rollup_localities(current).collect()}
    assert rows[("country", "Brasil", 2021, 3)] == 2
    assert rows[("country", "Brasil", 2021, 6)] == 2
    assert rows[("region", "Nordeste", 2023, 3)] == 2
    assert rows[("state", "Ceará", 2023, 3)] == 2
    assert ("state", None, 2021, 6) not in rows


def test_projected_current_berthings_equal_whole_rows(spark, data_root):
    from quayside.operators.berthings import ANALYSIS_COLUMNS, current_berthings_projected
    from quayside.sources.tables import read_table
    for folder in ("odd", "sf0.01"):
        raw = read_table(spark, f"{data_root}/{folder}", "berthings")
        narrow = current_berthings_projected(raw, ANALYSIS_COLUMNS)
        whole = current_berthings(raw).select(*ANALYSIS_COLUMNS)
        assert narrow.exceptAll(whole).count() == 0 and whole.exceptAll(narrow).count() == 0


def test_projected_current_berthings_resolve_ties_by_whole_row(spark):
    # Made-up versions of one call: same year and unberthing, different berth and remark.
    rows = [(1, "B1", "z", "01/01/2021 00:00:00", "2021Atracacao.txt"),
            (1, "B2", "a", "01/01/2021 00:00:00", "2021Atracacao.txt")]
    raw = spark.createDataFrame(rows, "IDAtracacao bigint, IDBerco string, Remark string, "
                                      "Data_Desatracacao string, source_file string")
    from quayside.operators.berthings import current_berthings_projected
    got = current_berthings_projected(raw, ["IDAtracacao", "IDBerco"]).collect()
    want = current_berthings(raw).select("IDAtracacao", "IDBerco").collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want] == [(1, "B2")]


def test_current_berthings_are_reused_only_for_unchanged_tables(spark, sf001, scratch):
    import shutil

    import pyarrow.parquet as pq

    from quayside.jobs.common import parsed_current_berthings
    folder = f"{scratch}/reuse"
    shutil.copytree(sf001, folder, copy_function=shutil.copyfile)
    os.chmod(folder, 0o755)  # copytree keeps the modes of read-only folders
    first = parsed_current_berthings(spark, folder)
    assert parsed_current_berthings(spark, folder) is first
    table = pq.read_table(f"{folder}/berthings.parquet")
    pq.write_table(table.slice(0, 50), f"{folder}/berthings.parquet")
    changed = parsed_current_berthings(spark, folder)
    assert changed is not first
    assert changed.count() < first.count()
