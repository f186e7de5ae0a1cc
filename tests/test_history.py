"""Restatements, voyages, weight estimates and the scheduled run."""

from __future__ import annotations

import pytest
from comparing import assert_same_rows, duck
from pyspark.sql import functions as F

import golden
from quayside.jobs import berthing_stats, cargo, reports
from quayside.operators.imputation import impute_cargo_weight
from quayside.operators.restatement import RESTATEMENT_REPORT_SQL, restatement_report
from quayside.operators.voyages import CABOTAGE_VOYAGES_SQL, cabotage_voyages
from quayside.plans import scheduled
from quayside.sources.tables import read_table


@pytest.mark.parametrize("job,sql", [
    (berthing_stats.restatement_report, RESTATEMENT_REPORT_SQL),
    (cargo.cabotage_voyages, CABOTAGE_VOYAGES_SQL)], ids=["restatement", "voyages"])
def test_history_matches_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01).collect(), duck(sf01).sql(sql).fetchall())


def test_a_revision_moves_a_call_between_months(spark):
    # A made-up call: berthed in March by the 2021 file, in April by the 2022 file.
    def row(month, file_year):
        return (1, "T1", "B1", f"01/{month}/2021 00:00:00", f"01/{month}/2021 01:00:00", None, None,
                None, "Sul", "Paraná", "Sul", f"{file_year}Atracacao.txt")

    raw = spark.createDataFrame([row("03", 2021), row("03", 2021), row("04", 2022)],
                                golden.berthings(spark).schema)
    assert sorted(tuple(r) for r in restatement_report(raw).collect()) == [
        ("Sul", 2021, 3, 1, 0, 3600.0, None), ("Sul", 2021, 4, 0, 1, None, 3600.0)]


def test_next_call_at_the_destination(spark):
    # Made-up calls of one vessel; the loading call 1 has its times out of order.
    calls = spark.createDataFrame(
        [(1, "A", "2021-01-05", "2021-01-02"), (2, "B", "2021-01-02", "2021-01-03"),
         (3, "B", "2021-01-02", None), (4, "A", "2021-01-09", None)],
        "IDAtracacao bigint, CDTUP string, a string, d string").select(
            "IDAtracacao", "CDTUP", F.lit("1234567").alias("No_do_IMO"),
            F.col("a").cast("timestamp_ntz").alias("Data_Chegada"),
            F.col("d").cast("timestamp_ntz").alias("Data_Desatracacao"))
    lines = spark.createDataFrame(
        [(1, 1, "B", 2.0), (2, 1, "B", None), (3, 1, "A", 1.0), (4, 1, "C", 1.0), (5, 3, "A", 1.0)],
        "IDCarga bigint, IDAtracacao bigint, Destino string, tons double").select(
            "*", F.lit("Cabotagem").alias("Tipo_Operacao_da_Carga"),
            F.lit("Embarcados").alias("Sentido"))
    day = 86400
    assert sorted(tuple(r) for r in cabotage_voyages(lines, calls).collect()) == [
        (1, "A", "1234567", "A", 1, 1.0, 4, 7 * day), (1, "B", "1234567", "A", 2, 2.0, 2, 0),
        (1, "C", "1234567", "A", 1, 1.0, None, None)]


def test_estimated_weights_beat_the_commodity_median(spark, sf01):
    found = cargo.impute_cargo_weight(spark, sf01).cache()
    assert found.where("estimated_tons IS NULL OR estimated_tons < 0").count() == 0
    assert found.count() == found.select("IDCarga").distinct().count()
    baseline = duck(sf01).sql("""
        WITH t AS (SELECT DISTINCT IDCarga, CDMercadoria AS m, source_file[1:4] AS y,
          CASE WHEN regexp_full_match(trim(Peso_Liquido), '[0-9]+(,[0-9]+)?')
          THEN CAST(replace(trim(Peso_Liquido), ',', '.') AS DOUBLE) END AS t FROM cargo),
        k AS (SELECT * FROM t WHERE y IN ('2021', '2022') AND t IS NOT NULL)
        SELECT avg(abs(t.t - coalesce(g.v, (SELECT median(t) FROM k)))) FROM t
        LEFT JOIN (SELECT m, median(t) AS v FROM k GROUP BY m) g USING (m)
        WHERE y = '2023' AND t.t IS NOT NULL""").fetchall()[0][0]
    error = found.agg(F.avg(F.abs(F.col("tons") - F.col("estimated_tons")))).first()[0]
    assert error < baseline


def test_estimates_without_any_weight(spark):
    lines = spark.createDataFrame(
        [(1, None, None, None, None, None, 2021)],
        "IDCarga bigint, CDMercadoria string, Natureza_da_Carga string, ConteinerEstado string, "
        "TEU int, tons double, source_year int")
    assert [tuple(r) for r in impute_cargo_weight(lines).collect()] == [(1, None, 0.0)]


def test_scheduled_run_leaves_the_same_state_twice(spark, data_root, scratch):
    lines = read_table(spark, f"{data_root}/sf0.001", "file_lines")
    places = [f"{scratch}/scheduled/{name}" for name in ("out", "lake", "warehouse", "steps")]
    tables = {"atracacao_fato": "scheduled_calls", "carga_fato": "scheduled_cargo"}
    states = []
    for _ in range(2):
        report = scheduled.scheduled_run(spark, lines, *places, tables)
        states.append([sorted(map(repr, df.collect())) for df in (
            report, *map(spark.table, tables.values()))])
        assert report.dtypes == reports.monthly_report(spark, f"{data_root}/sf0.001").dtypes
    assert states[0] == states[1] and all(states[0])
    for name, key in (("scheduled_calls", "IDAtracacao"), ("scheduled_cargo", "IDCarga")):
        assert spark.table(name).count() == spark.table(name).select(key).distinct().count()
    outcomes = spark.read.parquet(places[3]).groupBy("step", "outcome").count().collect()
    assert sorted(map(tuple, outcomes)) == [
        ("publish", "succeeded", 2), ("refresh", "succeeded", 2), ("warehouse", "succeeded", 2)]


def test_a_failed_step_ends_the_run(spark, data_root, scratch, monkeypatch):
    def fail(*_):
        raise RuntimeError("no lake")

    monkeypatch.setattr(scheduled, "publish_to_lake", fail)
    lines = read_table(spark, f"{data_root}/sf0.001", "file_lines")
    places = [f"{scratch}/failing/{name}" for name in ("out", "lake", "warehouse", "steps")]
    with pytest.raises(RuntimeError, match="no lake"):
        scheduled.scheduled_run(spark, lines, *places, {"atracacao_fato": "x", "carga_fato": "y"})
    assert sorted((r.step, r.outcome) for r in spark.read.parquet(places[3]).collect()) == [
        ("publish", "failed"), ("refresh", "succeeded")]
