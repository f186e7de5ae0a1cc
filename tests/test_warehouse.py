from __future__ import annotations

import pytest
from comparing import assert_same_rows, duck

from quayside.jobs import warehouse as jobs
from quayside.operators import warehouse as ops
from quayside.plans import warehouse as plan

ORACLES = [
    (jobs.conform_to_fact, ops.CONFORM_TO_FACT_SQL),
    (jobs.check_primary_key, ops.CHECK_PRIMARY_KEY_SQL),
    (jobs.check_column_types, ops.CHECK_COLUMN_TYPES_SQL),
    (jobs.merge_fact_berthings, ops.MERGE_FACT_BERTHINGS_SQL),
    (jobs.fact_drift_report, ops.FACT_DRIFT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
def test_warehouse_queries_match_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01).collect(), duck(sf01).sql(sql).fetchall())


def test_merge_is_idempotent(spark, sf01):
    merged = jobs.merge_fact_berthings(spark, sf01)
    source = jobs._current_2021(spark, sf01)
    again = ops.merge_fact_berthings(source, merged.drop("merge_action"))
    actions = {r.merge_action for r in again.select("merge_action").distinct().collect()}
    assert actions <= {"unchanged", "kept"}
    assert again.drop("merge_action").exceptAll(merged.drop("merge_action")).count() == 0


def test_published_version_is_visible_through_the_table(spark, scratch):
    first = spark.createDataFrame([(1, "a")], "IDAtracacao bigint, CDTUP string")
    second = spark.createDataFrame([(1, "b"), (2, "c")], "IDAtracacao bigint, CDTUP string")
    plan.publish_version(spark, first, "fact_probe", f"{scratch}/fact_probe")
    assert spark.table("fact_probe").count() == 1
    plan.publish_version(spark, second, "fact_probe", f"{scratch}/fact_probe")
    assert sorted(r.CDTUP for r in spark.table("fact_probe").collect()) == ["b", "c"]


def _lines(spark, files):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    return df.selectExpr("*", "timestamp_ntz'2024-01-15 00:00:00' AS received_at")


BERTHING_HEADER = ("IDAtracacao,Tipo_Navegacao,CDTUP,IDBerco,Berco,Porto,Apelido,"
                   "Complexo_Portuario,Tipo_Autoridade_Portuaria,Data_Atracacao,Data_Chegada,"
                   "Data_Desatracacao,Ano,Mes")


def test_warehouse_load_refuses_bad_batches_only(spark, scratch):
    # Made-up loader files: the berthing batch repeats a key and holds a 3000000000 id.
    files = {
        "x/a/2021Atracacao.csv": [
            BERTHING_HEADER,
            "1,Cabotagem,T1,B1,\"Cais 1, norte\",P,A,C,NA,2021-01-01,2021-01-01,2021-01-02,2021,1",
            "1,Cabotagem,T1,B1,Cais,P,A,C,null,2021-01-01,NaN,2021-01-02,2021,1",
            "3000000000,Cabotagem,T1,B1,Cais,P,A,C,,2021-01-01,2021-01-01,2021-01-02,2021,1",
        ],
        "x/a/2021Carga.csv": [
            "IDCarga,IDAtracacao,Origem,Destino,Tipo_Operacao,Peso_Liquido,Ano,Mes",
            "10,1,T1,X0001,Cabotagem,12.5,2021,1",
            "11,NA,T1,X0001,Cabotagem,,2021,1",
        ],
    }
    existing = spark.createDataFrame([(99,)], "IDAtracacao bigint")
    report, audit = plan.warehouse_load(spark, _lines(spark, files), existing,
                                        f"{scratch}/load-1")
    got = {r.target: (r.status, r.n_rows, r.n_violating_rows, r.n_loaded)
           for r in report.collect()}
    assert got == {"atracacao_fato": ("refused", 3, 3, 0), "carga_fato": ("loaded", 2, 0, 2)}
    assert {(r.target, r.stage, r.status, r.error_kind) for r in audit.collect()} == {
        ("atracacao_fato", "insert", "failed", "violations"),
        ("carga_fato", "insert", "succeeded", None)}
    loaded = spark.read.parquet(f"{scratch}/load-1/facts/carga_fato")
    assert sorted((r.IDCarga, r.Peso_Liquido) for r in loaded.collect()) == [(10, 12.5),
                                                                          (11, None)]


def test_second_load_of_a_batch_is_refused(spark, scratch):
    # Made-up loader files, valid on their own.
    files = {"x/a/2022Carga.csv": ["IDCarga,IDAtracacao,Origem,Destino,Tipo_Operacao,"
                                   "Peso_Liquido,Ano,Mes", "10,1,T1,X0001,Cabotagem,1.5,2022,1"],
             "x/a/2022Atracacao.csv": [BERTHING_HEADER, "7,Cabotagem,T1,B1,Cais,P,A,C,D,"
                                       "2022-01-01,2022-01-01,2022-01-02,2022,1"]}
    none = spark.createDataFrame([], "IDAtracacao bigint")
    reports = [plan.warehouse_load(spark, _lines(spark, files), none, f"{scratch}/load-twice",
                                   year=2022)[0].collect() for _ in range(2)]
    assert [[(r.status, r.n_loaded) for r in report] for report in reports] == [
        [("loaded", 1), ("loaded", 1)], [("refused", 0), ("refused", 0)]]
    for table, key in (("atracacao_fato", 7), ("carga_fato", 10)):
        assert spark.read.parquet(f"{scratch}/load-twice/facts/{table}").count() == 1
        keys = spark.read.parquet(f"{scratch}/load-twice/violations/{table}/*/keys").collect()
        assert [(r[0], r.violation, r.n_rows) for r in keys] == [(key, "loaded", 1)]


def test_refused_batch_keeps_its_violations(spark, scratch):
    # A made-up batch with a repeated key, an over-long text and a date that does not exist.
    row = "5,{},T1,B1,Cais,P,A,C,D,{},2021-01-01,2021-01-02,2021,1"
    files = {"x/a/2021Atracacao.csv": [BERTHING_HEADER, row.format("x" * 101, "2021-02-30"),
                                       row.format("x", "2021-01-01")]}
    plan.warehouse_load(spark, _lines(spark, files), spark.createDataFrame(
        [], "IDAtracacao bigint"), f"{scratch}/load-bad")
    stored = f"{scratch}/load-bad/violations/atracacao_fato/*"
    assert [tuple(r) for r in spark.read.parquet(f"{stored}/keys").collect()] == [
        (5, "repeated", 2)]
    assert sorted(tuple(r) for r in spark.read.parquet(f"{stored}/types").collect()) == [
        ("Data_Atracacao", "not_convertible", 1), ("Tipo_Navegacao", "too_long", 1)]


def test_processed_years_load_once(spark, data_root):
    sf = f"{data_root}/sf0.001"
    once = jobs.load_processed_years(spark, sf, (2021, 2022, 2023)).collect()
    twice = jobs.load_processed_years(spark, sf).collect()
    assert sorted(map(repr, once)) == sorted(map(repr, twice))
    calls = jobs.conform_to_fact(spark, sf).count()
    assert sum(r.n_rows for r in once if r.target == "atracacao_fato") == calls


def test_merged_facts_have_one_stable_table(spark, data_root):
    for _ in range(2):
        merged = jobs.merge_fact_berthings(spark, f"{data_root}/sf0.001")
        table = spark.table(jobs.MERGED_FACT_TABLE)
        assert sorted(map(repr, table.collect())) == sorted(
            map(repr, merged.drop("merge_action").collect()))


def test_missing_loader_file_is_a_failed_download(spark, scratch):
    files = {"x/a/2021Carga.csv": ["IDCarga,IDAtracacao,Origem,Destino,Tipo_Operacao,"
                                   "Peso_Liquido,Ano,Mes", "10,1,T1,X0001,Cabotagem,1.5,2021,1"]}
    _, audit = plan.warehouse_load(spark, _lines(spark, files),
                                   spark.createDataFrame([(99,)], "IDAtracacao bigint"),
                                   f"{scratch}/load-2")
    rows = {r.target: (r.stage, r.status, r.n_rows, r.error_kind) for r in audit.collect()}
    assert rows["atracacao_fato"] == ("download", "failed", 0, "missing_file")
    assert rows["carga_fato"] == ("insert", "succeeded", 1, None)


def test_fact_tables_are_declared_with_their_types(spark, scratch):
    names = plan.create_fact_tables(spark, f"{scratch}/facts-declared", prefix="probe_")
    assert names == ["probe_atracacao_fato", "probe_carga_fato"]
    fields = {f.name: f.dataType.simpleString() for f in spark.table(names[1]).schema.fields}
    assert fields["Peso_Liquido"] == "double" and fields["IDCarga"] == "int"
    spark.sql("INSERT INTO probe_carga_fato VALUES (1, 2, 'T1', 'X0001', 'Cabotagem', 1.5, 2021, 1)")
    try:
        spark.sql(f"INSERT INTO probe_carga_fato VALUES (2, 2, '{'x' * 101}', 'X0001', "
                  "'Cabotagem', 1.5, 2021, 1)")
        raise AssertionError("a 101-character text was accepted")
    except Exception as error:
        assert "101" in str(error) or "length" in str(error).lower()
    assert spark.table(names[1]).count() == 1


@pytest.mark.parametrize("job,sql", [(jobs.warehouse_load, jobs.WAREHOUSE_LOAD_SQL),
                                     (jobs.load_audit, jobs.LOAD_AUDIT_SQL)],
                         ids=["warehouse_load", "load_audit"])
def test_loads_match_sql(spark, sf01, job, sql):
    assert_same_rows(job(spark, sf01).collect(), duck(sf01).sql(sql).fetchall())
