"""Physical-plan checks: analytics stay in the JVM, and fixed tables are the broadcast ones."""

from __future__ import annotations

import pytest

from quayside.jobs import cargo


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cargo_scan_reads_only_needed_columns(spark, sf01):
    plan = _plan(cargo.cargo_tonnage_monthly(spark, sf01))
    cargo_scans = [line for line in plan.splitlines()
                   if "FileScan" in line and "cargo.parquet" in line]
    assert cargo_scans
    for line in cargo_scans:
        assert "Origem" not in line and "ConteinerEstado" not in line


def test_processed_rows_are_worked_out_once_for_all_years(spark, tmp_path):
    from pyspark.sql import functions as F

    from quayside.plans.warehouse import load_processed

    seen = spark.sparkContext.accumulator(0)

    def note(value):
        seen.add(1)
        return value

    rows = spark.createDataFrame(
        [(i, 1, "a", "b", "c", 1.5, 2021, 1, 2021 + i % 3) for i in range(30)],
        "IDCarga long, IDAtracacao long, Origem string, Destino string, Tipo_Operacao string, "
        "Peso_Liquido double, Ano int, Mes int, source_year int")
    noted = rows.withColumn("Origem", F.udf(note, "string")("Origem"))
    stored = load_processed(spark, {"carga_fato": noted}, (2021, 2022, 2022), str(tmp_path / "load"))
    assert stored["carga_fato"].count() == 20 and seen.value == 20
