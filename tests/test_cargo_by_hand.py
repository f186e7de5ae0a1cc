"""Cargo reports on the hand-made tables, with results worked out by hand.

Operations began in 2021-03 (call 1), 2022-01 (call 3) and 2023-03 (call 6); call 4 has no valid
start, call 999 does not exist and line 105 names no call.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import golden
from quayside.operators import cargo_reports as ops
from quayside.operators.berthings import current_berthings, parse_berthings
from quayside.operators.cargo import current_cargo, with_tons


@pytest.fixture(scope="module")
def lines(spark):
    cargo = golden.cargo(spark)
    return with_tons(current_cargo(cargo.unionByName(cargo.where("IDCarga = 100")))).withColumn(
        "Natureza_da_Carga", F.lit("Geral"))


@pytest.fixture(scope="module")
def calls(spark):
    return parse_berthings(current_berthings(golden.berthings(spark)))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _same(df, *rows):
    assert _rows(df) == sorted(rows, key=repr)


def test_monthly_tonnage(lines, calls):
    _same(ops.cargo_tonnage_monthly(lines, calls),
          (2021, 3, "Embarcados", "Geral", 3, 3, 15.5),
          (2022, 1, "Desembarcados", "Geral", 1, 0, 0.0),
          (2023, 3, "Desembarcados", "Geral", 1, 1, 4.0),
          (2023, 3, "Embarcados", "Geral", 1, 1, 1.25),
          (None, None, "Desembarcados", "Geral", 1, 0, 0.0),
          (None, None, "Embarcados", "Geral", 2, 2, 7.0))


def test_flows(lines, calls):
    _same(ops.origin_destination_flows(lines, calls),
          (2021, "T00001", "X0001", 3, 15.5), (2022, "T00002", "T00001", 1, 0.0),
          (2023, "T00001", "X0001", 1, 4.0), (2023, "T00001", "X0003", 1, 1.25),
          (None, "T00002", "X0002", 2, 0.0), (None, "T00003", "X0003", 1, 7.0))


def test_commodity_ranking(spark, lines, calls):
    names = spark.createDataFrame([("0001", "Soja")], "CDMercadoria string, Descricao string")
    _same(ops.commodity_ranking(lines, calls, names),
          (2021, 1, "0001", "Soja", 15.5, 3, 1.0), (2022, 1, "0002", None, 0.0, 1, None),
          (2023, 1, "0001", "Soja", 5.25, 2, 1.0))


def test_cargo_per_call(spark, lines):
    _same(ops.cargo_per_berthing_stats(lines, golden.berthings(spark)),
          (1, 3, 3, 15.5, 1, True), (3, 1, 0, 0.0, 1, True), (4, 1, 0, 0.0, 1, True),
          (6, 2, 2, 5.25, 1, True), (999, 1, 1, 0.0, 1, False))


def test_tons_per_hour(lines, calls):
    found = ops.berth_productivity(lines, calls).drop("Data_Inicio_Operacao")
    _same(found, (1, "T00001", "B000001", 15.5, 25 * 3600, 0.62),
          (6, "T00001", "B000001", 5.25, 3 * 3600, 1.75))


def test_lines_without_a_call(spark, lines):
    _same(ops.orphan_cargo(lines, golden.berthings(spark)).select("IDCarga", "reason"),
          (104, "no_berthing"), (105, "null_id"))


def test_lines_in_the_wrong_year(lines, calls):
    _same(ops.cargo_year_mismatch(lines, calls),
          (102, 3, 2021, 2021, 2022), (106, 6, 2021, 2023, 2023), (200, 1, 2022, 2021, 2021))


def test_weight_texts(spark):
    _same(ops.peso_parse_quality(golden.cargo(spark)),
          (2021, 7, 1, 5, 1, 1), (2022, 1, 0, 1, 0, 0), (2023, 1, 0, 1, 0, 0))
