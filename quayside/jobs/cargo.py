"""Entry points of the cargo reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs.common import (current_cargo_tons, parsed_current_berthings, raw_berthings,
                                  raw_cargo)
from quayside.functions.text import file_year
from quayside.operators import cargo_reports as ops
from quayside.operators import imputation, voyages
from quayside.operators.cargo import current_cargo, enrich_cargo
from quayside.sources.tables import read_table


def cargo_tonnage_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly tons by direction and cargo nature, dated by operation start."""
    return ops.cargo_tonnage_monthly(current_cargo_tons(spark, tables_dir, "Sentido",
                                                        "Natureza_da_Carga"),
                                     parsed_current_berthings(spark, tables_dir))


def commodity_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 commodities by tons in each operation year."""
    return ops.commodity_ranking(current_cargo_tons(spark, tables_dir, "CDMercadoria"),
                                 parsed_current_berthings(spark, tables_dir),
                                 read_table(spark, tables_dir, "commodities"))


def terminal_throughput_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 10 terminals by tons in each operation year."""
    return ops.terminal_throughput_top10(current_cargo_tons(spark, tables_dir, "TEU"),
                                         parsed_current_berthings(spark, tables_dir))


def origin_destination_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly tons and lines between each origin and destination."""
    return ops.origin_destination_flows(current_cargo_tons(spark, tables_dir, "Origem", "Destino"),
                                        parsed_current_berthings(spark, tables_dir))


def container_teu_by_terminal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly full and empty container volume per terminal."""
    return ops.container_teu_by_terminal(current_cargo_tons(spark, tables_dir, "ConteinerEstado",
                                                            "TEU", "QTCarga"),
                                         parsed_current_berthings(spark, tables_dir))


def cargo_per_berthing_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, tons and commodities per port call id."""
    return ops.cargo_per_berthing_stats(current_cargo_tons(spark, tables_dir, "CDMercadoria"),
                                        raw_berthings(spark, tables_dir))


def berth_productivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tons per operating hour for each port call."""
    return ops.berth_productivity(current_cargo_tons(spark, tables_dir),
                                  parsed_current_berthings(spark, tables_dir)
                                  ).drop("Data_Inicio_Operacao")


def terminal_productivity_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminals ranked each year by tons per operating hour."""
    productivity = ops.berth_productivity(current_cargo_tons(spark, tables_dir),
                                          parsed_current_berthings(spark, tables_dir))
    return ops.terminal_productivity_ranking(productivity)


def orphan_cargo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cargo lines that cannot be tied to any berthing."""
    return ops.orphan_cargo(current_cargo(
        raw_cargo(spark, tables_dir), "IDAtracacao", "source_file"),
                            raw_berthings(spark, tables_dir))


def cargo_year_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cargo lines whose file year disagrees with their berthing's years."""
    return ops.cargo_year_mismatch(current_cargo(
        raw_cargo(spark, tables_dir), "IDAtracacao", "source_file"),
                                   parsed_current_berthings(spark, tables_dir))


def peso_parse_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net-weight text quality per cargo file year."""
    return ops.peso_parse_quality(raw_cargo(spark, tables_dir))


def monthly_cargo_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly tons for Ceará, Nordeste and Brasil against the same month of 2021."""
    return ops.monthly_cargo_report(current_cargo_tons(spark, tables_dir),
                                    parsed_current_berthings(spark, tables_dir))


def ytd_tonnage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly and year-to-date tons per state."""
    return ops.ytd_tonnage(current_cargo_tons(spark, tables_dir),
                           parsed_current_berthings(spark, tables_dir))


def cargo_direction_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded against unloaded tons per terminal and operation year."""
    return ops.cargo_direction_balance(current_cargo_tons(spark, tables_dir, "Sentido"),
                                       parsed_current_berthings(spark, tables_dir))


def tonnage_quantiles_by_commodity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of line tons per commodity."""
    return ops.tonnage_quantiles_by_commodity(
        current_cargo_tons(spark, tables_dir, "CDMercadoria"))


def terminal_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, waits, time at berth, tons and TEU per terminal and berthing month."""
    return ops.terminal_monthly_summary(current_cargo_tons(spark, tables_dir, "TEU"),
                                        parsed_current_berthings(spark, tables_dir))


def dropped_cargo_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cargo file years left out of enrichment because no berthing row has that file year."""
    _, dropped = enrich_cargo(raw_cargo(spark, tables_dir), raw_berthings(spark, tables_dir))
    return dropped.select(F.col("source_year").cast("int"), F.col("n_rows").cast("bigint"))


def cabotage_voyages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coastal cargo from its loading call to the vessel's next call at the destination."""
    return voyages.cabotage_voyages(
        current_cargo_tons(spark, tables_dir, "Destino", "Sentido", "Tipo_Operacao_da_Carga"),
        parsed_current_berthings(spark, tables_dir))


def impute_cargo_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated tons for lines without a weight, tested on the lines of 2023."""
    lines = current_cargo_tons(spark, tables_dir, "CDMercadoria", "Natureza_da_Carga",
                               "ConteinerEstado", "TEU", "source_file")
    return imputation.impute_cargo_weight(
        lines.withColumn("source_year", file_year("source_file")))
