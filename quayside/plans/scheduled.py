"""One scheduled run: delivered files to processed data, lake, warehouse tables and report."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.berthings import current_berthings, parse_berthings
from quayside.operators.cargo import with_tons
from quayside.operators.reports import monthly_report
from quayside.operators.sql_views import BERTHING_EXPORT_COLUMNS
from quayside.operators.warehouse import cargo_facts, conform_to_fact
from quayside.plans.refresh import DATASETS, full_refresh
from quayside.plans.sinks import publish_to_lake
from quayside.plans.warehouse import fit_text, publish_version
from quayside.sources.deliveries import (discover_files, read_berthing_files, read_cargo_files,
                                         with_columns)

CARGO_FACT_SOURCES = ["IDAtracacao", "Origem", "Destino", "Tipo_Operacao_da_Carga",
                      "Peso_Liquido", "source_file"]


def is_warehouse_id(column: str) -> Column:
    """Whether a value is a whole number of 32 bits, as the keys of the warehouse tables are."""
    return F.col(column).try_cast("int").isNotNull()


def delivered_calls(file_lines: DataFrame) -> DataFrame:
    """The current port calls among all delivered berthing files, as exported. Rows without an id
    that the warehouse can hold are left out."""
    rows, _ = read_berthing_files(file_lines)
    exported = with_columns(rows, BERTHING_EXPORT_COLUMNS, {"IDAtracacao": "bigint"})
    return current_berthings(exported.where(is_warehouse_id("IDAtracacao")))


def delivered_cargo(file_lines: DataFrame) -> DataFrame:
    """One line per delivered cargo id whose file year has a berthing file: of the latest year, and
    the greatest of several different ones."""
    rows, _ = read_cargo_files(file_lines)
    years = (discover_files(file_lines).where(F.col("dataset") == "Atracacao")
             .select("source_year").distinct())
    lines = with_columns(rows.join(years, "source_year", "left_semi"),
                         ["IDCarga", *CARGO_FACT_SOURCES], {"IDCarga": "bigint",
                                                            "IDAtracacao": "bigint"})
    latest = (lines.where(is_warehouse_id("IDCarga")).groupBy("IDCarga")
              .agg(F.max(F.struct("source_file", *CARGO_FACT_SOURCES[:-1])).alias("line")))
    return with_tons(latest.select("IDCarga", *[f"line.{c}" for c in CARGO_FACT_SOURCES]))


def scheduled_run(spark: SparkSession, file_lines: DataFrame, output: str, lake: str,
                  warehouse: str, steps: str, tables: dict[str, str],
                  lake_years: Iterable[int] = (2021, 2022, 2023)) -> DataFrame:
    """Refresh the processed data, publish it, update both warehouse tables and report.

    ``tables`` names the catalog tables of ``atracacao_fato`` and ``carga_fato``; each gets a new
    version below ``warehouse`` and readers see the old or the new one. Every step's outcome is
    added to the table at ``steps``; a failed step ends the run. Running again on the same files
    leaves the same rows everywhere.
    """
    calls = delivered_calls(file_lines).checkpoint()
    parsed = parse_berthings(calls)

    def update_warehouse() -> None:
        starts = parsed.select("IDAtracacao", "Data_Inicio_Operacao")
        facts = {"atracacao_fato": conform_to_fact(calls),
                 "carga_fato": cargo_facts(delivered_cargo(file_lines), starts).drop("source_year")}
        for name, rows in facts.items():
            publish_version(spark, fit_text(rows), tables[name], f"{warehouse}/{name}")

    work: list[tuple[str, Callable]] = [
        ("refresh", lambda: full_refresh(spark, file_lines, output)),
        ("publish", lambda: publish_to_lake(spark, {d: f"{output}/{d}" for d in DATASETS}, lake,
                                            lake_years)),
        ("warehouse", update_warehouse)]
    run = time.time_ns()
    for name, step in work:
        outcome = "failed"
        try:
            step()
            outcome = "succeeded"
        finally:
            spark.createDataFrame([(run, name, outcome)], "run long, step string, outcome string") \
                .write.mode("append").parquet(steps)
    return monthly_report(parsed)
