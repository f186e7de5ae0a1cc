"""Entry points of the publishing jobs: named files, lake copies and refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.common import raw_berthings, raw_cargo
from quayside.operators.berthings import process_berthings
from quayside.operators.cargo import enrich_cargo
from quayside.jobs.files import READ_BERTHING_FILES_SQL, READ_CARGO_FILES_SQL
from quayside.operators.sql_views import ENRICHED_CARGO_SQL
from quayside.plans import refresh, scheduled, sinks
from quayside.plans.change_log import apply_deliveries, change_log
from quayside.plans.line_trace import line_fates
from quayside.plans.warehouse import FACT_TABLE_COLUMNS
from quayside.session import run_location
from quayside.sources.tables import read_table


def _processed(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    berthings = raw_berthings(spark, tables_dir)
    enriched, _ = enrich_cargo(raw_cargo(spark, tables_dir), berthings)
    return {"Atracacao": process_berthings(berthings), "Carga": enriched}


def export_named_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Parquet file per dataset and file year at KEY/KEY_data.parquet."""
    out = run_location(spark, "named-files")
    return sinks.export_named_files(spark, _processed(spark, tables_dir), out)


def publish_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store processed data by year, then copy 2021-2023 of both datasets to the lake."""
    out = run_location(spark, "publish")
    locations = {}
    for name, df in _processed(spark, tables_dir).items():
        df.write.partitionBy("source_year").parquet(f"{out}/processed/{name}")
        locations[name] = f"{out}/processed/{name}"
    return sinks.publish_to_lake(spark, locations, f"{out}/lake")


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files to both processed datasets and the lake, every delivered year."""
    out = run_location(spark, "full-refresh")
    return refresh.full_refresh(spark, read_table(spark, tables_dir, "file_lines"),
                                f"{out}/processed", lake=f"{out}/lake")


def _run_all(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict[str, str]]:
    """A scheduled run into new locations: its report and the names of its warehouse tables."""
    out = run_location(spark, "scheduled")
    tables = {name: f"{name}_{out[-12:]}" for name in FACT_TABLE_COLUMNS}
    return scheduled.scheduled_run(spark, read_table(spark, tables_dir, "file_lines"),
                                   f"{out}/processed", f"{out}/lake", f"{out}/warehouse",
                                   f"{out}/steps", tables), tables


def scheduled_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled run into new locations; returns the monthly report on the delivered calls."""
    return _run_all(spark, tables_dir)[0]


def trace_delivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every delivered data line in a scheduled run.

    The run fails if its warehouse tables do not hold exactly the lines counted as stored."""
    _, tables = _run_all(spark, tables_dir)
    stored = {"Atracacao": spark.table(tables["atracacao_fato"]), "Carga": spark.table(tables["carga_fato"])}
    fates, differences = line_fates(read_table(spark, tables_dir, "file_lines"), stored)
    wrong = differences.groupBy("dataset", "found_in").count().collect()
    if wrong:
        raise ValueError("lines and warehouse differ: " + ", ".join(
            f"{r['count']} ids of {r.dataset} only in the {r.found_in}" for r in wrong))
    return fates


_PROCESSED_COUNTS_SQL = "WITH " + ENRICHED_CARGO_SQL.lstrip() + """,
counts AS (
  SELECT 'Atracacao' AS dataset,
    CAST(regexp_extract(source_file, '([0-9]{4})', 1) AS INTEGER) AS source_year,
    count(*) AS n_rows
  FROM berthings GROUP BY ALL
  UNION ALL
  SELECT 'Carga', source_year, count(*) FROM enriched_cargo GROUP BY ALL
)"""

# One file per dataset and file year, with its rows.
EXPORT_NAMED_FILES_SQL = _PROCESSED_COUNTS_SQL + """
SELECT dataset, source_year,
  CAST(source_year AS VARCHAR) || dataset || '/' || CAST(source_year AS VARCHAR) || dataset
    || '_data.parquet' AS relative_path, n_rows
FROM counts WHERE source_year IS NOT NULL"""

# Rows copied to the lake per dataset and listed year, missing years reported.
PUBLISH_TO_LAKE_SQL = _PROCESSED_COUNTS_SQL + """
SELECT d.dataset, y.source_year,
  CASE WHEN c.n_rows IS NULL THEN 'missing' ELSE 'ok' END AS status,
  coalesce(c.n_rows, 0) AS n_rows
FROM (VALUES ('Atracacao'), ('Carga')) d(dataset)
CROSS JOIN (VALUES (2021), (2022), (2023)) y(source_year)
LEFT JOIN counts c ON c.dataset = d.dataset AND c.source_year = y.source_year"""

# Rows and distinct berthing ids written per dataset and year by a full refresh.
FULL_REFRESH_SQL = f"""
WITH b AS ({READ_BERTHING_FILES_SQL}),
c AS ({READ_CARGO_FILES_SQL}),
berthing_years AS (
  SELECT DISTINCT CAST(substr(regexp_extract(path, '([^/]*)$', 1), 1, 4) AS INTEGER)
    AS source_year
  FROM file_lines
  WHERE regexp_full_match(regexp_extract(path, '([^/]*)$', 1), '202[0-9]Atracacao\\.txt')
),
enriched AS (
  SELECT c.IDAtracacao, c.source_year FROM c
  LEFT JOIN b ON b.IDAtracacao = c.IDAtracacao AND b.source_year = c.source_year
  WHERE c.source_year IN (SELECT source_year FROM berthing_years)
)
SELECT 'Atracacao' AS dataset, source_year, count(*) AS n_rows,
  count(DISTINCT IDAtracacao) AS n_ids
FROM b GROUP BY source_year
UNION ALL
SELECT 'Carga', source_year, count(*), count(DISTINCT IDAtracacao) FROM enriched
GROUP BY source_year"""


def report_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change that a delivered berthing file made to the monthly figures."""
    location = run_location(spark, "change-log")
    apply_deliveries(spark, read_table(spark, tables_dir, "file_lines"), location)
    return change_log(spark, location)
