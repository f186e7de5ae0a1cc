"""Entry points of the warehouse jobs: conforming, load checks, merge, drift and loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import file_year
from quayside.jobs.common import (current_cargo_tons, parsed_current_berthings,
                                  raw_berthings)
from quayside.jobs.files import delimited_fields_sql, unquoted_sql
from quayside.operators import warehouse as ops
from quayside.operators.berthings import current_berthings, with_source_year
from quayside.plans import warehouse as plan
from quayside.session import run_location
from quayside.sources import loader_csv
from quayside.sources.tables import read_table


# The catalog table that always shows the latest merged berthing facts.
MERGED_FACT_TABLE = "fact_berthings_merged"


def _current_2021(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = with_source_year(current_berthings(raw_berthings(spark, tables_dir)))
    return ops.conform_to_fact(current.where(F.col("source_year") == 2021))


def conform_to_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current berthings under the fact table's names, order and types."""
    return ops.conform_to_fact(current_berthings(raw_berthings(spark, tables_dir)))


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2021 export ids that would break the fact key: NULL, repeated or already loaded."""
    batch = raw_berthings(spark, tables_dir).where(file_year("source_file") == 2021)
    return ops.check_primary_key(batch, read_table(spark, tables_dir, "fact_berthings"))


def check_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values of the 2021 batch too long for, or not convertible to, the fact types."""
    batch = raw_berthings(spark, tables_dir).where(file_year("source_file") == 2021)
    return ops.check_column_types(ops.mapped_batch(batch))


def merge_fact_berthings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert current 2021 berthings into the fact table and publish the new version.

    Readers use the catalog table ``MERGED_FACT_TABLE``: they see the state before or after."""
    out = run_location(spark, "fact-merge")
    merged = ops.merge_fact_berthings(_current_2021(spark, tables_dir),
                                      read_table(spark, tables_dir, "fact_berthings"))
    merged.write.parquet(f"{out}/merged")
    stored = spark.read.parquet(f"{out}/merged")
    plan.publish_version(spark, stored.drop("merge_action"), MERGED_FACT_TABLE,
                         f"{out}/fact_berthings")
    return stored


def fact_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows missing on either side or differing from current 2021 berthings."""
    return ops.fact_drift_report(_current_2021(spark, tables_dir),
                                 read_table(spark, tables_dir, "fact_berthings"))


def warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the 2021 loader files into the fact tables, refusing batches with violations."""
    report, _ = plan.warehouse_load(spark, read_table(spark, tables_dir, "file_lines"),
                                    read_table(spark, tables_dir, "fact_berthings"),
                                    run_location(spark, "warehouse-load"))
    return report


def load_processed_years(spark: SparkSession, tables_dir: str,
                         years: tuple[int, ...] = (2021, 2022, 2023, 2022)) -> DataFrame:
    """Load current port calls and cargo of the given file years into new fact tables and count
    what they hold per month. A year named twice is refused the second time."""
    current = with_source_year(current_berthings(raw_berthings(spark, tables_dir)))
    starts = parsed_current_berthings(spark, tables_dir).select("IDAtracacao", "Data_Inicio_Operacao")
    cargo = current_cargo_tons(spark, tables_dir, "Origem", "Destino", "Tipo_Operacao_da_Carga",
                               "source_file")
    batches = {
        "atracacao_fato": ops.conform_to_fact(current, "source_year"),
        "carga_fato": ops.cargo_facts(cargo, starts),
    }
    stored = plan.load_processed(spark, batches, years, run_location(spark, "processed-load"))
    counts = [table.groupBy(F.lit(name).alias("target"), "Ano", "Mes").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.coalesce(F.sum("Peso_Liquido"), F.lit(0.0)) if name == "carga_fato"
         else F.lit(None).cast("double")).alias("tons")) for name, table in stored.items()]
    return counts[0].unionByName(counts[1])


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit rows a warehouse load appends."""
    _, audit = plan.warehouse_load(spark, read_table(spark, tables_dir, "file_lines"),
                                   read_table(spark, tables_dir, "fact_berthings"),
                                   run_location(spark, "warehouse-load"))
    return audit


def _batch_sql(table: str, file_name: str, columns: list[tuple[str, str]], key: str,
               loaded: str | None) -> str:
    fields = delimited_fields_sql("l.line", ",")
    header = delimited_fields_sql("replace(l.line, chr(65279), '')", ",")
    values = []
    for c, _ in columns:
        raw = unquoted_sql(f"d.f[list_position(h.names, '{c}')]")
        values.append(f"CASE WHEN {raw} IN ('', 'NA', 'null', 'NaN') THEN NULL ELSE {raw} END "
                      f"AS {c}")

    def is_int(c: str) -> str:
        return (f"(regexp_full_match({c}, '[+-]?[0-9]+') AND TRY_CAST({c} AS HUGEINT) "
                f"BETWEEN -2147483648 AND 2147483647)")

    checks = [f"{key} IS NULL OR NOT {is_int(key)} OR n_key > 1"]
    if loaded:
        checks.append(f"TRY_CAST({key} AS BIGINT) IN (SELECT IDAtracacao FROM {loaded})")
    for c, kind in columns:
        if c == key:
            continue
        if kind == "string":
            checks.append(f"({c} IS NOT NULL AND length({c}) > 100)")
        elif kind == "date":
            checks.append(f"({c} IS NOT NULL AND NOT coalesce(regexp_full_match({c}, "
                          f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({c} AS DATE) "
                          f"IS NOT NULL, false))")
        elif kind in ("int", "bigint"):
            checks.append(f"({c} IS NOT NULL AND NOT {is_int(c)})")
        elif kind == "double":
            checks.append(f"({c} IS NOT NULL AND NOT regexp_full_match({c}, "
                          f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))")
    return f"""
{table}_files AS (
  SELECT DISTINCT path FROM file_lines
  WHERE regexp_extract(path, '([^/]*)$', 1) = '{file_name}'
),
{table}_h AS (
  SELECT l.path, list_transform({header}, lambda x: {unquoted_sql('x')}) AS names
  FROM file_lines l JOIN {table}_files USING (path) WHERE l.line_no = 1
),
{table}_rows AS (
  SELECT {", ".join(values)}
  FROM (SELECT l.path, {fields} AS f FROM file_lines l JOIN {table}_files USING (path)
        WHERE l.line_no > 1 AND l.line <> '') d
  JOIN {table}_h h USING (path)
),
{table}_keyed AS (
  SELECT *, count(*) OVER (PARTITION BY CASE WHEN {is_int(key)}
                                             THEN TRY_CAST({key} AS BIGINT) END) AS n_key
  FROM {table}_rows
),
{table}_flags AS (
  SELECT coalesce({" OR ".join(checks)}, false) AS violating FROM {table}_keyed
),
{table}_outcome AS (
  SELECT '{table}' AS target,
    (SELECT count(*) FROM {table}_files) > 0 AS found,
    count(*) AS n_rows, count(*) FILTER (WHERE violating) AS n_violating_rows
  FROM {table}_flags
)"""


_OUTCOMES_SQL = "WITH " + _batch_sql(
    "atracacao_fato", "2021Atracacao.csv", ops.FACT_BERTHING_SCHEMA,
    "IDAtracacao", "fact_berthings").lstrip() + "," + _batch_sql(
    "carga_fato", "2021Carga.csv", loader_csv.CARGO_LOADER_COLUMNS, "IDCarga", None) + """,
outcomes AS (SELECT * FROM atracacao_fato_outcome UNION ALL SELECT * FROM carga_fato_outcome)"""

# One row per fact table: loaded or refused, with rows, violating rows and rows loaded.
WAREHOUSE_LOAD_SQL = _OUTCOMES_SQL + """
SELECT target,
  CASE WHEN found AND n_violating_rows = 0 THEN 'loaded' ELSE 'refused' END AS status,
  n_rows, n_violating_rows,
  CASE WHEN found AND n_violating_rows = 0 THEN n_rows ELSE 0 END AS n_loaded
FROM outcomes"""

# The audit rows a load appends.
LOAD_AUDIT_SQL = _OUTCOMES_SQL + """
SELECT target,
  CASE WHEN found THEN 'insert' ELSE 'download' END AS stage,
  CASE WHEN found AND n_violating_rows = 0 THEN 'succeeded' ELSE 'failed' END AS status,
  CASE WHEN found AND n_violating_rows = 0 THEN n_rows ELSE 0 END AS n_rows,
  CASE WHEN NOT found THEN 'missing_file' WHEN n_violating_rows > 0 THEN 'violations' END
    AS error_kind
FROM outcomes"""
