"""Warehouse fact tables: conforming exports to the fact schema, load checks, merge, drift.

The berthing fact table has 14 typed columns keyed by ``IDAtracacao``; text columns are
declared ``VARCHAR(100)``, ids and year/month ``INT``, and three event dates ``DATE``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import MONTH_ABBREVIATIONS, file_year, month_number
from quayside.functions.timestamps import parse_export_timestamp
from quayside.operators.sql_views import (CURRENT_BERTHINGS_SQL, FILE_YEAR_SQL,
                                          TIMESTAMP_PARSE_SQL)

# Berthing fact columns and their types, in table order.
FACT_BERTHING_SCHEMA = [
    ("IDAtracacao", "bigint"), ("Tipo_Navegacao", "string"), ("CDTUP", "string"),
    ("IDBerco", "string"), ("Berco", "string"), ("Porto", "string"), ("Apelido", "string"),
    ("Complexo_Portuario", "string"), ("Tipo_Autoridade_Portuaria", "string"),
    ("Data_Atracacao", "date"), ("Data_Chegada", "date"), ("Data_Desatracacao", "date"),
    ("Ano", "int"), ("Mes", "int"),
]
FACT_BERTHING_COLUMNS = [c for c, _ in FACT_BERTHING_SCHEMA]

# Export column feeding each fact column whose name differs.
FACT_BERTHING_SOURCES = {
    "Tipo_Navegacao": "Tipo_de_Navegacao_da_Atracacao",
    "Porto": "Porto_Atracacao",
    "Apelido": "Apelido_Instalacao_Portuaria",
    "Tipo_Autoridade_Portuaria": "Tipo_da_Autoridade_Portuaria",
}

FACT_TEXT_COLUMNS = [c for c, t in FACT_BERTHING_SCHEMA if t == "string"]
FACT_DATE_COLUMNS = [c for c, t in FACT_BERTHING_SCHEMA if t == "date"]
TEXT_LIMIT = 100
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


def mapped_batch(berthings: DataFrame, *also: str) -> DataFrame:
    """Export rows under fact column names, values still as exported (before conversion)."""
    return berthings.select(*[F.col(FACT_BERTHING_SOURCES.get(c, c)).alias(c)
                              for c in FACT_BERTHING_COLUMNS], *also)


def conform_to_fact(berthings: DataFrame, *also: str) -> DataFrame:
    """Map export rows to the fact table's names, order and types, ``also`` keeping columns.

    Text is copied unchanged (even past 100 characters); dates are the calendar dates of the
    parsed export timestamps; ``Ano`` is the exported year; ``Mes`` maps ``'jan'..'dez'``.
    """
    mapped = mapped_batch(berthings, *also)
    converted = []
    for c, kind in FACT_BERTHING_SCHEMA:
        if kind == "date":
            converted.append(F.to_date(parse_export_timestamp(c)).alias(c))
        elif c == "Mes":
            converted.append(month_number(c).alias(c))
        else:
            converted.append(F.col(c).cast(kind).alias(c))
    return mapped.select(*converted, *also)


def cargo_facts(cargo: DataFrame, berthings: DataFrame) -> DataFrame:
    """Current cargo lines under the cargo fact table's names, with their ``source_year``.

    ``cargo`` has parsed ``tons``; the year and month are those in which the line's port call
    (``IDAtracacao``, ``Data_Inicio_Operacao``) began to operate, NULL when it is unknown."""
    start = F.col("Data_Inicio_Operacao")
    lines = cargo.select(
        "IDCarga", "IDAtracacao", "Origem", "Destino",
        F.col("Tipo_Operacao_da_Carga").alias("Tipo_Operacao"), F.col("tons").alias("Peso_Liquido"),
        file_year("source_file").alias("source_year"))
    calls = berthings.select(F.col("IDAtracacao").alias("_call"), "Data_Inicio_Operacao")
    return (lines.join(calls, F.col("IDAtracacao") == F.col("_call"), "left")
            .select(*lines.columns[:-1], F.year(start).alias("Ano"), F.month(start).alias("Mes"),
                    "source_year"))


def check_primary_key(batch: DataFrame, target: DataFrame, key: str = "IDAtracacao") -> DataFrame:
    """Ids of ``batch`` that would break ``target``'s key: NULL, repeated, or already loaded.

    One row per violating id and violation with ``n_rows``, the batch rows carrying the id
    (for ``null``, one row counting all NULL-id rows). Counting per id combines map-side.
    """
    counts = batch.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    loaded = target.select(key).where(F.col(key).isNotNull()).distinct()
    null = counts.where(F.col(key).isNull()).withColumn("violation", F.lit("null"))
    repeated = (counts.where(F.col(key).isNotNull() & (F.col("n_rows") >= 2))
                .withColumn("violation", F.lit("repeated")))
    already = (counts.where(F.col(key).isNotNull()).join(loaded, key, "left_semi")
               .withColumn("violation", F.lit("loaded")))
    cols = [key, "violation", "n_rows"]
    return null.select(*cols).unionByName(repeated.select(*cols)).unionByName(
        already.select(*cols))


def _type_checks() -> list[tuple[str, str, Column]]:
    checks = [(c, "too_long", F.length(c) > TEXT_LIMIT) for c in FACT_TEXT_COLUMNS]
    for c in FACT_DATE_COLUMNS:
        present = F.col(c).isNotNull() & (F.trim(F.col(c)) != "")
        checks.append((c, "not_convertible", present & parse_export_timestamp(c).isNull()))
    checks.append(("Mes", "not_convertible",
                   ~F.col("Mes").isin(MONTH_ABBREVIATIONS)))
    for c in ("IDAtracacao", "Ano"):
        checks.append((c, "out_of_range",
                       (F.col(c) < INT32_MIN) | (F.col(c) > INT32_MAX)))
    return checks


def check_column_types(mapped: DataFrame) -> DataFrame:
    """Count values too long for, or not convertible to, the fact table's declared types.

    ``mapped`` is :func:`mapped_batch` output. All checks run in one aggregation; the one-row
    result is unpivoted to (``column_name``, ``violation``, ``n_rows``) and zero counts dropped.
    """
    checks = _type_checks()
    counts = mapped.agg(*[F.count_if(cond).alias(f"c{i}")
                          for i, (_, _, cond) in enumerate(checks)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(v).alias("violation"),
                                 F.col(f"c{i}").alias("n_rows"))
                        for i, (c, v, _) in enumerate(checks)])
    return (counts.select(F.explode(entries).alias("e")).select("e.*")
            .where(F.col("n_rows") > 0))


def _differences(columns: list[str]) -> Column:
    """Sorted names of the columns whose source and target values differ (NULL-safe)."""
    diffs = F.array(*[F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")), F.lit(c))
                      for c in columns])
    return F.array_sort(F.filter(diffs, lambda x: x.isNotNull()))


def _aligned(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    return source.alias("s").join(target.alias("t"), F.col(f"s.{key}") == F.col(f"t.{key}"),
                                  "full_outer")


def merge_fact_berthings(source: DataFrame, target: DataFrame,
                         key: str = "IDAtracacao") -> DataFrame:
    """Upsert ``source`` into ``target`` by ``key``: insert new ids, update changed ones, keep
    the rest. Adds ``merge_action`` (``inserted``, ``updated``, ``unchanged``, ``kept``).

    One full outer join on the key; a row takes the source values whenever the source has
    the id. Merging again on the result gives the same rows, all unchanged or kept.
    """
    columns = [c for c in source.columns if c != key]
    joined = _aligned(source, target, key)
    in_source = F.col(f"s.{key}").isNotNull()
    in_target = F.col(f"t.{key}").isNotNull()
    action = (F.when(in_source & ~in_target, F.lit("inserted"))
              .when(~in_source, F.lit("kept"))
              .when(F.size(_differences(columns)) > 0, F.lit("updated"))
              .otherwise(F.lit("unchanged")))
    merged = [F.coalesce(F.col(f"s.{key}"), F.col(f"t.{key}")).alias(key)]
    merged += [F.when(in_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
               for c in columns]
    return joined.select(*merged, action.alias("merge_action"))


def fact_drift_report(source: DataFrame, target: DataFrame,
                      key: str = "IDAtracacao") -> DataFrame:
    """Ids missing on either side or differing in some column, with the differing columns."""
    columns = [c for c in source.columns if c != key]
    joined = _aligned(source, target, key)
    in_source = F.col(f"s.{key}").isNotNull()
    in_target = F.col(f"t.{key}").isNotNull()
    changed = _differences(columns)
    status = (F.when(~in_source, F.lit("missing_in_source"))
              .when(~in_target, F.lit("missing_in_warehouse"))
              .when(F.size(changed) > 0, F.lit("different")))
    empty = F.array().cast("array<string>")
    return (joined.select(F.coalesce(F.col(f"s.{key}"), F.col(f"t.{key}")).alias(key),
                          status.alias("status"),
                          F.when(in_source & in_target, changed).otherwise(empty)
                          .alias("changed_columns"))
            .where(F.col("status").isNotNull()))


_MONTHS_SQL = ", ".join(f"'{m}'" for m in MONTH_ABBREVIATIONS)


def _conform_sql(source: str) -> str:
    dates = {c: f"CAST({TIMESTAMP_PARSE_SQL.format(c=c)} AS DATE)" for c in FACT_DATE_COLUMNS}
    parts = []
    for c, kind in FACT_BERTHING_SCHEMA:
        if c in dates:
            parts.append(f"{dates[c]} AS {c}")
        elif c == "Mes":
            parts.append(f"CAST(list_position([{_MONTHS_SQL}], Mes) AS INTEGER) AS Mes")
        else:
            parts.append(f"{FACT_BERTHING_SOURCES.get(c, c)} AS {c}")
    return f"SELECT {', '.join(parts)} FROM {source}"


# Current berthings under the fact table's names and types.
CONFORM_TO_FACT_SQL = ("WITH " + CURRENT_BERTHINGS_SQL.lstrip() + "\n"
                       + _conform_sql("current_berthings"))

_SOURCE_2021_SQL = "WITH " + CURRENT_BERTHINGS_SQL.lstrip() + f""",
source AS ({_conform_sql("current_berthings WHERE " + FILE_YEAR_SQL.format(c="source_file") + " = 2021")})"""

# 2021 export ids breaking the fact key.
CHECK_PRIMARY_KEY_SQL = f"""
WITH b AS (SELECT IDAtracacao, count(*) AS n_rows FROM berthings
           WHERE {FILE_YEAR_SQL.format(c='source_file')} = 2021 GROUP BY IDAtracacao)
SELECT IDAtracacao, 'null' AS violation, n_rows FROM b WHERE IDAtracacao IS NULL
UNION ALL
SELECT IDAtracacao, 'repeated', n_rows FROM b WHERE IDAtracacao IS NOT NULL AND n_rows >= 2
UNION ALL
SELECT IDAtracacao, 'loaded', n_rows FROM b
WHERE IDAtracacao IN (SELECT IDAtracacao FROM fact_berthings)"""

_TYPE_CHECK_SQL = [(c, "too_long", f"length({FACT_BERTHING_SOURCES.get(c, c)}) > 100")
                   for c in FACT_TEXT_COLUMNS]
_TYPE_CHECK_SQL += [(c, "not_convertible",
                     f"{c} IS NOT NULL AND trim({c}) <> '' AND "
                     f"({TIMESTAMP_PARSE_SQL.format(c=c)}) IS NULL") for c in FACT_DATE_COLUMNS]
_TYPE_CHECK_SQL += [("Mes", "not_convertible", f"Mes NOT IN ({_MONTHS_SQL})"),
                    ("IDAtracacao", "out_of_range",
                     "IDAtracacao < -2147483648 OR IDAtracacao > 2147483647"),
                    ("Ano", "out_of_range", "Ano < -2147483648 OR Ano > 2147483647")]

# Values of the 2021 batch breaking the declared fact types.
CHECK_COLUMN_TYPES_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{v}' AS violation, count(*) FILTER (WHERE {cond}) AS n_rows "
    f"FROM berthings WHERE {FILE_YEAR_SQL.format(c='source_file')} = 2021"
    for c, v, cond in _TYPE_CHECK_SQL) + "\n) WHERE n_rows > 0"

_OTHER_FACT_COLUMNS = [c for c in FACT_BERTHING_COLUMNS if c != "IDAtracacao"]
_DIFF_SQL = ("list_sort(list_filter([" + ", ".join(
    f"CASE WHEN s.{c} IS DISTINCT FROM t.{c} THEN '{c}' END" for c in _OTHER_FACT_COLUMNS)
    + "], lambda x: x IS NOT NULL))")

# Fact table after upserting current 2021 berthings.
MERGE_FACT_BERTHINGS_SQL = _SOURCE_2021_SQL + f"""
SELECT coalesce(s.IDAtracacao, t.IDAtracacao) AS IDAtracacao,
  {", ".join(f"CASE WHEN s.IDAtracacao IS NOT NULL THEN s.{c} ELSE t.{c} END AS {c}"
             for c in _OTHER_FACT_COLUMNS)},
  CASE WHEN t.IDAtracacao IS NULL THEN 'inserted' WHEN s.IDAtracacao IS NULL THEN 'kept'
       WHEN len({_DIFF_SQL}) > 0 THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM source s FULL OUTER JOIN fact_berthings t ON s.IDAtracacao = t.IDAtracacao"""

# Fact rows missing on either side or differing from current 2021 berthings.
FACT_DRIFT_REPORT_SQL = _SOURCE_2021_SQL + f""",
d AS (
  SELECT coalesce(s.IDAtracacao, t.IDAtracacao) AS IDAtracacao,
    CASE WHEN s.IDAtracacao IS NULL THEN 'missing_in_source'
         WHEN t.IDAtracacao IS NULL THEN 'missing_in_warehouse'
         WHEN len({_DIFF_SQL}) > 0 THEN 'different' END AS status,
    CASE WHEN s.IDAtracacao IS NOT NULL AND t.IDAtracacao IS NOT NULL THEN {_DIFF_SQL}
         ELSE []::VARCHAR[] END AS changed_columns
  FROM source s FULL OUTER JOIN fact_berthings t ON s.IDAtracacao = t.IDAtracacao
)
SELECT * FROM d WHERE status IS NOT NULL"""
