"""How monthly figures changed after their first publication.

A year's figures are first published from the export files of that year and earlier; later files
bring late calls and revisions. A version of a port call is current from its file year until a
later file has another version, so one pass over the versions gives every publication at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.berthings import current_berthings, parse_berthings, with_source_year
from quayside.operators.sql_views import (BERTHING_EXPORT_COLUMNS, FILE_YEAR_SQL,
                                          TIMESTAMP_PARSE_SQL)


def restatement_report(raw: DataFrame) -> DataFrame:
    """Calls and mean wait per locality and month, as first published and as known today.

    Takes berthing export rows. A call counts where and when its version of that publication was
    berthed, so a revised call can move. Means ignore unknown waits; localities that are NULL
    are left out.
    """
    best = parse_berthings(current_berthings(with_source_year(raw), "IDAtracacao", "source_year"))
    # The versions of one port call: at most one per file year.
    later = F.lead("source_year").over(Window.partitionBy("IDAtracacao").orderBy("source_year"))
    year = F.year("Data_Atracacao")
    calls = best.withColumn("_until", later).where(
        F.col("Localidade").isNotNull() & F.col("Data_Atracacao").isNotNull())
    first = (F.col("source_year") <= year) & (F.col("_until").isNull() | (F.col("_until") > year))
    final = F.col("_until").isNull()
    wait = F.col("TEsperaAtracacao_s")
    return (calls.where(first | final)
            .groupBy("Localidade", year.alias("Ano"), F.month("Data_Atracacao").alias("Mes"))
            .agg(F.count_if(first).alias("n_first"), F.count_if(final).alias("n_final"),
                 F.avg(F.when(first, wait)).alias("wait_first"),
                 F.avg(F.when(final, wait)).alias("wait_final")))


_ORDER = ", ".join(f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in BERTHING_EXPORT_COLUMNS)

# The same figures, with the current version chosen anew for each year's publication.
RESTATEMENT_REPORT_SQL = f"""
WITH rows AS (
  SELECT *, {FILE_YEAR_SQL.format(c='source_file')} AS file_year,
    {TIMESTAMP_PARSE_SQL.format(c='Data_Desatracacao')} AS unberthed,
    {TIMESTAMP_PARSE_SQL.format(c='Data_Atracacao')} AS berthed,
    {TIMESTAMP_PARSE_SQL.format(c='Data_Chegada')} AS arrived
  FROM berthings
),
publications AS (
  SELECT DISTINCT year(berthed) AS upto, year(berthed) AS shown, 'first' AS kind FROM rows
  WHERE berthed IS NOT NULL
  UNION ALL SELECT 9999, NULL, 'final'
),
chosen AS (
  SELECT p.kind, p.shown, r.*, row_number() OVER (PARTITION BY p.upto, r.IDAtracacao ORDER BY
    file_year DESC NULLS LAST, unberthed DESC NULLS LAST, Data_Desatracacao DESC NULLS LAST,
    {_ORDER}) AS place
  FROM rows r JOIN publications p ON r.file_year <= p.upto
),
calls AS (
  SELECT kind, Localidade, year(berthed) AS Ano, month(berthed) AS Mes,
    abs(date_diff('second', arrived, berthed)) AS wait
  FROM chosen WHERE place = 1 AND Localidade IS NOT NULL AND berthed IS NOT NULL
    AND (shown IS NULL OR year(berthed) = shown)
)
SELECT Localidade, Ano, Mes, count(*) FILTER (kind = 'first') AS n_first,
  count(*) FILTER (kind = 'final') AS n_final, avg(wait) FILTER (kind = 'first') AS wait_first,
  avg(wait) FILTER (kind = 'final') AS wait_final
FROM calls GROUP BY ALL"""
