"""How long vessels wait for a berth, counting those that still wait."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.berthings import TIMESTAMP_COLUMNS
from quayside.operators.sql_views import PARSED_CURRENT_BERTHINGS_SQL

REPORT_TIME = datetime(2023, 1, 1)


def wait_curve(parsed: DataFrame, report_time: datetime = REPORT_TIME) -> DataFrame:
    """The share of a terminal's vessels that wait longer than each wait seen so far.

    An average of ended waits is too low on the day of a report: the vessels still outside the port
    are the ones that wait longest. The product-limit estimate lets each of them count for as long
    as it is known to have waited.

    Takes parsed current berthings. Calls that arrived before ``report_time`` count; one with a
    later event but no berthing time tells nothing about its wait and is left out. Returns one row
    per ``CDTUP`` and distinct ended wait: ``wait_seconds``, ``n_at_risk`` (vessels that waited at
    least that long), ``n_berthed`` (berthed after exactly that long) and ``share_waiting``.
    """
    now = F.lit(report_time).cast("timestamp_ntz")
    berthed = F.coalesce(F.col("Data_Atracacao") < now, F.lit(False))
    unknown = F.col("Data_Atracacao").isNull() & F.coalesce(*TIMESTAMP_COLUMNS[2:]).isNotNull()
    waits = (parsed.where((F.col("Data_Chegada") < now) & ~unknown)
             .select("CDTUP", berthed.alias("berthed"),
                     F.when(berthed, F.col("TEsperaAtracacao_s"))
                     .otherwise(F.timestamp_diff("SECOND", F.col("Data_Chegada"), now))
                     .alias("wait_seconds"))
             .groupBy("CDTUP", "wait_seconds")
             .agg(F.count("*").alias("n"), F.count_if("berthed").alias("n_berthed")))
    # Rows are distinct waits in seconds, however many calls a terminal has.
    terminal = Window.partitionBy("CDTUP")
    return (waits.withColumn("n_at_risk", F.sum("n").over(terminal.orderBy(F.desc("wait_seconds"))))
            .where("n_berthed > 0")
            .withColumn("share_waiting", F.product(1 - F.col("n_berthed") / F.col("n_at_risk"))
                        .over(terminal.orderBy("wait_seconds")))
            .select("CDTUP", "wait_seconds", "n_at_risk", "n_berthed", "share_waiting"))


# The wait curve per terminal on 1 January 2023 (DuckDB).
WAIT_CURVE_SQL = "WITH " + PARSED_CURRENT_BERTHINGS_SQL.lstrip() + """,
waits AS (
  SELECT CDTUP, coalesce(Data_Atracacao < TIMESTAMP '2023-01-01', false) AS berthed,
    CASE WHEN Data_Atracacao < TIMESTAMP '2023-01-01' THEN TEsperaAtracacao_s
         ELSE date_diff('second', Data_Chegada, TIMESTAMP '2023-01-01') END AS wait_seconds
  FROM current_parsed
  WHERE Data_Chegada < TIMESTAMP '2023-01-01' AND (Data_Atracacao IS NOT NULL OR (
    Data_Inicio_Operacao IS NULL AND Data_Termino_Operacao IS NULL AND Data_Desatracacao IS NULL))
),
steps AS (
  SELECT a.CDTUP, a.wait_seconds, a.n_berthed,
    (SELECT count(*) FROM waits b WHERE b.CDTUP = a.CDTUP AND b.wait_seconds >= a.wait_seconds)
      AS n_at_risk
  FROM (SELECT CDTUP, wait_seconds, count(*) AS n_berthed FROM waits WHERE berthed GROUP BY ALL) a
)
SELECT CDTUP, wait_seconds, n_at_risk, n_berthed,
  product(1 - n_berthed / n_at_risk) OVER (PARTITION BY CDTUP ORDER BY wait_seconds) AS share_waiting
FROM steps"""
