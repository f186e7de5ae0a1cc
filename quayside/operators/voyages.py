"""Coastal voyages: from the port call that loaded cargo to the vessel's next call where it goes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.berthing_stats import vessel
from quayside.operators.sql_views import DATED_CARGO_SQL, VESSEL_SQL


def cabotage_voyages(cargo_tons: DataFrame, current: DataFrame) -> DataFrame:
    """One row per loading call and destination of coastal cargo, with the arrival and transit.

    ``cargo_tons`` are current cargo lines with ``tons``, ``current`` parsed current berthings.
    Loading calls need a known vessel and unberthing time. The arrival is the vessel's first other
    call at the destination that began at or after the unberthing; ties go to the smaller id. Cargo
    is summed per call and destination before any join.

    A vessel's departures for a terminal and its arrivals there are read in one order from the
    latest back, so each departure sees the next arrival without comparing pairs.
    """
    loaded = (cargo_tons.where((F.col("Tipo_Operacao_da_Carga") == "Cabotagem")
                               & (F.col("Sentido") == "Embarcados"))
              .groupBy("IDAtracacao", "Destino")
              .agg(F.count(F.lit(1)).alias("n_lines"),
                   F.coalesce(F.sum("tons"), F.lit(0)).cast("double").alias("tons")))
    calls = (current.withColumn("vessel", vessel()).where(F.col("vessel").isNotNull())
             .select("IDAtracacao", "vessel", "CDTUP", "Data_Chegada", "Data_Desatracacao"))
    departures = (loaded.join(calls.where(F.col("Data_Desatracacao").isNotNull()), "IDAtracacao")
                  .select("vessel", F.col("Destino").alias("place"), F.lit(1).alias("departs"),
                          F.col("Data_Desatracacao").alias("at"), "IDAtracacao", "CDTUP",
                          "n_lines", "tons"))
    there = Window.partitionBy("vessel", "place")
    arrivals = (calls.where(F.col("Data_Chegada").isNotNull())
                .select("vessel", F.col("CDTUP").alias("place"), F.lit(0).alias("departs"),
                        F.col("Data_Chegada").alias("at"), "IDAtracacao"))
    arrival = F.struct("IDAtracacao", "at")
    following = F.lead(arrival).over(there.orderBy("at", "IDAtracacao"))
    events = departures.unionByName(
        arrivals.withColumn("next", F.struct(arrival.alias("a"), following.alias("b"))),
        allowMissingColumns=True)
    seen = F.last("next", ignorenulls=True).over(
        there.orderBy(F.desc("at"), "departs", F.desc("IDAtracacao"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # The loading call itself can be the next arrival only if its times are out of order.
    other = F.when(F.col("seen.a.IDAtracacao") != F.col("IDAtracacao"), F.col("seen.a")) \
        .otherwise(F.col("seen.b"))
    return (events.withColumn("seen", seen).where("departs = 1").withColumn("other", other)
            .select("IDAtracacao", F.col("place").alias("Destino"), "vessel", "CDTUP", "n_lines",
                    "tons", F.col("other.IDAtracacao").alias("arrival_id"),
                    F.timestamp_diff("SECOND", F.col("at"), F.col("other.at"))
                    .alias("transit_seconds")))


# The same voyages by comparing each loading call with all later calls of its vessel.
CABOTAGE_VOYAGES_SQL = "WITH " + DATED_CARGO_SQL.lstrip() + f""",
calls AS (SELECT *, {VESSEL_SQL} AS vessel FROM current_parsed),
loads AS (
  SELECT b.IDAtracacao, c.Destino, b.vessel, b.CDTUP, b.Data_Desatracacao, count(*) AS n_lines,
    coalesce(sum(c.tons), 0) AS tons
  FROM cargo_tons c JOIN calls b USING (IDAtracacao)
  WHERE c.Tipo_Operacao_da_Carga = 'Cabotagem' AND c.Sentido = 'Embarcados'
    AND b.vessel IS NOT NULL AND b.Data_Desatracacao IS NOT NULL
  GROUP BY ALL
)
SELECT l.IDAtracacao, l.Destino, l.vessel, l.CDTUP, l.n_lines, l.tons,
  first(a.IDAtracacao ORDER BY a.Data_Chegada, a.IDAtracacao) AS arrival_id,
  date_diff('second', l.Data_Desatracacao, min(a.Data_Chegada)) AS transit_seconds
FROM loads l LEFT JOIN calls a ON a.vessel = l.vessel AND a.CDTUP = l.Destino
  AND a.Data_Chegada >= l.Data_Desatracacao AND a.IDAtracacao <> l.IDAtracacao
GROUP BY l.IDAtracacao, l.Destino, l.vessel, l.CDTUP, l.n_lines, l.tons, l.Data_Desatracacao"""
