"""Entry points of the terminal network analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.common import current_cargo_tons, raw_cargo
from quayside.operators import graph
from quayside.sources.tables import read_table


def cabotage_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the coastal-shipping network of terminals."""
    return graph.cabotage_network_components(raw_cargo(spark, tables_dir),
                                             read_table(spark, tables_dir, "terminals"))


def port_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminals ranked by damped random-walk score over tonnage flows."""
    return graph.port_rank(current_cargo_tons(spark, tables_dir, "Origem", "Destino"),
                           read_table(spark, tables_dir, "terminals"))


# Connected components of the coastal network: smallest terminal code reachable from each.
CABOTAGE_NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY IDCarga) AS rk FROM cargo)
  WHERE rk = 1 AND Tipo_Operacao_da_Carga = 'Cabotagem' AND Origem <> Destino
    AND Origem IN (SELECT CDTUP FROM terminals) AND Destino IN (SELECT CDTUP FROM terminals)
),
edges AS (
  SELECT DISTINCT Origem AS a, Destino AS b FROM lines
  UNION SELECT DISTINCT Destino, Origem FROM lines
),
reach(node, source) AS (
  SELECT DISTINCT a, a FROM edges
  UNION
  SELECT e.b, r.source FROM reach r JOIN edges e ON e.a = r.node
),
labels AS (SELECT node, min(source) AS component FROM reach GROUP BY node)
SELECT node AS CDTUP, component AS component_id,
  count(*) OVER (PARTITION BY component) AS component_size
FROM labels"""
