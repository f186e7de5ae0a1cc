"""Cargo tonnage reports: by month, commodity, terminal, route, container state and state.

Inputs are current cargo lines with ``tons`` (``with_tons(current_cargo(cargo))``) and parsed
current berthings. Lines are dated by their current berthing's operation start, matched by
``IDAtracacao`` across file years. Each report combines lines per port call before joining
berthing attributes (see :func:`quayside.operators.cargo.dated_totals`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.text import file_year, parse_weight
from quayside.operators.cargo import dated_totals, line_measures, sum_of
from quayside.operators.reports import BASE_YEAR, REPORT_LOCALITIES, REPORT_YEARS
from quayside.operators.sql_views import DATED_CARGO_SQL, FILE_YEAR_SQL


def cargo_tonnage_monthly(cargo_tons: DataFrame, current: DataFrame) -> DataFrame:
    """Lines, weighed lines and tons per operation month, direction and cargo nature.

    Lines without a current berthing or a valid operation start form NULL-month groups.
    """
    keys = ["Sentido", "Natureza_da_Carga"]
    dated = dated_totals(cargo_tons, current, keys, line_measures())
    return (dated.groupBy("Ano", "Mes", *keys)
            .agg(sum_of("n_lines"), sum_of("n_weighed"), sum_of("tons"))
            .select("Ano", "Mes", *keys, F.col("n_lines").cast("bigint"),
                    F.col("n_weighed").cast("bigint"), F.col("tons").cast("double")))


def _top_per_year(totals: DataFrame, order_key: str, tie_key: str, top: int) -> DataFrame:
    by_year = Window.partitionBy("Ano").orderBy(F.desc(order_key), F.asc(tie_key))
    return (totals.withColumn("rank", F.row_number().over(by_year).cast("int"))
            .where(F.col("rank") <= top))


def commodity_ranking(cargo_tons: DataFrame, current: DataFrame, commodities: DataFrame,
                      top: int = 20) -> DataFrame:
    """The ``top`` commodities by tons in each operation year, with their share of the year.

    Ranking runs over per-commodity totals, whose size is bounded by the commodity list.
    """
    dated = dated_totals(cargo_tons, current, ["CDMercadoria"],
                         {"n_lines": F.count(F.lit(1)), "tons": F.sum("tons")})
    totals = (dated.where(F.col("Ano").isNotNull())
              .groupBy("Ano", "CDMercadoria").agg(sum_of("n_lines"), sum_of("tons")))
    year_total = F.sum("tons").over(Window.partitionBy("Ano"))
    ranked = _top_per_year(totals.withColumn("_year_tons", year_total),
                           "tons", "CDMercadoria", top)
    names = commodities.select("CDMercadoria", "Descricao")
    return (ranked.join(names, "CDMercadoria", "left")
            .select(F.col("Ano").cast("int"), "rank", "CDMercadoria", "Descricao",
                    F.col("tons").cast("double"), F.col("n_lines").cast("bigint"),
                    F.try_divide(F.col("tons"), F.col("_year_tons")).alias("share")))


def terminal_throughput_top10(cargo_tons: DataFrame, current: DataFrame,
                              top: int = 10) -> DataFrame:
    """The ``top`` terminals by tons in each operation year, with calls served and TEU."""
    dated = dated_totals(cargo_tons, current, [],
                         {"tons": F.sum("tons"), "teu": F.sum("TEU")}, ["CDTUP"])
    totals = (dated.where(F.col("Ano").isNotNull())
              .groupBy("Ano", F.col("berthing_CDTUP").alias("CDTUP"))
              .agg(sum_of("tons"), F.count(F.lit(1)).alias("n_calls"), sum_of("teu")))
    return (_top_per_year(totals, "tons", "CDTUP", top)
            .select(F.col("Ano").cast("int"), "rank", "CDTUP", F.col("tons").cast("double"),
                    F.col("n_calls").cast("bigint"), F.col("teu").cast("bigint")))


def origin_destination_flows(cargo_tons: DataFrame, current: DataFrame) -> DataFrame:
    """Lines and tons per operation year, origin and destination (NULL year kept)."""
    keys = ["Origem", "Destino"]
    dated = dated_totals(cargo_tons, current, keys,
                         {"n_lines": F.count(F.lit(1)), "tons": F.sum("tons")})
    return (dated.groupBy("Ano", *keys).agg(sum_of("n_lines"), sum_of("tons"))
            .select(F.col("Ano").cast("int"), *keys, F.col("n_lines").cast("bigint"),
                    F.col("tons").cast("double")))


def container_teu_by_terminal(cargo_tons: DataFrame, current: DataFrame) -> DataFrame:
    """Monthly full and empty TEU and boxes per terminal, for containerised lines."""
    boxes = cargo_tons.where(F.col("ConteinerEstado").isNotNull())
    measures = {
        "teu_full": F.sum(F.when(F.col("ConteinerEstado") == "Cheio", F.col("TEU"))),
        "teu_empty": F.sum(F.when(F.col("ConteinerEstado") == "Vazio", F.col("TEU"))),
        "n_boxes": F.sum("QTCarga"),
    }
    dated = dated_totals(boxes, current, [], measures, ["CDTUP"])
    return (dated.where(F.col("Ano").isNotNull() & F.col("berthing_CDTUP").isNotNull())
            .groupBy(F.col("berthing_CDTUP").alias("CDTUP"), "Ano", "Mes")
            .agg(sum_of("teu_full"), sum_of("teu_empty"), sum_of("n_boxes"))
            .select("CDTUP", F.col("Ano").cast("int"), F.col("Mes").cast("int"),
                    F.col("teu_full").cast("bigint"), F.col("teu_empty").cast("bigint"),
                    F.col("n_boxes").cast("bigint")))


def cargo_per_berthing_stats(cargo_tons: DataFrame, berthings: DataFrame) -> DataFrame:
    """Per port call id on current cargo: lines, weighed lines, tons, distinct commodities,
    and whether any berthing row carries the id.

    Distinct commodities are counted by grouping twice (call and commodity, then call), which
    keeps every step map-side combinable.
    """
    per_commodity = (cargo_tons.where(F.col("IDAtracacao").isNotNull())
                     .groupBy("IDAtracacao", "CDMercadoria")
                     .agg(F.count(F.lit(1)).alias("n_lines"), F.count("tons").alias("n_weighed"),
                          F.sum("tons").alias("tons")))
    per_call = per_commodity.groupBy("IDAtracacao").agg(
        sum_of("n_lines"), sum_of("n_weighed"), sum_of("tons"),
        F.count("CDMercadoria").alias("n_commodities"))
    known = berthings.select("IDAtracacao").distinct().withColumn("has_berthing", F.lit(True))
    return (per_call.join(known, "IDAtracacao", "left")
            .select(F.col("IDAtracacao").cast("bigint"), F.col("n_lines").cast("bigint"),
                    F.col("n_weighed").cast("bigint"), F.col("tons").cast("double"),
                    F.col("n_commodities").cast("bigint"),
                    F.coalesce("has_berthing", F.lit(False)).alias("has_berthing")))


def berth_productivity(cargo_tons: DataFrame, current: DataFrame) -> DataFrame:
    """Tons per operating hour for each current port call with operation time and tons."""
    tons = (cargo_tons.where(F.col("IDAtracacao").isNotNull())
            .groupBy("IDAtracacao").agg(F.sum("tons").alias("tons")))
    calls = current.where(F.col("TOperacao_s") > 0).select(
        "IDAtracacao", "CDTUP", "IDBerco", "Data_Inicio_Operacao",
        F.col("TOperacao_s").alias("operation_seconds"))
    return (calls.join(tons, "IDAtracacao").where(F.col("tons") > 0)
            .select("IDAtracacao", "CDTUP", "IDBerco", F.col("tons").cast("double"),
                    F.col("operation_seconds").cast("bigint"),
                    (F.col("tons") * 3600 / F.col("operation_seconds")).alias("tons_per_hour"),
                    "Data_Inicio_Operacao"))


def terminal_productivity_ranking(productivity: DataFrame) -> DataFrame:
    """Per terminal and operation year: summed tons and hours, tons per hour and a dense rank."""
    totals = (productivity.where(F.col("Data_Inicio_Operacao").isNotNull())
              .groupBy("CDTUP", F.year("Data_Inicio_Operacao").cast("int").alias("Ano"))
              .agg(F.count(F.lit(1)).alias("n_calls"), F.sum("tons").alias("tons"),
                   F.sum("operation_seconds").alias("operation_seconds"))
              .withColumn("tons_per_hour",
                          F.col("tons") * 3600 / F.col("operation_seconds")))
    by_year = Window.partitionBy("Ano").orderBy(F.desc("tons_per_hour"))
    return totals.select("CDTUP", "Ano", F.col("n_calls").cast("bigint"),
                         F.col("tons").cast("double"),
                         F.col("operation_seconds").cast("bigint"), "tons_per_hour",
                         F.dense_rank().over(by_year).cast("int").alias("rank"))


def orphan_cargo(cargo_current: DataFrame, berthings: DataFrame) -> DataFrame:
    """Current cargo lines tied to no berthing: NULL id, or an id no berthing row carries."""
    known = berthings.select("IDAtracacao").distinct()
    null_id = (cargo_current.where(F.col("IDAtracacao").isNull())
               .withColumn("reason", F.lit("null_id")))
    no_berthing = (cargo_current.where(F.col("IDAtracacao").isNotNull())
                   .join(known, "IDAtracacao", "left_anti")
                   .withColumn("reason", F.lit("no_berthing")))
    cols = ["IDCarga", "IDAtracacao", "source_file", "reason"]
    return null_id.select(*cols).unionByName(no_berthing.select(*cols))


def cargo_year_mismatch(cargo_current: DataFrame, current: DataFrame) -> DataFrame:
    """Lines whose file year differs from their current berthing's file or operation year."""
    parents = current.select("IDAtracacao", F.col("source_year").alias("berthing_year"),
                             F.year("Data_Inicio_Operacao").cast("int").alias("operation_year"))
    lines = (cargo_current.where(F.col("IDAtracacao").isNotNull())
             .select("IDCarga", "IDAtracacao", file_year("source_file").alias("cargo_year")))
    joined = lines.join(parents, "IDAtracacao")
    differs = ((~F.col("berthing_year").eqNullSafe(F.col("cargo_year")))
               | (F.col("operation_year").isNotNull()
                  & ~F.col("operation_year").eqNullSafe(F.col("cargo_year"))))
    return joined.where(differs).select("IDCarga", "IDAtracacao", "cargo_year",
                                        "berthing_year", "operation_year")


def peso_parse_quality(cargo: DataFrame) -> DataFrame:
    """Per file year: net-weight texts that are missing, parsed, zero or invalid."""
    blank = F.col("Peso_Liquido").isNull() | (F.trim("Peso_Liquido") == "")
    tons = parse_weight("Peso_Liquido")
    return (cargo.groupBy(file_year("source_file").alias("source_year"))
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(blank).alias("n_null"),
                 F.count(tons).alias("n_parsed"),
                 F.count_if(tons == 0).alias("n_zero"),
                 F.count_if(~blank & tons.isNull()).alias("n_invalid")))


def monthly_cargo_report(cargo_tons: DataFrame, current: DataFrame,
                         localities: Sequence[str] = REPORT_LOCALITIES,
                         years: Sequence[int] = REPORT_YEARS,
                         base_year: int = BASE_YEAR) -> DataFrame:
    """Monthly tons for the report localities, against the same month of the base year.

    A line takes the exported ``Localidade`` of its current berthing and its operation month.
    """
    dated = dated_totals(cargo_tons, current, [],
                         {"n_lines": F.count(F.lit(1)), "tons": F.sum("tons")},
                         ["Localidade"])
    scan_years = sorted(set(years) | {base_year})
    grouped = (dated.where(F.col("berthing_Localidade").isin(list(localities))
                           & F.col("Ano").isin(scan_years))
               .groupBy(F.col("berthing_Localidade").alias("Localidade"), "Ano", "Mes")
               .agg(sum_of("n_lines"), sum_of("tons")))
    base = F.max(F.when(F.col("Ano") == base_year, F.col("tons"))).over(
        Window.partitionBy("Localidade", "Mes"))
    return (grouped.withColumn("tons_change", F.col("tons") - F.coalesce(base, F.lit(0.0)))
            .where(F.col("Ano").isin(list(years)))
            .select("Localidade", F.col("Ano").cast("int"), F.col("Mes").cast("int"),
                    F.col("n_lines").cast("bigint"), F.col("tons").cast("double"),
                    F.col("tons_change").cast("double"))
            .orderBy("Localidade", "Ano", "Mes"))


def ytd_tonnage(cargo_tons: DataFrame, current: DataFrame) -> DataFrame:
    """Monthly and year-to-date tons per state (UF) of the current berthing."""
    dated = dated_totals(cargo_tons, current, [], {"tons": F.sum("tons")}, ["UF"])
    monthly = (dated.where(F.col("Ano").isNotNull() & F.col("berthing_UF").isNotNull())
               .groupBy(F.col("berthing_UF").alias("UF"), "Ano", "Mes").agg(sum_of("tons")))
    to_date = Window.partitionBy("UF", "Ano").orderBy("Mes").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.select("UF", F.col("Ano").cast("int"), F.col("Mes").cast("int"),
                          F.col("tons").cast("double"),
                          F.sum("tons").over(to_date).cast("double").alias("ytd_tons"))


def cargo_direction_balance(cargo_tons: DataFrame, current: DataFrame) -> DataFrame:
    """Loaded against unloaded tons per terminal and operation year."""
    measures = {
        "tons_loaded": F.sum(F.when(F.col("Sentido") == "Embarcados", F.col("tons"))),
        "tons_unloaded": F.sum(F.when(F.col("Sentido") == "Desembarcados", F.col("tons"))),
    }
    dated = dated_totals(cargo_tons, current, [], measures, ["CDTUP"])
    totals = (dated.where(F.col("Ano").isNotNull())
              .groupBy(F.col("berthing_CDTUP").alias("CDTUP"), "Ano")
              .agg(sum_of("tons_loaded"), sum_of("tons_unloaded")))
    return totals.select("CDTUP", F.col("Ano").cast("int"),
                         F.col("tons_loaded").cast("double"),
                         F.col("tons_unloaded").cast("double"),
                         (F.col("tons_loaded") - F.col("tons_unloaded")).alias("balance"))


def tonnage_quantiles_by_commodity(cargo_tons: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of line tons per commodity.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches, so a
    commodity holding a large share of the lines is summarised without gathering its rows.
    The returned values are observed tons whose rank is within ``n / accuracy`` of exact.
    """
    weighed = cargo_tons.where(F.col("tons").isNotNull())
    return weighed.groupBy("CDMercadoria").agg(
        F.count(F.lit(1)).alias("n_weighed"),
        F.percentile_approx("tons", 0.5, accuracy).alias("p50_tons"),
        F.percentile_approx("tons", 0.95, accuracy).alias("p95_tons"))


_DATED = "WITH " + DATED_CARGO_SQL.lstrip()

# Monthly lines, weighed lines and tons by direction and cargo nature.
CARGO_TONNAGE_MONTHLY_SQL = _DATED + """
SELECT Ano, Mes, Sentido, Natureza_da_Carga, count(*) AS n_lines, count(tons) AS n_weighed,
  coalesce(sum(tons), 0) AS tons
FROM dated_cargo GROUP BY ALL"""

# Top 20 commodities by tons per operation year.
COMMODITY_RANKING_SQL = _DATED + """,
totals AS (
  SELECT Ano, CDMercadoria, count(*) AS n_lines, coalesce(sum(tons), 0) AS tons
  FROM dated_cargo WHERE Ano IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Ano ORDER BY tons DESC, CDMercadoria) AS rank,
    sum(tons) OVER (PARTITION BY Ano) AS year_tons
  FROM totals
)
SELECT Ano, CAST(rank AS INTEGER) AS rank, CDMercadoria, c.Descricao, tons, n_lines,
  tons / nullif(year_tons, 0) AS share
FROM ranked LEFT JOIN commodities c USING (CDMercadoria) WHERE rank <= 20"""

# Top 10 terminals by tons per operation year.
TERMINAL_THROUGHPUT_TOP10_SQL = _DATED + """,
totals AS (
  SELECT Ano, berthing_CDTUP AS CDTUP, coalesce(sum(tons), 0) AS tons,
    count(DISTINCT IDAtracacao) AS n_calls, CAST(coalesce(sum(TEU), 0) AS BIGINT) AS teu
  FROM dated_cargo WHERE Ano IS NOT NULL GROUP BY ALL
)
SELECT Ano, CAST(rank AS INTEGER), CDTUP, tons, n_calls, teu FROM (
  SELECT *, row_number() OVER (PARTITION BY Ano ORDER BY tons DESC, CDTUP) AS rank FROM totals)
WHERE rank <= 10"""

# Yearly lines and tons per origin and destination.
ORIGIN_DESTINATION_FLOWS_SQL = _DATED + """
SELECT Ano, Origem, Destino, count(*) AS n_lines, coalesce(sum(tons), 0) AS tons
FROM dated_cargo GROUP BY ALL"""

# Monthly full and empty TEU and boxes per terminal.
CONTAINER_TEU_BY_TERMINAL_SQL = _DATED + """
SELECT berthing_CDTUP AS CDTUP, Ano, Mes,
  CAST(coalesce(sum(CASE WHEN ConteinerEstado = 'Cheio' THEN TEU END), 0) AS BIGINT) AS teu_full,
  CAST(coalesce(sum(CASE WHEN ConteinerEstado = 'Vazio' THEN TEU END), 0) AS BIGINT) AS teu_empty,
  CAST(coalesce(sum(QTCarga), 0) AS BIGINT) AS n_boxes
FROM dated_cargo
WHERE ConteinerEstado IS NOT NULL AND Ano IS NOT NULL AND berthing_CDTUP IS NOT NULL
GROUP BY ALL"""

# Lines, tons and commodities per port call id on current cargo.
CARGO_PER_BERTHING_STATS_SQL = _DATED + """
SELECT IDAtracacao, count(*) AS n_lines, count(tons) AS n_weighed,
  coalesce(sum(tons), 0) AS tons, count(DISTINCT CDMercadoria) AS n_commodities,
  IDAtracacao IN (SELECT IDAtracacao FROM berthings) AS has_berthing
FROM cargo_tons WHERE IDAtracacao IS NOT NULL GROUP BY IDAtracacao"""

_PRODUCTIVITY_SQL = """,
call_tons AS (
  SELECT IDAtracacao, sum(tons) AS tons FROM cargo_tons
  WHERE IDAtracacao IS NOT NULL GROUP BY IDAtracacao
),
productivity AS (
  SELECT b.IDAtracacao, b.CDTUP, b.IDBerco, t.tons, b.TOperacao_s AS operation_seconds,
    t.tons * 3600 / b.TOperacao_s AS tons_per_hour, b.Data_Inicio_Operacao
  FROM current_parsed b JOIN call_tons t USING (IDAtracacao)
  WHERE b.TOperacao_s > 0 AND t.tons > 0
)"""

# Tons per operating hour of each current port call.
BERTH_PRODUCTIVITY_SQL = _DATED + _PRODUCTIVITY_SQL + """
SELECT IDAtracacao, CDTUP, IDBerco, tons, operation_seconds, tons_per_hour FROM productivity"""

# Terminals ranked each operation year by tons per operating hour.
TERMINAL_PRODUCTIVITY_RANKING_SQL = _DATED + _PRODUCTIVITY_SQL + """,
totals AS (
  SELECT CDTUP, CAST(year(Data_Inicio_Operacao) AS INTEGER) AS Ano, count(*) AS n_calls,
    sum(tons) AS tons, CAST(sum(operation_seconds) AS BIGINT) AS operation_seconds
  FROM productivity WHERE Data_Inicio_Operacao IS NOT NULL GROUP BY ALL
)
SELECT CDTUP, Ano, n_calls, tons, operation_seconds,
  tons * 3600 / operation_seconds AS tons_per_hour,
  CAST(dense_rank() OVER (PARTITION BY Ano ORDER BY tons * 3600 / operation_seconds DESC)
       AS INTEGER) AS rank
FROM totals"""

# Current cargo lines tied to no berthing row.
ORPHAN_CARGO_SQL = _DATED + """
SELECT IDCarga, IDAtracacao, source_file,
  CASE WHEN IDAtracacao IS NULL THEN 'null_id' ELSE 'no_berthing' END AS reason
FROM current_cargo c
WHERE IDAtracacao IS NULL
  OR NOT EXISTS (SELECT 1 FROM berthings b WHERE b.IDAtracacao = c.IDAtracacao)"""

# Cargo lines whose file year differs from their current berthing's file or operation year.
CARGO_YEAR_MISMATCH_SQL = _DATED + f""",
joined AS (
  SELECT c.IDCarga, c.IDAtracacao, {FILE_YEAR_SQL.format(c='c.source_file')} AS cargo_year,
    b.source_year AS berthing_year,
    CAST(year(b.Data_Inicio_Operacao) AS INTEGER) AS operation_year
  FROM current_cargo c JOIN current_parsed b USING (IDAtracacao)
)
SELECT * FROM joined
WHERE berthing_year IS DISTINCT FROM cargo_year
  OR (operation_year IS NOT NULL AND operation_year IS DISTINCT FROM cargo_year)"""

# Net-weight text quality per cargo file year.
PESO_PARSE_QUALITY_SQL = f"""
WITH w AS (
  SELECT {FILE_YEAR_SQL.format(c='source_file')} AS source_year,
    Peso_Liquido IS NULL OR trim(Peso_Liquido) = '' AS blank,
    CASE WHEN regexp_full_match(trim(Peso_Liquido), '[0-9]+(,[0-9]+)?')
         THEN TRY_CAST(replace(trim(Peso_Liquido), ',', '.') AS DOUBLE) END AS t
  FROM cargo
)
SELECT source_year, count(*) AS n_lines, count(*) FILTER (WHERE blank) AS n_null,
  count(t) AS n_parsed, count(*) FILTER (WHERE t = 0) AS n_zero,
  count(*) FILTER (WHERE NOT blank AND t IS NULL) AS n_invalid
FROM w GROUP BY source_year"""

# Monthly tons for the report localities against the same month of 2021.
MONTHLY_CARGO_REPORT_SQL = _DATED + """,
g AS (
  SELECT berthing_Localidade AS Localidade, Ano, Mes, count(*) AS n_lines,
    coalesce(sum(tons), 0) AS tons
  FROM dated_cargo
  WHERE berthing_Localidade IN ('Ceará', 'Nordeste', 'Brasil') AND Ano IN (2021, 2023)
  GROUP BY ALL
)
SELECT g.Localidade, g.Ano, g.Mes, g.n_lines, g.tons, g.tons - coalesce(b.tons, 0.0) AS tons_change
FROM g LEFT JOIN g b ON b.Localidade = g.Localidade AND b.Mes = g.Mes AND b.Ano = 2021
ORDER BY g.Localidade, g.Ano, g.Mes"""

# Monthly and year-to-date tons per state.
YTD_TONNAGE_SQL = _DATED + """,
m AS (
  SELECT berthing_UF AS UF, Ano, Mes, coalesce(sum(tons), 0) AS tons FROM dated_cargo
  WHERE Ano IS NOT NULL AND berthing_UF IS NOT NULL GROUP BY ALL
)
SELECT UF, Ano, Mes, tons, sum(tons) OVER (PARTITION BY UF, Ano ORDER BY Mes) AS ytd_tons
FROM m"""

# Loaded against unloaded tons per terminal and operation year.
CARGO_DIRECTION_BALANCE_SQL = _DATED + """,
t AS (
  SELECT berthing_CDTUP AS CDTUP, Ano,
    coalesce(sum(CASE WHEN Sentido = 'Embarcados' THEN tons END), 0) AS tons_loaded,
    coalesce(sum(CASE WHEN Sentido = 'Desembarcados' THEN tons END), 0) AS tons_unloaded
  FROM dated_cargo WHERE Ano IS NOT NULL GROUP BY ALL
)
SELECT CDTUP, Ano, tons_loaded, tons_unloaded, tons_loaded - tons_unloaded AS balance FROM t"""


def terminal_monthly_summary(cargo_tons: DataFrame, current: DataFrame) -> DataFrame:
    """Per terminal and month of berthing: calls, mean wait, mean time at berth, and the
    tons and TEU of their cargo lines.

    Cargo is combined per port call first and joined to the calls, so a call with many lines
    reaches the join as one row.
    """
    per_call = (cargo_tons.where(F.col("IDAtracacao").isNotNull())
                .groupBy("IDAtracacao")
                .agg(F.sum("tons").alias("tons"), F.sum("TEU").alias("teu")))
    calls = current.where(F.col("Data_Atracacao").isNotNull()).select(
        "IDAtracacao", "CDTUP", F.trunc(F.to_date("Data_Atracacao"), "month").alias("month_start"),
        "TEsperaAtracacao_s", "TAtracado_s")
    return (calls.join(per_call, "IDAtracacao", "left")
            .groupBy("CDTUP", "month_start")
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 F.avg("TEsperaAtracacao_s").alias("mean_wait"),
                 F.avg("TAtracado_s").alias("mean_at_berth"),
                 sum_of("tons"), F.coalesce(F.sum("teu"), F.lit(0)).cast("bigint").alias("teu"))
            .select("CDTUP", "month_start", F.col("n_calls").cast("bigint"), "mean_wait",
                    "mean_at_berth", F.col("tons").cast("double"), "teu"))


# Per terminal and berthing month: calls, waits, time at berth, cargo tons and TEU.
TERMINAL_MONTHLY_SUMMARY_SQL = _DATED + """,
per_call AS (
  SELECT IDAtracacao, sum(tons) AS tons, sum(TEU) AS teu FROM cargo_tons
  WHERE IDAtracacao IS NOT NULL GROUP BY IDAtracacao
)
SELECT b.CDTUP, CAST(date_trunc('month', b.Data_Atracacao) AS DATE) AS month_start,
  count(*) AS n_calls, avg(b.TEsperaAtracacao_s) AS mean_wait, avg(b.TAtracado_s) AS mean_at_berth,
  coalesce(sum(p.tons), 0) AS tons, CAST(coalesce(sum(p.teu), 0) AS BIGINT) AS teu
FROM current_parsed b LEFT JOIN per_call p USING (IDAtracacao)
WHERE b.Data_Atracacao IS NOT NULL GROUP BY ALL"""

# Cargo file years with no berthing rows of the same file year, and their cargo rows.
DROPPED_CARGO_YEARS_SQL = f"""
SELECT {FILE_YEAR_SQL.format(c='source_file')} AS source_year, count(*) AS n_rows FROM cargo
WHERE {FILE_YEAR_SQL.format(c='source_file')} NOT IN
  (SELECT {FILE_YEAR_SQL.format(c='source_file')} FROM berthings
   WHERE {FILE_YEAR_SQL.format(c='source_file')} IS NOT NULL)
  OR {FILE_YEAR_SQL.format(c='source_file')} IS NULL
GROUP BY ALL"""
