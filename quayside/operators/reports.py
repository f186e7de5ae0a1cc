"""Monthly berthing reports by locality, with a same-month or a single-total baseline.

All reports take parsed current berthings (``parse_berthings(current_berthings(raw))``). The
grouped result is tiny (localities x years x months), so the baseline is computed with a
window over the aggregate, after the shuffle, instead of a second scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.timestamps import in_calendar_years
from quayside.operators.sql_views import PARSED_CURRENT_BERTHINGS_SQL

# The report's localities and years: Ceará, its region and the whole country, 2021 and 2023.
REPORT_LOCALITIES = ("Ceará", "Nordeste", "Brasil")
REPORT_YEARS = (2021, 2023)
BASE_YEAR = 2021

REPORT_COLUMNS = ["Localidade", "Numero_Atracoes", "Variacao_Numero_Atracacao",
                  "Tempo_Espera_Medio", "Tempo_Atracado_Medio", "Mes", "Ano"]


def _grouped(df: DataFrame, label: Column) -> DataFrame:
    return (df.groupBy(label.alias("Localidade"),
                       F.year("Data_Atracacao").alias("Ano"),
                       F.month("Data_Atracacao").alias("Mes"))
            .agg(F.count("IDAtracacao").alias("Numero_Atracoes"),
                 F.avg("TEsperaAtracacao_s").alias("Tempo_Espera_Medio"),
                 F.avg("TEstadia_s").alias("Tempo_Atracado_Medio")))


def _same_month_baseline(grouped: DataFrame, base_year: int, keep_years) -> DataFrame:
    by_month = Window.partitionBy("Localidade", "Mes")
    base = F.max(F.when(F.col("Ano") == base_year, F.col("Numero_Atracoes"))).over(by_month)
    return (grouped
            .withColumn("Variacao_Numero_Atracacao",
                        F.col("Numero_Atracoes") - F.coalesce(base, F.lit(0)))
            .where(F.col("Ano").isin(list(keep_years))))


def _finish(df: DataFrame) -> DataFrame:
    return (df.select(F.col("Localidade"), F.col("Numero_Atracoes").cast("bigint"),
                      F.col("Variacao_Numero_Atracacao").cast("bigint"),
                      F.col("Tempo_Espera_Medio").cast("double"),
                      F.col("Tempo_Atracado_Medio").cast("double"),
                      F.col("Mes").cast("int"), F.col("Ano").cast("int"))
            .orderBy("Localidade", "Ano", "Mes"))


def monthly_report(current: DataFrame, localities: Sequence[str] = REPORT_LOCALITIES,
                   years: Sequence[int] = REPORT_YEARS, base_year: int = BASE_YEAR) -> DataFrame:
    """Monthly berthings and mean waits per locality against the same month of the base year.

    Keeps rows whose ``Localidade`` equals one of ``localities`` exactly and whose berthing
    falls in ``years``. The base year is scanned even when it is not reported.
    """
    scan_years = sorted(set(years) | {base_year})
    rows = current.where(F.col("Localidade").isin(list(localities))
                         & in_calendar_years("Data_Atracacao", scan_years))
    return _finish(_same_month_baseline(_grouped(rows, F.col("Localidade")), base_year, years))


def monthly_report_literal(current: DataFrame, localities: Sequence[str] = REPORT_LOCALITIES,
                           years: Sequence[int] = REPORT_YEARS,
                           base_year: int = BASE_YEAR) -> DataFrame:
    """The report with one base-year total subtracted from every row.

    The total counts every base-year berthing with a non-null locality, whatever the
    locality. One grouping by (locality, year, month) over all localities feeds both the
    report rows and the total, so current berthings are derived once; the total is a scalar
    subquery over that small grouped result.
    """
    scan_years = sorted(set(years) | {base_year})
    grouped = _grouped(current.where(in_calendar_years("Data_Atracacao", scan_years)),
                       F.col("Localidade"))
    baseline = (grouped.where((F.col("Ano") == base_year) & F.col("Localidade").isNotNull())
                .agg(F.coalesce(F.sum("Numero_Atracoes"), F.lit(0))).scalar())
    rows = grouped.where(F.col("Localidade").isin(list(localities))
                         & F.col("Ano").isin(list(years)))
    return _finish(rows.withColumn("Variacao_Numero_Atracacao",
                                   F.col("Numero_Atracoes") - baseline))


# The nested reading of the report's localities: (column to test, label). A NULL column means
# every berthing belongs to the label.
NESTED_LOCALITIES = (("UF", "Ceará"), ("Regiao_Geografica", "Nordeste"), (None, "Brasil"))


def rollup_monthly_report(current: DataFrame, nested=NESTED_LOCALITIES,
                          years: Sequence[int] = REPORT_YEARS,
                          base_year: int = BASE_YEAR) -> DataFrame:
    """The monthly report where a berthing counts under its state, its region and the country.

    Each berthing is expanded to the labels it belongs to (at most three rows) and then
    grouped, so the expansion is pipelined before the partial aggregate.
    """
    scan_years = sorted(set(years) | {base_year})
    labels = F.array(*[F.lit(label) if column is None
                       else F.when(F.col(column) == label, F.lit(label))
                       for column, label in nested])
    rows = (current.where(in_calendar_years("Data_Atracacao", scan_years))
            .withColumn("_label", F.explode(F.filter(labels, lambda x: x.isNotNull()))))
    return _finish(_same_month_baseline(_grouped(rows, F.col("_label")), base_year, years))


def rollup_localities(current: DataFrame, total_label: str = "Brasil") -> DataFrame:
    """Monthly berthings under each state (UF), its region and the whole country.

    One grouping-sets aggregation; ``grouping_id`` tells the levels apart, and groups whose
    state or region is NULL are dropped.
    """
    dated = (current.where(F.col("Data_Atracacao").isNotNull())
             .select("UF", "Regiao_Geografica",
                     F.year("Data_Atracacao").alias("Ano"),
                     F.month("Data_Atracacao").alias("Mes")))
    grouped = dated.groupingSets(
        [["UF", "Ano", "Mes"], ["Regiao_Geografica", "Ano", "Mes"], ["Ano", "Mes"]],
        "UF", "Regiao_Geografica", "Ano", "Mes",
    ).agg(F.count(F.lit(1)).alias("Numero_Atracoes"), F.grouping_id().alias("_gid"))
    # grouping_id bits, high to low: UF, Regiao_Geografica, Ano, Mes (1 = aggregated away)
    level = (F.when(F.col("_gid") == 4, F.lit("state"))
             .when(F.col("_gid") == 8, F.lit("region"))
             .otherwise(F.lit("country")))
    label = (F.when(F.col("_gid") == 4, F.col("UF"))
             .when(F.col("_gid") == 8, F.col("Regiao_Geografica"))
             .otherwise(F.lit(total_label)))
    return (grouped.select(level.alias("level"), label.alias("Localidade"),
                           F.col("Ano").cast("int"), F.col("Mes").cast("int"),
                           F.col("Numero_Atracoes").cast("bigint"))
            .where(F.col("Localidade").isNotNull()))


_REPORT_FILTER_SQL = """
  Localidade IN ('Ceará', 'Nordeste', 'Brasil')
  AND year(Data_Atracacao) IN (2021, 2023)"""

# Monthly report with the same-month 2021 baseline.
MONTHLY_REPORT_SQL = "WITH " + PARSED_CURRENT_BERTHINGS_SQL.lstrip() + f""",
grouped AS (
  SELECT Localidade, CAST(year(Data_Atracacao) AS INTEGER) AS Ano,
    CAST(month(Data_Atracacao) AS INTEGER) AS Mes,
    count(IDAtracacao) AS Numero_Atracoes,
    avg(TEsperaAtracacao_s) AS Tempo_Espera_Medio, avg(TEstadia_s) AS Tempo_Atracado_Medio
  FROM current_parsed WHERE {_REPORT_FILTER_SQL}
  GROUP BY ALL
)
SELECT g.Localidade, g.Numero_Atracoes,
  g.Numero_Atracoes - coalesce(b.Numero_Atracoes, 0) AS Variacao_Numero_Atracacao,
  g.Tempo_Espera_Medio, g.Tempo_Atracado_Medio, g.Mes, g.Ano
FROM grouped g LEFT JOIN grouped b
  ON b.Localidade = g.Localidade AND b.Mes = g.Mes AND b.Ano = 2021
ORDER BY g.Localidade, g.Ano, g.Mes"""

# Monthly report with one 2021 total (any non-null locality) subtracted from every row.
MONTHLY_REPORT_LITERAL_SQL = "WITH " + PARSED_CURRENT_BERTHINGS_SQL.lstrip() + f"""
SELECT Localidade, count(IDAtracacao) AS Numero_Atracoes,
  count(IDAtracacao) - (SELECT count(IDAtracacao) FROM current_parsed
                        WHERE year(Data_Atracacao) = 2021 AND Localidade IS NOT NULL)
    AS Variacao_Numero_Atracacao,
  avg(TEsperaAtracacao_s) AS Tempo_Espera_Medio, avg(TEstadia_s) AS Tempo_Atracado_Medio,
  CAST(month(Data_Atracacao) AS INTEGER) AS Mes, CAST(year(Data_Atracacao) AS INTEGER) AS Ano
FROM current_parsed WHERE {_REPORT_FILTER_SQL}
GROUP BY Localidade, month(Data_Atracacao), year(Data_Atracacao)
ORDER BY Localidade, Ano, Mes"""

# The report under the nested reading: UF Ceará, region Nordeste, every berthing Brasil.
ROLLUP_MONTHLY_REPORT_SQL = "WITH " + PARSED_CURRENT_BERTHINGS_SQL.lstrip() + """,
labelled AS (
  SELECT 'Ceará' AS Localidade, * EXCLUDE (Localidade) FROM current_parsed WHERE UF = 'Ceará'
  UNION ALL
  SELECT 'Nordeste', * EXCLUDE (Localidade) FROM current_parsed
  WHERE Regiao_Geografica = 'Nordeste'
  UNION ALL
  SELECT 'Brasil', * EXCLUDE (Localidade) FROM current_parsed
),
grouped AS (
  SELECT Localidade, CAST(year(Data_Atracacao) AS INTEGER) AS Ano,
    CAST(month(Data_Atracacao) AS INTEGER) AS Mes, count(IDAtracacao) AS Numero_Atracoes,
    avg(TEsperaAtracacao_s) AS Tempo_Espera_Medio, avg(TEstadia_s) AS Tempo_Atracado_Medio
  FROM labelled WHERE year(Data_Atracacao) IN (2021, 2023)
  GROUP BY ALL
)
SELECT g.Localidade, g.Numero_Atracoes,
  g.Numero_Atracoes - coalesce(b.Numero_Atracoes, 0) AS Variacao_Numero_Atracacao,
  g.Tempo_Espera_Medio, g.Tempo_Atracado_Medio, g.Mes, g.Ano
FROM grouped g LEFT JOIN grouped b
  ON b.Localidade = g.Localidade AND b.Mes = g.Mes AND b.Ano = 2021
ORDER BY g.Localidade, g.Ano, g.Mes"""

# Monthly counts under state, region and country.
ROLLUP_LOCALITIES_SQL = "WITH " + PARSED_CURRENT_BERTHINGS_SQL.lstrip() + """,
dated AS (
  SELECT UF, Regiao_Geografica, CAST(year(Data_Atracacao) AS INTEGER) AS Ano,
    CAST(month(Data_Atracacao) AS INTEGER) AS Mes
  FROM current_parsed WHERE Data_Atracacao IS NOT NULL
)
SELECT 'state' AS level, UF AS Localidade, Ano, Mes, count(*) AS Numero_Atracoes
FROM dated WHERE UF IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'region', Regiao_Geografica, Ano, Mes, count(*) FROM dated
WHERE Regiao_Geografica IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'country', 'Brasil', Ano, Mes, count(*) FROM dated GROUP BY ALL"""
