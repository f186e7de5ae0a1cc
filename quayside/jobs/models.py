"""Entry points of the predictive analytics over current berthings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.common import parsed_current_berthings
from quayside.operators import models
from quayside.operators.sql_views import PARSED_CURRENT_BERTHINGS_SQL


def predict_wait_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted waiting time of 2023 calls, learned from 2021-2022 calls."""
    return models.predict_wait_time(parsed_current_berthings(spark, tables_dir))


def forecast_monthly_berthings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2023 monthly calls per terminal forecast from 2021-2022, with the actual counts."""
    return models.forecast_monthly_berthings(parsed_current_berthings(spark, tables_dir))


def duration_anomaly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage durations unusual for their terminal and navigation type."""
    return models.duration_anomaly_detection(parsed_current_berthings(spark, tables_dir))


# Level forecast: each 2023 month forecast by the terminal's mean monthly calls in 2021-2022.
FORECAST_MONTHLY_BERTHINGS_SQL = "WITH " + PARSED_CURRENT_BERTHINGS_SQL.lstrip() + """,
terminals AS (
  SELECT DISTINCT CDTUP FROM current_parsed WHERE year(Data_Atracacao) IN (2021, 2022)
),
history AS (
  SELECT CDTUP, count(*) AS n FROM current_parsed
  WHERE year(Data_Atracacao) IN (2021, 2022) GROUP BY CDTUP
),
actual AS (
  SELECT CDTUP, CAST(date_trunc('month', Data_Atracacao) AS DATE) AS month_start,
    count(*) AS n
  FROM current_parsed WHERE year(Data_Atracacao) = 2023 GROUP BY ALL
),
months AS (
  SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-12-01', INTERVAL 1 MONTH))
              AS DATE) AS month_start
)
SELECT t.CDTUP, m.month_start, h.n / 24.0 AS forecast, coalesce(a.n, 0) AS actual
FROM terminals t CROSS JOIN months m JOIN history h USING (CDTUP)
LEFT JOIN actual a ON a.CDTUP = t.CDTUP AND a.month_start = m.month_start"""
