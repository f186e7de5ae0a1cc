"""Entry points of the monthly locality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.common import parsed_current_berthings
from quayside.operators import reports


def monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly berthings and mean waits for Ceará, Nordeste and Brasil, 2021 and 2023,
    against the same month of 2021."""
    return reports.monthly_report(parsed_current_berthings(spark, tables_dir))


def monthly_report_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly report with one 2021 total subtracted from every row."""
    return reports.monthly_report_literal(parsed_current_berthings(spark, tables_dir))


def rollup_monthly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly report under the nested state, region and country reading."""
    return reports.rollup_monthly_report(parsed_current_berthings(spark, tables_dir))


def rollup_localities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly berthings under each state, region and the whole country."""
    return reports.rollup_localities(parsed_current_berthings(spark, tables_dir))
