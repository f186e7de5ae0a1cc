"""Entry points of the terminal, vessel and timing analytics over current berthings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs.common import parsed_current_berthings, raw_berthings
from quayside.operators import berthing_stats as ops
from quayside.operators import restatement
from quayside.operators.berthings import parse_berthings
from quayside.operators.level_shifts import level_shifts
from quayside.operators.wait_sketches import wait_quantiles, wait_sketches
from quayside.operators.waiting import wait_curve
from quayside.session import run_location
from quayside.sources.tables import read_table


def wait_time_by_terminal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waiting and berth times per terminal and year."""
    return ops.wait_time_by_terminal(parsed_current_berthings(spark, tables_dir))


def wait_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile waits per terminal."""
    return ops.wait_time_percentiles(parsed_current_berthings(spark, tables_dir))


def long_wait_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls that waited 100 hours or more, ranked within their terminal."""
    return ops.long_wait_outliers(parsed_current_berthings(spark, tables_dir))


def navigation_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each navigation type in each terminal's yearly calls."""
    return ops.navigation_mix(parsed_current_berthings(spark, tables_dir))


def yoy_terminal_berthings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly calls per terminal with the change on the previous year."""
    return ops.yoy_terminal_berthings(parsed_current_berthings(spark, tables_dir))


def rolling_3m_berthings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly calls per state with a three-month rolling total."""
    return ops.rolling_3m_berthings(parsed_current_berthings(spark, tables_dir))


def arrival_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals and mean wait by weekday and hour."""
    return ops.arrival_hour_profile(parsed_current_berthings(spark, tables_dir))


def dwell_time_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time at berth per navigation type in fixed buckets."""
    return ops.dwell_time_histogram(parsed_current_berthings(spark, tables_dir))


def distinct_vessels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vessels per terminal and year."""
    return ops.distinct_vessels(parsed_current_berthings(spark, tables_dir))


def vessel_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, terminals and time at berth per vessel and year."""
    return ops.vessel_activity(parsed_current_berthings(spark, tables_dir))


def vessel_call_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vessel call linked to its previous call."""
    return ops.vessel_call_chain(parsed_current_berthings(spark, tables_dir))


def event_order_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls whose stages are recorded out of order."""
    return ops.event_order_anomalies(parsed_current_berthings(spark, tables_dir))


def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows filed under another year than the one they happened in."""
    return ops.late_rows_report(parse_berthings(raw_berthings(spark, tables_dir)))


def restatement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly calls and waits as first published and as known today."""
    return restatement.restatement_report(raw_berthings(spark, tables_dir))


def wait_curve_with_open_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per terminal, the share of vessels that wait longer than each wait seen, open waits included."""
    return wait_curve(parsed_current_berthings(spark, tables_dir))


def wait_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The months in which each terminal's waits moved to a new level, for one to four levels."""
    return level_shifts(parsed_current_berthings(spark, tables_dir))


def wait_quantiles_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waits of terminals, states, regions and the country by month, quarter and year, merged from
    stored monthly sketches."""
    stored = run_location(spark, "wait-sketches")
    wait_sketches(parsed_current_berthings(spark, tables_dir)).write.parquet(stored)
    return wait_quantiles(spark.read.parquet(stored), read_table(spark, tables_dir, "terminals"))
